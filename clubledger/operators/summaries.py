"""Grouped summaries of sales, payments, receipts and leads.

Every summary is a single ``groupBy`` whose partial aggregation runs before
the shuffle, so a hot group (the walk-in lead, a busy branch) is reduced on
the map side. Money sums are exact decimals; sketches (HyperLogLog++ for
distinct counts, Greenwald-Khanna for quantiles) keep memory per group fixed.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

REGISTERS = 14  # binary logarithm of the registers of a lead sketch, 16 KB at most


def _zero():
    return F.lit(0).cast("decimal(28,2)")


def partial_payment_groups(payments: DataFrame) -> DataFrame:
    """Per partial-payment record: payments, active ones, their exact total, sales and date span."""
    active = F.col("active")
    return (
        payments.where(F.col("registro_pago_parcial_id").isNotNull())
        .groupBy("registro_pago_parcial_id")
        .agg(
            F.count(F.lit(1)).alias("payments"),
            F.count(F.when(active, 1)).alias("active_payments"),
            F.coalesce(F.sum(F.when(active, F.col("monto"))), _zero()).cast("decimal(28,2)").alias("active_total"),
            F.countDistinct("venta_id").alias("sales"),
            F.min("fecha_pago").alias("first_payment"),
            F.max("fecha_pago").alias("last_payment"),
        )
    )


PARTIAL_PAYMENT_GROUPS_SQL = """
SELECT registro_pago_parcial_id, count(*) AS payments, count(*) FILTER (WHERE active) AS active_payments,
       CAST(coalesce(sum(monto) FILTER (WHERE active), 0) AS DECIMAL(28,2)) AS active_total,
       count(DISTINCT venta_id) AS sales, min(fecha_pago) AS first_payment, max(fecha_pago) AS last_payment
FROM pago_ventas WHERE registro_pago_parcial_id IS NOT NULL GROUP BY registro_pago_parcial_id
"""


def receipts_by_currency(receipts: DataFrame) -> DataFrame:
    """Per currency: receipts, active ones, their exact total (never converted) and the rate range."""
    active = F.col("active")
    return receipts.groupBy("moneda_id").agg(
        F.count(F.lit(1)).alias("receipts"),
        F.count(F.when(active, 1)).alias("active_receipts"),
        F.coalesce(F.sum(F.when(active, F.col("monto"))), _zero()).cast("decimal(28,2)").alias("active_total"),
        F.count(F.when(F.col("cotizacion").isNull(), 1)).alias("missing_rate"),
        F.min("cotizacion").alias("min_rate"),
        F.max("cotizacion").alias("max_rate"),
    )


RECEIPTS_BY_CURRENCY_SQL = """
SELECT moneda_id, count(*) AS receipts, count(*) FILTER (WHERE active) AS active_receipts,
       CAST(coalesce(sum(monto) FILTER (WHERE active), 0) AS DECIMAL(28,2)) AS active_total,
       count(*) FILTER (WHERE cotizacion IS NULL) AS missing_rate,
       min(cotizacion) AS min_rate, max(cotizacion) AS max_rate
FROM pagos_caja GROUP BY moneda_id
"""


def category_monthly_sales(sales: DataFrame) -> DataFrame:
    """Active sales per category id and month of sale, with exact amount and discount totals."""
    return (
        sales.where(F.col("active"))
        .withColumn("month", F.trunc(F.to_date("fecha_venta"), "month"))
        .groupBy("categoria_id", "month")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.sum("monto").cast("decimal(28,2)").alias("monto_total"),
            F.coalesce(F.sum("monto_descuento"), _zero()).cast("decimal(28,2)").alias("discount_total"),
        )
    )


CATEGORY_MONTHLY_SALES_SQL = """
SELECT categoria_id, CAST(date_trunc('month', fecha_venta) AS DATE) AS month, count(*) AS sales,
       CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total,
       CAST(coalesce(sum(monto_descuento), 0) AS DECIMAL(28,2)) AS discount_total
FROM ventas WHERE active GROUP BY 1, 2
"""


def lead_sales_summary(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Every lead with the count, active count, active total and date span of its sales."""
    active = F.col("active")
    per_lead = (
        sales.where(F.col("prospecto_id").isNotNull())
        .groupBy(F.col("prospecto_id").alias("k"))
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(active, 1)).alias("n_active"),
            F.sum(F.when(active, F.col("monto"))).alias("total"),
            F.min("fecha_venta").alias("first_sale"),
            F.max("fecha_venta").alias("last_sale"),
        )
    )
    return leads.select("id").join(per_lead, F.col("id") == F.col("k"), "left").select(
        "id",
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("sales"),
        F.coalesce(F.col("n_active"), F.lit(0)).cast("long").alias("active_sales"),
        F.coalesce(F.col("total"), _zero()).cast("decimal(28,2)").alias("monto_total"),
        "first_sale",
        "last_sale",
    )


LEAD_SALES_SUMMARY_SQL = """
WITH s AS (
  SELECT prospecto_id, count(*) AS n, count(*) FILTER (WHERE active) AS n_active,
         sum(monto) FILTER (WHERE active) AS total, min(fecha_venta) AS first_sale,
         max(fecha_venta) AS last_sale
  FROM ventas GROUP BY prospecto_id)
SELECT l.id, coalesce(s.n, 0) AS sales, coalesce(s.n_active, 0) AS active_sales,
       CAST(coalesce(s.total, 0) AS DECIMAL(28,2)) AS monto_total, s.first_sale, s.last_sale
FROM prospectos l LEFT JOIN s ON s.prospecto_id = l.id
"""


def leads_without_sales(leads: DataFrame, sales: DataFrame) -> DataFrame:
    """Leads that no sale of any state points to."""
    buyers = sales.select(F.col("prospecto_id").alias("k")).where(F.col("k").isNotNull()).distinct()
    return leads.join(buyers, F.col("id") == F.col("k"), "left_anti").select(
        "id", "nombre", "apellido", "email", "sistema_origen", "fecha_alta", "active"
    )


LEADS_WITHOUT_SALES_SQL = """
SELECT id, nombre, apellido, email, sistema_origen, fecha_alta, active FROM prospectos l
WHERE NOT EXISTS (SELECT 1 FROM ventas s WHERE s.prospecto_id = l.id)
"""


def approx_distinct_leads_per_branch(sales: DataFrame) -> DataFrame:
    """Per branch: exact sale count and a HyperLogLog estimate of distinct leads.

    The sketch counts few leads exactly and grows to 2^14 registers at most, however
    many leads a branch has, which keeps the estimate well within 5 %.
    """
    return sales.groupBy("sede_id").agg(
        F.count(F.lit(1)).alias("sales"),
        F.hll_sketch_estimate(F.hll_sketch_agg("prospecto_id", F.lit(REGISTERS))).alias("approx_leads"),
    )


def daily_lead_summaries(sales: DataFrame) -> DataFrame:
    """(day, sales, leads): per day of sale the exact number of sales and a sketch of their leads, of bounded size."""
    return sales.groupBy(F.to_date("fecha_venta").alias("day")).agg(
        F.count(F.lit(1)).alias("sales"), F.hll_sketch_agg("prospecto_id", F.lit(REGISTERS)).alias("leads"))


def distinct_leads_over_periods(days: DataFrame, periods: Sequence[tuple[dt.date, dt.date]] | None = None) -> DataFrame:
    """(period, from_day, to_day, sales, approx_leads) from daily summaries alone.

    The periods are every month ('month') and year ('year') with a sale and the whole time ('all'), or
    ``periods`` ('range'), first and last day included, of which those without sales are left out.
    """
    def period(name: str, first, last) -> F.Column:
        return F.struct(F.lit(name).alias("period"), F.lit(first).cast("date").alias("from_day"), F.lit(last).cast("date").alias("to_day"))

    if periods is None:
        year = F.trunc("day", "year")
        own = F.array(period("month", F.trunc("day", "month"), F.last_day("day")),
                      period("year", year, F.date_sub(F.add_months(year, 12), 1)), period("all", None, None))
    else:
        own = F.filter(F.array(*(period("range", a, b) for a, b in periods)),
                       lambda p: F.col("day").between(p["from_day"], p["to_day"]))
    merged = days.withColumn("p", F.explode(own)).groupBy("p").agg(
        F.min("day").alias("first"), F.max("day").alias("last"), F.sum("sales").alias("sales"),
        F.hll_sketch_estimate(F.hll_union_agg("leads")).alias("approx_leads"))
    return merged.select("p.period", F.coalesce("p.from_day", "first").alias("from_day"),
                         F.coalesce("p.to_day", "last").alias("to_day"), "sales", "approx_leads")



def sale_amount_quantiles(
    sales: DataFrame, quantiles: Sequence[float] = (0.5, 0.9, 0.99), k: int = 800
) -> DataFrame:
    """Per category id: exact sale count and approximate median, p90 and p99 of amounts.

    A KLL sketch of whole cents per group holds actual amounts and has a fixed size;
    with ``k`` = 800 a quantile's rank is within 0.5 % of the exact one nearly always.
    """
    cents = (F.col("monto") * 100).cast("long")
    sketch = F.kll_sketch_agg_bigint(cents, F.lit(k))
    out = sales.groupBy("categoria_id").agg(F.count(F.lit(1)).alias("sales"), F.count("monto").alias("n"), sketch.alias("q"))

    def amount(x: float) -> F.Column:
        quantile = F.kll_sketch_get_quantile_bigint("q", F.lit(float(x))).cast("decimal(20,0)")
        return F.when(F.col("n") > 0, (quantile / 100).cast("decimal(18,2)"))

    return out.select("categoria_id", "sales", *[amount(x).alias(f"p{int(round(x * 100))}") for x in quantiles])
