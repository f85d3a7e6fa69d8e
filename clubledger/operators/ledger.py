"""Integrity checks across the sales, payments and receipts tables.

The three tables come from separate databases with no foreign keys, so links
can point nowhere, be NULL or be one-to-many. These jobs list what the cash
report would silently drop or double count. Anti joins first reduce the
right side to its distinct link keys (a map-side partial aggregate), so a hot
key such as the walk-in lead never reaches the join as millions of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _keys(df: DataFrame, column: str, alias: str = "k") -> DataFrame:
    """The keys to look up in a semi or anti join, which needs no distinct ones: without an
    aggregation on this side, adaptive execution can split a hot key of the other."""
    return df.select(F.col(column).alias(alias)).where(F.col(alias).isNotNull())


def unpaid_sales(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Active sales with no active payment at all, whatever the payment dates."""
    paid = _keys(payments.where(F.col("active")), "venta_id")
    return (
        sales.where(F.col("active"))
        .join(paid, F.col("id") == F.col("k"), "left_anti")
        .select("id", "fecha_venta", "monto", "estado", "prospecto_id")
    )


UNPAID_SALES_SQL = """
SELECT id, fecha_venta, monto, estado, prospecto_id FROM ventas s
WHERE active AND NOT EXISTS (SELECT 1 FROM pago_ventas p WHERE p.venta_id = s.id AND p.active)
"""


def payments_without_receipt(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active payments with no active cash-desk receipt: the non-cash payments."""
    cashed = _keys(receipts.where(F.col("active")), "pago_venta_id")
    return (
        payments.where(F.col("active"))
        .join(cashed, F.col("id") == F.col("k"), "left_anti")
        .select("id", "venta_id", "tipo_pago", "monto", "fecha_pago")
    )


PAYMENTS_WITHOUT_RECEIPT_SQL = """
SELECT id, venta_id, tipo_pago, monto, fecha_pago FROM pago_ventas p
WHERE active AND NOT EXISTS (SELECT 1 FROM pagos_caja c WHERE c.pago_venta_id = p.id AND c.active)
"""


def orphan_payments(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Payments whose sale does not exist, active or not."""
    return payments.join(_keys(sales, "id"), F.col("venta_id") == F.col("k"), "left_anti")


ORPHAN_PAYMENTS_SQL = """
SELECT * FROM pago_ventas p WHERE NOT EXISTS (SELECT 1 FROM ventas s WHERE s.id = p.venta_id)
"""


def orphan_receipts(receipts: DataFrame, payments: DataFrame) -> DataFrame:
    """Cash-desk receipts whose payment does not exist, active or not."""
    return receipts.join(_keys(payments, "id"), F.col("pago_venta_id") == F.col("k"), "left_anti")


ORPHAN_RECEIPTS_SQL = """
SELECT * FROM pagos_caja c WHERE NOT EXISTS (SELECT 1 FROM pago_ventas p WHERE p.id = c.pago_venta_id)
"""


def sales_without_known_lead(sales: DataFrame, leads: DataFrame) -> DataFrame:
    """Sales whose lead is NULL (reason 'null') or matches no lead (reason 'unknown')."""
    cols = ["id", "fecha_venta", "prospecto_id", "active"]
    no_lead = sales.where(F.col("prospecto_id").isNull()).select(*cols, F.lit("null").alias("reason"))
    unknown = (
        sales.where(F.col("prospecto_id").isNotNull())
        .join(_keys(leads, "id"), F.col("prospecto_id") == F.col("k"), "left_anti")
        .select(*cols, F.lit("unknown").alias("reason"))
    )
    return no_lead.unionByName(unknown)


SALES_WITHOUT_KNOWN_LEAD_SQL = """
SELECT id, fecha_venta, prospecto_id, active,
       CASE WHEN prospecto_id IS NULL THEN 'null' ELSE 'unknown' END AS reason
FROM ventas s
WHERE prospecto_id IS NULL OR NOT EXISTS (SELECT 1 FROM prospectos l WHERE l.id = s.prospecto_id)
"""


def sale_balances(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """Every sale's net amount, its active payments' count and exact sum, and the balance left.

    Payments are aggregated per sale before the join, so the join sees one row
    per paid sale whatever the number of payments.
    """
    paid = (
        payments.where(F.col("active"))
        .groupBy(F.col("venta_id").alias("k"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum("monto").alias("total"))
    )
    net = (F.col("monto") - F.coalesce(F.col("monto_descuento"), F.lit(0))).cast("decimal(29,2)")
    paid_amount = F.coalesce(F.col("total"), F.lit(0)).cast("decimal(29,2)")
    return (
        sales.select("id", "monto", "monto_descuento")
        .join(paid, F.col("id") == F.col("k"), "left")
        .select(
            "id",
            net.alias("net_amount"),
            F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("payments"),
            paid_amount.alias("paid_amount"),
            (net - paid_amount).cast("decimal(29,2)").alias("balance"),
        )
    )


SALE_BALANCES_SQL = """
WITH p AS (SELECT venta_id, count(*) AS n, sum(monto) AS total FROM pago_ventas WHERE active GROUP BY venta_id)
SELECT s.id,
       CAST(s.monto - coalesce(s.monto_descuento, 0) AS DECIMAL(29,2)) AS net_amount,
       coalesce(p.n, 0) AS payments,
       CAST(coalesce(p.total, 0) AS DECIMAL(29,2)) AS paid_amount,
       CAST(s.monto - coalesce(s.monto_descuento, 0) - coalesce(p.total, 0) AS DECIMAL(29,2)) AS balance
FROM ventas s LEFT JOIN p ON p.venta_id = s.id
"""


def payments_before_sale(payments: DataFrame, sales: DataFrame) -> DataFrame:
    """Payments recorded strictly before the time of the sale they pay, with hours early."""
    p = payments.select(F.col("id").alias("pago_venta_id"), F.col("venta_id"), "fecha_pago")
    s = sales.select(F.col("id").alias("sale_id"), "fecha_venta")
    return (
        p.join(s, (F.col("venta_id") == F.col("sale_id")) & (F.col("fecha_pago") < F.col("fecha_venta")), "inner")
        .select(
            "pago_venta_id",
            "venta_id",
            "fecha_venta",
            "fecha_pago",
            (F.timestamp_diff("MICROSECOND", F.col("fecha_pago"), F.col("fecha_venta")) / F.lit(3.6e9))
            .alias("hours_early"),
        )
    )


PAYMENTS_BEFORE_SALE_SQL = """
SELECT p.id AS pago_venta_id, p.venta_id, s.fecha_venta, p.fecha_pago,
       date_diff('microsecond', p.fecha_pago, s.fecha_venta) / 3.6e9 AS hours_early
FROM pago_ventas p JOIN ventas s ON s.id = p.venta_id
WHERE p.fecha_pago < s.fecha_venta
"""


def receipt_payment_differences(payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Active payments whose active receipts do not add up to the payment amount.

    Receipts are summed per payment before the join (exact decimals), so each
    payment meets one row however many receipts it has. Payments without any
    active receipt are left to ``payments_without_receipt``.
    """
    per_payment = (
        receipts.where(F.col("active"))
        .groupBy(F.col("pago_venta_id").alias("k"))
        .agg(F.count(F.lit(1)).alias("receipts"), F.sum("monto").alias("monto_caja_total"))
    )
    return (
        payments.where(F.col("active"))
        .join(per_payment, F.col("id") == F.col("k"))
        .where(F.col("monto_caja_total") != F.col("monto"))
        .select(
            F.col("id").alias("pago_venta_id"),
            "venta_id",
            "tipo_pago",
            F.col("monto").alias("monto_pago"),
            "receipts",
            F.col("monto_caja_total").cast("decimal(28,2)").alias("monto_caja_total"),
            (F.col("monto_caja_total") - F.col("monto")).cast("decimal(29,2)").alias("difference"),
        )
    )


RECEIPT_PAYMENT_DIFFERENCES_SQL = """
WITH r AS (SELECT pago_venta_id, count(*) AS receipts, sum(monto) AS total FROM pagos_caja WHERE active
           GROUP BY pago_venta_id)
SELECT p.id AS pago_venta_id, p.venta_id, p.tipo_pago, p.monto AS monto_pago, r.receipts,
       CAST(r.total AS DECIMAL(28,2)) AS monto_caja_total, CAST(r.total - p.monto AS DECIMAL(29,2)) AS difference
FROM pago_ventas p JOIN r ON r.pago_venta_id = p.id
WHERE p.active AND r.total <> p.monto
"""


def receivables_history(sales: DataFrame, payments: DataFrame) -> DataFrame:
    """What customers owed at the end of every month, and on how many sales.

    Only active sales and their active payments count, each from its own date on. A
    sale owes its net amount less what was paid; an overpaid one never lowers what
    others owe. Months run from the first sale to the last sale or payment.

    Payments are added up per sale and month before they are put in order, so a sale
    with very many payments is at most one row a month. What each sale changes in
    a month is added up over all sales; only these monthly totals meet in one task.
    """
    def month(ts: str) -> F.Column:
        return F.trunc(F.col(ts).cast("date"), "month")

    sold = sales.where("active").select(
        F.col("id").alias("sale"), month("fecha_venta").alias("sold"),
        (F.col("monto") - F.coalesce("monto_descuento", F.lit(0))).cast("decimal(38,2)").alias("amount"))
    paid = payments.where("active").groupBy(F.col("venta_id").alias("sale"), month("fecha_pago").alias("paid")).agg(
        F.sum("monto").cast("decimal(38,2)").alias("amount"))
    # What was paid before the sale counts from the sale on.
    paid = paid.join(sold.select("sale", "sold"), "sale").select(
        "sale", F.greatest("sold", "paid").alias("month"), (-F.col("amount")).alias("amount"))
    changes = sold.withColumnRenamed("sold", "month").unionByName(paid).groupBy("sale", "month").agg(
        F.sum("amount").cast("decimal(38,2)").alias("amount"))
    of_sale = Window.partitionBy("sale").orderBy("month")
    owes = F.greatest(F.sum("amount").over(of_sale), F.lit(0)).cast("decimal(38,2)")
    monthly = (
        changes.withColumn("owes", owes).withColumn("owed", F.coalesce(F.lag("owes").over(of_sale), F.lit(0).cast("decimal(38,2)")))
        .groupBy("month").agg(
            F.sum((F.col("owes") > 0).cast("long") - (F.col("owed") > 0).cast("long")).alias("opened"),
            F.sum(F.col("owes") - F.col("owed")).alias("added")))
    so_far, after = Window.orderBy("month"), F.lead("month").over(Window.orderBy("month"))
    totals = monthly.select("month", F.sum("opened").over(so_far).alias("open_sales"),
                            F.sum("added").over(so_far).cast("decimal(38,2)").alias("owed"), after.alias("after"))
    # Months without changes repeat the totals of the one before.
    until = F.coalesce(F.add_months("after", -1), "month")
    return totals.select(F.explode(F.sequence("month", until, F.expr("INTERVAL 1 MONTH"))).alias("month"), "open_sales", "owed")


RECEIVABLES_HISTORY_SQL = """
WITH s AS (SELECT id, fecha_venta, monto - coalesce(monto_descuento, 0) AS net FROM ventas WHERE active),
p AS (SELECT s.id, fecha_pago, monto FROM pago_ventas p JOIN s ON p.venta_id = s.id WHERE p.active),
m AS (SELECT unnest(generate_series(date_trunc('month', (SELECT min(fecha_venta) FROM s)),
             (SELECT greatest(max(fecha_venta), (SELECT max(fecha_pago) FROM p)) FROM s), INTERVAL 1 MONTH)) AS month),
paid AS (SELECT month, id, sum(monto) AS paid FROM m JOIN p ON fecha_pago < month + INTERVAL 1 MONTH GROUP BY ALL),
b AS (SELECT month, net - coalesce(paid, 0) AS owes FROM m JOIN s ON fecha_venta < month + INTERVAL 1 MONTH
      LEFT JOIN paid USING (month, id))
SELECT month::DATE AS month, count(*) FILTER (owes > 0) AS open_sales,
       coalesce(sum(owes) FILTER (owes > 0), 0)::DECIMAL(38,2) AS owed
FROM b GROUP BY 1
"""


def lead_conversion_funnel(leads: DataFrame, sales: DataFrame, payments: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per origin system and month of creation: leads, and those that reached a sale, a payment and a receipt.

    Only active sales, payments and receipts count; a lead counts at most once per
    step. What each record leads to is reduced to one row per key before the next
    join, so a lead or sale with very many records stays small.
    """
    def reached(rows: DataFrame, key: str, *steps: str) -> DataFrame:
        return rows.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("key")).agg(
            F.lit(True).alias("found"), *[F.max(s).alias(s) for s in steps])

    def follow(rows: DataFrame, later: DataFrame, step: str) -> DataFrame:
        joined = rows.join(later.withColumnRenamed("found", step), F.col("id") == F.col("key"), "left")
        return joined.drop("key")

    by_payment = reached(receipts.where("active").select("pago_venta_id"), "pago_venta_id")
    paid = follow(payments.where("active").select("id", "venta_id"), by_payment, "with_receipt")
    by_sale = reached(paid, "venta_id", "with_receipt")
    sold = follow(sales.where("active").select("id", "prospecto_id"), by_sale, "with_payment")
    by_lead = reached(sold, "prospecto_id", "with_payment", "with_receipt")
    known = follow(leads.select("id", "sistema_origen", F.trunc(F.col("fecha_alta").cast("date"), "month").alias("month")),
                   by_lead, "with_sale")
    return known.groupBy("sistema_origen", "month").agg(
        F.count(F.lit(1)).alias("leads"), *[F.count_if(s).alias(s) for s in ("with_sale", "with_payment", "with_receipt")])


LEAD_CONVERSION_FUNNEL_SQL = """
WITH r AS (SELECT DISTINCT pago_venta_id AS id FROM pagos_caja WHERE active),
p AS (SELECT venta_id, id IN (FROM r) AS received FROM pago_ventas WHERE active),
s AS (SELECT prospecto_id, venta_id IS NOT NULL AS paid, coalesce(received, false) AS received
      FROM ventas LEFT JOIN p ON venta_id = id WHERE active)
SELECT sistema_origen, date_trunc('month', fecha_alta)::DATE AS month, count(DISTINCT l.id) AS leads,
       count(DISTINCT l.id) FILTER (prospecto_id IS NOT NULL) AS with_sale,
       count(DISTINCT l.id) FILTER (paid) AS with_payment, count(DISTINCT l.id) FILTER (received) AS with_receipt
FROM prospectos l LEFT JOIN s ON prospecto_id = l.id GROUP BY ALL
"""
