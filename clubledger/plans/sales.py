"""Sales, payments, receipts and leads jobs over a folder of Parquet tables.

Each function reads the tables it needs with their declared schemas from
``<data_dir>/<table>.parquet`` and returns the job's DataFrame unevaluated.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.operators import daily, ledger, sales, summaries
from clubledger.session import new_work_dir
from clubledger.sources.tables import VENTAS, read_table, table_path, typed_scan


def _t(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_table(spark, data_dir, name)


def sales_typed_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table under its declared schema; fails on a missing or mistyped column."""
    return typed_scan(spark, table_path(data_dir, "ventas"), VENTAS, widen=False)


def cash_sales_report(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """One day's cash-paid sales with their lead, payments and receipts, latest sale first.

    Active sales in status 3 or 7, their lead, the day's active payments and
    those payments' active cash-desk receipts.
    """
    return sales.cash_sales_report(
        _t(spark, data_dir, "ventas"),
        _t(spark, data_dir, "prospectos"),
        _t(spark, data_dir, "pago_ventas"),
        _t(spark, data_dir, "pagos_caja"),
        as_of,
    )


def daily_cash_report_publish(
    spark: SparkSession, data_dir: str, days: Sequence[dt.date] | str = (), store: str | None = None
) -> DataFrame:
    """Put the cash sales report of ``days`` into ``store`` and return all that it holds.

    Days that are named are replaced, others stay. ``days`` is a list of dates, or 'all' for every day with an active payment; without
    it, today is published, fixed once per run. Without ``store`` a new one is made.
    """
    tables = [_t(spark, data_dir, name) for name in ("ventas", "prospectos", "pago_ventas", "pagos_caja")]
    store = store or new_work_dir(spark, "cash_reports")
    if days == "all":
        paid = tables[2].where("active").select(F.to_date("fecha_pago").alias("day")).distinct()
        days = [r.day for r in paid.collect()]  # one row per calendar day
        report = sales.cash_report_of_days(*tables, None)
    else:
        days = list(days) or [spark.sql("SELECT current_date()").first()[0]]
        report = sales.cash_report_of_days(*tables, days)
    daily.replace_days(report, store, days, "report_day")
    return daily.read_days(spark, store, report.schema, "report_day")


def distinct_leads_over_periods(
    spark: SparkSession, data_dir: str, periods: Sequence[tuple[dt.date, dt.date]] | None = None, store: str | None = None
) -> DataFrame:
    """Sales and roughly how many different leads bought in every month, year and overall, or in ``periods``.

    Answered from one small summary per day, kept in ``store`` or else in a new folder.
    """
    store = store or new_work_dir(spark, "daily_leads")
    summaries_of_days = summaries.daily_lead_summaries(_t(spark, data_dir, "ventas"))
    daily.replace_days(summaries_of_days, store, (), "day")
    return summaries.distinct_leads_over_periods(daily.read_days(spark, store, summaries_of_days.schema, "day"), periods)


def cash_receipts_converted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every active cash-desk receipt in the home currency, at the rate in force when it was paid."""
    return sales.cash_receipts_converted(_t(spark, data_dir, "pagos_caja"), _t(spark, data_dir, "pago_ventas"))


def cash_sales_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The cash report for every payment day at once, with the report day, for backfills."""
    return sales.cash_sales_history(
        _t(spark, data_dir, "ventas"),
        _t(spark, data_dir, "prospectos"),
        _t(spark, data_dir, "pago_ventas"),
        _t(spark, data_dir, "pagos_caja"),
    )


def daily_cash_totals_by_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receipts, distinct sales and exact receipt totals per payment day and branch."""
    return sales.daily_cash_totals_by_branch(cash_sales_history(spark, data_dir))


def seller_cash_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct sales, receipts and exact receipt totals per seller and month of payment."""
    return sales.seller_cash_totals(
        _t(spark, data_dir, "ventas"),
        _t(spark, data_dir, "prospectos"),
        _t(spark, data_dir, "pago_ventas"),
        _t(spark, data_dir, "pagos_caja"),
    )


def sales_with_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each sale with the lead that originated it; sales with a NULL or unknown lead drop out."""
    return sales.sales_with_leads(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "prospectos"))


def day_payments_of_sales(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Sales joined to their active payments of one day, whatever the sale's own date."""
    return sales.day_payments_of_sales(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "pago_ventas"), as_of)


def cash_payments_with_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each payment once per active cash-desk receipt, keeping the receipt's columns."""
    return sales.cash_payments_with_receipts(_t(spark, data_dir, "pago_ventas"), _t(spark, data_dir, "pagos_caja"))


def active_sales_in_status(spark: SparkSession, data_dir: str, statuses=sales.CASH_STATUSES) -> DataFrame:
    """Active sales whose status is in the list (3 and 7 by default)."""
    return sales.active_sales_in_status(_t(spark, data_dir, "ventas"), statuses)


def payments_on_day(spark: SparkSession, data_dir: str, as_of: dt.date | None = None) -> DataFrame:
    """Payments dated on one calendar day, today unless given, active or not."""
    return sales.payments_on_day(_t(spark, data_dir, "pago_ventas"), as_of)


def unpaid_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sales without any active payment."""
    return ledger.unpaid_sales(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "pago_ventas"))


def payments_without_receipt(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active payments without an active cash-desk receipt: the non-cash payments."""
    return ledger.payments_without_receipt(_t(spark, data_dir, "pago_ventas"), _t(spark, data_dir, "pagos_caja"))


def orphan_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments pointing to no existing sale."""
    return ledger.orphan_payments(_t(spark, data_dir, "pago_ventas"), _t(spark, data_dir, "ventas"))


def orphan_receipts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cash-desk receipts pointing to no existing payment."""
    return ledger.orphan_receipts(_t(spark, data_dir, "pagos_caja"), _t(spark, data_dir, "pago_ventas"))


def sales_without_known_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales whose lead is NULL or unknown, which the cash report drops."""
    return ledger.sales_without_known_lead(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "prospectos"))


def sale_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sale's net amount, its active payments' count and sum, and the balance left."""
    return ledger.sale_balances(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "pago_ventas"))


def payments_before_sale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments recorded before the time of the sale they pay, with hours early."""
    return ledger.payments_before_sale(_t(spark, data_dir, "pago_ventas"), _t(spark, data_dir, "ventas"))


def partial_payment_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per partial-payment record: payments, active total, sales and date span."""
    return summaries.partial_payment_groups(_t(spark, data_dir, "pago_ventas"))


def receipts_by_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per currency: receipts, active total in that currency and the exchange-rate range."""
    return summaries.receipts_by_currency(_t(spark, data_dir, "pagos_caja"))


def category_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active sales count and exact totals per category id and month."""
    return summaries.category_monthly_sales(_t(spark, data_dir, "ventas"))


def lead_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every lead with its sales count, active sales, active total and first and last sale."""
    return summaries.lead_sales_summary(_t(spark, data_dir, "prospectos"), _t(spark, data_dir, "ventas"))


def leads_without_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leads that never turned into a sale."""
    return summaries.leads_without_sales(_t(spark, data_dir, "prospectos"), _t(spark, data_dir, "ventas"))


def approx_distinct_leads_per_branch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per branch: sales and a fixed-memory estimate of distinct leads."""
    return summaries.approx_distinct_leads_per_branch(_t(spark, data_dir, "ventas"))


def sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per category id: sales and approximate median, p90 and p99 of amounts."""
    return summaries.sale_amount_quantiles(_t(spark, data_dir, "ventas"))


def receipt_payment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Active payments whose active receipts do not add up to the payment amount."""
    return ledger.receipt_payment_differences(_t(spark, data_dir, "pago_ventas"), _t(spark, data_dir, "pagos_caja"))


def receivables_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """What customers owed at the end of every month."""
    return ledger.receivables_history(_t(spark, data_dir, "ventas"), _t(spark, data_dir, "pago_ventas"))


def lead_conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many leads of each origin and month became sales, payments and cash-desk receipts."""
    return ledger.lead_conversion_funnel(*(_t(spark, data_dir, t) for t in ("prospectos", "ventas", "pago_ventas", "pagos_caja")))
