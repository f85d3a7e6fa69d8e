"""Erasing a person's data from lead records and stored cash reports, while sales and amounts stay.

A request names one lead record. The same person often has more, so it also covers every lead whose document has the same
digits. Erased values become NULL; the records stay, so that sales keep their lead and totals do not change.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.functions.columns import digits_only
from clubledger.operators import daily
from clubledger.session import written

#: The columns that tell who a person is, in lead records and in the cash report.
PERSONAL = ("tipo_documento", "documento", "nombre", "apellido", "celular", "email")
PERSONAL_IN_REPORTS = ("prospecto_nombre", "prospecto_apellido", "email", "celular", "documento")


def covered_leads(leads: DataFrame, requests: DataFrame) -> DataFrame:
    """Ids of the leads that ``requests`` (lead ids in column ``id``) cover, each once; unknown and NULL ids cover none.

    A requested lead without any digit in its document covers only itself.
    """
    people = leads.select("id", digits_only("documento").alias("digits"))
    asked = people.join(requests.select("id"), "id", "left_semi")
    same_document = people.join(asked.select("digits"), "digits", "left_semi").select("id")
    return asked.select("id").union(same_document).distinct()


def erase_leads(leads: DataFrame, covered: DataFrame) -> DataFrame:
    """All leads with ``erased``, true for those in ``covered``, whose personal columns are NULL."""
    marked = leads.join(covered.select("id", F.lit(True).alias("erased")), "id", "left")
    return _without(marked, leads.columns, PERSONAL).withColumn("erased", F.coalesce("erased", F.lit(False)))


def _without(rows: DataFrame, columns: list[str], personal: tuple[str, ...]) -> DataFrame:
    """``columns`` and ``erased``, with the ``personal`` ones NULL in erased rows."""
    kept = [F.when(F.col("erased").isNull(), F.col(c)).alias(c) if c in personal else F.col(c) for c in columns]
    return rows.select(*kept, "erased")


def erase_from_reports(store: str, sales: DataFrame, covered: DataFrame) -> None:
    """Erase the leads in ``covered`` from the stored cash reports, rewriting only the days that name them."""
    report = sales.sparkSession.read.parquet(store)
    of_covered = sales.join(covered.select(F.col("id").alias("prospecto_id")), "prospecto_id", "left_semi")
    of_covered = written(of_covered.select(F.col("id").alias("venta_id")), "sales-of-erased-leads")
    named = report.where(reduce(or_, [F.col(c).isNotNull() for c in PERSONAL_IN_REPORTS]))
    days = [r[0] for r in named.join(of_covered, "venta_id", "left_semi").select("report_day").distinct().collect()]
    if days:
        rows = report.where(F.col("report_day").isin(days)).join(of_covered.withColumn("erased", F.lit(True)), "venta_id", "left")
        daily.replace_days(_without(rows, report.columns, PERSONAL_IN_REPORTS).drop("erased"), store, days, "report_day")
