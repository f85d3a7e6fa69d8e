"""Stored results with one folder per calendar day, so that any day can be renewed alone."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from clubledger.session import discard, new_work_dir, path_exists


def replace_days(rows: DataFrame, store: str, days: Iterable[dt.date], day: str) -> None:
    """Replace what ``store`` holds for ``days``, and for every day in ``rows``, by ``rows``; other days keep theirs.

    ``day`` names the date column. A day without rows ends with none stored. No other copy of the rows is left behind.
    """
    spark = rows.sparkSession
    # ``rows`` may come from the store itself, so they are complete elsewhere before anything is replaced.
    staged = new_work_dir(spark, "daily-rows")
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    rows.hint("rebalance", day).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(day).parquet(store)
    filled = {r[0] for r in rows.select(day).distinct().collect()}
    for missing in set(days) - filled:
        if path_exists(spark, f"{store}/{day}={missing}"):
            spark.createDataFrame([], rows.drop(day).schema).write.mode("overwrite").parquet(f"{store}/{day}={missing}")
    discard(spark, staged)


def read_days(spark: SparkSession, store: str, schema: StructType, day: str) -> DataFrame:
    """All stored rows, with the columns of ``schema``."""
    fields = [f for f in schema.fields if f.name != day]
    return spark.read.schema(StructType([*fields, schema[day]])).parquet(store).select(schema.names)
