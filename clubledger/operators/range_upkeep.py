"""Upkeep of range-partitioned tables: following their source, and moving closed years to an archive.

Only ranges with a change are written. A run that stops halfway loses no row: the next
one completes it.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubledger.functions.columns import ts_literal
from clubledger.operators import partitions as P
from clubledger.session import path_exists, written


def _write_ranges(rows: DataFrame, path: str, range_key: str) -> None:
    """Replace the ranges that ``rows``, which have their ``pn``, lie in."""
    (rows.hint("rebalance", "pn").sortWithinPartitions("pn", range_key)
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("pn").parquet(path))


def _empty_ranges(spark: SparkSession, path: str, schema: T.StructType, ranges: Iterable[int]) -> None:
    for pn in ranges:
        if path_exists(spark, f"{path}/pn={pn}"):
            spark.createDataFrame([], schema).write.mode("overwrite").parquet(f"{path}/pn={pn}")


def _numbers(rows: DataFrame, column: str = "pn") -> set[int]:
    """The range numbers in a column, at most one more than there are boundaries."""
    return {r[0] for r in rows.select(column).distinct().collect()} - {None}


def sync_range_table(source: DataFrame, path: str, key: str = "id") -> DataFrame:
    """Make the table at ``path`` hold exactly the rows of ``source``, rewriting only the ranges that differ.

    Returns one row per ``key`` of either side: (key, action, old_pn, new_pn). The action is
    'insert', 'delete', 'move' to another range, 'update' where any other column
    differs, or 'same'; two NULLs are equal. Refuses (``ValueError``) a source that repeats a key or has a NULL
    key or range key, before anything is written.
    """
    spark, layout = source.sparkSession, P.read_layout(source.sparkSession, path)
    if layout is None:
        raise ValueError(f"there is no range-partitioned table at {path}")
    bad = source.groupBy(key).agg(F.count(F.lit(1)).alias("n"), F.count(layout.range_key).alias("placed")).where(
        F.col(key).isNull() | (F.col("n") > 1) | (F.col("placed") < 1)).limit(1).collect()
    if bad:
        raise ValueError(f"rows without a place or with a repeated {key}, e.g. {bad[0]}")

    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select(key, F.col("pn").alias(f"{name}_pn"), F.struct(*source.columns).alias(f"{name}_row"))

    new = P.with_range_number(source, layout.range_key, layout.bounds)
    action = (F.when(F.col("old_pn").isNull(), "insert").when(F.col("new_pn").isNull(), "delete")
              .when(F.col("old_pn") != F.col("new_pn"), "move")
              .when(F.col("old_row").eqNullSafe(F.col("new_row")), "same").otherwise("update"))
    changes = written(
        side(P.read_range_table(spark, path, source.schema), "old").join(side(new, "new"), key, "full_outer")
        .select(key, action.alias("action"), "old_pn", "new_pn"), "changes")
    changed = changes.where("action != 'same'")
    touched = _numbers(changed, "old_pn") | _numbers(changed, "new_pn")
    if touched:
        _write_ranges(new.where(F.col("pn").isin(sorted(touched))), path, layout.range_key)
        _empty_ranges(spark, path, source.schema, touched - _numbers(changes, "new_pn"))
    return changes


def _settle(spark: SparkSession, path: str, schema: T.StructType, layout: P.Layout) -> None:
    """Drop stored copies that do not count, and say in the layout that there are none."""
    misplaced = _numbers(P.read_stored_rows(spark, path, schema).where(~P.counts_in(layout)))
    if misplaced:
        kept = P.read_range_table(spark, path, schema).where(F.col("pn").isin(sorted(misplaced)))
        kept = written(kept, "kept-rows")
        _write_ranges(kept, path, layout.range_key)
        _empty_ranges(spark, path, schema, misplaced - _numbers(kept))
    P.write_layout(spark, path, replace(layout, settled=True, version=layout.version + 1))


def roll_over_year(spark: SparkSession, live: str, archive: str, schema: T.StructType, year: int) -> None:
    """Open a range for the year after ``year`` in the table ``live``, and move all rows before ``year`` to ``archive``.

    Rows are copied first. One new line of the layout then moves them: from there on the copies count and
    the originals do not, so ``read_with_archive`` sees each row once whenever a run stops. The
    originals go last, after a check that the archive holds them. A second run for the year changes nothing.
    """
    layout = P.read_layout(spark, live)
    start, ahead = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    if layout is None or start not in layout.bounds or ahead not in layout.bounds and ahead < layout.bounds[-1]:
        raise ValueError(f"{live} has no range that begins in {year}, or later ones without one for {year + 1}")

    def store(**changes) -> P.Layout:
        new = replace(layout, **changes, version=layout.version + 1)
        P.write_layout(spark, live, new)
        return new

    if ahead not in layout.bounds:
        last = len(layout.bounds) + 1
        layout = store(settled=False)
        later = P.read_range_table(spark, live, schema).where((F.col("pn") == last) & (F.col(layout.range_key) >= ts_literal(ahead)))
        _write_ranges(later.withColumn("pn", F.lit(last + 1)), live, layout.range_key)
        layout = store(bounds=(*layout.bounds, ahead))
    closed = P.read_range_table(spark, live, schema).where(
        (F.col("pn") < layout.range_of(start)) & (F.col(layout.range_key) < ts_literal(start)))
    stored = P.read_layout(spark, archive)
    if stored != layout:
        P.write_layout(spark, archive, P.Layout(
            layout.range_key, layout.bounds, layout.primary_key, version=stored.version + 1 if stored else 1))
    if closed.limit(1).count():
        _write_ranges(closed, archive, layout.range_key)
        keys = list(layout.primary_key)
        if closed.join(P.read_stored_rows(spark, archive, schema).select(keys), keys, "left_anti").limit(1).count():
            raise RuntimeError(f"{archive} lacks rows of {live}; nothing was removed")
        layout = store(live_from=start, settled=False)
    if not layout.settled:
        _settle(spark, live, schema, layout)


def read_with_archive(spark: SparkSession, live: str, archive: str, schema: T.StructType) -> DataFrame:
    """The rows of a table and its archive, each once, with their ``pn`` and ``archived``."""
    rows, layout = P.read_range_table(spark, live, schema).withColumn("archived", F.lit(False)), P.read_layout(spark, live)
    if not layout or not layout.live_from:
        return rows
    old = P.read_stored_rows(spark, archive, schema).where(F.col(layout.range_key) < ts_literal(layout.live_from))
    return rows.unionByName(old.withColumn("archived", F.lit(True)))
