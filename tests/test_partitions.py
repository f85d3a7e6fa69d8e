import datetime as dt

import pytest
from pyspark.sql import functions as F

from clubledger.operators import partitions as P
from clubledger.plans.partitions import PRIMARY_KEY, insert_select
from clubledger.sources.tables import VENTAS, read_table
from tests.conftest import data_dir


def _table(spark, tmp_path, rows=None):
    path = str(tmp_path / "t")
    df = read_table(spark, data_dir("sf0.01"), "ventas") if rows is None else rows
    P.range_partitioned_write(insert_select(df), path, "fecha_venta", P.YEAR_BOUNDS, PRIMARY_KEY)
    return path


def test_empty_table_reports_five_empty_ranges(spark, tmp_path):
    empty = spark.createDataFrame([], VENTAS.schema)
    path = _table(spark, tmp_path, empty)
    rows = P.partition_distribution(spark, path, VENTAS.schema).orderBy("pn").collect()
    assert [(r.pn, r.row_count, r.location) for r in rows] == [(i, 0, f"pn={i}") for i in range(1, 6)]
    assert rows[0].from_inclusive is None and rows[4].to_exclusive is None
    assert rows[3].from_inclusive == dt.datetime(2026, 1, 1)


def test_counts_sum_to_table_and_scan_prunes(spark, tmp_path):
    path = _table(spark, tmp_path)
    dist = P.partition_distribution(spark, path, VENTAS.schema)
    assert dist.agg(F.sum("row_count")).first()[0] == read_table(spark, data_dir("sf0.01"), "ventas").count()
    counted = dist._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<>" in counted or "struct<>" in counted
    scan = P.range_scan(spark, path, VENTAS.schema, dt.datetime(2025, 3, 1), dt.datetime(2026, 1, 1))
    plan = scan._jdf.queryExecution().executedPlan().toString()
    assert "(pn#" in plan and "<= 3" in plan and ">= 3" in plan
    assert set(r.pn for r in scan.select("pn").distinct().collect()) == {3}


@pytest.mark.parametrize("lo,hi", [
    (dt.datetime(2024, 7, 1), dt.datetime(2026, 1, 1)),
    (dt.datetime(2026, 1, 1), dt.datetime(2026, 1, 1)),
    (dt.datetime(2027, 1, 1), dt.datetime(2024, 1, 1)),
    (dt.datetime(2020, 1, 1), dt.datetime(2030, 1, 1)),
    (dt.datetime(2025, 12, 31, 23, 59, 59, 999999), dt.datetime(2026, 1, 1, 0, 0, 0, 1)),
])
def test_range_scan_equals_plain_filter(spark, tmp_path, lo, hi):
    path = _table(spark, tmp_path)
    got = P.range_scan(spark, path, VENTAS.schema, lo, hi).select("id").collect()
    v = read_table(spark, data_dir("sf0.01"), "ventas")
    want = v.where((F.col("fecha_venta") >= P.ts_literal(lo)) & (F.col("fecha_venta") < P.ts_literal(hi)))
    assert sorted(r.id for r in got) == sorted(r.id for r in want.select("id").collect())


def test_refuses_other_bounds_duplicate_keys_and_null_dates(spark, tmp_path):
    path = _table(spark, tmp_path)
    v = read_table(spark, data_dir("sf0.01"), "ventas")
    with pytest.raises(ValueError):
        P.range_partitioned_write(insert_select(v.limit(1)), path, "fecha_venta", P.YEAR_BOUNDS[:2], PRIMARY_KEY)
    with pytest.raises(ValueError):
        P.range_partitioned_write(insert_select(v.limit(5)), path, "fecha_venta", P.YEAR_BOUNDS, PRIMARY_KEY)
    nulls = v.limit(1).withColumn("fecha_venta", F.lit(None).cast("timestamp_ntz")).withColumn("id", F.lit(-1))
    with pytest.raises(ValueError):
        P.range_partitioned_write(insert_select(nulls), path, "fecha_venta", P.YEAR_BOUNDS, PRIMARY_KEY)
    # Same id on another date is a new key and is accepted.
    moved = v.limit(1).withColumn("fecha_venta", F.lit("2030-01-01 00:00:00").cast("timestamp_ntz"))
    P.range_partitioned_write(insert_select(moved), path, "fecha_venta", P.YEAR_BOUNDS, PRIMARY_KEY)
    assert P.read_range_table(spark, path, VENTAS.schema).count() == v.count() + 1


def test_listing_order_and_reconciliation(spark, tmp_path):
    path = _table(spark, tmp_path)
    rows = P.partition_listing(P.read_range_table(spark, path, VENTAS.schema)).select("pn", "fecha_venta").collect()
    assert rows == sorted(rows, key=lambda r: (r.pn, r.fecha_venta))
    src = read_table(spark, data_dir("sf0.01"), "ventas")
    tgt = P.read_range_table(spark, path, VENTAS.schema)
    changed = tgt.withColumn("monto", F.when(F.col("id") == F.lit(src.first().id), F.lit(0)).otherwise(F.col("monto"))
                             .cast("decimal(18,2)"))
    extra = changed.unionByName(changed.limit(1).withColumn("id", F.lit(-5)))
    cols = [c for c in VENTAS.columns if c != "tipo"]
    status = {r.status: r.n for r in P.reconcile(src, extra.where(F.col("id") != F.lit(src.orderBy("id").first().id)),
                                                  PRIMARY_KEY, cols).groupBy("status").agg(F.count("*").alias("n"))
              .collect()}
    assert status["extra"] == 1 and status["missing"] == 1 and status.get("different", 0) <= 1
