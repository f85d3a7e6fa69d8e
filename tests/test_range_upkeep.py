import datetime as dt
import glob
import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from clubledger.operators import partitions as P
from clubledger.operators import range_upkeep as U
from clubledger.plans import partitions as jobs
from clubledger.sources.tables import VENTAS, read_table
from tests.conftest import data_dir


def _sales(spark, rows):
    """Sales made up for these tests: (id, time, amount)."""
    df = spark.createDataFrame(rows, "id long, fecha_venta string, monto string")
    return jobs.insert_select(df.select("id", F.col("fecha_venta").cast("timestamp_ntz"), F.col("monto").cast("decimal(18,2)"), *(
        F.lit(None).cast(f.dataType).alias(f.name) for f in VENTAS.schema if f.name not in ("id", "fecha_venta", "monto"))))


def _files(path):
    return {pn: sorted(glob.glob(f"{path}/pn={pn}/*.parquet")) for pn in range(1, 7)}


def test_sync_rewrites_only_changed_ranges(spark):
    old = [(1, "2023-05-01", "1"), (2, "2024-05-01", "1"), (3, "2025-05-01", "1"), (4, "2026-05-01", None), (5, "2024-07-01", "9")]
    new = [(1, "2023-05-01", "1"), (2, "2026-06-01", "1"), (4, "2026-05-01", "2"), (6, "2026-12-31 23:59:59", "3"), (5, "2024-07-01", "9")]
    path = jobs.write_partitioned_sales(_sales(spark, old))
    before = _files(path)
    changes = {r.id: (r.action, r.old_pn, r.new_pn) for r in U.sync_range_table(_sales(spark, new), path).collect()}
    assert changes == {1: ("same", 1, 1), 2: ("move", 2, 4), 3: ("delete", 3, None), 4: ("update", 4, 4),
                       5: ("same", 2, 2), 6: ("insert", None, 4)}
    after = _files(path)
    assert before[1] == after[1] and all(before[pn] != after[pn] for pn in (2, 3, 4))
    assert sorted(map(tuple, P.read_range_table(spark, path, VENTAS.schema).drop("pn").collect())) == sorted(
        map(tuple, _sales(spark, new).collect()))
    assert {r.action for r in U.sync_range_table(_sales(spark, new), path).collect()} == {"same"} and _files(path) == after
    for bad in ([(1, "2023-05-01", "1")] * 2, [(1, None, "1")], [(None, "2023-05-01", "1")]):
        with pytest.raises(ValueError):
            U.sync_range_table(_sales(spark, bad), path)
    assert {r.action for r in U.sync_range_table(_sales(spark, []), path).collect()} == {"delete"}
    assert P.read_range_table(spark, path, VENTAS.schema).count() == 0


ROWS = [(1, "2023-05-01", "1"), (2, "2026-12-31 23:59:59.999999", "1"), (3, "2027-01-01", "1"), (4, "2027-12-31", "1"),
        (5, "2028-01-01", "1"), (6, "2031-02-03", "1")]


def _places(spark, live, archive):
    return Counter((r.id, r.pn, r.archived) for r in U.read_with_archive(spark, live, archive, VENTAS.schema).collect())


def test_rollover_splits_the_last_range_and_archives_closed_years(spark, tmp_path):
    live, archive = jobs.write_partitioned_sales(_sales(spark, ROWS)), str(tmp_path / "archive")
    U.roll_over_year(spark, live, archive, VENTAS.schema, 2027)
    expected = Counter([(1, 1, True), (2, 4, True), (3, 5, False), (4, 5, False), (5, 6, False), (6, 6, False)])
    assert _places(spark, live, archive) == expected
    assert {r.id for r in P.read_stored_rows(spark, live, VENTAS.schema).collect()} == {3, 4, 5, 6}
    files = _files(live), _files(archive)
    U.roll_over_year(spark, live, archive, VENTAS.schema, 2027)
    assert _places(spark, live, archive) == expected and (_files(live), _files(archive)) == files
    with pytest.raises(ValueError):
        P.range_partitioned_write(_sales(spark, [(9, "2025-01-01", "1")]), live, "fecha_venta",
                                  P.read_layout(spark, live).bounds, jobs.PRIMARY_KEY)
    U.roll_over_year(spark, live, archive, VENTAS.schema, 2028)
    assert _places(spark, live, archive) == Counter(
        [(1, 1, True), (2, 4, True), (3, 5, True), (4, 5, True), (5, 6, False), (6, 7, False)])
    with pytest.raises(ValueError):
        U.roll_over_year(spark, live, archive, VENTAS.schema, 2035)


@pytest.mark.parametrize("stop", [2, 3, 4, 6, 7, 8])
def test_a_stopped_rollover_shows_every_sale_once_and_can_be_completed(spark, tmp_path, monkeypatch, stop):
    live, archive = jobs.write_partitioned_sales(_sales(spark, ROWS)), str(tmp_path / "archive")
    steps = []

    def stopping(step):
        def run(*args):
            steps.append(step)
            if len(steps) == stop:
                raise InterruptedError
            return step(*args)
        return run

    with monkeypatch.context() as m:
        m.setattr(U, "_write_ranges", stopping(U._write_ranges))
        m.setattr(U, "_empty_ranges", stopping(U._empty_ranges))
        m.setattr(U.P, "write_layout", stopping(U.P.write_layout))
        try:
            U.roll_over_year(spark, live, archive, VENTAS.schema, 2027)
        except InterruptedError:
            pass
    assert sorted(i for i, _, _ in _places(spark, live, archive).elements()) == [1, 2, 3, 4, 5, 6]
    U.roll_over_year(spark, live, archive, VENTAS.schema, 2027)
    assert _places(spark, live, archive) == Counter(
        [(1, 1, True), (2, 4, True), (3, 5, False), (4, 5, False), (5, 6, False), (6, 6, False)])
    assert P.read_stored_rows(spark, live, VENTAS.schema).count() == 4


def test_synced_copy_equals_a_fresh_one(spark):
    sales = read_table(spark, data_dir("sf0.01"), "ventas")
    path = jobs.write_partitioned_sales(sales.where("id % 3 > 0"))
    jobs.sync_partitioned_sales(sales, path)
    fresh = jobs.write_partitioned_sales(sales)
    rows = [P.read_range_table(spark, p, VENTAS.schema) for p in (path, fresh)]
    assert rows[0].exceptAll(rows[1]).count() == rows[1].exceptAll(rows[0]).count() == 0 and os.path.exists(path)
