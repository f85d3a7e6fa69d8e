import datetime as dt
from collections import defaultdict

import pytest

from clubledger.__main__ import job_options
from clubledger.operators import daily, leads, logs, summaries
from clubledger.plans import sales as sales_jobs
from clubledger.sources.tables import PROSPECTOS, read_table
from tests.conftest import data_dir


@pytest.mark.parametrize("block", [1, 7, 1_000_000])
def test_backlog_equals_a_plain_loop(spark, block):
    sent, received = "[Producer:1] sent message a", " [Consumer:2] received message a\t"
    lines = [(r, s, "w", line) for r in (1, 2) for s, line in enumerate([sent] * (9 * r) + [received] * 12 + ["note", sent] * 5)]
    lines += [(1, 3, "w", received), (3, -5, "w", received), (3, 9, "w", "sent message a"), (4, 2, "w", "")]
    runs, expected = defaultdict(lambda: defaultdict(list)), {}
    for run, seq, _, line in lines:
        runs[run][seq].append((line == sent) - (line == received))
    for run, steps in runs.items():
        height = peak = 0
        at = None
        for seq in sorted(steps):
            height += sum(steps[seq])
            if height > peak:
                peak, at = height, seq
        flat = [x for s in steps.values() for x in s]
        expected[run] = (flat.count(1), flat.count(-1), peak, at, height)
    log = spark.createDataFrame(lines, "run_id long, seq long, writer string, line string")
    assert {r.run_id: tuple(r)[1:] for r in logs.queue_backlog_by_run(log, block).collect()} == expected


def test_masters_take_each_field_from_the_first_that_has_it(spark):
    # Made-up leads: the first three share a document.
    rows = [(3, "1.2", "  ", "B", None, False), (5, " 12", "Ana", "C", "x@y", True), (9, "12", "Eva", None, "z@y", False),
            (4, None, None, None, None, False), (6, "n/a", "Leo", "D", "", True)]
    people = spark.createDataFrame([dict(zip(("id", "documento", "nombre", "apellido", "email", "active"), r)) for r in rows],
                                   PROSPECTOS.schema)
    masters = leads.master_leads(people)
    assert {r.id: r.master_id for r in masters.collect()} == {3: 3, 5: 3, 9: 3, 4: 4, 6: 6}
    sold = leads.point_to_masters(spark.createDataFrame(
        [(1, 3), (2, 9), (3, 9), (4, None), (5, 77), (6, 6)], "id long, prospecto_id long"), masters)
    assert {r.id: r.prospecto_id for r in sold.collect()} == {1: 3, 2: 3, 3: 3, 4: None, 5: 77, 6: 6}
    merged = {r.id: (r.nombre, r.apellido, r.documento, r.email, r.active, r.merged, r.sales)
              for r in leads.merge_leads(people, masters, sold).collect()}
    assert merged == {3: ("Ana", "B", "1.2", "x@y", True, 3, 3), 4: (None, None, None, None, False, 1, 0),
                      6: ("Leo", "D", "n/a", None, True, 1, 1)}


def test_publishing_a_day_replaces_only_that_day(spark, tmp_path):
    store, folder = str(tmp_path / "store"), data_dir("sf0.01")
    everything = sales_jobs.daily_cash_report_publish(spark, folder, "all", store)
    rows = sorted(map(repr, everything.collect()))
    days = sorted({r.report_day for r in everything.select("report_day").distinct().collect()})
    kept = {day: sorted(p.name for p in (tmp_path / f"store/report_day={day}").glob("*.parquet")) for day in days}
    assert sorted(map(repr, sales_jobs.daily_cash_report_publish(spark, folder, [days[3]], store).collect())) == rows
    now = {day: sorted(p.name for p in (tmp_path / f"store/report_day={day}").glob("*.parquet")) for day in days}
    assert [day for day in days if now[day] != kept[day]] == [days[3]]
    # a day whose rows are gone from the sources ends empty
    daily.replace_days(everything.where("false"), store, [days[0], dt.date(1999, 1, 1)], "report_day")
    left = sales_jobs.daily_cash_report_publish(spark, folder, [dt.date(1999, 1, 1)], store)
    assert sorted(map(repr, left.collect())) == sorted(r for r in rows if repr(days[0]) not in r.split("venta_id")[0])


def test_days_come_from_the_command_line():
    day = dt.date(2026, 3, 4)
    assert job_options(sales_jobs.daily_cash_report_publish, ["2026-03-04"], "s") == {"days": [day], "store": "s"}
    assert job_options(sales_jobs.daily_cash_report_publish, ["all"], None) == {"days": "all"}
    assert job_options(sales_jobs.cash_sales_report, ["2026-03-04"], None) == {"as_of": day}
    assert job_options(sales_jobs.cash_sales_report, None, None) == {}
    with pytest.raises(SystemExit):
        job_options(sales_jobs.unpaid_sales, ["2026-03-04"], None)


def test_estimates_stay_close_for_many_small_branches(spark):
    # Made-up sales: 20,000 branches with 15 leads each.
    sales = spark.range(300_000).selectExpr("id AS prospecto_id", "cast(id % 20000 AS int) AS sede_id")
    rows = summaries.approx_distinct_leads_per_branch(sales)
    assert rows.where("abs(approx_leads - 15) > 0.75").count() == 0


def test_leads_over_periods_stay_close_to_exact_counts(spark):
    folder = data_dir("sf0.1")
    sales = read_table(spark, folder, "ventas").selectExpr("to_date(fecha_venta) AS day", "prospecto_id").toPandas()
    out = sales_jobs.distinct_leads_over_periods(spark, folder).collect()
    assert {r.period for r in out} == {"month", "year", "all"} and sum(r.sales for r in out) == 3 * len(sales)
    some = [(dt.date(2024, 2, 20), dt.date(2024, 3, 1)), (dt.date(2024, 2, 28), dt.date(2026, 1, 1))]
    for r in [*out, *sales_jobs.distinct_leads_over_periods(spark, folder, some).collect()]:
        own = sales[(sales.day >= r.from_day) & (sales.day <= r.to_day)]
        assert r.sales == len(own) and abs(r.approx_leads - own.prospecto_id.nunique()) <= 0.05 * own.prospecto_id.nunique()
