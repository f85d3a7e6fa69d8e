import datetime as dt

import pytest

from clubledger.functions.columns import parse_compact_datetime
from clubledger.operators.forecasts import forecast_json


@pytest.fixture(params=["UTC", "America/New_York"])
def zoned(spark, request):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", request.param)
    yield spark
    spark.conf.set("spark.sql.session.timeZone", before)


SKIPPED = dt.datetime(2026, 3, 8, 2, 30)  # an hour that New York clocks skip


@pytest.mark.parametrize("tail", ["\n", "\r\n"])
def test_a_line_break_after_a_compact_date_is_refused(spark, tail):
    rows = [(f"20240101{time}{tail}",) for time in ("", " 10:00:00")]
    parsed = spark.createDataFrame(rows, "t string").select(parse_compact_datetime("t").alias("p")).collect()
    assert [r.p for r in parsed] == [None, None]
