import datetime as dt

from pyspark.sql import functions as F

from clubledger.functions.columns import (
    add_days,
    celsius_to_fahrenheit,
    digits_only,
    label_lookup,
    parse_compact_datetime,
    partition_number,
    squeeze_spaces,
    ts_literal,
    utf16_length,
)
from clubledger.operators.forecasts import iso_local_datetime
from clubledger.operators.partitions import YEAR_BOUNDS


def test_partition_number_edges(spark):
    rows = [("2026-01-01 00:00:00",), ("2025-12-31 23:59:59.999999",), ("2023-01-01 00:00:00",),
            ("2027-01-01 00:00:00",), (None,)]
    df = spark.createDataFrame(rows, "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(partition_number("t", YEAR_BOUNDS)).collect()]
    assert got == [4, 3, 1, 5, None]


def test_partition_number_matches_bisect(spark):
    import bisect
    import random

    rnd = random.Random(7)
    base = dt.datetime(2023, 1, 1)
    values = [base + dt.timedelta(seconds=rnd.randrange(0, 5 * 366 * 86400)) for _ in range(300)]
    values += list(YEAR_BOUNDS)
    df = spark.createDataFrame([(v.isoformat(sep=" "),) for v in values], "t string").select(
        F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(partition_number("t", YEAR_BOUNDS)).collect()]
    assert got == [1 + bisect.bisect_right(YEAR_BOUNDS, v) for v in values]


def test_compact_datetime(spark):
    cases = {
        "20240105": dt.datetime(2024, 1, 5),
        " 20240105 10:12:27 ": dt.datetime(2024, 1, 5, 10, 12, 27),
        "20240230": None, "2024-01-05": None, "20241305": None, "": None, None: None,
        "20240105 24:00:00": None, "20240105 10:12:60": None, "20240105 10:12": None, "20240229": dt.datetime(2024, 2, 29),
    }
    df = spark.createDataFrame([(k,) for k in cases], "t string")
    got = {r[0]: r[1] for r in df.select("t", parse_compact_datetime("t")).collect()}
    assert got == cases


def test_compact_datetime_ignores_session_zone(spark):
    df = spark.createDataFrame([("20240310 02:30:00",)], "t string")
    old = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        a = df.select(parse_compact_datetime("t")).first()[0]
        spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
        b = df.select(parse_compact_datetime("t")).first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    assert a == b == dt.datetime(2024, 3, 10, 2, 30)


def test_fahrenheit_truncates_toward_zero(spark):
    df = spark.createDataFrame([(c,) for c in (-20, -1, 0, 1, 5, 54)], "c int")
    assert [r[0] for r in df.select(celsius_to_fahrenheit("c")).collect()] == [-3, 31, 32, 33, 40, 129]


def test_add_days_keeps_time_and_label_lookup(spark):
    df = spark.createDataFrame([("2024-02-28 23:59:59.5", 1, 0), ("2024-12-31 08:00:00", 5, 10),
                                ("2024-01-01 00:00:00", 2, None), ("2024-01-01 00:00:00", 2, -1)],
                               "t string, n int, i int").select(F.col("t").cast("timestamp_ntz").alias("t"), "n", "i")
    got = df.select(add_days("t", "n"), label_lookup("i")).collect()
    assert [tuple(r) for r in got] == [
        (dt.datetime(2024, 2, 29, 23, 59, 59, 500000), "Freezing"),
        (dt.datetime(2025, 1, 5, 8, 0), None),
        (dt.datetime(2024, 1, 3), None),
        (dt.datetime(2024, 1, 3), None),
    ]


def test_iso_datetime_drops_trailing_zeros(spark):
    df = spark.createDataFrame([("2024-01-01 10:00:00",), ("2024-01-01 10:00:00.5",), ("2024-01-01 10:00:00.123456",)],
                               "t string").select(F.col("t").cast("timestamp_ntz").alias("t"))
    got = [r[0] for r in df.select(iso_local_datetime(F.col("t"))).collect()]
    assert got == ["2024-01-01T10:00:00", "2024-01-01T10:00:00.5", "2024-01-01T10:00:00.123456"]


def test_text_helpers(spark):
    df = spark.createDataFrame([("a" * 100,), ("a" * 101,), ("\U0001F600" * 50,), ("\U0001F600" * 51,)], "s string")
    assert [r[0] for r in df.select(utf16_length("s")).collect()] == [100, 101, 100, 102]
    df = spark.createDataFrame([("12.345.678",), (" 9 ",), ("abc",), (None,)], "s string")
    assert [r[0] for r in df.select(digits_only("s")).collect()] == ["12345678", "9", None, None]
    df = spark.createDataFrame([("  Ana \t María  ",), ("   ",)], "s string")
    assert [r[0] for r in df.select(squeeze_spaces("s")).collect()] == ["Ana María", None]


def test_timestamp_literal_is_zone_free(spark):
    assert spark.range(1).select(ts_literal(dt.datetime(2026, 1, 1))).first()[0] == dt.datetime(2026, 1, 1)
