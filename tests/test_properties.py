import datetime as dt
import re

from hypothesis import given, settings
from hypothesis import strategies as st

from clubledger.functions.columns import parse_compact_datetime


def _expected(text):
    if text is None:
        return None
    t = text.strip(" ")
    if not re.fullmatch(r"[0-9]{8}( [0-9]{2}:[0-9]{2}:[0-9]{2})?", t):
        return None
    try:
        return dt.datetime.strptime(t, "%Y%m%d" if len(t) == 8 else "%Y%m%d %H:%M:%S")
    except ValueError:
        return None


digits = st.integers
dates = st.builds(lambda y, m, d: f"{y:04d}{m:02d}{d:02d}", digits(1900, 2100), digits(0, 13), digits(0, 32))
times = st.builds(lambda h, mi, s: f" {h:02d}:{mi:02d}:{s:02d}", digits(0, 25), digits(0, 61), digits(0, 61))
texts = st.one_of(
    dates,
    st.builds(lambda a, b: a + b, dates, times),
    st.builds(lambda p, a, q: p + a + q, st.sampled_from(["", " ", "  "]), dates, st.sampled_from(["", " "])),
    st.text(alphabet="0123456789 :-T", max_size=20),
)


@settings(max_examples=5, deadline=None)
@given(st.lists(texts, min_size=300, max_size=300))
def test_compact_parse_matches_strptime(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = [r[0] for r in df.select(parse_compact_datetime("t")).collect()]
    assert got == [_expected(v) for v in values]
