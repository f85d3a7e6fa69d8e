"""Scalar column expressions.

All of them are built from Spark's own functions, so they stay inside
whole-stage code generation; only ``nfc`` (Unicode normalisation, which Spark
SQL lacks) is an Arrow-batched pandas UDF.
"""

from __future__ import annotations

import datetime as dt
import sys
import unicodedata
from collections.abc import Sequence

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Forecast summary labels, in index order 0..9.
SUMMARY_LABELS = (
    "Freezing", "Bracing", "Chilly", "Cool", "Mild",
    "Warm", "Balmy", "Hot", "Sweltering", "Scorching",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A ``timestamp_ntz`` literal; built from text so the session zone never shifts it."""
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = f"{value.isoformat()} 00:00:00"
    else:
        text = value
    return F.lit(text).cast(T.TimestampNTZType())


def partition_number(ts: Column | str, bounds: Sequence) -> Column:
    """Range number under "range right": 1 + the number of boundaries <= ``ts``.

    A boundary value belongs to the range on its right, so ranges run 1 to
    ``len(bounds) + 1``. NULL input gives NULL.
    """
    c = _col(ts)
    if not bounds:
        return F.when(c.isNotNull(), F.lit(1))
    hits = [F.when(c >= ts_literal(b), 1).otherwise(0) for b in bounds]
    total = hits[0]
    for h in hits[1:]:
        total = total + h
    return F.when(c.isNotNull(), (F.lit(1) + total).cast("int"))


_COMPACT = r"^[0-9]{8}( [0-9]{2}:[0-9]{2}:[0-9]{2})?\z"


def parse_compact_datetime(text: Column | str) -> Column:
    """Parse ``yyyyMMdd`` (midnight) or ``yyyyMMdd HH:mm:ss`` into ``timestamp_ntz``.

    Surrounding spaces are ignored. Any other shape, an impossible calendar date
    or time, empty text or NULL yields NULL; the expression never raises and the
    session zone never changes the value.
    """
    t = F.trim(_col(text))
    shaped = t.rlike(_COMPACT)
    has_time = F.length(t) == 17
    hour = F.when(has_time, F.substring(t, 10, 2).cast("int")).otherwise(F.lit(0))
    minute = F.when(has_time, F.substring(t, 13, 2).cast("int")).otherwise(F.lit(0))
    second = F.when(has_time, F.substring(t, 16, 2).cast("int")).otherwise(F.lit(0))
    parsed = F.try_make_timestamp_ntz(
        F.substring(t, 1, 4).cast("int"),
        F.substring(t, 5, 2).cast("int"),
        F.substring(t, 7, 2).cast("int"),
        hour,
        minute,
        second.cast(T.DecimalType(16, 6)),
    )
    # make_timestamp reads second 60 as the next minute; a compact text may not.
    return F.when(shaped & (second < 60), parsed)


def start_of(unit: str, ts: Column | str) -> Column:
    """The minute or hour that a ``timestamp_ntz`` falls in, as one; the session zone plays no part."""
    c = _col(ts)
    minute = F.minute(c) if unit == "minute" else F.lit(0)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.day(c), F.hour(c), minute, F.lit(0).cast(T.DecimalType(16, 6)))


def celsius_to_fahrenheit(celsius: Column | str) -> Column:
    """32 + (celsius / 0.5556) truncated toward zero: 5 gives 40, -20 gives -3."""
    c = _col(celsius)
    return (F.lit(32) + (c.cast("double") / F.lit(0.5556)).cast("int")).cast("int")


def add_days(ts: Column | str, days: Column | str | int) -> Column:
    """Shift a ``timestamp_ntz`` by whole days, keeping the time of day."""
    n = F.lit(days) if isinstance(days, int) else _col(days)
    return _col(ts) + F.make_dt_interval(n)


def label_lookup(index: Column | str, labels: Sequence[str] = SUMMARY_LABELS) -> Column:
    """The label at 0-based ``index``; NULL when the index is NULL or outside the list."""
    return F.get(F.array(*[F.lit(x) for x in labels]), _col(index))


def records_to_json(*cols: Column) -> Column:
    """One JSON object per row with the given named columns, nulls written as ``null``."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def utf16_length(text: Column | str) -> Column:
    """Length in UTF-16 code units (a character outside the BMP counts two)."""
    return (F.octet_length(F.encode(_col(text), "UTF-16LE")) / 2).cast("long")


def digits_only(text: Column | str) -> Column:
    """Keep the ASCII digits 0-9; NULL when none is left."""
    d = F.regexp_replace(_col(text), "[^0-9]", "")
    return F.when(F.length(d) > 0, d)


def squeeze_spaces(text: Column | str) -> Column:
    """Trim surrounding white space and fold inner runs of it to one space; empty gives NULL."""
    s = F.regexp_replace(F.regexp_replace(_col(text), r"^\s+|\s+$", ""), r"\s+", " ")
    return F.when(F.length(s) > 0, s)


@F.pandas_udf(T.StringType())
def nfc(text: pd.Series) -> pd.Series:
    """Unicode NFC normal form, so composed and decomposed accents compare equal."""
    return text.map(lambda s: unicodedata.normalize("NFC", s) if isinstance(s, str) else s)


# Ship this module's Python functions to the workers by value, so executors need
# no installed copy of the library to run its pandas UDFs.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
