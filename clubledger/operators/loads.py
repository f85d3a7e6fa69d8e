"""Load checks: declared defaults, required columns, keys and value domains.

Parquet enforces none of a table's declared constraints, so each becomes a job
that returns the offending rows. A load writes a batch only when all of them
come back empty, the way a failed ``INSERT`` leaves its table unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubledger.functions.columns import parse_compact_datetime, utf16_length
from clubledger.session import ensure_checkpoint_dir, path_exists
from clubledger.sources.tables import TableSpec, typed_scan

MAX_MONEY = 10 ** 16  # decimal(18,2) holds absolute values below 10^16


def fill_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add every declared column the batch lacks, with its default or NULL.

    A column present but NULL stays NULL, so the not-null check still sees it.
    Extra columns of the batch are kept in front of the declared ones.
    """
    present = set(df.columns)
    extra = [c for c in df.columns if c not in spec.columns]
    cols = [F.col(c) for c in extra]
    for f in spec.schema.fields:
        if f.name in present:
            cols.append(F.col(f.name))
        else:
            cols.append(F.lit(spec.defaults.get(f.name)).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def check_not_null(df: DataFrame, spec: TableSpec, id_columns: Sequence[str]) -> DataFrame:
    """One row per (row ids, column_name) where a required column is NULL, in one scan."""
    flags = [F.when(F.col(c).isNull(), F.lit(c)) for c in spec.required]
    return (
        df.select(*id_columns, F.explode(F.array_compact(F.array(*flags))).alias("column_name"))
    )


def check_primary_key(
    df: DataFrame, keys: Sequence[str], existing: DataFrame | None = None
) -> DataFrame:
    """Keys of ``df`` that occur more than once in it or already exist in ``existing``.

    Returns ``keys`` plus ``batch_rows`` and ``existing``. Rows with a NULL key part
    are not key violations (the not-null check reports them). The existing table
    is first semi-joined to the batch's keys, so only matching keys move.
    """
    k = list(keys)
    batch = df
    for c in k:
        batch = batch.where(F.col(c).isNotNull())
    counts = batch.groupBy(*k).agg(F.count(F.lit(1)).alias("batch_rows"))
    if existing is None:
        return counts.where(F.col("batch_rows") > 1).withColumn("existing", F.lit(False))
    present = existing.select(*k).join(counts.select(*k), k, "left_semi").distinct().withColumn("hit", F.lit(True))
    return (
        counts.join(present, k, "left")
        .select(*k, "batch_rows", F.coalesce(F.col("hit"), F.lit(False)).alias("existing"))
        .where((F.col("batch_rows") > 1) | F.col("existing"))
    )


def rounded_money(c: Column) -> Column:
    """Round half away from zero to two decimals (``round`` on decimals is HALF_UP)."""
    return F.round(c, 2)


def money_overflows(c: Column) -> Column:
    """True when the rounded absolute value reaches 10^16 and cannot be decimal(18,2)."""
    return F.abs(rounded_money(c)) >= F.lit(MAX_MONEY).cast("decimal(38,0)")


def to_money(c: Column) -> Column:
    return F.when(~money_overflows(c), rounded_money(c).cast(T.DecimalType(18, 2)))


def check_domain(
    df: DataFrame,
    id_columns: Sequence[str],
    lengths: dict[str, int],
    money: Sequence[str] = (),
    compact_dates: Sequence[str] = (),
) -> DataFrame:
    """Non-NULL values outside their domain: (ids, column_name, bad_value).

    ``lengths`` limits text in UTF-16 code units, ``money`` columns must fit
    decimal(18,2) once rounded, ``compact_dates`` must parse as yyyyMMdd[ HH:mm:ss].
    """
    checks = []
    for c, n in lengths.items():
        checks.append(F.when(F.col(c).isNotNull() & (utf16_length(c) > n),
                             F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))))
    for c in money:
        checks.append(F.when(F.col(c).isNotNull() & money_overflows(F.col(c)),
                             F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))))
    for c in compact_dates:
        checks.append(F.when(F.col(c).isNotNull() & parse_compact_datetime(c).isNull(),
                             F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value"))))
    return _failed(df, id_columns, checks)


def _failed(df: DataFrame, id_columns: Sequence[str], checks: list[Column]) -> DataFrame:
    """One row (ids, column_name, bad_value) for each check that gives a struct; none without checks."""
    found = F.array_compact(F.array(*checks)).cast("array<struct<column_name:string,bad_value:string>>")
    return df.select(*id_columns, F.explode(found).alias("v")).select(*id_columns, "v.column_name", "v.bad_value")


def decimal_overflows(df: DataFrame, spec: TableSpec, id_columns: Sequence[str]) -> DataFrame:
    """Values of declared decimal columns that do not fit the declared precision: (ids, column_name, bad_value)."""
    checks = []
    for f in spec.schema.fields:
        if isinstance(f.dataType, T.DecimalType) and f.name in df.columns:
            bad = F.col(f.name).isNotNull() & F.col(f.name).try_cast(f.dataType).isNull()
            checks.append(F.when(bad, F.struct(F.lit(f.name).alias("column_name"),
                                               F.col(f.name).cast("string").alias("bad_value"))))
    return _failed(df, id_columns, checks)


class LoadRefused(ValueError):
    """A batch broke a declared rule; nothing was written. ``violations`` holds all offending rows by check."""

    def __init__(self, message: str, violations: dict[str, DataFrame]):
        super().__init__(message)
        self.violations = violations


def append_rows(
    batch: DataFrame,
    target_path: str,
    spec: TableSpec,
    existing: DataFrame | None = None,
) -> None:
    """Append ``batch`` to the Parquet table at ``target_path`` if it keeps every declared rule.

    Absent columns take their defaults (an explicit NULL stays NULL), then
    required columns, the key (within the batch and against ``existing``, which is
    the target itself unless given), text lengths and decimal precisions are
    checked. Any violation raises ``LoadRefused`` and nothing is written,
    as a failed insert leaves its table unchanged. The filled batch is
    checkpointed first, so the rows written are the rows checked, and it is
    written with the declared types.
    """
    ensure_checkpoint_dir(batch.sparkSession)
    filled = fill_defaults(batch, spec).select(*spec.columns).checkpoint()
    if existing is None and path_exists(batch.sparkSession, target_path):
        existing = typed_scan(batch.sparkSession, target_path, spec)
    ids = list(spec.key) or spec.columns[:1]
    found = {
        "not_null": check_not_null(filled, spec, ids),
        "domain": check_domain(filled, ids, spec.max_lengths).union(decimal_overflows(filled, spec, ids)),
    }
    if spec.key:
        found["key"] = check_primary_key(filled, spec.key, existing)
    found = {k: v for k, v in found.items() if not v.isEmpty()}
    if found:
        raise LoadRefused(f"batch for {spec.name} refused: {', '.join(found)}", found)
    # Every value now fits its declared type, so the casts cannot fail or lose data.
    typed = filled.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.schema.fields])
    typed.write.mode("append").parquet(target_path)


def insert_select(df: DataFrame, columns: Sequence[str], spec: TableSpec) -> DataFrame:
    """Copy the listed columns into ``spec``'s shape; unlisted declared columns take their defaults."""
    return fill_defaults(df.select(*columns), spec).select(*spec.columns)
