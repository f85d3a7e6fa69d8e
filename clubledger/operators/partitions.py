"""Tables split into date ranges: writing, pruned reads and range reports.

A range-partitioned table is a Parquet folder split by an integer ``pn``
column into ``pn=<n>`` directories, with ``pn = 1 + the number of boundaries
<= the range key`` (a boundary value belongs to the range on its right). The
key column, the boundaries and the primary key are stored beside the data in
``_layout`` (a hidden folder the Parquet reader skips), and every writer and
reader takes them from there: pruning with other boundaries than the ones the
data was written with would silently lose rows. A new layout is appended as one
more line and the highest version counts, so a reader sees the old or the new one.

Spark cannot know that ``pn`` derives from the date, so range reads add a
``pn`` predicate next to the date predicate; that predicate is what fills the
scan's ``PartitionFilters`` and keeps other ranges' files unread.
"""

from __future__ import annotations

import bisect
import datetime as dt
import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubledger.functions.columns import partition_number, ts_literal
from clubledger.operators.loads import check_primary_key

# Yearly ranges of the sales history: 1 January of 2024 to 2027.
YEAR_BOUNDS = (
    dt.datetime(2024, 1, 1),
    dt.datetime(2025, 1, 1),
    dt.datetime(2026, 1, 1),
    dt.datetime(2027, 1, 1),
)


@dataclass(frozen=True)
class Layout:
    """How a range-partitioned table is split, and which of its stored rows count."""

    range_key: str
    bounds: tuple[dt.datetime, ...]
    primary_key: tuple[str, ...]
    live_from: dt.datetime | None = field(default=None, compare=False)  # older rows belong to an archive
    settled: bool = field(default=True, compare=False)  # False while copies may lie in a range that is not theirs
    version: int = field(default=1, compare=False)

    def to_json(self) -> str:
        return json.dumps(asdict(self), default=lambda b: b.isoformat(sep=" "))

    @staticmethod
    def from_json(text: str) -> "Layout":
        d = json.loads(text)
        live_from = d.get("live_from")
        return Layout(**d | {"bounds": tuple(map(dt.datetime.fromisoformat, d["bounds"])), "primary_key": tuple(d["primary_key"]),
                             "live_from": live_from and dt.datetime.fromisoformat(live_from)})

    def range_of(self, value: dt.datetime) -> int:
        return 1 + bisect.bisect_right(self.bounds, value)


def _validate_bounds(bounds: Sequence[dt.datetime]) -> tuple[dt.datetime, ...]:
    b = tuple(bounds)
    if any(x >= y for x, y in zip(b, b[1:])):
        raise ValueError(f"boundaries must be strictly increasing: {b}")
    return b


def read_layout(spark: SparkSession, path: str) -> Layout | None:
    """The layout stored with the table at ``path``, or None when there is none yet."""
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_layout")
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    if not fs.exists(jvm_path):
        return None
    lines = spark.read.text(f"{path}/_layout").collect()
    return max((Layout.from_json(r.value) for r in lines), key=lambda x: x.version, default=None)


def write_layout(spark: SparkSession, path: str, layout: Layout) -> None:
    """Store a layout; it takes effect at once if its version is the highest."""
    spark.createDataFrame([(layout.to_json(),)], "value string").coalesce(1).write.mode(
        "append").text(f"{path}/_layout")


def with_range_number(df: DataFrame, range_key: str, bounds: Sequence[dt.datetime]) -> DataFrame:
    return df.withColumn("pn", partition_number(range_key, bounds))


def range_partitioned_write(
    df: DataFrame,
    path: str,
    range_key: str,
    bounds: Sequence[dt.datetime],
    primary_key: Sequence[str],
) -> None:
    """Append ``df`` to the range-partitioned table at ``path``.

    Refuses (``ValueError``) when the table was written with other boundaries or
    key, when a row has a NULL range key or is old enough for the table's archive, or when a
    primary key repeats inside the batch or already exists in the table; in those cases nothing is written.
    The batch should be deterministic or persisted, so the checked rows are the
    written rows. A ``rebalance`` on ``pn`` lets adaptive execution split a
    large range over many tasks instead of one task per range.
    """
    spark = df.sparkSession
    layout = Layout(range_key, _validate_bounds(bounds), tuple(primary_key))
    stored = read_layout(spark, path)
    if stored is not None and stored != layout:
        raise ValueError(f"table at {path} is split as {stored}, refusing to append as {layout}")
    keys = list(primary_key)
    out = with_range_number(df, range_key, layout.bounds)
    existing = None
    if stored is not None:
        if stored.live_from and out.where(F.col(range_key) < ts_literal(stored.live_from)).limit(1).count():
            raise ValueError(f"rows before {stored.live_from} belong to the archive of {path}")
        existing = read_range_table(spark, path, df.schema)
        if range_key in keys:
            # The key contains the range key, so only the ranges the batch touches can
            # hold a clash; the pn list is at most len(bounds) + 1 long.
            touched = [r[0] for r in out.select("pn").distinct().collect()]
            existing = existing.where(F.col("pn").isin(touched))
    if range_key in keys:
        # One aggregation finds NULL range keys (a NULL key group) and repeated keys.
        groups = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("batch_rows"))
        complete = F.lit(True)
        for c in keys:
            complete = complete & F.col(c).isNotNull()
        bad = groups.where(F.col(range_key).isNull() | ((F.col("batch_rows") > 1) & complete)).limit(1).collect()
        if bad and bad[0][range_key] is None:
            raise ValueError(f"rows with NULL {range_key} cannot be placed in a range")
        if bad:
            raise ValueError(f"batch breaks the key {tuple(keys)}, e.g. {bad[0]}")
        if existing is not None:
            clash = existing.select(*keys).join(groups.select(*keys), keys, "left_semi").limit(1).collect()
            if clash:
                raise ValueError(f"batch breaks the key {tuple(keys)}, e.g. {clash[0]}")
    else:
        if df.where(F.col(range_key).isNull()).limit(1).count():
            raise ValueError(f"rows with NULL {range_key} cannot be placed in a range")
        dupes = check_primary_key(df, keys, existing)
        if dupes.limit(1).count():
            raise ValueError(f"batch breaks the key {tuple(keys)}, e.g. {dupes.first()}")
    if stored is None:
        write_layout(spark, path, layout)
    (
        out.hint("rebalance", "pn")
        .sortWithinPartitions("pn", range_key)
        .write.mode("append")
        .partitionBy("pn")
        .parquet(path)
    )


def read_range_table(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """All rows that count with their ``pn``; an empty table reads as empty, not as an error."""
    stored, layout = read_stored_rows(spark, path, schema), read_layout(spark, path)
    return stored.where(counts_in(layout)) if layout and (layout.live_from or not layout.settled) else stored


def read_stored_rows(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every row in the table's files, copies that do not count included."""
    fields = [f for f in schema.fields if f.name != "pn"]
    full = T.StructType(fields + [T.StructField("pn", T.IntegerType(), True)])
    return spark.read.schema(full).parquet(path)


def counts_in(layout: Layout) -> Column:
    """Whether a stored row counts: it lies in the range that the layout gives it, and no archive has it."""
    right = F.lit(True) if layout.settled else partition_number(layout.range_key, layout.bounds) == F.col("pn")
    if layout.live_from:
        right &= (F.col("pn") >= layout.range_of(layout.live_from)) & (F.col(layout.range_key) >= ts_literal(layout.live_from))
    return right


def range_scan(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    lo: dt.datetime,
    hi: dt.datetime,
) -> DataFrame:
    """Rows with ``lo <= key < hi``, reading only the ranges that overlap the interval.

    The first range read holds ``lo``; the last holds the last instant before
    ``hi`` (a boundary equal to ``hi`` does not pull in the next range).
    """
    layout = read_layout(spark, path)
    df = read_range_table(spark, path, schema)
    if layout is None or lo >= hi:
        return df.where(F.lit(False))
    first = 1 + sum(1 for b in layout.bounds if b <= lo)
    last = 1 + sum(1 for b in layout.bounds if b < hi)
    key = F.col(layout.range_key)
    return df.where(F.col("pn").between(first, last) & (key >= ts_literal(lo)) & (key < ts_literal(hi)))


def range_bounds(spark: SparkSession, bounds: Sequence[dt.datetime]) -> DataFrame:
    """(pn, from_inclusive, to_exclusive, location) for every range, outer edges NULL."""
    edges = [None, *bounds, None]
    rows = [(i + 1, edges[i], edges[i + 1]) for i in range(len(bounds) + 1)]
    return spark.createDataFrame(
        [(pn, a.isoformat(sep=" ") if a else None, b.isoformat(sep=" ") if b else None) for pn, a, b in rows],
        "pn int, from_text string, to_text string",
    ).select(
        "pn",
        F.col("from_text").cast("timestamp_ntz").alias("from_inclusive"),
        F.col("to_text").cast("timestamp_ntz").alias("to_exclusive"),
        F.concat(F.lit("pn="), F.col("pn").cast("string")).alias("location"),
    )


def partition_distribution(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Every range with its bounds, row count and directory; empty ranges report 0.

    The count reads only the partition column, so Parquet answers from footers
    and no sale data column is read. The range list is as long as the stored
    boundary list, never data-sized.
    """
    layout = read_layout(spark, path)
    bounds = layout.bounds if layout else ()
    counts = read_range_table(spark, path, schema).groupBy(F.col("pn").alias("k")).agg(
        F.count(F.lit(1)).alias("n"))
    return (
        range_bounds(spark, bounds)
        .join(counts, F.col("pn") == F.col("k"), "left")
        .select("pn", "from_inclusive", "to_exclusive",
                F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("row_count"), "location")
    )


def partition_listing(df: DataFrame, range_key: str = "fecha_venta") -> DataFrame:
    """Rows ordered by range number and then by the range key."""
    return df.orderBy(F.col("pn").asc(), F.col(range_key).asc())


def reconcile(source: DataFrame, target: DataFrame, key: Sequence[str], compared: Sequence[str]) -> DataFrame:
    """Classify every key of either side as 'same', 'different', 'missing' or 'extra'.

    Compared columns match when equal or both NULL.
    """
    k = list(key)
    s = source.select(*k, F.struct(*compared).alias("s_row"), F.lit(True).alias("in_s"))
    t = target.select(*k, F.struct(*compared).alias("t_row"), F.lit(True).alias("in_t"))
    j = s.join(t, k, "full_outer")
    status = (
        F.when(F.col("in_t").isNull(), "missing")
        .when(F.col("in_s").isNull(), "extra")
        .when(F.col("s_row").eqNullSafe(F.col("t_row")), "same")
        .otherwise("different")
    )
    return j.select(*k, status.alias("status"))


def partition_status_counts(sales: DataFrame, bounds: Sequence[dt.datetime] = YEAR_BOUNDS) -> DataFrame:
    """Sales, active sales and exact amount per (range, status)."""
    return (
        sales.withColumn("pn", partition_number("fecha_venta", bounds))
        .groupBy("pn", "estado")
        .agg(
            F.count(F.lit(1)).alias("sales"),
            F.count(F.when(F.col("active"), 1)).alias("active_sales"),
            F.sum("monto").cast("decimal(28,2)").alias("monto_total"),
        )
    )


_PN_SQL = ("(1 + (fecha_venta >= TIMESTAMP '2024-01-01')::INT + (fecha_venta >= TIMESTAMP '2025-01-01')::INT"
           " + (fecha_venta >= TIMESTAMP '2026-01-01')::INT + (fecha_venta >= TIMESTAMP '2027-01-01')::INT)")

SALES_PARTITION_NUMBER_SQL = f"SELECT id, fecha_venta, CAST({_PN_SQL} AS INTEGER) AS pn FROM ventas"

SALES_PARTITION_MIGRATION_SQL = f"""
SELECT id, fecha_venta, monto, monto_descuento, vendedor_id, active, sede_id, estado, categoria_id,
       prospecto_id, nombre_categoria, empresa_id, CAST(NULL AS VARCHAR) AS tipo, CAST({_PN_SQL} AS INTEGER) AS pn
FROM ventas
"""

PARTITION_STATUS_COUNTS_SQL = f"""
SELECT CAST({_PN_SQL} AS INTEGER) AS pn, estado, count(*) AS sales, count(*) FILTER (WHERE active) AS active_sales,
       CAST(sum(monto) AS DECIMAL(28,2)) AS monto_total
FROM ventas GROUP BY 1, 2
"""

PARTITION_DISTRIBUTION_REPORT_SQL = f"""
WITH r AS (SELECT * FROM (VALUES
    (1, NULL, TIMESTAMP '2024-01-01'), (2, TIMESTAMP '2024-01-01', TIMESTAMP '2025-01-01'),
    (3, TIMESTAMP '2025-01-01', TIMESTAMP '2026-01-01'), (4, TIMESTAMP '2026-01-01', TIMESTAMP '2027-01-01'),
    (5, TIMESTAMP '2027-01-01', NULL)) AS t(pn, from_inclusive, to_exclusive)),
c AS (SELECT {_PN_SQL} AS pn, count(*) AS n FROM ventas GROUP BY 1)
SELECT r.pn, r.from_inclusive, r.to_exclusive, coalesce(c.n, 0) AS row_count, 'pn=' || r.pn AS location
FROM r LEFT JOIN c ON c.pn = r.pn
"""

PARTITION_YEAR_SCAN_SQL = """
SELECT id, fecha_venta, monto, estado, 4 AS pn FROM ventas
WHERE fecha_venta >= TIMESTAMP '2026-01-01' AND fecha_venta < TIMESTAMP '2027-01-01'
"""

# Interval of the registered half-open range scan: two years straddling a boundary.
RANGE_SCAN_LO = dt.datetime(2024, 7, 1)
RANGE_SCAN_HI = dt.datetime(2026, 1, 1)

PARTITION_RANGE_SCAN_SQL = f"""
SELECT id, fecha_venta, monto, estado, CAST({_PN_SQL} AS INTEGER) AS pn FROM ventas
WHERE fecha_venta >= TIMESTAMP '{RANGE_SCAN_LO.isoformat(sep=' ')}'
  AND fecha_venta < TIMESTAMP '{RANGE_SCAN_HI.isoformat(sep=' ')}'
"""

PARTITION_LISTING_SQL = f"""
SELECT id, fecha_venta, monto, estado, CAST({_PN_SQL} AS INTEGER) AS pn FROM ventas ORDER BY pn, fecha_venta
"""

MIGRATION_RECONCILIATION_SQL = "SELECT id, fecha_venta, 'same' AS status FROM ventas"

PARTITION_YEAR_ROLLOVER_SQL = f"""
SELECT id, fecha_venta, monto, estado, CAST({_PN_SQL} + (fecha_venta >= TIMESTAMP '2028-01-01')::INT AS INTEGER) AS pn,
       fecha_venta < TIMESTAMP '2027-01-01' AS archived
FROM ventas
"""
