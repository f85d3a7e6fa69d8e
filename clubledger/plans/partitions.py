"""Jobs over the sales table copied into yearly date ranges.

``migrate_sales`` copies ``ventas`` into a new range-partitioned table under
the session's checkpoint folder (a fresh folder per run; the source is never
touched). The range jobs read that copy; within one Spark application they
reuse it as long as the source's files stay the same.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from clubledger.operators import partitions as P
from clubledger.operators import loads, range_upkeep
from clubledger.session import new_work_dir, stored_files
from clubledger.sources.tables import VENTAS, read_table, table_path

# Columns copied by name into the partitioned table; ``tipo`` is left out and becomes NULL.
MIGRATED_COLUMNS = (
    "id", "fecha_venta", "monto", "monto_descuento", "vendedor_id", "active", "sede_id",
    "estado", "categoria_id", "prospecto_id", "nombre_categoria", "empresa_id",
)
PRIMARY_KEY = ("id", "fecha_venta")
SCAN_COLUMNS = ("id", "fecha_venta", "monto", "estado", "pn")

_migrated: dict[tuple, str] = {}


def insert_select(df: DataFrame, columns=MIGRATED_COLUMNS) -> DataFrame:
    """Keep the listed columns and bring the rest of the sales schema back as defaults."""
    return loads.insert_select(df, columns, VENTAS)


def migrate_sales(spark: SparkSession, data_dir: str, bounds=P.YEAR_BOUNDS, reuse: bool = True) -> str:
    """Copy ``ventas`` into a yearly-partitioned table; returns its folder.

    With ``reuse`` a copy made earlier in this application is returned if the
    source's files have not changed since; a job that will append to the copy
    asks for a fresh one instead.
    """
    source = stored_files(spark, table_path(data_dir, "ventas"))
    memo = (spark.sparkContext.applicationId, source, tuple(bounds))
    if reuse and memo in _migrated:
        return _migrated[memo]
    path = write_partitioned_sales(read_table(spark, data_dir, "ventas"), bounds)
    if reuse:
        _migrated[memo] = path
    return path


def write_partitioned_sales(sales: DataFrame, bounds=P.YEAR_BOUNDS) -> str:
    """Write ``sales`` to a new partitioned table; returns its folder."""
    path = new_work_dir(sales.sparkSession, "ventas_por_anio")
    P.range_partitioned_write(insert_select(sales), path, "fecha_venta", bounds, PRIMARY_KEY)
    return path


def _table(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.read_range_table(spark, migrate_sales(spark, data_dir), VENTAS.schema)


def sales_partition_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales table copied anew into yearly ranges (pn=1..5), read back with pn."""
    return P.read_range_table(spark, migrate_sales(spark, data_dir, reuse=False), VENTAS.schema)


def partition_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every yearly range with bounds, row count and folder; empty ranges report 0."""
    return P.partition_distribution(spark, migrate_sales(spark, data_dir), VENTAS.schema)


def partition_range_scan(
    spark: SparkSession, data_dir: str, lo: dt.datetime = P.RANGE_SCAN_LO, hi: dt.datetime = P.RANGE_SCAN_HI
) -> DataFrame:
    """Sales in a half-open interval, reading only the ranges that overlap it."""
    path = migrate_sales(spark, data_dir)
    return P.range_scan(spark, path, VENTAS.schema, lo, hi).select(*SCAN_COLUMNS)


def partition_year_scan(spark: SparkSession, data_dir: str, year: int = 2026) -> DataFrame:
    """Sales of one calendar year (2026 by default), reading only that year's range."""
    return partition_range_scan(spark, data_dir, dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1))


def partition_listing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every partitioned sale with its range number, by range and then sale time."""
    return P.partition_listing(_table(spark, data_dir).select(*SCAN_COLUMNS))


def sales_partition_number(spark: SparkSession, data_dir: str, bounds=P.YEAR_BOUNDS) -> DataFrame:
    """Each sale's yearly range number under the stored boundaries."""
    return read_table(spark, data_dir, "ventas").select(
        "id", "fecha_venta", P.partition_number("fecha_venta", bounds).alias("pn"))


def migration_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each (id, fecha_venta) key of source or copy as same, different, missing or extra."""
    return P.reconcile(read_table(spark, data_dir, "ventas"), _table(spark, data_dir),
                       PRIMARY_KEY, MIGRATED_COLUMNS)


def partition_status_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sales, active sales and exact amounts per yearly range and status."""
    return P.partition_status_counts(read_table(spark, data_dir, "ventas"))


def partition_year_rollover(spark: SparkSession, data_dir: str, year: int = 2027) -> DataFrame:
    """Sales after the partitioned table was turned over to ``year``, and whether the archive has them."""
    live, archive = migrate_sales(spark, data_dir, reuse=False), new_work_dir(spark, "ventas_archivo")
    range_upkeep.roll_over_year(spark, live, archive, VENTAS.schema, year)
    return range_upkeep.read_with_archive(spark, live, archive, VENTAS.schema).select(*SCAN_COLUMNS, "archived")


def sync_partitioned_sales(sales: DataFrame, path: str) -> DataFrame:
    """Bring the partitioned copy at ``path`` up to date with ``sales``; one row per sale says what changed."""
    return range_upkeep.sync_range_table(insert_select(sales), path)
