"""Jobs over the raw sale batches waiting to be loaded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.operators import batches as B
from clubledger.operators import partitions as P
from clubledger.plans.partitions import PRIMARY_KEY, migrate_sales
from clubledger.session import new_work_dir, written
from clubledger.sources.tables import PAGOS_CAJA, VENTAS, read_table, typed_scan


def _raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "ventas_lote")


def sales_batch_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw batch lines in the sales schema: parsed dates, amounts in cents, defaults filled."""
    return B.conform_batch(_raw(spark, data_dir))


def sales_batch_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch lines leaving a required sales column NULL."""
    return B.null_violations(_raw(spark, data_dir))


def sales_batch_domain_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch values outside their declared length, precision or date format."""
    return B.domain_violations(_raw(spark, data_dir))


def sales_batch_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batch ids repeated in the batches or already present in the sales table."""
    return B.key_violations(_raw(spark, data_dir), read_table(spark, data_dir, "ventas"))


def compact_datetime_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact yyyyMMdd[ HH:mm:ss] date texts of the batches parsed to timestamps."""
    return B.compact_datetime_parse(_raw(spark, data_dir))


def load_sales_batches(raw: DataFrame, target_path: str, existing: DataFrame | None = None) -> DataFrame:
    """Append the accepted batches of ``raw`` to the sales table at ``target_path``.

    ``existing`` defaults to the table itself; pass it when the current rows live
    elsewhere (for example a read-only base the appends extend). Returns the
    per-batch status, computed from the same checkpointed lines that were written.
    """
    spark = raw.sparkSession
    if existing is None:
        existing = typed_scan(spark, target_path, VENTAS)
    status, rows = B.checked_load(raw, existing, ("id",))
    status = status.checkpoint()
    if status.where("accepted").limit(1).count():
        rows.write.mode("append").parquet(target_path)
    return status


def checked_sales_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into a fresh copy of ``ventas``, which then holds the old and the accepted sales."""
    target = new_work_dir(spark, "ventas_cargadas")
    read_table(spark, data_dir, "ventas").write.parquet(target)
    return load_sales_batches(_raw(spark, data_dir), target)


def load_receipt_batches(raw: DataFrame, target_path: str, violations_path: str) -> DataFrame:
    """Append the accepted batches of raw cash-desk receipts to the receipts table at ``target_path``.

    ``raw`` holds lote_id, fila and the columns of a receipt, amounts not yet rounded. Every (lote_id, fila, check, column) that
    refused a batch is written to the new folder ``violations_path``. Receipts of unknown payments are accepted. Returns the status per batch.
    """
    existing = typed_scan(raw.sparkSession, target_path, PAGOS_CAJA)
    status, rows, violations = B.check_batches(raw, existing, ("id",), B.RECEIPTS)
    # Both are computed before the target grows, since they compare with what it held.
    status = status.checkpoint()
    violations.write.parquet(violations_path)
    if status.where("accepted").limit(1).count():
        rows.write.mode("append").parquet(target_path)
    return status


def salvage_refused_batches(raw: DataFrame, status: DataFrame, target_path: str, quarantine_path: str) -> DataFrame:
    """Append the sound lines of refused sale batches to the sales at ``target_path``; write the others to ``quarantine_path``.

    ``status`` is what loading the batches returned. The quarantine is a new folder with the lines as they came and their ``reasons``.
    Returns one row per line: lote_id, fila, id, loaded, reasons. A second run finds every id taken and loads nothing.
    """
    lines = B.sort_refused_lines(raw, status, typed_scan(raw.sparkSession, target_path, VENTAS))
    lines = written(lines, "sorted-lines")
    lines.where("reasons IS NOT NULL").select("raw.*", "reasons").write.parquet(quarantine_path)
    lines.where("reasons IS NULL").select(*VENTAS.columns).write.mode("append").parquet(target_path)
    return lines.select("lote_id", "fila", "id", F.col("reasons").isNull().alias("loaded"), "reasons")


def refused_batches_salvage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into a fresh copy of ``ventas``, then the sound lines of the batches that were refused."""
    target, raw = new_work_dir(spark, "ventas_cargadas"), _raw(spark, data_dir)
    read_table(spark, data_dir, "ventas").write.parquet(target)
    status = load_sales_batches(raw, target)
    return salvage_refused_batches(raw, status, target, new_work_dir(spark, "quarantined_lines"))


def load_partitioned_batches(raw: DataFrame, target_path: str, bounds=P.YEAR_BOUNDS) -> DataFrame:
    """Append accepted batches to a range-partitioned sales table keyed on (id, fecha_venta)."""
    spark = raw.sparkSession
    layout = P.read_layout(spark, target_path)
    if layout is None or layout.bounds != tuple(bounds):
        raise ValueError(f"table at {target_path} is split as {layout}, not by {tuple(bounds)}")
    existing = P.read_range_table(spark, target_path, VENTAS.schema)
    status, rows = B.checked_load(raw, existing, PRIMARY_KEY)
    status = status.checkpoint()
    if status.where("accepted").limit(1).count():
        P.range_partitioned_write(rows, target_path, layout.range_key, layout.bounds, layout.primary_key)
    return status


def checked_partitioned_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every batch into a fresh yearly-partitioned copy of ``ventas``."""
    target = migrate_sales(spark, data_dir, reuse=False)
    return load_partitioned_batches(_raw(spark, data_dir), target)
