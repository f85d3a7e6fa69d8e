"""Continuous page audit: pages are audited as their files arrive, each exactly once."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clubledger.operators.pages import audit_rows
from clubledger.sources.tables import AUDIT_PAGES


def page_audit_stream(
    spark: SparkSession,
    pages_path: str,
    sink: str,
    checkpoint: str,
    max_files: int | None = None,
    available_now: bool = True,
    interval: str = "30 seconds",
) -> StreamingQuery:
    """Audit newly fetched page files into the Parquet table at ``sink``.

    The same per-page audit as the batch job runs on each micro-batch; the
    file sink commits output and progress together, so a restart neither
    audits a page twice nor skips one.
    """
    reader = spark.readStream.schema(AUDIT_PAGES.schema).option("latestFirst", "false")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    violations = audit_rows(reader.parquet(pages_path)).where(F.col("rule").isNotNull())
    writer = violations.writeStream.format("parquet").option("checkpointLocation", checkpoint).outputMode("append")
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(sink)
