"""The shared append-only log.

Many writers append lines to one log. Each append lands in its own folder
``<log>/writer=<name>/append=<token>/``, so writers never touch, wait on or
rewrite one another's files, and an append replayed under the same token
(a retried stream batch) replaces only its own earlier attempt. Readers see
the union of all appends and order it by run and sequence number.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clubledger.sources.tables import SHARED_LOG

LOG_READ_SCHEMA = T.StructType(
    SHARED_LOG.schema.fields[:2] + [SHARED_LOG.schema["line"], SHARED_LOG.schema["writer"],
                                    T.StructField("append", T.StringType(), True)]
)


def log_append(df: DataFrame, log_path: str, token: str | None = None) -> str:
    """Append (run_id, seq, writer, line) rows to the log; returns the append's token.

    The rows land in new ``writer=<w>/append=<token>`` folders. The write uses
    dynamic partition overwrite, which replaces only the folders this append
    produces and stages its files in a directory of its own job, so concurrent
    writers never share temporary folders and nothing already in the log is
    touched. With a caller-chosen ``token`` the append is idempotent: running
    it again replaces only that token's folders.
    """
    token = token or uuid.uuid4().hex
    # Rows are gathered by writer first, so an append leaves few files; a large writer is still split over tasks.
    rows = df.select("run_id", "seq", "writer", "line").withColumn("append", F.lit(token)).hint("rebalance", "writer")
    (
        rows.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("writer", "append")
        .parquet(log_path)
    )
    return token


def log_read(spark: SparkSession, log_path: str) -> DataFrame:
    """Every stored log row (run_id, seq, writer, line), earlier appends included."""
    return spark.read.schema(LOG_READ_SCHEMA).parquet(log_path).select("run_id", "seq", "writer", "line")


def in_append_order(log: DataFrame) -> DataFrame:
    return log.orderBy("run_id", "seq")


SHARED_LOG_READ_SQL = "SELECT run_id, seq, writer, line FROM shared_log ORDER BY run_id, seq"
SHARED_LOG_APPEND_SQL = "SELECT run_id, seq, writer, line FROM shared_log"


def log_run_text(log: DataFrame) -> DataFrame:
    """Each run's lines joined by line feeds in ascending ``seq``, as a reader of the file sees them.

    The output row of a run holds the whole run's text, so a run's lines are
    gathered in one task by definition.
    """
    return log.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("seq", "line"))), lambda s: s["line"]),
                     "\n").alias("text"),
    )


LOG_RUN_TEXT_SQL = """
SELECT run_id, count(*) AS line_count, string_agg(line, chr(10) ORDER BY seq, line) AS text
FROM shared_log GROUP BY run_id
"""


def log_lines_per_writer(log: DataFrame) -> DataFrame:
    """Per writer: lines, blank lines, distinct runs and the run range."""
    return log.groupBy("writer").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("line").rlike(r"^\s*$"), 1)).alias("blank_lines"),
        F.countDistinct("run_id").alias("runs"),
        F.min("run_id").alias("first_run"),
        F.max("run_id").alias("last_run"),
    )


LOG_LINES_PER_WRITER_SQL = r"""
SELECT writer, count(*) AS lines, count(*) FILTER (WHERE regexp_full_match(line, '[ \t\n\r\f\v]*')) AS blank_lines,
       count(DISTINCT run_id) AS runs, min(run_id) AS first_run, max(run_id) AS last_run
FROM shared_log GROUP BY writer
"""

_SENT = r"^\[Producer:[0-9]+\] sent message ([^ ]+)\z"
_RECEIVED = r"^\[Consumer:[0-9]+\] received message ([^ ]+)\z"


def queue_events(log: DataFrame) -> DataFrame:
    """(run_id, seq, sent_stamp, received_stamp) of every line; both stamps are NULL where it is no queue event."""
    text = F.regexp_replace("line", r"^\s+|\s+$", "")
    return log.select(
        "run_id", "seq",
        F.when(text.rlike(_SENT), F.regexp_extract(text, _SENT, 1)).alias("sent_stamp"),
        F.when(text.rlike(_RECEIVED), F.regexp_extract(text, _RECEIVED, 1)).alias("received_stamp"),
    )


def queue_reconciliation(log: DataFrame) -> DataFrame:
    """Per producer stamp: messages the log says were sent, received, and the difference."""
    events = queue_events(log).where(F.col("sent_stamp").isNotNull() | F.col("received_stamp").isNotNull())
    return (
        events.select(
            F.coalesce("sent_stamp", "received_stamp").alias("stamp"),
            F.col("sent_stamp").isNotNull().cast("long").alias("s"),
            F.col("received_stamp").isNotNull().cast("long").alias("r"),
        )
        .groupBy("stamp")
        .agg(F.sum("s").alias("sent"), F.sum("r").alias("received"))
        .select("stamp", "sent", "received", (F.col("sent") - F.col("received")).alias("missing"))
    )


QUEUE_RECONCILIATION_SQL = r"""
WITH t AS (SELECT trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS l FROM shared_log),
e AS (
  SELECT regexp_extract(l, '^\[Producer:[0-9]+\] sent message ([^ ]+)$', 1) AS stamp, 1 AS s, 0 AS r FROM t
   WHERE regexp_full_match(l, '\[Producer:[0-9]+\] sent message [^ ]+')
  UNION ALL
  SELECT regexp_extract(l, '^\[Consumer:[0-9]+\] received message ([^ ]+)$', 1), 0, 1 FROM t
   WHERE regexp_full_match(l, '\[Consumer:[0-9]+\] received message [^ ]+'))
SELECT stamp, sum(s)::BIGINT AS sent, sum(r)::BIGINT AS received, (sum(s) - sum(r))::BIGINT AS missing
FROM e GROUP BY stamp
"""


def queue_backlog_by_run(log: DataFrame, block: int = 1_000_000) -> DataFrame:
    """Per run: messages sent and received, the largest backlog with its first ``seq``, and the final one.

    The backlog at a ``seq`` is what was sent less what was received up to and with it. A run is cut into
    blocks of ``block`` consecutive numbers, each summed up in its own task; only
    one row per block is then put in order, so a run of any length is spread over the cluster.
    """
    steps = queue_events(log).groupBy("run_id", "seq").agg(
        F.count("sent_stamp").alias("sent"), F.count("received_stamp").alias("received"))
    steps = steps.withColumns({"block": F.floor(F.col("seq") / block), "step": F.col("sent") - F.col("received")})
    within = Window.partitionBy("run_id", "block").orderBy("seq")
    # the largest backlog comes first, then the smallest number
    peak = F.max(F.struct("height", (-F.col("seq")).alias("before"))).alias("peak")
    blocks = steps.withColumn("height", F.sum("step").over(within)).groupBy("run_id", "block").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"), peak)
    earlier = Window.partitionBy("run_id").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    start = F.coalesce(F.sum(F.col("sent") - F.col("received")).over(earlier), F.lit(0))
    runs = blocks.withColumn("start", start).groupBy("run_id").agg(
        F.sum("sent").alias("sent"), F.sum("received").alias("received"),
        F.max(F.struct((F.col("start") + F.col("peak.height")).alias("height"), "peak.before")).alias("peak"))
    return runs.select(
        "run_id", "sent", "received", F.greatest("peak.height", F.lit(0)).alias("peak_backlog"),
        F.when(F.col("peak.height") > 0, -F.col("peak.before")).alias("peak_seq"),
        (F.col("sent") - F.col("received")).alias("final_backlog"))


QUEUE_BACKLOG_BY_RUN_SQL = r"""
WITH t AS (SELECT run_id, seq, trim(line, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS l FROM shared_log),
e AS (SELECT run_id, seq, sum(regexp_full_match(l, '\[Producer:[0-9]+\] sent message [^ ]+')::INT)::BIGINT AS s,
             sum(regexp_full_match(l, '\[Consumer:[0-9]+\] received message [^ ]+')::INT)::BIGINT AS r FROM t GROUP BY ALL),
b AS (SELECT *, sum(s - r) OVER (PARTITION BY run_id ORDER BY seq) AS backlog FROM e),
p AS (SELECT run_id, sum(s)::BIGINT AS sent, sum(r)::BIGINT AS received, greatest(max(backlog), 0)::BIGINT AS peak FROM b GROUP BY 1)
SELECT run_id, sent, received, peak AS peak_backlog,
       (SELECT min(seq) FROM b WHERE b.run_id = p.run_id AND b.backlog = p.peak AND p.peak > 0) AS peak_seq,
       sent - received AS final_backlog
FROM p
"""
