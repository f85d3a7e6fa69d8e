"""Raw batches of sales or cash-desk receipts: conforming them to their table's schema and loading them checked.

A batch (one ``lote_id``) is loaded only when none of its lines breaks a
declared rule: required columns present, a real compact date, amounts that
fit decimal(18,2), category names within 100 UTF-16 code units, and an id
(or id plus sale time) that is unique within the batch, new to the target and
new to every earlier accepted batch. What is sound in a refused batch can be
picked out line by line afterwards.

The last rule chains batches: whether batch b is accepted depends on which
earlier batches were. Instead of one job per batch, acceptance is decided in
rounds over the batches that can conflict at all: in each round a batch whose
ids are held by no earlier undecided batch is settled (accepted, or rejected
when an earlier accepted batch holds one of its ids). Batches sharing no id
with another candidate settle in the first round, so the number of rounds is
the length of the longest chain of conflicting batches, not the number of
batches. All rounds work on (batch, key) pairs and per-key minimums; no pair
of batches is ever materialised.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clubledger.functions.columns import parse_compact_datetime, utf16_length
from clubledger.operators.loads import check_domain, check_not_null, check_primary_key, fill_defaults, to_money
from clubledger.session import ensure_checkpoint_dir, written
from clubledger.sources.tables import PAGOS_CAJA, VENTAS, TableSpec

BATCH_IDS = ("lote_id", "fila")
REQUIRED = VENTAS.required  # id, fecha_venta, monto, active, estado
NAME_LIMIT = VENTAS.max_lengths["nombre_categoria"]


def _conformed_columns() -> list:
    return [
        "id",
        parse_compact_datetime("fecha_venta").alias("fecha_venta"),
        to_money(F.col("monto")).alias("monto"),
        to_money(F.col("monto_descuento")).alias("monto_descuento"),
        "vendedor_id", "active", "sede_id", "estado", "categoria_id", "prospecto_id",
        "nombre_categoria", "empresa_id",
    ]


def _receipt_columns() -> list:
    return ["id", "pago_venta_id", "moneda_id", to_money(F.col("monto")).alias("monto"),
            to_money(F.col("monto_descuento")).alias("monto_descuento"), "cotizacion", "active"]


@dataclass(frozen=True)
class BatchKind:
    """Raw lines that become rows of ``table`` by ``convert``; a ``converted`` value that does not fit turns NULL."""

    table: TableSpec
    convert: Callable[[], list]
    converted: tuple[str, ...]


SALES = BatchKind(VENTAS, _conformed_columns, ("fecha_venta", "monto", "monto_descuento"))
RECEIPTS = BatchKind(PAGOS_CAJA, _receipt_columns, ("monto", "monto_descuento"))


def _lines(raw: DataFrame, kind: BatchKind) -> DataFrame:
    """Batch lines as rows of their table, after lote_id, fila and the struct ``raw`` of the values as they came."""
    values = F.struct(*raw.columns).alias("raw")
    return fill_defaults(raw.select(*BATCH_IDS, values, *kind.convert()), kind.table)


def _misfit(column: str) -> Column:
    """Whether a value came but could not be converted."""
    return F.col(f"raw.{column}").isNotNull() & F.col(column).isNull()


def conform_batch(raw: DataFrame) -> DataFrame:
    """Batch lines in the sales schema: dates parsed, money rounded to cents, ``tipo`` defaulted."""
    return fill_defaults(raw.select("lote_id", "fila", *_conformed_columns()), VENTAS)


def null_violations(raw: DataFrame) -> DataFrame:
    """Distinct (lote_id, fila, column_name) where a required sales column is NULL in the raw line."""
    return check_not_null(raw, VENTAS, BATCH_IDS).distinct()


def domain_violations(raw: DataFrame) -> DataFrame:
    """Distinct (lote_id, fila, column_name, bad_value) for values outside their declared domain."""
    return check_domain(
        raw, BATCH_IDS, {"nombre_categoria": NAME_LIMIT},
        money=("monto", "monto_descuento"), compact_dates=("fecha_venta",),
    ).distinct()


def key_violations(raw: DataFrame, existing: DataFrame) -> DataFrame:
    """The whole table as one batch against the existing sales: (id, batch_rows, existing)."""
    return check_primary_key(raw.select("id"), ["id"], existing.select("id"))


def compact_datetime_parse(raw: DataFrame) -> DataFrame:
    return raw.select("lote_id", "fila", F.col("fecha_venta").alias("fecha_text"),
                      parse_compact_datetime("fecha_venta").alias("fecha_venta"))


def _line_failures(lines: DataFrame, existing_keys: DataFrame, key: Sequence[str], kind: BatchKind) -> DataFrame:
    """(lote_id, fila, check, column) failures that depend on the batch alone or on the target."""
    nulls = F.array(*[F.when(F.col(f"raw.{c}").isNull(), F.lit(c)) for c in kind.table.required])
    domain = F.array(
        *[F.when(_misfit(c), F.lit(c)) for c in kind.converted],
        *[F.when(utf16_length(c) > n, F.lit(c)) for c, n in kind.table.max_lengths.items()],
    )
    per_line = lines.select(
        "lote_id", "fila",
        F.explode(F.array_compact(F.concat(
            F.transform(F.array_compact(nulls), lambda c: F.struct(F.lit("not_null").alias("check"), c.alias("column"))),
            F.transform(F.array_compact(domain), lambda c: F.struct(F.lit("domain").alias("check"), c.alias("column"))),
        ))).alias("f"),
    ).select("lote_id", "fila", "f.check", "f.column")

    k = list(key)
    keyed = lines
    for c in k:
        keyed = keyed.where(F.col(c).isNotNull())
    in_batch = keyed.groupBy("lote_id", *k).agg(F.count(F.lit(1)).alias("n"))
    present = existing_keys.join(keyed.select(*k), k, "left_semi").distinct().withColumn("old", F.lit(True))
    dup = (
        keyed.select("lote_id", "fila", *k)
        .join(in_batch, ["lote_id", *k])
        .join(present, k, "left")
        .where((F.col("n") > 1) | F.col("old").isNotNull())
        .select("lote_id", "fila", F.lit("key").alias("check"), F.lit("id").alias("column"))
    )
    return per_line.unionByName(dup)


def _decide(members: DataFrame, candidates: DataFrame) -> DataFrame:
    """Accepted candidate batches in load order, given (lote_id, key) memberships.

    ``members`` holds the distinct keys of every candidate batch. Returns
    (lote_id) of the accepted batches.
    """
    spark = members.sparkSession
    ensure_checkpoint_dir(spark)
    shared = (
        members.groupBy("key").agg(F.count(F.lit(1)).alias("holders")).where(F.col("holders") > 1).select("key")
    )
    links = members.join(shared, "key", "left_semi").checkpoint()
    linked = links.select("lote_id").distinct()
    accepted = candidates.join(linked, "lote_id", "left_anti").select("lote_id")
    if not links.limit(1).count():
        return accepted
    undecided = linked.checkpoint()
    while undecided.limit(1).count():
        live = links.join(undecided, "lote_id", "left_semi")
        won = links.join(accepted, "lote_id", "left_semi")
        first_live = live.groupBy("key").agg(F.min("lote_id").alias("first_live"))
        first_won = won.groupBy("key").agg(F.min("lote_id").alias("first_won"))
        decision = (
            live.join(first_live, "key").join(first_won, "key", "left")
            .groupBy("lote_id")
            .agg(
                F.max(F.coalesce(F.col("first_won") < F.col("lote_id"), F.lit(False))).alias("blocked"),
                F.min(F.col("first_live") == F.col("lote_id")).alias("first_everywhere"),
            )
            .checkpoint()
        )
        newly = decision.where(~F.col("blocked") & F.col("first_everywhere")).select("lote_id")
        settled = decision.where(F.col("blocked") | F.col("first_everywhere")).select("lote_id")
        accepted = accepted.unionByName(newly).checkpoint()
        undecided = undecided.join(settled, "lote_id", "left_anti").checkpoint()
    return accepted


def check_batches(
    raw: DataFrame,
    existing: DataFrame,
    key: Sequence[str] = ("id",),
    kind: BatchKind = SALES,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Check every batch of ``raw`` against itself, ``existing`` and earlier accepted batches.

    Returns ``(status, accepted_rows, violations)``: ``status`` has one row per batch
    (lote_id, accepted, lines, violations), ``accepted_rows`` the conformed
    rows of the accepted batches, ready to append, and ``violations`` one row per
    (lote_id, fila, check, column) that refused a batch. The conformed lines are
    checkpointed first, so the rows written are exactly the rows checked.
    """
    ensure_checkpoint_dir(raw.sparkSession)
    lines = _lines(raw, kind).checkpoint()
    k = list(key)
    existing_keys = existing.select(*k)
    # The failures are few; keeping them saves scanning the target's keys twice.
    failures = _line_failures(lines, existing_keys, k, kind).checkpoint()

    line_counts = lines.groupBy("lote_id").agg(F.count(F.lit(1)).alias("lines"))
    failed = failures.select("lote_id").distinct()
    candidates = line_counts.select("lote_id").join(failed, "lote_id", "left_anti")

    key_struct = F.struct(*[F.col(c) for c in k]).alias("key")
    members = lines.join(candidates, "lote_id", "left_semi").select("lote_id", key_struct).distinct()
    accepted = _decide(members, candidates)

    # Lines whose key an earlier accepted batch already holds.
    first_accepted = (
        lines.join(accepted, "lote_id", "left_semi").select("lote_id", key_struct)
        .groupBy("key").agg(F.min("lote_id").alias("first_acc"))
    )
    later = (
        lines.select("lote_id", "fila", key_struct)
        .join(first_accepted, "key")
        .where(F.col("first_acc") < F.col("lote_id"))
        .select("lote_id", "fila", F.lit("key").alias("check"), F.lit("id").alias("column"))
    )
    all_failures = failures.unionByName(later).distinct()
    violations = all_failures.groupBy("lote_id").agg(F.count(F.lit(1)).alias("violations"))
    status = (
        line_counts.join(violations, "lote_id", "left")
        .join(accepted.withColumn("ok", F.lit(True)), "lote_id", "left")
        .select(
            "lote_id",
            F.coalesce(F.col("ok"), F.lit(False)).alias("accepted"),
            F.col("lines").cast("long"),
            F.coalesce(F.col("violations"), F.lit(0)).cast("long").alias("violations"),
        )
    )
    rows = lines.join(accepted, "lote_id", "left_semi").select(*kind.table.columns)
    return status, rows, all_failures


def checked_load(raw: DataFrame, existing: DataFrame, key: Sequence[str] = ("id",)) -> tuple[DataFrame, DataFrame]:
    """The status of every sale batch and the rows of the accepted ones, as ``check_batches`` gives them."""
    status, rows, _ = check_batches(raw, existing, key)
    return status, rows


def sort_refused_lines(raw: DataFrame, status: DataFrame, existing: DataFrame) -> DataFrame:
    """The sale lines of refused batches, each with ``reasons`` for keeping it out, NULL where it is sound.

    ``status`` says which batches were refused, ``existing`` holds all sales after the accepted ones were loaded. Copies of a
    line (equal lote_id and fila) count once. Reasons, comma-joined: ``null`` (a required value is missing), ``date``,
    ``amount``, ``length`` (a value does not fit) and ``key`` (the id is a sale's already, or on another refused line).
    Returns lote_id, fila, the line as it came as struct ``raw``, the columns of a sale, and the reasons.
    """
    refused = raw.join(status.where(~F.col("accepted")), "lote_id", "left_semi").dropDuplicates(list(BATCH_IDS))
    lines = written(_lines(refused, SALES), "refused-lines")
    ids = lines.where(F.col("id").isNotNull()).select("id")
    repeated = ids.groupBy("id").count().where(F.col("count") > 1).select("id")
    sold = existing.select("id").join(ids, "id", "left_semi")
    # Written, so that a join on an id that very many lines share can be split.
    taken = written(repeated.union(sold).distinct().withColumn("taken", F.lit(True)), "taken-ids")
    reasons = F.array_compact(F.array(
        F.when(reduce(or_, [F.col(f"raw.{c}").isNull() for c in REQUIRED]), F.lit("null")),
        F.when(_misfit("fecha_venta"), F.lit("date")),
        F.when(_misfit("monto") | _misfit("monto_descuento"), F.lit("amount")),
        F.when(utf16_length("nombre_categoria") > NAME_LIMIT, F.lit("length")),
        F.when(F.col("taken"), F.lit("key")),
    ))
    return lines.join(taken, "id", "left").select(
        *BATCH_IDS, "raw", *VENTAS.columns, F.when(F.size(reasons) > 0, F.array_join(reasons, ",")).alias("reasons"))


_FECHA_SQL = """CASE WHEN regexp_full_match(trim(fecha_venta, ' '), '[0-9]{8}( [0-9]{2}:[0-9]{2}:[0-9]{2})?')
     THEN CASE WHEN length(trim(fecha_venta, ' ')) = 8 THEN try_strptime(trim(fecha_venta, ' '), '%Y%m%d')
               ELSE try_strptime(trim(fecha_venta, ' '), '%Y%m%d %H:%M:%S') END END"""

_UTF16_LEN_SQL = "(length(nombre_categoria) + length(regexp_replace(nombre_categoria, '[^\\x{10000}-\\x{10FFFF}]', '', 'g')))"

COMPACT_DATETIME_PARSE_SQL = f"""
SELECT lote_id, fila, fecha_venta AS fecha_text, {_FECHA_SQL} AS fecha_venta FROM ventas_lote
"""

SALES_BATCH_CONFORM_SQL = f"""
SELECT lote_id, fila, id, {_FECHA_SQL} AS fecha_venta,
       TRY_CAST(round(monto, 2) AS DECIMAL(18,2)) AS monto,
       TRY_CAST(round(monto_descuento, 2) AS DECIMAL(18,2)) AS monto_descuento,
       vendedor_id, active, sede_id, estado, categoria_id, prospecto_id, nombre_categoria, empresa_id,
       CAST(NULL AS VARCHAR) AS tipo
FROM ventas_lote
"""

SALES_BATCH_NULL_VIOLATIONS_SQL = """
SELECT DISTINCT lote_id, fila, column_name FROM (
  SELECT lote_id, fila, 'id' AS column_name FROM ventas_lote WHERE id IS NULL
  UNION ALL SELECT lote_id, fila, 'fecha_venta' FROM ventas_lote WHERE fecha_venta IS NULL
  UNION ALL SELECT lote_id, fila, 'monto' FROM ventas_lote WHERE monto IS NULL
  UNION ALL SELECT lote_id, fila, 'active' FROM ventas_lote WHERE active IS NULL
  UNION ALL SELECT lote_id, fila, 'estado' FROM ventas_lote WHERE estado IS NULL)
"""

SALES_BATCH_DOMAIN_VIOLATIONS_SQL = f"""
SELECT DISTINCT lote_id, fila, column_name, bad_value FROM (
  SELECT lote_id, fila, 'nombre_categoria' AS column_name, nombre_categoria AS bad_value FROM ventas_lote
   WHERE nombre_categoria IS NOT NULL AND {_UTF16_LEN_SQL} > 100
  UNION ALL SELECT lote_id, fila, 'monto', CAST(monto AS VARCHAR) FROM ventas_lote
   WHERE monto IS NOT NULL AND abs(round(monto, 2)) >= 10000000000000000
  UNION ALL SELECT lote_id, fila, 'monto_descuento', CAST(monto_descuento AS VARCHAR) FROM ventas_lote
   WHERE monto_descuento IS NOT NULL AND abs(round(monto_descuento, 2)) >= 10000000000000000
  UNION ALL SELECT lote_id, fila, 'fecha_venta', fecha_venta FROM ventas_lote
   WHERE fecha_venta IS NOT NULL AND ({_FECHA_SQL}) IS NULL)
"""

SALES_BATCH_KEY_VIOLATIONS_SQL = """
WITH b AS (SELECT id, count(*) AS batch_rows FROM ventas_lote WHERE id IS NOT NULL GROUP BY id)
SELECT b.id, b.batch_rows, EXISTS (SELECT 1 FROM ventas v WHERE v.id = b.id) AS existing
FROM b WHERE b.batch_rows > 1 OR EXISTS (SELECT 1 FROM ventas v WHERE v.id = b.id)
"""
