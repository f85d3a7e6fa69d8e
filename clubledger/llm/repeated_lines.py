"""Remove lines that many documents share."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.session import written

SPACE = b" \t\n\v\f\r"
POSTINGS = "key binary, doc_id long"
RESULT = "struct<text:string,n_lines:bigint,n_dropped:bigint>"


def line_keys(text: bytes | None, min_chars: int) -> list[bytes | None]:
    """128-bit hash of each normalised line, or None for a line too short to count.

    Normalised: white space stripped at both ends, A-Z lower-cased.
    """
    keys = []
    for line in (text or b"").split(b"\n"):
        line = line.strip(SPACE).lower()
        size = len(line)  # bytes; a character has one to four of them
        long = size >= min_chars and (size >= 4 * min_chars or len(line.decode()) >= min_chars)
        keys.append(xxhash.xxh3_128_digest(line) if long else None)
    return keys


def _postings(min_chars: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, counts = [], []
            for text in batch.column(1).cast(pa.binary()).to_pylist():
                found = set(line_keys(text, min_chars)) - {None}
                keys += found
                counts.append(len(found))
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(counts)), counts)))
            yield pa.RecordBatch.from_arrays([pa.array(keys, pa.binary()), ids], ["key", "doc_id"])

    return run


def _keep_lines(min_chars: int):
    def run(texts: pa.Array, dropped: pa.Array) -> pa.Array:
        out, lines, gone = [], [], []
        for text, drop in zip(texts.cast(pa.binary()).to_pylist(), dropped.to_pylist()):
            parts = (text or b"").split(b"\n")
            if drop:
                drop = set(drop)
                kept = [p for p, k in zip(parts, line_keys(text, min_chars)) if k not in drop]
            else:
                kept = parts
            out.append(b"\n".join(kept))
            lines.append(len(parts))
            gone.append(len(parts) - len(kept))
        return pa.StructArray.from_arrays(
            [pa.array(out, pa.binary()).cast(pa.string()), pa.array(lines, pa.int64()), pa.array(gone, pa.int64())],
            ["text", "n_lines", "n_dropped"])

    return run


def drop_repeated_lines(docs: DataFrame, min_chars: int = 20, min_documents: int = 3) -> DataFrame:
    """``docs`` with shared lines removed from ``text``, plus ``n_lines`` (before) and ``n_dropped``.

    A line of at least ``min_chars`` characters, compared without surrounding
    white space and without the case of A-Z, that at least ``min_documents``
    distinct documents hold stays only in the one with the largest ``doc_id``.
    The other lines stay in place, joined by line feeds.

    A NULL or empty text is one empty line and comes back as empty text. Rows
    repeating a ``doc_id`` are one document. Rows whose ``doc_id`` is NULL are not
    counted and keep all their lines. Other columns pass through; columns already
    named ``n_lines`` or ``n_dropped`` are replaced.

    Counts are aggregated before the shuffle, and the shared lines are written
    before they are joined back, so a line found in a third of all documents is
    split over many tasks.
    """
    postings = docs.where("doc_id IS NOT NULL").select("doc_id", "text").mapInArrow(_postings(min_chars), POSTINGS)
    shared = (
        postings.groupBy("key").agg(F.count_distinct("doc_id").alias("n"), F.max("doc_id").alias("keeper"))
        .where(F.col("n") >= min_documents).select("key", "keeper")
    )
    shared = written(shared, "repeated-lines")
    drops = (
        postings.join(shared, "key").where("doc_id < keeper")
        .groupBy("doc_id").agg(F.collect_set("key").alias("drop")).withColumnRenamed("doc_id", "id")
    )
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"))
    kept = F.arrow_udf(_keep_lines(min_chars), RESULT)("row.text", "drop")
    out = rows.join(drops, "id", "left").select("row", kept.alias("kept"))
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    return out.select(
        *[F.col("kept.text").alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
        "kept.n_lines", "kept.n_dropped")
