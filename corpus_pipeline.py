"""Clean a corpus for language-model training and encode what remains.

Reads ``documents`` (and ``labels`` and ``benchmark`` where a stage needs them) from a
folder. Each stage gets what the one before kept, written as Parquet.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.llm import byte_bpe, contamination, near_duplicates, quality, repeated_lines
from clubledger.session import written


def kept_apart(docs: DataFrame, names: tuple[str, ...], work: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``work(docs)``, where the columns of ``docs`` called ``names`` are out of its way; they come back as ``own_<name>``."""
    return work(docs.withColumnsRenamed({name: f"own_{name}" for name in names if name in docs.columns}))


def own(docs: DataFrame, names: tuple[str, ...]) -> list[Column]:
    """The columns of ``docs`` in a result of ``kept_apart``."""
    return [F.col(f"own_{c}").alias(c) if c in names else F.col(c) for c in docs.columns]


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score above the quality threshold learned from the labels."""
    ranking = quality.learn_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    scored = quality.score_quality(docs.select(F.struct("*").alias("row"), "text"), ranking)
    return scored.where(F.col("score") >= quality.AT_THRESHOLD).select("row.*")


def without_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that others hold as well; ``n_chars`` follows the new text."""
    made = ("n_lines", "n_dropped")
    out = kept_apart(docs, made, repeated_lines.drop_repeated_lines)
    return out.withColumn("n_chars", F.length("text").cast("long")).select(own(docs, made))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, linked from a similarity of 0.8 on."""
    return near_duplicates.keep_one_of_each(docs, percent=80)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no ten words in a row of a benchmark item.

    Shorter items do not count: one of a common word or two would remove most documents.
    """
    made, benchmark = ("n_words", "hits", "items"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    found = kept_apart(docs, made, lambda d: contamination.benchmark_hits(d, benchmark, short_items=False))
    return found.where(F.size("hits") == 0).select(own(docs, made))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their byte-level token ids, and whether these decode to the very text.

    ``ids``, ``n_tokens`` and ``decodes_exactly`` replace columns of the same name.
    """
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    docs = docs.drop("ids", "n_tokens", "decodes_exactly")
    coded = kept_apart(docs, ("decoded",), lambda d: byte_bpe.encode_and_decode(d, ranks))
    return coded.select(
        *own(docs, ("decoded",)), "ids", (F.length("ids") / 4).cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")).alias("decodes_exactly"))


STAGES = [
    ("quality", good_documents),
    ("repeated lines", without_repeated_lines),
    ("near copies", without_near_copies),
    ("benchmarks", without_benchmarks),
    ("byte-level tokens", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the encoded corpus."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
