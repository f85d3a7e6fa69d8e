"""Jobs over the training-data tables of a folder, with production parameters.

Each takes a session and the folder that holds ``<table>.parquet``. Results carry
ids, counts and digests instead of texts.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clubledger.llm import (
    alignment,
    byte_bpe,
    chat_format,
    contamination,
    language,
    near_duplicates,
    personal_data,
    quality,
    repeated_lines,
    token_files,
    toxicity,
    vector_search,
)
from clubledger.session import new_work_dir, written


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def fold(folds: int) -> F.Column:
    """The part of the documents that a row belongs to, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds


def _scored(scored: DataFrame, held_out: F.Column, threshold: float) -> DataFrame:
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels of four fifths of the ids."""
    docs = table(spark, data_dir, "documents")
    scorer = toxicity.learn_toxicity(docs, table(spark, data_dir, "labels").where(fold(5) != 0))
    return _scored(toxicity.score_toxicity(docs.select("doc_id", "text"), scorer), fold(5) == 0, 0.5)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """How good each document is, learned from the labels of three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    ranking = quality.learn_quality(docs, table(spark, data_dir, "labels").where(fold(4) != 2))
    return _scored(quality.score_quality(docs.select("doc_id", "text"), ranking), fold(4) == 2, quality.AT_THRESHOLD)


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document holds personal data, as counts and ``kind:start:end`` lists."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))

    def count(kind: str) -> F.Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans: str) -> F.Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    return found.select("doc_id", *map(count, personal_data.BASE), F.sha2(listed("base"), 256).alias("base_sha256"),
                        listed("spans").alias("spans"))


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to, and whether it is the one to keep."""
    return near_duplicates.near_duplicate_groups(table(spark, data_dir, "documents")).drop("text_key").withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of each document other documents share, and a digest of what stays."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return repeated_lines.drop_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five vectors with the highest inner product for every fiftieth vector."""
    vectors = table(spark, data_dir, "embeddings")
    return vector_search.top_products(vectors, vectors.where("vec_id % 50 = 0"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which words of each document repeat a benchmark, and which items they come from."""
    found = contamination.benchmark_hits(
        table(spark, data_dir, "documents").select("doc_id", "text"), table(spark, data_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0), lambda n, hit: n + hit["stop"] - hit["start"]).cast("long")
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def token_file_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Write the ids of all documents to compressed token files, and say where each document lies in them."""
    path = new_work_dir(spark, "token-files")
    tokenizer = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    token_files.write_token_files(table(spark, data_dir, "documents"), tokenizer, path)
    return token_files.read_token_files(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def byte_bpe_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Digests of each document's byte-level token ids and of the text decoded from them."""
    ranks = os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    coded = byte_bpe.encode_and_decode(table(spark, data_dir, "documents").select("doc_id", "text"), ranks)
    return coded.select("doc_id", (F.length("ids") / 4).cast("long").alias("n_tokens"),
                        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer correspond in each document, and how usual that is."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    aligned = alignment.align_tokens(table(spark, data_dir, "documents").select("doc_id", "text"),
                                     os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    kept = written(aligned.select("doc_id", "n_a", "n_b", "n_groups", "links", "times", digest.alias("groups_sha256")), "aligned")
    return alignment.rate_links(kept).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of each document, learned from those of three quarters of the ids."""
    docs = table(spark, data_dir, "documents")
    trees = language.learn_languages(docs.where(fold(4) != 2))
    return language.name_languages(docs.select("doc_id", "text"), trees).select(
        "doc_id", (fold(4) == 2).alias("held_out"), "lang_pred", "score")
