"""Exact top-k inner products between vectors, pruned by length."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clubledger.session import written

FOUND = "query_id long, vec_id long, score long"
EXACT = 2.0 ** 53  # floats hold every integer below this
CLASSES = 8  # length classes for each doubling of the length


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """(vec_id, vector, length) with each component x turned into floor(scale * x), packed as floats.

    Vectors that are NULL or hold a NULL or non-finite component are left out.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(scale * np.asarray(v, np.float64)) for v in batch.column(1).to_numpy(zero_copy_only=False)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([r.tobytes() for r in rows], pa.binary()),
                 pa.array([float(np.linalg.norm(r)) for r in rows], pa.float64())], ["vec_id", "vector", "length"])

    usable = ~F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & usable).select(
        "vec_id", "embedding").mapInArrow(run, "vec_id long, vector binary, length double")


def matrix(packed: list[bytes], width: int) -> np.ndarray:
    """Packed vectors as rows, cut or filled with zeros to ``width``."""
    if all(len(v) == 8 * width for v in packed):
        return np.frombuffer(b"".join(packed)).reshape(-1, width)
    rows = (np.frombuffer(v)[:width] for v in packed)
    return np.array([np.pad(r, (0, width - len(r))) for r in rows]).reshape(-1, width)


def products(queries: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """Exact integer inner products, held within 64 bits."""
    if np.abs(queries).max(initial=0) * np.abs(vectors).max(initial=0) * max(queries.shape[1], 1) < EXACT:
        return (queries @ vectors.T).astype(np.int64)
    as_integers = np.vectorize(int, otypes=[object])
    exact = as_integers(queries) @ as_integers(vectors).T
    return np.clip(exact, -2 ** 63, 2 ** 63 - 1).astype(np.int64)


def best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the ``k`` highest scores, ties to the smaller id."""
    if len(scores) > k:
        within = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        within = np.arange(len(scores))
    return within[np.lexsort((ids[within], -scores[within]))[:k]]


def search_bucket(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    """The best ``k`` vectors of one length bucket for each query, among those that reach its threshold.

    A query's threshold divided by its own length and the bucket's largest length
    is the least cosine that a vector of the bucket needs. It bounds the vector's
    component along the query's largest coordinate, and from below the vector's
    length. Whichever leaves fewer vectors decides which are multiplied out.
    """
    packed = bucket["vector"].to_pylist()
    width = max(map(len, packed)) // 8
    vectors, ids = matrix(packed, width), bucket["vec_id"].to_numpy()
    lengths = bucket["length"].to_numpy()
    order = np.argsort(-lengths, kind="stable")
    vectors, ids, lengths = vectors[order], ids[order], lengths[order]
    longest = max(lengths[0], 1e-300)
    asked = matrix(queries["vector"].to_pylist(), width)
    own, floors = queries["vec_id"].to_numpy(), queries["threshold"].to_numpy()
    sizes = np.maximum(queries["length"].to_numpy(), 1e-300)
    out: list[tuple] = []

    def collect(q: int, scores: np.ndarray, among: np.ndarray) -> None:
        fits = (scores >= floors[q]) & (ids[among] != own[q])
        scores, among = scores[fits], among[fits]
        top = best(scores, ids[among], k)
        out.append((np.full(len(top), own[q]), ids[among][top], scores[top]))

    needed = np.clip(floors / sizes / longest - 1e-9, -1, None)  # least cosine; the slack covers rounding
    units = vectors / np.maximum(lengths, 1e-300)[:, None]
    sorted_by: dict[int, np.ndarray] = {}
    plain = []
    for q in np.flatnonzero(needed <= 1):
        cosine = needed[q]
        reach = int(np.searchsorted(-lengths, -floors[q] / sizes[q] * (1 - 1e-9), "right")) if floors[q] > 0 else len(ids)
        if cosine > 0.5:
            f = int(np.abs(asked[q]).argmax())
            along = asked[q, f] / sizes[q]
            spread = np.sqrt(max(0.0, (1 - cosine ** 2) * (1 - along ** 2))) + 1e-9
            # The component of any unit vector at this cosine or nearer; at its peak it reaches 1.
            low = -1.0 if -along >= cosine else along * cosine - spread
            high = 1.0 if along >= cosine else along * cosine + spread
            by = sorted_by.setdefault(f, np.argsort(units[:, f], kind="stable"))
            first, last = np.searchsorted(units[by, f], [low, high + 1e-12])
            if last - first < reach // 4:
                among = by[first:last]
                if len(among):
                    collect(q, products(asked[q:q + 1], vectors[among])[0], among)
                continue
        plain.append((q, reach))
    for i in range(0, len(plain), 256):  # products of some queries at a time, to bound memory
        part = plain[i:i + 256]
        reach = max(r for _, r in part)
        scores = products(asked[[q for q, _ in part]], vectors[:reach])
        for (q, _), row in zip(part, scores):
            collect(q, row, np.arange(reach))
    columns = [np.concatenate(c) if out else np.array([], np.int64) for c in (zip(*out) if out else ([], [], []))]
    return pa.table({n: pa.array(c, pa.int64()) for n, c in zip(("query_id", "vec_id", "score"), columns)})


def top_products(
    vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256,
    bucket_size: int = 16_384, query_block: int = 4_096, seeds: int = 2_048,
) -> DataFrame:
    """(query_id, rank, vec_id, score): for each query the ``k`` vectors with the highest inner products.

    Both tables hold (vec_id, embedding). Components become floor(scale * x) and
    products are exact integers; ties go to the smaller id. Candidates are all
    vectors but those with the query's own id; with fewer than ``k``, all are
    returned. Vectors that are NULL or hold a NULL or non-finite component take no
    part. Vectors of unequal size are compared as if the shorter one ended in zeros.
    Rows repeating a ``vec_id`` are candidates each; as a query the id counts once.

    Vectors are grouped by length, in buckets of about ``bucket_size``; queries in
    blocks of about ``query_block``. The ``seeds`` longest vectors give every query a
    first threshold. A bucket too short for the threshold is skipped. Each other
    pair of bucket and block is one task's work, so memory has a fixed bound.
    """
    found = written(whole_vectors(vectors, scale), "vector-search")
    asked = whole_vectors(queries, scale).dropDuplicates(["vec_id"])
    spark = vectors.sparkSession
    longest = spark.sparkContext.broadcast(
        [tuple(r) for r in found.orderBy(F.desc("length"), "vec_id").limit(seeds).collect()])

    def thresholds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = np.array([r[0] for r in longest.value], np.int64)
        for batch in batches:
            packed = batch.column(1).to_pylist()
            width = max([len(v) // 8 for v in packed] + [len(r[1]) // 8 for r in longest.value], default=0)
            scores = products(matrix(packed, width), matrix([r[1] for r in longest.value], width))
            floors = []
            for own, row in zip(batch.column(0).to_pylist(), scores):
                row = row[ids != own]
                floors.append(float(np.partition(row, len(row) - k)[len(row) - k]) if len(row) >= k else float("-inf"))
            yield batch.append_column("threshold", pa.array(floors, pa.float64()))

    # Lengths are floats, so there are at most some thousand classes, whatever the number of vectors.
    length_class = F.floor(F.log2(F.greatest("length", F.lit(0.5))) * CLASSES).cast("int")
    classes, first = [], 0
    for row in found.groupBy(length_class.alias("c")).count().orderBy("c").collect():
        buckets = -(-row["count"] // bucket_size)
        classes.append((row.c, first, buckets, 2.0 ** ((row.c + 1) / CLASSES)))
        first += buckets
    by_class = spark.createDataFrame(classes, "c int, first long, buckets long, longest double")
    blocks = max(1, -(-asked.count() // query_block))
    per_query = written((
        asked.mapInArrow(thresholds, "vec_id long, vector binary, length double, threshold double")
        .withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int"))
        # a class whose longest vector cannot reach the threshold is left out here
        .join(F.broadcast(by_class), F.col("length") * F.col("longest") * (1 + 1e-9) >= F.col("threshold"))
        .select("c", "first", "buckets", "block", "vec_id", "vector", "length", "threshold")
    ), "vector-search")
    # Vectors go only to the blocks with a query that their length class can serve.
    asking = per_query.groupBy("c").agg(F.collect_set("block").alias("blocks"))
    candidates = (
        found.withColumn("c", length_class).join(F.broadcast(by_class), "c").join(asking, "c")
        .withColumn("bucket", F.col("first") + F.pmod(F.xxhash64("vec_id", "vector"), "buckets"))
        .select("bucket", F.explode("blocks").alias("block"), "vec_id", "vector", "length")
    )
    per_query = per_query.withColumn(
        "bucket", F.explode(F.sequence(F.col("first"), F.col("first") + F.col("buckets") - 1))).select(
        "bucket", "block", "vec_id", "vector", "length", "threshold")

    def pair(asked_here: pa.Table, bucket: pa.Table) -> pa.Table:
        if not asked_here.num_rows or not bucket.num_rows:
            return pa.table({n: pa.array([], pa.int64()) for n in ("query_id", "vec_id", "score")})
        return search_bucket(asked_here, bucket, k)

    near = per_query.groupBy("bucket", "block").cogroup(candidates.groupBy("bucket", "block")).applyInArrow(pair, FOUND)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
