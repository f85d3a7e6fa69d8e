"""Find documents that say nearly the same: MinHash signatures, an inverted join, exact confirmation."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.operators.components import component_labels
from clubledger.session import written

COORDINATES = 64  # size of a signature
POSTED = 8  # coordinates under which a document is posted; a pair at 0.85 misses all of them once in four million, at 0.80 once in 400,000
MISSED = 1 / 200_000  # share of the pairs just similar enough that may match in too few coordinates
BLOCK_ROWS = 1_000  # signatures compared in one group
BLOCK_SHINGLES = 1_000_000  # shingles compared in one group
BROADCAST_ROWS = 500_000  # of about 80 bytes

_RANDOM = np.random.default_rng(20240229)
_FACTORS = _RANDOM.integers(0, 2 ** 31, COORDINATES, np.uint32) * np.uint32(2) + np.uint32(1)
_SHIFTS = _RANDOM.integers(0, 2 ** 32, COORDINATES, np.uint32)
_BASE = 0x9E3779B97F4A7C15
FINGERPRINT = "doc_id long, text_key long, n_shingles long, same binary, signature binary"


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes over the whole word."""
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    h = (h ^ (h >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


class ShingleHasher:
    """Hashes all runs of ``size`` words of a text at once, from running sums over its bytes."""

    def __init__(self, size: int = 5, stretch: int = 1 << 16):
        self.size, self.stretch = size, stretch
        self.powers = self.inverses = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n >= len(self.powers):
            n = max(n + 1, 2 * len(self.powers))
            self.powers, self.inverses = (
                np.cumprod(np.where(np.arange(n) > 0, np.uint64(base), np.uint64(1)), dtype=np.uint64)
                for base in (_BASE, pow(_BASE, -1, 1 << 64)))

    def __call__(self, text: bytes | None) -> np.ndarray:
        """The distinct hashes, ascending. A text of fewer words has one shingle, one without words none."""
        words = (text or b"").lower().split()
        parts = []
        for i in range(0, max(1, len(words) - self.size + 1) if words else 0, self.stretch):
            line = np.frombuffer(b" ".join(words[i:i + self.stretch + self.size - 1]), np.uint8)
            self._grow(len(line))
            sums = np.zeros(len(line) + 1, np.uint64)
            np.cumsum((line + np.uint64(1)) * self.powers[:len(line)], out=sums[1:])
            gaps = np.flatnonzero(line == 32)
            starts = np.concatenate([[0], gaps + 1])
            ends = np.concatenate([gaps, [len(line)]])
            last = min(self.size, len(starts)) - 1
            starts, ends = starts[:len(starts) - last], ends[last:]
            parts.append(mixed((sums[ends] - sums[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64)))
        return np.unique(np.concatenate(parts)) if parts else np.empty(0, np.uint64)


def signature(shingles: np.ndarray) -> np.ndarray:
    """For each coordinate the smallest value that its function gives any shingle."""
    low = (shingles & np.uint64(0xFFFFFFFF)).astype(np.uint32)
    best = np.full(COORDINATES, 2 ** 32 - 1, np.uint32)
    for i in range(0, len(low), 4096):
        np.minimum(best, (low[i:i + 4096, None] * _FACTORS + _SHIFTS).min(axis=0), out=best)
    return best


def least_matches(percent: int) -> int:
    """Coordinates that a pair must share to be compared in full: 40 for 85 percent, 36 for 80."""
    p, n, fewer = percent / 100, 0, 0.0
    while n < COORDINATES:
        fewer += math.comb(COORDINATES, n) * p ** n * (1 - p) ** (COORDINATES - n)
        if fewer > MISSED:
            break
        n += 1
    return n


def _fingerprints(words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            sizes, same, signatures = [], [], []
            for text in batch.column(2).cast(pa.binary()).to_pylist():
                shingles = hasher(text)
                sizes.append(len(shingles))
                same.append(xxhash.xxh3_128_digest(shingles.tobytes()))
                signatures.append(signature(shingles).tobytes() if len(shingles) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(sizes, pa.int64()), pa.array(same, pa.binary()),
                 pa.array(signatures, pa.binary())], ["doc_id", "text_key", "n_shingles", "same", "signature"])

    return run


def _postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each signature under each of its posted coordinates with the value there."""
    for batch in batches:
        n = batch.num_rows
        if n:
            values = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint32).reshape(n, -1)[:, :POSTED]
            lists = values.astype(np.int64) * POSTED + np.arange(POSTED)
            rows = pa.array(np.repeat(np.arange(n), POSTED))
            yield pa.RecordBatch.from_arrays(
                [pa.array(lists.ravel()), batch.column(0).take(rows), batch.column(1).take(rows)],
                ["list", "rep", "signature"])


def in_blocks(rows: DataFrame, key: str, member: str, weight: F.Column, most: int) -> DataFrame:
    """``rows`` plus ``i`` and ``j``, so that groups of (key, i, j) are bounded and hold every pair of a key.

    A key whose weights add up to more than ``most`` is dealt into blocks by
    ``member``; each row goes to the groups of its block with every other block.
    """
    large = rows.groupBy(key).agg(F.sum(weight).alias("w")).where(F.col("w") > most)
    large = written(large.select(key, F.ceil(F.col("w") / most).cast("int").alias("blocks")), "blocks")
    own = F.pmod(F.xxhash64(member), "blocks").cast("int")
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: x != own)
    pairs = F.transform(others, lambda x: F.struct(F.least(own, x).alias("i"), F.greatest(own, x).alias("j")))
    alone = F.array(F.struct(F.lit(0).alias("i"), F.lit(0).alias("j")))
    dealt = rows.join(large, key, "left").withColumn(
        "pair", F.explode(F.when(F.col("blocks").isNull(), alone).otherwise(pairs)))
    return dealt.select(*rows.columns, "pair.i", "pair.j")


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows with equal first three columns (long, int, int), which follow each other, where there are two or more."""
    open_run: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.column_stack([batch.column(c).to_numpy() for c in range(3)])
        bounds = np.concatenate([[0], np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1, [len(keys)]])
        wide = np.diff(bounds) > 1
        wide[[0, -1]] = True  # these may go on in another batch
        for r in np.flatnonzero(wide):
            key = tuple(keys[bounds[r]])
            if key != last:
                if sum(b.num_rows for b in open_run) > 1:
                    yield pa.Table.from_batches(open_run)
                open_run, last = [], key
            open_run.append(batch.slice(bounds[r], bounds[r + 1] - bounds[r]))
    if sum(b.num_rows for b in open_run) > 1:
        yield pa.Table.from_batches(open_run)


def spanning_links(n: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> list[tuple[int, int]]:
    """Links that connect what all links among ``n`` rows connect.

    ``linked(i, rest)`` tells which of ``rest`` row i is linked with. Rows that are
    reached leave the rest, so a group of near copies takes few comparisons.
    """
    out, rest = [], np.arange(n)
    while len(rest) > 1:
        reached, rest = [int(rest[0])], rest[1:]
        while reached and len(rest):
            i = reached.pop()
            hits = linked(i, rest)
            out += [(i, int(j)) for j in rest[hits]]
            reached += rest[hits].tolist()
            rest = rest[~hits]
    return out


def _links(ids: np.ndarray, pairs: list[tuple[int, int]]) -> pa.RecordBatch:
    at = np.array(pairs, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(ids[at[:, 0]]), pa.array(ids[at[:, 1]])], ["a", "b"])


def _candidate_links(matches: int):
    """Pairs posted in one list whose signatures match in at least ``matches`` coordinates.

    A pair that shares an earlier posted coordinate is connected in that list, and
    skipped here.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            n = group.num_rows
            values = np.frombuffer(b"".join(group["signature"].to_pylist()), np.uint32).reshape(n, -1)
            pairs = spanning_links(n, lambda i, rest: (values[rest] == values[i]).sum(axis=1) >= matches)
            at = group["list"][0].as_py() % POSTED
            pairs = [(i, j) for i, j in pairs if not (values[i, :at] == values[j, :at]).any()]
            if pairs:
                yield _links(group["rep"].to_numpy(), pairs)

    return run


def _shingle_sets(words: int):
    """The full shingle set of each class, from the rows whose set is the one that the class stands for."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = ShingleHasher(words)
        for batch in batches:
            sets = [hasher(t) for t in batch.column(2).cast(pa.binary()).to_pylist()]
            keep = [i for i, (s, same) in enumerate(zip(sets, batch.column(3).to_pylist()))
                    if xxhash.xxh3_128_digest(s.tobytes()) == same]
            rows = pa.array(keep, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(rows), batch.column(1).take(rows), pa.array([sets[i].tobytes() for i in keep], pa.binary())],
                ["candidate", "rep", "shingles"])

    return run


def _confirmed_links(percent: int):
    """Links between sets of a group whose intersection is at least ``percent`` of their union."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group in _runs(batches):
            packed = group["shingles"].to_pylist()
            sizes = np.array([len(p) // 8 for p in packed])
            _, names = np.unique(np.frombuffer(b"".join(packed), np.uint64), return_inverse=True)
            begins = np.concatenate([[0], np.cumsum(sizes)])
            owners = np.repeat(np.arange(len(sizes)), sizes)[np.argsort(names, kind="stable")]
            ends = np.cumsum(np.bincount(names))
            starts = np.concatenate([[0], ends[:-1]])

            def linked(i: int, rest: np.ndarray) -> np.ndarray:
                own = names[begins[i]:begins[i + 1]]
                holders = np.concatenate([owners[a:b] for a, b in zip(starts[own], ends[own])])
                both = np.bincount(holders, minlength=len(sizes))[rest]
                return 100 * both >= percent * (sizes[i] + sizes[rest] - both)

            pairs = spanning_links(len(sizes), linked)
            if pairs:
                yield _links(group["rep"].to_numpy(), pairs)

    return run


def _text_key() -> F.Column:
    return F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_key")


def near_duplicate_groups(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """(doc_id, text_key, n_shingles, component_id) of every row of ``docs``: documents linked by near copies, transitively.

    A text's set is its distinct runs of ``words`` words (white-space separated,
    A-Z lower-cased), or its whole word sequence if shorter. Two documents are
    linked if their sets' intersection is at least ``percent`` (80 or more) of the
    union. ``component_id`` is the smallest ``doc_id`` that links reach. A NULL, empty
    or blank text has no shingles and is linked with nothing. Rows repeating a
    ``doc_id`` are compared by their own texts; ``text_key``, a hash, tells them apart. Rows with a NULL ``doc_id`` take no
    part and get a NULL component. Other columns are ignored.

    Equal sets are one class from the start. Classes are posted under the first
    coordinates of their MinHash signatures; within a posting list the other
    coordinates are counted directly, and pairs with enough matches become
    candidates. Groups of candidates are then compared on their full sets. Large
    lists and groups are dealt into blocks, and only links that connect something
    new leave a task, so thousands of near copies never become all their pairs.
    """
    prints = written(docs.select("doc_id", _text_key(), "text").mapInArrow(_fingerprints(words), FINGERPRINT), "near-duplicates")
    classes = written(
        prints.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy("same").agg(
            F.min("doc_id").alias("rep"), F.first("n_shingles").alias("n_shingles"), F.first("signature").alias("signature")),
        "near-duplicates")

    def grouped(rows: DataFrame, key: str, payload: str) -> DataFrame:
        return rows.repartition(key, "i", "j").sortWithinPartitions(key, "i", "j").select(key, "i", "j", "rep", payload)

    posted = classes.select("rep", "signature").mapInArrow(_postings, "list long, rep long, signature binary")
    posted = in_blocks(posted, "list", "rep", F.lit(1), BLOCK_ROWS)
    candidates = component_labels(grouped(posted, "list", "signature").mapInArrow(
        _candidate_links(least_matches(percent)), "a long, b long"))
    candidates = candidates.union(candidates.select("component", "component").distinct())
    # Two classes may share a smallest id if rows repeat it, so the set's own key tells them apart.
    members = written(candidates.join(classes, candidates["id"] == classes["rep"]).select(
        F.col("component").alias("candidate"), "rep", "n_shingles", "same"), "near-duplicates")
    # Few members are sent to the texts. Beyond that size, texts and members meet in a shuffle.
    few = members.count() <= BROADCAST_ROWS
    texts = docs.select("doc_id", "text").join(F.broadcast(members) if few else members, F.col("doc_id") == F.col("rep"))
    sets = written(texts.select("candidate", "rep", "text", "same").mapInArrow(
        _shingle_sets(words), "candidate long, rep long, shingles binary"), "near-duplicates")
    sets = in_blocks(sets, "candidate", "rep", F.length("shingles") / 8, BLOCK_SHINGLES)
    links = grouped(sets, "candidate", "shingles").mapInArrow(_confirmed_links(percent), "a long, b long")
    labels = component_labels(links)
    components = written(
        classes.join(labels, classes["rep"] == labels["id"], "left")
        .select("same", F.coalesce("component", "rep").alias("component_id")), "near-duplicates")
    return prints.join(components, "same", "left").select(
        "doc_id", "text_key", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame, percent: int = 85, words: int = 5) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest ``doc_id``.

    Documents without words and rows with a NULL ``doc_id`` stay. Of rows that repeat
    both id and text, one stays. All columns pass through.
    """
    kept = near_duplicate_groups(docs, percent, words).where("doc_id = component_id")
    kept = kept.select(F.col("doc_id").alias("id"), F.col("text_key").alias("key")).distinct()
    rows = docs.select(F.struct("*").alias("row"), F.col("doc_id").alias("id"), _text_key())
    same = (rows["id"] == kept["id"]) & (rows["text_key"] == kept["key"])
    one_each = rows.join(kept, same, "left_semi").dropDuplicates(["id", "text_key"])
    return one_each.union(rows.where("id IS NULL")).select("row.*")
