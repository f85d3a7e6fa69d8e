"""Align the tokens of two tokenizers over the same texts by coalescing their byte ranges."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.words import byte_level_letters
from clubledger.session import written

#: A space after a visible character. No token of either kind reaches from before such a space to behind it.
CUT = re.compile(r"(?<=\S) (?!\Z)")
ALIGNED = "struct<n_a:long,n_b:long,n_groups:long,groups:string,links:array<long>,times:array<int>>"
B_IDS = 1 << 32  # a link is its first id times this, plus its second id


def coalesce(ends_a: np.ndarray, ends_b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Groups and overlaps of two rows of tokens that cover the same bytes, given where each token ends.

    Returns the group of every token of either row, and the overlapping pairs as two lists of places.
    Tokens are sorted by start; a group begins where a start reaches the largest end before it.
    """
    n = len(ends_a)
    ends = np.concatenate([ends_a, ends_b])
    starts = np.concatenate([[0], ends_a[:-1], [0], ends_b[:-1]])
    order = np.lexsort((ends, starts))
    reached = np.maximum.accumulate(ends[order])
    groups = np.empty(len(ends), np.int64)
    groups[order] = np.cumsum(np.concatenate([[0], starts[order][1:] >= reached[:-1]]))
    # a token overlaps the others from the one that ends after its start to the one that starts before its end
    first = np.searchsorted(ends_b, starts[:n], "right")
    sizes = np.searchsorted(starts[n:], ends_a, "left") - first
    places = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    return groups[:n], groups[n:], np.repeat(np.arange(n), sizes), np.repeat(first, sizes) + places


class Aligner(dict):
    """A stretch of text -> (tokens of A, tokens of B, groups, groups as text, links as packed numbers), None if they differ.

    ``a`` is a byte-level tokenizer file and ``b`` a sentencepiece model that puts a space before each
    text. Stretches repeat, so short ones are remembered up to a fixed number.
    """

    def __init__(self, a: str, b: bytes, remember: int = 300_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import sentencepiece
        from tokenizers import Tokenizer

        self.a, self.b, self.remember = Tokenizer.from_str(a), sentencepiece.SentencePieceProcessor(model_proto=b), remember
        self.a.encode_special_tokens = True
        letters = {c: i for i, c in enumerate(byte_level_letters())}
        self.bytes_a = {i: bytes(letters.get(c, 0) for c in t) for t, i in self.a.get_vocab().items()}
        self.bytes_b = [
            bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
            for i, piece in enumerate(map(self.b.id_to_piece, range(self.b.get_piece_size())))]

    def align(self, stretches: list[str]) -> Iterator[tuple | None]:
        """The value of each stretch, with all their tokens coalesced at once."""
        ids_a = [e.ids for e in self.a.encode_batch_fast([" " + s for s in stretches], add_special_tokens=False)]
        ids_b = self.b.encode(stretches, num_threads=1)
        fits = []
        for s, x, y in zip(stretches, ids_a, ids_b):
            data = b" " + s.encode()
            fits.append(data == b"".join([self.bytes_a[i] for i in x]) == b"".join([self.bytes_b[i] for i in y]))
        ids_a, ids_b = ([row for row, fit in zip(ids, fits) if fit] for ids in (ids_a, ids_b))
        flat_a, flat_b = list(chain.from_iterable(ids_a)), list(chain.from_iterable(ids_b))
        if flat_a:
            groups_a, groups_b, at_a, at_b = coalesce(
                np.cumsum([len(self.bytes_a[i]) for i in flat_a]), np.cumsum([len(self.bytes_b[i]) for i in flat_b]))
            links = np.array(flat_a)[at_a] * B_IDS + np.array(flat_b)[at_b]
            ends = np.cumsum(list(map(len, ids_a)))
            link_ends = np.searchsorted(at_a, ends).tolist()
            texts = [f"{','.join(x)}|{','.join(y)}" for x, y in zip(_split(flat_a, groups_a), _split(flat_b, groups_b))]
            group_ends = (groups_a[ends - 1] + 1).tolist()
        group = link = k = 0
        for fit in fits:
            if not fit:
                yield None
                continue
            next_group, next_link = group_ends[k], link_ends[k]
            yield (len(ids_a[k]), len(ids_b[k]), next_group - group, ";".join(texts[group:next_group]),
                   links[link:next_link].tobytes())
            group, link, k = next_group, next_link, k + 1

    def __call__(self, texts: list[str | None]) -> pa.StructArray:
        """The alignment of each text, see ``align_tokens``."""
        cut = [CUT.split(t) if t else [] for t in texts]
        new = list({s for stretches in cut for s in stretches} - self.keys())
        fresh = dict(zip(new, self.align(new)))
        if len(self) < self.remember:
            self.update((s, v) for s, v in fresh.items() if len(s) <= 32)
        rows, links, times = [], [], []
        for stretches in cut:
            found = [self[s] if s in self else fresh[s] for s in stretches]
            if not found or None in found:
                found = []
            a, b, groups, names, packed = zip(*found) if found else ((), (), (), (), ())
            rows.append((sum(a), sum(b), sum(groups), ";".join(names)))
            values, n = np.unique(np.frombuffer(b"".join(packed), np.int64), return_counts=True)
            links.append(values)
            times.append(n)
        offsets = pa.array(np.concatenate([[0], np.cumsum(list(map(len, links)))]), pa.int32())
        lists = [pa.ListArray.from_arrays(offsets, pa.array(np.concatenate([*c, np.empty(0, t)]).astype(t)))
                 for c, t in ((links, np.int64), (times, np.int32))]
        columns = [pa.array([r[i] for r in rows], t) for i, t in enumerate([pa.int64()] * 3 + [pa.string()])]
        return pa.StructArray.from_arrays([*columns, *lists], ["n_a", "n_b", "n_groups", "groups", "links", "times"])


def _split(ids: list[int], groups: np.ndarray) -> Iterator[list[str]]:
    """The decimal ids of each group."""
    names, begin = list(map(str, ids)), 0
    for end in [*(np.flatnonzero(np.diff(groups)) + 1).tolist(), len(ids)]:
        yield names[begin:end]
        begin = end


def align_tokens(docs: DataFrame, a_file: str, b_file: str) -> DataFrame:
    """``docs`` plus how the tokens of each text by two tokenizers correspond.

    ``a_file`` is a byte-level BPE of the tokenizers library, which gets a space before the text;
    ``b_file`` is a sentencepiece model, which adds one itself. Special tokens in a text are plain text.
    New columns, which replace those of the same name: ``n_a`` and ``n_b`` tokens; ``n_groups``,
    the shortest runs in which both cover the same bytes; ``groups``, as ``a1,a2|b1;a3|b2``; ``links``, the distinct
    pairs of ids that overlap somewhere, as A id * 2**32 + B id; ``times``, how often each does.
    A NULL or empty text, and one whose tokens don't give back its bytes, has no tokens.
    """
    with open(a_file, encoding="utf-8") as a, open(b_file, "rb") as b:
        shared = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))
    made: list[Aligner] = []

    def run(texts: pa.Array) -> pa.Array:
        if not made:
            made.append(Aligner(*shared.value))
        parts = [made[0](texts.slice(i, 200).to_pylist()) for i in range(0, len(texts), 200)]
        return pa.concat_arrays(parts) if parts else made[0]([])

    new = ["n_a", "n_b", "n_groups", "groups", "links", "times"]
    names = [c for c in docs.columns if c not in new]
    aligned = docs.select(*names, F.arrow_udf(run, ALIGNED)("text").alias("_aligned"))
    return aligned.select(*names, *(f"_aligned.{c}" for c in new))


def _holders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(link, n): rows that hold each link, added up over some rows."""
    held: list[np.ndarray] = []

    def added_up() -> pa.RecordBatch:
        links, n = np.unique(np.concatenate([*held, np.empty(0, np.int64)]), return_counts=True)
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(links), pa.array(n)], ["link", "n"])

    for batch in batches:
        held.append(batch.column(0).flatten().to_numpy())
        if sum(map(len, held)) > 5_000_000:
            yield added_up()
    yield added_up()


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how many rows of ``aligned`` hold each link, and whether no link of its A id has more."""
    counts = written(aligned.select("links").mapInArrow(_holders, "link long, n long").groupBy("link").agg(
        F.sum("n").alias("n")), "links")
    a_id = F.shiftright("link", 32)
    most = counts.groupBy(a_id.alias("a")).agg(F.max("n").alias("most"))
    return counts.join(most, a_id == F.col("a")).select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def rate_links(aligned: DataFrame, at_once: int = 4_000_000) -> DataFrame:
    """``aligned`` plus ``n_links``, ``n_best`` and ``count_sum``, which rate each row's links by the whole table.

    ``n_best`` counts the overlaps whose pair of ids is the most widespread of its A id, and
    ``count_sum`` adds up how many rows hold the pair of each overlap. ``aligned`` is read once for
    its counts and once for every ``at_once`` different links, which are all that a task holds of them.
    """
    counts = written(link_counts(aligned), "rated-links")
    parts = max(1, -(-counts.count() // at_once))
    rated = aligned.withColumns({"n_best": F.lit(0).cast("long"), "count_sum": F.lit(0).cast("long")})
    for part in range(parts):
        rated = _add_rates(rated if part == 0 else written(rated, "rates"),
                           counts.where(F.pmod(F.xxhash64("link"), F.lit(parts)) == part))
    return rated.withColumn("n_links", F.aggregate("times", F.lit(0).cast("long"), lambda s, x: s + x))


def _add_rates(aligned: DataFrame, counts: DataFrame) -> DataFrame:
    table = counts.toArrow().sort_by("link")
    shared = aligned.sparkSession.sparkContext.broadcast([c.to_numpy() for c in table.columns])

    def run(links: pa.Array, times: pa.Array) -> pa.Array:
        known, n, best = shared.value
        values, weights = links.flatten().to_numpy(), times.flatten().to_numpy()
        at = np.minimum(np.searchsorted(known, values), max(len(known) - 1, 0))
        there = weights * (known[at] == values) if len(known) else weights * 0
        sums = [np.concatenate([[0], np.cumsum(there * c[at] if len(known) else there, dtype=np.int64)]) for c in (best, n)]
        ends = np.concatenate([[0], np.cumsum(links.value_lengths().to_numpy())])
        return pa.StructArray.from_arrays([pa.array(np.diff(s[ends])) for s in sums], ["best", "sum"])

    rates = aligned.withColumn("_rates", F.arrow_udf(run, "struct<best:long,sum:long>")("links", "times"))
    return rates.withColumns({"n_best": F.col("n_best") + F.col("_rates.best"),
                              "count_sum": F.col("count_sum") + F.col("_rates.sum")}).drop("_rates")
