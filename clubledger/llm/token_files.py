"""Token ids in compressed files that can be read from any position: Re-Pair grammars per block."""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clubledger.llm.words import byte_level_letters

BLOCK = {
    "shard": pa.int64(), "start": pa.int64(), "n_tokens": pa.int64(), "doc_ids": pa.list_(pa.int64()),
    "begins": pa.list_(pa.int64()), "symbols": pa.binary(), "rules": pa.binary(), "lengths": pa.binary()}
DOCUMENTS = "shard long, doc_id long, start long, n_tokens long, ids binary"
TEXT_BYTES = 1 << 23  # about as much text is split into words at once
FIRST_RULE = 1 << 20  # symbols from here on stand for rules; token ids are below
#: Stretches whose letters the tokenizer takes as they are once in lower case, and the pieces that it splits them into.
PLAIN = re.compile("[!-~\u00c0-\u00ff]*").fullmatch
PIECES = re.compile("'s|'t|'re|'ve|'m|'ll|'d|[a-z\u00df-\u00f6\u00f8-\u00ff]+|[0-9]|[^a-z0-9\u00df-\u00f6\u00f8-\u00ff]+").findall
MARKS = re.compile("[\u0300-\u036f]").search
DOC_END = FIRST_RULE - 1  # stands for the end id after a document, which its text may hold as well


def pair_bins(firsts: np.ndarray, seconds: np.ndarray) -> np.ndarray:
    """One of 2 ** 18 bins for each pair of symbols."""
    return (firsts * np.uint32(0x9E3779B1) + seconds * np.uint32(0x85EBCA77) >> np.uint32(14)).astype(np.intp)


def compress(ids: np.ndarray, least: int = 16) -> tuple[np.ndarray, np.ndarray]:
    """Re-Pair: (symbols, rules). Rule i, a pair of earlier symbols, is what symbol FIRST_RULE + i stands for.

    Each round replaces the most frequent pair and those about a quarter as
    frequent, overlapping ones from left to right, until no pair occurs ``least`` times.
    No pair holds the end of a document, so each document begins at a symbol.
    """
    symbols, rules = ids.astype(np.uint32), []
    while len(symbols) > 1:
        # pairs are counted in rough bins first, and exactly only in the full ones
        bins = pair_bins(symbols[:-1], symbols[1:])
        ends = np.flatnonzero(symbols == DOC_END)
        bins[ends[ends < len(bins)]] = bins[ends[ends > 0] - 1] = 1 << 18
        sizes = np.bincount(bins, minlength=(1 << 18) + 1)
        sizes[-1] = 0
        enough = max(least, int(sizes.max()) // 4)
        while True:
            likely = np.flatnonzero((sizes >= enough).take(bins))
            pairs = symbols[likely].astype(np.uint64) << np.uint64(32) | symbols[likely + 1]
            found, counts = np.unique(pairs, return_counts=True)
            chosen = found[counts >= enough]
            if len(chosen) or enough == least:
                break
            enough = max(least, enough // 4)
        if not len(chosen):
            break
        # each chosen pair is found by its bin; of several in one bin, the others wait for the next round
        homes = pair_bins((chosen >> np.uint64(32)).astype(np.uint32), chosen.astype(np.uint32))
        order = np.arange(len(chosen))
        places = np.zeros(len(sizes), np.intp)
        places[homes] = order
        chosen = chosen[alone := places[homes] == order]
        places[homes[alone]] = order[:len(chosen)]
        at = places.take(bins.take(likely))
        same = chosen.take(at) == pairs
        hits, at = likely[same], at[same]
        starts_run = np.diff(hits, prepend=-2) > 1
        run_start = hits[np.maximum.accumulate(np.where(starts_run, np.arange(len(hits)), 0))]
        first = (hits - run_start) % 2 == 0
        symbols[hits[first]] = FIRST_RULE + len(rules) + at[first]
        kept = np.ones(len(symbols), bool)
        kept[hits[first] + 1] = False
        symbols = symbols[kept]
        rules += [(int(p >> np.uint64(32)), int(p & np.uint64(0xFFFFFFFF))) for p in chosen]
    return symbols.astype("<u4"), np.array(rules, "<u4").reshape(-1, 2)


def expansion_lengths(rules: np.ndarray) -> np.ndarray:
    """Number of tokens that each rule stands for."""
    lengths: list[int] = []
    for pair in rules.tolist():
        lengths.append(sum(lengths[s - FIRST_RULE] if s >= FIRST_RULE else 1 for s in pair))
    return np.array(lengths, "<u4")


def expand(symbols: np.ndarray, rules: np.ndarray) -> np.ndarray:
    """The token ids that symbols stand for."""
    at = np.flatnonzero(symbols >= FIRST_RULE)
    places = np.zeros(len(rules), np.intp)
    places[symbols[at] - FIRST_RULE] = 1
    used = np.flatnonzero(places)
    # every rule in use is expanded once, and then copied to where it stands
    table, owners = (used + FIRST_RULE).astype(np.uint32), np.arange(len(used))
    while len(inner := np.flatnonzero(table >= FIRST_RULE)):
        pairs = rules[table[inner] - FIRST_RULE]
        sizes = np.ones(len(table), np.int64)
        sizes[inner] = 2
        firsts = (np.cumsum(sizes) - sizes)[inner]
        table, owners = np.repeat(table, sizes), np.repeat(owners, sizes)
        table[firsts], table[firsts + 1] = pairs[:, 0], pairs[:, 1]
    lengths = np.bincount(owners, minlength=len(used))
    places[used] = np.arange(len(used))
    which = places[symbols[at] - FIRST_RULE]
    sizes, sources = np.ones(len(symbols), np.int64), len(table) + np.arange(len(symbols))
    sizes[at], sources[at] = lengths[which], (np.cumsum(lengths) - lengths)[which]
    sources -= np.cumsum(sizes) - sizes
    return np.concatenate([table, symbols.astype(np.uint32)])[np.repeat(sources, sizes) + np.arange(sizes.sum())]


def read_range(symbols: np.ndarray, rules: np.ndarray, lengths: np.ndarray, start: int, stop: int) -> np.ndarray:
    """Tokens ``start`` to ``stop`` of a block, decoding only the symbols that hold them."""
    sizes = np.ones(len(symbols), np.int64)
    is_rule = symbols >= FIRST_RULE
    sizes[is_rule] = lengths[symbols[is_rule] - FIRST_RULE]
    ends = np.cumsum(sizes)
    first, last = np.searchsorted(ends, start, "right"), np.searchsorted(ends, stop, "left")
    skipped = ends[first - 1] if first else 0
    return expand(symbols[first:last + 1], rules)[start - skipped:stop - skipped]


class PieceMemo:
    """Encodes texts, remembering the ids of every piece met: a stretch of letters, a digit or a run of marks.

    For tokenizers that drop white space and capitals and split words from digits and marks: no token
    reaches across space, so a text's ids are those of its stretches between spaces and line feeds, and each
    stretch has those of its pieces. Frequent pieces come early and are remembered. The library's own model encodes each new piece.
    Texts that may hold the string of an added token, which has an id of its own, are encoded whole.
    """

    def __init__(self, tokenizer_json: str, remember: int = 600_000):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.added = [t.content.encode().lower().decode() for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.remember, self.pieces = remember, {}
        self.model, self.letters = self.tokenizer.model, dict(enumerate(byte_level_letters()))

    def _piece(self, piece: str) -> bytes:
        mapped = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        ids = array("I", [t.id for t in self.model.tokenize(mapped)]).tobytes()
        if len(self.pieces) < self.remember:
            self.pieces[piece] = ids
        return ids

    def _stretches(self, stretches: list[str]) -> list[bytes]:
        """The ids of each of some different stretches."""
        known = self.pieces.get
        found, other = list(map(known, stretches)), []  # most stretches are a single piece
        for i, ids in enumerate(found):
            if ids is None:
                if PLAIN(stretch := stretches[i]):
                    found[i] = b"".join([known(p) or self._piece(p) for p in PIECES(stretch.lower())])
                else:
                    other.append(i)
        encoded = self.tokenizer.encode_batch_fast([stretches[i] for i in other], add_special_tokens=False)
        for i, e in zip(other, encoded):
            found[i] = np.array(e.ids, "<u4").tobytes()
        return found

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Ids of each text as little-endian 32-bit integers, and DOC_END."""
        last = np.array([DOC_END], "<u4").tobytes()
        # A-Z in lower case, as the tokenizer puts them, so that fewer stretches differ
        lower = [(t or "").encode().lower().decode() for t in texts]
        whole = {i: np.array(self.tokenizer.encode(texts[i], add_special_tokens=False).ids, "<u4").tobytes()
                 for i, t in enumerate(lower) if any(a in t for a in self.added)}
        # a capital and an accent after it may stay two characters where the small letter joins with the accent
        lines = ["" if i in whole else (t if t.isascii() or not MARKS(t) else texts[i]).replace("\n", " ")
                 for i, t in enumerate(lower)]
        words = pc.split_pattern(pa.array(lines, pa.large_string()), " ")
        different = words.values.dictionary_encode()
        ids = pa.array(self._stretches(different.dictionary.to_numpy(zero_copy_only=False).tolist()), pa.large_binary()).take(different.indices)
        ends = np.frombuffer(ids.buffers()[1], np.int64)[words.offsets.to_numpy()].tolist()
        joined = memoryview(ids.buffers()[2] or b"")
        return [(whole.get(i) or joined[a:b].tobytes()) + last for i, (a, b) in enumerate(zip(ends, ends[1:]))]


def kept_memo(shared: dict) -> PieceMemo:
    """The memo of a broadcast tokenizer. A Python worker keeps a broadcast value, and so the memo, from one task to the next."""
    if "memo" not in shared:
        shared["memo"] = PieceMemo(shared["json"])
    return shared["memo"]


def write_token_files(docs: DataFrame, tokenizer_file: str, path: str, block_tokens: int = 1_000_000) -> None:
    """Tokenize every text of ``docs`` and write the ids to the new folder ``path`` in ascending ``doc_id`` order.

    A NULL text counts as empty. Rows with a NULL ``doc_id`` come first; rows repeating
    one follow each other by text. Other columns are ignored.

    Shards hold consecutive documents. Within a shard, every row of the files is a
    block of whole documents with about ``block_tokens`` tokens: its grammar, the
    symbols left, where each document begins among them, and the length of every
    rule's expansion, from which any token's place follows without decoding the rest.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer = docs.sparkSession.sparkContext.broadcast({"json": f.read()})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        memo, shard, start = kept_memo(tokenizer.value), TaskContext.get().partitionId(), 0
        doc_ids: list = []
        parts: list[bytes] = []

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(parts), "<u4")
            symbols, rules = compress(ids)
            begins = np.concatenate([[0], np.flatnonzero(symbols == DOC_END)[:-1] + 1])
            row = [shard, start, len(ids), doc_ids, begins, symbols.tobytes(), rules.tobytes(),
                   expansion_lengths(rules).tobytes()]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, BLOCK.values())], list(BLOCK))

        size = 0
        for batch in batches:
            read = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0), dtype=np.int64)
            stops = np.flatnonzero(np.diff(read // TEXT_BYTES, append=-1)) + 1
            for i, stop in zip([0, *stops], stops):
                some = batch.slice(i, stop - i)
                for doc_id, ids in zip(some.column(0).to_pylist(), memo.encode(some.column(1).to_pylist())):
                    doc_ids.append(doc_id)
                    parts.append(ids)
                    size += len(ids) // 4
                    if size >= block_tokens:
                        yield block()
                        start, size = start + size, 0
                        doc_ids.clear()
                        parts.clear()
        if parts:
            yield block()

    schema = ("shard long, start long, n_tokens long, doc_ids array<long>, begins array<long>, "
              "symbols binary, rules binary, lengths binary")
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, schema).write.parquet(path)


def read_token_files(spark: SparkSession, path: str, end: int = 2) -> DataFrame:
    """(doc_id, start, n_tokens, ids) of every document in the files under ``path``.

    ``ids`` are little-endian unsigned 32-bit integers and finish with the id ``end``;
    ``start`` counts the ids of all documents before.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                ids = expand(np.frombuffer(row["symbols"], "<u4"), np.frombuffer(row["rules"], "<u4").reshape(-1, 2))
                stops = np.flatnonzero(ids == DOC_END) + 1
                starts = np.concatenate([[0], stops[:-1]])
                ids = np.where(ids == DOC_END, end, ids).astype("<u4")
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(stops), row["shard"])), pa.array(row["doc_ids"], pa.int64()),
                     pa.array(row["start"] + starts), pa.array(stops - starts),
                     pa.array([ids[a:b].tobytes() for a, b in zip(starts, stops)], pa.binary())],
                    ["shard", "doc_id", "start", "n_tokens", "ids"])

    # One row per shard, which is one per writing task: small enough to sum in one place and to broadcast.
    files = spark.read.parquet(path)
    before = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = files.groupBy("shard").agg(F.sum("n_tokens").alias("n")).select(
        "shard", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    return files.select(*BLOCK).mapInArrow(run, DOCUMENTS).join(F.broadcast(shards), "shard").select(
        "doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids")
