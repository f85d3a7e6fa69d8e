"""Find passages of benchmark items inside documents: Wu-Manber search over words."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from clubledger.llm.words import words_of

SEGMENT_WORDS = 1_000
SPANS = pa.list_(pa.struct([("start", pa.int32()), ("stop", pa.int32())]))
NAMES = pa.list_(pa.string())
RESULT = "struct<n_words:bigint,hits:array<struct<start:int,stop:int>>,items:array<string>>"


class WindowSearch:
    """Finds all occurrences of word windows of one length.

    The last two words (one, for windows of one word) of the current position are
    the block. The shift table says how far the next possible window end is; where
    it says zero, the windows that end in the block are compared word for word.
    """

    def __init__(self, windows: dict[tuple[bytes, ...], set[str]], length: int):
        self.length, self.items = length, windows
        self.block = min(2, length)
        self.far = length - self.block + 1
        self.shift: dict = {}
        self.ending = defaultdict(set)
        for window in windows:
            for end in range(self.block, length + 1):
                block = window[end - self.block:end]
                self.shift[block] = min(self.shift.get(block, self.far), length - end)
            self.ending[window[-self.block:]].add(window)

    def find(self, words: list[bytes]) -> Iterator[tuple[int, tuple[bytes, ...]]]:
        """(start, window) of each occurrence, from left to right."""
        end, size, block = self.length, len(words), self.block
        shift, far = self.shift.get, self.far
        while end <= size:
            last = tuple(words[end - block:end])
            step = shift(last, far)
            if not step:
                window = tuple(words[end - self.length:end])
                if window in self.ending[last]:
                    yield end - self.length, window
                step = 1
            end += step


def searches(segments: list[Row], window: int) -> list[WindowSearch]:
    """One search for each window length: ``window`` words, or all words of a shorter item."""
    by_length: dict = defaultdict(lambda: defaultdict(set))
    for row in segments:
        length = min(window, len(row.words))
        for i in range(len(row.words) - length + 1):
            by_length[length][tuple(map(bytes, row.words[i:i + length]))].add(row.item)
    return [WindowSearch(windows, length) for length, windows in sorted(by_length.items())]


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Overlapping and touching ranges joined, in ascending order."""
    out: list[tuple[int, int]] = []
    for start, stop in sorted(ranges):
        if out and start <= out[-1][1]:
            out[-1] = (out[-1][0], max(stop, out[-1][1]))
        else:
            out.append((start, stop))
    return out


def benchmark_segments(benchmark: DataFrame, window: int) -> DataFrame:
    """(item, words): items cut into overlapping stretches, so that a long item fits many blocks."""
    def run(batches):
        for batch in batches:
            items, parts = [], []
            for item, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                words = words_of(text)
                for i in range(0, max(1, len(words) - window + 1) if words else 0, SEGMENT_WORDS):
                    items.append(item)
                    parts.append(words[i:i + SEGMENT_WORDS + window - 1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(items, pa.string()), pa.array(parts, pa.list_(pa.binary()))], ["item", "words"])

    return benchmark.select(F.col("item_id").cast("string"), "text").mapInArrow(run, "item string, words array<binary>")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 10, block_words: int = 200_000,
                   short_items: bool = True) -> DataFrame:
    """``docs`` plus ``n_words``, ``hits`` (ranges of hit words) and ``items`` (item ids as sorted strings).

    Words are runs of digits, letters and characters beyond ASCII, with A-Z in
    lower case. A window is ``window`` consecutive words of an item, or all words of
    a shorter item (none without ``short_items``); items without words have none. Every
    word inside an occurrence of a window is hit. A NULL text has no words and no hits. Items with a NULL id
    count for hits but are not listed. Rows are independent, so repeated rows give
    repeated results. Columns already named like a result are replaced.

    Only a block of at most about ``block_words`` benchmark words is broadcast at a
    time. A larger benchmark is searched for block by block, all blocks in one
    pass over the documents, with results merged per row.
    """
    segments = benchmark_segments(benchmark, window)
    if not short_items:
        segments = segments.where(F.size("words") >= window)
    total = segments.agg(F.sum(F.size("words"))).first()[0] or 0
    blocks = -(-total // block_words) or 1
    part = F.pmod(F.xxhash64("item", "words"), F.lit(blocks))
    shared = [docs.sparkSession.sparkContext.broadcast(segments.where(part == i).collect()) for i in range(blocks)]
    made: dict[int, list[WindowSearch]] = {}

    def tables(i: int) -> list[WindowSearch]:
        if i not in made:
            made.clear()  # one block's tables in memory at a time
            made[i] = searches(shared[i].value, window)
        return made[i]

    def run(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        ranges: list[list] = [[] for _ in texts]
        items: list[set] = [set() for _ in texts]
        counts = [0] * len(texts)
        for i in range(blocks):
            for row, text in enumerate(texts):
                words = words_of(text)
                counts[row] = len(words)
                for search in tables(i):
                    for start, found in search.find(words):
                        ranges[row].append((start, start + search.length))
                        items[row] |= search.items[found]
        hits = [[{"start": a, "stop": b} for a, b in merged(r)] for r in ranges]
        return pa.StructArray.from_arrays(
            [pa.array(counts, pa.int64()), pa.array(hits, SPANS), pa.array([sorted(i - {None}) for i in items], NAMES)],
            ["n_words", "hits", "items"])

    made_names = ("n_words", "hits", "items")
    names = [c for c in docs.columns if c not in made_names]
    searched = docs.select(*names, F.arrow_udf(run, RESULT)("text").alias("_found"))
    return searched.select(*names, *[f"_found.{c}" for c in made_names])
