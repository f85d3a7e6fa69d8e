"""Name the language of a text by prediction by partial matching: the language whose contexts code it shortest wins."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ORDER = 4  # longest context, in bytes
STRETCH = 1 << 16  # bytes scored at once
UNKNOWN = "und"
PAD = b" " * ORDER  # stands before each text, so that every byte has a full context


def tagged(text: np.ndarray, length: int) -> np.ndarray:
    """Grams of ``length`` bytes as numbers that differ from those of every other length."""
    return text | np.uint64(length + 1 << 8 * length)


def grams(data: bytes, length: int) -> np.ndarray:
    """The last ``length`` bytes up to each position after the padding."""
    line = np.frombuffer(data, np.uint8).astype(np.uint64)
    text = np.zeros(len(line) - ORDER, np.uint64)
    for i in range(ORDER - length + 1, ORDER + 1):
        text = text << np.uint64(8) | line[i:i + len(text)]
    return tagged(text, length)


def parts(keys: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Of grams of ``length`` bytes: the context, which lacks the last byte, and the gram after the first byte."""
    text = keys - np.uint64(length + 1 << 8 * length)
    return tagged(text >> np.uint64(8), length - 1), tagged(text & np.uint64((1 << 8 * (length - 1)) - 1), length - 1)


def stretches(text: str) -> Iterator[bytes]:
    """The bytes of a text, A-Z in lower case, in stretches that repeat the context they need."""
    data = PAD + text.encode().lower()
    for i in range(0, len(data) - ORDER, STRETCH):
        yield data[i:i + STRETCH + ORDER]


def _lengths(keys: np.ndarray) -> np.ndarray:
    return np.searchsorted(np.array([1 << 8 * n for n in range(1, ORDER + 2)], np.uint64), keys, "right")


class Finder:
    """Places of known numbers in a list, found by hashing for many numbers at once."""

    def __init__(self, known: np.ndarray):
        self.bits = np.uint64(64 - max(4, int(2 * len(known)).bit_length()))
        self.keys = np.zeros(1 << (64 - int(self.bits)), np.uint64)  # 0 is no gram
        self.places = np.full(len(self.keys), -1, np.int32)
        left = np.arange(len(known))
        at = self._first(known)
        while len(left):
            free = self.keys[at] == 0
            slots, first = np.unique(at[free], return_index=True)
            took = left[free][first]
            self.keys[slots], self.places[slots] = known[took], took
            placed = np.isin(left, took)
            left, at = left[~placed], (at[~placed] + 1) % len(self.keys)

    def _first(self, keys: np.ndarray) -> np.ndarray:
        return (keys * np.uint64(0x9E3779B97F4A7C15) >> self.bits).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """The place of each key, -1 for unknown ones."""
        at = self._first(keys)
        there, places = self.keys.take(at), self.places.take(at)
        left = np.flatnonzero(there != keys)
        places[left] = -1
        left = left[there[left] != 0]
        while len(left):
            at[left] = (at[left] + 1) % len(self.keys)
            there = self.keys.take(at[left])
            same = there == keys[left]
            places[left[same]] = self.places.take(at[left[same]])
            left = left[~same & (there != 0)]
        return places


class ContextTrees:
    """The frozen context trees of all languages: what each known gram costs, and what leaving each context costs.

    A byte costs the binary logarithm of its share among what followed its
    longest known context. Where it never followed, the language pays the context's
    escape and tries the next shorter one, down to 8 bits for a byte never seen.
    """

    def __init__(self, counts: dict[str, tuple[np.ndarray, np.ndarray]]):
        """``counts``: for each language its grams and their numbers."""
        self.languages = sorted(counts)
        empty = tagged(np.zeros(1, np.uint64), 0)
        known = np.unique(np.concatenate([empty, *(grams for grams, _ in counts.values())]))
        for length in range(ORDER + 1, 0, -1):
            known = np.unique(np.concatenate([known, *parts(known[_lengths(known) == length], length)]))
        self.find = Finder(known)
        self.cost = np.zeros((len(known) + 1, len(self.languages)), np.float32)  # the last row is for unknown grams
        self.escape = np.zeros_like(self.cost)
        self.cost[self.find(empty)] = 8
        lengths = _lengths(known)
        for j, lang in enumerate(self.languages):
            seen = np.zeros(len(known))
            seen[self.find(counts[lang][0])] = counts[lang][1]
            for length in range(1, ORDER + 2):
                own = np.flatnonzero(lengths == length)
                context, shorter = map(self.find, parts(known[own], length))
                followed = np.bincount(context, seen[own], len(known))
                kinds = np.bincount(context, seen[own] > 0, len(known))
                whole, used = followed + kinds, np.flatnonzero(kinds)
                self.escape[used, j] = np.log2(whole[used] / kinds[used])
                self.cost[own, j] = np.where(
                    seen[own] > 0, np.log2(np.maximum(whole[context], 1) / np.maximum(seen[own], 1)),
                    self.escape[context, j] + self.cost[shorter, j])

    def costs(self, data: bytes) -> np.ndarray:
        """What each byte after the first ``ORDER`` costs in each language."""
        keys = grams(data, ORDER + 1)
        places = self.find(keys)
        costs, left = self.cost.take(places, axis=0), np.flatnonzero(places < 0)
        for length in range(ORDER + 1, 0, -1):
            if not len(left):
                break
            context, keys = parts(keys[places < 0], length)
            places = self.find(keys)
            costs[left] += self.escape.take(self.find(context), axis=0) + self.cost.take(places, axis=0)
            left = left[places < 0]
        return costs

    def bits(self, texts: list[str | None]) -> np.ndarray:
        """The exact code length of each text in each language. Short texts are looked up together."""
        total = np.zeros((len(texts), len(self.languages)))
        held: list[tuple[int, bytes]] = []

        def add() -> None:
            ends = np.cumsum([len(data) for _, data in held])
            starts = np.concatenate([[0], ends[:-1]])
            costs = np.pad(self.costs(b"".join(data for _, data in held)), ((0, 1), (0, 0)))
            sums = np.add.reduceat(costs, np.column_stack([starts, ends - ORDER]).ravel(), axis=0, dtype=float)
            np.add.at(total, [i for i, _ in held], sums[::2])

        for i, text in enumerate(texts):
            for data in stretches(text or ""):
                held.append((i, data))
                if len(data) > STRETCH // 2 or len(held) == 64:
                    add()
                    held.clear()
        if held:
            add()
        return total

    def name(self, texts: list[str | None]) -> Iterator[tuple[str, float]]:
        """For each text the language with the shortest code and its share of the chances.

        ``und`` and 0 for a text without letters, and where no language was learned.
        """
        for text, bits in zip(texts, self.bits(texts)):
            if not len(bits) or not any(map(str.isalpha, text or "")):
                yield UNKNOWN, 0.0
            else:
                yield self.languages[bits.argmin()], float(1 / np.exp2(np.maximum(bits.min() - bits, -1000)).sum())


def _gram_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(lang, gram, n) for grams of every length, added up over some texts of a language."""
    held: dict[str, list[np.ndarray]] = {}

    def added_up(lang: str) -> pa.RecordBatch:
        found, n = np.unique(np.concatenate(held.pop(lang)), return_counts=True)
        return pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(found), pa.string()), pa.array(found.astype(np.int64)), pa.array(n)], ["lang", "gram", "n"])

    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            for data in stretches(text):
                held.setdefault(lang, []).extend(grams(data, k) for k in range(1, ORDER + 2))
                if sum(map(len, held[lang])) > 4_000_000:
                    yield added_up(lang)
        while len(held) > 50:
            yield added_up(next(iter(held)))
    for lang in list(held):
        yield added_up(lang)


def learn_languages(docs: DataFrame, most: int = 1_000, most_grams: int = 400_000) -> ContextTrees:
    """Count the contexts of each ``lang`` in about ``most`` of its documents, drawn by a hash of id and text.

    Rows with a NULL lang or text are left out. Only the ``most_grams`` most frequent
    (language, gram) counts reach the driver.
    """
    known = docs.select("doc_id", "lang", "text").where("lang IS NOT NULL AND text IS NOT NULL")
    sizes = known.groupBy("lang").agg(F.count(F.lit(1)).alias("rows"))
    # one row per language, of which the trees hold far more
    drawn = known.join(F.broadcast(sizes), "lang").where(
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(1 << 20)) < F.lit(most * float(1 << 20)) / F.col("rows"))
    counts = drawn.select("lang", "text").mapInArrow(_gram_counts, "lang string, gram long, n long")
    rows = counts.groupBy("lang", "gram").agg(F.sum("n").alias("n")).orderBy(F.desc("n"), "gram", "lang").limit(most_grams)
    table = rows.toArrow().to_pandas()
    return ContextTrees({lang: (own["gram"].to_numpy(np.uint64), own["n"].to_numpy()) for lang, own in table.groupby("lang")})


def name_languages(docs: DataFrame, trees: ContextTrees) -> DataFrame:
    """``docs`` plus ``lang_pred``, the language whose context trees code the whole text shortest, and ``score``.

    The score is the chance of that language if all were equally likely before. A NULL text, one
    without any letter, and every text where nothing was learned get ``und`` and 0.
    Rows are independent. Columns already named ``lang_pred`` or ``score`` are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees)

    def run(texts: pa.Array) -> pa.Array:
        named = list(shared.value.name(texts.to_pylist()))
        return pa.StructArray.from_arrays(
            [pa.array([n for n, _ in named], pa.string()), pa.array([s for _, s in named], pa.float64())],
            ["lang_pred", "score"])

    names = [c for c in docs.columns if c not in ("lang_pred", "score")]
    named = docs.select(*names, F.arrow_udf(run, "struct<lang_pred:string,score:double>")("text").alias("_named"))
    return named.select(*names, "_named.lang_pred", "_named.score")
