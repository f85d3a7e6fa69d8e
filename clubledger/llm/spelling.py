"""Group spelling variants: an index of variable-length grams meets words that differ by one letter."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.session import written

#: Letters: A-Z, a-z and the block from U+00C0 to U+00FF. A word is a run of them, with A-Z in lower case.
LETTERS = bytes(b if chr(b).isalpha() and b < 128 or b >= 0xC0 else 32 for b in range(256)).lower()
LONG = 100  # words with more letters are posted under their first and last ones
POSTING = "list long, word string, n long, kind int, first int, last int"


def _word_counts(least_letters: int, most: int = 300_000):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter = Counter()

        def added_up() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in counts], pa.string()), pa.array(counts.values(), pa.int64())],
                ["word", "n"])
            counts.clear()
            return out

        for batch in batches:
            for text in batch.column(0).to_pylist():
                # one byte per character; those beyond U+00FF become question marks, which end a word
                words = (text or "").encode("latin-1", "replace").translate(LETTERS).split()
                counts.update([w for w in words if len(w) >= least_letters])
                if len(counts) > most:
                    yield added_up()
        yield added_up()

    return run


def count_words(docs: DataFrame, least_letters: int = 7, least: int = 2) -> DataFrame:
    """(word, n) for words of at least ``least_letters`` letters that occur ``least`` times in the texts of ``docs``."""
    return docs.select("text").mapInArrow(_word_counts(least_letters), "word string, n long").groupBy("word").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)


def gram_dictionary(words: DataFrame, share: float = 0.5) -> frozenset[str]:
    """The most frequent pairs of letters, which make up ``share`` of all pairs in ``words``.

    Rarer pairs are pruned. There are fewer than 10,000 pairs of these letters, whatever the data.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts: Counter = Counter()
            for word in batch.column(0).to_pylist():
                counts.update(map(str.__add__, word, word[1:]))
            yield pa.RecordBatch.from_arrays([pa.array(counts, pa.string()), pa.array(counts.values(), pa.int64())], ["pair", "n"])

    rows = words.select("word").mapInArrow(run, "pair string, n long").groupBy("pair").agg(F.sum("n").alias("n")).collect()
    kept, left = set(), share * sum(r.n for r in rows)
    for r in sorted(rows, key=lambda r: (-r.n, r.pair)):
        if left <= 0:
            break
        kept.add(r.pair)
        left -= r.n
    return frozenset(kept)


def gram_starts(word: str, dictionary: frozenset[str]) -> list[int]:
    """Where the grams of a word begin, and its length: letters stay together while the dictionary holds each pair."""
    return [0, *(i for i in range(1, len(word)) if word[i - 1:i + 1] not in dictionary), len(word)]


def postings(word: str, dictionary: frozenset[str]) -> dict[tuple[int, int, int], tuple[int, int]]:
    """Lists that a word is posted under: (where the open letters begin, where they end, kind) -> first and last place.

    A list is named by the letters left and right of the open ones: the grams that
    an edit at these places leaves intact. Kind 0 drops or changes the letter at a place, kind
    1 adds one before it. An edit changes only the pairs that hold its letter, so only the grams that
    hold or meet it can change; two words one edit apart agree in all others and meet in that list.
    Where the open letters would be many beside the intact ones, each place has its own list.
    """
    starts, size = gram_starts(word, dictionary), len(word)
    lists: dict[tuple[int, int, int], tuple[int, int]] = {}
    left = right = 0
    for i in range(size + 1):
        while starts[left + 1] < i:
            left += 1
        for kind in (1, 0) if i < size else (1,):
            while starts[right] < min(i + 2 - kind, size):
                right += 1
            begin, end = starts[left], starts[right]
            # the same for both words of a pair: without the edited letter, one is as long as the other
            rest = size - 1 + kind
            intact = begin + size - end
            if rest > LONG:
                begin, end = (LONG // 2, size) if i >= LONG // 2 else (0, size - LONG // 2)
            elif 2 * (rest - intact) > intact:
                begin, end = i, i + 1 - kind
            first, _ = lists.get((begin, end, kind), (i, i))
            lists[begin, end, kind] = first, i
    return lists


def _post(dictionary: frozenset[str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for begin in range(0, batch.num_rows, 2_000):
                rows = []
                for word, n in zip(*(c.to_pylist() for c in batch.slice(begin, 2_000).columns)):
                    for (start, end, kind), (first, last) in postings(word, dictionary).items():
                        name = xxhash.xxh3_64_intdigest(f"{word[:start]} {word[end:]}") >> 1
                        rows.append((name, word, n, kind, first, last))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), [pa.int64(), pa.string(), pa.int64(), *[pa.int32()] * 3])],
                    ["list", "word", "n", "kind", "first", "last"])

    return run


def _near_in_list(rows: list[tuple[str, int, int, int, int]]) -> Iterator[tuple[str, int, int, str]]:
    """(word, near words, largest n of a near word, that word) for the words of one list, each pair at one place only."""
    without: dict[tuple[int, bytes], list[tuple[int, str]]] = defaultdict(list)
    for word, n, kind, first, last in rows:
        if kind == 0:
            for i in range(first, last + 1):
                without[i, xxhash.xxh3_128_digest(f"{word[:i]} {word[i + 1:]}")].append((-n, word))
    for alike in without.values():  # words that differ in one letter, at most one for each letter that exists
        if len(alike) > 1:
            best, second = sorted(alike)[:2]
            for one in alike:
                n, word = second if one == best else best
                yield one[1], len(alike) - 1, -n, word
    for word, n, kind, first, last in rows:
        if kind == 1:
            for i in range(first, last + 1):
                longer = without.get((i, xxhash.xxh3_128_digest(f"{word[:i]} {word[i:]}")), ())
                # after an equal letter the same pair shows at a later place
                longer = [one for one in longer if one[1][i] != word[i:i + 1]]
                if longer:
                    best = min(longer)
                    yield word, len(longer), -best[0], best[1]
                    for _, other in longer:
                        yield other, 1, n, word


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the words of each list; the rows of a list follow each other."""
    held: list[pa.RecordBatch] = []

    def near(table: pa.Table) -> Iterator[pa.RecordBatch]:
        lists = table.column(0).to_numpy()
        starts = np.flatnonzero(np.diff(lists, prepend=-1))
        sizes = np.diff(starts, append=len(lists))
        shared = table.filter(pa.array(np.repeat(sizes > 1, sizes)))
        rows = list(zip(*(c.to_pylist() for c in shared.columns[1:])))
        found, at = [], 0
        for size in sizes[sizes > 1].tolist():
            found.extend(_near_in_list(rows[at:at + size]))
            at += size
        if found:
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(zip(*found), [pa.string(), pa.int64(), pa.int64(), pa.string()])],
                ["word", "n_near", "best_n", "best"])

    for batch in batches:
        lists = batch.column(0).to_numpy()
        if len(lists):
            last = int(np.searchsorted(lists, lists[-1]))  # the last list may go on in the next batch
            if last or held and held[-1].column(0)[-1].as_py() != lists[0]:
                yield from near(pa.Table.from_batches([*held, batch.slice(0, last)]))
                held.clear()
            held.append(batch.slice(last))
    if held:
        yield from near(pa.Table.from_batches(held))


def near_words(words: DataFrame) -> DataFrame:
    """(word, n_near, best_n, best) for the words of ``words`` (word, n; each word once) with others one edit away.

    ``n_near`` counts the words that differ by one letter added, dropped or changed;
    ``best`` is the most frequent of them, among equals the first in code-point order.
    """
    posted = words.select("word", "n").mapInArrow(_post(gram_dictionary(words)), POSTING)
    found = posted.repartition("list").sortWithinPartitions("list").mapInArrow(
        _merge, "word string, n_near long, best_n long, best string")
    top = F.min(F.struct((-F.col("best_n")).alias("less"), "best")).alias("top")
    return found.groupBy("word").agg(F.sum("n_near").alias("n_near"), top).select(
        "word", "n_near", (-F.col("top.less")).alias("best_n"), "top.best")


def spelling_variants(docs: DataFrame, least_letters: int = 7, least: int = 2, times: int = 10) -> DataFrame:
    """Every frequent enough word of ``docs``, its near words, and the spelling that it is a variant of.

    One row per word of at least ``least_letters`` letters and ``least`` occurrences: word, n,
    n_near, form, form_n and root. ``form`` is the most frequent near word if that occurs at
    least ``times`` times as often, else NULL; ``root`` follows the forms to the last. NULL and empty
    texts have no words; repeated rows count each time; other columns are ignored.
    """
    words = written(count_words(docs, least_letters, least), "words")
    near = words.join(near_words(words), "word", "left")
    is_form = F.col("best_n") >= times * F.col("n")
    formed = written(near.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(is_form, F.col("best")).alias("form"), F.when(is_form, F.col("best_n")).alias("form_n")), "forms")
    # Each round doubles the steps that ``root`` has taken. A form is ``times`` as frequent, so there are few.
    roots = formed.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = written(roots.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        if not roots.where("moved").limit(1).count():
            break
        roots = roots.drop("moved")
    return formed.join(roots.select("word", "root"), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
