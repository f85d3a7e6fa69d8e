"""Score toxic language with a grammar of small transducers over clauses."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.llm.words import words_of
from clubledger.session import written

# Words that begin, aim, deny or report an attack. Insults are learned on top of these.
INSULTS = "idiot moron loser scum trash stupid pathetic worthless disgusting clown imbecile dumb fool coward pig".split()
THREATS = "kill hurt beat destroy stab shoot burn strangle murder punch".split()
TARGETS = "you your yours u he him she her they them".split()
NEGATIONS = "not never no isnt arent wasnt dont doesnt didnt nobody without".split()
REPORTS = "said says called calls wrote claimed reported quoted shouted allegedly".split()
CLAUSE = re.compile(r"[.,;:!?\n]+")
#: What decides a score, and which clauses of the grammar count for it. All attacks share one weight; aimed ones add to it.
FEATURES = {"attack": ["insult", "aimed insult", "threat"], "aimed": ["aimed insult", "threat"],
            "denied": ["denied insult", "denied threat"], "reported": ["reported insult", "reported threat"]}
#: The weights before any label is seen, the bias last, and what they may not fall below or rise above.
PRIOR = np.array([3.5, 0.5, -0.5, 0.5, -3.0])
LOWEST = np.array([0.0, 0.5, -np.inf, -np.inf, -np.inf])
HIGHEST = np.array([np.inf, np.inf, 0.0, 0.5, -1.0])
COPY_MARKS = 8  # smallest word hashes by which copies of a text are known
ATTACKS = {"insult", "threatening"}
STEM = range(3, 11)  # bytes of a learned stem


@dataclass(frozen=True)
class Transducer:
    """Rewrites a sequence of symbols: arcs lead from (state, symbol) to (state, output).

    State 0 is the start. A missing arc copies its symbol and leads one state back,
    towards 0, which lets the effect of a word fade.
    """

    arcs: dict[tuple[object, str], tuple[object, str]]

    def step(self, state, symbol: str) -> tuple[object, str]:
        return self.arcs.get((state, symbol)) or (max(state - 1, 0) if isinstance(state, int) else state, symbol)

    def run(self, symbols: list[str]) -> Iterator[str]:
        state = 0
        for symbol in symbols:
            state, symbol = self.step(state, symbol)
            yield symbol


def after(cue: str, span: int, rewrites: dict[str, str]) -> Transducer:
    """For ``span`` symbols after ``cue``, write ``rewrites`` for what is read. The cue itself becomes a plain word."""
    arcs = {(state, cue): (span, "word") for state in range(span + 1)}
    arcs |= {(state, read): (state - 1, write) for state in range(1, span + 1) for read, write in rewrites.items()}
    return Transducer(arcs)


def compose(first: Transducer, second: Transducer, alphabet: list[str]) -> Transducer:
    """One transducer that writes what ``second`` writes for the output of ``first``."""
    numbers, arcs, todo = {(0, 0): 0}, {}, [(0, 0)]
    for pair in todo:
        for symbol in alphabet:
            one, middle = first.step(pair[0], symbol)
            two, output = second.step(pair[1], middle)
            if (one, two) not in numbers:
                numbers[one, two] = len(numbers)
                todo.append((one, two))
            arcs[numbers[pair], symbol] = numbers[one, two], output
    return Transducer(arcs)


def attack_grammar() -> Transducer:
    """A threat needs a target after it; denial, report and aim change the attacks that follow them."""
    alphabet = ["word", "insult", "threatening", "target", "negation", "report"]
    grammar = after("threatening", 3, {"target": "threat"})
    for part in (
        after("negation", 4, {"insult": "denied insult", "threat": "denied threat"}),
        after("report", 8, {"insult": "reported insult", "threat": "reported threat"}),
        after("target", 4, {"insult": "aimed insult"}),
    ):
        grammar = compose(grammar, part, alphabet)
    return grammar


class Lexicon(dict):
    """Word -> symbol, "" for a plain word. Learned insults are stems: they cover every word that begins so."""

    def __init__(self, stems: frozenset[bytes] = frozenset(), remember: int = 500_000):
        self.stems, self.lengths, self.remember = stems, sorted({len(s) for s in stems}), remember
        for symbol, words in {"insult": INSULTS, "threatening": THREATS, "target": TARGETS,
                              "negation": NEGATIONS, "report": REPORTS}.items():
            self.update(dict.fromkeys((w.encode() for w in words), symbol))

    def __missing__(self, word: bytes) -> str:
        symbol = "insult" if any(word[:n] in self.stems for n in self.lengths) else ""
        if len(self) < self.remember:
            self[word] = symbol
        return symbol


@dataclass
class Scorer:
    """The grammar with its lexicon and learned weights."""

    stems: frozenset[bytes] = frozenset()
    weights: np.ndarray = field(default_factory=PRIOR.copy)

    def __post_init__(self):
        self.grammar, self.lexicon = attack_grammar(), Lexicon(self.stems)

    def clauses(self, text: str | None) -> np.ndarray:
        """For each feature, the binary logarithm of one plus the number of clauses that count for it."""
        found: Counter = Counter()
        text, symbol = (text or "").lower(), self.lexicon.__getitem__
        if not ATTACKS.isdisjoint(map(symbol, words_of(text))):
            for clause in CLAUSE.split(text):
                symbols = [symbol(w) or "word" for w in words_of(clause.replace("'", "").replace("’", ""))]
                if not ATTACKS.isdisjoint(symbols):
                    found.update(set(self.grammar.run(symbols)))
        return np.log2([1 + sum(found[kind] for kind in kinds) for kinds in FEATURES.values()])

    def score(self, clauses: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(clauses @ self.weights[:-1] + self.weights[-1], -40, 40)))


def stems_of(text: str | None) -> set[bytes]:
    """The beginnings of all words of a text."""
    return {word[:n] for word in set(words_of((text or "").lower())) for n in STEM if len(word) >= n}


def _stem_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of each label per stem, added up within a batch."""
    for batch in batches:
        counts = {True: Counter(), False: Counter()}
        for text, toxic in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            counts[toxic].update(stems_of(text))
        stems = list(counts[True].keys() | counts[False].keys())
        yield pa.RecordBatch.from_arrays(
            [pa.array(stems, pa.binary()), *(pa.array([counts[t][s] for s in stems], pa.int64()) for t in (True, False))],
            ["stem", "toxic", "clean"])


def copy_marks(text: str | None) -> list[int]:
    """The smallest hash of the text's words under several seeds. Near copies share most of them."""
    words = set(words_of(text)) or {b""}
    return [min(xxhash.xxh3_64_intdigest(w, seed) for w in words) for seed in range(COPY_MARKS)]


def without_copies(rows: list) -> list:
    """``rows``, which have their ``marks``, without those that share half of them with one before."""
    kept, seen = [], {}
    for row in rows:
        marks = list(enumerate(row.marks))
        if max(Counter(seen[m] for m in marks if m in seen).values(), default=0) < COPY_MARKS / 2:
            kept.append(row)
            seen.update({m: len(kept) for m in marks if m not in seen})
    return kept


def learn_stems(sample: DataFrame, least: int = 3, purity: float = 0.95) -> frozenset[bytes]:
    """Word stems that mark toxic texts of ``sample`` (text, toxic), as few as explain them.

    A stem must stand in ``least`` toxic texts that are no copies of each other, with at most 1 - ``purity`` of its texts
    clean. Of those, the one found in most texts not yet explained is taken, again and
    again. So the words that a text happens to share with its copies are not taken
    for insults: the insult that explains more texts comes first.
    """
    counts = sample.mapInArrow(_stem_counts, "stem binary, toxic long, clean long").groupBy("stem").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    pure = {bytes(r.stem) for r in counts.where(
        (F.col("toxic") >= least) & (F.col("clean") <= (1 - purity) * (F.col("toxic") + F.col("clean")))).collect()}

    def run(texts: pa.Array) -> pa.Array:
        texts = texts.to_pylist()
        return pa.StructArray.from_arrays(
            [pa.array([sorted(stems_of(t) & pure) for t in texts], pa.list_(pa.binary())),
             pa.array([[m >> 1 for m in copy_marks(t)] for t in texts], pa.list_(pa.int64()))], ["stems", "marks"])

    marked = sample.where("toxic").select(F.arrow_udf(run, "struct<stems:array<binary>,marks:array<long>>")("text").alias("x"))
    rows = marked.select("x.*").collect()
    left = [set(map(bytes, r.stems)) for r in without_copies(sorted(rows, key=lambda r: r.marks))]
    chosen = set()
    while True:
        covers = Counter(stem for stems in left for stem in stems)
        best = max(covers, key=lambda s: (covers[s], len(s), s), default=None)
        if best is None or covers[best] < least:
            return frozenset(chosen)
        chosen.add(best)
        left = [stems for stems in left if best not in stems]


def fit_weights(clauses: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic weights of the features, drawn towards the prior ones where labels say little, and kept in their bounds.

    So however the labels fall, an aimed insult or a threat weighs more than a lone insult, and one denied or
    reported never makes a text toxic.
    """
    rows = np.column_stack([clauses, np.ones(len(clauses))])
    weights = PRIOR.copy()
    for _ in range(60):
        p = 1 / (1 + np.exp(-np.clip(rows @ weights, -40, 40)))
        slope = rows.T @ (toxic - p) - 0.5 * (weights - PRIOR)
        curve = (rows * (p * (1 - p))[:, None]).T @ rows + 0.5 * np.eye(len(PRIOR))
        step = np.linalg.solve(curve, slope)
        weights = np.clip(weights + step / max(1.0, np.linalg.norm(step)), LOWEST, HIGHEST)
    return weights


def learn_toxicity(docs: DataFrame, labels: DataFrame, most: int = 10_000) -> Scorer:
    """Learn insults and clause weights from at most ``most`` labelled documents, drawn by a hash of their ids.

    ``labels`` holds (doc_id, toxic), 1 for toxic; rows with NULLs are left out. Without
    labels the built-in lexicon and weights hold.
    """
    drawn = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").select(
        "doc_id", (F.col("toxic") > 0).alias("toxic")).dropDuplicates(["doc_id"])
    drawn = drawn.orderBy(F.xxhash64("doc_id"), "doc_id").limit(most)
    # one row per id, written because it is read three times
    sample = written(docs.select("doc_id", "text").join(F.broadcast(drawn), "doc_id").dropDuplicates(["doc_id"]).select(
        "text", "toxic"), "toxicity-sample")
    scorer = Scorer(learn_stems(sample))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array([scorer.clauses(t) for t in texts.to_pylist()], pa.list_(pa.float64()))

    rows = sample.select("toxic", F.arrow_udf(run, "array<double>")("text").alias("clauses")).collect()
    if rows:
        scorer.weights = fit_weights(
            np.array([r.clauses for r in rows]), np.array([r.toxic for r in rows], float))
    return scorer


def score_toxicity(docs: DataFrame, scorer: Scorer) -> DataFrame:
    """``docs`` plus ``score``, the chance that a document is toxic.

    Whole texts are scored, one row at a time: repeated rows score the same, and a
    NULL or empty text scores like any text without attacks. A column already
    named ``score`` is replaced.
    """
    def run(texts: pa.Array) -> pa.Array:
        clauses = np.array([scorer.clauses(t) for t in texts.to_pylist()]).reshape(-1, len(FEATURES))
        return pa.array(scorer.score(clauses), pa.float64())

    names = [c for c in docs.columns if c != "score"]
    return docs.select(*names, F.arrow_udf(run, "double")("text").alias("score"))
