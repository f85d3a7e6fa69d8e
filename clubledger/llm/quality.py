"""Rank documents by quality, learned from which documents are preferred to which."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clubledger.session import written

UPPER = bytes(range(65, 91))
DIGITS = bytes(range(48, 58))
SYMBOLS = b"#$%&*+/<=>@[\\]^_`{|}~"
MARKS = b"!?"
#: A document at the learned threshold gets this score.
AT_THRESHOLD = 0.7
#: Every group with a ranking of its own gets about this many documents of the rarer side, by repeating them if need be.
LEAST_OF_A_SIDE = 1_000


def features(text: bytes | None) -> list[float]:
    """Shares of capitals, digits, symbols and marks, repetition, word length and text length."""
    text = text or b""
    size = max(1, len(text))
    words = text.split()
    n = max(1, len(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    distinct = len(set(words))

    def share(kind: bytes) -> float:
        return (len(text) - len(text.translate(None, kind))) / size

    symbols = share(SYMBOLS)
    return [
        share(UPPER), share(DIGITS), min(symbols, 0.05), symbols, share(MARKS), repeats / n, distinct / n,
        np.log(distinct + 1) / np.log(n + 2), np.log(n), min(size / n, 40.0) / 10, text.count(b"\n") / n,
    ]


@dataclass(frozen=True)
class Ranking:
    """score = logistic((features - centre) . weights - threshold), moved so that the threshold scores 0.7."""

    centre: np.ndarray
    weights: np.ndarray
    threshold: float

    def scores(self, rows: np.ndarray) -> np.ndarray:
        margin = (rows - self.centre) @ self.weights - self.threshold + np.log(AT_THRESHOLD / (1 - AT_THRESHOLD))
        return 1 / (1 + np.exp(-np.clip(margin, -40, 40)))


def fit_ranking(rows: np.ndarray, preferred: np.ndarray, pairs: int = 200_000, seed: int = 7) -> Ranking:
    """Bradley-Terry weights from preference pairs, and the score quantile that separates the two sides.

    Every pair is a preferred and a rejected document. The chance that the first
    wins is the logistic function of the difference of their scores, so the
    logistic loss is taken on differences of features. All documents of a side are in
    equally many pairs, give or take one. The threshold is the quantile
    of all scores at the share of rejected documents. Without one of the two sides
    there is nothing to compare, and every document scores the same.
    """
    centre = rows.mean(axis=0) if len(rows) else np.zeros(len(features(None)))
    good, bad = rows[preferred], rows[~preferred]
    if not len(good) or not len(bad):
        return Ranking(centre, np.zeros(len(centre)), -1.0 if len(good) else 1.0)
    rng = np.random.default_rng(seed)
    scale = rows.std(axis=0) + 1e-9
    n = max(len(good), len(bad), min(pairs, 20 * (len(good) + len(bad))))
    one, other = (rng.permutation(np.resize(np.arange(len(side)), n)) for side in (good, bad))
    wins = (good[one] - bad[other]) / scale
    weights = np.zeros(len(centre))
    for _ in range(25):  # Newton steps on the penalised loss
        lost = 1 / (1 + np.exp(np.clip(wins @ weights, -40, 40)))
        slope = wins.T @ lost / n - 1e-3 * weights
        curve = (wins * (lost * (1 - lost))[:, None]).T @ wins / n + 1e-3 * np.eye(len(weights))
        step = np.linalg.solve(curve, slope)
        weights += step / max(1.0, np.linalg.norm(step))
    weights /= scale
    return Ranking(centre, weights, float(np.quantile((rows - centre) @ weights, len(bad) / len(rows))))


def _feature_rows(texts: pa.Array) -> np.ndarray:
    rows = [features(t) for t in texts.cast(pa.binary()).to_pylist()]
    return np.array(rows).reshape(-1, len(features(None)))


def learn_quality(docs: DataFrame, labels: DataFrame, group: int = 20_000) -> Ranking:
    """Fit a ranking on all labelled documents.

    ``labels`` holds (doc_id, quality), 1 for preferred and 0 for rejected; rows with
    NULLs are left out. An id counts once however often it is repeated: preferred if any of its
    labels says so, with the smallest features of its texts. Documents are dealt by a hash of their ids into groups
    of about ``group``. Each group is ranked by itself, and the ranking is the mean of theirs, with
    a threshold taken from the scores of all documents. Only rankings and counts reach the driver.
    """
    width = len(features(None))

    def run(texts: pa.Array) -> pa.Array:
        return pa.array(list(_feature_rows(texts)), pa.list_(pa.float64()))

    known = labels.where("doc_id IS NOT NULL AND quality IS NOT NULL").groupBy("doc_id").agg(
        F.max(F.col("quality") > 0).alias("preferred"))
    # Texts are long and features short, so a join that has to shuffle moves features.
    shown = docs.select("doc_id", F.arrow_udf(run, "array<double>")("text").alias("features"))
    rows = written(shown.join(known, "doc_id").groupBy("doc_id", "preferred").agg(F.min("features").alias("features")),
                   "quality-features")
    total, good = rows.agg(F.count(F.lit(1)), F.count_if("preferred")).first()
    rarer = min(good, total - good)
    if not rarer:
        return Ranking(np.zeros(width), np.zeros(width), -1.0 if good else 1.0)
    groups = -(-total // group)
    copies = min(groups, -(-LEAST_OF_A_SIDE * groups // rarer))
    rare = F.col("preferred") == F.lit(good == rarer)
    dealt = rows.withColumn("copy", F.explode(F.sequence(F.lit(0), F.when(rare, copies - 1).otherwise(0)))).withColumn(
        "part", F.pmod(F.pmod(F.xxhash64("doc_id"), F.lit(groups)) + F.col("copy"), F.lit(groups)))

    def fit(part: pa.Table) -> pa.Table:
        part = part.sort_by("doc_id")
        found = fit_ranking(np.array(part["features"].to_pylist()), np.array(part["preferred"].to_pylist(), bool))
        return pa.table({"part": part["part"][:1], "size": pa.array([len(part)], pa.int64()), "centre": [found.centre.tolist()],
                         "weights": [found.weights.tolist()]})

    fits = sorted(dealt.groupBy("part").applyInArrow(
        fit, "part long, size long, centre array<double>, weights array<double>").collect())
    centre, weights = (np.average([f[c] for f in fits], axis=0, weights=[f.size for f in fits]) for c in ("centre", "weights"))

    def margins(found: pa.Array) -> pa.Array:
        return pa.array((np.array(found.to_pylist()).reshape(-1, width) - centre) @ weights, pa.float64())

    # Between the highest score of the rejected share and the next one, so that no document lies on the threshold.
    rejected = total - good
    below, above = rows.select(F.arrow_udf(margins, "double")("features").alias("margin")).agg(F.percentile_approx(
        "margin", [(rejected - 0.5) / total, (rejected + 0.5) / total], 100_000)).first()[0]
    return Ranking(centre, weights, float(above - (above - below) * rejected / total))


def score_quality(docs: DataFrame, ranking: Ranking) -> DataFrame:
    """``docs`` plus ``score`` between 0 and 1, at least 0.7 for documents above the learned threshold.

    Whole texts are scored, one row at a time: repeated rows score the same, and a
    NULL text scores like an empty one. A column already named ``score`` is replaced.
    """
    def run(texts: pa.Array) -> pa.Array:
        return pa.array(ranking.scores(_feature_rows(texts)), pa.float64())

    names = [c for c in docs.columns if c != "score"]
    return docs.select(*names, F.arrow_udf(run, "double")("text").alias("score"))
