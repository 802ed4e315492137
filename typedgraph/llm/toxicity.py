"""Toxicity by non-negative positive-unlabelled learning.

A logistic classifier over word presence is trained from confirmed toxic texts
and from unlabelled text, of which a known share (the class prior) is toxic
too.  The risk of calling unlabelled text harmless is corrected for the toxic
texts it contains; where the corrected part turns negative, which means that
the classifier has begun to memorise, the step goes the other way (Kiryo et
al., "Positive-Unlabeled Learning with Non-Negative Risk Estimator", 2017).
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import hash_fold, hash_sample, labelled_texts, map_texts, read_table

#: Texts the classifier is trained on, at most (about): confirmed toxic ones, and unlabelled ones.
FIT_TOXIC, FIT_UNLABELLED = 2000, 8000
THRESHOLD = 0.7
_LETTERS = bytes(
    c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 128 else 32 for c in range(256)
)


#: Longer words also count by their first bytes, which stand for their stem.
STEM_BYTES = 6


def words_of(text: str) -> set[bytes]:
    """Distinct words (runs of letters, A to Z in lower case) and the stems of the longer ones."""
    words = set(text.encode().translate(_LETTERS).split())
    return words | {w[:STEM_BYTES] + b"-" for w in words if len(w) > STEM_BYTES}


@dataclass(frozen=True)
class ToxicityModel:
    weights: dict[bytes, float]
    bias: float

    def score(self, text: str) -> float:
        weights = self.weights
        margin = self.bias + sum([weights[w] for w in words_of(text) & weights.keys()])
        return float(1 / (1 + np.exp(-np.clip(margin, -500, 500))))


def telling_words(toxic: list[str], unlabelled: list[str], least: int = 3, z: float = 5.0) -> list[bytes]:
    """Words whose share of toxic texts exceeds their share of unlabelled ones by ``z`` standard errors."""
    ours: Counter[bytes] = Counter()
    for text in toxic:
        ours.update(words_of(text))
    frequent = {w for w, count in ours.items() if count >= least}
    theirs: Counter[bytes] = Counter()
    for text in unlabelled:
        theirs.update(words_of(text) & frequent)
    n, m = len(toxic), len(unlabelled)
    found = []
    for word in frequent:
        share = (ours[word] + theirs[word]) / (n + m)
        error = np.sqrt(max(share * (1 - share), 1e-9) * (1 / n + 1 / m))
        if (lead := (ours[word] / n - theirs[word] / m) / error) >= z:
            found.append((-lead, word))
    return [w for _, w in sorted(found)]


class WordPresence:
    """Which texts hold which words, kept as pairs of a text and a word; a constant is added as the last column."""

    def __init__(self, texts: list[str], place: dict[bytes, int]):
        held = [sorted([place[w] for w in words_of(text) & place.keys()]) for text in texts]
        self.texts, self.words = len(texts), len(place)
        self.rows = np.repeat(np.arange(len(texts)), [len(h) for h in held])
        self.columns = np.array([c for h in held for c in h], dtype=np.int64)

    def margins(self, theta: np.ndarray) -> np.ndarray:
        """The sum of ``theta`` over the columns of each text."""
        return np.bincount(self.rows, theta[self.columns], self.texts) + theta[-1]

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum of ``values`` over the texts of each column."""
        return np.append(np.bincount(self.columns, values[self.rows], self.words), values.sum())


def fit_words(toxic: list[str], unlabelled: list[str], prior: float, steps: int = 800) -> ToxicityModel:
    """Minimise the non-negative risk by gradient steps (Adam).  Without toxic texts every score is the prior."""
    prior = min(max(prior, 1e-3), 0.5)
    start = float(np.log(prior / (1 - prior)))
    if not toxic or not unlabelled:
        return ToxicityModel({}, start)
    chosen = telling_words(toxic, unlabelled)
    place = {w: i for i, w in enumerate(chosen)}
    positive, other = WordPresence(toxic, place), WordPresence(unlabelled, place)
    theta = np.zeros(len(chosen) + 1)
    theta[-1] = start
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        p, u = (1 / (1 + np.exp(-np.clip(x.margins(theta), -30, 30))) for x in (positive, other))
        # Logistic losses: -log p for "toxic", -log(1 - p) for "harmless".
        harmless_risk = -np.log1p(-u.clip(max=1 - 1e-9)).mean() + prior * np.log1p(-p.clip(max=1 - 1e-9)).mean()
        toxic_slope = prior * positive.sums(p - 1) / len(p)
        harmless_slope = other.sums(u) / len(u) - prior * positive.sums(p) / len(p)
        gradient = toxic_slope + harmless_slope if harmless_risk >= 0 else -harmless_slope
        gradient[:-1] += 1e-4 * theta[:-1]
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return ToxicityModel(dict(zip(chosen, theta[:-1].tolist(), strict=True)), float(theta[-1]))


def fit_toxicity(toxic: DataFrame, unlabelled: DataFrame, prior: float) -> ToxicityModel:
    """Fit on bounded samples of ``doc_id, text`` rows, which come to the driver."""
    texts = [
        [r.text or "" for r in hash_sample(df, "doc_id", rows).select("text").toLocalIterator()]
        for df, rows in ((toxic, FIT_TOXIC), (unlabelled, FIT_UNLABELLED))
    ]
    return fit_words(*texts, prior)


def score_toxicity(df: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is toxic, and ``predicted``, 1 from 0.7 on.

    Null and empty texts have no telling word and get the lowest score that a
    text without such words can have.
    """

    def add(texts: list[str]) -> dict[str, list]:
        scores = [model.score(t) for t in texts]
        return {"score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

    return map_texts(df, text, add, "score double, predicted int", keep)


def toxicity_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of one third of them, ``held_out``, are never used.

    The class prior is the toxic share of the labelled documents outside that third.
    """
    labelled = labelled_texts(spark, tables_dir, "toxic", 3, 1)
    prior = labelled.agg(F.avg("label")).first()[0] or 0.0
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", hash_fold("doc_id", 3) == 1)
    model = fit_toxicity(labelled.where("label = 1"), docs.where(~F.col("held_out")), prior)
    return score_toxicity(docs, model, keep=["doc_id", "held_out"])
