"""Document quality from a linear-chain conditional random field over lines.

Each line that is not blank is a position of the chain, labelled good or bad.
Its features describe the line and the lines before and after it: shares of
capitals, marks, digits and distinct words, word length and line length.  The
forward-backward recursion gives each line's probability of being good given
the whole document, and their mean, weighted by line length, is the quality of
the document.  The weights are fitted on whole documents whose lines all carry
the document's label.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from typedgraph.llm.texts import hash_fold, hash_sample, labelled_texts, map_texts, read_table

#: Documents the model is fitted on, at most (about).
FIT_DOCUMENTS = 3000
FIT_STEPS = 150
_KINDS = np.zeros((4, 256), dtype=np.int32)
_KINDS[0, 65:91] = 1  # capitals
_KINDS[1, [ord(c) for c in "!#$%&*+<=>@\\^_`{|}~"]] = 1  # marks that are rare in prose
_KINDS[2, 48:58] = 1  # digits
_KINDS[3, 32] = 1  # spaces
OWN_FEATURES = 7


def line_features(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Features of every line that is not blank, the lines' lengths in bytes, and the number of lines per text."""
    per_text = [[line for line in t.split("\n") if line and not line.isspace()] for t in texts]
    counts = np.array([len(lines) for lines in per_text], dtype=np.int64)
    lines = [line for found in per_text for line in found]
    if not lines:
        return np.zeros((0, 3 * OWN_FEATURES + 1), dtype=np.float32), np.zeros(0), counts
    encoded = [line.encode() for line in lines]
    size = np.array([len(b) for b in encoded], dtype=np.int64)
    starts = np.concatenate([[0], np.cumsum(size)[:-1]])
    buffer = np.frombuffer(b"".join(encoded), dtype=np.uint8)
    capitals, marks, digits, spaces = (np.add.reduceat(kind[buffer], starts) for kind in _KINDS)
    distinct = np.array([len(set(line.split())) for line in lines])
    words = spaces + 1
    own = np.stack(
        [
            capitals / size,
            np.minimum(marks / words, 3),
            digits / size,
            np.minimum(distinct / words, 1),
            np.log1p(words) / 5,
            np.minimum(size / words, 40) / 10,
            marks > 0,
        ],
        axis=1,
    ).astype(np.float32)
    first = np.zeros(len(lines), dtype=bool)
    last = np.zeros(len(lines), dtype=bool)
    ends = np.cumsum(counts)[counts > 0]
    last[ends - 1] = True
    first[ends - counts[counts > 0]] = True
    before = np.where(first[:, None], 0, np.roll(own, 1, axis=0))
    after = np.where(last[:, None], 0, np.roll(own, -1, axis=0))
    return np.concatenate([own, before, after, np.ones((len(lines), 1), np.float32)], axis=1), size, counts


@dataclass(frozen=True)
class LineModel:
    """``emission``: weights of a good line's features; ``change``: scores of going from label i to j; ``prior``: share of good documents."""

    emission: np.ndarray
    change: np.ndarray
    prior: float

    def messages(self, scores: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Forward and backward log-odds of "good" at every line; all texts advance together, line by line."""
        (bad_bad, bad_good), (good_bad, good_good) = self.change
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right")
        forward, backward = scores.astype(np.float64), np.zeros(len(scores))
        for t in range(1, len(active)):
            at = starts[: active[t]] + t
            a = forward[at - 1]
            forward[at] += np.logaddexp(a + good_good, bad_good) - np.logaddexp(a + good_bad, bad_bad)
        for t in range(len(active) - 1, 0, -1):
            at = starts[: active[t]] + t
            b = scores[at] + backward[at]
            backward[at - 1] = np.logaddexp(b + good_good, good_bad) - np.logaddexp(b + bad_good, bad_bad)
        return forward, backward

    def line_quality(self, features: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Probability that each line is good, given all lines of its text."""
        forward, backward = self.messages(features @ self.emission, counts)
        return 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))

    def text_quality(self, texts: list[str]) -> list[float]:
        """Mean of the line probabilities by line length; a text without lines gets the prior."""
        features, size, counts = line_features(texts)
        text_of_line = np.repeat(np.arange(len(texts)), counts)
        total = np.bincount(text_of_line, size, len(texts))
        good = np.bincount(text_of_line, size * self.line_quality(features, counts), len(texts))
        return np.where(total > 0, good / np.maximum(total, 1), self.prior).clip(0, 1).tolist()


def fit_lines(texts: list[str], labels: np.ndarray, steps: int = FIT_STEPS) -> LineModel:
    """Maximise the likelihood of the labels by gradient steps (Adam) with a small penalty on the weights.

    Both labels weigh the same.  Without texts the model gives 0.5.
    """
    features, _, counts = line_features(texts)
    labels = np.asarray(labels, dtype=np.float64)
    good = np.repeat(labels, counts)
    share = min(max(labels.mean(), 0.01), 0.99) if len(labels) else 0.5
    weight = np.repeat(np.where(labels == 1, 0.5 / share, 0.5 / (1 - share)) / np.maximum(counts, 1), counts)
    model = LineModel(np.zeros(3 * OWN_FEATURES + 1), np.zeros((2, 2)), share)
    if not len(good):
        return model
    joined = np.flatnonzero(np.repeat(np.arange(len(texts)), counts)[1:] == np.repeat(np.arange(len(texts)), counts)[:-1])
    theta = np.zeros(3 * OWN_FEATURES + 5)
    mean, square = np.zeros_like(theta), np.zeros_like(theta)
    for step in range(1, steps + 1):
        model = LineModel(theta[:-4], theta[-4:].reshape(2, 2), share)
        scores = features @ model.emission
        forward, backward = model.messages(scores, counts)
        marginal = 1 / (1 + np.exp(-np.clip(forward + backward, -500, 500)))
        slope = ((good - marginal) * weight) @ features
        # Probability of each pair of labels on neighbouring lines.
        after = (scores + backward)[joined + 1]
        pair = np.stack([[0 * after, after], [forward[joined], forward[joined] + after]]) + model.change[:, :, None]
        pair = np.exp(pair - pair.max(axis=(0, 1)))
        pair /= pair.sum(axis=(0, 1))
        seen = np.stack([1 - good[joined], good[joined]])
        following = np.stack([1 - good[joined + 1], good[joined + 1]])
        turn = ((seen[:, None] * following[None] - pair) * weight[joined]).sum(axis=2)
        gradient = np.concatenate([slope, turn.ravel()]) / len(texts) - 1e-4 * theta
        mean, square = 0.9 * mean + 0.1 * gradient, 0.99 * square + 0.01 * gradient**2
        theta = theta + 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return LineModel(theta[:-4], theta[-4:].reshape(2, 2), share)


def fit_quality(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LineModel:
    """Fit on about ``documents`` rows of ``doc_id, text, label``, which come to the driver."""
    rows = hash_sample(labelled, "doc_id", documents).collect()
    return fit_lines([r.text or "" for r in rows], np.array([r.label for r in rows]))


def score_quality(df: DataFrame, model: LineModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the quality of each text from 0 to 1, and ``predicted``, 1 from 0.5 on.

    Null, empty and blank texts get the share of good documents among those
    the model was fitted on.
    """

    def add(texts: list[str]) -> dict[str, list]:
        scores = model.text_quality(texts)
        return {"score": scores, "predicted": [int(s >= 0.5) for s in scores]}

    return map_texts(df, text, add, "score double, predicted int", keep)


def quality_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; labels of one third of them, ``held_out``, are never used."""
    model = fit_quality(labelled_texts(spark, tables_dir, "quality", 3, 1))
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", hash_fold("doc_id", 3) == 1)
    return score_quality(docs, model, keep=["doc_id", "held_out"])
