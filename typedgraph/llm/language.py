"""Language spans of mixed-language texts, and each text's main language.

Every word gets a score per language, the log-likelihood of its letter
trigrams.  The script of its letters narrows the languages first: those that
are not written in it are ruled out.  A Viterbi pass over the words then
labels them, paying a fixed penalty for every change of language, so that a
single odd word does not open a span but a foreign sentence does.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import hash_fold, hash_sample, map_texts, read_table, whole_text

UNDETERMINED = "und"
#: Texts the trigram counts are taken from, at most (about).
FIT_DOCUMENTS = 20_000
BUCKETS = 1 << 16
SWITCH_PENALTY = 12.0
RULED_OUT = -50.0
#: First code points of script ranges; the script of a letter is the range it lies in.
SCRIPTS = {
    0x0000: "Latin",
    0x0370: "Greek",
    0x0400: "Cyrillic",
    0x0530: "Armenian",
    0x0590: "Hebrew",
    0x0600: "Arabic",
    0x0900: "Indic",
    0x0E00: "Thai",
    0x0E80: "other",
    0x10A0: "Georgian",
    0x1100: "Hangul",
    0x1200: "other",
    0x1E00: "Latin",
    0x1F00: "Greek",
    0x2000: "other",
    0x3040: "Kana",
    0x3100: "Han",
    0xAC00: "Hangul",
    0xD7B0: "other",
    0xF900: "Han",
    0xFB00: "Latin",
    0xFB07: "other",
}
_STARTS, _NAMES = np.array(list(SCRIPTS)), sorted(set(SCRIPTS.values()))
_SCRIPT_OF_RANGE = np.array([_NAMES.index(s) for s in SCRIPTS.values()])
#: Distinct words whose scores a worker keeps before its table starts anew, by characters.
KEPT_CHARACTERS = 4_000_000


def letters(word: str) -> str:
    return word if word.isalpha() else "".join(filter(str.isalpha, word))


def trigrams(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash buckets of the letter trigrams of words (with a mark at both ends), where each word starts, and its script.

    Every word must have a letter.
    """
    codes = np.frombuffer("".join([f" {w} " for w in words]).encode("utf-32-le"), dtype=np.uint32).astype(np.int64)
    size = np.array([len(w) for w in words])
    starts = np.cumsum(size + 2) - size - 2
    hashed = (codes[:-2] * 1_000_003 + codes[1:-1] * 8_191 + codes[2:] * 127) % BUCKETS
    # A trigram may not reach over the end of its word.
    inside = np.ones(len(codes), dtype=bool)
    inside[starts + size + 1] = inside[starts + size] = False
    scripts = _SCRIPT_OF_RANGE[np.searchsorted(_STARTS, codes[starts + 1], side="right") - 1]
    return hashed[inside[:-2]], np.cumsum(size) - size, scripts


@dataclass
class LanguageModel:
    """``table[bucket, language]``: log-likelihoods; ``allowed[script, language]``: 0, or the score of a ruled-out language."""

    languages: list[str]
    table: np.ndarray
    allowed: np.ndarray
    switch_penalty: float = SWITCH_PENALTY
    numbers: dict[str, int] = field(default_factory=dict)
    scores: np.ndarray | None = None
    held: int = 0

    def __getstate__(self) -> dict:
        return self.__dict__ | {"numbers": {}, "scores": None, "held": 0}

    def word_scores(self, words: list[str]) -> np.ndarray:
        """Scores per word and language; zeros for a word without letters or in a script that no language has."""
        out = np.zeros((len(words), len(self.languages)), dtype=np.float32)
        spelled = [letters(w) for w in words]
        if lettered := [i for i, w in enumerate(spelled) if w]:
            buckets, starts, scripts = trigrams([spelled[i] for i in lettered])
            out[lettered] = np.add.reduceat(self.table[buckets], starts, axis=0) + self.allowed[scripts]
        return out

    def number(self, texts: list[list[str]]) -> list[np.ndarray]:
        """The words of each text as rows of ``scores``."""
        if self.held > KEPT_CHARACTERS or self.scores is None:
            self.numbers, self.held = {}, 0
            self.scores = np.zeros((0, len(self.languages) + 1), dtype=np.float32)
        new = list(set().union(*texts).difference(self.numbers))
        weight = np.array([[len(letters(w))] for w in new], dtype=np.float32).reshape(-1, 1)
        self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new)), strict=True))
        self.scores = np.concatenate([self.scores, np.concatenate([self.word_scores(new), weight], axis=1)])
        self.held += sum(map(len, new))
        at = self.numbers.__getitem__
        return [np.fromiter(map(at, words), dtype=np.int32, count=len(words)) for words in texts]

    def label(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The language of every word of every text in a row, the words' letters, and the words per text."""
        numbered = self.number([t.lower().split() for t in texts])
        counts = np.array([len(n) for n in numbered], dtype=np.int64)
        rows = self.scores[np.concatenate(numbered)] if len(numbered) else np.zeros((0, len(self.languages) + 1))
        return self._viterbi(rows[:, :-1], counts), rows[:, -1], counts

    def _viterbi(self, scores: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Best labels under the switching penalty; all texts advance together, word by word."""
        order = np.argsort(-counts, kind="stable")
        starts = (np.cumsum(counts) - counts)[order]
        active = np.searchsorted(-counts[order], -np.arange(1, counts.max(initial=0) + 1), side="right").tolist()
        labels = np.zeros(len(scores), dtype=np.int16)
        if not active or not scores.shape[1]:
            return labels
        # For each word: the best label before it, and whether a label is better reached from there.
        leader, switched = np.zeros(len(scores), dtype=np.int16), np.zeros(scores.shape, dtype=bool)
        total = scores[starts[: active[0]]]
        final = np.zeros(len(counts), dtype=np.int16)
        for t, n in enumerate([*active[1:], 0], start=1):
            if n < len(total):
                final[n : len(total)] = total[n:].argmax(axis=1)
                total = total[:n]
                if not n:
                    break
            at = starts[:n] + t
            best = total.max(axis=1, keepdims=True)
            leader[at] = total.argmax(axis=1)
            jump = best - self.switch_penalty
            switched[at] = total < jump
            # Relative to the best, so that long texts keep their precision.
            total = np.maximum(total, jump) - best + scores[at]
        label = final[: active[-1]]
        for t in range(len(active) - 1, -1, -1):
            n = active[t]
            if len(label) < n:
                label = np.concatenate([label, final[len(label) : n]])
            at = starts[:n] + t
            labels[at] = label
            if t:
                label = np.where(switched[at, label], leader[at], label)
        return labels

    def main_language(self, texts: list[str]) -> dict[str, list]:
        """The language with most letters in each text, and its share of the letters."""
        labels, weight, counts = self.label(texts)
        width = max(len(self.languages), 1)
        text_of_word = np.repeat(np.arange(len(texts)), counts)
        shares = np.bincount(text_of_word * width + labels, weight, len(texts) * width).reshape(-1, width)
        total, best = shares.sum(axis=1), shares.argmax(axis=1)
        known = (total > 0) & bool(self.languages)
        return {
            "lang_pred": [self.languages[b] if k else UNDETERMINED for b, k in zip(best, known, strict=True)],
            "score": np.where(known, shares.max(axis=1) / np.maximum(total, 1), 0).tolist(),
        }

    def spans(self, texts: list[str]) -> list[list[dict]]:
        """Runs of words of one language per text: first word, word after the last, language."""
        labels, _, counts = self.label(texts)
        out, start = [], 0
        for n in counts.tolist():
            own = labels[start : start + n]
            cuts = [0, *(np.flatnonzero(own[1:] != own[:-1]) + 1).tolist(), n] if n and self.languages else [0]
            out.append([{"start": a, "end": b, "lang": self.languages[own[a]]} for a, b in zip(cuts, cuts[1:])])
            start += n
        return out


def fit_languages(labelled: DataFrame, documents: int = FIT_DOCUMENTS) -> LanguageModel:
    """Count letter trigrams per language in about ``documents`` rows of ``doc_id, text, lang``.

    Each task adds up its own texts; at most one row per language, bucket or
    script comes to the driver.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                words.setdefault(lang, Counter()).update(text.lower().split())
        for lang, found in words.items():
            merged = Counter()
            for word, n in found.items():
                merged[letters(word)] += n
            merged.pop("", None)
            if not merged:
                continue
            buckets, starts, scripts = trigrams(list(merged))
            times = np.fromiter(merged.values(), dtype=np.int64)
            per_trigram = np.repeat(times, np.diff([*starts, len(buckets)]))
            sums = np.bincount(buckets, per_trigram, BUCKETS + len(_NAMES))
            sums[BUCKETS:] += np.bincount(scripts, times, len(_NAMES))
            at = np.flatnonzero(sums)
            yield pa.RecordBatch.from_pydict({"lang": [lang] * len(at), "bucket": at, "n": sums[at].astype(np.int64)})

    sample = hash_sample(labelled.where(F.col("lang").isNotNull()), "doc_id", documents)
    counted = sample.select("lang", whole_text().alias("text")).mapInArrow(count, "lang string, bucket bigint, n bigint")
    rows = counted.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow().to_pydict()
    languages = sorted(set(rows["lang"]))
    counts = np.zeros((BUCKETS + len(_NAMES), len(languages)))
    counts[rows["bucket"], [languages.index(x) for x in rows["lang"]]] = rows["n"]
    trigram, script = counts[:BUCKETS] + 0.5, counts[BUCKETS:]
    written = script >= 0.01 * script.sum(axis=0)
    allowed = np.where(written | ~written.any(axis=1, keepdims=True), 0, RULED_OUT)
    table = np.log(trigram / trigram.sum(axis=0))
    # Only differences between languages matter.
    table -= table.mean(axis=1, keepdims=True) if languages else 0
    return LanguageModel(languages, table.astype(np.float32), allowed.astype(np.float32))


def identify_language(df: DataFrame, model: LanguageModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the share of letters in that language.

    A text without a letter (null and empty ones too) gets ``und`` and 0, as
    does every text if the model has seen no language.
    """
    return map_texts(df, text, model.main_language, "lang_pred string, score double", keep)


def language_spans(df: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``spans``: the first word, the word after the last, and the language of each run."""
    return map_texts(
        df, text, lambda texts: {"spans": model.spans(texts)}, "spans array<struct<start:bigint,end:bigint,lang:string>>"
    )


def language_of_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Identify the main language of all documents; one fifth of them, ``held_out``, is never learned from."""
    docs = read_table(spark, tables_dir, "documents").withColumn("held_out", hash_fold("doc_id", 5) == 0)
    model = fit_languages(docs.where(~F.col("held_out")))
    return identify_language(docs, model, keep=["doc_id", "held_out"])
