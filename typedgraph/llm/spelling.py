"""Spelling variants: words that differ from a far more frequent word in one letter.

Two words are near if one inserted, deleted or replaced letter turns one into
the other.  Near words share at least half of their letters at the beginning or
at the end, of what is then left again half, and so on.  So words are dealt into
blocks by the letters shared in this way, until at most ``OPEN`` letters differ
within a block.  Two near words meet in some block, and the number of ways to
fill the open letters, not the size of the corpus, bounds a block.

Within a block a bit-sliced index finds the near words: for each position and
letter, the bits of the words that have this letter there.  One pass over the
letters of a word keeps the set of words without an error so far and the sets
with one error: replaced letters at the same position, inserted and deleted ones
at shifted positions.  All words of the block advance at once in each step.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typedgraph.storage import materialize, release

LETTERS = "A-Za-zÀ-ÿ"
#: Letters in which the words of a block may differ, at most.
OPEN = 4
#: How many times more frequent than a variant its form is, at least.
RATIO = 10


def letter_runs(text: Column, shortest: int = 1) -> Column:
    """The maximal runs of Latin letters in a text that have ``shortest`` letters or more (null: null)."""
    return F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{shortest},}}"), F.lit(0))


def lower_ascii(word: Column) -> Column:
    """A to Z in lower case; other letters stay as they are."""
    return F.translate(word, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def count_words(words: DataFrame, least: int = 2) -> DataFrame:
    """``word, n`` for every word that occurs at least ``least`` times; nulls are left out."""
    counts = words.where("word is not null").groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    return counts.where(F.col("n") >= least)


@lru_cache(maxsize=None)
def cuts(longest: int) -> tuple[tuple[int, int, tuple[tuple[int, int], ...]], ...]:
    """How to find the blocks of words whose longer partner has ``longest`` letters.

    Each way says how many letters are shared in front and at the end, and
    which places must differ, since words that agree there meet in another way.
    """

    def halve(front: int, back: int, differing: tuple[tuple[int, int], ...]) -> Iterator[tuple]:
        left = longest - front - back
        if left <= OPEN:
            yield front, back, differing
            return
        half = left // 2
        yield from halve(front + half, back, differing)
        yield from halve(front, back + half, (*differing, (front, front + half)))

    return tuple(halve(0, 0, ()))


def block_keys(word: str) -> Iterator[str]:
    """The blocks of a word: the length of the longer word, the letters shared in front, and the shared letters."""
    for longest in (len(word), len(word) + 1):
        for front, back, _ in cuts(longest):
            yield f"{longest} {front} {word[:front]}{word[len(word) - back :]}"


def near_in_block(key: str, words: list[str]) -> Iterator[tuple[int, int]]:
    """For every word of a block with near words: its position, and the positions of those as bits."""
    longest, front = map(int, key.split(" ", 2)[:2])
    back, differing = next((b, d) for f, b, d in cuts(longest) if f == front)
    opened = [w[front : len(w) - back] for w in words]
    at: list[dict[str, int]] = [defaultdict(int) for _ in range(longest - front - back + 1)]
    agree: list[dict[str, int]] = [defaultdict(int) for _ in differing]
    long = 0
    for i, (word, letters) in enumerate(zip(words, opened, strict=True)):
        bit = 1 << i
        for p, letter in enumerate(letters):
            at[p][letter] |= bit
        for same, (a, b) in zip(agree, differing, strict=True):
            same[word[a:b]] |= bit
        if len(word) == longest:
            long |= bit
    everything = (1 << len(words)) - 1
    short = everything ^ long
    for i, letters in enumerate(opened):
        exact = everything
        if long >> i & 1:
            replaced = lacking = 0
            for p, letter in enumerate(letters):
                here = at[p].get(letter, 0)
                lacking = exact | (lacking & at[p - 1].get(letter, 0) if p else 0)
                replaced = (replaced & here) | (exact & ~here)
                exact &= here
            near = (replaced & long) | (lacking & short)
        else:
            added = everything
            for p, letter in enumerate(letters):
                exact &= at[p].get(letter, 0)
                added = (added & at[p + 1].get(letter, 0)) | exact
            near = added & long
        if near:
            for same, (a, b) in zip(agree, differing, strict=True):
                near &= ~same[words[i][a:b]]
            if near:
                yield i, near


def near_words(vocabulary: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: of each word that has near words, how many, and the most frequent one.

    ``vocabulary`` has distinct words and their counts, ``word, n``.  Of equally
    frequent near words, the first in code-point order counts.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [list(block_keys(w)) for w in batch.column(0).to_pylist()]
            rows = pa.array([i for i, k in enumerate(keys) for _ in k], pa.int32())
            dealt = [pa.array([k for ks in keys for k in ks], pa.string()), *batch.take(rows).columns]
            yield pa.RecordBatch.from_arrays(dealt, names=["block", "word", "n"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found(rows: list[tuple[str, str, int]]) -> Iterator[tuple[str, int, str, int]]:
            for i, near in near_in_block(rows[0][0], [r[1] for r in rows]):
                # The most frequent words come first.
                _, form, n = rows[(near & -near).bit_length() - 1]
                yield rows[i][1], near.bit_count(), form, n

        def pack(out: list[tuple]) -> pa.RecordBatch:
            columns = [pa.array(c, t) for c, t in zip(zip(*out, strict=True), kinds, strict=True)]
            return pa.RecordBatch.from_arrays(columns, names=["word", "n_near", "form", "form_n"])

        kinds = [pa.string(), pa.int64(), pa.string(), pa.int64()]
        rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
        out: list[tuple] = []
        for _, block in groupby(rows, itemgetter(0)):
            members = list(block)
            if len(members) > 1:
                out.extend(found(members))
            if len(out) > 20_000:
                yield pack(out)
                out = []
        if out:
            yield pack(out)

    blocks = vocabulary.select("word", "n").mapInArrow(deal, "block string, word string, n bigint")
    blocks = blocks.repartition("block").sortWithinPartitions("block", F.desc("n"), "word")
    pairs = blocks.mapInArrow(search, "word string, n_near bigint, form string, form_n bigint")
    best = F.min(F.struct((-F.col("form_n")).alias("rank"), "form")).alias("best")
    return (
        pairs.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best)
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.rank")).alias("form_n"))
    )


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root``: where each word of ``word, form`` ends if its form is replaced by that one's form, and so on.

    Each round doubles the steps taken.  Forms must not lead back to a word.
    """
    steps = materialize(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")), "spelling-forms")
    while True:
        beyond = steps.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        further = steps.join(beyond, "root", "left").select(
            "word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")
        )
        following = materialize(further, "spelling-forms")
        release(steps)
        steps = following
        if steps.where("moved").isEmpty():
            return steps.select("word", "root")


def group_spellings(vocabulary: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group the spelling variants of a vocabulary of distinct words, ``word, n``.

    Returns one row per word: ``form``, its most frequent near word if that is
    at least ``ratio`` times as frequent, else null; ``root``, the last of the
    forms that follow (the word itself without any); ``n``; ``n_near``, how
    many near words it has; ``form_n``, how often the form occurs.  An empty
    vocabulary gives no rows.
    """
    if ratio < 2:
        raise ValueError("a form must be at least twice as frequent as its variants")
    words = materialize(vocabulary.select("word", "n"), "vocabulary")
    known = words.join(near_words(words), "word", "left")
    frequent = F.col("form_n") >= ratio * F.col("n")
    known = materialize(
        known.select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(frequent, F.col("form")).alias("form"),
            F.when(frequent, F.col("form_n")).alias("form_n"),
        ),
        "near-words",
    )
    roots = last_forms(known.where("form is not null"))
    return known.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
