"""Spelling variants against a comparison of all pairs of words made up for these tests."""

import random

import pytest

from typedgraph.llm.spelling import count_words, group_spellings, letter_runs


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def grouped(counts, ratio=10):
    forms, out = {}, {}
    for w, n in counts.items():
        others = [v for v in counts if near(w, v)]
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        forms[w] = best if best is not None and counts[best] >= ratio * n else None
        out[w] = len(others)
    found = {}
    for w, n in counts.items():
        root = w
        while forms[root]:
            root = forms[root]
        found[w] = (forms[w], root, n, out[w], counts[forms[w]] if forms[w] else None)
    return found


def result(df):
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in df.collect()}


@pytest.mark.parametrize("letters,longest", [("ab", 9), ("abé", 14)])
def test_groups_equal_a_comparison_of_all_pairs(spark, letters, longest):
    rng = random.Random(longest)
    words = {"".join(rng.choice(letters) for _ in range(rng.randint(1, longest))) for _ in range(400)}
    counts = {w: 10 ** rng.randrange(5) for w in words}
    df = spark.createDataFrame(list(counts.items()), "word string, n bigint")
    assert result(group_spellings(df)) == grouped(counts)


def test_forms_are_followed_to_the_last(spark):
    chain = {"aaaaaaaa"[:i] + "bbbbbbbb"[i:]: 10**i for i in range(9)}
    df = spark.createDataFrame(list(chain.items()), "word string, n bigint")
    assert {r.root for r in group_spellings(df).collect()} == {"aaaaaaaa"}


def test_words_are_runs_of_latin_letters_and_an_empty_vocabulary_has_no_rows(spark):
    df = spark.createDataFrame([("Straße 12x, naïve",), (None,), ("",)], "text string")
    assert df.select(letter_runs(df.text, 2)).collect()[0][0] == ["Straße", "naïve"]
    words = spark.createDataFrame([("a",), ("a",), (None,), ("b",)], "word string")
    assert [tuple(r) for r in count_words(words).collect()] == [("a", 2)]
    assert group_spellings(count_words(words).limit(0)).collect() == []
