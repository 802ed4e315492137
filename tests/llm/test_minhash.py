"""Near-duplicate groups by b-bit MinHash against a comparison of all pairs, on texts made up for these tests."""

import random

import numpy as np
import pytest

from typedgraph.llm import minhash, texts
from typedgraph.llm.minhash import equal_minima, least_equal, low_bits, minima, similar_groups
from typedgraph.llm.texts import hash_bound, hash_sample
from typedgraph.storage import materialize


def shingle_set(text):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def components(texts):
    sets = {i: shingle_set(t) for i, t in texts.items()}
    label = {i: i for i in texts}

    def find(i):
        while label[i] != i:
            i = label[i]
        return i

    for a in texts:
        for b in texts:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = find(a), find(b)
                label[max(x, y)] = min(x, y)
    return {i: (len(sets[i]), find(i)) for i in texts}


def edited_copies(copies, words=60, seed=5):
    """One text and copies of it that differ in up to six words, some too far from it."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(10**6)}" for _ in range(words)]
    out = []
    for _ in range(copies):
        text = list(base)
        for place in rng.sample(range(words), rng.randrange(7)):
            text[place] = f"x{rng.randrange(10**6)}"
        out.append(" ".join(text))
    return out


@pytest.mark.parametrize("block", [minhash.BLOCK_SHINGLES, 500])
def test_groups_equal_a_comparison_of_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(minhash, "BLOCK_SHINGLES", block)
    odd = [None, "", " \t\n", "one", "ONE", "one two three", "one two three four", "Ä b c d e", "ä b c d e", "long " * 5000]
    texts = dict(enumerate(edited_copies(60) + edited_copies(20, 200, 6) + odd, 1))
    df = spark.createDataFrame([(i, t, "kept apart") for i, t in texts.items()], "doc_id bigint, text string, band string")
    got = similar_groups(df.repartition(3))
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got.collect()} == components(texts)


def test_repeated_rows_null_keys_and_an_empty_table(spark):
    rows = [(7, "a b c d e"), (7, "a b c d e"), (None, "a b c d e"), (None, "")]
    df = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = sorted([(r.doc_id, r.n_shingles, r.component_id) for r in similar_groups(df).collect()], key=str)
    assert got == [(7, 2, 7), (7, 2, 7), (None, 0, None), (None, 2, 7)]
    assert similar_groups(df.limit(0)).collect() == []


def test_kept_bits_estimate_the_similarity(spark):
    rng = np.random.default_rng(3)
    estimates = []
    for _ in range(60):
        common, own = rng.integers(0, 1 << 63, 800, dtype=np.uint64), rng.integers(0, 1 << 63, 200, dtype=np.uint64)
        estimates.append((low_bits(minima(np.concatenate([common, own[:100]]))), low_bits(minima(np.concatenate([common, own[100:]])))))
    df = spark.createDataFrame(estimates, "a array<bigint>, b array<bigint>")
    equal = np.array([r[0] for r in df.select(equal_minima(df.a, df.b)).collect()]) / 128
    assert abs(((equal - 0.25) / 0.75).mean() - 0.8) < 0.03
    assert equal.min() * 128 >= least_equal(0.8)


def test_samples_keep_their_size_however_many_rows_there_are(spark):
    assert (hash_bound(1000, 10**11) + (1 << 63)) / (1 << 64) == pytest.approx(1e-8)
    df = spark.range(200_000)
    assert 800 < hash_sample(df, "id", 5 * 10**8, total=10**11).count() < 1200
    assert hash_sample(df, "id", 200_000).count() == 200_000


def test_signatures_take_about_a_megabyte_of_text_at_a_time(spark, monkeypatch):
    sizes = []

    def noted(df, text, add, fields, keep=None, most=texts.BATCH_BYTES):
        sizes.append(most)
        return texts.map_texts(df, text, add, fields, keep, most)

    monkeypatch.setattr(minhash, "map_texts", noted)
    df = spark.createDataFrame([(1, "a b c d e")], "doc_id bigint, text string")
    assert minhash.with_signatures(df).first()["n_shingles"] == 2
    assert sizes == [1 << 20]


def test_only_compared_sets_are_written_in_full(spark, monkeypatch):
    written = {}

    def noted(df, name, *options):
        written[name] = materialize(df, name, *options)
        return written[name]

    monkeypatch.setattr(minhash, "materialize", noted)
    monkeypatch.setattr(minhash, "release", lambda df: None)
    alone = [" ".join(f"{i}-{j}" for j in range(50)) for i in range(30)]
    near = [" ".join(["a", *(f"w{j}" for j in range(60)), end]) for end in "xy"]
    df = spark.createDataFrame(list(enumerate(alone + near)), "doc_id bigint, text string")
    assert {r.component_id for r in similar_groups(df).collect()} == set(range(31))
    full = {name for name, df in written.items() if "shingles" in df.columns}
    assert full == {"compared-sets", "sets-of-split-families"}
    assert written["compared-sets"].count() == 2
