"""Every text operator on small rows made up for these tests, odd ones included."""

import functools
import math
import os
import random
import tracemalloc
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from typedgraph.llm import context_trees, decontamination, fingerprints, language, near_duplicates, quality
from typedgraph.llm import sentencepieces, sharding, token_files, toxicity
from typedgraph.storage import materialize

ODD = [None, "", "   ", "word", "\x00", "a  b\n\n c", "Ünï 日本語 🙂", "x" * 5000, "same text twice", "same text twice"]


@pytest.fixture(scope="module")
def odd(spark):
    """Odd texts, a null id, and columns whose names the operators use themselves."""
    rows = [(i if i else None, t, "clash", 1) for i, t in enumerate(ODD)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, score string, word int")


@pytest.fixture(scope="module")
def piece_model():
    return sentencepieces.read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def random_texts(n, seed=5):
    pick = random.Random(seed)
    parts = ["a", "the", " ", "  ", "▁", "\n", "é", "<", "'s", "12", "日", "🙂", "ing", "\xa0", "\x85", "er"]
    return ["".join(pick.choice(parts) for _ in range(pick.randint(0, 60))) for _ in range(n)]


def test_sentencepiece_ids_and_texts_equal_the_library(piece_model):
    texts = [t or "" for t in ODD] + random_texts(1500)
    codec = sentencepieces.PieceCodec(piece_model)
    library = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
    expected = library.encode(texts, add_eos=True)
    got = list(codec.code(texts))
    assert [ids for ids, _ in got] == [" ".join(map(str, ids)) for ids in expected]
    assert [text for _, text in got] == [library.decode(ids) for ids in expected]
    assert [codec.decode(ids) for ids in expected] == [library.decode(ids) for ids in expected]


def test_texts_are_decoded_from_their_ids(piece_model):
    codec = sentencepieces.PieceCodec(piece_model)
    codec.known["cat"] = codec.learn(["dog"])["dog"]  # a wrong entry, made up for this test
    assert [text for _, text in codec.code(["a cat sat"])] == ["a dog sat"]


def test_single_word_agenda_equals_the_batched_one(piece_model):
    codec = sentencepieces.PieceCodec(piece_model)
    words = [w for t in random_texts(300) for w in codec.words(t) if len(w) <= sentencepieces.KEPT_LENGTH]
    assert codec.encode_words(words) == [codec.encode_word(w) for w in words]


def test_encoded_rows_keep_their_columns(odd, piece_model):
    got = sentencepieces.encode_texts(odd, piece_model).collect()
    assert len(got) == len(ODD) and got[0].ids == [2] and got[0].decoded == "" and got[0].word == 1
    assert sentencepieces.encode_texts(odd.where("false"), piece_model).count() == 0


def test_token_files_hold_the_library_ids(spark, odd, scratch):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    library = Tokenizer.from_str(definition)
    # Made-up texts that hold the tokenizer's end mark.
    marked = ["<|endoftext|>", "one <|endoftext|> two<|endoftext|>\n three", "<|endoftext"]
    texts = [t or "" for t in ODD] + random_texts(1500) + marked
    coder = token_files.SegmentCoder(definition)
    expected = [e.ids for e in library.encode_batch(texts, add_special_tokens=False)]
    assert [np.frombuffer(p, coder.dtype).tolist() for p in coder.pack(texts)] == expected
    parts = token_files.write_token_files(odd, scratch, definition, 0)
    got = token_files.read_token_files(spark, scratch, parts, coder.dtype.str).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, *range(1, len(ODD))]
    assert [r.n_tokens for r in got] == [len(ids) + 1 for ids in expected[: len(ODD)]]
    assert [r.start for r in got] == np.cumsum([0, *[r.n_tokens for r in got[:-1]]]).tolist()


@pytest.mark.parametrize("n", [1, 2, 3, 16, 1000])
def test_permutation_is_a_bijection_with_an_inverse(n):
    places = sharding.permute(np.arange(n), n)
    assert sorted(places.tolist()) == list(range(n))
    assert sharding.unpermute(places, n).tolist() == list(range(n))


def test_shards_are_even_and_slots_have_no_gaps(spark, odd):
    got = sharding.shard_rows(odd, 4, ["doc_id"]).collect()
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(4)]
    assert sorted(map(len, slots)) == [2, 2, 3, 3] and all(s == list(range(len(s))) for s in slots)
    assert sharding.shard_rows(odd.where("false"), 4, ["doc_id"]).count() == 0


def test_links_within_the_radius_equal_brute_force(spark):
    pick = np.random.default_rng(3)
    centres = pick.integers(0, 2**63, 60, dtype=np.int64)
    near = [c ^ sum(1 << int(b) for b in pick.choice(62, k, replace=False)) for c in centres for k in (1, 2, 3, 4, 6)]
    values = sorted({int(v) for v in [*centres, *near, 0]})
    got = {(r.src, r.dst) for r in near_duplicates.links(spark.createDataFrame([(v,) for v in values], "simhash bigint")).collect()}
    assert got == {(a, b) for a in values for b in values if a < b and bin(a ^ b).count("1") <= 3}


def test_near_duplicate_groups_of_odd_rows(odd):
    got = near_duplicates.near_duplicate_groups(odd).collect()
    by_id = {r.doc_id: r for r in got}
    assert len(got) == len(ODD) and by_id[9].component_id == by_id[8].component_id == 8
    assert by_id[None].simhash == by_id[1].simhash == by_id[2].simhash == 0 and by_id[2].component_id == 1


def test_language_spans_of_a_mixed_text(spark):
    latin, cyrillic = "the cat sat on the mat with that hat ", "кот сидел на коврике и смотрел в окно "
    rows = [(i, t * 3, lang) for i, (t, lang) in enumerate([(latin, "en"), (cyrillic, "ru")] * 3)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.spans([latin + cyrillic]) == [[{"start": 0, "end": 9, "lang": "en"}, {"start": 9, "end": 17, "lang": "ru"}]]
    assert model.main_language(["", "12 %", latin])["lang_pred"] == ["und", "und", "en"]


def test_line_marginals_equal_enumeration():
    model = quality.LineModel(np.array([1.0]), np.array([[0.3, -0.2], [0.1, 0.7]]), 0.5)
    scores = np.array([0.5, -1.0, 2.0])
    weights = {}
    for labels in np.ndindex(2, 2, 2):
        turns = sum(model.change[a, b] for a, b in zip(labels, labels[1:]))
        weights[labels] = np.exp(scores @ np.array(labels) + turns)
    expected = [sum(w for y, w in weights.items() if y[i]) / sum(weights.values()) for i in range(3)]
    assert np.allclose(model.line_quality(scores[:, None], np.array([3])), expected)


def test_quality_separates_made_up_junk():
    good, bad = "A plain sentence stands here.\nAnd another one follows it.", "BUY!! NOW!!\nBUY!! NOW!! BUY!! NOW!!"
    model = quality.fit_lines([good, bad] * 10, np.array([1, 0] * 10))
    scores = model.text_quality([good, bad, "", " \n "])
    assert scores[0] > 0.9 and scores[1] < 0.1 and scores[2] == scores[3] == 0.5


def test_toxicity_learns_from_positive_and_unlabelled_texts():
    # Made-up texts: "blarg" stands for an insult.
    plain = [f"word{i % 7} other{i % 5} text" for i in range(270)]
    toxic = [f"word{i % 7} blarg text" for i in range(60)]
    model = toxicity.fit_words(toxic[:30], plain + toxic[30:], 0.1)
    assert model.score("you blarg") >= 0.7 > 0.3 > model.score("other text") and 0 <= model.score("") < 0.3


def test_every_telling_word_counts():
    # Made-up words stand for insults.
    insults = [f"q{a}{b}" for a in "abcdefghijklmnopqrstuvwxyz" for b in "abcdefghijklmnopqrstuvwxyz"]
    toxic, plain = [" ".join(insults)] * 30, ["plain text"] * 270
    assert len(toxicity.telling_words(toxic, plain)) == len(insults)
    assert toxicity.fit_words(toxic, plain, 0.1).weights.keys() == {w.encode() for w in insults}


def test_fingerprints_estimate_generalised_jaccard(spark, odd):
    a, b = " ".join(f"w{i}" for i in range(300)), " ".join(f"w{i}" for i in range(100, 400))
    df = spark.createDataFrame([(1, a), (2, b), (3, a)], "id bigint, text string")
    got = {r.id: r.samples for r in fingerprints.weighted_fingerprints(df, ["id"], samples=512).collect()}
    assert got[1] == got[3] and abs(np.mean(np.array(got[1]) == np.array(got[2])) - 0.5) < 0.09
    assert fingerprints.weighted_fingerprints(odd, ["doc_id"]).count() == len(ODD)


def test_fingerprints_of_long_texts_with_repeated_words(spark):
    counts = np.random.default_rng(1).zipf(1.6, (2, 20_000)).clip(max=50)
    counts[1, ::2] = counts[0, ::2]
    texts = [" ".join(np.repeat([f"w{i}" for i in range(20_000)], n)) for n in counts]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, text string")
    a, b = (np.array(r.samples) for r in fingerprints.weighted_fingerprints(df, ["id"], samples=2048).orderBy("id").collect())
    assert abs(np.mean(a == b) - counts.min(axis=0).sum() / counts.max(axis=0).sum()) < 0.035


def test_benchmark_items_are_found_and_clean_texts_are_left(spark, odd):
    item = " ".join(f"item{i}" for i in range(30))
    other = " ".join(f"plain{i}" for i in range(80))
    docs = spark.createDataFrame(
        [(1, f"{other} {item.upper()} {other}"), (2, other), (3, item[: len(item) // 2]), (None, item), (5, None)],
        "doc_id bigint, text string",
    )
    items = spark.createDataFrame([(7, item), (8, None), (9, " ")], "item_id bigint, text string")
    found = [(r.doc_id, r.item_id, r.start, r.similarity) for r in decontamination.find_items(docs, items).collect()]
    assert sorted(found, key=str) == [(1, 7, 80, 1.0), (None, 7, 0, 1.0)]
    assert {r.doc_id for r in decontamination.without_items(docs, items).collect()} == {2, 3, 5}
    assert decontamination.without_items(odd, items).columns == odd.columns


def test_context_trees_give_a_distribution():
    data = np.frombuffer(b"the then that a \n", dtype=np.uint8)
    keys = context_trees.byte_keys(data, np.array([0]))
    start = keys[:1] & ~np.uint64(255)
    every = start + np.arange(256, dtype=np.uint64)
    known, at = np.unique(np.concatenate([keys, every]), return_inverse=True)
    counts = np.bincount(at[: len(keys)], minlength=len(known)) * 5
    chances = context_trees.log10_bytes(known, context_trees.build(known, counts, 0))[np.isin(known, every)]
    assert abs((10**chances).sum() - 1) < 1e-9 and chances.argmax() == ord("t")


def weighted_trees(trained: list[bytes]):
    """The log10-probability of a text by context-tree weighting, node by node."""
    depth, seen, longer = context_trees.DEPTH, defaultdict(lambda: [0, 0]), defaultdict(set)

    def decisions(text):
        for i, byte in enumerate(text):
            context = text[:i][::-1][:depth].ljust(depth, b"\0")
            for bit in range(8):
                yield context, (bit, byte >> (8 - bit)), byte >> (7 - bit) & 1

    for text in trained:
        for context, decided, one in decisions(text):
            for d in range(depth + 1):
                seen[context[:d], decided][one] += 1
                if d < depth:
                    longer[context[:d], decided].add(context[: d + 1])

    def log_kt(node):
        zeros, ones = seen[node]
        return math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)

    @functools.cache
    def log_block(node):
        if len(node[0]) == depth:
            return log_kt(node)
        return np.logaddexp(log_kt(node), sum(log_block((c, node[1])) for c in longer[node])) - math.log(2)

    def chance_of_one(context, decided, d=0):
        node = context[:d], decided
        if node not in seen:
            return 0.5
        zeros, ones = seen[node]
        own = (ones + 0.5) / (zeros + ones + 1)
        if d == depth or (context[: d + 1], decided) not in seen:
            return own
        stop = 0.5 * math.exp(log_kt(node) - log_block(node))
        return stop * own + (1 - stop) * chance_of_one(context, decided, d + 1)

    def score(text):
        chances = ((chance_of_one(c, decided), one) for c, decided, one in decisions(text))
        return sum(math.log10(p if one else 1 - p) for p, one in chances)

    return score


@pytest.mark.parametrize("block", [1, 9, 1 << 20])
def test_scores_equal_trees_built_node_by_node(spark, monkeypatch, block):
    monkeypatch.setattr(context_trees, "BLOCK_BYTES", block)
    texts = ["a b a b c", "a b", "Bold  words", "a b zz c", "", "new a words", None, "c", "\u00e9 bold", "a\tb a b d"]
    rows = spark.createDataFrame([(i, t, i % 5 < 3) for i, t in enumerate(texts)], "doc_id int, text string, train boolean")
    coded = [b"".join(w + b" " for w in (t or "").encode().lower().split()) + b"\n" for t in texts]
    score = weighted_trees([t for i, t in enumerate(coded) if i % 5 < 3])
    got = context_trees.score_texts(rows, F.col("train")).orderBy("doc_id").collect()
    assert [r.score for r in got] == pytest.approx([score(t) for t in coded], abs=1e-9)
    assert [r.held_out for r in got] == [i % 5 >= 3 for i in range(10)]


def test_counts_travel_in_one_row_per_slice_and_group(spark, monkeypatch):
    # Made-up texts.
    draw = random.Random(4)
    vocabulary = ["".join(draw.choices("abcdefgh", k=6)) for _ in range(300)]
    rows = [(i, " ".join(draw.choices(vocabulary, k=40))) for i in range(60)]
    df = spark.createDataFrame(rows, "doc_id int, text string").repartition(3)
    written = {}

    def noted(df, name, *options):
        written[name] = materialize(df, name, *options)
        return written[name]

    monkeypatch.setattr(context_trees, "materialize", noted)
    scores = []
    for size, groups in ((1 << 20, 1), (3000, 6)):
        monkeypatch.setattr(context_trees, "GROUP_BYTES", size)
        got = context_trees.score_texts(df, F.col("doc_id") % 7 != 2).orderBy("doc_id").collect()
        scores.append([(r.n_known, r.train_tokens, r.base_score, r.score) for r in got])
        slices = written["indexed-texts"].count()
        assert slices <= written["slice-bytes"].count() <= slices * groups
        assert slices <= written["word-totals"].count() <= slices * groups
    assert np.allclose(*scores, rtol=0, atol=1e-9)


def test_repeated_bytes_of_a_slice_are_held_once(monkeypatch):
    monkeypatch.setattr(context_trees, "BLOCK_BYTES", 1 << 14)
    draw = random.Random(3)
    words = [context_trees.END, *{bytes(draw.choices(range(97, 123), k=7)) for _ in range(2000)}]
    tokens = np.tile(np.arange(1, len(words), dtype="<u4"), 200)
    row = {"words": pa.array(words, pa.binary()), "tokens": tokens.tobytes(), "lengths": [len(tokens)], "held_out": [False]}
    tracemalloc.start()
    keys, counts = context_trees.count_bytes(row)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert counts.sum() == 8 * len(tokens) and len(keys) < 20_000
    assert peak < 20 << 20


def test_scores_of_an_empty_table(odd):
    assert context_trees.score_texts(odd.where("false"), F.lit(True)).count() == 0


def test_scores_of_odd_rows(odd):
    got = context_trees.score_texts(odd, F.col("word") == 1).collect()
    assert len(got) == len(ODD) and all(r.score < 0 and r.n_known == r.n_tokens and not r.held_out for r in got)
    assert sorted(r.n_tokens for r in got) == [1, 1, 1, 2, 2, 2, 4, 4, 4, 4]

def test_more_languages_than_a_byte_holds(spark):
    # Made-up languages, each with one word of its own.
    names = [f"l{i:03d}" for i in range(200)]
    word = {n: "".join(chr(97 + (i * k + k) % 26) for k in (3, 7, 11, 5, 9, 17)) + chr(97 + i % 26) + chr(97 + i // 26) for i, n in enumerate(names)}
    rows = [(i, " ".join([word[n]] * 50), n) for i, n in enumerate(names)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id bigint, text string, lang string"))
    assert model.main_language([r[1] for r in rows])["lang_pred"] == names


def test_no_learned_language_leaves_texts_undetermined(spark):
    rows = spark.createDataFrame([(1, "some words", None), (2, None, None)], "doc_id bigint, text string, lang string")
    found = language.identify_language(rows, language.fit_languages(rows), keep=["doc_id"]).collect()
    assert [(r.lang_pred, r.score) for r in found] == [("und", 0.0)] * 2


def test_found_items_equal_brute_force(spark):
    # Made-up items, put into made-up texts with some words replaced.
    draw = random.Random(5)
    vocabulary = [f"w{i}" for i in range(300)]
    items = [(i if i else None, " ".join(draw.choices(vocabulary, k=draw.choice([12, 40, 90])))) for i in range(12)]
    docs = []
    for d in range(60):
        body = items[d % 12][1].split()
        for _ in range(d // 12):
            body[draw.randrange(len(body))] = "other"
        docs.append((d, " ".join(draw.choices(vocabulary, k=30) + body + draw.choices(vocabulary, k=20))))

    def bag(words):
        return Counter(tuple(words[i : i + 5]) for i in range(len(words) - 4))

    expected = set()
    for d, text in docs:
        words = text.split()
        for i, item in items:
            own, n = bag(item.split()), len(item.split())
            windows = (bag(words[s : s + n]) for s in range(len(words) - n + 1))
            if any(10 * (own & w).total() >= 8 * (own | w).total() for w in windows):
                expected.add((d, i))
    found = decontamination.find_items(
        spark.createDataFrame(docs, "doc_id bigint, text string"), spark.createDataFrame(items, "item_id bigint, text string")
    )
    assert {(r.doc_id, r.item_id) for r in found.collect()} == expected
    assert 12 <= len(expected) < 60
