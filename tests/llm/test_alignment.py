"""Token alignment against a walk over both token lists, on texts made up for these tests."""

import hashlib
import os
from collections import Counter

import pytest

from typedgraph.llm.alignment import Tokenizers, align_texts, alignment_digests

TEXTS = [
    None, "", " ", "  two  spaces ", "plain words, and marks.", "line\nbreaks\r\n and\ttabs ", "naïve café 漢字かな 🙂",
    "an end mark <|endoftext|> and </s> inside", "the mark ▁ for a space", "a no-break space and　a wide one", "x" * 3000,
    "words that occur again and again " * 400, "words that occur again",
]


@pytest.fixture(scope="module")
def tokenizers():
    folder = os.environ["TOKENIZER_DIR"]
    return Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))


def walk(code, text):
    """Groups of ids, found by taking the next token of the list that is behind."""
    if not text:
        return []
    ids = (code.first.encode(" " + text, add_special_tokens=False).ids, code.second.encode(text))
    tables = (code.first_bytes, code.second_bytes)
    if any(b"".join(t[i] for i in x) != (" " + text).encode() for t, x in zip(tables, ids, strict=True)):
        return []
    at, ends, group, out = [0, 0], [0, 0], ([], []), []
    while at[0] < len(ids[0]) or at[1] < len(ids[1]):
        side = 0 if ends[0] <= ends[1] else 1
        token = ids[side][at[side]]
        group[side].append(token)
        at[side] += 1
        ends[side] += len(tables[side][token])
        if ends[0] == ends[1]:
            out.append(group)
            group = ([], [])
    return out


def test_groups_and_digests_equal_a_walk_over_the_tokens(spark, tokenizers):
    df = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string").repartition(3)
    expected = {i: walk(tokenizers.aligner(), t) for i, t in enumerate(TEXTS)}
    assert [i for i, g in expected.items() if not g] == [0, 1, 8]
    got = {r.doc_id: [(g.first, g.second) for g in r.groups] for r in align_texts(df, tokenizers).collect()}
    assert got == expected

    counts = Counter((a[-1], b[-1]) for groups in expected.values() for a, b in groups)
    best = Counter()
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    for row in alignment_digests(df, tokenizers, keep=["doc_id"]).collect():
        groups = expected[row.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        text = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        assert tuple(row)[1:] == (
            sum(len(a) for a, _ in groups),
            sum(len(b) for _, b in groups),
            len(groups),
            len(links),
            sum(counts[x] == best[x[1]] for x in links),
            sum(counts[x] for x in links),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


def test_an_empty_table_and_texts_without_tokens(spark, tokenizers):
    df = spark.createDataFrame([(1, None), (2, "")], "doc_id int, text string")
    assert [r.n_a + r.count_sum for r in alignment_digests(df, tokenizers).collect()] == [0, 0]
    assert alignment_digests(df.limit(0), tokenizers).collect() == []
