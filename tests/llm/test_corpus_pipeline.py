"""Stages of the corpus pipeline on rows made up for these tests."""

import corpus_pipeline


def test_one_row_of_each_group_stays(spark):
    one, two, three = (" ".join(f"{word}{i}" for i in range(40)) for word in ("red", "green", "blue"))
    rows = [(1, one), (1, one), (2, one), (2, two), (None, three), (None, three), (None, one), (5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = corpus_pipeline.keep_one_of_each(spark, docs, "")
    assert got.columns == docs.columns
    assert sorted(map(tuple, got.collect()), key=str) == [(1, one), (2, two), (5, None), (None, three)]
