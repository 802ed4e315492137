"""The steps that text operators share, on texts made up for these tests."""

from typedgraph.llm.texts import map_texts


def test_texts_are_mapped_in_slices_of_the_given_size(spark):
    rows = spark.createDataFrame([(i, "x" * 1000) for i in range(40)], "doc_id int, text string").coalesce(1)
    got = map_texts(rows, "text", lambda texts: {"together": [len(texts)] * len(texts)}, "together int", ["doc_id"], 3000)
    assert got.count() == 40 and got.where("together > 3").isEmpty()
