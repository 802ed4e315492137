"""A training corpus from raw documents, in five stages.

Each stage takes the documents that the one before it kept.  All but the last
return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.decontamination import without_items
from typedgraph.llm.language import UNDETERMINED, fit_languages
from typedgraph.llm.near_duplicates import near_duplicate_groups
from typedgraph.llm.quality import fit_quality
from typedgraph.llm.sentencepieces import encode_texts, read_model
from typedgraph.llm.texts import keep_texts, labelled_texts, read_table
from typedgraph.storage import materialize, new_work_dir

#: Least share of a text's letters that its main language must have.
LANGUAGE_SHARE = 0.5


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents of quality 0.5 or more; texts without lines get the share of good documents and stay."""
    model = fit_quality(labelled_texts(spark, sf_dir, "quality", 3, 1))
    return keep_texts(docs, "text", lambda texts: [s >= 0.5 for s in model.text_quality(texts)])


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with a main language; those without a letter, or with no language in most of the text, go."""
    model = fit_languages(read_table(spark, sf_dir, "documents"))

    def test(texts: list[str]) -> list[bool]:
        found = model.main_language(texts)
        pairs = zip(found["lang_pred"], found["score"], strict=True)
        return [lang != UNDETERMINED and score >= LANGUAGE_SHARE for lang, score in pairs]

    return keep_texts(docs, "text", test)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each group of near duplicates: that of the smallest id, or any if none has an id.

    Rows are told apart by a number written with them, since ids may be missing or repeated.
    """
    rows = materialize(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered-documents")
    place = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row").alias("place")
    groups = near_duplicate_groups(rows.select(place, "text"), "place")
    others = materialize(groups.where("place._row != component_id._row").select("place._row"), "near-duplicates")
    return rows.join(others, "_row", "left_anti").select(*docs.columns)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_items(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """``doc_id``, token ids with an end id, and the text decoded from them."""
    model = read_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_texts(docs, model, keep=["doc_id"])


STAGES = [
    ("quality", keep_good),
    ("language", keep_identified),
    ("near_duplicates", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written to the checkpoint folder and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_work_dir(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
