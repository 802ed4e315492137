"""Ingesting again: lasting vertex ids, and one canonical spelling per code."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.columns import is_present
from typedgraph.functions.vocabulary import DISEASE, DRUG
from typedgraph.operators.ids import dense_index
from typedgraph.storage import materialize

LOWEST_ID, HIGHEST_ID = -(1 << 63), (1 << 63) - 1


def keep_ids(vertices: DataFrame, saved: DataFrame, used_ids: DataFrame) -> DataFrame:
    """``id, type, code, saved_id``: distinct ``type, code`` with their saved ids, and new ids for the others.

    ``saved``: ``id, type, code``; of several ids, the smallest is kept.  New
    ids follow each other above the highest of ``used_ids`` (column ``id``), or
    below the lowest if there is no room above, so they never meet an id in
    use.  What was saved once keeps its id in every later run.
    """
    known = saved.groupBy("type", "code").agg(F.min("id").alias("saved_id"))
    found = materialize(vertices.join(known, ["type", "code"], "left"), "vertices-with-saved-ids")
    new = dense_index(found.where("saved_id is null").select("type", "code"), ["type", "code"], "place")
    new = materialize(new, "new-vertices")
    lowest, highest = used_ids.agg(F.min("id"), F.max("id")).first()
    count = new.count()
    if highest is None:
        first = 0
    elif highest + count <= HIGHEST_ID:
        first = highest + 1
    elif lowest - count >= LOWEST_ID:
        first = lowest - count
    else:
        raise ValueError("no room for new vertex ids above or below those in use")
    kept = found.where("saved_id is not null").select(F.col("saved_id").alias("id"), "type", "code", "saved_id")
    return kept.unionByName(
        new.select((F.col("place") + F.lit(first)).alias("id"), "type", "code", F.lit(None).cast("bigint").alias("saved_id"))
    )


def edge_counts(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Add ``out_edges, in_edges`` to vertices: edges ``src, dst`` that leave and enter them, repeated ones counted."""
    ends = edges.select(
        F.inline(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("leaves")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("leaves")),
            )
        )
    )
    counts = ends.groupBy("id").agg(F.sum("leaves").alias("out_edges"), F.sum(1 - F.col("leaves")).alias("in_edges"))
    filled = [F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("out_edges", "in_edges")]
    return vertices.join(counts, "id", "left").select(*vertices.columns, *filled)


def spellings(treats: DataFrame, interacts: DataFrame) -> DataFrame:
    """``type, code, canonical, spellings``: every stored code and the spelling that stands for it.

    Codes of one type that are equal without outer spaces and tabs and in lower
    case are spellings of one thing.  The most frequent one stands for all, of
    several the first in code-point order; ``spellings`` counts them.
    """
    named = ((treats, DISEASE, "disease"), (treats, DRUG, "drug"), (interacts, DRUG, "drug1"), (interacts, DRUG, "drug2"))
    codes = [df.select(F.lit(kind).alias("type"), F.col(column).alias("code")) for df, kind, column in named]
    stored = codes[0].unionByName(codes[1]).unionByName(codes[2]).unionByName(codes[3]).where(is_present("code"))
    counted = stored.groupBy("type", "code").agg(F.count(F.lit(1)).alias("n"))
    counted = materialize(counted.withColumn("norm", F.lower(F.btrim("code", F.lit(" \t")))), "code-counts")
    best = F.min(F.struct((-F.col("n")).alias("rank"), "code"))
    groups = counted.groupBy("type", "norm").agg(best.alias("best"), F.count(F.lit(1)).alias("spellings"))
    groups = materialize(groups.select("type", "norm", F.col("best.code").alias("canonical"), "spellings"), "spelling-groups")
    return counted.join(groups, ["type", "norm"]).select("type", "code", "canonical", "spellings")


def respell(df: DataFrame, column: str, kind: str, replaced: DataFrame) -> DataFrame:
    """``df`` with the codes of a column replaced as ``type, code, canonical`` says; other codes stay."""
    those = replaced.where(F.col("type") == F.lit(kind)).select(F.col("code").alias(column), F.col("canonical").alias("_canonical"))
    joined = df.join(those, column, "left")
    return joined.select(*[F.coalesce("_canonical", column).alias(column) if c == column else F.col(c) for c in df.columns])
