"""What diseases and their drugs have in common: similar diseases, conflicting treatments.

Both searches start from what is rare.  Similar diseases meet at the rarest of
their drugs, and conflicts are found from interacting drugs, in the shorter of
their two lists of diseases.  So neither a drug that treats everything nor a
disease that everything treats makes all pairs of its partners.  Joined tables
are written first, which lets Spark split the rows of a hub among several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import DISEASE, DRUG
from typedgraph.model import Graph
from typedgraph.storage import materialize


def treated_by(graph: Graph) -> DataFrame:
    """Distinct ``disease, drug`` ids joined by at least one edge from the disease to the drug, written."""
    vertices = materialize(graph.vertices.where("type is not null").select("id", "type"), "typed-vertices")
    diseases = vertices.where(F.col("type") == F.lit(DISEASE)).select(F.col("id").alias("disease"))
    drugs = vertices.where(F.col("type") == F.lit(DRUG)).select(F.col("id").alias("drug"))
    pairs = graph.edges.select(F.col("src").alias("disease"), F.col("dst").alias("drug"))
    known = pairs.join(diseases, "disease", "left_semi").join(drugs, "drug", "left_semi")
    return materialize(known.distinct(), "treated-by")


def similar_sets(members: DataFrame, least_shared: int = 3, similarity: float = 0.5) -> DataFrame:
    """All pairs of sets whose Jaccard similarity and number of shared members are high enough.

    ``members``: distinct ``owner, member``, read several times.  Returns
    ``a, b, shared, similarity`` with ``a < b``.

    A set of n members shares at least ``k = max(least_shared, similarity * n)``
    with any similar one.  With members in order of their frequency, the two
    sets then have one in common among their first ``n - k + 1``; only those
    rare ones are joined.  Sizes rule out further pairs before the rest is counted.
    """
    frequencies = members.groupBy("member").agg(F.count(F.lit(1)).alias("frequency"))
    sizes = members.groupBy("owner").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_shared)
    sizes = materialize(sizes, "set-sizes")
    ranked = members.join(sizes, "owner").join(frequencies, "member")
    place = F.row_number().over(Window.partitionBy("owner").orderBy("frequency", "member"))
    needed = F.greatest(F.lit(least_shared), F.ceil(F.lit(similarity) * F.col("size")))
    rare = ranked.withColumn("place", place).where(F.col("place") <= F.col("size") - needed + 1)
    rare = materialize(rare.select("owner", "member", "size"), "rare-members")
    a = rare.select("member", F.col("owner").alias("a"), F.col("size").alias("a_size"))
    b = rare.select("member", F.col("owner").alias("b"), F.col("size").alias("b_size"))
    close = F.least("a_size", "b_size") >= F.lit(similarity) * F.greatest("a_size", "b_size")
    pairs = materialize(a.join(b, "member").where((F.col("a") < F.col("b")) & close).drop("member").distinct(), "set-pairs")
    # Shared members are counted from the smaller set.
    first = F.col("a_size") <= F.col("b_size")
    sides = pairs.select("*", F.when(first, F.col("a")).otherwise(F.col("b")).alias("owner"), F.when(first, F.col("b")).otherwise(F.col("a")).alias("other"))
    listed = sides.join(members, "owner").drop("owner").withColumnRenamed("other", "owner")
    shared = listed.join(members, ["owner", "member"], "left_semi").groupBy("a", "b", "a_size", "b_size").agg(F.count(F.lit(1)).alias("shared"))
    alike = F.col("shared") / (F.col("a_size") + F.col("b_size") - F.col("shared"))
    return shared.select("a", "b", "shared", alike.alias("similarity")).where(
        (F.col("shared") >= least_shared) & (F.col("similarity") >= similarity)
    )


def treatment_conflicts(graph: Graph) -> DataFrame:
    """``disease_id, drug_a, drug_b, forward, backward``: drugs of one disease that interact.

    ``forward`` and ``backward`` count the edges from ``drug_a`` to ``drug_b``
    and back; ``drug_a`` has the smaller id.
    """
    treated = treated_by(graph)
    a, b = F.least("src", "dst"), F.greatest("src", "dst")
    # Only drugs that treat something matter, so other edges need no look at the types of their ends.
    lists = materialize(treated.groupBy("drug").agg(F.count(F.lit(1)).alias("diseases")), "diseases-per-drug")
    joined = materialize(
        graph.edges.where("src <> dst")
        .groupBy(a.alias("drug_a"), b.alias("drug_b"))
        .agg(F.count_if(F.col("src") == a).alias("forward"), F.count_if(F.col("src") == b).alias("backward")),
        "joined-pairs",
    )
    counted = joined.join(lists.select(F.col("drug").alias("drug_a"), F.col("diseases").alias("of_a")), "drug_a")
    counted = counted.join(lists.select(F.col("drug").alias("drug_b"), F.col("diseases").alias("of_b")), "drug_b")
    shorter = F.col("of_a") <= F.col("of_b")
    pairs = materialize(
        counted.select(
            "drug_a",
            "drug_b",
            "forward",
            "backward",
            F.when(shorter, F.col("drug_a")).otherwise(F.col("drug_b")).alias("drug"),
            F.when(shorter, F.col("drug_b")).otherwise(F.col("drug_a")).alias("other"),
        ),
        "interacting-drugs",
    )
    listed = pairs.join(treated, "drug").drop("drug").withColumnRenamed("other", "drug")
    return listed.join(treated, ["disease", "drug"], "left_semi").select(
        F.col("disease").alias("disease_id"), "drug_a", "drug_b", "forward", "backward"
    )
