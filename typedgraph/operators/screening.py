"""Screening drugs against seed diseases.

The scoring vertex program sends 1 along every edge from a seeded disease to
a drug and 2 along every edge from a drug to a drug, sums the messages per
drug and stores the sum as the drug's value.  Messages depend only on the
endpoint types and on the seeds, which never change, so every round gives
the same values.  That fixed point has a closed form, computed here with one
join and one aggregation:

    seed_hits    = edges into the drug from seeded Disease vertices
    interactions = edges into the drug from any Drug vertex (self-loops too)
    score        = seed_hits + 2 * interactions

Edges count with multiplicity and their kind (``attr``) is not read.
``propagate`` in ``typedgraph.operators.messages`` runs the same program
round by round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from typedgraph.functions.columns import vertex_label
from typedgraph.functions.vocabulary import DISEASE, DRUG
from typedgraph.model import Graph
from typedgraph.storage import materialize


def senders_to_drugs(graph: Graph, seed_ids: DataFrame | None) -> DataFrame:
    """Vertices whose edges count: ``src``, and whether they do as a seeded disease or as a drug."""
    senders = graph.vertices.where(F.col("type").isNotNull()).select(
        F.col("id").alias("src"), F.col("type").alias("src_type")
    )
    if seed_ids is not None:
        seeds = seed_ids.select(F.col("vertex_id").alias("src")).distinct().withColumn("_seed", F.lit(True))
        senders = senders.join(seeds, "src", "left")
        seeded = F.coalesce(F.col("_seed"), F.lit(False))
    else:
        seeded = F.lit(True)
    return senders.select(
        "src",
        ((F.col("src_type") == F.lit(DISEASE)) & seeded).alias("_hit"),
        (F.col("src_type") == F.lit(DRUG)).alias("_inter"),
    ).where(F.col("_hit") | F.col("_inter"))


def incoming_counts(graph: Graph, seed_ids: DataFrame | None) -> DataFrame:
    """Per Drug vertex: ``id, code, seed_hits, interactions`` (zeros included).

    ``seed_ids``: column ``vertex_id``; repeats and ids of other types are
    harmless.  With ``seed_ids=None`` every Disease vertex is a seed.
    """
    # Written first, so that the edges of a hub can be split over tasks.
    senders = materialize(senders_to_drugs(graph, seed_ids), "senders-to-drugs")
    counts = (
        graph.edges.select("src", "dst")
        .join(senders, "src")
        .groupBy(F.col("dst").alias("id"))
        .agg(F.count_if("_hit").alias("seed_hits"), F.count_if("_inter").alias("interactions"))
    )
    drugs = graph.vertices.where(F.col("type") == F.lit(DRUG)).select("id", "code")
    return drugs.join(counts, "id", "left").select(
        "id",
        "code",
        F.coalesce("seed_hits", F.lit(0)).cast("bigint").alias("seed_hits"),
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
    )


def interaction_scores(graph: Graph, seed_ids: DataFrame) -> DataFrame:
    """Per Drug vertex: ``id, code, seed_hits, interactions, score``."""
    c = incoming_counts(graph, seed_ids)
    return c.withColumn("score", F.col("seed_hits") + F.lit(2) * F.col("interactions"))


def select_score(scores: DataFrame, score: int = 3) -> DataFrame:
    """Drugs whose score equals ``score`` exactly, with label and score parts."""
    return scores.where(F.col("score") == F.lit(score)).select(
        "id", vertex_label(F.lit(DRUG), F.col("code")).alias("label"), "score", "seed_hits", "interactions"
    )


def exposure_levels(counts: DataFrame) -> DataFrame:
    """Grade drugs: 0 untouched, 1 treats a seed, 2 also receives a drug edge.

    This is the state after the second round of the alternating program in
    which drugs reached by a seed pass 2 to each other and seeds pass 1.
    """
    level = (
        F.when(F.col("seed_hits") == 0, F.lit(0))
        .when(F.col("interactions") > 0, F.lit(2))
        .otherwise(F.lit(1))
    )
    return counts.select("id", "code", level.cast("int").alias("level"))


def score_distribution(scores: DataFrame) -> DataFrame:
    """Number of drugs per (seed_hits, interactions) pair, with its score."""
    return scores.groupBy("seed_hits", "interactions").agg(
        F.first("score").alias("score"), F.count(F.lit(1)).alias("drugs")
    )


def top_scored(scores: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` best drugs by score, then seed hits, then smallest id, ranked 1..k.

    ``orderBy(...).limit(k)`` plans as a top-k: every task keeps its own best
    ``k`` rows and only those reach the final merge.
    """
    top = scores.orderBy(F.col("score").desc(), F.col("seed_hits").desc(), F.col("id").asc()).limit(k)
    w = Window.orderBy(F.col("score").desc(), F.col("seed_hits").desc(), F.col("id").asc())
    # The window runs over at most k rows.
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "id", "code", "score", "seed_hits", "interactions"
    )


def all_disease_screen(graph: Graph) -> DataFrame:
    """Every disease as its own seed: edges to drugs, drugs treated, of which interacting.

    Equals, for each disease d, the number of level-2 drugs of
    ``exposure_levels`` with seeds = {d}, without running one screen per
    disease: the drug-side flag is computed once and joined back.
    """
    v = graph.vertices
    drugs = v.where(F.col("type") == F.lit(DRUG)).select(F.col("id").alias("dst"))
    diseases = v.where(F.col("type") == F.lit(DISEASE)).select(F.col("id").alias("src"), "code")
    drug_senders = v.where(F.col("type") == F.lit(DRUG)).select(F.col("id").alias("src"))
    interacting = (
        graph.edges.join(drug_senders, "src", "left_semi")
        .select("dst")
        .distinct()
        .withColumn("_inter", F.lit(1))
    )
    treated = (
        graph.edges.join(diseases.select("src"), "src", "left_semi")
        .join(drugs, "dst", "left_semi")
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).alias("_n"))
        .join(interacting, "dst", "left")
    )
    per = treated.groupBy("src").agg(
        F.sum("_n").alias("edges_out"),
        F.count(F.lit(1)).alias("treated_drugs"),
        F.count("_inter").alias("interacting_drugs"),
    )
    cols = ["edges_out", "treated_drugs", "interacting_drugs"]
    return diseases.join(per, "src", "left").select(
        F.col("src").alias("disease_id"), "code", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def screen_cross_check(
    selected: DataFrame, levels: DataFrame, path_counts: DataFrame, drugs: DataFrame
) -> DataFrame:
    """Drugs found by any of three screens, with a flag per screen.

    ``selected``: ``id`` of score-three drugs; ``levels``: ``id, level``;
    ``path_counts``: ``id, path_rows``, how often a drug is on a two-hop path;
    ``drugs``: ``id, code`` of all drugs.
    """
    s = selected.select("id", F.lit(True).alias("score3"))
    lv = levels.where(F.col("level") == 2).select("id", F.lit(True).alias("level2"))
    found = s.join(lv, "id", "full_outer").join(path_counts, "id", "full_outer")
    return found.join(drugs, "id").select(
        "id",
        "code",
        F.coalesce("score3", F.lit(False)).alias("score3"),
        F.coalesce("level2", F.lit(False)).alias("level2"),
        F.col("path_rows").isNotNull().alias("on_paths"),
        F.coalesce("path_rows", F.lit(0)).cast("bigint").alias("path_rows"),
    )
