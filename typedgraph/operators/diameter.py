"""How far each component reaches from its smallest vertex.

A search from all smallest vertices at once takes one round per hop, which is
slow for long chains.  So chains are shortened first: vertices with exactly two
neighbours lie between two others, and a chain of them becomes one link with a
length.  The search then runs over these links, and the farthest vertex inside a
chain follows from the distances of its two ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.operators.components import connected_components
from typedgraph.storage import materialize, new_work_dir, release


def shorten_chains(pairs: DataFrame, kept: DataFrame) -> DataFrame:
    """Links ``a, b, length`` between the vertices that end chains.

    ``pairs``: distinct ``a < b``.  Vertices of ``kept`` (column ``id``) and
    those without exactly two neighbours stay; each component must have one.
    """
    both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    degrees = both.groupBy(F.col("a").alias("id")).agg(F.count(F.lit(1)).alias("neighbours"))
    inner = materialize(degrees.where("neighbours = 2").select("id").join(kept, "id", "left_anti"), "chain-vertices")
    marked = both.join(inner.select(F.col("id").alias("a"), F.lit(True).alias("a_inner")), "a", "left")
    marked = marked.join(inner.select(F.col("id").alias("b"), F.lit(True).alias("b_inner")), "b", "left")
    marked = materialize(
        marked.select("a", "b", *[F.coalesce(c, F.lit(False)).alias(c) for c in ("a_inner", "b_inner")]), "chain-steps"
    )
    inside = marked.where("a_inner and b_inner").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    chains = materialize(connected_components(inner, inside).labels, "chains")
    # Every chain is left at two places, which may lead to the same vertex.
    exits = marked.where("a_inner and not b_inner").select(F.col("a").alias("id"), "b").join(chains, "id")
    ends = exits.groupBy("component").agg(F.min("b").alias("a"), F.max("b").alias("b"))
    sizes = chains.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    long = ends.join(sizes, "component").select("a", "b", (F.col("size") + 1).alias("length"))
    short = marked.where("not a_inner and not b_inner and a < b").select("a", "b", F.lit(1).cast("bigint").alias("length"))
    return materialize(long.unionByName(short), "chain-links")


def distances(steps: DataFrame, roots: DataFrame) -> tuple[DataFrame, int]:
    """``id, distance`` of the ``roots`` (column ``id``) and all vertices that steps lead to, and the number of rounds.

    ``steps``: ``a, b, length``, written, both ways.  Lengths are whole and at
    least 1, so what a round finds is farther than the nearest vertex it starts
    from.  Distances that cannot fall any more are set aside, with the steps away
    from their vertices: a round reads and writes only what earlier ones left.
    """
    spark = steps.sparkSession
    folder = new_work_dir(spark, "distances")

    def written(df: DataFrame, number: int) -> DataFrame:
        df.select("id", "distance", "nearer", "open").write.parquet(f"{folder}/round={number}")
        return spark.read.schema(df.schema).parquet(f"{folder}/round={number}")

    columns = "id", F.col("distance").cast("bigint").alias("distance"), "nearer", "open"
    others = steps.select(F.col("a").alias("id")).distinct().join(roots, "id", "left_anti")
    start = roots.selectExpr("id", "0 AS distance", "true AS nearer", "false AS open")
    found = written(start.union(others.selectExpr("id", "NULL", "false", "true")).select(*columns), 0)
    least, rounds, left = 0, 0, steps
    while least is not None:
        rounds += 1
        # Steps away from vertices that are no longer open are taken now or never.
        changed = found.where("nearer OR NOT open").withColumnRenamed("id", "a")
        taken = left.join(changed, "a", "left").selectExpr(
            "a", "b", "length", "CASE WHEN nearer THEN distance + length END AS reached", "coalesce(open, true) AS again"
        )
        taken = materialize(taken, "search-steps")
        release(steps)
        steps, left = taken, taken.where("again").select("a", "b", "length")
        reached = taken.where("reached IS NOT NULL").groupBy(F.col("b").alias("id")).agg(F.min("reached").alias("reached"))
        waiting = found.where("open").select("id", F.col("distance").alias("before")).join(reached, "id", "left")
        following = waiting.selectExpr(
            "id", "least(before, reached) AS distance", "coalesce(reached < coalesce(before, reached + 1), false) AS nearer"
        )
        # The next round starts at least one hop farther out, and finds what is farther still.
        found = written(following.withColumn("open", F.coalesce(F.col("distance") > least + 2, F.lit(True))), rounds)
        least = found.where("nearer").agg(F.min("distance")).first()[0]
    release(steps)
    return spark.read.parquet(folder).where(f"NOT open OR round = {rounds}").select("id", "distance"), rounds


def reach(vertex_ids: DataFrame, edges: DataFrame) -> tuple[DataFrame, int]:
    """``component, vertices, max_distance`` per component, and the number of search rounds.

    ``max_distance`` is the largest hop distance from the component's smallest
    vertex.  There is no cap on rounds.
    """
    joined = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b")).distinct()
    pairs = materialize(joined, "joined-vertices")
    found = connected_components(vertex_ids, pairs.select(F.col("a").alias("src"), F.col("b").alias("dst"))).labels
    labels = materialize(found, "component-labels")
    roots = labels.where("id = component").select("id")
    links = shorten_chains(pairs, roots)
    shortest = links.groupBy("a", "b").agg(F.min("length").alias("length")).where("a <> b")
    steps = materialize(
        shortest.unionByName(shortest.select(F.col("b").alias("a"), F.col("a").alias("b"), "length")), "search-steps"
    )
    at, rounds = distances(steps, roots)
    ends = links.join(at.select(F.col("id").alias("a"), F.col("distance").alias("from_a")), "a").join(
        at.select(F.col("id").alias("b"), F.col("distance").alias("from_b")), "b"
    )
    # Inside a chain, the farthest vertex lies where both ways round are equally long.
    middle = F.expr("(from_a + from_b + length) div 2")
    farthest = at.unionByName(ends.where("length > 1").select(F.col("a").alias("id"), middle.alias("distance")))
    farthest = farthest.groupBy("id").agg(F.max("distance").alias("distance"))
    return (
        labels.join(farthest, "id", "left")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("vertices"), F.max("distance").cast("int").alias("max_distance")),
        rounds,
    )
