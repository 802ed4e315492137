"""Random walk with restart: how close every vertex is to a set of start vertices.

A walker begins at a start vertex.  In every round it returns to the starts
with a fixed chance, and otherwise follows one of the links of its vertex.
Links have no direction, and repeated edges are separate links.

The links are written once, in buckets by the vertex they leave, and every
round reads them from there: only the values of the vertices and their sums
travel.  The links of a hub are cut into pieces of bounded size that lie in
different buckets, so no task has to read them all.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.storage import materialize, new_work_dir

RESTART = 0.15
ROUNDS = 20
#: Links of one vertex that lie together, about.
LINKS_PER_PIECE = 100_000
#: Rounds planned as one query before the values are written.
ROUNDS_PER_WRITE = 5


def walk_scores(
    edges: DataFrame,
    start_ids: DataFrame,
    rounds: int = ROUNDS,
    restart: float = RESTART,
    links_per_piece: int = LINKS_PER_PIECE,
) -> DataFrame:
    """``id, score`` after exactly ``rounds`` rounds, for every vertex that has links or is a start.

    ``edges``: ``src, dst``; self-loops are no links.  ``start_ids``: ``id``,
    repeats ignored.  The walk starts at each of them alike.  All scores are 0
    without starts.
    """
    spark = edges.sparkSession
    starts = start_ids.select("id").distinct()
    n_starts = starts.count()
    ways = [F.struct(F.col(a).alias("id"), F.col(b).alias("to")) for a, b in (("src", "dst"), ("dst", "src"))]
    both = edges.where("src <> dst").select(F.inline(F.array(*ways)))
    # Repeated links are one row with a weight.
    links = materialize(both.groupBy("id", "to").agg(F.count(F.lit(1)).alias("weight")), "walk-links")
    pieces = F.ceil(F.count(F.lit(1)) / links_per_piece).cast("int")
    degrees = links.groupBy("id").agg(F.sum("weight").alias("links"), pieces.alias("pieces"))
    began = starts.select("id", F.lit(1.0 / max(n_starts, 1)).alias("start"))
    fixed = materialize(
        degrees.join(began, "id", "full_outer").select(
            "id", F.coalesce("start", F.lit(0.0)).alias("start"), "links", F.coalesce("pieces", F.lit(0)).alias("pieces")
        ),
        "walk-vertices",
    )

    table, path = f"walk_links_{uuid.uuid4().hex}", new_work_dir(spark, "walk-links-by-vertex")
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    piece = F.pmod(F.xxhash64("to"), F.col("pieces")).cast("int")
    dealt = links.join(fixed.select("id", "pieces"), "id").select("id", piece.alias("piece"), "to", "weight")
    by_vertex = dealt.repartition(buckets, "id", "piece").write.bucketBy(buckets, "id", "piece").sortBy("id", "piece")
    by_vertex.option("path", path).saveAsTable(table)
    try:
        kept = spark.table(table)
        values = fixed.withColumn("value", F.col("start"))
        for number in range(1, rounds + 1):
            parts = F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)).alias("piece")
            sent = values.where("pieces > 0 and value > 0").select("id", parts, (F.col("value") / F.col("links")).alias("share"))
            moved = sent.join(kept, ["id", "piece"]).select(
                F.col("to").alias("id"), (F.col("share") * F.col("weight")).alias("moved")
            )
            # Sums and the fixed facts of a vertex meet in one aggregation.
            rows = moved.unionByName(fixed, allowMissingColumns=True).groupBy("id")
            values = rows.agg(
                F.max("start").alias("start"),
                F.max("links").alias("links"),
                F.max("pieces").alias("pieces"),
                (restart * F.max("start") + (1 - restart) * F.coalesce(F.sum("moved"), F.lit(0.0))).alias("value"),
            )
            if number % ROUNDS_PER_WRITE == 0 or number == rounds:
                values = materialize(values, f"walk-round-{number}")
        return materialize(values.select("id", F.col("value").alias("score")), "walk-scores")
    finally:
        # The links lie outside the warehouse: this takes the name away, not the files.
        spark.sql(f"DROP TABLE IF EXISTS {table}")
