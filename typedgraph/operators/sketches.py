"""Cheap summaries of large edge lists: distinct counts, quantiles, heavy codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.columns import is_present

# Size of the HyperLogLog sketches for distinct counts: 2^16 buckets give a
# relative standard error of about 0.4%, so a 2% bound sits five standard
# errors out; small counts are kept exactly by the sketch.
DISTINCT_LG_K = 16

# Quantile sketch accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000


def approx_distinct_codes(columns: dict[str, tuple[DataFrame, str]], lg_k: int = DISTINCT_LG_K) -> DataFrame:
    """Estimated distinct present codes per named column.

    ``columns`` maps an output name to (frame, column).  Columns of the
    same frame are estimated in one scan; each task builds a fixed-size
    sketch per column, and sketches are merged, never the codes.  Output:
    column_name, distinct_codes.
    """
    by_frame: dict[int, tuple[DataFrame, list[tuple[str, str]]]] = {}
    for name, (df, col) in columns.items():
        by_frame.setdefault(id(df), (df, []))[1].append((name, col))
    parts = []
    for df, cols in by_frame.values():
        aggs = [
            F.hll_sketch_estimate(F.hll_sketch_agg(F.when(is_present(c), F.col(c)), lg_k)).alias(f"_{i}")
            for i, (_, c) in enumerate(cols)
        ]
        pairs = F.array(
            *[
                F.struct(F.lit(name).alias("column_name"), F.col(f"_{i}").cast("double").alias("distinct_codes"))
                for i, (name, _) in enumerate(cols)
            ]
        )
        parts.append(df.agg(*aggs).select(F.inline(pairs)))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def approx_quantiles(values: DataFrame, column: str, qs: tuple[float, ...], accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate quantiles of one numeric column; q = 1.0 is the exact maximum.

    Output: q double, and the column's value at q.
    """
    inner = [q for q in qs if q < 1.0]
    agg = values.agg(
        F.percentile_approx(column, inner, accuracy).alias("_p"),
        F.max(column).alias("_max"),
    )
    pairs = F.array(
        *[F.struct(F.lit(q).cast("double").alias("q"), F.col("_p")[i].alias(column)) for i, q in enumerate(inner)],
        *[F.struct(F.lit(q).cast("double").alias("q"), F.col("_max").alias(column)) for q in qs if q >= 1.0],
    )
    return agg.select(F.inline(pairs))


def heavy_codes(df: DataFrame, column: str, min_share: float) -> DataFrame:
    """Codes holding at least ``min_share`` of all rows, with their share.

    Counts are exact: a partial aggregation per task keeps one counter per
    distinct code, so a hot code costs no more than a rare one.  The total
    is a single number read from the driver.
    """
    total = df.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], f"{column} string, share double")
    counts = df.where(is_present(column)).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
    return counts.where(F.col("_n") >= F.lit(min_share * total)).select(
        column, (F.col("_n") / F.lit(float(total))).alias("share")
    )


def degree_skew(vertex_degrees: DataFrame, top_fraction: float = 0.01, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Share of edges held by the heaviest vertices, per type, direction and kind.

    ``vertex_degrees``: ``id, type`` and the four directed degree columns
    (``out_treats, in_treats, out_interacts, in_interacts``).  For each
    vertex type and degree column, vertices with a positive degree are
    ranked by an approximate quantile: ``heavy_vertices`` is the top fraction
    of the vertices, rounded up, ``threshold`` the smallest degree among them
    and ``heavy_share`` their part of all edges in that group.  Of vertices
    whose degree is the threshold, only as many count as the fraction has room
    for.  Untyped vertices form groups too.  The quantile is one sketch per
    group: no group is ever gathered into one task.
    """
    columns = ["out_treats", "in_treats", "out_interacts", "in_interacts"]
    long = vertex_degrees.select(
        "type",
        F.inline(F.array(*[F.struct(F.lit(c).alias("degree_of"), F.col(c).alias("degree")) for c in columns])),
    ).where(F.col("degree") > 0)
    thresholds = long.groupBy("type", "degree_of").agg(
        F.percentile_approx("degree", 1.0 - top_fraction, accuracy).alias("threshold")
    )
    above = F.col("degree") > F.col("threshold")
    t = thresholds.select(F.col("type").alias("_type"), F.col("degree_of").alias("_degree_of"), "threshold")
    # At most one row per type and directed kind: three times four.
    same_group = F.col("type").eqNullSafe(F.col("_type")) & (F.col("degree_of") == F.col("_degree_of"))
    return (
        long.join(F.broadcast(t), same_group)
        .groupBy("type", "degree_of", "threshold")
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.sum("degree").alias("edges"),
            F.count_if(above).alias("_above"),
            F.sum(F.when(above, F.col("degree")).otherwise(0)).alias("_edges_above"),
        )
        .withColumn("heavy_vertices", F.greatest(F.ceil(F.col("vertices") * top_fraction), F.col("_above")))
        .withColumn(
            "heavy_edges", F.col("_edges_above") + (F.col("heavy_vertices") - F.col("_above")) * F.col("threshold")
        )
        .drop("_above", "_edges_above")
        .withColumn("heavy_share", F.col("heavy_edges") / F.col("edges"))
    )
