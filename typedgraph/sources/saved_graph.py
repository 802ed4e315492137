"""Saved graphs: a vertex file and an edge file.

A saved vertex file holds ``id, type, code`` with the type as its ordinal
(0 = Disease, 1 = Drug); a saved edge file holds ``src, dst, attr``.  Graphs
are written as headed CSV directories and can also be kept as Parquet
tables.  Reading always uses declared schemas, and vertex rows whose
ordinal names no type are set aside instead of failing the whole load.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedgraph.functions.columns import strict_type_ordinal, type_name
from typedgraph.functions.vocabulary import TYPE_NAMES

SAVED_VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.IntegerType()),
        T.StructField("code", T.StringType()),
    ]
)

SAVED_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src_id", T.LongType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("attr", T.IntegerType()),
    ]
)

# Column names of the CSV interchange format.
CSV_VERTEX_HEADER = ("id", "type", "code")
CSV_EDGE_HEADER = ("srcId", "dstId", "attr")

# CSV options that make any code read back byte for byte: RFC 4180 quoting
# with doubled quotes, white space kept, line breaks inside quoted fields.
_CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
}


@dataclass(frozen=True)
class LoadedVertices:
    """Vertex rows of a saved file split by whether their ordinal is known."""

    accepted: DataFrame  # id bigint, type string (name), code string
    quarantined: DataFrame  # id, type (ordinal), code as stored


def split_by_ordinal(rows: DataFrame) -> LoadedVertices:
    """Decode the type ordinal; rows with an unknown ordinal are set aside."""
    # A plain IN predicate reaches the Parquet scan as a pushed filter.
    known = F.col("type").isin(*range(len(TYPE_NAMES)))
    accepted = rows.where(known).select("id", type_name("type").alias("type"), "code")
    quarantined = rows.where(~F.coalesce(known, F.lit(False))).select("id", "type", "code")
    return LoadedVertices(accepted, quarantined)


def read_saved_vertices(spark: SparkSession, path: str) -> LoadedVertices:
    """Read a saved vertex table (Parquet) and decode its type ordinals."""
    return split_by_ordinal(spark.read.schema(SAVED_VERTEX_SCHEMA).parquet(path))


def read_saved_edges(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved edge table (Parquet); every row is kept."""
    return spark.read.schema(SAVED_EDGE_SCHEMA).parquet(path)


def _exists(spark: SparkSession, path: str) -> bool:
    sc = spark.sparkContext
    jpath = sc._jvm.org.apache.hadoop.fs.Path(path)
    return bool(jpath.getFileSystem(sc._jsc.hadoopConfiguration()).exists(jpath))


def write_graph_csv(vertices: DataFrame, edges: DataFrame, vertices_path: str, edges_path: str) -> None:
    """Save a graph as two headed CSV directories.

    ``vertices`` has ``id, type, code`` with type names; they are stored as
    ordinals.  ``edges`` has ``src, dst, attr``.  Writing fails before
    anything is written if either directory exists already, so an earlier
    graph is never overwritten or half replaced.
    """
    spark = vertices.sparkSession
    taken = [p for p in (vertices_path, edges_path) if _exists(spark, p)]
    if taken:
        raise FileExistsError(f"refusing to overwrite a saved graph: {', '.join(taken)} already exists")
    v = vertices.select(
        F.col("id").cast("string").alias("id"),
        strict_type_ordinal("type").cast("string").alias("type"),
        F.col("code"),
    )
    e = edges.select(
        F.col("src").cast("string").alias("srcId"),
        F.col("dst").cast("string").alias("dstId"),
        F.col("attr").cast("string").alias("attr"),
    )
    # Quote every field so leading zeros, white space and separators in codes
    # survive any CSV reader, not only this one.
    v.write.mode("errorifexists").options(**_CSV_OPTIONS).option("quoteAll", True).csv(vertices_path)
    e.write.mode("errorifexists").options(**_CSV_OPTIONS).csv(edges_path)


def read_csv_text(spark: SparkSession, path: str, header: tuple[str, ...]) -> DataFrame:
    """Read a headed CSV directory written by ``write_graph_csv`` as text."""
    schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
    return (
        spark.read.schema(schema)
        .options(**_CSV_OPTIONS)
        .option("multiLine", True)
        .option("enforceSchema", False)
        .option("mode", "FAILFAST")
        .csv(path)
    )


def read_graph_csv(spark: SparkSession, vertices_path: str, edges_path: str) -> tuple[LoadedVertices, DataFrame]:
    """Reload a graph saved by ``write_graph_csv``.

    Returns the vertex rows split by ordinal and the edges as
    ``src_id bigint, dst_id bigint, attr int`` with every row kept.  Numbers
    are parsed by the declared schema; a malformed number fails the load.
    """
    v = read_csv_text(spark, vertices_path, CSV_VERTEX_HEADER).select(
        F.col("id").cast("bigint").alias("id"),
        F.col("type").cast("int").alias("type"),
        F.col("code"),
    )
    e = read_csv_text(spark, edges_path, CSV_EDGE_HEADER).select(
        F.col("srcId").cast("bigint").alias("src_id"),
        F.col("dstId").cast("bigint").alias("dst_id"),
        F.col("attr").cast("int").alias("attr"),
    )
    return split_by_ordinal(v), e
