"""Loading the graph tables of a folder.

A tables folder holds one Parquet table per name: the raw edge lists
``treats_raw`` and ``interacts_raw``, a saved graph ``graph_vertices`` and
``graph_edges``, a batch of store writes ``vertex_updates`` and
``edge_updates``, and a ``seed_list`` of diseases to screen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from typedgraph.functions.vocabulary import INTERACTS_LIST, TREATS_LIST
from typedgraph.model import Graph
from typedgraph.operators.assemble import assemble, saved_edges
from typedgraph.sources.edge_lists import read_landed
from typedgraph.sources.saved_graph import LoadedVertices, read_saved_edges, read_saved_vertices

SEED_LIST_SCHEMA = T.StructType(
    [T.StructField("vertex_id", T.LongType()), T.StructField("listed_at", T.TimestampType())]
)
VERTEX_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)
EDGE_UPDATES_SCHEMA = T.StructType(
    [
        T.StructField("src_id", T.LongType()),
        T.StructField("dst_id", T.LongType()),
        T.StructField("updated_at", T.TimestampType()),
    ]
)


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def treats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, table_path(tables_dir, "treats_raw"), TREATS_LIST)


def interacts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_landed(spark, table_path(tables_dir, "interacts_raw"), INTERACTS_LIST)


def saved_vertex_rows(spark: SparkSession, tables_dir: str) -> LoadedVertices:
    return read_saved_vertices(spark, table_path(tables_dir, "graph_vertices"))


def saved_edge_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved edges as ``src, dst, attr``."""
    return saved_edges(read_saved_edges(spark, table_path(tables_dir, "graph_edges")))


def saved_graph(spark: SparkSession, tables_dir: str) -> Graph:
    """The saved graph: typed vertices one per id, plus untyped edge ends."""
    return assemble(saved_vertex_rows(spark, tables_dir).accepted, saved_edge_rows(spark, tables_dir))


def seed_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(SEED_LIST_SCHEMA).parquet(table_path(tables_dir, "seed_list"))


def vertex_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(VERTEX_UPDATES_SCHEMA).parquet(table_path(tables_dir, "vertex_updates"))


def edge_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.schema(EDGE_UPDATES_SCHEMA).parquet(table_path(tables_dir, "edge_updates"))
