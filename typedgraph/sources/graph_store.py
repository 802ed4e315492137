"""Graph store output: the node / relationship form of a typed graph.

A graph store keeps every vertex as a ``:Vertex`` node keyed by ``id`` with
properties ``type`` and ``code``, and joins nodes by ``:EDGE``
relationships.  Writes merge by key: a node write overwrites the node's
properties, and a relationship between two nodes is kept once per ordered
pair, whatever the number of edges between them.

``write_graph_store`` sends triplets through the Neo4j Spark connector when
it is on the classpath; the URL and credentials come from the caller.
``upsert_store`` gives the same merge semantics on tables, so a store can
be kept as Parquet and updated in batches.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import STORE_NODE_LABEL, STORE_RELATIONSHIP


def store_frame(triplets: DataFrame) -> DataFrame:
    """Triplets in the column layout of a keyed relationship write."""
    return triplets.select(
        F.col("src_id").alias("srcId"),
        F.col("src_type").alias("srcType"),
        F.col("src_code").alias("srcCode"),
        F.col("dst_id").alias("destId"),
        F.col("dst_type").alias("destType"),
        F.col("dst_code").alias("destCode"),
    )


def store_write_options(url: str, username: str, password: str) -> dict[str, str]:
    """Connector options: keyed merge of both end nodes and one relationship per pair."""
    label = f":{STORE_NODE_LABEL}"
    return {
        "url": url,
        "authentication.basic.username": username,
        "authentication.basic.password": password,
        "relationship": STORE_RELATIONSHIP,
        "relationship.save.strategy": "keys",
        "relationship.source.labels": label,
        "relationship.source.save.mode": "overwrite",
        "relationship.source.node.keys": "srcId:id",
        "relationship.source.node.properties": "srcType:type,srcCode:code",
        "relationship.target.labels": label,
        "relationship.target.save.mode": "overwrite",
        "relationship.target.node.keys": "destId:id",
        "relationship.target.node.properties": "destType:type,destCode:code",
        "schema.optimization.type": "NODE_CONSTRAINTS",
    }


def write_graph_store(triplets: DataFrame, url: str, username: str, password: str) -> None:
    """Send triplets to a graph database through the Neo4j Spark connector.

    Requires the connector on the classpath and a reachable database; the
    tasks write in parallel.  Isolated vertices are not written, since rows
    start from edges.
    """
    (
        store_frame(triplets)
        .write.format("org.neo4j.spark.DataSource")
        .mode("overwrite")
        .options(**store_write_options(url, username, password))
        .save()
    )


@dataclass(frozen=True)
class Store:
    nodes: DataFrame  # id, type, code
    relationships: DataFrame  # src, dst; one row per ordered pair


def latest_writes(node_writes: DataFrame) -> DataFrame:
    """One write per id: the latest ``updated_at``, ties to the smallest (type, code)."""
    ranked = F.struct(
        (-F.unix_micros("updated_at")).alias("_age"), F.col("type").alias("type"), F.col("code").alias("code")
    )
    return (
        node_writes.groupBy("id")
        .agg(F.min(ranked).alias("_w"))
        .select("id", F.col("_w.type").alias("type"), F.col("_w.code").alias("code"))
    )


def upsert_store(store: Store, node_writes: DataFrame, relationship_writes: DataFrame) -> Store:
    """Merge a batch of writes into a store; applying it twice changes nothing.

    ``node_writes``: ``id, type, code, updated_at``; per id the latest write
    replaces the node or adds it.  ``relationship_writes``: ``src, dst``;
    each distinct pair is added unless present, and an end that is no node
    becomes a node with null type and code.
    """
    return merge_into_store(store, latest_writes(node_writes), relationship_writes)


def merge_into_store(store: Store, latest: DataFrame, relationship_writes: DataFrame) -> Store:
    """Merge node writes already reduced to one per id (``id, type, code``) and relationship writes."""
    nodes = store.nodes.join(latest, "id", "left_anti").unionByName(latest.select("id", "type", "code"))
    new_rel = relationship_writes.select("src", "dst").distinct()
    relationships = store.relationships.select("src", "dst").unionByName(new_rel).distinct()
    ends = new_rel.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
    created = ends.join(nodes, "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("code")
    )
    return Store(nodes.unionByName(created), relationships)
