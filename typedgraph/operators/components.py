"""Weakly connected components.

The labelling is the alternating large-star / small-star method (Kiveris et
al., "Connected Components in MapReduce and Beyond", SoCC 2014).  Each
round is a few aggregations and equi-joins over the current edge set; the
number of rounds grows with the logarithm of the component diameter rather
than with the diameter itself, so long chains settle in a handful of rounds.

Edges are kept as ``(u, v)`` with ``u > v``.  The edge set has converged
when every component is a star around its smallest vertex: each ``u`` has
exactly one ``v``, and no ``v`` is itself some ``u``.  At that point the
label of every ``u`` is its ``v``; a vertex that is no ``u`` labels itself.

Vertex keys may be of any orderable type (numbers, or structs such as
``(type, code)``); the label is the smallest key of the component.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.model import Graph
from typedgraph.storage import materialize, release

DEFAULT_MAX_ROUNDS = 1000


class ComponentsNotSettled(RuntimeError):
    """Raised when labels are still changing after the allowed rounds."""


@dataclass(frozen=True)
class Components:
    labels: DataFrame  # id, component
    rounds: int


def _undirected(edges: DataFrame) -> DataFrame:
    """Distinct ``(u, v)`` with ``u > v``; self-loops and direction dropped."""
    return (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
        .distinct()
    )


def _both_ways(e: DataFrame) -> DataFrame:
    return e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y"))
    )


def _smallest_around(e: DataFrame) -> DataFrame:
    """Per node ``x``: ``m``, the smallest of the node and its neighbours."""
    return _both_ways(e).groupBy("x").agg(F.least(F.min("y"), F.col("x")).alias("m"))


def _smallest_below(e: DataFrame) -> DataFrame:
    """Per node ``u`` with smaller neighbours: ``m``, the smallest of them."""
    return e.groupBy("u").agg(F.min("v").alias("m"))


def _large_star(e: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect every larger neighbour of a node to the node's smallest neighbour."""
    both = _both_ways(e)
    # At most one row per input edge; repeats are removed after the small star.
    return both.where(F.col("y") > F.col("x")).join(smallest, "x").select(F.col("y").alias("u"), F.col("m").alias("v"))


def _small_star(e: DataFrame, smallest: DataFrame) -> DataFrame:
    """Connect a node and its smaller neighbours to the smallest of them."""
    leaves = e.join(smallest, "u").where(F.col("v") != F.col("m")).select(
        F.col("v").alias("u"), F.col("m").alias("v")
    )
    centres = smallest.select("u", F.col("m").alias("v"))
    return leaves.unionByName(centres).distinct()


def _star_round(e: DataFrame, number: int) -> DataFrame:
    """One large star and one small star over the written edges ``e``.

    The minima are written before edges are joined to them.  Both sides of the
    join then come from a shuffle of their own, so the edges of a node with
    very many neighbours can be split over tasks.
    """
    around = materialize(_smallest_around(e), f"components-around-{number}")
    large = materialize(_large_star(e, around), f"components-large-{number}")
    below = materialize(_smallest_below(large), f"components-below-{number}")
    found = materialize(_small_star(large, below), f"components-round-{number}")
    for written in (around, large, below):
        release(written)
    return found


def _is_star_forest(e: DataFrame) -> bool:
    """True when each component of ``e`` is a star around its smallest vertex."""
    roles = e.select(F.col("u").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).unionByName(
        e.select(F.col("v").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    bad = (
        roles.groupBy("n")
        .agg(F.sum("leaf").alias("leaf"), F.sum("centre").alias("centre"))
        .where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("centre") >= 1)))
    )
    return bad.isEmpty()


def connected_components(
    vertex_ids: DataFrame, edges: DataFrame, max_rounds: int = DEFAULT_MAX_ROUNDS
) -> Components:
    """Label each vertex with the smallest vertex key of its weakly connected component.

    ``vertex_ids`` has column ``id``; ``edges`` has ``src, dst``.  Edge ends
    missing from ``vertex_ids`` are not added.  Fails with
    ``ComponentsNotSettled`` if the labels have not settled within
    ``max_rounds`` rounds.
    """
    # A star forest is a fixed point of a round, so running one on settled
    # input changes nothing.
    e = materialize(_undirected(edges), "components-edges")
    rounds = 0
    while True:
        if rounds >= max_rounds:
            raise ComponentsNotSettled(f"connected components not settled within {max_rounds} rounds")
        rounds += 1
        nxt = _star_round(e, rounds)
        release(e)
        e = nxt
        if _is_star_forest(e):
            break
    parent = e.select(F.col("u").alias("id"), F.col("v").alias("_parent"))
    labels = vertex_ids.select("id").join(parent, "id", "left").select(
        "id", F.coalesce("_parent", "id").alias("component")
    )
    return Components(labels, rounds)


def graph_components(graph: Graph, max_rounds: int = DEFAULT_MAX_ROUNDS) -> Components:
    """``connected_components`` of a ``Graph``."""
    return connected_components(graph.vertices.select("id"), graph.edges, max_rounds)


def component_sizes(labels: DataFrame, vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Per component: vertices, diseases, drugs, untyped vertices and edges."""
    from typedgraph.functions.vocabulary import DISEASE, DRUG

    v = labels.join(vertices.select("id", "type"), "id")
    sizes = v.groupBy("component").agg(
        F.count(F.lit(1)).alias("vertices"),
        F.count_if(F.col("type") == F.lit(DISEASE)).alias("diseases"),
        F.count_if(F.col("type") == F.lit(DRUG)).alias("drugs"),
        F.count_if(F.col("type").isNull()).alias("untyped"),
    )
    edge_counts = (
        edges.join(labels.select(F.col("id").alias("src"), "component"), "src")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("edges"))
    )
    return sizes.join(edge_counts, "component", "left").select(
        "component", "vertices", "diseases", "drugs", "untyped", F.coalesce("edges", F.lit(0)).alias("edges")
    )


def seed_components(labels: DataFrame, vertices: DataFrame, seed_ids: DataFrame) -> DataFrame:
    """Per distinct seed that is a vertex: its component, its size, drugs and seeds in it."""
    from typedgraph.functions.vocabulary import DRUG

    seeds = seed_ids.select(F.col("vertex_id").alias("id")).distinct().join(labels, "id")
    per_comp = (
        labels.join(vertices.select("id", "type"), "id")
        .groupBy("component")
        .agg(F.count(F.lit(1)).alias("vertices"), F.count_if(F.col("type") == F.lit(DRUG)).alias("drugs"))
    )
    seeds_per_comp = seeds.groupBy("component").agg(F.count(F.lit(1)).alias("seeds"))
    return (
        seeds.join(per_comp, "component")
        .join(seeds_per_comp, "component")
        .select(F.col("id").alias("seed_id"), "component", "vertices", "drugs", "seeds")
    )
