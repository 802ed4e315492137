"""Seeded message passing over a typed graph.

``propagate`` runs a vertex program in synchronous rounds: every edge next
to a vertex that changed in the last round may send a message to one or
both of its ends, messages to the same vertex are merged by an aggregate,
and each receiving vertex updates its state.  Sending, merging and updating
are ``Column`` expressions, so every round is a join, an aggregation and a
projection that Spark plans and runs like any other query; no Python runs
per row.

Round rules:

1. ``update`` first runs on every vertex with ``initial_msg``;
2. the first send covers all edges; later sends cover only the edges next to
   a vertex that received a message in the previous round (``direction``
   says which end counts: 'either', 'both', 'out' = source, 'in' = target);
3. a vertex that receives nothing keeps its state;
4. the loop ends when no message is sent or after ``max_rounds`` updates.

Each round is written to the checkpoint folder, so a lost executor re-reads
the last round instead of recomputing all earlier ones.  Each round is a
deterministic function of (state, active vertices); when a round leaves
both unchanged, all later rounds would too, and the loop stops early with
the result the remaining rounds would have produced.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typedgraph.model import Graph
from typedgraph.storage import materialize, release

_VERTEX_FIELDS = ("type", "code", "value")


@dataclass(frozen=True)
class Propagation:
    vertices: DataFrame  # id, type, code, value
    rounds: int  # update rounds run after the initial one
    stopped: str  # 'quiet', 'fixed_point' or 'round_cap'


def mark_seeds(vertices: DataFrame, seed_ids: DataFrame, value: str = "value") -> DataFrame:
    """Add ``value`` = 1 for vertices whose id is a seed, else 0.

    Seeds are joined, not collected: the seed set may be as large as the
    vertex set.
    """
    seeds = seed_ids.select(F.col("vertex_id").alias("id")).distinct().withColumn("_seed", F.lit(1))
    return vertices.join(seeds, "id", "left").select(
        *vertices.columns, F.coalesce("_seed", F.lit(0)).alias(value)
    )


def seeds_from_edges(graph: Graph, src_type: str, dst_type: str) -> DataFrame:
    """Distinct ``id`` of sources of edges from a ``src_type`` to a ``dst_type`` vertex."""
    # Written first, so that the edges of a hub can be split over tasks.
    t = materialize(graph.vertices.select("id", "type"), "vertex-types")
    s = t.where(F.col("type") == F.lit(src_type)).select(F.col("id").alias("src"))
    d = t.where(F.col("type") == F.lit(dst_type)).select(F.col("id").alias("dst"))
    return (
        graph.edges.join(s, "src", "left_semi")
        .join(d, "dst", "left_semi")
        .select(F.col("src").alias("id"))
        .distinct()
    )


def _triplets(edges: DataFrame, state: DataFrame) -> DataFrame:
    s = state.select(
        F.col("id").alias("src_id"), *[F.col(c).alias(f"src_{c}") for c in _VERTEX_FIELDS + ("_active",)]
    )
    d = state.select(
        F.col("id").alias("dst_id"), *[F.col(c).alias(f"dst_{c}") for c in _VERTEX_FIELDS + ("_active",)]
    )
    e = edges.select(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "attr")
    return e.join(s, "src_id").join(d, "dst_id")


def propagate(
    graph: Graph,
    initial_state: Column,
    initial_msg: Column,
    update: Column,
    merge: Callable[[Column], Column],
    to_dst: Column | None = None,
    to_src: Column | None = None,
    direction: str = "either",
    max_rounds: int = 20,
) -> Propagation:
    """Run a vertex program; see the module docstring for the round rules.

    ``initial_state``: the starting ``value`` over ``id, type, code``.
    ``update``: the new ``value`` over ``id, type, code, value, msg``.
    ``to_dst`` / ``to_src``: the message to the edge's target / source over
    ``src_id, src_type, src_code, src_value, dst_id, dst_type, dst_code,
    dst_value, attr``; null sends nothing.
    ``merge``: an aggregate over ``msg``, such as ``F.sum`` or ``F.max``.
    """
    if to_dst is None and to_src is None:
        raise ValueError("a vertex program must send along at least one direction")
    active_edge = {
        "either": F.col("src__active") | F.col("dst__active"),
        "both": F.col("src__active") & F.col("dst__active"),
        "out": F.col("src__active"),
        "in": F.col("dst__active"),
    }[direction]

    state = graph.vertices.withColumn("value", initial_state).withColumn("msg", initial_msg)
    state = state.select("id", "type", "code", update.alias("value"), F.lit(True).alias("_active"))
    state = materialize(state, "propagate-round-0")

    rounds = 0
    stopped = "round_cap"
    first = True
    while True:
        t = _triplets(graph.edges, state)
        if not first:
            t = t.where(active_edge)
        sent = []
        if to_dst is not None:
            sent.append(t.select(F.col("dst_id").alias("id"), to_dst.alias("msg")))
        if to_src is not None:
            sent.append(t.select(F.col("src_id").alias("id"), to_src.alias("msg")))
        msgs = sent[0] if len(sent) == 1 else sent[0].unionByName(sent[1])
        merged = msgs.where(F.col("msg").isNotNull()).groupBy("id").agg(merge(F.col("msg")).alias("msg"))
        merged = materialize(merged, f"propagate-messages-{rounds + 1}")
        if merged.isEmpty() or rounds >= max_rounds:
            stopped = "quiet" if merged.isEmpty() else stopped
            release(merged)
            break
        rounds += 1
        first = False
        j = state.join(merged, "id", "left")
        got = F.col("msg").isNotNull()
        nxt = j.select(
            "id",
            "type",
            "code",
            F.when(got, update).otherwise(F.col("value")).alias("value"),
            got.alias("_active"),
        )
        nxt = materialize(nxt, f"propagate-round-{rounds}")
        settled = rounds > 1 and _same_state(state, nxt)
        release(merged)
        release(state)
        state = nxt
        if settled:
            stopped = "fixed_point"
            break
    return Propagation(state.select("id", "type", "code", "value"), rounds, stopped)


def _same_state(a: DataFrame, b: DataFrame) -> bool:
    """True when two rounds hold the same values and the same active vertices."""
    x = a.select("id", F.col("value").alias("_v1"), F.col("_active").alias("_a1"))
    y = b.select("id", F.col("value").alias("_v2"), F.col("_active").alias("_a2"))
    diff = x.join(y, "id", "full_outer").where(
        ~(F.col("_v1").eqNullSafe(F.col("_v2"))) | ~(F.col("_a1").eqNullSafe(F.col("_a2")))
    )
    return diff.isEmpty()
