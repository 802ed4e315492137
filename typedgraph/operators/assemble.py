"""Assembling a graph from saved vertex and edge rows, and its derived views."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import DISEASE, DRUG, INTERACTS, STORE_NODE_LABEL, TREATS
from typedgraph.model import Graph
from typedgraph.storage import materialize


def edge_ends(edges: DataFrame) -> DataFrame:
    """Distinct vertex ids used as an end of any edge (``id``).

    Partial aggregation collapses a hub's repeated ids before the shuffle.
    """
    return edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def assemble(vertex_rows: DataFrame, edges: DataFrame) -> Graph:
    """Form a graph from vertex rows ``id, type, code`` and edges ``src, dst, attr``.

    An id given by several rows keeps the smallest ``(type, code)`` (code
    point order).  Every edge end that is not a vertex is added with null
    type and code.  Edges are kept unchanged.
    """
    typed = (
        vertex_rows.groupBy("id")
        .agg(F.min(F.struct("type", "code")).alias("_v"))
        .select("id", F.col("_v.type").alias("type"), F.col("_v.code").alias("code"))
    )
    untyped = edge_ends(edges).join(typed, "id", "left_anti").select(
        "id", F.lit(None).cast("string").alias("type"), F.lit(None).cast("string").alias("code")
    )
    return Graph(typed.unionByName(untyped), edges)


def saved_edges(edges: DataFrame) -> DataFrame:
    """Rename the saved edge columns ``src_id, dst_id`` to ``src, dst``."""
    return edges.select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"), "attr")


def triplets(graph: Graph) -> DataFrame:
    """One row per edge whose two ends are typed vertices, with both ends' fields.

    Columns: src_id, src_type, src_code, dst_id, dst_type, dst_code (attr is
    not carried).  Duplicates are kept.
    """
    # Written first, so that the edges of a hub can be split over tasks.
    typed = materialize(graph.vertices.where(F.col("type").isNotNull()), "typed-vertices")
    s = typed.select(F.col("id").alias("src"), F.col("type").alias("src_type"), F.col("code").alias("src_code"))
    d = typed.select(F.col("id").alias("dst"), F.col("type").alias("dst_type"), F.col("code").alias("dst_code"))
    return (
        graph.edges.join(s, "src")
        .join(d, "dst")
        .select(
            F.col("src").alias("src_id"),
            "src_type",
            "src_code",
            F.col("dst").alias("dst_id"),
            "dst_type",
            "dst_code",
        )
    )


def merged_relationships(graph: Graph) -> DataFrame:
    """Graph-store relationships: one per ordered pair of typed vertices.

    Columns: src_id, dst_id, edges (number of triplet rows with that pair).
    A to B and B to A stay two relationships; the edge kind is dropped.
    """
    typed_ids = graph.vertices.where(F.col("type").isNotNull()).select("id")
    e = graph.edges.join(typed_ids.withColumnRenamed("id", "src"), "src", "left_semi")
    e = e.join(typed_ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    return e.groupBy(F.col("src").alias("src_id"), F.col("dst").alias("dst_id")).agg(
        F.count(F.lit(1)).alias("edges")
    )


def _store_relationships(graph: Graph) -> DataFrame:
    return merged_relationships(graph).select(F.col("src_id").alias("src"), F.col("dst_id").alias("dst"))


def store_graph(graph: Graph) -> Graph:
    """The graph as a store keeps it: merged relationships and their end nodes.

    Vertices are the typed vertices that end at least one relationship;
    edges are ``src, dst`` pairs, one per ordered pair.
    """
    rel = _store_relationships(graph)
    return Graph(graph.vertices.join(edge_ends(rel), "id", "left_semi"), rel)


def written_store_graph(graph: Graph) -> Graph:
    """``store_graph`` in the checkpoint folder, for jobs that join it several times.

    Each part is written before the next one joins it, so that no task holds
    the sorted rows of all joins at once.
    """
    vertices = materialize(graph.vertices, "graph-vertices")
    rel = materialize(_store_relationships(Graph(vertices, graph.edges)), "store-relationships")
    return Graph(materialize(vertices.join(edge_ends(rel), "id", "left_semi"), "store-vertices"), rel)


def label_vertices(vertices: DataFrame) -> DataFrame:
    """Add ``labels``: the common store label plus the type name, row by row."""
    labels = F.when(
        F.col("type").isNotNull(), F.array(F.lit(STORE_NODE_LABEL), F.col("type"))
    ).otherwise(F.array(F.lit(STORE_NODE_LABEL)))
    return vertices.select("id", "type", "code", labels.alias("labels"))


def edge_kind_check(graph: Graph) -> DataFrame:
    """Count edges per (src type, dst type, attr) and say whether the kind fits."""
    t = graph.vertices.select("id", "type")
    e = graph.edges.join(t.select(F.col("id").alias("src"), F.col("type").alias("src_type")), "src", "left").join(
        t.select(F.col("id").alias("dst"), F.col("type").alias("dst_type")), "dst", "left"
    )
    g = e.groupBy("src_type", "dst_type", "attr").agg(F.count(F.lit(1)).alias("edges"))
    fits = (
        (F.col("src_type") == F.lit(DISEASE)) & (F.col("dst_type") == F.lit(DRUG)) & (F.col("attr") == F.lit(TREATS))
    ) | ((F.col("src_type") == F.lit(DRUG)) & (F.col("dst_type") == F.lit(DRUG)) & (F.col("attr") == F.lit(INTERACTS)))
    consistent = F.when(F.col("src_type").isNull() | F.col("dst_type").isNull(), F.lit(None).cast("boolean")).otherwise(
        fits
    )
    return g.withColumn("consistent", consistent)


def vertex_degrees(graph: Graph) -> DataFrame:
    """In and out degree per vertex, split by edge kind, zeros for isolated ones."""
    out = graph.edges.select(F.col("src").alias("id"), "attr", F.lit(1).alias("_out"), F.lit(0).alias("_in"))
    inc = graph.edges.select(F.col("dst").alias("id"), "attr", F.lit(0).alias("_out"), F.lit(1).alias("_in"))
    ends = out.unionByName(inc)
    counts = ends.groupBy("id").agg(
        F.sum(F.when(F.col("attr") == TREATS, F.col("_out")).otherwise(0)).cast("bigint").alias("out_treats"),
        F.sum(F.when(F.col("attr") == TREATS, F.col("_in")).otherwise(0)).cast("bigint").alias("in_treats"),
        F.sum(F.when(F.col("attr") == INTERACTS, F.col("_out")).otherwise(0)).cast("bigint").alias("out_interacts"),
        F.sum(F.when(F.col("attr") == INTERACTS, F.col("_in")).otherwise(0)).cast("bigint").alias("in_interacts"),
        F.count(F.lit(1)).alias("degree"),
    )
    cols = ["out_treats", "in_treats", "out_interacts", "in_interacts", "degree"]
    return graph.vertices.select("id", "type").join(counts, "id", "left").select(
        "id", "type", *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in cols]
    )


def dangling_edges(typed_ids: DataFrame, edges: DataFrame) -> DataFrame:
    """Distinct saved edges with an end that is not a known vertex id.

    ``typed_ids``: ``id`` of vertex rows with a known type (repeats allowed).
    """
    known = typed_ids.select("id").distinct()
    ks = known.select(F.col("id").alias("src"), F.lit(True).alias("_src_ok"))
    kd = known.select(F.col("id").alias("dst"), F.lit(True).alias("_dst_ok"))
    e = edges.join(ks, "src", "left").join(kd, "dst", "left")
    e = e.where(F.col("_src_ok").isNull() | F.col("_dst_ok").isNull())
    missing = (
        F.when(F.col("_src_ok").isNull() & F.col("_dst_ok").isNull(), F.lit("both"))
        .when(F.col("_src_ok").isNull(), F.lit("src"))
        .otherwise(F.lit("dst"))
    )
    return e.groupBy(F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "attr").agg(
        F.count(F.lit(1)).alias("rows"), F.first(missing).alias("missing")
    )


def duplicate_vertex_ids(vertex_rows: DataFrame) -> DataFrame:
    """Ids given by two or more vertex rows, and the row assembly keeps."""
    return (
        vertex_rows.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct("type", "code").alias("variants"),
            F.min(F.struct("type", "code")).alias("_kept"),
        )
        .where(F.col("rows") >= 2)
        .select("id", "rows", "variants", F.col("_kept.type").alias("kept_type"), F.col("_kept.code").alias("kept_code"))
    )


def duplicate_vertex_codes(vertex_rows: DataFrame) -> DataFrame:
    """Typed codes stored under two or more distinct ids."""
    return (
        vertex_rows.groupBy("type", "code")
        .agg(F.count_distinct("id").alias("ids"), F.min("id").alias("min_id"), F.max("id").alias("max_id"))
        .where(F.col("ids") >= 2)
    )


def self_loops(graph: Graph) -> DataFrame:
    """Vertices with edges to themselves and how many such edges."""
    loops = graph.edges.where(F.col("src") == F.col("dst")).groupBy(F.col("src").alias("id")).agg(
        F.count(F.lit(1)).alias("loops")
    )
    return graph.vertices.join(loops, "id").select("id", "type", "code", "loops")


def isolated_vertices(graph: Graph) -> DataFrame:
    """Vertices that end no edge."""
    return graph.vertices.join(edge_ends(graph.edges), "id", "left_anti").select("id", "type", "code")


def seed_validation(seed_list: DataFrame, vertices: DataFrame) -> DataFrame:
    """Per listed seed id: listings, first listing time, and what the id names."""
    listed = seed_list.groupBy("vertex_id").agg(
        F.count(F.lit(1)).alias("listings"), F.min("listed_at").alias("first_listed_at")
    )
    v = vertices.select(F.col("id").alias("vertex_id"), F.lit(True).alias("_known"), F.col("type").alias("_type"))
    j = listed.join(v, "vertex_id", "left")
    status = (
        F.when(F.col("_known").isNull(), F.lit("unknown"))
        .when(F.col("_type") == F.lit(DISEASE), F.lit("disease"))
        .otherwise(F.lit("not_disease"))
    )
    return j.select("vertex_id", "listings", "first_listed_at", status.alias("status"))


def stale_seeds(seed_list: DataFrame, vertices: DataFrame, node_writes: DataFrame) -> DataFrame:
    """Seeds whose vertex differs from the saved one after the store writes since the seed was first listed.

    ``node_writes``: ``id, type, code, updated_at``.  The latest write after
    the first listing decides (of several at that time, the smallest type and
    code); a change that a later write undoes is none.  One row per such seed:
    the saved and the latest type and code, and the number of writes since
    then that differ from the saved vertex.
    """
    listed = seed_list.groupBy("vertex_id").agg(F.min("listed_at").alias("first_listed_at"))
    saved = vertices.select(
        F.col("id").alias("vertex_id"), F.col("type").alias("saved_type"), F.col("code").alias("saved_code")
    )
    writes = node_writes.select(F.col("id").alias("vertex_id"), "type", "code", "updated_at")
    since = listed.join(saved, "vertex_id").join(writes, "vertex_id").where(F.col("updated_at") > F.col("first_listed_at"))

    def differs(type_col: str, code_col: str) -> Column:
        return ~(F.col(type_col).eqNullSafe(F.col("saved_type")) & F.col(code_col).eqNullSafe(F.col("saved_code")))

    latest = F.struct((-F.unix_micros("updated_at")).alias("age"), F.col("type").alias("type"), F.col("code").alias("code"))
    return (
        since.groupBy("vertex_id", "first_listed_at", "saved_type", "saved_code")
        .agg(F.min(latest).alias("_w"), F.count_if(differs("type", "code")).alias("changes"))
        .where(differs("_w.type", "_w.code"))
        .select(
            "vertex_id",
            "first_listed_at",
            "saved_type",
            "saved_code",
            F.col("_w.type").alias("latest_type"),
            F.col("_w.code").alias("latest_code"),
            "changes",
        )
    )
