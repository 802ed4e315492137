"""Continuous ingest of the two edge lists as their files land.

One Structured Streaming query reads both landing folders (file sources with
declared schemas) and hands every micro-batch to ``EdgeListBatch``, which
keeps these tables under an output folder, each written per batch id (see
``typedgraph.streaming.sinks``):

* ``vertices``: typed vertices first seen in the batch with their earliest
  load time; the vertex table is the union, reduced per (type, code);
* ``edges``: the edges the batch adds, with md5-based vertex ids, so ids do
  not depend on arrival order and no id lookup is needed;
* ``pending``: drug-pair lines held because a drug is not yet a vertex; each
  batch retries the lines held by the previous one, so a pair whose drug
  arrives in a later file still becomes an edge then;
* ``score_increments`` (with seed codes): per drug, new treats edges from a
  seed disease and new interacts edges into it;
* ``members`` and ``links`` (with components on): each vertex once, with
  its component root (smallest (type, code)) when first seen, and the roots
  that later merged, each pointing at a live root.

The stream's checkpoint records which files each batch read; after a stop
the query resumes at the first uncommitted batch, and a re-run batch
replaces its own output, so rows are neither lost nor counted twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedgraph.functions.columns import hash_vertex_id, is_present
from typedgraph.functions.vocabulary import DISEASE, DRUG, INTERACTS, INTERACTS_LIST, TREATS, TREATS_LIST
from typedgraph.operators.components import connected_components
from typedgraph.operators.ids import with_hash_ids
from typedgraph.sources.edge_lists import landed_schema, tagged_lines
from typedgraph.storage import materialize, release
from typedgraph.streaming.sinks import batch_ids, latest_batch, read_batches, write_batch

VERTEX_SCHEMA = T.StructType(
    [
        T.StructField("type", T.StringType()),
        T.StructField("code", T.StringType()),
        T.StructField("first_loaded_at", T.TimestampType()),
    ]
)
PENDING_SCHEMA = T.StructType([T.StructField("src_code", T.StringType()), T.StructField("dst_code", T.StringType())])
EDGE_SCHEMA = T.StructType(
    [
        T.StructField("src", T.LongType()),
        T.StructField("dst", T.LongType()),
        T.StructField("attr", T.IntegerType()),
        T.StructField("src_code", T.StringType()),
        T.StructField("dst_code", T.StringType()),
    ]
)
INCREMENT_SCHEMA = T.StructType(
    [
        T.StructField("code", T.StringType()),
        T.StructField("seed_hits", T.LongType()),
        T.StructField("interactions", T.LongType()),
    ]
)
_KEY = T.StructType([T.StructField("type", T.StringType()), T.StructField("code", T.StringType())])
MEMBER_SCHEMA = T.StructType([T.StructField("node", _KEY), T.StructField("root", _KEY)])
LINK_SCHEMA = T.StructType([T.StructField("root", _KEY), T.StructField("target", _KEY)])


def _vertex_id(node: str) -> Column:
    return hash_vertex_id(F.col(f"{node}.type"), F.col(f"{node}.code"))


def stream_source(path: str) -> str:
    """A path the file stream source accepts for a folder and for a single file.

    The source wants a folder or a glob; a one-character class around the
    last character makes any path a glob that matches exactly that path.
    """
    p = path.rstrip("/")
    return f"{p[:-1]}[{p[-1]}]"


def read_edge_list_stream(spark: SparkSession, path: str, kind: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Landed edge-list files as a stream, with the declared schema.

    Files are found at any depth below ``path``, as landing folders are
    usually nested by date.
    """
    reader = spark.readStream.schema(landed_schema(kind)).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_source(path))


@dataclass
class EdgeListBatch:
    """Applies one micro-batch of tagged edge-list lines to the output tables."""

    out_dir: str
    seed_codes: DataFrame | None = None  # code: Disease codes whose treats edges count as seed hits
    components: bool = False

    def table(self, name: str) -> str:
        return f"{self.out_dir}/{name}"

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        lines = batch.persist()
        treats = lines.where(F.col("list") == F.lit(TREATS_LIST))
        inter = lines.where(F.col("list") == F.lit(INTERACTS_LIST))

        names = F.array(
            F.struct(F.lit(DISEASE).alias("type"), F.col("src_code").alias("code"), F.col("loaded_at").alias("t")),
            F.struct(F.lit(DRUG).alias("type"), F.col("dst_code").alias("code"), F.col("loaded_at").alias("t")),
        )
        new_vertices = (
            treats.select(F.inline(names))
            .where(is_present("code"))
            .groupBy("type", "code")
            .agg(F.min("t").alias("first_loaded_at"))
        )
        write_batch(new_vertices, self.table("vertices"), batch_id)
        new_vertices = spark.read.schema(VERTEX_SCHEMA).parquet(f"{self.table('vertices')}/batch={batch_id}")

        treats_edges = treats.where(is_present("src_code") & is_present("dst_code")).select(
            "src_code", "dst_code", F.lit(TREATS).alias("attr")
        )
        held = latest_batch(spark, self.table("pending"), PENDING_SCHEMA, before=batch_id)
        candidates = held.unionByName(
            inter.where(is_present("src_code") & is_present("dst_code")).select("src_code", "dst_code")
        )
        drugs = (
            read_batches(spark, self.table("vertices"), VERTEX_SCHEMA, upto=batch_id)
            .where(F.col("type") == F.lit(DRUG))
            .select("code")
            .distinct()
        )
        k1 = drugs.select(F.col("code").alias("src_code"), F.lit(True).alias("_k1"))
        k2 = drugs.select(F.col("code").alias("dst_code"), F.lit(True).alias("_k2"))
        checked = materialize(candidates.join(k1, "src_code", "left").join(k2, "dst_code", "left"), "checked-pairs")
        resolved = checked.where(F.col("_k1").isNotNull() & F.col("_k2").isNotNull()).select("src_code", "dst_code")
        still_held = checked.where(F.col("_k1").isNull() | F.col("_k2").isNull()).select("src_code", "dst_code")
        write_batch(still_held, self.table("pending"), batch_id)

        inter_edges = resolved.select("src_code", "dst_code", F.lit(INTERACTS).alias("attr"))
        src_type = F.when(F.col("attr") == F.lit(TREATS), F.lit(DISEASE)).otherwise(F.lit(DRUG))
        new_edges = treats_edges.unionByName(inter_edges).select(
            hash_vertex_id(src_type, "src_code").alias("src"),
            hash_vertex_id(F.lit(DRUG), "dst_code").alias("dst"),
            F.col("attr").cast("int").alias("attr"),
            "src_code",
            "dst_code",
        )
        write_batch(new_edges, self.table("edges"), batch_id)
        release(checked)
        edges = spark.read.schema(EDGE_SCHEMA).parquet(f"{self.table('edges')}/batch={batch_id}")

        if self.seed_codes is not None:
            seeds = self.seed_codes.select(F.col("code").alias("src_code")).distinct()
            hits = (
                edges.where(F.col("attr") == F.lit(TREATS))
                .join(seeds, "src_code", "left_semi")
                .groupBy(F.col("dst_code").alias("code"))
                .agg(F.count(F.lit(1)).alias("seed_hits"))
            )
            inters = (
                edges.where(F.col("attr") == F.lit(INTERACTS))
                .groupBy(F.col("dst_code").alias("code"))
                .agg(F.count(F.lit(1)).alias("interactions"))
            )
            inc = hits.join(inters, "code", "full_outer").select(
                "code",
                F.coalesce("seed_hits", F.lit(0)).cast("bigint").alias("seed_hits"),
                F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
            )
            write_batch(inc, self.table("score_increments"), batch_id)

        if self.components:
            self._merge_components(spark, new_vertices, edges, batch_id)
        lines.unpersist()

    def _merge_components(self, spark: SparkSession, new_vertices: DataFrame, edges: DataFrame, batch_id: int) -> None:
        """Merge the components the batch's edges join.

        ``members`` gets one row per vertex, written once in the batch that
        first sees it, with its root at that time; ``links`` is a snapshot of
        the roots that have since merged into another, each pointing straight
        at a live root.  A vertex's root is its link target if its recorded
        root has one, else its recorded root.  A batch writes its new
        vertices and the (small) link table, never all vertices.
        """
        members = read_batches(spark, self.table("members"), MEMBER_SCHEMA, before=batch_id).select("node", "root")
        links = latest_batch(spark, self.table("links"), LINK_SCHEMA, before=batch_id)
        fresh = new_vertices.select(F.struct("type", "code").alias("node")).join(members.select("node"), "node", "left_anti")
        fresh = materialize(fresh, "fresh-vertices")

        # Edges are joined and merged by vertex id, which is much shorter than type and code.
        ends = edges.where("src <> dst").select(F.least("src", "dst").alias("a"), F.greatest("src", "dst").alias("b"))
        moved_before = (
            members.join(links, "root", "left")
            .select("node", F.coalesce("target", "root").alias("root"))
            .where("node <> root")
            .select(_vertex_id("node").alias("id"), _vertex_id("root").alias("root"))
        )
        for end in ("a", "b"):
            roots = moved_before.select(F.col("id").alias(end), F.col("root").alias("_root"))
            ends = ends.join(roots, end, "left").withColumn(end, F.coalesce("_root", end)).drop("_root")
        root_edges = materialize(ends.where("a <> b").select(F.col("a").alias("src"), F.col("b").alias("dst")), "root-edges")
        roots = root_edges.select(F.explode(F.array("src", "dst")).alias("id")).distinct()
        merged = connected_components(roots, root_edges).labels
        nodes = with_hash_ids(members.select("node.*").unionByName(fresh.select("node.*")))
        named = materialize(merged.join(nodes, "id").select("id", "component", F.struct("type", "code").alias("node")), "merged-roots")
        smallest = named.groupBy("component").agg(F.min("node").alias("new"))
        remap = named.join(smallest, "component").where("node <> new").select(F.col("node").alias("old"), "new")
        remap = materialize(remap, "moved-roots")

        # Fresh vertices record their final root directly and need no link.
        new_members = fresh.join(remap, fresh["node"] == remap["old"], "left").select(
            "node", F.coalesce("new", "node").alias("root")
        )
        write_batch(new_members, self.table("members"), batch_id)
        moved = links.join(remap.withColumnRenamed("old", "target"), "target", "left").select(
            "root", F.coalesce("new", "target").alias("target")
        )
        merged_roots = remap.join(fresh, remap["old"] == fresh["node"], "left_anti").select(
            F.col("old").alias("root"), F.col("new").alias("target")
        )
        write_batch(moved.unionByName(merged_roots), self.table("links"), batch_id)
        for written in (fresh, root_edges, named, remap):
            release(written)


def run_edge_list_stream(
    spark: SparkSession,
    treats_path: str,
    interacts_path: str,
    out_dir: str,
    checkpoint: str,
    seed_codes: DataFrame | None = None,
    components: bool = False,
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every landed file not yet processed, then stop.

    Run it again (same ``checkpoint`` and ``out_dir``) when more files land;
    use a processing-time trigger instead for a long-running job.
    """
    t = read_edge_list_stream(spark, treats_path, TREATS_LIST, max_files_per_trigger)
    i = read_edge_list_stream(spark, interacts_path, INTERACTS_LIST, max_files_per_trigger)
    lines = tagged_lines(t, i)
    handler = EdgeListBatch(out_dir, seed_codes, components)
    q = (
        lines.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def stream_vertices(spark: SparkSession, out_dir: str) -> DataFrame:
    """``id, type, code, first_loaded_at`` of every vertex seen; fails on an id collision."""
    v = read_batches(spark, f"{out_dir}/vertices", VERTEX_SCHEMA)
    g = v.select(
        hash_vertex_id("type", "code").alias("id"), F.struct("type", "code").alias("_v"), "first_loaded_at"
    ).groupBy("id").agg(
        F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.min("first_loaded_at").alias("first_loaded_at")
    )
    checked = F.when(F.col("_lo") == F.col("_hi"), F.col("id")).otherwise(
        F.raise_error(F.concat(F.lit("vertex id collision on "), F.col("id").cast("string")))
    )
    return g.select(checked.alias("id"), F.col("_lo.type").alias("type"), F.col("_lo.code").alias("code"), "first_loaded_at")


def stream_edges(spark: SparkSession, out_dir: str) -> DataFrame:
    """``src, dst, attr`` of every edge added so far."""
    return read_batches(spark, f"{out_dir}/edges", EDGE_SCHEMA).select("src", "dst", "attr")


def stream_scores(spark: SparkSession, out_dir: str) -> DataFrame:
    """Per drug code: accumulated seed hits, interactions and score (zeros included)."""
    drugs = (
        read_batches(spark, f"{out_dir}/vertices", VERTEX_SCHEMA)
        .where(F.col("type") == F.lit(DRUG))
        .select("code")
        .distinct()
    )
    inc = (
        read_batches(spark, f"{out_dir}/score_increments", INCREMENT_SCHEMA)
        .groupBy("code")
        .agg(F.sum("seed_hits").alias("seed_hits"), F.sum("interactions").alias("interactions"))
    )
    return drugs.join(inc, "code", "left").select(
        "code",
        F.coalesce("seed_hits", F.lit(0)).cast("bigint").alias("seed_hits"),
        F.coalesce("interactions", F.lit(0)).cast("bigint").alias("interactions"),
        (F.coalesce("seed_hits", F.lit(0)) + 2 * F.coalesce("interactions", F.lit(0))).cast("bigint").alias("score"),
    )


def stream_components(spark: SparkSession, out_dir: str) -> DataFrame:
    """``type, code, root_type, root_code`` of every vertex seen, from members and links."""
    members = read_batches(spark, f"{out_dir}/members", MEMBER_SCHEMA).select("node", "root")
    ids = batch_ids(spark, f"{out_dir}/links")
    links = latest_batch(spark, f"{out_dir}/links", LINK_SCHEMA, before=(ids[-1] + 1) if ids else 0)
    labels = members.join(links, "root", "left").select("node", F.coalesce("target", "root").alias("root"))
    return labels.select(
        F.col("node.type").alias("type"),
        F.col("node.code").alias("code"),
        F.col("root.type").alias("root_type"),
        F.col("root.code").alias("root_code"),
    )
