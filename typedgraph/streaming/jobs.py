"""Streaming jobs over a tables folder.

Each job reads its input tables as file streams, runs the stream until every
file present has been processed (``availableNow``), and returns the result
table it maintains.  Outputs and the stream checkpoint go to a new folder
under the checkpoint root; pointing a job at the same folders again resumes
from the recorded progress.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedgraph.functions.vocabulary import INTERACTS_LIST, TREATS_LIST
from typedgraph.operators.assemble import written_store_graph
from typedgraph.plans import tables
from typedgraph.sources.edge_lists import tagged_lines
from typedgraph.sources.graph_store import Store, merge_into_store
from typedgraph.storage import new_work_dir
from typedgraph.streaming.edge_lists import (
    read_edge_list_stream,
    run_edge_list_stream,
    stream_components,
    stream_scores,
    stream_source,
    stream_vertices,
)
from typedgraph.plans.ingest import PEER_EDGES_SQL
from typedgraph.plans.saved import GRAPH_UPSERT_SQL
from typedgraph.plans.tables import EDGE_UPDATES_SCHEMA, VERTEX_UPDATES_SCHEMA
from typedgraph.streaming.sinks import batch_writer, latest_per_key, read_batches

EDGE_STREAM_INGEST_SQL = """
SELECT CAST(('0x' || substr(md5(type || ':' || code), 1, 15)) AS BIGINT) AS id, type, code,
       min(loaded_at) AS first_loaded_at
FROM (SELECT 'Disease' AS type, disease AS code, loaded_at FROM treats_raw
      UNION ALL SELECT 'Drug', drug, loaded_at FROM treats_raw) v
WHERE code IS NOT NULL AND code <> '' GROUP BY type, code
"""

STREAMING_SCORES_SQL = f"""
WITH seeds AS (
  SELECT DISTINCT code FROM graph_vertices WHERE type = 0 AND id IN (SELECT vertex_id FROM seed_list)),
drugs AS (SELECT DISTINCT drug AS code FROM treats_raw WHERE drug IS NOT NULL AND drug <> ''),
hits AS (
  SELECT drug AS code, count(*) AS n FROM treats_raw
  WHERE disease <> '' AND disease IN (SELECT code FROM seeds) AND drug <> '' GROUP BY drug),
inter AS (SELECT dst_code AS code, count(*) AS n FROM ({PEER_EDGES_SQL}) p GROUP BY dst_code)
SELECT d.code, CAST(coalesce(h.n, 0) AS BIGINT) AS seed_hits, CAST(coalesce(i.n, 0) AS BIGINT) AS interactions,
       CAST(coalesce(h.n, 0) + 2 * coalesce(i.n, 0) AS BIGINT) AS score
FROM drugs d LEFT JOIN hits h ON h.code = d.code LEFT JOIN inter i ON i.code = d.code
"""

EDGE_ARRIVALS_BY_DAY_SQL = """
WITH l AS (
  SELECT 'treats' AS list, source_file, line_no, curated_at, loaded_at FROM treats_raw
  UNION ALL SELECT 'interacts', source_file, line_no, curated_at, loaded_at FROM interacts_raw)
SELECT list, CAST(curated_at AT TIME ZONE 'UTC' AS DATE) AS day, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT (source_file, line_no)) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE CAST(loaded_at AT TIME ZONE 'UTC' AS DATE)
                                   > CAST(curated_at AT TIME ZONE 'UTC' AS DATE) + 30) AS BIGINT) AS late_rows
FROM l WHERE curated_at IS NOT NULL GROUP BY 1, 2
"""

UPDATE_STREAM_MERGE_SQL = GRAPH_UPSERT_SQL

# A line is late when it lands more than this many days after its curation day.
LATE_AFTER_DAYS = 30

_MICROS_PER_DAY = 86_400_000_000

_LINE_SCHEMA = T.StructType(
    [
        T.StructField("list", T.StringType()),
        T.StructField("day", T.DateType()),
        T.StructField("source_file", T.StringType()),
        T.StructField("line_no", T.LongType()),
        T.StructField("copies", T.LongType()),
        T.StructField("late", T.LongType()),
    ]
)
_WRITE = T.StructType(
    [
        T.StructField("age", T.LongType()),
        T.StructField("type", T.StringType()),
        T.StructField("code", T.StringType()),
    ]
)
_WRITE_SCHEMA = T.StructType(
    [
        T.StructField("kind", T.StringType()),
        T.StructField("a", T.LongType()),
        T.StructField("b", T.LongType()),
        T.StructField("w", _WRITE),
    ]
)


def utc_date(ts) -> F.Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(_MICROS_PER_DAY)).cast("int"))


def _edge_stream(spark: SparkSession, tables_dir: str, name: str, **kwargs) -> str:
    work = new_work_dir(spark, name)
    run_edge_list_stream(
        spark,
        tables.table_path(tables_dir, "treats_raw"),
        tables.table_path(tables_dir, "interacts_raw"),
        f"{work}/tables",
        f"{work}/checkpoint",
        **kwargs,
    )
    return f"{work}/tables"


def edge_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest both lists as a stream; return the vertices with hash ids and first load time."""
    return stream_vertices(spark, _edge_stream(spark, tables_dir, "edge-stream-ingest"))


def seed_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of saved Disease rows (ordinal 0) whose id is on the seed list."""
    v = tables.saved_vertex_rows(spark, tables_dir).accepted.where(F.col("type") == F.lit("Disease"))
    seeds = tables.seed_list(spark, tables_dir).select(F.col("vertex_id").alias("id"))
    return v.join(seeds, "id", "left_semi").select("code").distinct()


def streaming_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug scores against the seed diseases, kept up to date per arriving batch."""
    out = _edge_stream(spark, tables_dir, "streaming-scores", seed_codes=seed_codes(spark, tables_dir))
    return stream_scores(spark, out)


def streaming_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of the ingested graph, merged batch by batch as edges arrive."""
    out = _edge_stream(spark, tables_dir, "streaming-components", components=True)
    return stream_components(spark, out)


def arrivals_by_day_stream(
    spark: SparkSession, treats_path: str, interacts_path: str, work_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Curated lines per list and curation day, kept current as files land.

    The stream aggregates per line within one-day event-time windows, with
    no watermark, so a line landing months after its curation day still
    updates that day.  The kept state is one entry per line.  Runs until
    every landed file is processed and returns ``list, day, rows, lines,
    late_rows``.
    """
    t = read_edge_list_stream(spark, treats_path, TREATS_LIST, max_files_per_trigger)
    i = read_edge_list_stream(spark, interacts_path, INTERACTS_LIST, max_files_per_trigger)
    lines = tagged_lines(t, i).where(F.col("curated_at").isNotNull())
    day = utc_date(F.col("curated_at"))
    late = utc_date(F.col("loaded_at")) > F.date_add(day, LATE_AFTER_DAYS)
    per_line = (
        lines.withColumn("day", day)
        .withColumn("_late", late)
        .groupBy("list", F.window("curated_at", "1 day").alias("window"), "day", "source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_if("_late").alias("late"))
        .drop("window")
    )
    q = (
        per_line.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{work_dir}/lines"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    snap = read_batches(spark, f"{work_dir}/lines", _LINE_SCHEMA)
    current = latest_per_key(snap, ["list", "day", "source_file", "line_no"])
    return current.groupBy("list", "day").agg(
        F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("lines"), F.sum("late").alias("late_rows")
    )


def edge_arrivals_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Curated lines per list and curation day; late lines update their own day."""
    return arrivals_by_day_stream(
        spark,
        tables.table_path(tables_dir, "treats_raw"),
        tables.table_path(tables_dir, "interacts_raw"),
        new_work_dir(spark, "edge-arrivals"),
    )


def store_writes_stream(
    spark: SparkSession,
    vertex_updates_path: str,
    edge_updates_path: str,
    work_dir: str,
    max_files_per_trigger: int | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Reduce node and relationship writes as their files land.

    The stream keeps, per node id, the latest write (latest ``updated_at``,
    ties to the smallest (type, code)) and each written pair once, so an
    older write that arrives late never replaces a newer one.  Runs until
    every landed file is processed and returns the reduced node writes
    ``id, type, code`` and relationship writes ``src, dst``.
    """
    def reader(schema):
        r = spark.readStream.schema(schema).option("recursiveFileLookup", True)
        if max_files_per_trigger:
            r = r.option("maxFilesPerTrigger", max_files_per_trigger)
        return r

    vu = reader(VERTEX_UPDATES_SCHEMA).parquet(stream_source(vertex_updates_path))
    eu = reader(EDGE_UPDATES_SCHEMA).parquet(stream_source(edge_updates_path))
    write = F.struct(
        (-F.unix_micros("updated_at")).alias("age"), F.col("type").alias("type"), F.col("code").alias("code")
    )
    nodes = vu.select(
        F.lit("node").alias("kind"), F.col("id").alias("a"), F.lit(None).cast("bigint").alias("b"), write.alias("w")
    )
    rels = eu.select(
        F.lit("rel").alias("kind"),
        F.col("src_id").alias("a"),
        F.col("dst_id").alias("b"),
        F.lit(None).cast(_WRITE).alias("w"),
    )
    latest = nodes.unionByName(rels).groupBy("kind", "a", "b").agg(F.min("w").alias("w"))
    q = (
        latest.writeStream.outputMode("update")
        .foreachBatch(batch_writer(f"{work_dir}/writes"))
        .option("checkpointLocation", f"{work_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    current = latest_per_key(read_batches(spark, f"{work_dir}/writes", _WRITE_SCHEMA), ["kind", "a", "b"])
    node_writes = current.where(F.col("kind") == "node").select(
        F.col("a").alias("id"), F.col("w.type").alias("type"), F.col("w.code").alias("code")
    )
    rel_writes = current.where(F.col("kind") == "rel").select(F.col("a").alias("src"), F.col("b").alias("dst"))
    return node_writes, rel_writes


def update_stream_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply node and relationship writes to the store as they arrive; return the nodes.

    The store nodes are the saved store graph overwritten by the reduced
    writes of ``store_writes_stream``.
    """
    work = new_work_dir(spark, "update-stream")
    node_writes, rel_writes = store_writes_stream(
        spark,
        tables.table_path(tables_dir, "vertex_updates"),
        tables.table_path(tables_dir, "edge_updates"),
        work,
    )
    s = written_store_graph(tables.saved_graph(spark, tables_dir))
    merged = merge_into_store(Store(s.vertices, s.edges), node_writes, rel_writes)
    out = f"{work}/store"
    merged.nodes.write.parquet(f"{out}/nodes")
    merged.relationships.write.parquet(f"{out}/relationships")
    return spark.read.parquet(f"{out}/nodes")
