"""Streaming ingest over several landing files, with a restart part-way through."""

from pyspark.sql import functions as F

from typedgraph.operators.components import connected_components, graph_components
from typedgraph.operators.ingest import ingest
from typedgraph.sources.edge_lists import landed_schema
from typedgraph.streaming import edge_lists
from typedgraph.streaming.edge_lists import (
    EdgeListBatch,
    run_edge_list_stream,
    stream_components,
    stream_edges,
    stream_scores,
    stream_vertices,
)

# Made-up landed lines: file 2 of the pair list names drug C before the
# disease list's file that introduces C; D1 -> A appears in two files.
TREATS_FILES = [
    [("D1", "A", "t/1.tsv", 1), ("D1", "A", "t/1.tsv", 2), ("", "B", "t/1.tsv", 3)],
    [("D2", "B", "t/2.tsv", 1), ("D1", "A", "t/2.tsv", 2)],
    [("D3", "C", "t/3.tsv", 1), ("D4", None, "t/3.tsv", 2)],
]
INTERACTS_FILES = [
    [("A", "B", "i/1.tsv", 1), ("A", "A", "i/1.tsv", 2)],
    [("B", "C", "i/2.tsv", 1), ("A", "Z", "i/2.tsv", 2)],
]


def _land(spark, folder, files, kind):
    for n, lines in enumerate(files):
        rows = [(a, b, f, ln, None, None) for a, b, f, ln in lines]
        df = spark.createDataFrame(rows, landed_schema(kind)).withColumn(
            "loaded_at", F.to_timestamp(F.lit(f"2025-01-0{n + 1} 00:00:00"))
        )
        df.coalesce(1).write.parquet(f"{folder}/file-{n}")


def _batch_graph(spark, scratch):
    t = spark.read.schema(landed_schema("treats")).parquet(f"{scratch}/land/treats/*")
    i = spark.read.schema(landed_schema("interacts")).parquet(f"{scratch}/land/interacts/*")
    return ingest(t, i)


def test_stream_with_restart_equals_batch_ingest(spark, scratch):
    land = f"{scratch}/land"
    _land(spark, f"{land}/treats", TREATS_FILES[:2], "treats")
    _land(spark, f"{land}/interacts", INTERACTS_FILES, "interacts")
    seeds = spark.createDataFrame([("D1",), ("D3",)], "code string")
    out, cp = f"{scratch}/out", f"{scratch}/checkpoint"
    kwargs = dict(seed_codes=seeds, components=True, max_files_per_trigger=1)
    run_edge_list_stream(spark, f"{land}/treats", f"{land}/interacts", out, cp, **kwargs)
    # B -> C waits for C, which lands only now; the restarted stream resumes.
    _land_more = TREATS_FILES[2:]
    for n, lines in enumerate(_land_more, start=2):
        rows = [(a, b, f, ln, None, None) for a, b, f, ln in lines]
        spark.createDataFrame(rows, landed_schema("treats")).withColumn(
            "loaded_at", F.to_timestamp(F.lit(f"2025-01-0{n + 1} 00:00:00"))
        ).coalesce(1).write.parquet(f"{land}/treats/file-{n}")
    run_edge_list_stream(spark, f"{land}/treats", f"{land}/interacts", out, cp, **kwargs)

    batch = _batch_graph(spark, scratch)
    got_v = sorted((r["id"], r["type"], r["code"]) for r in stream_vertices(spark, out).collect())
    assert got_v == sorted(tuple(r) for r in batch.vertices.collect())
    first = {r["code"]: str(r["first_loaded_at"])[:10] for r in stream_vertices(spark, out).collect()}
    assert first["A"] == "2025-01-01" and first["C"] == "2025-01-03"
    assert sorted(map(tuple, stream_edges(spark, out).collect())) == sorted(map(tuple, batch.edges.collect()))

    scores = {r["code"]: (r["seed_hits"], r["interactions"]) for r in stream_scores(spark, out).collect()}
    assert scores == {"A": (3, 1), "B": (0, 1), "C": (1, 1)}

    labels = {(r["type"], r["code"]): (r["root_type"], r["root_code"]) for r in stream_components(spark, out).collect()}
    cc = graph_components(batch).labels.join(batch.vertices, "id")
    roots = {}
    for r in cc.collect():
        roots.setdefault(r["component"], []).append((r["type"], r["code"]))
    expected = {m: min(group) for group in roots.values() for m in group}
    assert labels == expected


def test_rerun_of_a_batch_counts_once(spark, scratch):
    rows = [("treats", "D1", "A", "t/1.tsv", 1, None, None), ("interacts", "A", "A", "i/1.tsv", 1, None, None)]
    batch = spark.createDataFrame(
        rows,
        "list string, src_code string, dst_code string, source_file string, line_no bigint, "
        "curated_at timestamp, loaded_at timestamp",
    )
    seeds = spark.createDataFrame([("D1",)], "code string")
    handler = EdgeListBatch(f"{scratch}/out", seeds, components=True)
    handler(batch, 0)
    handler(batch, 0)
    assert stream_edges(spark, f"{scratch}/out").count() == 2
    assert [tuple(r) for r in stream_scores(spark, f"{scratch}/out").collect()] == [("A", 1, 1, 3)]


def test_streaming_components_equal_batch_components(spark, data_root):
    from typedgraph.plans import tables
    from typedgraph.streaming import jobs

    for folder in ("sf0.001", "odd"):
        tables_dir = f"{data_root}/{folder}"
        got = {(r["type"], r["code"]): (r["root_type"], r["root_code"]) for r in jobs.streaming_components(spark, tables_dir).collect()}
        g = ingest(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))
        members = {}
        for r in graph_components(g).labels.join(g.vertices, "id").collect():
            members.setdefault(r["component"], []).append((r["type"], r["code"]))
        expected = {m: min(group) for group in members.values() for m in group}
        assert got == expected


def test_older_store_writes_arriving_later_never_win(spark, scratch):
    from typedgraph.streaming.jobs import store_writes_stream

    # Made-up writes for node 1, landing newest first, one file per batch.
    files = [
        [(1, "Drug", "newest", "2025-03-01 00:00:00"), (2, "Drug", "b", "2025-01-01 00:00:00")],
        [(1, "Drug", "older", "2025-02-01 00:00:00")],
        [(1, "Drug", "oldest", "2025-01-01 00:00:00"), (2, "Disease", "a", "2025-01-01 00:00:00")],
    ]
    for n, rows in enumerate(files):
        spark.createDataFrame(rows, "id bigint, type string, code string, t string").select(
            "id", "type", "code", F.to_timestamp("t").alias("updated_at")
        ).coalesce(1).write.parquet(f"{scratch}/vu/file-{n}")
    spark.createDataFrame([(1, 2, None), (1, 2, None)], "src_id bigint, dst_id bigint, updated_at timestamp").write.parquet(
        f"{scratch}/eu/file-0"
    )
    nodes, rels = store_writes_stream(spark, f"{scratch}/vu", f"{scratch}/eu", f"{scratch}/work", max_files_per_trigger=1)
    # Ties on time go to the smallest (type, code): ('Disease', 'a') for node 2.
    assert sorted(map(tuple, nodes.collect())) == [(1, "Drug", "newest"), (2, "Disease", "a")]
    assert [tuple(r) for r in rels.collect()] == [(1, 2)]


def test_late_lines_update_their_own_day(spark, scratch):
    import datetime as dt

    from typedgraph.streaming.jobs import arrivals_by_day_stream

    def land(kind, n, rows):
        spark.createDataFrame(rows, landed_schema(kind)).coalesce(1).write.parquet(f"{scratch}/{kind}/file-{n}")

    t = dt.datetime.fromisoformat
    land("treats", 0, [("D", "A", "t/1", 1, t("2025-01-01 10:00:00"), t("2025-01-02 00:00:00"))])
    # The same curation day again, landing 60 days later (late), plus a redelivered copy.
    late = ("D", "B", "t/2", 1, t("2025-01-01 12:00:00"), t("2025-03-03 00:00:00"))
    land("treats", 1, [late, late])
    land("interacts", 0, [("A", "B", "i/1", 1, None, t("2025-01-02 00:00:00"))])
    out = arrivals_by_day_stream(
        spark, f"{scratch}/treats", f"{scratch}/interacts", f"{scratch}/work", max_files_per_trigger=1
    )
    assert [tuple(r) for r in out.collect()] == [("treats", dt.date(2025, 1, 1), 3, 2, 2)]


def test_components_merge_across_batches(spark, scratch):
    cols = (
        "list string, src_code string, dst_code string, source_file string, line_no bigint, "
        "curated_at timestamp, loaded_at timestamp"
    )

    def batch(rows):
        return spark.createDataFrame([(k, a, b, "f", n, None, None) for n, (k, a, b) in enumerate(rows)], cols)

    handler = EdgeListBatch(f"{scratch}/out", components=True)
    # Two components, rooted at Disease Dy and Disease Dz.
    handler(batch([("treats", "Dz", "Ra"), ("treats", "Dy", "Rb")]), 0)
    # Ra-Rb joins them under Dy; a third component appears under Dx.
    handler(batch([("treats", "Dx", "Rc"), ("interacts", "Ra", "Rb")]), 1)
    mid = {r["code"]: r["root_code"] for r in stream_components(spark, f"{scratch}/out").collect()}
    assert mid == {"Dz": "Dy", "Ra": "Dy", "Dy": "Dy", "Rb": "Dy", "Dx": "Dx", "Rc": "Dx"}
    # Rb-Rc joins everything under Dx, including the earlier link from Dz.
    handler(batch([("interacts", "Rb", "Rc")]), 2)
    final = {r["code"]: r["root_code"] for r in stream_components(spark, f"{scratch}/out").collect()}
    assert set(final.values()) == {"Dx"} and len(final) == 6


def test_components_are_merged_over_written_vertex_ids(spark, scratch, monkeypatch):
    given = []

    def noted(ids, edges):
        given.append((edges.dtypes, edges._jdf.queryExecution().optimizedPlan().toString()))
        return connected_components(ids, edges)

    monkeypatch.setattr(edge_lists, "connected_components", noted)
    rows = [("treats", "Dy", "Ra", "f", 1, None, None), ("treats", "Dx", "Ra", "f", 2, None, None)]
    cols = (
        "list string, src_code string, dst_code string, source_file string, line_no bigint, "
        "curated_at timestamp, loaded_at timestamp"
    )
    EdgeListBatch(f"{scratch}/out", components=True)(spark.createDataFrame(rows, cols), 0)
    [(kinds, plan)] = given
    # The edges are read several times, so finding them again each time would repeat their joins.
    assert kinds == [("src", "bigint"), ("dst", "bigint")] and "Join" not in plan
    assert {r["code"]: r["root_code"] for r in stream_components(spark, f"{scratch}/out").collect()} == dict.fromkeys(["Dx", "Dy", "Ra"], "Dx")
