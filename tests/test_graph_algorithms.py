"""Graph algorithms against brute force on small generated graphs."""

from collections import defaultdict, deque

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from typedgraph.model import Graph
from typedgraph.operators import ids as ids_mod
from typedgraph.operators import screening as scr
from typedgraph.operators.components import ComponentsNotSettled, connected_components, graph_components
from typedgraph.operators.ids import dense_index_of_bag, with_hash_ids
from typedgraph.plans.screening import scoring_program

edge_lists = st.lists(st.tuples(st.integers(0, 14), st.integers(0, 14)), max_size=25)
SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


def union_find(n, edges):
    parent = list(range(n))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: min(u for u in range(n) if find(u) == find(v)) for v in range(n)}


@SETTINGS
@given(edge_lists)
def test_components_match_union_find(spark, edges):
    n = 15
    v = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r["id"]: r["component"] for r in connected_components(v, e).labels.collect()}
    assert got == union_find(n, edges)


def test_long_chain_settles_and_round_cap_fails(spark):
    n = 200
    # Ids shuffled along the chain so labels must travel both ways.
    order = [(i * 37) % n for i in range(n)]
    edges = [(order[i], order[i + 1]) for i in range(n - 1)]
    v = spark.createDataFrame([(i,) for i in range(n)], "id bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    cc = connected_components(v, e)
    assert {r["component"] for r in cc.labels.collect()} == {0}
    assert cc.rounds < 40
    with pytest.raises(ComponentsNotSettled):
        connected_components(v, e, max_rounds=1)


def test_components_on_struct_keys(spark):
    key = "struct<type:string,code:string>"
    v = spark.createDataFrame([(("Drug", "b"),), (("Disease", "z"),), (("Drug", "a"),)], f"id {key}")
    e = spark.createDataFrame([(("Drug", "b"), ("Disease", "z"))], f"src {key}, dst {key}")
    got = {tuple(r["id"]): tuple(r["component"]) for r in connected_components(v, e).labels.collect()}
    assert got == {("Drug", "b"): ("Disease", "z"), ("Disease", "z"): ("Disease", "z"), ("Drug", "a"): ("Drug", "a")}


def bfs(n, edges, starts):
    adj = defaultdict(set)
    for a, b in edges:
        if a != b:
            adj[a].add(b)
            adj[b].add(a)
    dist = {s: 0 for s in starts}
    q = deque(starts)
    while q:
        x = q.popleft()
        for y in adj[x]:
            if y not in dist:
                dist[y] = dist[x] + 1
                q.append(y)
    return dist


def brute_paths(rels, types, starts):
    walks = []
    for r in set(rels):
        a, b = r
        walks.append((a, b, r))
        if a != b:
            walks.append((b, a, r))
    out = []
    for s in set(starts):
        for a1, b1, r1 in walks:
            if a1 != s or types.get(b1) != "Drug":
                continue
            for a2, b2, r2 in walks:
                if a2 == b1 and r2 != r1 and types.get(b2) == "Drug":
                    out.append((s, b1, b2))
    return sorted(out)


def test_score_boundaries(spark):
    # Drugs a, b, c, d, x, y; seeds S1, S2, S3; N is not a seed.
    names = ["S1", "S2", "S3", "N", "a", "b", "c", "d", "x", "y"]
    ids = {c: i for i, c in enumerate(names)}
    kinds = {c: ("Disease" if c[0] in "SN" else "Drug") for c in names}
    v = spark.createDataFrame([(ids[c], kinds[c], c) for c in names], "id bigint, type string, code string")
    pairs = [("S1", "a"), ("x", "a"), ("S1", "b"), ("S2", "b"), ("S3", "b"), ("S1", "c"), ("x", "c"), ("a", "c"),
             ("S1", "d"), ("S2", "d"), ("a", "d"), ("N", "x"), ("N", "y"), ("a", "y")]
    e = spark.createDataFrame([(ids[a], ids[b], 1) for a, b in pairs], "src bigint, dst bigint, attr int")
    g = Graph(v, e)
    seeds = spark.createDataFrame([(ids["S1"],), (ids["S2"],), (ids["S3"],)], "vertex_id bigint")
    scores = {r["code"]: r["score"] for r in scr.interaction_scores(g, seeds).collect()}
    assert scores == {"a": 3, "b": 3, "c": 5, "d": 4, "x": 0, "y": 2}
    chosen = {r["label"] for r in scr.select_score(scr.interaction_scores(g, seeds), 3).collect()}
    assert chosen == {"Drug a", "Drug b"}
    levels = {r["code"]: r["level"] for r in scr.exposure_levels(scr.incoming_counts(g, seeds)).collect()}
    assert levels == {"a": 2, "b": 1, "c": 2, "d": 2, "x": 0, "y": 0}
    run = scoring_program(g, seeds)
    values = {r["code"]: r["value"] for r in run.vertices.where(F.col("type") == "Drug").collect()}
    assert values == scores


def test_dense_index_of_repeated_rows_ignores_partitioning(spark, monkeypatch):
    monkeypatch.setattr(ids_mod, "REPEATS_PER_RUN", 6)
    rows = [(f"k{i % 7}", i % 3) for i in range(200)] + [("k3", 1)] * 100
    df = spark.createDataFrame(rows, "k string, v int")
    a = dense_index_of_bag(df.repartition(1))
    b = dense_index_of_bag(df.repartition(7))
    got_a = sorted(tuple(r) for r in a.collect())
    got_b = sorted(tuple(r) for r in b.collect())
    assert got_a == got_b
    assert sorted(r[0] for r in got_a) == list(range(300))
    expected = sorted(rows)
    assert [(r[1], r[2]) for r in sorted(got_a)] == expected


def test_hash_id_collision_fails(spark, monkeypatch):
    monkeypatch.setattr(ids_mod, "hash_vertex_id", lambda t, c: F.lit(7).cast("bigint"))
    v = spark.createDataFrame([("Drug", "a"), ("Drug", "b")], "type string, code string")
    with pytest.raises(Exception, match="collision"):
        with_hash_ids(v).collect()


def test_components_of_a_graph_with_isolated_and_untyped_vertices(spark):
    v = spark.createDataFrame([(1, "Drug", "a"), (2, "Drug", "b"), (5, None, None)], "id bigint, type string, code string")
    e = spark.createDataFrame([(2, 5, 2), (5, 5, 2)], "src bigint, dst bigint, attr int")
    got = {r["id"]: r["component"] for r in graph_components(Graph(v, e)).labels.collect()}
    assert got == {1: 1, 2: 2, 5: 2}


def test_degree_skew_matches_brute_force(spark):
    from typedgraph.operators.sketches import degree_skew

    # Made-up degrees: one hub holding most out-edges among 200 diseases.
    rows = [(i, "Disease", 1 if i else 500, 0, 0, 0) for i in range(200)]
    df = spark.createDataFrame(rows, "id bigint, type string, out_treats bigint, in_treats bigint, out_interacts bigint, in_interacts bigint")
    got = {r["degree_of"]: r for r in degree_skew(df, 0.01).collect()}
    assert set(got) == {"out_treats"}
    r = got["out_treats"]
    degrees = sorted((x[2] for x in rows), reverse=True)
    assert r["vertices"] == 200 and r["edges"] == sum(degrees)
    assert r["heavy_vertices"] == 2 and r["heavy_edges"] == sum(degrees[:2]) and r["threshold"] == degrees[1]


def test_stale_seeds_ignore_changes_that_were_undone(spark):
    from typedgraph.operators.assemble import stale_seeds

    seeds = spark.createDataFrame([(1, 10), (2, 10)], "vertex_id bigint, at bigint")
    seeds = seeds.select("vertex_id", F.timestamp_seconds("at").alias("listed_at"))
    vertices = spark.createDataFrame([(1, "Disease", "A"), (2, "Disease", "A2")], "id bigint, type string, code string")
    writes = spark.createDataFrame(
        [(1, "Disease", "B", 20), (1, "Disease", "A", 30), (2, "Disease", "X", 5), (2, "Disease", "Y", 20)],
        "id bigint, type string, code string, at bigint",
    ).withColumn("updated_at", F.timestamp_seconds("at"))
    got = [(r.vertex_id, r.latest_code, r.changes) for r in stale_seeds(seeds, vertices, writes).collect()]
    assert got == [(2, "Y", 1)]


def test_propagate_sends_to_sources(spark):
    from typedgraph.operators.messages import propagate

    v = spark.createDataFrame([(i, "Drug", f"d{i}") for i in range(5)], "id bigint, type string, code string")
    edges = [(0, 1, 2), (0, 2, 2), (0, 2, 2), (3, 3, 2), (4, 0, 2)]
    e = spark.createDataFrame(edges, "src bigint, dst bigint, attr int")
    run = propagate(
        Graph(v, e),
        initial_state=F.lit(0),
        initial_msg=F.lit(0),
        update=F.col("msg"),
        merge=F.sum,
        to_src=F.lit(1),
        max_rounds=1,
    )
    got = {r["id"]: r["value"] for r in run.vertices.collect()}
    assert got == {0: 3, 1: 0, 2: 0, 3: 1, 4: 1}
    assert run.rounds == 1 and run.stopped == "round_cap"


def test_exposure_level_is_two_rounds_of_the_alternating_program(spark):
    from typedgraph.operators.messages import mark_seeds, propagate

    names = ["S1", "S2", "S3", "N", "a", "b", "c", "d", "x", "y"]
    ids = {c: i for i, c in enumerate(names)}
    kinds = {c: ("Disease" if c[0] in "SN" else "Drug") for c in names}
    v = spark.createDataFrame([(ids[c], kinds[c], c) for c in names], "id bigint, type string, code string")
    pairs = [("S1", "a"), ("x", "a"), ("S1", "b"), ("S2", "b"), ("S3", "b"), ("S1", "c"), ("x", "c"), ("a", "c"),
             ("S1", "d"), ("S2", "d"), ("a", "d"), ("N", "x"), ("N", "y"), ("a", "y"), ("c", "c")]
    e = spark.createDataFrame([(ids[a], ids[b], 1) for a, b in pairs], "src bigint, dst bigint, attr int")
    seeds = spark.createDataFrame([(ids["S1"],), (ids["S2"],), (ids["S3"],)], "vertex_id bigint")
    g = Graph(mark_seeds(v, seeds, value="_init"), e)
    send = F.when(
        (F.col("src_type") == "Disease") & (F.col("src_value") == 1) & (F.col("dst_type") == "Drug"), F.lit(1)
    ).when((F.col("src_type") == "Drug") & (F.col("dst_type") == "Drug") & (F.col("dst_value") == 1), F.lit(2))
    run = propagate(
        g,
        initial_state=F.col("_init"),
        initial_msg=F.lit(0),
        update=F.when(F.col("type") == "Drug", F.col("msg")).otherwise(F.col("value")),
        merge=F.max,
        to_dst=send,
        max_rounds=2,
    )
    values = {r["code"]: r["value"] for r in run.vertices.where(F.col("type") == "Drug").collect()}
    levels = {r["code"]: r["level"] for r in scr.exposure_levels(scr.incoming_counts(Graph(v, e), seeds)).collect()}
    assert values == levels
