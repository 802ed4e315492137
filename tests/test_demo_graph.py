"""Golden values on a small demo graph, traced by hand.

Vertices 0..7: diseases Dis1, Dis2 (0, 1) and Dis3 (7); drugs Dr1..Dr5 (2..6).
Edges: 0->2, 0->5, 0->4, 1->4, 1->6, 1->3, 7->6 (treats) and 2->3, 3->2
(interacts).  Seeds: 0, 1, 7.
"""

import xml.etree.ElementTree as ET
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from typedgraph.model import Graph
from typedgraph.operators import screening as scr
from typedgraph.operators.assemble import assemble, store_graph
from typedgraph.operators.components import graph_components
from typedgraph.operators.messages import seeds_from_edges
from typedgraph.plans.runs import summarise
from typedgraph.plans.screening import scoring_program
from typedgraph.sources.graph_store import Store, upsert_store
from typedgraph.sources.graphml import read_graphml_elements, write_graphml

VERTICES = [
    (0, "Disease", "Dis1"),
    (1, "Disease", "Dis2"),
    (2, "Drug", "Dr1"),
    (3, "Drug", "Dr2"),
    (4, "Drug", "Dr3"),
    (5, "Drug", "Dr4"),
    (6, "Drug", "Dr5"),
    (7, "Disease", "Dis3"),
]
EDGES = [(2, 3, 2), (3, 2, 2), (0, 2, 1), (0, 5, 1), (0, 4, 1), (1, 4, 1), (1, 6, 1), (1, 3, 1), (7, 6, 1)]


@pytest.fixture()
def demo(spark):
    v = spark.createDataFrame(VERTICES, "id bigint, type string, code string")
    e = spark.createDataFrame(EDGES, "src bigint, dst bigint, attr int")
    return Graph(v, e)


@pytest.fixture()
def seeds(spark):
    return spark.createDataFrame([(0,), (1,), (7,)], "vertex_id bigint")


def test_summary(demo):
    row = summarise(demo).counts.first()
    assert (row["edges"], row["vertices"], row["components"]) == (9, 8, 1)
    labels = {r["component"] for r in graph_components(demo).labels.collect()}
    assert labels == {0}


def test_scores_select_and_levels(demo, seeds):
    scores = {r["code"]: r["score"] for r in scr.interaction_scores(demo, seeds).collect()}
    assert scores == {"Dr1": 3, "Dr2": 3, "Dr3": 2, "Dr4": 1, "Dr5": 2}
    chosen = sorted(tuple(r) for r in scr.select_score(scr.interaction_scores(demo, seeds), 3).select("id", "label", "score").collect())
    assert chosen == [(2, "Drug Dr1", 3), (3, "Drug Dr2", 3)]
    levels = {r["code"]: r["level"] for r in scr.exposure_levels(scr.incoming_counts(demo, seeds)).collect()}
    assert levels == {"Dr1": 2, "Dr2": 2, "Dr3": 1, "Dr4": 1, "Dr5": 1}


def test_message_passing_reaches_the_closed_form(demo, seeds):
    run = scoring_program(demo, seeds)
    values = {r["code"]: r["value"] for r in run.vertices.where(F.col("type") == "Drug").collect()}
    assert values == {"Dr1": 3, "Dr2": 3, "Dr3": 2, "Dr4": 1, "Dr5": 2}
    assert run.stopped == "fixed_point"


def test_seeds_from_triplets(demo):
    assert sorted(r["id"] for r in seeds_from_edges(demo, "Disease", "Drug").collect()) == [0, 1, 7]


def test_graphml_document(demo, scratch):
    out = f"{scratch}/doc.graphml"
    write_graphml(demo.vertices, demo.edges, out)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(out).glob("part-*")))
    root = ET.fromstring(text)
    ns = {"g": "http://graphml.graphdrawing.org/xmlns"}
    graph = root.find("g:graph", ns)
    assert graph.get("edgedefault") == "undirected"
    children = [c.tag.split("}")[1] for c in graph]
    assert children == ["node"] * 8 + ["edge"] * 9
    red = [n for n in graph.findall("g:node", ns) if n.find("g:data[@key='r']", ns).text == "255"]
    assert len(red) == 5
    parsed = read_graphml_elements(demo.vertices.sparkSession, out)
    assert parsed.where(F.col("element") == "node").count() == 8
    assert parsed.where(F.col("element") == "edge").select("xml_id").distinct().count() == 9


def test_store_upsert_is_idempotent(spark, demo):
    s = store_graph(demo)
    store = Store(s.vertices, s.edges)
    writes = spark.createDataFrame(
        [(2, "Drug", "Dr1-new", "2025-01-02 00:00:00"), (2, "Drug", "Dr1-old", "2025-01-01 00:00:00"), (9, "Drug", "Dr9", "2025-01-01 00:00:00")],
        "id bigint, type string, code string, updated_at string",
    ).withColumn("updated_at", F.to_timestamp("updated_at"))
    rels = spark.createDataFrame([(2, 3), (3, 2), (9, 10), (9, 10)], "src bigint, dst bigint")
    once = upsert_store(store, writes, rels)
    twice = upsert_store(Store(once.nodes, once.relationships), writes, rels)
    assert sorted(map(tuple, once.nodes.collect()), key=str) == sorted(map(tuple, twice.nodes.collect()), key=str)
    assert sorted(map(tuple, once.relationships.collect())) == sorted(map(tuple, twice.relationships.collect()))
    nodes = {r["id"]: (r["type"], r["code"]) for r in once.nodes.collect()}
    assert nodes[2] == ("Drug", "Dr1-new")
    assert nodes[10] == (None, None)
    assert once.relationships.count() == 10


def test_assembly_repairs_duplicates_and_unknown_ends(spark):
    rows = spark.createDataFrame([(1, "Drug", "b"), (1, "Drug", "a"), (2, "Disease", "x")], "id bigint, type string, code string")
    edges = spark.createDataFrame([(2, 1, 1), (2, 99, 1)], "src bigint, dst bigint, attr int")
    g = assemble(rows, edges)
    got = sorted(map(tuple, g.vertices.collect()), key=str)
    assert got == [(1, "Drug", "a"), (2, "Disease", "x"), (99, None, None)]
