"""Ingest of dirty tab-separated edge lists, and exact round trips of awkward codes."""

import xml.etree.ElementTree as ET
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from typedgraph.model import Graph
from typedgraph.operators.components import graph_components
from typedgraph.operators.ingest import ingest
from typedgraph.sources.edge_lists import read_tsv
from typedgraph.sources.graphml import read_graphml_elements, write_graphml
from typedgraph.sources.saved_graph import read_graph_csv, write_graph_csv

# Made-up curator files: a repeated line, a null code on each side, a drug pair
# naming an unknown drug, a self-pair.
TREATS_TSV = "Disease\tDrug\nD1\tA\nD1\tA\nD1\tB\nD2\tB\nD3\tC\n\tE\nD4\t\n"
INTERACTS_TSV = "Drug1\tDrug2\nA\tB\nA\tA\nA\tZ\n"

AWKWARD = ["007", "A&<b>", 'x,"y"', " lead", "trail\t", "été", "藥", "q'uote", "x" * 300]


def _write(path: Path, text: str) -> str:
    path.write_text(text, encoding="utf-8")
    return str(path)


def test_dirty_lists(spark, scratch):
    t = read_tsv(spark, _write(Path(scratch) / "treats.tsv", TREATS_TSV), "treats")
    i = read_tsv(spark, _write(Path(scratch) / "interacts.tsv", INTERACTS_TSV), "interacts")
    g = ingest(t, i)
    codes = sorted((r["type"], r["code"]) for r in g.vertices.collect())
    assert codes == [
        ("Disease", "D1"), ("Disease", "D2"), ("Disease", "D3"), ("Disease", "D4"),
        ("Drug", "A"), ("Drug", "B"), ("Drug", "C"), ("Drug", "E"),
    ]
    kinds = sorted(r["attr"] for r in g.edges.collect())
    assert kinds == [1, 1, 1, 1, 1, 2, 2]
    labels = graph_components(g).labels
    assert labels.select("component").distinct().count() == 4


def test_a_line_without_a_tab_lacks_its_second_code(spark, scratch):
    t = read_tsv(spark, _write(Path(scratch) / "short.tsv", "Disease\tDrug\nD1\tA\nD2\nD3\tB\n"), "treats")
    assert sorted(map(tuple, t.collect())) == [("D1", "A"), ("D2", None), ("D3", "B")]
    assert ingest(t, spark.createDataFrame([], "drug1 string, drug2 string")).edges.count() == 2


def test_dense_ids_match_hash_graph_structure(spark, scratch):
    t = read_tsv(spark, _write(Path(scratch) / "treats.tsv", TREATS_TSV), "treats")
    i = read_tsv(spark, _write(Path(scratch) / "interacts.tsv", INTERACTS_TSV), "interacts")
    dense = ingest(t, i, ids="dense")
    ids = sorted(r["id"] for r in dense.vertices.collect())
    assert ids == list(range(8))

    def by_code(g: Graph):
        v = g.vertices
        s = v.select(F.col("id").alias("src"), F.col("code").alias("a"))
        d = v.select(F.col("id").alias("dst"), F.col("code").alias("b"))
        return sorted(tuple(r) for r in g.edges.join(s, "src").join(d, "dst").select("a", "b", "attr").collect())

    assert by_code(dense) == by_code(ingest(t, i))


def test_same_code_in_both_columns_gives_two_vertices(spark):
    t = spark.createDataFrame([("X", "X")], "disease string, drug string")
    i = spark.createDataFrame([], "drug1 string, drug2 string")
    g = ingest(t, i)
    assert sorted(r["type"] for r in g.vertices.collect()) == ["Disease", "Drug"]


def test_header_only_inputs(spark, scratch):
    t = read_tsv(spark, _write(Path(scratch) / "t.tsv", "Disease\tDrug\n"), "treats")
    i = read_tsv(spark, _write(Path(scratch) / "i.tsv", "Drug1\tDrug2\n"), "interacts")
    g = ingest(t, i)
    assert g.vertices.count() == 0 and g.edges.count() == 0


def test_awkward_codes_survive_csv(spark, scratch):
    t = spark.createDataFrame([(c, c) for c in AWKWARD], "disease string, drug string")
    i = spark.createDataFrame([], "drug1 string, drug2 string")
    g = ingest(t, i)
    write_graph_csv(g.vertices, g.edges, f"{scratch}/v", f"{scratch}/e")
    loaded, edges = read_graph_csv(spark, f"{scratch}/v", f"{scratch}/e")
    back = sorted((r["type"], r["code"]) for r in loaded.accepted.collect())
    assert back == sorted(("Disease", c) for c in AWKWARD) + sorted(("Drug", c) for c in AWKWARD)
    assert edges.count() == len(AWKWARD)
    ids = {r["id"] for r in loaded.accepted.collect()}
    assert {r["src_id"] for r in edges.collect()} <= ids


def test_csv_write_refuses_existing_paths(spark, scratch):
    t = spark.createDataFrame([("D", "R")], "disease string, drug string")
    g = ingest(t, spark.createDataFrame([], "drug1 string, drug2 string"))
    write_graph_csv(g.vertices, g.edges, f"{scratch}/v", f"{scratch}/e")
    with pytest.raises(FileExistsError):
        write_graph_csv(g.vertices, g.edges, f"{scratch}/v2", f"{scratch}/e")
    # Nothing was written for the refused graph.
    assert not Path(f"{scratch}/v2").exists()


def test_awkward_codes_survive_graphml(spark, scratch):
    v = spark.createDataFrame([(i, "Drug", c) for i, c in enumerate(AWKWARD)], "id bigint, type string, code string")
    e = spark.createDataFrame([(0, 1, 2)], "src bigint, dst bigint, attr int")
    out = f"{scratch}/g"
    write_graphml(v, e, out)
    text = "".join(p.read_text(encoding="utf-8") for p in sorted(Path(out).glob("part-*")))
    ns = {"g": "http://graphml.graphdrawing.org/xmlns"}
    labels = [d.text for d in ET.fromstring(text).iterfind(".//g:node/g:data[@key='label']", ns)]
    assert sorted(labels) == sorted(f"Drug {c}" for c in AWKWARD)
    parsed = read_graphml_elements(spark, out).where(F.col("element") == "node")
    assert sorted(r["label"] for r in parsed.collect()) == sorted(f"Drug {c}" for c in AWKWARD)


def test_graphml_refuses_control_characters(spark, scratch):
    v = spark.createDataFrame([(1, "Drug", "bell\x07")], "id bigint, type string, code string")
    e = spark.createDataFrame([], "src bigint, dst bigint, attr int")
    with pytest.raises(Exception, match="XML cannot hold a control character of: Drug bell"):
        write_graphml(v, e, f"{scratch}/g")


def test_unknown_ordinal_is_quarantined(spark, scratch):
    path = f"{scratch}/v"
    spark.createDataFrame([(1, "0", "a"), (2, "2", "b")], "id string, type string, code string").write.option(
        "header", True
    ).csv(path)
    spark.createDataFrame([], "srcId string, dstId string, attr string").write.option("header", True).csv(f"{scratch}/e")
    loaded, _ = read_graph_csv(spark, path, f"{scratch}/e")
    assert [tuple(r) for r in loaded.accepted.collect()] == [(1, "Disease", "a")]
    assert [r["type"] for r in loaded.quarantined.collect()] == [2]


def test_command_line_ingest_then_reload(spark, scratch, capsys):
    from typedgraph.plans.runs import main

    treats = _write(Path(scratch) / "treats.tsv", TREATS_TSV)
    interacts = _write(Path(scratch) / "interacts.tsv", INTERACTS_TSV)
    assert main([treats, interacts, f"{scratch}/vertices", f"{scratch}/edges"]) == 0
    ingested = capsys.readouterr().out
    assert "Edges: 7" in ingested and "Vertices: 8" in ingested and "Connected components: 4" in ingested
    assert Path(f"{scratch}/vertices.graphml").is_dir()
    assert main([f"{scratch}/vertices", f"{scratch}/edges"]) == 0
    assert capsys.readouterr().out == ingested
    assert main([]) == 2
