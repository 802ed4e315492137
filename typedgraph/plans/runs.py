"""Whole jobs: build or reload a graph, export it, summarise it, screen it.

* ``summary_from_edge_lists``: ingest both raw lists, write GraphML and the
  CSV directories, report edges, vertices and components;
* ``summary_from_saved``: reload a saved graph and report the same counts;
* ``screen``: export a saved graph to the store tables and GraphML, report
  its counts, and return the drugs scoring exactly three against the seeds;
* ``path_screen``: label store nodes and return every drug on a two-hop path
  from the seeds.

``main`` is the command-line entry: four paths (two tab-separated edge
lists, then the vertex and edge output directories) select the ingest
branch; two paths (saved vertex and edge CSV directories) select the reload
branch.
"""

from __future__ import annotations

import logging
import sys
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import DRUG, INTERACTS_LIST, TREATS_LIST
from typedgraph.model import Graph
from typedgraph.operators import screening as scr
from typedgraph.operators.assemble import assemble, label_vertices, saved_edges, store_graph
from typedgraph.operators.components import DEFAULT_MAX_ROUNDS, graph_components
from typedgraph.operators.ingest import ingest
from typedgraph.operators.paths import expand_two_hops, path_nodes
from typedgraph.plans import tables
from typedgraph.plans.saved import summary_row
from typedgraph.sources.edge_lists import read_tsv
from typedgraph.sources.graphml import write_graphml
from typedgraph.sources.saved_graph import LoadedVertices, read_graph_csv, write_graph_csv
from typedgraph.storage import materialize, new_work_dir

log = logging.getLogger("typedgraph")

@dataclass(frozen=True)
class Summary:
    counts: DataFrame  # one row: edges, vertices, components
    rounds: int


def summarise(graph: Graph, max_rounds: int = DEFAULT_MAX_ROUNDS) -> Summary:
    """Edge rows, vertices and weakly connected components of a graph."""
    cc = graph_components(graph, max_rounds)
    return Summary(summary_row(graph, cc.labels), cc.rounds)


def summary_from_edge_lists(
    treats: DataFrame, interacts: DataFrame, vertices_out: str, edges_out: str, graphml_out: str
) -> Summary:
    """Ingest, write GraphML and the CSV directories (failing if they exist), summarise.

    The ingested graph is computed once and kept under the checkpoint root;
    the three outputs read it from there.
    """
    built = ingest(treats, interacts)
    g = Graph(materialize(built.vertices, "ingested-vertices"), materialize(built.edges, "ingested-edges"))
    write_graphml(g.vertices, g.edges, graphml_out)
    write_graph_csv(g.vertices, g.edges, vertices_out, edges_out)
    return summarise(g)


def summary_from_saved(loaded: LoadedVertices, edges: DataFrame, quarantine_out: str) -> Summary:
    """Assemble a reloaded graph, set aside unknown ordinals, summarise.

    ``edges``: ``src_id, dst_id, attr`` as saved.
    """
    loaded.quarantined.write.mode("errorifexists").parquet(quarantine_out)
    return summarise(assemble(loaded.accepted, saved_edges(edges)))


@dataclass(frozen=True)
class Screen:
    selected: DataFrame  # id, label, score
    selected_count: int
    summary: Summary


def screen(graph: Graph, seed_ids: DataFrame, out_dir: str, score: int = 3) -> Screen:
    """Export to store tables and GraphML, summarise, and select drugs by score.

    The assembled vertex table is computed once and reused by every step.
    """
    graph = Graph(materialize(graph.vertices, "screen-vertices"), graph.edges)
    # A keyed write of the triplets leaves the store graph: the typed vertices
    # that end a relationship, and one relationship per ordered pair.
    store = store_graph(graph)
    store.vertices.write.parquet(f"{out_dir}/store/nodes")
    store.edges.write.parquet(f"{out_dir}/store/relationships")
    write_graphml(graph.vertices, graph.edges, f"{out_dir}/graphml")
    summary = summarise(graph)
    counts = summary.counts.first()
    log.info("edges %s, vertices %s, components %s", counts["edges"], counts["vertices"], counts["components"])
    chosen = scr.select_score(scr.interaction_scores(graph, seed_ids), score)
    chosen.write.parquet(f"{out_dir}/selected")
    selected = graph.vertices.sparkSession.read.parquet(f"{out_dir}/selected")
    n = selected.count()
    log.info("drugs scoring %s: %s", score, n)
    return Screen(selected.select("id", "label", "score"), n, summary)


def path_screen(graph: Graph, seed_ids: DataFrame) -> DataFrame:
    """Label store nodes by type, expand two-hop drug paths from the seeds, list their drugs."""
    store = store_graph(graph)
    labelled = label_vertices(store.vertices)
    # The label filter reads the labels just added: a node is a drug node
    # when it carries the Drug label.
    nodes = labelled.select(
        "id", F.when(F.array_contains("labels", DRUG), F.lit(DRUG)).otherwise(F.col("type")).alias("type"), "code"
    )
    paths = expand_two_hops(store.edges, nodes, seed_ids.select(F.col("vertex_id").alias("id")), DRUG)
    return path_nodes(paths, DRUG)


# ---------------------------------------------------------------------------
# Jobs over a tables folder
# ---------------------------------------------------------------------------


def summary_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest branch: build from both raw lists, write GraphML and CSV, report counts."""
    out = new_work_dir(spark, "summary-run")
    s = summary_from_edge_lists(
        tables.treats(spark, tables_dir),
        tables.interacts(spark, tables_dir),
        f"{out}/vertices",
        f"{out}/edges",
        f"{out}/graphml",
    )
    return s.counts


def summary_reload_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload branch: reload the saved graph, quarantine unknown ordinals, report counts."""
    out = new_work_dir(spark, "summary-reload-run")
    edges = spark.read.schema("src_id bigint, dst_id bigint, attr int").parquet(
        tables.table_path(tables_dir, "graph_edges")
    )
    return summary_from_saved(tables.saved_vertex_rows(spark, tables_dir), edges, f"{out}/quarantined").counts


def screen_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export and summarise the saved graph, then return the drugs scoring exactly three."""
    out = new_work_dir(spark, "screen-run")
    g = tables.saved_graph(spark, tables_dir)
    return screen(g, tables.seed_list(spark, tables_dir), out).selected


def path_screen_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every drug on a two-hop path from the seeds through the store graph."""
    g = tables.saved_graph(spark, tables_dir)
    return path_screen(g, tables.seed_list(spark, tables_dir))


def main(argv: list[str] | None = None) -> int:
    """Command line: ``EDGE_LISTS... OUT_DIRS...`` (4 paths) or ``SAVED_DIRS...`` (2 paths).

    With four paths: the disease-to-drug and drug-to-drug tab-separated
    files, then the vertex and edge CSV output directories; the GraphML
    document goes next to the vertex directory.  With two paths: the saved
    vertex and edge CSV directories.  Prints edges, vertices and components.
    """
    args = list(sys.argv[1:] if argv is None else argv)
    if len(args) not in (2, 4):
        print("usage: python -m typedgraph TREATS.tsv INTERACTS.tsv VERTICES_OUT EDGES_OUT | VERTICES_DIR EDGES_DIR")
        return 2
    spark = SparkSession.builder.appName("typedgraph").getOrCreate()
    if len(args) == 4:
        s = summary_from_edge_lists(
            read_tsv(spark, args[0], TREATS_LIST),
            read_tsv(spark, args[1], INTERACTS_LIST),
            args[2],
            args[3],
            args[2].rstrip("/") + ".graphml",
        )
    else:
        loaded, edges = read_graph_csv(spark, args[0], args[1])
        s = summary_from_saved(loaded, edges, new_work_dir(spark, "quarantined-vertices"))
    row = s.counts.first()
    print(f"Edges: {row['edges']}")
    print(f"Vertices: {row['vertices']}")
    print(f"Connected components: {row['components']}")
    return 0
