"""Physical plans stay JVM-side, avoid Cartesian products, and prune scans."""

import pytest

from typedgraph.functions.vocabulary import DISEASE, DRUG
from typedgraph.model import Graph
from typedgraph.operators import components
from typedgraph.operators.assemble import store_graph, triplets, written_store_graph
from typedgraph.operators.ingest import interacts_edges_by_code
from typedgraph.operators.messages import seeds_from_edges
from typedgraph.operators.screening import incoming_counts, senders_to_drugs
from typedgraph.plans import ingest, saved, screening, tables
from typedgraph.sources.graphml import write_graphml
from typedgraph.storage import materialize

ONE_PASS_JOBS = [
    ingest.tsv_scan,
    ingest.edge_list_validation,
    ingest.load_audit,
    ingest.vertex_hash_ids,
    ingest.peer_edges,
    ingest.edge_union,
    ingest.dropped_interactions,
    ingest.near_duplicate_codes,
    ingest.graph_counts,
    saved.graph_assemble,
    saved.triplets,
    saved.merged_relationships,
    saved.vertex_degrees,
    saved.dangling_edges,
    saved.edge_kind_check,
    saved.seed_validation,
    screening.interaction_score,
    screening.score_select,
    screening.exposure_level,
    screening.top_scored_drugs,
    screening.all_disease_screen,
    screening.expand_paths,
    screening.path_nodes,
    screening.screen_cross_check,
]

FORBIDDEN = ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin")


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", ONE_PASS_JOBS, ids=[j.__name__ for j in ONE_PASS_JOBS])
def test_plan_has_no_python_or_cartesian_step(spark, data_root, job):
    plan = _plan(job(spark, f"{data_root}/sf0.001"))
    for op in FORBIDDEN:
        assert op not in plan


def test_scores_read_only_the_columns_they_use(spark, data_root):
    plan = _plan(screening.interaction_score(spark, f"{data_root}/sf0.001"))
    assert "ReadSchema: struct<src_id:bigint,dst_id:bigint>" in plan
    graph, seeds = tables.saved_graph(spark, f"{data_root}/sf0.001"), tables.seed_list(spark, f"{data_root}/sf0.001")
    assert "ReadSchema: struct<vertex_id:bigint>" in _plan(senders_to_drugs(graph, seeds))


def test_code_filters_reach_the_scan(spark, data_root):
    plan = _plan(ingest.bipartite_edges(spark, f"{data_root}/sf0.001"))
    assert "PushedFilters: [IsNotNull(disease), Not(EqualTo(disease,)), IsNotNull(drug), Not(EqualTo(drug,))]" in plan


SMALL_PARTITIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20000",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


@pytest.fixture()
def hub(spark):
    """A made-up graph in many files, whose disease 0 has nearly all edges, under settings that suit its small size."""
    before = {k: spark.conf.get(k, None) for k in SMALL_PARTITIONS}
    for k, v in SMALL_PARTITIONS.items():
        spark.conf.set(k, v)
    ids = spark.range(40_000)
    kind = f"if(id = 0, '{DISEASE}', '{DRUG}')"
    vertices = ids.selectExpr("id", f"{kind} as type", "concat('c', id) as code").groupBy("id", "type", "code").count().drop("count")
    edges = ids.where("id > 0").repartition(8).selectExpr("if(id % 50 = 0, id - 1, 0) as src", "id as dst", "1 as attr")
    yield Graph(vertices, materialize(edges, "hub-edges"))
    for k, v in before.items():
        spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def _splits(df) -> bool:
    df.collect()
    return "skew=true" in _plan(df)


def test_joins_split_the_edges_of_a_hub(spark, hub):
    assert _splits(triplets(hub))
    assert _splits(seeds_from_edges(hub, DISEASE, DRUG))
    assert _splits(incoming_counts(hub, None))


def test_joins_split_the_lines_of_a_popular_drug(spark, hub):
    lines = hub.edges.selectExpr("concat('c', src) as drug1", "concat('c', dst) as drug2")
    treats = hub.vertices.selectExpr("'d' as disease", "code as drug")
    assert _splits(interacts_edges_by_code(lines, treats))


def test_component_rounds_split_the_edges_of_a_star_centre(spark, hub):
    e = materialize(hub.edges.selectExpr("dst as u", "src as v").repartition(8), "star")
    assert _splits(components._large_star(e, materialize(components._smallest_around(e), "around")))
    centre = materialize(e.selectExpr("50000 as u", "u as v").repartition(8), "many-below")
    assert _splits(components._small_star(centre, materialize(components._smallest_below(centre), "below")))


def test_partners_are_counted_without_gathering_paths(spark, data_root):
    after_the_last_join = _plan(screening.seed_drug_partners(spark, f"{data_root}/sf0.001")).split("Join")[0]
    assert "Aggregate" not in after_the_last_join and "Exchange" not in after_the_last_join


def test_a_written_store_graph_needs_no_further_joins(spark, hub):
    lazy, written = store_graph(hub), written_store_graph(hub)
    assert "Join" in _plan(lazy.vertices) and "Join" not in _plan(written.vertices) + _plan(written.edges)
    assert written.vertices.exceptAll(lazy.vertices).isEmpty() and lazy.vertices.exceptAll(written.vertices).isEmpty()
    assert written.edges.exceptAll(lazy.edges).isEmpty() and lazy.edges.exceptAll(written.edges).isEmpty()


def test_graphml_lines_are_read_from_files_and_not_from_whole_cached_partitions(spark, hub, scratch, monkeypatch):
    def cached(*_):
        raise AssertionError("a cached partition is read by one task, whatever its size")

    monkeypatch.setattr(type(hub.edges), "persist", cached)
    write_graphml(hub.vertices, hub.edges, f"{scratch}/graphml")
    lines = spark.read.text(f"{scratch}/graphml")
    assert lines.where("value like '<edge %'").count() == hub.edges.count()
