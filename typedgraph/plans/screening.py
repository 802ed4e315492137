"""Screening jobs: seeds, message passing, drug scores and two-hop drug paths.

Seeds are the ids of ``seed_list``; a seed sends a "treats" message only if
it is a Disease vertex of the saved graph.  Path queries run on the store
view of the saved graph: one relationship per ordered pair of typed
vertices, walked in either direction.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.functions.vocabulary import DISEASE, DRUG
from typedgraph.model import Graph
from typedgraph.operators import screening as scr
from typedgraph.operators.assemble import store_graph
from typedgraph.operators.messages import mark_seeds, propagate, seeds_from_edges
from typedgraph.operators.paths import expand_two_hops, path_nodes as _path_nodes, two_hop_node_counts
from typedgraph.operators.paths import seed_drug_partners as _partners
from typedgraph.plans import tables
from typedgraph.plans.saved import SAVED_GRAPH_CTES

INTERACTION_SCORE_SQL = f"""
WITH {SAVED_GRAPH_CTES},
seeds AS (SELECT DISTINCT vertex_id AS id FROM seed_list),
hits AS (
  SELECT e.dst AS id,
    count(*) FILTER (WHERE s.type = 'Disease' AND e.src IN (SELECT id FROM seeds)) AS seed_hits,
    count(*) FILTER (WHERE s.type = 'Drug') AS interactions
  FROM e JOIN g s ON s.id = e.src GROUP BY e.dst)
SELECT d.id, d.code, CAST(coalesce(h.seed_hits, 0) AS BIGINT) AS seed_hits,
  CAST(coalesce(h.interactions, 0) AS BIGINT) AS interactions,
  CAST(coalesce(h.seed_hits, 0) + 2 * coalesce(h.interactions, 0) AS BIGINT) AS score
FROM g d LEFT JOIN hits h ON h.id = d.id WHERE d.type = 'Drug'
"""

SCORE_SELECT_SQL = f"""
SELECT id, 'Drug ' || code AS label, score, seed_hits, interactions FROM ({INTERACTION_SCORE_SQL}) s WHERE score = 3
"""

EXPOSURE_LEVEL_SQL = f"""
SELECT id, code, CAST(CASE WHEN seed_hits = 0 THEN 0 WHEN interactions > 0 THEN 2 ELSE 1 END AS INTEGER) AS level
FROM ({INTERACTION_SCORE_SQL}) s
"""

SCORE_DISTRIBUTION_SQL = f"""
SELECT seed_hits, interactions, min(score) AS score, CAST(count(*) AS BIGINT) AS drugs
FROM ({INTERACTION_SCORE_SQL}) s GROUP BY seed_hits, interactions
"""

TOP_SCORED_DRUGS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY score DESC, seed_hits DESC, id) AS INTEGER) AS rank,
  id, code, score, seed_hits, interactions
FROM ({INTERACTION_SCORE_SQL}) s ORDER BY rank LIMIT 100
"""

SEED_MARK_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, type, code, CASE WHEN id IN (SELECT vertex_id FROM seed_list) THEN 1 ELSE 0 END AS value FROM g
"""

SEEDS_FROM_TRIPLETS_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT DISTINCT e.src AS id FROM e JOIN g s ON s.id = e.src AND s.type = 'Disease'
JOIN g d ON d.id = e.dst AND d.type = 'Drug'
"""

EXPOSURE_RUN_SQL = f"""
WITH {SAVED_GRAPH_CTES},
seeds AS ({SEEDS_FROM_TRIPLETS_SQL.replace(f"WITH {SAVED_GRAPH_CTES}", "")}),
hits AS (
  SELECT e.dst AS id,
    count(*) FILTER (WHERE s.type = 'Disease' AND e.src IN (SELECT id FROM seeds)) AS seed_hits,
    count(*) FILTER (WHERE s.type = 'Drug') AS interactions
  FROM e JOIN g s ON s.id = e.src GROUP BY e.dst)
SELECT d.id, d.code,
  CAST(CASE WHEN coalesce(h.seed_hits, 0) = 0 THEN 0 WHEN h.interactions > 0 THEN 2 ELSE 1 END AS INTEGER) AS level
FROM g d LEFT JOIN hits h ON h.id = d.id WHERE d.type = 'Drug'
"""

ALL_DISEASE_SCREEN_SQL = f"""
WITH {SAVED_GRAPH_CTES},
inter AS (SELECT DISTINCT e.dst AS id FROM e JOIN g s ON s.id = e.src AND s.type = 'Drug'),
treated AS (
  SELECT e.src, e.dst, count(*) AS n FROM e JOIN g d ON d.id = e.dst AND d.type = 'Drug' GROUP BY e.src, e.dst)
SELECT x.id AS disease_id, x.code,
  CAST(coalesce(sum(t.n), 0) AS BIGINT) AS edges_out,
  CAST(count(t.dst) AS BIGINT) AS treated_drugs,
  CAST(count(t.dst) FILTER (WHERE t.dst IN (SELECT id FROM inter)) AS BIGINT) AS interacting_drugs
FROM g x LEFT JOIN treated t ON t.src = x.id WHERE x.type = 'Disease' GROUP BY x.id, x.code
"""

# Two-hop paths over the store graph: ``w`` holds each walk (from a, to b)
# with its relationship (src, dst); a self-loop gives one walk.
EXPAND_PATHS_SQL = f"""
WITH {SAVED_GRAPH_CTES},
rel AS (
  SELECT DISTINCT e.src, e.dst FROM e JOIN g s ON s.id = e.src AND s.type IS NOT NULL
  JOIN g d ON d.id = e.dst AND d.type IS NOT NULL),
w AS (SELECT src AS a, dst AS b, src, dst FROM rel UNION SELECT dst, src, src, dst FROM rel),
seeds AS (SELECT DISTINCT vertex_id AS id FROM seed_list)
SELECT x.a AS n0, x.b AS n1, y.b AS n2
FROM seeds JOIN w x ON x.a = seeds.id JOIN g p ON p.id = x.b AND p.type = 'Drug'
JOIN w y ON y.a = x.b AND NOT (x.src = y.src AND x.dst = y.dst)
JOIN g q ON q.id = y.b AND q.type = 'Drug'
"""

PATH_NODES_SQL = f"""
WITH {SAVED_GRAPH_CTES}, p AS ({EXPAND_PATHS_SQL.replace(f"WITH {SAVED_GRAPH_CTES},", "WITH ")})
SELECT g.id, g.type, g.code FROM (
  SELECT n0 AS id FROM p UNION ALL SELECT n1 FROM p UNION ALL SELECT n2 FROM p) x
JOIN g ON g.id = x.id WHERE g.type = 'Drug'
"""

SEED_DRUG_PARTNERS_SQL = f"""
SELECT n0 AS seed_id, n1 AS drug_id, n2 AS partner_id, CAST(count(*) AS BIGINT) AS paths
FROM ({EXPAND_PATHS_SQL}) p GROUP BY 1, 2, 3
"""

SCORE = 3
TOP_K = 100
# Rounds of the scoring program as first specified; its state is final
# after the first round, and the fixed-point test ends it early.
SCORING_ROUNDS = 60


def _graph_and_seeds(spark: SparkSession, tables_dir: str) -> tuple[Graph, DataFrame]:
    return tables.saved_graph(spark, tables_dir), tables.seed_list(spark, tables_dir)


def seed_mark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vertices with value 1 on listed seeds and 0 elsewhere."""
    g, seeds = _graph_and_seeds(spark, tables_dir)
    return mark_seeds(g.vertices, seeds)


def seeds_from_triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds taken from the graph: sources of Disease-to-Drug edges."""
    return seeds_from_edges(tables.saved_graph(spark, tables_dir), DISEASE, DRUG)


def scoring_program(graph: Graph, seed_ids: DataFrame, max_rounds: int = SCORING_ROUNDS):
    """Run the drug scoring vertex program round by round.

    Seeds start with value 1; a seeded disease sends 1 to each drug it
    points to, a drug sends 2 to each drug it points to, messages are summed,
    and a drug takes the sum as its value (other vertices keep theirs).
    """
    base = Graph(mark_seeds(graph.vertices, seed_ids, value="_init"), graph.edges)
    send = F.when(
        (F.col("src_type") == F.lit(DISEASE)) & (F.col("src_value") == 1) & (F.col("dst_type") == F.lit(DRUG)),
        F.lit(1),
    ).when((F.col("src_type") == F.lit(DRUG)) & (F.col("dst_type") == F.lit(DRUG)), F.lit(2))
    update = F.when(F.col("type") == F.lit(DRUG), F.col("msg")).otherwise(F.col("value"))
    return propagate(
        base,
        initial_state=F.col("_init"),
        initial_msg=F.lit(0),
        update=update,
        merge=F.sum,
        to_dst=send,
        direction="either",
        max_rounds=max_rounds,
    )


def propagate_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value of every saved vertex after the scoring program, run as message passing."""
    g, seeds = _graph_and_seeds(spark, tables_dir)
    return scoring_program(g, seeds).vertices


def interaction_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per drug: edges from seeded diseases, edges from drugs, and the score."""
    g, seeds = _graph_and_seeds(spark, tables_dir)
    return scr.interaction_scores(g, seeds)


def score_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs scoring exactly three, with label and score parts."""
    return scr.select_score(interaction_score(spark, tables_dir), SCORE)


def exposure_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exposure level 0, 1 or 2 of every drug against the listed seeds."""
    g, seeds = _graph_and_seeds(spark, tables_dir)
    return scr.exposure_levels(scr.incoming_counts(g, seeds))


def score_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs per (seed_hits, interactions) pair."""
    return scr.score_distribution(interaction_score(spark, tables_dir))


def top_scored_drugs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hundred best scored drugs, ranked."""
    return scr.top_scored(interaction_score(spark, tables_dir), TOP_K)


def all_disease_screen(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every disease screened as its own seed."""
    return scr.all_disease_screen(tables.saved_graph(spark, tables_dir))


def _paths(spark: SparkSession, tables_dir: str, merged: bool = False) -> DataFrame:
    g, seeds = _graph_and_seeds(spark, tables_dir)
    s = store_graph(g)
    return expand_two_hops(s.edges, g.vertices, seeds.select(F.col("vertex_id").alias("id")), DRUG, merged)


def expand_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every two-relationship path from a seed through drug nodes of the store graph."""
    return _paths(spark, tables_dir).select("n0", "n1", "n2")


def path_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The drug nodes of every two-hop path, repeats kept."""
    return _path_nodes(_paths(spark, tables_dir), DRUG)


def seed_drug_partners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per seed, drug reached and partner drug: the number of paths."""
    return _partners(_paths(spark, tables_dir, merged=True))


def screen_cross_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drugs found by the score-three, level-two or two-hop path screens."""
    g, seeds = _graph_and_seeds(spark, tables_dir)
    counts = scr.incoming_counts(g, seeds)
    scores = counts.withColumn("score", F.col("seed_hits") + 2 * F.col("interactions"))
    selected = scr.select_score(scores, SCORE)
    levels = scr.exposure_levels(counts)
    starts = seeds.select(F.col("vertex_id").alias("id"))
    on_paths = two_hop_node_counts(store_graph(g).edges, g.vertices, starts, DRUG)
    return scr.screen_cross_check(selected, levels, on_paths, g.of_type(DRUG))


def exposure_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds from the graph itself, then each drug's exposure level."""
    g = tables.saved_graph(spark, tables_dir)
    seeds = seeds_from_edges(g, DISEASE, DRUG).select(F.col("id").alias("vertex_id"))
    return scr.exposure_levels(scr.incoming_counts(g, seeds))


SCREEN_RUN_SQL = f"SELECT id, label, score FROM ({SCORE_SELECT_SQL}) s"


SCREEN_CROSS_CHECK_SQL = f"""
WITH {SAVED_GRAPH_CTES},
s3 AS (SELECT id FROM ({SCORE_SELECT_SQL}) x),
l2 AS (SELECT id FROM ({EXPOSURE_LEVEL_SQL}) x WHERE level = 2),
pn AS (SELECT id, count(*) AS n FROM ({PATH_NODES_SQL}) x GROUP BY id),
found AS (SELECT id FROM s3 UNION SELECT id FROM l2 UNION SELECT id FROM pn)
SELECT f.id, g.code, f.id IN (SELECT id FROM s3) AS score3, f.id IN (SELECT id FROM l2) AS level2,
  pn.n IS NOT NULL AS on_paths, CAST(coalesce(pn.n, 0) AS BIGINT) AS path_rows
FROM found f JOIN g ON g.id = f.id LEFT JOIN pn ON pn.id = f.id
"""

# After the scoring program a drug holds its score; every other vertex keeps
# its seed mark.
PROPAGATE_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT g.id, g.type, g.code,
  CAST(CASE WHEN g.type = 'Drug' THEN coalesce(s.score, 0)
            WHEN g.id IN (SELECT vertex_id FROM seed_list) THEN 1 ELSE 0 END AS BIGINT) AS value
FROM g LEFT JOIN ({INTERACTION_SCORE_SQL}) s ON s.id = g.id
"""
