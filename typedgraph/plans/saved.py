"""Jobs over a saved graph (``graph_vertices`` and ``graph_edges``).

The saved graph G keeps, per id, the smallest (type, code) of the vertex
rows with a known type ordinal, and adds an untyped vertex for every edge
end that is no such vertex; its edges are all saved edge rows.

The ``*_SQL`` constants state the results in plain SQL over the tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.functions.columns import type_name
from typedgraph.functions.vocabulary import DRUG
from typedgraph.operators import assemble as asm
from typedgraph.operators.components import component_sizes as _component_sizes
from typedgraph.operators.components import graph_components
from typedgraph.operators.components import seed_components as _seed_components
from typedgraph.operators.diameter import reach
from typedgraph.operators.ids import dense_index_of_bag
from typedgraph.operators.paths import hop_distances
from typedgraph.operators.sketches import approx_quantiles, degree_skew
from typedgraph.plans import tables
from typedgraph.sources.graph_store import Store, store_frame, upsert_store
from typedgraph.sources.saved_graph import SAVED_VERTEX_SCHEMA
from typedgraph.sources.graphml import read_graphml_elements, vertex_style as _vertex_style, write_graphml
from typedgraph.storage import new_work_dir

# The saved graph G as SQL common table expressions: ``g`` (id, type, code)
# and ``e`` (src, dst, attr).
SAVED_GRAPH_CTES = """
named AS (
  SELECT id, CASE type WHEN 0 THEN 'Disease' WHEN 1 THEN 'Drug' END AS type, code
  FROM graph_vertices WHERE type IN (0, 1)),
typed AS (
  SELECT id, min({'t': type, 'c': code}) AS v FROM named GROUP BY id),
e AS (SELECT src_id AS src, dst_id AS dst, attr FROM graph_edges),
g AS (
  SELECT id, v.t AS type, v.c AS code FROM typed
  UNION ALL
  SELECT id, NULL, NULL FROM (SELECT src AS id FROM e UNION SELECT dst FROM e) ends
  WHERE id NOT IN (SELECT id FROM typed))
"""

GRAPH_ASSEMBLE_SQL = f"WITH {SAVED_GRAPH_CTES} SELECT id, type, code FROM g"

GRAPH_CSV_READ_SQL = f"WITH {SAVED_GRAPH_CTES} SELECT id, type, code FROM named"

TYPE_CODEC_SQL = """
SELECT type, CASE type WHEN 0 THEN 'Disease' WHEN 1 THEN 'Drug' END AS name, CAST(count(*) AS BIGINT) AS rows
FROM graph_vertices GROUP BY type
"""

VERTICES_BY_TYPE_SQL = f"WITH {SAVED_GRAPH_CTES} SELECT id, code FROM g WHERE type = 'Drug'"

TRIPLETS_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT s.id AS src_id, s.type AS src_type, s.code AS src_code, d.id AS dst_id, d.type AS dst_type, d.code AS dst_code
FROM e JOIN g s ON s.id = e.src AND s.type IS NOT NULL JOIN g d ON d.id = e.dst AND d.type IS NOT NULL
"""

MERGED_RELATIONSHIPS_SQL = f"""
SELECT src_id, dst_id, CAST(count(*) AS BIGINT) AS edges FROM ({TRIPLETS_SQL}) t GROUP BY src_id, dst_id
"""

LABEL_VERTICES_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, type, code, CASE WHEN type IS NULL THEN ['Vertex'] ELSE ['Vertex', type] END AS labels FROM g
"""

VERTEX_LOOKUP_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, type, code FROM g WHERE id IN (SELECT vertex_id FROM seed_list)
"""

EDGE_IDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY src_id, dst_id, attr) - 1 AS BIGINT) AS edge_id, src_id, dst_id, attr
FROM graph_edges
"""

VERTEX_DEGREES_SQL = f"""
WITH {SAVED_GRAPH_CTES},
ends AS (
  SELECT src AS id, attr, 1 AS o, 0 AS i FROM e UNION ALL SELECT dst, attr, 0, 1 FROM e)
SELECT g.id, g.type,
  CAST(coalesce(sum(o) FILTER (WHERE attr = 1), 0) AS BIGINT) AS out_treats,
  CAST(coalesce(sum(i) FILTER (WHERE attr = 1), 0) AS BIGINT) AS in_treats,
  CAST(coalesce(sum(o) FILTER (WHERE attr = 2), 0) AS BIGINT) AS out_interacts,
  CAST(coalesce(sum(i) FILTER (WHERE attr = 2), 0) AS BIGINT) AS in_interacts,
  CAST(count(ends.id) AS BIGINT) AS degree
FROM g LEFT JOIN ends ON ends.id = g.id GROUP BY g.id, g.type
"""

DANGLING_EDGES_SQL = """
WITH known AS (SELECT DISTINCT id FROM graph_vertices WHERE type IN (0, 1))
SELECT src_id, dst_id, attr, CAST(count(*) AS BIGINT) AS rows,
  CASE WHEN src_id NOT IN (SELECT id FROM known) AND dst_id NOT IN (SELECT id FROM known) THEN 'both'
       WHEN src_id NOT IN (SELECT id FROM known) THEN 'src' ELSE 'dst' END AS missing
FROM graph_edges
WHERE src_id NOT IN (SELECT id FROM known) OR dst_id NOT IN (SELECT id FROM known)
GROUP BY src_id, dst_id, attr
"""

DUPLICATE_VERTEX_IDS_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT (type, code)) AS BIGINT) AS variants,
       min({{'t': type, 'c': code}}).t AS kept_type, min({{'t': type, 'c': code}}).c AS kept_code
FROM named GROUP BY id HAVING count(*) >= 2
"""

DUPLICATE_VERTEX_CODES_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT type, code, CAST(count(DISTINCT id) AS BIGINT) AS ids, min(id) AS min_id, max(id) AS max_id
FROM named GROUP BY type, code HAVING count(DISTINCT id) >= 2
"""

EDGE_KIND_CHECK_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT s.type AS src_type, d.type AS dst_type, e.attr, CAST(count(*) AS BIGINT) AS edges,
  CASE WHEN s.type IS NULL OR d.type IS NULL THEN NULL
       ELSE (s.type = 'Disease' AND d.type = 'Drug' AND e.attr = 1) OR (s.type = 'Drug' AND d.type = 'Drug' AND e.attr = 2)
  END AS consistent
FROM e JOIN g s ON s.id = e.src JOIN g d ON d.id = e.dst
GROUP BY s.type, d.type, e.attr
"""

SELF_LOOPS_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT g.id, g.type, g.code, CAST(count(*) AS BIGINT) AS loops
FROM e JOIN g ON g.id = e.src WHERE e.src = e.dst GROUP BY g.id, g.type, g.code
"""

ISOLATED_VERTICES_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, type, code FROM g WHERE id NOT IN (SELECT src FROM e UNION SELECT dst FROM e)
"""

SEED_VALIDATION_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT s.vertex_id, CAST(count(*) AS BIGINT) AS listings, min(s.listed_at) AS first_listed_at,
  CASE WHEN min(g.id) IS NULL THEN 'unknown' WHEN min(g.type) = 'Disease' THEN 'disease' ELSE 'not_disease' END AS status
FROM seed_list s LEFT JOIN g ON g.id = s.vertex_id GROUP BY s.vertex_id
"""

VERTEX_STYLE_SQL = f"""
WITH {SAVED_GRAPH_CTES}
SELECT id, type || ' ' || code AS label,
  CASE type WHEN 'Drug' THEN 255 ELSE 0 END AS r, 0 AS g,
  CASE type WHEN 'Disease' THEN 255 ELSE 0 END AS b
FROM g WHERE type IS NOT NULL
"""

# Components by label propagation from each local minimum, kept as a
# recursive union: small inputs only (it grows with the square of the
# component sizes).
CONNECTED_COMPONENTS_SQL = f"""
WITH RECURSIVE {SAVED_GRAPH_CTES},
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
r(id, c) AS (
  SELECT id, id FROM g WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.a = g.id AND u.b < g.id)
  UNION
  SELECT u.b, r.c FROM r JOIN u ON u.a = r.id WHERE u.b > r.c)
SELECT id, min(c) AS component FROM r GROUP BY id
"""

GRAPH_SUMMARY_SQL = f"""
SELECT (SELECT CAST(count(*) AS BIGINT) FROM graph_edges) AS edges,
       CAST(count(*) AS BIGINT) AS vertices,
       CAST(count(DISTINCT component) AS BIGINT) AS components
FROM ({CONNECTED_COMPONENTS_SQL}) cc
"""

# The store graph merged with the batch of writes: per written id the latest
# write (ties to the smallest type, code), each written pair's ends as nodes.
GRAPH_UPSERT_SQL = f"""
WITH {SAVED_GRAPH_CTES},
rel AS (
  SELECT DISTINCT e.src, e.dst FROM e JOIN g s ON s.id = e.src AND s.type IS NOT NULL
  JOIN g d ON d.id = e.dst AND d.type IS NOT NULL),
store AS (SELECT id, type, code FROM g WHERE id IN (SELECT src FROM rel UNION SELECT dst FROM rel)),
latest AS (
  SELECT id, min({{'a': -epoch_us(updated_at), 't': type, 'c': code}}) AS w FROM vertex_updates GROUP BY id),
nodes AS (
  SELECT id, type, code FROM store WHERE id NOT IN (SELECT id FROM latest)
  UNION ALL SELECT id, w.t, w.c FROM latest),
ends AS (SELECT src_id AS id FROM edge_updates UNION SELECT dst_id FROM edge_updates)
SELECT id, type, code FROM nodes
UNION ALL SELECT id, NULL, NULL FROM ends WHERE id NOT IN (SELECT id FROM nodes)
"""

STALE_SEEDS_SQL = f"""
WITH {SAVED_GRAPH_CTES},
listed AS (SELECT vertex_id, min(listed_at) AS first_listed_at FROM seed_list GROUP BY vertex_id),
since AS (
  SELECT l.vertex_id, l.first_listed_at, g.type AS saved_type, g.code AS saved_code, u.type, u.code,
    row_number() OVER (PARTITION BY l.vertex_id ORDER BY u.updated_at DESC, u.type, u.code) AS age
  FROM listed l JOIN g ON g.id = l.vertex_id JOIN vertex_updates u ON u.id = l.vertex_id
  WHERE u.updated_at > l.first_listed_at)
SELECT vertex_id, first_listed_at, saved_type, saved_code,
  max(type) FILTER (WHERE age = 1) AS latest_type, max(code) FILTER (WHERE age = 1) AS latest_code,
  CAST(count(*) FILTER (WHERE type IS DISTINCT FROM saved_type OR code IS DISTINCT FROM saved_code) AS BIGINT) AS changes
FROM since GROUP BY vertex_id, first_listed_at, saved_type, saved_code
HAVING latest_type IS DISTINCT FROM saved_type OR latest_code IS DISTINCT FROM saved_code
"""

COMPONENT_SIZES_SQL = f"""
WITH {SAVED_GRAPH_CTES},
cc AS (SELECT * FROM ({CONNECTED_COMPONENTS_SQL}) x),
ce AS (SELECT cc.component, count(*) AS n FROM e JOIN cc ON cc.id = e.src GROUP BY cc.component)
SELECT cc.component, CAST(count(*) AS BIGINT) AS vertices,
  CAST(count(*) FILTER (WHERE g.type = 'Disease') AS BIGINT) AS diseases,
  CAST(count(*) FILTER (WHERE g.type = 'Drug') AS BIGINT) AS drugs,
  CAST(count(*) FILTER (WHERE g.type IS NULL) AS BIGINT) AS untyped,
  CAST(coalesce(min(ce.n), 0) AS BIGINT) AS edges
FROM cc JOIN g ON g.id = cc.id LEFT JOIN ce ON ce.component = cc.component
GROUP BY cc.component
"""

SEED_COMPONENTS_SQL = f"""
WITH {SAVED_GRAPH_CTES},
cc AS (SELECT * FROM ({CONNECTED_COMPONENTS_SQL}) x),
seeds AS (SELECT DISTINCT vertex_id AS id FROM seed_list WHERE vertex_id IN (SELECT id FROM g)),
comp AS (
  SELECT cc.component, count(*) AS vertices, count(*) FILTER (WHERE g.type = 'Drug') AS drugs
  FROM cc JOIN g ON g.id = cc.id GROUP BY cc.component),
sc AS (SELECT cc.component, count(*) AS seeds FROM seeds JOIN cc ON cc.id = seeds.id GROUP BY cc.component)
SELECT s.id AS seed_id, cc.component, CAST(comp.vertices AS BIGINT) AS vertices, CAST(comp.drugs AS BIGINT) AS drugs,
  CAST(sc.seeds AS BIGINT) AS seeds
FROM seeds s JOIN cc ON cc.id = s.id JOIN comp ON comp.component = cc.component JOIN sc ON sc.component = cc.component
"""

# Breadth-first search as a keyed recursive query: each step adds the
# unvisited neighbours of the last frontier at one more hop.
SEED_HOP_DISTANCE_SQL = f"""
WITH RECURSIVE {SAVED_GRAPH_CTES},
u AS (SELECT src AS a, dst AS b FROM e WHERE src <> dst UNION SELECT dst, src FROM e WHERE src <> dst),
starts AS (SELECT DISTINCT vertex_id AS id FROM seed_list WHERE vertex_id IN (SELECT id FROM g)),
bfs(id, distance) USING KEY (id) AS (
  SELECT id, 0 FROM starts
  UNION
  SELECT u.b, min(f.distance) + 1 FROM bfs f JOIN u ON u.a = f.id
  WHERE u.b NOT IN (SELECT id FROM recurring.bfs) GROUP BY u.b)
SELECT id, CAST(distance AS INTEGER) AS distance FROM bfs
"""

GRAPHML_EXPORT_SQL = f"""
WITH {SAVED_GRAPH_CTES},
typed_edges AS (
  SELECT e.src, e.dst, e.attr FROM e JOIN g s ON s.id = e.src AND s.type IS NOT NULL
  JOIN g d ON d.id = e.dst AND d.type IS NOT NULL)
SELECT 'node' AS element, 'n' || id AS xml_id, NULL AS source, NULL AS target, type || ' ' || code AS label,
  CASE type WHEN 'Drug' THEN 255 ELSE 0 END AS r, 0 AS g, CASE type WHEN 'Disease' THEN 255 ELSE 0 END AS b,
  CAST(NULL AS INTEGER) AS weight
FROM g WHERE type IS NOT NULL
UNION ALL
SELECT 'edge', 'e' || CAST(row_number() OVER (ORDER BY src, dst, attr) - 1 AS VARCHAR), 'n' || src, 'n' || dst,
  NULL, NULL, NULL, NULL, attr
FROM typed_edges
"""

NEO4J_WRITE_SQL = f"""
SELECT src_id AS srcId, src_type AS srcType, src_code AS srcCode,
       dst_id AS destId, dst_type AS destType, dst_code AS destCode
FROM ({TRIPLETS_SQL}) t
"""

DEGREE_QUANTILES = (0.5, 0.9, 0.99, 0.999, 1.0)
DEGREE_SKEW_TOP = 0.01


def graph_assemble(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vertices of the saved graph: one per id, untyped ends added."""
    return tables.saved_graph(spark, tables_dir).vertices


def graph_csv_read(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Saved vertex rows with a known ordinal, decoded.

    Writes three tables under ``out`` (a new folder of the checkpoint folder
    by default): ``vertices``, ``quarantined`` (rows of unknown ordinal) and
    ``edges``, the edge file with every row kept.
    """
    out = out or new_work_dir(spark, "graph-read")
    loaded = tables.saved_vertex_rows(spark, tables_dir)
    loaded.accepted.write.parquet(f"{out}/vertices")
    loaded.quarantined.write.parquet(f"{out}/quarantined")
    tables.saved_edge_rows(spark, tables_dir).write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/vertices")


def type_codec(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per stored type ordinal with the type name (null if it names none)."""
    raw = spark.read.schema(SAVED_VERTEX_SCHEMA).parquet(tables.table_path(tables_dir, "graph_vertices"))
    return raw.groupBy("type").agg(F.count(F.lit(1)).alias("rows")).select(
        "type", type_name("type").alias("name"), "rows"
    )


def vertices_by_type(spark: SparkSession, tables_dir: str, vertex_type: str = DRUG) -> DataFrame:
    """``id, code`` of the saved vertices of one type (Drug by default)."""
    return tables.saved_graph(spark, tables_dir).of_type(vertex_type)


def triplets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved edge between typed vertices with both ends' id, type and code."""
    return asm.triplets(tables.saved_graph(spark, tables_dir))


def merged_relationships(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One store relationship per ordered pair of typed vertices, with its edge count."""
    return asm.merged_relationships(tables.saved_graph(spark, tables_dir))


def label_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vertices with their store labels."""
    return asm.label_vertices(tables.saved_graph(spark, tables_dir).vertices)


def vertex_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vertices whose id is on the seed list."""
    g = tables.saved_graph(spark, tables_dir)
    ids = tables.seed_list(spark, tables_dir).select(F.col("vertex_id").alias("id"))
    return g.vertices.join(ids, "id", "left_semi")


def edge_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved edges numbered 0..n-1 in (src_id, dst_id, attr) order."""
    e = tables.saved_edge_rows(spark, tables_dir).select(
        F.col("src").alias("src_id"), F.col("dst").alias("dst_id"), "attr"
    )
    return dense_index_of_bag(e, id_col="edge_id")


def vertex_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In and out degree by edge kind for every saved vertex."""
    return asm.vertex_degrees(tables.saved_graph(spark, tables_dir))


def approx_degree_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate degree quantiles of the saved graph; the maximum is exact."""
    return approx_quantiles(vertex_degrees(spark, tables_dir), "degree", DEGREE_QUANTILES)


def degree_skew_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex type and directed edge kind: how much the top 1% of vertices hold."""
    return degree_skew(vertex_degrees(spark, tables_dir), DEGREE_SKEW_TOP)


def dangling_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved edges with an end missing from the saved vertex file."""
    known = tables.saved_vertex_rows(spark, tables_dir).accepted.select("id")
    return asm.dangling_edges(known, tables.saved_edge_rows(spark, tables_dir))


def duplicate_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ids stored on several vertex rows, and the row assembly keeps."""
    return asm.duplicate_vertex_ids(tables.saved_vertex_rows(spark, tables_dir).accepted)


def duplicate_vertex_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed codes stored under several ids."""
    return asm.duplicate_vertex_codes(tables.saved_vertex_rows(spark, tables_dir).accepted)


def edge_kind_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge counts per end types and kind, and whether the kind fits the types."""
    return asm.edge_kind_check(tables.saved_graph(spark, tables_dir))


def self_loops(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vertices with edges to themselves."""
    return asm.self_loops(tables.saved_graph(spark, tables_dir))


def isolated_vertices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Saved vertices without any edge."""
    return asm.isolated_vertices(tables.saved_graph(spark, tables_dir))


def seed_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each listed seed id: a disease, another vertex, or unknown."""
    g = tables.saved_graph(spark, tables_dir)
    return asm.seed_validation(tables.seed_list(spark, tables_dir), g.vertices)


def vertex_style(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Display label and colour of every typed saved vertex."""
    return _vertex_style(tables.saved_graph(spark, tables_dir).vertices)


def graphml_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the saved graph as GraphML and return its elements parsed back."""
    g = tables.saved_graph(spark, tables_dir)
    path = new_work_dir(spark, "graphml")
    write_graphml(g.vertices, g.edges, path)
    return read_graphml_elements(spark, path)


def neo4j_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The frame a graph-store write sends: the saved graph's triplets, keyed by id.

    Pass it to ``typedgraph.sources.graph_store.write_graph_store`` with a
    database URL and credentials to send it.
    """
    return store_frame(asm.triplets(tables.saved_graph(spark, tables_dir)))


def _store(spark: SparkSession, tables_dir: str) -> Store:
    s = asm.written_store_graph(tables.saved_graph(spark, tables_dir))
    return Store(s.vertices, s.edges)


def graph_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the batch of node and relationship writes into the store; return the nodes.

    The merged nodes and relationships are written to a new folder, never
    over the input.
    """
    writes = tables.edge_updates(spark, tables_dir).select(
        F.col("src_id").alias("src"), F.col("dst_id").alias("dst")
    )
    merged = upsert_store(_store(spark, tables_dir), tables.vertex_updates(spark, tables_dir), writes)
    out = new_work_dir(spark, "graph-store")
    merged.nodes.write.parquet(f"{out}/nodes")
    merged.relationships.write.parquet(f"{out}/relationships")
    return spark.read.parquet(f"{out}/nodes")


def connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smallest vertex id of each saved vertex's weakly connected component."""
    return graph_components(tables.saved_graph(spark, tables_dir)).labels


def graph_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges, vertices and components of the saved graph in one row."""
    g = tables.saved_graph(spark, tables_dir)
    return summary_row(g, graph_components(g).labels)


def summary_row(graph, labels: DataFrame) -> DataFrame:
    """One row: edge rows, vertices, distinct component labels."""
    edges = graph.edges.select(F.lit(1).alias("_edge"), F.lit(None).cast("bigint").alias("component"))
    verts = labels.select(F.lit(0).alias("_edge"), "component")
    return edges.unionByName(verts).agg(
        F.count_if(F.col("_edge") == 1).alias("edges"),
        F.count_if(F.col("_edge") == 0).alias("vertices"),
        F.count_distinct("component").alias("components"),
    )


def component_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and type mix of every component of the saved graph."""
    g = tables.saved_graph(spark, tables_dir)
    return _component_sizes(graph_components(g).labels, g.vertices, g.edges)


def seed_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each seed that is a vertex: its component and that component's size."""
    g = tables.saved_graph(spark, tables_dir)
    return _seed_components(graph_components(g).labels, g.vertices, tables.seed_list(spark, tables_dir))


def stale_seeds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Seeds whose vertex a later store write changed, with the saved and the latest values."""
    g = tables.saved_graph(spark, tables_dir)
    return asm.stale_seeds(tables.seed_list(spark, tables_dir), g.vertices, tables.vertex_updates(spark, tables_dir))


def seed_hop_distance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fewest undirected edges from the nearest seed to every reachable vertex."""
    g = tables.saved_graph(spark, tables_dir)
    starts = tables.seed_list(spark, tables_dir).select(F.col("vertex_id").alias("id"))
    return hop_distances(g.vertices, g.edges, starts)[0]


def component_diameter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per component of the saved graph: its vertices and its largest hop distance from the smallest one."""
    g = tables.saved_graph(spark, tables_dir)
    return reach(g.vertices.select("id"), g.edges)[0]
