"""Jobs over the raw edge lists: ingest, its parts, and checks of the raw lines.

Each job takes a session and a tables folder and returns a DataFrame.  The
``*_SQL`` constants state the same results in plain SQL over the tables
(as views named like the tables); the tests compare the jobs with them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.operators import ingest as ing
from typedgraph.operators.ids import dense_index, with_hash_ids
from typedgraph.operators.sketches import approx_distinct_codes as _approx_distinct
from typedgraph.operators.sketches import heavy_codes
from typedgraph.plans import tables
from typedgraph.sources.edge_lists import scan_codes, tagged_lines
from typedgraph.sources.saved_graph import read_csv_text, write_graph_csv
from typedgraph.storage import new_work_dir

# Present codes: neither null nor empty.
_PRESENT_DRUGS_SQL = "SELECT DISTINCT drug AS code FROM treats_raw WHERE drug IS NOT NULL AND drug <> ''"

VERTEX_EXTRACT_SQL = """
SELECT DISTINCT 'Disease' AS type, disease AS code FROM treats_raw WHERE disease IS NOT NULL AND disease <> ''
UNION
SELECT DISTINCT 'Drug' AS type, drug AS code FROM treats_raw WHERE drug IS NOT NULL AND drug <> ''
"""

VERTEX_DENSE_IDS_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY type, code) - 1 AS BIGINT) AS id, type, code
FROM ({VERTEX_EXTRACT_SQL}) v
"""

VERTEX_HASH_IDS_SQL = f"""
SELECT CAST(('0x' || substr(md5(type || ':' || code), 1, 15)) AS BIGINT) AS id, type, code
FROM ({VERTEX_EXTRACT_SQL}) v
"""

TSV_SCAN_SQL = """
SELECT nullif(disease, '') AS disease, nullif(drug, '') AS drug, source_file, line_no FROM treats_raw
"""

BIPARTITE_EDGES_SQL = """
SELECT disease AS src_code, drug AS dst_code, 1 AS attr FROM treats_raw
WHERE disease IS NOT NULL AND disease <> '' AND drug IS NOT NULL AND drug <> ''
"""

PEER_EDGES_SQL = f"""
SELECT drug1 AS src_code, drug2 AS dst_code, 2 AS attr FROM interacts_raw
WHERE drug1 IN ({_PRESENT_DRUGS_SQL}) AND drug2 IN ({_PRESENT_DRUGS_SQL})
"""

EDGE_UNION_SQL = f"""
SELECT 'Disease' AS src_type, src_code, 'Drug' AS dst_type, dst_code, attr FROM ({BIPARTITE_EDGES_SQL}) t
UNION ALL
SELECT 'Drug', src_code, 'Drug', dst_code, attr FROM ({PEER_EDGES_SQL}) i
"""

GRAPH_COUNTS_SQL = f"""
SELECT CAST((SELECT count(*) FROM ({BIPARTITE_EDGES_SQL}) t) + (SELECT count(*) FROM ({PEER_EDGES_SQL}) i) AS BIGINT) AS edges,
       CAST((SELECT count(*) FROM ({BIPARTITE_EDGES_SQL}) t) AS BIGINT) AS treats_edges,
       CAST((SELECT count(*) FROM ({PEER_EDGES_SQL}) i) AS BIGINT) AS interacts_edges,
       CAST((SELECT count(*) FROM ({VERTEX_EXTRACT_SQL}) v) AS BIGINT) AS vertices
"""

_LINES_SQL = """
SELECT 'treats' AS list, source_file, line_no, disease AS a, drug AS b, curated_at, loaded_at FROM treats_raw
UNION ALL
SELECT 'interacts', source_file, line_no, drug1, drug2, curated_at, loaded_at FROM interacts_raw
"""

_REASON_SQL = f"""
CASE WHEN a IS NULL OR a = '' OR b IS NULL OR b = '' THEN 'missing_code'
     WHEN list = 'interacts' AND (a NOT IN ({_PRESENT_DRUGS_SQL}) OR b NOT IN ({_PRESENT_DRUGS_SQL}))
       THEN 'unknown_drug'
     ELSE 'ok' END
"""

EDGE_LIST_VALIDATION_SQL = f"""
SELECT list, source_file, line_no, CAST(count(*) AS BIGINT) AS copies, min({_REASON_SQL}) AS reason
FROM ({_LINES_SQL}) l GROUP BY list, source_file, line_no
"""

LOAD_AUDIT_SQL = f"""
SELECT list, source_file, min(loaded_at) AS loaded_at, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT line_no) AS BIGINT) AS lines,
       CAST(count(*) FILTER (WHERE r = 'missing_code') AS BIGINT) AS missing_code,
       CAST(count(*) FILTER (WHERE r = 'unknown_drug') AS BIGINT) AS unknown_drug,
       min(curated_at) AS first_curated_at, max(curated_at) AS last_curated_at
FROM (SELECT *, {_REASON_SQL} AS r FROM ({_LINES_SQL}) l) x
GROUP BY list, source_file
"""

DROPPED_INTERACTIONS_SQL = f"""
SELECT drug1, drug2, CAST(count(*) AS BIGINT) AS rows,
       min(CASE WHEN drug1 IS NULL OR drug1 = '' OR drug2 IS NULL OR drug2 = '' THEN 'missing_code'
                ELSE 'unknown_drug' END) AS reason
FROM interacts_raw
WHERE NOT (coalesce(drug1 IN ({_PRESENT_DRUGS_SQL}), false) AND coalesce(drug2 IN ({_PRESENT_DRUGS_SQL}), false))
GROUP BY drug1, drug2
"""

DRUGS_PER_DISEASE_SQL = """
SELECT disease, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(DISTINCT CASE WHEN drug <> '' THEN drug END) AS BIGINT) AS drugs,
       CAST(count(*) FILTER (WHERE drug IS NULL OR drug = '') AS BIGINT) AS missing_drug
FROM treats_raw WHERE disease IS NOT NULL AND disease <> '' GROUP BY disease
"""

INTERACTION_SYMMETRY_SQL = f"""
SELECT least(src_code, dst_code) AS drug_a, greatest(src_code, dst_code) AS drug_b,
       CAST(count(*) FILTER (WHERE src_code < dst_code) AS BIGINT) AS forward,
       CAST(count(*) FILTER (WHERE src_code > dst_code) AS BIGINT) AS backward
FROM ({PEER_EDGES_SQL}) e WHERE src_code <> dst_code GROUP BY 1, 2
"""

NEAR_DUPLICATE_CODES_SQL = """
WITH occ AS (
  SELECT 'Disease' AS type, disease AS code FROM treats_raw
  UNION ALL SELECT 'Drug', drug FROM treats_raw
  UNION ALL SELECT 'Drug', drug1 FROM interacts_raw
  UNION ALL SELECT 'Drug', drug2 FROM interacts_raw),
sp AS (
  SELECT type, code, count(*) AS n, lower(regexp_replace(code, '^[ \\t]+|[ \\t]+$', '', 'g')) AS norm
  FROM occ WHERE code IS NOT NULL AND code <> '' GROUP BY type, code)
SELECT type, norm, CAST(count(*) AS BIGINT) AS spellings, CAST(sum(n) AS BIGINT) AS rows,
       arg_min(code, (-n, code)) AS canonical
FROM sp GROUP BY type, norm HAVING count(*) >= 2
"""

VERTEX_DIFF_SQL = f"""
WITH fresh AS ({VERTEX_EXTRACT_SQL}),
saved AS (
  SELECT CASE type WHEN 0 THEN 'Disease' WHEN 1 THEN 'Drug' END AS type, code,
         count(DISTINCT id) AS ids, min(id) AS min_id
  FROM graph_vertices WHERE type IN (0, 1) GROUP BY 1, 2)
SELECT coalesce(f.type, s.type) AS type, coalesce(f.code, s.code) AS code,
       f.code IS NOT NULL AS in_ingest, s.code IS NOT NULL AS in_saved,
       CAST(coalesce(s.ids, 0) AS BIGINT) AS saved_ids, s.min_id AS saved_id
FROM fresh f FULL OUTER JOIN saved s ON f.type = s.type AND f.code = s.code
"""

# Components of the ingested graph (ids as in VERTEX_HASH_IDS_SQL), by label
# propagation from each local minimum: small inputs only.
_INGESTED_COMPONENTS_CTES = f"""
v AS ({VERTEX_HASH_IDS_SQL}),
eu AS ({EDGE_UNION_SQL}),
e AS (
  SELECT CAST(('0x' || substr(md5(src_type || ':' || src_code), 1, 15)) AS BIGINT) AS src,
         CAST(('0x' || substr(md5(dst_type || ':' || dst_code), 1, 15)) AS BIGINT) AS dst
  FROM eu),
u AS (SELECT src AS a, dst AS b FROM e UNION SELECT dst, src FROM e),
r(id, c) AS (
  SELECT id, id FROM v WHERE NOT EXISTS (SELECT 1 FROM u WHERE u.a = v.id AND u.b < v.id)
  UNION
  SELECT u.b, r.c FROM r JOIN u ON u.a = r.id WHERE u.b > r.c),
cc AS (SELECT id, min(c) AS component FROM r GROUP BY id)
"""

SUMMARY_RUN_SQL = f"""
WITH RECURSIVE {_INGESTED_COMPONENTS_CTES}
SELECT (SELECT CAST(count(*) AS BIGINT) FROM eu) AS edges, CAST(count(*) AS BIGINT) AS vertices,
       CAST(count(DISTINCT component) AS BIGINT) AS components
FROM cc
"""

STREAMING_COMPONENTS_SQL = f"""
WITH RECURSIVE {_INGESTED_COMPONENTS_CTES},
m AS (SELECT cc.component, min({{'t': v.type, 'c': v.code}}) AS root FROM cc JOIN v ON v.id = cc.id GROUP BY cc.component)
SELECT v.type, v.code, m.root.t AS root_type, m.root.c AS root_code
FROM v JOIN cc ON cc.id = v.id JOIN m ON m.component = cc.component
"""

GRAPH_CSV_WRITE_SQL = f"""
SELECT CAST(id AS VARCHAR) AS id, CASE type WHEN 'Disease' THEN '0' ELSE '1' END AS type, code
FROM ({VERTEX_HASH_IDS_SQL}) v
"""

HEAVY_DISEASES_MIN_SHARE = 0.01

APPROX_HEAVY_DISEASES_SQL = """
SELECT disease, count(*) / (SELECT count(*) FROM treats_raw) AS share
FROM treats_raw WHERE disease IS NOT NULL AND disease <> ''
GROUP BY disease HAVING count(*) >= 0.01 * (SELECT count(*) FROM treats_raw)
"""


def _lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tagged_lines(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))


def tsv_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The disease-to-drug list as its tab-separated files read: codes as text, empty as null."""
    return scan_codes(tables.treats(spark, tables_dir), "treats")


def vertex_extract(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct typed vertices named by the disease-to-drug list, before ids."""
    return ing.extract_vertices(tables.treats(spark, tables_dir))


def vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested vertices numbered 0..n-1 in (type, code) order."""
    return dense_index(ing.extract_vertices(tables.treats(spark, tables_dir)), ["type", "code"])


def vertex_hash_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingested vertices with md5-based ids; fails on a collision."""
    return with_hash_ids(ing.vertex_names(tables.treats(spark, tables_dir)))


def bipartite_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One treats edge (by code) per disease-to-drug line with both codes."""
    return ing.treats_edges_by_code(tables.treats(spark, tables_dir))


def peer_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One interacts edge (by code) per drug-pair line naming two known drugs."""
    return ing.interacts_edges_by_code(tables.interacts(spark, tables_dir), tables.treats(spark, tables_dir))


def edge_union(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All edges of the ingested graph, by type and code of both ends."""
    return ing.edge_union_by_code(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))


def graph_ingest(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Ingest both lists, write the vertex and edge tables, return the vertices.

    The tables ``vertices`` and ``edges`` lie under ``out``, a new folder of
    the checkpoint folder by default.
    Vertex ids are md5-based, so both tables agree on them without a join.
    """
    g = ing.ingest(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))
    out = out or new_work_dir(spark, "graph-ingest")
    g.vertices.write.parquet(f"{out}/vertices")
    g.edges.write.parquet(f"{out}/edges")
    return spark.read.parquet(f"{out}/vertices")


def graph_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edges (by kind, duplicates counted) and vertices of the ingested graph, in one row."""
    t = tables.treats(spark, tables_dir)
    i = tables.interacts(spark, tables_dir)
    g = ing.ingest(t, i)
    # One aggregation over edges and vertices tagged by kind of row.
    rows = g.edges.select("attr", F.lit(False).alias("_vertex")).unionByName(
        # Counted by type and code, whatever their ids are.
        ing.extract_vertices(t).select(F.lit(None).cast("int").alias("attr"), F.lit(True).alias("_vertex"))
    )
    return rows.agg(
        F.count_if(~F.col("_vertex")).alias("edges"),
        F.count_if(F.col("attr") == 1).alias("treats_edges"),
        F.count_if(F.col("attr") == 2).alias("interacts_edges"),
        F.count_if(F.col("_vertex")).alias("vertices"),
    )


def edge_list_validation(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Every raw line, accepted ('ok') or quarantined with its reason.

    Writes the lines with their codes to ``accepted`` and ``quarantined``
    under ``out``, a new folder of the checkpoint folder by default.
    """
    out = out or new_work_dir(spark, "validated-lines")
    judged = ing.line_reasons(_lines(spark, tables_dir), tables.treats(spark, tables_dir)).distinct()
    judged.where("reason = 'ok'").drop("reason").write.parquet(f"{out}/accepted")
    judged.where("reason <> 'ok'").write.parquet(f"{out}/quarantined")
    return ing.validate_lines(_lines(spark, tables_dir), tables.treats(spark, tables_dir))


def load_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed file: rows, lines, copies, missing codes, unknown drugs, curation span."""
    return ing.load_audit(_lines(spark, tables_dir), tables.treats(spark, tables_dir))


def dropped_interactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drug pairs that give no edge, with the reason and the number of lines."""
    return ing.dropped_interactions(tables.interacts(spark, tables_dir), tables.treats(spark, tables_dir))


def drugs_per_disease(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines and distinct drugs per disease code, exposing skewed diseases."""
    return ing.drugs_per_disease(tables.treats(spark, tables_dir))


def near_duplicate_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes that differ only in case or surrounding spaces and tabs."""
    return ing.near_duplicate_codes(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))


def interaction_symmetry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per unordered drug pair: accepted interacts edges in each direction."""
    return ing.interaction_symmetry(peer_edges(spark, tables_dir))


def vertex_diff(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices of a fresh ingest against the saved vertex file, by type and code."""
    fresh = ing.extract_vertices(tables.treats(spark, tables_dir))
    saved = tables.saved_vertex_rows(spark, tables_dir).accepted
    return ing.vertex_diff(fresh, saved)


def graph_csv_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the ingested graph as CSV directories and read the vertex directory back as text."""
    g = ing.ingest(tables.treats(spark, tables_dir), tables.interacts(spark, tables_dir))
    out = new_work_dir(spark, "graph-csv")
    write_graph_csv(g.vertices, g.edges, f"{out}/vertices", f"{out}/edges")
    return read_csv_text(spark, f"{out}/vertices", ("id", "type", "code"))


def approx_distinct_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct present codes of each raw code column (within 2%)."""
    t = tables.treats(spark, tables_dir)
    i = tables.interacts(spark, tables_dir)
    return _approx_distinct(
        {
            "treats_raw.disease": (t, "disease"),
            "treats_raw.drug": (t, "drug"),
            "interacts_raw.drug1": (i, "drug1"),
            "interacts_raw.drug2": (i, "drug2"),
        }
    )


def approx_heavy_diseases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Disease codes holding at least 1% of the disease-to-drug lines, with their share."""
    return heavy_codes(tables.treats(spark, tables_dir), "disease", HEAVY_DISEASES_MIN_SHARE)

