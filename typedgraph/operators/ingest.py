"""Ingest: from the two raw edge lists to a typed graph.

Rules, applied to both lists:

* a code is missing when it is null or empty; every other code is used
  exactly as stored (case, white space and Unicode matter);
* the disease-to-drug list defines the vertices: each distinct disease code
  is a Disease vertex and each distinct drug code a Drug vertex, so the same
  code in both columns gives two vertices;
* each disease-to-drug line with both codes becomes a treats edge (kind 1);
* each drug-pair line whose two codes are Drug vertices becomes an interacts
  edge (kind 2); lines naming an unknown drug are dropped;
* edges form a bag: repeated lines, self-pairs and reversed pairs all stay.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from typedgraph.functions.columns import hash_vertex_id, is_missing, is_present
from typedgraph.functions.vocabulary import DISEASE, DRUG, INTERACTS, INTERACTS_LIST, TREATS
from typedgraph.model import Graph
from typedgraph.operators.ids import dense_index, with_hash_ids
from typedgraph.storage import materialize


def vertex_names(treats: DataFrame) -> DataFrame:
    """``type, code`` for every present code of the disease-to-drug list.

    One row per code occurrence (not distinct); a single scan feeds both
    vertex types.
    """
    pairs = F.array(
        F.struct(F.lit(DISEASE).alias("type"), F.col("disease").alias("code")),
        F.struct(F.lit(DRUG).alias("type"), F.col("drug").alias("code")),
    )
    return treats.select(F.inline(pairs)).where(is_present("code"))


def extract_vertices(treats: DataFrame) -> DataFrame:
    """Distinct typed vertices ``type, code`` named by the disease-to-drug list."""
    return vertex_names(treats).distinct()


def drug_codes(treats: DataFrame) -> DataFrame:
    """Distinct present drug codes of the disease-to-drug list (``code``)."""
    return treats.where(is_present("drug")).select(F.col("drug").alias("code")).distinct()


def treats_edges_by_code(treats: DataFrame) -> DataFrame:
    """One treats edge per line with both codes: ``src_code, dst_code, attr``."""
    return treats.where(is_present("disease") & is_present("drug")).select(
        F.col("disease").alias("src_code"), F.col("drug").alias("dst_code"), F.lit(TREATS).alias("attr")
    )


def interacts_edges_by_code(interacts: DataFrame, treats: DataFrame) -> DataFrame:
    """One interacts edge per drug-pair line whose two drugs are Drug vertices.

    Two semi joins against the known drug codes keep the bag semantics: a
    line is kept once, however often its drugs occur in the other list.
    The known codes are written first, so that the lines of a popular drug
    can be split over tasks.
    """
    drugs = materialize(drug_codes(treats), "known-drugs")
    kept = interacts.join(drugs, interacts["drug1"] == drugs["code"], "left_semi")
    kept = kept.join(drugs, kept["drug2"] == drugs["code"], "left_semi")
    return kept.select(
        F.col("drug1").alias("src_code"), F.col("drug2").alias("dst_code"), F.lit(INTERACTS).alias("attr")
    )


def edge_union_by_code(treats: DataFrame, interacts: DataFrame) -> DataFrame:
    """All edges of the ingested graph with type and code of both ends."""
    t = treats_edges_by_code(treats).select(
        F.lit(DISEASE).alias("src_type"), "src_code", F.lit(DRUG).alias("dst_type"), "dst_code", "attr"
    )
    i = interacts_edges_by_code(interacts, treats).select(
        F.lit(DRUG).alias("src_type"), "src_code", F.lit(DRUG).alias("dst_type"), "dst_code", "attr"
    )
    return t.unionByName(i)


def ingest(treats: DataFrame, interacts: DataFrame, ids: str = "hash") -> Graph:
    """Build the typed graph from the two raw edge lists.

    ``ids='hash'`` (default) gives every vertex its md5-based id; edges then
    get their ids from their own codes, so treats edges need no join at all
    and interacts edges need only two semi joins on drug codes.  A hash
    collision fails the vertex table.

    ``ids='dense'`` numbers vertices 0..n-1 in (type, code) order; edges
    are then resolved by equi-joins on the codes.
    """
    if ids == "hash":
        vertices = with_hash_ids(vertex_names(treats))
        t = treats.where(is_present("disease") & is_present("drug")).select(
            hash_vertex_id(F.lit(DISEASE), "disease").alias("src"),
            hash_vertex_id(F.lit(DRUG), "drug").alias("dst"),
            F.lit(TREATS).alias("attr"),
        )
        i = interacts_edges_by_code(interacts, treats).select(
            hash_vertex_id(F.lit(DRUG), "src_code").alias("src"),
            hash_vertex_id(F.lit(DRUG), "dst_code").alias("dst"),
            "attr",
        )
        return Graph(vertices, t.unionByName(i))
    if ids == "dense":
        vertices = dense_index(extract_vertices(treats), ["type", "code"])
        return Graph(vertices, resolve_edges(edge_union_by_code(treats, interacts), vertices))
    raise ValueError(f"unknown id scheme: {ids!r}")


def resolve_edges(edges_by_code: DataFrame, vertices: DataFrame) -> DataFrame:
    """Turn ``src_type, src_code, dst_type, dst_code, attr`` into ``src, dst, attr``.

    Inner equi-joins on (type, code): an edge whose end is not a vertex is
    dropped, and no edge gets a default endpoint.
    """
    s = vertices.select(F.col("id").alias("src"), F.col("type").alias("src_type"), F.col("code").alias("src_code"))
    d = vertices.select(F.col("id").alias("dst"), F.col("type").alias("dst_type"), F.col("code").alias("dst_code"))
    return edges_by_code.join(s, ["src_type", "src_code"]).join(d, ["dst_type", "dst_code"]).select("src", "dst", "attr")


# ---------------------------------------------------------------------------
# Checks on raw lines
# ---------------------------------------------------------------------------


def line_reasons(lines: DataFrame, treats: DataFrame) -> DataFrame:
    """Classify every tagged raw line (see ``tagged_lines``).

    Adds ``reason``: 'missing_code' when either code is missing; for an
    interacts line with both codes, 'unknown_drug' when a code is not a drug
    of the disease-to-drug list; otherwise 'ok'.  'ok' lines are exactly the
    lines that become edges.
    """
    missing = is_missing("src_code") | is_missing("dst_code")
    is_inter = F.col("list") == F.lit(INTERACTS_LIST)
    # Only interacts lines need the drug lookup; treats lines skip the joins.
    t = lines.where(~is_inter).withColumn(
        "reason", F.when(missing, F.lit("missing_code")).otherwise(F.lit("ok"))
    )
    drugs = drug_codes(treats)
    known1 = drugs.select(F.col("code").alias("_k1"), F.lit(True).alias("_known1"))
    known2 = drugs.select(F.col("code").alias("_k2"), F.lit(True).alias("_known2"))
    i = (
        lines.where(is_inter)
        .join(known1, F.col("src_code") == F.col("_k1"), "left")
        .join(known2, F.col("dst_code") == F.col("_k2"), "left")
    )
    reason = (
        F.when(missing, F.lit("missing_code"))
        .when(F.col("_known1").isNull() | F.col("_known2").isNull(), F.lit("unknown_drug"))
        .otherwise(F.lit("ok"))
    )
    i = i.withColumn("reason", reason).drop("_k1", "_k2", "_known1", "_known2")
    return t.unionByName(i)


def validate_lines(lines: DataFrame, treats: DataFrame) -> DataFrame:
    """One row per distinct ``(list, source_file, line_no)`` with its copies and reason.

    Redelivered copies of a line are identical, so the reason of the first
    copy is the reason of all.
    """
    return (
        line_reasons(lines, treats)
        .groupBy("list", "source_file", "line_no")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("reason").alias("reason"))
    )


def load_audit(lines: DataFrame, treats: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct lines, missing codes, unknown drugs, curation span."""
    r = line_reasons(lines, treats)
    return r.groupBy("list", "source_file").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("lines"),
        F.count_if(F.col("reason") == F.lit("missing_code")).alias("missing_code"),
        F.count_if(F.col("reason") == F.lit("unknown_drug")).alias("unknown_drug"),
        F.min("curated_at").alias("first_curated_at"),
        F.max("curated_at").alias("last_curated_at"),
    )


def dropped_interactions(interacts: DataFrame, treats: DataFrame) -> DataFrame:
    """Distinct stored drug pairs that give no interacts edge, with why and how often."""
    lines = interacts.select(
        F.lit(INTERACTS_LIST).alias("list"),
        F.col("drug1").alias("src_code"),
        F.col("drug2").alias("dst_code"),
    )
    r = line_reasons(lines, treats).where(F.col("reason") != F.lit("ok"))
    return r.groupBy(F.col("src_code").alias("drug1"), F.col("dst_code").alias("drug2")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("reason").alias("reason")
    )


def drugs_per_disease(treats: DataFrame) -> DataFrame:
    """Per present disease code: lines, distinct present drugs, lines without a drug."""
    return (
        treats.where(is_present("disease"))
        .groupBy("disease")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count_distinct(F.when(is_present("drug"), F.col("drug"))).alias("drugs"),
            F.count_if(is_missing("drug")).alias("missing_drug"),
        )
    )


def near_duplicate_codes(treats: DataFrame, interacts: DataFrame) -> DataFrame:
    """Groups of codes equal after trimming spaces and tabs and lower-casing.

    One row per ``(type, norm)`` with two or more stored spellings, the
    number of occurrences of those spellings, and the most used spelling
    (ties to the smallest by code point).
    """
    occurrences = F.array(
        F.struct(F.lit(DISEASE).alias("type"), F.col("disease").alias("code")),
        F.struct(F.lit(DRUG).alias("type"), F.col("drug").alias("code")),
    )
    t = treats.select(F.inline(occurrences))
    i = interacts.select(
        F.inline(
            F.array(
                F.struct(F.lit(DRUG).alias("type"), F.col("drug1").alias("code")),
                F.struct(F.lit(DRUG).alias("type"), F.col("drug2").alias("code")),
            )
        )
    )
    spellings = (
        t.unionByName(i)
        .where(is_present("code"))
        .groupBy("type", "code")
        .agg(F.count(F.lit(1)).alias("n"))
        .withColumn("norm", F.lower(F.btrim("code", F.lit(" \t"))))
    )
    return (
        spellings.groupBy("type", "norm")
        .agg(
            F.count(F.lit(1)).alias("spellings"),
            F.sum("n").alias("rows"),
            # Most occurrences first, then the smallest spelling.
            F.min(F.struct((-F.col("n")).alias("neg"), F.col("code").alias("code"))).alias("_best"),
        )
        .where(F.col("spellings") >= 2)
        .select("type", "norm", "spellings", "rows", F.col("_best.code").alias("canonical"))
    )


def interaction_symmetry(interacts_edges: DataFrame) -> DataFrame:
    """Per unordered pair of two different drugs: edges each way (by code)."""
    e = interacts_edges.where(F.col("src_code") != F.col("dst_code"))
    a = F.least("src_code", "dst_code")
    b = F.greatest("src_code", "dst_code")
    return e.groupBy(a.alias("drug_a"), b.alias("drug_b")).agg(
        F.count_if(F.col("src_code") == a).alias("forward"),
        F.count_if(F.col("src_code") == b).alias("backward"),
    )


def vertex_diff(fresh: DataFrame, saved: DataFrame) -> DataFrame:
    """Compare freshly extracted vertices with a saved vertex table by (type, code).

    ``fresh``: distinct ``type, code``; ``saved``: ``id, type, code`` rows
    with known type names (repeats allowed).
    """
    s = saved.groupBy("type", "code").agg(
        F.count_distinct("id").alias("saved_ids"), F.min("id").alias("saved_id")
    )
    f = fresh.select("type", "code", F.lit(True).alias("in_ingest"))
    j = f.join(s, ["type", "code"], "full_outer")
    return j.select(
        "type",
        "code",
        F.coalesce("in_ingest", F.lit(False)).alias("in_ingest"),
        F.col("saved_id").isNotNull().alias("in_saved"),
        F.coalesce("saved_ids", F.lit(0)).cast("bigint").alias("saved_ids"),
        "saved_id",
    )
