"""GraphML export, written by the executors.

The document is produced as text lines tagged with a section (header,
nodes, edges, footer) and a sort key, range-partitioned on (section, key)
and written as text parts.  Part files are numbered in partition order, so
concatenating them in name order gives the document: the header, every
node, every edge, the footer.  No step gathers the graph on one machine.

Element text and attribute values are XML-escaped, so any code reads back
unchanged.  Each node and edge sits on its own line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedgraph.functions.columns import colour_channel, vertex_label, xml_escape
from typedgraph.operators.ids import dense_index_of_bag
from typedgraph.storage import materialize, release

# Document header: XML declaration, GraphML root and namespace, the data key
# declarations (label, r, g, b on nodes; weight on edges) and the opening of
# an undirected graph.
GRAPHML_HEADER = (
    '<?xml version="1.0" encoding="UTF-8"?>',
    '<graphml xmlns="http://graphml.graphdrawing.org/xmlns"',
    'xmlns:xsi="http://www.w3.org/2001/XMLSchema-instance"',
    'xsi:schemaLocation="http://graphml.graphdrawing.org/xmlns',
    'http://graphml.graphdrawing.org/xmlns/1.0/graphml.xsd">',
    '<key attr.name="label" attr.type="string" for="node" id="label"/>',
    '<key attr.name="weight" attr.type="int" for="edge" id="weight"/>',
    '<key attr.name="r" attr.type="int" for="node" id="r"/>',
    '<key attr.name="g" attr.type="int" for="node" id="g"/>',
    '<key attr.name="b" attr.type="int" for="node" id="b"/>',
    '<graph id="G" edgedefault="undirected">',
)
GRAPHML_FOOTER = ("</graph>", "</graphml>")

_HEADER, _NODES, _EDGES, _FOOTER = 0, 1, 2, 3


def vertex_style(vertices: DataFrame) -> DataFrame:
    """Label and colour of each typed vertex: ``id, label, r, g, b``."""
    return vertices.where(F.col("type").isNotNull()).select(
        "id",
        vertex_label("type", "code").alias("label"),
        colour_channel("type", 0).alias("r"),
        colour_channel("type", 1).alias("g"),
        colour_channel("type", 2).alias("b"),
    )


def _fixed_lines(spark: SparkSession, section: int, lines: tuple[str, ...]) -> DataFrame:
    schema = "section int, key bigint, line string"
    return spark.createDataFrame([(section, i, line) for i, line in enumerate(lines)], schema)


def graphml_lines(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """The document as ``section, key, line`` rows.

    Nodes are the typed vertices (id ``n<id>``); edges are the edge rows
    whose two ends are nodes, duplicates kept, each with id ``e<k>`` where
    ``k`` is its position in (src, dst, attr) order, and its kind as
    ``weight``.
    """
    spark = vertices.sparkSession
    styled = vertex_style(vertices)
    node_lines = styled.select(
        F.lit(_NODES).alias("section"),
        F.col("id").alias("key"),
        F.concat(
            F.lit('<node id="n'),
            F.col("id").cast("string"),
            F.lit('"><data key="label">'),
            xml_escape("label"),
            F.lit('</data><data key="r">'),
            F.col("r").cast("string"),
            F.lit('</data><data key="g">'),
            F.col("g").cast("string"),
            F.lit('</data><data key="b">'),
            F.col("b").cast("string"),
            F.lit("</data></node>"),
        ).alias("line"),
    )
    node_ids = styled.select("id")
    e = edges.join(node_ids.withColumnRenamed("id", "src"), "src", "left_semi").join(
        node_ids.withColumnRenamed("id", "dst"), "dst", "left_semi"
    )
    # Edge ids are positions in (src, dst, attr) order, so exporting the same
    # graph again gives the same document; equal edges get consecutive ids.
    e = dense_index_of_bag(e.select("src", "dst", "attr"), id_col="key")
    edge_lines = e.select(
        F.lit(_EDGES).alias("section"),
        "key",
        F.concat(
            F.lit('<edge id="e'),
            F.col("key").cast("string"),
            F.lit('" source="n'),
            F.col("src").cast("string"),
            F.lit('" target="n'),
            F.col("dst").cast("string"),
            F.lit('"><data key="weight">'),
            F.col("attr").cast("string"),
            F.lit("</data></edge>"),
        ).alias("line"),
    )
    return (
        _fixed_lines(spark, _HEADER, GRAPHML_HEADER)
        .unionByName(node_lines)
        .unionByName(edge_lines)
        .unionByName(_fixed_lines(spark, _FOOTER, GRAPHML_FOOTER))
    )


def write_graphml(vertices: DataFrame, edges: DataFrame, path: str) -> None:
    """Write the GraphML document as ordered text parts under ``path``.

    Fails if ``path`` exists.  Concatenate the ``part-*`` files in name order
    to obtain a single file.
    """
    # Range partitioning samples its input before it reads it again, so the
    # lines are written first.  Files are read in pieces of bounded size,
    # however many lines one task has made.
    lines = materialize(graphml_lines(vertices, edges), "graphml-lines", "zstd")
    try:
        (
            lines.repartitionByRange("section", "key")
            .sortWithinPartitions("section", "key")
            .select("line")
            .write.mode("errorifexists")
            .text(path)
        )
    finally:
        release(lines)


_NODE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_VALUE", T.StringType())])),
        ),
    ]
)
_EDGE_SCHEMA = T.StructType(
    [
        T.StructField("_id", T.StringType()),
        T.StructField("_source", T.StringType()),
        T.StructField("_target", T.StringType()),
        T.StructField(
            "data",
            T.ArrayType(T.StructType([T.StructField("_key", T.StringType()), T.StructField("_VALUE", T.StringType())])),
        ),
    ]
)


def _data(key: str) -> F.Column:
    found = F.filter(F.col("data"), lambda d: d["_key"] == F.lit(key))
    return F.get(found, 0)["_VALUE"]


def read_graphml_elements(spark: SparkSession, path: str) -> DataFrame:
    """Parse a written GraphML document back into one row per node or edge.

    Every node and edge sits on its own line, so each line is parsed on its
    own with Spark's XML parser, in parallel; a malformed element fails the
    read.  Columns: element, xml_id, source, target, label, r, g, b, weight.
    """
    opts = {"ignoreSurroundingSpaces": "false", "mode": "FAILFAST"}
    lines = spark.read.text(path)
    nodes = lines.where(F.col("value").startswith("<node ")).select(
        F.from_xml("value", _NODE_SCHEMA, opts).alias("x")
    ).select("x.*")
    edges = lines.where(F.col("value").startswith("<edge ")).select(
        F.from_xml("value", _EDGE_SCHEMA, opts).alias("x")
    ).select("x.*")
    n = nodes.select(
        F.lit("node").alias("element"),
        F.col("_id").alias("xml_id"),
        F.lit(None).cast("string").alias("source"),
        F.lit(None).cast("string").alias("target"),
        _data("label").alias("label"),
        _data("r").cast("int").alias("r"),
        _data("g").cast("int").alias("g"),
        _data("b").cast("int").alias("b"),
        F.lit(None).cast("int").alias("weight"),
    )
    e = edges.select(
        F.lit("edge").alias("element"),
        F.col("_id").alias("xml_id"),
        F.col("_source").alias("source"),
        F.col("_target").alias("target"),
        F.lit(None).cast("string").alias("label"),
        F.lit(None).cast("int").alias("r"),
        F.lit(None).cast("int").alias("g"),
        F.lit(None).cast("int").alias("b"),
        _data("weight").cast("int").alias("weight"),
    )
    return n.unionByName(e)
