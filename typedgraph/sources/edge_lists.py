"""Raw edge lists: the disease-to-drug list and the drug-to-drug list.

Curators deliver each list as tab-separated files with a header
(``Disease<TAB>Drug`` and ``Drug1<TAB>Drug2``).  Landed copies of those files
are also kept as tables that carry the file path and line number of every
line.  Both are read with declared schemas: codes are text and are never
converted to numbers, so ``007`` stays ``007``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from typedgraph.functions.vocabulary import INTERACTS_LIST, TREATS_LIST

# Code columns of each list, in file order.
LIST_COLUMNS = {
    TREATS_LIST: ("disease", "drug"),
    INTERACTS_LIST: ("drug1", "drug2"),
}

# Header names of the tab-separated files.
TSV_HEADERS = {
    TREATS_LIST: ("Disease", "Drug"),
    INTERACTS_LIST: ("Drug1", "Drug2"),
}


def landed_schema(kind: str) -> T.StructType:
    """Schema of a landed edge-list table (one row per delivered line)."""
    a, b = LIST_COLUMNS[kind]
    return T.StructType(
        [
            T.StructField(a, T.StringType()),
            T.StructField(b, T.StringType()),
            T.StructField("source_file", T.StringType()),
            T.StructField("line_no", T.LongType()),
            T.StructField("curated_at", T.TimestampType()),
            T.StructField("loaded_at", T.TimestampType()),
        ]
    )


def read_landed(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read a landed edge-list table (Parquet) with its declared schema."""
    return spark.read.schema(landed_schema(kind)).parquet(path)


def read_tsv(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Read tab-separated edge-list files with a header, as text.

    Quoting is off, so quotes, commas and white space inside a code are kept
    as written; an empty field reads as null, and so does the missing field of
    a line without a tab.  The header must name the two columns of the list.
    """
    h1, h2 = TSV_HEADERS[kind]
    a, b = LIST_COLUMNS[kind]
    schema = T.StructType([T.StructField(h1, T.StringType()), T.StructField(h2, T.StringType())])
    df = (
        spark.read.schema(schema)
        .option("sep", "\t")
        .option("header", True)
        .option("enforceSchema", False)
        .option("quote", "")
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("mode", "PERMISSIVE")
        .csv(path)
    )
    return df.select(F.col(h1).alias(a), F.col(h2).alias(b))


def scan_codes(df: DataFrame, kind: str) -> DataFrame:
    """The code columns of a landed list as a tab-separated file reads them.

    Codes keep case, white space and Unicode; only an empty code becomes
    null, as an empty field of a tab-separated file does.
    """
    a, b = LIST_COLUMNS[kind]
    return df.select(
        F.nullif(F.col(a), F.lit("")).alias(a),
        F.nullif(F.col(b), F.lit("")).alias(b),
        "source_file",
        "line_no",
    )


def tagged_lines(treats: DataFrame, interacts: DataFrame) -> DataFrame:
    """Both landed lists in one frame with neutral column names.

    Columns: list ('treats' or 'interacts'), src_code, dst_code,
    source_file, line_no, curated_at, loaded_at.
    """
    cols = ["source_file", "line_no", "curated_at", "loaded_at"]
    t = treats.select(
        F.lit(TREATS_LIST).alias("list"),
        F.col("disease").alias("src_code"),
        F.col("drug").alias("dst_code"),
        *cols,
    )
    i = interacts.select(
        F.lit(INTERACTS_LIST).alias("list"),
        F.col("drug1").alias("src_code"),
        F.col("drug2").alias("dst_code"),
        *cols,
    )
    return t.unionByName(i)
