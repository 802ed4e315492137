"""Finding benchmark items inside documents.

A window is a run of words as long as a benchmark item, placed where the item
would lie if a five-word shingle that both hold were in its place.  (A window
without a shared shingle has similarity 0, so it is never built.)  Windows and
items get a 64-bit SimHash of their shingles.  The bits are cut into one more
block than the radius, so any two fingerprints within the radius agree on a
whole block, and an index of the blocks finds all of them.  The index is kept per item,
since a window is only compared with items whose shingles it shares.  Those candidates
are then compared exactly: shingles weigh as often as they occur, and the sum
of the smaller weights over the sum of the larger ones must reach the threshold.

All steps are DataFrame operations and column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import read_table
from typedgraph.storage import materialize

SHINGLE_WORDS = 5
SIMILARITY = 0.8
#: Similar shingle sets at the threshold differ in about 10 of 64 bits; more than 20 is next to impossible.
RADIUS = 20


def words(text: str) -> Column:
    """Words in lower case, cut at ASCII white space; null as the empty text, which holds one empty word."""
    body = F.btrim(F.lower(F.coalesce(F.col(text), F.lit(""))), F.lit(" \t\n\x0b\f\r"))
    return F.split(body, "[ \t-\r]+")


def shingles(found: str) -> Column:
    """Hashes of all five-word shingles of an array of words; of all words together, if there are fewer."""
    w = F.col(found)
    starts = F.sequence(F.lit(0), F.size(w) - SHINGLE_WORDS)
    several = F.transform(starts, lambda i: F.xxhash64(*[w[i + j] for j in range(SHINGLE_WORDS)]))
    return F.when(F.size(w) >= SHINGLE_WORDS, several).otherwise(F.array(F.xxhash64(F.array_join(w, " "))))


def simhash(hashes: Column) -> Column:
    """The bits set in more than half of the hashes."""
    return F.aggregate(
        F.sequence(F.lit(0), F.lit(63)),
        F.lit(0).cast("bigint"),
        lambda bits, b: F.when(
            F.size(F.filter(hashes, lambda h: F.getbit(h, b) == 1)) * 2 > F.size(hashes),
            bits.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("bigint"), b)),
        ).otherwise(bits),
    )


def similarity(a: Column, b: Column) -> Column:
    """Generalised Jaccard similarity of two bags of hashes."""
    shared = F.aggregate(
        F.array_intersect(a, b),
        F.lit(0),
        lambda n, x: n + F.least(F.size(F.filter(a, lambda y: y == x)), F.size(F.filter(b, lambda y: y == x))),
    )
    return shared / (F.size(a) + F.size(b) - shared)


def _blocks(bits: str, radius: int) -> Column:
    """One struct per block: its number and its bits."""
    edges = [64 * i // (radius + 1) for i in range(radius + 2)]
    return F.array(
        *[
            F.struct(
                F.lit(i).alias("block"),
                F.shiftrightunsigned(bits, a).bitwiseAND((1 << (b - a)) - 1).alias("value"),
            )
            for i, (a, b) in enumerate(zip(edges, edges[1:]))
        ]
    )


def row_hash(key: str, text: str) -> Column:
    """Identifies a row by its key and text; defined for nulls too."""
    return F.xxhash64(F.col(key), F.col(text))


def _shingled(texts: DataFrame) -> DataFrame:
    """``_row``, ``_key`` and the shingles of ``_text``."""
    cut = texts.select("_row", "_key", words("_text").alias("_words"))
    return cut.select("_row", "_key", shingles("_words").alias("_shingles"))


def find_items(
    df: DataFrame,
    items: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    threshold: float = SIMILARITY,
    radius: int = RADIUS,
) -> DataFrame:
    """Return ``row_hash``, ``key``, ``item_key``, ``start`` (word number) and ``similarity`` of every item found.

    Of several windows that hold an item, the most similar one comes back.
    Null and blank items are never found.  An item of fewer than five words is
    found only where it is the whole text.
    """
    texts = df.select(row_hash(key, text).alias("_row"), F.col(key).alias("_key"), F.col(text).alias("_text"))
    listed = items.where(F.trim(F.coalesce(F.col(item_text), F.lit(""))) != "").select(
        F.col(item_key).alias("_item"), words(item_text).alias("_words")
    )
    # Written first, so that the joins know the size of this side.
    numbered = listed.select(
        "_item", shingles("_words").alias("_own"), F.monotonically_increasing_id().alias("_number")
    )
    known = materialize(numbered.withColumn("_size", F.size("_own")), "benchmark-items")
    places = materialize(
        known.select("_number", "_size", F.posexplode_outer("_own").alias("_offset", "_hash")).distinct(), "benchmark-shingles"
    )
    # The outer form keeps the optimizer from testing the array for emptiness, which would compute it twice.
    hits = _shingled(texts).select("_row", F.size("_shingles").alias("_all"), F.posexplode_outer("_shingles").alias("_at", "_hash"))
    start = F.greatest(F.lit(0), F.least(F.col("_at") - F.col("_offset"), F.col("_all") - F.col("_size")))
    # A window keeps the item it shares a shingle with; other items have similarity 0 to it.
    windows = hits.join(places, "_hash").select("_row", "_number", start.alias("_start"), "_size").distinct()
    windows = materialize(windows, "windows")
    # Only texts with a window are cut into shingles again.
    hit = texts.join(windows.select("_row").distinct(), "_row", "left_semi")
    cut = _shingled(hit).join(windows, "_row").select(
        "_row",
        "_key",
        "_number",
        "_start",
        "_size",
        F.slice("_shingles", F.col("_start") + 1, F.col("_size")).alias("_window"),
    )
    marked = materialize(cut.distinct().withColumn("_bits", simhash(F.col("_window"))), "window-fingerprints")
    indexed = known.withColumn("_item_bits", simhash(F.col("_own")))
    probes = marked.select("*", F.explode(_blocks("_bits", radius)).alias("_b")).select("*", "_b.*").drop("_b")
    index = indexed.select("*", F.explode(_blocks("_item_bits", radius)).alias("_b")).select("*", "_b.*").drop("_b")
    near = F.bit_count(F.col("_bits").bitwiseXOR(F.col("_item_bits"))) <= radius
    # A pair agrees on several blocks; it is compared at the first of them only.
    first = F.array_position(
        F.transform(F.arrays_zip(_blocks("_bits", radius).alias("a"), _blocks("_item_bits", radius).alias("b")), lambda x: x["a"] == x["b"]),
        True,
    )
    found = (
        probes.join(index.drop("_size"), ["_number", "block", "value"])
        .where(near & (first == F.col("block") + 1))
        .withColumn("similarity", similarity(F.col("_window"), F.col("_own")))
        .where(F.col("similarity") >= threshold)
    )
    best = F.max(F.struct("similarity", (-F.col("_start")).alias("_before")))
    return (
        found.groupBy("_row", "_key", "_item")
        .agg(best.alias("_best"))
        .select(
            F.col("_row").alias("row_hash"),
            F.col("_key").alias(key),
            F.col("_item").alias(item_key),
            (-F.col("_best._before")).alias("start"),
            F.col("_best.similarity").alias("similarity"),
        )
    )


def without_items(df: DataFrame, items: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The rows whose texts hold no benchmark item, with all their columns."""
    hits = materialize(find_items(df, items, key, text).select(F.col("row_hash").alias("_row")).distinct(), "hits")
    return df.withColumn("_row", row_hash(key, text)).join(hits, "_row", "left_anti").drop("_row")


def items_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark item found in any document."""
    found = find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "item_id", "start", "similarity")
