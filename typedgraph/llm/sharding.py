"""Reproducible shuffle of a table into shards, with computable places.

Rows are numbered 0 to n-1 in key order.  A keyed Feistel network permutes
the numbers; it works on a power of four of at least n values, and a result
of n or more is permuted again until it falls below n (cycle walking), which
keeps the map a bijection on 0 to n-1.  The permuted number ``p`` gives the
shard ``p mod shards`` and the slot ``p div shards``: shard sizes differ by
one at most and the slots of a shard have no gaps.  Anyone who knows n, the
seed and a row's number can compute its place, and ``unpermute`` leads back.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import read_table, whole_text, without
from typedgraph.operators.ids import dense_index

ROUNDS = 6
DEFAULT_SEED = 20240229


def _round_keys(seed: int) -> list[np.uint64]:
    return [np.uint64(k) for k in np.random.SeedSequence(seed).generate_state(ROUNDS, np.uint64)]


def _mix(half: np.ndarray, key: np.uint64, bits: int) -> np.ndarray:
    x = (half ^ key) * np.uint64(0x9E3779B97F4A7C15)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    return (x >> np.uint64(64 - bits)).astype(np.uint64)


def _half_bits(n: int) -> int:
    return max(1, (max(n - 1, 1).bit_length() + 1) // 2)


def _network(x: np.ndarray, keys: list[np.uint64], bits: int, back: bool) -> np.ndarray:
    width, mask = np.uint64(bits), np.uint64((1 << bits) - 1)
    left, right = x >> width, x & mask
    for key in reversed(keys) if back else keys:
        if back:
            left, right = right ^ _mix(left, key, bits), left
        else:
            left, right = right, left ^ _mix(right, key, bits)
    return (left << width) | right


def _walk(numbers: np.ndarray, n: int, seed: int, back: bool) -> np.ndarray:
    bits, keys = _half_bits(n), _round_keys(seed)
    out = _network(np.asarray(numbers, dtype=np.uint64), keys, bits, back)
    while len(outside := np.flatnonzero(out >= np.uint64(n))):
        out[outside] = _network(out[outside], keys, bits, back)
    return out.astype(np.int64)


def permute(numbers: np.ndarray, n: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """The places of the row numbers (each in 0 to n-1) in the shuffled order."""
    return _walk(numbers, n, seed, back=False)


def unpermute(places: np.ndarray, n: int, seed: int = DEFAULT_SEED) -> np.ndarray:
    """The row numbers that ``permute`` sent to these places."""
    return _walk(places, n, seed, back=True)


def shard_rows(df: DataFrame, shards: int, order_by: list[str], seed: int = DEFAULT_SEED) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot`` to every row; columns of these names are replaced.

    ``order_by`` fixes the row numbers; nulls sort first.  Rows that tie are
    interchangeable only if they are equal, so name enough columns to tell
    different rows apart.  An empty table gives an empty result.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    numbered = dense_index(without(df, ["row_number", "shard", "slot"]), order_by, id_col="row_number")
    # The numbering wrote the rows to the checkpoint folder; counting reads them there.
    n = numbered.count()

    @F.pandas_udf("bigint")
    def place(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for numbers in parts:
            yield pd.Series(permute(numbers.to_numpy(), n, seed))

    placed = numbered.withColumn("_place", place("row_number"))
    return placed.withColumn("shard", (F.col("_place") % shards).cast("int")).withColumn(
        "slot", F.expr(f"_place div {shards}")
    ).drop("_place")


def shard_documents(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """Shuffle all documents into shards whose row counts differ by one at most (law ``rows``).

    ``size`` is the text's UTF-8 bytes plus one and ``text_crc32`` its
    checksum.  Only these travel, not the texts.
    """
    text = whole_text()
    docs = read_table(spark, tables_dir, "documents").select(
        "doc_id", (F.octet_length(text) + 1).cast("bigint").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return shard_rows(docs, shards, ["doc_id", "text_crc32", "size"]).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "row_number",
    )
