"""Restart-safe sinks for ``foreachBatch`` and their readers.

Every micro-batch writes into its own folder ``<root>/batch=<id>`` with
mode overwrite.  A batch that is re-run after a failure has the same id and
the same input, so it replaces its own folder and nothing is counted twice;
a batch that never committed is re-run by the stream from its checkpoint, so
nothing is lost.  Readers either take every batch (append-only tables) or
keep, per key, the row of the latest batch (update-mode aggregations, whose
batches carry the new value of each changed key).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BATCH = "batch"


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<root>/batch=<id>``, replacing an earlier attempt."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH}={batch_id}")


def batch_writer(root: str) -> Callable[[DataFrame, int], None]:
    """A ``foreachBatch`` function that writes every batch with ``write_batch``."""

    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)

    return write


def batch_ids(spark: SparkSession, root: str) -> list[int]:
    """Ids of the batches written under ``root``, ascending (folder listing only)."""
    sc = spark.sparkContext
    jvm = sc._jvm
    path = jvm.org.apache.hadoop.fs.Path(root)
    fs = path.getFileSystem(sc._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    ids = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(f"{BATCH}="):
            ids.append(int(name[len(BATCH) + 1 :]))
    return sorted(ids)


def _no_rows(spark: SparkSession, schema: T.StructType) -> DataFrame:
    """An empty frame that is known to be empty, so that joins with it are left out of plans."""
    return spark.createDataFrame([], schema).limit(0)


def read_batches(
    spark: SparkSession, root: str, schema: T.StructType, upto: int | None = None, before: int | None = None
) -> DataFrame:
    """Rows of all batches (optionally ``<= upto`` or ``< before``), with a ``batch`` column."""
    ids = batch_ids(spark, root)
    if upto is not None:
        ids = [i for i in ids if i <= upto]
    if before is not None:
        ids = [i for i in ids if i < before]
    full = T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())])
    if not ids:
        return _no_rows(spark, full)
    # One scan; the batch number comes from the folder names.
    return spark.read.schema(full).option("basePath", root).parquet(*[f"{root}/{BATCH}={i}" for i in ids])


def latest_batch(spark: SparkSession, root: str, schema: T.StructType, before: int) -> DataFrame:
    """Rows of the latest batch with id ``< before``; empty if there is none."""
    ids = [i for i in batch_ids(spark, root) if i < before]
    if not ids:
        return _no_rows(spark, schema)
    return spark.read.schema(schema).parquet(f"{root}/{BATCH}={ids[-1]}")


def latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Per key, the row of the latest batch (update-mode snapshots)."""
    values = [c for c in df.columns if c not in keys and c != BATCH]
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col(BATCH)).alias("_row"))
    return picked.select(*keys, *[F.col(f"_row.{c}").alias(c) for c in values])
