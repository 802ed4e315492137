"""Shared steps of the text operators: reading tables, and Arrow batches of texts."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

BATCH_BYTES = 8 << 20
#: A single space between two characters that are no white space.
SINGLE_SPACE = re.compile(r"(?<=\S) (?=\S)")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def whole_text(text: str = "text") -> Column:
    """The text, with null read as the empty text."""
    return F.coalesce(F.col(text), F.lit(""))


def hash_fold(key: str, folds: int) -> Column:
    """A reproducible fold, 0 to ``folds - 1``, from the CRC-32 of the key written as text."""
    return F.coalesce(F.crc32(F.col(key).cast("string")), F.lit(0)) % folds


def without(df: DataFrame, names: list[str]) -> DataFrame:
    """``df`` without the columns whose names an operator is about to add (case does not matter)."""
    taken = {n.lower() for n in names}
    return df.select(*[F.col(f"`{c}`") for c in df.columns if c.lower() not in taken])


def slices(batch: pa.RecordBatch, most: int = BATCH_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut a batch into slices of about ``most`` bytes, so that long texts do not pile up as Python objects."""
    rows = max(1, batch.num_rows * most // max(batch.nbytes, 1))
    for start in range(0, batch.num_rows, rows):
        yield batch.slice(start, rows)


def cut_at_single_spaces(texts: list[str]) -> list[list[str]]:
    """Each text cut at every single space between two characters that are no white space."""
    split = [t.split(" ") for t in texts]
    # Where a space lies at an end or beside other white space, a part is empty or begins or ends with that.
    uneven = {s for s in set().union(*split) if not s or s[0].isspace() or s[-1].isspace()}
    if not uneven:
        return split
    return [s if uneven.isdisjoint(s) else SINGLE_SPACE.split(t) for t, s in zip(texts, split, strict=True)]


def spans(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The positions ``start`` to ``start + size - 1`` of all spans in a row."""
    return np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())


def map_texts(
    df: DataFrame,
    text: str,
    add: Callable[[list[str]], dict[str, list]],
    fields: str,
    keep: list[str] | None = None,
    most: int = BATCH_BYTES,
) -> DataFrame:
    """Add columns computed from a text column in Arrow batches.

    ``add`` gets the texts of a slice of a batch (null as empty), about ``most``
    bytes, and returns the columns that ``fields`` declares, by name.  The columns named in
    ``keep`` (all by default) pass through; one whose name ``fields``
    declares is replaced.
    """
    new = T.StructType.fromDDL(fields)
    rest = without(df.select(*[F.col(f"`{c}`") for c in keep]) if keep is not None else df, new.fieldNames())
    schema = T.StructType(rest.schema.fields + new.fields)
    n, names = len(rest.columns), schema.fieldNames()
    kinds = {f.name: to_arrow_type(f.dataType) for f in new.fields}

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, most):
                made = add(part.column(n).to_pylist())
                arrays = [part.column(i) for i in range(n)] + [
                    made[f] if isinstance(made[f], pa.Array) else pa.array(made[f], type=kind) for f, kind in kinds.items()
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=names)

    source = df.select(*[F.col(f"`{c}`") for c in rest.columns], whole_text(text).alias("_whole_text"))
    return source.mapInArrow(run, schema)


def keep_texts(df: DataFrame, text: str, test: Callable[[list[str]], list[bool]]) -> DataFrame:
    """The rows whose texts pass ``test``, which gets the texts of a slice of a batch (null as empty)."""
    at = df.columns.index(text)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                yield part.filter(pa.array(test([t or "" for t in part.column(at).to_pylist()]), pa.bool_()))

    return df.mapInArrow(run, df.schema)


def hash_bound(rows: int, total: int) -> int:
    """The signed 64-bit number below which lie the hashes of about ``rows`` keys out of ``total``."""
    return min((rows << 64) // max(total, 1), (1 << 64) - 1) - (1 << 63)


def hash_sample(df: DataFrame, key: str, rows: int, total: int | None = None) -> DataFrame:
    """About ``rows`` rows, chosen by the hash of a key (all, if there are no more), to fit a model on.

    ``total`` is the number of rows, counted if it is not given.  The same rows
    are chosen in every run, and no task has to gather or sort them.
    """
    total = df.count() if total is None else total
    if total <= rows:
        return df
    return df.where(F.xxhash64(F.lit(17), F.col(key)) < F.lit(hash_bound(rows, total)).cast("bigint"))


def labelled_texts(spark: SparkSession, tables_dir: str, label: str, folds: int, held_out: int) -> DataFrame:
    """``doc_id, text, label`` of the documents that have the label and lie outside the held-out fold."""
    labels = (
        read_table(spark, tables_dir, "labels")
        .where(F.col(label).isNotNull() & (hash_fold("doc_id", folds) != held_out))
        .groupBy("doc_id")
        .agg(F.max(label).cast("int").alias("label"))
    )
    return read_table(spark, tables_dir, "documents").select("doc_id", "text").join(labels, "doc_id")
