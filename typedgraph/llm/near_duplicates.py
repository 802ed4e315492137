"""Near-duplicate documents by SimHash fingerprints and the general pigeonhole principle.

A fingerprint has 64 bits: a bit is set if it is set in more than half of the
hashes of the text's word shingles.  Documents whose fingerprints differ in at
most ``radius`` bits are linked, and linked documents form a component.

To find the links, the bits are dealt into partitions and each partition gets
a threshold of its own.  If the thresholds add up to ``radius`` less the number
of partitions plus one, two fingerprints within the radius must agree on some
partition up to its threshold (a threshold of -1 leaves a partition out).  Bits
that vary together share a partition, and dynamic programming allots the
thresholds at the least estimated cost: keys to probe, plus candidates expected
from a sample.  The sample steers the cost alone; every link is found whatever
it holds.  All copies of a text share a fingerprint and are handled as one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations
from math import comb

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import hash_sample, map_texts, read_table
from typedgraph.operators.components import connected_components
from typedgraph.storage import materialize

BITS = 64
SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
#: Distinct fingerprints the candidate counts are estimated from, at most (about).
SAMPLE = 3000


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit number.

    Words are runs of anything but ASCII white space, A to Z in lower case.  A
    text of fewer words than a shingle is one shingle; one without words gives 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    digest = xxhash.xxh64_digest
    if len(words) <= shingle_words:
        digests, n = digest(joined, SEED), 1
    else:
        ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1) - 1
        starts = [0, *(ends[:-shingle_words] + 1).tolist()]
        spans = zip(starts, ends[shingle_words - 1 :].tolist(), strict=True)
        digests, n = b"".join([digest(joined[a:b], SEED) for a, b in spans]), len(starts)
    hashes = np.frombuffer(digests, dtype=np.uint8).reshape(n, 8)
    bits = np.unpackbits(hashes, axis=1).sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * bits > n).view(">i8")[0])


def with_fingerprints(
    df: DataFrame, text: str = "text", shingle_words: int = SHINGLE_WORDS, keep: list[str] | None = None
) -> DataFrame:
    """Add ``simhash``, the fingerprint of each text (null as empty)."""
    return map_texts(
        df, text, lambda texts: {"simhash": [fingerprint(t, shingle_words) for t in texts]}, "simhash bigint", keep
    )


@dataclass(frozen=True)
class Partition:
    bits: tuple[int, ...]
    threshold: int

    def mask(self) -> int:
        return _signed(sum(1 << b for b in self.bits))

    def flips(self) -> list[int]:
        """All changes of at most ``threshold`` bits."""
        return [_signed(sum(1 << b for b in c)) for t in range(self.threshold + 1) for c in combinations(self.bits, t)]


def _signed(value: int) -> int:
    return value - (1 << BITS) if value >> (BITS - 1) else value


def group_bits(sample: np.ndarray, parts: int) -> list[tuple[int, ...]]:
    """Deal the bits into groups of equal size, so that bits which vary together share a group."""
    planes = (sample.astype(np.uint64)[:, None] >> np.arange(BITS, dtype=np.uint64)) & np.uint64(1)
    centred = planes - (planes.mean(axis=0) if len(sample) else 0)
    norm = np.sqrt((centred**2).sum(axis=0)) + 1e-9
    together = np.abs(centred.T @ centred) / np.outer(norm, norm)
    left, groups = list(range(BITS)), []
    for part in range(parts, 0, -1):
        group = [left.pop(0)]
        for _ in range(-(-(len(left) + 1) // part) - 1):
            group.append(left.pop(int(together[np.ix_(group, left)].sum(axis=0).argmax())))
        groups.append(tuple(sorted(group)))
    return groups


def allot_thresholds(sample: np.ndarray, total: int, radius: int, parts: Sequence[int] = (2, 3, 4)) -> list[Partition]:
    """The partitions and thresholds with the least estimated number of probed keys and candidates."""
    differing = sample.astype(np.uint64)[:, None] ^ sample.astype(np.uint64)[None, :]
    pairs = max(len(sample) * (len(sample) - 1), 1)
    best: tuple[float, list[Partition]] | None = None
    for count in parts:
        groups = group_bits(sample, count)
        budget = radius - count + 1
        # plans[s]: least cost of the groups so far with thresholds adding up to s.
        plans: dict[int, tuple[float, list[Partition]]] = {0: (0.0, [])}
        for group in groups:
            apart = np.bitwise_count(differing & np.uint64(sum(1 << b for b in group)))
            near = np.bincount(apart.ravel(), minlength=BITS + 1).cumsum() - len(sample)
            grown: dict[int, tuple[float, list[Partition]]] = {}
            for spent, (cost, chosen) in plans.items():
                for threshold in range(-1, radius + 1):
                    keys = sum(comb(len(group), i) for i in range(threshold + 1))
                    # A sample cannot show rare agreement; independent bits give the least there is.
                    share = 0 if threshold < 0 else near[threshold] / pairs + keys / 2.0 ** len(group)
                    price = cost + total * keys + share * total * total / 2
                    if price < grown.get(spent + threshold, (np.inf,))[0]:
                        grown[spent + threshold] = (price, [*chosen, Partition(group, threshold)])
            plans = grown
        if budget in plans and (best is None or plans[budget][0] < best[0]):
            best = plans[budget]
    if best is None:
        raise ValueError(f"no thresholds for a radius of {radius} with {parts} partitions")
    return [p for p in best[1] if p.threshold >= 0]


def _keys(partitions: list[Partition], flips: bool) -> Column:
    """An array of a partition's number, its mask and a change of its bits."""
    return F.array(
        *[
            F.struct(F.lit(i).alias("part"), F.lit(p.mask()).cast("bigint").alias("mask"), F.lit(x).cast("bigint").alias("flip"))
            for i, p in enumerate(partitions)
            for x in (p.flips() if flips else [0])
        ]
    )


def links(distinct: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``src < dst`` of the distinct fingerprints in ``simhash`` that differ in ``radius`` bits or fewer."""
    sample = np.array([r.simhash for r in hash_sample(distinct, "simhash", SAMPLE).collect()], dtype=np.int64)
    partitions = allot_thresholds(sample, distinct.count(), radius)

    def keyed(name: str, flips: bool) -> DataFrame:
        found = distinct.select(F.col("simhash").alias(name), F.explode(_keys(partitions, flips)).alias("k"))
        return found.select(
            name, F.col("k.part").alias("part"), F.col(name).bitwiseAND(F.col("k.mask")).bitwiseXOR(F.col("k.flip")).alias("key")
        )

    near = F.bit_count(F.col("src").bitwiseXOR(F.col("dst"))) <= radius
    return (
        keyed("src", True)
        .join(keyed("dst", False), ["part", "key"])
        .where((F.col("src") < F.col("dst")) & near)
        .select("src", "dst")
    )


def near_duplicate_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS
) -> DataFrame:
    """Return ``key``, ``simhash`` and ``component_id``, the smallest key of the near-duplicate component.

    One row comes back for every input row, repeated rows included.  Null and
    empty texts share the fingerprint 0.  Null keys never name a component
    unless it has no other.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_body"))
    marked = materialize(with_fingerprints(rows, "_body", shingle_words, keep=["_key"]), "simhash")
    distinct = materialize(marked.groupBy("simhash").agg(F.min("_key").alias("first")), "simhash-distinct")
    pairs = materialize(links(distinct, radius), "simhash-links")
    ends = pairs.select(F.col("src").alias("id")).union(pairs.select(F.col("dst").alias("id"))).distinct()
    found = connected_components(ends, pairs).labels.select(F.col("id").alias("simhash"), "component")
    grouped = distinct.join(found, "simhash", "left").withColumn("component", F.coalesce("component", "simhash"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written, so that a fingerprint shared by many rows can be split in the last join.
    labels = materialize(grouped.join(smallest, "component").select("simhash", "component_id"), "simhash-components")
    return marked.join(labels, "simhash").select(F.col("_key").alias(key), "simhash", "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint and component of every document."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
