"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets.

A document is the set of its word shingles.  Two documents are linked if their
sets have a Jaccard similarity of ``SIMILARITY`` percent or more, and linked
documents form a component.

128 hash functions give 128 minima per set; two sets agree on a minimum with a
probability equal to their similarity.  Four minima in a row make a band, and
sets that agree on a whole band are candidates.  Of sets with a similarity of
0.8, all 32 bands miss one pair in 20 million.  Of each minimum only the two
lowest bits are kept.  They agree by chance in one of four cases, which the
expected number of equal ones takes into account; counting bits rules out most
candidates, and at most one in a thousand million true links.  The others are
compared shingle by shingle.

Sets that all agree on a band are not compared pair by pair.  Each is first
compared with the one that shares the most bands with others, which joins most
copies of a text at once.  Afterwards only sets of different components are
compared, in blocks.  Copies with equal sets count as one throughout.

The shingles of a text take more room than the text, and only few sets are ever
compared.  So the texts are kept, and shingles are made again where needed.
"""

from __future__ import annotations

from math import comb

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import map_texts, read_table, spans
from typedgraph.operators.components import connected_components
from typedgraph.storage import materialize, release

SHINGLE_WORDS = 4
#: Least Jaccard similarity of linked documents, in percent.
SIMILARITY = 80
MINIMA, ROWS = 128, 4
#: Bits kept of each minimum.
BITS = 2
#: Part of the true links that comparing bits may lose.
LOSS = 1e-9
#: Shingles hashed at once, which bounds the memory that a very long text takes.
CHUNK = 2048
#: Text whose signatures are held at once, about.  Workers keep the memory of the largest such slice while they wait.
TEXT_BYTES = 1 << 20
#: Shingles of a block of sets that are compared with another block, about.
BLOCK_SHINGLES = 1_000_000

_RANDOM = np.random.default_rng(20)
_WORD_FACTORS = _RANDOM.integers(1 << 62, 1 << 63, 32, dtype=np.uint64) | np.uint64(1)
_FACTORS = _RANDOM.integers(1, 1 << 32, MINIMA, dtype=np.uint32) | np.uint32(1)
_OFFSETS = _RANDOM.integers(0, 1 << 32, MINIMA, dtype=np.uint32)
_BAND_FACTORS = _RANDOM.integers(1 << 62, 1 << 63, (MINIMA // ROWS, ROWS), dtype=np.uint64) | np.uint64(1)
_BAND_OFFSETS = _RANDOM.integers(0, 1 << 63, MINIMA // ROWS, dtype=np.uint64)


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def shingles(text: str, size: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word shingles of a text.

    Words are runs of anything but ASCII white space, A to Z in lower case.
    Fewer words than a shingle make one shingle; no words make none.
    """
    words = text.encode().lower().split()
    hashes = np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)
    width = min(size, len(words))
    if not width:
        return hashes
    n = len(words) - width + 1
    total = np.full(n, width, dtype=np.uint64)
    for i in range(width):
        total += hashes[i : i + n] * _WORD_FACTORS[i]
    return np.unique(_mixed(total))


def minima(hashes: np.ndarray) -> np.ndarray:
    """The least value of each hash function over a set of shingles that is not empty."""
    high, lowest = (hashes >> np.uint64(32)).astype(np.uint32), np.full(MINIMA, 0xFFFFFFFF, dtype=np.uint32)
    for start in range(0, len(high), CHUNK):
        values = high[start : start + CHUNK, None] * _FACTORS + _OFFSETS
        np.minimum(lowest, values.min(axis=0), out=lowest)
    return lowest


def low_bits(lowest: np.ndarray) -> list[int]:
    """The ``BITS`` lowest bits of all minima, one plane of bits after the other, as 64-bit numbers."""
    planes = [np.packbits((lowest >> np.uint32(b)) & np.uint32(1)) for b in range(BITS)]
    return np.concatenate(planes).view(np.int64).tolist()


def bands(lowest: np.ndarray) -> list[int]:
    """One key per band of minima; keys of different bands differ."""
    rows = lowest.reshape(-1, ROWS).astype(np.uint64)
    return _mixed((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS).view(np.int64).tolist()


def least_equal(similarity: float, loss: float = LOSS) -> int:
    """The most equal minima, by their kept bits, that sets of a similarity fall short of with a chance below ``loss``."""
    # Different minima have equal bits by chance.
    equal = similarity + (1 - similarity) / (1 << BITS)
    below = 0.0
    for k in range(MINIMA + 1):
        below += comb(MINIMA, k) * equal**k * (1 - equal) ** (MINIMA - k)
        if below >= loss:
            return k
    return MINIMA


def equal_minima(a: Column, b: Column) -> Column:
    """How many minima of two signatures have equal kept bits."""
    words = MINIMA // 64
    differing = []
    for w in range(words):
        planes = [a[p * words + w].bitwiseXOR(b[p * words + w]) for p in range(BITS)]
        united = planes[0]
        for plane in planes[1:]:
            united = united.bitwiseOR(plane)
        differing.append(F.bit_count(united))
    return F.lit(MINIMA) - sum(differing[1:], differing[0])


def with_signatures(df: DataFrame, text: str = "text", size: int = SHINGLE_WORDS, keep: list[str] | None = None) -> DataFrame:
    """Add ``n_shingles``, ``same`` (equal for equal sets), ``bits`` and ``bands`` of each text."""

    def add(texts: list[str]) -> dict[str, list]:
        sets = [shingles(t, size) for t in texts]
        lowest = [minima(s) if len(s) else None for s in sets]
        return {
            "n_shingles": [len(s) for s in sets],
            "same": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
            "bits": [[] if m is None else low_bits(m) for m in lowest],
            "bands": [[] if m is None else bands(m) for m in lowest],
        }

    fields = "n_shingles bigint, same binary, bits array<bigint>, bands array<bigint>"
    return map_texts(df, text, add, fields, keep, TEXT_BYTES)


def with_shingles(df: DataFrame, text: str, size: int, keep: list[str]) -> DataFrame:
    """The columns ``keep``, and ``shingles`` of each text."""
    return map_texts(
        df, text, lambda texts: {"shingles": [shingles(t, size).view(np.int64) for t in texts]}, "shingles array<bigint>", keep, TEXT_BYTES
    )


def _alike(pairs: DataFrame, sets: DataFrame, size: int, similarity: int) -> DataFrame:
    """The pairs ``src, dst`` of rows whose shingle sets are similar enough, compared in full and written."""
    # The compared sets are few, but large: they are taken out before they are joined to pairs.
    compared = materialize(pairs.select(F.explode(F.array("src", "dst")).alias("_row")).distinct(), "compared-rows")
    texts = sets.select("_row", "n_shingles", "_body").join(compared, "_row", "left_semi")
    full = materialize(with_shingles(texts, "_body", size, ["_row", "n_shingles"]), "compared-sets")
    a, b = (full.select(*[F.col(c).alias(f"{side}{c}") for c in full.columns]) for side in ("a", "b"))
    both = pairs.join(a, F.col("src") == F.col("a_row")).join(b, F.col("dst") == F.col("b_row"))
    shared = F.size(F.array_intersect("ashingles", "bshingles")).cast("bigint")
    united = F.col("an_shingles") + F.col("bn_shingles") - shared
    alike = materialize(both.where(100 * shared >= similarity * united).select("src", "dst"), "similar-pairs")
    release(compared)
    release(full)
    return alike


def _maybe_alike(a: str, b: str, similarity: int) -> Column:
    """Whether sizes and kept bits of two sets allow the similarity."""
    sizes = [F.col(f"{x}.n_shingles") for x in (a, b)]
    close = 100 * F.least(*sizes) >= similarity * F.greatest(*sizes)
    return close & (equal_minima(F.col(f"{a}.bits"), F.col(f"{b}.bits")) >= least_equal(similarity / 100))


def links(sets: DataFrame, chosen: DataFrame, size: int = SHINGLE_WORDS, similarity: int = SIMILARITY) -> DataFrame:
    """Links ``src, dst`` between rows that join all similar shingle sets.

    ``sets`` has the columns of ``with_signatures``, the text as ``_body`` and a
    unique ``_row``; it is read several times.  ``chosen`` has one ``_row`` per
    distinct set, and its ``bands``.  Links within a component that others
    already join are left out.
    """
    dealt = chosen.select(F.explode("bands").alias("band"), F.col("_row").alias("member"))
    sizes = materialize(dealt.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1"), "shared-bands")
    shared = materialize(dealt.join(sizes, "band"), "band-members")
    # Sets that share many bands with others lie in the middle of a group of copies.
    weights = materialize(shared.groupBy("member").agg(F.sum("size").alias("weight")), "band-weights")
    most = F.min(F.struct((-F.col("weight")).alias("weight"), "member")).alias("most")
    middle = materialize(
        shared.join(weights, "member").groupBy("band").agg(most).select("band", F.col("most.member").alias("middle")),
        "band-middles",
    )
    signatures = sets.select("_row", F.struct("n_shingles", "bits").alias("signature"))
    near_middle = shared.select("band", "member").join(middle, "band").where("member <> middle")
    reached = near_middle.select(F.col("member").alias("src"), F.col("middle").alias("dst")).distinct()
    reached = materialize(reached, "band-stars")
    stars = (
        reached.join(signatures.select(F.col("_row").alias("src"), F.col("signature").alias("a")), "src")
        .join(signatures.select(F.col("_row").alias("dst"), F.col("signature").alias("b")), "dst")
        .where(_maybe_alike("a", "b", similarity))
        .select("src", "dst")
    )
    first = _alike(materialize(stars, "near-middles"), sets, size, similarity)

    # Similar sets agree on a band, so both were dealt to its middle: they lie in one family.
    members = weights.select(F.col("member").alias("id"))
    families = connected_components(members, reached).labels
    groups = connected_components(members, first).labels
    placed = materialize(
        groups.join(families.select("id", F.col("component").alias("family")), "id"), "families"
    )
    second = links_apart(placed, sets, size, similarity)
    for written in (sizes, shared, weights, middle, placed):
        release(written)
    return first.unionByName(second)


def links_apart(placed: DataFrame, sets: DataFrame, size: int, similarity: int) -> DataFrame:
    """Links ``src, dst`` between different components of one family; ``placed`` has ``id, component, family``.

    Of two components, one is not the family's main one, so only sets outside
    the main component are compared with the others.  A family is cut into
    blocks of bounded size.  Each task compares the sets of two blocks and
    returns true links alone, one per set and component.
    """
    weighed = placed.join(sets.select(F.col("_row").alias("id"), "n_shingles"), "id")
    parts = weighed.groupBy("family", "component").agg(F.sum("n_shingles").alias("size"))
    main = F.max(F.struct("size", "component")).alias("main")
    split = parts.groupBy("family").agg(main, F.sum("size").alias("size"), F.count(F.lit(1)).alias("parts"))
    split = materialize(
        split.where("parts > 1").select(
            "family",
            F.col("main.component").alias("main"),
            F.ceil((F.col("size") - F.col("main.size")) / BLOCK_SHINGLES).cast("int").alias("rows"),
            F.ceil(F.col("size") / BLOCK_SHINGLES).cast("int").alias("columns"),
        ),
        "split-families",
    )
    apart = materialize(placed.join(split, "family"), "members-of-split-families")
    texts = sets.select(F.col("_row").alias("id"), "bits", "_body").join(apart.select("id"), "id", "left_semi")
    few = materialize(with_shingles(texts, "_body", size, ["id", "bits"]), "sets-of-split-families")
    full = few.join(apart, "id")

    def dealt(rows: DataFrame, asks: bool, own: str, across: str) -> DataFrame:
        """Each set in its own block, once per block that it is compared with."""
        block = F.pmod(F.xxhash64("id"), F.col(own)).cast("int").alias(own)
        copies = F.explode(F.sequence(F.lit(0), F.col(across) - 1)).alias(across)
        return rows.select("family", block, copies, "id", "component", "bits", "shingles", F.lit(asks).alias("asks"))

    least = least_equal(similarity / 100)

    def compare(block: pa.Table) -> pa.Table:
        asks = block.column("asks").to_numpy()
        ids, components = block.column("id").to_numpy(), block.column("component").to_numpy()
        shingle_lists = block.column("shingles").combine_chunks()
        starts, values = shingle_lists.offsets.to_numpy(), shingle_lists.values.to_numpy()
        counts = np.diff(starts)
        planes = block.column("bits").combine_chunks().flatten().to_numpy().reshape(len(ids), BITS, -1)
        others = np.flatnonzero(~asks)
        owners = np.repeat(np.arange(len(ids)), counts)
        held = ~asks[owners]
        order = np.argsort(values[held], kind="stable")
        known, owners = values[held][order], owners[held][order]
        found: list[tuple[int, int]] = []
        for x in np.flatnonzero(asks).tolist():
            equal = MINIMA - np.bitwise_count(np.bitwise_or.reduce(planes[others] ^ planes[x], axis=1)).sum(axis=1, dtype=np.int64)
            near = others[(equal >= least) & (components[others] != components[x])]
            if not len(near):
                continue
            mine = values[starts[x] : starts[x + 1]]
            low, high = np.searchsorted(known, mine, "left"), np.searchsorted(known, mine, "right")
            both = np.bincount(owners[spans(low, high - low)], minlength=len(ids))[near]
            near = near[100 * both >= similarity * (counts[x] + counts[near] - both)]
            # One link joins two components.
            found += [(int(ids[x]), int(ids[near[i]])) for i in np.unique(components[near], return_index=True)[1]]
        src, dst = zip(*found, strict=True) if found else ((), ())
        return pa.table({"src": pa.array(src, pa.int64()), "dst": pa.array(dst, pa.int64())})

    asking = dealt(full.where("component <> main"), True, "rows", "columns")
    blocks = asking.unionByName(dealt(full, False, "columns", "rows"))
    found = blocks.groupBy("family", "rows", "columns").applyInArrow(compare, "src bigint, dst bigint")
    found = materialize(found, "links-apart")
    for written in (split, apart, few):
        release(written)
    return found


def similar_groups(
    df: DataFrame, key: str = "doc_id", text: str = "text", size: int = SHINGLE_WORDS, similarity: int = SIMILARITY
) -> DataFrame:
    """Return ``key``, ``n_shingles`` and ``component_id``, the smallest key of the component.

    One row comes back for every input row, repeated rows included.  Texts
    without words, null ones too, are linked with nothing.  Null keys never
    name a component unless it has no other.
    """
    rows = df.select(F.col(key).alias("_key"), F.col(text).alias("_body"), F.monotonically_increasing_id().alias("_row"))
    marked = materialize(with_signatures(rows, "_body", size, keep=["_key", "_row", "_body"]), "minhash", "zstd")
    filled = marked.where("n_shingles > 0")
    # Bands go along with the row that stands for equal sets, so that they need not be joined to it.
    one = [F.min("_row").alias("_row"), F.min("_key").alias("first"), F.min_by("bands", "_row").alias("bands")]
    distinct = materialize(filled.groupBy("same").agg(*one), "distinct-sets")
    pairs = links(marked, distinct.select("_row", "bands"), size, similarity)
    found = connected_components(distinct.select(F.col("_row").alias("id")), pairs).labels
    grouped = distinct.join(found, F.col("_row") == F.col("id"))
    smallest = grouped.groupBy("component").agg(F.min("first").alias("component_id"))
    # Written, so that a set shared by many rows can be split in the last join.
    labels = materialize(grouped.join(smallest, "component").select("same", "component_id"), "minhash-components")
    return marked.join(labels, "same", "left").select(
        F.col("_key").alias(key),
        "n_shingles",
        F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("_key")).alias("component_id"),
    )


def similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Size and component of every document, and whether it is the one of its component to keep."""
    groups = similar_groups(read_table(spark, tables_dir, "documents"))
    return groups.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
