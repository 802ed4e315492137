"""A language model of words by context-tree weighting over the bytes of texts.

A text is a run of words and one end.  It is coded byte by byte, each word with
a space behind it; the context of a byte is the five bytes before it, which
reach into earlier words.  Each byte is eight binary decisions.  Every node (a
context and the bits decided so far) has a Krichevsky-Trofimov estimate, and the
weight of stopping at a context, against going deeper, follows from how well
each would have coded the training texts: ``P = (KT + product of P of the longer
contexts) / 2``.  The prediction mixes the estimates of all depths by these
weights; contexts not seen in training leave the prediction to the longest one
seen.

The tree is spread over tasks by the two nearest context bytes.  Only its top,
contexts of at most one byte (65,535 nodes or fewer), comes to the driver.
Texts are read once: each slice of a table becomes one row with its distinct
words and its texts as word numbers.  Words and bytes in their contexts are
counted, and looked up again, once per slice.  They are dealt to groups by their
hash and travel packed, one row per slice and group.
"""

from __future__ import annotations

import math
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from typedgraph.llm.texts import hash_fold, read_table, slices, spans, whole_text
from typedgraph.storage import materialize, release

#: Context bytes.  One more triples the contexts of natural text, and with them what is shuffled.
DEPTH = 5
END = b"\n"
SLICE_BYTES = 48 << 20
#: Bytes whose contexts are held at a time.
BLOCK_BYTES = 1 << 20
#: Bytes in distinct contexts per group of contexts built together.
KEYS_PER_GROUP = 200_000
#: Text per group of words, or of bytes in their contexts, whose counts are added up together.
GROUP_BYTES = 8 << 20


def byte_keys(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """One number per byte of texts that begin at ``starts``.

    The number holds the bytes before it in its text (nearest on top, zeros
    before the text) and the byte itself below.
    """
    keys = data.astype(np.uint64)
    for back in range(1, DEPTH + 1):
        before = np.zeros_like(data)
        before[back:] = data[: max(len(data) - back, 0)]
        first = (starts[:, None] + np.arange(back)).ravel()
        before[first[first < len(data)]] = 0
        keys |= before.astype(np.uint64) << np.uint64(64 - 8 * back)
    return keys


def _log_gamma_table(shift: float, size: int = 4096) -> np.ndarray:
    return math.lgamma(shift) + np.append(0.0, np.cumsum(np.log(np.arange(size - 1) + shift)))


_TABLES = {shift: _log_gamma_table(shift) for shift in (0.5, 1.0)}


def _log_gamma(n: np.ndarray, shift: float) -> np.ndarray:
    """The log of gamma(n + shift) for whole n: small ones from a table, others by Stirling's series."""
    table = _TABLES[shift]
    found = table[np.minimum(n, len(table) - 1)]
    large = np.flatnonzero(n >= len(table))
    x = n[large] + shift
    found[large] = (x - 0.5) * np.log(x) - x + 0.5 * math.log(2 * math.pi) + 1 / (12 * x)
    return found


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Log-probability of any sequence with so many zeros and ones under the KT estimator."""
    return _log_gamma(zeros, 0.5) + _log_gamma(ones, 0.5) - _log_gamma(zeros + ones, 1.0) - math.log(math.pi)


class Level:
    """Nodes of one depth and number of decided bits.

    ``block`` is the log of P, and ``stop`` the weight of the node's own
    estimate against those of longer contexts.  ``mix_below`` turns them into
    chances of a one, from the shorter contexts on: ``chance`` if no longer
    context was seen, else ``mixed`` plus ``rest`` times what those say.
    """

    def __init__(self, ids: np.ndarray, zeros: np.ndarray, ones: np.ndarray, below: np.ndarray | None):
        self.ids, self.zeros, self.ones = ids, zeros, ones
        own = log_kt(zeros, ones)
        self.block = own if below is None else np.logaddexp(own, below) - math.log(2)
        self.stop = np.ones(len(ids)) if below is None else 0.5 * np.exp(own - self.block)

    def mix_below(self, shorter: Level | None, parent: np.ndarray | None) -> None:
        n = self.zeros + self.ones
        own = (self.ones + 0.5) / (n + 1)
        if shorter is None:
            chance, mixed, rest = 0.5, 0.0, 1.0
        else:
            chance, mixed, rest = shorter.chance[parent], shorter.mixed[parent], shorter.rest[parent]
        self.chance = np.where(n > 0, mixed + rest * own, chance)
        self.mixed = mixed + rest * self.stop * own
        self.rest = rest * (1 - self.stop)


def _parent(ids: np.ndarray, depth: int, bit: int) -> np.ndarray:
    """Ids of the nodes one byte of context nearer, from nodes of this depth."""
    return ids & ~(np.uint64(255) << np.uint64(64 - 8 * depth - 8 + bit))


def _runs(ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of a sorted array, and which of them each element is."""
    new = np.append(True, ordered[1:] != ordered[:-1])
    return ordered[new], np.cumsum(new) - 1


def _sums(at: np.ndarray, values: np.ndarray, size: int) -> np.ndarray:
    return np.bincount(at, values, size).astype(np.int64)


def build(keys: np.ndarray, counts: np.ndarray, lowest: int) -> dict[tuple[int, int], Level]:
    """All levels from the full depth down to ``lowest``, by depth and number of decided bits; ``keys`` are sorted."""
    levels: dict[tuple[int, int], Level] = {}
    for depth in range(DEPTH, lowest - 1, -1):
        if depth < DEPTH:
            cleared = keys & ~(np.uint64(255) << np.uint64(64 - 8 * (depth + 1)))
            order = np.argsort(cleared, kind="stable")
            keys, place = _runs(cleared[order])
            counts = _sums(place, counts[order], len(keys))
        for bit in range(8):
            ids, place = _runs(keys >> np.uint64(8 - bit))
            ones = _sums(place, counts * ((keys >> np.uint64(7 - bit)) & np.uint64(1)).astype(np.int64), len(ids))
            zeros = _sums(place, counts, len(ids)) - ones
            below = None
            if depth < DEPTH:
                deeper = levels[depth + 1, bit]
                deeper.parent = np.searchsorted(ids, _parent(deeper.ids, depth + 1, bit))
                below = np.bincount(deeper.parent, deeper.block, len(ids))
            levels[depth, bit] = Level(ids, zeros, ones, below)
    return levels


def log10_bytes(keys: np.ndarray, levels: dict[tuple[int, int], Level], top: dict[int, Level] | None = None) -> np.ndarray:
    """The log10-probability of the byte of each of the sorted ``keys`` that the levels were built from.

    ``top`` has the mixed levels above the lowest one, if that is not the root.
    """
    lowest = min(depth for depth, _ in levels)
    total = np.zeros(len(keys))
    for bit in range(8):
        shorter = top[bit] if top else None
        for depth in range(lowest, DEPTH + 1):
            level = levels[depth, bit]
            if depth > lowest:
                parent = level.parent
            else:
                parent = np.searchsorted(shorter.ids, _parent(level.ids, depth, bit)) if shorter else None
            level.mix_below(shorter, parent)
            shorter = level
        chance = shorter.chance[_runs(keys >> np.uint64(8 - bit))[1]]
        total += np.log10(np.where((keys >> np.uint64(7 - bit)) & np.uint64(1) == 1, chance, 1 - chance))
    return total


def _top(rows: pa.Table) -> dict[int, Level]:
    """The mixed levels of depth 1, from the sums over the longer contexts of each of their nodes."""
    levels = {}
    bits = rows["bit"].to_numpy()
    for bit in range(8):
        own = np.flatnonzero(bits == bit)
        ids = rows["node"].to_numpy()[own].view(np.uint64)
        order = np.argsort(ids)
        ids = ids[order]
        zeros, ones, below = (rows[c].to_numpy()[own][order] for c in ("zeros", "ones", "block"))
        level = Level(ids, zeros, ones, below)
        root, at = np.unique(_parent(ids, 1, bit), return_inverse=True)
        first = Level(root, _sums(at, zeros, len(root)), _sums(at, ones, len(root)), np.bincount(at, level.block, len(root)))
        first.mix_below(None, None)
        level.mix_below(first, at)
        levels[bit] = level
    return levels


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(values.view(np.int64))


def _group_of(keys: np.ndarray, groups: int) -> np.ndarray:
    """The group, out of so many, that adds up the counts of each byte key."""
    mixed = (keys ^ (keys >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed >> np.uint64(32)) % np.uint64(groups)).astype(np.int64)


def _cut(values: np.ndarray, sizes: np.ndarray) -> list[np.ndarray]:
    """The next ``size`` values for each of the sizes."""
    return np.split(values, np.cumsum(sizes)[:-1]) if len(sizes) else []


def _packed(values: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """One binary value for each of the sizes, which holds so many of the numbers."""
    return pa.array([part.tobytes() for part in _cut(values, sizes)], pa.binary())


def _unpacked(column: pa.ChunkedArray, kind: str) -> np.ndarray:
    """The numbers of all binary values of a column in a row."""
    return np.frombuffer(b"".join(column.to_pylist()), dtype=kind)


def byte_chances(counted: DataFrame, groups: int, dealt: int) -> DataFrame:
    """``group, key, chance`` (log10) for every ``key, n``: a byte in its context and how often training holds it.

    All contexts with the same two nearest bytes are built in one of ``groups``
    groups.  The ``group`` returned is the one, out of ``dealt``, that counted the key.
    """
    near = F.pmod(F.xxhash64(F.shiftrightunsigned("key", 48)), F.lit(groups))
    grouped = counted.withColumn("near", near)

    def arrays(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        keys, counts = table["key"].to_numpy().view(np.uint64), table["n"].to_numpy()
        order = np.argsort(keys)
        return keys[order], counts[order]

    def summarise(table: pa.Table) -> pa.Table:
        levels = build(*arrays(table), 2)
        parts = []
        for bit in range(8):
            level = levels[2, bit]
            nodes, at = np.unique(_parent(level.ids, 2, bit), return_inverse=True)
            sums = [_sums(at, x, len(nodes)) for x in (level.zeros, level.ones)]
            block = np.bincount(at, level.block, len(nodes))
            columns = [np.full(len(nodes), bit), _signed(nodes), *sums, block]
            parts.append(pa.table(columns, names=["bit", "node", "zeros", "ones", "block"]))
        return pa.concat_tables(parts)

    subtrees = grouped.groupBy("near").applyInArrow(summarise, "bit bigint, node bigint, zeros bigint, ones bigint, block double")
    sums = [F.sum(c).alias(c) for c in ("zeros", "ones", "block")]
    top = _top(subtrees.groupBy("bit", "node").agg(*sums).toArrow())

    def predict(table: pa.Table) -> pa.Table:
        keys, counts = arrays(table)
        chances = log10_bytes(keys, build(keys, counts, 2), top)
        return pa.table({"group": _group_of(keys, dealt), "key": _signed(keys), "chance": chances})

    return grouped.groupBy("near").applyInArrow(predict, "group bigint, key bigint, chance double")


def read_slice(row: pa.RecordBatch | pa.Table) -> dict:
    """The columns of one slice; its many words and their counts stay Arrow arrays."""
    # Workers keep what Arrow used for earlier slices until it is asked to give that back.
    pa.default_memory_pool().release_unused()
    found = {name: row.column(i)[0] for i, name in enumerate(row.schema.names)}
    return {name: value.values if name in ("words", "times") else value.as_py() for name, value in found.items()}


def blocks(row: dict) -> Iterator[tuple[np.ndarray, np.ndarray, int, np.ndarray]]:
    """The texts of a slice, about a megabyte at a time, so that little of it is spelled out at once.

    Yields the distinct byte keys, which of them each byte has, the number of
    the first text, and where it and the following ones start among the bytes.
    """
    kind = pa.large_binary()
    words, space, nothing = row["words"].cast(kind), pa.scalar(b" ", kind), pa.scalar(b"", kind)
    behind = pc.if_else(pc.equal(words, pa.scalar(END, kind)), nothing, space)
    _, places, letters = pc.binary_join_element_wise(words, behind, nothing).buffers()
    place, letters = np.frombuffer(places, dtype=np.int64)[: len(words) + 1], np.frombuffer(letters, dtype=np.uint8)
    size = np.diff(place).astype(np.int32)
    tokens, ends = np.frombuffer(row["tokens"], dtype="<u4"), np.cumsum(row["lengths"])
    reach = np.zeros(len(tokens) + 1, dtype=np.int64)
    np.cumsum(size[tokens], out=reach[1:])
    earlier, first = letters[:0], 0
    while first < len(tokens):
        last = max(first + 1, int(np.searchsorted(reach, reach[first] + BLOCK_BYTES, "right")) - 1)
        own = tokens[first:last]
        data = np.concatenate([earlier, letters[spans(place[own], size[own])]])
        text, after = np.searchsorted(ends, [first, last - 1], "right")
        starts = reach[np.append(0, ends)[text : after + 1]] - reach[first]
        begun = starts + len(earlier)
        keys = byte_keys(data, begun[begun >= 0])[len(earlier) :]
        found = pa.array(keys.view(np.int64)).dictionary_encode()
        yield found.dictionary.to_numpy().view(np.uint64), found.indices.to_numpy(), int(text), np.maximum(starts, 0)
        earlier, first = data[-DEPTH:], last


def count_bytes(row: dict) -> tuple[np.ndarray, np.ndarray]:
    """The distinct byte keys of a slice, sorted, and how often its training texts hold each."""
    trained = ~np.array(row["held_out"], dtype=bool)
    keys, counts = [np.empty(0, dtype=np.uint64)], [np.empty(0, dtype=np.int64)]

    def add_up() -> None:
        found, at = np.unique(np.concatenate(keys), return_inverse=True)
        counts[:] = [_sums(at, np.concatenate(counts), len(found))]
        keys[:] = [found]

    for distinct, at, text, starts in blocks(row):
        learn = np.repeat(trained[text : text + len(starts)], np.diff(starts, append=len(at)))
        keys.append(distinct)
        counts.append(np.bincount(at[learn], minlength=len(distinct)))
        # Added up whenever the new keys outnumber the sums, so that few repeated keys are held.
        if sum(map(len, keys[1:])) > len(keys[0]):
            add_up()
    add_up()
    return keys[0], counts[0]


def sum_bytes(row: dict, keys: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """The sum over each text of a slice of the chances of its bytes, given by sorted ``keys``."""
    total = np.zeros(len(row["lengths"]))
    for distinct, at, text, starts in blocks(row):
        total[text : text + len(starts)] += np.add.reduceat(chances[np.searchsorted(keys, distinct)][at], starts)
    return total


def word_totals(indexed: DataFrame, groups: int) -> DataFrame:
    """``part, keys, values``: the numbers of a slice's words, and how often training holds each in all slices.

    ``total`` and ``distinct`` add up to the tokens and the words of training.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = read_slice(batch.slice(i, 1))
                words, times = row["words"], row["times"].to_numpy()
                group = np.fromiter(map(zlib.crc32, words.to_pylist()), np.int64, len(words)) % groups
                order = np.argsort(group, kind="stable")
                found, sizes = np.unique(group, return_counts=True)
                offsets = pa.array(np.append(0, np.cumsum(sizes)), pa.int32())
                arrays = [
                    pa.array(np.full(len(found), row["part"])),
                    pa.array(found),
                    _packed(order.astype("<u4"), sizes),
                    pa.ListArray.from_arrays(offsets, words.take(pa.array(order))),
                    _packed(times[order], sizes),
                ]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "group", "keys", "words", "times"])

    def add_up(table: pa.Table) -> pa.Table:
        words = table["words"].combine_chunks()
        coded = words.flatten().dictionary_encode()
        at = coded.indices.to_numpy()
        n = _sums(at, _unpacked(table["times"], "<i8"), len(coded.dictionary))
        first = np.arange(len(table)) == 0
        return pa.table(
            {
                "part": table["part"],
                "keys": table["keys"],
                "values": _packed(n[at], pc.list_value_length(words).to_numpy()),
                "total": first * n.sum(),
                "distinct": first * np.count_nonzero(n),
            }
        )

    dealt = indexed.select("part", "words", "times").mapInArrow(
        deal, "part bigint, group bigint, keys binary, words array<binary>, times binary"
    )
    return dealt.groupBy("group").applyInArrow(add_up, "part bigint, keys binary, values binary, total bigint, distinct bigint")


def score_bytes(indexed: DataFrame, groups: int) -> DataFrame:
    """``part, keys, values``: the distinct byte keys of a slice and their chances (log10), given the counts of all."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = read_slice(batch.slice(i, 1))
                keys, counts = count_bytes(row)
                group = _group_of(keys, groups)
                order = np.argsort(group, kind="stable")
                found, sizes = np.unique(group, return_counts=True)
                part = pa.array(np.full(len(found), row["part"]))
                arrays = [part, pa.array(found), _packed(keys[order], sizes), _packed(counts[order], sizes)]
                yield pa.RecordBatch.from_arrays(arrays, names=["part", "group", "keys", "counts"])

    def add_up(table: pa.Table) -> pa.Table:
        keys, at = np.unique(_unpacked(table["keys"], "<u8"), return_inverse=True)
        return pa.table({"key": _signed(keys), "n": _sums(at, _unpacked(table["counts"], "<i8"), len(keys))})

    def look_up(slices: pa.Table, chances: pa.Table) -> pa.Table:
        known = chances["key"].to_numpy().view(np.uint64)
        order = np.argsort(known)
        at = np.searchsorted(known[order], _unpacked(slices["keys"], "<u8"))
        sizes = pc.binary_length(slices["keys"]).to_numpy() // 8
        values = _packed(chances["chance"].to_numpy()[order][at], sizes)
        return pa.table({"part": slices["part"], "keys": slices["keys"], "values": values})

    texts = indexed.select("part", "words", "tokens", "lengths", "held_out")
    used = materialize(texts.mapInArrow(count, "part bigint, group bigint, keys binary, counts binary"), "slice-bytes", "zstd")
    counted = materialize(used.groupBy("group").applyInArrow(add_up, "key bigint, n bigint"), "byte-counts")
    chances = materialize(byte_chances(counted, 1 + counted.count() // KEYS_PER_GROUP, groups), "byte-chances")
    release(counted)
    slices_of_group = used.select("part", "group", "keys").groupBy("group")
    return slices_of_group.cogroup(chances.groupBy("group")).applyInArrow(look_up, "part bigint, keys binary, values binary")


def score_texts(df: DataFrame, train: Column, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Score every text with a model learned from the rows where ``train`` is true.

    Returns ``key``, ``held_out`` (not trained on), ``n_tokens``, ``n_known``
    (tokens that occur in training), ``train_tokens``, ``base_score`` (log10
    under add-one word frequencies), ``score`` (log10 under the context trees)
    and ``bits_per_byte``.  Words are cut at ASCII white space, A to Z in lower
    case.  A null or empty text is an end alone.  Repeated rows each count.
    """
    kind = df.schema[key].dataType.simpleString()

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in slices(batch, SLICE_BYTES):
                numbers: defaultdict[bytes, int] = defaultdict()
                numbers.default_factory = numbers.__len__
                end, number = numbers[END], numbers.__getitem__
                sizes, texts = [], []
                for body in rows.column(2).to_pylist():
                    data = body.encode()
                    sizes.append(len(data))
                    texts.append(np.array([*map(number, data.lower().split()), end], dtype="<u4"))
                lengths = np.array([len(t) for t in texts])
                tokens = np.concatenate(texts)
                trained = np.repeat(~np.array(rows.column(1).to_pylist(), dtype=bool), lengths)
                row = {
                    "part": part,
                    "keys": rows.column(0).to_pylist(),
                    "held_out": rows.column(1).to_pylist(),
                    "sizes": sizes,
                    "lengths": lengths,
                    "tokens": tokens.tobytes(),
                    "words": list(numbers),
                    "times": _sums(tokens, trained, len(numbers)),
                }
                types = [pa.int64(), pa.list_(rows.column(0).type), pa.list_(pa.bool_()), *[pa.list_(pa.int64())] * 2]
                types += [pa.binary(), pa.list_(pa.binary()), pa.list_(pa.int64())]
                arrays = [pa.array([value], type=t) for value, t in zip(row.values(), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, names=list(row))
                part += 1

    rows = df.select(F.col(key).alias("key"), (~F.coalesce(train, F.lit(False))).alias("held_out"), whole_text(text).alias("body"))
    indexed = materialize(
        rows.mapInArrow(
            index,
            f"part bigint, keys array<{kind}>, held_out array<boolean>, sizes array<bigint>, lengths array<bigint>, "
            "tokens binary, words array<binary>, times array<bigint>",
        ),
        "indexed-texts",
        "zstd",
    )
    size = indexed.select(F.explode("sizes").alias("size")).agg(F.coalesce(F.sum("size"), F.lit(0))).first()[0]
    groups = 1 + size // GROUP_BYTES
    words = materialize(word_totals(indexed, groups), "word-totals", "zstd")
    total, distinct = words.agg(*[F.coalesce(F.sum(c), F.lit(0)) for c in ("total", "distinct")]).first()

    def add(texts: pa.Table, found: pa.Table) -> pa.Table:
        row = read_slice(texts)
        of_words, of_bytes = found.filter(found["of_word"]), found.filter(pc.invert(found["of_word"]))
        n = np.zeros(len(row["words"]), dtype=np.int64)
        n[_unpacked(of_words["keys"], "<u4")] = _unpacked(of_words["values"], "<i8")
        coded = _unpacked(of_bytes["keys"], "<u8")
        order = np.argsort(coded)
        score = sum_bytes(row, coded[order], _unpacked(of_bytes["values"], "<f8")[order])
        lengths, tokens = np.array(row["lengths"]), np.frombuffer(row["tokens"], dtype="<u4")
        starts = np.cumsum(lengths) - lengths
        base = np.log10((n + 1) / (total + distinct + 1))
        return pa.table(
            {
                key: pa.array(row["keys"], texts["keys"].type.value_type),
                "held_out": row["held_out"],
                "n_tokens": lengths,
                "n_known": np.add.reduceat((n > 0)[tokens], starts, dtype=np.int64),
                "train_tokens": pa.array([total] * len(lengths), pa.int64()),
                "base_score": np.add.reduceat(base[tokens], starts),
                "score": score,
                "bits_per_byte": -score * math.log2(10) / (np.array(row["sizes"]) + 1),
            }
        )

    # Counts of words by their numbers, and chances of bytes by their keys.
    found = words.select("part", "keys", "values", F.lit(True).alias("of_word"))
    found = found.union(score_bytes(indexed, groups).select("part", "keys", "values", F.lit(False)))
    schema = (
        f"`{key}` {kind}, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, "
        "base_score double, score double, bits_per_byte double"
    )
    return indexed.drop("times").groupBy("part").cogroup(found.groupBy("part")).applyInArrow(add, schema)


def score_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score all documents; one seventh of them, ``held_out``, is never learned from."""
    return score_texts(read_table(spark, tables_dir, "documents"), hash_fold("doc_id", 7) != 2)
