"""Token ids in flat binary files, with 64-bit offsets, for memory-mapped training readers.

A folder holds numbered parts in document order.  Part ``k`` has three files:

* ``ids-k.bin``: the token ids of its documents, one after the other, as
  little-endian unsigned integers of 16 bits (vocabularies up to 65,536) or 32;
* ``offsets-k.bin``: little-endian signed 64-bit positions in ``ids-k.bin``,
  counted in tokens: where each document starts, and at last where the part ends;
* ``keys-k.bin``: the document ids, signed 64-bit; a null id is the smallest value.

A part's base (the tokens of all parts before it) is a prefix sum over the
parts' token counts, so the position of a document in the whole collection is
base plus offset.  Documents are range-partitioned and sorted by id, and each
task writes one part: first under a name of its own, then renamed, so that
repeated or lost tasks leave no half-written part.
"""

from __future__ import annotations

import os
import re
import uuid
import zlib
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from typedgraph.llm.texts import cut_at_single_spaces, read_table, slices, whole_text
from typedgraph.storage import new_work_dir

NULL_KEY = np.iinfo(np.int64).min
LETTER, SIGN = "A-Za-zÀ-ÖØ-öø-ÿ", "!-/:-@\\[-`{-~\n"
PIECE_BREAK = re.compile(f"(?<=[{LETTER}])(?=[{SIGN}])|(?<=\\S\\n)(?=[{LETTER}])")
#: Characters of distinct segments kept per worker before its tables start anew.
KEPT_CHARACTERS = 10_000_000


class SegmentCoder:
    """Byte-level BPE through the tokenizers library, which sees each distinct piece of text once.

    The tokenizer cuts text before a single space, between a letter and a
    following mark, and between a single line break and a following letter,
    whatever stands around.  So the ids of a text are those of its segments (cut at
    spaces) in a row, and those of a segment are the ids of its pieces.  The
    packed ids of both are kept in tables of bounded size.  Texts that hold an
    added token, such as an end mark, go through the tokenizer whole.
    """

    def __init__(self, definition: str):
        self.library = Tokenizer.from_str(definition)
        self.added = [t.content for t in self.library.get_added_tokens_decoder().values()]
        self.code = "H" if self.library.get_vocab_size() <= 1 << 16 else "I"
        self.dtype = np.dtype(f"<u{array(self.code).itemsize}")
        self.forget()

    def forget(self) -> None:
        # The empty segment stands in for the first one of each text.
        self.segments: dict[str, bytes] = {"": b""}
        self.pieces: dict[str, bytes] = {}
        self.held = 0

    def pack(self, texts: list[str]) -> list[bytes]:
        """The ids of each text as packed unsigned integers."""
        if self.held > KEPT_CHARACTERS:
            self.forget()
        whole = {i: self._encode_whole(t) for i, t in enumerate(texts) if any(a in t for a in self.added)}
        if whole:
            others = iter(self._pack_split([t for i, t in enumerate(texts) if i not in whole]))
            return [whole[i] if i in whole else next(others) for i in range(len(texts))]
        return self._pack_split(texts)

    def _encode_whole(self, text: str) -> bytes:
        return array(self.code, self.library.encode(text, add_special_tokens=False).ids).tobytes()

    def _pack_split(self, texts: list[str]) -> list[bytes]:
        # Segments after the first of a text begin with the space before them.
        split = cut_at_single_spaces(texts)
        heads = self._encode([s[0] for s in split])
        for s in split:
            s[0] = ""
        new = list(set().union(*split).difference(self.segments))
        self.segments.update(zip(new, self._encode([" " + s for s in new]), strict=True))
        self.held += sum(map(len, new))
        ids = self.segments.__getitem__
        return [head + b"".join(map(ids, s)) for head, s in zip(heads, split, strict=True)]

    def _encode(self, segments: list[str]) -> list[bytes]:
        split = [PIECE_BREAK.split(s) for s in segments]
        new = list(set().union(*split).difference(self.pieces))
        found = self.library.encode_batch_fast(new, add_special_tokens=False)
        self.pieces.update((p, array(self.code, e.ids).tobytes()) for p, e in zip(new, found, strict=True))
        ids = self.pieces.__getitem__
        return [ids(s[0]) if len(s) == 1 else b"".join(map(ids, s)) for s in split]


@lru_cache(maxsize=2)
def coder(definition: str) -> SegmentCoder:
    """One coder per tokenizer and Python process."""
    return SegmentCoder(definition)


def _local(folder: str) -> str:
    """The folder as a path that tasks can open; memory-mapped files need a mounted file system."""
    path = re.sub(r"^file:/+", "/", folder)
    if "://" in path:
        raise ValueError(f"token files need a folder that every executor can open as a path, not {folder}")
    return path


def write_token_files(df: DataFrame, folder: str, definition: str, end_id: int, key: str = "doc_id", text: str = "text") -> list[dict]:
    """Encode every text, append ``end_id``, and write the parts; returns one entry per part, in order.

    ``folder`` must be one that all executors and readers share.  A null text
    counts as empty and holds the end id alone; rows with equal keys are all
    written, ordered by their texts.  An empty table gives no parts.
    """
    target = _local(folder)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, code, mine = TaskContext.get().partitionId(), coder(definition), uuid.uuid4().hex
        end = np.array([end_id], dtype=code.dtype).tobytes()
        names = [os.path.join(target, f"{kind}-{part:06d}.bin") for kind in ("ids", "offsets", "keys")]
        tokens = docs = 0
        os.makedirs(target, exist_ok=True)
        ids, offsets, keys = [open(f"{n}.{mine}", "wb") for n in names]
        with ids, offsets, keys:
            for batch in batches:
                for rows in slices(batch):
                    packed = [p + end for p in code.pack(rows.column(1).to_pylist())]
                    ends = tokens + np.cumsum([len(p) // code.dtype.itemsize for p in packed])
                    offsets.write(np.concatenate([[tokens], ends[:-1]]).astype("<i8").tobytes())
                    keys.write(rows.column(0).fill_null(int(NULL_KEY)).to_numpy().astype("<i8").tobytes())
                    ids.writelines(packed)
                    tokens, docs = int(ends[-1]), docs + rows.num_rows
            offsets.write(np.array([tokens], dtype="<i8").tobytes())
        for n in names:
            os.replace(f"{n}.{mine}", n)
        yield pa.RecordBatch.from_pydict({"part": [part], "docs": [docs], "tokens": [tokens]})

    # One row per part comes back.
    ordered = df.select(F.col(key).cast("bigint").alias("key"), whole_text(text).alias("text"))
    ordered = ordered.repartitionByRange("key").sortWithinPartitions("key", "text")
    parts = ordered.mapInArrow(run, "part bigint, docs bigint, tokens bigint").collect()
    base, found = 0, []
    for p in sorted(parts, key=lambda p: p.part):
        if p.docs:
            found.append({"part": p.part, "docs": p.docs, "tokens": p.tokens, "base": base})
            base += p.tokens
    return found


def read_token_files(spark: SparkSession, folder: str, parts: list[dict], dtype: str, key: str = "doc_id") -> DataFrame:
    """Map the files of the parts into memory and return each document's place, length and checksum.

    ``ids_crc32`` is the CRC-32 of the ids as little-endian 32-bit integers,
    whatever width the files have.  One task reads one part.
    """
    target = _local(folder)
    schema = f"`{key}` bigint, start bigint, n_tokens bigint, ids_crc32 bigint"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in [parts[i] for i in batch.column(0).to_pylist()]:
                ids, offsets, keys = (
                    np.memmap(os.path.join(target, f"{kind}-{part['part']:06d}.bin"), dtype=kind_type, mode="r")
                    for kind, kind_type in (("ids", dtype), ("offsets", "<i8"), ("keys", "<i8"))
                )
                sums = [zlib.crc32(ids[a:b].astype("<u4")) for a, b in zip(offsets[:-1], offsets[1:], strict=True)]
                found = np.asarray(keys)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, mask=found == NULL_KEY),
                        pa.array(offsets[:-1] + part["base"]),
                        pa.array(np.diff(offsets)),
                        pa.array(sums, type=pa.int64()),
                    ],
                    names=[key, "start", "n_tokens", "ids_crc32"],
                )

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(run, schema)


def token_file_documents(
    spark: SparkSession, tables_dir: str, tokenizer_path: str | None = None, folder: str | None = None, end_id: int = 0
) -> DataFrame:
    """Write all documents as token files (to a new folder of the checkpoint folder by default) and read them back."""
    with open(tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    folder = folder or new_work_dir(spark, "token-files")
    parts = write_token_files(read_table(spark, tables_dir, "documents"), folder, definition, end_id)
    return read_token_files(spark, folder, parts, coder(definition).dtype.str)
