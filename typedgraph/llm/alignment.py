"""Alignment of the token ids that two tokenizers give the same text.

The first tokenizer is a byte-level one of the tokenizers library, the second a
SentencePiece model.  Both see a text with one space in front.  Each token
covers a range of bytes.  For either tokenizer a dictionary leads from the
places where its tokens end to their positions; the places that both
dictionaries hold cut the two id lists into groups, and the two tokens that end
a group are linked, since their ranges end together.

Both tokenizers always cut a text before a single space between two other
characters.  So texts are cut there, and each distinct segment is aligned once
while a bounded table of the Python worker holds it.

Linked ids are counted over all texts.  Of two tokens that end together, one
ends with the other, so the two vocabularies alone bound the number of distinct
pairs (about 320,000 for vocabularies of 50,000 and 32,000), however many texts
there are.  That is why the counts may go to every task.
"""

from __future__ import annotations

import hashlib
import os
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from typedgraph.llm.texts import cut_at_single_spaces, map_texts, read_table, slices, spans, whole_text

#: Characters of distinct segments kept per worker before its table starts anew.
KEPT_CHARACTERS = 4_000_000
#: Characters of new segments encoded in a row.
JOINED_CHARACTERS = 4_000
MARK = "▁"


def byte_of_character() -> dict[str, int]:
    """The characters that stand for bytes in byte-level vocabularies.

    Printable bytes stand for themselves; the others, in order, for the characters from 256 on.
    """
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def common_ends(first: np.ndarray, second: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many tokens of each list precede every place where tokens of both end, in order.

    ``first`` and ``second`` hold the places where the tokens of the two lists end, in bytes.
    """
    ends = dict(zip(first.tolist(), range(1, len(first) + 1), strict=True))
    others = dict(zip(second.tolist(), range(1, len(second) + 1), strict=True))
    common = sorted(ends.keys() & others.keys())
    return tuple(np.fromiter(map(t.__getitem__, common), np.int64, len(common)) for t in (ends, others))


class TextAligner:
    """Aligns texts segment by segment; see the module's description.

    The table of known segments keeps, for each, the numbers of tokens, tokens
    and links, its groups as text, and its links, each with the first id in the
    high half of a number.
    """

    def __init__(self, definition: str, model: bytes):
        self.first = Tokenizer.from_str(definition)
        # Strings of special tokens inside a text are ordinary text.
        self.first.encode_special_tokens = True
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model)
        table = byte_of_character()
        self.first_bytes = [b""] * self.first.get_vocab_size()
        for token, i in self.first.get_vocab().items():
            self.first_bytes[i] = bytes([table[c] for c in token]) if all(c in table for c in token) else token.encode()
        pieces = [self.second.id_to_piece(i) for i in range(self.second.vocab_size())]
        self.second_bytes = [
            bytes([int(p[3:5], 16)]) if self.second.is_byte(i) else p.replace(MARK, " ").encode()
            for i, p in enumerate(pieces)
        ]
        self.first_sizes, self.second_sizes = (
            np.array([len(b) for b in t], dtype=np.int64) for t in (self.first_bytes, self.second_bytes)
        )
        # Each id as text, before another id of its list, before the other list, and before the next group.
        ids = range(max(len(self.first_bytes), len(self.second_bytes)))
        self.written = [f"{i}{mark}" for i in ids for mark in ",|;"]
        self.forget()

    def forget(self) -> None:
        self.place: dict[str, int] = {}
        self.broken: set[str] = set()
        self.held = 0
        self.groups: list[str] = []
        self.sizes = np.empty((0, 3), dtype=np.int64)
        self.starts = np.empty(0, dtype=np.int64)
        self.links = np.empty(0, dtype=np.int64)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]] | None]:
        """Both id lists of each text; None if one of them doesn't give back a space and the text."""
        firsts = self.first.encode_batch_fast([" " + t for t in texts], add_special_tokens=False)
        seconds = self.second.encode(texts, num_threads=1)
        out: list[tuple[list[int], list[int]] | None] = []
        for text, found, second in zip(texts, firsts, seconds, strict=True):
            first, whole = found.ids, b" " + text.encode()
            same = (
                b"".join(map(self.first_bytes.__getitem__, first)) == whole
                and b"".join(map(self.second_bytes.__getitem__, second)) == whole
            )
            out.append((first, second) if same else None)
        return out

    def known(self, texts: list[str]) -> list[np.ndarray | None]:
        """The places of each text's segments in the table; None for a text without tokens."""
        if self.held > KEPT_CHARACTERS:
            self.forget()
        split = [s if t else None for t, s in zip(texts, cut_at_single_spaces(texts), strict=True)]
        new = list(set().union(*[s for s in split if s]).difference(self.place, self.broken))
        self.held += sum(map(len, new))
        self._learn(new)
        return [
            np.fromiter(map(self.place.__getitem__, s), np.int64, len(s)) if s and self.broken.isdisjoint(s) else None
            for s in split
        ]

    def _learn(self, segments: list[str]) -> None:
        """Encode new segments, many in a row where each begins and ends with a character that is no white space."""
        joined: list[list[str]] = []
        room = 0
        for segment in segments:
            if MARK in segment or segment[0].isspace() or segment[-1].isspace():
                joined.append([segment])
                room = 0
                continue
            if room <= 0:
                joined.append([])
                room = JOINED_CHARACTERS
            joined[-1].append(segment)
            room -= len(segment)
        found = self.encode([" ".join(s) for s in joined])
        # What fails as a whole is tried segment by segment.
        single = [[s] for run, ids in zip(joined, found, strict=True) if ids is None and len(run) > 1 for s in run]
        found += self.encode([s for s, in single])
        joined += single
        self.broken.update(run[0] for run, ids in zip(joined, found, strict=True) if ids is None and len(run) == 1)
        good = [(run, ids) for run, ids in zip(joined, found, strict=True) if ids is not None]
        if good:
            self._add([s for run, _ in good for s in run], *([i for _, ids in good for i in ids[side]] for side in (0, 1)))

    def _add(self, segments: list[str], first_ids: list[int], second_ids: list[int]) -> None:
        """Align the ids of segments in a row, and cut the result at their ends."""
        first, second = np.array(first_ids, dtype=np.int64), np.array(second_ids, dtype=np.int64)
        first_ends, second_ends = np.cumsum(self.first_sizes[first]), np.cumsum(self.second_sizes[second])
        a, b = common_ends(first_ends, second_ends)
        ends = np.cumsum([len(s.encode()) + 1 for s in segments])
        groups = np.searchsorted(first_ends[a - 1], ends) + 1
        if (first_ends[a[groups - 1] - 1] != ends).any():
            raise ValueError("a tokenizer doesn't cut before a single space")
        # Every group lists its ids of the first tokenizer, then those of the second.
        a_sizes, b_sizes = np.diff(a, prepend=0), np.diff(b, prepend=0)
        text = np.empty(len(first) + len(second), dtype=np.int64)
        text[np.arange(len(first)) + np.repeat(b - b_sizes, a_sizes)] = 3 * first
        text[np.arange(len(second)) + np.repeat(a, b_sizes)] = 3 * second
        text[a + b - b_sizes - 1] += 1
        text[a + b - 1] += 2
        words = list(map(self.written.__getitem__, text.tolist()))
        cuts = [0, *(a + b)[groups - 1].tolist()]
        self.place.update(zip(segments, range(len(self.groups), len(self.groups) + len(segments)), strict=True))
        self.groups += ["".join(words[i:j]) for i, j in zip(cuts, cuts[1:], strict=False)]
        sizes = np.column_stack([np.diff(x, prepend=0) for x in (a[groups - 1], b[groups - 1], groups)])
        self.sizes = np.concatenate([self.sizes, sizes])
        self.starts = np.concatenate([self.starts, len(self.links) + groups - sizes[:, 2]])
        self.links = np.concatenate([self.links, first[a - 1] << 32 | second[b - 1]])

    def links_of(self, places: np.ndarray) -> np.ndarray:
        """The links of some segments in a row."""
        return self.links[spans(self.starts[places], self.sizes[places, 2])]

    def count_links(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Distinct linked pairs of the texts and how often each occurs."""
        found = [p for p in self.known(texts) if p is not None]
        if not found:
            return np.empty(0, dtype=np.int64), np.empty(0, dtype=np.int64)
        places, uses = np.unique(np.concatenate(found), return_counts=True)
        pairs, at = np.unique(self.links_of(places), return_inverse=True)
        return pairs, np.bincount(at, np.repeat(uses, self.sizes[places, 2]), len(pairs)).astype(np.int64)


@lru_cache(maxsize=1)
def aligner(definition: str, model: bytes) -> TextAligner:
    """One aligner per pair of tokenizers and Python process."""
    return TextAligner(definition, model)


@dataclass(frozen=True)
class Tokenizers:
    """The definition of a byte-level tokenizer and a serialized SentencePiece model."""

    definition: str
    model: bytes

    @classmethod
    def read(cls, byte_level_path: str, model_path: str) -> Tokenizers:
        with open(byte_level_path, encoding="utf-8") as f, open(model_path, "rb") as m:
            return cls(f.read(), m.read())

    def aligner(self) -> TextAligner:
        return aligner(self.definition, self.model)


def linked_ids(df: DataFrame, tokenizers: Tokenizers, text: str = "text") -> DataFrame:
    """``first_id, second_id, links``: how often each two ids are linked in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, totals = tokenizers.aligner(), Counter()
        for batch in batches:
            for part in slices(batch):
                pairs, times = code.count_links(part.column(0).to_pylist())
                for pair, n in zip(pairs.tolist(), times.tolist(), strict=True):
                    totals[pair] += n
        pairs = np.fromiter(totals, np.int64, len(totals))
        columns = [pairs >> 32, pairs & 0xFFFFFFFF, np.fromiter(totals.values(), np.int64, len(totals))]
        yield pa.RecordBatch.from_arrays(list(map(pa.array, columns)), names=["first_id", "second_id", "links"])

    counts = df.select(whole_text(text).alias("text")).mapInArrow(run, "first_id bigint, second_id bigint, links bigint")
    return counts.groupBy("first_id", "second_id").agg(F.sum("links").alias("links"))


def align_texts(df: DataFrame, tokenizers: Tokenizers, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``groups``, an array of the ids of both tokenizers between common ends.

    It is empty for a null or empty text, and for one whose tokens don't give
    it back, such as one that holds SentencePiece's mark for a space.
    """

    def groups(code: TextAligner, first: list[int], second: list[int]) -> list[dict[str, list[int]]]:
        ends = [np.cumsum(sizes[ids]) for sizes, ids in ((code.first_sizes, first), (code.second_sizes, second))]
        cuts = [(0, 0), *zip(*(c.tolist() for c in common_ends(*ends)), strict=True)]
        return [{"first": first[a:c], "second": second[b:d]} for (a, b), (c, d) in zip(cuts, cuts[1:], strict=False)]

    def add(texts: list[str]) -> dict[str, list]:
        code = tokenizers.aligner()
        found = zip(texts, code.encode(texts), strict=True)
        return {"groups": [groups(code, *ids) if text and ids else [] for text, ids in found]}

    return map_texts(df, text, add, "groups array<struct<first: array<int>, second: array<int>>>", keep)


def alignment_digests(
    df: DataFrame, tokenizers: Tokenizers, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add the numbers of tokens, groups and links of each text, and how its links rank among those of all texts.

    ``n_a`` and ``n_b`` count tokens of the two tokenizers; ``n_best`` the
    links whose pair is the most frequent one of its second id (ties
    included); ``count_sum`` adds up the corpus-wide counts of all links.
    ``groups_sha256`` digests the ids as ``a1,a2|b1;a3|b2``.  A text without
    tokens (see ``align_texts``) has zeros and an empty digest.
    """
    # One row per pair of ids; the vocabularies bound their number.
    first, second, links = (c.to_numpy() for c in linked_ids(df, tokenizers, text).toArrow().columns)
    pairs = (first << 32) | second
    highest = np.zeros(int(second.max(initial=0)) + 1, dtype=np.int64)
    np.maximum.at(highest, second, links)
    order = np.argsort(pairs)
    pairs, links, best = pairs[order], links[order], (links == highest[second])[order]

    def add(texts: list[str]) -> dict[str, list]:
        code = tokenizers.aligner()
        found = code.known(texts)
        used = np.unique(np.concatenate([np.empty(0, dtype=np.int64), *[p for p in found if p is not None]]))
        at = np.searchsorted(pairs, code.links_of(used))
        owner = np.repeat(used, code.sizes[used, 2])
        # Of each segment: tokens, tokens, links, best links, and the sum of counts.
        facts = np.column_stack([code.sizes, np.zeros((len(code.sizes), 2), dtype=np.int64)])
        np.add.at(facts[:, 3], owner, best[at])
        np.add.at(facts[:, 4], owner, links[at])
        totals, digests = np.zeros((len(texts), 5), dtype=np.int64), [""] * len(texts)
        for i, places in enumerate(found):
            if places is not None:
                totals[i] = facts[places].sum(axis=0)
                # The last group has none after it.
                written = "".join(map(code.groups.__getitem__, places.tolist()))[:-1]
                digests[i] = hashlib.sha256(written.encode()).hexdigest()
        n_a, n_b, n_groups, n_best, count_sum = (pa.array(c) for c in totals.T.copy())
        return {
            "n_a": n_a,
            "n_b": n_b,
            "n_groups": n_groups,
            "n_links": n_groups,
            "n_best": n_best,
            "count_sum": count_sum,
            "groups_sha256": digests,
        }

    fields = "n_a bigint, n_b bigint, n_groups bigint, n_links bigint, n_best bigint, count_sum bigint, groups_sha256 string"
    return map_texts(df, text, add, fields, keep)


def aligned_documents(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Align two public vocabularies (50,000 byte-level tokens, 32,000 pieces) over all whole documents."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    tokenizers = Tokenizers.read(os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
    return alignment_digests(read_table(spark, tables_dir, "documents"), tokenizers, keep=["doc_id"])
