"""SentencePiece encoding and decoding for merge-type (BPE) vocabularies.

Encoding follows the library: spaces become the mark U+2581, one mark is put
in front, and the symbols start as single characters.  An agenda holds the
adjacent pairs whose concatenation is a piece, ordered by score and then by
position; the best pair merges, and the pairs it forms with its neighbours
join the agenda.  Characters that are no piece fall back to byte pieces.

No piece of such a vocabulary has a mark after another character, so merges
never cross the start of a word.  Texts are therefore cut there, and the ids
of a word are kept in a table of bounded size within each Python worker.
Every word newly encoded is compared, per Arrow batch, with what the
sentencepiece library returns; a difference fails the job.
"""

from __future__ import annotations

import hashlib
import heapq
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

from typedgraph.llm.texts import map_texts, read_table

NO_MERGE = 1 << 30
MARK = "▁"
WORD = re.compile(f"{MARK}+[^{MARK}]*")
#: Words kept per worker, and the longest word kept; others are encoded each time they occur.
KEPT_WORDS, KEPT_LENGTH = 300_000, 40
#: Bytes of text coded at a time: as words and ids they take many times that.
SLICE_BYTES = 1 << 20


class PieceCodec:
    """Encodes and decodes with the vocabulary of a serialized model.

    A word is held without its first mark, so most texts split at their spaces.
    """

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        size = self.library.vocab_size()
        pieces = [self.library.id_to_piece(i) for i in range(size)]
        self.bytes = {i: int(pieces[i][3:5], 16) for i in range(size) if self.library.is_byte(i)}
        self.byte_ids = {value: i for i, value in self.bytes.items()}
        self.unknown, self.end = self.library.unk_id(), self.library.eos_id()
        special = {i for i in range(size) if self.library.is_control(i) or self.library.is_unknown(i)}
        self.ids = {p: i for i, p in enumerate(pieces) if i not in special and i not in self.bytes}
        self.scores = {p: self.library.get_score(i) for p, i in self.ids.items()}
        self.texts = ["" if i in special else p.replace(MARK, " ") for i, p in enumerate(pieces)]
        self.texts[self.unknown] = " ⁇ "
        if any(re.search(f"[^{MARK}]{MARK}", p) for p in self.ids):
            raise ValueError("the vocabulary has pieces that cross the start of a word")
        self._index_pairs(size)
        self.known: dict[str, str] = {}

    def _index_pairs(self, size: int) -> None:
        """Sorted table of the pairs of pieces that merge, and the order in which pieces are merged."""
        pairs = sorted(
            (self.ids[p[:i]] * size + self.ids[p[i:]], merged)
            for p, merged in self.ids.items()
            for i in range(1, len(p))
            if p[:i] in self.ids and p[i:] in self.ids
        )
        self.size = size
        self.pair_keys = np.array([k for k, _ in pairs] + [np.iinfo(np.int64).max], dtype=np.int64)
        self.pair_merged = np.array([m for _, m in pairs] + [-1], dtype=np.int64)
        levels = {score: rank for rank, score in enumerate(sorted(set(self.scores.values()), reverse=True))}
        self.rank = np.full(size + 1, NO_MERGE, dtype=np.int64)
        for piece, i in self.ids.items():
            self.rank[i] = levels[self.scores[piece]]
        # Characters that are no piece are held as -1 minus their code; they never merge.
        self.character = -1 - np.arange(0x110000, dtype=np.int64)
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.character[ord(piece)] = i

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word by merging the best adjacent pair of its agenda until no pair is a piece."""
        symbols: list[str | None] = [MARK, *word]
        before, after = list(range(-1, len(word))), [*range(1, len(word) + 1), -1]
        scores, agenda = self.scores, []

        def propose(left: int, right: int) -> None:
            merged = symbols[left] + symbols[right]
            if merged in scores:
                heapq.heappush(agenda, (-scores[merged], left, right, merged))

        for i in range(len(word)):
            propose(i, i + 1)
        while agenda:
            _, left, right, merged = heapq.heappop(agenda)
            if symbols[left] is None or symbols[right] is None or symbols[left] + symbols[right] != merged:
                continue  # one of the two has merged with another symbol since
            symbols[left], symbols[right] = merged, None
            after[left] = following = after[right]
            if following >= 0:
                before[following] = left
                propose(left, following)
            if before[left] >= 0:
                propose(before[left], left)
        ids: list[int] = []
        for symbol in symbols:
            if symbol is None:
                continue
            if symbol in self.ids:
                ids.append(self.ids[symbol])
            else:
                ids.extend(self._fallback(symbol))
        return ids

    def _fallback(self, character: str) -> list[int]:
        return [self.byte_ids[b] for b in character.encode()] if self.byte_ids else [self.unknown]

    def _merged(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The piece that each pair merges into, or -1."""
        keys = np.where((left >= 0) & (right >= 0), left * self.size + right, -1)
        at = np.searchsorted(self.pair_keys, keys)
        return np.where(self.pair_keys[at] == keys, self.pair_merged[at], -1)

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """``encode_word`` for many words: in each step every word merges the best pair of its own agenda."""
        short = [i for i, w in enumerate(words) if len(w) <= KEPT_LENGTH]
        out: list[list[int] | None] = [None] * len(words)
        if short:
            text = "".join([MARK + words[i] for i in short])
            symbols = self.character[np.frombuffer(text.encode("utf-32-le"), dtype=np.uint32)]
            starts = np.concatenate([[0], np.cumsum([len(words[i]) + 1 for i in short])])
            last = np.zeros(len(symbols), dtype=bool)
            last[starts[1:] - 1] = True
            # pair[i]: what symbol i merges into with the next one of its word.
            pair = self._merged(symbols, np.append(symbols[1:], -1))
            pair[last] = -1
            while True:
                # Best pair of each word: lowest rank, then leftmost.
                agenda = (self.rank[pair] << 32) | np.arange(len(pair))
                best = np.minimum.reduceat(agenda, starts[:-1])
                active = np.flatnonzero(best >> 32 != NO_MERGE)
                if not len(active):
                    break
                left = best[active] & 0xFFFFFFFF
                symbols[left] = pair[left]
                last[left] = last[left + 1]
                keep = np.ones(len(symbols), dtype=bool)
                keep[left + 1] = False
                gone = np.zeros(len(starts), dtype=np.int64)
                gone[active + 1] = 1
                starts = starts - np.cumsum(gone)
                symbols, last, pair = symbols[keep], last[keep], pair[keep]
                left = left - np.arange(len(left))
                following = np.minimum(left + 1, len(symbols) - 1)
                pair[left] = np.where(last[left], -1, self._merged(symbols[left], symbols[following]))
                inner = left[left > 0]
                inner = inner[~last[inner - 1]]
                pair[inner - 1] = self._merged(symbols[inner - 1], symbols[inner])
            ids, bounds = symbols.tolist(), starts.tolist()
            for k, i in enumerate(short):
                out[i] = ids[bounds[k] : bounds[k + 1]]
            odd = np.unique(np.searchsorted(starts, np.flatnonzero(symbols < 0), side="right") - 1)
            for i in [short[k] for k in odd.tolist()]:
                out[i] = [x for s in out[i] for x in ([s] if s >= 0 else self._fallback(chr(-1 - s)))]
        return [self.encode_word(w) if ids is None else ids for w, ids in zip(words, out, strict=True)]

    def words(self, text: str) -> list[str]:
        """The words of a text, each without its first mark."""
        if not text:
            return []
        if MARK not in text and "  " not in text and " " not in (text[0], text[-1]):
            return text.split(" ")
        return [w[1:] for w in WORD.findall(MARK + text.replace(" ", MARK))]

    def encode(self, text: str) -> list[int]:
        """Ids of a text, without an end id."""
        return [i for ids in self.encode_words(self.words(text)) for i in ids]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of some ids, without its first space; bytes that are no UTF-8 become U+FFFD, one for each."""
        ids = list(ids)
        if self.bytes.keys().isdisjoint(ids):
            return "".join([self.texts[i] for i in ids]).removeprefix(" ")
        out, pending = [], bytearray()

        def flush() -> None:
            while pending:
                try:
                    out.append(pending.decode())
                    pending.clear()
                except UnicodeDecodeError as e:
                    out.append(pending[: e.start].decode() + "\ufffd")
                    del pending[: e.start + 1]

        for i in ids:
            if i in self.bytes:
                pending.append(self.bytes[i])
            else:
                flush()
                out.append(self.texts[i])
        flush()
        return "".join(out).removeprefix(" ")

    def learn(self, words: list[str]) -> dict[str, str]:
        """Ids, as text, of words; each is checked against the library."""
        encoded = self.encode_words(words)
        # The library puts the first mark in front itself; it gives no ids for an empty text.
        checked = self.library.encode([w.replace(MARK, " ") for w in words], num_threads=1)
        for word, ids, expected in zip(words, encoded, checked, strict=True):
            if word and ids != expected:
                raise ValueError(f"encoding differs from the sentencepiece library for {word!r}")
        return {w: " ".join(map(str, ids)) for w, ids in zip(words, encoded, strict=True)}

    def code(self, texts: list[str]) -> Iterator[tuple[str, str]]:
        """Per text: its ids in decimal, with an end id, joined by spaces; and the text decoded from them."""
        texts = [t.replace(MARK, " ") for t in texts]
        split = [self.words(t) for t in texts]
        used = set().union(*split)
        if len(self.known) > KEPT_WORDS:
            self.known = {}
        made = self.learn(list(used.difference(self.known)))
        self.known.update((w, ids) for w, ids in made.items() if len(w) <= KEPT_LENGTH)
        table = self.known | made if any(len(w) > KEPT_LENGTH for w in made) else self.known
        end = str(self.end)
        for words in split:
            ids = " ".join([*map(table.__getitem__, words), end])
            yield ids, self.decode(map(int, ids.split()))


@lru_cache(maxsize=2)
def codec(model: bytes) -> PieceCodec:
    """One codec per model and Python process."""
    return PieceCodec(model)


def read_model(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def encode_texts(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``ids``, the ids of each text with an end id, and ``decoded``, the text they decode to.

    A null text counts as empty: its ids are the end alone.
    """

    def add(texts: list[str]) -> dict[str, list]:
        ids, decoded = zip(*codec(model).code(texts), strict=True)
        return {"ids": pc.split_pattern(pa.array(ids), " ").cast(pa.list_(pa.int32())), "decoded": decoded}

    return map_texts(df, text, add, "ids array<int>, decoded string", keep, SLICE_BYTES)


def encode_digests(df: DataFrame, model: bytes, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``n_tokens``, ``ids_sha256`` and ``decoded_sha256`` of each text encoded with an end id and decoded again."""

    def add(texts: list[str]) -> dict[str, list]:
        coded = list(codec(model).code(texts))
        return {
            "n_tokens": [ids.count(" ") + 1 for ids, _ in coded],
            "ids_sha256": [hashlib.sha256(ids.encode()).hexdigest() for ids, _ in coded],
            "decoded_sha256": [hashlib.sha256(decoded.encode()).hexdigest() for _, decoded in coded],
        }

    return map_texts(df, text, add, "n_tokens bigint, ids_sha256 string, decoded_sha256 string", keep, SLICE_BYTES)


def piece_documents(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Encode and decode all whole documents with the 32,000-piece vocabulary of ``TOKENIZER_DIR``."""
    model = read_model(model_path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return encode_digests(read_table(spark, tables_dir, "documents"), model, keep=["doc_id"])
