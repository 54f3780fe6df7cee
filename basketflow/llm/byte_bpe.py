"""Encode texts into byte-level BPE tokens and back, exactly as merging pairs by rank would.

A text is first split by a pattern and each piece encoded on its own.  Instead
of merging pair after pair, the encoder walks through the piece with the longest
token at each place, which the trie of an Aho-Corasick automaton finds.  Two neighbouring tokens are compatible
when merging their bytes gives the same two tokens again; a sequence is the
BPE encoding exactly when all its neighbours are compatible.  Where they are
not, the encoder falls back to the next shorter token, or a token back.
Compatibility of pairs and encodings of pieces are remembered.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from basketflow.llm.text import batches

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Words, pieces and pairs remembered by each Python worker before it starts afresh.
REMEMBERED = 300_000
# Longer pieces are rare and large, so they are not remembered.
PIECE_BYTES = 64


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Token bytes and ranks of a ``.tiktoken`` file; by default ``byte_bpe_50k`` in the folder ``TOKENIZER_DIR``."""
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Byte-level BPE for one table of ranks, which must include all single bytes."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = PATTERN):
        self.ranks, self.pattern = ranks, pattern

    def __getstate__(self):
        return {"ranks": self.ranks, "pattern": self.pattern}

    @cached_property
    def tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def split(self):
        return regex.compile(self.pattern).findall

    @cached_property
    def by_text(self) -> dict[str, int]:
        """Ranks by token, each byte as the Latin-1 character of the same number."""
        return {token.decode("latin-1"): rank for token, rank in self.ranks.items()}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in self.by_text:
            found.add_word(token)
        return found

    @cached_property
    def longest_token(self) -> int:
        return max(map(len, self.ranks))

    @cached_property
    def pieces(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def words(self) -> dict[str, bytes]:
        return {}

    @cached_property
    def pairs(self) -> dict[tuple[int, int], bool]:
        return {}

    def merge(self, data: bytes) -> list[int]:
        """BPE by its definition, for short ``data``: merge the pair of lowest rank until none is left."""
        parts = [data[i : i + 1] for i in range(len(data))]
        while True:
            best = min(
                ((self.ranks[a + b], i) for i, (a, b) in enumerate(zip(parts, parts[1:])) if a + b in self.ranks),
                default=None,
            )
            if best is None:
                return [self.ranks[p] for p in parts]
            i = best[1]
            parts[i : i + 2] = [parts[i] + parts[i + 1]]

    def compatible(self, left: int, right: int) -> bool:
        """True if merging the bytes of both tokens ends in the same two tokens."""
        known = self.pairs.get((left, right))
        if known is None:
            if len(self.pairs) >= REMEMBERED:
                self.pairs.clear()
            known = self.merge(self.tokens[left] + self.tokens[right]) == [left, right]
            self.pairs[left, right] = known
        return known

    def encode_piece(self, data: bytes) -> list[int]:
        """Token ids of one piece."""
        text, ranks = data.decode("latin-1"), self.by_text
        if text in ranks:
            return [ranks[text]]
        compatible, size, reach = self.compatible, len(text), self.longest_token

        def longest(start: int) -> int:
            return self.automaton.longest_prefix(text[start : start + reach])

        chosen: list[int] = []
        ends = [0]  # where each chosen token ends, after the start
        dead = set()  # places from which no compatible sequence goes on
        end = longest(0)
        while ends[-1] < size:
            start = ends[-1]
            # Nothing longer than ``end`` is a token here; try what is left, longest first.
            while end > start:
                token = ranks.get(text[start:end])
                if token is not None and end not in dead and (not chosen or compatible(chosen[-1], token)):
                    chosen.append(token)
                    ends.append(end)
                    end += longest(end)
                    break
                end -= 1
            else:
                dead.add(start)
                end = ends.pop() - 1
                chosen.pop()
        return chosen

    def _encode_split(self, text: str) -> bytes:
        known, parts = self.pieces, []
        for piece in self.split(text):
            ids = known.get(piece)
            if ids is None:
                ids = array("i", self.encode_piece(piece.encode())).tobytes()
                if len(piece) <= PIECE_BYTES:
                    if len(known) >= REMEMBERED:
                        known.clear()
                    known[piece] = ids
            parts.append(ids)
        return b"".join(parts)

    def encode(self, text: str) -> bytes:
        """Token ids of a text as packed 32-bit integers.

        The pattern never matches across the end of a word, so where words are
        parted by single spaces or newlines, each can be looked up with the
        white space before it.  Other texts are split by the pattern as a whole.
        """
        if self.pattern != PATTERN:
            return self._encode_split(text)
        first, *words = text.replace("\n", " \n").split(" ")
        if not first or first != first.strip():
            return self._encode_split(text)
        known = self.words
        parts = [known.get(word) for word in words]
        if None in parts:
            for i, word in enumerate(words):
                if parts[i] is None:
                    bare = word[word.startswith("\n") :]
                    if not bare or bare != bare.strip():
                        return self._encode_split(text)
                    parts[i] = self._encode_split(word if len(bare) < len(word) else " " + word)
                    if len(word) <= PIECE_BYTES:
                        if len(known) >= REMEMBERED:
                            known.clear()
                        known[word] = parts[i]
        return self._encode_split(first) + b"".join(parts)

    def decode(self, ids: list[int]) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids))


def _columns_with(docs: DataFrame, name: str, kind: T.DataType, drop: str) -> tuple[list[str], T.StructType]:
    kept = [c for c in docs.columns if c not in (name, drop)]
    return kept, T.StructType([docs.schema[c] for c in kept] + [T.StructField(name, kind)])


def encode_documents(docs: DataFrame, ranks: dict[bytes, int], pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (array of int) in place of ``text``.

    Whole texts are encoded, without special tokens; null and empty texts have
    no tokens.  A ``token_ids`` column that ``docs`` already has is replaced.
    """
    encoder = docs.sparkSession.sparkContext.broadcast(Encoder(ranks, pattern))
    kept, schema = _columns_with(docs, "token_ids", T.ArrayType(T.IntegerType()), "text")

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            found = [encoder.value.encode(t) if t else b"" for t in batch["text"].to_pylist()]
            offsets = np.r_[0, np.cumsum([len(ids) // 4 for ids in found])].astype(np.int32)
            ids = pa.array(np.frombuffer(b"".join(found), np.int32))
            column = pa.ListArray.from_arrays(pa.array(offsets), ids)
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), column], schema.names)

    return docs.mapInArrow(run, schema)


def decode_documents(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """``encoded`` with the ``bytes`` of its tokens in place of ``token_ids``; null has none."""
    encoder = encoded.sparkSession.sparkContext.broadcast(Encoder(ranks))
    kept, schema = _columns_with(encoded, "bytes", T.BinaryType(), "token_ids")

    def run(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches(rows):
            texts = [encoder.value.decode(ids.tolist()) for ids in _lists(batch["token_ids"])]
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.binary())], schema.names)

    return encoded.mapInArrow(run, schema)


def _lists(column: pa.ListArray) -> Iterator[np.ndarray]:
    """The lists of a column as arrays, null as empty."""
    values = column.values.to_numpy(zero_copy_only=False)
    offsets = column.offsets.to_numpy()
    for start, end, present in zip(offsets, offsets[1:], column.is_valid().to_pylist()):
        yield values[start : end if present else start]
