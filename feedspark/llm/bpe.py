"""Byte-level BPE encoding and decoding with a segment tree per word piece.

A vocabulary is a rank file: byte strings with their merge ranks, which are also
their ids. Each match of the split pattern is encoded by itself: the adjacent
pair whose joined bytes have the lowest rank is merged, the leftmost first,
until no pair is in the vocabulary.

A segment tree over a piece's byte positions holds the lowest pair rank and, in
it, the leftmost position. A merge changes three leaves (the merged pair, the
pair before it and the one that vanished) and so costs a logarithmic number of
updates. Pieces of similar length are merged side by side as NumPy rows, and
pieces seen before come from a bounded memory.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from feedspark.llm.common import map_batches, slices, texts
from feedspark.llm.words import WordMemory

# How a text is split before encoding, as published with the rank files.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Tree cells merged side by side.
CELLS = 1 << 16
NONE = np.iinfo(np.int64).max
# What a Python worker remembers, at some 200 bytes each. An executor has several workers, and
# frequent words are soon known again after a fresh start.
WORDS, PIECES = 300_000, 100_000


def token_ranks(rank_lines: bytes) -> dict[bytes, int]:
    return {base64.b64decode(a): int(b) for a, b in map(bytes.split, rank_lines.splitlines())}


@lru_cache(2)
def _tokens(rank_lines: bytes) -> list[bytes]:
    """The byte string of each id, all that decoding needs."""
    ranks = token_ranks(rank_lines)
    tokens = [b""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        tokens[rank] = token
    return tokens


class Vocabulary:
    """Ranks of byte strings, and of every pair of them that joins into another."""

    def __init__(self, rank_lines: bytes):
        ranks = token_ranks(rank_lines)
        self.tokens = _tokens(rank_lines)
        self.bytes = np.array([ranks[bytes([i])] for i in range(256)], np.int64)
        pairs = {}
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs[left << 32 | right] = rank
        self.keys = np.array(sorted(pairs), np.int64)
        self.ranks = np.array([pairs[k] for k in self.keys.tolist()], np.int64)
        self.split = regex.compile(SPLIT)
        self.pieces: dict[str, bytes] = {}

    def pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each joined pair; -1 where the pair joins into no token."""
        if not len(self.keys):
            return np.full(len(left), -1, np.int64)
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
        return np.where(self.keys[at] == wanted, self.ranks[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece as little-endian unsigned 32-bit integers."""
        out = [b""] * len(pieces)
        by_width: dict[int, list[int]] = {}
        for i, piece in enumerate(pieces):
            by_width.setdefault(1 << max(1, (len(piece) - 1).bit_length()), []).append(i)
        for width, members in by_width.items():
            step = max(1, CELLS // width)
            for at in range(0, len(members), step):
                some = members[at : at + step]
                for i, ids in zip(some, self._merge_rows([pieces[i] for i in some], width)):
                    out[i] = ids
        return out

    def _merge_rows(self, pieces: list[bytes], width: int) -> list[bytes]:
        """``width``: a power of two that holds the longest piece."""
        n = len(pieces)
        size = np.fromiter(map(len, pieces), np.int64, n)
        raw = np.frombuffer(b"".join(p.ljust(width, b"\0") for p in pieces), np.uint8).reshape(n, width)
        live = np.arange(width) < size[:, None]
        ids = np.where(live, self.bytes[raw], -1)
        after = np.tile(np.arange(1, width + 1), (n, 1))
        before = after - 2
        tree = np.full((n, 2 * width), NONE, np.int64)

        def leaf(row: np.ndarray, at: np.ndarray) -> None:
            """Set the leaf of the pair that starts at ``at``: its rank, then its position."""
            nxt = after[row, at]
            has = nxt < size[row]
            rank = np.full(len(row), -1, np.int64)
            rank[has] = self.pair_ranks(ids[row[has], at[has]], ids[row[has], nxt[has]])
            tree[row, width + at] = np.where(rank >= 0, rank * width + at, NONE)

        def lift(row: np.ndarray, at: np.ndarray) -> None:
            """Carry a changed leaf up to the root."""
            node = (width + at) >> 1
            while node[0]:
                tree[row, node] = np.minimum(tree[row, 2 * node], tree[row, 2 * node + 1])
                node = node >> 1

        row, at = np.nonzero(live)
        if len(row):
            leaf(row, at)
        level = width >> 1
        while level:
            tree[:, level : 2 * level] = np.minimum(tree[:, 2 * level : 4 * level : 2], tree[:, 2 * level + 1 : 4 * level : 2])
            level >>= 1
        row = np.flatnonzero(tree[:, 1] != NONE)
        while len(row):
            rank, at = np.divmod(tree[row, 1], width)
            gone = after[row, at]
            nxt = after[row, gone]
            ids[row, at], ids[row, gone], after[row, at] = rank, -1, nxt
            inside = nxt < size[row]
            before[row[inside], nxt[inside]] = at[inside]
            tree[row, width + gone] = NONE
            leaf(row, at)
            lift(row, gone)
            lift(row, at)
            prior = before[row, at]
            has = prior >= 0
            if has.any():
                leaf(row[has], prior[has])
                lift(row[has], prior[has])
            row = row[tree[row, 1] != NONE]
        kept = ids >= 0
        flat = ids[kept].astype("<u4").tobytes()
        ends = (np.cumsum(kept.sum(axis=1)) * 4).tolist()
        return [flat[a:b] for a, b in zip([0, *ends], ends)]

    def encode_all(self, some: list[str]) -> list[bytes]:
        """Ids of each string as little-endian unsigned 32-bit integers."""
        if len(self.pieces) > PIECES:
            self.pieces = {}
        found = [self.split.findall(text) for text in some]
        fresh = list({p for pieces in found for p in pieces if p not in self.pieces})
        self.pieces.update(zip(fresh, self.merge([p.encode() for p in fresh])))
        known = self.pieces
        return [b"".join([known[p] for p in pieces]) for pieces in found]


@lru_cache(2)
def _word_memory(rank_lines: bytes) -> WordMemory:
    return WordMemory(Vocabulary(rank_lines).encode_all, WORDS)


def decoded_bytes(ids: bytes, tokens: list[bytes]) -> bytes:
    """The bytes that ids, written as by ``encode_all``, stand for."""
    return b"".join(map(tokens.__getitem__, np.frombuffer(ids, "<u4").tolist()))


def _encode_rows(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    memory = _word_memory(ranks.value)
    for batch in slices(batches):
        ids = memory.encode(texts(batch.column(1)))
        counts = pa.array([len(x) // 4 for x in ids], pa.int64())
        yield pa.RecordBatch.from_arrays([batch.column(0), counts, pa.array(ids, pa.binary())], ["doc_id", "n_tokens", "ids"])


def _decode_rows(batches: Iterator[pa.RecordBatch], ranks) -> Iterator[pa.RecordBatch]:
    tokens = _tokens(ranks.value)
    for batch in slices(batches):
        decoded = [None if x is None else decoded_bytes(x, tokens) for x in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(decoded, pa.binary())], [*batch.schema.names, "decoded"])


def read_ranks(path: str) -> bytes:
    """The lines of a rank file; a few megabytes at most, whatever the data."""
    with open(path, "rb") as f:
        return f.read()


def encode(docs: DataFrame, rank_file: str) -> DataFrame:
    """``(doc_id, n_tokens, ids)``; ``ids`` holds little-endian unsigned 32-bit integers.

    NULL and empty texts have no ids. Strings that look like special tokens are
    ordinary text. Other columns are ignored.
    """
    ranks = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    return map_batches(docs.select("doc_id", "text"), partial(_encode_rows, ranks=ranks), "doc_id long, n_tokens long, ids binary")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """Add ``decoded``, the bytes that each row's ``ids`` stand for, to what ``encode`` returns; NULL stays NULL."""
    ranks = encoded.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    schema = "doc_id long, n_tokens long, ids binary, decoded binary"
    return map_batches(encoded.select("doc_id", "n_tokens", "ids"), partial(_decode_rows, ranks=ranks), schema)
