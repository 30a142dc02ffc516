"""Removal of byte strings that an earlier document already holds, with a blockwise suffix array.

Every place of a text where a whole window of ``window`` bytes begins is a suffix, and
equal windows are neighbours in the sorted suffixes. The suffixes are sorted in blocks.
A suffix belongs to the block named by the least hash among the short grams of its
window, so equal windows share a block and neighbouring suffixes mostly do too; such a
run of suffixes travels as one piece of text. Blocks are built in several rounds,
and a round's shuffled files go before the next begins, which bounds disk as well as memory.

Within a block, suffixes are sorted by their first and last bytes. What ties then is
resolved by a difference cover: among any two places one can go the same few steps from
both and land on sampled places. Their ranks are computed before, so a tie takes one
comparison however long the common string is.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import MULTIPLIER, binary_array, least, map_batches, mixed, runs_of, saved, shuffles_removed, slices

WINDOW = 50
# Bytes of the grams whose least hash names a block.
GRAM = 16
ROUNDS = 2
# Blocks of a round for each input partition.
SPREAD = 64
# Bytes of text that a block may gather; beyond, it is divided by whole windows.
BLOCK_BYTES = 16 << 20
# Places 0, 1 and 3 modulo 7 differ by every number modulo 7.
PERIOD, COVER = 7, (0, 1, 3)
SAMPLED = np.isin(np.arange(PERIOD), COVER)
# STEPS[a, b]: how far both of two places, a and b modulo PERIOD, go to reach sampled ones.
STEPS = np.array([[next(k for k in range(PERIOD) if (a + k) % PERIOD in COVER and (b + k) % PERIOD in COVER) for b in range(PERIOD)] for a in range(PERIOD)])
WORD = 8
LAST = np.iinfo(np.int64).max

PIECE = np.dtype([("key", "<u8"), ("doc", "<i8"), ("content", "<i8"), ("start", "<i4"), ("count", "<i4")])
PIECES = "block long, head binary, text binary"
FOUND = "doc long, content long, start int, count int, text binary"


def _words(data: np.ndarray) -> np.ndarray:
    """The eight bytes from each place on, as one number."""
    return np.ndarray((max(0, len(data) - WORD + 1),), "<u8", data, strides=(1,))


def _ranges(begin: np.ndarray, size: np.ndarray) -> np.ndarray:
    """begin, begin + 1 and so on, ``size`` numbers for each entry."""
    return np.repeat(begin - (np.cumsum(size) - size), size) + np.arange(size.sum())


def _text_equal(data: np.ndarray, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
    """Which places a and b begin equal strings of ``length`` bytes."""
    words, same = _words(data), np.ones(len(a), bool)
    for at in [*range(0, length - WORD, WORD), length - WORD]:
        same &= words[a + at] == words[b + at]
    return same


def _sorted_ranks(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """For each place how many strings of ``length`` bytes at the others come before the one there."""
    words, rank, open_ = _words(data), np.zeros(len(places), np.int64), np.arange(len(places))
    for at in [*range(0, length - WORD, WORD), length - WORD]:
        word = words[places[open_] + at].byteswap()
        order = np.lexsort((word, rank[open_]))
        open_, word = open_[order], word[order]
        group = rank[open_]
        new = np.r_[True, group[1:] != group[:-1]][: len(group)]
        begin, size = runs_of(new)
        first, same = runs_of(new | np.r_[True, word[1:] != word[:-1]][: len(word)])
        rank[open_] = group + np.repeat(first, same) - np.repeat(begin, size)
        open_ = open_[np.repeat(same > 1, same)]
        if not len(open_):
            break
    return rank


def cover_ranks(data: np.ndarray, places: np.ndarray, length: int) -> np.ndarray:
    """Ranks of the strings of ``length`` bytes at some places, in byte order; equal ones share a rank."""
    words, hashed = _words(data), np.zeros(len(places), np.uint64)
    for at in [*range(0, length - WORD, WORD), length - WORD]:
        hashed = mixed(hashed * MULTIPLIER + words[places + at])
    _, first, of = np.unique(hashed, return_index=True, return_inverse=True)
    if not _text_equal(data, places, places[first][of], length).all():  # two strings share a hash
        first = of = np.arange(len(places))
    return _sorted_ranks(data, places[first], length)[of]


def equal_windows(data: np.ndarray, places: np.ndarray, window: int) -> np.ndarray:
    """For each place the number of its class: places of one class begin equal windows.

    All groups of suffixes are split at once around one member each, as quicksort does.
    """
    words = _words(data)
    sampled = np.zeros(len(data), bool)
    for step in range(PERIOD):
        at = places + step
        sampled[at[SAMPLED[at % PERIOD]]] = True
    sampled = np.flatnonzero(sampled)
    rank = np.zeros(len(data), np.int64)
    rank[sampled] = cover_ranks(data, sampled, window - PERIOD + 1)
    head, tail = words[places], words[places + window - WORD]
    group = np.unique(mixed(head * MULTIPLIER + tail), return_inverse=True)[1]
    out, classes = np.empty(len(places), np.int64), 0
    left = np.argsort(group, kind="stable")
    group = group[left]
    while len(left):
        begin, size = runs_of(np.r_[True, group[1:] != group[:-1]])
        pivot = np.repeat(left[begin + size // 2], size)
        a, b = places[left], places[pivot]
        step = STEPS[a % PERIOD, b % PERIOD]
        side = np.zeros(len(left), np.int64)
        for x, y in ((rank[a + step], rank[b + step]), (tail[left], tail[pivot]), (head[left], head[pivot])):
            side = np.where(x != y, np.where(x > y, 1, -1), side)
        number = np.repeat(np.arange(len(begin)), size)
        same = side == 0
        out[left[same]] = classes + number[same]
        classes += len(begin)
        left, group = left[~same], (2 * number + (side > 0))[~same]
        order = np.argsort(group, kind="stable")
        left, group = left[order], group[order]
    return out


class Texts:
    """The texts of some documents end to end, and where their windows begin."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        texts = [t.encode() if t else b"" for t in batch.column("text").to_pylist()]
        self.data = np.frombuffer(b"".join(texts) + bytes(window), np.uint8)
        self.size = np.fromiter(map(len, texts), np.int64, len(texts))
        self.begin = np.cumsum(self.size) - self.size
        self.doc, self.content = (batch.column(c).to_numpy() for c in ("doc", "content"))
        self.window = window

    def pieces(self, rounds: int, turn: int) -> tuple[np.ndarray, np.ndarray]:
        """Runs of windows with one key that belong to this turn, and where in ``data`` each begins."""
        words = _words(self.data)
        grams = mixed(words[:-WORD] * MULTIPLIER + (words[WORD:] ^ (words[WORD:] >> np.uint64(29))))
        key = least(grams, self.window - GRAM + 1)
        count = np.maximum(self.size - self.window + 1, 0)
        place = _ranges(self.begin, count)
        key, doc = key[place], np.repeat(np.arange(len(count)), count)
        if not len(key):
            return np.zeros(0, PIECE), np.zeros(0, np.int64)
        first, length = runs_of(np.r_[True, (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])
        mine = key[first] % np.uint64(rounds) == turn
        first, length = first[mine], length[mine]
        out = np.empty(len(first), PIECE)
        out["key"], out["count"], of = key[first], length, doc[first]
        out["doc"], out["content"], out["start"] = self.doc[of], self.content[of], place[first] - self.begin[of]
        return out, place[first]


def _settled(data: np.ndarray, pieces: np.ndarray, place: np.ndarray, window: int) -> np.ndarray:
    """Pieces whose whole text a smaller document holds as a piece as well."""
    words = _words(data)
    last = place + pieces["count"] + window - 1 - WORD
    mark = mixed(pieces["key"] ^ mixed(words[place] * MULTIPLIER + words[last]) + pieces["count"].astype(np.uint64))
    order = np.lexsort((pieces["doc"], mark))
    begin, size = runs_of(np.r_[True, mark[order][1:] != mark[order][:-1]]) if len(order) else (order, order)
    first = np.empty(len(order), np.int64)
    first[order] = np.repeat(order[begin], size)
    maybe = np.flatnonzero((pieces["doc"] > pieces["doc"][first]) & (pieces["count"] == pieces["count"][first]))
    out = np.zeros(len(pieces), bool)
    if len(maybe):
        length = pieces["count"][maybe].astype(np.int64) + window - 1
        same = data[_ranges(place[maybe], length)] == data[_ranges(place[first[maybe]], length)]
        out[maybe] = np.logical_and.reduceat(same, np.cumsum(length) - length)
    return out


def _piece_rows(batches: Iterator[pa.RecordBatch], window: int, rounds: int, turn: int, blocks: int) -> Iterator[pa.RecordBatch]:
    """One row for each block with its pieces. Those of block -1 are repeats already and have no text."""
    for batch in slices(batches, 2048):
        texts = Texts(batch, window)
        pieces, place = texts.pieces(rounds, turn)
        if not len(pieces):
            continue
        block = (pieces["key"] // np.uint64(rounds) % np.uint64(blocks)).astype(np.int64)
        done = _settled(texts.data, pieces, place, window)
        block[done] = -1 - block[done]
        order = np.argsort(block, kind="stable")
        block, pieces, place = block[order], pieces[order], place[order]
        length = np.where(block < 0, 0, pieces["count"].astype(np.int64) + window - 1)
        begin, size = runs_of(np.r_[True, block[1:] != block[:-1]])
        last = begin + size
        head = binary_array(pieces.view(np.uint8), last * PIECE.itemsize)
        yield pa.RecordBatch.from_arrays([pa.array(block[begin]), head, binary_array(texts.data[_ranges(place, length)], np.cumsum(length)[last - 1])], ["block", "head", "text"])


def _later(doc: np.ndarray, kind: np.ndarray) -> np.ndarray:
    """Which entries have a smaller document in the same class."""
    lowest = np.full(kind.max(initial=-1) + 1, LAST)
    np.minimum.at(lowest, kind, doc)
    return doc > lowest[kind]


def repeats_of(pieces: np.ndarray, data: np.ndarray, window: int) -> np.ndarray:
    """Runs of windows that also begin in a smaller document, among the pieces of one block."""
    length = pieces["count"].astype(np.int64) + window - 1
    begin = np.cumsum(length) - length
    copied = _settled(data, pieces, begin, window)
    whole, pieces, begin = pieces[copied], pieces[~copied], begin[~copied]
    key = np.unique(pieces["key"], return_inverse=True)[1]
    low, high = np.full(len(key), LAST), np.full(len(key), -LAST - 1)
    np.minimum.at(low, key, pieces["doc"])
    np.maximum.at(high, key, pieces["doc"])
    shared = np.flatnonzero((low < high)[key])  # the other keys come from one document only
    count = pieces["count"][shared].astype(np.int64)
    place, piece = _ranges(begin[shared], count), np.repeat(shared, count)
    if not len(place):
        return whole
    later = _later(pieces["doc"][piece], equal_windows(data, place, window))
    place, piece = place[later], piece[later]
    if not len(place):
        return whole
    first, size = runs_of(np.r_[True, (piece[1:] != piece[:-1]) | (place[1:] != place[:-1] + 1)])
    out = pieces[piece[first]]
    out["start"] += (place[first] - begin[piece[first]]).astype(np.int32)
    out["count"] = size
    return np.concatenate([whole, out])


def _found_rows(batches: Iterator[pa.RecordBatch], window: int, most: int) -> Iterator[pa.RecordBatch]:
    """Repeats of each block; rows come sorted by block.

    The pieces of a block of more than ``most`` bytes leave as they are, with their text.
    """
    held: list[tuple[bytes, bytes]] = []
    group, size = None, 0

    def rows(found: np.ndarray, text: pa.Array | None = None) -> pa.RecordBatch:
        columns = [pa.array(np.ascontiguousarray(found[c])) for c in ("doc", "content", "start", "count")]
        return pa.RecordBatch.from_arrays([*columns, pa.nulls(len(found), pa.binary()) if text is None else text], ["doc", "content", "start", "count", "text"])

    def resolved() -> Iterator[pa.RecordBatch]:
        pieces = np.frombuffer(b"".join(h for h, _ in held), PIECE)
        text = np.frombuffer(b"".join(t for _, t in held), np.uint8)
        held.clear()
        if group < 0:
            yield rows(pieces)
        elif size > most:
            yield rows(pieces, binary_array(text, np.cumsum(pieces["count"].astype(np.int64) + window - 1)))
        else:
            yield rows(repeats_of(pieces, text, window))

    for batch in batches:
        for block, head, text in zip(*(c.to_pylist() for c in batch.columns)):
            if block != group:
                if held:
                    yield from resolved()
                group, size = block, 0
            held.append((head, text))
            size += len(text)
            if size > most or block < 0:
                yield from resolved()
    if held:
        yield from resolved()


def _by_window(open_: DataFrame, window: int) -> DataFrame:
    """Repeats among the pieces of blocks that were too large, one row for each window."""
    each = F.transform(F.sequence(F.lit(0), F.col("count") - 1), lambda i: F.struct((F.col("start") + i).alias("start"), F.substring("text", i + 1, F.lit(window)).alias("bytes")))
    windows = open_.select("doc", "content", F.inline(each))
    lowest = windows.groupBy("bytes").agg(F.min("doc").alias("lowest"))
    return windows.join(lowest, "bytes").filter("doc > lowest").select("doc", "content", "start", F.lit(1).alias("count"))


def repeated_windows(texts: DataFrame, window: int = WINDOW, rounds: int = ROUNDS, most: int = BLOCK_BYTES) -> DataFrame:
    """``(doc, content, start, count)``: runs of windows of ``texts`` that also begin in a smaller ``doc``."""
    blocks = SPREAD * max(1, texts.rdd.getNumPartitions())
    found = []
    for turn in range(rounds):
        pieces = map_batches(texts, partial(_piece_rows, window=window, rounds=rounds, turn=turn, blocks=blocks), PIECES)
        sorted_blocks = pieces.repartition("block").sortWithinPartitions("block")
        with shuffles_removed(texts.sparkSession):
            made = saved(map_batches(sorted_blocks, partial(_found_rows, window=window, most=most), FOUND), "repeated-windows")
        found += [made.filter("text is null").drop("text"), _by_window(made.filter("text is not null"), window)]
    return reduce(DataFrame.unionByName, found)


def _kept(text: str | None, runs: list[dict] | None, window: int) -> tuple[int, int, int, bytes]:
    """Bytes of a text, how many of them the runs cover, in how many spans, and the others."""
    data = (text or "").encode()
    if not runs:
        return len(data), 0, 0, data
    begin = np.fromiter((r["start"] for r in runs), np.int64, len(runs))
    end = begin + np.fromiter((r["count"] for r in runs), np.int64, len(runs)) + window - 1
    order = np.argsort(begin)
    begin, end = begin[order], np.maximum.accumulate(end[order])
    apart = np.r_[True, begin[1:] > end[:-1]]
    begin, end = begin[apart], end[np.r_[np.flatnonzero(apart)[1:] - 1, len(end) - 1]]
    kept = b"".join(data[a:b] for a, b in zip([0, *end.tolist()], [*begin.tolist(), len(data)]))
    return len(data), len(data) - len(kept), len(begin), kept


def _kept_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
    for batch in slices(batches):
        rows = [_kept(text, runs, window) for text, runs in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeated_bytes(docs: DataFrame, window: int = WINDOW, rounds: int = ROUNDS, most: int = BLOCK_BYTES) -> DataFrame:
    """``(doc_id, n_bytes, n_removed, n_spans, kept)`` for every row of ``docs`` (``doc_id``, ``text``).

    Texts count as UTF-8. Removed is every byte inside a string of ``window`` bytes, 16 at
    least, that also begins in a document with a smaller ``doc_id``; strings are judged on the
    whole texts, and a string repeated only within one document stays. ``n_spans`` counts the
    gaps this leaves, and ``kept`` joins the other bytes, which may cut characters.

    NULL and empty texts have no bytes. Rows with one ``doc_id`` never remove each other, and
    a NULL ``doc_id`` counts as the largest. Other columns are ignored. An empty table gives no rows.
    """
    doc, content = F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST)).alias("doc"), F.xxhash64("text").alias("content")
    found = repeated_windows(docs.select(doc, content, "text"), window, rounds, most)
    runs = found.groupBy("doc", "content").agg(F.collect_list(F.struct("start", "count")).alias("runs"))
    joined = docs.select("doc_id", "text", doc, content).join(runs, ["doc", "content"], "left").select("doc_id", "text", "runs")
    kind = docs.schema["doc_id"].dataType.simpleString()
    return map_batches(joined, partial(_kept_rows, window=window), f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")
