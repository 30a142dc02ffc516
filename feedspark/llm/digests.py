"""Similarity digests of texts from their most improbable byte windows.

A window begins at every byte, so texts without blanks count in full. A window's
entropy says how varied its bytes are; an entropy that few windows of the collection
have makes a window rare. Among neighbouring windows the rarest one is chosen again
and again, a hash deciding between equally rare ones, and those chosen often enough
become the text's features. Features go into a chain of Bloom
filters, a new one whenever the last is full, and the chain is the digest. Two
digests are compared by the bits that their filters share, less the share that
chance explains.

Equal texts have equal digests, and a text with a foreign half still shares the
features of the other half.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import MULTIPLIER, least, map_batches, mixed, runs_of, slices, texts
from feedspark.session import ship_package

WINDOW_BYTES = 16
# Windows among which the rarest is chosen, and the share of them that must have chosen a feature.
NEIGHBOURS, CHOSEN = 64, 1 / 4
# Short texts have so many neighbourhoods at least.
NEIGHBOURHOODS = 8
FILTER_BITS, FILTER_FEATURES, FEATURE_BITS = 2048, 160, 5
# Steps into which the range of entropies is divided.
LEVELS = 512
# What one more byte of a value adds to the sum of n * log2(n) over a window's byte values, by how many are
# there already. In whole steps, so that running sums stay exact; FULL is the sum of a window of equal bytes.
STEPS = 1 << 12
GROWTH = np.diff(np.rint([n * np.log2(max(1, n)) * STEPS for n in range(WINDOW_BYTES + 1)])).astype(np.int32)
FULL = int(GROWTH.sum())


def entropy_levels(data: bytes) -> np.ndarray:
    """The level of entropy of the window at each byte; ``data`` holds one window at least."""
    raw = np.frombuffer(data, np.uint8)
    # How many of the bytes that share a window with a byte, before and after it, are equal to it.
    before, after = np.zeros(len(raw), np.uint8), np.zeros(len(raw), np.uint8)
    for i in range(1, WINDOW_BYTES):
        same = raw[i:] == raw[:-i]
        before[i:] += same
        after[:-i] += same
    # From one window to the next, one byte enters and one leaves.
    change = GROWTH[before]
    change[WINDOW_BYTES:] -= GROWTH[after[:-WINDOW_BYTES]]
    alike = np.cumsum(change, dtype=np.int32)[WINDOW_BYTES - 1 :]
    return ((FULL - alike) * (LEVELS - 1) + FULL // 2) // FULL


def digest(text: str, rank: np.ndarray) -> str:
    """The digest of one text; ``rank`` orders entropy levels from rare to common."""
    if not text:
        return ""
    data = text.encode().ljust(WINDOW_BYTES, b"\0")
    halves = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    # Rank in the highest 9 bits, then a hash of the window.
    order = rank[entropy_levels(data)].astype(np.uint64) << np.uint64(55) | mixed(halves[:-8] * MULTIPLIER + halves[8:]) >> np.uint64(9)
    width = min(NEIGHBOURS, 1 + len(order) // NEIGHBOURHOODS)
    rarest = least(order, width)
    first, often = runs_of(np.r_[True, rarest[1:] != rarest[:-1]])
    features = dict.fromkeys(rarest[first[often >= min(width * CHOSEN, often.max())]].tolist())
    values = np.fromiter(features, np.uint64, len(features))
    filters = np.zeros((-(-len(values) // FILTER_FEATURES), FILTER_BITS), bool)
    row = np.arange(len(values)) // FILTER_FEATURES
    for i in range(FEATURE_BITS):
        filters[row, (values >> np.uint64(11 * i)) % np.uint64(FILTER_BITS)] = True
    return base64.b64encode(np.packbits(filters, axis=1).tobytes()).decode()


def likeness_of(one: str, other: str) -> float:
    """How much two digests have in common, from 0 to 1; two empty digests are equal."""
    if one == other:
        return 1.0
    if not one or not other:
        return 0.0
    a, b = (np.unpackbits(np.frombuffer(base64.b64decode(x), np.uint8)).reshape(-1, FILTER_BITS).astype(np.float32) for x in (one, other))
    if len(a) > len(b):
        a, b = b, a
    ones, others = a.sum(axis=1)[:, None], b.sum(axis=1)[None, :]
    chance, most = ones * others / FILTER_BITS, np.minimum(ones, others)
    return float(np.clip((a @ b.T - chance) / np.maximum(most - chance, 1e-9), 0, 1).max(axis=1).mean())


def likeness(one: str, other: str) -> Column:
    """``likeness_of`` two digest columns."""

    @F.pandas_udf("double")
    def compared(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([likeness_of(x or "", y or "") for x, y in zip(a, b)], dtype="float64")

    return compared(F.col(one), F.col(other))


def _level_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(LEVELS, np.int64)
    for batch in slices(batches):
        for text in texts(batch.column(0)):
            if text:
                total += np.bincount(entropy_levels(text.encode().ljust(WINDOW_BYTES, b"\0")), minlength=LEVELS)
    seen = np.flatnonzero(total)
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["level", "windows"])


def entropy_ranks(docs: DataFrame) -> list[int]:
    """For each entropy level its place when levels are sorted by how many windows of all texts have them."""
    levels = map_batches(docs.select("text"), _level_rows, "level long, windows long").groupBy("level").agg(F.sum("windows").alias("windows"))
    windows = np.zeros(LEVELS, np.int64)
    for row in levels.collect():
        windows[row.level] = row.windows
    return np.argsort(np.argsort(windows, kind="stable"), kind="stable").tolist()


def _digest_rows(batches: Iterator[pa.RecordBatch], columns: list[str], ranks: list[int]) -> Iterator[pa.RecordBatch]:
    rank = np.array(ranks)
    for batch in slices(batches):
        known: dict[str, str] = {}
        out = []
        for name, column in zip(batch.schema.names, batch.columns):
            if name in columns:
                column = texts(column)
                known.update((x, digest(x, rank)) for x in column if x not in known)
                column = pa.array([known[x] for x in column], pa.string())
            out.append(column)
        yield pa.RecordBatch.from_arrays(out, batch.schema.names)


def digests(df: DataFrame, columns: list[str], ranks: list[int]) -> DataFrame:
    """``df`` with the texts in ``columns`` replaced by their digests.

    NULL and empty texts have the empty digest; a text shorter than a window is one
    window. ``ranks`` comes from ``entropy_ranks``; digests are comparable when they
    were made with the same ranks.
    """
    ship_package(df.sparkSession)
    return map_batches(df, partial(_digest_rows, columns=columns, ranks=ranks), df.schema)
