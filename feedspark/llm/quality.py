"""Text quality by a factorisation machine over words, structure and size.

Every word of a text is one input, hashed to a weight and a short vector. So are
the statistics of its structure (how varied, how shouted, how cluttered its words
are, how often lines and words repeat) and its size. The score adds the weights
and, for each pair of inputs, the product of their vectors. The sum over all pairs
follows in linear time from the square of the sum less the sum of squares.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import kept_rows, map_batches, slices, texts
from feedspark.llm.labelled import MAX_LABELLED, fitted_on_sample
from feedspark.llm.words import WordRows

BUCKETS = 1 << 16
RANK = 6
GOOD = 0.7
EPOCHS, BATCH, STEP, DECAY = 20, 64, 0.1, 1e-5
# What a word looks like: letters, digits, capitals beyond the first, other signs, length, no letter at all.
LOOKS = 6
STATISTICS = 2 * LOOKS + 8


def word_rows(words: list[str]) -> np.ndarray:
    """Bucket of each word, then its looks."""
    out = np.empty((len(words), 1 + LOOKS), np.float32)
    for i, w in enumerate(words):
        letters, digits = sum(map(str.isalpha, w)), sum(map(str.isdigit, w))
        capitals = sum(map(str.isupper, w[1:]))
        n = len(w)
        out[i] = (zlib.crc32(w.lower().encode()) % BUCKETS, letters / n, digits / n, capitals / n, (n - letters - digits) / n, min(n, 40) / 10, not letters)
    return out


def inputs(some: list[str], rows: WordRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word buckets of all texts, the number of words of each, and the statistics of each."""
    split = [text.split() for text in some]
    count = np.fromiter(map(len, split), np.int64, len(split))
    statistics = np.zeros((len(some), STATISTICS), np.float32)
    statistics[:, -1] = 1
    full = np.flatnonzero(count)
    flat = [w for words in split for w in words]
    if not flat:
        return np.zeros(0, np.int64), count, statistics
    found = rows(flat)
    begin = (np.cumsum(count) - count)[full]
    size = count[full, None]
    looks = found[:, 1:]
    mean = np.add.reduceat(looks, begin, axis=0) / size
    statistics[full, :LOOKS] = mean
    statistics[full, LOOKS : 2 * LOOKS] = np.sqrt(np.maximum(np.add.reduceat(looks**2, begin, axis=0) / size - mean**2, 0))
    bucket = found[:, 0].astype(np.int64)
    same = np.r_[False, bucket[1:] == bucket[:-1]].astype(np.float32)
    statistics[full, 2 * LOOKS] = np.add.reduceat(same, begin) / size[:, 0]
    for i in full.tolist():
        text, words = some[i], split[i]
        lines = text.split("\n")
        statistics[i, 2 * LOOKS + 1 : -1] = (
            len(set(words)) / len(words),
            len(set(lines)) / len(lines),
            min(3.0, len(words) / len(lines) / 30),
            np.log1p(len(words)) / 5,
            np.log1p(len(text)) / 8,
            (text.count(".") + text.count(",")) / len(words),
        )
    return bucket, count, statistics


class Machine:
    """Weights (first column) and vectors of buckets and of statistics."""

    def __init__(self, words: np.ndarray, statistics: np.ndarray, centre: np.ndarray, spread: np.ndarray):
        self.words, self.statistics, self.centre, self.spread = words, statistics, centre, spread

    def score(self, bucket: np.ndarray, count: np.ndarray, statistics: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Score before the logistic function, with the sum of vectors and the scaled statistics, for the slopes."""
        x = (statistics - self.centre) / self.spread
        full = np.flatnonzero(count)
        total = x @ self.statistics
        squares = (x**2) @ self.statistics[:, 1:] ** 2
        if len(full):
            begin, each = (np.cumsum(count) - count)[full], 1 / count[full, None]
            used = self.words[bucket]
            total[full] += np.add.reduceat(used, begin, axis=0) * each
            squares[full] += np.add.reduceat(used[:, 1:] ** 2, begin, axis=0) * each**2
        return total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(axis=1), total[:, 1:], x


def fit(some: list[str], labels: np.ndarray) -> Machine:
    """Fit by small steps over batches of texts (Adagrad on the logistic loss).

    Without examples every text is good.
    """
    random, rows = np.random.default_rng(1), WordRows(word_rows)
    prepared, order = [], random.permutation(len(some))
    for at in range(0, len(some), BATCH):
        some_rows = order[at : at + BATCH]
        bucket, count, statistics = inputs([some[i] for i in some_rows], rows)
        prepared.append((bucket.astype(np.uint16), count, statistics, labels[some_rows]))
    rows.clear()
    seen = np.concatenate([p[2] for p in prepared]) if prepared else np.zeros((1, STATISTICS), np.float32)
    centre, spread = seen.mean(axis=0), np.maximum(seen.std(axis=0), 1e-3)
    centre[-1], spread[-1] = 0, 1
    width = 1 + RANK
    machine = Machine(random.normal(0, 0.01, (BUCKETS, width)).astype(np.float32), random.normal(0, 0.01, (STATISTICS, width)).astype(np.float32), centre, spread)
    machine.words[:, 0] = machine.statistics[:, 0] = 0
    if not some:
        machine.words[:] = machine.statistics[:] = 0
        machine.statistics[-1, 0] = 10
    word_scale, statistic_scale = np.full((BUCKETS, width), 1e-4, np.float32), np.full((STATISTICS, width), 1e-2, np.float32)
    for _ in range(EPOCHS):
        for bucket, count, statistics, wanted in prepared:
            score, total, x = machine.score(bucket, count, statistics)
            miss = ((1 / (1 + np.exp(-np.clip(score, -30, 30))) - wanted) / len(wanted)).astype(np.float32)
            side = np.c_[np.ones(len(total), np.float32), total] * miss[:, None]
            slope = x.T @ side
            slope[:, 1:] -= ((x**2).T @ miss)[:, None] * machine.statistics[:, 1:]
            slope += DECAY * machine.statistics
            statistic_scale += slope**2
            machine.statistics -= STEP * slope / np.sqrt(statistic_scale)
            if len(bucket):
                each = np.repeat(np.arange(len(count)), count)
                share = (1 / np.maximum(count, 1)).astype(np.float32)
                used, at = np.unique(bucket, return_inverse=True)
                columns = [np.bincount(at, (side[:, i] * share)[each], len(used)) for i in range(width)]
                own = np.bincount(at, (miss * share**2)[each], len(used))
                slope = np.stack(columns, axis=1)
                slope[:, 1:] -= own[:, None] * machine.words[used, 1:]
                slope += DECAY * machine.words[used]
                word_scale[used] += slope**2
                machine.words[used] -= STEP * slope / np.sqrt(word_scale[used])
    return machine


def _scores(some: list[str], model: Machine, rows: WordRows) -> np.ndarray:
    score, _, _ = model.score(*inputs(some, rows))
    return 1 / (1 + np.exp(-np.clip(score.astype(np.float64), -500, 500)))


def _score_rows(batches: Iterator[pa.RecordBatch], machine) -> Iterator[pa.RecordBatch]:
    rows = WordRows(word_rows)
    for batch in slices(batches, 256):
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(_scores(texts(batch.column(1)), machine.value, rows))], ["doc_id", "score"])


def _good_rows(batches: Iterator[pa.RecordBatch], machine) -> Iterator[pa.RecordBatch]:
    rows = WordRows(word_rows)
    return kept_rows(batches, lambda some: _scores(some, machine.value, rows) >= GOOD)


def fitted(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: int = MAX_LABELLED):
    """A broadcast machine, fitted on at most ``limit`` labelled documents whose ids satisfy ``learn_from``."""
    return fitted_on_sample(docs, labels, "quality", learn_from, limit, fit)


def quality(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, score, predicted)`` for every document.

    ``predicted`` is 1, good, from a score of 0.7 on. NULL, empty and blank texts are
    scored by their size and structure alone. Without any label every document is
    good. Other columns of ``docs`` are ignored. An empty table gives no rows.
    """
    machine = fitted(docs, labels, learn_from, limit)
    found = map_batches(docs.select("doc_id", "text"), partial(_score_rows, machine=machine), "doc_id long, score double")
    return found.select("doc_id", "score", (F.col("score") >= GOOD).cast("int").alias("predicted"))


def good_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs``, in all their columns, that ``quality`` calls good."""
    return map_batches(docs, partial(_good_rows, machine=fitted(docs, labels, None, limit)), docs.schema)
