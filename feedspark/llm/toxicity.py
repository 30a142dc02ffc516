"""Toxic documents and the sentences that make them so, by multiple-instance learning.

Only whole documents are labelled, but a few sentences usually decide. Each
sentence gets a probability from the weights of its words, and a document is
toxic unless all of its sentences are clean (noisy-or):

    P(document) = 1 - product over sentences (1 - P(sentence))

The gradient of the document's loss flows to the sentences in proportion to their
share in it, so the model learns which sentences offend without being told. A
word counts through the word itself and through its beginnings, which carry over
to inflected forms that the sample does not hold.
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

WEIGHTS = 1 << 18
PREFIXES = range(3, 7)
SENTENCE_ENDS = ".!?…"
EDGES = "\"'.,;:!?…()[]{}<>*%$&#|-_=+/\\"
TOXIC = 0.7
EPOCHS, BATCH, STEP, DECAY = 12, 128, 0.15, 1e-4
# Toxic documents are rare; each counts as several clean ones.
TOXIC_COUNTS = 4.0


def word_features(word: str) -> list[int]:
    """Weights that a word uses: for itself, for each beginning, and for each beginning with the number of letters after it."""
    core = word.strip(EDGES)
    if not core:
        return []
    keys = [core + "\0"]
    for n in PREFIXES:
        if n <= len(core):
            keys += [core[:n], f"{core[:n]}\0{min(len(core) - n, 6)}"]
    return [zlib.crc32(x.encode()) % WEIGHTS for x in keys]


def sentences(some: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Words of all texts in lower case, the first word of each sentence, and each sentence's text."""
    words, first, owner = [], [], []
    for i, text in enumerate(some):
        begins = True
        for word in text.lower().split():
            if begins:
                first.append(len(words))
                owner.append(i)
            words.append(word)
            begins = word[-1] in SENTENCE_ENDS
    return words, np.array(first, np.int64), np.array(owner, np.int64)


def noisy_or(logits: np.ndarray, owner: np.ndarray, count: int) -> np.ndarray:
    """Log of the probability that all sentences of each text are clean."""
    return -np.bincount(owner, np.logaddexp(0, logits), count)


def fit(some: list[str], labels: np.ndarray) -> np.ndarray:
    """Weights, with the sentence bias last. Texts without words teach nothing."""
    weights = np.zeros(WEIGHTS + 1)
    weights[-1] = -5.0
    scale = np.full(WEIGHTS + 1, 1e-3)
    order = np.random.default_rng(1).permutation(len(some))
    prepared = []
    for at in range(0, len(some), BATCH):
        rows = order[at : at + BATCH]
        words, first, owner = sentences([some[i] for i in rows])
        if not words:
            continue
        number: dict[str, int] = {}
        index = np.fromiter((number.setdefault(w, len(number)) for w in words), np.int64, len(words))
        features = [word_features(w) for w in number]
        size = np.fromiter(map(len, features), np.int64, len(features))
        flat = np.array([f for fs in features for f in fs], np.int64)
        prepared.append((index.astype(np.int32), first, owner, np.repeat(np.arange(len(size), dtype=np.int32), size), flat.astype(np.int32), labels[rows]))
    for _ in range(EPOCHS):
        for index, first, owner, word, flat, wanted in prepared:
            total = np.bincount(word, weights[flat], int(index.max()) + 1)
            logits = np.add.reduceat(total[index], first) + weights[-1]
            clean = np.minimum(noisy_or(logits, owner, len(wanted)), -1e-9)
            toxic = -np.expm1(clean)
            # d loss / d logit of a sentence, through the log-probability that the text is clean
            flow = np.where(wanted > 0, -TOXIC_COUNTS * np.exp(clean) / toxic, 1.0)
            pull = flow[owner] / (1 + np.exp(-np.clip(logits, -30, 30)))
            length = np.diff(np.append(first, len(index)))
            by_word = np.bincount(index, np.repeat(pull, length), len(total))
            slope = np.bincount(flat, by_word[word], WEIGHTS + 1)
            slope[-1] = pull.sum()
            slope = slope / len(wanted) + DECAY * weights
            scale += slope**2
            weights -= STEP * slope / np.sqrt(scale)
    return weights.astype(np.float32)


class Scorer:
    """Scores texts; remembers what each word adds to its sentence."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights
        self.added = WordRows(self._added)

    def _added(self, words: list[str]) -> np.ndarray:
        features = [word_features(w) for w in words]
        size = np.fromiter(map(len, features), np.int64, len(features))
        flat = np.array([f for fs in features for f in fs], np.int64)
        return np.bincount(np.repeat(np.arange(len(size)), size), self.weights[flat], len(size)).astype(np.float32)

    def score(self, some: list[str]) -> tuple[np.ndarray, list[str | None]]:
        """Probability of each text, and the sentence that adds most to it."""
        words, first, owner = sentences(some)
        worst: list[str | None] = [None] * len(some)
        if not words:
            return np.zeros(len(some)), worst
        logits = np.add.reduceat(self.added(words), first).astype(np.float64) + self.weights[-1]
        ends = np.append(first, len(words))
        order = np.lexsort((-logits, owner))
        top = order[np.r_[True, owner[order][1:] != owner[order][:-1]]]
        for s in top.tolist():
            worst[owner[s]] = " ".join(words[ends[s] : ends[s + 1]])
        return -np.expm1(noisy_or(logits, owner, len(some))), worst


def _score_rows(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(weights.value)
    for batch in slices(batches, 256):
        scores, worst = scorer.score(texts(batch.column(1)))
        worst = [w if s >= TOXIC else None for w, s in zip(worst, scores)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores), pa.array(worst, pa.string())], ["doc_id", "score", "sentence"])


def _clean_rows(batches: Iterator[pa.RecordBatch], weights) -> Iterator[pa.RecordBatch]:
    scorer = Scorer(weights.value)
    return kept_rows(batches, lambda some: scorer.score(some)[0] < TOXIC)


def fitted(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: int = MAX_LABELLED):
    """Broadcast weights, fitted on at most ``limit`` labelled documents whose ids satisfy ``learn_from``."""
    return fitted_on_sample(docs, labels, "toxic", learn_from, limit, fit)


def toxicity(docs: DataFrame, labels: DataFrame, learn_from: Column | None = None, limit: int = MAX_LABELLED) -> DataFrame:
    """``(doc_id, score, predicted, sentence)`` for every document.

    ``predicted`` is 1 from a score of 0.7 on; ``sentence`` is then the one most to
    blame, in lower case, and NULL otherwise. NULL, empty and blank texts score 0.
    Without any label every score is near 0. Other columns of ``docs`` are ignored.
    An empty table gives no rows.
    """
    weights = fitted(docs, labels, learn_from, limit)
    found = map_batches(docs.select("doc_id", "text"), partial(_score_rows, weights=weights), "doc_id long, score double, sentence string")
    return found.select("doc_id", "score", (F.col("score") >= TOXIC).cast("int").alias("predicted"), "sentence")


def clean_documents(docs: DataFrame, labels: DataFrame, limit: int = MAX_LABELLED) -> DataFrame:
    """The rows of ``docs``, in all their columns, that ``toxicity`` does not call toxic."""
    return map_batches(docs, partial(_clean_rows, weights=fitted(docs, labels, None, limit)), docs.schema)
