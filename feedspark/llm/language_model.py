"""A hidden Markov language model, trained by Baum-Welch over all partitions.

Every word comes from a hidden state, and states follow each other by fixed odds.
Training goes over the training texts again and again: each task works out how
often it expects every state to emit each word and to follow each state, the
expected counts are added up across tasks, and the sums are the next model.

The most frequent words are emitted one by one. All others share one emission,
times a plain estimate of the word among the rare ones, which needs no table of
all words in any single place. The likelihood of a text is exact: a scaled forward
recursion sums over all sequences of states.

The first model comes from a few rounds over a small sample; it only decides
where training starts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import map_batches, sampled, saved, slices, texts

STATES = 8
# Words with an emission of their own; the next number stands for all rare words.
FREQUENT = 65_535
# Tokens of a piece; the pieces of all texts are learnt side by side.
SEQUENCE = 128
# Pieces that a task learns at once, and those whose products of odds it works out at once.
LANES, PRODUCT_LANES = 4096, 512
# Texts of the sample that training starts from, rounds over it, and rounds over everything.
START_TEXTS, START_ROUNDS, ROUNDS = 2_000, 12, 2
# Part of each emission that stays with the words' overall frequency.
SMOOTHING = 0.02
END = b""
ENCODED = "row long, doc_id long, learnt boolean, n_tokens long, n_known long, log_counts double, ids binary, rare array<binary>"


def tokens(text: str) -> list[bytes]:
    """Words between ASCII blanks, A to Z in lower case, and an end."""
    return [*text.encode().lower().split(), END]


def _count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, 4096):
        count = Counter()
        for text in texts(batch.column(0)):
            count.update(tokens(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], ["word", "n"])


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, n)`` over all texts; the end of a text is the empty word."""
    return map_batches(docs.select("text"), _count_rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def frequent_words(counts: DataFrame, most: int = FREQUENT) -> DataFrame:
    """The words above a count that at most ``most`` words reach.

    The limit is found from how many words have counts of each size, in steps of a
    sixteenth of a power of two, so no task sorts or sends its own list of top words.
    Of the size at which the room runs out, words are chosen by a hash.
    """
    size = F.floor(F.log2("n") * 16)
    room, chosen = most, F.lit(False)
    for row in sorted(counts.groupBy(size.alias("size")).count().collect(), reverse=True):
        if row["count"] > room:
            part = max(0.0, room - 5 * room**0.5) / row["count"]
            chosen |= (size == row["size"]) & (F.pmod(F.xxhash64("word"), F.lit(1 << 30)) < part * (1 << 30))
            break
        room -= row["count"]
        chosen |= size == row["size"]
    return counts.filter(chosen).limit(most)


def _encode_rows(batches: Iterator[pa.RecordBatch], frequent) -> Iterator[pa.RecordBatch]:
    """Word numbers of each text, its rare words, and what its frequent words add to the counts."""
    words, counts = frequent.value
    number = {w: i for i, w in enumerate(words)}
    log_counts = np.append(np.log10(counts + 1.0), 0.0)
    first = TaskContext.get().partitionId() << 40
    for batch in slices(batches):
        rows = []
        for text in texts(batch.column(1)):
            some = tokens(text)
            ids = np.fromiter((number.get(w, len(words)) for w in some), "<u2", len(some))
            rare = np.flatnonzero(ids == len(words)).tolist()
            rows.append((len(some), len(some) - len(rare), float(log_counts[ids].sum()), ids.tobytes(), [some[i] for i in rare]))
        kinds = (pa.int64(), pa.int64(), pa.float64(), pa.binary(), pa.list_(pa.binary()))
        columns = [pa.array(c, t) for c, t in zip(zip(*rows), kinds)]
        number_of_row = pa.array(np.arange(first, first + len(rows)))
        first += len(rows)
        yield pa.RecordBatch.from_arrays([number_of_row, batch.column(0), batch.column(2), *columns], ["row", "doc_id", "learnt", "n_tokens", "n_known", "log_counts", "ids", "rare"])


class Model:
    """First-state odds, odds of the next state (rows: from), and emissions (rows: words)."""

    def __init__(self, first: np.ndarray, follow: np.ndarray, emit: np.ndarray):
        self.first, self.follow, self.emit = first, follow, emit

    @classmethod
    def untrained(cls, share: np.ndarray) -> Model:
        random = np.random.default_rng(1)
        emit = share[:, None] * random.uniform(0.5, 1.5, (len(share), STATES))
        follow = np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
        return cls(np.full(STATES, 1 / STATES), follow, emit / emit.sum(axis=0))

    def retrained(self, first: np.ndarray, follow: np.ndarray, emit: np.ndarray, share: np.ndarray) -> Model:
        """The model that expected counts give, each smoothed a little."""
        first = (first + 1) / (first + 1).sum()
        follow = (follow + 1) / (follow + 1).sum(axis=1, keepdims=True)
        emit = emit / np.maximum(emit.sum(axis=0), 1e-300)
        emit = (1 - SMOOTHING) * emit + SMOOTHING * share[:, None]
        return Model(first, follow, emit / emit.sum(axis=0))

    def log_likelihood(self, some: list[np.ndarray]) -> np.ndarray:
        """Natural log-probability of each sequence, by the scaled forward recursion."""
        size = np.fromiter(map(len, some), np.int64, len(some))
        order = np.argsort(-size, kind="stable")
        flat, begin = np.concatenate([some[i] for i in order]), np.cumsum(size[order]) - size[order]
        out, rows = np.zeros(len(some)), len(some)
        forward = np.tile(self.first, (rows, 1))
        for t in range(int(size.max())):
            while size[order[rows - 1]] <= t:
                rows -= 1
            if t:
                forward = forward[:rows] @ self.follow
            forward = forward * self.emit[flat[begin[:rows] + t]]
            scale = forward.sum(axis=1)
            out[:rows] += np.log(scale)
            forward /= scale[:, None]
        found = np.empty(len(some))
        found[order] = out
        return found

    def expected(self, some: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected counts of first states, of state pairs, and of words by state.

        Texts are cut into pieces, but the counts are those of whole texts: what comes
        before and after a piece is carried into it.
        """
        parts = [x[i : i + SEQUENCE] for x in some for i in range(0, len(x), SEQUENCE)]
        count = np.fromiter((-(-len(x) // SEQUENCE) for x in some), np.int64, len(some))
        order = np.argsort([-len(x) for x in parts], kind="stable")
        borders = self._borders(parts, count)
        found = []
        for at in range(0, len(order), LANES):
            chosen = order[at : at + LANES]
            found.append(self._expected([parts[i] for i in chosen], *(x[chosen] for x in borders)))
        return tuple(sum(x) for x in zip(*found))

    def _side_by_side(self, parts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Words of pieces that are sorted from long to short, and how many pieces have more than t tokens."""
        size = np.fromiter(map(len, parts), np.int64, len(parts))
        word = np.zeros((int(size[0]), len(parts)), np.int64)
        for i, x in enumerate(parts):
            word[: len(x), i] = x
        return word, np.searchsorted(-size, -np.arange(len(word)), side="left")

    def _products(self, parts: list[np.ndarray]) -> np.ndarray:
        """Odds of each piece by its first (rows) and last state, up to a factor for each piece."""
        word, live = self._side_by_side(parts)
        out = np.zeros((len(parts), STATES, STATES))
        for t, (words, n) in enumerate(zip(word, live)):
            emitted = self.emit[words[:n]]
            emitted /= emitted.max(axis=1, keepdims=True)
            if t:
                out[:n] = (out[:n].reshape(-1, STATES) @ self.follow).reshape(n, STATES, STATES) * emitted[:, None, :]
            else:
                out[:, range(STATES), range(STATES)] = emitted
            if t % 16 == 15:
                out[:n] /= out[:n].max(axis=(1, 2), keepdims=True)
        return out

    def _borders(self, parts: list[np.ndarray], count: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each piece the odds of the state before it (zero at the start of a text), of its first state, and
        of all that follows by its last state. ``count`` holds the pieces of each text."""
        before, first, after = np.zeros((len(parts), STATES)), np.tile(self.first, (len(parts), 1)), np.ones((len(parts), STATES))
        begin = np.cumsum(count) - count
        cut = np.flatnonzero(np.repeat(count > 1, count))
        cut = cut[np.argsort([-len(parts[i]) for i in cut], kind="stable")]
        product, place = [np.zeros((0, STATES, STATES))], np.zeros(len(parts), np.int64)
        for at in range(0, len(cut), PRODUCT_LANES):
            product.append(self._products([parts[i] for i in cut[at : at + PRODUCT_LANES]]))
        product, place[cut] = np.concatenate(product), np.arange(len(cut))
        for k in range(1, int(count.max())):
            at = begin[count > k] + k
            ended = np.einsum("ni,nij->nj", first[at - 1], product[place[at - 1]])
            before[at] = ended / ended.sum(axis=1, keepdims=True)
            first[at] = before[at] @ self.follow
        for k in range(int(count.max()) - 1, 0, -1):
            at = begin[count > k] + k
            ahead = np.einsum("nij,nj->ni", product[place[at]], after[at]) @ self.follow.T
            after[at - 1] = ahead / ahead.sum(axis=1, keepdims=True)
        return before, first, after

    def _expected(self, parts: list[np.ndarray], before: np.ndarray, first: np.ndarray, after: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """``expected`` for pieces that are sorted from long to short, with their ``_borders``."""
        word, live = self._side_by_side(parts)
        longest, lanes = word.shape
        emitted = self.emit[word]
        forward, scale = np.zeros((longest, lanes, STATES)), np.ones((longest, lanes))
        for t in range(longest):
            n = live[t]
            now = emitted[t, :n] * (forward[t - 1, :n] @ self.follow if t else first)
            scale[t, :n] = now.sum(axis=1)
            forward[t, :n] = now / scale[t, :n, None]
        last = forward[np.fromiter(map(len, parts), np.int64, lanes) - 1, np.arange(lanes)]
        backward = after / (last * after).sum(axis=1, keepdims=True)
        follow = np.zeros((STATES, STATES))
        for t in range(longest - 1, -1, -1):
            n = live[t]
            ahead = emitted[t, :n] * backward[:n] / scale[t, :n, None]
            follow += (forward[t - 1, :n] if t else before).T @ ahead
            forward[t, :n] *= backward[:n]
            backward[:n] = ahead @ self.follow.T
        flat = word.ravel()
        emit = np.stack([np.bincount(flat, forward[:, :, k].ravel(), len(self.emit)) for k in range(STATES)], axis=1)
        return forward[0][~before.any(axis=1)].sum(axis=0), follow * self.follow, emit


def _ids(column: pa.Array) -> list[np.ndarray]:
    return [np.frombuffer(x, "<u2") for x in column.to_pylist()]


def _expected_rows(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Expected counts of one task: a row per word, then one for first states and one for each state's followers."""
    total = [np.zeros(STATES), np.zeros((STATES, STATES)), np.zeros_like(model.value.emit)]
    for batch in slices(batches, 512):
        for kept, new in zip(total, model.value.expected(_ids(batch.column(0)))):
            kept += new
    first, follow, emit = total
    rows = np.concatenate([emit, first[None, :], follow])
    used = np.flatnonzero(rows.any(axis=1))
    counts = pa.FixedSizeListArray.from_arrays(pa.array(rows[used].ravel()), STATES).cast(pa.list_(pa.float64()))
    yield pa.RecordBatch.from_arrays([pa.array(used), counts], ["row", "counts"])


def train(encoded: DataFrame, share: np.ndarray) -> Model:
    """Baum-Welch over the rows that may be learnt; ``share`` is each word number's part of all tokens."""
    learnt = encoded.filter("learnt").select("doc_id", "ids")
    start = sampled(learnt, "doc_id", START_TEXTS).toPandas()
    model = Model.untrained(share)
    if start.empty:
        return model
    some = [np.frombuffer(x, "<u2") for x in start["ids"]]
    for _ in range(START_ROUNDS):
        model = model.retrained(*model.expected(some), share)
    spark, words = encoded.sparkSession, len(share)
    for _ in range(ROUNDS):
        shared = spark.sparkContext.broadcast(model)
        parts = map_batches(learnt.select("ids"), partial(_expected_rows, model=shared), "row long, counts array<double>")
        sums = parts.groupBy("row").agg(*[F.sum(F.col("counts")[k]).alias(f"s{k}") for k in range(STATES)]).toPandas()
        rows = np.zeros((words + 1 + STATES, STATES))
        rows[sums["row"].to_numpy()] = sums[[f"s{k}" for k in range(STATES)]].to_numpy()
        model = model.retrained(rows[words], rows[words + 1 :], rows[:words], share)
    return model


def _score_rows(batches: Iterator[pa.RecordBatch], model) -> Iterator[pa.RecordBatch]:
    """Replace the last column, the word numbers, by the score of each text."""
    for batch in slices(batches, 4096):
        found = model.value.log_likelihood(_ids(batch.columns[-1])) / np.log(10)
        yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(found)], [*batch.schema.names[:-1], "model_score"])


def score_texts(docs: DataFrame, learn_from: Column | None = None) -> DataFrame:
    """``(doc_id, learnt, n_tokens, n_known, train_tokens, base_score, score)`` for every document.

    The model learns from documents that satisfy ``learn_from`` (all by default). A
    token is a word or the end of the text, so NULL and empty texts have one token.
    ``n_known`` counts tokens that occur in the training texts, which hold
    ``train_tokens``. ``score`` is the model's log10 probability of the text, and
    ``base_score`` that of word frequencies with one added to each count. Words that
    training never saw share one probability in both. Repeated rows and ids are scored
    row by row. An empty table gives no rows.
    """
    spark = docs.sparkSession
    marked = docs.select("doc_id", "text", F.coalesce(F.lit(True) if learn_from is None else learn_from, F.lit(False)).alias("learnt"))
    counts = saved(word_counts(marked.filter("learnt")), "word-counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("n")).first()
    top = frequent_words(counts).toPandas()
    frequent = np.array(top["n"], np.int64)
    shared = spark.sparkContext.broadcast(([bytes(w) for w in top["word"]], frequent))
    encoded = saved(map_batches(marked.select("doc_id", "text", "learnt"), partial(_encode_rows, frequent=shared), ENCODED), "encoded")

    rare_tokens, rare_words = total[0] - int(frequent.sum()), total[1] - len(frequent)
    share = np.append(frequent, rare_tokens + 1.0)
    model = spark.sparkContext.broadcast(train(encoded, share / share.sum()))

    rare = encoded.select("row", F.explode("rare").alias("word")).join(counts, "word", "left")
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.count(F.lit(1)).alias("rare_all"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + F.lit(1.0))).alias("rare_counts")
    )
    kinds = ENCODED.replace("ids binary, rare array<binary>", "model_score double")
    scored = map_batches(encoded.drop("rare"), partial(_score_rows, model=model), kinds)
    joined = scored.join(rare, "row", "left").na.fill(0, ["rare_known", "rare_all", "rare_counts"])
    all_log, rare_log = float(np.log10(total[0] + total[1] + 1)), float(np.log10(rare_tokens + rare_words + 1))
    return joined.select(
        "doc_id",
        "learnt",
        "n_tokens",
        (F.col("n_known") + F.col("rare_known")).alias("n_known"),
        F.lit(total[0]).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("rare_counts") - F.col("n_tokens") * F.lit(all_log)).alias("base_score"),
        (F.col("model_score") + F.col("rare_counts") - F.col("rare_all") * F.lit(rare_log)).alias("score"),
    )
