"""Removal of passages that an earlier document already holds.

A passage is a window of ``window_words`` consecutive words. Each window is the
head of a suffix of its document, and a suffix tree over all documents would show
repeated passages as inner nodes at least that deep. The tree is never built as
a whole: suffixes are divided by a key taken from their first words, so suffixes
with equal heads always meet in the same group, and every group holds the part of
the tree below its key.

The key is the least hash among the word pairs of the head. Neighbouring suffixes
mostly share it, so a run of them travels as one row with its words. Within a group,
heads with the same words are one node; the suffixes in it that do not come from its
smallest document are repeats. Signatures only bring equal heads together: words are
compared before anything counts as a repeat. Frequent words travel as short codes that
no word in UTF-8 can be equal to.

Some word pairs are so frequent that the windows with their key would fill a task.
Keys are therefore counted first, and windows whose key is too frequent get a longer
one: the least hash of their runs of five words or, where that is too frequent as
well, the hash of the whole window. Equal windows still have equal keys.

A passage that a third of all documents share does not gather in one task: each
batch of documents settles its own repeats first and only sends the smallest
document of every node.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from itertools import chain, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedspark.llm.common import MULTIPLIER, least, map_batches, mixed, runs_of, sampled, saved, shuffles_removed, slices, texts

WINDOW_WORDS = 13
# Words of the grams whose least hash is a window's key; the longer ones are for frequent keys.
KEY_WORDS = (2, 5)
# Windows that may share a key before it counts as too frequent.
GROUP_WINDOWS = 1 << 20
# Keys are counted by their highest bits.
COUNTER_BITS = 20
# Documents that settle their repeats among themselves before anything is sent.
SETTLED = 2048
# Documents from which words with a short code are chosen, and the most words that get one.
CODED_FROM, CODED = 2_000, 60_000
# Bytes that UTF-8 never uses begin a code; no blank or control character continues it.
CODE_STARTS, CODE_REST = (0xC0, 0xC1, *range(0xF5, 0x100)), range(0x21, 0x100)
SIGNATURE_BITS = 64
# Bytes from which on two heads are compared by themselves.
LONG_HEAD = 1024
# Runs whose words are read at once.
READ_RUNS = 4096
RUNS = "key long, doc_id long, start int, length int, words binary"


def words_of(text: str) -> list[bytes]:
    """Words between ASCII blanks, unchanged."""
    return text.encode().split()


def short_codes(words: Iterable[bytes]) -> dict[bytes, bytes]:
    """Codes of two bytes for the first words, and of three for all that follow."""
    codes = chain(product(CODE_STARTS, CODE_REST), product(CODE_STARTS, CODE_REST, CODE_REST))
    return dict(zip(words, map(bytes, codes)))


def frequent_codes(docs: DataFrame) -> dict[bytes, bytes]:
    """Short codes for words that are frequent in a sample. Which words have one changes no result."""
    words = map_batches(sampled(docs, "doc_id", CODED_FROM), _word_count_rows, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    return short_codes([bytes(r.word) for r in words.filter("length(word) > 2").orderBy(F.desc("n"), "word").limit(CODED).collect()])


def _word_count_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        count = Counter(w for text in texts(batch.column(1)) for w in words_of(text))
        yield pa.RecordBatch.from_arrays([pa.array(list(count), pa.binary()), pa.array(list(count.values()), pa.int64())], ["word", "n"])


def _grams(hashes: np.ndarray, size: int) -> np.ndarray:
    """One hash per run of ``size`` word hashes, in order."""
    out = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for i in range(size):
        out = out * MULTIPLIER + hashes[i : i + len(out)]
    return mixed(out)


class Windows:
    """All windows of some word sequences: their sequence, first word, hashes and bytes.

    ``pieces`` are lists of words, and ``counts`` the words of each sequence in them.
    Without ``with_words`` there are only hashes.
    """

    def __init__(self, pieces: Iterable[list[bytes]], counts: Callable[[], np.ndarray], window: int, with_words: bool = True):
        hashes, sizes, data = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)], []
        for words in pieces:
            hashes.append(np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words)))
            if with_words:
                sizes.append(np.fromiter(map(len, words), np.int32, len(words)))
                data.append(b" ".join(words))
        self.count, self.window = counts(), window
        self.flat, self.data = np.concatenate(hashes), b" ".join(data)
        begin = np.cumsum(self.count) - self.count
        self.place = np.arange(len(self.flat)) - np.repeat(begin, self.count)
        self.valid = np.flatnonzero(self.place <= np.repeat(self.count - window, self.count))
        if with_words:
            begin = np.cumsum(np.concatenate([[0], *sizes]) + 1) - 1
            self.begin, self.end = begin[self.valid], begin[self.valid + window] - 1

    def per_window(self, values: np.ndarray) -> np.ndarray:
        """For each window the value of its sequence."""
        return np.repeat(values, self.count)[self.valid]

    def same(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether windows ``a`` have the same words as windows ``b``."""
        size = self.end[a] - self.begin[a]
        out = size == self.end[b] - self.begin[b]
        a, b = self.begin[a], self.begin[b]
        for i in np.flatnonzero(out & (size > LONG_HEAD) & (a != b)).tolist():
            out[i] = self.data[a[i] : a[i] + size[i]] == self.data[b[i] : b[i] + size[i]]
        todo = np.flatnonzero(out & (size <= LONG_HEAD) & (a != b))
        eight = np.ndarray(len(self.data) + 1, "<u8", self.data + bytes(8), strides=(1,))
        at = 0
        while len(todo):
            differ = eight[a[todo] + at] ^ eight[b[todo] + at]
            differ <<= (8 * np.maximum(0, 8 - (size[todo] - at))).astype(np.uint64)
            out[todo[differ != 0]] = False
            at += 8
            todo = todo[(differ == 0) & (size[todo] > at)]
        return out

    def signatures(self) -> np.ndarray:
        return _grams(self.flat, self.window)[self.valid] >> np.uint64(64 - SIGNATURE_BITS)

    def later(self, doc: np.ndarray) -> np.ndarray:
        """Which windows have the words of a window in a smaller document; ``doc`` is each window's."""
        signature, out = self.signatures(), np.zeros(len(doc), bool)
        left = np.arange(len(doc))
        while len(left):
            order = left[np.argsort(signature[left], kind="stable")]
            _, size = runs_of(np.r_[True, signature[order][1:] != signature[order][:-1]])
            order, size = order[np.repeat(size > 1, size)], size[size > 1]
            order = order[np.lexsort((doc[order], np.repeat(np.arange(len(size)), size)))]
            head = np.repeat(order[np.cumsum(size) - size], size)
            same = self.same(order, head)
            out[order] = same & (doc[order] > doc[head])
            left = order[~same]
        return out

    def keys(self, words: int) -> np.ndarray:
        """For each window the least hash of its grams of so many words."""
        words = min(words, self.window)
        return least(_grams(self.flat, words), self.window - words + 1)[self.valid]


def _windows_of(batch: pa.RecordBatch, window: int, codes: dict[bytes, bytes], with_words: bool = True) -> tuple[Windows, np.ndarray]:
    """Windows of a batch of documents, and the document of each."""
    ids, counts = [], []

    def pieces() -> Iterator[list[bytes]]:
        for doc_id, text in zip(batch.column(0).to_pylist(), texts(batch.column(1))):
            words = words_of(text)
            if len(words) >= window:
                ids.append(doc_id)
                counts.append(len(words))
                yield list(map(codes.get, words, words))

    found = Windows(pieces(), lambda: np.array(counts, np.int64), window, with_words)
    return found, found.per_window(np.array(ids, np.int64))


def _counter(key: np.ndarray) -> np.ndarray:
    return (key >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _count_rows(batches: Iterator[pa.RecordBatch], window: int, fewest: float, codes) -> Iterator[pa.RecordBatch]:
    """Windows by kind and counter of their key, where a task has more than ``fewest``."""
    total = np.zeros((len(KEY_WORDS), 1 << COUNTER_BITS), np.int64)
    for batch in slices(batches, SETTLED):
        found, doc = _windows_of(batch, window, codes.value, with_words=False)
        if len(doc):
            for kind, words in enumerate(KEY_WORDS):
                np.add.at(total[kind], _counter(found.keys(words)), 1)
    kind, counter = np.nonzero(total > fewest)
    yield pa.RecordBatch.from_arrays([pa.array(kind), pa.array(counter), pa.array(total[kind, counter])], ["kind", "counter", "windows"])


def frequent_keys(docs: DataFrame, window: int, most: int, codes) -> list[list[int]]:
    """For each kind of key the counters with more than ``most`` windows, and perhaps some with more than half as many.

    A task leaves out counters so small that all tasks together leave out at most half of ``most``.
    """
    fewest = most / 2 / max(1, docs.rdd.getNumPartitions())
    counts = map_batches(docs, partial(_count_rows, window=window, fewest=fewest, codes=codes), "kind long, counter long, windows long")
    rows = counts.groupBy("kind", "counter").agg(F.sum("windows").alias("windows")).filter(F.col("windows") > most / 2).collect()
    return [[r.counter for r in rows if r.kind == kind] for kind in range(len(KEY_WORDS))]


def _run_rows(batches: Iterator[pa.RecordBatch], window: int, frequent: list[list[int]], codes) -> Iterator[pa.RecordBatch]:
    """Runs of neighbouring windows with one key. Runs without words are repeats already."""
    marks = np.zeros((len(KEY_WORDS), 1 << COUNTER_BITS), bool)
    for mark, counters in zip(marks, frequent):
        mark[counters] = True
    for batch in slices(batches, SETTLED):
        found, doc = _windows_of(batch, window, codes.value)
        if not len(doc):
            continue
        start = found.place[found.valid].astype(np.int32)
        key = found.keys(KEY_WORDS[0])
        long = marks[0][_counter(key)]
        for mark, words in zip(marks[1:], KEY_WORDS[1:]):
            if long.any():
                key[long] = found.keys(words)[long]
                long &= mark[_counter(key)]
        key[long] = _grams(found.flat, window)[found.valid][long]
        settled = found.later(doc)
        key[settled] = mixed(doc[settled].view(np.uint64))
        breaks = np.r_[True, (doc[1:] != doc[:-1]) | (start[1:] != start[:-1] + 1) | (key[1:] != key[:-1]) | (settled[1:] != settled[:-1])]
        first, length = runs_of(breaks)
        ends = np.where(settled[first], found.begin[first], found.end[first + length - 1])
        sent = pa.array([found.data[a:b] for a, b in zip(found.begin[first].tolist(), ends.tolist())], pa.binary())
        columns = [pa.array(key[first].view(np.int64)), pa.array(doc[first]), pa.array(start[first]), pa.array(length.astype(np.int32))]
        yield pa.RecordBatch.from_arrays([*columns, sent], ["key", "doc_id", "start", "length", "words"])


def _repeat_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Runs of windows that a smaller document holds as well. Rows come sorted by key; a key may span batches."""
    kept: list[pa.RecordBatch] = []

    def repeats_in(table: pa.Table) -> pa.RecordBatch:
        key, doc, start, length = (table.column(i).to_numpy() for i in range(4))
        words = table.column(4).to_pylist()
        open_rows = np.fromiter(map(bool, words), bool, len(words))
        words = [x for x in words if x]
        pieces = (b" ".join(words[i : i + READ_RUNS]).split() for i in range(0, len(words), READ_RUNS))
        found = Windows(pieces, lambda: length[open_rows].astype(np.int64) + window - 1, window)
        docs = found.per_window(doc[open_rows])
        at = found.per_window(start[open_rows]) + found.place[found.valid].astype(np.int32)
        later = found.later(docs)
        docs, at = docs[later], at[later]
        first, run = runs_of(np.r_[True, (docs[1:] != docs[:-1]) | (at[1:] != at[:-1] + 1)]) if len(docs) else (np.zeros(0, int), np.zeros(0, int))
        columns = [np.r_[doc[~open_rows], docs[first]], np.r_[start[~open_rows], at[first]], np.r_[length[~open_rows], run]]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int32(), pa.int32()))], ["doc_id", "start", "length"])

    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        last = int(np.searchsorted(key, key[-1]))
        if last or kept and kept[-1].column(0)[0].as_py() != key[0]:
            yield repeats_in(pa.Table.from_batches([*kept, batch.slice(0, last)]))
            kept = []
        kept.append(batch.slice(last))
    if kept:
        yield repeats_in(pa.Table.from_batches(kept))


def keyed_runs(docs: DataFrame, window_words: int = WINDOW_WORDS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """Runs of windows with the key by which equal windows meet; different windows share a key ``group_windows`` times at most."""
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(np.iinfo(np.int64).max)).alias("doc_id"), "text")
    codes = docs.sparkSession.sparkContext.broadcast(frequent_codes(docs))
    frequent = frequent_keys(docs, window_words, group_windows, codes)
    return map_batches(docs, partial(_run_rows, window=window_words, frequent=frequent, codes=codes), RUNS)


def repeated_runs(docs: DataFrame, window_words: int = WINDOW_WORDS, group_windows: int = GROUP_WINDOWS) -> DataFrame:
    """``(doc_id, start, length)``: runs of windows whose words also begin in a smaller document."""
    runs = keyed_runs(docs, window_words, group_windows)
    return map_batches(runs.repartition("key").sortWithinPartitions("key"), partial(_repeat_rows, window=window_words), "doc_id long, start int, length int")


def _cut(text: str, runs: list[dict] | None, window: int) -> tuple[int, int, str]:
    """Words of a text, how many of them the runs cover, and the others."""
    words = words_of(text)
    if not runs:
        return len(words), 0, b" ".join(words).decode()
    covered = np.zeros(len(words) + 1, np.int32)
    for run in runs:
        covered[min(run["start"], len(words))] += 1
        covered[min(run["start"] + run["length"] + window - 1, len(words))] -= 1
    keep = np.cumsum(covered[:-1]) == 0
    return len(words), len(words) - int(keep.sum()), b" ".join([w for w, k in zip(words, keep.tolist()) if k]).decode()


def _word_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    kinds = (pa.int64(), pa.int64(), pa.string())
    for batch in slices(batches):
        rows = [_cut(text, runs, window) for text, runs in zip(texts(batch.column(1)), batch.column(2).to_pylist())]
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, t) for c, t in zip(zip(*rows), kinds))], ["doc_id", "n_words", "n_removed", "kept"])


def _text_rows(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """All columns with cut texts; the last column holds the runs and is dropped."""
    for batch in slices(batches):
        at = batch.schema.names.index("text")
        cut = [_cut(text, runs, window)[2] if runs else text for text, runs in zip(batch.column(at).to_pylist(), batch.columns[-1].to_pylist())]
        columns = [*batch.columns[:at], pa.array(cut, pa.string()), *batch.columns[at + 1 : -1]]
        yield pa.RecordBatch.from_arrays(columns, batch.schema.names[:-1])


def _with_runs(docs: DataFrame, window_words: int) -> DataFrame:
    with shuffles_removed(docs.sparkSession):
        runs = saved(repeated_runs(docs, window_words), "repeated-runs")
    found = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length")).alias("repeated_runs"))
    return docs.join(found, "doc_id", "left").select(*docs.columns, "repeated_runs")


def remove_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, kept)`` for every document.

    Removed is every word inside a window of ``window_words`` words that also begins
    in a document with a smaller ``doc_id``; a passage repeated only within one
    document stays. ``kept`` joins the other words by one space. NULL, empty and
    blank texts have no words, and texts shorter than a window lose none. Windows
    are compared word by word. A document without ``doc_id`` keeps
    all its words, and ``doc_id`` should name one text: rows that share one share their
    removed places. Other columns are ignored. An empty table gives no rows.
    """
    joined = _with_runs(docs.select("doc_id", "text"), window_words)
    return map_batches(joined, partial(_word_rows, window=window_words), "doc_id long, n_words long, n_removed long, kept string")


def without_repeats(docs: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """``docs`` in all its columns, with the words that ``remove_repeats`` removes cut from ``text``.

    Texts without such words stay as they are, blanks included.
    """
    return map_batches(_with_runs(docs, window_words), partial(_text_rows, window=window_words), docs.schema)
