"""Collocations: phrases whose words stand together more often than their parts suggest.

Each task counts the phrases of its texts in a shallow trie. A branch is keyed by the
id of its first word, or by a range of ids for rare words, and holds a hash table of the
phrases below it; a table that grows too large bursts into branches by the second word. When the trie is full, its largest
subtrees leave it whole, as sorted runs of phrases, each for the partition that their
first two words name. All runs of a partition meet in one task, which merges them.
Words that begin very many phrases so spread over as many partitions as words follow them.

Phrases below the least count go in the merge, so what is scored afterwards is small.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedspark.llm.common import binary_array, map_batches, mixed, runs_of, saved, slices

MOST_WORDS = 3
LEAST_COUNT = 10
TOP = 2000
NO_LANGUAGE = "und"
# Entries of a hash table before it bursts, and of a trie before subtrees leave it.
BURST = 1 << 16
FULL = 2 << 20
# Entries that are sorted at once when subtrees leave.
PORTION = 1 << 18
# Bits of a word id within a phrase; ids begin anew when they run out.
ID_BITS = 21
ID_MASK = (1 << ID_BITS) - 1
# Words with a branch of their own; later ones share one for each range of so many bits.
OWN_BRANCH, RANGE_BITS = 2048, 14
# Partitions that the runs of one input partition are dealt to.
SPREAD = 16
RUNS = "lang string, part long, phrases binary, ends binary, counts binary"
COUNTS = "lang string, phrase string, size int, count long"

# What separates pieces becomes a line end, tabs become blanks, and A to Z become small.
_PIECES = bytes.maketrans(b".,;:!?\x0a\x0b\x0c\x0d\x09ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"\n" * 10 + b" abcdefghijklmnopqrstuvwxyz")
GAP, END = 0, 1


class WordIds(dict):
    """Ids of words in the order in which they are met, and a hash of each that all tasks share."""

    def __init__(self) -> None:
        super().__init__({b"": GAP, b"\n": END})
        self.hashes = array("Q", [0, 0])

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        self.hashes.append(xxhash.xxh3_64_intdigest(word))
        return number


def _branch(ids: np.ndarray) -> np.ndarray:
    """The branch of each word: its own for those met early, which most frequent words are, or one for a range of ids."""
    return np.where(ids < OWN_BRANCH, ids, OWN_BRANCH + (ids >> RANGE_BITS))


class PhraseTrie:
    """Counts of one task's phrases by language.

    ``tables`` maps a prefix to counts of the phrases below it. A prefix is the branch of
    the first word, or those of the first two where the first one's table has burst. A
    phrase is the ids of its words, packed.
    """

    def __init__(self, partitions: int, most: int = BURST):
        self.ids, self.partitions, self.most = WordIds(), partitions, most
        self.tables: dict[tuple[str, int], Counter] = {}
        self.burst: dict[str, set[int]] = {}
        self.words: Counter = Counter()

    def add(self, lang: str, texts: list[str]) -> None:
        data = "\n".join(texts).encode().translate(_PIECES).replace(b"\n", b" \n ")
        tokens = data.split(b" ")
        ids = np.fromiter(map(self.ids.__getitem__, tokens), np.int64, len(tokens))
        ids = np.append(ids[ids != GAP], END)
        inside = ids != END
        self.words[lang] += int(inside.sum())
        key = ids << (2 * ID_BITS)
        phrases = [key[inside]]
        for shift, step in ((ID_BITS, 1), (0, 2)):
            inside = inside[:-1] & (ids[step:] != END)
            key = key[:-1] | (ids[step:] << shift)
            phrases.append(key[inside])
        found = np.sort(np.concatenate(phrases))
        if len(found):
            self._count(lang, found)

    def _prefixes(self, lang: str, phrases: np.ndarray) -> np.ndarray:
        first = phrases >> (2 * ID_BITS)
        burst = np.zeros(OWN_BRANCH, bool)
        burst[list(self.burst.setdefault(lang, set()))] = True
        split = burst[np.minimum(first, OWN_BRANCH - 1)] & (first < OWN_BRANCH)
        return _branch(first) << ID_BITS | np.where(split, _branch(phrases >> ID_BITS & ID_MASK) + 1, 0)

    def _count(self, lang: str, phrases: np.ndarray) -> None:
        prefix = self._prefixes(lang, phrases)
        begin, size = runs_of(np.r_[True, prefix[1:] != prefix[:-1]])
        listed = phrases.tolist()
        for at, length, name in zip(begin.tolist(), size.tolist(), prefix[begin].tolist()):
            table = self.tables.get((lang, name))
            if table is None:
                table = self.tables[lang, name] = Counter()
            table.update(listed[at : at + length])
            if len(table) > self.most and name >> ID_BITS < OWN_BRANCH and not name & ID_MASK:
                self._split(lang, name)

    def _split(self, lang: str, name: int) -> None:
        """Give the second words below a table tables of their own."""
        self.burst[lang].add(name >> ID_BITS)
        counts = self.tables.pop((lang, name))
        prefixes = self._prefixes(lang, np.fromiter(counts, np.int64, len(counts)))
        for prefix, (phrase, count) in zip(prefixes.tolist(), counts.items()):
            self.tables.setdefault((lang, prefix), Counter())[phrase] = count

    def entries(self) -> int:
        return sum(map(len, self.tables.values()))

    def spill(self, left: int = 0) -> Iterator[pa.RecordBatch]:
        """Take out the largest subtrees, until at most ``left`` entries remain, as sorted runs.

        They leave in portions, and each table is given up before the next one is read, so
        the sorted copies stay small next to the trie.
        """
        have = self.entries()
        words = list(self.ids)
        whole, spaced = pa.array(words, pa.binary()), pa.array([b"", b"", *(b" " + w for w in words[2:])], pa.binary())
        rank = np.empty(len(words), np.int64)  # phrases are sorted by numbers instead of words
        rank[pc.sort_indices(whole).to_numpy().astype(np.int64)] = np.arange(len(words))
        del words
        hashes = np.array(self.ids.hashes, np.uint64)

        def run(lang: str, tables: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            phrase, count = map(np.concatenate, zip(*tables))
            one, two, three = phrase >> (2 * ID_BITS), phrase >> ID_BITS & ID_MASK, phrase & ID_MASK
            part = (mixed(hashes[one] * np.uint64(3) + hashes[two]) % np.uint64(self.partitions)).astype(np.int64)
            by = np.lexsort((rank[one] << (2 * ID_BITS) | rank[two] << ID_BITS | rank[three], part))
            text = pc.binary_join_element_wise(whole.take(pa.array(one[by])), spaced.take(pa.array(two[by])), spaced.take(pa.array(three[by])), pa.scalar(b""))
            return _packed(lang, part[by], text, count[by])

        leaving: dict[str, list[tuple[np.ndarray, np.ndarray]]] = {}
        size: Counter = Counter()
        for lang, name in sorted(self.tables, key=lambda k: -len(self.tables[k])):
            if have <= left:
                break
            table = self.tables.pop((lang, name))
            have -= len(table)
            size[lang] += len(table)
            leaving.setdefault(lang, []).append((np.fromiter(table, np.int64, len(table)), np.fromiter(table.values(), np.int64, len(table))))
            del table
            if size[lang] >= PORTION:
                yield run(lang, leaving.pop(lang))
                del size[lang]
        for lang, tables in leaving.items():
            yield run(lang, tables)
        if not left:
            yield from self._totals()
            self.ids = WordIds()
            self.burst.clear()

    def _totals(self) -> Iterator[pa.RecordBatch]:
        """The number of words of each language, as the count of the empty phrase."""
        for lang, total in self.words.items():
            yield _packed(lang, np.zeros(1, np.int64), pa.array([b""], pa.binary()), np.array([total]))
        self.words.clear()


def _packed(lang: str, part: np.ndarray, text: pa.Array, count: np.ndarray) -> pa.RecordBatch:
    """One row for each partition: its phrases end to end, where each ends, and their counts."""
    begin, size = runs_of(np.r_[True, part[1:] != part[:-1]])
    _, offsets, data = text.buffers()
    offsets = np.frombuffer(offsets, np.int32)[text.offset : text.offset + len(text) + 1]
    data = np.frombuffer(data, np.uint8)[: offsets[-1]] if data else np.zeros(0, np.uint8)
    length = np.diff(offsets).astype("<i4").view(np.uint8)
    last = begin + size
    columns = [pa.array([lang] * len(begin)), pa.array(part[begin]), binary_array(data, offsets[last]), binary_array(length, last * 4), binary_array(count.astype("<i8").view(np.uint8), last * 8)]
    return pa.RecordBatch.from_arrays(columns, ["lang", "part", "phrases", "ends", "counts"])


def _run_rows(batches: Iterator[pa.RecordBatch], partitions: int) -> Iterator[pa.RecordBatch]:
    trie = PhraseTrie(partitions)
    for batch in slices(batches, 512):
        by_lang: dict[str, list[str]] = {}
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            if text:
                by_lang.setdefault(NO_LANGUAGE if lang is None else lang, []).append(text)
        for lang, texts in by_lang.items():
            trie.add(lang, texts)
        if len(trie.ids) > 1 << (ID_BITS - 1):
            yield from trie.spill()
        elif trie.entries() > FULL:
            yield from trie.spill(FULL // 2)
    yield from trie.spill()


def _merged_rows(batches: Iterator[pa.RecordBatch], least: int) -> Iterator[pa.RecordBatch]:
    """Phrases of each language and partition that are frequent enough. Rows come sorted by both."""
    held: list[tuple] = []
    group = None

    def merged() -> pa.RecordBatch:
        lengths = np.concatenate([np.frombuffer(e, "<i4") for _, e, _ in held])
        text = pa.Array.from_buffers(pa.large_binary(), len(lengths), [None, pa.py_buffer(np.r_[0, np.cumsum(lengths, dtype=np.int64)]), pa.py_buffer(b"".join(p for p, _, _ in held))])
        table = pa.table({"phrase": text, "count": np.concatenate([np.frombuffer(c, "<i8") for _, _, c in held])})
        table = table.group_by("phrase", use_threads=False).aggregate([("count", "sum")])
        table = table.filter(pc.or_(pc.greater_equal(table["count_sum"], least), pc.equal(table["phrase"], pa.scalar(b"", pa.large_binary()))))
        phrase = table["phrase"].combine_chunks().cast(pa.binary()).cast(pa.string())
        blanks = pc.add(pc.count_substring(phrase, " "), 1)
        size = pc.if_else(pc.equal(phrase, ""), 0, blanks).cast(pa.int32())
        return pa.RecordBatch.from_arrays([pa.array([group[0]] * len(phrase), pa.string()), phrase, size, table["count_sum"].combine_chunks()], ["lang", "phrase", "size", "count"])

    for batch in batches:
        for lang, part, *run in zip(*(c.to_pylist() for c in batch.columns)):
            if group != (lang, part) and held:
                yield merged()
                held.clear()
            group = lang, part
            held.append(run)
    if held:
        yield merged()


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT) -> DataFrame:
    """``(lang, phrase, size, count)`` of all phrases of up to three words met ``least`` times or more.

    The empty phrase of size 0 has the number of all words of the language.
    """
    docs = docs.select("lang", "text")
    partitions = SPREAD * max(1, docs.rdd.getNumPartitions())
    runs = map_batches(docs, partial(_run_rows, partitions=partitions), RUNS)
    return map_batches(runs.repartition("lang", "part").sortWithinPartitions("lang", "part"), partial(_merged_rows, least=least), COUNTS)


def _words(phrase: Column, begin: int, size: Column | int) -> Column:
    return F.array_join(F.slice(F.split(phrase, " "), begin, size), " ")


def collocations(docs: DataFrame, least: int = LEAST_COUNT, inside_percent: int = 50, top: int = TOP) -> DataFrame:
    """The highest-scoring phrases of two or three words in each language of ``docs`` (``lang``, ``text``).

    A to Z count as small letters. Phrases stay within pieces that end at ``.,;:!?`` or a
    line end; words stand between blanks or tabs. A phrase counts ``a`` times; cut in two
    after its first words, the parts count ``l`` and ``r`` times, and the score is
    floor(1000000 * a * a / (l * r)) for the cut where it is lowest, the first of several.
    A phrase below ``least`` is no candidate, and one is dropped if a longer candidate
    holds it in at least ``inside_percent`` of its places. Result: ``lang, rank, phrase, a, l,
    r, n, score``; ``n`` counts the words of the language, and equal scores rank by falling
    ``a``, then by phrase.

    NULL in ``lang`` is the language ``und``; NULL, empty and blank texts have no words.
    Repeated rows all count and other columns are ignored. An empty table gives no rows.
    """
    counts = saved(phrase_counts(docs, least), "phrase-counts")
    part = counts.filter("size > 0").select("lang", F.col("phrase").alias("part"), F.col("count").alias("part_count"))
    phrases = counts.filter("size > 1").select("lang", "phrase", "size", F.col("count").alias("a"))
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    left, right = part.toDF("lang", "left", "l"), part.toDF("lang", "right", "r")
    cuts = cuts.withColumns({"left": _words(F.col("phrase"), 1, F.col("k")), "right": F.array_join(F.slice(F.split("phrase", " "), F.col("k") + 1, F.lit(MOST_WORDS)), " ")})
    cuts = cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"])
    # Up to 38 digits are exact: a million times a square takes 32 when a language has 10^13 words.
    score = F.expr("cast(a as decimal(15,0)) * cast(a as decimal(15,0)) * cast(1000000 as decimal(7,0)) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))")
    best = cuts.withColumn("score", score).groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r", "size")).alias("cut")).select("lang", "phrase", "cut.*")
    inner = phrases.filter("size > 2").select("lang", F.explode(F.array_distinct(F.array(_words(F.col("phrase"), 1, 2), _words(F.col("phrase"), 2, 2)))).alias("phrase"), F.col("a").alias("longer"))
    inner = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = best.join(inner, ["lang", "phrase"], "left").filter(F.col("longer").isNull() | (100 * F.col("longer") < inside_percent * F.col("a")))
    # A language may hold most phrases: shares of them are ranked first.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    share = F.pmod(F.hash("phrase"), F.lit(64))
    for keys in (["lang", "share"], ["lang"]):
        kept = kept.withColumn("share", share).withColumn("rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order)).cast("long")).filter(F.col("rank") <= top)
    totals = counts.filter("size = 0").groupBy("lang").agg(F.sum("count").alias("n"))
    return kept.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
