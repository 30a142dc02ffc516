"""Collocations and whitening against brute force, on rows made up for the tests."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from feedspark.llm import phrases, whitening

COLUMNS = ["phrase", "a", "l", "r", "n", "score"]


def brute_collocations(rows, least, inside_percent, top):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    found, total = defaultdict(Counter), Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split("[.,;:!?\n-\r]", (text or "").translate(lower)):
            words = re.findall("[^ \t]+", piece)
            total[lang] += len(words)
            for size in (1, 2, 3):
                found[lang].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    out = {}
    for lang, count in found.items():
        candidates, kept = {p: a for p, a in count.items() if len(p) > 1 and a >= least}, []
        for p, a in candidates.items():
            inside = any(100 * b >= inside_percent * a and any(q[i : i + len(p)] == p for i in range(len(q) - len(p) + 1)) for q, b in candidates.items() if len(q) > len(p))
            if not inside:
                score, k = min((1000000 * a * a // (count[p[:k]] * count[p[k:]]), k) for k in range(1, len(p)))
                kept.append((" ".join(p), a, count[p[:k]], count[p[k:]], total[lang], score))
        kept.sort(key=lambda r: (-r[5], -r[1], r[0].encode()))
        if kept:
            out[lang] = kept[:top]
    return out


def ranked(df):
    out = defaultdict(list)
    for r in sorted(df.collect(), key=lambda r: (r.lang, r.rank)):
        out[r.lang].append(tuple(r[c] for c in COLUMNS))
        assert r["rank"] == len(out[r.lang])
    return dict(out)


def test_collocations_equal_brute_force(spark):
    rng = random.Random(5)
    words = ["New", "york", "the", "of", "é", "city", "a\x00b", "ß"]
    rows = [(rng.choice(["en", "de", None]), "".join(rng.choice(words) + rng.choice([" ", " ", " ", "\t", "  ", ". ", "\x0b"]) for _ in range(rng.randrange(90)))) for _ in range(120)]
    rows += [("en", None), ("en", ""), (None, " \n "), ("fr", "once only"), ("en", "new york city " * 400)]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, phrase string, n long").repartition(5)
    expected = brute_collocations(rows, 10, 50, 12)
    assert expected.keys() == {"en", "de", "und"}
    assert ranked(phrases.collocations(docs, top=12)) == expected
    assert phrases.collocations(docs.filter("false")).count() == 0


def test_phrase_trie_bursts_and_leaves_in_parts():
    """Whatever leaves early and however tables burst, the counts are the same."""
    rng = random.Random(3)
    texts = [" ".join(rng.choice("abcdefgh") for _ in range(200)) for _ in range(6)]

    def counted(most, left):
        trie, found = phrases.PhraseTrie(7, most), Counter()
        runs = []
        for text in texts:
            trie.add("en", [text])
            if left is not None:
                runs += trie.spill(left)
        runs += trie.spill()
        places = {}
        for run in runs:
            for row in run.to_pylist():
                at, data = 0, []
                for size, count in zip(np.frombuffer(row["ends"], "<i4"), np.frombuffer(row["counts"], "<i8")):
                    data.append(row["phrases"][at : at + size])
                    found[data[-1]] += int(count)
                    assert places.setdefault(data[-1], row["part"]) == row["part"]
                    at += size
                assert data == sorted(data)
        return found

    plain = counted(10**6, None)
    assert plain[b""] == 1200 and plain == counted(20, None) == counted(20, 100)


def check_whitened(rows, vectors, components):
    x = np.floor(1024 * np.array(vectors, float)) + 100_000
    n, total = len(x), x.sum(axis=0)
    covariance = np.cov(x.T, bias=True).reshape(x.shape[1], -1)
    variance, axes = np.linalg.eigh(covariance)
    assert len(rows) == n * components
    for c in range(1, components + 1):
        e, axis = variance[-c], axes[:, -c]
        got = np.array([r.whitened for r in rows if r.component == c])
        expected = (x - total / n) @ axis / np.sqrt(e)
        order = np.array([r.vec_id for r in rows if r.component == c])
        assert np.allclose(got, expected[order]) or np.allclose(got, -expected[order])
    for r in rows:
        assert r.n == n and int(r.deviation) == int(((n * x[r.vec_id] - total) ** 2).sum())
        assert r.explained == pytest.approx(variance[-r.component] / variance.sum()) and r.identity_error < 1e-6


def test_whitening_equals_plain_computation(spark):
    rng = np.random.default_rng(1)
    vectors = (rng.normal(size=(300, 5)) @ rng.normal(size=(5, 5))).astype(np.float32).astype(float)
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(900, None, "x"), (901, [], "x"), (902, [1.0, None, 0.0, 0.0, 0.0], "x"), (903, [float("nan")] * 5, "x"), (904, [float("inf")] + [0.0] * 4, "x"), (905, [1.0], "x"), (906, [1e300] * 5, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, whitened string").repartition(4)
    check_whitened(sorted(whitening.whiten(table, 3).collect(), key=lambda r: r.vec_id), vectors, 3)
    assert whitening.whiten(table, 8).count() == 300 * 5


def test_whitening_of_vectors_without_variance(spark):
    table = spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0])], "vec_id long, embedding array<double>")
    rows = whitening.whiten(table).collect()
    assert len(rows) == 4 and {(r.whitened, r.explained, r.identity_error, int(r.deviation)) for r in rows} == {(None, 0.0, None, 0)}
    assert whitening.whiten(table.filter("false")).count() == 0


def test_deviations_beyond_64_bits_are_exact():
    x = np.array([[2**31, 5], [-(2**31), 7]])
    n, total = 10**8, [3, 11]
    centred = whitening._centred(x, n, total)
    exact = [sum((n * int(v) - t) ** 2 for v, t in zip(row, total)) for row in x]
    assert [int(v) for v in whitening._squares(centred).to_pylist()] == exact


def test_phrases_leave_the_trie_in_portions(monkeypatch):
    """Sorting takes memory beside the trie, so few phrases are sorted at once, and none is lost."""
    monkeypatch.setattr(phrases, "PORTION", 100, raising=False)
    trie = phrases.PhraseTrie(partitions=4)
    trie.add("en", [f"w{i} w{i + 1} w{i + 2}" for i in range(500)])
    entries, largest = trie.entries(), max(map(len, trie.tables.values()))
    runs = [batch for batch in trie.spill() if batch["phrases"][0].as_py()]
    sizes = [sum(len(ends.as_py()) // 4 for ends in batch["ends"]) for batch in runs]
    assert sum(sizes) == entries and max(sizes) < 100 + largest
