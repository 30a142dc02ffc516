"""Removal of repeated byte strings against brute force, on texts made up for the test."""

import random

import numpy as np
import pytest

from feedspark.llm import repeats, suffixes


def brute_force(rows, window):
    owner, out = {}, []
    texts = [(2**63 - 1 if i is None else i, (t or "").encode()) for i, t in rows]
    for i, t in texts:
        for at in range(len(t) - window + 1):
            owner[t[at : at + window]] = min(i, owner.get(t[at : at + window], i))
    for (i, t), (doc_id, _) in zip(texts, rows):
        gone = np.zeros(len(t) + 1, bool)
        for at in range(len(t) - window + 1):
            if owner[t[at : at + window]] < i:
                gone[at : at + window] = True
        spans = int((gone[1:] < gone[:-1]).sum())
        out.append((doc_id, len(t), int(gone.sum()), spans, bytes(b for b, g in zip(t, gone) if not g)))
    return sorted(out, key=str)


def texts_with_repeats(rng, n):
    shared = ["".join(rng.choice("ab é") for _ in range(rng.randrange(10, 90))) for _ in range(6)]
    return ["".join(rng.choice(shared) if rng.random() < 0.5 else "".join(rng.choice("abcdefgh ") for _ in range(rng.randrange(40))) for _ in range(rng.randrange(9))) for _ in range(n)]


@pytest.mark.parametrize("most", [suffixes.BLOCK_BYTES, 300])
def test_removed_bytes_equal_brute_force(spark, most):
    """With small blocks, many are too large to be sorted at once."""
    rng = random.Random(7)
    rows = list(enumerate(texts_with_repeats(rng, 150)))
    rows += [(500, rows[3][1]), (501, rows[3][1]), (502, None), (503, ""), (None, rows[9][1] + "x"), (7, rows[8][1] * 2), (7, "a" * 300), (504, "a" * 170), (505, "x" * 49)]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(3)
    got = suffixes.remove_repeated_bytes(docs, rounds=2, most=most).collect()
    assert sorted([(r.doc_id, r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got], key=str) == brute_force(rows, 50)
    assert suffixes.remove_repeated_bytes(docs.filter("false")).count() == 0


def test_equal_windows_have_one_class():
    """Ties of the first and last bytes are resolved by the ranks of sampled places."""
    rng = random.Random(2)
    ends = "12345678", "87654321"
    data = "".join(ends[0] + "".join(rng.choice("ab") for _ in range(5)) * 2 + "-" * 24 + ends[1] for _ in range(900)).encode()
    data = np.frombuffer(data, np.uint8)
    places = np.arange(len(data) - 49)
    kind = suffixes.equal_windows(data, places, 50)
    seen = {}
    for place, k in zip(places.tolist(), kind.tolist()):
        assert seen.setdefault(data[place : place + 50].tobytes(), k) == k
    assert len(seen) == len(set(kind.tolist())) < len(places)


def test_ranks_follow_byte_order(monkeypatch):
    rng = random.Random(4)
    data = np.frombuffer("".join(rng.choice("ab") for _ in range(3000)).encode() + b"a" * 200, np.uint8)
    places = np.arange(0, len(data) - 44, 3)
    strings = [data[p : p + 44].tobytes() for p in places]
    order = {s: sorted(strings).index(s) for s in set(strings)}
    rank = suffixes.cover_ranks(data, places, 44)
    assert np.array_equal(np.argsort(rank, kind="stable"), np.argsort([order[s] for s in strings], kind="stable"))
    monkeypatch.setattr(suffixes, "mixed", lambda x: x % np.uint64(8))  # now many strings share a hash
    again = suffixes.cover_ranks(data, places, 44)
    assert [order[s] for s in strings] == again.tolist()


def test_passages_of_documents_without_or_with_shared_ids(spark):
    """Made-up rows: one without an id, and two with one id and different texts."""
    passage = " ".join(f"w{i}" for i in range(15))
    rows = [(1, passage), (None, passage), (2, f"x {passage} y"), (3, passage), (3, "short text")]
    got = repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    found = sorted(((r.doc_id, r.n_words, r.n_removed) for r in got), key=str)
    assert found == [(1, 15, 0), (2, 17, 15), (3, 15, 15), (3, 2, 2), (None, 15, 0)]
