"""Text operators against plain computations, on small made-up rows that include odd ones."""

import collections
import itertools
import math
import os
import zlib
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from feedspark.llm import bpe, digests, language_model, main_text, neighbours, packing, quality, repeats, simhash, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, ids string"
COMMON = "the quick brown fox jumps over the lazy dog while seven wise owls watch from an old oak tree".split()


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, shared passages, blanks, NULLs, long and strange ones."""
    random = np.random.default_rng(3)
    words = [f"w{i}" for i in range(400)]
    some = [" ".join(random.choice(words, random.integers(1, 120))) for _ in range(40)]
    some += [some[0], some[0], some[1] + " end", " ".join(COMMON), "x y " + " ".join(COMMON) + " z", " ".join([*COMMON[3:], *COMMON[:9]])]
    some += [None, "", "  \n\t ", "one", "ONE", "a a " * 60, "é ü 漢字 🎉 " * 9, "x" * 3000, "  two  blanks \n and\ttabs ", "<|endoftext|> it's 42"]
    return [(i * 3, t, None if i % 7 == 0 else "en", f"s{i % 3}" if i % 5 else None, 0, "clash", "clash") for i, t in enumerate(some)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def test_simhash_groups(docs, none, rows):
    prints = {}
    for i, text, *_ in rows:
        w = (text or "").encode().lower().split()
        grams = [b" ".join(w[k : k + 3]) for k in range(max(1, len(w) - 2))] if w else []
        hashes = [xxhash.xxh64_intdigest(g, 42) for g in grams]
        prints[i] = sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))
    group = {i: i for i in prints}
    for _ in prints:
        for a, b in itertools.combinations(prints, 2):
            if (prints[a] ^ prints[b]).bit_count() <= 2:
                group[a] = group[b] = min(group[a], group[b])
    got = simhash.simhash_groups(docs).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {i: (f"{p:016x}", group[i]) for i, p in prints.items()}
    assert sorted(r.doc_id for r in simhash.one_per_group(docs).collect()) == sorted(set(group.values()))
    assert simhash.simhash_groups(none).collect() == []


def test_large_shards_are_divided_without_losing_links(spark, monkeypatch):
    """Fingerprints that differ in few places share shards, as pages from one template do."""
    random = np.random.default_rng(8)
    places = [1, 2, 3, 17, 18, 30, 31, 33, 47, 48, 62]
    values = {sum(1 << int(b) for b in random.choice(places, random.integers(0, 7), replace=False)) for _ in range(300)}
    values = [v for v in sorted(values) if v % 7 < 4]
    made = spark.createDataFrame(list(zip(values, range(len(values)))), "fingerprint long, node long")
    group = list(range(len(values)))
    for a, b in itertools.combinations(range(len(values)), 2):
        if (values[a] ^ values[b]).bit_count() <= 1 and group[a] != group[b]:
            low, high = sorted((group[a], group[b]))
            group = [low if g == high else g for g in group]
    assert 5 < len(set(group)) < len(values) - 20
    for large in (4096, 6):
        monkeypatch.setattr(simhash, "LARGE_SHARD", large)
        found = {r.node: r.component for r in simhash.connected_components(simhash.fingerprint_links(made, 1)).collect()}
        assert [found.get(i, i) for i in range(len(values))] == group


def test_documents_without_an_id_stay(spark):
    made = spark.createDataFrame([(None, "a b c d"), (None, "a b c d"), (None, "quite another text"), (4, "a b c d"), (9, "a b c d")], "doc_id long, text string")
    assert sorted((r.doc_id or 0, r.component_id or 0) for r in simhash.simhash_groups(made).collect()) == [(0, 0), (0, 4), (0, 4), (4, 4), (9, 4)]
    assert sorted((r.doc_id or 0) for r in simhash.one_per_group(made).collect()) == [0, 0, 0, 4]


def test_tree_search_finds_all_within_radius():
    random = np.random.default_rng(5)
    values = [int(v) for v in np.unique(random.integers(0, 1 << 12, 300))]
    tree = simhash.BKTree(values[0])
    for v in values[1:]:
        tree.add(v)
    for v in values[::20]:
        assert sorted(tree.values[i] for i in tree.within(v, 2)) == [x for x in values if (x ^ v).bit_count() <= 2]


def test_repeats(docs, none, rows):
    first, want = {}, {}
    split = {i: (t or "").encode().split() for i, t, *_ in rows}
    for i, w in sorted(split.items()):
        for k in range(len(w) - 12):
            first.setdefault(tuple(w[k : k + 13]), i)
    for i, w in split.items():
        gone = {k + j for k in range(len(w) - 12) if first[tuple(w[k : k + 13])] < i for j in range(13)}
        want[i] = (len(w), len(gone), b" ".join(x for k, x in enumerate(w) if k not in gone).decode())
    assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in repeats.remove_repeats(docs).collect()} == want
    assert sum(n for _, n, _ in want.values()) > 100
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    assert {r.doc_id: (r.text or "").split() for r in cut.collect()} == {i: k.split() if n else (dict((a, b) for a, b, *_ in rows)[i] or "").split() for i, (_, n, k) in want.items()}
    assert repeats.remove_repeats(none).collect() == []


@pytest.mark.parametrize("bits", [1, 8, 64])
def test_windows_with_equal_signatures_are_told_apart(monkeypatch, bits):
    """Made-up texts of few words, so that windows are often alike; short signatures clash all the time."""
    monkeypatch.setattr(repeats, "SIGNATURE_BITS", bits)
    monkeypatch.setattr(repeats, "LONG_HEAD", 12)
    monkeypatch.setattr(repeats, "SETTLED", 20)
    random = np.random.default_rng(3)
    made = [" ".join(random.choice(["a", "b", "é", "longer-word", "longer-ward"], n)) for n in random.integers(0, 25, 60)]
    codes = repeats.short_codes([b"longer-word"])
    batch = pa.RecordBatch.from_pydict({"doc_id": random.permutation(60), "text": made})
    runs = pa.Table.from_batches(repeats._run_rows(iter([batch]), 4, [[], []], SimpleNamespace(value=codes))).sort_by("key")
    found = pa.Table.from_batches(repeats._repeat_rows(iter(runs.to_batches(max_chunksize=50)), 4)).to_pylist()
    settled = runs.filter(pc.equal(pc.binary_length(runs["words"]), 0))
    assert settled.num_rows == sum(b.num_rows for b in repeats._repeat_rows(iter(settled.to_batches()), 4)) > 0
    smallest, heads = {}, []
    for i, text in zip(batch["doc_id"].to_pylist(), made):
        words = text.split()
        heads += [(i, k, tuple(words[k : k + 4])) for k in range(len(words) - 3)]
    for i, _, head in heads:
        smallest[head] = min(i, smallest.get(head, i))
    assert sorted((r["doc_id"], r["start"] + k) for r in found for k in range(r["length"])) == sorted((i, k) for i, k, head in heads if smallest[head] < i)


def test_short_codes_are_no_words():
    codes = repeats.short_codes([b"%d" % i for i in range(repeats.CODED)])
    assert len(set(codes.values())) == len(codes) == repeats.CODED
    for code in codes.values():
        assert b"x %b y" % code == b" ".join((b"x " + code + b" y").split()) and len((b"x " + code + b" y").split()) == 3
        with pytest.raises(UnicodeDecodeError):
            code.decode()


def test_frequent_word_pairs_do_not_share_one_group(spark):
    """Made-up texts in which every window holds the same few word pairs; half of them end like an earlier one."""
    random = np.random.default_rng(9)
    texts = [" ".join(f"of the w{n}" for n in random.integers(0, 5000, 80)) for _ in range(60)]
    texts += [f"{t[:300]} {' '.join(texts[i].split()[-40:])}" for i, t in enumerate(reversed(texts))]
    made = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    sizes = lambda most: [r.n for r in repeats.keyed_runs(made, group_windows=most).filter("length(words) > 0").groupBy("key").agg(F.sum("length").alias("n")).collect()]
    assert max(sizes(1 << 20)) > 100 and max(sizes(50)) <= 50
    found = lambda most: {(r.doc_id, r.start + i) for r in repeats.repeated_runs(made, group_windows=most).collect() for i in range(r.length)}
    first, want = {}, set()
    for i, text in enumerate(texts):
        words = text.split()
        for k in range(len(words) - 12):
            if first.setdefault(tuple(words[k : k + 13]), i) < i:
                want.add((i, k))
    assert want and found(50) == found(1 << 20) == want


def test_byte_pairs_match_the_library(docs, none, rows):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.Vocabulary(bpe.read_ranks(path)).tokens
    library = tiktoken.Encoding("test", pat_str=bpe.SPLIT, mergeable_ranks={t: i for i, t in enumerate(ranks) if t}, special_tokens={})
    got = {r.doc_id: r for r in bpe.decode(bpe.encode(docs, path), path).collect()}
    for i, text, *_ in rows:
        assert np.frombuffer(got[i].ids, "<u4").tolist() == library.encode_ordinary(text or "")
        assert bytes(got[i].decoded).decode() == (text or "")
    assert bpe.encode(none, path).collect() == []


def test_byte_pair_memory_stays_small(monkeypatch):
    lines = bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    monkeypatch.setattr(bpe, "WORDS", 500)
    monkeypatch.setattr(bpe, "PIECES", 300)
    bpe._word_memory.cache_clear()
    batches = [pa.RecordBatch.from_pydict({"doc_id": [i], "text": [" ".join(f"w{i}x{n}" for n in range(200))]}) for i in range(20)]
    encoded = list(bpe._encode_rows(iter(batches), SimpleNamespace(value=lines)))
    memory = bpe._word_memory(lines)
    bpe._word_memory.cache_clear()
    # A fresh memory starts once the limit is passed, so at most one text's words lie above it.
    assert len(memory.words) <= 700 and len(memory.encode_all.__self__.pieces) <= 1500
    decoded = bpe._decode_rows(iter(encoded), SimpleNamespace(value=lines))
    assert [b.column(3)[0].as_py().decode() for b in decoded] == [b.column(1)[0].as_py() for b in batches]


def test_packing(docs, none, rows):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    pieces = packing.pack(docs, sequence_tokens=64, window_tokens=256).collect()
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for p in pieces:
        by_doc[p.doc_id].append(p)
        by_sequence[p.sequence_id].append(p)
    for i, text, *_ in rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        parts = sorted(by_doc[i], key=lambda p: p.start)
        assert b"".join(p.ids for p in parts) == ids.tobytes()
        assert all(p.doc_tokens == len(ids) and p.ids_crc32 == zlib.crc32(p.ids) for p in parts)
    for s, parts in by_sequence.items():
        parts.sort(key=lambda p: p.offset)
        assert [p.offset for p in parts] == [0, *itertools.accumulate(p.length for p in parts)][:-1]
        assert sum(p.length for p in parts) == 64 or s == max(by_sequence)
    assert packing.pack(none).collect() == []


def test_packing_serves_every_queue_its_share():
    queues = [10_000, 3_001, 7]
    mixture = packing.Mixture(queues, 500)
    for w in range(mixture.windows):
        for q, total in enumerate(queues):
            assert abs(mixture.served(q, w + 1) - (w + 1) * total / mixture.windows) < 1
    places = [p for q, n in enumerate(queues) for at, size in mixture.places(q, 0, n) for p in range(at, at + size)]
    assert sorted(places) == list(range(sum(queues)))


def test_packing_spreads_sources_without_a_queue(spark, monkeypatch):
    monkeypatch.setattr(packing, "QUEUES", 2)
    made = [(i, "one two three four five six", f"s{i // 40:02}") for i in range(480)] + [(480 + i, "alone", f"t{i}") for i in range(80)]
    pieces = packing.pack(spark.createDataFrame(made, "doc_id long, text string, source string").coalesce(2), sequence_tokens=64, window_tokens=256).collect()
    end = max(p.sequence_id for p in pieces) + 1
    quarters = collections.defaultdict(collections.Counter)
    for p in pieces:
        quarters[made[p.doc_id][2][: 3 if p.doc_id < 480 else 1]][p.sequence_id * 4 // end] += p.length
    assert len(quarters) == 13
    for source, found in quarters.items():
        assert all(0.1 < found[q] / found.total() < 0.4 for q in range(4)), source
    assert sorted({(p.doc_id, p.doc_tokens) for p in pieces}) == [(i, sum(p.length for p in ps)) for i, ps in itertools.groupby(sorted(pieces, key=lambda p: p.doc_id), lambda p: p.doc_id)]
    places = sorted((p.sequence_id * 64 + p.offset, p.length) for p in pieces)
    assert [at for at, _ in places] == [0, *itertools.accumulate(n for _, n in places)][:-1]


def test_likelihood_sums_over_all_state_paths():
    random = np.random.default_rng(2)
    part = lambda *shape: (x := random.random(shape)) / x.sum(axis=-1, keepdims=True)
    states = language_model.STATES
    model = language_model.Model(part(states), part(states, states), part(states, 5).T)
    for text in ([0], [3, 1], [2, 2, 4]):
        total = 0.0
        for path in itertools.product(range(states), repeat=len(text)):
            p = model.first[path[0]] * model.emit[text[0], path[0]]
            for a, b, w in zip(path, path[1:], text[1:]):
                p *= model.follow[a, b] * model.emit[w, b]
            total += p
        assert model.log_likelihood([np.array(text), np.array([1])])[0] == pytest.approx(math.log(total))
    first, follow, emit = model.expected([np.array([0, 1, 2]), np.array([4])])
    assert (first.sum(), follow.sum(), emit.sum()) == pytest.approx((2, 2, 4))


def test_expected_counts_are_those_of_whole_texts():
    random = np.random.default_rng(4)
    part = lambda *shape: (x := random.random(shape) ** 4) / x.sum(axis=-1, keepdims=True)
    states, words = language_model.STATES, 30
    model = language_model.Model(part(states), part(states, states), part(states, words).T)
    texts = [random.integers(0, words, n) for n in (1000, 1, 128, 129, 300, 256)]
    first, follow, emit = np.zeros(states), np.zeros((states, states)), np.zeros((words, states))
    for text in texts:
        ahead, behind = [model.first * model.emit[text[0]]], [np.ones(states)]
        for w in text[1:]:
            ahead.append(ahead[-1] @ model.follow * model.emit[w])
            ahead[-1] /= ahead[-1].sum()
        for w in text[:0:-1]:
            behind.append(model.follow @ (model.emit[w] * behind[-1]))
            behind[-1] /= behind[-1].sum()
        behind.reverse()
        odds = [a * b / (a @ b) for a, b in zip(ahead, behind)]
        first += odds[0]
        for w, o in zip(text, odds):
            emit[w] += o
        for a, w, b in zip(ahead, text[1:], behind[1:]):
            pair = a[:, None] * model.follow * (model.emit[w] * b)
            follow += pair / pair.sum()
    for got, want in zip(model.expected(texts), (first, follow, emit)):
        assert np.allclose(got, want)


def test_likelihood_of_repeated_rows_and_tied_words(spark):
    made = spark.createDataFrame([(1, "a b c"), (1, "a b c"), (1, "d"), (None, None)], "doc_id long, text string")
    assert sorted(r.n_tokens for r in language_model.score_texts(made).collect()) == [1, 2, 4, 4]
    counts = spark.range(2000).selectExpr("cast(cast(id as string) as binary) as word", "if(id < 10, 50L, 3L) as n")
    found = language_model.frequent_words(counts, 1000).collect()
    assert 700 < len(found) <= 1000 and sum(r.n == 50 for r in found) == 10


def test_text_likelihood_counts(docs, none, rows):
    got = {r.doc_id: r for r in language_model.score_texts(docs, F.col("doc_id") % 2 == 0).collect()}
    split = {i: [*(t or "").encode().lower().split(), None] for i, t, *_ in rows}
    count = collections.Counter(w for i, ws in split.items() if i % 2 == 0 for w in ws)
    total = count.total()
    for i, ws in split.items():
        base = sum(math.log10((count[w] + 1) / (total + len(count) + 1)) for w in ws)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(ws), sum(w in count for w in ws), total)
        assert got[i].base_score == pytest.approx(base) and got[i].score < 0
    assert language_model.score_texts(none).collect() == []


def test_classifiers_learn_from_labels(spark, docs, none):
    """Made-up reviews: an insult makes a text toxic, noise makes it bad."""
    random, words = np.random.default_rng(4), [f"word{i}" for i in range(60)]
    texts, labels = [], []
    for i in range(400):
        body = [" ".join(random.choice(words, 8)) + "." for _ in range(4)]
        toxic, good = int(i % 4 == 0), int(i % 3 != 0)
        if toxic:
            body[i % 4] = "you utter blockhead " + body[i % 4]
        texts.append((i, " ".join(body) if good else " ".join(body).upper().replace(" ", "$$ "), None, None, 0, None, None))
        labels.append((i, good, toxic))
    made, marks = spark.createDataFrame(texts, SCHEMA), spark.createDataFrame(labels + labels[:9], "doc_id long, quality int, toxic int")
    learn = F.col("doc_id") < 300
    for found, column in ((quality.quality(made, marks, learn), 1), (toxicity.toxicity(made, marks, learn), 2)):
        held = [r for r in found.collect() if r.doc_id >= 300]
        assert np.mean([r.predicted == labels[r.doc_id][column] for r in held]) > 0.95
        if column == 2:
            assert all("blockhead" in r.sentence for r in held if r.predicted and labels[r.doc_id][2])
    for keep in (quality.good_documents, toxicity.clean_documents):
        assert keep(docs, marks.limit(0)).count() == docs.count()  # nothing learnt, nothing rejected
        assert keep(none, marks).collect() == []


def test_digests(spark, docs, none):
    ranks = digests.entropy_ranks(docs)
    random = np.random.default_rng(6)
    a, b = (" ".join("".join(random.choice(list("abcdefgh"), 6)) for _ in range(90)) for _ in range(2))
    made = spark.createDataFrame([(1, a, a[:300] + b[:300]), (2, a, b), (3, a, a), (4, None, ""), (5, "", "x")], "id int, one string, two string")
    got = digests.digests(made, ["one", "two"], ranks).withColumn("near", digests.likeness("one", "two")).collect()
    near = {r.id: r.near for r in got}
    assert near[3] == near[4] == 1 and near[5] == 0 and near[2] < 0.15 and 0.3 < near[1] < 0.8
    assert len({r.one for r in got if r.id < 4}) == 1
    assert digests.digests(none.select("doc_id", "text"), ["text"], ranks).collect() == []


def test_digests_cover_texts_without_blanks():
    """Made-up texts in one unbroken run: an edited second half shows, and so does each quarter."""
    random, rank = np.random.default_rng(7), np.arange(digests.LEVELS)[::-1]
    for letters in ([chr(c) for c in range(0x4E00, 0x5200)], list("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/")):
        a, b = ("".join(random.choice(letters, 1200)) for _ in range(2))
        one = digests.digest(a, rank)
        assert 0.3 < digests.likeness_of(one, digests.digest(a[:600] + b[:600], rank)) < 0.8
        assert digests.likeness_of(one, digests.digest(a[:20] + b[20:], rank)) < 0.15
        for at in range(0, 1200, 300):
            assert digests.digest(a[:at] + b[at : at + 300] + a[at + 300 :], rank) != one


def test_entropy_levels_of_every_window():
    for data in (b"abcdefghijklmnop", b"a" * 40, "no blanks 漢字漢字漢字 in here, aaaaaaaaaaaaaaaaaaaaa".encode()):
        want = []
        for i in range(len(data) - 15):
            counts = collections.Counter(data[i : i + 16]).values()
            want.append(-sum(n / 16 * math.log2(n / 16) for n in counts) / 4 * (digests.LEVELS - 1))
        assert digests.entropy_levels(data) == pytest.approx(want, abs=0.6)


def test_nearest_vectors(spark):
    random = np.random.default_rng(8)
    vectors = (random.normal(0, 1, (12, 8))[random.integers(0, 12, 900)] + random.normal(0, 0.3, (900, 8))).astype(np.float32)
    vectors[7] = vectors[3]
    made = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0] * 7 + [None]), (2003, [float("nan")] * 8), (2004, [float("inf")] * 8), (3, vectors[3].tolist())]
    frame = spark.createDataFrame(made + odd, "vec_id long, embedding array<float>")
    hits = total = 0
    got = collections.defaultdict(list)
    for r in sorted(neighbours.nearest(frame, F.col("vec_id") % 30 == 0, 10).collect(), key=lambda r: r["rank"]):
        got[r.query_id].append(r)
    assert sorted(got) == list(range(0, 900, 30))
    for q, found in got.items():
        score = vectors.astype(float) @ vectors[q].astype(float)
        best = [i for i in np.lexsort((np.arange(900), -score)) if i != q][:10]
        hits, total = hits + len({r.vec_id for r in found} & set(best)), total + 10
        assert len(found) == 10 and all(r.score == pytest.approx(score[r.vec_id]) for r in found)
    assert hits / total >= 0.9
    assert neighbours.nearest(frame.limit(0), F.lit(True)).collect() == []


def test_main_text(spark):
    """A made-up page with everything that surrounds an article, and broken ones."""
    body = "This sentence is part of the article and says something at some length &amp; detail."
    page = (
        "<html><head><title>T</title><style>p{}</style></head><body><header><p>Our site</p></header><nav><a href=a>Home</a></nav>"
        f"<div class='cookie-banner'><p>We use cookies, {body}</p></div><article><h1>A  title</h1><p>{body}<br>More<script>'</p>'</script></p>"
        f"<p>Short.</p></article><div id=comments><p>I disagree. {body}</p></div><form>Name <input></form><footer>&copy; us</footer>"
    )
    plain = body.replace("&amp;", "&")
    pages = [(1, "u", page, 1), (2, None, None, 1), (3, "u", "", 1), (4, "u", f"<article><p>{body}", 1), (5, "u", "<article><p>a < b <b", 1)]
    got = {r.page_id: (r.text, r.n_chars) for r in main_text.extract(spark.createDataFrame(pages, "page_id long, url string, html string, text int")).collect()}
    want = {1: f"A title\n{plain} More\nShort.", 2: "", 3: "", 4: plain, 5: "a < b"}
    assert got == {i: (t, len(t)) for i, t in want.items()}


def test_searches_over_many_shards_and_blocks(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_ROWS", 100)
    monkeypatch.setattr(neighbours, "BLOCK_SEARCHES", 7)
    monkeypatch.setattr(neighbours, "LEAF_ROWS", 40)
    # Half of the vectors are equal, so one leaf is far larger than a block.
    vectors = [[1.0, 2.0, 0.5]] * 300 + np.random.default_rng(5).normal(size=(300, 3)).astype(np.float32).tolist()
    frame = spark.createDataFrame(list(enumerate(vectors)), "vec_id long, embedding array<float>")
    found = {}
    for r in sorted(neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 5, recall=1.0).collect(), key=lambda r: r["rank"]):
        found.setdefault(r.query_id, []).append(r.vec_id)
    table = np.array(vectors, np.float64)
    assert len(found) == 30
    for search, ids in found.items():
        scores = (table * table[search]).sum(axis=1)
        assert ids == sorted((i for i in range(600) if i != search), key=lambda i: (-scores[i], i))[:5]
