"""Searches and spelling groups against plain Python versions on small made-up rows."""

import math
import random
import re
from collections import Counter

import pytest

from crashlens.llm import ranked_search, spelling_groups, vector_search

LOWER = {c: c + 32 for c in range(65, 91)}


# Ranked search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall((text or "").translate(LOWER))


def ranked(texts: dict, queries: dict, k: int) -> dict:
    held = {i: Counter(terms(t)) for i, t in texts.items()}
    size = {i: sum(c.values()) for i, c in held.items()}
    n, total = sum(1 for c in size.values() if c), sum(size.values())
    found = {}
    for q, text in queries.items():
        scores = Counter()
        for term in terms(text):
            df = sum(1 for c in held.values() if c[term])
            weight = math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1)))
            for i, c in held.items():
                if c[term]:
                    m = 75 + 25 * size[i] * n // total
                    scores[i] += weight * (10**9 * c[term] // (1000 * c[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        found.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(best, 1)})
    return found


@pytest.fixture(scope="module")
def texts():
    rnd = random.Random(5)
    words = ["".join(rnd.choices("abcéß漢", k=rnd.randint(1, 4))) for _ in range(300)]
    shares = [1 / (k + 1) for k in range(300)]  # a few words are in almost every text
    out = [" ".join(rnd.choices(words, shares, k=rnd.randint(1, 120))) for _ in range(700)]
    out += [out[0]] * 40 + [None, "", " .,-", "ABC abc-ABC_abc", "x " * 50_000, "1a2 \x7f b\x00c"]
    return dict(enumerate(out))


def test_ranked_search_equals_scoring_every_document(spark, texts):
    rnd = random.Random(6)
    queries = {k: " ".join(rnd.sample(texts[k].split(), min(8, len(texts[k].split())))) for k in range(0, 700, 50)}
    queries |= {1000: None, 1001: "", 1002: "nowhere", 1003: "x X x", 1004: texts[0]}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(list(queries.items()), "item_id int, text string")
    # Segments of a few documents, blocks of a few queries.
    index = ranked_search.build_index(docs, segment_bytes=20_000).cache()
    found = ranked_search.search_index(index, asked, k=7, block_queries=5).collect()
    assert {(r.query_id, r.rank): (r.id, r.score) for r in found} == ranked(texts, queries, 7)


def test_a_block_that_cannot_matter_stays_packed(texts):
    import pyarrow as pa

    # One rare word in few documents, one common word in all of a thousand.
    rows = [f"common {'rare ' * 9 if k in (500, 501) else ''}word{k % 7}" for k in range(1000)]
    batch = pa.record_batch({"id": pa.array(range(1000)), "text": pa.array(rows)})
    segment = ranked_search.Segment(ranked_search._index_segment(0, batch), 1000, 3000)
    found, _ = segment.best(["rare", "common"], [6000, 10], 2)
    assert found.tolist() == [500, 501]
    assert {number for term, number in segment.read if term == "common"} == {500 // ranked_search.BLOCK}


def test_ranked_search_of_nothing(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    asked = spark.createDataFrame([(1, "a")], "item_id int, text string")
    one = spark.createDataFrame([(1, "a")], "doc_id long, text string")
    for documents, queries in ((docs, asked), (one, asked.limit(0)), (one.selectExpr("doc_id", "cast(null as string) as text"), asked)):
        index = ranked_search.build_index(documents).cache()
        assert ranked_search.search_index(index, queries).collect() == []


# Vector search


def nearest(rows: dict, k: int) -> dict:
    found = {}
    for q, vector in rows.items():
        if q % 5 == 0:
            scores = sorted((-sum(a * b for a, b in zip(vector, v)), i) for i, v in rows.items() if i != q)
            found.update({(q, rank): (i, -s) for rank, (s, i) in enumerate(scores[:k], 1)})
    return found


@pytest.mark.parametrize("spread", [0.2, 3e4, 1e6])
def test_vector_search_equals_comparing_all(spark, monkeypatch, spread):
    monkeypatch.setattr(vector_search, "CHUNK", 100)
    monkeypatch.setattr(vector_search, "BLOCK", 30)
    rnd = random.Random(7)
    vectors = {k: [rnd.gauss(0, spread) for _ in range(12)] for k in range(400)}
    vectors |= {k: vectors[1] for k in range(400, 520)}  # one vector is very common
    vectors |= {600: [], 601: [1.0], 605: [0.0] * 12, 610: [-1.0] * 20}
    odd = {700: None, 705: [1.0, None], 710: [math.nan] * 12, 715: [math.inf] + [0.0] * 11, 720: [1e30] * 12}
    table = spark.createDataFrame([*vectors.items(), *odd.items(), (1, vectors[1]), (None, [1.0])], "vec_id long, embedding array<double>")
    whole = vector_search.whole_vectors(table, 256)
    found = vector_search.best_products(whole.filter("id % 5 = 0"), whole, 6).collect()
    expected = nearest({k: [math.floor(256 * x) for x in v] for k, v in vectors.items()}, 6)
    assert {(r.query_id, r.rank): (r.id, r.score) for r in found} == expected


def test_vector_search_of_few_or_none(spark):
    rows = spark.createDataFrame([(0, [1.0]), (50, [2.0])], "vec_id long, embedding array<float>")
    whole = vector_search.whole_vectors(rows, 1)
    found = vector_search.best_products(whole, whole, 5).collect()
    assert sorted(map(tuple, found)) == [(0, 1, 50, 2), (50, 1, 0, 2)]
    assert vector_search.best_products(whole.limit(0), whole, 5).collect() == []
    assert vector_search.best_products(whole, whole.limit(0), 5).collect() == []


# Spelling variants


def near(a: str, b: str) -> bool:
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:k] + long[k + 1 :] == short for k in range(len(long)))


def test_spelling_groups_equal_comparing_all_words(spark):
    rnd = random.Random(8)
    counts = {"a" * n: 10**n for n in range(7, 13)}  # a chain of forms, each ten times as frequent
    for _ in range(150):
        word = "".join(rnd.choices("abéÿo", k=rnd.randint(7, 10)))
        at, letter = rnd.randrange(len(word)), rnd.choice("abz")
        for variant in (word, word[:at] + word[at + 1 :], word[:at] + letter + word[at:], word[:at] + letter + word[at + 1 :]):
            counts[variant] = rnd.choice((2, 3, 30, 30, 400))
    counts = {w: n for w, n in counts.items() if len(w) >= 7}
    found = {r.word: r for r in spelling_groups.group_spellings(spark.createDataFrame(list(counts.items()), "word string, n long")).collect()}
    assert set(found) == set(counts)
    forms, nears = {}, {}
    for word, n in counts.items():
        nears[word] = [w for w in counts if near(word, w)]
        best = min(nears[word], key=lambda w: (-counts[w], w), default=None)
        forms[word] = best if best and counts[best] >= 10 * n else None
    for word, row in found.items():
        root = word
        while forms[root]:
            root = forms[root]
        form = forms[word]
        assert (row.form, row.root, row.n, row.n_near, row.form_n) == (form, root, counts[word], len(nears[word]), counts.get(form))


def test_words_that_begin_alike_are_not_all_compared():
    rnd = random.Random(3)
    syllables = ["an", "er", "in", "the", "on", "re", "ti", "es", "ou", "la"]
    words = sorted({rnd.choice(("of", "and")) + "".join(rnd.choices(syllables, k=4)) for _ in range(4000)})
    held = Counter(gram for word in words for gram in {word[at : at + 2] for at in range(len(word) - 1)})
    order = {gram: rank for rank, gram in enumerate(sorted(held, key=lambda g: (held[g], g)))}
    keys = [spelling_groups._keys(word, len(words), held, order) for word in words]
    holders = Counter(part for _, prefix, _ in keys for part in prefix)
    compared = sum(holders[part] for _, _, pivots in keys for part in pivots)
    assert compared < 20 * len(words)


def test_words_are_counted_in_whole_texts(spark):
    rows = [("Abcdefg ABCDEFG,abcdefg1", 1), (None, 2), ("", 3), ("Ähnlich Ähnlich ähnlich short short", 4), ("seldom-seen", 5)]
    found = spelling_groups.count_words(spark.createDataFrame(rows, "text string, n int")).collect()
    assert sorted(map(tuple, found)) == [("abcdefg", 3), ("Ähnlich", 2)]
    assert spelling_groups.group_spellings(spark.createDataFrame([], "word string, n long")).collect() == []
