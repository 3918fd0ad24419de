"""The similarity join against a comparison of all pairs."""

import random
import re
from itertools import combinations

import pytest

from prlens.llm import similar_sets


def all_pairs(rows):
    """(set size, smallest reachable id) per document, comparing every two documents."""
    sets = {}
    for doc_id, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets[doc_id] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    root = {d: d for d in sets}

    def find(d):
        while root[d] != d:
            d = root[d]
        return d

    for a, b in combinations(sorted(sets), 2):
        if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {d: (len(s), find(d)) for d, s in sets.items()}


def family(rng, size, copies, edits):
    """Made-up copies of one text with some words replaced in each."""
    base = [f"w{rng.randrange(10**6)}" for _ in range(size)]
    for _ in range(copies):
        words = list(base)
        for _ in range(rng.randint(0, edits)):
            words[rng.randrange(size)] = f"x{rng.randrange(10**6)}"
        yield " ".join(words)


@pytest.mark.parametrize("frequent", [3, 40])
def test_join_matches_all_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(similar_sets, "FREQUENT", frequent)
    rng = random.Random(frequent)
    passage = " ".join(f"p{i}" for i in range(40))  # shared by many otherwise different texts
    texts = [t for size, copies, edits in ((9, 12, 1), (14, 15, 2), (30, 15, 2), (80, 30, 5), (200, 30, 12)) for t in family(rng, size, copies, edits)]
    texts += [f"{passage} {' '.join(family(rng, n, 1, 0))}" for n in (2, 3, 4, 5, 6, 8, 10, 12, 20, 40, 80) for _ in range(3)]
    texts += [None, "", " \t\n", "one", "One", "one two", "a b c d e", "A B\tC D  E", "a b c d e f", "a b c d e f g h", "a b c d e f g h i", "ß É é"]
    rng.shuffle(texts)
    rows = [(i * 3, t) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_sets.similar_documents(docs).collect()}
    assert got == all_pairs(rows)
    kept = [r.doc_id for r in similar_sets.first_of_each(docs).collect()]
    assert sorted(kept) == sorted(d for d, (_, c) in all_pairs(rows).items() if c == d)


def test_no_rows_and_repeated_rows(spark):
    schema = "doc_id long, text string, component_id int, n int"
    assert similar_sets.similar_documents(spark.createDataFrame([], schema)).collect() == []
    docs = spark.createDataFrame([(1, "a b c d e f", 7, 8)] * 3 + [(0, None, None, None)], schema)
    assert sorted(map(tuple, similar_sets.similar_documents(docs).collect())) == [(0, 0, 0), (1, 2, 1), (1, 2, 1), (1, 2, 1)]
    assert sorted(r.doc_id for r in similar_sets.first_of_each(docs).collect()) == [0, 1]


def test_boundary_follows_cost(spark):
    def best(size):
        return similar_sets.light_boundary(spark.createDataFrame([(size,)] * 10, "n long"))

    assert best(4) >= 4 and best(60) < 60


def test_members_of_large_groups_are_not_compared_pair_by_pair(spark, monkeypatch):
    # Made-up copies of two texts that share most words; 1 and 1001 lie between the two and are linked.
    first = [f"w{i}" for i in range(200)]
    second = [f"v{i}" for i in range(60)] + first[60:]
    texts = {0: first, 1: second[:27] + first[27:], 1000: second, 1001: second[:36] + first[36:]}
    for i in range(2, 60):
        for start, base in ((0, first), (1000, second)):
            texts[start + i] = [*base[:100 + i], f"x{start + i}", *base[101 + i:]]
    rows = [(i, " ".join(words)) for i, words in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    centres = similar_sets.compared(docs, spark.createDataFrame([(i, i // 1000 * 1000) for i in texts if i % 1000], "a long, b long"))
    place = centres.selectExpr("a AS id", "b AS centre", "distance AS radius")
    near = similar_sets.compared(docs, spark.createDataFrame([(0, 1000)], "a long, b long"))
    counts, compare = [], similar_sets.compared
    monkeypatch.setattr(similar_sets, "compared", lambda docs, pairs: counts.append(pairs.count()) or compare(docs, pairs))
    found = similar_sets._between_members(docs, place, near, spark.createDataFrame([(i, i // 1000 * 1000) for i in texts], "v long, component long"))
    across = {(min(r), max(r)) for r in map(tuple, found.collect()) if (r[0] < 1000) != (r[1] < 1000)}
    assert across == {(1, 1001)}
    assert sum(counts) < 5 * len(texts)
