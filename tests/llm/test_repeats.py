"""Repeated passages against a count of every 400-byte string."""

import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest

import corpus_pipeline
from prlens.llm import repeats


def every_string(rows):
    texts = [(d, (t or "").encode()) for d, t in rows]
    count = Counter(t[i:i + 400] for _, t in texts for i in range(len(t) - 399))
    found = []
    for doc_id, t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - 399):
            if count[t[i:i + 400]] > 1:
                gone[i:i + 400] = True
        runs = sum(bool(g) and (i == 0 or not gone[i - 1]) for i, g in enumerate(gone))
        found.append((doc_id, len(t), int(gone.sum()), runs, sha256(np.frombuffer(t, np.uint8)[~gone].tobytes()).hexdigest()))
    return sorted(found)


@pytest.mark.parametrize("crowded", [repeats.CROWDED, 3, 1])
def test_report_matches_count_of_all_strings(spark, monkeypatch, crowded):
    monkeypatch.setattr(repeats, "CROWDED", crowded)
    rng = random.Random(4)
    noise = lambda n: "".join(rng.choice("abcdeé \n") for _ in range(n))
    passage = noise(900)
    texts = [noise(rng.randint(0, 900)) + passage[rng.randint(0, 300):rng.randint(500, 900)] + noise(rng.randint(0, 900)) for _ in range(40)]
    texts += [passage, passage, "ab" * 700, "x" * 399, "y" * 400, "z" * 401, noise(399), None, "", noise(50) + "x" * 399, "\0" * 500]
    texts += [passage[:399] + "1", passage[:400] + "2", "3" + passage[1:400], "4" + passage[:400]]
    rows = list(enumerate(texts))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(map(tuple, repeats.repeat_report(docs).collect())) == every_string(rows)


def test_long_texts_are_cut_in_segments_without_loss(spark, monkeypatch):
    monkeypatch.setattr(repeats, "SEGMENT", 300)
    rng = np.random.default_rng(1)
    text = rng.integers(97, 123, 3000, np.uint8)
    gram, kind, at, first, last, copies, more = repeats.anchors(text)
    assert np.concatenate([np.arange(a, b + 1) for a, b in zip(first, last)]).tolist() == list(range(2601))
    assert (copies == 1).all() and (more == 0).all()
    assert ((at >= last) & (at <= first + repeats.REACH)).all()


def test_equal_contexts_in_a_row_are_one():
    text = np.frombuffer(b"all the same words " * 500, np.uint8)
    found = repeats.anchors(text)
    assert found.shape[1] < 10 and (found[4] - found[3] + found[6] + 1).sum() == len(text) - 399


def test_cut_texts_keep_columns_rows_and_whole_characters(spark):
    schema = "text string, doc_id long, start int, spans string, _key int"
    long = "é" * 300
    docs = spark.createDataFrame([("a" + long, 1, 5, "s", 1), (long + "b", 2, 6, None, 2), ("short", 3, None, "t", 3), (None, 4, 7, "u", 4), ("other", 3, 1, "v", 5)], schema)
    cut = repeats.without_repeats(docs)
    assert cut.columns == docs.columns
    assert sorted((r.doc_id, r._key, r.text) for r in cut.collect()) == [(1, 1, "a"), (2, 2, "b"), (3, 3, "short"), (3, 5, "other"), (4, 4, None)]
    assert repeats.repeat_report(docs.limit(0)).collect() == []


def test_passages_are_measured_in_words_too(spark):
    rng = random.Random(8)
    words = lambda n: [f"w{rng.randrange(10**6)}" for _ in range(n)]
    passage, short = [w[:4] for w in words(60)], [w[:4] for w in words(50)]
    texts = [words(30) + passage[a:b] + words(30) + short + words(rng.randint(0, 9)) for a, b in [(0, 51), (0, 60), (5, 60), (10, 60)]]
    texts += [passage[:50], passage[:51], words(5) + ["again"] * 52, []]
    count = Counter(tuple(t[i:i + 51]) for t in texts for i in range(len(t) - 50))
    kept = []
    for t in texts:
        gone = {j for i in range(len(t) - 50) if count[tuple(t[i:i + 51])] > 1 for j in range(i, i + 51)}
        kept.append([w for i, w in enumerate(t) if i not in gone])
    assert [len(t) - len(k) for t, k in zip(texts, kept)] == [51, 60, 55, 0, 0, 51, 52, 0]
    docs = spark.createDataFrame([(i, rng.choice(" \n").join(t)) for i, t in enumerate(texts)], "doc_id long, text string").repartition(3)
    assert [r.text.split() for r in repeats.without_repeats(docs, 51).orderBy("doc_id").collect()] == kept
    assert [r.text.split() for r in repeats.without_repeats(docs).orderBy("doc_id").collect()] == texts


def test_corpus_keeps_no_passage_of_more_than_fifty_words(spark):
    passage = " ".join(f"w{i}" for i in range(51))
    docs = spark.createDataFrame([(1, "one " + passage, 0), (2, passage + " two", 0)], "doc_id long, text string, n_chars long")
    assert [(r.text.strip(), r.n_chars) for r in corpus_pipeline.no_repeats(spark, docs, "").orderBy("doc_id").collect()] == [("one", 4), ("two", 4)]


def test_no_task_sorts_a_crowded_anchor(spark, monkeypatch):
    def limited(batches):
        for batch in batches:
            grams = Counter(batch.column(0).to_pylist())
            assert max(grams.values(), default=0) <= 10
        yield from ()

    monkeypatch.setattr(repeats, "CROWDED", 10)
    monkeypatch.setattr(repeats, "_sorted_shards", limited)
    rng = random.Random(3)
    noise = lambda n: "".join(rng.choice("abcde ") for _ in range(n))
    passage = noise(450)
    docs = spark.createDataFrame([(i, noise(200) + passage + noise(200)) for i in range(60)], "doc_id long, text string")
    assert {r.n_removed for r in repeats.repeat_report(docs).collect()} <= set(range(450, 460))
