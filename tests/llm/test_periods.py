"""Runs against a search of every start and period."""

import random
from hashlib import sha256

import numpy as np
import pytest

from prlens.llm import periods

DOCS = "text string, lang string, doc_id long, runs int, n_words string"


def brute_runs(words, shortest=1):
    """(start, stop, period) of every longest stretch that holds its smallest period three times."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        while start + q < len(words):
            stop = start
            while stop + q < len(words) and words[stop] == words[stop + q]:
                stop += 1
            if stop + q - start >= max(3 * q, shortest):
                found.setdefault((start, stop + q), q)  # a multiple of a smaller period comes later
            start = stop + 1
    return sorted((a, b, q) for (a, b), q in found.items())


def thue_morse(n):
    return [bin(i).count("1") % 2 for i in range(n)]


def sequences():
    rng = random.Random(5)
    for _ in range(400):
        letters, words = rng.randint(1, 4), []
        while len(words) < rng.randint(1, 300):
            phrase = [rng.randrange(letters) for _ in range(rng.randint(1, 40))]
            words += (phrase * rng.randint(1, 5))[:rng.randint(1, 150)]
        yield words
    yield [0] * 1000
    yield thue_morse(2048) * 3
    yield thue_morse(4096) * 2 + thue_morse(100)


@pytest.mark.parametrize("stretch", [1, 7, 64, 1 << 16])
def test_every_run_is_caught_however_the_words_arrive(stretch):
    for words in sequences():
        if stretch == 1 and len(words) > 1000:
            continue
        catcher = periods.SquareCatcher(len(words), len(words))
        for begin in range(0, len(words), stretch):
            catcher.append(np.array(words[begin:begin + stretch], np.int64))
        assert [tuple(r) for r in catcher.finish().tolist()] == (brute_runs(words) if len(words) < 3000 else brute_long(words))


def brute_long(words):
    """The same for long sequences, a whole period at a time."""
    text, found = np.array(words), {}
    for q in range(1, len(text) // 3 + 1):
        same = np.concatenate([[False], text[q:] == text[:-q], [False]])
        bounds = np.flatnonzero(same[1:] != same[:-1])
        for start, stop in zip(bounds[::2].tolist(), bounds[1::2].tolist()):
            if stop + q - start >= 3 * q:
                found.setdefault((start, stop + q), q)
    return sorted((a, b, q) for (a, b), q in found.items())


def test_repeated_phrases_are_said_once(spark):
    rng = random.Random(2)
    texts = [None, "", " \n", "one", "again " * 30, "x y " + "very  very\tgood " * 12 + "end", "same text", "same text", "é " * 40000]
    for _ in range(150):
        words = [rng.choice("abc") for _ in range(rng.randint(1, 60))]
        texts.append(rng.choice([" ", "\n", "  "]).join(words[:20] + words[20:30] * rng.randint(1, 7) + words[30:]))
    docs = spark.createDataFrame([(t, None, i // 2, 1, "x") for i, t in enumerate(texts)], DOCS)
    got = sorted(tuple(r) for r in periods.run_report(docs).drop("n_words").fillna(-1).collect())
    want = []
    for i, text in enumerate(texts):
        words = (text or "").split()
        runs = [(0, len(words), 1)] if len(words) > 3000 else brute_runs(words, 24)
        most = min(runs, key=lambda r: (-(r[1] - r[0]) / r[2], r[0], r[2]), default=None)
        gone = {j for a, b, q in runs for j in range(a + q, b)}
        lines = "".join(f"{a},{b - a},{q}\n" for a, b, q in sorted(runs, key=lambda r: (r[0], r[2])))
        best = (most[0], most[1] - most[0], most[2], 1000 * (most[1] - most[0]) // most[2]) if most else (-1,) * 4
        kept = " ".join(w for j, w in enumerate(words) if j not in gone)
        want.append((i // 2, len(runs), *best, sha256(lines.encode()).hexdigest(), sha256(kept.encode()).hexdigest()))
    assert got == sorted(want)
    nulls = {r.doc_id for r in periods.collapsed(docs).where("text IS NULL").collect()}
    assert nulls == {0} and periods.collapsed(docs.limit(0)).collect() == []
