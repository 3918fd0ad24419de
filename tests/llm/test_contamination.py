"""Benchmark passages against a search of every window in every text."""

import random
import re
from hashlib import sha256

from prlens.llm import contamination

ITEMS = "text string, hash int, item_id long"
DOCS = "text string, items string, doc_id long, n_words int, row int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words_of(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def windows_of(text):
    words = words_of(text)
    return {tuple(words[i:i + 10]) for i in range(max(len(words) - 9, 1))} - {()}


def tables(spark):
    """Invented items, and documents that quote them in part, in other case and punctuation."""
    rng = random.Random(4)
    say = lambda n: [rng.choice(["Ägypt", "it's", "Two", "of", "x2", "ДА", "naïve"]) + str(rng.randint(0, 30)) for _ in range(n)]
    items = [" ".join(say(rng.randint(8, 40))) for _ in range(30)] + ["A short one", None, "", "?!", "Solo"]
    items += [items[0], " ".join(items[1].split()[:14])]
    texts = [None, "", "...", "a SHORT, one", "a short two", "solo solo", "same quote " + items[2]]
    texts += [texts[-1], " ".join(say(30000)) + " " + items[3] + ". " + items[3]]
    for _ in range(120):
        quote = rng.choice(items[:30]).split()
        start = rng.randint(0, 12)
        quote = quote[start:start + rng.randint(5, 30)]
        sep = rng.choice([" ", ", ", "\n", " -- "])
        texts.append(" ".join(say(rng.randint(0, 30))) + " " + sep.join(quote).upper().replace("Ä", "ä") + " " + " ".join(say(3)))
    return (spark.createDataFrame([(t, "x", i // 2, 1, 2) for i, t in enumerate(texts)], DOCS),
            spark.createDataFrame([(t, 1, 90 + i // 2) for i, t in enumerate(items)], ITEMS), texts, items)


def judged(text, items):
    """Covered words and ids of the items found, by comparing all windows."""
    words, hit, ids = words_of(text), set(), set()
    for i, item in enumerate(items):
        for window in windows_of(item):
            for at in range(len(words) - len(window) + 1):
                if words[at] == window[0] and tuple(words[at:at + len(window)]) == window:
                    hit |= set(range(at, at + len(window)))
                    ids.add(str(90 + i // 2))
    return words, hit, ids


def test_passages_are_found_and_removed(spark):
    docs, benchmark, texts, items = tables(spark)
    truth = [judged(t, items) for t in texts]
    got = sorted(tuple(r) for r in contamination.contamination_report(docs, benchmark).collect())
    assert got == sorted((i // 2, len(w), len(h), len(ids), sha256(",".join(sorted(ids)).encode()).hexdigest(), bool(h))
                         for i, (w, h, ids) in enumerate(truth))
    clean = contamination.decontaminated(docs, benchmark, whole=True)
    assert clean.columns == docs.columns
    key = lambda r: (r.doc_id, r.text or "")
    assert sorted(clean.collect(), key=key) == sorted((r for r, (_, h, _) in zip(docs.collect(), truth) if not h), key=key)
    cut = contamination.decontaminated(docs, benchmark)
    left = sorted((r.doc_id, words_of(r.text)) for r in cut.collect())
    assert left == sorted((i // 2, [w for j, w in enumerate(words) if j not in h]) for i, (words, h, _) in enumerate(truth))
    assert cut.where("text IS NULL").count() == 1


def test_empty_tables(spark):
    docs, benchmark, texts, _ = tables(spark)
    assert contamination.contamination_report(docs.limit(0), benchmark).collect() == []
    assert contamination.contamination_report(docs, benchmark.limit(0)).where("contaminated OR n_items > 0").count() == 0
