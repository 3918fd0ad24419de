"""Candidates for the lexicon, against a search character by character."""

import math
import unicodedata
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from prlens import jobs
from prlens.functions.lexicon import DEFAULT_LEXICON, all_phrases
from prlens.plans import phrases as plans
from prlens.plans.phrases import words_between_phrases
from tests.conftest import data_root
from tests.oracle import duck

FOLD = str.maketrans("İıſK", "iisk")


def plain_words(text, phrases):
    folded = "".join(c.lower() if len(c.lower()) == 1 else c for c in text.translate(FOLD))
    touched = set()
    for phrase in phrases:
        at = folded.find(phrase.lower())
        while at >= 0:
            touched.update(range(at, at + len(phrase)))
            at = folded.find(phrase.lower(), at + 1)
    words, start = [], None
    for i, c in enumerate(text + " "):
        if unicodedata.category(c)[0] in "LMN":
            start = i if start is None else start
        elif start is not None:
            word = "".join(c.lower() if c.isascii() else c for c in text[start:i])
            words.append("" if touched & set(range(start, i)) else word)
            start = None
    return words


def test_words_that_phrases_touch_are_left_out(spark):
    lexicon = {"x": ["clean up", "up the code", "ode-b", " end", "kiss"]}
    texts = ["We CLEAN UP the code-base now", "unclean upper Ärger", "the end", "the  ending", "bend", "a KİſS b", "", "clean\nup", "x_1 code-Basis É"]
    got = spark.createDataFrame([(t,) for t in texts], "t string").select("t", words_between_phrases(F.col("t"), lexicon)).collect()
    assert {t: w for t, w in got} == {t: plain_words(t, lexicon["x"]) for t in texts}
    assert dict(map(tuple, got))["We CLEAN UP the code-base now"] == ["we", "", "", "", "", "", "now"]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_candidates_equal_a_plain_search(spark, scale):
    root = data_root(scale)
    con = duck(root)
    sar = {r.pr_id: r.is_sar for r in jobs.pr_sar_flags(spark, root).select("pr_id", "is_sar").collect()}
    holders, phrases = defaultdict(set), all_phrases(DEFAULT_LEXICON)
    for pr, text in con.execute("""SELECT id, title FROM pull_request UNION SELECT id, body FROM pull_request
            UNION SELECT pr_id, message FROM pr_commit_details UNION SELECT pr_id, body FROM pr_comments""").fetchall():
        if text and pr in sar:
            words = plain_words(text, phrases)
            for n in (2, 3):
                for run in zip(*(words[i:] for i in range(n))):
                    if all(run):
                        holders[" ".join(run)].add(pr)
    counts = {p: (sum(sar[i] for i in ids), sum(not sar[i] for i in ids)) for p, ids in holders.items()}
    all_a, all_b = (sum(c[i] for c in counts.values()) for i in (0, 1))
    want = []
    for phrase, (a, b) in counts.items():
        cells = a + 0.5, all_b - b + 0.5, b + 0.5, all_a - a + 0.5
        ratio = cells[0] * cells[1] / (cells[2] * cells[3])
        want.append((phrase, a, b, ratio, ratio / math.exp(1.96 * math.sqrt(sum(1 / c for c in cells)))))
    want.sort(key=lambda r: (-r[4], r[0].encode()))
    got = [tuple(r) for r in jobs.sar_phrase_candidates(spark, root).collect()]
    assert [r[:3] for r in got] == [r[:3] for r in want[:100]]
    assert [r[3:] for r in got] == [pytest.approx(r[3:]) for r in want[:100]]


def test_tasks_follow_the_amount_of_text(spark, monkeypatch):
    monkeypatch.setattr(plans, "TASK_TEXT", 1000)

    def tasks_and_rows(prs):
        # Made-up texts of 100 characters, in one file as small tables are.
        texts = spark.range(prs, numPartitions=1).selectExpr("id AS pr_id", "rpad('same words twice same words ' || id, 100, ' end') AS text")
        flags = spark.range(prs).selectExpr("id AS pr_id", "id % 2 = 0 AS is_sar")
        found = plans.phrase_holders(texts.unionByName(texts), flags)
        held = found.where("phrase = 'same words'").groupBy("is_sar").count().collect()
        return found.rdd.getNumPartitions(), dict(map(tuple, held))

    assert tasks_and_rows(500) == (100, {True: 250, False: 250})
    assert tasks_and_rows(1000) == (200, {True: 500, False: 500})
