"""Property tests of the text rules and of partitioning independence."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prlens import jobs
from prlens.functions.lexicon import DEFAULT_LEXICON, all_phrases
from prlens.functions.text import contains_any_phrase, word_count
from tests.conftest import data_root
from tests.oracle import assert_rows_match

WHITESPACE = "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0 " + "".join(
    chr(c) for c in range(0x2000, 0x200B)) + "    　"
WORDISH = "ab​é😀Z1-"

PHRASES = all_phrases(DEFAULT_LEXICON)
PIECES = PHRASES + ["handlers", "get rid\nof", "minor  fixes", "İ", "ı", "ſ", "K", "x"]


@settings(max_examples=5, deadline=None)
@given(st.lists(st.text(alphabet=WHITESPACE + WORDISH, max_size=30), min_size=40, max_size=40))
def test_word_count_matches_python_split(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(word_count("t")).collect()]
    assert got == [len(t.split()) for t in texts]




@settings(max_examples=5, deadline=None)
@given(st.lists(st.lists(st.sampled_from(PIECES), max_size=4).map(" ".join), min_size=40, max_size=40),
       st.lists(st.booleans(), min_size=40, max_size=40))
def test_phrase_test_matches_case_insensitive_regex(spark, texts, upper):
    texts = [t.upper() if u else t.swapcase() for t, u in zip(texts, upper)]
    pattern = re.compile("|".join(map(re.escape, PHRASES)), re.IGNORECASE)
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(contains_any_phrase("t", PHRASES)).collect()]
    assert got == [bool(pattern.search(t)) for t in texts]


def test_results_do_not_depend_on_partitioning(spark):
    root = data_root("sf0.01")
    names = ["sar_agent_summary", "sar_agent_summary_per_pr", "language_avg_comment_words",
             "pr_churn", "monthly_pr_volume"]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = {}
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results[parts] = {n: [tuple(r) for r in getattr(jobs, n)(spark, root).collect()] for n in names}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for n in names:
        assert_rows_match(results["1"][n], results["13"][n])
