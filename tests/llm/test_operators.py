"""The other corpus operators on small invented rows."""

import hashlib
import math
import os
import random
import textwrap
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from prlens.llm import fingerprints, language_id, licenses, mixing, neighbours, pieces, quality, web_archive

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score int, n int"
ODD = [None, "", " \n\t ", "?!", "é", "word " * 3000, "same text", "same text"]


def documents(spark, texts, start=0):
    return spark.createDataFrame([(start + i, t, None, f"s{i % 3}" if i % 4 else None, None, 1, 2) for i, t in enumerate(texts)], DOCS)


def test_sentencepiece_ids_equal_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    rng = random.Random(3)
    texts = ODD + ["  two  spaces ", "日本語 🎉 naïve\0", "a" * 900 + "b" * 300, "int main() {\n    return 0;\n}"]
    texts += ["".join(rng.choice("abcde the ing\né") for _ in range(rng.randint(1, 500))) for _ in range(80)]
    found = pieces.encode_texts(documents(spark, texts), pieces.model_content(path), ["doc_id", "n"]).collect()
    want = SentencePieceProcessor(model_file=path).encode([t or "" for t in texts])
    assert {r.doc_id: r.ids for r in found} == dict(enumerate(want))
    assert all(r.round_trip and r.n_tokens == len(r.ids) for r in found)


def test_sketches_estimate_and_merge(spark):
    words = [f"w{i}" for i in range(3000)]
    rows = [(" ".join(words[:2000]), " ".join(words[1000:]), "Only three words", "only  three\twords", None, "")]
    df = spark.createDataFrame(rows, "a string, b string, c string, d string, e string, f string")
    s = {c: fingerprints.sketch(c) for c in "abcdef"}
    got = df.select(*[v.alias(c) for c, v in s.items()]).select(
        "*", fingerprints.resemblance(F.col("a"), F.col("b")).alias("near"), fingerprints.containment(F.col("a"), F.col("b")).alias("held"),
        fingerprints.distinct_shingles(F.col("a")).alias("count"), fingerprints.merge(F.col("a"), F.col("c")).alias("merged")).first()
    assert abs(got.near - 992 / 3000) < 0.15 and abs(got.held - 0.5) < 0.2 and abs(got["count"] / 1996 - 1) < 0.35
    assert got.c == got.d and len(got.c) == 1 and got.e == got.f == []
    assert got.merged == sorted(set(got.a + got.c))[:128]


def test_edited_texts_take_the_next_documents_start(spark):
    docs = documents(spark, ["abcdefgh", None, "ÄÖÜé", "x"])
    got = {r.doc_id: r for r in fingerprints.edited_fingerprints(docs).collect()}
    digest = lambda t: __import__("hashlib").sha256(t.encode()).hexdigest()
    assert {d: (r.n_chars, r.edited_sha256) for d, r in got.items()} == {
        0: (8, digest("abcdef")), 1: (0, digest("")), 2: (4, digest("ÄÖÜx")), 3: (1, digest("x"))}
    assert fingerprints.edited_fingerprints(docs.limit(0)).collect() == []


def test_mix_meets_targets_and_repeats(spark):
    rng = random.Random(8)
    rows = [(i, "w " * rng.randint(0, 60), None, rng.choice(["a"] * 8 + ["b", "c", "d", None]), None, 1, 2) for i in range(4000)]
    docs = spark.createDataFrame(rows, DOCS)
    plan = mixing.mix_plan(docs, levels=2)
    got = plan.groupBy("source").agg(F.max("target").alias("target"), F.max("source_size").alias("size"), F.sum(F.col("size") * F.size("shards")).alias("taken"), F.max(F.size("shards")).alias("most")).collect()
    total = sum(r.size for r in got)
    assert abs(sum(r.target for r in got) - total) < 1e-6 * total
    assert all(abs(r.taken - r.target) <= 60 and r.target <= 3 * r.size + 1e-6 and r.most <= 3 for r in got)
    assert sorted(map(tuple, plan.collect()), key=str) == sorted(map(tuple, mixing.mix_plan(docs.repartition(7), levels=2).collect()), key=str)
    mixed = mixing.mixed(docs, levels=2)
    assert mixed.columns == docs.columns and mixed.count() == plan.select(F.sum(F.size("shards"))).first()[0]
    # One shard per partition, each with about the same number of draws and a share of every source.
    shards = plan.select("doc_id", F.explode("shards").alias("shard")).groupBy("shard").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    placed = mixed.select("doc_id", F.spark_partition_id().alias("shard")).groupBy("shard").agg(F.sort_array(F.collect_list("doc_id")).alias("ids"))
    assert sorted(placed.collect()) == sorted(shards.collect()) and placed.count() == 4
    assert mixing.mix_plan(docs.limit(0)).collect() == [] and mixing.mixed(docs.limit(0)).collect() == []


def test_shards_follow_the_words():
    sizes = [0, 1, mixing.SHARD_WORDS, mixing.SHARD_WORDS + 1, 5 * mixing.SHARD_WORDS, 10**18]
    assert [mixing.tree_levels(n) for n in sizes] == [0, 0, 0, 1, 3, mixing.MOST_LEVELS]


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 90), (None, 0)], "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    assert got[None] == 0 and got["a"] == 30
    assert got["c"] == 270 and math.isclose(got["b"], 800)


def test_archive_round_trip_and_lookup(spark, scratch):
    long = "<p>" + "é" * 80
    pages = [(5, "http://b.example.com/x?q=1", long), (3, "http://a.example.com/", long), (9, "http://a.example.com/", "short"), (10, None, "short"), (11, "http://[bad", None), (12, "http://A.example.com/", long)]
    pages = spark.createDataFrame(pages, "page_id long, url string, html string")
    manifest = web_archive.write_archives(pages, scratch)
    index = web_archive.write_index(manifest, scratch)
    got = {r.page_id: (r.payload_bytes, r.record_type, r.refers_to) for r in web_archive.read_pages(pages, index, scratch, 3).collect()}
    assert got == {3: (163, "response", None), 5: (163, "revisit", 3), 12: (163, "revisit", 3), 9: (5, "response", None), 10: (5, "response", None), 11: (0, "response", None)}
    directory = [(r.first_key, r.index_file, r.at, r.length) for r in index.orderBy("first_key", "first_id").collect()]
    assert sorted(c.page_id for c in web_archive.lookup(directory, scratch, "http://a.example.com/")) == [3, 9, 12]
    assert web_archive.lookup(directory, scratch, "http://nowhere.example.com/") == []


def test_every_page_is_found_by_its_key(spark, scratch, monkeypatch):
    """Small blocks, so that equal keys reach over several; compared with a plain scan."""
    monkeypatch.setattr(web_archive, "BLOCK", 5)
    rng = random.Random(9)
    html = [None, "", "short", *("<p>" + c * rng.randint(90, 200) for c in "aäb日")]
    rows = [(rng.randint(0, 150), rng.choice([None, "http://b.org/", f"http://{rng.choice('xyz')}.org/{rng.randint(0, 40)}"]), rng.choice(html)) for _ in range(400)]
    rows += [(77, "http://b.org/", "short")] * 30
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(6)
    manifest = web_archive.write_archives(pages, scratch)
    index = web_archive.write_index(manifest.repartition(3), scratch)
    got = web_archive.read_pages(pages, index, scratch, 4)
    assert got.rdd.getNumPartitions() == 4
    first = {}
    for page, _, text in rows:
        if len((text or "").encode()) >= 100:
            first[text] = min(page, first.get(text, page))
    want = [(page, len((text or "").encode()), hashlib.sha256((text or "").encode()).hexdigest(), first.get(text, page) != page, first.get(text) if first.get(text, page) != page else None, url or "")
            for page, url, text in rows]
    found = [(r.page_id, r.payload_bytes, r.payload_digest, r.record_type == "revisit", r.refers_to, r.url) for r in got.collect()]
    assert sorted(found, key=str) == sorted(want, key=str)
    assert web_archive.read_pages(pages, index.limit(0), scratch, 1).collect() == []
    assert web_archive.read_pages(pages.limit(0), index, scratch, 1).collect() == []


def test_neighbours_find_the_nearest(spark):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(3000, 16)).astype(np.float32)
    vectors[100:900] = vectors[100]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(5000, None), (5100, [0.0] * 16), (5200, [float("nan")] * 16), (5300, [1.0] * 15 + [None])]
    df = spark.createDataFrame(rows, "vec_id long, vector array<float>")
    got = neighbours.nearest_neighbours(df, F.col("vec_id") % 100 == 0, leaf=256).collect()
    hits = total = 0
    for query in range(0, 3000, 100):
        d = np.sqrt(((vectors.astype(float) - vectors[query].astype(float)) ** 2).sum(axis=1))
        d[query] = np.inf
        mine = sorted((r["rank"], r.vec_id, r.score) for r in got if r.query_id == query)
        assert [m[0] for m in mine] == list(range(1, 11)) and all(abs(m[2] - d[m[1]]) < 1e-12 for m in mine)
        hits, total = hits + len({m[1] for m in mine} & set(np.lexsort((np.arange(3000), d))[:10].tolist())), total + 10
    assert hits / total >= 0.9 and {r.query_id for r in got} == set(range(0, 3000, 100))
    assert [r.vec_id for r in sorted(got, key=lambda r: r["rank"]) if r.query_id == 100] == list(range(101, 111))
    assert neighbours.nearest_neighbours(df.limit(0), F.lit(True)).collect() == []


def test_licences_survive_reformatting(spark):
    text = dict(licenses.KNOWN_TEXTS[1:4])["MIT"]
    docs = documents(spark, [text.upper().replace("\n", "  "), "Copyright (c) 2020 Someone\n" + text, "prose\nreleased under the MIT licence\nmore", *ODD])
    got = {r.doc_id: (r.text_license, r.licenses) for r in licenses.scan_licenses(docs).collect()}
    assert got[0] == got[1] == ("MIT", ["MIT"]) and got[2] == (None, ["MIT"])
    assert len(got) == 11 and all(got[i] == (None, []) for i in range(3, 11))


def test_full_texts_of_common_licences_are_known(spark):
    folder = Path(licenses.__file__).parent / "license_texts"
    names = ["Apache-2.0", "BSD-2-Clause", "BSD-3-Clause", "GPL-2.0-only", "GPL-3.0-only", "LGPL-2.1-only", "LGPL-3.0-only", "MPL-2.0", "CC0-1.0"]
    docs = documents(spark, [(folder / f"{name}.txt").read_text() for name in names])
    assert [r.text_license for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == names


def test_every_known_licence_is_found_however_it_is_wrapped(spark):
    texts, wanted = [], []
    for name, text in licenses.KNOWN_TEXTS:
        words = text.split()
        for notice in ("", "Copyright (c) 2021-2023 Some Holder, Inc. "):  # made up for the test
            texts += [notice + text, notice + " ".join(words), *(textwrap.fill(notice + " ".join(words), width, break_long_words=False, break_on_hyphens=False) for width in (30, 47, 72, 100))]
            wanted += [name] * 6
    found = {r.doc_id: r.text_license for r in licenses.scan_licenses(documents(spark, texts)).collect()}
    assert {(w, i % 12) for i, w in enumerate(wanted) if found[i] != w} == set()


def test_copyright_notice_hides_no_statement_near_it(spark):
    docs = documents(spark, ["Copyright Some Holder\n" + licenses.KNOWN_TEXTS[0][1], "Shop © 2020 Holder\nReleased under the MIT License.\nmore", "Copyright 2020 Holder\nprose", "copyright notice"])
    assert [tuple(r) for r in licenses.scan_licenses(docs).orderBy("doc_id").collect()] == [(0, "MIT", ["MIT"]), (1, None, ["MIT"]), (2, None, []), (3, None, [])]


@pytest.mark.parametrize("labelled", [0, 200])
def test_quality_learns_and_takes_odd_rows(spark, labelled):
    rng = random.Random(1)
    good = lambda: " ".join(rng.choice(["tree", "runs", "over", "small", "rivers"]) + str(rng.randint(0, 9)) for _ in range(60))
    bad = lambda: " ".join(rng.choice(["BUY", "NOW"]) + "!!!" for _ in range(60))
    texts = [good() if i % 2 else bad() for i in range(400)] + ODD
    described = quality.text_statistics(documents(spark, texts), ["doc_id"])
    model = quality.fit_quality(described.where(F.col("doc_id") < labelled).withColumn("quality", F.col("doc_id") % 2))
    scores = {r.doc_id: r.score for r in quality.score_statistics(described, model).collect()}
    assert len(scores) == 408 and all(0 <= s <= 1 for s in scores.values())
    if labelled:
        assert sum((scores[i] >= 0.5) == bool(i % 2) for i in range(200, 400)) >= 196


def test_languages_are_told_apart(spark):
    rng = random.Random(6)
    words = {"en": ["the", "thing", "water", "with"], "de": ["und", "nicht", "schön", "wasser"], "fr": ["les", "était", "eau", "avec"]}
    rows = [(i, " ".join(rng.choice(words[k]) for _ in range(20)), k) for i, k in enumerate(list(words) * 60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.fit_languages(*language_id.learning_sample(docs.where("doc_id < 120")))
    got = {r.doc_id: r for r in language_id.identify(docs.where("doc_id >= 120"), model, ["doc_id"]).collect()}
    assert sum(got[i].lang_pred == k for i, _, k in rows[120:]) >= 58
    odd = language_id.identify(documents(spark, ODD), model, ["doc_id", "score"][:1]).collect()
    assert {r.doc_id for r in odd if r.lang_pred == "und"} == {0, 1, 2, 3}
    nothing = language_id.fit_languages(*language_id.learning_sample(docs.limit(0)))
    assert language_id.identify(docs, nothing, ["doc_id"]).select("lang_pred").distinct().collect()[0][0] == "und"
