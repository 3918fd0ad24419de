"""The corpus pipeline and its stages on small invented documents."""

import random

import pytest

import corpus_pipeline as pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long, _spans int, _pass string"


def words(rng, n):
    return " ".join("".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 9))) for _ in range(n))


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Good prose and shouted junk with labels, copies, a shared passage, and odd rows."""
    rng = random.Random(12)
    passage = words(rng, 70)
    good = [words(rng, rng.randint(60, 200)) + "." for _ in range(120)]
    good += [f"{words(rng, 90)} {passage} {words(rng, 90)}" for _ in range(3)]
    junk = ["!!! $$$ 1234 " * rng.randint(5, 60) for _ in range(60)]
    texts = good + junk + [good[0], good[0] + " more", None, "", " \n", good[1]]
    rows = [(i, t, "en", f"s{i % 3}" if i % 7 else None, None if t is None else len(t), 1, "x") for i, t in enumerate(texts)]
    rows.append(rows[5])
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, DOCS).write.parquet(f"{root}/documents.parquet")
    labels = [(i, int(i < len(good)), 0) for i in range(len(good) + len(junk))]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{root}/labels.parquet")
    return root, good, passage, rows


def test_each_stage_works_on_what_the_last_one_kept(spark, corpus):
    root, good, passage, rows = corpus
    docs = spark.read.parquet(f"{root}/documents.parquet")
    kept = {}
    for name, stage in pipeline.STAGES[:-1]:
        docs = pipeline.stored(stage(spark, docs, root), "test")
        assert docs.columns == [c.split()[0] for c in DOCS.split(", ")]
        kept[name] = docs.collect()
    ids = {name: {r.doc_id for r in found} for name, found in kept.items()}
    assert len(set(range(len(good))) - ids["quality"]) <= 3 and len(ids["quality"] & set(range(len(good), len(good) + 60))) <= 3
    copies = {0, len(good) + 60, len(good) + 61}
    assert len(ids["near duplicates"] & copies) == 1 and len(kept["near duplicates"]) == len(ids["near duplicates"])
    assert ids["repeated passages"] == ids["near duplicates"]
    assert sum(passage in (r.text or "") for r in kept["near duplicates"]) == 3
    assert not any(passage in (r.text or "") for r in kept["repeated passages"])
    assert all(r.n_chars == len(r.text) for r in kept["repeated passages"] if r.text is not None)
    assert ids["mixing"] <= ids["repeated passages"] and len(kept["mixing"]) > 50
    tokens = pipeline.run(spark, root).collect()
    assert sorted(r.doc_id for r in tokens) == sorted(r.doc_id for r in kept["mixing"]) and all(r.round_trip for r in tokens)


def test_stages_take_empty_tables(spark, corpus):
    root = corpus[0]
    docs = spark.read.parquet(f"{root}/documents.parquet").limit(0)
    for _, stage in pipeline.STAGES:
        assert stage(spark, docs, root).count() == 0
