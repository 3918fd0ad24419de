import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from prlens.functions.lexicon import phrase_hits
from prlens.functions.text import contains_any, file_extension, fold_case, word_count
from prlens.operators.aggregates import group_quantiles
from prlens.operators.graph import connected_components, pagerank
from prlens.operators.ranking import global_row_number
from prlens.operators.snapshot import latest_snapshot
from prlens.operators.threads import thread_roots


def walk(parent, start):
    """Brute-force walk: stop at a start, a missing parent, or before a repeat."""
    seen, cur, depth = {start}, start, 0
    while True:
        p = parent[cur]
        if p is None:
            return cur, depth, False
        if p not in parent or p in seen:
            return cur, depth, True
        seen.add(p)
        cur, depth = p, depth + 1


def random_forest(rng, n):
    parent = {}
    ids = list(range(1, n + 1))
    for i in ids:
        roll = rng.random()
        if roll < 0.3:
            parent[i] = None
        elif roll < 0.35:
            parent[i] = 10_000 + i  # dangling reply target
        else:
            parent[i] = rng.choice(ids)  # may form cycles and self-loops
    return parent


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_thread_roots_match_brute_force(spark, seed):
    rng = random.Random(seed)
    parent = random_forest(rng, 60)
    # A long chain exercises several doubling rounds.
    for i in range(1000, 1040):
        parent[i] = i - 1 if i > 1000 else None
    df = spark.createDataFrame(list(parent.items()), "id bigint, in_reply_to_id bigint")
    got = {r.comment_id: (r.root_id, r.depth, r.broken) for r in thread_roots(df).collect()}
    want = {i: walk(parent, i) for i in parent}
    assert got == want


def test_thread_root_law(spark):
    df = spark.createDataFrame([(1, None), (2, 1), (3, 2), (4, None)], "id bigint, in_reply_to_id bigint")
    got = {r.comment_id: tuple(r)[1:] for r in thread_roots(df).collect()}
    assert got[1] == (1, 0, False) and got[4] == (4, 0, False) and got[3] == (1, 2, False)


def union_find(vertices, edges):
    parent = {v: v for v in vertices}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for v in vertices:
        members.setdefault(find(v), []).append(v)
    return {v: min(members[find(v)]) for v in vertices}


@pytest.mark.parametrize("seed", [5, 6])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    vertices = list(range(200))
    edges = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    edges += [(i, i + 1) for i in range(150, 199)]  # a long path
    v = spark.createDataFrame([(x,) for x in vertices], "v bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.v: r.component for r in connected_components(v, e).collect()}
    assert got == union_find(vertices, edges)


def dense_pagerank(n, edges, d=0.85, tol=1e-12):
    out = np.zeros(n)
    for s, _ in edges:
        out[s] += 1
    r = np.full(n, 1.0 / n)
    while True:
        nxt = np.full(n, (1 - d) / n + d * r[out == 0].sum() / n)
        for s, t in edges:
            nxt[t] += d * r[s] / out[s]
        if np.abs(nxt - r).max() <= tol:
            return nxt
        r = nxt


def test_pagerank_matches_power_iteration(spark):
    rng = random.Random(9)
    n = 40
    edges = sorted({(rng.randrange(n), rng.randrange(n)) for _ in range(90)})
    edges = [(s, t) for s, t in edges if s != t]
    v = spark.createDataFrame([(x,) for x in range(n)], "v bigint")
    e = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.v: r.score for r in pagerank(v, e, tolerance=1e-12).collect()}
    want = dense_pagerank(n, edges)
    assert abs(sum(got.values()) - 1.0) < 1e-9
    for i in range(n):
        assert abs(got[i] - want[i]) < 1e-9


def test_global_row_number_matches_sorted_order(spark):
    rng = random.Random(3)
    data = [(i, float(rng.randrange(50))) for i in range(500)]
    df = spark.createDataFrame(data, "k bigint, s double")
    got = {r.k: r.rank for r in global_row_number(df, [F.desc("s"), F.asc("k")], "rank", 7).collect()}
    ordered = sorted(data, key=lambda x: (-x[1], x[0]))
    assert got == {k: i + 1 for i, (k, _) in enumerate(ordered)}


@pytest.mark.parametrize("partitions", [1, 3, 8])
def test_group_quantiles_match_numpy(spark, partitions):
    rng = random.Random(partitions)
    rows = []
    # Groups of many sizes: one value, two values, ties, a large all-equal
    # group, nulls among the values and a null group key.
    for key, n in (("a", 1), ("b", 2), ("c", 7), ("d", 200)):
        rows += [(key, float(rng.randint(-5, 5)), i) for i in range(n)]
    rows += [("hot", 3.5, i) for i in range(300)]
    rows += [("c", None, 900), ("e", None, 901), (None, 1.0, 902), (None, 4.0, 903)]
    df = spark.createDataFrame(rows, "k string, v double, id long").repartition(partitions)
    probs = [0.0, 0.25, 0.5, 0.9, 1.0]
    names = [f"q{i}" for i in range(len(probs))]
    got = {r.k: tuple(r)[1:] for r in group_quantiles(df, ["k"], "v", probs, names, "id").collect()}
    groups = {}
    for k, v, _ in rows:
        if v is not None:
            groups.setdefault(k, []).append(v)
    assert set(got) == set(groups)
    for k, values in groups.items():
        want = np.quantile(np.array(values), probs, method="linear")
        assert np.allclose(got[k], want, rtol=0, atol=1e-12), k


def test_group_quantiles_without_values(spark):
    empty = spark.createDataFrame([], "k string, v double, id long")
    assert group_quantiles(empty, ["k"], "v", [0.5], ["m"], "id").collect() == []
    nulls = spark.createDataFrame([("a", None, 1), ("b", None, 2)], "k string, v double, id long")
    assert group_quantiles(nulls, ["k"], "v", [0.5], ["m"], "id").collect() == []


def test_latest_snapshot_is_order_free_and_idempotent(spark):
    rows = [(1, "2025-01-01T00:00:00Z", "a"), (1, "2025-01-03T00:00:00Z", "c"),
            (1, "2025-01-02T00:00:00Z", "b"), (2, "2025-01-01T00:00:00Z", "x"),
            (2, "2025-01-01T00:00:00Z", "x")]
    schema = "id bigint, updated_at string, v string"
    first = latest_snapshot(spark.createDataFrame(rows, schema))
    again = latest_snapshot(first.unionByName(spark.createDataFrame(rows[::-1], schema)))
    want = {(1, "2025-01-03T00:00:00Z", "c"), (2, "2025-01-01T00:00:00Z", "x")}
    assert {tuple(r) for r in first.collect()} == want
    assert {tuple(r) for r in again.collect()} == want
    assert first.columns == ["id", "updated_at", "v"]


def test_text_functions(spark):
    # Made-up texts covering whitespace kinds and case-folding edge letters.
    texts = [None, "", "   ", "a b\tc", "x​y z", "one　two\r\nthree", "İMPROVE ſmell K"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = df.select(word_count("t").alias("w"), fold_case("t").alias("f")).collect()
    assert [r.w for r in got] == [None, 0, 0, 3, 2, 3, 3]
    assert got[-1].f == "improve smell k"
    paths = spark.createDataFrame([("src/a.PY",), ("Makefile",), ("dir.v2/readme",), (".env",)], "p string")
    assert [r[0] for r in paths.select(file_extension("p")).collect()] == ["py", "", "", "env"]


def test_phrase_tests_built_as_sql_match_column_form(spark):
    # Made-up phrases and texts with quotes, backslashes, SQL-looking text
    # and letters that fold to ASCII.
    phrases = ["it's", "a\\b", "x' OR 'y", "İmprove", "50% off", "tab\there", "`tick`"]
    texts = [None, "", "IT'S fine", "path a\\b\\c", "x' or 'y", "improve it", "ımprove",
             "50% OFF", "tab\there", "TAB\tHERE", "a `TICK` b", "nothing"]
    df = spark.createDataFrame([(t,) for t in texts], "t string").withColumn("f", fold_case("t"))
    rows = df.select(contains_any("f", phrases).alias("by_name"),
                     contains_any(F.col("f"), phrases).alias("by_column"),
                     phrase_hits("t", phrases).alias("hits_by_name"),
                     phrase_hits(F.col("t"), phrases).alias("hits_by_column")).collect()
    for text, r in zip(texts, rows):
        want = [text is not None and p.lower() in fold_case_py(text) for p in phrases]
        assert r.hits_by_name == r.hits_by_column == want, text
        assert r.by_name == r.by_column == any(want), text


def fold_case_py(text):
    return text.translate(str.maketrans("İıſK", "iisk")).lower()
