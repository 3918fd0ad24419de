"""Review-graph queries over the stored tables, against plain-Python versions.

The graph is rebuilt here from the raw rows: accounts are the non-null user
ids of pull-request authors and reviewers; a review links its reviewer to the
author, once per distinct pair, without self-links.
"""

import os
import random

import pyarrow.parquet as pq
import pytest

from prlens import jobs
from prlens.operators import graph
from prlens.session import Rounds
from tests.conftest import data_root
from tests.test_operators import dense_pagerank, union_find


def review_graph(root):
    prs = pq.read_table(f"{root}/pull_request.parquet", columns=["id", "user_id"]).to_pylist()
    reviews = pq.read_table(f"{root}/pr_reviews.parquet", columns=["pr_id", "user_id"]).to_pylist()
    authors = {}
    for p in prs:
        authors.setdefault(p["id"], []).append(p["user_id"])
    vertices = {p["user_id"] for p in prs} | {r["user_id"] for r in reviews}
    vertices.discard(None)
    edges = set()
    for r in reviews:
        for author in authors.get(r["pr_id"], []):
            if r["user_id"] is not None and author is not None and r["user_id"] != author:
                edges.add((r["user_id"], author))
    return sorted(vertices), sorted(edges)


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_components_match_union_find(spark, scale):
    root = data_root(scale)
    vertices, edges = review_graph(root)
    want = union_find(vertices, edges)
    sizes = {}
    for v in vertices:
        sizes[want[v]] = sizes.get(want[v], 0) + 1
    got = {r.user_id: (r.component, r.size) for r in jobs.reviewer_author_components(spark, root).collect()}
    assert got == {v: (want[v], sizes[want[v]]) for v in vertices}


@pytest.mark.parametrize("scale", ["odd"])
def test_rank_matches_power_iteration(spark, scale):
    root = data_root(scale)
    vertices, edges = review_graph(root)
    index = {v: i for i, v in enumerate(vertices)}
    scores = dense_pagerank(len(vertices), [(index[s], index[t]) for s, t in edges], tol=1e-10)
    rows = jobs.reviewer_rank(spark, root).collect()
    assert len(rows) == len(vertices)
    assert abs(sum(r.score for r in rows) - 1.0) < 1e-9
    for r in rows:
        assert abs(r.score - scores[index[r.user_id]]) < 1e-8
    ranked = sorted(rows, key=lambda r: r.rank)
    assert [r.rank for r in ranked] == list(range(1, len(rows) + 1))
    assert all((a.score, -a.user_id) >= (b.score, -b.user_id) for a, b in zip(ranked, ranked[1:]))


@pytest.mark.parametrize("broadcast", [0, 10**6])
def test_edges_are_contracted(spark, monkeypatch, broadcast):
    monkeypatch.setattr(graph, "BROADCAST_EDGES", broadcast)
    rng = random.Random(6)
    chain = [(i + 1, i) for i in range(400)]
    hub = [(10_000, 1000 + i) for i in range(500)]
    pairs = chain + hub + [(rng.randrange(2000, 2600), rng.randrange(2000, 2600)) for _ in range(450)] + [(5, None), (7, 7)]
    vertices = sorted({v for pair in pairs for v in pair if v is not None} | {99_999})
    written = []
    keep = Rounds.keep

    def counted(self, state):
        result = keep(self, state)
        written.append((result.count(), len(os.listdir(self.root))))
        return result

    monkeypatch.setattr(Rounds, "keep", counted)
    found = graph.connected_components(spark.createDataFrame([(v,) for v in vertices], "v long"),
                                       spark.createDataFrame(pairs, "src long, dst long"))
    want = union_find(vertices, [p for p in pairs if None not in p])
    assert {r.v: r.component for r in found.collect()} == {v: want[v] for v in vertices}
    sizes = [size for size, _ in written]
    assert sizes == sorted(sizes, reverse=True) and sizes[-1] == sum(want[v] != v for v in vertices)
    # A chain of 400 takes few rounds, and old rounds leave the disk.
    assert len(written) < 14 and max(folders for _, folders in written) <= 2
