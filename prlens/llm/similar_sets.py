"""Similarity join of word-shingle sets: a size-aware heavy-light join.

Two documents are linked when the Jaccard similarity of their sets of
five-word shingles is at least 3/4. Ordered by hash, two such sets share
elements near their beginning, so only a prefix of each set is looked at:

* Light (small) sets list all two-element subsets of their prefix. Subsets
  are so rare that hardly any unrelated sets meet.
* Heavy (large) sets would have too many subsets; they enter an inverted list
  per prefix element, and the lists are scanned, counting shared elements.

The boundary between the two is the size with the lowest total cost over the
sizes at hand.

Groups of near copies are not compared pair by pair. Each set is first
compared with one centre that shares many of its elements; later comparisons
are between centres, and members of two groups are compared only where the
triangle inequality of the Jaccard distance leaves a link possible. Elements
found in many groups are skipped; the few sets that such elements could tie
together unseen are joined again by themselves, rarest elements first, and
compared by how they differ from a set that many of them resemble. So no link
is lost, however frequent a passage is.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prlens.llm.frames import byte_views, documents, sized, stored
from prlens.operators.graph import connected_components

SHINGLE = 5
FREQUENT = 40  # an element in more groups than this is skipped at first
SCAN_COST = 2.0  # of a list entry, against 1 for a listed subset
LARGEST_LIGHT = 64

_rng = np.random.default_rng(2024)
_BYTE = _rng.integers(1, 2**63, 256, np.uint64)
_PLACE = _rng.integers(1, 2**63, SHINGLE, np.uint64) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_BACK = pow(_BASE, -1, 2**64)
_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_POWERS = {_BASE: np.ones(1, np.uint64), _BACK: np.ones(1, np.uint64)}


def _powers(base: int, length: int) -> np.ndarray:
    if len(_POWERS[base]) < length:
        table = np.full(2 * length, base, np.uint64)
        table[0] = 1
        _POWERS[base] = np.multiply.accumulate(table)
    return _POWERS[base]


def _mix(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingles(text: np.ndarray) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's shingles; A-Z count as a-z."""
    raw = np.frombuffer(text.tobytes().lower(), np.uint8)
    word = np.concatenate([[False], ~_SPACE[raw], [False]])
    bounds = np.flatnonzero(word[1:] != word[:-1])
    start, end = bounds[::2], bounds[1::2]
    if not len(start):
        return np.empty(0, np.int64)
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[raw] * _powers(_BASE, len(raw))[:len(raw)])])
    words = _mix((sums[end] - sums[start]) * _powers(_BACK, len(raw) + 1)[start])
    width = min(SHINGLE, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for i in range(width):
        total += words[i:i + count] * _PLACE[i]
    return np.unique(_mix(total).view(np.int64))


def _least_shared(n):
    """Elements that a set of n shares with any linked set, at least: 3n/4, rounded up."""
    return (3 * n + 3) // 4


def _subset_prefix(n):
    return n - _least_shared(n) + 2


def _list_prefix(n):
    """A linked pair shares 1 + n // 10 elements of this prefix or more."""
    return n - _least_shared(n) + 1 + n // 10


def shingle_sets(docs: DataFrame) -> DataFrame:
    """doc_id, ``n`` (set size), ``key`` (hash of the set) and ``prefix`` for each row."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in byte_views(batch.column(1))]
            n = np.array([len(s) for s in sets], np.int64)
            key = [int(np.add.reduce(_mix(s.view(np.uint64))).view(np.int64)) if len(s) else 0 for s in sets]
            heads = [s[:max(_subset_prefix(len(s)), _list_prefix(len(s)))] for s in sets]
            steps = np.concatenate([[0], np.cumsum([len(h) for h in heads])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(n), pa.array(key, pa.int64()),
                 pa.ListArray.from_arrays(pa.array(steps), pa.array(np.concatenate(heads) if heads else np.empty(0, np.int64)))],
                ["doc_id", "n", "key", "prefix"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(rows, "doc_id long, n long, key long, prefix array<long>")


def light_boundary(sizes: DataFrame) -> int:
    """Largest light size, chosen by cost over a histogram of the small sizes."""
    few = dict(sizes.where(F.col("n") <= 2 * LARGEST_LIGHT).groupBy("n").count().collect())

    def cost(boundary: int) -> float:
        subsets = sum(c * _subset_prefix(n) * (_subset_prefix(n) - 1) / 2 for n, c in few.items() if 2 < n <= boundary)
        return subsets + SCAN_COST * sum(c * _list_prefix(n) for n, c in few.items() if _listed(n, boundary))

    return min(range(LARGEST_LIGHT + 1), key=cost)


def _listed(n, boundary: int):
    """Heavy sets, and the light ones large enough to be linked with a heavy one."""
    return (4 * n >= 3 * (boundary + 1)) & (n > 2)


def signatures(sets: DataFrame, boundary: int) -> DataFrame:
    """``(sig, id, n)``: subsets of light sets and list entries of heavy ones.

    Sets of one or two elements have none: only equal sets are linked with them.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for begin in range(0, whole.num_rows, 1000):
                batch = whole.slice(begin, 1000)
                found, owner = [], []
                sizes = batch.column(1).to_numpy()
                flat, ends = batch.column(2).flatten().to_numpy(), np.cumsum(batch.column(2).value_lengths().to_numpy())
                for i, (n, end) in enumerate(zip(sizes.tolist(), ends.tolist())):
                    prefix = flat[end - max(_subset_prefix(n), _list_prefix(n)) if n > 2 else end:end]
                    if n > 2 and n <= boundary:
                        a, b = np.triu_indices(_subset_prefix(n), 1)
                        found.append(_mix(prefix[a].view(np.uint64) * _PLACE[0] + prefix[b].view(np.uint64) * _PLACE[1]).view(np.int64))
                        owner.append(np.full(len(a), i))
                    if _listed(n, boundary):
                        found.append(prefix[:_list_prefix(n)])
                        owner.append(np.full(len(found[-1]), i))
                if found:
                    at = np.concatenate(owner)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.concatenate(found)), batch.column(0).take(pa.array(at)), pa.array(sizes[at].astype(np.int32))], ["sig", "id", "n"])

    return sets.select("doc_id", "n", "prefix").mapInArrow(rows, "sig long, id long, n int")


def whole_sets(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """``(id, elements)`` of the documents whose id is in ``wanted``."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = [shingles(t) for t in byte_views(batch.column(1))]
            steps = np.concatenate([[0], np.cumsum([len(s) for s in sets])]).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.ListArray.from_arrays(
                pa.array(steps), pa.array(np.concatenate(sets) if sets else np.empty(0, np.int64)))], ["id", "elements"])

    return (docs.select(F.col("doc_id").cast("long").alias("id"), "text").join(sized(wanted), "id", "left_semi")
            .mapInArrow(rows, "id long, elements array<long>").dropDuplicates(["id"]))


def compared(docs: DataFrame, pairs: DataFrame) -> DataFrame:
    """Add ``distance``, the exact Jaccard distance, to pairs ``(a, b)`` of document ids."""
    pairs = stored(pairs, "similar")
    wanted = stored(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "similar")
    sets = whole_sets(docs, wanted)
    both = (pairs.join(sets.select(F.col("id").alias("a"), F.col("elements").alias("_a")), "a")
            .join(sets.select(F.col("id").alias("b"), F.col("elements").alias("_b")), "b")
            .withColumn("_shared", F.size(F.array_intersect("_a", "_b"))))
    return stored(both.withColumn("distance", 1 - F.col("_shared") / (F.size("_a") + F.size("_b") - F.col("_shared"))).select("a", "b", "distance"), "similar")


def _linked(distance: Column) -> Column:
    return distance <= 0.25 + 1e-12


def _join(docs: DataFrame, entries: DataFrame, frequent: int | None, known: DataFrame | None = None) -> tuple[DataFrame, DataFrame | None]:
    """Links ``(a, b)`` among sets that share signatures, and the ids that frequent ones may hide.

    With the ``known`` links they connect all that belong together; not every
    link between sets that others already join is among them.
    """
    together = Window.partitionBy("sig")
    lists = stored(entries.withColumn("hub", F.min("id").over(together)).withColumn("_last", F.max("id").over(together))
                   .where("hub < _last").drop("_last"), "similar")
    # A centre for each set: of the first sets of its lists, the one met most often.
    centres = (lists.where("id > hub").groupBy("id", "n", "hub").count().where("count * 12 >= n" if frequent else "true")
               .groupBy("id").agg(F.max(F.struct("count", -F.col("hub"))).alias("best"))
               .select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")))
    tried = compared(docs, centres)
    if not frequent:
        tried = _nearest_home(docs, lists, tried)
    stars = tried.where(_linked(F.col("distance")))
    place = stars.select(F.col("a").alias("id"), F.col("b").alias("centre"), F.col("distance").alias("radius"))
    grouped = (lists.join(sized(place), "id", "left").withColumn("centre", F.coalesce("centre", "id"))
               .select("sig", "id", "n", "centre"))
    groups = stored(grouped.groupBy("sig", "centre").agg(F.min("n").alias("n"))
                    .withColumn("groups", F.count(F.lit(1)).over(together)).where("groups > 1"), "similar")
    found = stars.select("a", "b")
    usual = groups.withColumn("home", F.col("centre"))
    if frequent:
        usual = usual.where(F.col("groups") <= frequent)
    else:
        found = stored(found.unionByName(known).unionByName(_around_homes(docs, tried)), "similar")
        # Sets without members count to the home they were compared in.
        lone = stored(tried.where(~_linked(F.col("distance"))).select(F.col("a").alias("centre"), F.col("b").alias("_home"))
                      .join(place.select("centre").distinct(), "centre", "left_anti"), "similar")
        usual = usual.join(sized(lone), "centre", "left").withColumn("home", F.coalesce("_home", "home"))
    other = usual.select("sig", F.col("centre").alias("b"), F.col("n").alias("m"), F.col("home").alias("_other"))
    met = (usual.withColumnRenamed("centre", "a").join(other, "sig").where("a < b AND home != _other")
           .groupBy("a", "b").agg(F.count(F.lit(1)).alias("shared"), F.min(F.least("n", "m")).alias("n")))
    near = compared(docs, met.where(F.col("shared") >= (F.floor(F.col("n") / 20) if frequent else 1)).select("a", "b"))
    direct = stored(found.unionByName(near.where(_linked(F.col("distance"))).select("a", "b")), "similar")
    links = direct.unionByName(_between_members(docs, place, near, _components(direct)))
    if frequent is None:
        return links, None
    hidden = (grouped.join(groups.where(F.col("groups") > frequent).select("sig").distinct(), "sig")
              .groupBy("id", "n").count().where(F.col("count") > F.floor(F.col("n") / 40)).select("id"))
    return links, stored(hidden, "similar")


def _nearest_home(docs: DataFrame, lists: DataFrame, tried: DataFrame) -> DataFrame:
    """Compare sets that are far from their centre with the hub that most others meet, too, and keep the nearer.

    So copies of one text come to share a home, even if some met a closer
    relative more often.
    """
    met = stored(lists.where("id > hub").select("id", "hub").distinct(), "similar")
    far = tried.where(~_linked(F.col("distance"))).select(F.col("a").alias("id"))
    usual = (met.join(sized(far), "id", "left_semi").join(sized(stored(met.groupBy("hub").count(), "similar")), "hub")
             .groupBy("id").agg(F.max(F.struct("count", -F.col("hub"))).alias("best"))
             .select(F.col("id").alias("a"), (-F.col("best.col2")).alias("b")).join(tried, ["a", "b"], "left_anti"))
    return stored(tried.unionByName(compared(docs, usual)).groupBy("a").agg(F.min(F.struct("distance", "b")).alias("best"))
                  .select("a", "best.b", "best.distance"), "similar")


def _around_homes(docs: DataFrame, tried: DataFrame, partners: str = "id < _id OR (id > _id AND NOT _far)") -> DataFrame:
    """Links between sets ``a`` that belong to the same set ``b``, their home, and links with the home itself.

    Copies of one text share most elements, so they are told apart by how they
    differ from their home: the elements that only one of the two holds. Two
    sets differ from each other where exactly one of them differs from the home.
    They are linked if that is at most a seventh of their joint size, so they
    must share a known number of differences, one of them among the first few.
    Sets that are both linked with the home need no link of their own.
    ``partners`` tells which sets (``_id``) to compare a set with that is not.
    """
    sets = stored(whole_sets(docs, stored(tried.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "similar")), "similar")
    homes = stored(sets.join(sized(tried.select(F.col("b").alias("id")).distinct()), "id", "left_semi").toDF("home", "_home"), "similar")
    apart = (sets.join(sized(tried.select(F.col("a").alias("id"), F.col("b").alias("home"))), "id")
             .join(sized(homes, "size(_home)"), "home")
             .select("id", "home", F.size("elements").alias("n"), F.size("_home").alias("_n"),
                     F.concat(F.array_sort(F.array_except("elements", "_home")), F.array_sort(F.array_except("_home", "elements"))).alias("_apart"))
             .withColumn("d", F.size("_apart")).withColumn("far", F.expr("7 * d > n + _n")))
    # Of d differences, the first d - s + 1 hold a shared one if at least s are shared.
    least = F.expr("greatest(1, ceil((7 * d - n + if(far, -_n, _n)) / 14))")
    apart = stored(apart, "similar")
    rows = stored(apart.withColumn("_apart", F.slice("_apart", F.lit(1), (F.col("d") - least + 1).cast("int")))
                  .select("id", "home", "n", "d", "far", F.posexplode("_apart").alias("place", "sig")), "similar")
    other = rows.select("home", "sig", *(F.col(c).alias(f"_{c}") for c in ("id", "n", "d", "far", "place")))
    shared = F.expr("ceil((7 * (d + _d) - n - _n) / 14)")
    pairs = (rows.where("far").join(other, ["home", "sig"]).where(partners)
             .where((F.col("place") <= F.col("d") - shared) & (F.col("_place") <= F.col("_d") - shared))
             .select(F.least("id", "_id").alias("a"), F.greatest("id", "_id").alias("b")).distinct())
    near = apart.where("NOT far").select(F.col("id").alias("a"), F.col("home").alias("b"))
    return near.unionByName(compared(docs, pairs).where(_linked(F.col("distance"))).select("a", "b"))


def _components(links: DataFrame) -> DataFrame:
    """``(v, component)`` for every id that has a link."""
    return connected_components(links.select(F.explode(F.array("a", "b")).alias("v")).distinct(),
                                links.select(F.col("a").alias("src"), F.col("b").alias("dst")))


def _between_members(docs: DataFrame, place: DataFrame, near: DataFrame, component: DataFrame) -> DataFrame:
    """Links between members of groups whose centres are not linked.

    Only groups that no other link has joined yet are looked at, and of them
    the members whose distances to their centres leave a link possible. The
    smaller group visits the larger one, whose centre is home to both, so the work grows
    with the members, not with their pairs.
    """
    component = stored(component, "similar")
    for side in "ab":
        near = near.join(sized(component.toDF(side, f"{side}_component")), side, "left")
    groups = stored(place.groupBy("centre").agg(F.max("radius").alias("widest"), F.count(F.lit(1)).alias("members")), "similar")
    apart = near.where(~_linked(F.col("distance")) & (F.coalesce("a_component", "a") != F.coalesce("b_component", "b"))).select("a", "b", "distance")
    for side in "ab":
        apart = (apart.join(sized(groups.toDF(side, f"{side}_widest", f"{side}_members")), side, "left")
                 .fillna(0, [f"{side}_widest", f"{side}_members"]))
    limit = F.lit(0.25 + 1e-9)
    a, b = (F.struct(F.col(f"{side}_members").alias("members"), F.col(side).alias("centre"), F.col(f"{side}_widest").alias("widest")) for side in "ab")
    apart = stored(apart.where(F.col("distance") <= F.col("a_widest") + F.col("b_widest") + limit).where("a_members + b_members > 0")
                   .select(F.greatest(a, b).alias("large"), F.least(a, b).alias("small"), "distance"), "similar")

    def reaching(side: str, other: str) -> DataFrame:
        """The members of one side that may be linked with a member of the other, by the larger centre."""
        return (apart.select(F.col(f"{side}.centre").alias("centre"), F.col("large.centre").alias("b"), (F.col("distance") - F.col(f"{other}.widest") - limit).alias("_least"))
                .join(place, "centre").where("radius >= _least").select(F.col("id").alias("a"), "b"))

    visitors = reaching("small", "large").unionByName(apart.select("small.centre", "large.centre").toDF("a", "b"))
    return _around_homes(docs, stored(visitors.unionByName(reaching("large", "small")).distinct(), "similar"), "NOT _far")


def _rarest_first(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """List entries of whole sets, in order of how many of the sets hold an element."""
    elements = stored(whole_sets(docs, ids).select("id", F.size("elements").alias("n"), F.explode("elements").alias("sig")), "similar")
    held = elements.groupBy("sig").agg(F.count(F.lit(1)).alias("held")).where("held > 1")
    # Elements of one set only come first; they take up places but match nothing.
    own = Window.partitionBy("id")
    return (elements.join(held, "sig").withColumn("_place", F.row_number().over(own.orderBy("held", "sig")))
            .withColumn("_shared", F.count(F.lit(1)).over(own))
            .where("n - _shared + _place <= n - floor((3 * n + 3) / 4) + 1").select("sig", "id", "n"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """Each row's ``n_shingles`` and ``component_id``, the smallest id reachable by links.

    Texts that are null or without words have no shingles and stand alone;
    texts of fewer than five words have one. Rows with equal sets are one
    class, so many copies cost no more than one.
    """
    sets = stored(shingle_sets(docs), "similar")
    classes = stored(sets.where("n > 0").groupBy("key", "n").agg(F.min("doc_id").alias("first")), "similar")
    firsts = sets.join(sized(classes.select(F.col("first").alias("doc_id"))), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    links, hidden = _join(docs, signatures(firsts.where("n > 2"), light_boundary(classes)), FREQUENT)
    if hidden.limit(1).count():
        links, _ = _join(docs, _rarest_first(docs, hidden), None, stored(links, "similar"))
    links = stored(links.distinct(), "similar")
    component = _components(links)
    labelled = classes.join(component, classes["first"] == component["v"], "left").select(
        "key", "n", F.coalesce("component", "first").alias("component_id"))
    return (sets.select("doc_id", "n", "key").join(labelled, ["key", "n"], "left")
            .select("doc_id", F.col("n").alias("n_shingles"), F.coalesce("component_id", "doc_id").alias("component_id")))


def document_components(spark: SparkSession, root: str) -> DataFrame:
    return similar_documents(documents(spark, root))


def first_of_each(docs: DataFrame) -> DataFrame:
    """One row of each group of linked documents: the one with the smallest id.

    Documents without words are kept. Rows that share a ``doc_id`` count as
    copies of each other.
    """
    found = stored(similar_documents(docs).groupBy("doc_id").agg(
        F.max(F.col("component_id") == F.col("doc_id")).alias("first"), F.count(F.lit(1)).alias("rows")), "similar")
    gone = found.where(~F.col("first") | (F.col("rows") > 1)).select("doc_id")
    again = docs.join(sized(found.where("first AND rows > 1").select("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return docs.join(sized(gone), "doc_id", "left_anti").select(docs.columns).unionByName(again.select(docs.columns))
