"""Mix sources to target weights with a multivariate-hypergeometric splitting tree.

Sizes are counted in words. Each source gets a target number of words and is
cut into blocks of documents, in an order permuted by hash. A source is
drawn in whole passes, then block by block, and last document by document
until its target is met, so every source has an exact quota of block draws.
A binary tree over the output shards deals these out: at each node, half of
the draws, taken at random without replacement, go to the left half of the
shards. The numbers per source on the left then follow the multivariate
hypergeometric law, and the shards receive disjoint blocks. All draws are put in
one random order, of which each node cuts its stretch in two, so no
node's draws have to meet in one task. Inside a shard the documents are
shuffled locally. Shards and blocks follow the number of words. Everything is
DataFrame operations, and all choices are hashes of the data and a seed, so
reruns agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prlens.llm.frames import WORD, documents, sized, stored
from prlens.operators.ranking import global_row_number

WEIGHTS = (5, 2, 1)
MOST_PASSES = 3
SHARD_WORDS = 1 << 22  # some 25 MB of text
MOST_LEVELS = 17  # 2 to this power shards; beyond it they grow
BLOCKS_PER_SHARD = 32


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_PASSES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size``.

    Sources in code point order, null last, take the weights in turn and
    share the sum of all sizes. A target stops at ``most`` times the source's
    size and the excess is shared by weight among the others. The windows run
    over one row per source.
    """
    everything = Window.partitionBy()
    ranked = (sources
              .withColumn("_rank", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))))
              .withColumn("_weight", F.element_at(F.array(*map(F.lit, weights)), ((F.col("_rank") - 1) % len(weights) + 1).cast("int")))
              .withColumn("_cap", (most * F.col("source_size")).cast("double"))
              .withColumn("_full_at", F.col("_cap") / F.col("_weight")))
    order = Window.orderBy("_full_at", "_rank")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    # Sources fill up in ascending order of cap per weight; the level is the
    # share per unit of weight at which the rest take up what remains.
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum("_cap").over(before), F.lit(0.0)))
             / F.sum("_weight").over(onward))
    return (ranked.withColumn("_level", level)
            .withColumn("_level", F.min(F.when(F.col("_level") <= F.col("_full_at"), F.struct("_full_at", "_rank", "_level"))).over(everything)["_level"])
            .withColumn("target", F.least("_cap", F.coalesce(F.col("_level") * F.col("_weight"), F.col("_cap"))))
            .select("source", "source_size", "target"))


def _draw(seed: int, *columns: str) -> Column:
    return F.xxhash64(F.lit(seed), *columns)


def tree_levels(words: int) -> int:
    """Depth of the tree, for shards of up to ``SHARD_WORDS`` words if possible."""
    return min(max(-(-words // SHARD_WORDS) - 1, 0).bit_length(), MOST_LEVELS)


def mix_plan(docs: DataFrame, levels: int | None = None, seed: int = 17) -> DataFrame:
    """How often each document is taken, and into which of 2 to the power of ``levels`` shards.

    Returns ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and
    ``shards``, an array with one shard number per time the document is taken
    (at most three). Texts that are null or without words have size 0; their
    rows are kept and go where their block goes.
    """
    sizes = stored(docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")), "mixing")
    if levels is None:
        levels = tree_levels(sizes.agg(F.sum("size")).first()[0] or 0)
    shards = 2**levels
    sources = source_targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")))
    total = F.sum("source_size").over(Window.partitionBy())
    sources = stored(sources.withColumn("_blocks", F.greatest(
        F.lit(1), F.ceil(F.col("source_size") * shards * BLOCKS_PER_SHARD / F.greatest(total, F.lit(1))))), "mixing")
    placed = (sizes.alias("d").join(sources.alias("s"), F.col("d.source").eqNullSafe(F.col("s.source")))
              .select("doc_id", "d.source", "size", "source_size", "target", "_blocks",
                      F.pmod(_draw(seed, "doc_id"), F.col("_blocks")).alias("_block")))

    # One row per block: its words, and where it starts in the source's permuted order.
    in_source = Window.partitionBy("source").orderBy(_draw(seed + 1, "source", "_block"), "_block")
    blocks = (placed.groupBy("source", "source_size", "target", "_block").agg(F.sum("size").alias("_words"))
              .withColumn("_passes", F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size") + 1e-9)).otherwise(1))
              .withColumn("_left", F.col("target") - F.col("_passes") * F.col("source_size")
                          - F.sum("_words").over(in_source) + F.col("_words")))
    whole = (F.col("_left") >= F.col("_words")) & (F.col("_words") > 0)
    draws = (blocks.withColumn("_part", F.when(~whole & (F.col("_left") > 0), F.col("_left")))
             .withColumn("_times", F.col("_passes") + F.when(whole | F.col("_part").isNotNull(), 1).otherwise(0))
             .where("_times > 0")
             .select("source", "_block", "_times", "_part", F.explode(F.expr("sequence(1, int(_times))")).alias("_pass")))

    # The tree: each node keeps the first half of its stretch of the random order on the left.
    order = global_row_number(draws, [_draw(seed + 2, "source", "_block", "_pass"), F.col("source"), F.col("_block"), F.col("_pass")], "_place")
    tree = order.withColumn("_node", F.expr(f"""aggregate(array_repeat(0, {levels}), struct(0 AS node, _place - 1 AS place, {order.count()}L AS n), (t, _) ->
        if(t.place < (t.n + 1) div 2, struct(2 * t.node AS node, t.place AS place, (t.n + 1) div 2 AS n),
           struct(2 * t.node + 1 AS node, t.place - (t.n + 1) div 2 AS place, t.n div 2 AS n))).node"""))
    dealt = stored(tree.groupBy("source", "_block").agg(
        F.max("_part").alias("_part"), F.transform(F.array_sort(F.collect_list(F.struct("_pass", "_node"))), lambda x: x["_node"]).alias("shards")), "mixing")

    taken = (placed.alias("d").join(dealt.alias("b"), F.col("d.source").eqNullSafe(F.col("b.source"))
                                    & (F.col("d._block") == F.col("b._block")), "left")
             .select("doc_id", "d.source", "size", "source_size", "target", "d._block", "_part",
                     F.coalesce("shards", F.array().cast("array<int>")).alias("shards")))
    # Only each source's last block is taken document by document.
    in_block = Window.partitionBy("source", "_block").orderBy(_draw(seed + 1, "doc_id"), "doc_id", "size")
    last = (taken.where("_part IS NOT NULL")
            .withColumn("_room", F.col("_part") - F.sum("size").over(in_block) + F.col("size") / 2)
            .withColumn("shards", F.expr("CASE WHEN _room > 0 THEN shards ELSE slice(shards, 1, size(shards) - 1) END")))
    columns = ["doc_id", "source", "size", "source_size", "target", "shards"]
    return taken.where("_part IS NULL").select(columns).unionByName(last.select(columns))


def mixed(docs: DataFrame, levels: int | None = None, seed: int = 17) -> DataFrame:
    """The mix itself: rows of ``docs``, repeated as drawn, one shard per partition, shuffled within.

    ``doc_id`` must identify the rows of ``docs``; all columns are kept,
    whatever their names.
    """
    plan = stored(mix_plan(docs, levels, seed).groupBy("doc_id").agg(F.max("shards").alias("shards")).where("size(shards) > 0"), "mixing")
    last = plan.agg(F.max(F.array_max("shards"))).first()[0] or 0
    packed = docs.select(F.col("doc_id").alias("of_id"), F.struct(*[docs[c] for c in docs.columns]).alias("doc"))
    dealt = packed.join(sized(plan, "1 + size(shards)"), packed["of_id"] == plan["doc_id"]).select("of_id", "doc", F.posexplode("shards").alias("pass", "shard"))
    return (dealt.repartitionById(last + 1, F.col("shard").cast("int")).sortWithinPartitions(_draw(seed, "of_id", "pass"))
            .select("doc.*"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """Words the mix takes from each document, with its source's size and target."""
    return mix_plan(documents(spark, root)).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("size") * F.size("shards")).alias("taken"))
