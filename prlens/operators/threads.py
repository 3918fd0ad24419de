"""Following reply links to the start of each thread, by pointer doubling.

Every comment points at the comment it answers. A walk from a comment stops
at a thread start (no parent), at a parent that does not exist (broken), or
just before it would revisit a comment (a cycle, broken). Instead of walking
one link per step, each round composes every comment's jump with the jump of
its target, so the covered distance doubles: a thread of depth ``d`` is
resolved in about ``log2(d) + 1`` rounds of one self-join each, whatever the
number of threads. Each round's table is checkpointed to cut lineage. Only
replies take part in the rounds: thread starts (most comments) are settled
before the first one and stay in place.

Comments still unresolved when the doubling stops making progress lie on, or
lead into, a cycle. For those few, binary lifting finds the distance to the
first comment on the cycle and the cycle's length, which fixes where the
walk stops.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _compose(moving: DataFrame, settled: DataFrame) -> DataFrame:
    """One doubling round: unresolved rows take their target's jump.

    A target is either a moving row (a reply, possibly still unresolved) or
    a settled row (a thread start or a comment whose parent is missing),
    where the walk ends. Both tables are hash-partitioned on ``v`` with one
    partition count, so only the moving rows are shuffled to meet their
    targets; the settled rows stay where they are.
    """
    target = moving.select(F.col("v").alias("_t"), F.col("to").alias("_to"),
                           F.col("len").alias("_len"), F.col("done").alias("_done"),
                           F.col("broken").alias("_broken"))
    stop = settled.select(F.col("v").alias("_s"), F.col("broken").alias("_s_broken"))
    joined = (moving.join(target, moving["to"] == target["_t"], "left")
              .join(stop, moving["to"] == stop["_s"], "left"))
    pending = ~F.col("done")
    at_stop = pending & F.col("_s").isNotNull()
    return joined.select(
        "v",
        F.when(pending & ~at_stop, F.col("_to")).otherwise(F.col("to")).alias("to"),
        F.when(pending & ~at_stop, F.col("len") + F.col("_len")).otherwise(F.col("len")).alias("len"),
        F.when(at_stop, F.lit(True)).when(pending, F.col("_done")).otherwise(F.col("done")).alias("done"),
        F.when(at_stop, F.col("_s_broken")).when(pending, F.col("_broken"))
        .otherwise(F.col("broken")).alias("broken"),
    )


def _lift(table: DataFrame, steps: DataFrame, name: str) -> DataFrame:
    """Follow ``steps`` (v -> to) once from column ``name`` of ``table``."""
    step = steps.select(F.col("v").alias("_from"), F.col("to").alias("_next"))
    return (table.join(step, table[name] == step["_from"], "left")
            .withColumn(name, F.col("_next")).drop("_from", "_next"))


def thread_roots(comments: DataFrame, id_col: str = "id",
                 parent_col: str = "in_reply_to_id") -> DataFrame:
    """``(comment_id, root_id, depth, broken)`` for every comment.

    ``comments`` must have unique ids. ``depth`` counts links followed;
    ``broken`` marks walks ending at a missing parent or a cycle.
    """
    nodes = comments.select(F.col(id_col).alias("v"), F.col(parent_col).alias("p"))
    ids = nodes.select(F.col("v").alias("_id"), F.lit(True).alias("_exists"))
    linked = nodes.join(ids, nodes["p"] == ids["_id"], "left")
    no_parent = F.col("p").isNull()
    missing = F.col("p").isNotNull() & F.col("_exists").isNull()
    jumps = linked.select(
        "v",
        F.when(no_parent | missing, F.col("v")).otherwise(F.col("p")).alias("to"),
        F.when(no_parent | missing, F.lit(0)).otherwise(F.lit(1)).cast("long").alias("len"),
        (no_parent | missing).alias("done"),
        missing.alias("broken"),
    )
    # Thread starts and comments with a missing parent are settled at once and
    # are never shuffled again; only replies take part in the rounds.
    parts = int(comments.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    settled = jumps.where(F.col("done")).repartition(parts, "v").checkpoint()
    moving = jumps.where(~F.col("done")).repartition(parts, "v").checkpoint()
    base = moving.select("v", "to")  # single-step links

    pending = moving.count()
    while pending:
        moving = _compose(moving, settled).repartition(parts, "v").checkpoint()
        still = moving.where(~F.col("done")).count()
        if still == pending:
            break
        pending = still

    resolved = settled.unionByName(moving.where(F.col("done"))).select(
        F.col("v").alias("comment_id"), F.col("to").alias("root_id"),
        F.col("len").cast("int").alias("depth"), "broken")
    if not pending:
        return resolved
    return resolved.unionByName(_cycle_walks(moving.where(~F.col("done")).select("v"), base, pending))


def _cycle_walks(cyclic: DataFrame, base: DataFrame, size: int) -> DataFrame:
    """Where walks from comments on or leading into cycles stop.

    A walk from ``v`` follows ``t`` links to the first cycle comment ``e``,
    goes round the cycle and stops at the cycle comment just before ``e``:
    depth ``t + L - 1`` for a cycle of length ``L``.
    """
    step = base.join(cyclic, "v", "left_semi").checkpoint()
    # Power-of-two jump tables over the cyclic part: tables[k] maps v to J^(2^k)(v).
    tables = [step]
    while 2 ** (len(tables) - 1) < size:
        prev = tables[-1]
        tables.append(_lift(prev, prev, "to").checkpoint())
    on_cycle = tables[-1].select(F.col("to").alias("v")).distinct()
    on_cycle = on_cycle.withColumn("_on", F.lit(True)).checkpoint()

    # Distance to the cycle by binary lifting: take each jump that stays off it.
    walk = (cyclic.join(on_cycle, "v", "left")
            .select("v", F.col("v").alias("cur"), F.lit(0).cast("long").alias("dist"),
                    F.coalesce("_on", F.lit(False)).alias("at_cycle")))
    for k in range(len(tables) - 1, -1, -1):
        jump = tables[k].select(F.col("v").alias("_c"), F.col("to").alias("_n"))
        probe = (walk.join(jump, walk["cur"] == jump["_c"], "left")
                 .join(on_cycle.select(F.col("v").alias("_cv"), "_on"),
                       F.col("_n") == F.col("_cv"), "left"))
        take = ~F.col("at_cycle") & F.col("_on").isNull()
        walk = probe.select(
            "v",
            F.when(take, F.col("_n")).otherwise(F.col("cur")).alias("cur"),
            F.when(take, F.col("dist") + F.lit(2 ** k)).otherwise(F.col("dist")).alias("dist"),
            "at_cycle").checkpoint()
    first = tables[0].select(F.col("v").alias("_c"), F.col("to").alias("_e"))
    walk = (walk.join(first, walk["cur"] == first["_c"], "left")
            .select("v",
                    F.when(F.col("at_cycle"), F.col("cur")).otherwise(F.col("_e")).alias("entry"),
                    F.when(F.col("at_cycle"), F.col("dist")).otherwise(F.col("dist") + 1).alias("tail")))

    # Cycle label (smallest member) by doubling a running minimum, and cycle length.
    members = step.join(on_cycle, "v", "left_semi").withColumn("m", F.least("v", "to"))
    span = members
    for table in tables[1:]:
        ahead = span.select(F.col("v").alias("_a"), F.col("m").alias("_m"))
        hop = table.select(F.col("v").alias("_h"), F.col("to").alias("_t"))
        span = (span.join(hop, span["v"] == hop["_h"])
                .join(ahead, F.col("_t") == F.col("_a"))
                .select("v", "to", F.least("m", "_m").alias("m")).checkpoint())
    lengths = span.groupBy("m").agg(F.count(F.lit(1)).alias("cycle_len"))
    cycle = (span.join(lengths, "m")
             .select(F.col("to").alias("entry"), F.col("v").alias("pred"), "cycle_len"))
    return (walk.join(cycle, "entry")
            .select(F.col("v").alias("comment_id"), F.col("pred").alias("root_id"),
                    (F.col("tail") + F.col("cycle_len") - 1).cast("int").alias("depth"),
                    F.lit(True).alias("broken")))
