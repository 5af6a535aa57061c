"""Mixing sources to target weights by proportionally fair scheduling.

Documents of a source form blocks, and the mix is a row of slots for them.  From a source's share w
its block j (from 0) is released at slot floor(j / w) and due by slot ceil((j + 1) / w).  Each slot goes
to the released block with the earliest deadline.  All deadlines are met that way, so after any
number of slots every source is less than one block away from its share.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Documents of one source that a single task ranks.
_RANKED_TOGETHER = 8_192
#: Whole units that the weights are divided into.
_UNITS = 1 << 80


def fair_slots(weights: Sequence[float], blocks: Sequence[int]) -> list[list[int]]:
    """The slots of each source's blocks, up to the slot by which every source has had its ``blocks``."""
    total = sum(weights)
    units = [max(1, round(w / total * _UNITS)) for w in weights]
    whole = sum(units)
    slots: list[list[int]] = [[] for _ in weights]
    waiting = [(0, k) for k in range(len(weights))]  # by release
    released: list[tuple[int, int]] = []  # by deadline
    short, slot = sum(n > 0 for n in blocks), 0
    while short:
        while waiting and waiting[0][0] <= slot:
            k = heapq.heappop(waiting)[1]
            heapq.heappush(released, (-(-(len(slots[k]) + 1) * whole // units[k]), k))
        k = heapq.heappop(released)[1]
        slots[k].append(slot)
        heapq.heappush(waiting, (len(slots[k]) * whole // units[k], k))
        short -= len(slots[k]) == blocks[k]
        slot += 1
    return slots


def _ranked(rows: DataFrame, keys: list[str], part: Column, order: list[str]) -> DataFrame:
    """Rows with their ``rank`` among those of equal ``keys``, by ``part`` and then ``order``, and their number ``among``."""
    rows = rows.withColumn("part", part)
    group = Window.partitionBy(*keys)
    parts = rows.groupBy(*keys, "part").count().select(
        *keys, "part", (F.sum("count").over(group.orderBy("part")) - F.col("count")).alias("before"),
        F.sum("count").over(group).alias("among"))
    return (rows.withColumn("rank", F.row_number().over(Window.partitionBy(*keys, "part").orderBy(*order)) - 1)
            .join(parts, [*keys, "part"])
            .withColumn("rank", F.col("rank") + F.col("before")).drop("part", "before"))


def mix_sources(docs: DataFrame, weights: Mapping[str | None, float] | None = None,
                flatten: float = 0.9, max_passes: int | None = None, most_sources: int = 16_384,
                block: int = 4, most_blocks: int = 1 << 19, seed: int = 23) -> DataFrame:
    """Every document at least once, in an order that follows the target weights.

    Returns ``record`` (a struct of the input's columns), ``mix_source``, ``pass`` (0 for a
    document's first use) and ``position``, which orders the mix.  The mix ends when each
    source has been used up once; until then a smaller source starts again.  With ``max_passes``
    a source is used so many times at most, after which its slots stay empty.

    ``weights`` names target shares by source, all above zero; a source it leaves out weighs its share
    of the documents.  Without it a source of n documents weighs n ** ``flatten``, so large sources
    give way a little.  A block has ``block`` documents, or as many as it takes for the whole mix to
    have about ``most_blocks`` of them: the schedule is worked out in one place, so its length is bounded.

    A null source is a source of its own.  Sources with less than one in ``most_sources`` documents
    share a pool (null in ``mix_source``, with ``pooled`` true), in which the documents of each are due at
    even distances.  An empty table gives an empty result.  ``docs`` must give the same rows in the same
    order when it is read again.
    """
    total = docs.count()
    weights = weights or {}
    if any(w <= 0 for w in weights.values()):
        raise ValueError("weights must be above zero")
    named = F.coalesce(F.col("source").isin([s for s in weights if s is not None]), F.lit(None in weights))
    # At most ``most_sources`` and those that the caller names.
    large = docs.groupBy("source").count().where(named | (F.col("count") * most_sources >= total)).collect()
    pools = sorted(((r["source"], r["count"]) for r in large), key=lambda p: (p[0] is None, p[0] or ""))
    small = total - sum(n for _, n in pools)
    share = lambda n: n / total if weights else n ** flatten
    target = [weights.get(s, share(n)) for s, n in pools]
    if small:
        pools.append((None, small))
        target.append(share(small))
    length = max((n / w for (_, n), w in zip(pools, target)), default=0) * sum(target)
    block = max(block, math.ceil(length / most_blocks))
    slots = fair_slots(target, [-(-n // block) for _, n in pools])
    last = max((own[-1] for own in slots if own), default=0)
    # The last block may be a short one: with it, its source has been used up.
    placed = [n if own[-1:] == [last] else len(own) * block for (_, n), own in zip(pools, slots)]
    plan = [(k, s, n, min(placed[k], (max_passes or placed[k]) * n)) for k, (s, n) in enumerate(pools)]
    spark = docs.sparkSession
    # A row for each source with slots of its own, whatever the size of the corpus.
    table = F.broadcast(spark.createDataFrame(plan, "pool int, pool_source string, n long, placed long"))
    own = F.broadcast(spark.createDataFrame([(k, s) for k, (s, _) in enumerate(pools[:len(large)])],
                                            "own_pool int, own_source string"))
    # About ``most_blocks`` rows at most.
    schedule = F.broadcast(spark.createDataFrame(list(enumerate(slots)), "pool int, slots array<int>")
                           .select("pool", F.posexplode("slots").alias("nth", "slot")))

    rows = docs.select(F.struct("*").alias("record"), F.monotonically_increasing_id().alias("place"))
    pooled = (rows.join(own, F.col("record.source").eqNullSafe(F.col("own_source")), "left")
              .withColumn("pool", F.coalesce("own_pool", F.lit(len(large))))
              .join(table, "pool")
              .withColumn("draw", F.xxhash64(F.lit(seed), "place")))
    shuffled = lambda n: F.pmod(F.shiftright("draw", 20), F.ceil(n / _RANKED_TOGETHER))
    ranked = _ranked(pooled.where(F.col("pool") < len(large)), ["pool"], shuffled(F.col("n")), ["draw", "place"])
    if small:
        # Each source's documents are due at even distances, from a start of its own.
        name = F.coalesce(F.concat(F.lit("="), "record.source"), F.lit(""))
        own_rank = _ranked(pooled.where(F.col("pool") == len(large)).withColumn("name", name), ["pool", "name"],
                           shuffled(F.lit(total / most_sources)), ["draw", "place"])
        start = F.pmod(F.xxhash64(F.lit(seed), "name"), F.lit(1 << 20)) / (1 << 20)
        due = own_rank.withColumn("due", (F.col("rank") + start) / F.col("among")).drop("name", "rank", "among")
        ranked = ranked.unionByName(_ranked(
            due, ["pool"], F.floor(F.col("due") * F.ceil(F.col("n") / _RANKED_TOGETHER)),
            ["due", "draw", "place"]).drop("due"))
    again = F.floor((F.col("placed") - 1 - F.col("rank")) / F.col("n"))
    used = ranked.withColumn("pass", F.explode(F.sequence(F.lit(0).cast("long"), again)))
    turn = F.col("rank") + F.col("pass") * F.col("n")
    slotted = (used.withColumn("turn", turn).withColumn("nth", F.floor(F.col("turn") / block).cast("int"))
               .join(schedule, ["pool", "nth"]))
    return slotted.select("record", F.col("pool_source").alias("mix_source"),
                          (F.col("pool") == len(large)).alias("pooled"), F.col("pass").cast("int").alias("pass"),
                          (F.col("slot").cast("long") * block + F.col("turn") % block).alias("position"))
