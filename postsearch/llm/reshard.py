"""Reshard documents to equal bytes while moving as few bytes as possible.

Each old shard is cut into blocks. A minimum-cost flow from the old shard sizes to
the new capacities says how many bytes go where (staying costs nothing, moving
costs its bytes); blocks are dealt out to meet the flow, and the shards that gain
or lose a block are written anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Blocks per new shard. A document larger than half a block is a block by itself.
BLOCKS_PER_SHARD = 500


def minimum_cost_flow(supply: list[int], capacity: list[int], cost: list[list[int]]) -> list[list[int]]:
    """Ship all supplies within the capacities at the lowest total cost.

    Successive shortest paths with potentials, on the complete graph from sources to
    targets. Returns flow[source][target]; needs sum(supply) <= sum(capacity).
    """
    m, n = len(supply), len(capacity)
    flow = [[0] * n for _ in range(m)]
    left, room = list(supply), list(capacity)
    price = [0] * (m + n)
    while any(left):
        distance = [0 if left[i] else float("inf") for i in range(m)] + [float("inf")] * n
        came = [-1] * (m + n)
        queue = [(0, i) for i in range(m) if left[i]]
        done = [False] * (m + n)
        while queue:
            so_far, at = heapq.heappop(queue)
            if done[at]:
                continue
            done[at] = True
            if at < m:
                steps = [(m + j, cost[at][j]) for j in range(n)]
            else:
                steps = [(i, -cost[i][at - m]) for i in range(m) if flow[i][at - m]]
            for to, paid in steps:
                reached = so_far + paid + price[at] - price[to]
                if reached < distance[to]:
                    distance[to], came[to] = reached, at
                    heapq.heappush(queue, (reached, to))
        end = min((m + j for j in range(n) if room[j]), key=lambda v: distance[v] + price[v])
        price = [p + min(d, distance[end]) for p, d in zip(price, distance)]
        path = [end]
        while came[path[-1]] >= 0:
            path.append(came[path[-1]])
        path.reverse()
        amount = min([left[path[0]], room[end - m],
                      *[flow[b][a - m] for a, b in zip(path, path[1:]) if a >= m]])
        for a, b in zip(path, path[1:]):
            if a < m:
                flow[a][b - m] += amount
            else:
                flow[b][a - m] -= amount
        left[path[0]] -= amount
        room[end - m] -= amount
    return flow


def deal_out(blocks: list[tuple], shards: int) -> dict[tuple, int]:
    """New shard of every block: ``blocks`` are (old shard, block key, bytes).

    Old shard i may stay as new shard i for free. Within an old shard the largest
    blocks go first, each to the target with most bytes still to come.
    """
    old = sorted({block[0] for block in blocks})
    supply = [sum(size for at, _, size in blocks if at == shard) for shard in old]
    total = sum(supply)
    capacity = [total * (j + 1) // shards - total * j // shards for j in range(shards)]
    flow = minimum_cost_flow(supply, capacity, [[int(i != j) for j in range(shards)] for i in old])
    wanted = {shard: flow[at] for at, shard in enumerate(old)}
    room = capacity
    placed = {}
    for shard, key, size in sorted(blocks, key=lambda block: (-block[2], block[0], block[1])):
        targets = wanted[shard]
        best = max(range(shards), key=lambda j: (min(targets[j], room[j]), room[j], -j))
        targets[best] -= size
        room[best] -= size
        placed[shard, key] = best
    return placed


def reshard(docs: DataFrame, old_shard: Column, folder: str, shards: int = 24) -> DataFrame:
    """Write ``docs`` as ``shards`` shards of near equal size and return them.

    A row counts the UTF-8 bytes of its text and 8 more. ``old_shard`` (0, 1, ...)
    says where a row is now; their number must not grow with the data. Shards whose
    rows all stay are not rewritten: their rows are returned from ``docs``. The
    others are written to ``folder/moved``, which must not exist yet, one directory
    per shard. Returns ``doc_id, text, size, old_shard, shard, slot``; slots count
    from 0 in every shard. Null texts count 8 bytes; rows with an equal ``doc_id``
    stay together; other columns are ignored; an empty table gives an empty result.
    """
    spark = docs.sparkSession
    rows = docs.select("doc_id", "text", old_shard.cast("int").alias("old_shard"),
                       (F.coalesce(F.octet_length("text"), F.lit(0)) + 8).cast("long").alias("size"))
    totals = rows.groupBy("old_shard").agg(F.sum("size").alias("held")).collect()
    unit = max(1, sum(row["held"] for row in totals) // (shards * BLOCKS_PER_SHARD))
    # At most 2 x shards x BLOCKS_PER_SHARD documents are that large, and an old shard
    # has a hashed block per unit: the list of blocks has a fixed bound.
    large = (F.col("size") * 2 > unit) & F.col("doc_id").isNotNull()
    hashed = F.lit(1)
    for row in totals:
        hashed = F.when(F.col("old_shard") == row["old_shard"], row["held"] // unit + 1).otherwise(hashed)
    rows = rows.withColumn("single", large).withColumn("block", F.when(large, F.col("doc_id")).otherwise(
        F.pmod(F.xxhash64("doc_id"), hashed)))
    key = ["old_shard", "single", "block"]
    blocks = rows.groupBy(*key).agg(F.sum("size"), F.count(F.lit(1))).collect()
    placed = deal_out([(b[0], (b[1], b[2]), b[3]) for b in blocks], shards)
    changed, filled, plan = set(), [0] * shards, []
    for old, single, block, _, count in sorted(blocks, key=lambda b: b[:3]):
        shard = placed[old, (single, block)]
        if shard != old:
            changed |= {shard, old}
        plan.append((old, single, block, shard, filled[shard]))
        filled[shard] += count
    plan = spark.createDataFrame(plan, "old_shard int, single boolean, block long, shard int, first_slot long")
    within = Window.partitionBy("shard", *key).orderBy("doc_id", "size", F.xxhash64("text"))
    result = (rows.join(F.broadcast(plan), key)
              .withColumn("slot", F.col("first_slot") + F.row_number().over(within) - 1)
              .select("doc_id", "text", "size", "old_shard", "shard", "slot"))
    moved = F.col("shard").isin(sorted(changed))
    result.where(moved).write.partitionBy("shard").parquet(f"{folder}/moved")
    written = spark.read.schema(result.schema).parquet(f"{folder}/moved") if changed else result.limit(0)
    return written.select(*result.columns).unionByName(result.where(~moved))
