"""Moving a sharded corpus to new shard capacities with the fewest bytes moved.

Documents move in blocks: hash buckets of an old shard, whose number is fixed
by a parameter.  A minimum-cost flow from old shard sizes to new capacities,
in which a byte costs nothing where it stays, says how much goes where; blocks
are then chosen to meet these amounts, and only shards whose content changes
are written anew.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wattgrid.session import new_run_dir

BLOCKS = 1024  # of each old shard


def minimum_cost_flow(supply: list[int], capacity: list[int]) -> dict[tuple[int, int], int]:
    """Bytes from each old shard to each new one, moving as few as possible.

    Old shard ``i`` and new shard ``i`` are the same place.  Shortest
    augmenting paths are found by relaxing the residual graph.
    """
    sources, targets = range(len(supply)), range(len(capacity))
    flow = {(i, j): 0 for i in sources for j in targets}
    supply, capacity = list(supply), list(capacity)
    while any(supply) and any(capacity):
        cost = {("old", i): 0 for i in sources if supply[i]}
        came: dict = {}
        changed = True
        while changed:
            changed = False
            for (i, j), moved in flow.items():
                price = int(i != j)
                for a, b, step, open_ in ((("old", i), ("new", j), price, True),
                                          (("new", j), ("old", i), -price, moved > 0)):
                    if open_ and a in cost and cost[a] + step < cost.get(b, 1 << 60):
                        cost[b], came[b], changed = cost[a] + step, a, True
        end = min((("new", j) for j in targets if capacity[j] and ("new", j) in cost), key=cost.get)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        path.reverse()
        amount = min([supply[path[0][1]], capacity[end[1]]]
                     + [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if a[0] == "new"])
        for a, b in zip(path, path[1:]):
            if a[0] == "old":
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[path[0][1]] -= amount
        capacity[end[1]] -= amount
    return {k: v for k, v in flow.items() if v}


def assign_blocks(blocks: list[tuple[int, int, int]], n_shards: int) -> dict[tuple[int, int], int]:
    """New shard of each block ``(old shard, block, bytes)``, for equal capacities."""
    total = sum(b[2] for b in blocks)
    n_old = max((b[0] for b in blocks), default=-1) + 1
    capacity = [total * (j + 1) // n_shards - total * j // n_shards for j in range(n_shards)]
    supply = [0] * n_old
    for old, _, size in blocks:
        supply[old] += size
    wanted = minimum_cost_flow(supply, capacity)
    load, held, chosen = [0] * n_shards, [[] for _ in range(n_shards)], {}
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        options = [j for j in range(n_shards) if (old, j) in wanted] or [old % n_shards]
        best = max(options, key=lambda j: (wanted.get((old, j), 0), -j))
        wanted[old, best] = wanted.get((old, best), 0) - size
        load[best] += size
        held[best].append((size, old, block))
    # Blocks are whole, so amounts are met only nearly: even out the rest.
    for _ in range(len(blocks)):
        high, low = max(range(n_shards), key=load.__getitem__), min(range(n_shards), key=load.__getitem__)
        gap = load[high] - load[low]
        moving = min((b for b in held[high] if 0 < b[0] < gap), key=lambda b: abs(b[0] - gap / 2), default=None)
        if moving is None:
            break
        held[high].remove(moving)
        held[low].append(moving)
        load[high] -= moving[0]
        load[low] += moving[0]
    for shard, content in enumerate(held):
        chosen.update({(old, block): shard for _, old, block in content})
    return chosen


@dataclass(frozen=True)
class Resharded:
    """The corpus in its new shards, and which of them were written anew."""

    rows: DataFrame
    rewritten: list[int]
    moved_bytes: int


def reshard(docs: DataFrame, old_shard: str, n_shards: int, n_blocks: int = BLOCKS) -> Resharded:
    """Move the rows of ``docs`` from ``old_shard`` (0, 1, ...) to ``n_shards`` equal shards.

    The result's rows hold the columns of ``docs`` as the struct ``doc``, its
    ``size`` (UTF-8 bytes of the text plus 8) and its new ``shard``.  Shards
    that neither lose nor gain a block stay as they are; the others are
    written to a new folder of the shared checkpoint location.

    Defined results: a null text has size 8; a null old shard counts as 0;
    rows that repeat a ``doc_id`` stay in one shard; an empty table gives an
    empty one.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 8
    rows = docs.select(F.struct("*").alias("doc"), size.alias("size"),
                       F.coalesce(F.col(old_shard), F.lit(0)).cast("int").alias("old"),
                       F.pmod(F.xxhash64("doc_id"), F.lit(n_blocks)).cast("int").alias("block"))
    # One row for each block: their number is fixed by the parameters.
    blocks = [tuple(r) for r in rows.groupBy("old", "block").agg(F.sum("size")).collect()]
    new = assign_blocks(blocks, n_shards)
    moves = [(old, block, shard) for (old, block), shard in new.items()]
    spark = docs.sparkSession
    layout = spark.createDataFrame(moves, "old int, block int, shard int")
    placed = rows.join(F.broadcast(layout), ["old", "block"]).select("doc", "size", "old", "shard")
    touched = sorted({s for old, _, shard in moves if old != shard for s in (old, shard) if s < n_shards})
    path = new_run_dir(spark, "shards")
    changed = placed.where(F.col("shard").isin(touched)).select("doc", "size", "shard")
    changed.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
    written = spark.read.schema(changed.schema).parquet(path)
    same = placed.where(~F.col("shard").isin(touched)).select("doc", "size", "shard")
    moved = sum(size for old, block, size in blocks if new[old, block] != old)
    return Resharded(written if len(touched) == n_shards else written.unionByName(same), touched, moved)
