"""Sharding a corpus into files of near-equal size without parting equal texts."""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rivulet.llm.working import write_table

LOTS = 8192  # groups too small to steer by themselves are packed as so many lots
LARGE = 1 / 8192  # share of all bytes from which a group is packed by itself
SLOT_ROWS = 20_000  # rows numbered together


class RoomTree:
    """Open bins by free room: a binary tree over the bits of the room, so its depth never grows."""

    def __init__(self, capacity: int):
        self.depth = capacity.bit_length()
        self.below: Counter = Counter()  # bins under a node, by (height, prefix)
        self.bins: defaultdict[int, list[int]] = defaultdict(list)

    def _count(self, room: int, change: int) -> None:
        for height in range(self.depth + 1):
            self.below[height, room >> height] += change

    def add(self, room: int, bin_no: int) -> None:
        self.bins[room].append(bin_no)
        self._count(room, 1)

    def take(self, size: int) -> tuple[int, int] | None:
        """Remove and return (room, bin) with the least room that still holds ``size``."""
        height, node = 0, size
        while not self.below[height, node]:
            while node & 1:  # the subtree to the right of an odd node hangs higher up
                height, node = height + 1, node >> 1
            node += 1
            if height > self.depth or node << height >= 1 << self.depth:
                return None
        while height:
            height, node = height - 1, node << 1
            if not self.below[height, node]:
                node += 1
        self._count(node, -1)
        return node, self.bins[node].pop()


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> tuple[list[int], int]:
    """Bin of each item, and how many bins: largest first, each into the tightest bin that holds it."""
    tree, placed, bins = RoomTree(capacity), [0] * len(sizes), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        if sizes[i] > capacity:
            raise ValueError(f"an item of {sizes[i]} bytes exceeds the capacity of {capacity}")
        found = tree.take(sizes[i])
        if found is None:
            found, bins = (capacity, bins), bins + 1
        room, placed[i] = found
        tree.add(room - sizes[i], placed[i])
    return placed, bins


def _pack_tightly(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each item at the smallest capacity, to 0.01 %, for which best fit needs no more shards."""
    low = max(1, max(sizes, default=1), math.ceil(sum(sizes) / shards))
    placed, bins = best_fit_decreasing(sizes, low)
    if bins <= shards:
        return placed
    high = 2 * low  # any two bins together hold more than one capacity, so this always suffices
    placed, _ = best_fit_decreasing(sizes, high)
    while high - low > max(1, low // 10_000):
        middle = (low + high) // 2
        trial, bins = best_fit_decreasing(sizes, middle)
        if bins <= shards:
            high, placed = middle, trial
        else:
            low = middle
    return placed


def _even_out(sizes: Sequence[int], placed: list[int], shards: int) -> list[int]:
    """Move whole items from the fullest shard to the emptiest one for as long as that brings the two closer."""
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for i, shard in enumerate(placed):
        held[shard].append((sizes[i], i))
    filled = [sum(size for size, _ in items) for items in held]
    for items in held:
        items.sort()
    while True:
        full, empty = (f(range(shards), key=filled.__getitem__) for f in (max, min))
        gap = filled[full] - filled[empty]
        at = bisect_left(held[full], (gap / 2, -1))
        size, i = min(held[full][max(0, at - 1):at + 1], key=lambda item: abs(item[0] - gap / 2), default=(gap, -1))
        if size >= gap:
            return placed
        held[full].remove((size, i))
        insort(held[empty], (size, i))
        filled[full], filled[empty], placed[i] = filled[full] - size, filled[empty] + size, empty


def fill_shards(sizes: Sequence[int], shards: int) -> list[int]:
    """Shard of each item, so that the shards' sizes are as near to equal as the items allow.

    Items larger than an even share of what is left get a shard each.  The others are packed into the remaining shards by best
    fit at the smallest capacity.  That may leave a shard short or empty, so items then move there from the fullest ones.
    """
    order = sorted(range(len(sizes)), key=lambda i: (-sizes[i], i))
    alone, left = 0, sum(sizes)
    while alone < len(order) and sizes[order[alone]] * (shards - alone) > left:
        left -= sizes[order[alone]]
        alone += 1
    rest = [sizes[i] for i in order[alone:]]
    shared = _even_out(rest, _pack_tightly(rest, shards - alone), shards - alone) if rest else []
    placed = [0] * len(sizes)
    for i, shard in zip(order, [*range(alone), *(alone + s for s in shared)]):
        placed[i] = shard
    return placed


def shard_documents(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Return ``doc_id, size, text_crc32, shard, slot`` for every row of ``docs`` (``doc_id, text``).

    ``size`` is the text's UTF-8 bytes plus one (a null text has none).  Equal texts form one
    group that stays together; groups are packed into ``shards`` shards of near-equal size.  Groups below a
    fixed share of all bytes are first put together in lots by their hash, so the packer sees at most
    ``LOTS + 1 / LARGE`` items at any corpus size.  A group larger than an even share has a shard of its own, and the
    others are spread evenly over the rest.  ``slot`` numbers a shard's rows from 0 without gaps.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = write_table(docs.select("doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"),
                                   F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("text_key")),
                       "sizes")
    n, total = rows.agg(F.count("*"), F.sum("size")).first()
    groups = rows.groupBy("text_key").agg(F.sum("size").alias("bytes"))
    lot = F.when(F.col("bytes") < LARGE * (total or 0), F.pmod("text_key", F.lit(LOTS)))
    items = groups.groupBy(lot.alias("lot"), F.when(lot.isNull(), F.col("text_key")).alias("large_key")).agg(
        F.sum("bytes").alias("bytes")).orderBy("lot", "large_key").collect()
    placed = fill_shards([r.bytes for r in items], shards)
    plan = docs.sparkSession.createDataFrame([(r.lot, r.large_key, s) for r, s in zip(items, placed)],
                                             "lot long, large_key long, shard int")
    large = F.broadcast(plan.where("large_key IS NOT NULL").select(F.col("large_key").alias("text_key"),
                                                                   F.col("shard").alias("own_shard")))
    lots = F.broadcast(plan.where("lot IS NOT NULL").select("lot", F.col("shard").alias("lot_shard")))
    chunks = max(1, math.ceil((n or 0) / shards / SLOT_ROWS))
    dealt = (rows.join(large, "text_key", "left").withColumn("lot", F.pmod("text_key", F.lit(LOTS)))
             .join(lots, "lot", "left")
             .select("doc_id", "size", "text_crc32", F.coalesce("own_shard", "lot_shard").alias("shard"),
                     F.pmod(F.xxhash64("doc_id", "text_crc32"), F.lit(chunks)).alias("chunk")))
    counts = dealt.groupBy("shard", "chunk").agg(F.count("*").alias("n"))
    before = Window.partitionBy("shard").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("shard", "chunk", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first"))
    order = Window.partitionBy("shard", "chunk").orderBy("doc_id", "text_crc32")
    return (dealt.withColumn("place", F.row_number().over(order)).join(starts, ["shard", "chunk"])
            .select("doc_id", "size", "text_crc32", "shard", (F.col("first") + F.col("place") - 1).alias("slot")))
