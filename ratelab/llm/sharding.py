"""Shards of near-equal size by best-fit-decreasing bin packing.

Documents with the same text form a group that goes to one shard. Groups, largest first,
enter the shard with the least room that still takes them, found in a balanced search
tree of remaining capacities. A group that fits nowhere enters the emptiest shard.

The driver packs a bounded number of items, whatever the number of documents: a group of
at least 1/``FINENESS`` of a shard is an item, smaller ones are bundled by their hash into
about ``FINENESS`` items a shard. Only a group larger than a whole shard is divided, into
items of a quarter shard.

A null text has no bytes and counts as equal to an empty one. Repeated rows each get a
slot of their own. An empty table gives an empty result.
"""

from __future__ import annotations

import random
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratelab.llm.stored import stored

ROW_BYTES = 16
FINENESS = 256
SLOT_RUNS = 64


@dataclass
class _Node:
    key: tuple[int, int]
    weight: float
    left: _Node | None = None
    right: _Node | None = None


class CapacityTree:
    """Search tree of (remaining capacity, shard), kept balanced by random weights."""

    def __init__(self):
        self.root: _Node | None = None
        self.chance = random.Random(0)

    def _split(self, node, key):
        """Trees of the keys below ``key`` and of the others."""
        if node is None:
            return None, None
        if node.key < key:
            node.right, rest = self._split(node.right, key)
            return node, rest
        rest, node.left = self._split(node.left, key)
        return rest, node

    def _join(self, low, high):
        if low is None or high is None:
            return low or high
        if low.weight > high.weight:
            low.right = self._join(low.right, high)
            return low
        high.left = self._join(low, high.left)
        return high

    def add(self, key: tuple[int, int]) -> None:
        low, high = self._split(self.root, key)
        self.root = self._join(self._join(low, _Node(key, self.chance.random())), high)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the least capacity of at least ``size``, if there is one."""
        low, high = self._split(self.root, (size, -1))
        node = high
        while node and node.left:
            node = node.left
        if node is not None:
            high = self._split(high, (node.key[0], node.key[1] + 1))[1]
        self.root = self._join(low, high)
        return node and node.key

    def take_largest(self) -> tuple[int, int]:
        node = self.root
        while node.right:
            node = node.right
        self.root = self._split(self.root, node.key)[0]
        return node.key


def best_fit_decreasing(sizes: dict, capacity: int, shards: int | None = None) -> dict:
    """The shard of each item. Without ``shards`` as many are opened as are needed."""
    tree = CapacityTree()
    for shard in range(shards or 0):
        tree.add((capacity, shard))
    opened, placed = shards or 0, {}
    for item, size in sorted(sizes.items(), key=lambda x: (-x[1], x[0])):
        room = tree.take_tightest(size)
        if room is None and shards is None:
            room, opened = (capacity, opened), opened + 1
        elif room is None:
            room = tree.take_largest()
        placed[item] = room[1]
        tree.add((room[0] - size, room[1]))
    return placed


def assign_shards(docs: DataFrame, shards: int | None = 40, shard_bytes: int | None = None) -> DataFrame:
    """``doc_id, size, text_crc32, law, shard, slot, grown_shard`` of every document.

    Either ``shards`` shards of near-equal size, or as few as can hold ``shard_bytes`` each
    (``shards=None``). ``slot`` numbers the rows of a shard from 0 without gaps. Under the
    law ``bytes`` sizes decide, so ``grown_shard`` is null: more shards mean packing anew.
    """
    spark = docs.sparkSession
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
            F.crc32(text.cast("binary")).alias("text_crc32"),
            F.xxhash64(text).alias("code"),
        ),
        "shard-rows",
    )
    group = ["code", "text_crc32", "size"]
    total = rows.agg(F.sum("size")).first()[0] or 0
    capacity = shard_bytes or -(-total // shards) or 1
    bundles = max(1, FINENESS * total // capacity)
    room = F.lit(capacity)
    large = (
        rows.groupBy(*group)
        .count()
        .withColumn("bytes", F.col("count") * F.col("size"))
        .where(F.col("bytes") * FINENESS >= room)
        .select(*group, F.when(F.col("bytes") > room, F.ceil(4 * F.col("bytes") / room)).otherwise(1).alias("parts"))
    )
    part = F.pmod(F.xxhash64("doc_id"), F.col("parts"))
    bundle = F.pmod("code", F.lit(bundles)).cast("string")
    items = rows.join(F.broadcast(large), group, "left").withColumn(
        "item", F.when(F.col("parts").isNull(), bundle).otherwise(F.concat_ws("/", *group, part))
    )
    sizes = {r.item: r.bytes for r in items.groupBy("item").agg(F.sum("size").alias("bytes")).collect()}
    placed = spark.createDataFrame(
        list(best_fit_decreasing(sizes, capacity, shards).items()), "item string, shard int"
    )
    run = F.pmod(F.xxhash64("doc_id"), F.lit(SLOT_RUNS))
    located = items.join(F.broadcast(placed), "item").withColumn("run", run)
    before = Window.partitionBy("shard").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    runs = located.groupBy("shard", "run").count()
    firsts = runs.select("shard", "run", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    within = Window.partitionBy("shard", "run").orderBy("doc_id", "text_crc32")
    return (
        located.withColumn("place", F.row_number().over(within))
        .join(F.broadcast(firsts), ["shard", "run"])
        .select(
            "doc_id",
            "size",
            "text_crc32",
            F.lit("bytes").alias("law"),
            "shard",
            (F.col("first") + F.col("place") - 1).alias("slot"),
            F.lit(None).cast("int").alias("grown_shard"),
        )
    )
