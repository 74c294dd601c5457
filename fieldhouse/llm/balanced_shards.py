"""Shards of nearly equal size that keep equal texts together.

Groups of equal texts stand in the order of a hash. A binary search finds the
smallest capacity with which the groups, packed one after the other, fit into
the shards; the shards are then cut within that capacity. The search runs on
sums over ranges of hashes. Where a cut may fall, ranges are split until they
are single groups, so the capacity is exact and few sums reach the driver.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right

from pyspark.sql import DataFrame, Window, functions as F

from fieldhouse.llm.staging import staged

#: Bits by which ranges are split at a time.
SPLIT_BITS = 12
#: Rows numbered together when slots are given out.
SLOT_ROWS = 100_000


class Ranges:
    """Consecutive ranges of hashes: first hash, sum of sizes and whether one
    group alone; `ends` are the running sums."""

    def __init__(self, rows: list[tuple[int, int, int, bool]]):
        self.rows = sorted(rows)  # first hash, width in bits, size, single
        self.ends = [0]
        for r in self.rows:
            self.ends.append(self.ends[-1] + r[2])

    def pack(self, capacity: int, shards: int) -> list[int]:
        """Ends of the shards when each takes all that fits, on known borders."""
        cuts, at = [], 0
        for _ in range(shards):
            at = self.ends[bisect_right(self.ends, at + capacity) - 1]
            cuts.append(at)
        return cuts

    def capacity(self, least: int, shards: int) -> int:
        """Smallest capacity for which the ranges, taken whole, fit."""
        low, high = least, max(least, self.ends[-1])
        while low < high:
            middle = (low + high) // 2
            low, high = (low, middle) if self.pack(middle, shards)[-1] == self.ends[-1] else (middle + 1, high)
        return low


def minimax_cuts(groups: DataFrame, shards: int) -> tuple[int, list[int]]:
    """Smallest possible size of the largest shard, and the first hash of every
    shard but the first, for groups (key, size) in the order of key."""
    def split(frame: DataFrame, bits: int) -> list[tuple[int, int, int, bool]]:
        start = F.shiftleft(F.shiftright("key", bits), bits)
        return [tuple(r) for r in frame.groupBy(start.alias("start")).agg(
            F.lit(bits), F.sum("size"), F.count("*") == 1).collect()]

    bits = 64 - SPLIT_BITS
    known = Ranges(split(groups, bits))
    largest = groups.agg(F.max("size")).first()[0] or 0
    total = known.ends[-1]
    least = max(largest, -(-total // shards))
    while True:
        most = known.capacity(least, shards)
        # The j-th cut lies between where whole ranges surely reach and j times the most.
        sure = known.pack(least, shards)
        unclear = set()
        if most > least:
            for j, low in enumerate(sure, 1):
                a = max(0, bisect_left(known.ends, low) - 1)
                b = bisect_left(known.ends, min(total, j * most))
                unclear |= {i for i in range(a, min(b + 1, len(known.rows))) if not known.rows[i][3]}
        if not unclear or bits == 0:
            break
        bits = max(0, bits - SPLIT_BITS)
        spots = [known.rows[i] for i in sorted(unclear)]
        wanted = groups.sparkSession.createDataFrame([(r[0], r[1]) for r in spots], "start long, width int")
        widths = {r[1] for r in spots}
        inside = None
        for width in widths:
            own = groups.join(F.broadcast(wanted.where(F.col("width") == width)),
                              F.shiftleft(F.shiftright("key", width), width) == F.col("start"), "left_semi")
            inside = own if inside is None else inside.unionByName(own)
        known = Ranges([r for i, r in enumerate(known.rows) if i not in unclear] + split(inside, bits))
    return most, _even_cuts(known, most, shards)


def _even_cuts(known: Ranges, capacity: int, shards: int) -> list[int]:
    """Cuts within the capacity, each as near as can be to an even share of the rest."""
    total, ends = known.ends[-1], known.ends
    late = [total]  # from the end: where a shard has to start at the earliest
    for _ in range(shards - 1):
        late.append(ends[bisect_left(ends, late[-1] - capacity)])
    cuts, at = [], 0
    for j in range(1, shards):
        goal = at + (total - at) / (shards - j + 1)
        reach = ends[bisect_right(ends, at + capacity) - 1]
        i = bisect_left(ends, goal)
        near = min(ends[max(0, i - 1):i + 1], key=lambda e: abs(e - goal))
        at = min(max(near, late[shards - j]), reach)
        cuts.append(at)
    starts = [bisect_left(ends, c) for c in cuts]
    return [known.rows[i][0] if i < len(known.rows) else None for i in starts]


def shard(docs: DataFrame, shards: int = 24, overhead: int = 8, id_column: str = "doc_id") -> DataFrame:
    """Id, size (UTF-8 bytes and overhead), text_crc32, shard and slot per row.

    Equal texts, null counting as empty, share a shard, so no shard can be
    smaller than the largest group of them. Slots number each shard's rows from
    0 without gaps. Repeated rows have slots of their own; an empty table gives
    an empty result.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = staged(docs.select(
        F.col(id_column).alias("id"), (F.octet_length(text) + overhead).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.xxhash64(text).alias("key")), "sized-texts")
    groups = staged(rows.groupBy("key").agg(F.sum("size").alias("size")), "text-groups")
    _, cuts = minimax_cuts(groups, shards)
    number = F.lit(0)
    for cut in cuts:
        if cut is not None:
            number = number + (F.col("key") >= F.lit(cut)).cast("int")
    parts = rows.count() // SLOT_ROWS + 1
    placed = rows.withColumn("shard", number).withColumn("part", F.pmod(F.xxhash64("id", "key"), F.lit(parts)))
    # Slots: number within a part of a shard, after all rows of the parts before.
    before = (placed.groupBy("shard", "part").count()
              .withColumn("before", F.sum("count").over(Window.partitionBy("shard").orderBy("part")) - F.col("count")))
    within = F.row_number().over(Window.partitionBy("shard", "part").orderBy("id", "key"))
    return (placed.withColumn("within", within).join(F.broadcast(before.drop("count")), ["shard", "part"])
            .select(F.col("id").alias(id_column), "size", "text_crc32", "shard",
                    (F.col("before") + F.col("within") - 1).cast("long").alias("slot")))
