"""Best-fit packing of pieces into sequences of a fixed capacity.

The plan is made over the histogram of lengths, not over the pieces: a few
thousand counts, however large the corpus. Each length gets slots, runs of
places in numbered sequences; a piece takes the place that its rank among the
pieces of its length points to.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from visitlens.workspace import materialise

#: Pieces of one length that one task may rank.
RANKED_TOGETHER = 1_000_000
LEAST_BUCKETS = 256

SLOT_SCHEMA = "slot_length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, first_offset bigint"


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Best-fit-decreasing over counts: slots of (length, first and end rank, pieces for each sequence, first sequence, offset).

    Longest lengths come first. Each goes to the open sequences with the least
    room that still fits, as many times as it fits, then to new sequences.
    Sequences with equal room and consecutive numbers are kept as one range, and
    filling a range at least halves its room, so the number of slots is bounded
    by the capacity alone.
    """
    slots = []
    room: dict[int, list[tuple[int, int]]] = {}  # room left -> ranges of (first sequence, how many)
    rooms: list[int] = []  # the keys of room, sorted
    opened = 0

    def add(left: int, first: int, many: int) -> None:
        if left and many:
            if left not in room:
                room[left] = []
                insort(rooms, left)
            room[left].append((first, many))

    for length in sorted(histogram, reverse=True):
        rank, todo = 0, histogram[length]
        while todo:
            at = bisect_left(rooms, length)
            if at < len(rooms):
                left = rooms[at]
                first, many = room[left].pop()
                if not room[left]:
                    del room[left], rooms[at]
            else:
                left = capacity
                first, many = opened, -(-todo // (capacity // length))
                opened += many
            each = left // length
            full = min(many, todo // each)
            if full:
                slots.append((length, rank, rank + full * each, each, first, capacity - left))
                add(left - each * length, first, full)
                rank, todo = rank + full * each, todo - full * each
            if full < many and todo:
                slots.append((length, rank, rank + todo, each, first + full, capacity - left))
                add(left - todo * length, first + full, 1)
                full, todo = full + 1, 0
            add(left, first + full, many - full)
    return slots


def pack(pieces: DataFrame, keys: Sequence[str], capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Sequences hold at most ``capacity`` and have no gaps; their numbers start at
    0. ``keys`` order pieces of equal length, so repeated rows and ties take
    interchangeable places. Lengths that are null, zero, negative or above the
    capacity can't be placed: their rows stay, with a null place.
    """
    spark = pieces.sparkSession
    pieces = materialise(pieces)
    counted = pieces.where(F.col("length").between(1, capacity)).groupBy("length").count().collect()
    histogram = {r["length"]: r["count"] for r in counted}
    slots = spark.createDataFrame(plan_slots(histogram, capacity), SLOT_SCHEMA)

    # Ranks within a length: within buckets first, so that a common length is many tasks' work.
    buckets = max(LEAST_BUCKETS, sum(histogram.values()) // RANKED_TOGETHER)
    bucketed = pieces.withColumn("_bucket", F.pmod(F.xxhash64(*keys), F.lit(buckets)))
    sizes = bucketed.groupBy("length", "_bucket").count()
    before = Window.partitionBy("length").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select(
        F.col("length").alias("_of"), F.col("_bucket").alias("_in"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_before")
    )
    within = Window.partitionBy("length", "_bucket").orderBy(*keys)
    ranked = bucketed.withColumn("_rank", F.row_number().over(within) - 1)
    ranked = ranked.join(sizes, (F.col("length") == F.col("_of")) & (F.col("_bucket") == F.col("_in")), "left")
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before"))

    fits = (F.col("length") == F.col("slot_length")) & (F.col("_rank") >= F.col("first_rank")) & (F.col("_rank") < F.col("end_rank"))
    turn = F.col("_rank") - F.col("first_rank")
    return ranked.join(F.broadcast(slots), fits, "left").select(
        *pieces.columns,
        (F.col("first_sequence") + F.floor(turn / F.col("each"))).cast("long").alias("sequence_id"),
        (F.col("first_offset") + turn % F.col("each") * F.col("length")).alias("offset"),
    )
