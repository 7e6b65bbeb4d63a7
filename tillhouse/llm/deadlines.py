"""Earliest-deadline-first scheduling of unit-length blocks, without a sequential scan of the slots.

The slots that a set of blocks fills do not depend on the scheduling order and can be computed with
running sums. The higher-priority half of the blocks can therefore be allocated first, leaving the
remaining slots to the other half. Repeated bisection matches each block to its slot.

Slots are partitioned into intervals that are matched in parallel. Blocks whose windows cross an
interval boundary (at most one per lane and boundary) are assigned an interval by recursively
scheduling them into the slots that all other blocks leave unfilled. The result is identical to
sequential scheduling.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.ranking import rank_rows
from tillhouse.sources.scratch import materialize

SLOT_LIMIT = 1 << 62

_MIN_INTERVAL_SLOTS = 1024
_MIN_GROWTH_FACTOR = 16


def assign_slots(blocks: DataFrame, num_lanes: int) -> DataFrame:
    """Assign a ``slot`` to each ``lane`` and ``block``, given its ``release`` and ``deadline``.

    Each slot goes to the released block with the earliest deadline, with ties broken by lowest
    lane, and stays empty if no block is pending. All deadlines must be feasible and must not exceed
    ``SLOT_LIMIT``. ``num_lanes`` is only used to size the intervals.
    """
    interval_size = max(_MIN_INTERVAL_SLOTS, _MIN_GROWTH_FACTOR * num_lanes)
    slots = materialize(_find_filled_slots(blocks, interval_size))
    return _place_blocks(
        blocks, slots, interval_size, interval_size // max(num_lanes, 1)
    )


def _find_filled_slots(blocks: DataFrame, rows_per_partition: int) -> DataFrame:
    """Return every occupied ``slot``, computed by scheduling the blocks in release order."""
    ranked = rank_rows(blocks.select("release", "lane"), ["release", "lane"]).select(
        "rank",
        integer_divide(F.col("rank"), rows_per_partition).alias("part"),
        (F.col("release") - F.col("rank")).alias("gap"),
    )
    preceding_window = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    partition_gaps = ranked.groupBy("part").agg(F.max("gap").alias("gap"))
    prior_gaps = partition_gaps.select(
        "part", F.max("gap").over(preceding_window).alias("carried")
    )
    gap = F.greatest(
        "carried", F.max("gap").over(Window.partitionBy("part").orderBy("rank"))
    )
    return ranked.join(prior_gaps, "part").select((F.col("rank") + gap).alias("slot"))


def _place_blocks(
    blocks: DataFrame, slots: DataFrame, interval_size: int, growth: int
) -> DataFrame:
    """Assign blocks to an equal number of slots, partitioned into intervals of ``interval_size``."""

    def get_interval(time: Column) -> Column:
        return integer_divide(time, min(interval_size, SLOT_LIMIT))

    slots = slots.withColumn("stretch", get_interval(F.col("slot")))
    is_crossing = get_interval(F.col("release")) != get_interval(F.col("deadline") - 1)
    contained = blocks.filter(~is_crossing).withColumn(
        "stretch", get_interval(F.col("release"))
    )
    events = contained.unionByName(slots, allowMissingColumns=True)
    if not blocks.filter(is_crossing).isEmpty():
        free_slots = (
            _mark_unfilled(events, F.lit(True), "stretch")
            .filter("unfilled")
            .select("slot")
        )
        crossing = _place_blocks(
            blocks.filter(is_crossing),
            materialize(free_slots),
            interval_size * growth,
            growth,
        )
        crossing = crossing.withColumn("stretch", get_interval(F.col("slot"))).drop(
            "slot"
        )
        events = events.unionByName(crossing, allowMissingColumns=True)
    max_slots = slots.groupBy("stretch").count().agg(F.max("count")).first()[0] or 1
    return materialize(_match_blocks_to_slots(events, max_slots))


def _match_blocks_to_slots(events: DataFrame, max_slots: int) -> DataFrame:
    """Rank each interval's blocks by priority, then compute each slot's matching rank bit by bit."""
    is_slot = F.col("slot").isNotNull()
    rank = F.col("turn")
    priority_window = Window.partitionBy("stretch").orderBy(is_slot, "deadline", "lane")
    block_rank = F.row_number().over(priority_window) - 1
    events = events.withColumn("turn", F.when(is_slot, 0).otherwise(block_rank))
    for bit in reversed(range((max_slots - 1).bit_length())):
        events = events.withColumn("group", F.shiftright(rank, bit + 1))
        events = _mark_unfilled(
            events, rank.bitwiseAND(1 << bit) == 0, "stretch", "group"
        )
        events = events.withColumn(
            "turn", rank + F.shiftleft(F.col("unfilled").cast("int"), bit)
        )
    columns = ["lane", "block", "release", "deadline", "slot"]
    pairs = events.groupBy("stretch", "turn").agg(
        *(F.max(name).alias(name) for name in columns)
    )
    return pairs.select(*columns)


def _mark_unfilled(
    events: DataFrame, is_eligible: Column, *partition_by: str
) -> DataFrame:
    """Given block and slot rows, flag the slots that the eligible blocks leave ``unfilled``."""
    is_slot = F.col("slot").isNotNull()
    window = Window.partitionBy(*partition_by).orderBy(
        "time", F.asc_nulls_first("slot")
    )
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    surplus = F.sum(F.when(is_slot, 1).when(is_eligible, -1).otherwise(0)).over(
        cumulative
    )
    prior_max = F.greatest(F.max("surplus").over(preceding), F.lit(0))
    timeline = events.withColumn("time", F.coalesce("slot", "release"))
    return timeline.withColumn("surplus", surplus).withColumn(
        "unfilled", F.col("surplus") > prior_max
    )
