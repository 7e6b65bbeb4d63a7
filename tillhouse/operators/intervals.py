"""Overlap resolution and point-in-time joins for per-key time intervals.

Intervals are half-open, ``[since, until)``, and a null ``until`` means open-ended. Neither operator
compares a key's rows pairwise, so one long history costs about as much as many short ones.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.joins import lookup_join, materialize_lookup

_PERIODS_PER_SLICE = 16


def build_disjoint_periods(intervals: DataFrame, key: str, priority: str) -> DataFrame:
    """Split each key's intervals at every endpoint, keeping the highest ``priority`` per segment.

    ``priority`` must be unique. Segments not covered by any interval are dropped.
    """
    since, until = F.col("since"), F.col("until")
    deduplicated = (
        intervals.filter(until.isNull() | (since < until))
        .groupBy(key, "since", "until")
        .agg(F.max(priority).alias(priority))
    )
    window = Window.partitionBy(key).orderBy(since.asc_nulls_last())
    endpoints = deduplicated.select(
        key, priority, F.explode(F.array(since, until)).alias("since")
    )
    ranked = endpoints.withColumn("piece", F.dense_rank().over(window))
    segments = (
        ranked.drop(priority)
        .distinct()
        .withColumn("until", F.lead("since").over(window))
    )
    segment_ranges = ranked.groupBy(key, priority).agg(
        F.min("piece").alias("start"), F.max("piece").alias("stop")
    )

    # As in a segment tree, segments are grouped into aligned blocks of size 1, 2, 4, ... The first
    # and last full block of each size cover a range, so each range and segment needs few blocks.
    size = F.col("size")
    first_block = integer_divide(F.col("start") + size - 1, size)
    last_block = integer_divide(F.col("stop"), size) - 1
    block_priorities = (
        _with_block_sizes(segment_ranges, F.col("stop") - F.col("start"))
        .filter(first_block <= last_block)
        .withColumn(
            "block", F.explode(F.array_distinct(F.array(first_block, last_block)))
        )
        .groupBy(key, "size", "block")
        .agg(F.max(priority).alias(priority))
    )
    return (
        _with_block_sizes(segments, F.col("piece"))
        .withColumn("block", integer_divide(F.col("piece"), size))
        .join(block_priorities, [key, "size", "block"])
        .groupBy(key, "since", "until")
        .agg(F.max(priority).alias(priority))
    )


def _with_block_sizes(df: DataFrame, max_size: Column) -> DataFrame:
    """Explode each row into one row per power-of-two ``size`` up to ``max_size``."""
    exploded = df.withColumn(
        "size", F.explode(F.sequence(F.lit(0), F.length(F.bin(max_size)) - 1))
    )
    return exploded.withColumn("size", F.pow(2.0, "size").cast("long"))


def join_periods(
    rows: DataFrame,
    periods: DataFrame,
    key: str,
    timestamp_col: str,
    spread_by: str | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Left-join each row to the period that matches its key and contains its timestamp.

    ``periods`` must be materialized and disjoint per key. Keys with many periods are bucketed into
    time slices, so a row is compared only with the periods in its own slice. See ``lookup_join``
    for ``spread_by`` and ``key_counts``.
    """

    def to_epoch_seconds(column: str) -> Column:
        return (F.col(column) - timestamp_literal(datetime(1970, 1, 1))).cast("long")

    def get_slice_index(column: str) -> Column:
        return F.zeroifnull(
            F.width_bucket(to_epoch_seconds(column), "_from", "_to", "_slices")
        )

    history_stats = periods.groupBy(key).agg(
        F.min(to_epoch_seconds("since")).alias("_from"),
        F.max(to_epoch_seconds("since")).alias("_to"),
        F.ceil(F.count("*") / _PERIODS_PER_SLICE).alias("_slices"),
    )
    long_histories = materialize_lookup(history_stats.filter(F.col("_slices") > 1))

    def add_slice(
        df: DataFrame, slice_expr: Column, **skew_options: object
    ) -> DataFrame:
        joined = lookup_join(df, long_histories, key, **skew_options)
        return joined.select(*df.columns, slice_expr.alias("_slice"))

    timestamp = F.col(timestamp_col)
    until = F.col("until")
    overflow_slice = F.zeroifnull(F.col("_slices") + 1)
    last_slice = F.when(until.isNull(), overflow_slice).otherwise(
        get_slice_index("until")
    )
    overlapping_slices = F.explode(F.sequence(get_slice_index("since"), last_slice))
    skew_options = {"spread_by": spread_by, "key_counts": key_counts}
    return lookup_join(
        add_slice(rows, get_slice_index(timestamp_col), **skew_options),
        materialize_lookup(add_slice(periods, overlapping_slices, spread_by="since")),
        [key, "_slice"],
        condition=(F.col("since") <= timestamp)
        & (until.isNull() | (timestamp < until)),
        **skew_options,
    ).drop("_slice")
