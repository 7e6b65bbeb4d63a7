"""Shares, subtotals and time series metrics over pre-aggregated rows.

These window functions process each window partition in a single task. Use them only on summaries
bounded by the number of dates or categories, never on transaction- or customer-level data.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column
from tillhouse.functions.numbers import safe_divide

THOUSAND = 1_000
MILLION = 1_000_000


def in_units_of(value: ColumnOrName, unit: int) -> Column:
    """Scale a measure to thousands, millions or any other unit."""
    return as_column(value).cast("double") / unit


def total_within(value: ColumnOrName, *partition_by: ColumnOrName) -> Column:
    """Sum ``value`` over the row's group, or over all rows if ``partition_by`` is empty."""
    return F.sum(value).over(Window.partitionBy(*partition_by))


def share_within(value: ColumnOrName, *partition_by: ColumnOrName) -> Column:
    """Return ``value`` as a fraction of ``total_within``, or null if the total is 0."""
    return safe_divide(value, total_within(value, *partition_by))


def trailing_mean(value: str, order_by: str, window_size: int) -> Column:
    """Return the moving average of up to ``window_size`` rows ending at this one, skipping gaps."""
    window = Window.orderBy(order_by).rowsBetween(1 - window_size, Window.currentRow)
    return safe_divide(F.sum(value).over(window), F.count(value).over(window))


def percent_change(value: str, order_by: str) -> Column:
    """Return the percent change from the previous value, or null if it is missing, null or 0."""
    return (safe_divide(value, F.lag(value).over(Window.orderBy(order_by))) - 1) * 100


def aggregate_hierarchy(
    df: DataFrame, levels: Sequence[Sequence[str]], *measures: Column
) -> DataFrame:
    """Roll up measures at every level of a hierarchy. Each level adds one or more grouping columns.

    ``depth`` is 0 for the grand total, and the columns below a node's depth are null.
    """
    grouping_sets = list(accumulate(map(list, levels), initial=[]))
    depth = sum(1 - F.grouping(level[0]) for level in levels)
    rollup = df.groupingSets(grouping_sets, *grouping_sets[-1]).agg(
        depth.cast("int").alias("depth"), *measures
    )
    return rollup.select("depth", *(name for name in rollup.columns if name != "depth"))


def share_of_parent(value: str, levels: Sequence[str]) -> Column:
    """Return an additive measure as a fraction of its parent's total.

    Expects ``aggregate_hierarchy`` output with one column per level.
    """
    depth = F.col("depth")
    parent_keys = [
        F.when(depth > level, F.col(name)) for level, name in enumerate(levels, start=1)
    ]
    return F.when(depth > 0, share_within(value, depth, *parent_keys))
