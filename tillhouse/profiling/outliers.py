"""Outliers by Tukey's rule: values more than 1.5 interquartile ranges beyond the quartiles."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import total
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.quantiles import (
    QUARTILES,
    Quantile,
    count_values,
    exact_quantiles,
    with_value_positions,
    within_iqr_fences,
)
from tillhouse.sources.scratch import materialize


def compute_boxplot_stats(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Compute exact quartiles, whiskers (min and max non-outliers) and outlier count per group."""
    counts_df = materialize(count_values(df, value_col, [by]))
    quartiles_df = materialize_lookup(
        exact_quantiles(counts_df, value_col, QUARTILES, [by])
    )
    joined_df = lookup_join(
        counts_df, quartiles_df, by, "inner", null_safe=True, spread_by=value_col
    )
    inlier_value = F.when(within_iqr_fences(value_col), F.col(value_col))
    return joined_df.groupBy(by, *QUARTILES).agg(
        F.sum("row_count").alias("row_count"),
        F.min(inlier_value).alias("lower_whisker"),
        F.max(inlier_value).alias("upper_whisker"),
        total(F.when(inlier_value.isNull(), F.col("row_count")), "long").alias(
            "outlier_count"
        ),
    )


def trim_outliers(df: DataFrame, value_col: str, by: str) -> DataFrame:
    """Iteratively remove each group's outliers until all remaining values are within its IQR fences.

    Returns, per group, the number of ``rounds`` that removed rows, ``kept_count``,
    ``removed_count``, and the ``low``, ``high`` and ``median_value`` of the retained values.

    Retained values always form a contiguous range in sort order, so distinct value positions are
    computed once. Each iteration only narrows the range, stored as one small row per group.
    """
    positions_df = materialize(
        with_value_positions(count_values(df, value_col, [by]), value_col, [by])
    )
    range_aggs = [
        F.min(value_col).alias("low"),
        F.max(value_col).alias("high"),
        F.min("rows_below").alias("start"),
        F.sum("row_count").alias("kept_count"),
        (F.max("group_rows") - F.sum("row_count")).alias("removed_count"),
    ]
    quartile_aggs = [
        Quantile(p, size="kept_count", start=F.col("start")).of(value_col).alias(name)
        for name, p in QUARTILES.items()
    ]
    state_cols = ["low", "high", "start", "kept_count", "removed_count", "rounds"]

    def filter_to_range(state_df: DataFrame) -> DataFrame:
        joined_df = lookup_join(
            positions_df, state_df, by, "inner", null_safe=True, spread_by=value_col
        )
        return joined_df.filter(F.col(value_col).between(F.col("low"), F.col("high")))

    def with_quartiles(state_df: DataFrame) -> DataFrame:
        return materialize(
            filter_to_range(materialize_lookup(state_df))
            .groupBy(by, *state_cols)
            .agg(*quartile_aggs)
        )

    state_df = with_quartiles(
        positions_df.groupBy(by).agg(*range_aggs, F.lit(0).alias("rounds"))
    )
    while not state_df.filter(
        ~within_iqr_fences("low") | ~within_iqr_fences("high")
    ).isEmpty():
        any_removed = (F.sum("row_count") < F.max("kept_count")).cast("int")
        rounds = (F.max("rounds") + any_removed).alias("rounds")
        inliers_df = filter_to_range(state_df).filter(within_iqr_fences(value_col))
        state_df = with_quartiles(inliers_df.groupBy(by).agg(*range_aggs, rounds))
    return state_df.select(
        by, "rounds", "kept_count", "removed_count", "low", "high", "median_value"
    )
