"""Exact profiles of decimal columns.

Each function profiles every column of its input and reads it more than once, so pass a
materialized table to avoid expensive recomputation.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import safe_divide, integer_divide
from tillhouse.operators.quantiles import QUARTILES, count_values, exact_quantiles
from tillhouse.sources.lookups import create_lookup_table

HISTOGRAM_BINS = 50

_PER_COLUMN = ["column_name"]


def _unpivot_columns(df: DataFrame) -> DataFrame:
    return df.unpivot([], df.columns, "column_name", "value")


def profile_numbers(df: DataFrame) -> DataFrame:
    """Compute each column's counts, range, mean, sample standard deviation and exact quartiles."""
    unpivoted_df = _unpivot_columns(df)
    value = F.col("value")
    summary_df = unpivoted_df.groupBy("column_name").agg(
        F.count(value).alias("value_count"),
        F.count_if(value.isNull()).alias("missing_count"),
        F.count_if(value == 0).alias("zero_count"),
        F.count_if(value < 0).alias("negative_count"),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        safe_divide(F.sum(value), F.count(value)).alias("mean_value"),
        F.stddev_samp(value).alias("stddev_value"),
    )
    counts_df = count_values(unpivoted_df, "value", _PER_COLUMN)
    distinct_counts_df = counts_df.groupBy("column_name").agg(
        F.count_if(F.col("row_count") > 0).alias("distinct_count")
    )
    profile_df = create_lookup_table(
        df.sparkSession, zip(df.columns), "column_name string"
    )
    for stats_df in (
        summary_df,
        distinct_counts_df,
        exact_quantiles(counts_df, "value", QUARTILES, _PER_COLUMN),
    ):
        profile_df = profile_df.join(stats_df, "column_name", "left")
    count_cols = [
        "value_count",
        "missing_count",
        "distinct_count",
        "zero_count",
        "negative_count",
    ]
    return profile_df.fillna(0, count_cols).select(
        "column_name",
        *count_cols,
        "min_value",
        "max_value",
        "mean_value",
        "stddev_value",
        *(F.col(name).cast("double") for name in QUARTILES),
    )


def compute_histograms(df: DataFrame, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Binning is exact. Bins are half-open, [lower, upper), except the last includes the maximum.
    """
    unpivoted_df = _unpivot_columns(df).dropna(subset="value")
    ranges_df = unpivoted_df.groupBy("column_name").agg(
        F.min("value").alias("low"), (F.max("value") - F.min("value")).alias("span")
    )
    low, span = F.col("low"), F.col("span")
    raw_index = integer_divide((F.col("value") - low) * bins, span)
    bin_index = (
        F.when(span == 0, 0).otherwise(F.least(raw_index, F.lit(bins - 1))).cast("int")
    )
    # Broadcast the ranges, which have only one row per column.
    joined_df = unpivoted_df.join(F.broadcast(ranges_df), "column_name")
    bin_counts_df = joined_df.groupBy("column_name", bin_index.alias("bin")).count()

    def compute_bin_edge(index: Column) -> Column:
        return (low + span * index / bins).cast("decimal(28,6)")

    all_bins_df = ranges_df.withColumn(
        "bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    )
    return all_bins_df.join(bin_counts_df, ["column_name", "bin"], "left").select(
        "column_name",
        "bin",
        compute_bin_edge(F.col("bin")).alias("lower_edge"),
        compute_bin_edge(F.col("bin") + 1).alias("upper_edge"),
        F.coalesce("count", F.lit(0)).alias("row_count"),
    )
