"""Exact profiling of text columns and missing values."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import concat_matching_names
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.summaries import share_within


def summarize_schema(df: DataFrame) -> DataFrame:
    """Return each column's position, data type, row count and non-null count in a single scan."""
    column_stats = (
        F.struct(
            F.lit(position).alias("position"),
            F.lit(name).alias("column_name"),
            F.lit(dtype).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(name).alias("non_null_count"),
        )
        for position, (name, dtype) in enumerate(df.dtypes, start=1)
    )
    return df.agg(F.array(*column_stats).alias("columns")).select(F.inline("columns"))


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the ``row_count`` for each ``column_name`` and ``value``, including nulls.

    Each column is scanned and aggregated separately, so a task holds only one column's values.
    """
    row_count = F.count("*").alias("row_count")
    counts = {
        name: df.groupBy(F.col(name).alias("value")).agg(row_count) for name in columns
    }
    return union_with_label(counts, "column_name")


def profile_text(counts: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute per-column completeness, cardinality, lengths, range and mode from ``value_counts``.

    Columns are aggregated separately because Spark would sort all values to compute a grouped
    min or max over strings.
    """
    value = F.col("value")
    row_count = F.col("row_count")
    length = F.length("value")
    non_null_count = F.when(value.isNotNull(), row_count)
    most_frequent = F.min(F.when(value.isNotNull(), F.struct(-row_count, value)))
    metrics = [
        total(row_count, "long").alias("row_count"),
        total(F.when(value.isNull(), row_count), "long").alias("null_count"),
        total(F.when(F.trim(value) == "", row_count), "long").alias("blank_count"),
        F.count(value).alias("distinct_count"),
        F.min(length).alias("min_length"),
        F.max(length).alias("max_length"),
        safe_divide(F.sum(length * row_count), F.sum(non_null_count)).alias(
            "mean_length"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        most_frequent["value"].alias("top_value"),
        F.coalesce(F.max(non_null_count), F.lit(0)).alias("top_count"),
    ]
    profiles = {
        name: counts.filter(F.col("column_name") == name).agg(*metrics)
        for name in columns
    }
    return union_with_label(profiles, "column_name")


def count_missing_patterns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the rows for each combination of null columns."""
    null_flags = {name: F.col(name).isNull() for name in columns}
    patterns = df.groupBy(
        concat_matching_names(null_flags).alias("missing_fields"),
        sum(is_null.cast("int") for is_null in null_flags.values()).alias(
            "field_count"
        ),
    ).agg(F.count("*").alias("row_count"))
    return patterns.withColumn("share", share_within("row_count"))
