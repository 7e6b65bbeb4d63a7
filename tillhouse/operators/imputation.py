"""Impute missing numeric values with exact medians.

The input is scanned twice, so pass a materialized table to avoid expensive recomputation.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.quantiles import MEDIAN, exact_quantiles
from tillhouse.sources.scratch import materialize


def _compute_medians(
    counts: DataFrame, column: str, by: Sequence[str] = ()
) -> DataFrame:
    medians = exact_quantiles(
        counts.dropna(subset=column), column, {"_median": MEDIAN}, by
    )
    return medians.withColumn(
        "_median", F.col("_median").cast(counts.schema[column].dataType)
    )


def fill_with_group_median(
    df: DataFrame,
    column: str,
    by: Sequence[str],
    spread_by: str | None = None,
    *,
    then_overall: bool = False,
) -> DataFrame:
    """Fill nulls with the median of their group, rounded to the column's type.

    Rows with a null group key and rows in all-null groups are left unfilled, unless
    ``then_overall`` is set. They then fall back to the overall median, computed after group
    imputation. Both medians are derived from the same per-group value counts.
    """
    by = list(by)
    counts = df.groupBy(*by, column).agg(F.count("*").alias("row_count"))
    if then_overall:
        counts = materialize(counts)
    group_counts = counts.filter(all_of(F.col(key).isNotNull() for key in by))
    groups_with_nulls = group_counts.filter(F.col(column).isNull()).select(*by)
    medians = materialize(
        _compute_medians(group_counts, column, by).join(groups_with_nulls, by, "semi")
    )

    def fill_nulls(rows: DataFrame, **skew_options: object) -> DataFrame:
        joined = lookup_join(rows, medians, by, **skew_options)
        return joined.withColumn(column, F.coalesce(column, "_median")).drop("_median")

    df = fill_nulls(
        df,
        spread_by=spread_by,
        key_counts=counts.withColumnRenamed("row_count", "count"),
    )
    if not then_overall:
        return df
    overall_counts = (
        fill_nulls(counts).groupBy(column).agg(F.sum("row_count").alias("row_count"))
    )
    (median,) = _compute_medians(overall_counts, column).first()
    return df.withColumn(
        column, F.coalesce(column, F.lit(median).cast(df.schema[column].dataType))
    )
