"""Monthly cohorts: customers grouped by the month of their first purchase."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleaning.analysis import filter_dated
from tillhouse.functions.dates import month_label, month_index, month_start
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.summaries import total_within


def with_cohorts(cleaned: DataFrame) -> DataFrame:
    """Add ``transaction_month``, ``cohort_month`` and ``cohort_index`` (months between the two)."""
    first_purchases = cleaned.groupBy("customer_id").agg(
        F.min("transaction_date").alias("_first")
    )
    joined = lookup_join(
        cleaned, materialize_lookup(first_purchases), "customer_id", spread_by="src_seq"
    )
    return joined.withColumns(
        {
            "transaction_month": month_label("transaction_date"),
            "cohort_month": month_label("_first"),
            "cohort_index": month_index("transaction_date") - month_index("_first"),
        }
    ).drop("_first")


def retention(cleaned: DataFrame) -> DataFrame:
    """Compute each cohort's active customer count and retention rate per month."""
    month = month_start("transaction_date").alias("month")
    active_months = filter_dated(cleaned).select("customer_id", month).distinct()
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    cohort_counts = (
        active_months.withColumn("first_month", first_month)
        .groupBy(
            month_label("first_month").alias("cohort_month"),
            (month_index("month") - month_index("first_month")).alias("cohort_index"),
        )
        .agg(F.count("*").alias("customers"))
    )
    initial_customers = F.when(F.col("cohort_index") == 0, F.col("customers"))
    with_cohort_size = cohort_counts.withColumn(
        "cohort_size", total_within(initial_customers, "cohort_month")
    )
    return with_cohort_size.withColumn(
        "retention", safe_divide("customers", "cohort_size")
    )


def retention_matrix(
    retention_df: DataFrame, value_column: str = "retention"
) -> DataFrame:
    """Pivot ``retention`` output to one row per cohort and one ``month_<index>`` column per index."""
    indexes = sorted(
        row.cohort_index
        for row in retention_df.select("cohort_index").distinct().collect()
    )
    matrix = (
        retention_df.groupBy("cohort_month")
        .pivot("cohort_index", indexes)
        .agg(F.max(value_column))
    )
    return matrix.toDF("cohort_month", *(f"month_{index}" for index in indexes))
