"""Revenue trends from the cleaned feed. Includes all statuses and excludes rows with null dates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.analysis import filter_dated
from tillhouse.functions.dates import day_of, month_label, weekday_name
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.summaries import (
    THOUSAND,
    in_units_of,
    percent_change,
    total_within,
    trailing_mean,
)


def daily_totals(cleaned: DataFrame) -> DataFrame:
    """Return revenue and transaction count for each day that has transactions."""
    by_day = filter_dated(cleaned).groupBy(day_of("transaction_date").alias("day"))
    return by_day.agg(
        total("total_amount").alias("revenue"), F.count("*").alias("transactions")
    )


def daily_trend(cleaned: DataFrame, window_size: int = 7) -> DataFrame:
    """Return daily revenue and its moving average over the last ``window_size`` trading days.

    Both are also reported in thousands.
    """
    daily = daily_totals(cleaned).select("day", "revenue")
    smoothed = daily.withColumn(
        "smoothed_revenue", trailing_mean("revenue", "day", window_size)
    )
    return smoothed.withColumns(
        {
            f"{name}_k": in_units_of(name, THOUSAND)
            for name in ("revenue", "smoothed_revenue")
        }
    )


def monthly_trend(cleaned: DataFrame, excluded_years: Sequence[int] = ()) -> DataFrame:
    """Return monthly revenue per transaction (ATV) and per customer (ARPU) with percent changes."""
    monthly = (
        filter_dated(cleaned)
        .filter(~F.year("transaction_date").isin(list(excluded_years)))
        .groupBy(month_label("transaction_date").alias("month"))
        .agg(
            total("total_amount").alias("total_revenue"),
            F.count("transaction_id").alias("total_transactions"),
            F.count_distinct("customer_id").alias("unique_users"),
        )
    )
    metrics = {
        "atv": safe_divide("total_revenue", "total_transactions"),
        "arpu": safe_divide("total_revenue", "unique_users"),
    }
    mom_changes = {
        f"{name}_mom_change": percent_change(name, "month") for name in metrics
    }
    return monthly.withColumns(metrics).withColumns(mom_changes)


def seasonality(cleaned: DataFrame) -> DataFrame:
    """Return revenue per trading day and a seasonal index (1 = average) by month and weekday."""
    seasonal_totals = (
        daily_totals(cleaned)
        .groupBy(
            F.month("day").alias("month"), weekday_name("day").alias("day_of_week")
        )
        .agg(
            F.sum("transactions").alias("transactions"),
            F.count("*").alias("trading_days"),
            total("revenue").alias("revenue"),
        )
        .withColumn("revenue_per_day", safe_divide("revenue", "trading_days"))
    )
    daily_average = safe_divide(total_within("revenue"), total_within("trading_days"))
    return seasonal_totals.withColumn(
        "season_index", safe_divide("revenue_per_day", daily_average)
    )
