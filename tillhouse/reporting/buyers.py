"""Buyer behaviour reports: revenue concentration, bundles, purchase intervals and activity.

Sales are reduced to distinct days, months or products per buyer before any window or array is
built, so even the largest account's data in a task is bounded by the calendar or catalogue size.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bands import OVERDUE_DAYS
from tillhouse.functions.dates import day_sequence, month_label, month_sequence
from tillhouse.functions.numbers import safe_divide
from tillhouse.operators.ranking import rank_rows
from tillhouse.operators.summaries import total_within
from tillhouse.profiling.sketches import DISTINCT_PRECISION
from tillhouse.reporting.measures import (
    get_measures,
    sales_per_buyer,
    get_sales_with_attributes,
)
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star


def compute_revenue_concentration(star: Star) -> DataFrame:
    """Rank all buyers by descending revenue, with cumulative shares of revenue and buyers."""
    ranked = rank_rows(
        sales_per_buyer(star),
        [F.desc("revenue"), "customer_id"],
        rank="revenue_rank",
        size="buyers",
        running={"running_revenue": "revenue"},
    )
    return ranked.select(
        "customer_id",
        "revenue",
        "revenue_rank",
        "running_revenue",
        safe_divide("running_revenue", ranked.agg(F.sum("revenue")).scalar()).alias(
            "running_share"
        ),
        safe_divide("revenue_rank", "buyers").alias("buyer_share"),
    )


def find_product_bundles(star: Star) -> DataFrame:
    """Compute support, confidence and lift for each ordered product pair with a common buyer.

    Buyers are grouped by product set, so pairs are generated once per distinct set.
    """
    product_set = F.sort_array(F.collect_set("product_name")).alias("products")
    buyers = (
        get_sales_with_attributes(star, "product_name")
        .groupBy("customer_id")
        .agg(product_set)
    )
    itemset_counts = materialize(buyers.groupBy("products").count())
    pairs = (
        itemset_counts.withColumn("product_a", F.explode("products"))
        .withColumn("product_b", F.explode("products"))
        .groupBy("product_a", "product_b")
        .agg(F.sum("count").alias("buyers_both"))
    )
    # A product's self-pair gives its total buyer count.
    product_buyers = F.when(
        F.col("product_a") == F.col("product_b"), F.col("buyers_both")
    )
    pair_counts = pairs.select(
        "product_a",
        "product_b",
        total_within(product_buyers, "product_a").alias("buyers_a"),
        total_within(product_buyers, "product_b").alias("buyers_b"),
        "buyers_both",
        itemset_counts.agg(F.sum("count")).scalar().alias("all_buyers"),
    )
    confidence = safe_divide("buyers_both", "buyers_a")
    metrics = {
        "support": safe_divide("buyers_both", "all_buyers"),
        "confidence": confidence,
        "lift": confidence / safe_divide("buyers_b", "all_buyers"),
    }
    non_self_pairs = pair_counts.filter(F.col("product_a") != F.col("product_b"))
    return non_self_pairs.withColumns(metrics).drop("all_buyers")


def purchase_days(star: Star) -> DataFrame:
    """Return the distinct purchase dates for each buyer."""
    return sales_per_buyer(star, "day").select("customer_id", "day")


def compute_purchase_intervals(
    star: Star, overdue_days: int = OVERDUE_DAYS
) -> DataFrame:
    """Compute each buyer's gaps between purchase dates, reactivation count and days inactive."""
    previous_day = F.lag("day").over(Window.partitionBy("customer_id").orderBy("day"))
    interval_stats = materialize(
        purchase_days(star)
        .withColumn("gap", F.datediff("day", previous_day))
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("purchase_days"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            F.median("gap").alias("median_gap"),
            F.max("gap").alias("longest_gap"),
            F.count_if(F.col("gap") > overdue_days).alias("comebacks"),
        )
    )
    latest_day = interval_stats.agg(F.max("last_day")).scalar()
    return interval_stats.withColumn(
        "days_inactive", F.datediff(latest_day, "last_day") + 1
    )


def compute_monthly_flows(star: Star) -> DataFrame:
    """Count new, retained, returning and lapsed buyers by month, including months with no sales."""
    last_active_month = F.col("active_before")
    previous_month = F.add_months("month", -1)
    monthly_counts = (
        sales_per_buyer(star, "month")
        .select("customer_id", "month")
        .withColumn(
            "active_before",
            F.lag("month").over(Window.partitionBy("customer_id").orderBy("month")),
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_buyers"),
            F.count_if(last_active_month.isNull()).alias("new_buyers"),
            F.count_if(last_active_month == previous_month).alias("retained_buyers"),
            F.count_if(last_active_month < previous_month).alias("returning_buyers"),
        )
        .transform(materialize)
    )
    calendar = monthly_counts.agg(
        month_sequence(F.min("month"), F.max("month")).alias("all_months")
    )
    flows = calendar.select(F.explode("all_months").alias("month")).join(
        monthly_counts, "month", "left"
    )
    previous_buyers = F.lag("active_buyers", default=0).over(Window.orderBy("month"))
    return flows.fillna(0).withColumns(
        {
            "lapsed_buyers": previous_buyers - F.col("retained_buyers"),
            "month": month_label("month"),
        }
    )


def compute_rolling_activity(
    star: Star, windows: Sequence[int] = (30, 90)
) -> DataFrame:
    """Compute exact orders and revenue, and approximate buyers, per day and trailing window.

    Buyers are aggregated into one HLL sketch per day, and each window merges its daily sketches.
    Range partitioning co-locates adjacent days, so most merges need no shuffle.
    """
    buyer_sketch = F.hll_sketch_agg(
        F.xxhash64("customer_id"), DISTINCT_PRECISION
    ).alias("buyers")
    daily_sales = materialize(
        get_sales_with_attributes(star, "day")
        .groupBy("day")
        .agg(*get_measures("orders", "revenue"), buyer_sketch)
    )
    window_days = F.explode(F.lit(list(windows)))
    approx_buyers = F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias(
        "approx_buyers"
    )
    rolling_totals = (
        daily_sales.repartitionByRange(
            daily_sales.sparkSession.sparkContext.defaultParallelism, "day"
        )
        .withColumn("window_days", window_days)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("window_days") - 1)))
        .groupBy(F.date_add("day", "age").alias("day"), "window_days")
        .agg(*get_measures("orders", "revenue"), approx_buyers)
    )
    date_range = daily_sales.agg(
        day_sequence(F.min("day"), F.max("day")).alias("all_days")
    )
    calendar = date_range.select(F.explode("all_days").alias("day")).withColumn(
        "window_days", window_days
    )
    zero_filled = calendar.join(rolling_totals, ["day", "window_days"], "left").fillna(
        0
    )
    return zero_filled.withColumn(
        "approx_arpu", safe_divide("revenue", "approx_buyers")
    )
