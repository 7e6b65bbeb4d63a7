"""Reports on the current customer base: segments, inactivity and win-back targets."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import (
    AGE_THRESHOLDS,
    OVERDUE_DAYS,
    age_group,
    inactivity_severity,
)
from tillhouse.functions.labels import AT_RISK, WINBACK_SEGMENTS
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.columns import union_tables
from tillhouse.operators.ranking import rank_rows
from tillhouse.operators.summaries import share_within
from tillhouse.reporting.measures import get_measures, sales_per_buyer
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.warehouse.customers import current_versions
from tillhouse.warehouse.star import Star


def customer_accounts(star: Star) -> DataFrame:
    """Return one row per customer: current segment, city and recency, and sales across versions.

    Current attributes are null for customers with no current version. Sales measures are null for
    customers with no sales.
    """
    current_key = F.when(F.col("is_current"), F.col("customer_sk"))
    customers = star.customers.groupBy("customer_id").agg(
        F.max("is_current").alias("is_current"),
        F.max(F.col("segment") == AT_RISK).alias("ever_at_risk"),
        *(
            F.max_by(name, current_key).alias(name)
            for name in ("segment", "city", "recency")
        ),
    )
    return customers.join(sales_per_buyer(star), "customer_id", "left")


def segment_shares(star: Star) -> DataFrame:
    """Compute each current segment's share of customers and revenue."""
    segment_totals = (
        customer_accounts(star)
        .groupBy("segment")
        .agg(
            F.count("*").alias("customers"),
            F.count("orders").alias("buyers"),
            *get_measures("revenue"),
        )
    )
    return segment_totals.select(
        "segment",
        "customers",
        "buyers",
        share_within("customers").alias("customer_share"),
        "revenue",
        share_within("revenue").alias("revenue_share"),
        safe_divide("revenue", "customers").alias("revenue_per_customer"),
    )


def churn_risk_by_city(star: Star, overdue_days: int = OVERDUE_DAYS) -> DataFrame:
    """Report At Risk buyers, overdue customers and the latter's revenue, per city and overall."""
    is_overdue = F.col("recency") > overdue_days
    is_at_risk_buyer = (F.col("segment") == AT_RISK) & F.col("orders").isNotNull()
    current_accounts = customer_accounts(star).filter("is_current")
    rollup_rows = current_accounts.withColumn(
        "is_total", F.explode(F.lit([False, True]))
    )
    total_placeholder = create_lookup_table(
        current_accounts.sparkSession, [(True,)], "is_total boolean"
    )
    city = F.when(~F.col("is_total"), F.col("city")).alias("city")
    return (
        union_tables(rollup_rows, total_placeholder)
        .groupBy("is_total", city)
        .agg(
            F.count("customer_id").alias("customers"),
            F.count_if(is_at_risk_buyer).alias("at_risk_customers"),
            F.count_if(is_overdue).alias("overdue_customers"),
            F.avg(F.when(is_overdue, F.col("recency"))).alias("avg_days_inactive"),
            total(F.when(is_overdue, F.col("revenue"))).alias("at_risk_revenue"),
        )
    )


def inactivity_funnel(
    customers: DataFrame, edges: Sequence[int] = AGE_THRESHOLDS
) -> DataFrame:
    """Aggregate current customer counts and spend by segment and recency bucket."""
    bucket_totals = (
        current_versions(customers)
        .groupBy("segment", age_group("recency", edges).alias("activity_group"))
        .agg(F.count("*").alias("customers"), total("monetary").alias("monetary"))
    )
    return bucket_totals.withColumn(
        "share_of_segment", share_within("customers", "segment")
    )


def winback_list(
    customers: DataFrame, segments: Sequence[str] = WINBACK_SEGMENTS
) -> DataFrame:
    """Rank current customers in ``segments`` by descending spend, with inactivity severity."""
    output_columns = ["segment", "city", "branch", "recency", "monetary"]
    targets = current_versions(customers).filter(F.col("segment").isin(*segments))
    sort_order = [F.desc_nulls_last("monetary"), "customer_id"]
    ranked = rank_rows(
        targets.select("customer_id", *output_columns), sort_order, rank="priority"
    )
    severity = inactivity_severity("recency").alias("severity")
    return ranked.select("customer_id", "priority", *output_columns, severity)
