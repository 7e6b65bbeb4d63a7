"""Customer history reports: tier transitions and point-in-time snapshots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_distinct_from
from tillhouse.functions.dates import day_of, month_label, month_start, month_sequence
from tillhouse.functions.numbers import total
from tillhouse.operators.intervals import join_periods
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.summaries import share_within
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.history import get_tier_entries, build_validity_timeline


def tier_transitions(customers: DataFrame) -> DataFrame:
    """Count tier transitions per month, with the average days since the previous version."""
    tier_changed = F.col("previous").isNotNull() & is_distinct_from(
        "previous.value_tier", "value_tier"
    )
    days_since_previous = F.datediff(
        day_of("valid_from"), day_of("previous.valid_from")
    )
    transitions = (
        get_tier_entries(customers)
        .filter(tier_changed)
        .groupBy(
            month_label("valid_from").alias("month"),
            F.col("previous.value_tier").alias("from_tier"),
            F.col("value_tier").alias("to_tier"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.avg(days_since_previous).alias("avg_days_before"),
        )
    )
    return transitions.withColumn(
        "share_of_leavers", share_within("moves", "month", "from_tier")
    )


def tier_at_purchase(facts: DataFrame, customers: DataFrame) -> DataFrame:
    """Compare the tier at load time and at the transaction date for each fact with a customer.

    The point-in-time join uses non-overlapping validity periods, so it never duplicates facts.
    """
    versions = customers.select("customer_sk", "customer_id", "value_tier")
    periods = materialize(
        build_validity_timeline(customers)
        .join(versions.drop("customer_id"), "customer_sk")
        .withColumnsRenamed({"customer_sk": "dated_sk", "value_tier": "dated_tier"})
    )
    purchases = facts.select("transaction_id", "transaction_date", "customer_sk")
    key_counts = purchases.groupBy("customer_sk").count().join(versions, "customer_sk")
    if not fits_broadcast(versions):
        key_counts = materialize(key_counts)
    skew_options = {"spread_by": "transaction_id", "key_counts": key_counts}
    with_loaded_tier = lookup_join(
        purchases, versions, "customer_sk", "inner", **skew_options
    )
    with_as_of_tier = join_periods(
        with_loaded_tier, periods, "customer_id", "transaction_date", **skew_options
    )
    tier_differs = F.when(
        F.col("dated_sk").isNotNull(), is_distinct_from("value_tier", "dated_tier")
    )
    return with_as_of_tier.select(
        "transaction_id",
        "customer_id",
        F.col("value_tier").alias("loaded_tier"),
        "dated_sk",
        "dated_tier",
        tier_differs.alias("tier_differs"),
    )


def month_end_base(customers: DataFrame) -> DataFrame:
    """Return month-end customer counts and spend by segment and tier, through the latest change.

    Validity periods covering the same month ends are pre-aggregated before exploding into months.
    """
    final_month = customers.agg(month_start(F.max("valid_from"))).scalar()
    group_columns = ["segment", "value_tier"]
    period_totals = (
        build_validity_timeline(customers)
        .join(
            customers.select("customer_sk", *group_columns, "monetary"), "customer_sk"
        )
        .groupBy(
            *group_columns,
            month_start("since").alias("first_month"),
            F.add_months(month_start("until"), -1).alias("last_month"),
        )
        .agg(F.count("*").alias("customers"), total("monetary").alias("monetary"))
        .withColumn("last_month", F.least("last_month", final_month))
        .filter(F.col("first_month") <= F.col("last_month"))
    )
    return (
        period_totals.withColumn(
            "month", F.explode(month_sequence("first_month", "last_month"))
        )
        .groupBy(month_label("month").alias("month"), *group_columns)
        .agg(F.sum("customers").alias("customers"), total("monetary").alias("monetary"))
    )
