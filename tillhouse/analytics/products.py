"""Revenue aggregations of the cleaned feed by product and by each product's assigned branch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.enrichment import enrich_by_product
from tillhouse.functions.bands import price_band
from tillhouse.functions.labels import map_labels
from tillhouse.functions.numbers import total
from tillhouse.operators.summaries import (
    MILLION,
    THOUSAND,
    aggregate_hierarchy,
    in_units_of,
    share_of_parent,
    share_within,
)

# Chart labels for the two product metrics.
METRIC_CAPTIONS = {
    "revenue": "Total Revenue (Millions $)",
    "units": "Total Quantity (Thousands Units)",
}
MANAGER_HIERARCHY = ("manager", "branch", "product_name", "transaction_status")


def product_totals(cleaned: DataFrame, *extra_group_columns: str) -> DataFrame:
    """Aggregate revenue, units and transactions per product. Refunds add units but no revenue."""
    return cleaned.groupBy("product_name", *extra_group_columns).agg(
        total("total_amount").alias("revenue"),
        total("quantity").alias("units"),
        F.count("*").alias("transactions"),
    )


def product_metrics(cleaned: DataFrame) -> DataFrame:
    """Unpivot product totals to one labeled row per product and metric, for a faceted chart."""
    scaled_df = product_totals(cleaned).withColumns(
        {
            "revenue": in_units_of("revenue", MILLION),
            "units": in_units_of("units", THOUSAND),
        }
    )
    long_df = scaled_df.unpivot(
        "product_name", list(METRIC_CAPTIONS), "metric", "value"
    )
    return long_df.withColumn("metric", map_labels("metric", METRIC_CAPTIONS))


def price_mix(cleaned: DataFrame) -> DataFrame:
    """Aggregate by product and price band, counting rows that price imputation moved up in band."""
    is_promoted_by_imputation = (F.col("price_category") == "Standard") & (
        F.col("price_band") != "Standard"
    )
    return (
        cleaned.withColumn("price_band", price_band("price"))
        .groupBy("product_name", "price_band")
        .agg(
            F.count("*").alias("transactions"),
            total("total_amount").alias("revenue"),
            F.count_if(is_promoted_by_imputation).alias("lifted_by_imputation"),
        )
        .select(
            "product_name",
            "price_band",
            "transactions",
            "revenue",
            share_within("transactions", "product_name").alias("share"),
            "lifted_by_imputation",
        )
    )


def revenue_by_location(
    cleaned: DataFrame, product_branches: DataFrame, branch_directory: DataFrame
) -> DataFrame:
    """Aggregate revenue by branch location, excluding products without a listed branch."""
    location_columns = ["country", "city", "lat", "lon"]
    enriched_df = enrich_by_product(
        product_totals(cleaned), product_branches, branch_directory
    )
    return (
        enriched_df.dropna(subset=location_columns)
        .groupBy(*location_columns)
        .agg(
            total("revenue").alias("revenue"),
            F.sum("transactions").alias("transactions"),
        )
    )


def revenue_by_manager_hierarchy(
    cleaned: DataFrame, product_branches: DataFrame, branch_directory: DataFrame
) -> DataFrame:
    """Roll up revenue by manager, branch, product and status, with each node's share of parent."""
    totals_df = product_totals(cleaned, "transaction_status")
    enriched_df = enrich_by_product(totals_df, product_branches, branch_directory)
    levels = [[name] for name in MANAGER_HIERARCHY]
    rollup_df = aggregate_hierarchy(
        enriched_df, levels, total("revenue").alias("revenue")
    )
    return rollup_df.withColumn(
        "share_of_parent", share_of_parent("revenue", MANAGER_HIERARCHY)
    )
