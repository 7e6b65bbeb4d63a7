"""Reconcile revenue across stages by applying each stage's cleaning rules to the same feed."""

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.cleaning.analysis import clean_feed
from tillhouse.cleaning.load_files import apply_load_file_rules, filter_parseable_dates
from tillhouse.functions.dates import timestamp_literal
from tillhouse.functions.numbers import line_amount, total
from tillhouse.operators.columns import union_with_label
from tillhouse.session import run_concurrently
from tillhouse.warehouse.preparation import prepare_loads


def compare_rules(raw_df: DataFrame) -> DataFrame:
    """Return row count, units and amount per product under each stage's cleaning rules."""
    single_load_df = raw_df.withColumn("loaded_at", timestamp_literal(datetime.now()))
    profiles = {
        "analysis": partial(clean_feed, raw_df),
        "load_file": partial(apply_load_file_rules, filter_parseable_dates(raw_df)),
        "warehouse": lambda: prepare_loads(single_load_df).withColumn(
            "total_amount", line_amount()
        ),
    }
    cleaned_by_profile = {
        profile: df.select("product_name", "quantity", "total_amount")
        for profile, df in run_concurrently(raw_df.sparkSession, profiles).items()
    }
    grouped = union_with_label(cleaned_by_profile, "profile").groupBy(
        "profile", "product_name"
    )
    return grouped.agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("total_amount").isNull()).alias("no_amount_rows"),
        total("quantity", "decimal(38,2)").alias("units"),
        total("total_amount").alias("amount"),
    )
