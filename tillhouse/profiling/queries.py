"""Profiling jobs that read from an input table directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.feed import feed_numbers, parse_feed
from tillhouse.profiling import associations, numeric, outliers, report, sketches, text
from tillhouse.schemas import FEED_COLUMNS, PRICE, QUANTITY
from tillhouse.sources.inputs import read_table
from tillhouse.sources.scratch import frees_scratch, materialize


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def _read_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(feed_numbers(_read_raw_transactions(spark, data_dir)))


def schema_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the parsed feed's columns with their data types and non-null counts."""
    return text.summarize_schema(parse_feed(_read_raw_transactions(spark, data_dir)))


def profile_raw_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the feed's raw string columns before any parsing or cleaning."""
    return text.profile_text(
        text.value_counts(_read_raw_transactions(spark, data_dir), FEED_COLUMNS),
        FEED_COLUMNS,
    )


def missing_value_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each combination of missing or unparseable fields in the feed."""
    return text.count_missing_patterns(
        parse_feed(_read_raw_transactions(spark, data_dir)), FEED_COLUMNS
    )


@frees_scratch
def profile_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact statistics for the feed's quantities, prices and amounts before cleaning."""
    return numeric.profile_numbers(_read_numeric_columns(spark, data_dir))


@frees_scratch
def numeric_histograms(
    spark: SparkSession, data_dir: str, bins: int = numeric.HISTOGRAM_BINS
) -> DataFrame:
    """Compute histograms of the feed's quantities, prices and amounts before cleaning."""
    return numeric.compute_histograms(_read_numeric_columns(spark, data_dir), bins)


@frees_scratch
def numeric_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Pearson and Spearman correlations between quantities, prices and amounts."""
    return associations.correlations(_read_numeric_columns(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the parsed feed's distinct counts and quartiles in one pass."""
    return sketches.sketch_profile(
        parse_feed(_read_raw_transactions(spark, data_dir)), FEED_COLUMNS
    )


def approx_frequent_values(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each feed column's heavy hitters, such as house accounts, in one pass."""
    return sketches.frequent_values(
        _read_raw_transactions(spark, data_dir), FEED_COLUMNS, share
    )


@frees_scratch
def exploratory_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the feed's inferred types, statistics, associations, sample rows and warnings."""
    number_types = {"quantity": QUANTITY, "price": PRICE}
    return report.build_exploratory_report(
        _read_raw_transactions(spark, data_dir), number_types=number_types
    )


@frees_scratch
def trim_price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Iteratively remove each product's price outliers and return the median price to impute."""
    facts_df = read_table(spark, data_dir, "fact_transactions")
    return outliers.trim_outliers(facts_df, "price", "product_id").select(
        "product_id",
        "rounds",
        "kept_count",
        "removed_count",
        F.col("low").alias("low_price"),
        F.col("high").alias("high_price"),
        F.col("median_value").cast(PRICE).alias("imputed_price"),
    )
