"""Analytics queries over a directory of input tables.

Each query cleans the raw feed first, unless ``clean_transactions`` has already written its output
to that directory and the feed has not changed since.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics import cohorts, products, rfm, trends
from tillhouse.cleaning.analysis import load_cleaned_feed, load_customer_visits
from tillhouse.profiling.outliers import compute_boxplot_stats
from tillhouse.sources.inputs import read_table
from tillhouse.sources.scratch import frees_scratch
from tillhouse.sources.store import job_output


def _read_branch_lookups(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("product_branches", "branch_directory")
    ]


def rfm_segmentation(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score and segment every customer, and overwrite the customer CSV export."""
    with job_output(spark, output_dir) as store:
        customers = rfm.segment_customers(load_cleaned_feed(spark, data_dir))
        return store.publish("customers", customers, as_csv=True)


@frees_scratch
def approx_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score customers using approximate tertile boundaries to avoid a global sort."""
    metrics = rfm.compute_rfm_metrics(load_cleaned_feed(spark, data_dir))
    return rfm.score_customers_approximately(metrics).drop("rfm_score")


@frees_scratch
def top_customers_per_segment(
    spark: SparkSession, data_dir: str, per_segment: int = 5
) -> DataFrame:
    """List the highest-spending customers of each segment."""
    return rfm.get_top_spenders(
        rfm.segment_customers(load_cleaned_feed(spark, data_dir)), per_segment
    )


def rfm_history_backfill(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write an RFM snapshot for each past year end to backfill customer dimension history."""
    with job_output(spark, output_dir) as store:
        scored = rfm.build_yearly_snapshots(load_cleaned_feed(spark, data_dir))
        snapshots = scored.drop("r_score", "f_score", "m_score")
        return store.publish("rfm_snapshots", snapshots, partition_by=["snapshot_year"])


def cohort_retention(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute monthly cohort retention and write it in both long and matrix form."""
    with job_output(spark, output_dir) as store:
        retention_files = store.write(
            "retention", cohorts.retention(load_customer_visits(spark, data_dir))
        )
        matrix_files = store.write(
            "retention_matrix",
            cohorts.retention_matrix(store.read_files(retention_files)),
        )
        store.commit({"retention": retention_files, "retention_matrix": matrix_files})
        return store.read("retention")


@frees_scratch
def daily_revenue_trend(
    spark: SparkSession, data_dir: str, points: int = 7
) -> DataFrame:
    """Compute daily revenue and its trailing moving average."""
    return trends.daily_trend(load_cleaned_feed(spark, data_dir), points)


@frees_scratch
def monthly_metrics(
    spark: SparkSession, data_dir: str, incomplete_year: int = 2025
) -> DataFrame:
    """Compute monthly revenue per transaction and per customer, excluding the incomplete year."""
    return trends.monthly_trend(load_cleaned_feed(spark, data_dir), [incomplete_year])


@frees_scratch
def weekday_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize sales by weekday and month for staffing and promotion planning."""
    return trends.seasonality(load_cleaned_feed(spark, data_dir))


@frees_scratch
def amount_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of transaction amounts for each product."""
    cleaned = load_cleaned_feed(spark, data_dir)
    return compute_boxplot_stats(cleaned, "total_amount", "product_name").select(
        "product_name",
        "row_count",
        F.col("q1").cast("double"),
        F.col("median_value").cast("double").alias("median_amount"),
        F.col("q3").cast("double"),
        "lower_whisker",
        "upper_whisker",
        "outlier_count",
    )


@frees_scratch
def product_metrics_long(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each product's revenue in millions and units in thousands, one row per metric."""
    return products.product_metrics(load_cleaned_feed(spark, data_dir))


@frees_scratch
def price_band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's distribution across the Premium, High and Standard price bands."""
    return products.price_mix(load_cleaned_feed(spark, data_dir))


@frees_scratch
def geo_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate cleaned revenue by the location of each product's assigned branch."""
    lookups = _read_branch_lookups(spark, data_dir)
    return products.revenue_by_location(load_cleaned_feed(spark, data_dir), *lookups)


@frees_scratch
def manager_status_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up cleaned revenue by manager, branch, product and status, with subtotals."""
    lookups = _read_branch_lookups(spark, data_dir)
    return products.revenue_by_manager_hierarchy(
        load_cleaned_feed(spark, data_dir), *lookups
    )
