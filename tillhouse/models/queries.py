"""Modelling jobs that run on a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.rfm import segment_customers
from tillhouse.cleaning.analysis import load_cleaned_feed
from tillhouse.models.churn import predict_churn
from tillhouse.models.clusters import FEATURE_COLUMNS, cluster_customers
from tillhouse.models.projection import project_segments
from tillhouse.models.recommendation import recommend_products
from tillhouse.models.revenue import forecast_revenue
from tillhouse.models.spend import predict_spend
from tillhouse.sources.inputs import read_table
from tillhouse.sources.scratch import frees_scratch
from tillhouse.warehouse.preparation import parse_scores
from tillhouse.warehouse.star import Star


@frees_scratch
def rfm_clusters(spark: SparkSession, data_dir: str, clusters: int = 4) -> DataFrame:
    """Cluster customers on RFM metrics, keeping the rule-based segments for comparison."""
    customers = segment_customers(load_cleaned_feed(spark, data_dir))
    clustered = cluster_customers(customers, clusters)
    return clustered.select(
        "customer_id", "segment", *FEATURE_COLUMNS, "cluster", "distance"
    )


def segment_projection(
    spark: SparkSession, data_dir: str, steps: int = 12
) -> DataFrame:
    """Project the size of each segment over the next ``steps`` scoring runs."""
    return project_segments(
        parse_scores(read_table(spark, data_dir, "stage_rfm")), steps
    )


@frees_scratch
def churn_prediction(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each buyer's probability of making no purchase in the next 90 days."""
    return predict_churn(Star.for_sales(spark, data_dir), backtest=backtest)


@frees_scratch
def customer_spend_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Predict each buyer's spend in the coming year, to value accounts for win-back campaigns."""
    return predict_spend(Star.for_sales(spark, data_dir), backtest=backtest)


@frees_scratch
def revenue_forecast(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Forecast daily revenue per product for the next quarter from trend and seasonality."""
    return forecast_revenue(Star.for_sales(spark, data_dir), backtest=backtest)


@frees_scratch
def next_product_recommendation(
    spark: SparkSession, data_dir: str, backtest: bool = True
) -> DataFrame:
    """Recommend a product to offer each buyer in a personalized campaign."""
    return recommend_products(Star.for_sales(spark, data_dir), backtest=backtest)
