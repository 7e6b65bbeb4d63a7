"""Next-product recommendations for each buyer.

A product's purchase probability is its share of the buyer's purchases, smoothed towards its overall
popularity. The smoothing strength is a pseudocount of purchases, tuned on an earlier period.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import OVERDUE_DAYS
from tillhouse.functions.dates import day_of
from tillhouse.models.backtest import get_cutoff_date
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.summaries import share_within, total_within
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.mart import sold_facts
from tillhouse.warehouse.star import Star

SMOOTHING_CANDIDATES = (0.5, 1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)
DEFAULT_SMOOTHING = 4.0


def recommend_products(
    star: Star, horizon_days: int = OVERDUE_DAYS, backtest: bool = True
) -> DataFrame:
    """Return each buyer's most likely next product and its probability.

    With ``backtest``, the cutoff is one horizon before the latest sale and ``next_product`` holds
    the actual next purchase. Otherwise, the cutoff is the date of the latest sale.
    """
    facts = sold_facts(star).withColumn("day", day_of("transaction_date"))
    sales = materialize(
        facts.select(
            "customer_id", "product_name", "day", "transaction_date", "transaction_id"
        )
    )
    cutoff = get_cutoff_date(sales, horizon_days if backtest else 0)
    training = sales.filter(F.col("day") <= cutoff)
    smoothing = _tune_smoothing(training, cutoff - timedelta(days=horizon_days))

    # Only a previously purchased product or the most popular product overall can rank first.
    preferences, popularity = _compute_preferences(training)
    most_popular = popularity.agg(
        F.max(F.struct("popularity", "product_name"))
    ).scalar()
    repeat_candidate = F.struct(
        _purchase_probability(F.col("purchases"), smoothing).alias("probability"),
        "product_name",
    )
    popular_candidate = F.struct(
        _purchase_probability(F.lit(0), smoothing, "favourite.popularity").alias(
            "probability"
        ),
        "favourite.product_name",
    )
    recommendations = (
        lookup_join(preferences, popularity, "product_name", spread_by="customer_id")
        .groupBy("customer_id", "all_purchases")
        .agg(F.max(repeat_candidate).alias("own"))
        .withColumn("favourite", most_popular)
        .select("customer_id", F.greatest("own", popular_candidate).alias("best"))
    )
    if backtest:
        recommendations = recommendations.join(
            _get_next_products(sales, cutoff), "customer_id", "left"
        )
    return recommendations.select(
        "customer_id",
        *([F.col("product_name").alias("next_product")] if backtest else []),
        F.col("best.product_name").alias("recommended_product"),
        "best.probability",
    )


def _purchase_probability(
    purchases: Column, smoothing: float, popularity_column: str = "popularity"
) -> Column:
    return (purchases + F.col(popularity_column) * smoothing) / (
        F.col("all_purchases") + smoothing
    )


def _compute_preferences(sales: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return purchase counts per buyer and product, and popularity with buyers weighted equally."""
    counts = sales.groupBy("customer_id", "product_name").agg(
        F.count("*").alias("purchases")
    )
    all_purchases = total_within("purchases", "customer_id")
    preferences = materialize(counts.withColumn("all_purchases", all_purchases))
    product_weights = preferences.groupBy("product_name").agg(
        F.sum(F.col("purchases") / F.col("all_purchases")).alias("votes")
    )
    popularity = product_weights.select(
        "product_name", share_within("votes").alias("popularity")
    )
    return preferences, materialize_lookup(popularity)


def _get_next_products(sales: DataFrame, cutoff: date) -> DataFrame:
    first_purchase = F.min(
        F.struct("transaction_date", "transaction_id", "product_name")
    )
    holdout = sales.filter(F.col("day") > cutoff)
    return holdout.groupBy("customer_id").agg(
        first_purchase["product_name"].alias("product_name")
    )


def _tune_smoothing(sales: DataFrame, cutoff: date) -> float:
    """Select the smoothing that maximizes the likelihood of buyers' first purchases after ``cutoff``."""
    preferences, popularity = _compute_preferences(sales.filter(F.col("day") <= cutoff))
    next_products = _get_next_products(sales, cutoff).withColumnRenamed(
        "product_name", "bought"
    )
    prior_purchases = F.when(
        F.col("product_name") == F.col("bought"), F.col("purchases")
    ).otherwise(0)
    validation = (
        preferences.join(next_products, "customer_id")
        .groupBy("customer_id", "all_purchases", F.col("bought").alias("product_name"))
        .agg(F.sum(prior_purchases).alias("purchases"))
    )
    with_popularity = lookup_join(
        validation, popularity, "product_name", "inner", spread_by="customer_id"
    )
    log_likelihoods = with_popularity.agg(
        *(
            F.sum(F.log(_purchase_probability(F.col("purchases"), smoothing)))
            for smoothing in SMOOTHING_CANDIDATES
        )
    ).first()
    return (
        DEFAULT_SMOOTHING
        if None in log_likelihoods
        else max(zip(log_likelihoods, SMOOTHING_CANDIDATES))[1]
    )
