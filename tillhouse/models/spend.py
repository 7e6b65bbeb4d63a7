"""Spend prediction per buyer for the coming year.

Many buyers spend nothing, so a two-part (hurdle) model predicts whether a buyer returns and how much
returning buyers spend. Spend is log-transformed so that large accounts do not dominate the fit.
"""

import logging

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.models.backtest import (
    YEAR_DAYS,
    build_buyer_snapshots,
    get_cutoff_date,
    daily_spend,
    clamped_log1p,
    with_probability,
)
from tillhouse.warehouse.star import Star

log = logging.getLogger(__name__)


def predict_spend(star: Star, backtest: bool = True) -> DataFrame:
    """Predict each buyer's typical spend in the year after the cutoff, alongside prior-year spend.

    The model is trained on all periods that end by the cutoff. With ``backtest``, the cutoff is a
    year before the latest sale and ``actual_revenue`` holds the observed spend. Otherwise, the
    cutoff is the date of the latest sale.
    """
    spend = daily_spend(star)
    cutoff = get_cutoff_date(spend, YEAR_DAYS if backtest else 0)
    snapshots = build_buyer_snapshots(spend, cutoff, YEAR_DAYS)
    training = snapshots.filter(F.col("as_of") < cutoff)
    buyers = snapshots.filter(F.col("as_of") == cutoff)

    has_returned = F.col("next_days") > 0
    buyers = with_probability(buyers, training, has_returned, "return_probability")
    buyers = _with_log_spend(buyers, training.filter(has_returned))
    label_columns = [F.col("next_revenue").alias("actual_revenue")] if backtest else []
    return buyers.select(
        "customer_id",
        F.col("year_revenue").alias("prior_revenue"),
        *label_columns,
        F.expm1(F.col("return_probability") * F.col("log_spend")).alias(
            "predicted_revenue"
        ),
    )


def _with_log_spend(buyers: DataFrame, returning_buyers: DataFrame) -> DataFrame:
    """Add the expected ``log_spend``, conditional on the buyer returning.

    Fall back to the log of prior-year spend if there is no training data.
    """
    if returning_buyers.isEmpty():
        log.warning("Spend is not learned: no buyer had come back by the cutoff")
        return buyers.withColumn("log_spend", clamped_log1p("year_revenue"))
    ridge = LinearRegression(regParam=0.02, solver="normal")
    model = ridge.fit(
        returning_buyers.withColumn("label", clamped_log1p("next_revenue"))
    )
    return model.transform(buyers).withColumn(
        "log_spend", F.greatest("prediction", F.lit(0.0))
    )
