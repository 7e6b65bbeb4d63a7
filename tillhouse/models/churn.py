"""Customer churn prediction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import OVERDUE_DAYS
from tillhouse.models.backtest import (
    build_buyer_snapshots,
    get_cutoff_date,
    daily_spend,
    with_probability,
)
from tillhouse.warehouse.star import Star


def predict_churn(
    star: Star, horizon_days: int = OVERDUE_DAYS, backtest: bool = True
) -> DataFrame:
    """Predict each buyer's probability of going ``horizon_days`` without a purchase.

    A logistic regression is trained on all periods that end by the cutoff. With ``backtest``, the
    cutoff is one horizon before the latest sale and ``churned`` holds the actual outcome.
    Otherwise, the cutoff is the date of the latest sale.
    """
    spend = daily_spend(star)
    cutoff = get_cutoff_date(spend, horizon_days if backtest else 0)
    snapshots = build_buyer_snapshots(spend, cutoff, horizon_days)
    training = snapshots.filter(F.col("as_of") < cutoff)
    buyers = snapshots.filter(F.col("as_of") == cutoff)

    has_churned = F.col("next_days") == 0
    scored = with_probability(buyers, training, has_churned, "churn_probability")
    label_columns = [has_churned.cast("int").alias("churned")] if backtest else []
    return scored.select(
        "customer_id", "days_inactive", *label_columns, "churn_probability"
    )
