"""Backtesting helpers: time-based holdouts and training on point-in-time buyer snapshots."""

import logging
from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column
from tillhouse.functions.numbers import total
from tillhouse.reporting.measures import sales_per_buyer
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

log = logging.getLogger(__name__)

YEAR_DAYS = 365
# Days between training period starts, capped at the period length.
PERIOD_STEP_DAYS = 90
# Half-lives, in days, of the exponentially decayed purchase count features.
HALF_LIVES = (30, 120, 480)
# Approximate maximum number of (purchase day, period) rows aggregated per task.
PERIOD_DAYS_PER_TASK = 2_000_000


def daily_spend(star: Star) -> DataFrame:
    """Compute and materialize each buyer's revenue per purchase day."""
    return materialize(sales_per_buyer(star, "day"))


def get_cutoff_date(sales: DataFrame, holdout_days: int) -> date:
    """Return the last date available for training: ``holdout_days`` before the latest ``day``."""
    (latest_day,) = sales.agg(F.max("day")).first()
    return (latest_day or date.today()) - timedelta(days=holdout_days)


def clamped_log1p(value: ColumnOrName) -> Column:
    """Return ln(1 + value), clamping negative inputs to 0."""
    return F.log1p(F.greatest(as_column(value).cast("double"), F.lit(0.0)))


def training_periods(history_days: int, horizon_days: int) -> list[tuple[int, int]]:
    """Return the training periods as (days from period start to the cutoff, length in days).

    The periods span the whole history and all end by the cutoff. If the history is shorter than
    two horizons, shorter periods of two lengths are used, so that a model can learn how the
    outcome scales with period length.
    """
    max_length = min(horizon_days, (history_days + 1) // 2)
    if max_length < 1:
        return []
    lengths = (
        {max_length}
        if max_length == horizon_days
        else {max_length, (max_length + 1) // 2}
    )
    return [
        (offset_days, length)
        for length in sorted(lengths)
        for offset_days in range(
            length, history_days + 1, min(PERIOD_STEP_DAYS, length)
        )
    ]


def build_buyer_snapshots(
    spend: DataFrame, cutoff: date, horizon_days: int
) -> DataFrame:
    """Snapshot each existing buyer ``as_of`` the cutoff and the start of each training period.

    ``spend`` is the output of ``daily_spend``. The labels ``next_days`` and ``next_revenue`` cover
    the ``horizon`` days after ``as_of``; ``features`` and all other columns use only sales up to it.
    """
    (first_day,) = spend.agg(F.min("day")).first()
    history_days = (cutoff - (first_day or cutoff)).days
    periods = [(0, horizon_days), *training_periods(history_days, horizon_days)]
    period_structs = (
        F.struct(
            F.lit(cutoff - timedelta(days=offset_days)).alias("as_of"),
            F.lit(length).alias("horizon"),
        )
        for offset_days, length in periods
    )
    # Repartition by buyer (at most one row per day each) before exploding by period. Otherwise
    # every task would hold partial aggregates for nearly every buyer and period.
    min_partitions = spend.count() * len(periods) // PERIOD_DAYS_PER_TASK + 1
    if min_partitions > 1:
        num_partitions = max(
            min_partitions, spend.sparkSession.sparkContext.defaultParallelism
        )
        spend = spend.repartition(num_partitions, "customer_id")
    age_days = F.datediff("as_of", "day")
    is_past, is_future = age_days >= 0, age_days < 0
    revenue = F.col("revenue")
    decayed_counts = {
        f"faded_{half_life}": F.sum(F.when(is_past, F.pow(0.5, age_days / half_life)))
        for half_life in HALF_LIVES
    }
    snapshots = (
        spend.select("*", F.inline(F.array(*period_structs)))
        .filter(age_days >= -F.col("horizon"))
        .groupBy("customer_id", "as_of", "horizon")
        .agg(
            F.min(F.when(is_past, age_days)).alias("days_inactive"),
            F.max(age_days).alias("tenure"),
            F.count_if(is_past).alias("purchase_days"),
            total(F.when(is_past, revenue)).alias("past_revenue"),
            total(F.when(is_past & (age_days < YEAR_DAYS), revenue)).alias(
                "year_revenue"
            ),
            *(count.alias(name) for name, count in decayed_counts.items()),
            F.count_if(is_future).alias("next_days"),
            total(F.when(is_future, revenue)).alias("next_revenue"),
        )
        .filter(F.col("purchase_days") > 0)
    )

    purchase_rate = F.col("purchase_days") / (F.col("tenure") + HALF_LIVES[0])
    raw_features = [
        *[
            "horizon",
            "days_inactive",
            "tenure",
            "purchase_days",
            "year_revenue",
            *decayed_counts,
        ],
        F.col("past_revenue").cast("double") / F.col("purchase_days"),
        purchase_rate * YEAR_DAYS,
        purchase_rate * F.col("days_inactive"),
    ]
    features = {
        f"_feature_{index}": clamped_log1p(feature)
        for index, feature in enumerate(raw_features)
    }
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    return assembler.transform(materialize(snapshots).withColumns(features)).drop(
        *features
    )


def with_probability(
    buyers: DataFrame, training: DataFrame, event: Column, name: str
) -> DataFrame:
    """Add the probability of ``event``, using logistic regression trained on earlier snapshots.

    If the training data does not contain both classes, no model can be fitted: log a warning and
    assign every buyer the Laplace-smoothed event rate.
    """
    row_count, event_count = training.agg(F.count("*"), F.count_if(event)).first()
    if event_count in (0, row_count):
        log.warning(
            "%s is a constant: the sales up to the cutoff do not show both outcomes",
            name,
        )
        return buyers.withColumn(name, F.lit((event_count + 1) / (row_count + 2)))
    regression = GeneralizedLinearRegression(
        family="binomial", predictionCol=name, regParam=0.01, tol=0.01
    )
    return regression.fit(training.withColumn("label", event.cast("int"))).transform(
        buyers
    )
