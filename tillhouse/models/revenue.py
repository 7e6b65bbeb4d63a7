"""Daily revenue forecasts per product for the coming quarter.

A forecast is the product's recent level times a factor for trend and month and weekday seasonality.
The factor is fitted on all products combined, because a single product's daily series is too noisy.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import day_sequence
from tillhouse.functions.numbers import safe_divide
from tillhouse.models.backtest import YEAR_DAYS, get_cutoff_date
from tillhouse.operators.summaries import total_within
from tillhouse.reporting.measures import get_measures, get_sales_with_attributes
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.star import Star

QUARTER_DAYS = 91
BASELINE_DAYS = 7

# Prior effect sizes, in units of daily noise. They scale ridge shrinkage towards zero, so a short
# history fits only the effects it can support and a long one is barely regularized.
_MONTH_EFFECT = 0.3
_YEARLY_TREND = 2.0


def forecast_revenue(
    star: Star, horizon_days: int = QUARTER_DAYS, backtest: bool = True
) -> DataFrame:
    """Forecast daily revenue per product after the cutoff, with the prior week's mean as a baseline.

    With ``backtest``, the cutoff is one horizon before the latest sale and ``actual_revenue`` holds
    the observed revenue. Otherwise, the cutoff is the date of the latest sale.
    """
    grain = ["product_name", "day"]
    sales = materialize(
        get_sales_with_attributes(star, *grain)
        .groupBy(*grain)
        .agg(*get_measures("revenue"))
    )
    cutoff = get_cutoff_date(sales, horizon_days if backtest else 0)
    is_past = F.col("day") <= cutoff

    all_days = day_sequence(F.min("day"), F.lit(cutoff + timedelta(days=horizon_days)))
    products = (
        sales.filter(is_past).groupBy("product_name").agg(all_days.alias("all_days"))
    )
    date_spine = products.select("product_name", F.explode("all_days").alias("day"))
    daily_revenue = _with_expected_revenue(
        materialize(date_spine.join(sales, grain, "left").fillna(0)), cutoff
    )

    def sum_recent(column: str, window_days: int) -> Column:
        in_window = is_past & (F.datediff(F.lit(cutoff), "day") < window_days)
        return total_within(F.when(in_window, F.col(column)), "product_name")

    level = safe_divide(
        sum_recent("revenue", YEAR_DAYS), sum_recent("shape", YEAR_DAYS)
    )
    forecast = daily_revenue.select(
        *grain,
        *([F.col("revenue").alias("actual_revenue")] if backtest else []),
        safe_divide(sum_recent("revenue", BASELINE_DAYS), F.lit(BASELINE_DAYS)).alias(
            "baseline_revenue"
        ),
        F.greatest(level * F.col("shape"), F.lit(0.0)).alias("forecast_revenue"),
    )
    return forecast.filter(~is_past)


def _with_expected_revenue(daily_revenue: DataFrame, cutoff: date) -> DataFrame:
    """Add expected company-wide daily revenue as ``shape``, fitted on data up to the cutoff."""
    history = (
        daily_revenue.filter(F.col("day") <= cutoff)
        .groupBy("day")
        .agg(F.sum("revenue").cast("double").alias("label"))
    )
    history_days, stddev = history.agg(F.count("*"), F.stddev_pop("label")).first()
    if not stddev:
        return daily_revenue.withColumn("shape", F.lit(1.0))

    terms = [(F.weekday("day") == weekday).cast("double") for weekday in range(1, 7)]
    terms += [
        (F.month("day") == month).cast("double") * _MONTH_EFFECT
        for month in range(1, 13)
    ]
    terms.append(F.datediff("day", F.lit(cutoff)) / YEAR_DAYS * _YEARLY_TREND)
    features = {f"_term_{index}": term for index, term in enumerate(terms)}
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    regression = LinearRegression(
        predictionCol="shape",
        regParam=stddev / history_days,
        standardization=False,
        solver="normal",
    )
    model = regression.fit(assembler.transform(history.withColumns(features)))
    predictions = model.transform(
        assembler.transform(daily_revenue.withColumns(features))
    )
    return predictions.select(
        *daily_revenue.columns, F.greatest("shape", F.lit(0.0)).alias("shape")
    )
