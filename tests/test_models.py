"""Tests that models beat simple baselines on held-out sales without data leakage."""

from collections import Counter
from datetime import datetime, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.builders import facts, rows, make_star, make_customer_versions
from tests.comparison import run_sql
from tests.shopper_tables import write_shopper_tables
from tillhouse.analytics.rfm import METRICS
from tillhouse.functions.labels import SEGMENTS
from tillhouse.models import queries
from tillhouse.models.churn import predict_churn
from tillhouse.models.clusters import FEATURE_COLUMNS, cluster_customers
from tillhouse.models.recommendation import recommend_products
from tillhouse.models.revenue import forecast_revenue
from tillhouse.models.spend import predict_spend
from tillhouse.operators.columns import override_where
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.warehouse.star import Star

# Each entry is (model, holdout days, key columns, prediction column).
BACKTESTS = [
    (predict_churn, 90, ["customer_id"], "churn_probability"),
    (predict_spend, 365, ["customer_id"], "predicted_revenue"),
    (forecast_revenue, 91, ["product_name", "day"], "forecast_revenue"),
    (recommend_products, 90, ["customer_id", "recommended_product"], "probability"),
]


@pytest.fixture(scope="module", params=["given_tables", "made_up_shoppers"])
def sales_dir(request, medium_dir, tmp_path_factory):
    if request.param == "given_tables":
        return medium_dir
    return write_shopper_tables(tmp_path_factory.mktemp("shoppers"))


def split_sales(data_dir, holdout_days):
    """Split sales into training and holdout sets, adding ``age`` in days as of the cutoff."""
    sales = run_sql(data_dir, "sales").to_pandas().astype({"amount": float})
    days = pd.to_datetime(sales.day)
    sales["age"] = (days.max() - days).dt.days - holdout_days
    return sales[sales.age >= 0], sales[sales.age < 0]


def collect_by_customer(df):
    return df.toPandas().set_index("customer_id").sort_index()


def roc_auc(scores, labels):
    positives = labels.sum()
    negatives = (1 - labels).sum()
    return (scores.rank()[labels == 1].mean() - (positives + 1) / 2) / negatives


def root_mean_square(errors):
    return np.sqrt((errors**2).mean())


def test_churn_model_beats_baselines_on_auc_and_brier_score(spark, sales_dir):
    train, holdout = split_sales(sales_dir, 90)
    result = collect_by_customer(queries.churn_prediction(spark, sales_dir))
    assert (
        result.days_inactive.to_dict()
        == train.groupby("customer_id").age.min().to_dict()
    )
    assert (result.churned == ~result.index.isin(holdout.customer_id)).all()

    probability = result.churn_probability
    churned = result.churned
    assert probability.between(0, 1).all()
    assert roc_auc(probability, churned) > roc_auc(result.days_inactive, churned)
    assert ((probability - churned) ** 2).mean() < churned.var(ddof=0)


def test_spend_forecast_beats_last_years_spend(spark, sales_dir):
    train, holdout = split_sales(sales_dir, 365)
    result = collect_by_customer(
        queries.customer_spend_forecast(spark, sales_dir)
    ).astype(float)
    assert set(result.index) == set(train.customer_id)
    for name, sales in {
        "prior_revenue": train[train.age < 365],
        "actual_revenue": holdout,
    }.items():
        expected_spend = (
            sales.groupby("customer_id")
            .amount.sum()
            .reindex(result.index, fill_value=0)
        )
        assert np.allclose(result[name], expected_spend)

    log_spend = np.log1p(result)
    rmsle = root_mean_square(log_spend.predicted_revenue - log_spend.actual_revenue)
    assert rmsle <= 0.9 * root_mean_square(
        log_spend.prior_revenue - log_spend.actual_revenue
    )


def test_revenue_forecast_beats_last_weeks_mean(spark, sales_dir):
    train, holdout = split_sales(sales_dir, 91)
    result = queries.revenue_forecast(spark, sales_dir).toPandas()
    assert Counter(result.product_name) == dict.fromkeys(train.product_name, 91)
    last_week_mean = train[train.age < 7].groupby("product_name").amount.sum() / 7
    assert np.allclose(result.baseline_revenue, result.product_name.map(last_week_mean))

    result = result.set_index(["product_name", "day"]).astype(float)
    actual = holdout.groupby(["product_name", "day"]).amount.sum()
    assert np.allclose(
        result.actual_revenue, actual.reindex(result.index, fill_value=0)
    )
    rmse = root_mean_square(result.forecast_revenue - result.actual_revenue)
    assert rmse < root_mean_square(result.baseline_revenue - result.actual_revenue)


def load_recent_star(spark, data_dir, days):
    star = Star.from_folder(spark, data_dir)
    (latest_date,) = star.facts.agg(F.max("transaction_date").cast("date")).first()
    return star.with_facts(
        star.facts.where(F.datediff(F.lit(latest_date), "transaction_date") < days)
    )


def test_churn_model_beats_baseline_on_short_history(spark, medium_dir):
    result = collect_by_customer(
        predict_churn(load_recent_star(spark, medium_dir, 170))
    )
    assert (
        (result.churn_probability - result.churned) ** 2
    ).mean() < result.churned.var(ddof=0)


def test_spend_forecast_beats_baseline_on_short_history(spark, medium_dir):
    log_spend = np.log1p(
        collect_by_customer(
            predict_spend(load_recent_star(spark, medium_dir, 699))
        ).astype(float)
    )
    rmsle = root_mean_square(log_spend.predicted_revenue - log_spend.actual_revenue)
    assert rmsle <= 0.9 * root_mean_square(
        log_spend.prior_revenue - log_spend.actual_revenue
    )


def test_revenue_forecast_learns_trend_from_short_history(spark):
    trending_sales = (
        {
            "transaction_date": datetime(2023, 1, 1) + timedelta(days=day),
            "price": Decimal(50 + day),
        }
        for day in range(240)
    )
    result = forecast_revenue(
        make_star(facts(spark, *trending_sales), make_customer_versions(spark, {}))
    )
    for _, actual, forecast in rows(
        result, "day", "actual_revenue", "forecast_revenue"
    ):
        assert forecast == pytest.approx(float(actual), rel=0.2)


def test_recommendations_beat_most_popular_product_baseline(spark, sales_dir):
    train, holdout = split_sales(sales_dir, 90)
    result = collect_by_customer(queries.next_product_recommendation(spark, sales_dir))
    assert list(result.index) == sorted(set(train.customer_id))
    assert result.probability.between(0, 1).all()

    repeat_buyers = result.dropna(subset="next_product")
    repeat_sales = holdout[holdout.customer_id.isin(result.index)]
    sales_by_customer = repeat_sales.sort_values(
        ["transaction_date", "transaction_id"]
    ).groupby("customer_id")
    assert (
        repeat_buyers.next_product.to_dict()
        == sales_by_customer.product_name.first().to_dict()
    )
    hits = (repeat_buyers.recommended_product == repeat_buyers.next_product).sum()
    assert hits > repeat_buyers.next_product.value_counts().max()


@pytest.mark.parametrize(("model", "held_out", "key", "prediction"), BACKTESTS)
def test_holdout_sales_do_not_leak_into_predictions(
    spark, odd_dir, model, held_out, key, prediction
):
    original = Star.from_folder(spark, odd_dir)
    holdout_end = max(run_sql(odd_dir, "sales")["day"].to_pylist())
    holdout_start = holdout_end - timedelta(days=held_out - 1)
    overrides = {"customer_sk": 2**40, "product_id": 1, "price": 7}
    is_held_out = (
        F.col("transaction_date").cast("date").between(holdout_start, holdout_end)
    )
    altered = original.with_facts(
        override_where(original.facts, is_held_out, overrides)
    )

    before, after = (
        {row[:-1]: row[-1] for row in rows(model(star), *key, prediction)}
        for star in (original, altered)
    )
    assert before and all(value >= 0 for value in before.values())
    assert after == pytest.approx(before, rel=1e-5)


@pytest.mark.parametrize(("model", "held_out", "key", "prediction"), BACKTESTS)
def test_model_predicts_from_single_sale(spark, model, held_out, key, prediction):
    single_sale_star = make_star(
        facts(spark, {"transaction_date": datetime(2023, 5, 1)}),
        make_customer_versions(spark, {}),
    )
    assert model(single_sale_star).isEmpty()
    predictions = [
        value for (value,) in rows(model(single_sale_star, backtest=False), prediction)
    ]
    assert predictions and all(value >= 0 for value in predictions)


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_cluster_inertia_does_not_exceed_segment_inertia(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    result = collect_by_customer(queries.rfm_clusters(spark, data_dir))
    expected = (
        run_sql(data_dir, "rfm_segmentation")
        .to_pandas()
        .set_index("customer_id")
        .sort_index()
    )
    log_metrics = np.log1p(expected[list(METRICS)].astype(float))
    assert result.segment.equals(expected.segment)
    assert np.allclose(
        result[FEATURE_COLUMNS],
        (log_metrics - log_metrics.mean()) / log_metrics.std(ddof=0),
    )

    centroids = result.groupby("cluster")[FEATURE_COLUMNS].mean()
    distances = np.linalg.norm(
        result[FEATURE_COLUMNS].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert np.allclose(
        result.distance, distances[np.arange(len(result)), result.cluster]
    )
    assert (distances.argmin(axis=1) == result.cluster).mean() >= 0.95
    segment_residuals = result[FEATURE_COLUMNS] - result.groupby("segment")[
        FEATURE_COLUMNS
    ].transform("mean")
    assert (result.distance**2).sum() <= (segment_residuals**2).to_numpy().sum()


def test_fewer_distinct_points_than_k_get_one_cluster_each(spark):
    points = [(1, 1, 5), (1, 1, 5), (1, 9, 5)]
    metrics = create_lookup_table(
        spark, points, "recency int, frequency int, monetary int"
    )
    clustered = rows(cluster_customers(metrics), "z_recency", "cluster", "distance")
    assert clustered == [(0, 0, 0), (0, 0, 0), (0, 1, 0)]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_segment_projection_matches_transition_matrix_powers(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    scores = (
        run_sql(data_dir, "type_rfm_snapshots").to_pandas().sort_values("loaded_at")
    )
    transition_counts = np.zeros((4, 4))
    initial_counts = np.zeros(4)
    for _, segments in (
        scores[scores.segment.isin(SEGMENTS)].groupby("customer_id").segment
    ):
        states = [SEGMENTS.index(segment) for segment in segments]
        np.add.at(transition_counts, (states[:-1], states[1:]), 1)
        initial_counts[states[-1]] += 1
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    expected = {
        (step, segment): customers
        for step in range(13)
        for segment, customers in zip(
            SEGMENTS, initial_counts @ np.linalg.matrix_power(transition_matrix, step)
        )
    }
    projected = rows(queries.segment_projection(spark, data_dir))
    assert {row[:2]: row[2] for row in projected} == pytest.approx(expected)
