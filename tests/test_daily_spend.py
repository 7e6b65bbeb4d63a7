"""Tests that aggregating by customer and day keeps rows per task bounded as sales grow."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import rows, written_plans
from tillhouse.models.backtest import daily_spend
from tillhouse.operators import partitioning


@pytest.mark.parametrize("session", ["spark", "spark_at_scale"])
def test_rows_per_task_are_bounded_for_skewed_customer(request, monkeypatch, session):
    spark = request.getfixturevalue(session)
    rows_per_task = 100
    monkeypatch.setattr(partitioning, "ROWS_PER_TASK", rows_per_task)
    num_days = 2 * rows_per_task * spark.sparkContext.defaultParallelism
    facts_df = spark.range(2 * num_days).selectExpr(
        "string(id) AS transaction_id",
        "timestamp_ntz'2000-01-01' + make_dt_interval(int(id div 2)) AS transaction_date",
        "id % 2 + 1 AS customer_sk",
        "1L AS product_id",
        "2 AS quantity",
        "5 AS price",
        "'Completed' AS transaction_status",
    )
    single_customer_df = builders.make_customer_versions(
        spark, {"is_current": False}, {"customer_id": "C1"}
    )
    with written_plans() as plans:
        spend_df = daily_spend(builders.make_star(facts_df, single_customer_df))
    assert (
        rows(spend_df, "customer_id", "revenue", "orders") == [("C1", 20, 2)] * num_days
    )
    assert max(Counter(rows(spend_df, F.input_file_name())).values()) <= rows_per_task
    assert "HashAggregate" not in plans[-1].partition("Exchange")[2]
