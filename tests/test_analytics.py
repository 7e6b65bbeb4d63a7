"""Tests for RFM segmentation rules, approximate scores and the retention matrix."""

from collections import Counter
from itertools import product

import pytest
from pyspark.sql import functions as F

from tests.builders import make_raw_feed, rows
from tests.comparison import assert_same_table, run_sql
from tillhouse.analytics import queries, rfm
from tillhouse.cleaning.analysis import clean_feed
from tillhouse.cleaning.queries import clean_transactions
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.store import Store


def test_all_score_combinations_have_a_segment(spark):
    scores_df = create_lookup_table(
        spark, product((1, 2, 3), repeat=3), "r int, f int, m int"
    )
    segment = rfm.assign_segment(F.col("r"), F.col("f"), F.col("m"))
    segments = dict(rows(scores_df, F.concat_ws("", "r", "f", "m"), segment))
    expected_counts = {"Champions": 4, "At Risk": 12, "Newbies": 3, "Sleeping": 8}
    assert Counter(segments.values()) == expected_counts
    assert segments["331"] == "Sleeping"


def test_scores_single_customer(spark):
    scored_df = rfm.segment_customers(
        clean_feed(make_raw_feed(spark, {}, {"customer_id": "c1"}))
    )
    assert rows(scored_df) == [("C1", 1, 2, 20, 3, 1, 1, "311", "Newbies")]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_approximate_score_boundaries_are_near_tertiles(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    approx_pdf = (
        queries.approx_rfm_scores(spark, data_dir).toPandas().set_index("customer_id")
    )
    exact_pdf = (
        run_sql(data_dir, "rfm_segmentation").to_pandas().set_index("customer_id")
    )
    metrics = list(rfm.METRICS)
    assert approx_pdf[metrics].sort_index().equals(exact_pdf[metrics].sort_index())

    tolerance = 0.01 * len(approx_pdf) + 1
    for metric, tertiles in zip(
        metrics, (4 - approx_pdf.r_score, approx_pdf.f_score, approx_pdf.m_score)
    ):
        values = approx_pdf[metric]
        for tertile in (1, 2):
            boundary = values[tertiles <= tertile].max()
            assert ((values <= boundary) == (tertiles <= tertile)).all()
            min_rank = (values < boundary).sum() + 1
            max_rank = (values <= boundary).sum()
            assert (
                min_rank - tolerance
                <= tertile * len(approx_pdf) / 3
                <= max_rank + tolerance
            )


def test_analytics_can_read_persisted_cleaned_table(spark, odd_dir, tmp_path):
    clean_transactions(spark, odd_dir, tmp_path)
    monthly_df = queries.monthly_metrics(spark, tmp_path)
    assert_same_table(monthly_df.toArrow(), run_sql(odd_dir, "monthly_metrics"))


def test_retention_matrix_has_one_column_per_observed_month_index(spark, tmp_path):
    purchases = [("C1", "2023-12-05"), ("C2", "2023-12-31"), ("c1", "2024-02-01")]
    purchases += [("C1", "2024-02-09"), ("C3", "2024-02-02")]
    raw_df = make_raw_feed(
        spark, *({"customer_id": c, "transaction_date": d} for c, d in purchases)
    )
    raw_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    queries.cohort_retention(spark, str(tmp_path), tmp_path / "out")
    matrix_df = Store(spark, tmp_path / "out").read("retention_matrix")
    assert matrix_df.columns == ["cohort_month", "month_0", "month_2"]
    assert rows(matrix_df) == [("2023-12", 1, 0.5), ("2024-02", 1, None)]
