"""Tests that streams recover from crashes and that results are independent of batch boundaries."""

import os
from datetime import date, datetime, timedelta

import pytest
from pyspark.errors import SparkRuntimeException, StreamingQueryException

from tests.builders import (
    LOAD_1,
    LOAD_2,
    facts,
    rows,
    make_staged_scores,
    staged,
    make_star,
    make_customer_versions,
)
from tests.comparison import assert_same_table, run_sql
from tillhouse.sources.store import Store
from tillhouse.streaming import alerts, loads, queries, totals


def make_two_customer_star_factory(spark):
    return lambda: make_star(facts(spark), make_customer_versions(spark, {}, {}))


@pytest.mark.parametrize(
    ("job", "cut"),
    [
        (queries.stream_fact_ingest, {"loads_per_run": 9}),
        (queries.stream_customer_versions, {"loads_per_run": 1}),
        (queries.stream_daily_revenue, {"deliveries": 1}),
        (queries.stream_rfm_metrics, {"deliveries": 2}),
        (queries.stream_inactivity_alerts, {"deliveries": 7}),
    ],
)
def test_results_are_independent_of_batch_boundaries(spark, odd_dir, job, cut):
    assert_same_table(
        job(spark, odd_dir, **cut).toArrow(), run_sql(odd_dir, job.__name__)
    )


@pytest.mark.parametrize("committed", [False, True])
def test_delivery_is_processed_exactly_once_after_crash(
    spark, tmp_path, monkeypatch, committed
):
    job = totals.customer_totals(make_two_customer_star_factory(spark))
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "store")
    facts(spark, {}, {}).write.parquet(f"{landing}/first")
    original_commit = Store.commit

    def crash_on_commit(store, tables, **notes):
        if committed:
            original_commit(store, tables, **notes)
        raise OSError("power cut")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", crash_on_commit)
        job.start(spark, landing, root).awaitTermination()

    facts(spark, {"transaction_date": datetime(2019, 1, 1)}).write.parquet(
        f"{landing}/late"
    )
    job.start(spark, landing, root).awaitTermination()
    metrics = totals.read_live_rfm_metrics(Store(spark, root))
    assert rows(metrics) == [("C1", datetime(2023, 1, 15), 1, 3, 30)]


def test_delivery_is_processed_regardless_of_file_age(spark, tmp_path):
    job = totals.customer_totals(make_two_customer_star_factory(spark))
    landing = tmp_path / "landing"
    root = str(tmp_path / "store")
    for name, age_in_days in {"fresh": 0, "mislaid": 400}.items():
        facts(spark, {}).write.parquet(str(landing / name))
        mtime = (datetime.now() - timedelta(days=age_in_days)).timestamp()
        for path in (landing / name).iterdir():
            os.utime(path, (mtime, mtime))
        job.start(spark, str(landing), root).awaitTermination()
    assert rows(totals.CUSTOMER_TOTALS.read(Store(spark, root)), "frequency") == [(2,)]


def test_running_stream_processes_new_deliveries(spark, tmp_path):
    landing = tmp_path / "landing"
    root = str(tmp_path / "store")
    landing.mkdir()
    job = totals.revenue_board(make_two_customer_star_factory(spark))
    stream = job.start(spark, str(landing), root, every="100 milliseconds")
    try:
        for number in (1, 2):
            facts(spark, {}).write.parquet(str(landing / "_arriving"))
            (landing / "_arriving").rename(landing / f"delivery{number}")
            stream.processAllAvailable()
            revenue_df = totals.REVENUE_BOARD.read(Store(spark, root))
            assert rows(revenue_df, "branch", "completed") == [("North", number)]
    finally:
        stream.stop()


def test_running_job_picks_up_new_customers(spark, tmp_path):
    customers = [{}]
    job = totals.customer_totals(
        lambda: make_star(facts(spark), make_customer_versions(spark, *customers))
    )
    job.apply_batch(tmp_path, facts(spark, {"customer_sk": 1}), 0)
    customers.append({})
    job.apply_batch(tmp_path, facts(spark, {"customer_sk": 2}), 1)
    totals_df = totals.CUSTOMER_TOTALS.read(Store(spark, tmp_path))
    assert rows(totals_df, "customer_id", "frequency") == [("C1", 1), ("C2", 1)]


def test_compaction_limits_folder_count_and_preserves_totals(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tillhouse.sources.store.COMPACT_AFTER_WRITES", 2)
    job = totals.customer_totals(make_two_customer_star_factory(spark))
    for batch_id in range(5):
        job.apply_batch(tmp_path, facts(spark, {}), batch_id)
    store = Store(spark, tmp_path)
    assert len(store.tables[totals.CUSTOMER_TOTALS.name].folders) <= 2
    assert rows(totals.CUSTOMER_TOTALS.read(store), "frequency", "monetary") == [
        (5, 50)
    ]
    with pytest.raises(RuntimeError, match="older than its tables"):
        job.apply_batch(tmp_path, facts(spark, {}), 0)


def test_invalid_rows_are_quarantined_with_reason(spark, tmp_path):
    invalid_rows = [
        {"transaction_id": " "},
        {"customer_id": ""},
        {"transaction_date": "?"},
    ]
    loads.build_fact_ingest_job().apply_batch(
        tmp_path, staged(spark, {}, *invalid_rows), 0
    )
    store = Store(spark, tmp_path)
    assert rows(loads.INGESTED_FACTS.read(store), "src_seq") == [(1,)]
    quarantined = rows(loads.QUARANTINE.read(store), "src_seq", "defect")
    assert quarantined == [(2, "no_id"), (3, "no_customer"), (4, "no_date")]


def test_out_of_order_score_load_is_rejected(spark, tmp_path):
    job = loads.tier_history()
    job.apply_batch(tmp_path, make_staged_scores(spark, {}, load=LOAD_2), 0)
    with pytest.raises(SparkRuntimeException, match="no newer than a version"):
        job.apply_batch(
            tmp_path, make_staged_scores(spark, {"value_tier": "High"}, load=LOAD_1), 1
        )
    history = loads.TIER_HISTORY.read(Store(spark, tmp_path))
    assert rows(history, "value_tier", "is_current") == [("Low", True)]


def test_alert_opens_after_inactivity_and_closes_on_next_purchase(spark, tmp_path):
    job = alerts.build_inactivity_alerts_job(make_two_customer_star_factory(spark))

    def process_sale(batch_id, customer_sk, day):
        event_time = datetime(2023, 1, 1) + timedelta(days=day)
        sale = facts(
            spark, {"customer_sk": customer_sk, "transaction_date": event_time}
        )
        job.apply_batch(tmp_path, sale, batch_id)
        return rows(alerts.ALERTS.read(Store(spark, tmp_path)))

    expected_alert = ("C1", date(2023, 1, 1), date(2023, 4, 2))
    assert process_sale(0, customer_sk=1, day=0) == []
    assert process_sale(1, customer_sk=2, day=90) == []
    assert process_sale(2, customer_sk=2, day=91) == [(*expected_alert, None)]
    assert process_sale(3, customer_sk=1, day=91) == [
        (*expected_alert, date(2023, 4, 2))
    ]
    with pytest.raises(ValueError, match="arrived after"):
        process_sale(4, customer_sk=1, day=45)


def test_replay_into_existing_store_is_rejected(spark, odd_dir, tmp_path):
    Store(spark, tmp_path).commit({})
    with pytest.raises(ValueError, match="count rows twice"):
        queries.stream_daily_revenue(spark, odd_dir, tmp_path)
