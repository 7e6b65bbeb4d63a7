"""Tests that large jobs minimize shuffles, sorts and materialization without changing results."""

import gzip
from contextlib import ExitStack
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from tests import builders
from tests.builders import get_physical_plan, rows, written_plans
from tests.shuffles import count_shuffled_rows
from tillhouse.models import backtest
from tillhouse.operators import joins, key_filter, ranking
from tillhouse.plans.queries import customer_analytics_export
from tillhouse.profiling import associations
from tillhouse.profiling.text import profile_text, value_counts
from tillhouse.session import unsorted_writes
from tillhouse.sources import csv_records
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store
from tillhouse.warehouse.customers import write_versions
from tillhouse.warehouse.facts import write_by_year
from tillhouse.warehouse.preparation import delivered_rows


def test_only_duplicate_staged_rows_are_shuffled(spark_at_scale):
    staged_df = builders.staged(
        spark_at_scale, *[{}] * 200, {"transaction_id": " T7", "price": "3"}
    )
    deduplicated_df = delivered_rows(staged_df)
    assert count_shuffled_rows(deduplicated_df) <= 2
    assert rows(deduplicated_df, "src_seq", "price") == [(n, 10) for n in range(1, 201)]


def test_staged_dates_and_numbers_are_parsed_once(spark):
    staged_df = builders.staged(
        spark, {"price": "$3"}, {"price": "?"}, {"transaction_date": "?"}
    )
    parsed_df = delivered_rows(materialize(staged_df))
    plan = get_physical_plan(parsed_df.select("transaction_date", "quantity", "price"))
    assert plan.count("$3-$1-$2") == 1 and plan.count("[^0-9.-]+") == 2
    assert rows(parsed_df, "src_seq", "price") == [(1, 3), (2, None)]


def test_saturated_key_filter_does_not_change_results(spark_at_scale, monkeypatch):
    monkeypatch.setattr(key_filter, "FILTER_WORDS", 8)
    keyed_df = spark_at_scale.range(1200).withColumn(
        "key", F.nullif(F.col("id") % 1000, F.lit(5))
    )
    deduplicated_df = ranking.drop_duplicates(keyed_df, ["key"], ["id"])
    assert rows(deduplicated_df, "id") == [(n,) for n in range(1000)]


def test_associations_pool_singleton_categories(spark, monkeypatch):
    materialized_dfs = []

    def materialize_and_record(df):
        materialized_dfs.append(materialize(df))
        return materialized_dfs[-1]

    monkeypatch.setattr(associations, "materialize", materialize_and_record)
    sales_df = spark.range(400).selectExpr(
        "string(greatest(id, 3)) AS receipt",
        "string(id % 2) AS till",
        "id % 2 AS amount",
    )
    (actual,) = associations.category_associations(
        sales_df, ["till", "receipt"]
    ).collect()
    assert actual[:3] == ("receipt", "till", pytest.approx(0.99**0.5))
    assert max(df.count() for df in materialized_dfs) <= 4
    (actual,) = associations.correlation_ratios(
        sales_df, ["receipt"], ["amount"]
    ).collect()
    assert actual == ("receipt", "amount", pytest.approx(0.99**0.5), 0)


def test_records_are_numbered_without_shuffling_gapless_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_records, "_BLOCK_LINES", 16)
    monkeypatch.setattr(csv_records, "MAX_RECORD_LINES", 3)
    # The test data intentionally has quoted fields that exceed MAX_RECORD_LINES or never close.
    texts = [f"T{n}" for n in range(400)]
    texts[29], texts[200], texts[203], texts[390] = '"a\n\nb"', '"c', 'd"', '"e'
    (tmp_path / "a.csv").write_text("\n".join(["id", *texts[:100], "", *texts[100:]]))
    (tmp_path / "b.csv").write_text("id\nlast")
    records_df = csv_records.read_records(spark, str(tmp_path), multiline=True)
    numbered_df = csv_records.number_records(
        records_df, ["file_path"], "row_no", "src_seq"
    )
    rows_in_gapped_blocks, num_blocks = 2 * 16, 27
    assert count_shuffled_rows(numbered_df) <= rows_in_gapped_blocks + 2 * num_blocks
    expected = [(n, n, text) for n, text in enumerate(texts, start=1)]
    assert rows(numbered_df, "src_seq", "row_no", "record") == [
        *expected,
        (401, 1, "last"),
    ]


def test_transaction_export_is_gzipped_csv_with_header(spark, odd_dir, tmp_path):
    customer_analytics_export(
        spark, odd_dir, str(tmp_path), table="enriched_compressed"
    )
    files = list((tmp_path / "transactions").glob("*/part-*"))
    assert files and all(
        gzip.decompress(file.read_bytes()).startswith(b"src_seq,") for file in files
    )


def test_anti_join_keeps_unmatched_rows_without_shuffling_them(spark_at_scale):
    excluded_df = spark_at_scale.range(10).select(F.col("id").cast("int"))
    unmatched_df = key_filter.anti_join(spark_at_scale.range(2000), excluded_df, "id")
    assert count_shuffled_rows(unmatched_df) <= 20
    assert rows(unmatched_df) == [(n,) for n in range(10, 2000)]


def test_lookup_just_above_broadcast_threshold_uses_shuffled_hash_join(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "2k")
    joined_df = joins.lookup_join(
        session.range(5000), session.range(1000), "id", "inner"
    )
    assert "ShuffledHashJoin" in get_physical_plan(
        joined_df
    ) and "Sort" not in get_physical_plan(joined_df)
    assert joined_df.count() == 1000


def test_snapshots_repartition_by_customer_before_exploding_periods(spark, monkeypatch):
    monkeypatch.setattr(backtest, "PERIOD_DAYS_PER_TASK", 1000)
    spend_df = spark.range(600).selectExpr(
        "string(id % 3) AS customer_id",
        "date'2020-01-01' + int(id) AS day",
        "1 AS revenue",
    )
    with written_plans() as plans:
        snapshots_df = backtest.build_buyer_snapshots(spend_df, date(2021, 12, 31), 90)
    assert "Exchange" not in plans[-1].partition("Generate")[0]
    assert (
        rows(snapshots_df.filter("as_of = '2021-12-31'"), "purchase_days")
        == [(200,)] * 3
    )


def test_text_profiling_does_not_sort_values(spark):
    columns = ["transaction_id", "price"]
    raw_df = materialize(builders.make_raw_feed(spark, {}, {}, {"price": None}))
    profile_df = profile_text(value_counts(raw_df, columns), columns)
    assert "Sort [" not in get_physical_plan(
        profile_df
    ) and "Expand" not in get_physical_plan(profile_df)
    assert get_physical_plan(profile_df).count("FileScan") == len(columns)
    stats = rows(profile_df, "column_name", "null_count", "distinct_count", "max_value")
    assert stats == [("price", 1, 1, "10"), ("transaction_id", 0, 3, "T3")]


def test_facts_are_partitioned_by_year_with_concurrent_writers(spark, tmp_path):
    config_key = "spark.sql.maxConcurrentOutputFileWriters"
    writer_limits = []

    class SpyStore(Store):
        def write(self, *args, **kwargs):
            writer_limits.append(int(self.spark.conf.get(config_key)))
            return super().write(*args, **kwargs)

    session = spark.newSession()
    years = [*range(1990, 2025)] * 2
    store = SpyStore(session, tmp_path)
    facts_df = builders.facts(
        session, *({"transaction_date": datetime(year, 1, 1)} for year in years)
    )
    files = write_by_year(store, "facts", facts_df.coalesce(1))
    assert writer_limits[0] > 1 and session.conf.get(config_key) == "0"
    assert rows(store.read_files(files), "year") == sorted(zip(years))


def test_write_versions_keeps_concurrent_writers_when_overlapping_write_ends(
    spark, tmp_path
):
    session = spark.newSession()
    other_write = ExitStack()
    writer_limits = []

    class OverlappingWriteStore(Store):
        def write(self, *args, **kwargs):
            other_write.close()
            writer_limits.append(
                int(session.conf.get("spark.sql.maxConcurrentOutputFileWriters"))
            )
            return super().write(*args, **kwargs)

    other_write.enter_context(unsorted_writes(session))
    write_versions(
        OverlappingWriteStore(session, tmp_path),
        builders.make_customer_versions(session, {}),
    )
    assert writer_limits[0] > 1


def test_distinct_rows_shuffles_only_duplicates(spark_at_scale):
    raw_df = builders.make_raw_feed(
        spark_at_scale, *[{}] * 200, {"transaction_id": "T7"}
    )
    distinct_df = ranking.distinct_rows(raw_df)
    assert count_shuffled_rows(distinct_df) <= 2
    assert rows(distinct_df) == rows(raw_df.filter("src_seq <= 200"))
