"""Tests for ingestion, the three cleaning rule sets, and deterministic sampling."""

import logging
import math
from collections import Counter
from decimal import Decimal

import pytest

from tests.builders import make_raw_feed, rows, staged
from tests.comparison import assert_same_table, run_sql
from tillhouse.cleaning import analysis, csv_exports, enrichment, load_files, queries
from tillhouse.operators.ranking import sample_rows
from tillhouse.schemas import LOCATION_COLUMNS, LONG, TEXT, build_schema
from tillhouse.sources.inputs import read_table
from tillhouse.sources.store import Store
from tillhouse.warehouse.preparation import prepare_loads


def test_ingestion_uses_per_file_headers_and_rejects_malformed_lines(spark, tmp_path):
    # Synthetic files, some of which are intentionally malformed.
    files = {
        "a.csv": '\ufeffPrice, Customer Id ,price\r\n"1,5", c1 ,9\r\n\r\nnan,c2,9\r\n1,2\r\n',
        "b+ é.csv": 'customer_id,PRICE\nc3,"2\nc4,3\n',
        "c.csv": '"customer_id\nc5\n',
    }
    (tmp_path / "in").mkdir()
    for name, content in files.items():
        (tmp_path / "in" / name).write_bytes(content.encode())

    raw_df = queries.ingest_csv_exports(
        spark, "unused", tmp_path / "out", str(tmp_path / "in")
    )
    assert rows(raw_df, "file_name", "row_no", "customer_id", "price", "quantity") == [
        ("a.csv", 1, " c1 ", "1,5", None),
        ("a.csv", 2, "c2", None, None),
        ("b+ é.csv", 1, "c4", "3", None),
    ]
    assert rows(Store(spark, tmp_path / "out").read("rejected_lines")) == [
        ("a.csv", "wrong_field_count", "1,2"),
        ("b+ é.csv", "bad_quoting", 'c3,"2'),
        ("c.csv", "malformed_header", "c5"),
    ]
    typed_df = queries.type_transactions(spark, tmp_path / "out")
    assert rows(typed_df, "src_seq", "customer_id") == [
        (1, " c1 "),
        (2, "c2"),
        (3, "c4"),
    ]


def test_line_order_is_preserved_across_chunks_and_file_splits(
    spark, odd_dir, tmp_path
):
    session = spark.newSession()
    export_dir = str(tmp_path / "exports")
    csv_exports.restore_exports(
        read_table(session, odd_dir, "export_lines"), export_dir, 50
    )
    session.conf.set("spark.sql.files.maxPartitionBytes", "200")
    exports = csv_exports.read_exports(session, export_dir)
    expected = run_sql(odd_dir, "ingest_csv_exports")
    assert_same_table(exports.rows.drop("src_seq").toArrow(), expected)
    ordered_rows = rows(exports.rows, "file_name", "row_no", "src_seq")
    assert [src_seq for _, _, src_seq in ordered_rows] == list(
        range(1, expected.num_rows + 1)
    )

    lines = read_table(spark, odd_dir, "export_lines").collect()
    skipped_count = sum(line.line_text == "" for line in lines) + len(
        {line.file_name for line in lines}
    )
    assert exports.rows.count() + exports.rejected.count() + skipped_count == len(lines)


def test_csv_without_sequence_numbers_is_numbered_in_file_order(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "300")
    for name, numbers in {"2.csv": range(301, 501), "1.csv": range(1, 301)}.items():
        (tmp_path / name).write_text("\n".join(["Line No", *map(str, numbers)]))
    schema = build_schema(src_seq=LONG, line_no=TEXT)
    result_df = csv_exports.read_csv_by_name(
        session, str(tmp_path), schema, multiline=False
    )
    assert rows(result_df) == [(n, str(n)) for n in range(1, 501)]
    with pytest.raises(ValueError, match="missing columns: price"):
        csv_exports.read_csv_by_name(session, str(tmp_path), build_schema(price=TEXT))


def test_cleaning_rule_sets_differ_as_documented(spark):
    cases = [
        {"price": "30"},
        {"price": "-20"},
        {"price": None, "quantity": "-2"},
        {"quantity": None, "product_name": "earbuds"},
        {"transaction_date": "2025-02-30", "price": "50"},
        {"transaction_id": "T7", "customer_id": None},
        {"transaction_id": "T7"},
    ]
    columns = ["src_seq", "product_name", "quantity", "price"]
    assert rows(
        analysis.clean_feed(make_raw_feed(spark, *cases)), *columns, "total_amount"
    ) == [
        (1, "Laptop", 1, 30, 30),
        (2, "Laptop", 1, 20, 0),
        (3, "Laptop", 1, 30, 30),
        (4, "Headphones", None, 10, None),
        (5, "Laptop", 1, 50, 50),
    ]
    load_df = load_files.apply_load_file_rules(
        load_files.filter_parseable_dates(make_raw_feed(spark, *cases))
    )
    assert rows(load_df, *columns) == [
        (1, "Laptop", 1, 30),
        (2, "Laptop", 1, 20),
        (3, "Laptop", -2, None),
        (4, "Headphones", None, 10),
        (6, "Laptop", 1, 10),
        (7, "Laptop", 1, 10),
    ]
    assert rows(prepare_loads(staged(spark, *cases)), *columns) == [
        (1, "Laptop", 1, 30),
        (2, "Laptop", 1, 20),
        (3, "Laptop", 1, 20),
        (4, "Other", 1, 10),
        (7, "Laptop", 1, 10),
    ]


def test_cleaning_keeps_rows_when_no_price_is_valid(spark):
    cleaned_df = analysis.clean_feed(make_raw_feed(spark, {"price": "free"}))
    assert rows(cleaned_df, "price", "total_amount", "value_tier") == [
        (None, None, None)
    ]


def test_cleaning_raises_on_missing_column(spark, tmp_path):
    make_raw_feed(spark, {}).drop("price").write.parquet(
        str(tmp_path / "raw_transactions.parquet")
    )
    with pytest.raises(ValueError, match="missing columns: price"):
        queries.clean_transactions(spark, tmp_path)


def test_cleaning_logs_duplicate_count(spark, tmp_path, caplog):
    raw_df = make_raw_feed(spark, {}, {"transaction_id": "T1"}, {"customer_id": None})
    raw_df.write.parquet(str(tmp_path / "raw_transactions.parquet"))
    with caplog.at_level(logging.INFO, "tillhouse"):
        assert queries.clean_transactions(spark, str(tmp_path)).count() == 1
    assert "Dropped 1 duplicate rows" in caplog.text


@pytest.mark.parametrize(
    ("fraction", "initial_rows"), [(0.9, 90), (0.29, 29), (0, 0), (1, 100)]
)
def test_split_is_exact_and_chronological(spark, fraction, initial_rows):
    raw_df = make_raw_feed(
        spark, *({"transaction_date": f"{2100 - n}-01-01"} for n in range(100))
    )
    split_rows = rows(
        load_files.split_by_time(raw_df, fraction), "position", "src_seq", "load_file"
    )
    assert split_rows == [
        (n, 101 - n, "initial" if n <= initial_rows else "delta") for n in range(1, 101)
    ]


def test_refresh_locations_is_idempotent(spark, odd_dir):
    first_run_df = queries.refresh_branch_attributes(spark, odd_dir)
    second_run_df = enrichment.refresh_locations(
        first_run_df, read_table(spark, odd_dir, "branch_directory")
    )
    columns = ["src_seq", *LOCATION_COLUMNS, "listed"]
    assert sorted(second_run_df.columns) == sorted(first_run_df.columns)
    assert rows(second_run_df, *columns) == rows(first_run_df, *columns)
    assert second_run_df.filter("changed").isEmpty()


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_discounts_match_expected_distribution_and_margins_are_exact(
    request, spark, folder
):
    data_dir = request.getfixturevalue(folder)
    margin_rows = queries.discount_margin(spark, data_dir).collect()
    cleaned_by_seq = {
        row["src_seq"]: row
        for row in run_sql(data_dir, "clean_transactions").to_pylist()
    }
    assert sorted(row.src_seq for row in margin_rows) == sorted(cleaned_by_seq)
    for src_seq, amount, discount, margin in margin_rows:
        assert amount == cleaned_by_seq[src_seq]["total_amount"]
        assert margin == (
            None if amount is None else amount * (1 - discount) * Decimal("0.4")
        )

    discount_counts = Counter(
        (cleaned_by_seq[row.src_seq]["product_name"], row.discount)
        for row in margin_rows
    )
    for product, count in Counter(
        row["product_name"] for row in cleaned_by_seq.values()
    ).items():
        for discount, p in analysis.DISCOUNT_PROBABILITIES.items():
            assert (
                abs(discount_counts[product, discount] - count * p)
                <= 5 * math.sqrt(count * p * (1 - p)) + 1
            )


def test_sampling_depends_on_seed_but_not_on_partitioning(spark):
    base_df = spark.range(500).selectExpr("id AS src_seq", "1 AS total_amount")

    def collect_samples(df, seed):
        discounts_df = analysis.with_discount_and_margin(df, seed)
        return rows(discounts_df), rows(sample_rows(df, 50, "src_seq", seed))

    assert collect_samples(base_df, 42) == collect_samples(base_df.repartition(7), 42)
    assert all(
        a != b
        for a, b in zip(collect_samples(base_df, 42), collect_samples(base_df, 43))
    )


def test_sample_has_exact_size_and_uniform_distribution(spark, small_dir):
    raw_rows = rows(read_table(spark, small_dir, "raw_transactions"))
    sample = set(rows(queries.sample_transactions(spark, small_dir)))
    assert len(sample) == 1000 and sample <= set(raw_rows)
    decile_counts = Counter(
        10 * index // len(raw_rows)
        for index, row in enumerate(raw_rows)
        if row in sample
    )
    assert all(50 <= decile_counts[decile] <= 150 for decile in range(10))


def test_sample_returns_all_rows_when_input_is_below_sample_size(spark, odd_dir):
    raw_df = read_table(spark, odd_dir, "raw_transactions")
    assert rows(queries.sample_transactions(spark, odd_dir)) == rows(raw_df)
