"""Tests that files load intact into staging and core, with invalid rows quarantined and counted."""

import pytest

from tests.builders import (
    LOAD_1,
    facts,
    make_raw_feed,
    rows,
    make_staged_scores,
    staged,
    make_star,
    make_customer_versions,
    write_star,
    write_tables,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.queries import enforce_load_constraints, stage_by_column_list
from tillhouse.sources.csv_records import read_records
from tillhouse.sources.inputs import read_table
from tillhouse.sources.store import Store
from tillhouse.warehouse.layers import Warehouse
from tillhouse.warehouse.staging import stage_deliveries


def test_staging_splits_file_across_partitions_and_rejects_malformed_lines(
    spark, tmp_path
):
    # The truncated line and the overlong line are synthetic.
    lines = ["Id,Note,Price", *(f"T{n},x,{n}" for n in range(1, 301))]
    lines[100], lines[200] = "T100,x", f"T200,x,{'9' * 51}"
    delivery = tmp_path / "landing" / "delivery=2025-01-01T02_00_00"
    delivery.mkdir(parents=True)
    (delivery / "load.csv").write_text("\n".join(lines))
    session = spark.newSession()
    landing = str(delivery.parent)
    session.conf.set("spark.sql.files.maxPartitionBytes", "1k")
    assert read_records(session, landing, False).rdd.getNumPartitions() > 1

    store = Store(session, tmp_path / "stage")
    columns = ["transaction_id", "note", "price"]
    store.commit(stage_deliveries(store, "stage_transactions", landing, columns))
    staged_rows = rows(
        store.read("stage_transactions"),
        "row_no",
        "transaction_id",
        "price",
        "loaded_at",
    )
    assert staged_rows == [
        (n, f"T{n}", str(n), LOAD_1) for n in range(1, 301) if n not in (100, 200)
    ]
    rejected_rows = rows(store.read("stage_transactions_rejected"), "row_no", "record")
    assert rejected_rows == [(100, lines[100]), (200, lines[200])]


def test_staging_by_column_list_preserves_special_characters(spark, odd_dir, tmp_path):
    customer_ids = ["a,b", 'say "hi"', "two\nlines", "Zoë"]
    sales = (
        {"customer_id": customer_id, "price": "0.5"} for customer_id in customer_ids
    )
    directory = read_table(spark, odd_dir, "branch_directory")
    data_dir = write_tables(
        tmp_path,
        raw_transactions=make_raw_feed(spark, *sales),
        branch_directory=directory,
    )
    staged_df = stage_by_column_list(spark, data_dir)
    assert rows(
        staged_df,
        "transaction_id",
        "load_file",
        "row_no",
        "customer_id",
        "price",
        "lat",
    ) == [
        ("T1", "initial", 1, customer_ids[0], "0.50", None),
        ("T2", "initial", 2, customer_ids[1], "0.50", None),
        ("T3", "initial", 3, customer_ids[2], "0.50", None),
        ("T4", "delta", 1, customer_ids[3], "0.50", None),
    ]


def test_overlong_rows_are_quarantined_by_default_and_fail_strict_load(spark, tmp_path):
    overlong = {"customer_id": "C" * 300}
    data_dir = write_star(
        tmp_path / "tables",
        make_star(facts(spark), make_customer_versions(spark, {})),
        stage_transactions=staged(
            spark, overlong, {"transaction_id": "T1", "price": "7"}
        ),
        stage_rfm=make_staged_scores(spark, overlong, {"value_tier": "High"}),
    )
    count_columns = (
        "quarantined_transactions",
        "quarantined_scores",
        "versions_added",
        "versions_closed",
    )
    report = enforce_load_constraints(spark, data_dir)
    assert rows(report, *count_columns, "facts_added", "revenue_added") == [
        (1, 1, 1, 1, 1, 7)
    ]

    with pytest.raises(ConstraintError, match="too_long"):
        enforce_load_constraints(spark, data_dir, str(tmp_path / "strict"), strict=True)
    assert Warehouse(spark, tmp_path / "strict").core().facts.isEmpty()
