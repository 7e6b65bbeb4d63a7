"""Tests for individual warehouse steps: staging, dimension merges, history repair and publishing."""

from collections import Counter, defaultdict

import pytest

from tests.builders import (
    LOAD_2,
    facts,
    rows,
    make_staged_scores,
    staged,
    make_star,
    make_customer_versions,
)
from tests.comparison import run_sql
from tillhouse.operators.constraints import ConstraintError
from tillhouse.schemas import (
    CUSTOMER_PLACE_COLUMNS,
    DIM_CUSTOMER,
    DIM_PRODUCT,
    SCORE_TYPES,
)
from tillhouse.sources.inputs import read_table
from tillhouse.sources.store import Store
from tillhouse.warehouse import customers, dimensions, history, queries, staging
from tillhouse.warehouse.loading import filter_by_loads, list_staged_loads
from tillhouse.warehouse.preparation import prepare_loads, parse_scores


def test_restaging_overwrites_only_matching_delivery(spark, tmp_path):
    store = Store(spark, tmp_path / "stage")

    def write_and_stage(name, df):
        staging.write_deliveries(df, str(tmp_path / name))
        store.commit(
            staging.stage_deliveries(store, "stage_transactions", str(tmp_path / name))
        )

    unchanged_df = staged(spark, {"product_name": ' 27", é\\'})
    write_and_stage(
        "first", unchanged_df.union(staged(spark, {}, {"price": "9" * 51}, load=LOAD_2))
    )
    rejected_df = store.read("stage_transactions_rejected")
    assert rows(rejected_df, "src_seq", "violations.column_name") == [(2, ["price"])]

    corrected_df = staged(spark, {"price": "9"}, load=LOAD_2)
    write_and_stage("second", corrected_df)
    staged_df = store.read("stage_transactions")
    assert rows(staged_df.drop("delivery", "row_no")) == rows(
        unchanged_df.union(corrected_df)
    )
    assert [row.row_no for row in staged_df.collect()] == [1, 1]
    assert store.read("stage_transactions_rejected").isEmpty()


def test_strict_mode_raises_on_unparseable_but_not_missing_values(spark):
    with pytest.raises(ConstraintError, match="bad_date in transaction_date of row 2"):
        prepare_loads(
            staged(spark, {}, {"transaction_date": "2025-02-30"}), strict=True
        )
    with pytest.raises(ConstraintError, match="bad_number in recency of row 1"):
        parse_scores(make_staged_scores(spark, {"recency": "3.5"}), strict=True)
    missing_values_df = staged(spark, {"price": None}, {"transaction_date": " "})
    assert rows(prepare_loads(missing_values_df, strict=True), "src_seq", "price") == [
        (1, 0)
    ]


def reference_customer_merge(existing_versions, score_rows, transactions):
    """Compute the expected SCD Type 2 customer dimension by applying one score row at a time."""
    histories = defaultdict(list)
    for version in sorted(
        existing_versions, key=lambda version: version["customer_sk"]
    ):
        histories[version["customer_id"]].append(version)
    sorted_transactions = sorted(
        transactions, key=lambda row: (row["transaction_date"], row["transaction_id"])
    )
    latest_transactions = {
        (row["loaded_at"], row["customer_id"]): row for row in sorted_transactions
    }

    for score in sorted(score_rows, key=lambda score: score["loaded_at"]):
        loaded_at, customer_id = score["loaded_at"], score["customer_id"]
        current = [
            version for version in histories[customer_id] if version["is_current"]
        ]
        if current and current[-1]["value_tier"] == score["value_tier"]:
            continue
        for version in current:
            version.update(valid_to=loaded_at, is_current=False)
        location = latest_transactions.get((loaded_at, customer_id)) or (
            current[-1] if current else {}
        )
        histories[customer_id].append(
            {name: score[name] for name in ("customer_id", *SCORE_TYPES)}
            | {name: location.get(name) for name in CUSTOMER_PLACE_COLUMNS}
            | {"valid_from": loaded_at, "valid_to": None, "is_current": True}
        )
    return [
        version
        for customer_versions in histories.values()
        for version in customer_versions
    ]


def test_bulk_scd2_merge_matches_sequential_merge(spark, odd_dir):
    expected = reference_customer_merge(
        read_table(spark, odd_dir, "dim_customer").toArrow().to_pylist(),
        run_sql(odd_dir, "type_rfm_snapshots").to_pylist(),
        run_sql(odd_dir, "prepare_facts").to_pylist(),
    )
    merged = queries.scd2_dim_customer(spark, odd_dir).drop("customer_sk")
    assert Counter(rows(merged)) == Counter(
        tuple(version[name] for name in merged.columns) for version in expected
    )


def test_dimension_merges_are_idempotent_for_last_load(spark, odd_dir):
    def read_last_load(table_name):
        staged_df = read_table(spark, odd_dir, table_name)
        return filter_by_loads(staged_df, list_staged_loads(staged_df)[-1:])

    prepared = prepare_loads(read_last_load("stage_transactions"))
    products = queries.upsert_dim_product(spark, odd_dir).select(*DIM_PRODUCT.names)
    assert rows(
        dimensions.upsert_products(products, prepared), *products.columns
    ) == rows(products)
    branches = queries.insert_dim_branch(spark, odd_dir).drop("inserted_at")
    assert rows(
        dimensions.insert_branches(branches, prepared), *branches.columns
    ) == rows(branches)
    merged_once = queries.scd2_dim_customer(spark, odd_dir)
    merged_twice = customers.merge_versions(
        merged_once, parse_scores(read_last_load("stage_rfm")), prepared
    )
    assert rows(merged_twice, *DIM_CUSTOMER.names) == rows(merged_once)


@pytest.mark.parametrize(
    ("tracked", "size"), [(["value_tier"], 1), (["value_tier", "segment"], 2)]
)
def test_segment_change_creates_version_only_if_tracked(spark, tracked, size):
    incoming_scores = parse_scores(make_staged_scores(spark, {"segment": "Champions"}))
    empty_transactions = prepare_loads(staged(spark))
    merged = customers.merge_versions(
        make_customer_versions(spark, {}),
        incoming_scores,
        empty_transactions,
        tracked=tracked,
    )
    assert rows(merged, "city") == [("Alden",)] * size


def test_history_repair_preserves_facts_and_is_idempotent(spark, odd_dir, tmp_path):
    queries.repair_customer_history(spark, odd_dir, tmp_path)
    store = Store(spark, tmp_path)
    repaired_customers = store.read("dim_customer")
    remapped_facts = store.read("fact_transactions")
    original_facts = read_table(spark, odd_dir, "fact_transactions")
    assert rows(remapped_facts.drop("customer_sk")) == rows(
        original_facts.drop("customer_sk")
    )

    second_repair = history.repair_history(repaired_customers, remapped_facts)
    assert rows(second_repair.customers, *DIM_CUSTOMER.names) == rows(
        repaired_customers, *DIM_CUSTOMER.names
    )
    assert rows(second_repair.facts) == rows(remapped_facts)
