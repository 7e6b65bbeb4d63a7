"""Tests that the monthly aggregate is correct after every load and scans its history once."""

from datetime import datetime

import pytest

from tests import builders
from tests.builders import LOAD_1, LOAD_2, LOAD_3, rows, written_plans
from tillhouse.operators.columns import union_tables
from tillhouse.schemas import DIM_BRANCH
from tillhouse.warehouse import loading
from tillhouse.warehouse.aggregate import MONTHLY_SALES, monthly_sales
from tillhouse.warehouse.layers import Warehouse


def test_pending_loads_share_one_index_scan_and_commit_separately(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse.create(spark, tmp_path)
    initial_facts = builders.facts(spark, {"transaction_date": datetime(2024, 1, 2)})
    loading.bootstrap_warehouse(
        warehouse,
        builders.make_star(
            initial_facts, builders.make_customer_versions(spark, {}, {}, {})
        ),
    )
    assert rows(monthly_sales(warehouse), "orders", "buyers", "updated_at") == [
        (1, 1, None)
    ]

    def make_staged_load(load, *customer_ids):
        sales = (
            {"transaction_id": f"{load:%m}{customer_id}", "customer_id": customer_id}
            for customer_id in customer_ids
        )
        return builders.staged(spark, *sales, load=load)

    loads = [
        make_staged_load(LOAD_1, "C1", "C2"),
        make_staged_load(LOAD_2, "C2"),
        make_staged_load(LOAD_3, "C2", "C3"),
    ]
    loading.apply_unprocessed_loads(
        warehouse, union_tables(*loads), builders.make_staged_scores(spark)
    )
    original_commit, states = warehouse.commit, []

    def commit_and_record_state(tables, **notes):
        original_commit(tables, **notes)
        aggregate_rows = rows(
            warehouse.read(MONTHLY_SALES), "orders", "buyers", "revenue", "updated_at"
        )
        states.append((len(notes["aggregated_loads"]), *aggregate_rows))

    monkeypatch.setattr(warehouse, "commit", commit_and_record_state)
    with written_plans() as plans:
        monthly_sales(warehouse)
        monthly_sales(warehouse)
    assert states == [
        (1, (3, 2, 30, LOAD_1)),
        (2, (4, 2, 40, LOAD_2)),
        (3, (6, 3, 60, LOAD_3)),
    ]
    assert sum("tillhouse_keys_" in plan for plan in plans) == 1


@pytest.mark.parametrize("index_is_lost", [False, True])
def test_aggregate_groups_by_exact_labels_not_surrogate_keys(
    spark, tmp_path, index_is_lost
):
    tiers = (
        {"customer_id": "C|1", "value_tier": tier} for tier in ("|", "|", "", None)
    )
    branches = [
        {"branch_id": 1, "branch": "A"},
        {"branch_id": 2, "branch": "A"},
        {"branch_id": 3},
    ]
    foreign_keys = [(1, 1), (2, 2), (3, 1), (4, 2), (1, 3), (1, 9), (2, None)]
    sales = builders.facts(
        spark,
        *(
            {"customer_sk": sk, "branch_id": branch_id}
            for sk, branch_id in foreign_keys
        ),
    )
    star = builders.make_star(sales, builders.make_customer_versions(spark, *tiers))
    warehouse = Warehouse.create(spark, tmp_path)
    loading.bootstrap_warehouse(
        warehouse,
        star.replacing(dim_branch=builders.table(spark, DIM_BRANCH, branches)),
    )
    if index_is_lost:
        warehouse.commit({}, aggregated_loads=[])
    assert rows(
        monthly_sales(warehouse), "month", "value_tier", "branch", "orders", "buyers"
    ) == [
        ("2023-01", None, "A", 1, 1),
        ("2023-01", "", "A", 1, 1),
        ("2023-01", "|", None, 3, 1),
        ("2023-01", "|", "A", 2, 1),
    ]
