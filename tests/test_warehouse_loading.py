"""End-to-end warehouse load tests: history, replays, restarts and rejected loads."""

import pytest

from tests.builders import (
    facts,
    rows,
    make_staged_scores,
    staged,
    make_star,
    make_customer_versions,
    written_plans,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.sources.key_index import KeyIndex
from tillhouse.sources.store import Store
from tillhouse.warehouse import loading
from tillhouse.warehouse.layers import TABLE_SCHEMAS, Warehouse


def make_tier_scores(spark, load, **tier_by_customer):
    scores = (
        {"customer_id": customer_id, "value_tier": tier}
        for customer_id, tier in tier_by_customer.items()
    )
    return make_staged_scores(spark, *scores, load=load)


def purchases(spark, load, **customer_by_txn):
    sales = (
        {"transaction_id": txn_id, "customer_id": customer_id}
        for txn_id, customer_id in customer_by_txn.items()
    )
    return staged(spark, *sales, load=load)


def collect_tables(warehouse, *names):
    return {name: rows(warehouse.read(name)) for name in names or TABLE_SCHEMAS}


def test_key_index_join_shuffles_only_incoming_batch(spark_at_scale, tmp_path):
    def make_ids(start, end):
        return spark_at_scale.range(start, end).selectExpr(
            "string(id) AS transaction_id"
        )

    store = Store(spark_at_scale, tmp_path)
    index = KeyIndex("ids", "transaction_id")
    for start in (10, 30):
        store.commit(index.add(store, make_ids(start, start + 20)))
    with written_plans() as plans:
        new_ids = index.unseen(store, make_ids(9, 51))
    assert rows(new_ids) == [("50",), ("9",)]
    (join_plan,) = plans
    assert "Bucketed: true" in join_plan and join_plan.count("Exchange") == 1
    assert join_plan.index("Bucketed: true") < join_plan.index("Exchange")


def test_warehouse_is_cleared_only_on_explicit_reset(spark, tmp_path):
    star = make_star(facts(spark, {}), make_customer_versions(spark, {}))
    warehouse = Warehouse.create(spark, tmp_path)
    assert {
        name: warehouse.read(name).schema for name in TABLE_SCHEMAS
    } == TABLE_SCHEMAS
    loading.bootstrap_warehouse(warehouse, star)
    assert {
        name: warehouse.read(name).schema for name in TABLE_SCHEMAS
    } == TABLE_SCHEMAS

    assert Warehouse.create(spark, tmp_path).mart().facts.count() == 1
    with pytest.raises(ValueError, match="not empty"):
        loading.bootstrap_warehouse(Warehouse(spark, tmp_path), star)
    assert Warehouse.create(spark, tmp_path, reset=True).mart().facts.isEmpty()


def test_load_with_constraint_violation_publishes_nothing(spark, tmp_path):
    warehouse = Warehouse.create(spark, tmp_path)
    loading.bootstrap_warehouse(
        warehouse,
        make_star(facts(spark), make_customer_versions(spark, {}, {"customer_sk": 1})),
    )
    before = collect_tables(warehouse)
    with pytest.raises(
        ConstraintError, match="dim_customer.customer_sk breaks primary_key"
    ):
        loading.apply_unprocessed_loads(
            warehouse, staged(spark, {}), make_staged_scores(spark, {})
        )
    reopened = Warehouse(spark, tmp_path)
    assert collect_tables(reopened) == before
    assert loading.finish_loads(reopened) == []
