"""Jobs that are run again, or after their inputs changed, give what a single fresh run would."""

import pytest
from pyspark.errors import StreamingQueryException

from tests.builders import (
    LOAD_1,
    LOAD_2,
    facts,
    rows,
    make_staged_scores,
    staged,
    make_star,
    make_customer_versions,
    write_star,
)
from tests.comparison import assert_same_table, run_sql
from tillhouse.plans.queries import repair_warehouse
from tillhouse.sources.store import Store
from tillhouse.streaming import queries as streams
from tillhouse.warehouse import queries as steps


@pytest.fixture
def twice_entered(spark, tmp_path):
    """A data folder in which one customer version was entered twice, each with a sale."""
    sales = facts(spark, {"customer_sk": 1}, {"customer_sk": 2})
    return write_star(
        tmp_path / "core",
        make_star(sales, make_customer_versions(spark, {}, {"customer_id": "C1"})),
    )


def test_repairing_a_warehouse_clears_its_defects_and_keeps_its_sales(
    spark, twice_entered, tmp_path
):
    def defects(audit):
        return sum(row[-1] for row in audit.collect())

    warehouse = str(tmp_path / "warehouse")
    assert defects(steps.audit_warehouse_integrity(spark, twice_entered)) > 0
    assert defects(repair_warehouse(spark, twice_entered, warehouse)) == 0
    assert rows(Store(spark, warehouse).read("mart/fact_sales"), "customer_sk") == [
        (2,),
        (2,),
    ]
    with pytest.raises(ValueError, match="is a warehouse"):
        steps.repair_customer_history(spark, warehouse, warehouse)


def test_versioning_customers_twice_in_place_changes_nothing(spark, tmp_path):
    there_and_back = make_staged_scores(spark, {"value_tier": "High"}).union(
        make_staged_scores(spark, {}, load=LOAD_2)
    )
    stored = make_star(facts(spark), make_customer_versions(spark, {}))
    folder = write_star(
        tmp_path, stored, stage_rfm=there_and_back, stage_transactions=staged(spark)
    )
    for _ in range(2):
        history = steps.scd2_dim_customer(spark, folder, folder)
        expected = [(None, "Low"), (LOAD_1, "Low"), (LOAD_2, "High")]
        assert rows(history, "valid_to", "value_tier") == expected


@pytest.mark.parametrize(
    "job",
    [
        streams.stream_fact_ingest,
        streams.stream_customer_versions,
        streams.stream_daily_revenue,
        streams.stream_rfm_metrics,
        streams.stream_inactivity_alerts,
    ],
)
def test_a_backfill_that_failed_halfway_resumes(
    spark, odd_dir, tmp_path, monkeypatch, job
):
    commit = Store.commit

    def fail_in_second_batch(store, tables, **notes):
        if notes.get("batch_id") == 1:
            raise OSError("power cut")
        commit(store, tables, **notes)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Store, "commit", fail_in_second_batch)
        job(spark, odd_dir, str(tmp_path))
    resumed = job(spark, odd_dir, str(tmp_path))
    assert_same_table(resumed.toArrow(), run_sql(odd_dir, job.__name__))
