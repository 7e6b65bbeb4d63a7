"""Tests that results stay correct after executor loss, simulated by dropping shuffle output."""

import threading
from contextlib import contextmanager

import pytest

from tests.comparison import assert_same_table, run_sql
from tillhouse.jobs import all_jobs


@contextmanager
def losing_shuffle_files(spark, every_seconds):
    """Periodically unregister all shuffle output to force Spark to recompute stages."""
    tracker = spark._jsc.sc().env().mapOutputTracker()
    stop_event = threading.Event()

    def drop_shuffle_outputs():
        while not stop_event.wait(every_seconds):
            tracker.removeOutputsOnExecutor(spark.conf.get("spark.executor.id"))

    fault_injector = threading.Thread(target=drop_shuffle_outputs)
    fault_injector.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_injector.join()


# Together these jobs cover row numbering by file, row numbering by range partition and salted joins.
@pytest.mark.parametrize("name", ["ingest_csv_exports", "scd2_dim_customer"])
def test_stage_retries_produce_same_rows(spark_at_scale, odd_dir, name):
    with losing_shuffle_files(spark_at_scale, every_seconds=1.5):
        result = all_jobs()[name](spark_at_scale, odd_dir).toArrow()
    assert_same_table(result, run_sql(odd_dir, name))
