"""Backfills of the streaming jobs from a folder of input tables; each returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.inputs import read_table
from tillhouse.streaming import alerts, loads, totals
from tillhouse.streaming.replay import (
    assign_delivery_by_key,
    assign_delivery_by_date,
    replay,
)
from tillhouse.warehouse.staging import delivery_label
from tillhouse.warehouse.star import Star


def stream_fact_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads_per_run: int = 2,
) -> DataFrame:
    """Clean and ingest incoming loads, quarantining invalid rows and deduplicating by ID."""
    staged = read_table(spark, data_dir, "stage_transactions")
    store = replay(
        loads.build_fact_ingest_job(),
        staged,
        delivery_label(),
        output_dir,
        loads_per_run,
    )
    return loads.INGESTED_FACTS.read(store)


def stream_customer_versions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    loads_per_run: int = 2,
) -> DataFrame:
    """Update the customer tier history incrementally as score loads arrive."""
    staged = read_table(spark, data_dir, "stage_rfm")
    store = replay(
        loads.tier_history(), staged, delivery_label(), output_dir, loads_per_run
    )
    return loads.TIER_HISTORY.read(store)


def stream_daily_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Aggregate daily revenue and order status counts per branch, including late-arriving facts."""
    core = Star.from_folder(spark, data_dir)
    job = totals.revenue_board(lambda: core)
    delivery_col = assign_delivery_by_key("transaction_id", deliveries)
    store = replay(job, core.facts, delivery_col, output_dir)
    return totals.REVENUE_BOARD.read(store)


def stream_rfm_metrics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Update each customer's recency, frequency and monetary value between scoring runs."""
    core = Star.from_folder(spark, data_dir)
    job = totals.customer_totals(lambda: core)
    delivery_col = assign_delivery_by_key("transaction_id", deliveries)
    store = replay(job, core.facts, delivery_col, output_dir)
    return totals.read_live_rfm_metrics(store)


def stream_inactivity_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = 3,
) -> DataFrame:
    """Alert when a customer exceeds 90 days without a purchase, and record when they return."""
    core = Star.from_folder(spark, data_dir)
    job = alerts.build_inactivity_alerts_job(lambda: core)
    delivery_col = assign_delivery_by_date(core.facts, "transaction_date", deliveries)
    return alerts.ALERTS.read(replay(job, core.facts, delivery_col, output_dir))
