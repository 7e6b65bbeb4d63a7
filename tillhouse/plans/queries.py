"""End-to-end jobs that read from an input table directory without modifying it."""

import json
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.cleaning.csv_exports import read_csv_by_name
from tillhouse.cleaning.load_files import INITIAL_FRACTION
from tillhouse.operators.columns import union_tables
from tillhouse.plans.customer_analytics import ENRICHED, run_customer_analytics
from tillhouse.plans.feed_to_mart import (
    LOAD_FILES,
    load_file_rows,
    load_times,
    run_all_stages,
    write_load_files,
)
from tillhouse.plans.rule_comparison import compare_rules
from tillhouse.reporting.executive import slice_sales
from tillhouse.schemas import (
    CUSTOMER_PLACE_COLUMNS,
    FEED_COLUMNS,
    LOCATION_COLUMNS,
    RAW_TRANSACTIONS,
)
from tillhouse.sources.csv_files import GZIP, write_csv
from tillhouse.sources.files import Folder
from tillhouse.sources.inputs import read_table
from tillhouse.sources.scratch import (
    COMPACT_CODEC,
    frees_scratch,
    materialize,
    new_scratch_path,
    create_session_folder,
)
from tillhouse.sources.store import job_output
from tillhouse.warehouse import aggregate, loading, restating
from tillhouse.warehouse.audits import count_integrity_violations
from tillhouse.warehouse.customers import TRACKED_COLUMNS
from tillhouse.warehouse.facts import denormalize_facts
from tillhouse.warehouse.layers import (
    CHANGES,
    CORRECTIONS,
    QUARANTINE_TABLES,
    RELINKED_FACTS,
    Warehouse,
)
from tillhouse.warehouse.load_log import summarize_load_additions
from tillhouse.warehouse.staging import stage_deliveries
from tillhouse.warehouse.star import Star

LOAD_FILE_FIELDS = (
    *FEED_COLUMNS,
    *CUSTOMER_PLACE_COLUMNS,
    "manager",
    "total_amount",
    "value_tier",
)


def _read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def _read_staging_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return _read_tables(spark, data_dir, "stage_transactions", "stage_rfm")


def _create_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, reset: bool = False
) -> Warehouse:
    root = output_dir or create_session_folder(spark, "warehouse")
    if Folder(spark, root).path == Folder(spark, data_dir).path:
        raise ValueError(
            "a warehouse needs its own folder, or its tables would hide its inputs"
        )
    return Warehouse.create(spark, root, reset)


def _bootstrap_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Warehouse:
    warehouse = _create_warehouse(spark, data_dir, output_dir)
    if warehouse.is_empty():
        loading.bootstrap_warehouse(warehouse, Star.from_folder(spark, data_dir))
    return warehouse


def _load_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None, **load_options: object
) -> Warehouse:
    warehouse = _bootstrap_warehouse(spark, data_dir, output_dir)
    loading.apply_unprocessed_loads(
        warehouse, *_read_staging_tables(spark, data_dir), **load_options
    )
    return warehouse


def customer_analytics_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed_csv: str | None = None,
    multiline: bool = False,
    table: str = ENRICHED,
    jdbc_url: str | None = None,
    jdbc_properties_file: str | None = None,
    compression: str = GZIP,
) -> DataFrame:
    """Run the customer analytics stage on a CSV feed and read back the exported transactions.

    If ``feed_csv`` is omitted, the raw table in ``data_dir`` is written to CSV first. Set
    ``multiline`` if values contain line breaks; each file is then read by a single task. Connection
    properties for ``jdbc_url``, such as a password, are read from a JSON file. Exports are
    uncompressed if ``compression`` is ``none``.
    """
    properties = (
        json.loads(Path(jdbc_properties_file).read_bytes())
        if jdbc_properties_file
        else {}
    )
    lookups = _read_tables(spark, data_dir, "product_branches", "branch_directory")
    with job_output(spark, output_dir) as store:
        if feed_csv is None:
            feed_csv, multiline = new_scratch_path(spark), True
            write_csv(
                read_table(spark, data_dir, "raw_transactions"),
                feed_csv,
                compression=GZIP,
            )
        raw_df = materialize(
            read_csv_by_name(spark, feed_csv, RAW_TRANSACTIONS, multiline),
            COMPACT_CODEC,
        )
        run_customer_analytics(
            raw_df, *lookups, store, table, jdbc_url, properties, compression
        )
    return store.read("transactions").select(
        "src_seq",
        "transaction_id",
        "transaction_date",
        "customer_id",
        "product_name",
        "transaction_status",
        "total_amount",
        "branch",
        "city",
        "country",
        "manager",
        "lat",
        "lon",
        "transaction_month",
        "cohort_month",
        "cohort_index",
    )


def build_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    fraction: float = INITIAL_FRACTION,
) -> DataFrame:
    """Split dated feed rows chronologically into initial and delta CSVs and return their union."""
    inputs = _read_tables(spark, data_dir, "raw_transactions", "branch_directory")
    with job_output(spark, output_dir) as store:
        store.commit(write_load_files(*inputs, store, fraction))
        return union_tables(*map(store.read, LOAD_FILES.values()))


def stage_by_column_list(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    columns: Sequence[str] = LOAD_FILE_FIELDS,
) -> DataFrame:
    """Write the selected columns of the initial and delta loads to CSV, then stage both."""
    inputs = _read_tables(spark, data_dir, "raw_transactions", "branch_directory")
    with job_output(spark, output_dir) as store:
        loads_df = load_file_rows(*inputs, INITIAL_FRACTION)
        landing_dir = new_scratch_path(spark)
        for load_type in LOAD_FILES:
            sorted_df = loads_df.filter(F.col("load_file") == load_type).orderBy(
                "position"
            )
            write_csv(
                sorted_df.select(*columns),
                f"{landing_dir}/delivery={load_type}",
                compression=GZIP,
            )
        read_options = {"multiline": True, "load_times": load_times()}
        store.commit(
            stage_deliveries(
                store, "stage_transactions", landing_dir, columns, **read_options
            )
        )
    staged_df = store.read("stage_transactions").withColumnRenamed(
        "delivery", "load_file"
    )
    return staged_df.select("load_file", "row_no", *FEED_COLUMNS, *LOCATION_COLUMNS)


@frees_scratch
def compare_cleaning_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all three cleaning profiles to explain revenue differences between stages."""
    return compare_rules(read_table(spark, data_dir, "raw_transactions"))


def warehouse_initial_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    reset: bool = False,
) -> DataFrame:
    """Create a warehouse, run the initial load, and return the mart's denormalized sales."""
    transactions_df, rfm_df = _read_staging_tables(spark, data_dir)
    first_load = loading.list_staged_loads(transactions_df)[:1]
    warehouse = _create_warehouse(spark, data_dir, output_dir, reset)
    loading.apply_unprocessed_loads(
        warehouse,
        loading.filter_by_loads(transactions_df, first_load),
        loading.filter_by_loads(rfm_df, first_load),
    )
    return denormalize_facts(warehouse.mart()).select(
        "transaction_id",
        "transaction_date",
        "customer_sk",
        "product_id",
        "branch_id",
        "customer_id",
        "value_tier",
        "segment",
        "valid_from",
        "product_name",
        "base_price",
        "quantity",
        "price",
        "total_amount",
        "payment_method",
        "branch",
        "city",
        "manager",
    )


def warehouse_delta_load(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Apply all pending loads and return the denormalized core facts.

    An empty warehouse is first bootstrapped from the tables in ``data_dir``.
    ``tracked`` lists the customer columns whose changes create a new SCD Type 2 version.
    """
    warehouse = _load_warehouse(
        spark, data_dir, output_dir, strict=strict, tracked=tracked
    )
    return denormalize_facts(warehouse.core()).select(
        "transaction_id",
        "loaded_at",
        "transaction_date",
        "customer_id",
        "value_tier",
        "valid_from",
        "product_name",
        "branch",
        "manager",
        "quantity",
        "price",
        "payment_method",
        "transaction_status",
    )


def enforce_load_constraints(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Apply all pending loads with length constraints enforced, and report what each load added.

    Rows that exceed a limit are quarantined. With ``strict``, the entire load is rejected instead.
    """
    warehouse = _load_warehouse(
        spark, data_dir, output_dir, strict=strict, quarantine=True
    )
    quarantined = {
        name.removeprefix("stage/"): warehouse.read(name)
        for name in QUARANTINE_TABLES.values()
    }
    return summarize_load_additions(warehouse.read(CHANGES), quarantined)


def relink_late_facts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending loads, then relink facts to late-arriving customers.

    Returns all facts, each with its customer version and its amount in the mart.
    """
    warehouse = _load_warehouse(spark, data_dir, output_dir)
    restating.relink_facts(warehouse)
    sales_df = warehouse.mart().facts.selectExpr(
        "transaction_id", "true AS in_mart", "total_amount"
    )
    relinked_df = warehouse.read(RELINKED_FACTS).withColumn("relinked", F.lit(True))
    facts_df = denormalize_facts(warehouse.core()).select(
        "transaction_id",
        "loaded_at",
        "transaction_status",
        "customer_id",
        "value_tier",
        "valid_from",
    )
    flagged_df = facts_df.join(relinked_df, "transaction_id", "left").join(
        sales_df, "transaction_id", "left"
    )
    return flagged_df.fillna(False)


def apply_fact_corrections(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending loads, then corrections from replayed rows, and return the audit trail."""
    warehouse = _load_warehouse(spark, data_dir, output_dir)
    restating.correct_facts(warehouse)
    return warehouse.read(CORRECTIONS)


def repair_warehouse(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair customer history in the core and mart, and count remaining integrity violations."""
    warehouse = _bootstrap_warehouse(spark, data_dir, output_dir)
    restating.repair_customers(warehouse)
    return count_integrity_violations(warehouse.core())


def maintain_sales_aggregate(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply all pending loads and return the incrementally updated monthly sales aggregate."""
    warehouse = _bootstrap_warehouse(spark, data_dir, output_dir)
    aggregate.monthly_sales(warehouse)
    loading.apply_unprocessed_loads(warehouse, *_read_staging_tables(spark, data_dir))
    return aggregate.monthly_sales(warehouse)


def warehouse_load_restart(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Simulate recovery: interrupt the last load, restart, resubmit, and return the load log."""
    staging_tables = _read_staging_tables(spark, data_dir)
    loads = loading.list_staged_loads(*staging_tables)
    earlier_loads = [loading.filter_by_loads(df, loads[:-1]) for df in staging_tables]
    last_load = [loading.filter_by_loads(df, loads[-1:]) for df in staging_tables]

    interrupted = _bootstrap_warehouse(spark, data_dir, output_dir)
    loading.apply_unprocessed_loads(interrupted, *earlier_loads)
    loading.begin_loads(interrupted, *last_load)

    restarted = Warehouse(spark, interrupted.root)
    loading.apply_unprocessed_loads(restarted, *staging_tables)
    loading.apply_unprocessed_loads(restarted, *last_load)
    return restarted.load_log()


def raw_feed_to_segment_revenue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    compression: str = GZIP,
) -> DataFrame:
    """Run all stages from the raw feed through a new warehouse and return revenue per segment."""
    inputs = _read_tables(spark, data_dir, "raw_transactions", "branch_directory")
    with job_output(spark, output_dir) as store:
        warehouse = run_all_stages(*inputs, store, compression=compression)
    segments_df = slice_sales(warehouse.mart(), by=["segment", "current_tier"])
    return segments_df.selectExpr(
        "segment", "current_tier AS value_tier", "buyers", "orders", "revenue"
    )
