"""Standalone warehouse steps and audits that run on a read-only folder of input tables."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.columns import union_with_label
from tillhouse.schemas import DIM_CUSTOMER
from tillhouse.sources.inputs import DataFolder, read_table
from tillhouse.sources.scratch import frees_scratch, new_scratch_path
from tillhouse.sources.store import Store, TableFiles, job_output
from tillhouse.warehouse import (
    audits,
    customers,
    dimensions,
    history,
    staging,
    validation,
)
from tillhouse.warehouse.loading import filter_by_loads, find_unprocessed_loads
from tillhouse.warehouse.preparation import delivered_rows, prepare_loads, parse_scores
from tillhouse.warehouse.star import CORE_TABLES, FACTS, SALES, Star


def _read_prepared_loads(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    return prepare_loads(read_table(spark, data_dir, "stage_transactions"), strict)


@contextmanager
def _step_output(spark: SparkSession, output_dir: str | None) -> Iterator[Store]:
    """Like ``job_output``, but reject a warehouse, whose tables must be updated atomically."""
    with job_output(spark, output_dir) as store:
        if FACTS in store.tables:
            raise ValueError(
                f"{store.root} is a warehouse; a single step needs another folder"
            )
        yield store


def stage_load_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    landing_dir: str | None = None,
    transaction_columns: Sequence[str] = (),
    score_columns: Sequence[str] = (),
    multiline: bool = False,
) -> DataFrame:
    """Stage delivered CSV files with their values unchanged, and reconcile row counts.

    ``landing_dir`` has a subfolder of deliveries for each staging table. CSV fields map to the
    listed columns, which default to the table's own; ``multiline`` allows line breaks in quoted
    values. Without ``landing_dir``, the data folder's pending loads are exported to CSV first.
    """
    columns_by_table = {
        "stage_transactions": transaction_columns,
        "stage_rfm": score_columns,
    }

    def stage_table(store: Store, table: str) -> dict[str, TableFiles]:
        landing_path = f"{landing_dir or new_scratch_path(spark)}/{table}"
        if landing_dir:
            columns = columns_by_table[table]
            return staging.stage_deliveries(
                store, table, landing_path, columns, multiline=multiline
            )
        staging.write_deliveries(read_table(spark, data_dir, table), landing_path)
        return staging.stage_deliveries(store, table, landing_path, multiline=True)

    with job_output(spark, output_dir) as store:
        store.commit(
            store.gather(
                *(partial(stage_table, store, name) for name in staging.STAGE_LIMITS)
            )
        )
        return staging.build_staging_report(store)


def check_load_constraints(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all constraint violations in the staged data instead of failing on the first."""
    keys = {"stage_transactions": "transaction_id", "stage_rfm": "customer_id"}
    violations = {
        table: validation.find_violations(read_table(spark, data_dir, table), key)
        for table, key in keys.items()
    }
    with job_output(spark, output_dir) as store:
        return store.publish(
            "load_violations", union_with_label(violations, "source_table")
        )


def prepare_facts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Clean each staged load using the warehouse rules and write it for the merge steps."""
    with job_output(spark, output_dir) as store:
        prepared = _read_prepared_loads(spark, data_dir, strict)
        ordered_columns = dict.fromkeys(
            ["loaded_at", "transaction_id", *prepared.columns]
        )
        return store.publish("prepared_facts", prepared.select(*ordered_columns))


def type_rfm_snapshots(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Parse and deduplicate the staged customer scores of each load."""
    return parse_scores(read_table(spark, data_dir, "stage_rfm"), strict)


def upsert_dim_product(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the loads' new products and latest mean prices, and write the product dimension."""
    products = read_table(spark, data_dir, "dim_product")
    with _step_output(spark, output_dir) as store:
        merged = dimensions.upsert_products(
            products, _read_prepared_loads(spark, data_dir)
        )
        return store.publish("dim_product", merged.drop("inserted_at"))


def insert_dim_branch(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert the loads' new locations and write the branch dimension."""
    branches = read_table(spark, data_dir, "dim_branch")
    staged = read_table(spark, data_dir, "stage_transactions")
    with _step_output(spark, output_dir) as store:
        merged = dimensions.insert_branches(branches, delivered_rows(staged))
        return store.publish("dim_branch", merged)


def scd2_dim_customer(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the SCD Type 2 customer dimension, closing and opening a version on each tier change.

    The output records which loads were applied, so a run that uses it as input skips them.
    """
    folder = DataFolder(spark, data_dir)
    applied = [
        datetime.fromisoformat(load)
        for load in folder.store.notes.get("score_loads", [])
    ]
    transactions = folder.read("stage_transactions")
    scores = folder.read("stage_rfm")
    pending = find_unprocessed_loads(applied, scores)
    with _step_output(spark, output_dir) as store:
        merged = customers.merge_versions(
            folder.read("dim_customer"),
            parse_scores(filter_by_loads(scores, pending)),
            delivered_rows(filter_by_loads(transactions, pending)),
        )
        tables = store.write_all({"dim_customer": merged.select(*DIM_CUSTOMER.names)})
        store.commit(
            tables, score_loads=[load.isoformat() for load in applied + pending]
        )
        return store.read("dim_customer")


def detect_customer_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the next score load: new customers, tier changes and segments that would go stale."""
    staged = read_table(spark, data_dir, "stage_rfm")
    next_load = staged.filter(
        F.col("loaded_at") == staged.agg(F.min("loaded_at")).scalar()
    )
    dim_customer = read_table(spark, data_dir, "dim_customer")
    return customers.preview_changes(dim_customer, parse_scores(next_load))


def audit_warehouse_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphaned foreign keys, duplicate branches and inconsistent customer histories."""
    return audits.count_integrity_violations(Star.from_folder(spark, data_dir))


@frees_scratch
def load_row_accounting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each load by counting its rejected, duplicate, replayed and inserted rows."""
    staged = read_table(spark, data_dir, "stage_transactions")
    return audits.reconcile_row_counts(
        staged, read_table(spark, data_dir, "fact_transactions")
    )


@frees_scratch
def replay_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find corrections that the insert-only fact load ignores."""
    facts = read_table(spark, data_dir, "fact_transactions")
    return audits.find_ignored_corrections(_read_prepared_loads(spark, data_dir), facts)


@frees_scratch
def late_customer_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions excluded from the mart because their customer was unknown at load time."""
    return audits.find_early_arriving_facts(
        _read_prepared_loads(spark, data_dir),
        type_rfm_snapshots(spark, data_dir),
        Star.from_folder(spark, data_dir),
    )


def repair_customer_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the repaired customer dimension and remapped facts; return the surviving versions."""
    core = Star.from_folder(spark, data_dir)
    with _step_output(spark, output_dir) as store:
        repaired = history.repair_history(core.customers, core.facts)
        tables = {
            "dim_customer": repaired.customers,
            "fact_transactions": repaired.facts,
        }
        store.commit(store.write_all(tables))
    fact_counts = store.read("fact_transactions").groupBy("customer_sk").count()
    versions = store.read("dim_customer").join(fact_counts, "customer_sk", "left")
    return versions.select(
        "customer_sk",
        "customer_id",
        "value_tier",
        "valid_from",
        "valid_to",
        "is_current",
        "merged_versions",
        F.zeroifnull("count").alias("fact_count"),
    )
