"""Cleaning jobs that run on a folder of input tables."""

import logging

from pyspark.sql import DataFrame, SparkSession

from tillhouse.cleaning import (
    analysis,
    audits,
    csv_exports,
    enrichment,
    feed,
    load_files,
)
from tillhouse.functions.draws import DEFAULT_SEED
from tillhouse.operators.columns import union_with_label
from tillhouse.operators.ranking import distinct_rows, sample_rows
from tillhouse.schemas import LOCATION_COLUMNS, STAGE_TRANSACTIONS
from tillhouse.sources.inputs import DataFolder, read_table
from tillhouse.sources.scratch import frees_scratch, materialize, new_scratch_path
from tillhouse.sources.store import job_output

log = logging.getLogger(__name__)


def _read_raw_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "raw_transactions")


def ingest_csv_exports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    exports_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV exports with differing headers into one raw table and quarantine malformed lines.

    Without ``exports_dir``, the archived lines in the data folder are restored as files first.
    """
    with job_output(spark, output_dir) as store:
        if exports_dir:
            exports = csv_exports.read_exports(spark, exports_dir)
        else:
            restored_dir = new_scratch_path(spark)
            csv_exports.restore_exports(
                read_table(spark, data_dir, "export_lines"), restored_dir
            )
            exports = csv_exports.read_exports(spark, restored_dir, line_end="\n")
        tables = {"raw_transactions": exports.rows, "rejected_lines": exports.rejected}
        store.commit(store.write_all(tables))
        return store.read("raw_transactions").drop("src_seq")


def append_feeds(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Union the raw and staged transactions and publish them as one table, values unchanged."""
    table_names = ("raw_transactions", "stage_transactions")
    feeds = {name: read_table(spark, data_dir, name) for name in table_names}
    combined = union_with_label(feeds, "source_table")
    result = combined.select("source_table", *STAGE_TRANSACTIONS.names)
    with job_output(spark, output_dir) as store:
        return store.publish("all_transactions", result)


def sample_transactions(
    spark: SparkSession, data_dir: str, size: int = 1000, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic sample of the feed for spot checks and replay tests."""
    return sample_rows(_read_raw_transactions(spark, data_dir), size, "src_seq", seed)


def type_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed into typed columns, converting malformed values to null."""
    return feed.parse_feed(_read_raw_transactions(spark, data_dir))


def parse_mixed_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse mixed-format dates, distinguishing missing values from invalid ones."""
    return feed.recover_dates(_read_raw_transactions(spark, data_dir)).select(
        "src_seq", "parsed_at", "layout"
    )


def standardize_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List raw values by frequency with their standardized labels, to check the labelling rules."""
    return audits.count_label_spellings(_read_raw_transactions(spark, data_dir))


def refund_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all refunds in the raw feed and flag those retained by cleaning."""
    refunds = feed.refund_rows(_read_raw_transactions(spark, data_dir))
    return refunds.drop(
        "payment_method", "transaction_status", "is_refund", "price_category"
    )


@frees_scratch
def distinct_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the feed and drop only exact duplicates, keeping all conflicting versions of an ID."""
    return distinct_rows(
        materialize(feed.parse_feed(_read_raw_transactions(spark, data_dir)))
    )


def duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List duplicate transaction IDs, distinguishing exact duplicates from conflicting versions."""
    return audits.find_duplicate_ids(_read_raw_transactions(spark, data_dir))


def clean_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate and clean the feed, then write the table used by downstream analyses."""
    folder = DataFolder(spark, data_dir)
    source_fingerprint = folder.fingerprint(["raw_transactions"])
    raw = folder.read("raw_transactions", check=True)
    with job_output(spark, output_dir) as store:
        deduplicated = analysis.deduplicate_feed(raw)
        log.info("Dropped %d duplicate rows", raw.count() - deduplicated.count())
        cleaned = store.write(
            analysis.CLEANED_TABLE, analysis.finish_cleaning(deduplicated)
        )
        store.commit({analysis.CLEANED_TABLE: cleaned.derived_from(source_fingerprint)})
        return store.read(analysis.CLEANED_TABLE)


@frees_scratch
def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report counts of dropped rows by reason, imputed prices and exported rows."""
    return audits.reconcile_row_counts(_read_raw_transactions(spark, data_dir))


@frees_scratch
def product_lookup_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the product-to-branch lookup for exact, inferred and unmatched product names."""
    lookups = (
        read_table(spark, data_dir, n) for n in ("product_branches", "branch_directory")
    )
    return audits.audit_lookup_coverage(
        _read_raw_transactions(spark, data_dir), *lookups
    )


@frees_scratch
def discount_margin(
    spark: SparkSession, data_dir: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Model a discount for every cleaned transaction and derive its margin."""
    modelled = analysis.with_discount_and_margin(
        analysis.clean_feed(_read_raw_transactions(spark, data_dir)), seed
    )
    return modelled.select("src_seq", "total_amount", "discount", "margin")


@frees_scratch
def override_customer_tier(
    spark: SparkSession, data_dir: str, tier: str = "High"
) -> DataFrame:
    """Override the value tier in the delta file for the initial file's first customer."""
    load_rows = load_files.apply_load_file_rules(
        load_files.split_by_time(_read_raw_transactions(spark, data_dir))
    )
    corrected = load_files.override_first_customer_tier(load_rows, tier)
    return corrected.select(
        "src_seq", "customer_id", "former_tier", "value_tier", "overridden"
    )


def refresh_branch_attributes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the location attributes of staged rows from the current branch directory."""
    refreshed = enrichment.refresh_locations(
        read_table(spark, data_dir, "stage_transactions").select(
            "src_seq", *LOCATION_COLUMNS
        ),
        read_table(spark, data_dir, "branch_directory"),
    )
    return refreshed.select("src_seq", *LOCATION_COLUMNS, "listed", "changed")
