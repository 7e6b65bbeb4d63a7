"""Build load files from the raw feed and load them into a new warehouse."""

import logging
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.analytics.rfm import segment_customers, spend_tier
from tillhouse.cleaning.analysis import clean_feed
from tillhouse.cleaning.csv_exports import read_csv_by_name
from tillhouse.cleaning.enrichment import assign_branches
from tillhouse.cleaning.load_files import (
    DELTA,
    INITIAL,
    INITIAL_FRACTION,
    apply_load_file_rules,
    split_by_time,
)
from tillhouse.functions.dates import timestamp_literal
from tillhouse.operators.columns import union_tables
from tillhouse.operators.ranking import rank_rows
from tillhouse.schemas import STAGE_RFM, STAGE_TRANSACTIONS, delivery_schema
from tillhouse.sources.csv_files import GZIP
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Store, TableFiles
from tillhouse.warehouse.layers import Warehouse
from tillhouse.warehouse.loading import apply_unprocessed_loads, list_staged_loads

log = logging.getLogger(__name__)

LOAD_FILES = {INITIAL: "initial_load", DELTA: "delta_load"}
CUSTOMER_FILE = "customers"


def load_file_rows(raw: DataFrame, directory: DataFrame, fraction: float) -> DataFrame:
    """Return the rows of both load files, each with its ``load_file``, ``position`` and branch."""
    return assign_branches(
        apply_load_file_rules(split_by_time(raw, fraction)), directory
    )


def write_load_files(
    raw: DataFrame,
    directory: DataFrame,
    output: Store,
    fraction: float = INITIAL_FRACTION,
    compression: str | None = None,
) -> dict[str, TableFiles]:
    """Write the initial and delta loads as CSV, and return the files to commit."""
    with scratch_scope(output.spark):
        rows = load_file_rows(raw, directory, fraction)
        counters = {name: Observation() for name in LOAD_FILES.values()}
        exports = {
            name: rows.filter(F.col("load_file") == load_type).observe(
                counters[name], F.count("*")
            )
            for load_type, name in LOAD_FILES.items()
        }
        export_files = output.write_all(exports, as_csv=True, compression=compression)
    for name, counter in counters.items():
        log.info(
            "%s: %d rows of %s",
            name,
            sum(counter.get.values()),
            rows.schema.simpleString(),
        )
    return export_files


def write_customer_file(raw: DataFrame, output: Store) -> dict[str, TableFiles]:
    """Write the customer scores as a CSV load, and return the files to commit.

    Rows are numbered by customer id, which breaks ties between ids that differ only in padding.
    """
    with scratch_scope(output.spark):
        customers = segment_customers(clean_feed(raw)).withColumn(
            "value_tier", spend_tier()
        )
        ranked = rank_rows(customers, ["customer_id"], rank="src_seq")
        return {CUSTOMER_FILE: output.write(CUSTOMER_FILE, ranked, as_csv=True)}


def load_times(start: datetime | None = None) -> dict[str, datetime]:
    """Return load timestamps: ``start`` (default now) for initial, one second later for delta."""
    start = start or datetime.now().replace(microsecond=0)
    return {INITIAL: start, DELTA: start + timedelta(seconds=1)}


def run_all_stages(
    raw: DataFrame,
    directory: DataFrame,
    output: Store,
    loaded_at: datetime | None = None,
    compression: str = GZIP,
) -> Warehouse:
    """Export the customer and load files, then reset the ``warehouse`` subfolder and load them.

    Load timestamps come from ``load_times(loaded_at)``. ``compression`` applies to the load files.
    """
    spark = output.spark
    export_files = output.gather(
        partial(write_load_files, raw, directory, output, compression=compression),
        partial(write_customer_file, raw, output),
    )
    output.commit(export_files)

    timestamps = load_times(loaded_at)

    def read_load(name: str, staging_schema: StructType, load_type: str) -> DataFrame:
        paths = output.paths(output.tables[name])
        rows = read_csv_by_name(
            spark, paths, delivery_schema(staging_schema), multiline=True
        )
        return rows.withColumn("loaded_at", timestamp_literal(timestamps[load_type]))

    transactions = [
        read_load(name, STAGE_TRANSACTIONS, load_type)
        for load_type, name in LOAD_FILES.items()
    ]
    scores = [
        read_load(CUSTOMER_FILE, STAGE_RFM, load_type) for load_type in LOAD_FILES
    ]
    # All rows in a load share a timestamp, so one row is enough. Empty loads are skipped.
    loads = list_staged_loads(
        *(union_tables(*load).limit(1) for load in zip(transactions, scores))
    )
    warehouse = Warehouse.create(spark, f"{output.root}/warehouse", reset=True)
    apply_unprocessed_loads(
        warehouse, union_tables(*transactions), union_tables(*scores), loads=loads
    )
    return warehouse
