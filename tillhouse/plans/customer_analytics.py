"""First pipeline stage: build enriched transactions and customer scores from the raw feed."""

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from tillhouse.analytics.cohorts import with_cohorts
from tillhouse.analytics.rfm import segment_customers
from tillhouse.cleaning.analysis import (
    clean_feed,
    filter_scorable,
    with_discount_and_margin,
)
from tillhouse.cleaning.enrichment import enrich_by_product
from tillhouse.sources.catalog import register_external_table, write_database_table
from tillhouse.sources.csv_files import GZIP
from tillhouse.sources.scratch import scratch_scope
from tillhouse.sources.store import Store

log = logging.getLogger(__name__)

ENRICHED = "enriched_transactions"


def run_customer_analytics(
    raw: DataFrame,
    product_branches: DataFrame,
    directory: DataFrame,
    output: Store,
    table: str = ENRICHED,
    jdbc_url: str | None = None,
    jdbc_properties: Mapping[str, str] | None = None,
    compression: str = GZIP,
) -> int:
    """Clean and enrich the feed, overwrite three outputs in one commit, and return the row count.

    ``enriched_transactions`` contains all cleaned rows. It also replaces ``table`` in the Spark
    catalog, or in the database at ``jdbc_url``. ``transactions`` is a CSV export of the rows with a
    date and an amount, and ``customers`` is a CSV export of the corresponding customer scores. Pass
    database credentials in ``jdbc_properties``. ``compression`` applies to both CSV exports.
    """
    branch_locations = directory.drop("region", "department")
    with scratch_scope(output.spark):
        enriched = (
            clean_feed(raw)
            .transform(with_discount_and_margin)
            .transform(with_cohorts)
            .transform(
                enrich_by_product,
                product_branches,
                branch_locations,
                spread_by="src_seq",
            )
        )
        enriched_files = output.write(ENRICHED, enriched)
        materialized = output.read_files(enriched_files)
        exports = {
            "transactions": filter_scorable(materialized),
            "customers": partial(segment_customers, materialized),
        }
        export_files = output.write_all(exports, as_csv=True, compression=compression)
        output.commit({ENRICHED: enriched_files, **export_files})

    if jdbc_url:
        write_database_table(materialized, jdbc_url, table, properties=jdbc_properties)
    else:
        register_external_table(output, ENRICHED, table)
    row_count = materialized.count()
    log.info("Loaded %d rows into %s", row_count, table)
    return row_count
