"""Build facts from prepared loads. Facts are insert-only: the first row for each ID is retained."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import (
    join_batch_to_table,
    lookup_join,
    materialize_lookup,
)
from tillhouse.operators.ranking import drop_duplicates
from tillhouse.schemas import FACT_TRANSACTIONS, LOCATION_COLUMNS, PLACE_COLUMNS
from tillhouse.session import unsorted_writes
from tillhouse.sources.store import Store, TableFiles
from tillhouse.warehouse.star import Star


def get_new_transactions(prepared: DataFrame, facts: DataFrame) -> DataFrame:
    """Return the row from the earliest load for each transaction ID not already in ``facts``."""
    stored_ids = facts.select("transaction_id")
    return join_batch_to_table(
        deduplicate_transactions(prepared), stored_ids, "transaction_id", "anti"
    )


def deduplicate_transactions(prepared: DataFrame) -> DataFrame:
    """Deduplicate by ID, keeping the earliest load's row. The input is read more than once."""
    return drop_duplicates(prepared, ["transaction_id"], ["loaded_at"])


def resolve_keys(
    transactions: DataFrame, merged: Star, customer_counts: DataFrame | None = None
) -> DataFrame:
    """Look up the transactions' surrogate keys in the dimensions their loads were merged into.

    Each fact references the customer version that was current just after its own load, if any.
    ``branch_id`` is null if any of ``PLACE_COLUMNS`` is null. ``customer_counts`` is passed to
    ``lookup_join`` as ``key_counts``.
    """
    products = merged.products.groupBy("product_name").agg(
        F.min("product_id").alias("product_id")
    )
    branches = merged.branches.groupBy(*PLACE_COLUMNS).agg(
        F.min("branch_id").alias("branch_id")
    )
    customer_versions = (
        merged.customers.filter(F.col("is_current") | F.col("closed_at").isNotNull())
        .groupBy("customer_id", "inserted_at", "closed_at")
        .agg(F.max("customer_sk").alias("customer_sk"))
    )
    inserted_at = F.col("inserted_at")
    closed_at = F.col("closed_at")
    loaded_at = F.col("loaded_at")
    current_at_load = (inserted_at.isNull() | (inserted_at <= loaded_at)) & (
        closed_at.isNull() | (loaded_at < closed_at)
    )

    skew_options = {"spread_by": "transaction_id"}
    facts = lookup_join(
        transactions,
        materialize_lookup(customer_versions),
        "customer_id",
        condition=current_at_load,
        key_counts=customer_counts,
        **skew_options,
    )
    facts = lookup_join(facts, products, "product_name", **skew_options)
    facts = lookup_join(facts, branches, PLACE_COLUMNS, **skew_options)
    return facts.select(*FACT_TRANSACTIONS.names, "loaded_at")


def denormalize_facts(star: Star) -> DataFrame:
    """Join facts to their customer version, product and branch, with nulls where unmatched."""
    versions = star.customers.select(
        "customer_sk", "customer_id", "value_tier", "segment", "valid_from"
    )
    dimensions = {
        "customer_sk": versions,
        "product_id": star.products,
        "branch_id": star.branches,
    }
    denormalized = star.facts.drop("customer_id", *LOCATION_COLUMNS)
    for join_key, dimension in dimensions.items():
        denormalized = lookup_join(
            denormalized, dimension, join_key, spread_by="transaction_id"
        )
    return denormalized


def write_by_year(store: Store, name: str, facts: DataFrame) -> TableFiles:
    """Write facts partitioned by a derived ``year`` column so reports can prune partitions."""
    facts_with_year = facts.withColumn("year", F.year("transaction_date"))
    with unsorted_writes(facts.sparkSession):
        return store.write(name, facts_with_year, partition_by=["year"])
