"""Query and repair customer history that may contain duplicates, overlaps and gaps.

Versions are first reduced to their distinct validity timestamps. These are load timestamps, so
each customer's window partition is bounded by the number of loads, regardless of duplicates.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_distinct_from
from tillhouse.operators.intervals import build_disjoint_periods
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.schemas import DIM_CUSTOMER
from tillhouse.sources.scratch import materialize


def get_tier_entries(customers: DataFrame) -> DataFrame:
    """Return the highest key and its tier for each customer and ``valid_from``.

    ``entries`` counts the versions in the group. ``previous`` is a struct of the preceding
    ``valid_from`` and ``value_tier``, or null for a customer's first row.
    """
    entries = customers.groupBy("customer_id", "valid_from").agg(
        F.max("customer_sk").alias("customer_sk"),
        F.max_by("value_tier", "customer_sk").alias("value_tier"),
        F.count("*").alias("entries"),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    return entries.withColumn(
        "previous", F.lag(F.struct("valid_from", "value_tier")).over(customer_window)
    )


def build_validity_timeline(customers: DataFrame) -> DataFrame:
    """Split customer history into disjoint periods, each with its effective ``customer_sk``.

    A period runs from ``since`` (inclusive) to ``until`` (exclusive, or null if open-ended). The
    highest key takes precedence where versions overlap. Gaps produce no rows.
    """
    intervals = customers.withColumnsRenamed(
        {"valid_from": "since", "valid_to": "until"}
    )
    return build_disjoint_periods(intervals, "customer_id", "customer_sk")


@dataclass(frozen=True)
class RepairResult:
    """The repaired dimension, with a ``merged_versions`` count per row, and the remapped facts."""

    customers: DataFrame
    facts: DataFrame


def repair_history(customers: DataFrame, facts: DataFrame) -> RepairResult:
    """Rebuild each customer's history as contiguous versions, one per tier change.

    Versions with the same ``valid_from`` merge into the highest key, and consecutive versions with
    the same tier merge into the first. Facts are remapped to the surviving version; those with a
    null or unknown ``customer_sk`` are unchanged.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    is_tier_change = F.col("previous").isNull() | is_distinct_from(
        "previous.value_tier", "value_tier"
    )
    survivor_sk = F.last(
        F.when(is_tier_change, F.col("customer_sk")), ignorenulls=True
    ).over(customer_window)
    entries = materialize(
        get_tier_entries(customers).select(
            "customer_id", "valid_from", "entries", survivor_sk.alias("survivor_sk")
        )
    )

    tier_periods = (
        entries.groupBy("customer_id", F.col("survivor_sk").alias("customer_sk"))
        .agg(
            F.min("valid_from").alias("valid_from"),
            F.sum("entries").alias("merged_versions"),
        )
        .withColumn("valid_to", F.lead("valid_from").over(customer_window))
        .select("customer_sk", "merged_versions", "valid_to")
        .withColumn("is_current", F.col("valid_to").isNull())
    )
    repaired = customers.drop("valid_to", "is_current", "merged_versions").join(
        tier_periods, "customer_sk"
    )

    versions = customers.select("customer_sk", "customer_id", "valid_from")
    key_mapping = (
        lookup_join(
            versions, entries, ["customer_id", "valid_from"], spread_by="customer_sk"
        )
        .filter(F.col("customer_sk") != F.col("survivor_sk"))
        .select("customer_sk", "survivor_sk")
    )
    mapped_facts = lookup_join(
        facts,
        materialize_lookup(key_mapping),
        "customer_sk",
        spread_by="transaction_id",
    )
    return RepairResult(
        customers=repaired.select(*DIM_CUSTOMER.names, "merged_versions"),
        facts=mapped_facts.withColumn(
            "customer_sk", F.coalesce("survivor_sk", "customer_sk")
        ).drop("survivor_sk"),
    )
