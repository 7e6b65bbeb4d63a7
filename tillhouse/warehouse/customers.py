"""SCD Type 2 customer dimension, with a new version for each change of value tier.

A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). Each customer's
window partition contains at most one row per load.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import is_distinct_from, first_match
from tillhouse.operators.columns import union_tables, override_where
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import keep_first
from tillhouse.schemas import CUSTOMER_PLACE_COLUMNS, DIM_CUSTOMER, SCORE_TYPES
from tillhouse.session import unsorted_writes
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, TableFiles
from tillhouse.warehouse.dimensions import assign_surrogate_keys

# Changes to these columns create a new version. Other scores keep the version's initial values.
TRACKED_COLUMNS = ("value_tier",)


def current_versions(customers: DataFrame) -> DataFrame:
    """Return each customer's current version, using the highest key if old loads left several."""
    return keep_first(
        customers.filter("is_current"), ["customer_id"], [F.desc("customer_sk")]
    )


def detect_new_versions(
    scores: DataFrame, current: DataFrame, tracked: Sequence[str] = TRACKED_COLUMNS
) -> DataFrame:
    """Return the score rows that start a new version, with ``valid_from`` and ``valid_to``.

    A row starts a version if its ``tracked`` columns differ from the customer's previous row or,
    for their first row, from their ``current`` version, which is included as the ``former`` struct.
    """
    current_lookup = current.select(
        "customer_id", F.struct(*current.columns).alias("former")
    )
    customer_window = Window.partitionBy("customer_id").orderBy("loaded_at")
    incoming_values = F.struct(*tracked)
    stored_values = F.when(
        F.col("former").isNotNull(), F.struct(*(f"former.{name}" for name in tracked))
    )
    return (
        scores.join(current_lookup, "customer_id", "left")
        .withColumn(
            "_before",
            F.coalesce(F.lag(incoming_values).over(customer_window), stored_values),
        )
        .filter(is_distinct_from("_before", incoming_values))
        .withColumns(
            {
                "valid_from": F.col("loaded_at"),
                "valid_to": F.lead("loaded_at").over(customer_window),
            }
        )
        .drop("_before")
    )


def merge_versions(
    customers: DataFrame,
    scores: DataFrame,
    prepared: DataFrame,
    reserved: int = 0,
    tracked: Sequence[str] = TRACKED_COLUMNS,
) -> DataFrame:
    """Merge typed ``scores`` from any number of loads into the dimension, oldest first.

    A new version takes the location of the customer's latest transaction in its load, falling back
    to their previous location. ``inserted_at`` and ``closed_at`` identify the loads in this merge
    that inserted and closed a version.
    """
    latest_first = [F.desc("transaction_date"), F.desc("transaction_id")]
    latest_places = keep_first(
        prepared, ["loaded_at", "customer_id"], latest_first
    ).select(
        "loaded_at", "customer_id", F.struct(*CUSTOMER_PLACE_COLUMNS).alias("place")
    )
    scores_with_place = scores.join(latest_places, ["loaded_at", "customer_id"], "left")
    lookup_columns = dict.fromkeys(["customer_id", *tracked, *CUSTOMER_PLACE_COLUMNS])
    current = current_versions(customers).select(*lookup_columns)

    customer_window = Window.partitionBy("customer_id").orderBy("loaded_at")
    previous_place = F.struct(*(f"former.{name}" for name in CUSTOMER_PLACE_COLUMNS))
    changes = materialize(
        detect_new_versions(scores_with_place, current, tracked)
        .withColumn(
            "place",
            F.coalesce(F.last("place", True).over(customer_window), previous_place),
        )
        .select("customer_id", *SCORE_TYPES, "place.*", "valid_from", "valid_to")
    )
    order_by = ["valid_from", "customer_id"]
    new_versions = assign_surrogate_keys(
        changes, customers, "customer_sk", order_by, reserved
    ).withColumns(
        {
            "is_current": F.col("valid_to").isNull(),
            "inserted_at": F.col("valid_from"),
            "closed_at": F.col("valid_to"),
        }
    )
    return union_tables(
        _close_superseded_versions(customers, new_versions), new_versions
    )


def _close_superseded_versions(
    customers: DataFrame, new_versions: DataFrame
) -> DataFrame:
    close_times = new_versions.groupBy("customer_id").agg(
        F.min("valid_from").alias("closed_at")
    )
    existing_versions = lookup_join(
        customers.select(*DIM_CUSTOMER.names),
        materialize_lookup(close_times),
        "customer_id",
        condition=F.col("is_current"),
        spread_by="customer_sk",
    )
    updates = {"valid_to": F.col("closed_at"), "is_current": False}
    return override_where(existing_versions, F.col("closed_at").isNotNull(), updates)


def write_versions(store: Store, customers: DataFrame) -> TableFiles:
    """Write versions partitioned by ``is_current``, so a load only replaces the current ones."""
    with unsorted_writes(customers.sparkSession):
        return store.write("core/dim_customer", customers, partition_by=["is_current"])


def preview_changes(customers: DataFrame, load_scores: DataFrame) -> DataFrame:
    """Classify how one load of typed scores would change each incoming or current customer."""

    def select_for_comparison(df: DataFrame, prefix: str) -> DataFrame:
        return df.select(
            "customer_id",
            F.lit(True).alias(f"is_{prefix}"),
            F.col("value_tier").alias(f"{prefix}_tier"),
            F.col("segment").alias(f"{prefix}_segment"),
        )

    change_rules = [
        (F.col("is_old").isNull(), "new"),
        (F.col("is_new").isNull(), "absent"),
        (is_distinct_from("old_tier", "new_tier"), "tier_changed"),
        (is_distinct_from("old_segment", "new_segment"), "segment_only"),
    ]
    old = select_for_comparison(current_versions(customers), "old")
    new = select_for_comparison(load_scores, "new")
    return old.join(new, "customer_id", "full").select(
        "customer_id",
        first_match(change_rules, "unchanged").alias("change"),
        "old_tier",
        "new_tier",
        "old_segment",
        "new_segment",
    )
