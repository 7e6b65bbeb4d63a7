"""Restate loaded data for late-arriving customers, late corrections and inconsistent history.

Fact loads are insert-only. These steps update existing facts in the core and the mart in a single
commit, rewriting only the affected year partitions. Each step is idempotent.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of, is_distinct_from, first_match
from tillhouse.functions.dates import day_of
from tillhouse.functions.labels import COMPLETED, UNSPECIFIED_STATUS
from tillhouse.functions.numbers import line_amount
from tillhouse.operators.columns import conform_to_schema
from tillhouse.operators.joins import (
    join_batch_to_table,
    lookup_join,
    materialize_lookup,
)
from tillhouse.operators.key_filter import split_candidate_matches, anti_join
from tillhouse.operators.ranking import keep_first
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableFiles
from tillhouse.warehouse.customers import write_versions
from tillhouse.warehouse.facts import write_by_year
from tillhouse.warehouse.history import repair_history
from tillhouse.warehouse.layers import (
    CORRECTIONS,
    FACTS,
    TABLE_SCHEMAS,
    RELINKED_FACTS,
    SALES,
    STAGED_SCORES,
    STAGED_TRANSACTIONS,
    Warehouse,
    map_to_core_and_mart,
)
from tillhouse.warehouse.mart import sales_table
from tillhouse.warehouse.preparation import delivered_rows

# Fact columns that a correction can update, keyed by their name in the audit trail.
_CORRECTABLE_COLUMNS = {
    "quantity": "quantity",
    "price": "price",
    "status": "transaction_status",
}


def relink_facts(warehouse: Warehouse) -> None:
    """Link early-arriving facts to the first version of their customer loaded after them.

    Facts do not store the customer id, so it is looked up in their staged source rows. The ids of
    the relinked facts are appended to ``RELINKED_FACTS``.
    """
    core = warehouse.core()
    fact_keys = ["loaded_at", "transaction_id"]
    with scratch_scope(warehouse.spark):
        is_unlinked = F.col("customer_sk").isNull() & F.col("loaded_at").isNotNull()
        unlinked = materialize(core.facts.filter(is_unlinked))
        staged = warehouse.read(STAGED_TRANSACTIONS)
        trimmed = staged.withColumn("transaction_id", F.trim("transaction_id"))
        source_rows, _ = split_candidate_matches(trimmed, unlinked, fact_keys)
        customer_ids = delivered_rows(materialize(source_rows)).select(
            *fact_keys, "customer_id"
        )

        scores_by_customer = warehouse.read(STAGED_SCORES).groupBy(
            F.trim("customer_id").alias("customer_id")
        )
        first_loads = scores_by_customer.agg(F.min("loaded_at").alias("valid_from"))
        versions = core.customers.groupBy(*first_loads.columns).agg(
            F.max("customer_sk").alias("first")
        )
        linked = lookup_join(
            materialize(unlinked.join(customer_ids, fact_keys)),
            materialize_lookup(versions.join(first_loads, first_loads.columns)),
            "customer_id",
            "inner",
            condition=F.col("valid_from") > F.col("loaded_at"),
            spread_by="transaction_id",
        )
        changed = materialize(linked.withColumn("customer_sk", F.col("first")))
        audit_files = warehouse.write(RELINKED_FACTS, changed.select("transaction_id"))
        _restate_facts(
            warehouse,
            changed,
            {RELINKED_FACTS: warehouse.appended(RELINKED_FACTS, audit_files)},
        )


def correct_facts(warehouse: Warehouse) -> None:
    """Update each fact with the latest quantity, price and status delivered for its id and day.

    Missing or invalid values in that delivery leave the existing values unchanged. The old and new
    values are appended to ``CORRECTIONS``.
    """
    core = warehouse.core()
    day = day_of("transaction_date")
    delivered = delivered_rows(warehouse.read(STAGED_TRANSACTIONS)).withColumn(
        "day", day
    )
    candidates = keep_first(
        delivered, ["transaction_id", "day"], [F.desc("loaded_at")]
    ).select(
        "transaction_id",
        "day",
        F.col("loaded_at").alias("corrected_at"),
        F.col("quantity").alias("new_quantity"),
        F.col("price").alias("new_price"),
        F.nullif("transaction_status", F.lit(UNSPECIFIED_STATUS)).alias("new_status"),
    )
    update_exprs = {}
    for name, column in _CORRECTABLE_COLUMNS.items():
        update_exprs[f"old_{name}"] = F.col(column)
        update_exprs[f"new_{name}"] = update_exprs[column] = F.coalesce(
            f"new_{name}", column
        )
    has_changed = any_of(
        is_distinct_from(f"old_{name}", f"new_{name}") for name in _CORRECTABLE_COLUMNS
    )

    def apply_corrections(updates: DataFrame, facts: DataFrame) -> DataFrame:
        matched = join_batch_to_table(updates, facts, "transaction_id", "left")
        return (
            matched.filter(day == F.col("day"))
            .withColumns(update_exprs)
            .filter(has_changed)
        )

    with scratch_scope(warehouse.spark):
        # Detect changes using only the compared columns, then read full rows for affected facts.
        projected = core.facts.select(
            "transaction_id", "transaction_date", *_CORRECTABLE_COLUMNS.values()
        )
        candidates = materialize(candidates).withColumn(
            "offer", F.struct(*candidates.columns)
        )
        corrections = materialize(
            apply_corrections(candidates, projected).select("offer.*").distinct()
        )
        affected, _ = split_candidate_matches(
            core.facts, corrections, ["transaction_id"]
        )
        changed = enriched = materialize(apply_corrections(corrections, affected))
        for key, dimension in {
            "customer_sk": core.customers,
            "product_id": core.products,
        }.items():
            dimension_keys = dimension.select(key, F.lit(True).alias(f"has_{key}"))
            enriched = lookup_join(
                enriched, dimension_keys, key, spread_by="transaction_id"
            )
        audit_files = warehouse.write(CORRECTIONS, _build_audit_trail(enriched))
        _restate_facts(
            warehouse,
            changed,
            {CORRECTIONS: warehouse.appended(CORRECTIONS, audit_files)},
        )


def _build_audit_trail(changed: DataFrame) -> DataFrame:
    def is_sale(prefix: str) -> Column:
        is_completed = F.col(f"{prefix}_status") == COMPLETED
        return is_completed & F.col("has_customer_sk") & F.col("has_product_id")

    def compute_revenue(prefix: str) -> Column:
        return F.when(
            is_sale(prefix), line_amount(f"{prefix}_quantity", f"{prefix}_price")
        ).otherwise(0)

    was_in_mart = is_sale("old")
    is_in_mart = is_sale("new")
    change_types = [
        (was_in_mart & is_in_mart, "restated"),
        (is_in_mart, "added"),
        (was_in_mart, "removed"),
    ]
    impact_columns = {
        "mart_change": first_match(change_types, "none"),
        "revenue_change": compute_revenue("new") - compute_revenue("old"),
    }
    return conform_to_schema(
        changed.withColumns(impact_columns), TABLE_SCHEMAS[CORRECTIONS]
    )


def repair_customers(warehouse: Warehouse) -> None:
    """Apply ``repair_history`` to the customer dimension and remap its keys in facts and sales."""
    core = warehouse.core()
    with scratch_scope(warehouse.spark):
        facts = core.facts.withColumn("former_sk", F.col("customer_sk"))
        repaired = repair_history(core.customers, facts)
        remapped = materialize(
            repaired.facts.filter(is_distinct_from("former_sk", "customer_sk"))
        )
        dimension_files = map_to_core_and_mart(
            {"dim_customer": write_versions(warehouse, repaired.customers)}
        )
        if not _restate_facts(warehouse, remapped, dimension_files):
            warehouse.commit(dimension_files)


def _restate_facts(
    warehouse: Warehouse, changed: DataFrame, extra_tables: Mapping[str, TableFiles]
) -> bool:
    """Commit changed facts with ``extra_tables``. Return False without a commit if none changed."""
    changed = conform_to_schema(changed, TABLE_SCHEMAS[FACTS])
    years = [row.year for row in changed.select("year").distinct().collect()]
    if not years:
        return False
    tables = dict(extra_tables)
    sales = sales_table(warehouse.core().with_facts(changed), "loaded_at", "year")
    for name, updates in {FACTS: changed, SALES: sales}.items():
        existing = warehouse.read(name).filter(F.col("year").isin(years))
        unchanged = anti_join(existing, changed, "transaction_id")
        files = write_by_year(warehouse, name, unchanged.unionByName(updates))
        tables[name] = warehouse.with_partitions_replaced(
            name, files, [f"year={y}" for y in years]
        )
    warehouse.commit(tables, aggregated_loads=None)
    return True
