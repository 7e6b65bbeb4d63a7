"""Data quality audits for the stored warehouse and the expected impact of unprocessed loads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import (
    is_distinct_from,
    first_match,
    concat_matching_names,
)
from tillhouse.functions.labels import COMPLETED
from tillhouse.functions.numbers import line_amount, total
from tillhouse.operators.columns import union_tables
from tillhouse.operators.constraints import check_foreign_key
from tillhouse.operators.joins import (
    join_batch_to_table,
    lookup_join,
    materialize_lookup,
)
from tillhouse.operators.summaries import share_within
from tillhouse.schemas import AMOUNT, PLACE_COLUMNS, REVENUE
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.facts import get_new_transactions
from tillhouse.warehouse.preparation import with_defect_reason
from tillhouse.warehouse.star import Star

REPLAY_COMPARISON_COLUMNS = (
    "transaction_date",
    "quantity",
    "price",
    "transaction_status",
)


def count_integrity_violations(core: Star) -> DataFrame:
    """Count ``violations`` per integrity ``rule`` for keys, branches and customer history."""
    foreign_key_checks = {
        "orphan_customer": check_foreign_key(core.facts, core.customers, "customer_sk"),
        "orphan_product": check_foreign_key(core.facts, core.products, "product_id"),
        "orphan_branch": check_foreign_key(core.facts, core.branches, "branch_id"),
    }
    distinct_place_count = F.count_distinct(F.struct(*PLACE_COLUMNS))
    violation_counts = union_tables(
        core.facts.agg(
            F.count_if(F.col("customer_sk").isNull()).alias("null_customer"),
            F.count_if(F.col("branch_id").isNull()).alias("null_branch"),
        ),
        *(
            result.select(F.col("row_count").alias(rule))
            for rule, result in foreign_key_checks.items()
        ),
        core.branches.agg(
            (F.count("*") - distinct_place_count).alias("repeated_place")
        ),
        _count_history_violations(core.customers),
    )
    totals = violation_counts.agg(
        *(total(rule, "long").alias(rule) for rule in violation_counts.columns)
    )
    return totals.unpivot([], totals.columns, "rule", "violations")


def _count_history_violations(customers: DataFrame) -> DataFrame:
    """Count violations per customer, comparing consecutive versions ordered by time and key.

    Versions with the same ``valid_from`` are pre-aggregated. All but the last in a group are
    followed by a version with the same start, so only the last is compared with the next group.
    """

    def flag_overlap_and_gap(end_col: str, next_start_col: str) -> dict[str, Column]:
        end_time = F.col(end_col)
        start_time = F.col(next_start_col)
        overlap = start_time.isNotNull() & (end_time.isNull() | (end_time > start_time))
        conditions = {"overlap": overlap, "gap": end_time < start_time}
        return {
            name: F.when(condition, 1).otherwise(0)
            for name, condition in conditions.items()
        }

    counts_by_start = customers.groupBy("customer_id", "valid_from").agg(
        F.count_if("is_current").alias("current"),
        F.count_if(F.col("is_current") != F.col("valid_to").isNull()).alias(
            "flag_mismatch"
        ),
        F.max_by("valid_to", "customer_sk").alias("last_end"),
        *(
            F.sum(flag).alias(name)
            for name, flag in flag_overlap_and_gap("valid_to", "valid_from").items()
        ),
    )
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    assumed = flag_overlap_and_gap("last_end", "valid_from")
    actual = flag_overlap_and_gap("last_end", "next_start")
    return (
        counts_by_start.withColumn(
            "next_start", F.lead("valid_from").over(customer_window)
        )
        .groupBy("customer_id")
        .agg(
            (F.sum("current") > 1).cast("long").alias("several_current"),
            (F.sum("current") == 0).cast("long").alias("no_current"),
            F.sum("flag_mismatch").alias("flag_mismatch"),
            *(
                F.sum(F.col(name) - assumed[name] + actual[name]).alias(name)
                for name in actual
            ),
        )
        .drop("customer_id")
    )


def reconcile_row_counts(staged: DataFrame, facts: DataFrame) -> DataFrame:
    """Count staged rows per load and outcome: invalid, duplicate, replayed, stored or inserted."""
    valid_id = F.when(F.col("defect").isNull(), F.trim("transaction_id")).alias(
        "transaction_id"
    )
    staged_counts = materialize(
        with_defect_reason(staged).groupBy("loaded_at", "defect", valid_id).count()
    )
    stored_ids = facts.select("transaction_id", F.lit(True).alias("is_stored"))
    first_load = F.min("loaded_at").over(Window.partitionBy("transaction_id"))
    first_row_outcome = first_match(
        [
            (F.col("is_stored"), "already_stored"),
            (F.col("loaded_at") > first_load, "replayed"),
        ],
        "inserted",
    )

    def build_outcome_count(outcome: Column, row_count: Column) -> Column:
        return F.struct(
            F.coalesce("defect", outcome).alias("outcome"), row_count.alias("rows")
        )

    # A defect applies to every row in a group. Otherwise, rows after an ID's first are duplicates.
    outcome_counts = F.array(
        build_outcome_count(F.col("of_first_row"), F.lit(1).cast("long")),
        build_outcome_count(F.lit("repeat_in_load"), F.col("count") - 1),
    )
    outcomes = (
        join_batch_to_table(staged_counts, stored_ids, "transaction_id", "left")
        .withColumn("of_first_row", first_row_outcome)
        .select("loaded_at", F.inline(outcome_counts))
        .groupBy("loaded_at", "outcome")
        .agg(F.sum("rows").alias("row_count"))
        .filter(F.col("row_count") > 0)
    )
    return outcomes.withColumn("share", share_within("row_count", "loaded_at"))


def find_ignored_corrections(prepared: DataFrame, facts: DataFrame) -> DataFrame:
    """Return replayed rows that differ from the retained fact, along with the differences."""
    values = F.struct(*REPLAY_COMPARISON_COLUMNS)
    transaction_window = Window.partitionBy("transaction_id").orderBy("loaded_at")
    incoming = prepared.select("loaded_at", "transaction_id", values.alias("offered"))
    stored = facts.select("transaction_id", values.alias("stored"))
    compared = join_batch_to_table(
        materialize_lookup(incoming), stored, "transaction_id", "left"
    ).withColumns(
        {
            "kept": F.coalesce("stored", F.first("offered").over(transaction_window)),
            "kept_loaded_at": F.when(
                F.col("stored").isNull(), F.first("loaded_at").over(transaction_window)
            ),
        }
    )
    changed = {
        name: is_distinct_from(f"offered.{name}", f"kept.{name}")
        for name in REPLAY_COMPARISON_COLUMNS
    }
    incoming_amount, retained_amount = (
        line_amount(f"{row}.quantity", f"{row}.price") for row in ("offered", "kept")
    )
    return compared.filter(is_distinct_from("offered", "kept")).select(
        "loaded_at",
        "transaction_id",
        "kept_loaded_at",
        concat_matching_names(changed).alias("differing_fields"),
        F.col("kept.transaction_status").alias("kept_status"),
        F.col("offered.transaction_status").alias("offered_status"),
        (incoming_amount - retained_amount).cast(REVENUE).alias("amount_change"),
    )


def find_early_arriving_facts(
    prepared: DataFrame, scores: DataFrame, core: Star
) -> DataFrame:
    """Return new facts with no customer at load time, with missed revenue and customer arrival."""
    customer_records = union_tables(
        core.customers.filter("is_current").select("customer_id", "is_current"),
        scores.select("customer_id", "loaded_at"),
    )
    arrivals = customer_records.groupBy("customer_id").agg(
        F.max("is_current").alias("is_stored"),
        F.min("loaded_at").alias("customer_arrived_at"),
    )
    missed_revenue = F.when(
        F.col("transaction_status") == COMPLETED, line_amount()
    ).otherwise(0)
    new_facts = get_new_transactions(prepared, core.facts).select(
        "transaction_id",
        "loaded_at",
        "customer_id",
        missed_revenue.cast(AMOUNT).alias("missed_revenue"),
    )
    arrived_at = F.col("customer_arrived_at")
    return (
        lookup_join(materialize(new_facts), materialize_lookup(arrivals), "customer_id")
        .filter(
            F.col("is_stored").isNull()
            & (arrived_at.isNull() | (arrived_at > F.col("loaded_at")))
        )
        .select(
            "transaction_id", "loaded_at", "customer_id", arrived_at, "missed_revenue"
        )
    )
