"""Reports on incomplete orders. These require the core facts, as the mart contains only sales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bands import age_group
from tillhouse.functions.dates import day_of
from tillhouse.functions.labels import PENDING, UNKNOWN
from tillhouse.functions.numbers import line_amount, total
from tillhouse.operators.summaries import share_within
from tillhouse.warehouse.star import Star


def statuses_by_manager(core: Star) -> DataFrame:
    """Aggregate transactions by manager, product and status, ranked by count within each status."""
    branch_totals = core.facts.groupBy(
        "branch_id", "product_id", "transaction_status"
    ).agg(F.count("*").alias("transactions"), total(line_amount()).alias("amount"))
    group_columns = ["manager", "product_name"]
    manager_totals = (
        branch_totals.join(core.branches, "branch_id", "left")
        .join(core.products, "product_id", "left")
        .fillna(UNKNOWN, group_columns)
        .groupBy(*group_columns, "transaction_status")
        .agg(
            F.sum("transactions").alias("transactions"), total("amount").alias("amount")
        )
    )
    rank_window = Window.partitionBy("transaction_status").orderBy(
        F.desc("transactions")
    )
    return manager_totals.withColumns(
        {
            "status_share": share_within("transactions", *group_columns),
            "status_rank": F.rank().over(rank_window),
        }
    )


def pending_by_age(
    core: Star, statuses: Sequence[str] = (PENDING,), all_facts: DataFrame | None = None
) -> DataFrame:
    """Aggregate orders in ``statuses`` by branch and age bucket, with each group's oldest order.

    Ages are calculated as of the latest date in ``all_facts``, which defaults to ``core.facts``.
    """
    reference_facts = core.facts if all_facts is None else all_facts
    as_of_date = reference_facts.agg(day_of(F.max("transaction_date"))).scalar()
    daily_orders = (
        core.facts.filter(F.col("transaction_status").isin(list(statuses)))
        .groupBy("branch_id", day_of("transaction_date").alias("day"))
        .agg(
            F.count("*").alias("orders"),
            total(line_amount()).alias("amount"),
            F.min(F.struct("transaction_date", "transaction_id")).alias("oldest"),
        )
        .withColumn("age", F.datediff(as_of_date, "day"))
    )
    return (
        daily_orders.join(core.branches, "branch_id", "left")
        .fillna(UNKNOWN, ["manager", "branch"])
        .groupBy("manager", "branch", age_group("age").alias("age_group"))
        .agg(
            F.sum("orders").alias("orders"),
            total("amount").alias("amount"),
            F.max("age").alias("max_age_days"),
            F.min("oldest")["transaction_id"].alias("oldest_transaction_id"),
        )
    )
