"""Audit log of completed loads.

The log stores per-load deltas to avoid recounting existing facts. Running totals are computed on
read. Bootstrapped tables are recorded with a null ``loaded_at``.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.numbers import line_amount, total
from tillhouse.operators.columns import union_tables
from tillhouse.schemas import LONG, TIMESTAMP, REVENUE, build_schema
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.warehouse.star import Star

_CORE_COUNTS = (
    "products",
    "branches",
    "customer_versions",
    "current_versions",
    "facts",
)
_METRIC_TYPES = {
    **dict.fromkeys(_CORE_COUNTS, LONG),
    "mart_sales": LONG,
    "mart_revenue": REVENUE,
}

LOAD_CHANGES = build_schema(loaded_at=TIMESTAMP, **_METRIC_TYPES)


def count_changes(
    added: Star,
    fact_counts: DataFrame,
    sales: DataFrame,
    loads: Sequence[datetime | None],
) -> DataFrame:
    """Return one ``LOAD_CHANGES`` row for each of ``loads``, including loads with no changes.

    ``added`` holds the merged dimensions, ``fact_counts`` holds the ``count`` of new facts by
    ``loaded_at`` and any other columns, and ``sales`` holds the corresponding mart rows.
    """
    schema = "loaded_at timestamp_ntz, is_due boolean"
    deltas = union_tables(
        create_lookup_table(
            sales.sparkSession, [(load, True) for load in loads], schema
        ),
        added.products.selectExpr("inserted_at AS loaded_at", "1 AS products"),
        added.branches.selectExpr("inserted_at AS loaded_at", "1 AS branches"),
        added.customers.selectExpr(
            "inserted_at AS loaded_at",
            "1 AS customer_versions",
            "int(is_current OR closed_at IS NOT NULL) AS current_versions",
        ),
        added.customers.dropna(subset="closed_at").selectExpr(
            "closed_at AS loaded_at", "-1 AS current_versions"
        ),
        fact_counts.select("loaded_at", F.col("count").alias("facts")),
        sales.groupBy("loaded_at").agg(
            F.count("*").alias("mart_sales"), total(line_amount()).alias("mart_revenue")
        ),
    )
    per_load = deltas.groupBy("loaded_at").agg(
        *(
            total(name, data_type).alias(name)
            for name, data_type in _METRIC_TYPES.items()
        ),
        F.max("is_due").alias("is_due"),
    )
    return per_load.filter("is_due").drop("is_due")


def compute_running_totals(changes: DataFrame) -> DataFrame:
    """Return the cumulative warehouse totals after each load and the number of facts it added."""
    cumulative_window = Window.orderBy("loaded_at")
    totals = changes.withColumn("facts_added", F.col("facts")).withColumns(
        {
            name: F.sum(name).over(cumulative_window).cast(data_type)
            for name, data_type in _METRIC_TYPES.items()
        }
    )
    return totals.dropna(subset="loaded_at").select(
        "loaded_at", *_CORE_COUNTS, "facts_added", "mart_sales", "mart_revenue"
    )


def summarize_load_additions(
    changes: DataFrame, quarantine_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Summarize each load's additions and its row count in each of ``quarantine_tables``."""
    quarantine_flags = (
        df.select("loaded_at", F.lit(1).alias(name))
        for name, df in quarantine_tables.items()
    )
    metrics = {
        **{name: name for name in quarantine_tables},
        "products_added": "products",
        "branches_added": "branches",
        "versions_added": "customer_versions",
        "versions_closed": F.col("customer_versions") - F.col("current_versions"),
        "facts_added": "facts",
        "sales_added": "mart_sales",
    }
    by_load = union_tables(
        changes.dropna(subset="loaded_at"), *quarantine_flags
    ).groupBy("loaded_at")
    return by_load.agg(
        *(total(column, LONG).alias(name) for name, column in metrics.items()),
        total("mart_revenue").alias("revenue_added"),
    )
