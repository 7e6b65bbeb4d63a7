"""Shared definitions of sales and sales measures, used by every report.

A sale is a completed fact with a matching product and customer version. Its buyer is the customer
of that version, and its revenue is quantity times price, unrounded.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import all_of
from tillhouse.functions.dates import day_of, month_start
from tillhouse.functions.labels import COMPLETED
from tillhouse.functions.numbers import line_amount, safe_divide, total
from tillhouse.operators.joins import fits_broadcast, lookup_join
from tillhouse.operators.partitioning import repartition_for_aggregation
from tillhouse.schemas import LOCATION_COLUMNS
from tillhouse.warehouse.customers import current_versions
from tillhouse.warehouse.star import Star

# Attributes available for grouping and filtering sales.
PERIODS = {"day": day_of, "month": month_start, "quarter": F.quarter, "year": F.year}
PRODUCT_ATTRIBUTES = ("product_id", "product_name")
BRANCH_ATTRIBUTES = LOCATION_COLUMNS
# The tier of the customer version a sale references, and the buyer's current segment and tier.
BUYER_ATTRIBUTES = ("loaded_tier", "segment", "current_tier")
# Most buyers have only one or two sales in these periods, so pre-aggregation removes few rows.
_SHORT_PERIODS = {"day", "month"}


def get_sales_with_attributes(star: Star, *attributes: str) -> DataFrame:
    """Return sales with ``customer_id``, ``attributes``, and additive ``revenue`` and ``orders``.

    Only the required dimensions are joined. A row may be a pre-aggregate of several sales.
    """
    supported = {*PERIODS, *PRODUCT_ATTRIBUTES, *BRANCH_ATTRIBUTES, *BUYER_ATTRIBUTES}
    if unknown := set(attributes) - supported:
        raise ValueError(
            f"unknown attributes {sorted(unknown)}; choose from {sorted(supported)}"
        )
    sales = _join_sales_dimensions(star, attributes)
    if not star.is_mart or set(attributes) & set(BUYER_ATTRIBUTES):
        sales = _join_buyers(sales.drop("customer_id"), star.customers, attributes)
    return sales.select("customer_id", *attributes, "revenue", "orders")


def _join_sales_dimensions(star: Star, attributes: Sequence[str]) -> DataFrame:
    """Return completed facts with a matching product, adding the requested non-buyer attributes."""
    completed = star.facts.filter(F.col("transaction_status") == COMPLETED)
    products = star.products.select(*PRODUCT_ATTRIBUTES)
    facts = lookup_join(
        completed, products, "product_id", "inner", spread_by="transaction_id"
    )

    branch_columns = [name for name in attributes if name in BRANCH_ATTRIBUTES]
    if branch_columns and not star.is_mart:
        branches = star.branches.select("branch_id", *branch_columns)
        facts = lookup_join(
            facts.drop(*branch_columns),
            branches,
            "branch_id",
            spread_by="transaction_id",
        )

    # Reuse existing period partition columns so that filters on them allow partition pruning.
    missing_periods = [
        name for name in attributes if name in PERIODS and name not in facts.columns
    ]
    periods = {name: PERIODS[name]("transaction_date") for name in missing_periods}
    return facts.withColumns({**periods, "revenue": line_amount(), "orders": F.lit(1)})


def _join_buyers(
    sales: DataFrame, customers: DataFrame, attributes: Sequence[str]
) -> DataFrame:
    """Join sales to the customer dimension.

    If the dimension is too large to broadcast, sales are pre-aggregated by customer version to
    reduce the shuffle and avoid skew from hot keys such as house accounts. For short periods,
    pre-aggregation would only add memory pressure, so hot keys are spread across tasks instead.
    """
    tier = F.col("value_tier")
    versions = customers.select("customer_sk", "customer_id", tier.alias("loaded_tier"))
    lookups = {"customer_sk": versions}
    if {"segment", "current_tier"} & set(attributes):
        current_customers = current_versions(customers)
        lookups["customer_id"] = current_customers.select(
            "customer_id", "segment", tier.alias("current_tier")
        )

    join_types = {"customer_sk": "inner", "customer_id": "left"}
    if _SHORT_PERIODS & set(attributes):
        for key, lookup in lookups.items():
            sales = lookup_join(
                sales, lookup, key, join_types[key], spread_by="transaction_id"
            )
        return sales

    if all(map(fits_broadcast, lookups.values())):
        lookups = {key: F.broadcast(lookup) for key, lookup in lookups.items()}
    else:
        non_buyer_columns = [
            name for name in attributes if name not in BUYER_ATTRIBUTES
        ]
        sales = sales.groupBy("customer_sk", *non_buyer_columns).agg(
            *get_measures("revenue", "orders")
        )
    for key, lookup in lookups.items():
        sales = sales.join(lookup, key, join_types[key])
    return sales


def sales_per_buyer(star: Star, *attributes: str) -> DataFrame:
    """Aggregate ``get_sales_with_attributes`` to one row per buyer and attribute combination."""
    grain = ["customer_id", *attributes]
    sales = get_sales_with_attributes(star, *attributes)
    if _SHORT_PERIODS & set(attributes):
        sales = repartition_for_aggregation(sales, grain, star.facts.count())
    return sales.groupBy(*grain).agg(*get_measures("revenue", "orders"))


def get_measures(*names: str) -> list[Column]:
    """Return the named aggregates over ``get_sales_with_attributes`` rows, or all by default."""
    revenue = total("revenue")
    orders = total("orders", "long")
    buyers = F.count_distinct("customer_id")
    measures = {
        "revenue": revenue,
        "orders": orders,
        "buyers": buyers,
        "avg_order_value": F.zeroifnull(safe_divide(revenue, orders)),
        "arpu": safe_divide(revenue, buyers),
    }
    return [measures[name].alias(name) for name in names or measures]


def selected(filters: Mapping[str, Collection]) -> Column:
    """Build a slicer predicate that requires each filtered attribute to match a selected value."""
    return all_of(F.col(name).isin(list(values)) for name, values in filters.items())
