"""Filter warehouse tables by a user's access grants and slicer selections.

A view is applied to the tables before a report reads them, so excluded rows do not contribute to
any metric or denominator.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.reporting.measures import selected
from tillhouse.reporting.security import SCOPE_ATTRIBUTES, Grant
from tillhouse.warehouse.customers import current_versions
from tillhouse.warehouse.star import Star


@dataclass(frozen=True)
class View:
    """An optional user for row-level security, plus slicers. An empty slicer applies no filter."""

    user_name: str | None = None
    products: Sequence[str] = ()
    segments: Sequence[str] = ()
    regions: Sequence[str] = ()
    statuses: Sequence[str] = ()

    @property
    def filters(self) -> dict[str, Sequence[str]]:
        """The selected values of each non-empty slicer, keyed by column name."""
        slicers = {
            "product_name": self.products,
            "segment": self.segments,
            "region": self.regions,
            "transaction_status": self.statuses,
        }
        return {name: values for name, values in slicers.items() if values}


def get_current_segments(customers: DataFrame) -> DataFrame:
    """Map each ``customer_sk`` to the ``segment`` of that customer's current version."""
    current_segments = current_versions(customers).select("customer_id", "segment")
    versions = customers.select("customer_sk", "customer_id")
    joined = lookup_join(
        versions, current_segments, "customer_id", "inner", spread_by="customer_sk"
    )
    return joined.drop("customer_id")


def filter_facts_by_view(
    star: Star, view: View, grants: Sequence[Grant] | None
) -> Star:
    """Filter the star schema's facts, using each fact's branch and its buyer's current segment.

    ``grants`` are those of the view's user, or None if the view has no user.
    """
    required_columns = {
        *view.filters,
        *(SCOPE_ATTRIBUTES if grants is not None else ()),
    }
    if not required_columns:
        return star
    lookups = {
        "product_id": star.products.select("product_id", "product_name"),
        "branch_id": star.branches.select("branch_id", "city", "branch", "region"),
    }
    if "segment" in required_columns:
        lookups["customer_sk"] = materialize_lookup(
            get_current_segments(star.customers)
        )
    fact_struct = F.struct("*").alias("fact")
    facts = star.facts.select(
        fact_struct, "transaction_id", "transaction_status", *lookups
    )
    for join_key, lookup in lookups.items():
        facts = lookup_join(facts, lookup, join_key, spread_by="transaction_id")
    return star.with_facts(
        facts.filter(selected(view.filters) & _build_access_filter(grants)).select(
            "fact.*"
        )
    )


def filter_customers_by_view(
    customers: DataFrame, view: View, grants: Sequence[Grant] | None
) -> DataFrame:
    """Return all versions of the customers whose current location and segment match the view.

    The product and status slicers do not apply to customers.
    """
    filters = {
        name: values
        for name, values in view.filters.items()
        if name in customers.columns
    }
    if not filters and grants is None:
        return customers
    visible_customers = current_versions(customers).filter(
        selected(filters) & _build_access_filter(grants)
    )
    return lookup_join(
        customers,
        visible_customers.select("customer_id"),
        "customer_id",
        "semi",
        spread_by="customer_sk",
    )


def _build_access_filter(grants: Sequence[Grant] | None) -> Column:
    return F.lit(True) if grants is None else any_of(grant.shows() for grant in grants)
