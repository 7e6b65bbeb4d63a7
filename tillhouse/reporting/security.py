"""Row-level security.

A Director can access all rows. An Operations Manager can access At Risk and Sleeping customers
matching the city, branch, or both, specified in their grant. Any other grant gives no access.

This filters results for a trusted caller; it does not restrict direct access to the files.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.bands import OVERDUE_DAYS
from tillhouse.functions.conditions import all_of
from tillhouse.functions.labels import WINBACK_SEGMENTS
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import top_k
from tillhouse.reporting.measures import get_measures, get_sales_with_attributes
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.warehouse.customers import current_versions
from tillhouse.warehouse.star import Star

DIRECTOR = "Director"
OPERATIONS_MANAGER = "Operations Manager"

SCOPE_ATTRIBUTES = ("city", "branch", "segment")

# Rows with the same city, branch and win-back flag are visible to the same users.
VISIBILITY_COLUMNS = ["city", "branch", "is_winback"]


def is_winback() -> Column:
    """Whether a row's ``segment`` is one that Operations Managers may see."""
    return F.coalesce(F.col("segment").isin(*WINBACK_SEGMENTS), F.lit(False))


@dataclass(frozen=True)
class Grant:
    """One user's role, and for an Operations Manager its scope."""

    role: str | None
    city: str | None = None
    branch: str | None = None

    def shows(self) -> Column:
        """Build this grant's access predicate over the ``SCOPE_ATTRIBUTES`` columns."""
        scope = {"city": self.city, "branch": self.branch}
        scope_filters = [
            F.col(name) == value for name, value in scope.items() if value is not None
        ]
        if self.role == OPERATIONS_MANAGER and scope_filters:
            return all_of([is_winback(), *scope_filters])
        return F.lit(self.role == DIRECTOR)


def get_user_grants(grants: DataFrame, user_name: str) -> list[Grant]:
    """Return a user's distinct grants, or an empty list for an unknown user."""
    user_grants = grants.filter(F.col("user_name") == user_name).select(
        "role_name", "city", "branch"
    )
    return [Grant(*row) for row in user_grants.distinct().collect()]


def _join_authorized_users(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Return one row per distinct input row and authorized ``user_name``.

    Each row is exploded into the scopes that allow access to it, so grants can be matched with an
    equi-join. A scope with null city and branch is unrestricted, and only Directors have it.
    """
    is_director = F.col("role_name") == DIRECTOR
    has_location = F.coalesce("city", "branch").isNotNull()
    valid_grants = grants.filter(
        is_director | (F.col("role_name") == OPERATIONS_MANAGER) & has_location
    )
    user_scopes = valid_grants.select(
        "user_name",
        F.when(~is_director, F.col("city")).alias("scope_city"),
        F.when(~is_director, F.col("branch")).alias("scope_branch"),
    )

    def build_scope(by_city: bool, by_branch: bool) -> Column:
        return F.struct(
            F.when(F.col("is_winback") & by_city, F.col("city")).alias("scope_city"),
            F.when(F.col("is_winback") & by_branch, F.col("branch")).alias(
                "scope_branch"
            ),
        )

    row_scopes = F.array(
        *(
            build_scope(by_city, by_branch)
            for by_city in (False, True)
            for by_branch in (False, True)
        )
    )
    exploded = df.select("*", F.inline(F.array_distinct(row_scopes)))
    authorized = lookup_join(
        exploded, user_scopes, ["scope_city", "scope_branch"], "inner", null_safe=True
    )
    return authorized.select("user_name", *df.columns).distinct()


def expand_by_authorized_user(df: DataFrame, grants: DataFrame) -> DataFrame:
    """Join materialized rows to each authorized ``user_name`` on ``VISIBILITY_COLUMNS``."""
    user_access = materialize_lookup(
        _join_authorized_users(df.select(*VISIBILITY_COLUMNS).distinct(), grants)
    )
    return lookup_join(df, user_access, VISIBILITY_COLUMNS, "inner", null_safe=True)


def kpis_per_user(star: Star, grants: DataFrame) -> DataFrame:
    """Compute revenue, orders, buyers and order value over each user's visible sales (0 if none)."""
    null_location = create_lookup_table(
        grants.sparkSession, [(None, None)], "city string, branch string"
    )
    locations = star.branches.select("city", "branch").union(null_location)
    visibility_keys = locations.withColumn(
        "is_winback", F.explode(F.lit([True, False]))
    )
    user_access = _join_authorized_users(visibility_keys, grants)
    buyer_totals = (
        get_sales_with_attributes(star, *SCOPE_ATTRIBUTES)
        .withColumn("is_winback", is_winback())
        .groupBy("customer_id", *VISIBILITY_COLUMNS)
        .agg(*get_measures("revenue", "orders"))
    )
    visible_totals = lookup_join(
        buyer_totals,
        materialize_lookup(user_access),
        VISIBILITY_COLUMNS,
        "inner",
        null_safe=True,
        spread_by="customer_id",
    )
    with_all_users = visible_totals.unionByName(
        grants.select("user_name"), allowMissingColumns=True
    )
    return with_all_users.groupBy("user_name").agg(
        *get_measures("revenue", "orders", "buyers", "avg_order_value")
    )


def call_queues(
    customers: DataFrame,
    grants: DataFrame,
    length: int = 50,
    overdue_days: int = OVERDUE_DAYS,
) -> DataFrame:
    """Return the ``length`` highest-spending overdue customers visible to each user.

    A customer in a user's top k is also in the top k of their visibility group, so only each
    group's top k are joined to users.
    """
    spend_order = [F.desc_nulls_last("monetary"), "customer_id"]
    output_columns = ["customer_id", "segment", "city", "branch", "recency", "monetary"]
    overdue = current_versions(customers).filter(F.col("recency") > overdue_days)
    candidates = overdue.select(*output_columns, is_winback().alias("is_winback"))
    top_candidates = _join_authorized_users(
        top_k(candidates, VISIBILITY_COLUMNS, spend_order, length), grants
    )
    queues = top_k(top_candidates, ["user_name"], spend_order, length, "queue_position")
    return queues.select("user_name", "queue_position", *output_columns)
