"""Complete dashboard pages for all users in one batch, with row-level security applied.

Rows with the same ``VISIBILITY_COLUMNS`` values share an access scope, so facts are pre-aggregated
by scope before being expanded per authorized user. This keeps the cost of processing facts
independent of the number of users.
"""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.bands import OVERDUE_DAYS, age_group, inactivity_severity
from tillhouse.functions.dates import day_of
from tillhouse.functions.labels import AT_RISK, UNKNOWN
from tillhouse.functions.numbers import line_amount, safe_divide, total
from tillhouse.operators.columns import union_tables, conform_to_schema
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.ranking import rank_rows
from tillhouse.operators.summaries import total_within
from tillhouse.reporting.measures import (
    get_measures,
    get_sales_with_attributes,
    selected,
)
from tillhouse.reporting.security import (
    VISIBILITY_COLUMNS,
    SCOPE_ATTRIBUTES,
    expand_by_authorized_user,
    is_winback,
)
from tillhouse.reporting.views import get_current_segments
from tillhouse.sources.scratch import materialize
from tillhouse.warehouse.customers import current_versions
from tillhouse.warehouse.star import Star

# Grouping attributes for each visual on the executive pages.
EXECUTIVE_VISUALS = {
    "total": (),
    "product": ("product_name",),
    "segment": ("segment",),
    "quarter": ("year", "quarter"),
    "map": ("country", "city", "lat", "lon", "product_name"),
    "manager": ("manager",),
    "branch": ("manager", "branch", "city"),
    "branch_product": ("manager", "branch", "city", "product_name"),
}

_OPERATIONS_KEY = ("user_name", "visual", "item", "detail")


def executive_pages(
    star: Star, grants: DataFrame, filters: Mapping[str, Collection]
) -> DataFrame:
    """Compute measures per user, visual and group over the filtered sales each user can access.

    Shares are relative to the user's filtered revenue and to all revenue visible to them. Quarter
    rows include growth over the previous calendar quarter.
    """
    group_columns = list(
        dict.fromkeys(name for names in EXECUTIVE_VISUALS.values() for name in names)
    )
    sales = get_sales_with_attributes(
        star, *dict.fromkeys([*group_columns, *filters, *SCOPE_ATTRIBUTES])
    )
    # Filtered-out sales only count towards the visible total, so their detail columns are dropped.
    detail = F.struct(
        "customer_id",
        *(name for name in group_columns if name not in VISIBILITY_COLUMNS)
    )
    aggregated_sales = materialize(
        sales.withColumn("is_winback", is_winback())
        .groupBy(
            *VISIBILITY_COLUMNS, F.when(selected(filters), detail).alias("selected")
        )
        .agg(*get_measures("revenue", "orders"))
    )
    scope_totals = materialize_lookup(
        aggregated_sales.groupBy(*VISIBILITY_COLUMNS).agg(*get_measures("revenue"))
    )
    visible_by_user = expand_by_authorized_user(scope_totals, grants).groupBy(
        "user_name"
    )
    filtered_sales = (
        aggregated_sales.dropna(subset="selected")
        .select("*", "selected.*")
        .drop("selected")
    )

    def build_grouping_key(visual: str, by: Sequence[str]) -> Column:
        attributes = (
            F.when(F.lit(name in by), F.col(name)).alias(name) for name in group_columns
        )
        return F.struct(F.lit(visual).alias("visual"), *attributes)

    grouping_keys = F.inline(
        F.array(*(build_grouping_key(*visual) for visual in EXECUTIVE_VISUALS.items()))
    )
    metrics = (
        expand_by_authorized_user(filtered_sales, grants)
        .select("user_name", grouping_keys, "customer_id", "revenue", "orders")
        .groupBy("user_name", "visual", *group_columns)
        .agg(*get_measures("revenue", "orders", "buyers"))
        .join(visible_by_user.agg(total("revenue").alias("visible")), "user_name")
    )
    quarter_index = F.col("year") * 4 + F.col("quarter")
    quarter_window = Window.partitionBy("user_name", "visual").orderBy(quarter_index)
    previous_revenue = F.max("revenue").over(quarter_window.rangeBetween(-1, -1))
    ratios = {
        "share_of_selection": safe_divide(
            "revenue", total_within("revenue", "user_name", "visual")
        ),
        "share_of_visible": safe_divide("revenue", "visible"),
        "qoq_growth": F.when(
            F.col("visual") == "quarter", safe_divide("revenue", previous_revenue) - 1
        ),
    }
    return metrics.withColumns(ratios).drop("visible")


def operations_page(
    core: Star, grants: DataFrame, statuses: Sequence[str], segments: Sequence[str] = ()
) -> DataFrame:
    """Build each user's inactivity funnel, action list, overdue, at-risk and order aging visuals.

    Each row holds the ``members`` count for one ``visual``, ``item`` and ``detail``. Each status in
    ``statuses`` gets its own order aging visual. If given, ``segments`` filters all visuals.
    """
    segment_filter = selected({"segment": segments} if segments else {})
    customers = current_versions(core.customers).filter(segment_filter)
    customers = customers.withColumn("is_winback", is_winback())
    customers = materialize(
        customers.select(
            "customer_id", "segment", "recency", "monetary", *VISIBILITY_COLUMNS
        )
    )
    visible_customers = expand_by_authorized_user(customers, grants)
    sales = materialize(
        get_sales_with_attributes(core, *SCOPE_ATTRIBUTES)
        .withColumn("is_winback", is_winback())
        .groupBy("customer_id", *VISIBILITY_COLUMNS)
        .agg(*get_measures("revenue"))
    )
    grouped_sales = expand_by_authorized_user(sales, grants).groupBy(
        "user_name", "customer_id"
    )
    accounts = visible_customers.join(
        grouped_sales.agg(*get_measures("revenue")),
        ["user_name", "customer_id"],
        "left",
    )

    summaries = _build_customer_summaries(accounts).withColumn(
        "priority", F.lit(None).cast("long")
    )
    other_visuals = _build_action_lists(visible_customers), _build_order_aging(
        core, grants, statuses, segment_filter
    )
    return union_tables(
        summaries, *(conform_to_schema(df, summaries.schema) for df in other_visuals)
    )


def _build_customer_summaries(accounts: DataFrame) -> DataFrame:
    def build_entry(
        visual: str, item_column: str, amount_column: str, detail: Column | None = None
    ) -> Column:
        return F.struct(
            F.lit(visual).alias("visual"),
            F.col(item_column).alias("item"),
            F.lit(detail).cast("string").alias("detail"),
            F.col(amount_column).alias("amount"),
        )

    is_at_risk_buyer = (F.col("segment") == AT_RISK) & F.col("revenue").isNotNull()
    entries = F.array(
        build_entry("funnel", "segment", "monetary", age_group("recency")),
        F.when(
            F.col("recency") > OVERDUE_DAYS, build_entry("overdue", "city", "revenue")
        ),
        F.when(is_at_risk_buyer, build_entry("at_risk", "city", "revenue")),
    )
    visual_rows = accounts.select(
        "user_name", "recency", F.inline(F.array_compact(entries))
    )
    return visual_rows.groupBy(*_OPERATIONS_KEY).agg(
        F.count("*").alias("members"),
        total("amount").alias("amount"),
        F.avg("recency").alias("avg_days"),
    )


def _build_action_lists(visible_customers: DataFrame) -> DataFrame:
    sort_order = [F.desc_nulls_last("monetary"), "customer_id"]
    return rank_rows(
        visible_customers.filter("is_winback"),
        sort_order,
        by=["user_name"],
        rank="priority",
    ).select(
        "user_name",
        F.lit("action_list").alias("visual"),
        F.col("customer_id").alias("item"),
        inactivity_severity("recency").alias("detail"),
        F.lit(1).alias("members"),
        F.zeroifnull("monetary").alias("amount"),
        F.col("recency").alias("avg_days"),
        "priority",
    )


def _build_order_aging(
    core: Star, grants: DataFrame, statuses: Sequence[str], segment_filter: Column
) -> DataFrame:
    """Aggregate each user's visible orders by status, branch and age bucket.

    Ages are calculated as of the latest date across all facts, regardless of the user's grants.
    """
    as_of_date = core.facts.agg(day_of(F.max("transaction_date"))).scalar()
    group_columns = ["visual", "detail"]
    aggregates = [F.sum(name).alias(name) for name in ("members", "amount", "days")]
    version_totals = (
        core.facts.filter(F.col("transaction_status").isin(list(statuses)))
        .withColumn("days", F.datediff(as_of_date, day_of("transaction_date")))
        .withColumns(
            {"detail": age_group("days"), "members": F.lit(1), "amount": line_amount()}
        )
        .withColumnRenamed("transaction_status", "visual")
        .groupBy("customer_sk", "branch_id", *group_columns)
        .agg(*aggregates)
    )
    scope_totals = materialize(
        version_totals.join(get_current_segments(core.customers), "customer_sk", "left")
        .join(core.branches, "branch_id", "left")
        .withColumn("is_winback", is_winback())
        .groupBy(*VISIBILITY_COLUMNS, *group_columns)
        .agg(*aggregates)
    )
    return (
        expand_by_authorized_user(scope_totals, grants)
        .withColumn("item", F.coalesce("branch", F.lit(UNKNOWN)))
        .groupBy(*_OPERATIONS_KEY)
        .agg(*aggregates)
        .withColumn("avg_days", safe_divide("days", "members"))
    )
