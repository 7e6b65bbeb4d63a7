"""Reporting queries over the warehouse tables in a data directory.

Dashboards take a ``View``, which specifies the user for row-level security and the slicer filters.
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.bands import AGE_THRESHOLDS, OVERDUE_DAYS
from tillhouse.functions.labels import (
    AT_RISK,
    CHAMPIONS,
    FAILED,
    PENDING,
    WINBACK_SEGMENTS,
)
from tillhouse.reporting import (
    buyers,
    customer_base,
    customer_history,
    executive,
    orders,
    pages,
    security,
)
from tillhouse.reporting.views import (
    View,
    filter_customers_by_view,
    filter_facts_by_view,
)
from tillhouse.sources.inputs import read_table
from tillhouse.sources.store import Store, job_output
from tillhouse.warehouse.star import Star

UNFILTERED_VIEW = View()
KEY_SEGMENTS_VIEW = View(segments=(CHAMPIONS, AT_RISK))
STRATEGIC_FOCUS_VIEW = replace(
    KEY_SEGMENTS_VIEW,
    products=("Laptop", "Headphones"),
    regions=("Northreach", "Midvale"),
)


def _read_grants(
    spark: SparkSession, data_dir: str, users: Sequence[str] = ()
) -> DataFrame:
    grants = read_table(spark, data_dir, "access_grants")
    return grants.filter(grants.user_name.isin(list(users))) if users else grants


def _read_view_grants(
    spark: SparkSession, data_dir: str, view: View
) -> list[security.Grant] | None:
    if view.user_name is None:
        return None
    return security.get_user_grants(_read_grants(spark, data_dir), view.user_name)


def _read_sales(spark: SparkSession, data_dir: str, view: View) -> Star:
    return filter_facts_by_view(
        Star.for_sales(spark, data_dir), view, _read_view_grants(spark, data_dir, view)
    )


def _read_accounts(spark: SparkSession, data_dir: str, view: View) -> Star:
    """Read the sales star schema with both facts and customers filtered by the view."""
    sales = _read_sales(spark, data_dir, view)
    visible_customers = filter_customers_by_view(
        sales.customers, view, _read_view_grants(spark, data_dir, view)
    )
    return sales.replacing(dim_customer=visible_customers)


def _read_customers(spark: SparkSession, data_dir: str, view: View) -> DataFrame:
    customers = read_table(spark, data_dir, "dim_customer")
    return filter_customers_by_view(
        customers, view, _read_view_grants(spark, data_dir, view)
    )


def executive_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Refresh the executive KPI table for every combination of product, segment and region."""
    cube = executive.kpi_cube(_read_sales(spark, data_dir, view))
    with job_output(spark, output_dir) as store:
        return store.publish("executive_kpis", cube)


def operations_dashboard(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    overdue_days: int = OVERDUE_DAYS,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Refresh the operations KPI table of at-risk and overdue customers, per city and overall."""
    city_kpis = customer_base.churn_risk_by_city(
        _read_accounts(spark, data_dir, view), overdue_days
    )
    with job_output(spark, output_dir) as store:
        return store.publish("operations_kpis", city_kpis)


def publish_executive_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: Sequence[str] = (),
    products: Sequence[str] = STRATEGIC_FOCUS_VIEW.products,
    segments: Sequence[str] = STRATEGIC_FOCUS_VIEW.segments,
    regions: Sequence[str] = STRATEGIC_FOCUS_VIEW.regions,
) -> DataFrame:
    """Refresh totals, shares, growth, map and drill-down for some or all users, applying their grants."""
    star = Star.for_sales(spark, data_dir)
    grants = _read_grants(spark, data_dir, users)
    filters = View(products=products, segments=segments, regions=regions).filters
    with job_output(spark, output_dir) as store:
        return store.publish(
            "executive_pages", pages.executive_pages(star, grants, filters)
        )


def publish_operations_page(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    users: Sequence[str] = (),
    segments: Sequence[str] = (),
    statuses: Sequence[str] = (PENDING, FAILED),
) -> DataFrame:
    """Refresh risk metrics, funnel, action list and order aging for some or all users."""
    core = Star.from_folder(spark, data_dir)
    grants = _read_grants(spark, data_dir, users)
    with job_output(spark, output_dir) as store:
        page = pages.operations_page(core, grants, statuses, segments)
        return store.publish("operations_page", page)


def sliced_kpis(
    spark: SparkSession,
    data_dir: str,
    by: Sequence[str] = ("year", "region", "product_name"),
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Compute all sales measures, grouped by the given attributes."""
    return executive.slice_sales(_read_sales(spark, data_dir, view), by)


def quarterly_growth(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Report quarter-over-quarter revenue growth for the company and each city."""
    return executive.growth_by_quarter(_read_sales(spark, data_dir, view))


def share_of_total(
    spark: SparkSession,
    data_dir: str,
    view: View = KEY_SEGMENTS_VIEW,
    year: int | None = None,
) -> DataFrame:
    """Compute each product's share of sales to the view's segments, by default in the latest year.

    The denominators cover all segments and years, but the view's other filters still apply.
    """
    star = _read_sales(spark, data_dir, replace(view, segments=()))
    return executive.product_shares(star, view.segments, year)


def geo_category_revenue(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Aggregate revenue by location and product for the sales map."""
    return executive.revenue_by_location(_read_sales(spark, data_dir, view))


def management_drilldown(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Break down sales by manager, then branch and city, then product, with subtotals."""
    return executive.revenue_by_management(_read_sales(spark, data_dir, view))


def revenue_by_historical_tier(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Report quarterly revenue by the buyer's tier at purchase time, alongside their current tier."""
    return executive.revenue_by_tier(_read_sales(spark, data_dir, view))


def segment_summary(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Report the distribution of customers and revenue across current segments."""
    return customer_base.segment_shares(_read_accounts(spark, data_dir, view))


def activity_groups(
    spark: SparkSession,
    data_dir: str,
    edges: Sequence[int] = AGE_THRESHOLDS,
    view: View = UNFILTERED_VIEW,
) -> DataFrame:
    """Build the inactivity funnel: customers per segment by days since their last purchase."""
    return customer_base.inactivity_funnel(
        _read_customers(spark, data_dir, view), edges
    )


def winback_action_list(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Rank customers by spend for win-back calls. Segments default to At Risk and Sleeping."""
    segments = view.segments or WINBACK_SEGMENTS
    return customer_base.winback_list(_read_customers(spark, data_dir, view), segments)


def status_breakdown(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Find the managers and products with the most failed and pending transactions."""
    core = Star.from_folder(spark, data_dir)
    return orders.statuses_by_manager(
        filter_facts_by_view(core, view, _read_view_grants(spark, data_dir, view))
    )


def stuck_orders(
    spark: SparkSession, data_dir: str, view: View = UNFILTERED_VIEW
) -> DataFrame:
    """Report transaction aging by branch for follow-up. The status filter defaults to pending."""
    core = Star.from_folder(spark, data_dir)
    filtered_star = filter_facts_by_view(
        core, view, _read_view_grants(spark, data_dir, view)
    )
    return orders.pending_by_age(filtered_star, view.statuses or [PENDING], core.facts)


def role_scoped_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the KPIs that each user may see under row-level security."""
    return security.kpis_per_user(
        Star.for_sales(spark, data_dir), _read_grants(spark, data_dir)
    )


def role_scoped_call_queue(
    spark: SparkSession, data_dir: str, length: int = 50
) -> DataFrame:
    """Return the highest-spending overdue customers visible to each user."""
    grants = _read_grants(spark, data_dir)
    return security.call_queues(
        read_table(spark, data_dir, "dim_customer"), grants, length
    )


def tier_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report customer transitions between value tiers and the time spent in the previous tier."""
    return customer_history.tier_transitions(
        read_table(spark, data_dir, "dim_customer")
    )


def point_in_time_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each fact's tier at load time against the tier in effect on its transaction date."""
    core = Star.from_folder(spark, data_dir)
    return customer_history.tier_at_purchase(core.facts, core.customers)


def month_end_customer_base(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct month-end snapshots of the customer base by segment and tier."""
    return customer_history.month_end_base(read_table(spark, data_dir, "dim_customer"))


def revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all buyers by revenue to measure its concentration in the top accounts."""
    return buyers.compute_revenue_concentration(Star.for_sales(spark, data_dir))


def product_bundles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find products that the same customers buy, as candidates for bundles."""
    return buyers.find_product_bundles(Star.for_sales(spark, data_dir))


def purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute buyers' purchase intervals and inactivity from facts, as stored recency goes stale."""
    return buyers.compute_purchase_intervals(Star.for_sales(spark, data_dir))


def monthly_customer_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, returning and lapsed buyers per month."""
    return buyers.compute_monthly_flows(Star.for_sales(spark, data_dir))


def approx_active_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate rolling 30- and 90-day distinct buyers and revenue per buyer for each day."""
    return buyers.compute_rolling_activity(Star.for_sales(spark, data_dir))
