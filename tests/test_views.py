"""Tests that sales hidden by grants or slicers affect no dashboard metric or denominator."""

from decimal import Decimal

import pytest

from tests.builders import (
    facts,
    rows,
    make_star,
    table,
    make_customer_versions,
    write_star,
)
from tillhouse.reporting import queries
from tillhouse.reporting.views import View
from tillhouse.schemas import INPUT_TABLES

MANAGER_VIEW = View(user_name="kim")


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory):
    """Write two data directories: one with only the manager's visible rows, one with all rows."""
    grant = {"user_name": "kim", "role_name": "Operations Manager", "city": "Alden"}
    grants = table(spark, INPUT_TABLES["access_grants"], [grant])
    at_risk = {"segment": "At Risk", "recency": 120, "monetary": Decimal(40)}
    visible_sales = [
        {},
        {"product_id": 2, "price": Decimal(30)},
        {"transaction_status": "Pending"},
    ]
    hidden_sales = [
        sale | override
        for sale in visible_sales
        for override in ({"customer_sk": 2}, {"branch_id": None})
    ]
    other_customers = [{"segment": "Champions"}, at_risk | {"city": "Brill"}]
    stars = (
        make_star(facts(spark, *visible_sales), make_customer_versions(spark, at_risk)),
        make_star(
            facts(spark, *visible_sales, *hidden_sales),
            make_customer_versions(spark, at_risk, *other_customers),
        ),
    )
    return [
        write_star(tmp_path_factory.mktemp("view"), star, access_grants=grants)
        for star in stars
    ]


@pytest.mark.parametrize(
    "dashboard",
    [
        queries.operations_dashboard,
        queries.stuck_orders,
        queries.activity_groups,
        queries.winback_action_list,
        queries.share_of_total,
        queries.quarterly_growth,
        queries.geo_category_revenue,
        queries.management_drilldown,
    ],
)
def test_dashboard_applies_row_level_security(spark, folders, dashboard):
    visible_data_dir, full_data_dir = folders
    expected = rows(dashboard(spark, visible_data_dir, view=View()))
    assert (
        expected
        and rows(dashboard(spark, full_data_dir, view=MANAGER_VIEW)) == expected
    )


def test_shares_use_visible_total_as_denominator(spark, folders):
    shares = queries.share_of_total(spark, folders[1], view=MANAGER_VIEW)
    assert rows(shares, "product_name", "share_of_all") == [
        ("Laptop", 0.25),
        ("Tablet", 0.75),
    ]


def test_slicers_filter_within_grant_and_unknown_user_gets_no_rows(spark, folders):
    def collect_revenue(view):
        report = queries.geo_category_revenue(spark, folders[1], view=view)
        return rows(report, "product_name", "revenue")

    assert collect_revenue(View(user_name="kim", products=["Tablet"])) == [
        ("Tablet", 30)
    ]
    assert collect_revenue(View(user_name="kim", segments=["Champions"])) == []
    assert collect_revenue(View(user_name="nobody")) == []
