"""Tests for reporting measures, row-level security and rolling activity metrics."""

import re
from collections import defaultdict
from datetime import datetime, timedelta

import pytest

from tests.builders import (
    facts,
    get_physical_plan,
    rows,
    make_star,
    make_customer_versions,
)
from tests.comparison import run_sql
from tillhouse.reporting import customer_base, executive, queries
from tillhouse.reporting.measures import get_sales_with_attributes
from tillhouse.reporting.security import Grant
from tillhouse.reporting.views import View
from tillhouse.warehouse.layers import Warehouse
from tillhouse.warehouse.loading import bootstrap_warehouse
from tillhouse.warehouse.star import Star


def test_qoq_growth_is_null_after_empty_quarter(spark):
    days = map(
        datetime.fromisoformat, ["2022-12-31", "2023-01-01", "2023-03-01", "2023-07-01"]
    )
    star = make_star(
        facts(spark, *({"transaction_date": day} for day in days)),
        make_customer_versions(spark, {}),
    )
    totals = executive.growth_by_quarter(star).filter("is_total")
    growth = rows(totals, "year", "quarter", "qoq_growth")
    assert growth == [(2022, 4, None), (2023, 1, 1.0), (2023, 3, None)]


@pytest.mark.parametrize(
    ("grants", "orders"),
    [
        (None, 2),
        ([], 0),
        ([Grant("Guest"), Grant("director"), Grant("Operations Manager")], 0),
        ([Grant("Director", city="Elsewhere")], 2),
        (
            [
                Grant("Operations Manager", "Alden"),
                Grant("Operations Manager", None, "North"),
            ],
            1,
        ),
        ([Grant("Operations Manager", "Alden", "South")], 0),
    ],
)
def test_slice_sales_filters_rows_by_grants(spark, grants, orders):
    customers = make_customer_versions(
        spark, {"segment": "At Risk"}, {"segment": "Champions"}
    )
    star = make_star(facts(spark, {}, {"customer_sk": 2}), customers)
    assert rows(executive.slice_sales(star, grants=grants), "orders") == [(orders,)]


def test_single_user_slice_matches_role_scoped_kpis(spark, odd_dir):
    kpis_by_user = {
        row["user_name"]: row
        for row in run_sql(odd_dir, "role_scoped_kpis").to_pylist()
    }
    user_by_order_count = {row["orders"]: user for user, row in kpis_by_user.items()}
    for user in user_by_order_count.values():
        actual = queries.sliced_kpis(
            spark, odd_dir, by=[], view=View(user_name=user)
        ).first()
        assert (actual.revenue, actual.buyers) == (
            kpis_by_user[user]["revenue"],
            kpis_by_user[user]["buyers"],
        )
    assert queries.sliced_kpis(spark, odd_dir, view=View(user_name="nobody")).isEmpty()


def test_inactivity_thresholds_are_configurable(spark):
    customers = make_customer_versions(
        spark, {"recency": 180}, {"recency": 181}, {"recency": 401}
    )
    funnel = customer_base.inactivity_funnel(customers, edges=[180, 400])
    assert rows(funnel, "activity_group") == [("0-180",), ("181-400",), ("400+",)]
    risk = customer_base.churn_risk_by_city(
        make_star(facts(spark), customers), overdue_days=180
    )
    assert rows(risk.filter("is_total"), "overdue_customers", "avg_days_inactive") == [
        (2, 291)
    ]


def test_unknown_attribute_raises_value_error(spark):
    with pytest.raises(ValueError, match="unknown attributes .'colour'."):
        get_sales_with_attributes(
            make_star(facts(spark), make_customer_versions(spark)), "colour"
        )


def test_sales_scan_uses_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(
        get_sales_with_attributes(Star.from_folder(spark, small_dir))
    )
    assert "EqualTo(transaction_status,Completed)" in plan
    assert not [
        name
        for name in ("payment_method", "transaction_id", "branch_id")
        if name in plan
    ]


def test_year_filter_prunes_fact_partitions(spark, tmp_path):
    warehouse = Warehouse.create(spark, tmp_path)
    two_year_facts = facts(spark, {}, {"transaction_date": datetime(2021, 1, 1)})
    bootstrap_warehouse(
        warehouse, make_star(two_year_facts, make_customer_versions(spark, {}))
    )
    result = executive.slice_sales(warehouse.mart(), filters={"year": [2021]})
    assert re.search(
        r"PartitionFilters: \[[^]]*year#\d+ = 2021", get_physical_plan(result)
    )
    assert rows(result, "orders") == [(1,)]


@pytest.mark.parametrize("folder", ["medium_dir", "odd_dir"])
def test_rolling_activity_matches_brute_force(request, spark, folder):
    data_dir = request.getfixturevalue(folder)
    sales_by_day = defaultdict(list)
    for sale in (
        run_sql(data_dir, "sales").select(["day", "customer_id", "amount"]).to_pylist()
    ):
        sales_by_day[sale["day"]].append(sale)
    num_days = (max(sales_by_day) - min(sales_by_day)).days + 1
    result = queries.approx_active_buyers(spark, data_dir).collect()
    assert sorted((row.day, row.window_days) for row in result) == [
        (min(sales_by_day) + timedelta(days=n), window)
        for n in range(num_days)
        for window in (30, 90)
    ]
    for day, window, orders, revenue, buyers, arpu in result:
        sales = [
            sale
            for n in range(window)
            for sale in sales_by_day.get(day - timedelta(days=n), [])
        ]
        assert (orders, revenue) == (len(sales), sum(sale["amount"] for sale in sales))
        assert buyers == pytest.approx(
            len({s["customer_id"] for s in sales}), rel=0.05, abs=2
        )
        assert (buyers == 0) == (not sales)
        assert arpu == (pytest.approx(float(revenue) / buyers) if buyers else None)
