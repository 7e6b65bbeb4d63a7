"""Executive reports: revenue by product, segment, location and quarter."""

from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.conditions import any_of
from tillhouse.functions.labels import UNKNOWN
from tillhouse.functions.numbers import safe_divide, total
from tillhouse.operators.summaries import (
    aggregate_hierarchy,
    share_within,
    total_within,
)
from tillhouse.reporting.measures import (
    get_measures,
    sales_per_buyer,
    get_sales_with_attributes,
    selected,
)
from tillhouse.reporting.security import SCOPE_ATTRIBUTES, Grant
from tillhouse.warehouse.star import Star

CROSS_FILTERS = ("product_name", "segment", "region")


def slice_sales(
    star: Star,
    by: Sequence[str] = (),
    filters: Mapping[str, Collection] | None = None,
    grants: Sequence[Grant] | None = None,
) -> DataFrame:
    """Aggregate all measures by the given attributes, applying optional filters and user grants."""
    filters = filters or {}
    attributes = dict.fromkeys(
        [*by, *filters, *(SCOPE_ATTRIBUTES if grants is not None else ())]
    )
    sales = get_sales_with_attributes(star, *attributes).filter(selected(filters))
    if grants is not None:
        sales = sales.filter(any_of(grant.shows() for grant in grants))
    return sales.groupBy(*by).agg(*get_measures())


def kpi_cube(star: Star, attributes: Sequence[str] = CROSS_FILTERS) -> DataFrame:
    """Precompute all measures for each cross-filter combination, so dashboards only need lookups.

    ``grouping_level`` is a bitmask of the rolled-up attributes, with the first attribute as the
    most significant bit.
    """
    cube = sales_per_buyer(star, *attributes).cube(*attributes)
    kpis = cube.agg(
        F.grouping_id().cast("int").alias("grouping_level"), *get_measures()
    )
    return kpis.select(
        "grouping_level", *kpis.drop("grouping_level").columns
    ).withColumnsRenamed({"revenue": "total_revenue", "orders": "total_orders"})


def growth_by_quarter(star: Star) -> DataFrame:
    """Compute revenue growth over the previous calendar quarter, per city and overall."""
    quarter_columns = ["year", "quarter"]
    quarterly_revenue = (
        get_sales_with_attributes(star, "city", *quarter_columns)
        .groupingSets(
            [["city", *quarter_columns], quarter_columns], "city", *quarter_columns
        )
        .agg((F.grouping("city") == 1).alias("is_total"), *get_measures("revenue"))
        .select("is_total", "city", *quarter_columns, "revenue")
    )
    quarter_window = Window.partitionBy("is_total", "city").orderBy(
        F.col("year") * 4 + F.col("quarter")
    )
    with_previous = quarterly_revenue.withColumn(
        "previous_revenue", F.max("revenue").over(quarter_window.rangeBetween(-1, -1))
    )
    return with_previous.withColumn(
        "qoq_growth", safe_divide("revenue", "previous_revenue") - 1
    )


def product_shares(
    star: Star, segments: Collection[str], year: int | None = None
) -> DataFrame:
    """Compute each product's revenue and revenue shares for the given segments and year.

    Shares are relative to the filtered total, the product's unfiltered total and the grand total.
    ``year`` defaults to the year of the latest sale. Empty ``segments`` selects all segments.
    """
    grain = ["product_name", "year", "segment"]
    totals = (
        get_sales_with_attributes(star, *grain)
        .groupBy(*grain)
        .agg(*get_measures("revenue", "orders"))
    )
    target_year = (
        F.max("year").over(Window.partitionBy()) if year is None else F.lit(year)
    )
    is_selected = selected({"segment": segments} if segments else {})
    is_selected &= F.col("year") == target_year
    product_totals = (
        totals.withColumn("is_selected", is_selected)
        .groupBy("product_name")
        .agg(
            total(F.when(F.col("is_selected"), F.col("revenue"))).alias("revenue"),
            F.sum(F.when(F.col("is_selected"), F.col("orders"))).alias("orders"),
            total("revenue").alias("unfiltered"),
        )
    )
    shares = {
        "share_of_selection": share_within("revenue"),
        "share_of_product": safe_divide("revenue", "unfiltered"),
        "share_of_all": safe_divide("revenue", total_within("unfiltered")),
    }
    return product_totals.withColumns(shares).dropna(subset="orders").drop("unfiltered")


def revenue_by_location(star: Star) -> DataFrame:
    """Aggregate revenue and orders by location and product, with the share of location revenue."""
    location_columns = ["country", "city", "lat", "lon"]
    sales = get_sales_with_attributes(star, *location_columns, "product_name")
    totals = sales.groupBy(*location_columns, "product_name").agg(
        *get_measures("revenue", "orders")
    )
    return totals.withColumn(
        "share_of_location", share_within("revenue", *location_columns)
    )


def revenue_by_management(star: Star) -> DataFrame:
    """Roll up revenue, orders and buyers by manager, then branch and city, then product."""
    branch_columns = ["manager", "branch", "city"]
    sales = sales_per_buyer(star, *branch_columns, "product_name").fillna(
        UNKNOWN, branch_columns
    )
    levels = [["manager"], ["branch", "city"], ["product_name"]]
    return aggregate_hierarchy(
        sales, levels, *get_measures("revenue", "orders", "buyers")
    )


def revenue_by_tier(star: Star) -> DataFrame:
    """Aggregate quarterly sales by the buyer's tier at load time and their current tier."""
    grain = ["year", "quarter", "loaded_tier", "current_tier"]
    return (
        get_sales_with_attributes(star, *grain)
        .groupBy(*grain)
        .agg(*get_measures("revenue", "orders", "buyers"))
    )
