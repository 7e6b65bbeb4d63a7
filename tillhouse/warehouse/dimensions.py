"""Merge prepared loads into the product and branch dimensions.

Each merge accepts any number of loads and is equivalent to applying them oldest first. Inserted
rows record their load timestamp in ``inserted_at``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.numbers import mean_price
from tillhouse.operators.columns import union_tables
from tillhouse.operators.ranking import keep_first, rank_rows
from tillhouse.schemas import DIM_BRANCH, LOCATION_COLUMNS, PLACE_COLUMNS


def assign_surrogate_keys(
    new_rows: DataFrame,
    dimension: DataFrame,
    key: str,
    order_by: Sequence[str],
    reserved: int = 0,
) -> DataFrame:
    """Assign consecutive surrogate keys above both the dimension's maximum and ``reserved``."""
    max_key = F.greatest(dimension.agg(F.max(key)).scalar(), F.lit(reserved))
    return rank_rows(new_rows, order_by, rank=key).withColumn(key, F.col(key) + max_key)


def preaggregate_loads(prepared: DataFrame) -> DataFrame:
    """Aggregate each load by product and by location, ready for the product and branch merges.

    Product rows have the mean ``price`` and a null location. Location rows have the minimum
    ``src_seq`` and a null product. ``is_product`` distinguishes the two.
    """
    product_keys = ["loaded_at", "product_name"]
    location_keys = ["loaded_at", *LOCATION_COLUMNS]
    return prepared.groupingSets(
        [product_keys, location_keys], *product_keys, *LOCATION_COLUMNS
    ).agg(
        (F.grouping("product_name") == 0).alias("is_product"),
        mean_price("price").alias("price"),
        F.min("src_seq").alias("src_seq"),
    )


def upsert_products(
    products: DataFrame, prepared: DataFrame, reserved: int = 0
) -> DataFrame:
    """Upsert products, setting each base price to its mean in the latest load that contains it.

    ``priced_at`` is that load's timestamp, and ``action`` is ``inserted``, ``updated`` or ``kept``.
    """
    prices_per_load = prepared.groupBy("product_name", "loaded_at").agg(
        mean_price("price").alias("mean")
    )
    latest_prices = prices_per_load.groupBy("product_name").agg(
        F.max_by("mean", "loaded_at").alias("new_price"),
        F.max("loaded_at").alias("priced_at"),
        F.min("loaded_at").alias("inserted_at"),
    )
    existing_products = products.join(latest_prices, "product_name", "left").select(
        "product_name",
        "product_id",
        F.coalesce("new_price", "base_price").alias("base_price"),
        F.when(F.col("priced_at").isNull(), "kept")
        .otherwise("updated")
        .alias("action"),
        "priced_at",
    )
    new_products = (
        latest_prices.join(products, "product_name", "anti")
        .withColumnRenamed("new_price", "base_price")
        .withColumn("action", F.lit("inserted"))
    )
    order_by = ["inserted_at", "product_name"]
    return union_tables(
        existing_products,
        assign_surrogate_keys(new_products, products, "product_id", order_by, reserved),
    )


def insert_branches(
    branches: DataFrame, prepared: DataFrame, reserved: int = 0
) -> DataFrame:
    """Insert new branches with the coordinates of their first row. Existing rows never change.

    The join is null-safe; otherwise every load would reinsert branches with an incomplete location.
    """
    by_location = prepared.dropna(subset="branch").groupBy(
        *LOCATION_COLUMNS, "loaded_at"
    )
    first_occurrences = by_location.agg(F.min("src_seq").alias("src_seq"))
    incoming_branches = keep_first(
        first_occurrences, PLACE_COLUMNS, ["loaded_at", "src_seq"]
    ).select(*LOCATION_COLUMNS, F.col("loaded_at").alias("inserted_at"))
    existing_keys = branches.select(F.struct(*PLACE_COLUMNS).alias("_known"))
    new_branches = incoming_branches.join(
        existing_keys, F.struct(*PLACE_COLUMNS) == F.col("_known"), "anti"
    )
    inserted = assign_surrogate_keys(
        new_branches, branches, "branch_id", ["inserted_at", *PLACE_COLUMNS], reserved
    )
    return union_tables(branches.select(*DIM_BRANCH.names), inserted)
