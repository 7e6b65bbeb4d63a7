"""Helpers for building small test DataFrames and inspecting results. All data is synthetic."""

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from datetime import datetime
from decimal import Decimal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillhouse import schemas
from tillhouse.sources.inputs import table_path
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.warehouse.star import CORE_TABLES, Star

LOAD_1, LOAD_2, LOAD_3 = (datetime(2025, month, 1, 2) for month in (1, 2, 3))

_DEFAULT_LOCATION = dict(
    zip(schemas.PLACE_COLUMNS, ["North", "Alden", "Freedonia", "East", "Floor", "Kim"])
)
_DEFAULT_TRANSACTION = {
    "transaction_date": "2024-01-15",
    "customer_id": "C1",
    "product_name": "Laptop",
    "quantity": "1",
    "price": "10",
    "payment_method": "Cash",
    "transaction_status": "Completed",
}
_DEFAULT_FACT = {
    "transaction_date": datetime(2023, 1, 15),
    "customer_sk": 1,
    "product_id": 1,
    "branch_id": 1,
    "quantity": Decimal(1),
    "price": Decimal(10),
    "transaction_status": "Completed",
}
_DEFAULT_CUSTOMER_VERSION = {
    "value_tier": "Low",
    "valid_from": datetime(2020, 1, 1),
    "is_current": True,
}


def table(spark: SparkSession, schema: StructType, records: list[dict]) -> DataFrame:
    """Create a DataFrame from dictionaries, filling missing columns with null."""
    return create_lookup_table(
        spark, ([row.get(name) for name in schema.names] for row in records), schema
    )


def _build_numbered_rows(defaults: dict, overrides: tuple[dict, ...]) -> list[dict]:
    return [
        {"src_seq": n, "transaction_id": f"T{n}", **defaults, **override}
        for n, override in enumerate(overrides, start=1)
    ]


def make_raw_feed(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build raw transactions T1, T2, ... from default values and per-row overrides."""
    return table(
        spark,
        schemas.RAW_TRANSACTIONS,
        _build_numbered_rows(_DEFAULT_TRANSACTION, overrides),
    )


def staged(spark: SparkSession, *overrides: dict, load: datetime = LOAD_1) -> DataFrame:
    """Build staged transactions T1, T2, ... for a single load."""
    defaults = {**_DEFAULT_TRANSACTION, **_DEFAULT_LOCATION, "loaded_at": load}
    return table(
        spark, schemas.STAGE_TRANSACTIONS, _build_numbered_rows(defaults, overrides)
    )


def make_staged_scores(
    spark: SparkSession, *overrides: dict, load: datetime = LOAD_1
) -> DataFrame:
    """Build staged RFM scores for a single load, defaulting to customer C1 in tier Low."""
    defaults = {"customer_id": "C1", "value_tier": "Low", "loaded_at": load}
    return table(spark, schemas.STAGE_RFM, _build_numbered_rows(defaults, overrides))


def facts(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build fact rows T1, T2, ..., defaulting to completed transactions with an amount of 10."""
    return table(
        spark, schemas.FACT_TRANSACTIONS, _build_numbered_rows(_DEFAULT_FACT, overrides)
    )


def make_customer_versions(spark: SparkSession, *overrides: dict) -> DataFrame:
    """Build current dimension rows for customers C1, C2, ... with surrogate keys 1, 2, ..."""
    records = [
        {
            "customer_sk": n,
            "customer_id": f"C{n}",
            **_DEFAULT_CUSTOMER_VERSION,
            **_DEFAULT_LOCATION,
            **override,
        }
        for n, override in enumerate(overrides, start=1)
    ]
    return table(spark, schemas.DIM_CUSTOMER, records)


def make_star(facts_df: DataFrame, customers_df: DataFrame) -> Star:
    """Build a star schema with two products and one branch."""
    spark = facts_df.sparkSession
    products = [(1, "Laptop", None), (2, "Tablet", None)]
    return Star.of(
        fact_transactions=facts_df,
        dim_customer=customers_df,
        dim_product=create_lookup_table(spark, products, schemas.DIM_PRODUCT),
        dim_branch=table(
            spark, schemas.DIM_BRANCH, [{"branch_id": 1, **_DEFAULT_LOCATION}]
        ),
    )


def rows(df: DataFrame, *columns: str | Column) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        map(tuple, selected_df.collect()),
        key=lambda row: [(v is not None, v) for v in row],
    )


def evaluate(
    spark: SparkSession, expression: Column, values, data_type: str = "string"
) -> dict:
    """Evaluate an expression over column ``v`` and map each input value to its result."""
    return dict(
        create_lookup_table(spark, zip(values), f"v {data_type}")
        .select("v", expression)
        .collect()
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


WRITTEN_PLANS: ContextVar[list[str] | None] = ContextVar("written_plans", default=None)


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every write in the block, including intermediate tables."""
    token = WRITTEN_PLANS.set([])
    try:
        yield WRITTEN_PLANS.get()
    finally:
        WRITTEN_PLANS.reset(token)


def write_tables(data_dir, **tables: DataFrame) -> str:
    """Write tables as Parquet to a data directory and return its path."""
    for name, df in tables.items():
        df.coalesce(1).write.parquet(table_path(data_dir, name))
    return str(data_dir)


def write_star(data_dir, star: Star, **extra_tables: DataFrame) -> str:
    """Write the core star schema tables and any extras to a data directory and return its path."""
    return write_tables(
        data_dir, **{name: star.table(name) for name in CORE_TABLES}, **extra_tables
    )
