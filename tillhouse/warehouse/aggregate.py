"""A monthly aggregate of the mart's sales, updated incrementally from each load's new sales.

Orders, units and revenue are additive. Distinct buyer counts are not, so an index tracks the buyers
in each cell (one combination of the grain columns), and only new buyers increase its count.

Deltas for all pending loads are computed together, so the customer and index lookups are not
repeated per load. Products and locations are encoded as integers until sales are aggregated.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillhouse.functions.dates import timestamp_literal, month_label, month_start
from tillhouse.functions.numbers import line_amount, total
from tillhouse.operators.columns import union_tables
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.partitioning import repartition_for_aggregation
from tillhouse.schemas import (
    LONG,
    TIMESTAMP,
    PLACE_COLUMNS,
    REVENUE,
    TEXT,
    build_schema,
)
from tillhouse.sources.key_index import KeyIndex
from tillhouse.sources.scratch import materialize, scratch_scope
from tillhouse.sources.store import TableFiles
from tillhouse.warehouse.layers import CHANGES, Warehouse
from tillhouse.warehouse.loading import filter_by_loads, list_staged_loads

MONTHLY_SALES = "mart/monthly_sales"

_GRAIN = ("month", "value_tier", "product_name", *PLACE_COLUMNS)
_ENCODED_GRAIN = ("month", "value_tier", "product_id_code", "branch_id_code")
_MEASURE_TYPES = {
    "orders": LONG,
    "buyers": LONG,
    "units": DecimalType(38, 2),
    "revenue": REVENUE,
}
_SCHEMA = build_schema(
    **dict.fromkeys(_GRAIN, TEXT), **_MEASURE_TYPES, updated_at=TIMESTAMP
)
_CELL_BUYER_INDEX = KeyIndex("mart/cell_buyers", "cell_buyer")


def monthly_sales(warehouse: Warehouse) -> DataFrame:
    """Apply pending loads to the aggregate, one commit per load, and return it.

    The ``aggregated_loads`` metadata entry lists the loads already applied. Restating stored sales
    clears that entry, which triggers a full rebuild, as does a missing buyer index.
    """
    loads = list_staged_loads(warehouse.read(CHANGES))
    sales = warehouse.mart().facts
    aggregated_loads = warehouse.notes.get("aggregated_loads")
    if aggregated_loads is None or _CELL_BUYER_INDEX.name not in warehouse.tables:
        empty_tables = {
            MONTHLY_SALES: TableFiles(MONTHLY_SALES, _SCHEMA),
            _CELL_BUYER_INDEX.name: _CELL_BUYER_INDEX.empty(warehouse.spark),
        }
        warehouse.commit(empty_tables, aggregated_loads=None)
        _commit_batches(
            warehouse, sales.withColumn("batch", timestamp_literal(None)), {None: loads}
        )
    elif pending_loads := [
        load for load in loads if load.isoformat() not in aggregated_loads
    ]:
        new_sales = filter_by_loads(sales, pending_loads).withColumn(
            "batch", F.col("loaded_at")
        )
        _commit_batches(warehouse, new_sales, {load: [load] for load in pending_loads})
    return warehouse.read(MONTHLY_SALES)


def _commit_batches(
    warehouse: Warehouse,
    sales: DataFrame,
    batches: Mapping[datetime | None, list[datetime]],
) -> None:
    """Aggregate and commit sales per batch. ``batches`` maps each to its loads, oldest first."""
    mart = warehouse.mart()
    row_count = sales.count()
    key = _CELL_BUYER_INDEX.key
    sums = [
        total(name, data_type).alias(name) for name, data_type in _MEASURE_TYPES.items()
    ]

    with scratch_scope(warehouse.spark):
        encoded_dims = {
            "product_id": _with_label_codes(
                mart.products, "product_id", ["product_name"]
            ),
            "branch_id": _with_label_codes(mart.branches, "branch_id", PLACE_COLUMNS),
        }
        sales = _encode_sales(sales, mart.customers, encoded_dims)
        purchases = sales.select(
            F.concat_ws("|", _cell_key(), "customer_id").alias(key), "batch"
        )
        first_purchases = (
            repartition_for_aggregation(purchases, [key], row_count)
            .groupBy(key)
            .agg(F.min("batch").alias("batch"))
        )
        new_buyers = _CELL_BUYER_INDEX.unseen(warehouse, materialize(first_purchases))
        deltas = materialize(_compute_cell_deltas(sales, new_buyers, encoded_dims))

        for batch, loads in batches.items():
            in_batch = F.col("batch").eqNullSafe(timestamp_literal(batch))
            combined = union_tables(
                warehouse.read(MONTHLY_SALES), deltas.filter(in_batch)
            )
            totals = combined.groupBy(*_GRAIN).agg(
                *sums, F.max("updated_at").alias("updated_at")
            )
            tables = warehouse.gather(
                partial(warehouse.write_all, {MONTHLY_SALES: totals}),
                partial(_CELL_BUYER_INDEX.add, warehouse, new_buyers.filter(in_batch)),
            )
            prior_loads = warehouse.notes["aggregated_loads"] or []
            warehouse.commit(
                tables, aggregated_loads=prior_loads + [x.isoformat() for x in loads]
            )


def _with_label_codes(
    dimension: DataFrame, key: str, label_cols: Sequence[str]
) -> DataFrame:
    """Encode each distinct label combination as its minimum key, or null if all labels are null.

    Labels are immutable and later rows get higher keys, so codes are stable across loads.
    """
    min_key = F.min(key).over(Window.partitionBy(*label_cols))
    code = F.when(F.coalesce(*label_cols).isNotNull(), min_key).alias(f"{key}_code")
    return materialize(dimension.select(key, code, *label_cols).distinct())


def _encode_sales(
    sales: DataFrame, customers: DataFrame, encoded_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Enrich sales with ``customer_id`` and the ``_ENCODED_GRAIN`` columns."""
    lookups = {
        key: dimension.select(key, f"{key}_code")
        for key, dimension in encoded_dims.items()
    }
    lookups["customer_sk"] = customers.select(
        "customer_sk", "customer_id", "value_tier"
    )
    sales = sales.drop("customer_id").withColumn(
        "month", month_start("transaction_date")
    )
    for key, lookup in lookups.items():
        sales = lookup_join(sales, lookup, key, spread_by="transaction_id")
    return sales


def _cell_key() -> Column:
    """Build a compact, pipe-delimited composite key from the ``_ENCODED_GRAIN`` columns."""
    month, tier, *codes = map(F.col, _ENCODED_GRAIN)
    parts = (part.cast("string") for part in (F.unix_date(month), F.hex(tier), *codes))
    return F.concat_ws("|", *(F.coalesce(part, F.lit("?")) for part in parts))


def _compute_cell_deltas(
    sales: DataFrame, new_buyers: DataFrame, encoded_dims: Mapping[str, DataFrame]
) -> DataFrame:
    """Compute the measure deltas per batch and cell from encoded sales."""
    cell_key = F.substring_index(_CELL_BUYER_INDEX.key, "|", len(_ENCODED_GRAIN)).alias(
        "cell"
    )
    buyer_counts = new_buyers.groupBy(cell_key, "batch").agg(
        F.count("*").alias("buyers")
    )
    sales_totals = sales.groupBy(*_ENCODED_GRAIN, "batch").agg(
        F.count("*").alias("orders"),
        F.sum("quantity").alias("units"),
        total(line_amount()).alias("revenue"),
        F.max("loaded_at").alias("updated_at"),
    )
    deltas = (
        union_tables(sales_totals.withColumn("cell", _cell_key()), buyer_counts)
        .groupBy("cell", "batch")
        .agg(
            *(
                F.max(name).alias(name)
                for name in (*_ENCODED_GRAIN, *_MEASURE_TYPES, "updated_at")
            )
        )
    )
    for key, dimension in encoded_dims.items():
        labels = dimension.filter(F.col(key) == F.col(f"{key}_code")).drop(key)
        deltas = deltas.join(labels, f"{key}_code", "left")
    return deltas.withColumn("month", month_label("month")).select(
        "batch", *_SCHEMA.names
    )
