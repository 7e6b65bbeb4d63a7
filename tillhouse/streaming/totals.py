"""Running totals over a stream of facts.

There is no watermark: totals are stored per key, so late-arriving facts always update them.
Each job calls ``get_dimensions`` for every batch, so a running job picks up new warehouse loads.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse.functions.dates import day_of, recency_days
from tillhouse.functions.labels import COMPLETED, FAILED, PENDING, UNKNOWN
from tillhouse.functions.numbers import line_amount, total
from tillhouse.schemas import (
    FACT_TRANSACTIONS,
    LONG,
    TIMESTAMP,
    REVENUE,
    TEXT,
    build_schema,
)
from tillhouse.sources.store import Store, TableFiles
from tillhouse.streaming.runner import LiveTable, StreamJob
from tillhouse.warehouse.star import Star

_STATUS_COUNTS = {"completed": COMPLETED, "pending": PENDING, "failed": FAILED}
_BOARD_COUNTS = ["transactions", *_STATUS_COUNTS]


def _sum_columns(*names: str) -> list[Column]:
    return [F.sum(name).alias(name) for name in names]


REVENUE_BOARD = LiveTable(
    "revenue_board",
    build_schema(
        day=DateType(),
        branch=TEXT,
        **dict.fromkeys(_BOARD_COUNTS, LONG),
        revenue=REVENUE,
    ),
    merge=lambda df: df.groupBy("day", "branch").agg(
        *_sum_columns(*_BOARD_COUNTS, "revenue")
    ),
)
CUSTOMER_TOTALS = LiveTable(
    "customer_totals",
    build_schema(
        customer_id=TEXT, last_purchase=TIMESTAMP, frequency=LONG, monetary=REVENUE
    ),
    merge=lambda df: df.groupBy("customer_id").agg(
        F.max("last_purchase").alias("last_purchase"),
        *_sum_columns("frequency", "monetary"),
    ),
)


def revenue_board(get_dimensions: Callable[[], Star]) -> StreamJob:
    """Build the ``REVENUE_BOARD`` job: status counts and completed revenue per day and branch."""

    def update(store: Store, facts: DataFrame) -> dict[str, TableFiles]:
        status = F.col("transaction_status")
        totals = facts.groupBy(
            day_of("transaction_date").alias("day"), "branch_id"
        ).agg(
            F.count("*").alias("transactions"),
            *(
                F.count_if(status == label).alias(name)
                for name, label in _STATUS_COUNTS.items()
            ),
            total(F.when(status == COMPLETED, line_amount())).alias("revenue"),
        )
        enriched = totals.join(get_dimensions().branches, "branch_id", "left").fillna(
            UNKNOWN, "branch"
        )
        return REVENUE_BOARD.add(store, enriched)

    return StreamJob(FACT_TRANSACTIONS, update)


def customer_totals(get_dimensions: Callable[[], Star]) -> StreamJob:
    """Build the ``CUSTOMER_TOTALS`` job: last purchase, purchase count and spend per customer.

    Transactions of all statuses are included.
    """

    def update(store: Store, facts: DataFrame) -> dict[str, TableFiles]:
        version_totals = facts.groupBy("customer_sk").agg(
            F.max("transaction_date").alias("last_purchase"),
            F.count("*").alias("frequency"),
            total(line_amount()).alias("monetary"),
        )
        customer_keys = get_dimensions().customers.select("customer_sk", "customer_id")
        return CUSTOMER_TOTALS.add(
            store, version_totals.join(customer_keys, "customer_sk")
        )

    return StreamJob(FACT_TRANSACTIONS, update)


def read_live_rfm_metrics(store: Store) -> DataFrame:
    """Read ``CUSTOMER_TOTALS`` with a recency column.

    Recency is computed on read because a newer purchase can change it for every customer.
    """
    totals = CUSTOMER_TOTALS.read(store)
    recency = recency_days("last_purchase", totals.agg(F.max("last_purchase")).scalar())
    return totals.select(
        "customer_id",
        "last_purchase",
        recency.alias("recency"),
        "frequency",
        "monetary",
    )
