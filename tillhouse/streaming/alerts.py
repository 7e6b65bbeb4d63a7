"""Win-back alerts for inactive customers.

Event time is tracked as the latest sale date seen, so alerts also fire for customers who never
return. Each batch processes only its own customers and those who have newly become overdue.
"""

from collections.abc import Callable
from dataclasses import replace
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from tillhouse.functions.bands import OVERDUE_DAYS
from tillhouse.reporting.buyers import purchase_days
from tillhouse.schemas import FACT_TRANSACTIONS, TEXT, build_schema
from tillhouse.sources.scratch import materialize
from tillhouse.sources.store import Store, TableFiles
from tillhouse.streaming.runner import LiveTable, StreamJob
from tillhouse.warehouse.star import Star

CLOCK = LiveTable("clock", build_schema(day=DateType()))
LAST_PURCHASES = LiveTable(
    "last_purchases",
    build_schema(customer_id=TEXT, day=DateType()),
    merge=lambda df: df.groupBy("customer_id").agg(F.max("day").alias("day")),
)
ALERTS = LiveTable(
    "alerts",
    build_schema(
        customer_id=TEXT,
        last_purchase_day=DateType(),
        overdue_day=DateType(),
        returned_day=DateType(),
    ),
    # An alert is written when it is raised and again when the customer returns.
    merge=lambda df: df.groupBy("customer_id", "last_purchase_day", "overdue_day").agg(
        F.max("returned_day").alias("returned_day")
    ),
)


def build_inactivity_alerts_job(
    get_dimensions: Callable[[], Star], overdue_days: int = OVERDUE_DAYS
) -> StreamJob:
    """Build a job that adds to ``ALERTS`` when a customer exceeds ``overdue_days`` of inactivity.

    Deliveries must arrive in date order. An out-of-order delivery fails the stream, because it
    could invalidate an alert that has been acted on. ``get_dimensions`` is called for every batch.
    """

    def update(store: Store, facts: DataFrame) -> dict[str, TableFiles]:
        purchases = materialize(purchase_days(get_dimensions().with_facts(facts)))
        min_day, max_day = purchases.agg(F.min("day"), F.max("day")).first()
        if max_day is None:
            return {}
        (prev_max_day,) = CLOCK.read(store).first() or (min_day,)
        if min_day < prev_max_day:
            raise ValueError(
                f"a sale of {min_day} arrived after sales of {prev_max_day}"
            )

        grace = timedelta(days=overdue_days)
        newly_overdue = (F.col("day") >= prev_max_day - grace) & (
            F.col("day") < max_day - grace
        )
        # Skipping the merge leaves stale purchases, which only add a few extra customers to check.
        candidates = (
            replace(LAST_PURCHASES, merge=None).read(store).filter(newly_overdue)
        )
        affected = materialize(
            purchases.unionByName(candidates).select("customer_id").distinct()
        )

        gap_days = F.datediff("returned_day", "day")
        customer_window = Window.partitionBy("customer_id").orderBy("day")
        alerts = (
            purchases.unionByName(LAST_PURCHASES.read(store, affected))
            .withColumn("returned_day", F.lead("day").over(customer_window))
            .filter(F.coalesce(gap_days > overdue_days, newly_overdue))
            .withColumn("overdue_day", F.date_add("day", overdue_days + 1))
            .withColumnRenamed("day", "last_purchase_day")
        )
        return store.gather(
            partial(ALERTS.add, store, alerts),
            partial(LAST_PURCHASES.add, store, LAST_PURCHASES.merge(purchases)),
            partial(
                store.write_all, {CLOCK.name: purchases.agg(F.max("day").alias("day"))}
            ),
        )

    return StreamJob(FACT_TRANSACTIONS, update)
