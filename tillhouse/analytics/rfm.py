"""Customer segmentation by recency, frequency and monetary value (RFM).

Transactions are aggregated to one row per customer first, so high-volume accounts do not skew
the ranking step.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.cleaning.analysis import filter_scorable
from tillhouse.functions.bands import VALUE_TIERS, band
from tillhouse.functions.conditions import first_match
from tillhouse.functions.dates import recency_days
from tillhouse.functions.labels import AT_RISK, CHAMPIONS, NEWBIES, SLEEPING
from tillhouse.functions.numbers import total
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import rank_bucket, rank_rows, top_k
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize

METRICS = ("recency", "frequency", "monetary")
TERTILES = (1, 2, 3)


def compute_rfm_metrics(cleaned: DataFrame) -> DataFrame:
    """Compute recency in days, purchase count and total spend per customer, across all statuses."""
    customers = materialize(
        filter_scorable(cleaned).groupBy("customer_id").agg(*_purchase_aggregates())
    )
    reference_date = customers.agg(F.max("last_purchase")).scalar()
    with_recency = customers.withColumn(
        "recency", recency_days("last_purchase", reference_date)
    )
    return with_recency.select("customer_id", *METRICS)


def _purchase_aggregates() -> list[Column]:
    return [
        F.max("transaction_date").alias("last_purchase"),
        F.count("*").alias("frequency"),
        total("total_amount").alias("monetary"),
    ]


def assign_segment(r: Column, f: Column, m: Column) -> Column:
    """Map R, F and M scores (1 to 3, where 3 is best) to a segment label."""
    is_recent, is_repeat_buyer = r == 3, f >= 2
    cases = [
        (is_recent & is_repeat_buyer & (m >= 2), CHAMPIONS),
        (~is_recent & is_repeat_buyer, AT_RISK),
        (is_recent & ~is_repeat_buyer, NEWBIES),
    ]
    return first_match(cases, SLEEPING)


def spend_tier(m_score: str = "m_score") -> Column:
    """Map a customer's monetary score to a value tier."""
    return F.element_at(F.lit(list(VALUE_TIERS)), F.col(m_score))


def _with_scores(customers: DataFrame, tertiles: Mapping[str, Column]) -> DataFrame:
    scores = {
        "r_score": len(TERTILES) + 1 - tertiles["recency"],
        "f_score": tertiles["frequency"],
        "m_score": tertiles["monetary"],
    }
    return customers.withColumns(scores).withColumns(
        {
            "rfm_score": F.concat_ws("", *scores),
            "segment": assign_segment(*map(F.col, scores)),
        }
    )


def score_customers(metrics: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add RFM scores, their three-digit code and a segment, using exact ranks per ``by`` group.

    Ties are broken by customer ID, so each score is assigned to a third of the customers.
    """
    keys = [*by, "customer_id"]
    unpivoted = metrics.unpivot(keys, list(METRICS), "metric", "value")
    ranked = rank_rows(
        unpivoted, ["value", "customer_id"], by=[*by, "metric"], size="customers"
    )
    ranked = ranked.withColumn(
        "tertile", rank_bucket("rank", "customers", len(TERTILES))
    )

    def pivot_metric(name: str, column: str) -> Column:
        return F.max(F.when(F.col("metric") == name, F.col(column)))

    pivoted = ranked.groupBy(*keys).agg(
        *(
            pivot_metric(m, "value").cast(metrics.schema[m].dataType).alias(m)
            for m in METRICS
        ),
        F.struct(*(pivot_metric(m, "tertile").alias(m) for m in METRICS)).alias(
            "tertiles"
        ),
    )
    return _with_scores(pivoted, {m: F.col("tertiles")[m] for m in METRICS}).drop(
        "tertiles"
    )


def score_customers_approximately(
    metrics: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Like ``score_customers``, but use approximate percentiles to avoid a sort.

    Equal values get equal scores. The rank error of each threshold is at most the number of
    customers divided by ``accuracy``.
    """
    values = {name: F.col(name).cast("double") for name in METRICS}
    percentiles = (
        F.percentile_approx(value, [1 / 3, 2 / 3], accuracy).alias(name)
        for name, value in values.items()
    )
    with_thresholds = metrics.withColumn(
        "edges", metrics.agg(F.struct(*percentiles)).scalar()
    )
    tertiles = {
        name: band(value, [F.col("edges")[name][0], F.col("edges")[name][1]], TERTILES)
        for name, value in values.items()
    }
    return _with_scores(with_thresholds, tertiles).drop("edges")


def segment_customers(cleaned: DataFrame) -> DataFrame:
    """Return RFM metrics, scores and a segment for each customer in the cleaned feed."""
    return score_customers(compute_rfm_metrics(cleaned))


def get_top_spenders(scored: DataFrame, per_segment: int = 5) -> DataFrame:
    """Return the highest-spending customers in each segment, with their ``spend_rank``."""
    spend_order = [F.desc("monetary"), "customer_id"]
    top_spenders = top_k(scored, ["segment"], spend_order, per_segment, "spend_rank")
    return top_spenders.select("segment", "spend_rank", "customer_id", *METRICS)


def build_yearly_snapshots(cleaned: DataFrame) -> DataFrame:
    """Build a point-in-time segmentation as of the end of each year that has purchases.

    Transactions are aggregated once per customer and year, and one sort ranks all snapshots.
    """
    purchases = filter_scorable(cleaned).withColumn("year", F.year("transaction_date"))
    year_ends = purchases.groupBy("year").agg(F.max("transaction_date")).collect()
    snapshot_dates = create_lookup_table(
        cleaned.sparkSession, year_ends, "snapshot_year int, latest timestamp_ntz"
    )
    years = F.lit([row.year for row in year_ends]).cast("array<int>")
    cumulative = (
        purchases.groupBy("customer_id", "year")
        .agg(*_purchase_aggregates())
        .withColumn("snapshot_year", F.explode(years))
        .filter(F.col("year") <= F.col("snapshot_year"))
        .groupBy("snapshot_year", "customer_id")
        .agg(
            F.max("last_purchase").alias("last_purchase"),
            F.sum("frequency").alias("frequency"),
            total("monetary").alias("monetary"),
        )
    )
    metrics = lookup_join(
        cumulative, snapshot_dates, "snapshot_year", spread_by="customer_id"
    ).withColumn("recency", recency_days("last_purchase", "latest"))
    customer_window = Window.partitionBy("customer_id").orderBy("snapshot_year")
    return score_customers(metrics, by=["snapshot_year"]).withColumns(
        {
            "value_tier": spend_tier(),
            "previous_segment": F.lag("segment").over(customer_window),
        }
    )
