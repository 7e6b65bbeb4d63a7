"""Markov chain projection of customer segment sizes from observed segment transitions."""

from collections import Counter

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.labels import SEGMENTS
from tillhouse.sources.lookups import create_lookup_table


def count_segment_transitions(scores: DataFrame) -> DataFrame:
    """Count transitions from ``segment`` to ``next_segment`` (null for a customer's latest score)."""
    next_segment = F.lead("segment").over(
        Window.partitionBy("customer_id").orderBy("loaded_at")
    )
    transitions = scores.filter(F.col("segment").isin(*SEGMENTS)).withColumn(
        "next_segment", next_segment
    )
    return transitions.groupBy("segment", "next_segment").count()


def project_segments(scores: DataFrame, steps: int = 12) -> DataFrame:
    """Return the expected customers per segment now (step 0) and after each future scoring run.

    Spark counts the transitions. The Markov chain has only one state per segment and runs on the
    driver.
    """
    transition_counts = Counter(
        {(src, dst): n for src, dst, n in count_segment_transitions(scores).collect()}
    )
    outgoing_totals = {
        src: sum(transition_counts[src, dst] for dst in SEGMENTS) for src in SEGMENTS
    }

    def transition_probability(src: str, dst: str) -> float:
        return (
            transition_counts[src, dst] / outgoing_totals[src]
            if outgoing_totals[src]
            else float(src == dst)
        )

    expected = {
        segment: float(transition_counts[segment, None]) for segment in SEGMENTS
    }
    rows = []
    for step in range(steps + 1):
        rows += [(step, segment, customers) for segment, customers in expected.items()]
        expected = {
            dst: sum(
                expected[src] * transition_probability(src, dst) for src in SEGMENTS
            )
            for dst in SEGMENTS
        }
    schema = "step int, segment string, expected_customers double"
    return create_lookup_table(scores.sparkSession, rows, schema)
