"""Helpers for reading shuffle metrics from a physical plan."""

from collections.abc import Iterator

from pyspark.sql import DataFrame


def _walk_plan(node) -> Iterator:
    yield node
    if node.nodeName() == "AdaptiveSparkPlan":
        yield from _walk_plan(node.executedPlan())
    elif node.nodeName().endswith("QueryStage"):
        yield from _walk_plan(node.plan())
    for index in range(node.children().size()):
        yield from _walk_plan(node.children().apply(index))


def count_shuffled_rows(df: DataFrame) -> int:
    """Run a query and count its shuffled rows, excluding steps that were already materialized."""
    df.collect()
    nodes = _walk_plan(df._jdf.queryExecution().executedPlan())
    exchanges = (node for node in nodes if node.nodeName() == "Exchange")
    return sum(
        node.metrics().apply("shuffleRecordsWritten").value() for node in exchanges
    )
