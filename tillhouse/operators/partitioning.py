"""Repartitioning that keeps aggregation task size constant as a table grows."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Approximate maximum number of rows aggregated per task.
ROWS_PER_TASK = 250_000


def repartition_for_aggregation(
    df: DataFrame, keys: Sequence[str], rows: int
) -> DataFrame:
    """Repartition a table of at most ``rows`` rows for a high-cardinality aggregation by ``keys``.

    Spark sizes tasks by compressed bytes and partially aggregates before the shuffle, so each task
    would hold millions of groups for little benefit. This scales the number of tasks instead.
    """
    if rows <= ROWS_PER_TASK:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores * math.ceil(rows / (cores * ROWS_PER_TASK)), *keys)
