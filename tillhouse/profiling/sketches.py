"""One-pass profiles with bounded error, for tables too large for exact statistics.

Only fixed-size sketches are shuffled, regardless of row count or cardinality.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tillhouse.operators.quantiles import QUARTILES

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_PRECISION = 14
# A quantile's rank error is at most the row count divided by this value.
QUANTILE_ACCURACY = 1000
# Number of intermediate groups that per-partition sketches are merged into before the final merge.
_MERGE_GROUPS = 256
# Quantile sketches cannot be merged in stages, so cap the number built per column.
MAX_QUANTILE_SKETCHES = 8192


def sketch_profile(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute exact non-null counts, and estimate distinct counts and numeric column quartiles."""
    summaries = []
    for name in columns:
        hashed = F.when(F.col(name).isNotNull(), F.xxhash64(name))
        approx_distinct = F.hll_sketch_estimate(
            F.hll_sketch_agg(hashed, DISTINCT_PRECISION)
        )
        if isinstance(df.schema[name].dataType, NumericType):
            probabilities = [float(p) for p in QUARTILES.values()]
            estimates = F.percentile_approx(name, probabilities, QUANTILE_ACCURACY)
            quartiles = [estimates[index] for index in range(len(QUARTILES))]
        else:
            quartiles = [F.lit(None)] * len(QUARTILES)
        summaries.append(
            F.struct(
                F.lit(name).alias("column_name"),
                F.count(name).alias("value_count"),
                approx_distinct.alias("approx_distinct"),
                *(
                    quartile.alias(label)
                    for label, quartile in zip(QUARTILES, quartiles)
                ),
            )
        )
    profile_df = df.coalesce(MAX_QUANTILE_SKETCHES).agg(
        F.array(*summaries).alias("columns")
    )
    return profile_df.select(F.inline("columns"))


def frequent_values(
    df: DataFrame, columns: Sequence[str], share: float = 0.01
) -> DataFrame:
    """Find each column's heavy hitters: values in more than ``share`` of its non-null rows.

    The frequency error is below ``share / 4``, so the cutoff is ``0.75 * share``. Values with a
    true frequency below ``share / 2`` are never returned.
    """
    # The frequent-items sketch's error is at most 3.5 / max_items_tracked of the row count.
    max_items_tracked = F.lit(math.ceil(3.5 / (share / 4)))
    max_results = F.lit(math.ceil(2 / share))
    unpivoted_df = df.unpivot([], list(columns), "column_name", "value").dropna(
        subset="value"
    )
    partial_sketches_df = (
        unpivoted_df.withColumn("merge_group", F.spark_partition_id() % _MERGE_GROUPS)
        .groupBy("column_name", "merge_group")
        .agg(
            F.call_function(
                "approx_top_k_accumulate", "value", max_items_tracked
            ).alias("sketch"),
            F.count("*").alias("value_count"),
        )
    )
    sketch = F.call_function("approx_top_k_combine", "sketch", max_items_tracked)
    merged_df = partial_sketches_df.groupBy("column_name").agg(
        F.call_function("approx_top_k_estimate", sketch, max_results).alias("top"),
        F.sum("value_count").alias("value_count"),
    )
    candidates_df = merged_df.select(
        "column_name", F.inline("top").alias("value", "approx_count"), "value_count"
    )
    return candidates_df.filter(
        F.col("approx_count") > F.col("value_count") * share * 0.75
    )
