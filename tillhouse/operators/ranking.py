"""Order-based operators: deduplication, top-k per group and distributed ranking."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillhouse.functions.conditions import ColumnOrName, as_column
from tillhouse.functions.draws import DEFAULT_SEED, uniform_random
from tillhouse.functions.numbers import integer_divide
from tillhouse.operators.joins import lookup_join, materialize_lookup
from tillhouse.operators.key_filter import split_candidate_duplicates
from tillhouse.sources.scratch import materialize

RANGE = "_range"
SLOT = "_slot"


def top_k(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    rank: str = "rank",
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered from 1 in ``rank``. Null keys form a group.

    Spark applies the limit to each input partition before the shuffle (for ``k`` up to
    ``spark.sql.optimizer.windowGroupLimitThreshold``), so a skewed group shuffles only ``k`` rows
    per partition.
    """
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return df.withColumn(rank, row_number).filter(F.col(rank) <= k)


def keep_first(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ("src_seq",)
) -> DataFrame:
    """Return the first row per key according to ``order_by``, which defaults to source order."""
    return top_k(df, keys, order_by, 1, "_rank").drop("_rank")


def drop_duplicates(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ("src_seq",)
) -> DataFrame:
    """Deduplicate a materialized table like ``keep_first``. Most unique keys skip the shuffle."""
    candidates, unique_rows = split_candidate_duplicates(df, keys)
    return unique_rows.unionByName(keep_first(candidates, keys, order_by))


def distinct_rows(df: DataFrame, order_by: str = "src_seq") -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the earliest row.

    Only candidate duplicates are aggregated. The input is scanned more than once.
    """
    keys = [name for name in df.columns if name != order_by]
    candidates, unique_rows = split_candidate_duplicates(df, keys)
    return unique_rows.unionByName(
        candidates.groupBy(*keys).agg(F.min(order_by).alias(order_by))
    )


def head(
    df: DataFrame, size: int, order_by: Sequence[ColumnOrName] = ("src_seq",)
) -> DataFrame:
    """Return the first ``size`` rows according to ``order_by``; Spark avoids a full sort."""
    return df.orderBy(*order_by).limit(size)


def sample_rows(
    df: DataFrame, size: int, key: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a deterministic uniform sample of exactly ``size`` rows, or all if there are fewer.

    ``key`` must be unique. The rows with the lowest random values are selected. Filtering by a
    threshold first avoids collecting ``size`` rows from every partition; the threshold is raised
    if too few rows pass.
    """
    random_value = uniform_random(key, seed)
    threshold = (2 * size + 50) / max(df.count(), 1)
    while threshold < 1 and df.filter(random_value < threshold).count() < size:
        threshold *= 2
    return head(df.filter(random_value < threshold), size, [random_value, key])


def rank_rows(
    df: DataFrame,
    order_by: Sequence[ColumnOrName],
    *,
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str | None = None,
    running: Mapping[str, str] | None = None,
    overall: str | None = None,
) -> DataFrame:
    """Rank rows from 1 within each ``by`` group. ``order_by`` must not produce ties.

    ``size`` names an output column for the group's row count. ``running`` maps running total
    column names to the non-null source columns that they sum. ``overall`` names an additional
    global rank that continues across groups.

    A window would sort each group in a single task. Instead, rows are range-partitioned and sorted
    within partitions, and each partition's offset is computed from per-partition summary rows. The
    sorted rows are materialized first because Spark resamples range boundaries on each evaluation.
    """
    partitioned = (
        df.repartitionByRange(*by, *order_by)
        .sortWithinPartitions(*by, *order_by)
        .withColumns(
            {RANGE: F.spark_partition_id(), SLOT: F.monotonically_increasing_id()}
        )
    )
    materialized = materialize(partitioned)
    return rank_across_ranges(
        materialized, by=by, rank=rank, size=size, running=running, overall=overall
    )


def rank_across_ranges(
    df: DataFrame,
    *,
    by: Sequence[str] = (),
    rank: str = "rank",
    size: str | None = None,
    running: Mapping[str, str] | None = None,
    overall: str | None = None,
) -> DataFrame:
    """Rank materialized rows that are already range-partitioned and sorted; see ``rank_rows``.

    The ``RANGE`` column orders the ranges, and ``SLOT`` must be consecutive within a group's range.
    """
    running = running or {}
    range_stats = df.groupBy(*by, RANGE).agg(
        F.count("*").alias("_rows"),
        F.min(SLOT).alias("_first_slot"),
        *(F.sum(source).alias(name) for name, source in running.items()),
    )

    group_window = Window.partitionBy(*by)

    def sum_preceding(
        column: str, window: WindowSpec = group_window.orderBy(RANGE)
    ) -> Column:
        return F.sum(column).over(window) - F.col(column)

    preceding_rows = {rank: sum_preceding("_rows")}
    if overall:
        preceding_rows[overall] = sum_preceding("_rows", Window.orderBy(*by, RANGE))
    offsets = range_stats.select(
        *by,
        RANGE,
        *(
            (count - F.col("_first_slot") + 1).alias(name)
            for name, count in preceding_rows.items()
        ),
        *(sum_preceding(name).alias(name) for name in running),
        *([F.sum("_rows").over(group_window).alias(size)] if size else []),
    )
    joined = lookup_join(
        df,
        materialize_lookup(offsets),
        [*by, RANGE],
        "inner",
        null_safe=True,
        spread_by=SLOT,
    )

    range_window = Window.partitionBy(*by, RANGE).orderBy(SLOT)
    ranks = {name: F.col(name) + F.col(SLOT) for name in preceding_rows}
    sums = {
        name: F.col(name) + F.sum(source).over(range_window)
        for name, source in running.items()
    }
    return joined.withColumns(ranks | sums).drop(RANGE, SLOT)


def rank_bucket(rank: ColumnOrName, size: ColumnOrName, num_buckets: int) -> Column:
    """Return the 1-based quantile bucket of a rank among ``size`` rows, using interpolated edges.

    This differs from ``ntile``, which assigns all remainder rows to the first buckets.
    """
    span = F.greatest(as_column(size) - 1, F.lit(1))
    bucket = integer_divide((as_column(rank) - 1) * num_buckets + span - 1, span)
    return F.greatest(bucket, F.lit(1)).cast("int")
