"""DataFrame helpers shared by the corpus operators."""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import estimate_size_bytes
from tillhouse.sources.scratch import materialize_and_cleanup

DOCUMENT_KEY = ["key", "tag"]

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def document_key(id_column: str, text_column: str) -> list[Column]:
    """Build the ``DOCUMENT_KEY`` columns, which identify documents despite duplicate or null ids."""
    text = F.col(text_column).cast("binary")
    return [
        F.coalesce(F.col(id_column).cast("long"), F.xxhash64(text)).alias("key"),
        F.coalesce(F.crc32(text), F.lit(-1)).alias("tag"),
    ]


def text_or_empty(column: str) -> Column:
    """Return the text as valid UTF-8, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(column), F.lit(""))


def utf8_bytes(column: str) -> Column:
    """Cast a text column to binary, treating null as empty."""
    return F.coalesce(F.col(column), F.lit("")).cast("binary")


def concat_bytes(chunks: Column) -> Column:
    """Concatenate an array of binary values, which need not be valid UTF-8."""
    return F.array_join(chunks.cast("array<string>"), "").cast("binary")


def is_finite_vector(vector: Column) -> Column:
    """Check that a vector is not null and has no null, NaN or infinite elements."""
    # Spark orders NaN above infinity.
    return F.coalesce(F.forall(vector, lambda x: F.abs(x) < float("inf")), F.lit(False))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def join_summary(
    df: DataFrame, summary: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join rows to their per-``key`` aggregate without sending all rows of a hot key to one task.

    Adaptive query execution splits a skewed join only if both sides come directly from a shuffle.
    The summary's join key is therefore recomputed so that Spark does not reuse its partitioning.
    """
    return df.join(summary.withColumn(key, let(F.col(key), lambda x: x)), key, how)


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def unpack(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Flatten the ``row`` struct and append ``extra_columns``, replacing fields of the same name."""
    replaced = {name.lower() for name in extra_columns}
    names = [
        name for name in df.schema["row"].dataType.names if name.lower() not in replaced
    ]
    return df.select(
        *(F.col("row")[name].alias(name) for name in names), *extra_columns
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a table that is too small to scan in parallel, before expensive per-row work."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    min_split_bytes = (
        df.sparkSession._jsparkSession.sessionState().conf().filesOpenCostInBytes()
    )
    return (
        df.repartition(parallelism)
        if estimate_size_bytes(df) < parallelism * min_split_bytes
        else df
    )


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Delete shuffle files after each action instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_value)


def run_steps(spark: SparkSession, steps: Callable[[], DataFrame]) -> DataFrame:
    """Eagerly run a multi-step job, materialize its result and delete its intermediate files."""
    with freeing_shuffles(spark):
        return materialize_and_cleanup(spark, steps)
