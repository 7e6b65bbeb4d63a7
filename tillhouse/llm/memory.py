"""Helpers to limit Python worker memory, as workers only get the executor memory the JVM leaves."""

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Batches = Iterator[pa.RecordBatch]

BATCH_BYTES = 4 << 20


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batches sent to Python workers at roughly ``BATCH_BYTES``.

    The setting is left on the session because Spark only reads it when a plan executes.
    """
    if spark._jsparkSession.sessionState().conf().arrowMaxBytesPerBatch() > BATCH_BYTES:
        spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by this process's allocators back to the operating system."""
    pa.default_memory_pool().release_unused()
    if trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        trim(0)


def map_batches(
    df: DataFrame, transform: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``mapInArrow`` with small batches, releasing worker memory after each task."""

    def transform_and_release(batches: Batches) -> Batches:
        yield from transform(batches)
        release_memory()

    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(transform_and_release, schema)
