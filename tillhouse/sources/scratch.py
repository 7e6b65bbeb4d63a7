"""Scratch space in the cluster's shared checkpoint directory.

Intermediate results are materialized there rather than cached, so they survive executor loss,
downstream steps benefit from column pruning, and Spark has accurate sizes for join planning.
Only directories created by this module are ever deleted.
"""

import atexit
import shutil
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, wraps
from uuid import uuid4

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.files import Folder

# The Parquet codec for large tables, where the disk savings justify the extra compression time.
COMPACT_CODEC = "zstd"

_scope_path: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


@cache
def _get_local_scratch_dir(context: SparkContext) -> str:
    if context.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="tillhouse-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return temp_dir


def _create_folder(spark: SparkSession, purpose: str) -> Folder:
    base_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
        or _get_local_scratch_dir(spark.sparkContext)
    )
    folder = Folder(spark, f"{base_dir}/tillhouse-{purpose}-{uuid4().hex}")
    folder.create()
    return folder


def create_session_folder(spark: SparkSession, purpose: str) -> str:
    """Create a shared folder that lasts until the Spark application ends, and return its path."""
    folder = _create_folder(spark, purpose)
    folder.file_system.deleteOnExit(folder.hadoop_path)
    return folder.path


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete all data materialized inside the block on exit.

    Intended for jobs that write their results: DataFrames built inside must not be used afterwards.
    """
    folder = _create_folder(spark, "job")
    token = _scope_path.set(folder.path)
    try:
        yield
    finally:
        _scope_path.reset(token)
        folder.file_system.delete(folder.hadoop_path, True)


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique shared path, deleted on scope exit or, if unscoped, on application exit."""
    return f"{_scope_path.get() or create_session_folder(spark, 'step')}/{uuid4().hex}"


def _materialize_to_path(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    df.write.parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df: DataFrame, compression: str | None = None) -> DataFrame:
    """Write ``df`` to scratch space and read it back, so it is computed only once."""
    return _materialize_to_path(df, new_scratch_path(df.sparkSession), compression)


def materialize_and_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete its intermediate scratch data."""
    path = new_scratch_path(spark)
    with scratch_scope(spark):
        return _materialize_to_path(build_df(), path)


def frees_scratch(job: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate a job to run eagerly and delete all of its scratch data except the result.

    The job's first argument must be the Spark session.
    """

    @wraps(job)
    def wrapper(spark: SparkSession, *args: object, **kwargs: object) -> DataFrame:
        return materialize_and_cleanup(spark, lambda: job(spark, *args, **kwargs))

    return wrapper
