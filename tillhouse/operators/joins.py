"""Joins between a large table and a lookup table that may be too large to broadcast."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize

# A key is salted once it would fill more than this fraction of an average shuffle partition.
_PARTITION_SHARE_PER_KEY = 0.25
# Fraction of rows sampled to detect hot keys when no counts are given. Does not affect results.
_KEY_SAMPLE_FRACTION = 0.02

MAX_BROADCAST_ROWS = 1_000_000


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Spark's size estimate for a table, which is the compressed size for file sources."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame, shares: int = 1) -> bool:
    """Whether a table is within ``spark.sql.autoBroadcastJoinThreshold`` and the bound on rows.

    Compression can hide many rows in few bytes. Distinct rows take a bit each at least, so only a
    table with more bits than the bound has to be counted. With ``shares``, the question is asked
    of one of so many equal parts.
    """
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    size = estimate_size_bytes(df)
    max_rows = shares * MAX_BROADCAST_ROWS
    return size <= shares * threshold and (
        8 * size <= max_rows or df.count() <= max_rows
    )


def materialize_lookup(lookup: DataFrame) -> DataFrame:
    """Materialize a lookup that appears too large to broadcast, so joins see its actual size.

    Until it is materialized, Spark estimates an aggregate or join as at least the size of its input.
    """
    return lookup if fits_broadcast(lookup) else materialize(lookup)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    spread_by: str | None = None,
    key_counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``rows`` to ``lookup`` on identically named join keys, handling data skew.

    A lookup within the session's broadcast threshold is broadcast. Otherwise both sides are
    shuffled, with hot keys salted across several tasks and their lookup rows replicated to each.
    If the lookup's size per partition is within the threshold, a shuffle hash join avoids sorting
    ``rows``.

    ``how`` is left, inner, semi or anti. ``condition`` is an additional join predicate.
    ``spread_by`` names the column to derive the salt from, which should vary within a key, such as
    a row id; by default all columns are used. ``key_counts`` avoids an extra scan of ``rows`` by
    providing their ``count`` grouped by some or all of the join keys.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"a lookup cannot be joined as {how!r}")
    join_keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_lookup_{key}" for key in join_keys]
    lookup = lookup.withColumnsRenamed(dict(zip(join_keys, lookup_keys)))
    join_conditions = [
        (
            F.col(key).eqNullSafe(F.col(lookup_key))
            if null_safe
            else F.col(key) == F.col(lookup_key)
        )
        for key, lookup_key in zip(join_keys, lookup_keys)
    ]
    if condition is not None:
        join_conditions.append(condition)

    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), join_conditions, how).drop(*lookup_keys)

    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    use_shuffle_hash = fits_broadcast(lookup, shares=num_partitions)
    if key_counts is None:
        key_counts = estimate_key_counts(rows, join_keys)
    skew_keys = [key for key in join_keys if key in key_counts.columns]
    key_hash = F.xxhash64(*skew_keys)
    if hot_keys := _find_hot_keys(key_counts, key_hash):
        # Equal values produce the same hash only if they have the same type.
        cast_keys = (
            F.col(f"_lookup_{key}").try_cast(rows.schema[key].dataType)
            for key in skew_keys
        )
        splits = create_lookup_table(
            rows.sparkSession, hot_keys, "_key_hash long, _splits long"
        )
        salt = F.pmod(
            F.xxhash64(*([spread_by] if spread_by else rows.columns)), "_splits"
        )
        all_salts = F.explode(F.sequence(F.lit(0), F.col("_splits") - 1))
        rows = _add_salt(rows, key_hash, splits, salt.alias("_salt"))
        lookup = _add_salt(
            lookup, F.xxhash64(*cast_keys), splits, all_salts.alias("_lookup_salt")
        )
        join_conditions.append(F.col("_salt") == F.col("_lookup_salt"))
    if use_shuffle_hash:
        lookup = lookup.hint("shuffle_hash")
    return rows.join(lookup, join_conditions, how).drop(
        *lookup_keys, "_salt", "_lookup_salt"
    )


def estimate_key_counts(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sample ``rows`` to build ``key_counts`` for a ``lookup_join`` of all or most of them."""
    return rows.sample(_KEY_SAMPLE_FRACTION, seed=0).select(
        *keys, F.lit(1).alias("count")
    )


def _find_hot_keys(key_counts: DataFrame, key_hash: Column) -> list[tuple[int, int]]:
    """Return the hash and the number of salt buckets for each hot key.

    Each hot key has over 1/``total_splits`` of the rows, so fewer than ``total_splits`` keys are
    collected. That is a small multiple of the shuffle partition count, regardless of data size.
    """
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    total_splits = num_partitions / _PARTITION_SHARE_PER_KEY
    counts = key_counts.groupBy(key_hash.alias("key_hash")).agg(
        F.sum("count").alias("count")
    )
    key_splits = F.col("count") * total_splits / counts.agg(F.sum("count")).scalar()
    hot_keys = counts.select("key_hash", key_splits.alias("pieces")).filter(
        F.col("pieces") > 1
    )
    return [(row.key_hash, math.ceil(row.pieces)) for row in hot_keys.collect()]


def _add_salt(
    df: DataFrame, key_hash: Column, splits: DataFrame, salt: Column
) -> DataFrame:
    joined = df.join(F.broadcast(splits), key_hash == F.col("_key_hash"), "left")
    return joined.fillna({"_splits": 1}).select(*df.columns, salt)


def join_batch_to_table(
    batch: DataFrame, table: DataFrame, key: str, how: str
) -> DataFrame:
    """Left- or anti-join a batch to a much larger table in which ``key`` is unique.

    If the batch's keys can be broadcast, the large table is pre-filtered with a semi-join, so at
    most its matching rows are shuffled.
    """
    batch_keys = batch.select(key)
    if fits_broadcast(batch_keys):
        table = materialize_lookup(table.join(F.broadcast(batch_keys), key, "semi"))
    return batch.join(table, key, how)
