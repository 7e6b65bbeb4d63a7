"""Bloom filter pre-filtering to avoid shuffling wide rows unnecessarily.

The relevant keys are added to a broadcast Bloom filter of bounded size. Rows that the filter rules
out skip the shuffle. All others go through the exact operation, so false positives cost time but do
not affect results. Inputs are scanned more than once, so pass materialized tables.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import MAX_BROADCAST_ROWS, fits_broadcast
from tillhouse.sources.scratch import materialize

# The filter has one row per non-empty 64-bit word. Each key sets a few bits in a single word.
FILTER_WORDS = MAX_BROADCAST_ROWS
_BITS_PER_KEY = 3


def _flag_hashes(
    rows: DataFrame, keys: Sequence[str], hashes: DataFrame, flag_col: str
) -> DataFrame:
    key_hash = F.col("_hash")
    one = F.lit(1).cast("long")
    word_index = F.pmod(F.shiftright(key_hash, 6 * _BITS_PER_KEY), F.lit(FILTER_WORDS))
    offsets = (
        F.shiftright(key_hash, 6 * n).bitwiseAND(63).cast("int")
        for n in range(_BITS_PER_KEY)
    )
    mask = reduce(
        Column.bitwiseOR,
        (F.call_function("shiftleft", one, offset) for offset in offsets),
    )
    bloom_filter = materialize(
        hashes.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return (
        rows.withColumn("_hash", F.xxhash64(*keys))
        .join(F.broadcast(bloom_filter), word_index == F.col("_word"), "left")
        .withColumn(
            flag_col, F.coalesce(F.col("_bits").bitwiseAND(mask) == mask, F.lit(False))
        )
        .drop("_hash", "_word", "_bits")
    )


def _split_by_flag(df: DataFrame, flag_col: str) -> tuple[DataFrame, DataFrame]:
    return df.filter(F.col(flag_col)).drop(flag_col), df.filter(~F.col(flag_col)).drop(
        flag_col
    )


def flag_candidate_duplicates(
    df: DataFrame, keys: Sequence[str], flag_col: str, among: DataFrame | None = None
) -> DataFrame:
    """Add ``flag_col``, which is false only if the row's keys are unique. Nulls compare equal.

    ``among`` optionally provides the same rows in a form that is cheaper to scan.
    """
    counts = (
        (df if among is None else among)
        .groupBy(F.xxhash64(*keys).alias("_hash"))
        .count()
    )
    return _flag_hashes(df, keys, counts.filter(F.col("count") > 1), flag_col)


def split_candidate_duplicates(
    df: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate duplicates and rows whose keys are guaranteed to be unique.

    Rows with equal keys stay together. Small tables skip the filter, making every row a candidate.
    """
    if fits_broadcast(df):
        return df, df.limit(0)
    return _split_by_flag(
        flag_candidate_duplicates(df, keys, "_may_repeat"), "_may_repeat"
    )


def split_candidate_matches(
    rows: DataFrame, other: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into candidate matches and rows whose keys are definitely not in ``other``."""
    # Equal values produce the same hash only if they have the same type.
    cast_keys = (
        F.col(key).try_cast(rows.schema[key].dataType.simpleString()) for key in keys
    )
    hashes = other.select(F.xxhash64(*cast_keys).alias("_hash"))
    return _split_by_flag(_flag_hashes(rows, keys, hashes, "_may_match"), "_may_match")


def anti_join(rows: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Anti-join without shuffling most unmatched rows, even if ``other`` cannot be broadcast."""
    excluded_keys = other.select(key)
    if fits_broadcast(excluded_keys):
        return rows.join(F.broadcast(excluded_keys), key, "anti")
    candidates, unmatched = split_candidate_matches(rows, excluded_keys, [key])
    return candidates.join(excluded_keys, key, "anti").unionByName(unmatched)
