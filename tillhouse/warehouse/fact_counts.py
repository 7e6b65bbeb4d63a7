"""Fact counts, computed once and shared by the steps that only need the data distribution."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.conditions import first_match
from tillhouse.functions.dates import day_of
from tillhouse.session import unsorted_writes
from tillhouse.sources.scratch import new_scratch_path

# Fraction of facts sampled to detect hot keys. It does not affect results.
_SAMPLE_FRACTION = 0.02


@dataclass(frozen=True)
class FactCounts:
    """Materialized aggregates, each with a ``count`` of facts.

    ``days`` is grouped by the day of ``transaction_date``, and by ``loaded_at`` if present.
    ``sample`` groups sampled facts by dimension keys, for use as ``key_counts`` in ``lookup_join``.
    ``by_key`` maps each requested key column to the counts grouped by that column.
    """

    days: DataFrame
    sample: DataFrame
    by_key: Mapping[str, DataFrame]


def count_facts(facts: DataFrame, keys: Iterable[str] = ()) -> FactCounts:
    """Compute all ``FactCounts`` in a single pass over the facts."""
    dimension_keys = F.struct("customer_sk", "product_id", "branch_id")
    grouping_input = facts.withColumns(
        {
            "transaction_date": day_of("transaction_date"),
            "sampled": F.when(F.rand(seed=0) < _SAMPLE_FRACTION, dimension_keys),
        }
    )
    day_columns = [
        name for name in ("transaction_date", "loaded_at") if name in facts.columns
    ]
    grouping_sets = {
        "days": day_columns,
        "sample": ["sampled"],
        **{key: [key] for key in keys},
    }
    counts = _count_by_grouping_sets(grouping_input, grouping_sets)
    days = counts.pop("days")
    sample = counts.pop("sample")
    return FactCounts(days, sample.dropna().select("sampled.*", "count"), counts)


def _count_by_grouping_sets(
    df: DataFrame, grouping_sets: Mapping[str, Sequence[str]]
) -> dict[str, DataFrame]:
    """Count by disjoint grouping sets, writing one partition per set for independent reads."""
    spark = df.sparkSession
    path = new_scratch_path(df.sparkSession)
    columns = [column for keys in grouping_sets.values() for column in keys]
    label = first_match(
        (F.grouping(keys[0]) == 0, name) for name, keys in grouping_sets.items()
    )
    counts = df.groupingSets(list(grouping_sets.values()), *columns).agg(
        label.alias("counted_by"), F.count("*").alias("count")
    )
    with unsorted_writes(spark):
        counts.write.partitionBy("counted_by").parquet(path)
    stored_counts = spark.read.schema(counts.schema).parquet(path)
    return {
        name: stored_counts.filter(F.col("counted_by") == name).select(*keys, "count")
        for name, keys in grouping_sets.items()
    }
