"""Test the source mixing schedule for fairness and against a slot-by-slot simulation."""

import heapq
import math
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from tillhouse.llm import mixing, queries
from tillhouse.sources.lookups import create_lookup_table


def make_corpus(spark, sizes):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    return create_lookup_table(spark, enumerate(sources), "doc_id long, source string")


def earliest_deadline_first(weights, num_slots):
    rates = {
        name: Fraction(weight, sum(weights.values()))
        for name, weight in weights.items()
    }
    block_counts = Counter()
    for slot in range(num_slots):
        released = [
            name
            for name, rate in rates.items()
            if math.floor(block_counts[name] / rate) <= slot
        ]
        _, name = min(
            (math.ceil((block_counts[name] + 1) / rates[name]), name)
            for name in released
        )
        block_counts[name] += 1
        yield name


@pytest.mark.parametrize("block_rows", [1, 3])
def test_every_prefix_is_within_one_block_of_target(spark_at_scale, block_rows):
    weights = {"a": 61, "b": 17, "c": 7, "d": 7, "e": 5}
    docs = make_corpus(
        spark_at_scale, {"a": 900, "b": 150, "c": 100, "d": 100, "e": 100}
    )
    rows = (
        mixing.schedule_mix(docs, weights, block_rows=block_rows)
        .orderBy("position")
        .collect()
    )
    assert (
        len({row.position for row in rows}) == len({row.doc_id for row in rows}) == 1350
    )
    assert all(row.release <= row.slot < row.deadline for row in rows)

    mixed_rows = [row for row in rows if row.in_mix]
    assert [row.position for row in mixed_rows] == list(range(len(mixed_rows)))
    assert Counter(row.source for row in mixed_rows)["b"] == 150
    block_sources = [row.source for row in mixed_rows[::block_rows]]
    block_counts = Counter()
    assert block_sources == list(earliest_deadline_first(weights, len(block_sources)))
    for num_slots, source in enumerate(block_sources, 1):
        block_counts[source] += 1
        assert all(
            abs(block_counts[name] - num_slots * weights[name] / 97) < 1
            for name in weights
        )


def test_schedule_handles_duplicates_nulls_and_zero_weights(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, None), (3, "unnamed"), (4, "unwanted")]
    docs = create_lookup_table(spark, rows, "doc_id long, source string")
    docs = docs.withColumns({"slot": F.lit("old"), "rank": F.lit("mine")})
    actual = mixing.schedule_mix(docs, {"a": 0.6, None: 0.4, "unwanted": 0}).collect()
    assert sorted(row.slot for row in actual if row.source == "a") == [0, 2, 3]
    assert [(row.doc_id, row.slot, row.weight) for row in actual if not row.in_mix] == [
        (4, None, 0)
    ]
    assert {row.rank for row in actual} == {"mine"}


def test_large_source_is_downsampled_and_tiny_source_does_not_truncate_mix(spark):
    docs = make_corpus(spark, {"large": 3600, "small": 400, None: 1}).withColumn(
        "position", F.lit(0)
    )
    weights = mixing.temperature_weights(docs)
    assert weights == {"large": 60, "small": 20, None: 1}
    mixed_df = mixing.mix_sources(docs, weights)
    sources = [row.source for row in mixed_df.collect()]
    assert mixed_df.columns == docs.columns
    assert Counter(sources[:81]) == weights
    assert Counter(sources) == {
        "large": pytest.approx(1200, abs=3),
        "small": 400,
        None: 1,
    }


def test_preserves_per_source_weights_for_thousands_of_sources(spark, tmp_path):
    docs = make_corpus(spark, {f"site{i}": 4 for i in range(5000)})
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert len(mixing.temperature_weights(docs)) == 5000
    rows = (
        queries.source_mix_schedule(spark, str(tmp_path)).orderBy("position").collect()
    )
    assert [row.position for row in rows if row.in_mix] == list(range(20_000))
    assert [row.source for row in rows] == sorted({row.source for row in rows}) * 4
    assert all(math.isclose(row.weight, 1 / 5000) for row in rows)


def schedule_with_heap(rates, num_slots):
    release_queue = sorted((0, name, 0) for name in rates)
    ready_queue = []
    for slot in range(num_slots):
        while release_queue and release_queue[0][0] <= slot:
            release, name, block = heapq.heappop(release_queue)
            heapq.heappush(
                ready_queue,
                (math.ceil((block + 1) / rates[name]), name, block, release),
            )
        deadline, name, block, release = heapq.heappop(ready_queue)
        heapq.heappush(
            release_queue, (math.floor((block + 1) / rates[name]), name, block + 1)
        )
        yield block, (name, release, deadline, slot)


@pytest.mark.parametrize(
    "sizes",
    [
        [50_000, 41_000, 30_011, 23_456, 2],
        [20_000 // rank + 1 for rank in range(1, 150)] + [1] * 9,
    ],
    ids=["long", "many_small"],
)
def test_schedule_follows_square_root_weights_without_drift(spark_at_scale, sizes):
    sizes = {f"site{i}": size for i, size in enumerate(sizes)}
    docs = make_corpus(spark_at_scale, sizes)
    weights = mixing.temperature_weights(docs)
    assert weights == pytest.approx(
        {name: math.sqrt(size) for name, size in sizes.items()}
    )
    total_weight = sum(Fraction(str(weight)) for weight in weights.values())
    rates = {
        name: Fraction(str(weight)) / total_weight for name, weight in weights.items()
    }
    rows = mixing.schedule_mix(docs, weights).orderBy("position").collect()
    assert len({row.slot for row in rows}) == len(rows) == sum(sizes.values())

    block_counts = Counter()
    for row in rows:
        assert abs(block_counts[row.source] - row.slot * rates[row.source]) < 1
        block_counts[row.source] += 1
        assert abs(block_counts[row.source] - (row.slot + 1) * rates[row.source]) < 1
    actual = [
        (row.source, row.release, row.deadline, row.slot) for row in rows if row.in_mix
    ]
    assert len(actual) > (100_000 if len(sizes) == 5 else 30_000)
    reference_schedule = schedule_with_heap(rates, actual[-1][-1] + 1)
    assert actual == [
        entry for block, entry in reference_schedule if block < sizes[entry[0]]
    ]


def test_tiny_weight_is_not_rounded_up(spark):
    docs = make_corpus(spark, {"a": 3, "b": 2})
    rows = (
        mixing.schedule_mix(docs, {"a": 1, "b": 1e-9}).filter("source = 'b'").collect()
    )
    assert sorted(row.release for row in rows) == [0, 10**9 + 1]
    assert all(row.release <= row.slot < row.deadline for row in rows)
    with pytest.raises(ValueError, match="fit a long"):
        mixing.schedule_mix(docs, {"a": 1, "b": 1e-30})


def test_handles_empty_input_and_rejects_negative_weights(spark):
    empty_df = make_corpus(spark, {})
    assert (
        mixing.mix_sources(empty_df, mixing.temperature_weights(empty_df)).collect()
        == []
    )
    with pytest.raises(ValueError, match="not negative"):
        mixing.schedule_mix(empty_df, {"a": -1})
