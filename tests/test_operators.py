"""Tests for the generic operators against brute-force references and under key skew."""

import random
from datetime import datetime, timedelta
from decimal import Decimal
from fractions import Fraction
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tests.builders import get_physical_plan, rows
from tillhouse.functions.draws import uniform_random
from tillhouse.functions.text import capitalize
from tillhouse.operators import (
    columns,
    constraints,
    imputation,
    intervals,
    joins,
    quantiles,
    ranking,
)
from tillhouse.operators.summaries import (
    aggregate_hierarchy,
    percent_change,
    share_of_parent,
    trailing_mean,
)
from tillhouse.schemas import LONG, TEXT, build_schema
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.scratch import materialize


def make_skewed_df(spark, num_rows=30_000):
    """Build a skewed DataFrame where half the rows have key 0 and some have a null key."""
    key = F.when(F.col("id") % 2 == 0, 0).when(F.col("id") % 7 != 0, F.col("id") % 1000)
    return spark.range(num_rows, numPartitions=4).withColumn("key", key)


def largest_partition_share(df):
    sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark_at_scale, how):
    facts = make_skewed_df(spark_at_scale, 3000)
    lookup = spark_at_scale.range(1000).select(
        (F.col("id") % 500).alias("key"), -F.col("id")
    )
    joined = joins.lookup_join(
        facts, lookup.toDF("key", "label"), "key", how, spread_by="id"
    )
    expected = facts.join(lookup.toDF("key", "label"), "key", how)
    assert rows(joined) == rows(expected, *joined.columns)


@pytest.mark.parametrize("kind", ["int", "decimal(22,4)", "double"])
def test_salted_join_matches_keys_of_different_types(spark_at_scale, kind):
    facts = make_skewed_df(spark_at_scale, 3000).dropna()
    lookup = spark_at_scale.range(1000).select(F.col("id").cast(kind).alias("key"))
    assert rows(joins.lookup_join(facts, lookup, "key", "inner")) == rows(facts)


def test_salted_join_reduces_partition_skew(spark_at_scale):
    facts = make_skewed_df(spark_at_scale)
    lookup = spark_at_scale.range(1000).toDF("key")
    assert largest_partition_share(facts.join(lookup, "key")) > 0.5
    assert (
        largest_partition_share(joins.lookup_join(facts, lookup, "key", "inner")) < 0.4
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    small_lookup = spark.range(10).toDF("key")
    large_lookup = spark.range(10**12).toDF("key")
    assert "SortMergeJoin" not in get_physical_plan(
        joins.lookup_join(make_skewed_df(spark), small_lookup, "key")
    )
    assert "SortMergeJoin" in get_physical_plan(
        joins.lookup_join(make_skewed_df(spark), large_lookup, "key")
    )


@pytest.mark.parametrize("session_name", ["spark", "spark_at_scale"])
def test_null_keys_match_only_in_null_safe_join(request, session_name):
    session = request.getfixturevalue(session_name)
    left = create_lookup_table(session, [(None,), ("a",)], "key string")
    right = create_lookup_table(session, [(None, 1)], "key string, hit int")
    assert rows(joins.lookup_join(left, right, "key", "inner")) == []
    assert rows(joins.lookup_join(left, right, "key", "inner", null_safe=True)) == [
        (None, 1)
    ]


def test_small_batch_anti_join_does_not_shuffle_stored_keys(spark):
    new_keys = joins.join_batch_to_table(
        spark.range(-2, 3), spark.range(10**7), "id", "anti"
    )
    assert "hashpartitioning" not in get_physical_plan(new_keys)
    assert rows(new_keys) == [(-2,), (-1,)]


def test_keep_first_applies_group_limit_before_shuffle(spark):
    plan = get_physical_plan(ranking.keep_first(make_skewed_df(spark), ["key"], ["id"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_ranks_and_running_sums_span_range_partitions(spark_at_scale):
    rng = random.Random(3)
    teams = ["a", "a", "b", None]
    data = [(rng.choice(teams), rng.randrange(5), n) for n in range(900)]
    df = create_lookup_table(spark_at_scale, data, "team string, points long, id long")
    ranked = ranking.rank_rows(
        df,
        [F.desc("points"), "id"],
        by=["team"],
        size="size",
        running={"so_far": "points"},
    )
    expected = []
    for team in ("a", "b", None):
        members = sorted((-points, n) for name, points, n in data if name == team)
        running_sums = accumulate(-points for points, _ in members)
        ranks = range(1, len(members) + 1)
        expected += [
            (n, r, len(members), s)
            for (_, n), r, s in zip(members, ranks, running_sums)
        ]
    assert rows(ranked, "id", "rank", "size", "so_far") == sorted(expected)


def test_sample_selects_rows_with_lowest_random_values(spark):
    ids = spark.range(20_000)
    expected = [(row_id,) for _, row_id in rows(ids, uniform_random("id"), "id")[:25]]
    assert rows(ranking.sample_rows(ids, 25, "id")) == sorted(expected)


def test_rank_buckets_split_at_interpolated_quantiles(spark):
    expected = [
        (
            size,
            rank,
            1 + sum(rank > 1 + Fraction(cut, 3) * (size - 1) for cut in (1, 2)),
        )
        for size in range(1, 30)
        for rank in range(1, size + 1)
    ]
    df = create_lookup_table(
        spark, [row[:2] for row in expected], "size long, rank long"
    )
    assert rows(df, "size", "rank", ranking.rank_bucket("rank", "size", 3)) == expected


def test_quantiles_are_exact_across_signs_and_magnitudes(spark_at_scale):
    rng = random.Random(5)

    def random_decimal():
        return Decimal(rng.randint(-50, 200) * 10 ** rng.choice([0, 0, 3, 15])) / 100

    groups = {
        size: sorted(random_decimal() for _ in range(size))
        for size in [*range(1, 9), 500]
    }
    groups[None] = [Decimal("1000.01"), Decimal("1000.02")]
    data = [
        (name, value) for name, values in groups.items() for value in [*values, None]
    ]
    df = create_lookup_table(spark_at_scale, data, "name int, v decimal(22,4)")

    def quantile(values, p):
        lower, weight = divmod(p * (len(values) - 1), 1)
        return (
            Fraction(values[lower]) * (1 - weight)
            + Fraction(values[lower + (weight > 0)]) * weight
        )

    counts = quantiles.count_values(df, "v", ["name"])
    result = quantiles.exact_quantiles(
        counts, "v", quantiles.QUARTILES, ["name"]
    ).collect()
    assert {name: quartiles for name, *quartiles in result} == {
        name: [quantile(values, p) for p in quantiles.QUARTILES.values()]
        for name, values in groups.items()
    }


def test_equal_values_share_a_quantile_tier(spark):
    df = create_lookup_table(spark, zip([None, 1, 1, 1, 1, 2, 3]), "v int")
    tiered = quantiles.with_quantile_tier(df, "v", ["Low", "Medium", "High"], "tier")
    assert rows(tiered.distinct()) == [
        (None, None),
        (1, "Low"),
        (2, "High"),
        (3, "High"),
    ]
    assert "Subquery" not in get_physical_plan(tiered.drop("tier"))


def test_overall_median_includes_group_imputed_values(spark):
    data = [("a", 10), ("a", 20), ("a", None), ("b", 100), (None, None)]
    df = create_lookup_table(spark, data, "name string, v decimal(12,2)")
    imputed = imputation.fill_with_group_median(df, "v", ["name"], then_overall=True)
    assert rows(imputed) == [(None, 17.5), ("a", 10), ("a", 15), ("a", 20), ("b", 100)]


def test_point_in_time_join_picks_highest_priority_overlapping_interval(spark_at_scale):
    rng = random.Random(7)

    def random_timestamp():
        return datetime(2022, 9, 1) + timedelta(minutes=30 * rng.randrange(2000))

    def random_interval(priority):
        start = random_timestamp()
        end = start + timedelta(minutes=30 * rng.choice([-1, 0, 1, 3, 9, 40, 300]))
        return rng.choice("aaaaaaaab"), priority, start, end if priority % 97 else None

    interval_rows = [random_interval(priority) for priority in range(300)]
    event_rows = [(n, rng.choice("aabc"), random_timestamp()) for n in range(1500)]
    interval_schema = (
        "key string, priority int, since timestamp_ntz, until timestamp_ntz"
    )
    periods = intervals.build_disjoint_periods(
        create_lookup_table(spark_at_scale, interval_rows, interval_schema),
        "key",
        "priority",
    )
    events = create_lookup_table(
        spark_at_scale, event_rows, "n int, key string, at timestamp_ntz"
    )

    def get_max_priority(key, ts):
        priorities = (
            p
            for k, p, start, end in interval_rows
            if k == key and start <= ts < (end or datetime.max)
        )
        return max(priorities, default=None)

    joined = intervals.join_periods(events, materialize(periods), "key", "at")
    assert rows(joined, "n", "priority") == [
        (n, get_max_priority(key, ts)) for n, key, ts in event_rows
    ]


def test_normalize_headers_keeps_first_duplicate_column(spark):
    df = (
        spark.range(1)
        .select(*map(F.lit, "abc"))
        .toDF("\ufeff Unit Price", "a.b", "unit price ")
    )
    assert columns.normalize_headers(df).first().asDict() == {
        "unit_price": "a",
        "a.b": "b",
    }


def test_drop_conform_transform_and_require_columns(spark):
    df = create_lookup_table(
        spark, [("7", "tEXT", "x")], "id string, name string, city_new string"
    )
    assert columns.drop_columns(df, ["name", "absent"], ["_new"]).columns == ["id"]
    assert rows(columns.conform_to_schema(df, build_schema(note=TEXT, id=LONG))) == [
        (None, 7)
    ]
    assert rows(columns.transform_text_columns(df, capitalize)) == [("7", "Text", "X")]
    with pytest.raises(ValueError, match="missing columns: price"):
        columns.require_columns(df, ["id", "price"])


def test_time_series_windows_are_row_based_and_ignore_date_gaps(spark):
    df = create_lookup_table(
        spark, [(1, 10), (60, 20), (61, 0), (62, 5)], "day int, v int"
    )
    series = rows(df, "day", trailing_mean("v", "day", 2), percent_change("v", "day"))
    assert series == [(1, 10, None), (60, 15, 100), (61, 10, -100), (62, 2.5, None)]


def test_drill_down_shares_sum_to_one_per_parent(spark):
    data = [("a", "x", 1), ("a", "y", 3), ("b", "x", 4)]
    df = create_lookup_table(spark, data, "top string, leaf string, v int")
    nodes = aggregate_hierarchy(df, [["top"], ["leaf"]], F.sum("v").alias("v"))
    assert rows(
        nodes, "depth", "top", "leaf", share_of_parent("v", ["top", "leaf"])
    ) == [
        (0, None, None, None),
        (1, "a", None, 0.5),
        (1, "b", None, 0.5),
        (2, "a", "x", 0.25),
        (2, "a", "y", 0.75),
        (2, "b", "x", 1.0),
    ]


def test_constraint_error_lists_all_violated_constraints(spark):
    child = create_lookup_table(
        spark, [(1, 1), (1, 9), (2, None)], "id int, parent int"
    )
    parent = create_lookup_table(spark, [(1,)], "parent int")
    checks = [
        constraints.check_primary_key(child, "id"),
        constraints.check_not_null(child, ["id", "parent"]),
        constraints.check_foreign_key(child, parent, "parent"),
    ]
    message = "id breaks primary_key in 2 .* foreign_key in 1 .*'9'.* required in 1"
    with pytest.raises(constraints.ConstraintError, match=message):
        constraints.enforce_constraints({"child": checks})
    constraints.enforce_constraints(
        {"parent": [constraints.check_primary_key(parent, "parent")]}
    )
