"""Test minimum-cost flow against exhaustive search, and resharding of files on disk."""

from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import make_text, make_text_df
from tillhouse.llm.min_cost_flow import solve_min_cost_flow
from tillhouse.llm.resharding import (
    Layout,
    plan_transfers,
    read_shards,
    reshard,
    write_shards,
)


def shard_rows(spark, layout):
    rows_by_shard = defaultdict(list)
    for row in read_shards(spark, layout).collect():
        rows_by_shard[row.shard].append(row)
    for rows in rows_by_shard.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return rows_by_shard


@pytest.mark.parametrize("seed", range(25))
def test_min_cost_flow_matches_brute_force_optimum(seed):
    rng = np.random.default_rng(seed)
    sources = rng.integers(0, 3, 6)
    sinks = rng.integers(0, 4, 7)
    costs = rng.random((3, 4))
    supplies = np.bincount(sources, minlength=3)
    demands = np.bincount(sinks, minlength=4)
    flow = solve_min_cost_flow(supplies, demands, costs)
    assert np.array_equal(flow.sum(axis=1), supplies) and np.all(
        flow.sum(axis=0) <= demands
    )
    min_cost = costs[sources, list(permutations(sinks, 6))].sum(axis=1).min()
    assert flow.min() >= 0 and np.sum(flow * costs) == pytest.approx(min_cost)


def test_plan_transfers_moves_only_surplus_at_minimum_cost():
    assert plan_transfers([10, 10], [1, 1]) == []
    assert plan_transfers([10, 10, 10], [2, 1]) == [(2, 0, 10)]
    same_rack_routes = {(0, 3), (1, 2)}
    transfers = plan_transfers(
        [8, 8], [1] * 4, lambda *route: 1 if route in same_rack_routes else 5
    )
    assert transfers == [(0, 3, 4), (1, 2, 4)]


def test_adding_shards_balances_bytes_and_reuses_unaffected_files(
    spark_at_scale, tmp_path
):
    spark = spark_at_scale
    texts = [make_text(20, seed // 2) for seed in range(1200)] + [
        make_text(20, -1)
    ] * 600
    shard_expr = (
        F.when(F.col("doc_id") < 200, 1).when(F.col("doc_id") < 700, 2).otherwise(0)
    )
    old_layout = write_shards(
        make_text_df(spark, texts), f"{tmp_path}/old one", shard_expr
    )
    new_layout = reshard(spark, old_layout, [1] * 6, f"{tmp_path}/new")
    assert Layout.load(spark, f"{tmp_path}/new") == new_layout
    assert {file for file in old_layout.files if file.shard == 1} < set(
        new_layout.files
    )

    target_bytes = sum(old_layout.shard_sizes()) / 6
    max_row_bytes = max(map(len, texts)) + 16
    assert new_layout.shard_sizes() == pytest.approx(
        [target_bytes] * 6, abs=0.02 * target_bytes + 2 * max_row_bytes
    )
    shard_before, shard_after = (
        {
            row.doc_id: shard
            for shard, rows in shard_rows(spark, layout).items()
            for row in rows
        }
        for layout in (old_layout, new_layout)
    )
    assert len(shard_after) == sum(file.rows for file in new_layout.files) == len(texts)
    moved_bytes = sum(
        len(texts[i]) + 16 for i in shard_after if shard_after[i] != shard_before[i]
    )
    assert moved_bytes == pytest.approx(
        sum(max(size - target_bytes, 0) for size in old_layout.shard_sizes()), rel=0.02
    )
    assert sum(shard_after[i] != shard_after[i + 1] for i in range(0, 1200, 2)) <= len(
        old_layout.files
    )


def test_removing_shards_preserves_edge_case_rows_with_column_name_collisions(
    spark, tmp_path
):
    texts = [None, "", "é" * 400_000, "x", "x", "y"]
    ids = [1, 2, 3, 4, 4, None]
    docs = make_text_df(spark, texts, ids).withColumns(
        {"shard": F.lit("old"), "_metadata": F.lit(1)}
    )
    old_layout = write_shards(docs, f"{tmp_path}/old", F.col("doc_id"))
    rows_by_shard = shard_rows(
        spark, reshard(spark, old_layout, [1, 1], f"{tmp_path}/new")
    )
    assert set(rows_by_shard) <= {0, 1}
    actual = Counter(tuple(row)[:3] for rows in rows_by_shard.values() for row in rows)
    assert actual == Counter((doc_id, text, 1) for doc_id, text in zip(ids, texts))


def test_resharding_empty_layout_returns_no_rows(spark, tmp_path):
    old_layout = write_shards(make_text_df(spark, []), f"{tmp_path}/old", F.lit(0))
    assert (
        shard_rows(spark, reshard(spark, old_layout, [1] * 4, f"{tmp_path}/new")) == {}
    )
