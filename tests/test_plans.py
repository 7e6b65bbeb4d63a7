"""Tests for end-to-end job outputs and the CLI."""

import logging
import re
from collections import Counter
from importlib import import_module
from pathlib import Path

import pytest

from tests.builders import rows, make_staged_scores, staged
from tests.comparison import assert_same_table, run_sql
from tillhouse import cli
from tillhouse.jobs import all_jobs
from tillhouse.plans import queries
from tillhouse.schemas import LOCATION_COLUMNS
from tillhouse.sources.inputs import read_table
from tillhouse.sources.store import Store
from tillhouse.warehouse.staging import write_deliveries

README = (Path(__file__).parents[1] / "README.md").read_text(encoding="utf-8")


def test_load_files_contain_dated_rows_with_uniformly_assigned_branches(
    spark, odd_dir, caplog
):
    with caplog.at_level(logging.INFO, "tillhouse"):
        result = queries.build_load_files(spark, odd_dir)
    expected = run_sql(odd_dir, "load_file_rows")
    assert_same_table(result.drop(*LOCATION_COLUMNS).toArrow(), expected)
    assert f"initial_load: {expected.num_rows * 9 // 10} rows" in caplog.text

    branch_counts = Counter(rows(result, *LOCATION_COLUMNS))
    assert set(branch_counts) == set(
        rows(read_table(spark, odd_dir, "branch_directory"))
    )
    assert min(branch_counts.values()) > 0.6 * max(branch_counts.values())
    assert rows(queries.build_load_files(spark, odd_dir)) == rows(result)


def test_analytics_export_is_idempotent(spark, odd_dir, tmp_path):
    def run_export():
        queries.customer_analytics_export(
            spark, odd_dir, tmp_path, table="enriched_twice"
        )
        store = Store(spark, tmp_path)
        return {name: rows(store.read(name)) for name in store.tables}

    assert run_export() == run_export()
    store = Store(spark, tmp_path)
    assert_same_table(
        store.read("customers").toArrow(), run_sql(odd_dir, "rfm_segmentation")
    )
    cleaned = run_sql(odd_dir, "clean_transactions")
    catalog_df = spark.table("enriched_twice").select(*cleaned.column_names)
    assert_same_table(catalog_df.toArrow(), cleaned)
    assert {*cleaned.column_names, "discount", "margin"} <= set(
        store.read("transactions").columns
    )


def test_every_job_is_a_documented_command():
    parser = cli.build_parser()
    assert "90 days" in parser.format_help()
    for name in all_jobs():
        assert f"`{name}`" in README
        assert parser.parse_args([name, "tables"]).job == name


def test_readme_example_imports_resolve():
    imports = re.findall(r"^from (tillhouse\S*) import (\w+)$", README, re.MULTILINE)
    assert imports and all(
        hasattr(import_module(module), name) for module, name in imports
    )


def test_cli_option_types_match_job_parameters():
    parse_args = cli.build_parser().parse_args
    args = parse_args(
        ["share_of_total", "tables", "--year", "2022", "--segments", "A", "B"]
    )
    assert (args.year, args.segments) == (2022, ["A", "B"])
    assert parse_args(["churn_prediction", "tables", "--no-backtest"]).backtest is False
    assert (
        parse_args(["build_load_files", "tables", "--fraction", "0.5"]).fraction == 0.5
    )
