"""Tests that jobs avoid redundant scans of large tables and still handle edge-case rows."""

from datetime import date

import pytest

from tests import builders
from tests.builders import (
    LOAD_1,
    LOAD_2,
    WRITTEN_PLANS,
    get_physical_plan,
    rows,
    written_plans,
)
from tillhouse.operators.constraints import ConstraintError
from tillhouse.plans.feed_to_mart import run_all_stages
from tillhouse.schemas import INPUT_TABLES
from tillhouse.sources.store import Store
from tillhouse.warehouse import loading
from tillhouse.warehouse.layers import DATES, FACTS, Warehouse
from tillhouse.warehouse.staging import stage_deliveries


@pytest.fixture(scope="module")
def session(spark):
    """Create a session with automatic broadcast joins disabled and full paths in query plans."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return session


@pytest.fixture(autouse=True)
def collected_plans_count_as_written(spark, monkeypatch):
    dataframe_cls = type(spark.range(0))
    original_collect = dataframe_cls.collect

    def record_plan_and_collect(df):
        if (plans := WRITTEN_PLANS.get()) is not None:
            plans.append(get_physical_plan(df))
        return original_collect(df)

    monkeypatch.setattr(dataframe_cls, "collect", record_plan_and_collect)


def find_file_scans(plans, substring):
    """Return the FileScan nodes in the plans that mention the given path or column."""
    nodes = (node for plan in plans for node in plan.splitlines())
    return [node for node in nodes if "FileScan" in node and substring in node]


def test_load_reuses_counts_across_steps(session, tmp_path):
    # The missing values, padding and duplicates are synthetic.
    first_load = builders.staged(
        session,
        {},
        {"transaction_id": " T1", "price": "99"},
        {"transaction_id": None},
        {"price": None, "branch": None, "customer_id": "C9"},
        {"transaction_date": "?"},
    )
    second_load = builders.staged(
        session,
        {"price": "30.01"},
        {
            "transaction_id": "T5",
            "transaction_date": "2024-02-01 10:00:00",
            "city": None,
        },
        load=LOAD_2,
    )
    warehouse = Warehouse.create(session, tmp_path)
    with written_plans() as plans:
        loading.apply_unprocessed_loads(
            warehouse,
            first_load.union(second_load),
            builders.make_staged_scores(session, {}),
        )

    core = warehouse.core()
    assert rows(
        core.facts, "transaction_id", "loaded_at", "customer_sk", "branch_id", "price"
    ) == [
        ("T1", LOAD_1, 1, 1, 10),
        ("T4", LOAD_1, None, None, 10),
        ("T5", LOAD_2, 1, None, 10),
    ]
    assert rows(core.products.selectExpr("product_id", "string(base_price)")) == [
        (1, "20.01")
    ]
    assert rows(core.branches, "branch_id", "city") == [(1, "Alden"), (2, None)]
    assert rows(warehouse.read(DATES), "date") == [
        (date(2024, 1, 15),),
        (date(2024, 2, 1),),
    ]
    assert rows(warehouse.load_log(), "facts", "mart_sales") == [(2, 1), (3, 2)]

    assert len(find_file_scans(plans, FACTS)) == 5
    pruned_scans = [
        scan
        for scan in find_file_scans(plans, "prepared_facts")
        if "payment_method" not in scan
    ]
    (product_scan,) = find_file_scans(pruned_scans, "price")
    assert find_file_scans(pruned_scans, "lat:decimal") == [product_scan]


def test_rejected_load_reports_violation_count_per_constraint(
    spark, tmp_path, monkeypatch
):
    # These violations are synthetic; real key resolution would not produce them.
    violations = [
        *[{"customer_sk": 7}] * 3,
        *[{"transaction_date": None}] * 2,
        {"price": None},
    ]
    invalid_facts = builders.facts(
        spark, *violations, {"customer_sk": None, "branch_id": None}
    )
    resolved = invalid_facts.selectExpr("*", f"timestamp_ntz '{LOAD_1}' AS loaded_at")
    monkeypatch.setattr(loading, "resolve_keys", lambda *_: resolved)
    staged_inputs = builders.staged(spark, {}), builders.make_staged_scores(spark, {})
    with pytest.raises(ConstraintError) as exc_info:
        loading.apply_unprocessed_loads(
            Warehouse.create(spark, tmp_path), *staged_inputs
        )
    assert str(exc_info.value).split("; ") == [
        "fact_transactions.customer_sk breaks foreign_key in 3 rows (for example '7')",
        "fact_transactions.price breaks required in 1 rows (for example None)",
        "fact_transactions.transaction_date breaks required in 2 rows (for example None)",
    ]


@pytest.mark.parametrize(
    ("day", "facts_added"), [("2024-01-15", [(0,), (1,)]), (None, [])]
)
def test_load_files_are_parsed_once(spark, tmp_path, day, facts_added):
    raw = builders.make_raw_feed(spark, {"transaction_date": day})
    directory = builders.table(
        spark, INPUT_TABLES["branch_directory"], [{"branch": "North"}]
    )
    with written_plans() as plans:
        warehouse = run_all_stages(raw, directory, Store(spark, tmp_path))
    assert rows(warehouse.load_log(), "facts_added") == facts_added
    full_scan_plans = [plan for plan in plans if "LocalLimit 1" not in plan]
    assert len(find_file_scans(full_scan_plans, "FileScan csv")) == 4


def stage_files(spark, folder, files):
    """Stage file contents keyed by (day, file name) and return the store and captured plans."""
    for (day, name), text in files.items():
        delivery = folder / "landing" / f"delivery=2025-01-0{day}"
        delivery.mkdir(parents=True, exist_ok=True)
        (delivery / name).write_bytes(text.encode())
    store = Store(spark, folder / "stage")
    table = "stage_transactions"
    landing = str(folder / "landing")
    columns = ["transaction_id", "lat"]
    with written_plans() as plans:
        store.commit(stage_deliveries(store, table, landing, columns, multiline=True))
    return store, plans


def test_staged_records_are_split_once_and_scanned_once_per_table(spark, tmp_path):
    store, plans = stage_files(spark, tmp_path, {(1, "a.csv"): "id,lat\nT1,1\nT2,2\n"})
    assert rows(store.read("stage_transactions"), "row_no", "lat") == [(1, 1), (2, 2)]
    assert sum(plan.count("regexp_extract_all") for plan in plans) == 1
    assert (
        len(find_file_scans(plans, "lat:decimal"))
        == len(find_file_scans(plans, "violations:array"))
        == 1
    )


def test_edge_case_records_keep_row_numbers_across_files_and_deliveries(
    session, tmp_path
):
    # The empty, duplicate and malformed records are synthetic.
    files = {
        (1, "a.csv"): 'id,lat\r\nT1,1\r\n\r\nT1,1\r\n,\r\n"T\n2",2\r\nshort\r\n',
        (1, "b.csv"): "id,lat\n",
        (1, "c.csv"): "id,lat\n\nT3,north\nT4,",
        (2, "a.csv"): "id,lat\nT1,5",
        (3, "a.csv"): "",
    }
    store, _ = stage_files(session, tmp_path, files)
    assert rows(
        store.read("stage_transactions"), "src_seq", "row_no", "transaction_id", "lat"
    ) == [
        (1, 1, "T1", 1),
        (2, 2, "T1", 1),
        (3, 3, None, None),
        (4, 4, "T\n2", 2),
        (7, 7, "T4", None),
        (8, 1, "T1", 5),
    ]
    rejected = store.read("stage_transactions_rejected")
    assert rows(rejected, "row_no", "record", "violations.rule", "delivery") == [
        (5, "short", ["malformed"], "2025-01-01"),
        (6, "T3,north", ["bad_number"], "2025-01-01"),
    ]


def test_header_only_delivery_stages_no_rows(spark, tmp_path):
    store, _ = stage_files(spark, tmp_path, {(1, "a.csv"): "id,lat\n"})
    assert store.read("stage_transactions").isEmpty()
    assert store.read("stage_transactions_rejected").isEmpty()
