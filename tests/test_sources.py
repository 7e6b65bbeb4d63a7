"""Tests for stores, scratch space, CSV files and the catalog."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock
from urllib.parse import urlparse

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import rows
from tillhouse.session import run_concurrently
from tillhouse.sources import catalog, scratch
from tillhouse.sources.csv_files import read_csv
from tillhouse.sources.lookups import create_lookup_table
from tillhouse.sources.store import Store


def test_commit_is_atomic_and_readers_keep_their_snapshot(spark, tmp_path):
    store = Store(spark, tmp_path)
    store.commit(store.write_all({"a": spark.range(1), "b": spark.range(1)}))
    pending_tables = store.write_all(
        {name: store.read(name).selectExpr("id + 7 AS id") for name in "ab"}
    )
    reader = Store(spark, tmp_path)
    store.commit(pending_tables)
    assert [rows(reader.read(name)) for name in "ab"] == [[(0,)], [(0,)]]
    assert [rows(Store(spark, tmp_path).read(name)) for name in "ab"] == [
        [(7,)],
        [(7,)],
    ]


def test_concurrent_writer_cannot_overwrite_commit(spark, tmp_path):
    first_writer = Store(spark, tmp_path)
    second_writer = Store(spark, tmp_path)
    first_writer.commit({}, author="first")
    with pytest.raises(FileExistsError):
        second_writer.commit({}, author="second")
    assert Store(spark, tmp_path).notes == {"author": "first"}


def test_replaced_files_are_retained_and_listed_as_unused(spark, tmp_path):
    store = Store(spark, tmp_path / "a folder")
    store.publish("numbers", spark.range(3))
    old_paths = store.paths(store.tables["numbers"])
    assert store.publish("numbers", spark.range(2)).count() == 2
    assert store.unused_folders() == old_paths
    with pytest.raises(LookupError, match="no table 'letters'"):
        store.read("letters")


def test_csv_round_trip_preserves_values(spark, tmp_path):
    # Synthetic strings that cover CSV dialect edge cases.
    texts = [
        "a,b",
        '"',
        '""x',
        "b\\",
        '\\"',
        " pad ",
        " ",
        "l1\nl2",
        "c\r",
        "é平",
        "#",
        None,
    ]
    timestamp = datetime(2022, 9, 11, 0, 30, 0, 5)
    data = [(n, text, timestamp, Decimal("0.0000001")) for n, text in enumerate(texts)]
    df = create_lookup_table(
        spark, data, "n int, text string, at timestamp_ntz, v decimal(28,7)"
    )
    assert rows(Store(spark, tmp_path).publish("texts", df, as_csv=True)) == data


def test_csv_writes_header_and_nulls_as_empty_fields(spark, tmp_path):
    df = create_lookup_table(spark, [(1, None, "")], "n int, a string, b string")
    Store(spark, tmp_path).publish("blanks", df, as_csv=True)
    assert [path.read_text() for path in tmp_path.rglob("part-*.csv")] == [
        "n,a,b\n1,,\n"
    ]


def test_csv_schema_inference_is_opt_in(spark, tmp_path):
    (tmp_path / "numbers.csv").write_text("n\n007\n")
    assert rows(read_csv(spark, str(tmp_path))) == [("007",)]
    assert rows(read_csv(spark, str(tmp_path), inferSchema=True)) == [(7,)]


def test_scratch_scope_deletes_only_its_own_files(spark):
    def get_file_path(df):
        return Path(urlparse(df.inputFiles()[0]).path)

    unscoped_df = scratch.materialize(spark.range(3))
    with scratch.scratch_scope(spark):
        thread_results = run_concurrently(
            spark, {"df": lambda: scratch.materialize(spark.range(3))}
        )
        scoped_path = get_file_path(thread_results["df"])
        assert scoped_path.exists()
    assert not scoped_path.exists()
    assert get_file_path(unscoped_df).exists()


def test_scratch_path_is_under_shared_checkpoint_dir(spark, tmp_path):
    session = mock.Mock(wraps=spark, _jvm=spark._jvm, _jsc=spark._jsc)
    session.conf = {"spark.checkpoint.dir": str(tmp_path)}
    assert scratch.new_scratch_path(session).startswith(f"file:{tmp_path}/")


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock(conf={})
    cluster_session.sparkContext.configure_mock(
        master="yarn", **{"getCheckpointDir.return_value": None}
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.new_scratch_path(cluster_session)


def test_registering_external_table_exposes_latest_version(spark, tmp_path):
    store = Store(spark, tmp_path)
    for row_count in (3, 2):
        store.publish("numbers", spark.range(row_count))
        catalog.register_external_table(store, "numbers", "exposed_numbers")
        assert spark.table("exposed_numbers").count() == row_count


def test_managed_table_is_never_dropped(spark, tmp_path):
    spark.range(5).write.saveAsTable("managed_numbers")
    store = Store(spark, tmp_path)
    store.publish("numbers", spark.range(1))
    with pytest.raises(ValueError, match="not an external table"):
        catalog.register_external_table(store, "numbers", "managed_numbers")
    assert spark.table("managed_numbers").count() == 5


def test_jdbc_write_limits_connections(spark):
    # The JDBC URL is a placeholder; no database is contacted.
    with mock.patch.object(DataFrameWriter, "jdbc") as jdbc:
        catalog.write_database_table(
            spark.range(1), "jdbc:example", "stage.rows", connections=4
        )
    assert jdbc.call_args.args == ("jdbc:example", "stage.rows")
    assert jdbc.call_args.kwargs["mode"] == "overwrite"
    assert jdbc.call_args.kwargs["properties"]["numPartitions"] == "4"
