"""Shared fixtures for Spark sessions and test data directories."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from tests.builders import WRITTEN_PLANS, get_physical_plan
from tests.odd_tables import write_edge_case_tables
from tillhouse.session import start_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with a DST gap at midnight, which must not affect results."""
    spark_conf = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.session.timeZone": "America/Santiago",
        "spark.sql.ui.explainMode": "simple",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.stage.maxConsecutiveAttempts": "100",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
    }
    session = start_session("tillhouse tests", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def spark_at_scale(spark):
    """Create a session that mimics large-table plans: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "4")
    return session


@pytest.fixture(scope="session", autouse=True)
def writers_report_their_plans():
    """Patch ``DataFrameWriter`` to record plans in the active ``written_plans`` context, if any."""
    original_init = DataFrameWriter.__init__

    def init_and_record_plan(writer, df):
        if (plans := WRITTEN_PLANS.get()) is not None:
            plans.append(get_physical_plan(df))
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", init_and_record_plan)
        yield


def get_data_dir(name):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def small_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"), seed=1)
