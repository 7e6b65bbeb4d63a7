"""Tests that each job with a reference SQL query matches its result and uses a scalable plan."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.builders import get_physical_plan, written_plans
from tests.comparison import assert_same_table, run_sql
from tillhouse import plain_sql
from tillhouse.jobs import all_jobs

JOBS = {
    name: job
    for name, job in all_jobs().items()
    if name in plain_sql.list_statement_names()
}
UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
)


@pytest.fixture(scope="module")
def outcomes(request, spark, spark_at_scale, small_dir, odd_dir):
    """Run the selected test cases concurrently, since each uses only one or two cores."""
    settings = {
        "given_tables": (spark, small_dir),
        "odd_rows_at_scale": (spark_at_scale, odd_dir),
    }

    def run_case(name, setting):
        session, data_dir = settings[setting]
        with written_plans() as plans:
            result_df = JOBS[name](session, data_dir)
        return (
            "".join([*plans, get_physical_plan(result_df)]),
            result_df.toArrow(),
            run_sql(data_dir, name),
        )

    selected = (item for item in request.session.items if item.module is request.module)
    with ThreadPoolExecutor(max_workers=5) as pool:
        yield {
            item.name: pool.submit(run_case, **item.callspec.params)
            for item in selected
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("setting", ["given_tables", "odd_rows_at_scale"])
def test_job_matches_reference_sql(request, outcomes, setting, name):
    plan, actual, expected = outcomes[request.node.name].result()
    assert expected.num_rows > 0
    assert_same_table(actual, expected)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]
