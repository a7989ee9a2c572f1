"""Test each plan against its reference SQL, if any, on real, edge-case and empty tables."""

import pytest

from fleetgauge.plans.catalog import all_plans
from tests.support import TableFixture, assert_same_rows, query

PLANS = all_plans()
WITH_SQL = [name for name, plan in PLANS.items() if plan.sql]


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory):
    return TableFixture(spark, tmp_path_factory.mktemp("empty")).folder


@pytest.mark.parametrize("name", WITH_SQL)
def test_plan_matches_reference_sql(spark, data_root, awkward_dir, name):
    for data_dir in (awkward_dir, f"{data_root}/sf0.01"):
        expected = query(PLANS[name].sql, data_dir)
        assert expected.num_rows, f"{data_dir} doesn't exercise the plan"
        assert_same_rows(PLANS[name].run(spark, data_dir).toArrow(), expected)


@pytest.mark.parametrize("name", PLANS)
def test_plan_handles_empty_tables(spark, empty_dir, name):
    result = PLANS[name].run(spark, empty_dir).toArrow()
    if PLANS[name].sql:
        assert_same_rows(result, query(PLANS[name].sql, empty_dir))
    else:
        assert result.num_rows == 0
