"""Test each plan against its reference SQL.

Spark planning and scheduling dominate runtime on tables this small, so plans run concurrently.
"""

from concurrent.futures import ThreadPoolExecutor
from importlib.resources import files

import pytest

from shoptally.cli import PLANS
from shoptally.plans import load_expected_sql
from tests.builders import write_dataset
from tests.compare import assert_matches_sql, collect_rows

PLANS_WITH_SQL = [
    name
    for name in PLANS
    if (files("shoptally.plans") / "sql" / f"{name}.sql").is_file()
]
CASES = [
    *[(name, tables) for tables in ("sample", "odd") for name in PLANS_WITH_SQL],
    *[(name, "empty") for name in PLANS],
]


@pytest.fixture(scope="module")
def checks(request, spark, data_root, odd_dir, tmp_path_factory):
    """Submit the selected cases to a thread pool and yield their futures, keyed by case."""
    data_dirs = {
        "sample": str(data_root / "sf0.001"),
        "odd": odd_dir,
        "empty": write_dataset(tmp_path_factory.mktemp("empty")),
    }

    def check_plan(name, tables):
        result = PLANS[name](spark, data_dirs[tables])
        if tables == "empty":
            assert collect_rows(result) == (
                [(0,)] if result.columns == ["total_count"] else []
            )
        else:
            assert_matches_sql(result, load_expected_sql(name), data_dirs[tables])

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(check_plan, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "tables"), CASES)
def test_plan_returns_expected_result(checks, name, tables):
    checks[name, tables].result()
