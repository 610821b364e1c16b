"""Sanity checks on messy and empty tables for reports without reference SQL."""

import math

import pytest

from tallyhouse.sources.schemas import SCHEMAS
from tests.support import get_physical_plan, collect_tuples, write_raw, written_plans
from tests.test_reports import UNSCALABLE_PLAN_PATTERN, REPORTS, REPORTS_WITH_SQL

REPORTS_WITHOUT_SQL = [name for name in REPORTS if name not in REPORTS_WITH_SQL]
EMPTY_INPUT_ROW_COUNTS = {
    "data_health": 4,
    "executive_scorecard": 10,
    "relationship_audit": 14,
}


@pytest.fixture(scope="module")
def empty_dir(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for table in SCHEMAS:
        write_raw(data_dir / f"{table}.parquet", table, [])
    return str(data_dir)


@pytest.mark.parametrize("name", REPORTS_WITHOUT_SQL)
def test_report_returns_finite_values_on_messy_tables(spark, messy_dir, name):
    with written_plans() as plans:
        result_df = REPORTS[name](spark, messy_dir)
    rows = collect_tuples(result_df)
    assert rows
    assert all(
        math.isfinite(value)
        for row in rows
        for value in row
        if isinstance(value, float)
    )
    assert not any(
        map(UNSCALABLE_PLAN_PATTERN.search, [*plans, get_physical_plan(result_df)])
    )


@pytest.mark.parametrize(
    "name", [*REPORTS_WITHOUT_SQL, *EMPTY_INPUT_ROW_COUNTS, "funnel_late_backfill"]
)
def test_report_row_count_on_empty_tables(spark, empty_dir, name):
    assert len(
        collect_tuples(REPORTS[name](spark, empty_dir))
    ) == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
