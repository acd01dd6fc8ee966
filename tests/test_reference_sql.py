"""Breakdowns, readings, crash views, quality and history jobs against
their reference SQL, on sf0.01 and on the odd tables (nulls, repeats)."""

import pytest

from crashlens import jobs
from crashlens.plans import  history, readings
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_latest_unit_records_keeps_latest_version(spark, request, which):
    tables_dir = request.getfixturevalue(which)
    got = jobs.latest_unit_records(spark, tables_dir).select(
        "CRASH_ID", "UNIT_NBR", "RPT_TS", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "versions")
    assert_same(rows_of_spark(got), rows_of_sql(duck(tables_dir), history.LATEST_UNIT_RECORDS_SQL))
