"""Each table operation as a query of its own, against reference SQL."""

import json
import re

import pytest

from crashlens.plans import operations
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

NAMES = [n for n in re.findall(r"^def ([a-z_]+)\(spark", open(operations.__file__).read(), re.M)
         if not n.startswith("_") and hasattr(operations, f"{n.upper()}_SQL")]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_operation_matches_reference_sql(spark, request, which, name):
    tables_dir = request.getfixturevalue(which)
    got = rows_of_spark(getattr(operations, name)(spark, tables_dir))
    assert_same(got, rows_of_sql(duck(tables_dir), getattr(operations, f"{name.upper()}_SQL")))


def test_json_sink_round_trip(spark, sf001):
    records = [json.loads(r[0]) for r in operations.json_sink(spark, sf001).collect()]
    csv_rows = {(r["VEH_MAKE_ID"], r["unit_rows"]): r for r in operations.csv_sink(spark, sf001).collect()}
    assert len(records) == len(csv_rows)
    for rec in records:
        make = rec.get("VEH_MAKE_ID")
        row = csv_rows[(make, str(rec["unit_rows"]))]
        assert str(rec["unit_rows"]) == row["unit_rows"] and str(rec["deaths"]) == row["deaths"]
