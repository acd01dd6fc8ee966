"""Released records, case files and projected deaths against plain versions."""

import datetime as dt
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from crashlens import jobs, model
from crashlens.plans import projection, release
from crashlens.session import new_run_dir
from tests.edge_tables import edge_table
from tests.oracle import duck


def test_nobody_stands_alone_in_the_release(spark, odd_dir):
    rows = duck(odd_dir).execute("SELECT DISTINCT * FROM persons").fetchall()
    column = {name: k for k, name in enumerate(model.PERSONS.fieldNames())}
    get = lambda row, name: row[column[name]]
    expected = []
    for level in range(1, 5):
        groups = defaultdict(list)
        for row in rows:
            age, zip_code = get(row, "PRSN_AGE"), get(row, "DRVR_ZIP")
            area = {1: zip_code, 2: zip_code and zip_code[:3]}.get(level)
            state = get(row, "DRVR_LIC_STATE_ID") if level < 4 else None
            groups[level, state, area, None if age is None else age // 10 * 10, get(row, "PRSN_GNDR_ID")].append(row)
        rows = []
        for group, members in groups.items():
            if len({row[:3] for row in members}) >= 10:
                expected += [(*group, *(get(row, c) for c in ("PRSN_INJRY_SEV_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "DEATH_CNT"))) for row in members]
            else:
                rows += members
    found = [tuple(row) for row in jobs.release_deidentified_persons(spark, odd_dir).collect()]
    assert sorted(map(repr, found)) == sorted(map(repr, expected))


def test_case_files_hold_every_entry_once(spark, odd_dir):
    fields = {
        "units": ("reports", "RPT_TS, VIN, VEH_MAKE_ID, VEH_COLOR_ID, VEH_DMAG_SCL_1_ID"),
        "persons": ("persons", "PRSN_NBR, RPT_TS, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, DEATH_CNT"),
        "charges": ("charges", "PRSN_NBR, CITATION_NBR, CHARGE"),
        "endorsements": ("endorsements", "DRVR_LIC_ENDORS_ID"), "restrictions": ("restrictions", "DRVR_LIC_RESTRIC_ID"),
    }
    con, expected = duck(odd_dir), defaultdict(lambda: {name: set() for name, _ in fields.values()})
    for table, (name, columns) in fields.items():
        for crash, unit, *entry in con.execute(f"SELECT CRASH_ID, UNIT_NBR, {columns} FROM {table} WHERE UNIT_NBR IS NOT NULL").fetchall():
            held = expected[crash, unit][name]
            if len(entry) > 1:
                held.add(tuple(entry))
            elif entry[0] is not None:
                held.add(entry[0])
    order = lambda x: [(v is not None, v.encode() if isinstance(v, str) else v) for v in x] if isinstance(x, tuple) else x.encode()
    found = jobs.unit_case_files(spark, odd_dir).collect()
    assert len(found) == len(expected)
    for row in found:
        for name, held in expected[row.CRASH_ID, row.UNIT_NBR].items():
            assert [tuple(x) if isinstance(x, tuple) else x for x in row[name]] == sorted(held, key=order)


def test_projected_deaths(spark):
    crash = {1: dt.datetime(2024, 8, 5), 2: dt.datetime(2024, 10, 31), 3: dt.datetime(2024, 12, 1), 4: dt.datetime(2025, 1, 1)}
    filed = {1: [(8, 6), (9, 1), (12, 1)], 2: [(10, 31), (11, 1), (10, 30)], 3: [(12, 2)], 4: [(12, 31)]}
    persons = [(c, 1, k, 1, dt.datetime(2024, *day)) for c, days in filed.items() for k, day in enumerate(days)]
    persons += [(1, 1, 0, 2, dt.datetime(2024, 12, 9)), (1, 1, 8, 0, dt.datetime(2024, 8, 9)), (1, 1, 9, 1, None), (3, 1, 7, 1, dt.datetime(2025, 1, 1)), (9, 1, 1, 1, dt.datetime(2024, 9, 1))]
    people = spark.createDataFrame(persons, "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, DEATH_CNT int, RPT_TS timestamp_ntz")
    units = spark.createDataFrame([*crash.items(), (9, None)], "CRASH_ID long, CRASH_TS timestamp_ntz")
    known = {8: [1, 2, 2, 2, 3], 9: [0, 0, 0, 0], 10: [2, 3, 3], 11: [0, 0], 12: [1]}  # deaths known by month and lag
    factor = {}
    for lag in range(1, 5):
        old = [row for row in known.values() if len(row) > lag]
        factor[lag] = sum(row[lag] for row in old) / sum(row[lag - 1] for row in old)
    expected = []
    for month, row in known.items():
        final = row[-1]
        for lag in range(len(row), 5):
            final *= factor[lag]
        expected.append((dt.date(2024, month, 1), row[-1], pytest.approx(final)))
    found = projection.project_final_deaths(people, units)
    assert sorted(map(tuple, found.collect())) == expected
    assert projection.project_final_deaths(people.limit(0), units).collect() == []


def test_case_files_take_repeated_rows(spark):
    tables = {name: edge_table(spark, name) if name in ("persons", "units", "charges") else
              spark.createDataFrame([], model.SCHEMAS[name]) for name in model.UNIT_LEVEL_TABLES}
    loose = tables["charges"].limit(1).withColumn("UNIT_NBR", F.lit(None).cast("int"))
    tables["charges"] = tables["charges"].unionByName(tables["charges"]).unionByName(loose).unionByName(loose)
    out = new_run_dir(spark, "case_files_test")
    charges = {(r.CRASH_ID, r.UNIT_NBR): len(r.charges) for r in release.unit_case_files(spark, tables, out).collect()}
    assert charges[1, 1] == 2 and charges[2, 1] == 1
    assert spark.read.parquet(f"{out}/without_unit").count() == 1
