"""Reading delivered CSV files, storing labels exactly and running the
storing jobs from the command line, on small files made up for the test."""

from pathlib import Path

import pytest

from crashlens import model
from crashlens.plans import codebook, delivery, storage
from crashlens.plans.models import person_features
from crashlens.sources import fs


def test_a_senders_own_format(spark, tmp_path):
    (tmp_path / "charges_1.txt").write_text(
        'CHARGE|CRASH_ID|UNIT_NBR|PRSN_NBR|CITATION_NBR|RPT_TS\n'
        '" two\nlines; \\ ""quoted"" "|1|1|\\N|"A|1"|2024-01-02T03:04:05.000006\n'
        '""|2|1|1|\\N|\\N\n', "latin-1")
    (tmp_path / "charges_2.txt").write_text('CHARGE|CRASH_ID|UNIT_NBR|PRSN_NBR|CITATION_NBR|RPT_TS\n"é"|3|1|1|"\\N"|\\N\n', "latin-1")
    (tmp_path / "other.txt").write_text("not a table")
    found = delivery.load_delivered_charges(
        spark, tmp_path / "charges_*.txt", separator="|", null_marker="\\N", encoding="ISO-8859-1", multi_line=True)
    assert found.schema == model.CHARGES
    rows = sorted(tuple(r) for r in found.collect())
    assert [r[:5] for r in rows] == [(1, 1, None, ' two\nlines; \\ "quoted" ', "A|1"), (2, 1, 1, "", None), (3, 1, 1, "é", None)]
    assert rows[0][5].microsecond == 6 and rows[1][5] is None
    (tmp_path / "charges_3.txt").write_text("CRASH_ID|CHARGE|UNIT_NBR|PRSN_NBR|CITATION_NBR|RPT_TS\n1|A|1|1|B|\n")
    with pytest.raises(Exception, match="header"):  # its columns stand in another order
        delivery.load_delivered_charges(spark, tmp_path / "charges_*.txt", separator="|").collect()
    with pytest.raises(FileNotFoundError, match=r"nothing_\*\.txt"):
        delivery.load_delivered_charges(spark, tmp_path / "nothing_*.txt")


def test_a_pointer_is_replaced_in_place(spark, tmp_path):
    for text in ("one", "two"):
        fs.replace_text(spark, str(tmp_path / "_CURRENT"), text)
        assert fs.read_text(spark, str(tmp_path / "_CURRENT")) == text
    assert [n for n in fs.list_names(spark, str(tmp_path)) if not n.endswith(".crc")] == ["_CURRENT"]


def test_vehicle_age_is_measured_at_the_crash(spark):
    persons = spark.createDataFrame([(1, 1, 1, 30)], "CRASH_ID long, UNIT_NBR int, PRSN_NBR int, PRSN_AGE int")
    for name in [f.name for f in model.PERSONS.fields if f.name not in persons.columns]:
        persons = persons.selectExpr("*", f"CAST(NULL AS STRING) AS {name}")
    units = spark.createDataFrame([], model.UNITS).unionByName(
        spark.sql("SELECT 1L AS CRASH_ID, 1 AS UNIT_NBR, 2035 AS VEH_MOD_YEAR, TIMESTAMP_NTZ'2035-05-01 00:00:00' AS CRASH_TS"),
        allowMissingColumns=True,
    )
    row = person_features(persons.drop("CRASH_TS", "RPT_TS"), units).first()
    assert (row.vehicle_age, row.vehicle_age_missing) == (0.0, 0.0)


def report_files(spark, tables_dir: str, folder, split=lambda name, df: df) -> list[str]:
    """CSV files with only the columns that the report uses, as command-line arguments."""
    for name, columns in model.REPORT_COLUMNS.items():
        rows = split(name, spark.read.parquet(f"{tables_dir}/{name}.parquet")).select(*columns)
        rows.write.options(header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(folder / name))
    return [f"{name}={folder / name}" for name in model.REPORT_COLUMNS]


def test_inputs_are_named_one_by_one():
    from crashlens.__main__ import csv_paths

    assert csv_paths(["a=/x/*.csv", "b=/y"], ["a", "b"]) == {"a": "/x/*.csv", "b": "/y"}
    assert csv_paths(["/in/"], ["a"]) == {"a": "/in/a.csv"}
    for wrong in (["a=/x"], ["a=/x", "b=/y", "c=/z"], ["a=/x", "b"]):
        with pytest.raises(ValueError, match="a, b"):
            csv_paths(wrong, ["a", "b"])


def test_codes_get_one_spelling(spark, tmp_path):
    rows = [(1, "TX", "a"), (2, "TX", "a"), (3, "tx ", "a"), (4, "t\u00a0x", "a"), (1, "tx", "a"), (5, None, None), (6, "Straße", "b"),
            (7, "STRASSE", "b"), (8, "OK", "B")]
    units = spark.createDataFrame(rows, "CRASH_ID long, STATE_ID string, NAME string")
    found = codebook.standardise_crash_codes(spark, {"units": units}, str(tmp_path))
    assert sorted(tuple(r)[2:] for r in found.collect()) == [("Straße", "STRASSE", 1), ("tx", "TX", 1), ("tx ", "TX", 1), ("t\u00a0x", "TX", 1)]
    stored = spark.read.parquet(f"{storage.current_version(spark, str(tmp_path))}/units")
    assert stored.count() == 8 and {r.STATE_ID for r in stored.collect()} == {"TX", None, "STRASSE", "OK"}
    assert codebook.standardise_crash_codes(spark, {"units": stored}, str(tmp_path)).collect() == []
