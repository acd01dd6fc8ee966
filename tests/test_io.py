"""Readers, writers and stored tables on small frames built here."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens import model
from crashlens.plans import storage
from tests.edge_tables import TEXT


def _write(text: str) -> str:
    d = tempfile.mkdtemp(prefix="crashlens-io-")
    path = os.path.join(d, "t.csv")
    with open(path, "w") as f:
        f.write(text)
    return path


def _full_csv(name: str, extra: dict[str, str] | None = None) -> str:
    """The edge table as CSV text with every declared column."""
    header, *lines = TEXT[name].strip().splitlines()
    cols = header.split(",")
    missing = [c for c in model.SCHEMAS[name].fieldNames() if c not in cols]
    out = [",".join(cols + missing)]
    for line in lines:
        out.append(line + "," * len(missing))
    return "\n".join(out) + "\n"


def test_store_units_by_month_replaces_only_present_months(spark):
    from tests.edge_tables import edge_table

    units = edge_table(spark, "units").withColumn(
        "CRASH_TS", F.when(F.col("CRASH_ID") <= 3, F.lit("2021-01-05 10:00:00"))
        .when(F.col("CRASH_ID") <= 5, F.lit("2021-02-05 10:00:00")).cast("timestamp_ntz"))
    store = tempfile.mkdtemp(prefix="crashlens-month-") + "/units"
    first = {r[0]: r[1] for r in storage.store_units_by_month(units, store).collect()}
    assert first == {"2021-01": 4, "2021-02": 3, "__none__": 2}
    only_jan = units.where(F.col("CRASH_ID") == 1)
    second = {r[0]: r[1] for r in storage.store_units_by_month(only_jan, store).collect()}
    assert second == {"2021-01": 1, "2021-02": 3, "__none__": 2}


def test_load_crash_tables_counts_and_pointer(spark):
    d = tempfile.mkdtemp(prefix="crashlens-load-")
    paths = {name: _write(_full_csv(name)) for name in model.REPORT_TABLES}
    got = {r[0]: (r[1], r[2]) for r in storage.load_crash_tables(spark, paths, f"{d}/store").collect()}
    # The quoted empty property reads as NULL, so the two crash-1 entries merge.
    assert got == {"persons": (13, 12), "units": (10, 9), "charges": (8, 8), "damages": (7, 6)}
    assert storage.current_version(spark, f"{d}/store") is not None


def test_merge_increment_is_idempotent(spark):
    from tests.edge_tables import edge_table

    d = tempfile.mkdtemp(prefix="crashlens-merge-")
    charges = edge_table(spark, "charges")
    charges.where(F.col("CRASH_ID") <= 3).dropDuplicates().write.parquet(f"{d}/charges")
    inc = charges.where(F.col("CRASH_ID") >= 3)
    first = storage.merge_increment(spark, d, {"charges": inc}).collect()[0]
    assert (first["rows_before"], first["rows_added"], first["rows_after"]) == (4, 4, 8)
    second = storage.merge_increment(spark, d, {"charges": inc}).collect()[0]
    assert (second["rows_before"], second["rows_added"], second["rows_after"]) == (8, 0, 8)


def test_analyses_read_a_distinct_store_without_dedup(spark, sf001):
    from crashlens import jobs

    store = tempfile.mkdtemp(prefix="crashlens-store-") + "/store"
    storage.store_distinct_extracts(spark, sf001, store)
    for job in (jobs.speeding_makes, jobs.top_ethnicity_by_body_style, jobs.crash_rollup,
                jobs.insured_severe_damage_crashes):
        raw = sorted(map(tuple, job(spark, sf001).collect()), key=str)
        stored = sorted(map(tuple, job(spark, store).collect()), key=str)
        assert raw == stored, job.__name__
    plan = jobs.two_wheeler_count(spark, store)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<VEH_BODY_STYL_ID:string>" in plan


def test_unit_upserts_in_increments_equal_one_load(spark, sf001):
    from crashlens.plans import history
    from crashlens.sources.tables import load_tables

    units = load_tables(spark, sf001, ["units"])["units"]
    one = tempfile.mkdtemp(prefix="crashlens-upsert-") + "/one"
    inc = tempfile.mkdtemp(prefix="crashlens-upsert-") + "/inc"
    cols = ["CRASH_ID", "UNIT_NBR", "RPT_TS", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "versions"]
    whole = sorted(map(tuple, history.upsert_unit_versions(units, one).select(*cols).collect()), key=str)
    old = F.col("RPT_TS").isNull() | (F.col("RPT_TS") < F.lit("2023-01-01").cast("timestamp_ntz"))
    history.upsert_unit_versions(units.where(old), inc)
    history.upsert_unit_versions(units.where(~old), inc)
    again = history.upsert_unit_versions(units.where(~old), inc)
    assert sorted(map(tuple, again.select(*cols).collect()), key=str) == whole


def test_stopped_unit_upsert_changes_nothing(spark, monkeypatch):
    import pytest

    from crashlens.plans import history
    from tests.edge_tables import edge_table

    units = edge_table(spark, "units")
    recolored = units.where("CRASH_ID <= 3").withColumn("VEH_COLOR_ID", F.lit("ZINC"))
    store = tempfile.mkdtemp(prefix="crashlens-upsert-") + "/units"
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    before = rows(history.upsert_unit_versions(units, store))

    def stop(*_):
        raise RuntimeError("stopped before the new version counts")

    with monkeypatch.context() as m:
        m.setattr(history.fs, "replace_text", stop)
        with pytest.raises(RuntimeError, match="stopped"):
            history.upsert_unit_versions(recolored, store)
    assert rows(history.upsert_unit_versions(units, store)) == before
    whole = history.latest_unit_records(units.unionByName(recolored).distinct())
    assert rows(history.upsert_unit_versions(recolored, store)) == rows(whole)
