"""Approximate aggregates within their bounds of the exact answers, and the
seeded sample's rate, determinism and membership."""

import math

import pytest
from pyspark.sql import functions as F

from crashlens import jobs
from crashlens.sources.tables import load_tables, read_table


@pytest.fixture(scope="module", params=["sf001", "odd_dir"])
def tables_dir(request):
    return request.getfixturevalue(request.param)


def _by_key(rows):
    return {(r[0],): r[1] for r in rows}


def test_crashes_by_state_within_5_percent(spark, tables_dir):
    got = _by_key(jobs.approx_crashes_by_state(spark, tables_dir).collect())
    exact = _by_key(read_table(spark, tables_dir, "persons").groupBy("DRVR_LIC_STATE_ID")
                    .agg(F.count_distinct("CRASH_ID")).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert abs(got[k] - v) <= 0.05 * v, (k, got[k], v)


def test_distinct_vins_within_3_percent(spark, tables_dir):
    got = _by_key(jobs.approx_distinct_vins(spark, tables_dir).collect())
    exact = _by_key(read_table(spark, tables_dir, "units").groupBy("VEH_MOD_YEAR")
                    .agg(F.count_distinct("VIN")).collect())
    assert set(got) == set(exact)
    for k, v in exact.items():
        assert (got[k] == 0) if v == 0 else abs(got[k] - v) <= 0.03 * v, (k, got[k], v)


def test_top_makes_bounds(spark, tables_dir):
    got = _by_key(jobs.approx_top_makes(spark, tables_dir).collect())
    exact = _by_key(read_table(spark, tables_dir, "units").where(F.col("VEH_MAKE_ID").isNotNull())
                    .groupBy("VEH_MAKE_ID").count().collect())
    tenth = sorted(exact.values(), reverse=True)[min(9, len(exact) - 1)]
    assert len(got) <= 10
    for k, v in got.items():
        assert abs(v - exact[k]) <= 0.02 * exact[k]
        assert exact[k] >= 0.98 * tenth
    for k, v in exact.items():
        if v > 1.02 * tenth:
            assert k in got


def test_age_quantile_positions(spark, tables_dir):
    got = {r[0]: r[1:] for r in jobs.approx_age_quantiles_by_person_type(spark, tables_dir).collect()}
    persons = load_tables(spark, tables_dir, ["persons"])["persons"].where(F.col("PRSN_AGE").isNotNull())
    ages = {}
    for r in persons.select("PRSN_TYPE_ID", "PRSN_AGE").collect():
        ages.setdefault(r[0], []).append(r[1])
    assert set(got) == set(ages)
    for k, vals in ages.items():
        vals.sort()
        n = len(vals)
        for q, v in zip([0.25, 0.5, 0.75, 0.95], got[k]):
            lo, hi = max(1, math.floor(n * (q - 0.01))), min(n, math.ceil(n * (q + 0.01)))
            assert any(vals[i - 1] == v for i in range(lo, hi + 1)), (k, q, v)


def test_sample_rate_membership_and_seed(spark, tables_dir):
    a = jobs.sample_persons_by_state(spark, tables_dir)
    rows_a = sorted(a.collect(), key=str)
    rows_b = sorted(jobs.sample_persons_by_state(spark, tables_dir).collect(), key=str)
    assert rows_a == rows_b
    persons = load_tables(spark, tables_dir, ["persons"])["persons"]
    strata = {r[0]: r[1] for r in persons.groupBy("DRVR_LIC_STATE_ID").count().collect()}
    kept = {}
    for r in rows_a:
        kept[r["DRVR_LIC_STATE_ID"]] = kept.get(r["DRVR_LIC_STATE_ID"], 0) + 1
    for s, n in strata.items():
        assert abs(kept.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.0099 * n) + 1, (s, kept.get(s, 0), n)
    # Every kept row is an input row (NULL-safe set difference).
    assert a.subtract(persons.select(*a.columns)).count() == 0
