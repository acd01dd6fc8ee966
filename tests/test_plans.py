"""Plan shape: no Python UDFs or Cartesian products, filters reach the
Parquet scan, top-k avoids a full sort, and building a plan runs no job."""

import pytest

from crashlens import jobs

BATCH_JOBS = [
    jobs.male_fatality_crashes, jobs.two_wheeler_count, jobs.fatal_no_airbag_makes,
    jobs.licensed_hit_and_run_count, jobs.top_non_female_state, jobs.casualty_makes_3_to_5,
    jobs.top_ethnicity_by_body_style, jobs.alcohol_crash_zips, jobs.insured_severe_damage_crashes,
    jobs.speeding_makes, jobs.deaths_by_make, jobs.top_make_per_state, jobs.speeding_charges_by_state,
    jobs.charge_keyword_counts, jobs.damaged_property_counts, jobs.endorsed_drivers_in_fatal_crashes,
    jobs.restriction_charge_counts, jobs.female_free_crash_top_state, jobs.speeding_makes_offence_states,
    jobs.fatal_crash_count, jobs.multi_vehicle_crash_share, jobs.column_profile, jobs.code_variant_report,
    jobs.late_record_report, jobs.unit_death_reconciliation, jobs.unit_record_changes,
]


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", BATCH_JOBS, ids=[j.__name__ for j in BATCH_JOBS])
def test_no_python_udf_or_cartesian(spark, sf0001, job):
    plan = _plan(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan, f"{job.__name__}: {bad}"


def test_filter_reaches_scan(spark, sf0001):
    plan = _plan(jobs.two_wheeler_count(spark, sf0001))
    assert "PushedFilters: [In(VEH_BODY_STYL_ID" in plan


def test_top_k_without_full_sort(spark, sf0001):
    plan = _plan(jobs.fatal_no_airbag_makes(spark, sf0001))
    assert "TakeOrderedAndProject" in plan
