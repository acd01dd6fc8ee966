"""The ten standard analyses against their reference SQL."""

import pytest

from crashlens import jobs
from crashlens.plans import standard
from tests.oracle import assert_same, duck, rows_of_spark, rows_of_sql

CASES = [
    (jobs.male_fatality_crashes, standard.MALE_FATALITY_CRASHES_SQL),
    (jobs.two_wheeler_count, standard.TWO_WHEELER_COUNT_SQL),
    (jobs.fatal_no_airbag_makes, standard.FATAL_NO_AIRBAG_MAKES_SQL),
    (jobs.licensed_hit_and_run_count, standard.LICENSED_HIT_AND_RUN_COUNT_SQL),
    (jobs.top_non_female_state, standard.TOP_NON_FEMALE_STATE_SQL),
    (jobs.casualty_makes_3_to_5, standard.CASUALTY_MAKES_3_TO_5_SQL),
    (jobs.top_ethnicity_by_body_style, standard.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
    (jobs.alcohol_crash_zips, standard.ALCOHOL_CRASH_ZIPS_SQL),
    (jobs.insured_severe_damage_crashes, standard.INSURED_SEVERE_DAMAGE_CRASHES_SQL),
    (jobs.speeding_makes, standard.SPEEDING_MAKES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_matches_reference_sql(spark, request, which, job, sql):
    tables_dir = request.getfixturevalue(which)
    assert_same(rows_of_spark(job(spark, tables_dir)), rows_of_sql(duck(tables_dir), sql))
