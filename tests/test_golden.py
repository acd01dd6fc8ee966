"""The standard analyses on a hand-checked edge set (NULLs, ties, repeated
rows, fan-out) against answers worked out by hand."""

import pytest

from crashlens.plans import readings, standard
from tests.edge_tables import edge_tables


@pytest.fixture(scope="module")
def t(spark):
    return edge_tables(spark)


def rows(df):
    return [list(r) for r in df.collect()]


def test_repeated_rows_removed(t):
    assert t["persons"].count() == 12
    assert t["units"].count() == 9
    assert t["charges"].count() == 8
    # The empty-string property differs from the NULL one of the same crash.
    assert t["damages"].count() == 7


def test_male_fatality_crashes(t):
    assert rows(standard.male_fatality_crashes(t["persons"])) == [[1]]


def test_two_wheeler_count_counts_rows(t):
    assert rows(standard.two_wheeler_count(t["units"])) == [[3]]


def test_fatal_no_airbag_makes(t):
    assert rows(standard.fatal_no_airbag_makes(t["persons"], t["units"])) == [["FORD", 1], ["NA", 1], ["YAMAHA", 1]]


def test_licensed_hit_and_run_count_counts_pairs(t):
    assert rows(standard.licensed_hit_and_run_count(t["persons"], t["units"])) == [[3]]


def test_top_non_female_state(t):
    assert rows(standard.top_non_female_state(t["persons"])) == [["TX"]]


def test_casualty_makes_3_to_5(t):
    assert rows(standard.casualty_makes_3_to_5(t["units"])) == [["YAMAHA", 6], ["BMW", 4], ["NA", 4]]


def test_top_ethnicity_by_body_style(t):
    got = sorted(rows(standard.top_ethnicity_by_body_style(t["persons"], t["units"])))
    assert got == [["MOTORCYCLE", "WHITE"], ["PASSENGER CAR, 2-DOOR", "HISPANIC"],
                   ["PASSENGER CAR, 4-DOOR", "ASIAN"], ["PASSENGER CAR,4-DOOR", "ASIAN"]]


def test_alcohol_crash_zips_keeps_leading_zero(t):
    assert rows(standard.alcohol_crash_zips(t["persons"], t["units"])) == [["75001", 2], ["02134", 1]]


def test_insured_severe_damage_crashes_text_order(t):
    assert rows(standard.insured_severe_damage_crashes(t["damages"], t["units"])) == [[3]]


def test_speeding_makes_multiplies_per_unit(t):
    assert rows(standard.speeding_makes(t["charges"], t["persons"], t["units"])) == [
        ["FORD", 4], ["YAMAHA", 2], ["KIA", 1]]


def test_question_readings(t):
    assert rows(readings.licensed_hit_and_run_vehicles(t["persons"], t["units"])) == [[2]]
    assert rows(readings.female_free_crash_top_state(t["persons"])) == [["OK"]]
    zips = rows(readings.alcohol_car_zips_any_spelling(t["persons"], t["units"]))
    assert ["73001", 1] in zips
    assert rows(readings.insured_severe_damage_numeric(t["damages"], t["units"])) == [[2]]


def test_empty_inputs(spark, t):
    empty = {k: v.limit(0) for k, v in t.items()}
    assert rows(standard.male_fatality_crashes(empty["persons"])) == [[0]]
    assert rows(standard.licensed_hit_and_run_count(empty["persons"], empty["units"])) == [[0]]
    assert rows(standard.top_non_female_state(empty["persons"])) == []
    assert rows(standard.fatal_no_airbag_makes(empty["persons"], empty["units"])) == []
    assert rows(standard.insured_severe_damage_crashes(empty["damages"], empty["units"])) == [[0]]


def test_null_state_can_win(spark, t):
    from pyspark.sql import functions as F

    persons = t["persons"].withColumn("DRVR_LIC_STATE_ID", F.lit(None).cast("string"))
    assert rows(standard.top_non_female_state(persons)) == [[None]]
