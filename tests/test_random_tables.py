"""Randomly generated small tables (made up for the test, with NULLs,
repeated rows and shared unit keys): analyses written over per-key counts
equal the plain joins of the reference SQL."""

import duckdb
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from crashlens import model
from crashlens.plans import readings, standard
from tests.oracle import assert_same, rows_of_spark

CRASH = st.sampled_from([1, 2, 3])
UNIT = st.sampled_from([1, 2, None])
PERSON = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "UNIT_NBR": UNIT, "PRSN_NBR": st.sampled_from([1, 2]),
    "PRSN_TYPE_ID": st.sampled_from(["DRIVER", "PASSENGER", None]),
    "DEATH_CNT": st.sampled_from([0, 1, None]),
    "PRSN_AIRBAG_ID": st.sampled_from(["NOT DEPLOYED", "DEPLOYED"]),
    "DRVR_LIC_TYPE_ID": st.sampled_from(["DRIVER LICENSE", "UNLICENSED", None]),
    "DRVR_LIC_STATE_ID": st.sampled_from(["TX", "OK", None]),
})
UNIT_ROW = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "UNIT_NBR": UNIT,
    "VEH_MAKE_ID": st.sampled_from(["FORD", "KIA", None]),
    "VEH_COLOR_ID": st.sampled_from(["RED", "BLU", None]),
    "VEH_HNR_FL": st.sampled_from(["Y", "N", None]),
})
CHARGE = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "UNIT_NBR": UNIT, "PRSN_NBR": st.sampled_from([1, None]),
    "CHARGE": st.sampled_from(["SPEEDING", "speeding", "NO INSURANCE", None]),
})


def _frame(spark, table, rows):
    schema = model.SCHEMAS[table]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def _duck(rows_by_table):
    con = duckdb.connect()
    for table, rows in rows_by_table.items():
        cols = model.SCHEMAS[table].fieldNames()
        df = pd.DataFrame([[r.get(c) for c in cols] for r in rows], columns=cols, dtype=object)
        con.register(f"{table}_raw", df)
        casts = ", ".join(
            f"CAST({c} AS {'BIGINT' if c == 'CRASH_ID' else 'INTEGER' if c in ('UNIT_NBR', 'PRSN_NBR', 'DEATH_CNT', 'PRSN_AGE', 'VEH_MOD_YEAR', 'TOT_INJRY_CNT') else 'TIMESTAMP' if c.endswith('_TS') else 'VARCHAR'}) AS {c}"
            for c in cols)
        con.execute(f"CREATE VIEW {table} AS SELECT {casts} FROM {table}_raw")
    return con


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(persons=st.lists(PERSON, min_size=1, max_size=12), units=st.lists(UNIT_ROW, min_size=1, max_size=8),
       charges=st.lists(CHARGE, min_size=1, max_size=8))
def test_per_key_counts_equal_plain_joins(spark, persons, units, charges):
    rows = {"persons": persons, "units": units, "charges": charges}
    con = _duck(rows)
    t = {name: _frame(spark, name, r).distinct() for name, r in rows.items()}
    cases = [
        (standard.speeding_makes(t["charges"], t["persons"], t["units"]), standard.SPEEDING_MAKES_SQL),
        (standard.fatal_no_airbag_makes(t["persons"], t["units"]), standard.FATAL_NO_AIRBAG_MAKES_SQL),
        (standard.licensed_hit_and_run_count(t["persons"], t["units"]), standard.LICENSED_HIT_AND_RUN_COUNT_SQL),
        (readings.speeding_makes_offence_states(t["charges"], t["persons"], t["units"]),
         readings.SPEEDING_MAKES_OFFENCE_STATES_SQL),
    ]
    for df, sql in cases:
        assert_same(rows_of_spark(df), [tuple(r) for r in con.execute(sql).fetchall()])


PERSON_B = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "UNIT_NBR": UNIT, "PRSN_NBR": st.sampled_from([1, 2]),
    "PRSN_ETHNICITY_ID": st.sampled_from(["WHITE", "ASIAN", "NA", None]),
    "PRSN_ALC_RSLT_ID": st.sampled_from(["Positive", "POSITIVE", None]),
    "DRVR_ZIP": st.sampled_from(["02134", "75001", None]),
})
UNIT_B = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "UNIT_NBR": UNIT,
    "VEH_BODY_STYL_ID": st.sampled_from(["PASSENGER CAR, 2-DOOR", "PASSENGER CAR,4-DOOR", "VAN", "NA", None]),
    "UNIT_DESC_ID": st.sampled_from(["MOTOR VEHICLE", "TOWED"]),
    "FIN_RESP_TYPE_ID": st.sampled_from(["LIABILITY INSURANCE POLICY", "NA", None]),
    "VEH_DMAG_SCL_1_ID": st.sampled_from(["DAMAGED 5", "DAMAGED 4", "NA", None]),
    "VEH_DMAG_SCL_2_ID": st.sampled_from(["DAMAGED 7 HIGHEST", "NO DAMAGE", None]),
})
DAMAGE = st.fixed_dictionaries({
    "CRASH_ID": CRASH, "DAMAGED_PROPERTY": st.sampled_from(["", " ", "FENCE", None]),
})


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(persons=st.lists(PERSON_B, min_size=1, max_size=12), units=st.lists(UNIT_B, min_size=1, max_size=8),
       damages=st.lists(DAMAGE, min_size=1, max_size=6))
def test_style_zip_and_damage_analyses_equal_plain_joins(spark, persons, units, damages):
    rows = {"persons": persons, "units": units, "damages": damages}
    con = _duck(rows)
    t = {name: _frame(spark, name, r).distinct() for name, r in rows.items()}
    cases = [
        (standard.top_ethnicity_by_body_style(t["persons"], t["units"]), standard.TOP_ETHNICITY_BY_BODY_STYLE_SQL),
        (standard.alcohol_crash_zips(t["persons"], t["units"]), standard.ALCOHOL_CRASH_ZIPS_SQL),
        (standard.insured_severe_damage_crashes(t["damages"], t["units"]),
         standard.INSURED_SEVERE_DAMAGE_CRASHES_SQL),
        (readings.insured_severe_damage_numeric(t["damages"], t["units"]),
         readings.INSURED_SEVERE_DAMAGE_NUMERIC_SQL),
    ]
    for df, sql in cases:
        assert_same(rows_of_spark(df), [tuple(r) for r in con.execute(sql).fetchall()])
