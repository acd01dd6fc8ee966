"""Alternative readings of the standard questions.

The standard analyses answer what their definitions compute; the functions
here answer the questions as worded (distinct vehicles instead of pairs,
crashes with no female at all, both spellings of a body style, a numeric
damage level, offences ranked by charges, ...).  Inputs are de-duplicated
extracts and code matches are exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.functions.codes import damage_level, is_named
from crashlens.operators.ranking import arg_max, top_k
from crashlens.plans.standard import count_per_key, has_keys, licensed_driver, value_counts, zip_pairs

K = model.UNIT_KEY


def _keys(df: DataFrame, cond) -> DataFrame:
    return df.where(cond & F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()).select(*K).distinct()


def _count(df: DataFrame, name: str) -> DataFrame:
    return df.agg(F.count(F.lit(1)).alias(name))


def licensed_hit_and_run_vehicles(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Distinct unit keys with a hit-and-run unit row and a licensed driver."""
    u = _keys(units, F.col("VEH_HNR_FL") == "Y")
    p = _keys(persons, licensed_driver())
    return _count(u.join(p, on=K, how="inner"), "VEHICLE_COUNT")


def female_free_crash_top_state(persons: DataFrame) -> DataFrame:
    """Licence state with the most crashes that have no female person.

    Persons are reduced once to (crash, state) pairs with their female and
    recorded-gender counts; the female crashes and the candidate pairs both
    come from that, and the anti-join sees each crash once per state.
    """
    pairs = persons.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID", "DRVR_LIC_STATE_ID").agg(
        F.count(F.when(F.col("PRSN_GNDR_ID") == "FEMALE", 1)).alias("nf"),
        F.count("PRSN_GNDR_ID").alias("ng"))
    female = pairs.where(F.col("nf") > 0).select("CRASH_ID").distinct()
    kept = pairs.where(F.col("ng") > 0).join(female, on="CRASH_ID", how="left_anti")
    per_state = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("crashes"))
    return arg_max(per_state, "DRVR_LIC_STATE_ID", "crashes")


def alcohol_car_zips_any_spelling(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top ZIPs by alcohol-positive persons in passenger cars, accepting both
    spellings of the four-door style."""
    return top_k(zip_pairs(persons, units, model.CARS_ANY_SPELLING), "CRASH_COUNT", "DRVR_ZIP", k)


def insured_severe_damage_numeric(damages: DataFrame, units: DataFrame, above: int = 4) -> DataFrame:
    """Crashes with an insured unit whose numeric damage level exceeds
    ``above`` and no named damaged property."""
    severe = (units.where(F.col("FIN_RESP_TYPE_ID").isin(model.INSURED)
                          & ((damage_level("VEH_DMAG_SCL_1_ID") > above)
                             | (damage_level("VEH_DMAG_SCL_2_ID") > above)))
              .select("CRASH_ID").distinct())
    named = damages.where(is_named("DAMAGED_PROPERTY")).select("CRASH_ID").distinct()
    kept = severe.where(F.col("CRASH_ID").isNotNull()).join(named, on="CRASH_ID", how="left_anti")
    return _count(kept, "CRASH_COUNT")


def speeding_makes_offence_states(charges: DataFrame, persons: DataFrame, units: DataFrame,
                                  k: int = 5, keyword: str = "SPEEDING",
                                  n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Top makes by speeding charges, each charge counted once per make.

    A charge's driver is the persons row with the same unit key and PRSN_NBR.
    Licence states are ranked by the charge rows of their drivers, colours by
    unit rows; both top-N lists are bounded and broadcast.  Each input is
    reduced once to per-key counts and every later step reads those.
    """
    k3 = K + ["PRSN_NBR"]
    # Every later step needs the three keys, and a state only counts when
    # recorded, so both filters apply once, to the shared per-key counts.
    p3 = (persons.where(has_keys(k3) & F.col("DRVR_LIC_STATE_ID").isNotNull())
          .groupBy(*k3, "DRVR_LIC_STATE_ID")
          .agg(F.count(F.when(licensed_driver(), 1)).alias("nd")))
    c3 = charges.where(has_keys(k3)).groupBy(*k3).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(F.col("CHARGE").contains(keyword), 1)).alias("ns"))
    state_charges = (c3.join(p3.select(*k3, "DRVR_LIC_STATE_ID"), on=k3, how="inner")
                     .groupBy("DRVR_LIC_STATE_ID").agg(F.sum("n").alias("__n")))
    top_states = top_k(state_charges, "__n", "DRVR_LIC_STATE_ID", n_states).select("DRVR_LIC_STATE_ID")
    drivers = (p3.where(F.col("nd") > 0)
               .join(F.broadcast(top_states), on="DRVR_LIC_STATE_ID", how="inner")
               .select(*k3).distinct())
    speeding = c3.where(F.col("ns") > 0).join(drivers, on=k3, how="inner")
    coloured = has_keys() & F.col("VEH_COLOR_ID").isNotNull()
    u1 = count_per_key(units.where(coloured), K, "nu", extra=["VEH_MAKE_ID", "VEH_COLOR_ID"])
    colors = value_counts(u1, units.where(~coloured), "VEH_COLOR_ID", "nu").where(
        F.col("VEH_COLOR_ID").isNotNull())
    top_colors = top_k(colors, "__n", "VEH_COLOR_ID", n_colors).select("VEH_COLOR_ID")
    makes = (u1.join(F.broadcast(top_colors), on="VEH_COLOR_ID", how="inner")
             .select(*K, "VEH_MAKE_ID").distinct())
    per_make = (speeding.select(*K, "ns").join(makes, on=K, how="inner")
                .groupBy("VEH_MAKE_ID").agg(F.sum("ns").alias("OFFENSE_COUNT")))
    return top_k(per_make, "OFFENSE_COUNT", "VEH_MAKE_ID", k)


def alcohol_factor_zips(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top driver ZIPs by crashes where alcohol is the first contributing
    factor of a passenger car driven by a person from that ZIP."""
    cars = _keys(units, F.col("CONTRIB_FACTR_1_ID").isin(model.ALCOHOL_FACTORS)
                 & F.col("VEH_BODY_STYL_ID").startswith("PASSENGER CAR"))
    drivers = (persons.where(F.col("PRSN_TYPE_ID").isin(model.DRIVERS) & F.col("DRVR_ZIP").isNotNull())
               .select(*K, "DRVR_ZIP").distinct())
    crash_zip = drivers.join(cars, on=K, how="inner").select("CRASH_ID", "DRVR_ZIP").distinct()
    per_zip = crash_zip.groupBy("DRVR_ZIP").agg(F.count(F.lit(1)).alias("CRASH_COUNT"))
    return top_k(per_zip, "CRASH_COUNT", "DRVR_ZIP", k)


def two_wheelers_booked(units: DataFrame, charges: DataFrame) -> DataFrame:
    """Distinct two-wheeled unit keys with at least one named charge."""
    bikes = _keys(units, F.col("VEH_BODY_STYL_ID").contains("MOTORCYCLE"))
    charged = _keys(charges, is_named("CHARGE"))
    return _count(bikes.join(charged, on=K, how="inner"), "VEHICLE_COUNT")


def fatal_crash_car_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of passenger cars present in crashes where a driver died
    with no airbag deployed, by distinct unit keys.

    Distinct unit keys are counted per (crash, make) before meeting the
    fatal-crash list, so a crash with millions of units joins once per make;
    distinct (CRASH_ID, UNIT_NBR) pairs add up over crashes.
    """
    fatal = (persons.where(F.col("PRSN_TYPE_ID").isin(model.DRIVERS) & (F.col("DEATH_CNT") == 1)
                           & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED"))
             .select("CRASH_ID").distinct())
    per_crash = (units.where(F.col("VEH_BODY_STYL_ID").startswith("PASSENGER CAR"))
                 .select("CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID").distinct()
                 .groupBy("CRASH_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("n")))
    per_make = (per_crash.join(fatal, on="CRASH_ID", how="inner")
                .groupBy("VEH_MAKE_ID").agg(F.sum("n").alias("COUNT")))
    return top_k(per_make, "COUNT", "VEH_MAKE_ID", k)


# Reference SQL (DuckDB) over views named after the tables.

LICENSED_HIT_AND_RUN_VEHICLES_SQL = """
SELECT CAST(count(*) AS BIGINT) AS VEHICLE_COUNT FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
  WHERE VEH_HNR_FL = 'Y' AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
  INTERSECT
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM persons
  WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
    AND DRVR_LIC_TYPE_ID IN ('COMMERCIAL DRIVER LICENSE', 'DRIVER LICENSE', 'OCCUPATIONAL'))
"""

FEMALE_FREE_CRASH_TOP_STATE_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE PRSN_GNDR_ID = 'FEMALE')
SELECT DRVR_LIC_STATE_ID FROM persons
WHERE PRSN_GNDR_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM f)
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count(DISTINCT CRASH_ID) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""

ALCOHOL_CAR_ZIPS_ANY_SPELLING_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS CRASH_COUNT
FROM p JOIN u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
  AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR, 4-DOOR', 'PASSENGER CAR,4-DOOR')
  AND u.UNIT_DESC_ID = 'MOTOR VEHICLE'
GROUP BY p.DRVR_ZIP
ORDER BY CRASH_COUNT DESC, p.DRVR_ZIP ASC
LIMIT 5
"""

INSURED_SEVERE_DAMAGE_NUMERIC_SQL = """
WITH s AS (
  SELECT DISTINCT CRASH_ID FROM units
  WHERE FIN_RESP_TYPE_ID IN ('CERTIFICATE OF SELF-INSURANCE', 'LIABILITY INSURANCE POLICY',
                             'PROOF OF LIABILITY INSURANCE')
    AND (TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_1_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) > 4
      OR TRY_CAST(nullif(regexp_extract(VEH_DMAG_SCL_2_ID, '^DAMAGED ([0-9]+)', 1), '') AS INTEGER) > 4)),
n AS (SELECT DISTINCT CRASH_ID FROM damages WHERE DAMAGED_PROPERTY IS NOT NULL AND DAMAGED_PROPERTY <> '')
SELECT CAST(count(*) AS BIGINT) AS CRASH_COUNT FROM s
WHERE CRASH_ID IS NOT NULL AND CRASH_ID NOT IN (SELECT CRASH_ID FROM n)
"""

SPEEDING_MAKES_OFFENCE_STATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
ps AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM p),
states AS (
  SELECT ps.DRVR_LIC_STATE_ID FROM c
  JOIN ps ON c.CRASH_ID = ps.CRASH_ID AND c.UNIT_NBR = ps.UNIT_NBR AND c.PRSN_NBR = ps.PRSN_NBR
  WHERE ps.DRVR_LIC_STATE_ID IS NOT NULL
  GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 25),
colors AS (SELECT VEH_COLOR_ID FROM u WHERE VEH_COLOR_ID IS NOT NULL
           GROUP BY 1 ORDER BY count(*) DESC, 1 ASC LIMIT 10),
q AS (
  SELECT * FROM c WHERE contains(CHARGE, 'SPEEDING') AND EXISTS (
    SELECT 1 FROM p WHERE p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
      AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
      AND p.DRVR_LIC_TYPE_ID IN ('COMMERCIAL DRIVER LICENSE', 'DRIVER LICENSE', 'OCCUPATIONAL')
      AND p.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states))),
m AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, VEH_MAKE_ID FROM u
      WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM colors))
SELECT m.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS OFFENSE_COUNT
FROM q JOIN m ON q.CRASH_ID = m.CRASH_ID AND q.UNIT_NBR = m.UNIT_NBR
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""

ALCOHOL_FACTOR_ZIPS_SQL = """
WITH u AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
           WHERE CONTRIB_FACTR_1_ID IN ('UNDER INFLUENCE - ALCOHOL', 'HAD BEEN DRINKING')
             AND starts_with(VEH_BODY_STYL_ID, 'PASSENGER CAR')),
p AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, DRVR_ZIP FROM persons
      WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND DRVR_ZIP IS NOT NULL)
SELECT p.DRVR_ZIP, CAST(count(DISTINCT p.CRASH_ID) AS BIGINT) AS CRASH_COUNT
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
GROUP BY 1 ORDER BY 2 DESC, 1 ASC LIMIT 5
"""

TWO_WHEELERS_BOOKED_SQL = """
SELECT CAST(count(*) AS BIGINT) AS VEHICLE_COUNT FROM (
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units
  WHERE contains(VEH_BODY_STYL_ID, 'MOTORCYCLE') AND CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL
  INTERSECT
  SELECT DISTINCT CRASH_ID, UNIT_NBR FROM charges WHERE CHARGE IS NOT NULL AND CHARGE <> '')
"""

FATAL_CRASH_CAR_MAKES_SQL = """
WITH f AS (SELECT DISTINCT CRASH_ID FROM persons
           WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
             AND DEATH_CNT = 1 AND PRSN_AIRBAG_ID = 'NOT DEPLOYED')
SELECT VEH_MAKE_ID, CAST(count(DISTINCT (CRASH_ID, UNIT_NBR)) AS BIGINT) AS COUNT
FROM units
WHERE starts_with(VEH_BODY_STYL_ID, 'PASSENGER CAR') AND CRASH_ID IN (SELECT CRASH_ID FROM f)
GROUP BY 1 ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5
"""
