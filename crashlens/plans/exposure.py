"""Exposure views: when crashes happen, where drivers and plates come from,
how vehicle age relates to deaths, and vehicles seen in several crashes.

Inputs are de-duplicated extracts; joins on the unit key use per-key counts
(see :mod:`crashlens.plans.standard`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.plans.standard import count_per_key

K = model.UNIT_KEY


def crash_hour_profile(units: DataFrame) -> DataFrame:
    """Crashes, unit rows and unit deaths by ISO weekday (Monday = 1) and
    hour of CRASH_TS; rows without a crash time are left out."""
    return (units.where(F.col("CRASH_TS").isNotNull())
            .groupBy((F.weekday("CRASH_TS") + 1).alias("weekday"), F.hour("CRASH_TS").alias("hour"))
            .agg(F.count_distinct("CRASH_ID").alias("crashes"),
                 F.count(F.lit(1)).alias("unit_rows"),
                 F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths")))


def plate_licence_state_mismatch(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Per driver licence state: driver-unit pairs of the same unit key with
    both states recorded, those whose plate state differs, and the share."""
    p = count_per_key(persons, K, "np",
                      F.col("PRSN_TYPE_ID").isin(model.DRIVERS) & F.col("DRVR_LIC_STATE_ID").isNotNull(),
                      extra=["DRVR_LIC_STATE_ID"])
    u = count_per_key(units, K, "nu", F.col("VEH_LIC_STATE_ID").isNotNull(), extra=["VEH_LIC_STATE_ID"])
    pairs = p.join(u, on=K, how="inner").withColumn("w", F.col("np") * F.col("nu"))
    agg = pairs.groupBy("DRVR_LIC_STATE_ID").agg(
        F.sum("w").alias("driven_units"),
        F.coalesce(F.sum(F.when(F.col("VEH_LIC_STATE_ID") != F.col("DRVR_LIC_STATE_ID"), F.col("w"))),
                   F.lit(0)).cast("bigint").alias("other_plate_state"))
    return agg.withColumn("other_share", (F.col("other_plate_state") / F.col("driven_units")).cast("double"))


def vehicle_age_fatality_rates(persons: DataFrame, units: DataFrame, band_years: int = 5) -> DataFrame:
    """Occupant-unit pairs and deaths by vehicle age band (crash year minus
    model year, in ``band_years`` bands); model years after the crash year
    plus one, such as 9999, or missing, are left out."""
    age = F.year("CRASH_TS") - F.col("VEH_MOD_YEAR")
    valid = F.col("VEH_MOD_YEAR").isNotNull() & F.col("CRASH_TS").isNotNull() & (age >= -1)
    band = (F.floor(F.greatest(age, F.lit(0)) / band_years) * band_years).cast("int")
    u = (units.where(valid).groupBy(*K, band.alias("age_band")).agg(F.count(F.lit(1)).alias("nu")))
    p = persons.where(F.col("DEATH_CNT").isNotNull()).groupBy(*K).agg(
        F.count(F.lit(1)).alias("np"), F.count(F.when(F.col("DEATH_CNT") >= 1, 1)).alias("nd"))
    agg = (u.join(p, on=K, how="inner").groupBy("age_band")
           .agg(F.sum(F.col("nu") * F.col("np")).alias("occupants"),
                F.sum(F.col("nu") * F.col("nd")).alias("deaths")))
    return agg.withColumn("death_rate", (F.col("deaths") / F.col("occupants")).cast("double"))


def repeat_vin_crashes(units: DataFrame) -> DataFrame:
    """VINs recorded in more than one crash, with their crash count and the
    first and last crash time."""
    per_vin = units.where(F.col("VIN").isNotNull()).groupBy("VIN").agg(
        F.count_distinct("CRASH_ID").alias("crashes"),
        F.min("CRASH_TS").alias("first_crash_ts"),
        F.max("CRASH_TS").alias("last_crash_ts"))
    return per_vin.where(F.col("crashes") > 1)


# Reference SQL (DuckDB) over views named after the tables.

CRASH_HOUR_PROFILE_SQL = """
SELECT CAST(isodow(CRASH_TS) AS INTEGER) AS weekday, CAST(hour(CRASH_TS) AS INTEGER) AS hour,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes, CAST(count(*) AS BIGINT) AS unit_rows,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units) WHERE CRASH_TS IS NOT NULL GROUP BY 1, 2
"""

PLATE_LICENCE_STATE_MISMATCH_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS driven_units,
       CAST(count(*) FILTER (WHERE u.VEH_LIC_STATE_ID <> p.DRVR_LIC_STATE_ID) AS BIGINT) AS other_plate_state,
       count(*) FILTER (WHERE u.VEH_LIC_STATE_ID <> p.DRVR_LIC_STATE_ID) / count(*) AS other_share
FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  AND p.DRVR_LIC_STATE_ID IS NOT NULL AND u.VEH_LIC_STATE_ID IS NOT NULL
GROUP BY 1
"""

VEHICLE_AGE_FATALITY_RATES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons WHERE DEATH_CNT IS NOT NULL),
u AS (SELECT DISTINCT * FROM units WHERE VEH_MOD_YEAR IS NOT NULL AND CRASH_TS IS NOT NULL
        AND year(CRASH_TS) - VEH_MOD_YEAR >= -1)
SELECT CAST(floor(greatest(year(u.CRASH_TS) - u.VEH_MOD_YEAR, 0) / 5) * 5 AS INTEGER) AS age_band,
       CAST(count(*) AS BIGINT) AS occupants,
       CAST(count(*) FILTER (WHERE p.DEATH_CNT >= 1) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE p.DEATH_CNT >= 1) / count(*) AS death_rate
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR GROUP BY 1
"""

REPEAT_VIN_CRASHES_SQL = """
SELECT VIN, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes, min(CRASH_TS) AS first_crash_ts,
       max(CRASH_TS) AS last_crash_ts
FROM (SELECT DISTINCT * FROM units) WHERE VIN IS NOT NULL GROUP BY VIN HAVING count(DISTINCT CRASH_ID) > 1
"""
