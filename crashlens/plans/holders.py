"""Licence holders across crashes: who was in which crash, with what record.

``LIC_HOLDER_ID`` in the person details stands for the holder of a licence or
ID card and stays the same in every crash.  Persons are matched on their key
(CRASH_ID, UNIT_NBR, PRSN_NBR); NULL never matches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.components import connected_components
from crashlens.operators.staging import staged

P = model.PERSON_KEY
HOLDER = "LIC_HOLDER_ID"


def holder_seats(person_details: DataFrame) -> DataFrame:
    """Each holder's persons, once."""
    return person_details.where(F.col(HOLDER).isNotNull()).select(*P, HOLDER).distinct()


def crash_times(units: DataFrame) -> DataFrame:
    """Each crash's earliest ``CRASH_TS``; crashes without one are left out."""
    return units.where(F.col("CRASH_TS").isNotNull()).groupBy("CRASH_ID").agg(F.min("CRASH_TS").alias("crash_ts"))


def shared_driver_crash_groups(person_details: DataFrame) -> DataFrame:
    """Groups of crashes that are connected through licence holders, directly
    or over any number of other crashes.

    One row per crash with a holder: its group's smallest crash number, and how
    many crashes and holders the group has.  Each holder links their crashes to
    the first one, so a holder of n crashes makes n - 1 links, not n² pairs.
    """
    pairs = staged(person_details.where(F.col(HOLDER).isNotNull()).select("CRASH_ID", HOLDER).distinct(), "crash_groups")
    first = pairs.groupBy(HOLDER).agg(F.min("CRASH_ID").alias("first_crash"), F.count(F.lit(1)).alias("crashes"))
    several = first.where(F.col("crashes") > 1)
    links = pairs.join(several, HOLDER).select(F.col("CRASH_ID").alias("a"), F.col("first_crash").alias("b"))
    found = connected_components(links).select(F.col("id").alias("CRASH_ID"), F.col("component").alias("linked_group"))

    def grouped(crashes: DataFrame) -> DataFrame:
        return crashes.join(found, "CRASH_ID", "left").withColumn("group_id", F.coalesce("linked_group", "CRASH_ID"))

    crashes = staged(grouped(pairs.select("CRASH_ID").distinct()).select("CRASH_ID", "group_id"), "crash_groups")
    # A holder's crashes are all in one group, so holders are counted at their first crash.
    holders = first.groupBy(F.col("first_crash").alias("CRASH_ID")).agg(F.count(F.lit(1)).alias("holders"))
    sizes = crashes.join(holders, "CRASH_ID", "left").groupBy("group_id").agg(
        F.count(F.lit(1)).alias("group_crashes"), F.sum(F.coalesce("holders", F.lit(0))).alias("group_holders"))
    return crashes.join(sizes, "group_id").select("CRASH_ID", "group_id", "group_crashes", "group_holders")


def driver_history_at_crash(person_details: DataFrame, units: DataFrame, charges: DataFrame) -> DataFrame:
    """For every holder in a crash, their strictly earlier crashes and the
    charges filed against them there.

    Totals run over whole days first and then within a day, so even a holder
    with very many crashes is spread over many tasks.
    """
    filed = charges.groupBy(*P).agg(F.count(F.lit(1)).alias("charges"))
    present = holder_seats(person_details).join(filed, P, "left").groupBy(HOLDER, "CRASH_ID").agg(
        F.sum(F.coalesce("charges", F.lit(0))).alias("charges"))
    rows = present.join(crash_times(units), "CRASH_ID").withColumn("day", F.to_date("crash_ts"))

    days = rows.groupBy(HOLDER, "day").agg(
        F.count(F.lit(1)).alias("crashes"), F.sum("charges").alias("charges"), F.max("crash_ts").alias("last"))
    before = Window.partitionBy(HOLDER).orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.select(
        HOLDER, "day", F.sum("crashes").over(before).alias("days_crashes"),
        F.sum("charges").over(before).alias("days_charges"), F.max("last").over(before).alias("days_last"))

    in_day = Window.partitionBy(HOLDER, "day").orderBy("crash_ts")
    at_once = Window.partitionBy(HOLDER, "day", "crash_ts")
    previous = F.lag("crash_ts").over(in_day)
    rows = rows.join(days, [HOLDER, "day"]).select(
        "*",
        (F.rank().over(in_day) - 1).alias("day_crashes"),
        (F.sum("charges").over(in_day) - F.sum("charges").over(at_once)).alias("day_charges"),
        F.when(previous < F.col("crash_ts"), previous).alias("previous"))
    return rows.select(
        HOLDER, "CRASH_ID", "crash_ts",
        (F.coalesce("days_crashes", F.lit(0)) + F.col("day_crashes")).cast("bigint").alias("prior_crashes"),
        F.coalesce(F.max("previous").over(at_once), F.col("days_last")).alias("last_crash_ts"),
        (F.coalesce("days_charges", F.lit(0)) + F.col("day_charges")).cast("bigint").alias("prior_charges"))


def _micros(ts: Column) -> Column:
    """A wall-clock time as a number, the same in every session time zone."""
    minutes = (F.unix_date(F.to_date(ts)).cast("bigint") * 24 + F.hour(ts)) * 60 + F.minute(ts)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("bigint")


def charge_repeat_offenders(charges: DataFrame, persons: DataFrame, person_details: DataFrame) -> DataFrame:
    """Holders charged with speeding as drivers in two or more crashes.

    Charges and driver rows are reduced to one row per person before they are
    joined, so nothing multiplies.  State and ZIP code come together from the
    driver row that was filed last.
    """
    speeding = charges.where(F.col("CHARGE").contains("SPEEDING")).groupBy(*P).agg(F.count(F.lit(1)).alias("charges"))
    filed, state, zip_code = F.col("RPT_TS"), F.col("DRVR_LIC_STATE_ID"), F.col("DRVR_ZIP")
    # The least of these is the latest row; ties go to the smaller state, then ZIP, NULL last.
    latest = F.struct(
        filed.isNull().alias("unfiled"), (-_micros(filed)).alias("age"), state.isNull().alias("no_state"),
        state.alias("state"), zip_code.isNull().alias("no_zip"), zip_code.alias("zip"))
    drivers = persons.where(F.col("PRSN_TYPE_ID").isin(model.DRIVERS)).groupBy(*P).agg(F.min(latest).alias("latest"))
    found = speeding.join(drivers, P).join(holder_seats(person_details), P).groupBy(HOLDER).agg(
        F.min("latest").alias("latest"), F.count_distinct("CRASH_ID").alias("crashes"), F.sum("charges").alias("speeding_charges"))
    return found.where(F.col("crashes") >= 2).select(
        HOLDER, F.col("latest.state").alias("DRVR_LIC_STATE_ID"), F.col("latest.zip").alias("DRVR_ZIP"), "crashes", "speeding_charges")


# Reference SQL (DuckDB) over views named after the tables.

DRIVER_HISTORY_AT_CRASH_SQL = """
WITH times AS (SELECT CRASH_ID, min(CRASH_TS) AS crash_ts FROM units WHERE CRASH_TS IS NOT NULL GROUP BY CRASH_ID),
present AS (SELECT DISTINCT LIC_HOLDER_ID, CRASH_ID, crash_ts FROM person_details JOIN times USING (CRASH_ID)
            WHERE LIC_HOLDER_ID IS NOT NULL),
filed AS (SELECT DISTINCT c.*, d.LIC_HOLDER_ID FROM charges c
          JOIN person_details d ON c.CRASH_ID = d.CRASH_ID AND c.UNIT_NBR = d.UNIT_NBR AND c.PRSN_NBR = d.PRSN_NBR
          WHERE d.LIC_HOLDER_ID IS NOT NULL),
counts AS (SELECT LIC_HOLDER_ID, CRASH_ID, count(*) AS n FROM filed GROUP BY ALL)
SELECT p.LIC_HOLDER_ID, p.CRASH_ID, p.crash_ts, count(e.CRASH_ID) AS prior_crashes, max(e.crash_ts) AS last_crash_ts,
  CAST(coalesce(sum(n), 0) AS BIGINT) AS prior_charges
FROM present p
LEFT JOIN present e ON e.LIC_HOLDER_ID = p.LIC_HOLDER_ID AND e.crash_ts < p.crash_ts
LEFT JOIN counts c ON c.LIC_HOLDER_ID = e.LIC_HOLDER_ID AND c.CRASH_ID = e.CRASH_ID
GROUP BY ALL
"""

CHARGE_REPEAT_OFFENDERS_SQL = """
WITH found AS (
  SELECT DISTINCT d.LIC_HOLDER_ID, c.*, p.DRVR_LIC_STATE_ID AS state, p.DRVR_ZIP AS zip, p.RPT_TS AS person_ts
  FROM charges c
  JOIN persons p ON p.CRASH_ID = c.CRASH_ID AND p.UNIT_NBR = c.UNIT_NBR AND p.PRSN_NBR = c.PRSN_NBR
  JOIN person_details d ON d.CRASH_ID = c.CRASH_ID AND d.UNIT_NBR = c.UNIT_NBR AND d.PRSN_NBR = c.PRSN_NBR
  WHERE c.CHARGE LIKE '%SPEEDING%' AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
    AND d.LIC_HOLDER_ID IS NOT NULL),
counts AS (SELECT LIC_HOLDER_ID, count(DISTINCT CRASH_ID) AS crashes, count(*) AS speeding_charges
           FROM (SELECT DISTINCT * EXCLUDE (state, zip, person_ts) FROM found) GROUP BY LIC_HOLDER_ID),
latest AS (SELECT LIC_HOLDER_ID, state, zip, row_number() OVER (PARTITION BY LIC_HOLDER_ID
             ORDER BY person_ts DESC NULLS LAST, state NULLS LAST, zip NULLS LAST) AS place FROM found)
SELECT LIC_HOLDER_ID, state AS DRVR_LIC_STATE_ID, zip AS DRVR_ZIP, crashes, speeding_charges
FROM counts JOIN latest USING (LIC_HOLDER_ID) WHERE place = 1 AND crashes >= 2
"""
