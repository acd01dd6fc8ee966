"""Crash-level views: one row per crash, fatal crashes, crash sizes and
monthly counts.

Per-crash aggregation is skew-safe in Spark: partial aggregation collapses a
crash's rows inside each map task before the shuffle, so a single crash with
a large share of the rows costs one row per task, not one row per record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import month_text


def _zero(c: str) -> F.Column:
    return F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)


def crash_rollup(persons: DataFrame, units: DataFrame, charges: DataFrame, damages: DataFrame) -> DataFrame:
    """One summary row per crash found in any of the four extracts.

    Each extract is aggregated per CRASH_ID first; the four per-crash frames
    are then joined on CRASH_ID, which they are all hash-partitioned by, so
    the joins add no shuffle of their own.
    """
    u = units.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.min("CRASH_TS").alias("crash_ts"),
        F.count_distinct("UNIT_NBR").alias("unit_keys"))
    p = persons.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.sum("DEATH_CNT").alias("deaths"))
    c = charges.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("charges"))
    d = damages.where(F.col("CRASH_ID").isNotNull()).groupBy("CRASH_ID").agg(
        F.count(F.lit(1)).alias("damage_entries"))
    joined = u.join(p, "CRASH_ID", "full").join(c, "CRASH_ID", "full").join(d, "CRASH_ID", "full")
    return joined.select(
        "CRASH_ID", "crash_ts", _zero("unit_keys"), _zero("persons"), _zero("deaths"),
        _zero("charges"), _zero("damage_entries"))


def fatal_crash_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes with a recorded death in persons or units, and the persons
    deaths behind them, in a single aggregation over both extracts."""
    fatal = (persons.where(F.col("DEATH_CNT") >= 1).select("CRASH_ID", F.col("DEATH_CNT").alias("pd"))
             .unionByName(units.where(F.col("DEATH_CNT") >= 1)
                          .select("CRASH_ID", F.lit(None).cast("int").alias("pd"))))
    return fatal.agg(
        F.count_distinct("CRASH_ID").alias("fatal_crashes"),
        F.coalesce(F.sum("pd"), F.lit(0)).cast("bigint").alias("deaths"))


def multi_vehicle_crash_share(units: DataFrame, persons: DataFrame) -> DataFrame:
    """Crashes by number of distinct units, with their share and deaths."""
    sizes = (units.where(F.col("UNIT_NBR").isNotNull() & F.col("CRASH_ID").isNotNull())
             .groupBy("CRASH_ID").agg(F.count_distinct("UNIT_NBR").alias("n_units")))
    deaths = persons.groupBy("CRASH_ID").agg(F.sum("DEATH_CNT").alias("d"))
    per_size = (sizes.join(deaths, on="CRASH_ID", how="left")
                .groupBy("n_units")
                .agg(F.count(F.lit(1)).alias("crashes"),
                     F.coalesce(F.sum("d"), F.lit(0)).cast("bigint").alias("deaths")))
    # per_size has one row per distinct crash size: a small frame.
    total = F.sum("crashes").over(Window.partitionBy(F.lit(1)))
    return per_size.select("n_units", "crashes", (F.col("crashes") / total).alias("share"), "deaths")


def crash_counts_by_month(units: DataFrame) -> DataFrame:
    """Crashes, unit rows and unit deaths per crash month ('YYYY-MM')."""
    return (units.where(F.col("CRASH_TS").isNotNull())
            .groupBy(month_text("CRASH_TS").alias("crash_month"))
            .agg(F.count_distinct("CRASH_ID").alias("crashes"),
                 F.count(F.lit(1)).alias("unit_rows"),
                 F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths")))


# Reference SQL (DuckDB) over views named after the tables.

CRASH_ROLLUP_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges), d AS (SELECT DISTINCT * FROM damages),
ids AS (SELECT CRASH_ID FROM p UNION SELECT CRASH_ID FROM u UNION SELECT CRASH_ID FROM c
        UNION SELECT CRASH_ID FROM d)
SELECT ids.CRASH_ID,
  (SELECT min(CRASH_TS) FROM u WHERE u.CRASH_ID = ids.CRASH_ID) AS crash_ts,
  CAST((SELECT count(DISTINCT UNIT_NBR) FROM u WHERE u.CRASH_ID = ids.CRASH_ID) AS BIGINT) AS unit_keys,
  CAST((SELECT count(*) FROM p WHERE p.CRASH_ID = ids.CRASH_ID) AS BIGINT) AS persons,
  CAST(coalesce((SELECT sum(DEATH_CNT) FROM p WHERE p.CRASH_ID = ids.CRASH_ID), 0) AS BIGINT) AS deaths,
  CAST((SELECT count(*) FROM c WHERE c.CRASH_ID = ids.CRASH_ID) AS BIGINT) AS charges,
  CAST((SELECT count(*) FROM d WHERE d.CRASH_ID = ids.CRASH_ID) AS BIGINT) AS damage_entries
FROM ids WHERE ids.CRASH_ID IS NOT NULL
"""

FATAL_CRASH_COUNT_SQL = """
SELECT CAST((SELECT count(*) FROM (SELECT CRASH_ID FROM persons WHERE DEATH_CNT >= 1
                                  UNION SELECT CRASH_ID FROM units WHERE DEATH_CNT >= 1)
             WHERE CRASH_ID IS NOT NULL) AS BIGINT) AS fatal_crashes,
       CAST((SELECT coalesce(sum(DEATH_CNT), 0) FROM (SELECT DISTINCT * FROM persons)
             WHERE DEATH_CNT >= 1) AS BIGINT) AS deaths
"""

MULTI_VEHICLE_CRASH_SHARE_SQL = """
WITH s AS (SELECT CRASH_ID, count(DISTINCT UNIT_NBR) AS n_units FROM units
           WHERE UNIT_NBR IS NOT NULL AND CRASH_ID IS NOT NULL GROUP BY 1),
d AS (SELECT CRASH_ID, sum(DEATH_CNT) AS d FROM (SELECT DISTINCT * FROM persons) GROUP BY 1)
SELECT CAST(n_units AS BIGINT) AS n_units, CAST(count(*) AS BIGINT) AS crashes,
       count(*) / sum(count(*)) OVER () AS share,
       CAST(coalesce(sum(d.d), 0) AS BIGINT) AS deaths
FROM s LEFT JOIN d ON s.CRASH_ID = d.CRASH_ID GROUP BY n_units
"""

CRASH_COUNTS_BY_MONTH_SQL = """
SELECT strftime(CRASH_TS, '%Y-%m') AS crash_month, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes,
       CAST(count(*) AS BIGINT) AS unit_rows, CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths
FROM (SELECT DISTINCT * FROM units) WHERE CRASH_TS IS NOT NULL GROUP BY 1
"""
