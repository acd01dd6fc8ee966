"""Where crashes happen: totals by place, and weeks in which a county's level shifted."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crashlens.plans.holders import crash_times

PLACE = ["CNTY_NM", "CITY_NM", "ROAD_TYPE_ID"]
LEVELS = ["all", "county", "city", "road"]


def crash_place_rollup(units: DataFrame, persons: DataFrame, crash_sites: DataFrame) -> DataFrame:
    """Crashes, fatal crashes and deaths by county, city and road type, with
    subtotals and a grand total.  NULL is a place of its own; ``level`` tells
    it from a subtotal.

    A crash with several places counts once in every group.  Its places are
    sorted, and only the first one in each group counts there, so a single
    rollup with partial sums gives all levels.
    """
    harm = persons.groupBy("CRASH_ID").agg(
        F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).alias("deaths"),
        F.coalesce(F.max((F.col("DEATH_CNT") >= 1).cast("int")), F.lit(0)).alias("fatal"))
    crashes = units.select("CRASH_ID").distinct().join(harm, "CRASH_ID", "left").fillna(0, ["deaths", "fatal"])
    rows = crashes.join(crash_sites.select("CRASH_ID", *PLACE).distinct(), "CRASH_ID", "left")

    places = Window.partitionBy("CRASH_ID").orderBy(*PLACE)
    new = F.row_number().over(places) == 1
    firsts = [new]
    for column in PLACE:
        new = new | ~F.col(column).eqNullSafe(F.lag(column).over(places))
        firsts.append(new)
    rows = rows.select(*PLACE, "deaths", "fatal", *(first.cast("int").alias(level) for first, level in zip(firsts, LEVELS)))

    sums = [F.sum(F.expr(what.format(level))).alias(f"{name}_{level}")
            for level in LEVELS for name, what in (("crashes", "`{}`"), ("fatal", "`{}` * fatal"), ("deaths", "`{}` * deaths"))]
    depth = F.grouping_id()
    totals = rows.rollup(*PLACE).agg(depth.alias("unused"), *sums)  # 7: nothing, 3: county, 1: city, 0: road type

    def chosen(name: str):
        picked = F.col(f"{name}_road")
        for unused, level in ((7, "all"), (3, "county"), (1, "city")):
            picked = F.when(F.col("unused") == unused, F.col(f"{name}_{level}")).otherwise(picked)
        return picked

    level = F.when(F.col("unused") == 7, "all").when(F.col("unused") == 3, "county").when(F.col("unused") == 1, "city").otherwise("road")
    return totals.select(level.alias("level"), *PLACE, *(
        chosen(name).cast("bigint").alias(out)
        for name, out in (("crashes", "crashes"), ("fatal", "fatal_crashes"), ("deaths", "deaths"))))


def county_crash_shifts(units: DataFrame, crash_sites: DataFrame) -> DataFrame:
    """Each county's weeks, split into periods of a steady level of crashes.

    The split makes the sum of ``c * ln(c / w)`` over periods of ``c`` crashes
    in ``w`` weeks, less ``ln(N)`` for each boundary, as large as it can be
    (the likelihood of a Poisson count with a penalty).  Weeks run from Monday
    to Sunday; the N full weeks between the first and last crash are used.
    Crashes are counted in Spark; a county's split is found from its at most N
    weekly counts.  Finding N starts a job.
    """
    times = crash_times(units).select("CRASH_ID", F.to_date("crash_ts").alias("day"))
    first, last = times.agg(F.min("day"), F.max("day")).first()
    first = first and first + dt.timedelta(-first.weekday() % 7)
    weeks = max((last - first).days + 1, 0) // 7 if first else 0
    sites = crash_sites.where(F.col("CNTY_NM").isNotNull()).select("CRASH_ID", "CNTY_NM").distinct()
    week = F.floor(F.date_diff("day", F.lit(first).cast("date")) / 7).cast("int")
    counts = (
        times.withColumn("week", week).where(F.col("week").between(0, weeks - 1)).join(sites, "CRASH_ID")
        .groupBy("CNTY_NM", "week").agg(F.count(F.lit(1)).alias("crashes")))

    def periods(table: pa.Table) -> pa.Table:
        weekly = np.zeros(weeks, np.int64)
        weekly[table["week"].to_numpy()] = table["crashes"].to_numpy()
        bounds = steady_periods(weekly)
        totals = np.add.reduceat(weekly, bounds[:-1])
        lengths = np.diff(bounds)
        return pa.table({
            "CNTY_NM": pa.array([table["CNTY_NM"][0].as_py()] * len(totals), pa.string()),
            "from_week": pa.array([first + dt.timedelta(7 * int(at)) for at in bounds[:-1]], pa.date32()),
            "weeks": pa.array(lengths, pa.int32()),
            "crashes": pa.array(totals, pa.int64()),
            "weekly_crashes": pa.array(totals / lengths, pa.float64()),
        })

    return counts.groupBy("CNTY_NM").applyInArrow(
        periods, "CNTY_NM string, from_week date, weeks int, crashes long, weekly_crashes double")


def steady_periods(counts: np.ndarray) -> list[int]:
    """Where the periods of the best split begin, and the end.  Of equally good
    splits, the one with fewer periods and then with earlier boundaries."""
    n = len(counts)
    total = np.concatenate([[0], np.cumsum(counts)])
    value, periods, following = np.zeros(n + 1), np.zeros(n + 1, int), np.zeros(n + 1, int)
    for start in range(n - 1, -1, -1):
        ends = np.arange(start + 1, n + 1)
        crashes = (total[ends] - total[start]).astype(float)
        fit = crashes * np.log(np.where(crashes > 0, crashes, 1) / (ends - start))
        fit[crashes == 0] = 0
        whole = fit + value[ends] - np.log(n) * (ends < n)
        best = whole.max()
        tied = np.flatnonzero(whole >= best - 1e-9 * max(1, abs(best)))  # equal but for rounding
        at = tied[np.argmin(periods[ends[tied]])]
        value[start], periods[start], following[start] = whole[at], periods[ends[at]] + 1, ends[at]
    bounds = [0]
    while bounds[-1] < n:
        bounds.append(int(following[bounds[-1]]))
    return bounds


# Reference SQL (DuckDB) over views named after the tables.

CRASH_PLACE_ROLLUP_SQL = """
WITH harm AS (SELECT CRASH_ID, coalesce(sum(DEATH_CNT), 0) AS deaths, coalesce(max(CAST(DEATH_CNT >= 1 AS INT)), 0) AS fatal
              FROM (SELECT DISTINCT * FROM persons) GROUP BY CRASH_ID),
rows AS (SELECT DISTINCT u.CRASH_ID, CNTY_NM, CITY_NM, ROAD_TYPE_ID, coalesce(deaths, 0) AS deaths, coalesce(fatal, 0) AS fatal
         FROM units u LEFT JOIN crash_sites s ON s.CRASH_ID = u.CRASH_ID LEFT JOIN harm h ON h.CRASH_ID = u.CRASH_ID),
levels AS (
  SELECT DISTINCT 'all' AS level, NULL AS CNTY_NM, NULL AS CITY_NM, NULL AS ROAD_TYPE_ID, CRASH_ID, deaths, fatal FROM rows
  UNION ALL SELECT DISTINCT 'county', CNTY_NM, NULL, NULL, CRASH_ID, deaths, fatal FROM rows
  UNION ALL SELECT DISTINCT 'city', CNTY_NM, CITY_NM, NULL, CRASH_ID, deaths, fatal FROM rows
  UNION ALL SELECT DISTINCT 'road', CNTY_NM, CITY_NM, ROAD_TYPE_ID, CRASH_ID, deaths, fatal FROM rows)
SELECT level, CNTY_NM, CITY_NM, ROAD_TYPE_ID, count(*) AS crashes, CAST(sum(fatal) AS BIGINT) AS fatal_crashes,
  CAST(sum(deaths) AS BIGINT) AS deaths
FROM levels GROUP BY ALL
"""
