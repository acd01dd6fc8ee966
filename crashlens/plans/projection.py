"""Deaths still to be filed, projected from how late earlier ones were."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crashlens import model
from crashlens.plans.holders import crash_times


def _month(date: str | Column) -> Column:
    """Months as consecutive numbers."""
    return F.year(date) * 12 + F.month(date) - 1


def project_final_deaths(persons: DataFrame, units: DataFrame, as_of: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Known deaths of each crash month, and how many it will finally show.

    For every lag in months, the factor by which deaths grow from the lag
    before is taken over all months old enough to show it (the chain-ladder
    method).  A month's known deaths are multiplied by the factors of all lags
    that it has yet to reach.  Only deaths filed before ``as_of`` count.

    After the deaths are counted by month and lag, tables have at most a row
    for every two months of the history.
    """
    filed = persons.where((F.col("DEATH_CNT") >= 1) & F.col("RPT_TS").isNotNull()).groupBy(*model.PERSON_KEY).agg(F.min("RPT_TS").alias("filed"))
    end = as_of.year * 12 + as_of.month - 1
    deaths = filed.where(F.col("filed") < F.lit(as_of).cast("timestamp_ntz")).join(crash_times(units), "CRASH_ID").select(
        _month("crash_ts").alias("month"), F.greatest(_month("filed") - _month("crash_ts"), F.lit(0)).alias("lag"))
    counts = deaths.where(F.col("month") < end).groupBy("month", "lag").agg(F.count(F.lit(1)).alias("n"))

    months = counts.agg(F.min("month").alias("first")).where("first IS NOT NULL").select(
        "first", F.explode(F.sequence("first", F.lit(end - 1))).alias("month"))
    grid = months.select("*", F.explode(F.sequence(F.lit(0), F.lit(end - 1) - F.col("month"))).alias("lag"))
    by_lag = Window.partitionBy("month").orderBy("lag")
    known = grid.join(counts, ["month", "lag"], "left").select(
        "first", "month", "lag", F.sum(F.coalesce("n", F.lit(0))).over(by_lag).alias("known"))
    known = known.withColumn("before", F.lag("known").over(by_lag))

    growth = known.where("lag > 0").groupBy("lag").agg(
        F.when(F.sum("before") > 0, F.sum("known") / F.sum("before")).otherwise(1.0).alias("factor"))
    factors = growth.agg(F.map_from_entries(F.collect_list(F.struct("lag", "factor"))).alias("factors"))
    latest = known.where(F.col("lag") == end - 1 - F.col("month"))
    ahead = F.expr("filter(sequence(lag, month - first + lag), j -> j > lag)")  # up to the lag of the first month
    product = F.aggregate(ahead, F.lit(1.0), lambda total, j: total * F.element_at("factors", j))
    date = F.make_date(F.floor(F.col("month") / 12).cast("int"), (F.col("month") % 12 + 1).cast("int"), F.lit(1))
    return latest.withColumn("factors", factors.scalar()).select(
        date.alias("crash_month"), F.col("known").alias("known_deaths"), (F.col("known") * product).alias("projected_deaths"))
