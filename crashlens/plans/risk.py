"""What makes crashes deadly: combinations of circumstances, and the change of
speed at a person's seat."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.staging import staged


def crash_factor_combinations(units: DataFrame, persons: DataFrame, crash_sites: DataFrame,
                              min_crashes: int = 5, min_percent: int = 1) -> DataFrame:
    """Sets of two or more circumstances that are over-represented in fatal
    crashes, with their lift.

    Circumstances are contributing factors, body styles and road types.  Spark's
    FP-growth finds the sets that enough crashes have; fatal crashes are then
    counted per distinct list of circumstances, not per crash.  Starts jobs.
    """
    def items(rows: DataFrame, kind: str, column: str) -> DataFrame:
        known = F.col(column).isNotNull() & ~F.col(column).isin(model.EXCLUDED_STYLES)
        return rows.where(known).select("CRASH_ID", F.concat(F.lit(f"{kind}="), column).alias("item"))

    fatal = persons.where(F.col("DEATH_CNT") >= 1).select("CRASH_ID", F.lit(1).alias("fatal")).distinct()
    found = items(units, "FACTOR", "CONTRIB_FACTR_1_ID").unionByName(items(units, "BODY", "VEH_BODY_STYL_ID")).unionByName(
        items(crash_sites, "ROAD", "ROAD_TYPE_ID"))
    listed = found.groupBy("CRASH_ID").agg(F.array_sort(F.collect_set("item")).alias("items"))
    none = F.array().cast("array<string>")
    crashes = staged(
        units.select("CRASH_ID").distinct().join(listed, "CRASH_ID", "left").join(fatal, "CRASH_ID", "left")
        .select(F.coalesce("items", none).alias("items"), F.coalesce("fatal", F.lit(0)).alias("fatal")), "combinations")
    n_crashes, n_fatal = crashes.agg(F.count(F.lit(1)), F.coalesce(F.sum("fatal"), F.lit(0))).first()

    from pyspark.ml.fpm import FPGrowth

    # The share is set slightly lower, so that rounding loses nothing, and then compared exactly.
    mined = FPGrowth(itemsCol="items", minSupport=min_percent / 100 * 0.999).fit(crashes).freqItemsets
    frequent = staged(
        mined.where((F.size("items") > 1) & (F.col("freq") >= min_crashes) & (F.col("freq") * 100 >= F.lit(n_crashes) * min_percent))
        .select(F.array_sort("items").alias("combination"), F.col("freq").alias("crashes")), "combinations")

    lists = crashes.where("fatal = 1").groupBy("items").agg(F.count(F.lit(1)).alias("n"))
    with_first = lists.select("items", "n", F.explode("items").alias("first"))
    deaths = (
        frequent.withColumn("first", F.col("combination")[0]).join(with_first, "first")
        .where(F.size(F.array_except("combination", "items")) == 0)
        .groupBy("combination", "crashes").agg(F.sum("n").alias("fatal_crashes")))
    lift = F.col("fatal_crashes") / F.col("crashes") / (F.lit(n_fatal) / F.lit(n_crashes))
    return deaths.where(F.col("fatal_crashes") * n_crashes > F.col("crashes") * n_fatal).select(
        F.array_join("combination", " + ").alias("combination"), "crashes", "fatal_crashes", lift.alias("lift"))


def delta_v_death_curve(persons: DataFrame, person_details: DataFrame) -> DataFrame:
    """The share of persons who died at each whole km/h of speed change, fitted
    so that it never falls as the change rises.

    Persons are counted per km/h in Spark; Spark ML's isotonic regression then
    fits the few counts.  Starts jobs.
    """
    key = model.PERSON_KEY
    died = persons.where(F.col("DEATH_CNT").isNotNull()).groupBy(*key).agg(F.max((F.col("DEATH_CNT") >= 1).cast("int")).alias("died"))
    speed = F.col("SEAT_DELTA_V")
    usable = (speed >= 0) & (speed < float("inf"))  # NaN is larger than infinity
    changes = person_details.where(usable).groupBy(*key).agg(F.floor(F.max(speed)).alias("delta_v"))
    counts = staged(
        died.join(changes, key).groupBy("delta_v").agg(F.count(F.lit(1)).alias("persons"), F.sum("died").alias("deaths")), "delta_v")
    if counts.isEmpty():
        return counts.withColumn("death_rate", F.lit(None).cast("double"))

    from pyspark.ml.regression import IsotonicRegression

    points = counts.select("*", F.col("delta_v").cast("double").alias("at"), (F.col("deaths") / F.col("persons")).alias("rate"),
                           F.col("persons").cast("double").alias("weight"))
    model_ = IsotonicRegression(featuresCol="at", labelCol="rate", weightCol="weight", predictionCol="death_rate").fit(points)
    return model_.transform(points).select("delta_v", "persons", "deaths", "death_rate")
