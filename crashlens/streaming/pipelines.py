"""Streaming crash jobs.

Each job reads an extract as a stream of Parquet files appended to
``source_dir`` and keeps its results below ``out_dir``:

- ``out_dir/checkpoint`` holds source offsets and operator state, so a
  restarted query resumes where it stopped without losing or re-counting
  rows;
- result tables are written per micro-batch through
  :mod:`crashlens.streaming.changelog` (idempotent on replay).

Repeated rows count once however far apart they arrive (see
:func:`distinct_stream`).  Row-wise filters run before the de-duplication so
that only relevant rows are kept in state.  State lies on the executors' disks
(RocksDB), so it may outgrow their memory; a session that names another state
store provider keeps it.

``start_*`` functions start a query; ``*_result`` functions read the
current answer from the stored tables.  ``trigger`` is passed to
``DataStreamWriter.trigger`` (default: process what is available, then
stop).
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from crashlens import model
from crashlens.functions.hashes import row_ids
from crashlens.streaming import changelog

K = model.UNIT_KEY
AVAILABLE_NOW = {"availableNow": True}

STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ON_DISK = {
    STATE_STORE: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Every batch then empties its write buffers; full ones that stay behind slow down all other stores of an executor.
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "false",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Queries started within keep their state in RocksDB, unless the session
    names a state store provider itself."""
    before = {k: spark.conf.get(k, None) for k in ON_DISK}
    if before[STATE_STORE]:
        yield
        return
    for k, v in ON_DISK.items():
        spark.conf.set(k, v)
    try:
        yield
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)


def distinct_stream(rows: DataFrame, columns: list[str | Column] | None = None) -> DataFrame:
    """Every distinct row once, however far apart its repeats arrive; only
    ``columns`` of it, where given.  State keeps 128 bits for each row instead
    of the row (see :func:`crashlens.functions.hashes.row_ids`)."""
    ids = row_ids(rows)
    return rows.withColumns(ids).select(*(columns or rows.columns), *ids).dropDuplicates([*ids]).drop(*ids)


def read_stream(spark: SparkSession, source_dir: str, table: str, files_per_batch: int | None = None) -> DataFrame:
    """The arriving files of a table; a micro-batch takes all that are there
    unless ``files_per_batch`` limits it."""
    reader = spark.readStream.schema(model.SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _start(df: DataFrame, out_dir: str, name: str, handler, mode: str = "update",
           trigger: dict | None = None) -> StreamingQuery:
    with _state_on_disk(df.sparkSession):
        return (df.writeStream.outputMode(mode).foreachBatch(handler)
                .option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
                .trigger(**(trigger or AVAILABLE_NOW)).start())


def _append(df: DataFrame, out_dir: str, name: str, table: str, trigger: dict | None = None) -> StreamingQuery:
    """Append the rows to a Parquet table, each exactly once through the file
    sink's commit log."""
    with _state_on_disk(df.sparkSession):
        return (df.writeStream.format("parquet").outputMode("append")
                .option("checkpointLocation", f"{out_dir}/checkpoint/{name}")
                .trigger(**(trigger or AVAILABLE_NOW)).start(f"{out_dir}/{table}"))


def _upsert_handler(table: str):
    def handle(batch: DataFrame, batch_id: int) -> None:
        changelog.write_batch(batch, table, batch_id)
    return handle


# Running count of two-wheeler unit rows.

def start_two_wheeler_count(spark: SparkSession, source_dir: str, out_dir: str, trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    units = read_stream(spark, source_dir, "units", files_per_batch)
    counts = (distinct_stream(units.where(F.col("VEH_BODY_STYL_ID").isin(model.TWO_WHEELERS)), K)
              .groupBy().agg(F.count(F.lit(1)).alias("VEHICLE_COUNT")))
    return _start(counts, out_dir, "two_wheeler_count", _upsert_handler(f"{out_dir}/count"), trigger=trigger)


def two_wheeler_count_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, f"{out_dir}/count", [], ["VEHICLE_COUNT"])


# One alert per crash whose male deaths exceed two.

def start_male_fatality_alerts(spark: SparkSession, source_dir: str, out_dir: str, min_deaths: int = 3,
                               trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    """The state store keeps each crash's count, so the batch in which it
    reaches ``min_deaths`` is known without reading what earlier batches wrote."""
    persons = read_stream(spark, source_dir, "persons", files_per_batch)
    killed = persons.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1) & F.col("CRASH_ID").isNotNull())

    def count(key, frames, state):
        before = state.get[0] if state.exists else 0
        deaths = before + sum(len(frame) for frame in frames)
        state.update((deaths,))
        yield pd.DataFrame({"CRASH_ID": [key[0]], "male_deaths": [deaths], "crossed": [before < min_deaths <= deaths]})

    counts = distinct_stream(killed, ["CRASH_ID"]).groupBy("CRASH_ID").applyInPandasWithState(
        count, "CRASH_ID long, male_deaths long, crossed boolean", "deaths long", "append", "NoTimeout")

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        changelog.write_batch(batch.drop("crossed"), f"{out_dir}/counts", batch_id)
        changelog.write_batch(batch.where("crossed").drop("crossed"), f"{out_dir}/alerts", batch_id)
        batch.unpersist()

    return _start(counts, out_dir, "male_fatality_alerts", handle, mode="append", trigger=trigger)


def male_fatality_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """Alerted crashes with their current male death count."""
    alerts = changelog.stored(spark, f"{out_dir}/alerts").select("CRASH_ID")
    counts = changelog.current(spark, f"{out_dir}/counts", ["CRASH_ID"], ["male_deaths"])
    return alerts.join(counts, on="CRASH_ID", how="inner")


# Per-make injuries plus deaths.

def start_make_harm_totals(spark: SparkSession, source_dir: str, out_dir: str, trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    units = read_stream(spark, source_dir, "units", files_per_batch)
    known = units.where(F.col("TOT_INJRY_CNT").isNotNull() & F.col("DEATH_CNT").isNotNull())
    totals = (distinct_stream(known, ["VEH_MAKE_ID", "TOT_INJRY_CNT", "DEATH_CNT"])
              .groupBy("VEH_MAKE_ID")
              .agg(F.sum(F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT")).alias("TOTAL_HARM"),
                   F.count(F.lit(1)).alias("unit_rows")))
    return _start(totals, out_dir, "make_harm_totals", _upsert_handler(f"{out_dir}/totals"), trigger=trigger)


def make_harm_totals_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, f"{out_dir}/totals", ["VEH_MAKE_ID"], ["TOTAL_HARM", "unit_rows"])


# Speeding charges per make, looking up each charge's unit in a stored table.

def start_speeding_charges_by_make(spark: SparkSession, source_dir: str, units: DataFrame, out_dir: str,
                                   keyword: str = "SPEEDING", trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    """``units`` is the stored (static) units table; each arriving charge
    counts once for each distinct make among the units rows of its key."""
    path = f"{out_dir}/makes/{uuid.uuid4().hex}"  # stored once, so that no micro-batch reads the units again
    units.select(*K, "VEH_MAKE_ID").distinct().write.parquet(path)
    makes = spark.read.parquet(path)
    charges = read_stream(spark, source_dir, "charges", files_per_batch)
    counts = (distinct_stream(charges.where(F.col("CHARGE").contains(keyword)), K)
              .join(makes, on=K, how="inner")
              .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("speeding_charges")))
    return _start(counts, out_dir, "speeding_charges_by_make", _upsert_handler(f"{out_dir}/counts"),
                  trigger=trigger)


def speeding_charges_by_make_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, f"{out_dir}/counts", ["VEH_MAKE_ID"], ["speeding_charges"])


# Daily crash and unit counts, with late rows set aside.

def start_daily_crash_counts(spark: SparkSession, source_dir: str, out_dir: str, late_after_days: int = 7,
                             settle_days: int = 0, trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    """Rows filed more than ``late_after_days`` after the crash go to the
    ``late`` side table; only they are carried whole.  On-time rows add their (day, crash, unit) keys to
    the ``unit_keys`` table (partitioned by batch and crash year, sorted by
    day); the counts of the days a batch touched are then recomputed from
    that table, reading only the touched years and skipping other days' row
    groups, and upserted into ``daily``.  A day is marked final once the latest filing time seen is
    past the day's on-time window plus ``settle_days``: no on-time row for
    it can still arrive in filing order."""
    arrived = read_stream(spark, source_dir, "units", files_per_batch)
    late = F.col("RPT_TS") > F.col("CRASH_TS") + F.expr(f"INTERVAL {late_after_days} DAYS")
    units = distinct_stream(arrived, [*K, F.to_date("CRASH_TS").alias("crash_date"), "RPT_TS",
                                      F.when(late, F.struct(*arrived.columns)).alias("late_row")])

    def handle(batch: DataFrame, batch_id: int) -> None:
        s = batch.sparkSession
        batch.persist()
        changelog.write_batch(batch.where("late_row IS NOT NULL").select("late_row.*"), f"{out_dir}/late", batch_id)
        keys = batch.where("late_row IS NULL AND crash_date IS NOT NULL").select("crash_date", *K).distinct()
        # The days one batch touches are bounded by the calendar, not by the data.
        days = [r[0] for r in keys.select("crash_date").distinct().collect()]
        table = f"{out_dir}/unit_keys"
        prev = changelog.earlier(s, table, batch_id)
        if prev is not None:
            prev_years = sorted({d.year for d in days})
            keys = keys.join(prev.where(F.col("crash_year").isin(prev_years) & F.col("crash_date").isin(days))
                             .select("crash_date", *K).distinct(),
                             on=["crash_date", *K], how="left_anti")
        # Year partitions keep the file count per batch small; rows are sorted
        # by day inside each file, so day filters skip row groups by their
        # statistics.
        years = (keys.withColumn("crash_year", F.year("crash_date")).repartitionByRange("crash_date", *K)
                 .sortWithinPartitions("crash_date"))
        changelog.write_batch(years, table, batch_id, partition_by=["crash_year"])
        seen = batch.agg(F.max("RPT_TS").alias("max_rpt_ts"))
        prev = changelog.earlier(s, f"{out_dir}/progress", batch_id)
        if prev is not None:
            seen = seen.unionByName(prev.select("max_rpt_ts")).agg(F.max("max_rpt_ts").alias("max_rpt_ts"))
        changelog.write_batch(seen, f"{out_dir}/progress", batch_id)
        max_seen = s.read.parquet(changelog.batch_path(f"{out_dir}/progress", batch_id)).first()[0]
        touched_years = sorted({d.year for d in days})
        all_keys = (s.read.parquet(table)
                    .where((F.col("batch_id") <= batch_id) & F.col("crash_year").isin(touched_years)
                           & F.col("crash_date").isin(days)))
        # A crash's keys of one day lie together, so they are shuffled once for both counts.
        day_counts = (all_keys.select("crash_date", *K).repartition("crash_date", "CRASH_ID").distinct()
                      .groupBy("crash_date", "CRASH_ID").agg(F.count(F.lit(1)).alias("units"))
                      .groupBy("crash_date").agg(F.count("CRASH_ID").alias("crashes"), F.sum("units").alias("unit_keys")))
        window_end = F.date_add("crash_date", late_after_days + 1 + settle_days).cast("timestamp_ntz")
        final = F.lit(max_seen).cast("timestamp_ntz") >= window_end
        daily = day_counts.select("crash_date", "crashes", "unit_keys",
                                  F.coalesce(final, F.lit(False)).alias("final"))
        changelog.write_batch(daily, f"{out_dir}/daily", batch_id)
        batch.unpersist()

    return _start(units, out_dir, "daily_crash_counts", handle, mode="append", trigger=trigger)


def daily_crash_counts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, f"{out_dir}/daily", ["crash_date"], ["crashes", "unit_keys", "final"])


# Distinct person rows written once.

def start_dedup_persons(spark: SparkSession, source_dir: str, out_dir: str, trigger=None,
                        files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Two queries over the same source: the de-duplicated rows go to an
    append-only Parquet sink (exactly-once through the file sink's commit
    log), and a running count of rows read goes to ``rows_in``."""
    persons = read_stream(spark, source_dir, "persons", files_per_batch)
    sink = _append(distinct_stream(persons), out_dir, "dedup_persons_sink", "persons", trigger)
    counted = persons.groupBy().agg(F.count(F.lit(1)).alias("rows_in"))
    counter = _start(counted, out_dir, "dedup_persons_rows_in", _upsert_handler(f"{out_dir}/rows_in"),
                     trigger=trigger)
    return [sink, counter]


def dedup_persons_result(spark: SparkSession, out_dir: str) -> DataFrame:
    rows_in = changelog.current(spark, f"{out_dir}/rows_in", [], ["rows_in"])
    written = spark.read.parquet(f"{out_dir}/persons").agg(F.count(F.lit(1)).alias("rows_written"))
    both = (rows_in.select("rows_in", F.lit(None).cast("bigint").alias("rows_written"))
            .unionByName(written.select(F.lit(None).cast("bigint").alias("rows_in"), "rows_written")))
    return both.agg(F.max("rows_in").alias("rows_in"), F.max("rows_written").alias("rows_written"))


# Hit-and-run alerts, once per unit key.

def start_hit_and_run_alerts(spark: SparkSession, source_dir: str, out_dir: str, trigger=None,
                             files_per_batch: int | None = None) -> list[StreamingQuery]:
    """Two queries over the same source: the state store lets each unit key
    through once, into an append-only Parquet sink, and the earliest filing
    time of every key is kept in ``first_seen``.  Neither reads what earlier
    batches wrote."""
    units = read_stream(spark, source_dir, "units", files_per_batch)
    fled = units.where((F.col("VEH_HNR_FL") == "Y") & F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())
    alerts = _append(fled.select(*K).dropDuplicates(), out_dir, "hit_and_run_alerts", "alerts", trigger)
    firsts = _start(fled.groupBy(*K).agg(F.min("RPT_TS").alias("first_rpt_ts")), out_dir, "hit_and_run_first_seen",
                    _upsert_handler(f"{out_dir}/first_seen"), trigger=trigger)
    return [alerts, firsts]


def hit_and_run_alerts_result(spark: SparkSession, out_dir: str) -> DataFrame:
    alerts = spark.read.schema(model.SCHEMAS["units"]).parquet(f"{out_dir}/alerts").select(*K)
    firsts = changelog.current(spark, f"{out_dir}/first_seen", K, ["first_rpt_ts"])
    return alerts.join(firsts, on=K, how="inner")


# Per-crash summary kept current as person records arrive.

def start_crash_summary_upsert(spark: SparkSession, source_dir: str, out_dir: str, trigger=None, files_per_batch: int | None = None) -> StreamingQuery:
    persons = read_stream(spark, source_dir, "persons", files_per_batch)
    summary = (distinct_stream(persons.where(F.col("CRASH_ID").isNotNull()),
                               ["CRASH_ID", "DEATH_CNT", "PRSN_INJRY_SEV_ID", "RPT_TS"])
               .groupBy("CRASH_ID")
               .agg(F.count(F.lit(1)).alias("persons"),
                    F.coalesce(F.sum("DEATH_CNT"), F.lit(0)).cast("bigint").alias("deaths"),
                    F.count(F.when(F.col("PRSN_INJRY_SEV_ID") == "KILLED", 1)).alias("killed"),
                    F.max("RPT_TS").alias("last_rpt_ts")))
    return _start(summary, out_dir, "crash_summary", _upsert_handler(f"{out_dir}/summary"), trigger=trigger)


def crash_summary_result(spark: SparkSession, out_dir: str) -> DataFrame:
    return changelog.current(spark, f"{out_dir}/summary", ["CRASH_ID"],
                             ["persons", "deaths", "killed", "last_rpt_ts"])

