"""Streaming jobs over files arriving in two rounds with a restart in
between; final answers equal the batch answers over the same rows."""

import tempfile

import pytest
from pyspark.sql import functions as F

from crashlens.sources import fs
from crashlens.streaming import pipelines as P
from tests.edge_tables import edge_table


def _deliver(df, landing, part):
    # Each round lands as its own set of files; repeated rows are included.
    df.repartition(2).write.mode("append").parquet(landing)


def _two_rounds(spark, table, df, start):
    d = tempfile.mkdtemp(prefix="crashlens-stream-")
    landing, out = f"{d}/landing", f"{d}/out"
    first, second = df.where(F.col("CRASH_ID") % 2 == 1), df.where(F.col("CRASH_ID") % 2 == 0)
    for i, part in enumerate((first.unionByName(df.limit(3)), second)):
        _deliver(part, landing, i)
        started = start(landing, out)
        for q in started if isinstance(started, list) else [started]:
            q.awaitTermination()
            assert q.exception() is None
    return out


def _with_times(df):
    return (df.withColumn("CRASH_TS", F.make_timestamp_ntz(F.lit(2021), F.lit(2), (F.col("CRASH_ID") % 3 + 1).cast("int"),
                                                           F.lit(7), F.lit(30), F.lit(0)))
              .withColumn("RPT_TS", F.when(F.col("CRASH_ID") == 2, F.col("CRASH_TS") + F.expr("INTERVAL 20 DAYS"))
                          .otherwise(F.col("CRASH_TS") + F.expr("INTERVAL 2 HOURS"))))


@pytest.fixture(scope="module")
def units(spark):
    return _with_times(edge_table(spark, "units"))


@pytest.fixture(scope="module")
def persons(spark):
    return _with_times(edge_table(spark, "persons").drop("EXTRA_PRSN_NBR"))


def test_two_wheeler_count(spark, units):
    out = _two_rounds(spark, "units", units, lambda s, o: P.start_two_wheeler_count(spark, s, o))
    assert P.two_wheeler_count_result(spark, out).collect()[0][0] == 3


def test_make_harm_totals(spark, units):
    out = _two_rounds(spark, "units", units, lambda s, o: P.start_make_harm_totals(spark, s, o))
    got = {r[0]: (r[1], r[2]) for r in P.make_harm_totals_result(spark, out).collect()}
    assert got["YAMAHA"] == (6, 2) and got["FORD"] == (9, 1) and "KIA" in got and got[None] == (0, 1)


def test_male_fatality_alert_once(spark, persons):
    out = _two_rounds(spark, "persons", persons, lambda s, o: P.start_male_fatality_alerts(spark, s, o))
    assert [tuple(r) for r in P.male_fatality_alerts_result(spark, out).collect()] == [(1, 3)]
    # A fourth death, filed later, raises the count but no second alert.
    landing = f"{out.rsplit('/', 1)[0]}/landing"
    killed = persons.where("CRASH_ID = 1 AND PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1").limit(1)
    killed.withColumn("RPT_TS", F.col("RPT_TS") + F.expr("INTERVAL 3 DAYS")).write.mode("append").parquet(landing)
    P.start_male_fatality_alerts(spark, landing, out).awaitTermination()
    assert [tuple(r) for r in P.male_fatality_alerts_result(spark, out).collect()] == [(1, 4)]
    assert spark.read.parquet(f"{out}/alerts").count() == 1


def test_hit_and_run_alerts(spark, units):
    out = _two_rounds(spark, "units", units, lambda s, o: P.start_hit_and_run_alerts(spark, s, o))
    got = sorted((r[0], r[1]) for r in P.hit_and_run_alerts_result(spark, out).collect())
    assert got == [(1, 1), (3, 1), (4, 2)]
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == alerts.select("CRASH_ID", "UNIT_NBR").distinct().count()


def test_dedup_persons(spark, persons):
    out = _two_rounds(spark, "persons", persons, lambda s, o: P.start_dedup_persons(spark, s, o))
    assert tuple(P.dedup_persons_result(spark, out).collect()[0]) == (16, 12)


def test_daily_counts_set_aside_late_rows(spark, units):
    out = _two_rounds(spark, "units", units, lambda s, o: P.start_daily_crash_counts(spark, s, o))
    got = {str(r[0]): (r[1], r[2]) for r in P.daily_crash_counts_result(spark, out).collect()}
    # Crash 2 was filed 20 days late and is set aside.
    assert got == {"2021-02-02": (3, 4), "2021-02-01": (2, 2), "2021-02-03": (1, 1)}
    assert spark.read.parquet(f"{out}/late").count() == 1


def test_daily_counts_carry_only_late_rows_whole(spark, units, monkeypatch):
    carried = []
    start = P._start
    monkeypatch.setattr(P, "_start", lambda df, *a, **k: carried.append(df.columns) or start(df, *a, **k))
    out = _two_rounds(spark, "units", units, lambda s, o: P.start_daily_crash_counts(spark, s, o))
    assert carried[0] == ["CRASH_ID", "UNIT_NBR", "crash_date", "RPT_TS", "late_row"]
    late = spark.read.parquet(f"{out}/late").drop("batch_id")
    expected = units.where("RPT_TS > CRASH_TS + INTERVAL 7 DAYS").distinct()
    assert late.columns == units.columns and late.collect() == expected.collect()


def test_crash_summary(spark, persons):
    out = _two_rounds(spark, "persons", persons, lambda s, o: P.start_crash_summary_upsert(spark, s, o))
    got = {r[0]: (r[1], r[2]) for r in P.crash_summary_result(spark, out).collect()}
    assert got[1] == (3, 3) and got[2] == (2, 2) and got[7] == (1, 3)


def test_every_batch_stores_its_state_whole(spark, persons):
    out = _two_rounds(spark, "persons", persons, lambda s, o: P.start_crash_summary_upsert(spark, s, o))
    names = fs.list_names(spark, f"{out}/checkpoint/crash_summary/state/0/0")
    assert {"1.zip", "2.zip"} <= set(names) and not [n for n in names if n.endswith(".changelog")]


def test_speeding_by_make(spark, units):
    charges = edge_table(spark, "charges")
    out = _two_rounds(spark, "charges", charges,
                      lambda s, o: P.start_speeding_charges_by_make(spark, s, units.dropDuplicates(), o))
    got = {r[0]: r[1] for r in P.speeding_charges_by_make_result(spark, out).collect()}
    assert got == {"FORD": 2, "YAMAHA": 1, "NA": 1, "BMW": 1, "KIA": 1}


def test_compaction_keeps_the_current_view(spark, units):
    from crashlens.streaming import changelog

    out = _two_rounds(spark, "units", units, lambda s, o: P.start_make_harm_totals(spark, s, o))
    before = sorted(map(tuple, P.make_harm_totals_result(spark, out).collect()), key=str)
    assert changelog.compact(spark, f"{out}/totals", ["VEH_MAKE_ID"], ["TOTAL_HARM", "unit_rows"])
    after = sorted(map(tuple, P.make_harm_totals_result(spark, out).collect()), key=str)
    assert after == before
    # A later batch still updates the compacted view.
    extra = units.where(F.col("CRASH_ID") == 5).withColumn("TOT_INJRY_CNT", F.lit(10))
    extra.write.mode("append").parquet(f"{out.rsplit('/', 1)[0]}/landing")
    P.start_make_harm_totals(spark, f"{out.rsplit('/', 1)[0]}/landing", out).awaitTermination()
    got = {r[0]: r[1] for r in P.make_harm_totals_result(spark, out).collect()}
    assert got["KIA"] == dict(before_row[:2] for before_row in before)["KIA"] + 10
