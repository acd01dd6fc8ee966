"""Stored tables and streams hold every distinct row once."""

import pytest
from pyspark.sql import functions as F
from crashlens.session import new_run_dir
from crashlens.sources import fs
from crashlens.streaming import pipelines as P
from tests.edge_tables import edge_table

SCHEMA = "id long, a string, b string"
ROWS = [(1, "x", None), (1, None, "x"), (1, "x", None), (2, "x", "x"), (2, None, None), (2, None, None), (3, "", None)]


def _rows(df):
    return sorted(map(tuple, df.collect()), key=str)


STARTS = {
    "persons": [P.start_dedup_persons, P.start_crash_summary_upsert],
    "units": [P.start_daily_crash_counts],
}


@pytest.mark.parametrize("table, start", [(t, s) for t, starts in STARTS.items() for s in starts])
def test_state_holds_ids_on_disk(spark, table, start):
    """State that holds whole rows in memory fails once a table outgrows it."""
    run = new_run_dir(spark, "state_test")
    rows = edge_table(spark, table).withColumn("CRASH_TS", F.lit("2021-02-03 07:30:00").cast("timestamp_ntz"))
    rows.write.parquet(f"{run}/landing")
    started = start(spark, f"{run}/landing", f"{run}/out")
    query = started[0] if isinstance(started, list) else started
    query.awaitTermination()
    (dedup,) = [o for o in query.lastProgress["stateOperators"] if o["operatorName"] == "dedupe"]
    assert any(k.startswith("rocksdb") for k in dedup["customMetrics"])
    assert spark.conf.get(P.STATE_STORE, None) is None
