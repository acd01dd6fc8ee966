"""Joins in which one key holds most rows, and the jobs built on them."""

import tempfile

from pyspark.sql import functions as F

from crashlens.operators.lookup import look_up
from crashlens.plans import storage
from tests.edge_tables import edge_table


def test_look_up_finds_frequent_rare_missing_and_null_keys(spark):
    keys = [1] * 500 + [2, 2, 3, 4] + [None] * 300 + [9] * 200
    rows = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "key long, n int")
    table = spark.createDataFrame([(1, "a"), (2, "b"), (3, None), (5, "e")], "key long, label string")
    expected = sorted((i, k, {1: "a", 2: "b"}.get(k)) for i, k in enumerate(keys))
    for parts in (2, 10, 1_000_000):
        found = look_up(rows, table, ["key"], parts)
        assert found.columns == ["key", "n", "label"]
        assert sorted((r.n, r.key, r.label) for r in found.collect()) == expected
    assert look_up(rows.limit(0), table, ["key"]).count() == 0
    assert look_up(rows, table.limit(0), ["key"]).where("label is null").count() == len(keys)


def test_validation_stores_each_row_once_by_status(spark):
    """Made-up rows: a damage without a crash id and one of an unknown crash."""
    damages = edge_table(spark, "damages").distinct()
    values = {c: F.lit(None).cast(t) for c, t in damages.dtypes}
    extra = [damages.limit(1).select(*[(F.lit(i).cast("long") if c == "CRASH_ID" else v).alias(c) for c, v in values.items()])
             for i in (None, 10**9)]
    damages = damages.unionByName(extra[0]).unionByName(extra[1])
    out = tempfile.mkdtemp(prefix="crashlens-valid-")
    counts = storage.validate_and_store(spark, {"units": edge_table(spark, "units").distinct(), "damages": damages}, out)
    got = {(r["table"], r["status"]): r["rows"] for r in counts.collect()}
    assert got["damages", "missing_key"] == 1
    assert got["damages", "orphan"] >= 1
    assert sum(n for (table, _), n in got.items() if table == "damages") == damages.count()
    bad = spark.read.parquet(f"{out}/quarantine").where("table = 'damages'")
    assert bad.count() == got["damages", "missing_key"] + got["damages", "orphan"]
    assert spark.read.parquet(f"{out}/checked/damages/status=valid").count() == got["damages", "valid"]
