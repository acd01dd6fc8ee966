"""Idempotent micro-batch tables.

A streaming job writes each micro-batch's output into its own partition
``batch_id=<n>`` of a Parquet table, replacing that partition if the batch
is replayed after a failure.  Together with the query's checkpoint (source
offsets and operator state) this gives exactly-once results without a
transactional table format:

- an *upsert* table holds, per batch, the new values of the keys that
  changed; the current table is the latest version of every key;
- an *alert* table holds, per batch, the keys that crossed a threshold in it,
  so every key is emitted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.sources import fs


def batch_path(table: str, batch_id: int) -> str:
    return f"{table}/batch_id={batch_id}"


def write_batch(df: DataFrame, table: str, batch_id: int, partition_by: list[str] | None = None) -> None:
    """Store one micro-batch's rows (replaces an earlier attempt), optionally
    partitioned further inside the batch so readers can prune."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(batch_path(table, batch_id))


def earlier(spark: SparkSession, table: str, batch_id: int) -> DataFrame | None:
    """Rows written by batches before ``batch_id`` (None before the first)."""
    if not fs.exists(spark, table) or not any(n.startswith("batch_id=") for n in fs.list_names(spark, table)):
        return None
    return spark.read.parquet(table).where(F.col("batch_id") < batch_id)


SNAPSHOT_POINTER = "_CURRENT"


def _snapshot(spark: SparkSession, table: str) -> tuple[str, int] | None:
    """(path, last batch folded in) of the table's current snapshot, if any."""
    name = fs.read_text(spark, f"{table}_snapshots/{SNAPSHOT_POINTER}")
    if not name:
        return None
    name = name.strip()
    return f"{table}_snapshots/{name}", int(name.split("-", 1)[1])


def current(spark: SparkSession, table: str, keys: list[str], columns: list[str]) -> DataFrame:
    """The latest stored version of every key of an upsert table.

    When the table has been compacted, the snapshot stands for every batch
    up to the one it folds in, and only later batches are read.
    """
    df = spark.read.parquet(table).select("batch_id", *keys, *columns)
    snap = _snapshot(spark, table)
    if snap is not None:
        path, through = snap
        base = spark.read.parquet(path).select(F.lit(through).alias("batch_id"), *keys, *columns)
        df = base.unionByName(df.where(F.col("batch_id") > through))
    if not keys:
        latest = df.agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("__v"))
    else:
        latest = df.groupBy(*keys).agg(F.max_by(F.struct(*columns), F.col("batch_id")).alias("__v"))
    return latest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in columns])


def compact(spark: SparkSession, table: str, keys: list[str], columns: list[str]) -> str | None:
    """Fold every stored batch into a snapshot of the current view.

    The snapshot is written as a new folder and the table's snapshot pointer
    is switched to it afterwards, so readers never see a partial snapshot.
    Batch partitions are left in place (they are the table's history).
    Returns the snapshot folder, or None when there is nothing to fold.
    """
    if not fs.exists(spark, table):
        return None
    last = spark.read.parquet(table).agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    snap = _snapshot(spark, table)
    if snap is not None and snap[1] >= last:
        return snap[0]
    view = current(spark, table, keys, columns)
    name = f"through-{last}"
    path = f"{table}_snapshots/{name}"
    view.write.mode("overwrite").parquet(path)
    fs.replace_text(spark, f"{table}_snapshots/{SNAPSHOT_POINTER}", name)
    return path


def stored(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.parquet(table).drop("batch_id")
