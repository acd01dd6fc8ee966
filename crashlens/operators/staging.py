"""Intermediate tables in the folder that all executors share."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashlens.operators.repeats import write_distinct
from crashlens.session import new_run_dir


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet below ``spark.checkpoint.dir`` and read back.

    Later steps start from the files, so a lost executor costs no more than
    the tasks it was running, and a join against the table sees a plain scan
    whose skewed partitions Spark can split.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def staged_distinct(df: DataFrame, label: str) -> DataFrame:
    """The distinct rows of ``df``, written and read back likewise."""
    path = new_run_dir(df.sparkSession, label)
    write_distinct(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
