"""Jobs that store tables: typed extracts, month-partitioned units, the
crash summary, the current unit versions and validated/quarantined rows.

Stored tables are Parquet.  Each store either publishes a new version
atomically (:func:`crashlens.sources.sinks.publish`) or overwrites only
the partitions it recomputes (dynamic partition overwrite).  What a job
returns is read back from what it stored, so the answer and the stored
table cannot disagree and later steps do not recompute the input.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model
from crashlens.functions.codes import month_text
from crashlens.operators.repeats import write_distinct, write_new_rows
from crashlens.plans.quality import classify_rows, status_counts
from crashlens.sources import fs
from crashlens.sources.csv import read_csv_typed
from crashlens.sources.sinks import publish
from crashlens.sources.tables import CURRENT_POINTER, distinct_rows, read_table, stored_version

def current_version(spark: SparkSession, store_dir: str) -> str | None:
    """The folder of the stored tables' current version, if any."""
    return stored_version(spark, store_dir)


def store_tables(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str,
                 observations: dict | None = None) -> str:
    """Store each frame's distinct rows as a Parquet table in a new version
    folder of ``store_dir`` and switch the ``_CURRENT`` pointer to it once
    all are written, so readers see the previous set or the new set, never
    a mix.  Earlier versions stay in place.  With ``observations`` (name -> Observation) the
    rows read are counted during the same write pass.  Returns the new
    version folder."""
    version = f"v-{uuid.uuid4().hex}"
    for name, df in tables.items():
        if observations is not None and name in observations:
            df = df.observe(observations[name], F.count(F.lit(1)).alias("rows"))
        write_distinct(df, f"{store_dir}/{version}/{name}")
    fs.replace_text(spark, f"{store_dir}/{CURRENT_POINTER}", version)
    return f"{store_dir}/{version}"


def store_distinct_extracts(spark: SparkSession, tables_dir: str, store_dir: str,
                            names: list[str] | None = None) -> str:
    """De-duplicate raw Parquet extracts once into a store that every
    analysis can read without de-duplicating again."""
    names = names or list(model.SCHEMAS)
    return store_tables(spark, {n: read_table(spark, tables_dir, n) for n in names}, store_dir)


def load_crash_tables(spark: SparkSession, csv_paths: dict[str, str], store_dir: str) -> DataFrame:
    """Read CSV extracts by header name, drop repeated rows and store each as
    a Parquet table (see :func:`store_tables`).

    Every table is checked for its file and required columns before any
    data is read.  Each CSV file is parsed once: rows read are counted while
    the table is written, rows kept come from the written Parquet footers.
    Returns (table, rows_read, rows_kept).
    """
    from pyspark.sql import Observation

    typed = {name: read_csv_typed(spark, path, name) for name, path in csv_paths.items()}
    observed = {name: Observation(f"rows_read_{name}") for name in typed}
    version = store_tables(spark, typed, store_dir, observed)
    out = None
    for name in typed:
        rows_read = int(observed[name].get["rows"])
        one = spark.read.parquet(f"{version}/{name}").agg(
            F.lit(name).alias("table"), F.lit(rows_read).cast("bigint").alias("rows_read"),
            F.count(F.lit(1)).alias("rows_kept"))
        out = one if out is None else out.unionByName(one)
    return out


def store_units_by_month(units: DataFrame, store_dir: str) -> DataFrame:
    """Store distinct unit rows partitioned by crash month ('YYYY-MM', or
    '__none__' without a crash time).

    Only the months present in ``units`` are replaced (dynamic partition
    overwrite), so re-running for a few months leaves the others intact.
    Spark deals the months to writers by size: small ones share a task, and a
    busy month is split among as many as it needs.  Returns rows per stored
    month.
    """
    month = F.coalesce(month_text("CRASH_TS"), F.lit("__none__"))
    staged = distinct_rows(units).withColumn("crash_month", month)
    (staged.hint("rebalance", "crash_month")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("crash_month").parquet(store_dir))
    stored = units.sparkSession.read.parquet(store_dir)
    return stored.groupBy("crash_month").agg(F.count(F.lit(1)).alias("rows"))


def store_table(spark: SparkSession, df: DataFrame, target: str) -> DataFrame:
    """Publish ``df`` as a Parquet table at ``target`` and read it back."""
    publish(spark, lambda path: df.write.parquet(path), target)
    return spark.read.parquet(target)


def validate_and_store(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Split the distinct rows of each extract into valid and bad rows.

    They are stored once under ``distinct/<table>`` and classified from there.
    Each table is stored once under ``checked/<table>``, partitioned by
    status, so ``status=valid`` holds its valid rows.  Bad rows also go to one
    ``quarantine`` table with the table name, the reason and the row as JSON
    text.  Returns rows per table and status, zeros included, counted from
    what was stored.
    """
    keys = store_table(spark, tables["units"].select(*model.UNIT_KEY).distinct(), f"{out_dir}/unit_keys")
    checked, bad = {}, None
    for name, df in tables.items():
        target = f"{out_dir}/checked/{name}"
        write_distinct(df, f"{out_dir}/distinct/{name}")
        classified = classify_rows(name, spark.read.schema(df.schema).parquet(f"{out_dir}/distinct/{name}"), keys)
        publish(spark, lambda path: classified.write.partitionBy("status").parquet(path), target)
        checked[name] = spark.read.schema(classified.schema).parquet(target)
        rows = checked[name].where(F.col("status") != "valid").select(
            F.lit(name).alias("table"), F.col("status").alias("reason"),
            F.to_json(F.struct(*df.columns)).alias("record"))
        bad = rows if bad is None else bad.unionByName(rows)
    store_table(spark, bad, f"{out_dir}/quarantine")
    return status_counts(checked)


def merge_increment(spark: SparkSession, stored_dir: str, increments: dict[str, DataFrame]) -> DataFrame:
    """Append to each stored table the increment rows it does not hold yet.

    New rows are the distinct increment rows minus the stored rows (NULLs
    compare equal), so merging the same increment again adds nothing, and
    merging it after a stop adds what is still missing.
    Returns (table, rows_before, rows_added, rows_after).
    """
    counts = []
    for name, increment in increments.items():
        path = f"{stored_dir}/{name}"
        stored = spark.read.parquet(path)
        before = stored.count()
        write_new_rows(stored, increment, path)
        after = spark.read.parquet(path).count()
        counts.append((name, before, after - before, after))
    return spark.createDataFrame(counts, "table string, rows_before long, rows_added long, rows_after long")


# Reference SQL (DuckDB) over views named after the tables.

UNITS_BY_CRASH_MONTH_STORE_SQL = """
SELECT coalesce(strftime(CRASH_TS, '%Y-%m'), '__none__') AS crash_month, CAST(count(*) AS BIGINT) AS rows
FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""
