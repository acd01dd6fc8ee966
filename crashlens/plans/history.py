"""Record history: re-filed units, the current version of each unit, and
merging a newer extract into stored tables.

All of these group by the unit key, which spreads evenly: even the largest
crash has a distinct UNIT_NBR per unit, so no key is hot.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.repeats import write_distinct, write_new_rows
from crashlens.sources import fs
from crashlens.sources.tables import CURRENT_POINTER

K = model.UNIT_KEY

LATEST_COLUMNS = [
    "CRASH_ID", "UNIT_NBR", "RPT_TS", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID", "VEH_MAKE_ID",
    "VEH_BODY_STYL_ID", "TOT_INJRY_CNT", "DEATH_CNT",
]


def _keyed(units: DataFrame) -> DataFrame:
    return units.where(F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull())


def unit_record_changes(units: DataFrame) -> DataFrame:
    """Unit keys with two or more distinct rows: how many versions, when they
    were filed and how many columns (other than RPT_TS) changed.

    A column changed when its values are not all equal among the key's
    rows, NULL equal to NULL.  That is decided with min, max and counts,
    which are plain (not distinct) aggregates.
    """
    compared = [c for c in units.columns if c not in K and c != "RPT_TS"]
    changed = []
    for c in compared:
        v = F.col(c)
        differs = (F.min(v) != F.max(v)) | ((F.count(v) > 0) & (F.count(v) < F.count(F.lit(1))))
        changed.append(F.coalesce(differs, F.lit(False)).cast("int"))
    total = changed[0]
    for x in changed[1:]:
        total = total + x
    agg = _keyed(units).groupBy(*K).agg(
        F.count(F.lit(1)).alias("versions"),
        F.min("RPT_TS").alias("first_rpt_ts"),
        F.max("RPT_TS").alias("last_rpt_ts"),
        total.cast("int").alias("changed_columns"))
    return agg.where(F.col("versions") >= 2)


def _latest(rows: DataFrame) -> DataFrame:
    """Of the rows of each unit key, the most recently filed one, with the
    sum of their ``versions``."""
    first = ["RPT_TS", "VEH_COLOR_ID", "VEH_DMAG_SCL_1_ID"]
    rest = [c for c in rows.columns if c not in [*K, *first, "versions"]]
    agg = rows.groupBy(*K).agg(
        F.max(F.struct(*first, *rest)).alias("__latest"),
        F.sum("versions").alias("versions"))
    return agg.select(*K, "__latest.*", "versions")


def latest_unit_records(units: DataFrame) -> DataFrame:
    """The most recently filed row of each unit key, with the number of
    distinct rows (versions) of the key.

    The latest row is the maximum of a struct ordered by (RPT_TS,
    VEH_COLOR_ID, VEH_DMAG_SCL_1_ID, ...); struct ordering puts NULL below
    any value, so a NULL RPT_TS is the oldest.
    """
    return _latest(_keyed(units).withColumn("versions", F.lit(1))).select(*LATEST_COLUMNS, "versions")


# Reference SQL (DuckDB) over views named after the tables.

UNIT_RECORD_CHANGES_SQL = """
WITH u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT CRASH_ID, UNIT_NBR, CAST(count(*) AS BIGINT) AS versions,
       min(RPT_TS) AS first_rpt_ts, max(RPT_TS) AS last_rpt_ts,
       CAST(""" + " + ".join(
    f"(CASE WHEN count(DISTINCT {c}) + max(CASE WHEN {c} IS NULL THEN 1 ELSE 0 END) > 1 THEN 1 ELSE 0 END)"
    for c in model.UNITS.fieldNames() if c not in ("CRASH_ID", "UNIT_NBR", "RPT_TS")
) + """ AS INTEGER) AS changed_columns
FROM u GROUP BY 1, 2 HAVING count(*) >= 2
"""

LATEST_UNIT_RECORDS_SQL = """
WITH u AS (SELECT DISTINCT * FROM units WHERE CRASH_ID IS NOT NULL AND UNIT_NBR IS NOT NULL)
SELECT CRASH_ID, UNIT_NBR, RPT_TS, VEH_COLOR_ID, VEH_DMAG_SCL_1_ID,
       count(*) OVER (PARTITION BY CRASH_ID, UNIT_NBR) AS versions
FROM u
QUALIFY row_number() OVER (PARTITION BY CRASH_ID, UNIT_NBR
  ORDER BY RPT_TS DESC NULLS LAST, VEH_COLOR_ID DESC NULLS LAST, VEH_DMAG_SCL_1_ID DESC NULLS LAST) = 1
"""


def upsert_unit_versions(units: DataFrame, store_dir: str) -> DataFrame:
    """Upsert unit records into a stored current-version table.

    Each upsert adds one folder to ``history``, with the distinct unit rows
    not seen before, and merges them with the previous ``current`` table (one
    row per unit key and its number of versions) into a new one.  The history
    is scanned for repeated rows, but not shuffled or aggregated again.

    The ``_CURRENT`` file names the upserts that count, one a line, and is
    replaced last: a stopped upsert changes nothing, and neither does
    upserting the same rows again.  Returns the stored current table.
    """
    spark = units.sparkSession
    pointer = f"{store_dir}/{CURRENT_POINTER}"
    done = (fs.read_text(spark, pointer) or "").split()
    history, current = f"{store_dir}/history", f"{store_dir}/current"
    incoming = _keyed(units)
    name = f"upsert-{uuid.uuid4().hex}"
    if done:
        write_new_rows(spark.read.parquet(*[f"{history}/{n}" for n in done]), incoming, f"{history}/{name}")
    else:
        write_distinct(incoming, f"{history}/{name}")
    fresh = spark.read.parquet(f"{history}/{name}")
    if not done or not fresh.isEmpty():
        rows = fresh.withColumn("versions", F.lit(1).cast("bigint"))
        if done:
            rows = rows.unionByName(spark.read.parquet(f"{current}/{done[-1]}"))
        _latest(rows).write.parquet(f"{current}/{name}")
        done.append(name)
        fs.replace_text(spark, pointer, "\n".join(done))
    return spark.read.parquet(f"{current}/{done[-1]}").select(*LATEST_COLUMNS, "versions")
