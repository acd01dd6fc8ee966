"""Taking in deliveries of extracts and keeping the ten standard answers current.

A delivery store holds, for every delivery, the rows that it added
(``deliveries/<id>/<table>``) and the report over everything delivered so far
(``reports/<id>/Analysis_1`` and so on).  ``_CURRENT`` names the deliveries and
the report that count.  It is replaced last, so readers find the previous ten
answers until the new ten are complete, and a stopped run changes nothing.
"""

from __future__ import annotations

import json
import uuid
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.repeats import write_distinct, write_new_rows
from crashlens.plans import report
from crashlens.sources import fs
from crashlens.sources.csv import read_csv_typed
from crashlens.sources.tables import CURRENT_POINTER, distinct_rows


def current_state(spark: SparkSession, store_dir: str) -> dict:
    """The deliveries taken in so far and the current report."""
    text = fs.read_text(spark, f"{store_dir}/{CURRENT_POINTER}")
    return json.loads(text) if text else {"deliveries": [], "report": None}


def delivered_table(spark: SparkSession, store_dir: str, deliveries: list[str], name: str) -> DataFrame:
    """A table as all the deliveries together give it, each row once."""
    return spark.read.parquet(*(f"{store_dir}/deliveries/{d}/{name}" for d in deliveries))


def compare_answers(old: DataFrame, new: DataFrame) -> DataFrame:
    """The answers of two reports side by side, NULL labels being equal:
    'added', 'removed', 'changed' or 'same'."""
    old = old.select("analysis", "label", F.col("value").alias("old_value"), F.lit(True).alias("in_old"))
    new = new.select(F.col("analysis").alias("new_analysis"), F.col("label").alias("new_label"),
                     F.col("value").alias("new_value"), F.lit(True).alias("in_new"))
    both = old.join(new, (F.col("analysis") == F.col("new_analysis")) & F.col("label").eqNullSafe(F.col("new_label")), "full")
    change = (F.when(F.col("in_old").isNull(), "added").when(F.col("in_new").isNull(), "removed")
              .when(F.col("old_value").eqNullSafe(F.col("new_value")), "same").otherwise("changed"))
    return both.select(F.coalesce("analysis", "new_analysis").alias("analysis"), F.coalesce("label", "new_label").alias("label"),
                       "old_value", "new_value", change.alias("change"))


def take_delivery(spark: SparkSession, csv_paths: dict[str, str], store_dir: str) -> DataFrame:
    """Add a delivery of the four CSV extracts to the store, answer the ten
    analyses again and return what changed.

    Only rows that the store lacks are written.  All deliveries must hold the
    same columns.  Taking in a delivery again leaves every answer the same; the
    first delivery adds them all.
    """
    before = current_state(spark, store_dir)
    delivery = uuid.uuid4().hex
    for name, needed in model.REPORT_COLUMNS.items():
        rows = read_csv_typed(spark, csv_paths[name], name, needed)
        if before["deliveries"]:
            stored = delivered_table(spark, store_dir, before["deliveries"], name)
            if set(stored.columns) != set(rows.columns):
                raise ValueError(f"table {name}: {csv_paths[name]} has other columns than earlier deliveries: {', '.join(rows.columns)}")
            write_new_rows(stored, rows, f"{store_dir}/deliveries/{delivery}/{name}")
        else:
            write_distinct(rows, f"{store_dir}/deliveries/{delivery}/{name}")
    after = {"deliveries": [*before["deliveries"], delivery], "report": delivery}
    tables = {name: delivered_table(spark, store_dir, after["deliveries"], name) for name in model.REPORT_TABLES}
    report.write_answers(spark, tables, f"{store_dir}/reports/{delivery}")
    fs.replace_text(spark, f"{store_dir}/{CURRENT_POINTER}", json.dumps(after))

    new = report.read_back(spark, f"{store_dir}/reports/{delivery}")
    if before["report"]:
        old = report.read_back(spark, f"{store_dir}/reports/{before['report']}")
    else:
        old = new.limit(0)
    return compare_answers(old, new)


def load_delivered_charges(spark: SparkSession, path: str | Path, separator: str = ",", quote: str = '"', null_marker: str = "",
                           encoding: str = "UTF-8", multi_line: bool = False) -> DataFrame:
    """The distinct charge records of text files in a sender's own format.

    ``path`` names one file or folder, or is a pattern such as ``charges_*.txt``;
    every file has a header.  Quotes inside quoted text are doubled.  Quoted text
    comes back exactly as written, and empty quoted text stays empty; a field
    without text or quotes, or with just ``null_marker``, is NULL.  Set
    ``multi_line`` where records span lines; each file is then read by one task.
    """
    return distinct_rows(read_csv_typed(
        spark, path, "charges", sep=separator, quote=quote, escape=quote, nullValue=null_marker, emptyValue="",
        encoding=encoding, multiLine=multi_line))


# Reference SQL (DuckDB) over views named after the tables.

LOAD_DELIVERED_CHARGES_SQL = """
SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, replace(CHARGE, '; ', chr(10)) AS CHARGE, CITATION_NBR, RPT_TS FROM charges
"""
