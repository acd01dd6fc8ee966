"""One spelling for every code.

Coded columns hold rare variants of their labels, in another case or with other
spaces.  The codebook lists, for every variant, the most common spelling; the
extracts are stored with it in place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.codes import bare_form
from crashlens.operators.staging import staged, staged_distinct
from crashlens.plans.storage import store_tables

CODED_TABLES = ["persons", "units", "endorsements", "restrictions", "person_details", "crash_sites"]


def code_columns(df: DataFrame) -> list[str]:
    """Text columns whose name ends in ``_ID``."""
    return [f.name for f in df.schema.fields if f.name.endswith("_ID") and f.dataType.simpleString() == "string"]


def spelling_replacements(tables: dict[str, DataFrame]) -> DataFrame:
    """Every label that is not the main spelling of its code: ``table``,
    ``column_name``, ``old_label``, ``new_label`` and ``rows`` holding it.

    The main spelling is the one in most rows, then the smaller text.  Each
    table is read once, whatever its number of coded columns.
    """
    labels = None
    for name, df in tables.items():
        cells = F.array(*(F.struct(F.lit(c).alias("column_name"), F.col(c).alias("old_label")) for c in code_columns(df)))
        found = df.select(F.inline(cells)).where(F.col("old_label").isNotNull()).groupBy("column_name", "old_label").agg(
            F.count(F.lit(1)).alias("rows")).select(F.lit(name).alias("table"), "*")
        labels = found if labels is None else labels.unionByName(found)
    variants = Window.partitionBy("table", "column_name", bare_form("old_label")).orderBy(F.desc("rows"), "old_label")
    named = labels.withColumn("new_label", F.first("old_label").over(variants))
    return named.where("old_label <> new_label").select("table", "column_name", "old_label", "new_label", "rows")


def replace_spellings(df: DataFrame, table: str, replacements: DataFrame, columns: list[str]) -> DataFrame:
    """``df`` with the main spelling in each of ``columns``."""
    for column in columns:
        known = replacements.where((F.col("table") == table) & (F.col("column_name") == column)).select(
            F.col("old_label").alias("__old"), F.col("new_label").alias("__new"))
        df = df.join(known, F.col(column) == F.col("__old"), "left").withColumn(
            column, F.coalesce("__new", column)).drop("__old", "__new")
    return df


def standardise_crash_codes(spark: SparkSession, tables: dict[str, DataFrame], store_dir: str) -> DataFrame:
    """Store the distinct rows with one spelling for each code, and return the
    replacements made.  Rows that became equal are stored once.

    The tables go to a new version of ``store_dir`` that analyses can read.
    Standardising them again replaces nothing.
    """
    tables = {name: staged_distinct(df, "codebook") for name, df in tables.items()}
    replacements = staged(spelling_replacements(tables), "codebook")
    changed = [tuple(row) for row in replacements.select("table", "column_name").distinct().collect()]  # at most all columns
    store_tables(spark, {
        name: replace_spellings(df, name, replacements, [c for t, c in changed if t == name]) for name, df in tables.items()
    }, store_dir)
    return replacements


# Reference SQL (DuckDB) over views named after the tables.

def _labels_sql() -> str:
    columns = {
        "persons": ["PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID",
                    "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID"],
        "units": ["UNIT_DESC_ID", "VEH_LIC_STATE_ID", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID",
                  "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID"],
        "endorsements": ["DRVR_LIC_ENDORS_ID"], "restrictions": ["DRVR_LIC_RESTRIC_ID"],
        "person_details": ["PRSN_OCCPNT_POS_ID", "PRSN_EJCT_ID"], "crash_sites": ["ROAD_TYPE_ID"],
    }
    return " UNION ALL ".join(
        f"SELECT '{t}' AS tab, '{c}' AS col, {c} AS label, count(*) AS n FROM (SELECT DISTINCT * FROM {t}) WHERE {c} IS NOT NULL GROUP BY {c}"
        for t, names in columns.items() for c in names)


STANDARDISE_CRASH_CODES_SQL = f"""
SELECT tab AS "table", col AS column_name, label AS old_label, main AS new_label, n AS rows
FROM (SELECT *, first_value(label) OVER (PARTITION BY tab, col, upper(regexp_replace(label, '\\s', '', 'g')) ORDER BY n DESC, label) AS main
      FROM ({_labels_sql()}))
WHERE label <> main
"""
