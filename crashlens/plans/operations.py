"""The table operations the analyses are built from, each as a query of its
own over the crash extracts.

Every function takes ``(spark, tables_dir)`` and applies one operation the
way the analyses use it: equality and list filters, NULL and blank tests,
text comparison, substring search, compound predicates, renaming, derived
sums, composite-key and crash-level joins, top-N value lists, counts,
sums, distinct counts, thresholds, ranked slices, per-group leaders, top-k
and arg-max.  Inputs are de-duplicated first, as everywhere.  Joins that
would pair every row of a large crash with every other are returned as pair
counts, never as the pairs themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model
from crashlens.functions.codes import is_blank
from crashlens.operators.ranking import arg_max as _arg_max
from crashlens.operators.ranking import keep_top_values, rank_slice as _rank_slice, top_k as _top_k
from crashlens.operators.ranking import top_per_group as _top_per_group
from crashlens.plans.standard import count_per_key, harm_per_make, licensed_driver
from crashlens.sources.tables import load_tables

K = model.UNIT_KEY
K3 = K + ["PRSN_NBR"]


def _one(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return load_tables(spark, tables_dir, [name])[name]


# Scans and sinks.

def dedup_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The unit extract with rows equal in every column kept once."""
    return _one(spark, tables_dir, "units")


def load_tables_typed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each extract read with its declared column types and de-duplicated:
    (table, columns, rows)."""
    loaded = load_tables(spark, tables_dir, list(model.SCHEMAS))
    out = None
    for name, df in loaded.items():
        one = df.agg(F.lit(name).alias("table"), F.lit(len(df.columns)).alias("columns"),
                     F.count(F.lit(1)).alias("rows"))
        out = one if out is None else out.unionByName(one)
    return out


def _deaths_by_make(spark: SparkSession, tables_dir: str) -> DataFrame:
    from crashlens.plans.breakdowns import deaths_by_make

    return deaths_by_make(_one(spark, tables_dir, "units"))


def csv_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths by make stored as a one-file CSV folder with a header, read
    back as text columns."""
    from crashlens.session import new_run_dir
    from crashlens.sources.sinks import publish, write_table_answer

    target = f"{new_run_dir(spark, 'csv_sink')}/deaths_by_make"
    answer = _deaths_by_make(spark, tables_dir)
    publish(spark, lambda path: write_table_answer(answer, path, "csv"), target)
    return spark.read.option("header", True).option("inferSchema", False).csv(target)


def json_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deaths by make stored as a one-file JSON Lines folder; one JSON text
    per row (NULL fields left out)."""
    from crashlens.session import new_run_dir
    from crashlens.sources.sinks import publish, write_table_answer

    target = f"{new_run_dir(spark, 'json_sink')}/deaths_by_make"
    answer = _deaths_by_make(spark, tables_dir)
    publish(spark, lambda path: write_table_answer(answer, path, "json"), target)
    return spark.read.text(target).withColumnRenamed("value", "record")


def scalar_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The two-wheeler count stored as a one-line text output, read back."""
    from crashlens.plans.standard import two_wheeler_count
    from crashlens.session import new_run_dir
    from crashlens.sources.sinks import publish, write_value_answer

    target = f"{new_run_dir(spark, 'scalar_sink')}/two_wheeler_count"
    answer = two_wheeler_count(_one(spark, tables_dir, "units"))
    publish(spark, lambda path: write_value_answer(answer, path), target)
    return spark.read.text(target)


# Filters and projections.

def filter_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons recorded as male with DEATH_CNT equal to 1."""
    p = _one(spark, tables_dir, "persons")
    return p.where((F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1)).select(*K3)


def filter_not_equals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Persons whose gender is recorded and is not 'FEMALE' (NULL drops)."""
    p = _one(spark, tables_dir, "persons")
    return p.where(F.col("PRSN_GNDR_ID") != "FEMALE").select(*K3, "PRSN_GNDR_ID")


def filter_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows whose body style is a two-wheeler."""
    u = _one(spark, tables_dir, "units")
    return u.where(F.col("VEH_BODY_STYL_ID").isin(model.TWO_WHEELERS)).select(*K, "VEH_BODY_STYL_ID")


def filter_not_in_list(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows whose body style is outside the excluded codes (NULL drops)."""
    u = _one(spark, tables_dir, "units")
    return u.where(~F.col("VEH_BODY_STYL_ID").isin(model.EXCLUDED_STYLES)).select(*K, "VEH_BODY_STYL_ID")


def filter_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows with both injury and death counts recorded."""
    u = _one(spark, tables_dir, "units")
    return (u.where(F.col("TOT_INJRY_CNT").isNotNull() & F.col("DEATH_CNT").isNotNull())
            .select(*K, "TOT_INJRY_CNT", "DEATH_CNT"))


def filter_null_or_empty(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage entries whose property is NULL or the empty string."""
    d = _one(spark, tables_dir, "damages")
    return d.where(is_blank("DAMAGED_PROPERTY"))


def filter_text_above(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows whose first damage scale sorts above 'DAMAGED 4' as text."""
    u = _one(spark, tables_dir, "units")
    return u.where(F.col("VEH_DMAG_SCL_1_ID") > F.lit(model.DAMAGE_TEXT_BOUND)).select(*K, "VEH_DMAG_SCL_1_ID")


def filter_contains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Charges whose text contains 'SPEEDING' (case-sensitive)."""
    c = _one(spark, tables_dir, "charges")
    return c.where(F.col("CHARGE").contains("SPEEDING")).select(*K3, "CHARGE")


def filter_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes whose harm ranking position lies between 3 and 5 inclusive."""
    ranked = _rank_slice(harm_per_make(_one(spark, tables_dir, "units")), "TOTAL_HARM", "VEH_MAKE_ID", 1, 5,
                         position="position")
    return ranked.where(F.col("position").between(3, 5))


def filter_compound(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insured units damaged above 'DAMAGED 4' on either scale: an OR inside
    an AND, under three-valued logic."""
    u = _one(spark, tables_dir, "units")
    bound = F.lit(model.DAMAGE_TEXT_BOUND)
    cond = (((F.col("VEH_DMAG_SCL_1_ID") > bound) | (F.col("VEH_DMAG_SCL_2_ID") > bound))
            & F.col("FIN_RESP_TYPE_ID").isin(model.INSURED))
    return u.where(cond).select(*K, "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "FIN_RESP_TYPE_ID")


def project_rename(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit keys with the body style and make under new names."""
    u = _one(spark, tables_dir, "units")
    return u.select(*K, F.col("VEH_BODY_STYL_ID").alias("Body_Style"), F.col("VEH_MAKE_ID").alias("Make"))


def derive_sum_column(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injuries plus deaths of each unit row with both recorded."""
    u = _one(spark, tables_dir, "units")
    kept = u.where(F.col("TOT_INJRY_CNT").isNotNull() & F.col("DEATH_CNT").isNotNull())
    return kept.select(*K, (F.col("TOT_INJRY_CNT") + F.col("DEATH_CNT")).alias("TOTAL_INJRY_DEATH_CNT"))


# Joins.

def join_composite_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Driver rows paired with the unit rows of the same (CRASH_ID, UNIT_NBR)."""
    t = load_tables(spark, tables_dir, ["persons", "units"])
    drivers = t["persons"].where(F.col("PRSN_TYPE_ID").isin(model.DRIVERS)).select(*K3, "DRVR_LIC_STATE_ID")
    return drivers.join(t["units"].select(*K, "VEH_MAKE_ID", "VEH_BODY_STYL_ID"), on=K, how="inner")


def join_single_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Damage entries x unit rows of each crash, as a pair count per crash
    (one crash can hold a large share of both tables, so pairs are counted
    from per-crash counts, not listed)."""
    t = load_tables(spark, tables_dir, ["damages", "units"])
    d = count_per_key(t["damages"], ["CRASH_ID"], "nd")
    u = count_per_key(t["units"], ["CRASH_ID"], "nu")
    return d.join(u, on="CRASH_ID", how="inner").select("CRASH_ID", (F.col("nd") * F.col("nu")).alias("pairs"))


def join_multiway(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of units x speeding charges x persons x licensed drivers joined
    on the unit key, as a count per unit key (the product of per-key counts)."""
    t = load_tables(spark, tables_dir, ["units", "charges", "persons"])
    u = count_per_key(t["units"], K, "nu")
    s = count_per_key(t["charges"], K, "ns", F.col("CHARGE").contains("SPEEDING"))
    p = t["persons"].groupBy(*K).agg(F.count(F.lit(1)).alias("np"),
                                     F.count(F.when(licensed_driver(), 1)).alias("nd"))
    joined = u.join(s, on=K, how="inner").join(p.where(F.col("nd") > 0), on=K, how="inner")
    return joined.select(*K, (F.col("nu") * F.col("ns") * F.col("np") * F.col("nd")).alias("joined_rows"))


def keep_top_n_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows whose colour is among the ten most frequent (NULL may take a
    place but matches nothing)."""
    u = _one(spark, tables_dir, "units")
    return keep_top_values(u.select(*K, "VEH_COLOR_ID"), "VEH_COLOR_ID", 10, ranked_by=u)


# Aggregations.

def count_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct unit rows."""
    return _one(spark, tables_dir, "units").agg(F.count(F.lit(1)).alias("unit_rows"))


def group_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Unit rows per colour, the NULL colour included."""
    return _one(spark, tables_dir, "units").groupBy("VEH_COLOR_ID").agg(F.count(F.lit(1)).alias("unit_rows"))


def group_count_non_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Recorded ZIP codes per licence state (non-NULL values only)."""
    return _one(spark, tables_dir, "persons").groupBy("DRVR_LIC_STATE_ID").agg(
        F.count("DRVR_ZIP").alias("zips"))


def group_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Injuries summed per make."""
    return _one(spark, tables_dir, "units").groupBy("VEH_MAKE_ID").agg(
        F.sum("TOT_INJRY_CNT").alias("injuries"))


def group_count_distinct(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes per licence state."""
    return _one(spark, tables_dir, "persons").groupBy("DRVR_LIC_STATE_ID").agg(
        F.count_distinct("CRASH_ID").alias("crashes"))


def group_count_distinct_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct (CRASH_ID, UNIT_NBR) per make; a pair with a NULL is skipped."""
    return _one(spark, tables_dir, "units").groupBy("VEH_MAKE_ID").agg(
        F.count_distinct(*K).alias("units"))


def group_having(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Crashes with more than two males killed, with their count."""
    p = _one(spark, tables_dir, "persons")
    per = count_per_key(p, ["CRASH_ID"], "male_deaths", (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1))
    return per.where(F.col("male_deaths") > 2)


def count_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct crashes with damage entries."""
    d = _one(spark, tables_dir, "damages")
    return d.select("CRASH_ID").where(F.col("CRASH_ID").isNotNull()).distinct().agg(
        F.count(F.lit(1)).alias("crashes"))


# Rankings.

def rank_slice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Makes at harm positions 3 to 5, with their positions."""
    return _rank_slice(harm_per_make(_one(spark, tables_dir, "units")), "TOTAL_HARM", "VEH_MAKE_ID", 3, 5,
                       position="position")


def top_per_group(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each body style, the make with the most unit rows."""
    u = _one(spark, tables_dir, "units")
    counts = u.groupBy("VEH_BODY_STYL_ID", "VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("unit_rows"))
    return _top_per_group(counts, "VEH_BODY_STYL_ID", "unit_rows", "VEH_MAKE_ID")


def top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five makes with the most unit rows."""
    u = _one(spark, tables_dir, "units")
    return _top_k(u.groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("unit_rows")), "unit_rows", "VEH_MAKE_ID", 5)


def arg_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licence state with the most person rows."""
    p = _one(spark, tables_dir, "persons")
    return _arg_max(p.groupBy("DRVR_LIC_STATE_ID").agg(F.count(F.lit(1)).alias("n")), "DRVR_LIC_STATE_ID", "n")


# Reference SQL (DuckDB) over views named after the tables.

_P = "(SELECT DISTINCT * FROM persons)"
_U = "(SELECT DISTINCT * FROM units)"
_C = "(SELECT DISTINCT * FROM charges)"
_D = "(SELECT DISTINCT * FROM damages)"
_DRIVERS = "('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')"
_LICENSES = "('COMMERCIAL DRIVER LICENSE', 'DRIVER LICENSE', 'OCCUPATIONAL')"
_INSURED = "('CERTIFICATE OF SELF-INSURANCE', 'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')"
_HARM = f"""(SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_HARM FROM {_U}
  WHERE TOT_INJRY_CNT IS NOT NULL AND DEATH_CNT IS NOT NULL GROUP BY 1)"""
_RANKED = f"""(SELECT *, CAST(row_number() OVER (ORDER BY TOTAL_HARM DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER)
  AS position FROM {_HARM})"""

DEDUP_ROWS_SQL = "SELECT DISTINCT * FROM units"
LOAD_TABLES_TYPED_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS \"table\", {len(s.fieldNames())} AS columns, "
    f"CAST((SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS BIGINT) AS rows"
    for t, s in model.SCHEMAS.items())
# The CSV writer trims surrounding spaces of text fields.
CSV_SINK_SQL = f"""
SELECT VEH_MAKE_ID, CAST(count(*) AS VARCHAR) AS unit_rows,
       CAST(coalesce(sum(DEATH_CNT), 0) AS VARCHAR) AS deaths,
       CAST(count(*) FILTER (WHERE DEATH_CNT >= 1) AS VARCHAR) AS fatal_rows
FROM {_U} GROUP BY VEH_MAKE_ID
"""
SCALAR_SINK_SQL = (f"SELECT CAST(count(*) AS VARCHAR) AS value FROM {_U} "
                   "WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')")
FILTER_EQUALS_SQL = f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR FROM {_P} WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1"
FILTER_NOT_EQUALS_SQL = f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, PRSN_GNDR_ID FROM {_P} WHERE PRSN_GNDR_ID <> 'FEMALE'"
FILTER_IN_LIST_SQL = (f"SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM {_U} "
                      "WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')")
FILTER_NOT_IN_LIST_SQL = (f"SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID FROM {_U} WHERE VEH_BODY_STYL_ID NOT IN "
                          "('UNKNOWN', 'NOT REPORTED', 'NA', 'OTHER (EXPLAIN IN NARRATIVE)')")
FILTER_NOT_NULL_SQL = (f"SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT, DEATH_CNT FROM {_U} "
                       "WHERE TOT_INJRY_CNT IS NOT NULL AND DEATH_CNT IS NOT NULL")
FILTER_NULL_OR_EMPTY_SQL = f"SELECT * FROM {_D} WHERE DAMAGED_PROPERTY IS NULL OR DAMAGED_PROPERTY = ''"
FILTER_TEXT_ABOVE_SQL = f"SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID FROM {_U} WHERE VEH_DMAG_SCL_1_ID > 'DAMAGED 4'"
FILTER_CONTAINS_SQL = f"SELECT CRASH_ID, UNIT_NBR, PRSN_NBR, CHARGE FROM {_C} WHERE contains(CHARGE, 'SPEEDING')"
FILTER_RANGE_SQL = f"SELECT VEH_MAKE_ID, TOTAL_HARM, position FROM {_RANKED} WHERE position BETWEEN 3 AND 5"
FILTER_COMPOUND_SQL = (f"SELECT CRASH_ID, UNIT_NBR, VEH_DMAG_SCL_1_ID, VEH_DMAG_SCL_2_ID, FIN_RESP_TYPE_ID FROM {_U} "
                       f"WHERE (VEH_DMAG_SCL_1_ID > 'DAMAGED 4' OR VEH_DMAG_SCL_2_ID > 'DAMAGED 4') "
                       f"AND FIN_RESP_TYPE_ID IN {_INSURED}")
PROJECT_RENAME_SQL = f"SELECT CRASH_ID, UNIT_NBR, VEH_BODY_STYL_ID AS Body_Style, VEH_MAKE_ID AS Make FROM {_U}"
DERIVE_SUM_COLUMN_SQL = (f"SELECT CRASH_ID, UNIT_NBR, TOT_INJRY_CNT + DEATH_CNT AS TOTAL_INJRY_DEATH_CNT FROM {_U} "
                         "WHERE TOT_INJRY_CNT IS NOT NULL AND DEATH_CNT IS NOT NULL")
JOIN_COMPOSITE_KEY_SQL = f"""
SELECT p.CRASH_ID, p.UNIT_NBR, p.PRSN_NBR, p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID, u.VEH_BODY_STYL_ID
FROM {_P} p JOIN {_U} u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
WHERE p.PRSN_TYPE_ID IN {_DRIVERS}
"""
JOIN_SINGLE_KEY_SQL = f"""
SELECT d.CRASH_ID, CAST(count(*) AS BIGINT) AS pairs FROM {_D} d JOIN {_U} u ON d.CRASH_ID = u.CRASH_ID
GROUP BY d.CRASH_ID
"""
JOIN_MULTIWAY_SQL = f"""
SELECT u.CRASH_ID, u.UNIT_NBR, CAST(count(*) AS BIGINT) AS joined_rows
FROM {_U} u
JOIN {_C} c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'SPEEDING')
JOIN {_P} p ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
JOIN {_P} d ON d.CRASH_ID = u.CRASH_ID AND d.UNIT_NBR = u.UNIT_NBR
  AND d.PRSN_TYPE_ID IN {_DRIVERS} AND d.DRVR_LIC_TYPE_ID IN {_LICENSES}
GROUP BY 1, 2
"""
KEEP_TOP_N_VALUES_SQL = f"""
SELECT CRASH_ID, UNIT_NBR, VEH_COLOR_ID FROM {_U}
WHERE VEH_COLOR_ID IN (SELECT VEH_COLOR_ID FROM {_U} GROUP BY 1 ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 10)
"""
COUNT_ROWS_SQL = f"SELECT CAST(count(*) AS BIGINT) AS unit_rows FROM {_U}"
GROUP_COUNT_SQL = f"SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS unit_rows FROM {_U} GROUP BY 1"
GROUP_COUNT_NON_NULL_SQL = f"SELECT DRVR_LIC_STATE_ID, CAST(count(DRVR_ZIP) AS BIGINT) AS zips FROM {_P} GROUP BY 1"
GROUP_SUM_SQL = f"SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT) AS BIGINT) AS injuries FROM {_U} GROUP BY 1"
GROUP_COUNT_DISTINCT_SQL = (f"SELECT DRVR_LIC_STATE_ID, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes "
                            f"FROM {_P} GROUP BY 1")
GROUP_COUNT_DISTINCT_PAIRS_SQL = (f"SELECT VEH_MAKE_ID, CAST(count(DISTINCT CASE WHEN CRASH_ID IS NOT NULL AND "
                                  f"UNIT_NBR IS NOT NULL THEN (CRASH_ID, UNIT_NBR) END) AS BIGINT) AS units "
                                  f"FROM {_U} GROUP BY 1")
GROUP_HAVING_SQL = (f"SELECT CRASH_ID, CAST(count(*) AS BIGINT) AS male_deaths FROM {_P} "
                    "WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1 GROUP BY 1 HAVING count(*) > 2")
COUNT_DISTINCT_KEYS_SQL = f"SELECT CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes FROM {_D}"
RANK_SLICE_SQL = f"SELECT VEH_MAKE_ID, TOTAL_HARM, position FROM {_RANKED} WHERE position BETWEEN 3 AND 5"
TOP_PER_GROUP_SQL = f"""
SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, unit_rows FROM (
  SELECT VEH_BODY_STYL_ID, VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS unit_rows FROM {_U} GROUP BY 1, 2)
QUALIFY row_number() OVER (PARTITION BY VEH_BODY_STYL_ID ORDER BY unit_rows DESC, VEH_MAKE_ID ASC NULLS LAST) = 1
"""
TOP_K_SQL = (f"SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS unit_rows FROM {_U} GROUP BY 1 "
             "ORDER BY 2 DESC, 1 ASC NULLS LAST LIMIT 5")
ARG_MAX_SQL = f"SELECT DRVR_LIC_STATE_ID FROM {_P} GROUP BY 1 ORDER BY count(*) DESC, 1 ASC NULLS LAST LIMIT 1"
