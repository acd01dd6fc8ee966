"""The ten standard crash analyses.

Every function takes de-duplicated extracts (see
:func:`crashlens.sources.tables.distinct_rows`) and returns a lazy DataFrame.
Code matches are exact and case-sensitive.  Counting follows each question's
definition: some count rows (so a re-reported unit counts twice), others
count distinct keys.

Joins on the unit key are written as joins of *per-key counts*: each side is
grouped by (CRASH_ID, UNIT_NBR) first and the matched counts are multiplied.
That gives the same totals as joining the raw rows but never materialises the
many-to-many fan-out, and both sides end up hash-partitioned on the same key
so the join itself adds no extra shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.ranking import arg_max, rank_slice, top_k

K = model.UNIT_KEY


def count_per_key(df: DataFrame, keys: list[str], name: str, where: Column | None = None,
                  extra: list[str] | None = None) -> DataFrame:
    """Rows per key (plus optional grouping columns), as column ``name``."""
    src = df if where is None else df.where(where)
    return src.groupBy(*keys, *(extra or [])).agg(F.count(F.lit(1)).alias(name))


def has_keys(keys: list[str] = K) -> Column:
    """All key columns present."""
    cond = F.lit(True)
    for k in keys:
        cond = cond & F.col(k).isNotNull()
    return cond


def value_counts(keyed_counts: DataFrame, unkeyed: DataFrame, column: str, measure: str) -> DataFrame:
    """Rows per value of ``column``: the per-key counts (``measure``) of rows
    with keys, plus the rows without keys.

    Analyses that need both a value ranking and per-key counts of the same
    input build the ranking from the per-key counts.  Both then read the
    same keyed rows, whose de-duplication shuffle Spark runs once and reuses;
    the few rows without keys are counted on their own.
    """
    keyed = keyed_counts.groupBy(column).agg(F.sum(measure).alias("__n"))
    rest = unkeyed.groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return keyed.unionByName(rest).groupBy(column).agg(F.sum("__n").alias("__n"))


def male_fatality_crashes(persons: DataFrame, min_deaths: int = 3) -> DataFrame:
    """Crashes with more than two males killed: persons with
    PRSN_GNDR_ID = 'MALE' and DEATH_CNT = 1, counted per crash."""
    per_crash = count_per_key(
        persons, ["CRASH_ID"], "n",
        (F.col("PRSN_GNDR_ID") == "MALE") & (F.col("DEATH_CNT") == 1),
    )
    return per_crash.where(F.col("n") >= min_deaths).agg(F.count(F.lit(1)).alias("CRASH_COUNT"))


def two_wheeler_count(units: DataFrame, styles: list[str] = model.TWO_WHEELERS) -> DataFrame:
    """Unit rows whose body style is a two-wheeler."""
    return (units.where(F.col("VEH_BODY_STYL_ID").isin(styles))
            .agg(F.count(F.lit(1)).alias("VEHICLE_COUNT")))


def fatal_no_airbag_makes(persons: DataFrame, units: DataFrame, k: int = 5) -> DataFrame:
    """Top makes of units whose driver died with no airbag deployed, by
    distinct unit keys."""
    dead_drivers = persons.where(
        F.col("PRSN_TYPE_ID").isin(model.DRIVERS)
        & (F.col("DEATH_CNT") == 1)
        & (F.col("PRSN_AIRBAG_ID") == "NOT DEPLOYED")
    ).select(*K)
    hit = units.select(*K, "VEH_MAKE_ID").join(dead_drivers, on=K, how="left_semi")
    per_make = hit.groupBy("VEH_MAKE_ID").agg(F.count_distinct(*K).alias("COUNT"))
    return top_k(per_make, "COUNT", "VEH_MAKE_ID", k)


def licensed_driver() -> Column:
    """A driver (by person type) holding a valid licence type."""
    return (F.col("PRSN_TYPE_ID").isin(model.DRIVERS)
            & F.col("DRVR_LIC_TYPE_ID").isin(model.LICENSES))


def licensed_hit_and_run_count(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Pairs of a hit-and-run unit row and a licensed-driver person row of
    the same unit key."""
    u = count_per_key(units, K, "nu", F.col("VEH_HNR_FL") == "Y")
    p = count_per_key(persons, K, "np", licensed_driver())
    pairs = u.join(p, on=K, how="inner")
    return pairs.agg(F.coalesce(F.sum(F.col("nu") * F.col("np")), F.lit(0)).cast("bigint").alias("VEHICLE_COUNT"))


def top_non_female_state(persons: DataFrame) -> DataFrame:
    """Licence state with the most distinct crashes among persons whose
    gender is recorded and is not 'FEMALE'."""
    kept = persons.where(F.col("PRSN_GNDR_ID") != "FEMALE")
    per_state = kept.groupBy("DRVR_LIC_STATE_ID").agg(F.count_distinct("CRASH_ID").alias("crashes"))
    return arg_max(per_state, "DRVR_LIC_STATE_ID", "crashes")


def harm_per_make(units: DataFrame) -> DataFrame:
    """TOT_INJRY_CNT + DEATH_CNT summed per make over rows where both are
    recorded (a NULL drops the row; it is never read as zero)."""
    kept = units.where(F.col("TOT_INJRY_CNT").isNotNull() & F.col("DEATH_CNT").isNotNull())
    return kept.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("TOT_INJRY_CNT").cast("bigint") + F.col("DEATH_CNT")).alias("TOTAL_HARM"))


def casualty_makes_3_to_5(units: DataFrame, first: int = 3, last: int = 5) -> DataFrame:
    """Makes at positions 3 to 5 by injuries plus deaths."""
    return rank_slice(harm_per_make(units), "TOTAL_HARM", "VEH_MAKE_ID", first, last)


def style_ethnicity_pairs(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Person-unit pairs per (body style, ethnicity), NULL and excluded codes
    left out on both sides."""
    style = F.col("VEH_BODY_STYL_ID")
    eth = F.col("PRSN_ETHNICITY_ID")
    u = count_per_key(units, K, "nu", style.isNotNull() & ~style.isin(model.EXCLUDED_STYLES),
                      extra=["VEH_BODY_STYL_ID"])
    p = count_per_key(persons, K, "np", eth.isNotNull() & ~eth.isin(model.EXCLUDED_ETHNICITIES),
                      extra=["PRSN_ETHNICITY_ID"])
    return (u.join(p, on=K, how="inner")
            .groupBy(F.col("VEH_BODY_STYL_ID").alias("Body_Style"),
                     F.col("PRSN_ETHNICITY_ID").alias("Ethnic_Group"))
            .agg(F.sum(F.col("nu") * F.col("np")).alias("persons")))


def top_ethnicity_by_body_style(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each valid body style, the ethnicity with the most pairs."""
    from crashlens.operators.ranking import top_per_group

    pairs = style_ethnicity_pairs(persons, units)
    lead = top_per_group(pairs, "Body_Style", "persons", "Ethnic_Group")
    return lead.select("Body_Style", F.col("Ethnic_Group").alias("Top_Ethnic_Group"))


def zip_pairs(persons: DataFrame, units: DataFrame, styles: list[str]) -> DataFrame:
    """Pairs of alcohol-positive persons (with a ZIP) and passenger-car
    motor-vehicle units, per DRVR_ZIP."""
    p = count_per_key(persons, K, "np",
                      (F.col("PRSN_ALC_RSLT_ID") == "Positive") & F.col("DRVR_ZIP").isNotNull(),
                      extra=["DRVR_ZIP"])
    u = count_per_key(units, K, "nu",
                      F.col("VEH_BODY_STYL_ID").isin(styles) & (F.col("UNIT_DESC_ID") == "MOTOR VEHICLE"))
    return (p.join(u, on=K, how="inner").groupBy("DRVR_ZIP")
            .agg(F.sum(F.col("np") * F.col("nu")).alias("CRASH_COUNT")))


def alcohol_crash_zips(persons: DataFrame, units: DataFrame, k: int = 5,
                       styles: list[str] = model.CARS) -> DataFrame:
    """Top ZIP codes by alcohol-positive persons in passenger-car units."""
    return top_k(zip_pairs(persons, units, styles), "CRASH_COUNT", "DRVR_ZIP", k)


def severe_insured_crashes(units: DataFrame, bound: str = model.DAMAGE_TEXT_BOUND) -> DataFrame:
    """Distinct CRASH_ID of insured units whose damage-scale text sorts above
    ``bound`` on either scale (binary text order)."""
    cond = (F.col("FIN_RESP_TYPE_ID").isin(model.INSURED)
            & ((F.col("VEH_DMAG_SCL_1_ID") > F.lit(bound)) | (F.col("VEH_DMAG_SCL_2_ID") > F.lit(bound))))
    return units.where(cond).select("CRASH_ID").distinct()


def insured_severe_damage_crashes(damages: DataFrame, units: DataFrame) -> DataFrame:
    """Crashes with a blank damaged-property entry and a severely damaged
    insured unit.

    Both sides are reduced to distinct CRASH_ID before the join, so a crash
    holding a large share of all rows meets the other side only once.
    """
    from crashlens.functions.codes import is_blank

    blank = damages.where(is_blank("DAMAGED_PROPERTY")).select("CRASH_ID").distinct()
    both = blank.join(severe_insured_crashes(units), on="CRASH_ID", how="inner")
    return both.agg(F.count(F.lit(1)).alias("CRASH_COUNT"))


def speeding_makes(charges: DataFrame, persons: DataFrame, units: DataFrame, k: int = 5,
                   keyword: str = "SPEEDING", n_colors: int = 10, n_states: int = 25) -> DataFrame:
    """Top makes by speeding charges x top-state persons x licensed drivers
    of each unit row with a top-ten colour.

    The product is summed from per-unit-key counts, so a unit with many
    charges and persons adds s*t*d without producing s*t*d join rows.  Each
    input is read once: units and persons are first counted per (unit key,
    colour or state), and both the top-N lists and the per-key counts are
    derived from those counts, so the whole-row de-duplication shuffle is
    shared.  The top-N lists hold at most 10 and 25 rows and are broadcast.
    """
    coloured = has_keys() & F.col("VEH_COLOR_ID").isNotNull()
    u1 = count_per_key(units.where(coloured), K, "nu", extra=["VEH_MAKE_ID", "VEH_COLOR_ID"])
    colors = value_counts(u1, units.where(~coloured), "VEH_COLOR_ID", "nu")
    top_colors = top_k(colors, "__n", "VEH_COLOR_ID", n_colors).select("VEH_COLOR_ID")
    # Top colours are distinct values, so an inner join keeps each row once;
    # unlike a semi join it is not pushed below the shared de-duplication.
    u = u1.join(F.broadcast(top_colors), on="VEH_COLOR_ID", how="inner")
    p1 = persons.where(has_keys()).groupBy(*K, "DRVR_LIC_STATE_ID").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(licensed_driver(), 1)).alias("nd"))
    states = value_counts(p1, persons.where(~has_keys()), "DRVR_LIC_STATE_ID", "n")
    top_states = (top_k(states, "__n", "DRVR_LIC_STATE_ID", n_states)
                  .select("DRVR_LIC_STATE_ID").withColumn("__top", F.lit(1)))
    p = (p1.join(F.broadcast(top_states), on="DRVR_LIC_STATE_ID", how="left")
         .groupBy(*K)
         .agg(F.sum(F.when(F.col("__top").isNotNull(), F.col("n"))).alias("t"), F.sum("nd").alias("d"))
         .where((F.col("t") > 0) & (F.col("d") > 0)))
    s = count_per_key(charges, K, "s", F.col("CHARGE").contains(keyword))
    per_unit = u.join(s, on=K, how="inner").join(p, on=K, how="inner")
    per_make = per_unit.groupBy("VEH_MAKE_ID").agg(
        F.sum(F.col("nu") * F.col("s") * F.col("t") * F.col("d")).alias("OFFENSE_COUNT"))
    return top_k(per_make.where(F.col("OFFENSE_COUNT") > 0), "OFFENSE_COUNT", "VEH_MAKE_ID", k)


# Reference SQL (DuckDB) for each analysis, over views named after the tables.
# Distinct rows are taken first, as the analyses do.

MALE_FATALITY_CRASHES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons)
SELECT CAST(count(*) AS BIGINT) AS CRASH_COUNT FROM (
  SELECT CRASH_ID FROM p WHERE PRSN_GNDR_ID = 'MALE' AND DEATH_CNT = 1
  GROUP BY CRASH_ID HAVING count(*) > 2)
"""

TWO_WHEELER_COUNT_SQL = """
SELECT CAST(count(*) AS BIGINT) AS VEHICLE_COUNT
FROM (SELECT DISTINCT * FROM units)
WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE')
"""

FATAL_NO_AIRBAG_MAKES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_MAKE_ID, CAST(count(DISTINCT (u.CRASH_ID, u.UNIT_NBR)) AS BIGINT) AS COUNT
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  AND p.DEATH_CNT = 1 AND p.PRSN_AIRBAG_ID = 'NOT DEPLOYED'
GROUP BY u.VEH_MAKE_ID
ORDER BY COUNT DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""

LICENSED_HIT_AND_RUN_COUNT_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT CAST(count(*) AS BIGINT) AS VEHICLE_COUNT
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_HNR_FL = 'Y'
  AND p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
  AND p.DRVR_LIC_TYPE_ID IN ('COMMERCIAL DRIVER LICENSE', 'DRIVER LICENSE', 'OCCUPATIONAL')
"""

TOP_NON_FEMALE_STATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons)
SELECT DRVR_LIC_STATE_ID FROM p
WHERE PRSN_GNDR_ID <> 'FEMALE'
GROUP BY DRVR_LIC_STATE_ID
ORDER BY count(DISTINCT CRASH_ID) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST
LIMIT 1
"""

CASUALTY_MAKES_3_TO_5_SQL = """
WITH u AS (SELECT DISTINCT * FROM units),
h AS (
  SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_HARM
  FROM u WHERE TOT_INJRY_CNT IS NOT NULL AND DEATH_CNT IS NOT NULL
  GROUP BY VEH_MAKE_ID),
r AS (
  SELECT *, row_number() OVER (ORDER BY TOTAL_HARM DESC, VEH_MAKE_ID ASC NULLS LAST) AS pos FROM h)
SELECT VEH_MAKE_ID, TOTAL_HARM FROM r WHERE pos BETWEEN 3 AND 5 ORDER BY pos
"""

BODY_STYLE_ETHNICITY_PAIRS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_BODY_STYL_ID AS Body_Style, p.PRSN_ETHNICITY_ID AS Ethnic_Group,
       CAST(count(*) AS BIGINT) AS persons
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IS NOT NULL
  AND u.VEH_BODY_STYL_ID NOT IN ('UNKNOWN', 'NOT REPORTED', 'NA', 'OTHER (EXPLAIN IN NARRATIVE)')
  AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY 1, 2
"""

TOP_ETHNICITY_BY_BODY_STYLE_SQL = """
WITH c AS (""" + BODY_STYLE_ETHNICITY_PAIRS_SQL + """),
r AS (SELECT *, row_number() OVER (PARTITION BY Body_Style
        ORDER BY persons DESC, Ethnic_Group ASC NULLS LAST) AS rn FROM c)
SELECT Body_Style, Ethnic_Group AS Top_Ethnic_Group FROM r WHERE rn = 1
"""

ALCOHOL_CRASH_ZIPS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT p.DRVR_ZIP, CAST(count(*) AS BIGINT) AS CRASH_COUNT
FROM p JOIN u ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE p.PRSN_ALC_RSLT_ID = 'Positive' AND p.DRVR_ZIP IS NOT NULL
  AND u.VEH_BODY_STYL_ID IN ('PASSENGER CAR, 2-DOOR', 'PASSENGER CAR,4-DOOR')
  AND u.UNIT_DESC_ID = 'MOTOR VEHICLE'
GROUP BY p.DRVR_ZIP
ORDER BY CRASH_COUNT DESC, p.DRVR_ZIP ASC
LIMIT 5
"""

INSURED_SEVERE_DAMAGE_CRASHES_SQL = """
WITH d AS (SELECT DISTINCT * FROM damages), u AS (SELECT DISTINCT * FROM units)
SELECT CAST(count(DISTINCT d.CRASH_ID) AS BIGINT) AS CRASH_COUNT
FROM d JOIN u ON d.CRASH_ID = u.CRASH_ID
WHERE (d.DAMAGED_PROPERTY IS NULL OR d.DAMAGED_PROPERTY = '')
  AND u.FIN_RESP_TYPE_ID IN ('CERTIFICATE OF SELF-INSURANCE', 'LIABILITY INSURANCE POLICY',
                             'PROOF OF LIABILITY INSURANCE')
  AND (u.VEH_DMAG_SCL_1_ID > 'DAMAGED 4' OR u.VEH_DMAG_SCL_2_ID > 'DAMAGED 4')
"""

SPEEDING_MAKES_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT DISTINCT * FROM charges),
colors AS (SELECT VEH_COLOR_ID FROM u GROUP BY VEH_COLOR_ID
           ORDER BY count(*) DESC, VEH_COLOR_ID ASC NULLS LAST LIMIT 10),
states AS (SELECT DRVR_LIC_STATE_ID FROM p GROUP BY DRVR_LIC_STATE_ID
           ORDER BY count(*) DESC, DRVR_LIC_STATE_ID ASC NULLS LAST LIMIT 25)
SELECT u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS OFFENSE_COUNT
FROM u
JOIN colors ON u.VEH_COLOR_ID = colors.VEH_COLOR_ID
JOIN c ON c.CRASH_ID = u.CRASH_ID AND c.UNIT_NBR = u.UNIT_NBR AND contains(c.CHARGE, 'SPEEDING')
JOIN p t ON t.CRASH_ID = u.CRASH_ID AND t.UNIT_NBR = u.UNIT_NBR
        AND t.DRVR_LIC_STATE_ID IN (SELECT DRVR_LIC_STATE_ID FROM states)
JOIN p d ON d.CRASH_ID = u.CRASH_ID AND d.UNIT_NBR = u.UNIT_NBR
        AND d.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
        AND d.DRVR_LIC_TYPE_ID IN ('COMMERCIAL DRIVER LICENSE', 'DRIVER LICENSE', 'OCCUPATIONAL')
GROUP BY u.VEH_MAKE_ID
ORDER BY OFFENSE_COUNT DESC, u.VEH_MAKE_ID ASC NULLS LAST
LIMIT 5
"""
