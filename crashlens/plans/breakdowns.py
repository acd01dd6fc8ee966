"""Full breakdowns behind the standard analyses: per make, per state, per
ZIP, per restraint, per licence code.

Inputs are de-duplicated extracts.  Labels are compared exactly; a NULL
label forms its own group.  Joins on the unit key are written over per-key
counts (see :mod:`crashlens.plans.standard`); joins on CRASH_ID alone are
made after reducing the other side to one row per crash and the hot side to
one row per (group, crash), so a crash holding a large share of all rows
meets the join only a handful of times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashlens import model
from crashlens.functions.codes import mentions, text_normal_form
from crashlens.operators.ranking import numbered, top_k, top_per_group
from crashlens.plans.standard import count_per_key, harm_per_make, style_ethnicity_pairs

K = model.UNIT_KEY


def _share(num: str, den: str) -> Column:
    return F.when(F.col(den) > 0, F.col(num) / F.col(den)).cast("double")


def _sum0(c: str | Column) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0)).cast("bigint")


def deaths_by_make(units: DataFrame) -> DataFrame:
    """Unit rows, deaths and fatal rows per make."""
    return units.groupBy("VEH_MAKE_ID").agg(
        F.count(F.lit(1)).alias("unit_rows"),
        _sum0("DEATH_CNT").alias("deaths"),
        F.count(F.when(F.col("DEATH_CNT") >= 1, 1)).alias("fatal_rows"),
    )


def hit_and_run_by_make(units: DataFrame) -> DataFrame:
    """Rows with a hit-and-run flag, rows flagged 'Y' and their share."""
    agg = units.groupBy("VEH_MAKE_ID").agg(
        F.count("VEH_HNR_FL").alias("flagged_rows"),
        F.count(F.when(F.col("VEH_HNR_FL") == "Y", 1)).alias("hnr_rows"),
    )
    return agg.withColumn("hnr_share", _share("hnr_rows", "flagged_rows"))


def _top_positions(df: DataFrame, column: str, n: int, measure: str) -> DataFrame:
    counts = df.groupBy(column).agg(F.count(F.lit(1)).alias(measure))
    return numbered(top_k(counts, measure, column, n), measure, column)


def top_vehicle_colors(units: DataFrame, n: int = 10) -> DataFrame:
    """The ten most frequent colour codes (NULL may be one) with positions."""
    return _top_positions(units, "VEH_COLOR_ID", n, "unit_rows")


def top_license_states(persons: DataFrame, n: int = 25) -> DataFrame:
    """The 25 licence states with the most person rows, with positions."""
    return _top_positions(persons, "DRVR_LIC_STATE_ID", n, "person_rows")


def make_harm_ranking(units: DataFrame) -> DataFrame:
    """Every make with its injuries plus deaths and its position."""
    return numbered(harm_per_make(units), "TOTAL_HARM", "VEH_MAKE_ID")


def top_make_per_state(persons: DataFrame, units: DataFrame) -> DataFrame:
    """For each licence state, the make its drivers drive most (pairs of a
    driver row and a unit row of the same unit key, NULL makes left out)."""
    p = count_per_key(persons, K, "np", F.col("PRSN_TYPE_ID").isin(model.DRIVERS),
                      extra=["DRVR_LIC_STATE_ID"])
    u = count_per_key(units, K, "nu", F.col("VEH_MAKE_ID").isNotNull(), extra=["VEH_MAKE_ID"])
    pairs = (p.join(u, on=K, how="inner")
             .groupBy("DRVR_LIC_STATE_ID", "VEH_MAKE_ID")
             .agg(F.sum(F.col("np") * F.col("nu")).alias("pairs")))
    return top_per_group(pairs, "DRVR_LIC_STATE_ID", "pairs", "VEH_MAKE_ID")


def body_style_ethnicity_counts(persons: DataFrame, units: DataFrame) -> DataFrame:
    """Every (body style, ethnicity) with its person-unit pairs."""
    return style_ethnicity_pairs(persons, units)


def insured_share_by_damage_level(units: DataFrame) -> DataFrame:
    """Per first damage-scale value: unit rows, insured rows and share."""
    agg = units.groupBy(F.col("VEH_DMAG_SCL_1_ID").alias("damage_level")).agg(
        F.count(F.lit(1)).alias("unit_rows"),
        F.count(F.when(F.col("FIN_RESP_TYPE_ID").isin(model.INSURED), 1)).alias("insured_rows"),
    )
    return agg.withColumn("insured_share", _share("insured_rows", "unit_rows"))


UNMATCHED = "__unmatched__"


def speeding_charges_by_state(charges: DataFrame, persons: DataFrame, keyword: str = "SPEEDING") -> DataFrame:
    """Speeding charges per licence state of the charged person.

    A charge meets the persons rows of its (CRASH_ID, UNIT_NBR, PRSN_NBR) and
    counts once for each distinct state among them; a charge with no such
    person counts for ``'__unmatched__'``.
    """
    k3 = K + ["PRSN_NBR"]
    states = persons.select(*k3, "DRVR_LIC_STATE_ID").distinct().withColumn("__m", F.lit(1))
    speeding = charges.where(F.col("CHARGE").contains(keyword))
    matched = speeding.join(states, on=k3, how="left")
    state = F.when(F.col("__m").isNull(), F.lit(UNMATCHED)).otherwise(F.col("DRVR_LIC_STATE_ID"))
    return matched.groupBy(state.alias("DRVR_LIC_STATE_ID")).agg(
        F.count(F.lit(1)).alias("speeding_charges"))


def charge_keyword_counts(charges: DataFrame, keywords: list[str] = model.CHARGE_KEYWORDS) -> DataFrame:
    """Charge rows and unit keys mentioning each keyword, case-insensitively.

    Each charge is tested against the keyword list once and exploded into
    the keywords it mentions, so the work is one pass over the charges; the
    keyword list itself is a parameter and every keyword gets a row.
    """
    kw = F.array(*[F.lit(k) for k in keywords])
    hits = charges.select(
        *K, F.explode(F.filter(kw, lambda k: mentions("CHARGE", k))).alias("keyword"))
    agg = hits.groupBy("keyword").agg(
        F.count(F.lit(1)).alias("charges"),
        F.count_distinct(*K).alias("units"),
    )
    spark = charges.sparkSession
    all_keywords = spark.range(1).select(F.explode(kw).alias("keyword"))
    return (all_keywords.join(agg, on="keyword", how="left")
            .select("keyword",
                    F.coalesce("charges", F.lit(0)).cast("bigint").alias("charges"),
                    F.coalesce("units", F.lit(0)).cast("bigint").alias("units")))


def damaged_property_counts(damages: DataFrame) -> DataFrame:
    """Damage entries and crashes per normalised property description."""
    return damages.groupBy(text_normal_form("DAMAGED_PROPERTY").alias("property")).agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_distinct("CRASH_ID").alias("crashes"),
    )


def unhelmeted_motorcycle_deaths(persons: DataFrame, units: DataFrame,
                                 styles: list[str] = model.TWO_WHEELERS) -> DataFrame:
    """Riders of two-wheelers, their deaths and death rate by helmet use."""
    bikes = units.where(F.col("VEH_BODY_STYL_ID").isin(styles)).select(*K).distinct()
    riders = persons.join(bikes, on=K, how="left_semi")
    agg = riders.groupBy("PRSN_HELMET_ID").agg(
        F.count(F.lit(1)).alias("riders"),
        F.count(F.when(F.col("DEATH_CNT") >= 1, 1)).alias("deaths"),
    )
    return agg.withColumn("death_rate", _share("deaths", "riders"))


def restraint_fatality_rates(persons: DataFrame) -> DataFrame:
    """Persons, deaths and death rate per (restraint, airbag)."""
    agg = persons.where(F.col("DEATH_CNT").isNotNull()).groupBy("PRSN_REST_ID", "PRSN_AIRBAG_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("DEATH_CNT") >= 1, 1)).alias("deaths"),
    )
    return agg.withColumn("death_rate", _share("deaths", "persons"))


def alcohol_positive_by_zip(persons: DataFrame) -> DataFrame:
    """Tested and positive persons (case-insensitive result) per ZIP."""
    result = F.upper(F.col("PRSN_ALC_RSLT_ID"))
    agg = persons.where(F.col("DRVR_ZIP").isNotNull()).groupBy("DRVR_ZIP").agg(
        F.count(F.when(result.isin("POSITIVE", "NEGATIVE"), 1)).alias("tested"),
        F.count(F.when(result == "POSITIVE", 1)).alias("positive"),
    )
    return agg.where(F.col("tested") > 0).withColumn("positive_share", _share("positive", "tested"))


def fatal_crash_ids(persons: DataFrame) -> DataFrame:
    """Distinct CRASH_ID with a person row having DEATH_CNT >= 1."""
    return persons.where(F.col("DEATH_CNT") >= 1).select("CRASH_ID").distinct()


def endorsed_drivers_in_fatal_crashes(endorsements: DataFrame, persons: DataFrame) -> DataFrame:
    """Endorsed unit keys per endorsement, and those in fatal crashes.

    Unit keys are first counted per (endorsement, crash); only those counts
    meet the fatal-crash list, so a crash with millions of units joins once
    per endorsement code.
    """
    per_crash = (endorsements.select("DRVR_LIC_ENDORS_ID", *K).distinct()
                 .groupBy("DRVR_LIC_ENDORS_ID", "CRASH_ID")
                 .agg(F.count("UNIT_NBR").alias("n")))
    fatal = fatal_crash_ids(persons).withColumn("__fatal", F.lit(1))
    joined = per_crash.join(fatal, on="CRASH_ID", how="left")
    return joined.groupBy("DRVR_LIC_ENDORS_ID").agg(
        _sum0(F.when(F.col("CRASH_ID").isNotNull(), F.col("n"))).alias("units"),
        _sum0(F.when(F.col("__fatal").isNotNull(), F.col("n"))).alias("fatal_units"),
    )


def restriction_charge_counts(restrictions: DataFrame, charges: DataFrame) -> DataFrame:
    """Restricted unit keys, those with charges, and their charges."""
    keyed = restrictions.select("DRVR_LIC_RESTRIC_ID", *K).distinct()
    per_key = count_per_key(charges, K, "n")
    joined = keyed.join(per_key, on=K, how="left")
    has_key = F.col("CRASH_ID").isNotNull() & F.col("UNIT_NBR").isNotNull()
    return joined.groupBy("DRVR_LIC_RESTRIC_ID").agg(
        F.count(F.when(has_key, 1)).alias("units"),
        F.count(F.when(has_key & F.col("n").isNotNull(), 1)).alias("charged_units"),
        _sum0(F.when(has_key, F.col("n"))).alias("charges"),
    )


def driver_age_band_injuries(persons: DataFrame) -> DataFrame:
    """Drivers per ten-year age band and injury severity."""
    band = (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")
    return (persons.where(F.col("PRSN_TYPE_ID").isin(model.DRIVERS))
            .groupBy(band.alias("age_band"), "PRSN_INJRY_SEV_ID")
            .agg(F.count(F.lit(1)).alias("drivers")))


def person_type_death_counts(persons: DataFrame) -> DataFrame:
    """Persons, deaths and crashes per (person type, gender)."""
    return persons.groupBy("PRSN_TYPE_ID", "PRSN_GNDR_ID").agg(
        F.count(F.lit(1)).alias("persons"),
        _sum0("DEATH_CNT").alias("deaths"),
        F.count_distinct("CRASH_ID").alias("crashes"),
    )


# Reference SQL (DuckDB) over views named after the tables.

DEATHS_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS unit_rows,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(count(*) FILTER (WHERE DEATH_CNT >= 1) AS BIGINT) AS fatal_rows
FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_MAKE_ID
"""

HIT_AND_RUN_BY_MAKE_SQL = """
SELECT VEH_MAKE_ID, CAST(count(VEH_HNR_FL) AS BIGINT) AS flagged_rows,
       CAST(count(*) FILTER (WHERE VEH_HNR_FL = 'Y') AS BIGINT) AS hnr_rows,
       CASE WHEN count(VEH_HNR_FL) > 0
            THEN count(*) FILTER (WHERE VEH_HNR_FL = 'Y') / count(VEH_HNR_FL) END AS hnr_share
FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_MAKE_ID
"""

TOP_VEHICLE_COLORS_SQL = """
SELECT VEH_COLOR_ID, unit_rows,
       CAST(row_number() OVER (ORDER BY unit_rows DESC, VEH_COLOR_ID ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT VEH_COLOR_ID, CAST(count(*) AS BIGINT) AS unit_rows
      FROM (SELECT DISTINCT * FROM units) GROUP BY VEH_COLOR_ID)
QUALIFY position <= 10
"""

TOP_LICENSE_STATES_SQL = """
SELECT DRVR_LIC_STATE_ID, person_rows,
       CAST(row_number() OVER (ORDER BY person_rows DESC, DRVR_LIC_STATE_ID ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT DRVR_LIC_STATE_ID, CAST(count(*) AS BIGINT) AS person_rows
      FROM (SELECT DISTINCT * FROM persons) GROUP BY DRVR_LIC_STATE_ID)
QUALIFY position <= 25
"""

MAKE_HARM_RANKING_SQL = """
SELECT VEH_MAKE_ID, TOTAL_HARM,
       CAST(row_number() OVER (ORDER BY TOTAL_HARM DESC, VEH_MAKE_ID ASC NULLS LAST) AS INTEGER) AS position
FROM (SELECT VEH_MAKE_ID, CAST(sum(TOT_INJRY_CNT + DEATH_CNT) AS BIGINT) AS TOTAL_HARM
      FROM (SELECT DISTINCT * FROM units)
      WHERE TOT_INJRY_CNT IS NOT NULL AND DEATH_CNT IS NOT NULL GROUP BY VEH_MAKE_ID)
"""

TOP_MAKE_PER_STATE_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units),
c AS (SELECT p.DRVR_LIC_STATE_ID, u.VEH_MAKE_ID, CAST(count(*) AS BIGINT) AS pairs
      FROM p JOIN u ON p.CRASH_ID = u.CRASH_ID AND p.UNIT_NBR = u.UNIT_NBR
      WHERE p.PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE') AND u.VEH_MAKE_ID IS NOT NULL
      GROUP BY 1, 2)
SELECT DRVR_LIC_STATE_ID, VEH_MAKE_ID, pairs FROM c
QUALIFY row_number() OVER (PARTITION BY DRVR_LIC_STATE_ID ORDER BY pairs DESC, VEH_MAKE_ID ASC) = 1
"""

INSURED_SHARE_BY_DAMAGE_LEVEL_SQL = """
SELECT VEH_DMAG_SCL_1_ID AS damage_level, CAST(count(*) AS BIGINT) AS unit_rows,
       CAST(count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ('CERTIFICATE OF SELF-INSURANCE',
            'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')) AS BIGINT) AS insured_rows,
       count(*) FILTER (WHERE FIN_RESP_TYPE_ID IN ('CERTIFICATE OF SELF-INSURANCE',
            'LIABILITY INSURANCE POLICY', 'PROOF OF LIABILITY INSURANCE')) / count(*) AS insured_share
FROM (SELECT DISTINCT * FROM units) GROUP BY 1
"""

SPEEDING_CHARGES_BY_STATE_SQL = """
WITH c AS (SELECT DISTINCT * FROM charges WHERE contains(CHARGE, 'SPEEDING')),
s AS (SELECT DISTINCT CRASH_ID, UNIT_NBR, PRSN_NBR, DRVR_LIC_STATE_ID FROM persons)
SELECT CASE WHEN s.CRASH_ID IS NULL THEN '__unmatched__' ELSE s.DRVR_LIC_STATE_ID END AS DRVR_LIC_STATE_ID,
       CAST(count(*) AS BIGINT) AS speeding_charges
FROM c LEFT JOIN s ON c.CRASH_ID = s.CRASH_ID AND c.UNIT_NBR = s.UNIT_NBR AND c.PRSN_NBR = s.PRSN_NBR
GROUP BY 1
"""

CHARGE_KEYWORD_COUNTS_SQL = """
WITH c AS (SELECT DISTINCT * FROM charges),
k AS (SELECT unnest(['SPEEDING', 'SPEED', 'INTOXICATED', 'DWI', 'INSURANCE',
                     'FINANCIAL RESPONSIBILITY', 'LICENSE', 'SEAT BELT', 'SCENE']) AS keyword)
SELECT k.keyword, CAST(count(c.CRASH_ID) AS BIGINT) AS charges,
       CAST(count(DISTINCT CASE WHEN c.UNIT_NBR IS NOT NULL THEN (c.CRASH_ID, c.UNIT_NBR) END) AS BIGINT) AS units
FROM k LEFT JOIN c ON contains(upper(c.CHARGE), k.keyword)
GROUP BY k.keyword
"""

DAMAGED_PROPERTY_COUNTS_SQL = """
WITH d AS (SELECT DISTINCT * FROM damages),
n AS (SELECT CRASH_ID, upper(regexp_replace(regexp_replace(DAMAGED_PROPERTY, '\\s+', ' ', 'g'),
                                             '^ | $', '', 'g')) AS f FROM d)
SELECT CASE WHEN f IS NULL OR f = '' THEN '(BLANK)' ELSE f END AS property,
       CAST(count(*) AS BIGINT) AS entries, CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM n GROUP BY 1
"""

UNHELMETED_MOTORCYCLE_DEATHS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons),
b AS (SELECT DISTINCT CRASH_ID, UNIT_NBR FROM units WHERE VEH_BODY_STYL_ID IN ('MOTORCYCLE', 'POLICE MOTORCYCLE'))
SELECT PRSN_HELMET_ID, CAST(count(*) AS BIGINT) AS riders,
       CAST(count(*) FILTER (WHERE DEATH_CNT >= 1) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE DEATH_CNT >= 1) / count(*) AS death_rate
FROM p SEMI JOIN b ON p.CRASH_ID = b.CRASH_ID AND p.UNIT_NBR = b.UNIT_NBR
GROUP BY PRSN_HELMET_ID
"""

RESTRAINT_FATALITY_RATES_SQL = """
SELECT PRSN_REST_ID, PRSN_AIRBAG_ID, CAST(count(*) AS BIGINT) AS persons,
       CAST(count(*) FILTER (WHERE DEATH_CNT >= 1) AS BIGINT) AS deaths,
       count(*) FILTER (WHERE DEATH_CNT >= 1) / count(*) AS death_rate
FROM (SELECT DISTINCT * FROM persons) WHERE DEATH_CNT IS NOT NULL
GROUP BY 1, 2
"""

ALCOHOL_POSITIVE_BY_ZIP_SQL = """
SELECT DRVR_ZIP,
       CAST(count(*) FILTER (WHERE upper(PRSN_ALC_RSLT_ID) IN ('POSITIVE', 'NEGATIVE')) AS BIGINT) AS tested,
       CAST(count(*) FILTER (WHERE upper(PRSN_ALC_RSLT_ID) = 'POSITIVE') AS BIGINT) AS positive,
       count(*) FILTER (WHERE upper(PRSN_ALC_RSLT_ID) = 'POSITIVE')
         / count(*) FILTER (WHERE upper(PRSN_ALC_RSLT_ID) IN ('POSITIVE', 'NEGATIVE')) AS positive_share
FROM (SELECT DISTINCT * FROM persons) WHERE DRVR_ZIP IS NOT NULL
GROUP BY DRVR_ZIP
HAVING count(*) FILTER (WHERE upper(PRSN_ALC_RSLT_ID) IN ('POSITIVE', 'NEGATIVE')) > 0
"""

ENDORSED_DRIVERS_IN_FATAL_CRASHES_SQL = """
WITH e AS (SELECT DISTINCT * FROM endorsements),
f AS (SELECT DISTINCT CRASH_ID FROM persons WHERE DEATH_CNT >= 1)
SELECT DRVR_LIC_ENDORS_ID,
       CAST(count(DISTINCT CASE WHEN e.UNIT_NBR IS NOT NULL THEN (e.CRASH_ID, e.UNIT_NBR) END) AS BIGINT) AS units,
       CAST(count(DISTINCT CASE WHEN e.UNIT_NBR IS NOT NULL AND e.CRASH_ID IN (SELECT CRASH_ID FROM f)
                                THEN (e.CRASH_ID, e.UNIT_NBR) END) AS BIGINT) AS fatal_units
FROM e GROUP BY DRVR_LIC_ENDORS_ID
"""

RESTRICTION_CHARGE_COUNTS_SQL = """
WITH r AS (SELECT DISTINCT DRVR_LIC_RESTRIC_ID, CRASH_ID, UNIT_NBR FROM restrictions),
c AS (SELECT CRASH_ID, UNIT_NBR, count(*) AS n FROM (SELECT DISTINCT * FROM charges) GROUP BY 1, 2)
SELECT r.DRVR_LIC_RESTRIC_ID,
       CAST(count(*) FILTER (WHERE r.CRASH_ID IS NOT NULL AND r.UNIT_NBR IS NOT NULL) AS BIGINT) AS units,
       CAST(count(c.n) AS BIGINT) AS charged_units,
       CAST(coalesce(sum(c.n), 0) AS BIGINT) AS charges
FROM r LEFT JOIN c ON r.CRASH_ID = c.CRASH_ID AND r.UNIT_NBR = c.UNIT_NBR
GROUP BY r.DRVR_LIC_RESTRIC_ID
"""

DRIVER_AGE_BAND_INJURIES_SQL = """
SELECT CAST(floor(PRSN_AGE / 10) * 10 AS INTEGER) AS age_band, PRSN_INJRY_SEV_ID,
       CAST(count(*) AS BIGINT) AS drivers
FROM (SELECT DISTINCT * FROM persons)
WHERE PRSN_TYPE_ID IN ('DRIVER', 'DRIVER OF MOTORCYCLE TYPE VEHICLE')
GROUP BY 1, 2
"""

PERSON_TYPE_DEATH_COUNTS_SQL = """
SELECT PRSN_TYPE_ID, PRSN_GNDR_ID, CAST(count(*) AS BIGINT) AS persons,
       CAST(coalesce(sum(DEATH_CNT), 0) AS BIGINT) AS deaths,
       CAST(count(DISTINCT CRASH_ID) AS BIGINT) AS crashes
FROM (SELECT DISTINCT * FROM persons) GROUP BY 1, 2
"""

BODY_STYLE_ETHNICITY_COUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM persons), u AS (SELECT DISTINCT * FROM units)
SELECT u.VEH_BODY_STYL_ID AS Body_Style, p.PRSN_ETHNICITY_ID AS Ethnic_Group,
       CAST(count(*) AS BIGINT) AS persons
FROM u JOIN p ON u.CRASH_ID = p.CRASH_ID AND u.UNIT_NBR = p.UNIT_NBR
WHERE u.VEH_BODY_STYL_ID IS NOT NULL
  AND u.VEH_BODY_STYL_ID NOT IN ('UNKNOWN', 'NOT REPORTED', 'NA', 'OTHER (EXPLAIN IN NARRATIVE)')
  AND p.PRSN_ETHNICITY_ID IS NOT NULL AND p.PRSN_ETHNICITY_ID NOT IN ('NA', 'UNKNOWN')
GROUP BY 1, 2
"""
