"""Records handed to others: persons for research, and whole case files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model
from crashlens.operators.staging import staged
from crashlens.sources.tables import distinct_rows

#: What tells persons apart, by level: the exact values, then ever less of the place.
GROUP = ["lic_state", "zip_area", "age_from", "PRSN_GNDR_ID"]
LEVELS = [
    ("DRVR_LIC_STATE_ID", "DRVR_ZIP"),
    ("DRVR_LIC_STATE_ID", "substring(DRVR_ZIP, 1, 3)"),
    ("DRVR_LIC_STATE_ID", "cast(NULL AS string)"),
    ("cast(NULL AS string)", "cast(NULL AS string)"),
]
RELEASED = ["PRSN_INJRY_SEV_ID", "PRSN_REST_ID", "PRSN_AIRBAG_ID", "DEATH_CNT"]
CASE_TIME = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def release_deidentified_persons(spark: SparkSession, persons: DataFrame, out_dir: str, least: int = 10) -> DataFrame:
    """Write person records in which nobody stands in a group of fewer than
    ``least`` persons, and return them.

    A record is released at the first level at which its group is large enough;
    each level groups what is left with less detail about the place.  Records
    left at the end go to ``withheld``, apart from ``released``.  The written
    release is then checked, and the job fails if a group is too small.
    ``persons`` holds distinct rows.
    """
    rows = staged(persons.withColumn("age_from", (F.floor(F.col("PRSN_AGE") / 10) * 10).cast("int")), "release")
    person = F.struct(*model.PERSON_KEY)
    released = None
    for level, (state, area) in enumerate(LEVELS, 1):
        rows = rows.withColumn("lic_state", F.expr(state)).withColumn("zip_area", F.expr(area))
        sizes = rows.select(*GROUP, person.alias("person")).distinct().groupBy(*GROUP).agg(F.count(F.lit(1)).alias("persons"))
        large = sizes.where(F.col("persons") >= least).select(*(F.col(c).alias(f"large_{c}") for c in GROUP), F.lit(True).alias("large"))
        same = F.lit(True)
        for c in GROUP:
            same = same & F.col(c).eqNullSafe(F.col(f"large_{c}"))
        judged = staged(rows.join(large, same, "left").select(*rows.columns, "large"), "release")
        found = judged.where("large").select(F.lit(level).alias("level"), *GROUP, *RELEASED, person.alias("person"))
        released = found if released is None else released.unionByName(found)
        rows = judged.where("large IS NULL").drop("large")
    released.drop("person").write.parquet(f"{out_dir}/released")
    rows.select(*persons.columns).write.parquet(f"{out_dir}/withheld")

    written = spark.read.parquet(f"{out_dir}/released")
    counted = released.groupBy("level", *GROUP).agg(F.count_distinct("person").alias("persons"))
    groups = written.select("level", *GROUP).distinct().alias("w").join(
        counted.alias("c"), F.expr(" AND ".join(f"w.{c} <=> c.{c}" for c in ["level", *GROUP])), "left")
    small = groups.where(F.coalesce("persons", F.lit(0)) < least).count()
    if small:
        raise RuntimeError(f"{small} groups of {out_dir}/released hold fewer than {least} persons; don't publish it")
    return written


def _entries(df: DataFrame, name: str, entry: str) -> DataFrame:
    return df.select(*model.UNIT_KEY, F.expr(entry).alias(name))


def unit_case_files(spark: SparkSession, tables: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every unit's whole record as one JSON document a line, and return
    the documents.

    The five tables are stacked and grouped once, so no join multiplies their
    rows.  Entries are distinct and sorted, so the tables may hold repeated
    rows.  Rows without a unit number belong to no unit; they go to
    ``without_unit``, each once, with the name of their table.
    """
    entries = [
        _entries(tables["units"], "reports", "struct(RPT_TS, VIN, VEH_MAKE_ID, VEH_COLOR_ID, VEH_DMAG_SCL_1_ID)"),
        _entries(tables["persons"], "persons", "struct(PRSN_NBR, RPT_TS, PRSN_TYPE_ID, PRSN_INJRY_SEV_ID, DEATH_CNT)"),
        _entries(tables["charges"], "charges", "struct(PRSN_NBR, CITATION_NBR, CHARGE)"),
        _entries(tables["endorsements"], "endorsements", "DRVR_LIC_ENDORS_ID"),
        _entries(tables["restrictions"], "restrictions", "DRVR_LIC_RESTRIC_ID"),
    ]
    names = [df.columns[-1] for df in entries]
    stacked = entries[0]
    for df in entries[1:]:
        stacked = stacked.unionByName(df, allowMissingColumns=True)
    files = stacked.where(F.col("UNIT_NBR").isNotNull()).groupBy(*model.UNIT_KEY).agg(
        *(F.sort_array(F.collect_set(name)).alias(name) for name in names))
    files.write.options(timestampNTZFormat=CASE_TIME, ignoreNullFields=False).json(f"{out_dir}/case_files")

    loose = None
    for name in model.UNIT_LEVEL_TABLES:
        rows = distinct_rows(tables[name].where(F.col("UNIT_NBR").isNull())).select(F.lit(name).alias("table"), F.to_json(F.struct("*")).alias("record"))
        loose = rows if loose is None else loose.unionByName(rows)
    loose.write.parquet(f"{out_dir}/without_unit")
    return spark.read.schema(files.schema).option("timestampNTZFormat", CASE_TIME).json(f"{out_dir}/case_files")
