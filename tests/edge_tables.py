"""A small hand-checkable set of crash tables with NULLs, ties, repeated
rows and fan-out.  All rows are made up for the tests."""

from __future__ import annotations

import csv
import io

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens import model

PERSONS = """CRASH_ID,UNIT_NBR,PRSN_NBR,PRSN_TYPE_ID,PRSN_GNDR_ID,PRSN_ETHNICITY_ID,PRSN_AIRBAG_ID,PRSN_ALC_RSLT_ID,DEATH_CNT,DRVR_LIC_TYPE_ID,DRVR_LIC_STATE_ID,DRVR_ZIP
1,1,1,DRIVER,MALE,WHITE,NOT DEPLOYED,Positive,1,DRIVER LICENSE,TX,75001
1,1,2,PASSENGER,MALE,HISPANIC,NOT DEPLOYED,Positive,1,NA,TX,75001
1,1,3,PASSENGER,MALE,HISPANIC,DEPLOYED,Positive,1,NA,,
2,1,1,DRIVER,MALE,BLACK,DEPLOYED,Positive,1,DRIVER LICENSE,OK,73001
2,1,2,PASSENGER,MALE,ASIAN,DEPLOYED,Negative,1,NA,OK,
2,1,2,PASSENGER,MALE,ASIAN,DEPLOYED,Negative,1,NA,OK,
3,1,1,DRIVER OF MOTORCYCLE TYPE VEHICLE,MALE,WHITE,NOT DEPLOYED,Negative,1,OCCUPATIONAL,OK,73002
4,1,1,DRIVER,FEMALE,ASIAN,NOT DEPLOYED,Positive,1,DRIVER LICENSE,MA,02134
4,2,1,DRIVER OF MOTORCYCLE TYPE VEHICLE,MALE,UNKNOWN,NA,Negative,0,UNLICENSED,TX,75002
5,1,1,DRIVER,UNKNOWN,WHITE,DEPLOYED,Negative,0,COMMERCIAL DRIVER LICENSE,TX,75003
5,1,2,PASSENGER,FEMALE,WHITE,DEPLOYED,Negative,0,NA,TX,
6,1,1,DRIVER,,,DEPLOYED,Positive,0,DRIVER LICENSE,OK,73003
7,1,1,DRIVER,MALE,WHITE,NOT DEPLOYED,Negative,3,DRIVER LICENSE,NM,87001
"""

UNITS = """CRASH_ID,UNIT_NBR,UNIT_DESC_ID,VEH_BODY_STYL_ID,VEH_MAKE_ID,VEH_COLOR_ID,VEH_HNR_FL,VEH_DMAG_SCL_1_ID,VEH_DMAG_SCL_2_ID,FIN_RESP_TYPE_ID,TOT_INJRY_CNT,DEATH_CNT
1,1,MOTOR VEHICLE,"PASSENGER CAR, 2-DOOR",FORD,RED,Y,DAMAGED 5,DAMAGED 1,LIABILITY INSURANCE POLICY,6,3
1,1,MOTOR VEHICLE,"PASSENGER CAR, 2-DOOR",FORD,RED,Y,DAMAGED 5,DAMAGED 1,LIABILITY INSURANCE POLICY,6,3
2,1,MOTOR VEHICLE,"PASSENGER CAR, 4-DOOR",HONDA,BLU,N,DAMAGED 2,NA,PROOF OF LIABILITY INSURANCE,5,2
3,1,MOTOR VEHICLE,MOTORCYCLE,YAMAHA,BLK,Y,DAMAGED 6,,LIABILITY INSURANCE POLICY,2,1
3,1,MOTOR VEHICLE,MOTORCYCLE,YAMAHA,RED,Y,DAMAGED 6,,LIABILITY INSURANCE POLICY,2,1
4,1,MOTOR VEHICLE,"PASSENGER CAR,4-DOOR",NA,,N,DAMAGED 4,DAMAGED 4,LIABILITY INSURANCE POLICY,3,1
4,2,MOTOR VEHICLE,POLICE MOTORCYCLE,BMW,BLK,Y,DAMAGED 7,,NA,4,0
5,1,MOTOR VEHICLE,UNKNOWN,KIA,BLU,N,,DAMAGED 5,CERTIFICATE OF SELF-INSURANCE,1,0
6,1,TOWED,"PASSENGER CAR, 2-DOOR",KIA,RED,N,DAMAGED 7,,LIABILITY INSURANCE POLICY,50,
7,1,MOTOR VEHICLE,,,RED,N,NO DAMAGE,,LIABILITY INSURANCE POLICY,0,0
"""

CHARGES = """CRASH_ID,UNIT_NBR,CHARGE
1,1,SPEEDING
1,1,SPEEDING IN SCHOOL ZONE
2,1,FAILED TO CONTROL SPEED
3,1,SPEEDING
4,1,SPEEDING
4,2,SPEEDING
5,1,speeding
6,1,SPEEDING
"""

DAMAGES = """CRASH_ID,DAMAGED_PROPERTY
1,
1,""
2,
4,
5,
5,FENCE
6,POLE
"""

TEXT = {"persons": PERSONS, "units": UNITS, "charges": CHARGES, "damages": DAMAGES}


def _rows(text: str) -> tuple[list[str], list[list[str | None]]]:
    reader = csv.reader(io.StringIO(text))
    header = next(reader)
    rows = []
    for raw in reader:
        # An unquoted empty field is NULL; the quoted empty field in DAMAGES
        # stands for the empty string.
        rows.append([None if v == "" else v for v in raw])
    return header, rows


def edge_table(spark: SparkSession, name: str) -> DataFrame:
    """The table with every declared column (absent ones NULL), typed."""
    header, rows = _rows(TEXT[name])
    if name == "damages":
        rows[1][1] = ""
    df = spark.createDataFrame(rows, ", ".join(f"`{h}` string" for h in header))
    schema = model.SCHEMAS[name]
    cols = [(F.col(f.name) if f.name in header else F.lit(None)).cast(f.dataType).alias(f.name)
            for f in schema.fields]
    if name == "persons":
        cols.append(F.col("PRSN_NBR").cast("int").alias("EXTRA_PRSN_NBR"))
    return df.select(*cols)


def edge_tables(spark: SparkSession) -> dict[str, DataFrame]:
    return {name: edge_table(spark, name).dropDuplicates() for name in TEXT}
