"""Table schemas and code lists.

The six extracts and two further tables are described by their declared column types.  Readers bind
columns by header name and cast to these types; analyses rely only on the
columns listed here.  Code lists are the exact, case-sensitive labels the
standard analyses match on.
"""

from __future__ import annotations

from pyspark.sql import types as T

UNIT_KEY = ["CRASH_ID", "UNIT_NBR"]
PERSON_KEY = [*UNIT_KEY, "PRSN_NBR"]

_S = T.StringType()
_I = T.IntegerType()
_L = T.LongType()
_TS = T.TimestampNTZType()


def _struct(cols: list[tuple[str, T.DataType]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


PERSONS = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I),
    ("PRSN_TYPE_ID", _S), ("PRSN_INJRY_SEV_ID", _S), ("PRSN_AGE", _I),
    ("PRSN_ETHNICITY_ID", _S), ("PRSN_GNDR_ID", _S), ("PRSN_REST_ID", _S),
    ("PRSN_AIRBAG_ID", _S), ("PRSN_HELMET_ID", _S), ("PRSN_ALC_RSLT_ID", _S),
    ("DEATH_CNT", _I), ("DRVR_LIC_TYPE_ID", _S), ("DRVR_LIC_STATE_ID", _S),
    ("DRVR_ZIP", _S), ("RPT_TS", _TS),
])

UNITS = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("UNIT_DESC_ID", _S),
    ("VEH_PARKED_FL", _S), ("VEH_HNR_FL", _S), ("VEH_LIC_STATE_ID", _S),
    ("VIN", _S), ("VEH_MOD_YEAR", _I), ("VEH_COLOR_ID", _S),
    ("VEH_MAKE_ID", _S), ("VEH_BODY_STYL_ID", _S), ("FIN_RESP_TYPE_ID", _S),
    ("VEH_DMAG_SCL_1_ID", _S), ("VEH_DMAG_SCL_2_ID", _S),
    ("CONTRIB_FACTR_1_ID", _S), ("TOT_INJRY_CNT", _I), ("DEATH_CNT", _I),
    ("CRASH_TS", _TS), ("RPT_TS", _TS),
])

CHARGES = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("CHARGE", _S),
    ("CITATION_NBR", _S), ("RPT_TS", _TS),
])

DAMAGES = _struct([("CRASH_ID", _L), ("DAMAGED_PROPERTY", _S)])

ENDORSEMENTS = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_ENDORS_ID", _S),
])

RESTRICTIONS = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("DRVR_LIC_RESTRIC_ID", _S),
])

SCHEMAS: dict[str, T.StructType] = {
    "persons": PERSONS,
    "units": UNITS,
    "charges": CHARGES,
    "damages": DAMAGES,
    "endorsements": ENDORSEMENTS,
    "restrictions": RESTRICTIONS,
}

PERSON_DETAILS = _struct([
    ("CRASH_ID", _L), ("UNIT_NBR", _I), ("PRSN_NBR", _I), ("LIC_HOLDER_ID", _L),
    ("PRSN_OCCPNT_POS_ID", _S), ("PRSN_EJCT_ID", _S), ("PRSN_EXTRIC_FL", _S),
    ("SEAT_DELTA_V", T.DoubleType()),
])

CRASH_SITES = _struct([
    ("CRASH_ID", _L), ("CNTY_NM", _S), ("CITY_NM", _S), ("ROAD_TYPE_ID", _S),
    ("CRASH_SPEED_LIMIT", _I),
])

# Tables that add to the six extracts: persons' details and where crashes happened.
FURTHER_SCHEMAS: dict[str, T.StructType] = {
    "person_details": PERSON_DETAILS,
    "crash_sites": CRASH_SITES,
}

# The four extracts the standard report reads, and the columns it uses.
REPORT_COLUMNS = {
    "persons": [
        "CRASH_ID", "UNIT_NBR", "PRSN_TYPE_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID",
        "PRSN_ALC_RSLT_ID", "DEATH_CNT", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_ZIP",
    ],
    "units": [
        "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_HNR_FL", "VEH_COLOR_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID",
        "FIN_RESP_TYPE_ID", "VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID", "TOT_INJRY_CNT", "DEATH_CNT",
    ],
    "charges": ["CRASH_ID", "UNIT_NBR", "CHARGE"],
    "damages": ["CRASH_ID", "DAMAGED_PROPERTY"],
}
REPORT_TABLES = list(REPORT_COLUMNS)

# Tables whose rows belong to a unit (and so carry UNIT_NBR).
UNIT_LEVEL_TABLES = ["persons", "units", "charges", "endorsements", "restrictions"]

# Code lists matched exactly by the standard analyses.
# Body styles counted as two-wheelers.
TWO_WHEELERS = ["MOTORCYCLE", "POLICE MOTORCYCLE"]
# Person types that are drivers.
DRIVERS = ["DRIVER", "DRIVER OF MOTORCYCLE TYPE VEHICLE"]
# Licence types that count as a valid licence.
LICENSES = ["COMMERCIAL DRIVER LICENSE", "DRIVER LICENSE", "OCCUPATIONAL"]
# Body styles left out of the body-style breakdown.
EXCLUDED_STYLES = ["UNKNOWN", "NOT REPORTED", "NA", "OTHER (EXPLAIN IN NARRATIVE)"]
# Ethnicities left out of the body-style breakdown.
EXCLUDED_ETHNICITIES = ["NA", "UNKNOWN"]
# Financial-responsibility types that count as insured.
INSURED = [
    "CERTIFICATE OF SELF-INSURANCE",
    "LIABILITY INSURANCE POLICY",
    "PROOF OF LIABILITY INSURANCE",
]
# Passenger-car body styles of the alcohol analysis; the four-door label is
# matched without a space after the comma, as in the standard report.
CARS = ["PASSENGER CAR, 2-DOOR", "PASSENGER CAR,4-DOOR"]
# Both spellings of the four-door passenger car, plus the two-door one.
CARS_ANY_SPELLING = [
    "PASSENGER CAR, 2-DOOR", "PASSENGER CAR, 4-DOOR", "PASSENGER CAR,4-DOOR",
]
# Contributing factors that name alcohol.
ALCOHOL_FACTORS = ["UNDER INFLUENCE - ALCOHOL", "HAD BEEN DRINKING"]
# Damage-scale text bound of the insured-damage analysis (text comparison).
DAMAGE_TEXT_BOUND = "DAMAGED 4"
# Offence keywords counted by the charge keyword report.
CHARGE_KEYWORDS = [
    "SPEEDING", "SPEED", "INTOXICATED", "DWI", "INSURANCE",
    "FINANCIAL RESPONSIBILITY", "LICENSE", "SEAT BELT", "SCENE",
]
# Coded columns checked for case and padding variants.
CODE_COLUMNS = {
    "persons": [
        "PRSN_TYPE_ID", "PRSN_GNDR_ID", "PRSN_AIRBAG_ID", "PRSN_ALC_RSLT_ID",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID",
    ],
    "units": ["VEH_MAKE_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "FIN_RESP_TYPE_ID"],
}


def key_columns(table: str) -> list[str]:
    """The key a row of ``table`` hangs from: the unit key, or CRASH_ID."""
    return list(UNIT_KEY) if table in UNIT_LEVEL_TABLES else ["CRASH_ID"]
