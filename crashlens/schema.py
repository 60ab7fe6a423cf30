"""Table names, column lists, declared types and the fixed value lists.

The value lists below are part of the answers: changing one changes results.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Table names as stored, and the names a loading manifest uses for them.
TABLES = ("units", "primary_person", "charges", "damages", "endorsements", "restrictions")
MANIFEST_NAMES = {
    "Units": "units",
    "Primary_Person": "primary_person",
    "Charges": "charges",
    "Damages": "damages",
    "Endorse": "endorsements",
    "Restrict": "restrictions",
}

UNIT_KEY = ("CRASH_ID", "UNIT_NBR")
PERSON_KEY = ("CRASH_ID", "UNIT_NBR", "PRSN_NBR")

# Columns of units in table order; the latest-version tie rule compares them
# in this order.
UNIT_COLUMNS = (
    "CRASH_ID", "UNIT_NBR", "UNIT_DESC_ID", "VEH_PARKED_FL", "VEH_HNR_FL",
    "VEH_LIC_STATE_ID", "VIN", "VEH_MOD_YEAR", "VEH_COLOR_ID", "VEH_MAKE_ID",
    "VEH_MOD_ID", "VEH_BODY_STYL_ID", "OWNR_ZIP", "FIN_RESP_PROOF_ID",
    "FIN_RESP_TYPE_ID", "VEH_DMAG_AREA_1_ID", "VEH_DMAG_SCL_1_ID",
    "VEH_DMAG_AREA_2_ID", "VEH_DMAG_SCL_2_ID", "CONTRIB_FACTR_1_ID",
    "CONTRIB_FACTR_2_ID", "TOT_INJRY_CNT", "DEATH_CNT", "CRASH_DATE", "LOAD_TS",
)

# Declared types by column name, used when reading CSV. Columns not listed
# here are read as text and kept.
DECLARED_TYPES: dict[str, T.DataType] = {
    "CRASH_ID": T.LongType(),
    "UNIT_NBR": T.IntegerType(),
    "PRSN_NBR": T.IntegerType(),
    "VEH_MOD_YEAR": T.IntegerType(),
    "PRSN_AGE": T.IntegerType(),
    "TOT_INJRY_CNT": T.IntegerType(),
    "DEATH_CNT": T.IntegerType(),
    "PRSN_BAC_TEST_RSLT": T.DoubleType(),
    "CRASH_DATE": T.DateType(),
    "LOAD_TS": T.TimestampType(),
}

# Text tokens that mean "missing" in the exploratory analyses: the default
# missing-value markers of a common CSV reader. Matching is exact.
MISSING_TOKENS = (
    "", "NA", "N/A", "n/a", "<NA>", "#NA", "#N/A", "#N/A N/A", "NULL", "null",
    "None", "NaN", "nan", "-NaN", "-nan", "1.#IND", "-1.#IND", "1.#QNAN", "-1.#QNAN",
)

# Body-style values that say nothing about the vehicle (note the two spaces).
BODY_STYLE_PLACEHOLDERS = ("NA", "NOT REPORTED", "OTHER  (EXPLAIN IN NARRATIVE)", "UNKNOWN")
# Ethnicity values that say nothing about the person.
ETHNICITY_PLACEHOLDERS = ("NA", "UNKNOWN")
# Licence types that count as a licensed driver.
LICENSED_TYPES = ("DRIVER LICENSE", "COMMERCIAL DRIVER LIC.")
# Damage-scale values excluded from the "heavily damaged" test.
DAMAGE_SCALE_EXCLUDED = ("NA", "INVALID VALUE")
# Damage scales above this text, in binary order, count as heavy damage.
DAMAGE_SCALE_THRESHOLD = "DAMAGED 4"

# Text columns of each table, used to state missing-token rules in SQL.
TEXT_COLUMNS = {
    "units": tuple(c for c in UNIT_COLUMNS if c not in (
        "CRASH_ID", "UNIT_NBR", "VEH_MOD_YEAR", "TOT_INJRY_CNT", "DEATH_CNT", "CRASH_DATE", "LOAD_TS")),
    "primary_person": (
        "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_HELMET_ID",
        "PRSN_ALC_RSLT_ID", "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP"),
    "charges": ("CHARGE", "CITATION_NBR"),
    "damages": ("DAMAGED_PROPERTY",),
    "endorsements": ("DRVR_LIC_ENDORS_ID",),
    "restrictions": ("DRVR_LIC_RESTRIC_ID",),
}

# Columns of every table in table order.
TABLE_COLUMNS = {
    "units": UNIT_COLUMNS,
    "primary_person": (
        "CRASH_ID", "UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_INJRY_SEV_ID", "PRSN_AGE",
        "PRSN_ETHNICITY_ID", "PRSN_GNDR_ID", "PRSN_HELMET_ID", "PRSN_ALC_RSLT_ID", "PRSN_BAC_TEST_RSLT",
        "DRVR_LIC_TYPE_ID", "DRVR_LIC_STATE_ID", "DRVR_LIC_CLS_ID", "DRVR_ZIP", "TOT_INJRY_CNT",
        "DEATH_CNT", "LOAD_TS"),
    "charges": ("CRASH_ID", "UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR", "LOAD_TS"),
    "damages": ("CRASH_ID", "DAMAGED_PROPERTY", "LOAD_TS"),
    "endorsements": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_ENDORS_ID"),
    "restrictions": ("CRASH_ID", "UNIT_NBR", "DRVR_LIC_RESTRIC_ID"),
}
