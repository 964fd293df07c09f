"""Fixed schemas of the hospital record tables.

Readers always apply these schemas instead of inferring them, so a file whose physical types drift still
produces the same logical table, and column pruning / predicate pushdown work from the first scan.
Times are naive timestamps (``TIMESTAMP_NTZ``); ids are 64-bit.
"""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


L, D, I, S, T = LongType(), DoubleType(), IntegerType(), StringType(), TimestampNTZType()

SCHEMAS: dict[str, StructType] = {
    "patients": _schema(("subject_id", L), ("gender", S), ("dob", T), ("dod", T)),
    "admissions": _schema(
        ("hadm_id", L), ("subject_id", L), ("admittime", T), ("dischtime", T), ("deathtime", T),
        ("admission_type", S), ("ethnicity", S), ("hospital_expire_flag", I),
    ),
    "diagnoses_icd": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd9_code", S)),
    "procedures_icd": _schema(("row_id", L), ("subject_id", L), ("hadm_id", L), ("seq_num", I), ("icd9_code", S)),
    "chart_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("charttime", T), ("storetime", T),
        ("value", S), ("valuenum", D), ("valueuom", S), ("error", I),
    ),
    "lab_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", D), ("itemid", L), ("charttime", T), ("value", S),
        ("valuenum", D), ("valueuom", S), ("flag", S),
    ),
    "input_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("starttime", T), ("endtime", T),
        ("amount", D), ("amountuom", S), ("rate", D), ("patientweight", D), ("statusdescription", S),
    ),
    "output_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("charttime", T), ("value", D),
        ("valueuom", S),
    ),
    "procedure_events": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("itemid", L), ("starttime", T), ("endtime", T),
        ("value", D), ("statusdescription", S),
    ),
    "prescriptions": _schema(
        ("row_id", L), ("subject_id", L), ("hadm_id", L), ("startdate", T), ("enddate", T), ("drug", S),
        ("ndc", S), ("dose_val_rx", S), ("route", S),
    ),
    "item_dictionary": _schema(("itemid", L), ("label", S), ("category", S), ("linksto", S), ("unitname", S)),
}
