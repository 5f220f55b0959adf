"""Column names and schema definitions.

Columns keep the Spanish names of the clinical record, so that existing charts can read the results.
"Age" always means post-menstrual age: gestational days at birth plus days since birth.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

PATIENT_ID = "Paciente_ID"
SEX = "Iden_Sexo"
SITE = "Iden_Sede"
CODE = "Iden_Codigo"
SITE_AND_CODE = (SITE, CODE)
BIRTH_TIMESTAMP = "Iden_FechaParto"
BIRTH_WEIGHT = "Iden_PesoParto"
GESTATION_DAYS = "EIP_EG_DiasTotales"
HOSPITAL_DAYS = "HD_TotalDiasHospital"

VISITS = "Antropometria"
VISIT_ID = "V_id"
VISIT_TIMESTAMP = "AN_timestamp"
VISIT_MEASURES = ("AN_Talla", "AN_Peso", "AN_PC")
VISIT_FIELDS = (VISIT_ID, VISIT_TIMESTAMP, *VISIT_MEASURES)

MEASUREMENT_NUMBER = "AC_Num"
AGE_DAYS = "AC_EG_Dias"
WEEK = "Semana"
WEIGHT = "AC_Peso"
LENGTH = "AC_Talla"
HEAD_CIRCUMFERENCE = "AC_PC"
MEASURE_COLUMNS = (WEIGHT, LENGTH, HEAD_CIRCUMFERENCE)

# Measurement numbers for birth and for arrival at the outpatient programme.
BIRTH, ARRIVAL = 0, 1

# Maps the clinical record's sex codes to the labels used in growth curve file names.
SEX_NAMES = {1: "ninos", 2: "ninas"}
UNDEFINED_SEX = 3

# Term, and 3, 6 and 12 months of corrected age.
TERM_DAY = 280
TERM_WEEK = 40
THREE_MONTHS = 53
SIX_MONTHS = 66
ONE_YEAR = 92
MILESTONE_WEEKS = (TERM_WEEK, THREE_MONTHS, SIX_MONTHS, ONE_YEAR)

# Variables of the feeding and oxygen sheet: age at weaning from oxygen, oxygen at entry, weight at
# weaning, any breast milk (algoLM) and exclusive breastfeeding (LME) at 40 weeks, 3 months and 6 months.
FEEDING_VARIABLES = (
    "edaddestete",
    "oxigenoalaentrada",
    "pesodesteteoxigeno",
    "algoLM3meses",
    "algoLM6meses",
    "algoLM40sem",
    "LME40",
    "LME3m",
    "LME6m",
)

# Maps each milestone week to its (exclusive breastfeeding, any breast milk) columns.
FEEDING_ANSWERS = {
    TERM_WEEK: ("LME40", "algoLM40sem"),
    THREE_MONTHS: ("LME3m", "algoLM3meses"),
    SIX_MONTHS: ("LME6m", "algoLM6meses"),
}


class Measure(NamedTuple):
    """Metadata for a measure recorded at every visit: weight, length or head circumference."""

    name: str
    label: str
    column: str
    visit_column: str
    plausible_above: int
    units_per_curve_unit: int


# Weight is recorded in grams but charted in kilograms; length and head circumference are always in centimetres.
WEIGHT_MEASURE = Measure("peso", "Peso", WEIGHT, "AN_Peso", 500, 1000)
LENGTH_MEASURE = Measure("talla", "Talla", LENGTH, "AN_Talla", 25, 1)
HEAD_MEASURE = Measure("pc", "PC", HEAD_CIRCUMFERENCE, "AN_PC", 15, 1)
MEASURES = (WEIGHT_MEASURE, LENGTH_MEASURE, HEAD_MEASURE)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
BOOLEAN = BooleanType()
TIMESTAMP = TimestampType()


def build_schema(*bases: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of ``bases`` followed by the given nullable fields."""
    base_fields = [field for base in bases for field in base]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


EXTENDED_JSON_DATE_SCHEMA = build_schema(
    **{"$date": build_schema(**{"$numberLong": STRING})}
)

PATIENT_DOCUMENT_SCHEMA = build_schema(
    _id=STRING,
    Identificacion=build_schema(
        Iden_FechaParto=EXTENDED_JSON_DATE_SCHEMA,
        Iden_PesoParto=DOUBLE,
        Iden_Sexo=LONG,
        Iden_Sede=LONG,
    ),
    ExamenRecienNacido=build_schema(ERN_Talla=DOUBLE, ERN_PC=DOUBLE),
    HospitalizacionDiagnostico=build_schema(HD_TotalDiasHospital=LONG),
    Pediatria=build_schema(
        ExamenInicialPediatria=build_schema(
            EIP_EdadGestacionalAlNacer=build_schema(
                EIP_EG_DiasTotales=LONG, EIP_EG_Selecciono=STRING
            )
        )
    ),
    Antropometria=ArrayType(
        build_schema(
            V_id=LONG,
            AN_timestamp=EXTENDED_JSON_DATE_SCHEMA,
            AN_Talla=DOUBLE,
            AN_Peso=DOUBLE,
            AN_PC=DOUBLE,
        )
    ),
    Notas=STRING,
)

CODE_DOCUMENT_SCHEMA = build_schema(
    _id=STRING, Identificacion=build_schema(Iden_Codigo=LONG, Iden_Sede=LONG)
)

FEEDING_VALUES_SCHEMA = build_schema(**dict.fromkeys(FEEDING_VARIABLES, DOUBLE))
RAW_FEEDING_SCHEMA = build_schema(
    **dict.fromkeys((CODE, SITE, *FEEDING_VARIABLES), STRING)
)
WORKBOOK_FILE_SCHEMA = build_schema(
    path=STRING, delivered_at=TIMESTAMP, content=BinaryType()
)

PATIENT_EXPORT_SCHEMA = build_schema(export_id=LONG, exported_at=TIMESTAMP, line=STRING)

VISIT_VALUES_SCHEMA = build_schema(
    V_id=LONG, AN_timestamp=TIMESTAMP, AN_Talla=DOUBLE, AN_Peso=DOUBLE, AN_PC=DOUBLE
)
PATIENT_VISIT_SCHEMA = build_schema(
    build_schema(Paciente_ID=STRING), VISIT_VALUES_SCHEMA
)
VISIT_FEED_SCHEMA = build_schema(
    build_schema(feed_id=LONG, Paciente_ID=STRING, Iden_Sede=LONG),
    VISIT_VALUES_SCHEMA,
    received_at=TIMESTAMP,
)

MEASUREMENT_SCHEMA = build_schema(
    Paciente_ID=STRING,
    AC_Num=LONG,
    AC_Talla=DOUBLE,
    AC_Peso=DOUBLE,
    AC_PC=DOUBLE,
    AC_EG_Dias=LONG,
)

ENRICHED_PATIENT_SCHEMA = build_schema(
    build_schema(
        Paciente_ID=STRING,
        Iden_Sexo=LONG,
        HD_TotalDiasHospital=LONG,
        Iden_Sede=LONG,
        Iden_Codigo=LONG,
    ),
    FEEDING_VALUES_SCHEMA,
)

BAND_LABEL_SUFFIXES = ("color", "min", "max")
BAND_LABEL_COLUMNS = tuple(
    f"{column}_{suffix}" for column in MEASURE_COLUMNS for suffix in BAND_LABEL_SUFFIXES
)
WEEKLY_SERIES_SCHEMA = build_schema(
    Paciente_ID=STRING,
    Semana=LONG,
    AC_Peso=DOUBLE,
    AC_PC=DOUBLE,
    AC_Talla=DOUBLE,
    AC_EG_Dias=LONG,
    AC_Num=LONG,
)
WEEKLY_BANDS_SCHEMA = build_schema(
    WEEKLY_SERIES_SCHEMA, **dict.fromkeys(BAND_LABEL_COLUMNS, STRING)
)

# Threshold columns of the standard deviation (SD) curves, from -3 to +3 SD.
SD_COLUMNS = ("des_3Neg", "des_2Neg", "des_1Neg", "des_0", "des_1", "des_2", "des_3")

SD_CURVE_SCHEMA = build_schema(
    standard=STRING,
    sex=STRING,
    measure=STRING,
    days=LONG,
    **dict.fromkeys(SD_COLUMNS, DOUBLE),
)
PERCENTILE_CURVE_SCHEMA = build_schema(
    sex=STRING, measure=STRING, days=LONG, p10=DOUBLE
)
CURVE_FILE_SCHEMA = build_schema(path=STRING, content=STRING)
