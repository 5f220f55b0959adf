"""Flatten nested patient documents into tables. Documents are self-contained, so flattening needs no shuffle."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    concat,
    isnotnull,
    lit,
    posexplode_outer,
    when,
)

from sproutline.functions.dates import postmenstrual_age, parse_extended_json_date
from sproutline.functions.values import all_of, all_not_null, nan_to_null
from sproutline.operators.joins import skew_safe_join
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH,
    BIRTH_TIMESTAMP,
    BIRTH_WEIGHT,
    CODE,
    GESTATION_DAYS,
    HEAD_CIRCUMFERENCE,
    HOSPITAL_DAYS,
    LENGTH,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    SEX,
    SITE,
    VISIT_ID,
    VISIT_FIELDS,
    VISIT_MEASURES,
    VISIT_TIMESTAMP,
    VISITS,
    WEIGHT,
)

# A section is complete only if all of its fields are non-null.
IDENTITY_FIELDS = (BIRTH_TIMESTAMP, BIRTH_WEIGHT, SEX, SITE)
NEWBORN_EXAM_FIELDS = ("ERN_Talla", "ERN_PC")
HOSPITAL_STAY_FIELDS = (HOSPITAL_DAYS,)
GESTATIONAL_AGE_FIELDS = (GESTATION_DAYS, "EIP_EG_Selecciono")
SECTIONS = (
    IDENTITY_FIELDS,
    NEWBORN_EXAM_FIELDS,
    HOSPITAL_STAY_FIELDS,
    GESTATIONAL_AGE_FIELDS,
)
IDENTITY_CODE_FIELDS = (CODE, SITE)


def flatten_documents(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Flatten each document into one typed row and append ``extra_cols``. Fields are independently nullable."""
    gestation_path = "Pediatria.ExamenInicialPediatria.EIP_EdadGestacionalAlNacer"
    return documents.select(
        col("_id").alias(PATIENT_ID),
        parse_extended_json_date(col(f"Identificacion.{BIRTH_TIMESTAMP}")).alias(
            BIRTH_TIMESTAMP
        ),
        nan_to_null(f"Identificacion.{BIRTH_WEIGHT}").alias(BIRTH_WEIGHT),
        f"Identificacion.{SEX}",
        f"Identificacion.{SITE}",
        *(
            nan_to_null(f"ExamenRecienNacido.{name}").alias(name)
            for name in NEWBORN_EXAM_FIELDS
        ),
        f"HospitalizacionDiagnostico.{HOSPITAL_DAYS}",
        *(f"{gestation_path}.{name}" for name in GESTATIONAL_AGE_FIELDS),
        *extra_cols,
    )


def birth_records(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Apply :func:`flatten_documents` and null out all fields of any incomplete section."""
    is_complete = {section: all_not_null(section) for section in SECTIONS}
    masked_cols = {
        name: when(is_complete[section], col(name))
        for section in SECTIONS
        for name in section
    }
    return flatten_documents(documents, *extra_cols).withColumns(masked_cols)


def extract_complete_section(
    documents: DataFrame, section: tuple[str, ...], *extra_cols: str
) -> DataFrame:
    """Select one of the ``SECTIONS`` and ``extra_cols`` for patients with no nulls in that section."""
    return (
        flatten_documents(documents)
        .filter(all_not_null(section))
        .select(PATIENT_ID, *section, *extra_cols)
    )


def flatten_code_documents(code_documents: DataFrame) -> DataFrame:
    """Flatten each code document into its code, site and any other schema fields, keeping nulls."""
    return code_documents.select(col("_id").alias(PATIENT_ID), "Identificacion.*")


def identity_codes(code_documents: DataFrame) -> DataFrame:
    """Return code records with no null fields, since a code only identifies a patient within a site."""
    return flatten_code_documents(code_documents).dropna()


def extract_visit_fields(visit: Column) -> dict[str, Column]:
    """Return the typed columns of a visit struct, keyed by field name."""
    measures = {name: nan_to_null(visit[name]) for name in VISIT_MEASURES}
    return {
        VISIT_ID: visit[VISIT_ID],
        VISIT_TIMESTAMP: parse_extended_json_date(visit[VISIT_TIMESTAMP]),
        **measures,
    }


def is_complete_visit(visit: Column) -> Column:
    """Check whether a visit struct has an ID, a timestamp and all three measures."""
    return all_of(field.isNotNull() for field in extract_visit_fields(visit).values())


def visit_count(visits: Column | str = VISITS) -> Column:
    """Return the size of the visits array, or 0 if it is null."""
    return coalesce(array_size(visits), lit(0)).cast("long")


def explode_visits(documents: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Explode the visits array into one row per visit, with a 1-based ``position``.

    A document without visits produces one row with null visit fields so that it can be audited.
    """
    visit_generator = posexplode_outer(VISITS).alias("position", "_visit")
    exploded = documents.select(
        col("_id").alias(PATIENT_ID), *extra_cols, visit_generator
    )
    position = (col("position") + 1).cast("long")
    return exploded.withColumns(
        {"position": position, **extract_visit_fields(col("_visit"))}
    ).drop("_visit")


def complete_visits(documents: DataFrame) -> DataFrame:
    """Return visits with an ID, a timestamp and all three measures. Values are not range-checked."""
    return explode_visits(documents).filter(all_not_null(VISIT_FIELDS))


def visit_age() -> Column:
    """Compute the postmenstrual age at a visit. Requires the :func:`birth_records` columns."""
    return postmenstrual_age(VISIT_TIMESTAMP, BIRTH_TIMESTAMP, col(GESTATION_DAYS))


def measurements(documents: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per complete visit, plus a birth row for each document with a complete identity section.

    Age is null if the identity or gestational age section is incomplete; validation drops those rows later.
    A null placeholder for the birth is prepended to the visits array so that one scan yields both row types.
    """
    visit_generator = posexplode_outer(concat(array(lit(None)), VISITS)).alias(
        "_place", "_visit"
    )
    exploded = birth_records(documents, VISITS, *extra_cols).select(
        "*", visit_generator
    )
    is_visit = coalesce("_place", lit(0)) > 0
    visit_cols = _visit_measurement_columns()
    birth_cols = _birth_measurement_columns()
    measurement_cols = [
        when(is_visit, visit_cols[name]).otherwise(birth_cols[name]).alias(name)
        for name in visit_cols
    ]
    return (
        exploded.withColumns(extract_visit_fields(col("_visit")))
        .filter(
            when(is_visit, all_not_null(VISIT_FIELDS)).otherwise(
                isnotnull(BIRTH_TIMESTAMP)
            )
        )
        .select(PATIENT_ID, *measurement_cols, *extra_cols)
    )


def build_measurements_from_visits(births: DataFrame, visits: DataFrame) -> DataFrame:
    """Build the :func:`measurements` table from :func:`birth_records` output and complete visits."""

    def select_measurements(df: DataFrame, columns: dict[str, Column]) -> DataFrame:
        return df.select(
            PATIENT_ID, *(column.alias(name) for name, column in columns.items())
        )

    enriched_visits = skew_safe_join(
        visits, births.select(PATIENT_ID, BIRTH_TIMESTAMP, GESTATION_DAYS), [PATIENT_ID]
    )
    dated_births = births.filter(isnotnull(BIRTH_TIMESTAMP))
    return select_measurements(
        enriched_visits, _visit_measurement_columns()
    ).unionByName(select_measurements(dated_births, _birth_measurement_columns()))


def _visit_measurement_columns() -> dict[str, Column]:
    return {
        MEASUREMENT_NUMBER: col(VISIT_ID),
        LENGTH: col("AN_Talla"),
        WEIGHT: col("AN_Peso"),
        HEAD_CIRCUMFERENCE: col("AN_PC"),
        AGE_DAYS: visit_age(),
    }


def _birth_measurement_columns() -> dict[str, Column]:
    return {
        MEASUREMENT_NUMBER: lit(BIRTH).cast("long"),
        LENGTH: col("ERN_Talla"),
        WEIGHT: col(BIRTH_WEIGHT),
        HEAD_CIRCUMFERENCE: col("ERN_PC"),
        AGE_DAYS: col(GESTATION_DAYS),
    }
