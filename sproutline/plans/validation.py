"""Cohort selection, validation rules and reporting of rejected rows.

The cohort consists of the patients whose sex is not "undefined" and who have a valid measurement both
at birth and on arrival at the programme.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    explode,
    format_string,
    inline,
    isnotnull,
    lit,
    printf,
    struct,
    when,
)

from sproutline.functions.plausibility import (
    MIN_AGE_DAYS,
    has_defined_sex,
    is_plausible,
    is_valid_measurement,
)
from sproutline.functions.values import all_of, any_of, nan_to_null
from sproutline.operators.joins import skew_safe_join
from sproutline.schemas import (
    AGE_DAYS,
    ARRIVAL,
    BIRTH,
    HEAD_CIRCUMFERENCE,
    LENGTH,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    HEAD_MEASURE,
    WEIGHT_MEASURE,
    SEX,
    LENGTH_MEASURE,
    WEIGHT,
)
from sproutline.sources.reports import build_report_lines
from sproutline.storage import materialise
from sproutline.summaries import create_small_dataframe

# Templates for the validation report. The wording is fixed.
PATIENT_HEADING_TEMPLATE = "Filas pacientes eliminadas por %s: %s"
PATIENT_ENTRY_TEMPLATE = "paciente con id %s eliminado "
MEASUREMENT_HEADING_TEMPLATE = "Filas antropometrias eliminadas por %s: %s"
MEASUREMENT_ENTRY_TEMPLATE = "ant %s de paciente %s eliminada"


class ValidationRule(NamedTuple):
    """A numbered validation rule. A row fails unless ``passes`` is true, so nulls also fail range rules."""

    number: int
    name: str
    passes: Column

    @property
    def fails(self) -> Column:
        return ~self.passes.eqNullSafe(True)

    def labelled(self, *columns: Column) -> Column:
        """Return a struct of the rule's number and name, followed by ``columns``."""
        number = lit(self.number).cast("long")
        name = lit(self.name)
        return struct(number.alias("rule_no"), name.alias("rule"), *columns)


def get_patient_rules() -> list[ValidationRule]:
    """Return the rules for patient rows joined to their :func:`milestone_aggregates`.

    Rule names keep their published spelling.
    """
    return [
        ValidationRule(1, "Sexo no es 3", has_defined_sex()),
        ValidationRule(
            2,
            "No tiene antopometria de nacimiento o esta no tiene valores validos",
            col("has_birth"),
        ),
        ValidationRule(
            3,
            "No tiene anrtopometria de llegada o esta no tiene valores validos",
            col("has_arrival"),
        ),
    ]


def get_measurement_rules() -> list[ValidationRule]:
    """Return the rules for measurement rows.

    The last rule requires the ``in_cohort`` column; the others define a valid measurement.
    """
    return [
        ValidationRule(4, "edad < 171", col(AGE_DAYS) >= MIN_AGE_DAYS),
        ValidationRule(5, "nacimiento nulo", isnotnull(AGE_DAYS)),
        ValidationRule(6, "peso nulo", nan_to_null(WEIGHT).isNotNull()),
        ValidationRule(7, "pc nulo", nan_to_null(HEAD_CIRCUMFERENCE).isNotNull()),
        ValidationRule(8, "talla nula", nan_to_null(LENGTH).isNotNull()),
        ValidationRule(9, "peso < 500 gr", is_plausible(WEIGHT, WEIGHT_MEASURE)),
        ValidationRule(
            10, "pc < 15 cm", is_plausible(HEAD_CIRCUMFERENCE, HEAD_MEASURE)
        ),
        ValidationRule(11, "talla < 25 cm", is_plausible(LENGTH, LENGTH_MEASURE)),
        ValidationRule(12, "no tiene datos paciente", col("in_cohort")),
    ]


def filter_valid_measurements(measurements: DataFrame) -> DataFrame:
    """Return the rows with a plausible age, weight, length and head circumference."""
    return measurements.filter(is_valid_measurement())


def filter_milestone_rows(measurements: DataFrame) -> DataFrame:
    """Return the valid birth and arrival measurements."""
    return filter_valid_measurements(measurements).filter(
        col(MEASUREMENT_NUMBER).isin(BIRTH, ARRIVAL)
    )


def milestone_aggregates(measurement_number: Column | None = None) -> list[Column]:
    """Return the ``has_birth`` and ``has_arrival`` aggregate expressions for grouped valid measurements.

    Jobs that already group measurements by patient can add these to identify the cohort without a
    second pass.
    """
    measurement_number = (
        col(MEASUREMENT_NUMBER) if measurement_number is None else measurement_number
    )
    return [
        bool_or(measurement_number == BIRTH).alias("has_birth"),
        bool_or(measurement_number == ARRIVAL).alias("has_arrival"),
    ]


def compute_patient_milestones(measurements: DataFrame) -> DataFrame:
    """Compute :func:`milestone_aggregates` for each patient with a valid birth or arrival measurement."""
    return (
        filter_milestone_rows(measurements)
        .groupBy(PATIENT_ID)
        .agg(*milestone_aggregates())
    )


def filter_to_cohort(summaries: DataFrame, patients: DataFrame) -> DataFrame:
    """Filter rows with :func:`milestone_aggregates` columns to the cohort and join the patient columns."""
    eligible = summaries.filter(col("has_birth") & col("has_arrival")).drop(
        "has_birth", "has_arrival"
    )
    return eligible.join(patients.filter(has_defined_sex()), PATIENT_ID)


def validated_patients(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Return the rows of ``patients`` that belong to the cohort."""
    eligible = compute_patient_milestones(measurements).filter(
        col("has_birth") & col("has_arrival")
    )
    return patients.filter(has_defined_sex()).join(eligible, PATIENT_ID, "left_semi")


def validated_measurements(
    measurements: DataFrame, patients: DataFrame, *patient_columns: str
) -> DataFrame:
    """Return the cohort's valid measurements with ``patient_columns`` appended."""
    cohort = validated_patients(measurements, patients).select(
        PATIENT_ID, *patient_columns
    )
    return skew_safe_join(filter_valid_measurements(measurements), cohort, [PATIENT_ID])


def validation_failures(
    measurements: DataFrame, patients: DataFrame, milestones: DataFrame | None = None
) -> DataFrame:
    """Return one row per failed rule for each patient or measurement.

    ``milestones`` is an optional materialised result of :func:`compute_patient_milestones` to reuse.
    """

    def apply_rules(
        df: DataFrame, rules: list[ValidationRule], measurement_number: Column
    ) -> DataFrame:
        failed_rule = explode(
            array(*(when(rule.fails, rule.labelled()) for rule in rules))
        )
        invalid_rows = df.filter(any_of(rule.fails for rule in rules))
        exploded = invalid_rows.select(
            failed_rule.alias("failed"),
            PATIENT_ID,
            measurement_number.alias(MEASUREMENT_NUMBER),
        )
        return exploded.filter(isnotnull("failed")).select(
            "failed.*", PATIENT_ID, MEASUREMENT_NUMBER
        )

    milestones = (
        materialise(compute_patient_milestones(measurements))
        if milestones is None
        else milestones
    )
    flagged_patients = patients.join(milestones, PATIENT_ID, "left")
    cohort = filter_to_cohort(milestones, patients).select(
        PATIENT_ID, lit(True).alias("in_cohort")
    )
    flagged_measurements = skew_safe_join(measurements, cohort, [PATIENT_ID], "left")
    return apply_rules(
        flagged_patients, get_patient_rules(), lit(None).cast("long")
    ).unionByName(
        apply_rules(
            flagged_measurements, get_measurement_rules(), col(MEASUREMENT_NUMBER)
        )
    )


def rule_failure_counts(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Count the ``checked`` and ``failed`` rows for each of the twelve rules in a single pass."""
    patient_rules, (*value_rules, cohort_rule) = (
        get_patient_rules(),
        get_measurement_rules(),
    )
    per_patient = measurements.groupBy(PATIENT_ID).agg(
        count("*").alias("measured"),
        *milestone_aggregates(when(is_valid_measurement(), col(MEASUREMENT_NUMBER))),
        *(count_if(rule.fails).alias(f"failed_{rule.number}") for rule in value_rules),
    )
    all_patients = per_patient.join(
        patients.select(PATIENT_ID, SEX, lit(1).alias("listed")), PATIENT_ID, "full"
    )
    in_cohort = isnotnull("listed") & all_of(rule.passes for rule in patient_rules)
    patient_count = col("listed")
    measurement_count = col("measured")

    def sum_counts(rule: ValidationRule, checked: Column, failed: Column) -> Column:
        totals = [coalesce(F.sum(row_count), lit(0)) for row_count in (checked, failed)]
        return rule.labelled(totals[0].alias("checked"), totals[1].alias("failed"))

    rule_counts = array(
        *(
            sum_counts(rule, patient_count, when(rule.fails, patient_count))
            for rule in patient_rules
        ),
        *(
            sum_counts(rule, measurement_count, col(f"failed_{rule.number}"))
            for rule in value_rules
        ),
        sum_counts(
            cohort_rule, measurement_count, when(cohort_rule.fails, measurement_count)
        ),
    )
    return (
        all_patients.withColumn("in_cohort", in_cohort)
        .agg(rule_counts.alias("rules"))
        .select(inline("rules"))
    )


def validation_report(failures: DataFrame) -> DataFrame:
    """Format the output of :func:`validation_failures` as numbered report lines.

    Each rule gets a heading with its failure count.
    """
    patient_rules = get_patient_rules()
    rules = patient_rules + get_measurement_rules()
    is_patient_rule = col("section") <= patient_rules[-1].number
    sections = create_small_dataframe(
        failures.sparkSession,
        section=[rule.number for rule in rules],
        rule=[rule.name for rule in rules],
    )
    entries = failures.select(
        col("rule_no").alias("section"), PATIENT_ID, MEASUREMENT_NUMBER
    )
    section_counts = sections.join(
        entries.groupBy("section").count(), "section", "left"
    ).fillna({"count": 0})
    heading = printf(
        when(is_patient_rule, PATIENT_HEADING_TEMPLATE).otherwise(
            MEASUREMENT_HEADING_TEMPLATE
        ),
        "rule",
        "count",
    )
    entry = when(
        is_patient_rule, format_string(PATIENT_ENTRY_TEMPLATE, PATIENT_ID)
    ).otherwise(
        format_string(MEASUREMENT_ENTRY_TEMPLATE, MEASUREMENT_NUMBER, PATIENT_ID)
    )
    return build_report_lines(
        section_counts.select("section", heading.alias("heading")), entries, entry
    )
