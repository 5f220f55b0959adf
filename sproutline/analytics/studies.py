"""Research datasets: matched case-control pairs and a pseudonymised release of cohort outcomes.

Matching and generalization decisions use group counts rather than individual rows, so their cost does not
grow with the size of a site.
"""

from __future__ import annotations

from collections import Counter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    isnotnull,
    isnull,
    lit,
    reflect,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema

from sproutline.analytics.individual import milestone_snapshots
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.ordering import add_window_columns
from sproutline.plans.standards import build_restriction_flags
from sproutline.plans.validation import filter_valid_measurements
from sproutline.schemas import (
    AGE_DAYS,
    BIRTH,
    LONG,
    MEASURES,
    MILESTONE_WEEKS,
    MEASUREMENT_NUMBER,
    PATIENT_ID,
    SEX,
    SITE,
    WEIGHT,
    build_schema,
)
from sproutline.storage import ScratchDir, materialise, write_table

QUASI_IDENTIFIERS = (SITE, SEX, "gestation_from", "birth_peso_from")
RELEASED_WEEKS = MILESTONE_WEEKS[1:]

# Per level: (include site, gestational age bin width in days, birth weight bin width in grams).
GENERALIZATION_LEVELS = (
    (True, 7, 250),
    (True, 28, 500),
    (False, 28, 500),
    (False, None, None),
)

_MATCHING_COLUMNS = [SITE, SEX, "gestation_days"]
_ALLOCATION_SCHEMA = build_schema(
    **dict.fromkeys(
        (
            *_MATCHING_COLUMNS,
            "control_days",
            "cases_before",
            "controls_before",
            "pairs",
        ),
        LONG,
    )
)


class DisclosureError(RuntimeError):
    """Raised when a release would violate k-anonymity."""


def matched_restriction_pairs(
    measurements: DataFrame,
    patients: DataFrame,
    percentile_curves: DataFrame,
    max_gap_days: int = 7,
) -> DataFrame:
    """Match each infant born underweight to a control, without replacement, and compare their later weights.

    A control has the same site and sex, and a gestational age within ``max_gap_days``. The closest pairs are
    matched first, with ties broken by a hash of the patient ID. Unmatched cases are kept with null match columns.
    """
    gestation = F.min(when(col(MEASUREMENT_NUMBER) == BIRTH, col(AGE_DAYS)))
    flagged = build_restriction_flags(
        measurements, patients, percentile_curves, gestation_days=gestation
    )
    weights = struct(*(f"peso_{week}" for week in MILESTONE_WEEKS)).alias("weights")
    is_case = col("RCIU_Peso").alias("is_case")
    tiebreaker = xxhash64(PATIENT_ID).alias("lot")
    infants = flagged.select(PATIENT_ID, *_MATCHING_COLUMNS, is_case, tiebreaker)
    infants = materialise(
        infants.join(
            milestone_snapshots(measurements, patients).select(PATIENT_ID, weights),
            PATIENT_ID,
        )
    )
    ranked = add_window_columns(
        infants, [*_MATCHING_COLUMNS, "is_case"], ["lot", PATIENT_ID], position="turn"
    )

    counts = infants.groupBy(*_MATCHING_COLUMNS, "is_case").count()
    allocations = counts.groupBy(SITE, SEX).applyInArrow(
        lambda stratum_counts: _allocate_controls(stratum_counts, max_gap_days),
        _ALLOCATION_SCHEMA,
    )
    cases = ranked.where("is_case")
    pair_number = col("turn") - col("cases_before")
    allocated_cases = skew_safe_join(cases, allocations, _MATCHING_COLUMNS).where(
        pair_number.between(1, col("pairs"))
    )
    control_join_keys = [SITE, SEX, "control_days", "control_turn"]
    controls = ranked.where("NOT is_case").select(
        *_MATCHING_COLUMNS, "turn", PATIENT_ID, "weights"
    )
    pairs = allocated_cases.withColumn(
        "control_turn", col("controls_before") + pair_number
    ).join(
        controls.toDF(*control_join_keys, "control_id", "control_weights"),
        control_join_keys,
    )
    weight_diffs = (
        (col(f"weights.peso_{week}") - col(f"control_weights.peso_{week}")).alias(
            f"peso_diff_{week}"
        )
        for week in MILESTONE_WEEKS
    )
    gap_days = F.abs(col("gestation_days") - col("control_days")).alias("gap_days")
    comparisons = pairs.select(PATIENT_ID, "control_id", gap_days, *weight_diffs)
    return (
        infants.where("is_case")
        .select(PATIENT_ID, *_MATCHING_COLUMNS)
        .join(comparisons, PATIENT_ID, "left")
    )


def anonymize_cohort(
    measurements: DataFrame, patients: DataFrame, min_group_size: int = 5
) -> DataFrame:
    """Return the cohort's measurements after term, with quasi-identifiers generalized for k-anonymity.

    Each infant is assigned the first of the ``GENERALIZATION_LEVELS`` at which their group has at least
    ``min_group_size`` unassigned infants. ``level`` is null for infants that qualify at no level.
    """
    births = (
        filter_valid_measurements(measurements)
        .where(col(MEASUREMENT_NUMBER) == BIRTH)
        .groupBy(PATIENT_ID)
    )
    birth_values = births.agg(
        F.min(AGE_DAYS).alias("gestation_from"), F.min(WEIGHT).alias("birth_peso_from")
    )
    snapshots = milestone_snapshots(measurements, patients, RELEASED_WEEKS)
    infants = materialise(
        snapshots.join(birth_values, PATIENT_ID)
        .withColumn("cell", _generalize_quasi_identifiers(0))
        .drop(*QUASI_IDENTIFIERS)
    )

    groups = (
        infants.groupBy("cell")
        .count()
        .select("*", "cell.*", lit(None).cast("long").alias("level"))
    )
    for level in range(len(GENERALIZATION_LEVELS)):
        unassigned_count = F.sum(when(isnull("level"), col("count"))).over(
            Window.partitionBy(_generalize_quasi_identifiers(level))
        )
        groups = groups.withColumn(
            "level", coalesce("level", when(unassigned_count >= min_group_size, level))
        )
    generalized = coalesce(
        *(
            when(col("level") == level, _generalize_quasi_identifiers(level))
            for level in range(len(GENERALIZATION_LEVELS))
        )
    )
    outcome_columns = (
        f"{measure.name}_{week}" for week in RELEASED_WEEKS for measure in MEASURES
    )
    assigned = skew_safe_join(
        infants, groups.select("cell", "level", generalized.alias("shown")), ["cell"]
    )
    return assigned.select(PATIENT_ID, "level", "shown.*", *outcome_columns)


def publish_release(
    anonymized: DataFrame, release_path: str, link_path: str, min_group_size: int = 5
) -> DataFrame:
    """Write the output of :func:`anonymize_cohort` keyed by study ID, and a separate link table to patient IDs.

    Study IDs come from a secure random source, so only the link table can map them back to patients. The release
    is sorted by study ID so that row order leaks nothing. Raises :class:`DisclosureError` before publishing if any
    quasi-identifier group is smaller than ``min_group_size``. Returns every patient with their released columns,
    which are null for suppressed patients.
    """
    with ScratchDir(anonymized.sparkSession) as scratch:
        study_id = reflect(lit("java.util.UUID"), lit("randomUUID")).alias("study_id")
        staged = scratch.keep(
            anonymized.where(isnotnull("level")).select(study_id, "*")
        )
        if (
            not staged.groupBy("level", *QUASI_IDENTIFIERS)
            .count()
            .where(col("count") < min_group_size)
            .isEmpty()
        ):
            raise DisclosureError(
                f"Fewer than {min_group_size} infants share one of the combinations to be released"
            )
        link_table = write_table(staged.select("study_id", PATIENT_ID), link_path)
        release = write_table(staged.drop(PATIENT_ID).orderBy("study_id"), release_path)
    return anonymized.select(PATIENT_ID).join(
        link_table.join(release, "study_id"), PATIENT_ID, "left"
    )


def _allocate_controls(stratum_counts: pa.Table, max_gap_days: int) -> pa.Table:
    """Greedily match rank ranges of cases and controls, using one site/sex stratum's counts by gestational age."""
    rows = stratum_counts.to_pylist()
    total_counts = Counter(
        {(row["is_case"], row["gestation_days"]): row["count"] for row in rows}
    )
    matched_counts = Counter()
    case_days = sorted(days for is_case, days in total_counts if is_case)
    allocations = []
    for offset in sorted(range(-max_gap_days, max_gap_days + 1), key=abs):
        for days in case_days:
            case_key, control_key = (True, days), (False, days + offset)
            if num_pairs := min(
                total_counts[key] - matched_counts[key]
                for key in (case_key, control_key)
            ):
                allocation = (
                    days,
                    days + offset,
                    matched_counts[case_key],
                    matched_counts[control_key],
                    num_pairs,
                )
                allocations.append((rows[0][SITE], rows[0][SEX], *allocation))
                matched_counts.update({case_key: num_pairs, control_key: num_pairs})
    return pa.Table.from_pylist(
        [dict(zip(_ALLOCATION_SCHEMA.names, row)) for row in allocations],
        to_arrow_schema(_ALLOCATION_SCHEMA),
    )


def _generalize_quasi_identifiers(level: int) -> Column:
    """Return a struct of the quasi-identifiers generalized to ``level``. Bin widths are multiples of the previous level's."""
    include_site, *bin_widths = GENERALIZATION_LEVELS[level]
    binned = (
        (col(name) - col(name) % lit(width)).alias(name)
        for name, width in zip(QUASI_IDENTIFIERS[2:], bin_widths)
    )
    return struct(when(lit(include_site), col(SITE)).alias(SITE), SEX, *binned)
