"""Biological plausibility checks for infant measurements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import col, isnan

from sproutline.functions.values import all_of
from sproutline.schemas import AGE_DAYS, MEASURES, SEX, UNDEFINED_SEX, Measure

# 24 weeks and 3 days.
MIN_AGE_DAYS = 171

# Measurements more than this many standard deviations from the median are likely data entry errors.
IMPLAUSIBLE_DEVIATIONS = 5


def is_plausible(column: str, measure: Measure) -> Column:
    """Check that the column is strictly above the measure's lower limit and is not NaN."""
    return (col(column) > measure.plausible_above) & ~isnan(column)


def is_valid_measurement() -> Column:
    """Check that a measurement row's age and all three measures are present and plausible."""
    return (col(AGE_DAYS) >= MIN_AGE_DAYS) & all_of(
        is_plausible(m.column, m) for m in MEASURES
    )


def is_plausible_visit() -> Column:
    """Check that all three measures in a visit row are present and plausible."""
    return all_of(is_plausible(m.visit_column, m) for m in MEASURES)


def has_defined_sex() -> Column:
    """Check that the sex code is not "undefined". Null and unknown codes pass, but match no curve downstream."""
    return ~col(SEX).eqNullSafe(UNDEFINED_SEX)


def plausibility_weight(z_score: Column) -> Column:
    """Return the regression weight for a z-score: 0.98 at +/-3, 0.5 at +/-5, and near zero for unit errors."""
    return 1 / (1 + (z_score / IMPLAUSIBLE_DEVIATIONS) ** 8)
