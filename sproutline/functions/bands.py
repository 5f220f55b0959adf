"""Column expressions for growth bands and z-scores.

A ``curve`` argument is a struct with one field per threshold, as added by
``plans.standards.join_sd_curves``. A ``value`` must be in the curve's unit.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from itertools import pairwise
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    col,
    from_json,
    get,
    isnotnull,
    lit,
    try_divide,
    when,
)
from pyspark.sql.types import ArrayType

from sproutline.functions.values import all_of, count_true, first_true_key
from sproutline.schemas import (
    SD_COLUMNS,
    BAND_LABEL_SUFFIXES,
    SEX_NAMES,
    STRING,
    TERM_DAY,
    Measure,
    build_schema,
)

INNER_DEVIATIONS = SD_COLUMNS[1:-1]

# Means and interpolated values within this tolerance of a threshold are treated as equal to it.
TOLERANCE = 1e-9


class GrowthStandard(NamedTuple):
    """A growth standard's thresholds and chart colours, with colours ordered from the median to the outliers."""

    name: str
    thresholds: tuple[str, ...]
    colours: tuple[str, ...]

    def labels(self) -> list[tuple[str, str | None, str | None]]:
        """Return the colour and the two bounds for each :func:`band_number`.

        If the standard lacks the outermost thresholds, the list is padded by repeating its outlier bands.
        """
        bounds = [
            ("outlier_neg", None),
            *pairwise(self.thresholds),
            (None, "outlier_pos"),
        ]
        bands = [
            (colour, *pair)
            for colour, pair in zip((*reversed(self.colours), *self.colours), bounds)
        ]
        pad_width = SD_COLUMNS.index(self.thresholds[0])
        return bands[:1] * pad_width + bands + bands[-1:] * pad_width


FENTON = GrowthStandard(
    "fenton", SD_COLUMNS, ("#08c754", "#0e7dc2", "#8310cc", "#ff7402")
)
WHO = GrowthStandard("who", INNER_DEVIATIONS, ("#73bc90", "#749eb8", "#bd8f5d"))
STANDARDS = (FENTON, WHO)


def standard_name(age_days: Column) -> Column:
    """Return the name of the growth standard for an age: Fenton through term, WHO afterwards."""
    return first_true_key(
        {FENTON.name: age_days <= TERM_DAY, WHO.name: age_days > TERM_DAY}
    )


def sex_name(code: Column) -> Column:
    """Map a sex code to its name in the curve tables, or null if the code has no curves."""
    return first_true_key(
        {name: code == known_code for known_code, name in SEX_NAMES.items()}
    )


def sex_code(name: Column) -> Column:
    """Map a sex name to its code; the inverse of :func:`sex_name`."""
    return first_true_key(
        {code: name == known_name for code, known_name in SEX_NAMES.items()}
    ).cast("long")


def in_curve_unit(measure: Measure) -> Column:
    """Convert the measure's column to the unit of the SD curves."""
    value = col(measure.column)
    return (
        value
        if measure.units_per_curve_unit == 1
        else value / measure.units_per_curve_unit
    )


def band_number(value: Column, curve: Column) -> Column:
    """Return the band (0 to 7) whose upper bound is the first threshold strictly above the value.

    A value equal to a threshold falls in the upper band. If no threshold is above the value, including when
    the curve is missing, the highest band is returned. Null thresholds are skipped so that both standards can
    share one CASE expression; one per standard makes the generated code too large for the JVM to compile.
    """
    band_conditions = {
        band: value < curve[name] for band, name in enumerate(SD_COLUMNS)
    }
    return first_true_key(band_conditions).otherwise(len(band_conditions))


def band_labels(band: Column, age_days: Column) -> Column:
    """Look up the ``color``, ``min`` and ``max`` of a :func:`band_number` in the standard for the given age."""
    labels = [
        dict(zip(BAND_LABEL_SUFFIXES, label))
        for label in FENTON.labels() + WHO.labels()
    ]
    # Spark constant-folds this into a single array literal during planning.
    lookup = from_json(
        lit(json.dumps(labels)),
        ArrayType(build_schema(**dict.fromkeys(BAND_LABEL_SUFFIXES, STRING))),
    )
    return get(lookup, band + (age_days > TERM_DAY).cast("int") * len(FENTON.labels()))


def count_thresholds_reached(
    value: Column, curve: Column, thresholds: Sequence[str] = SD_COLUMNS
) -> Column:
    """Count the thresholds at or below the value. Returns null if the curve is missing."""
    return when(
        isnotnull(curve), count_true(curve[name] <= value for name in thresholds)
    )


def z_score(value: Column, curve: Column) -> Column:
    """Compute a z-score by linear interpolation between thresholds, extrapolating beyond the outermost ones.

    Returns null if the curve is missing or its thresholds are not strictly increasing.
    """
    scale = curve["scale"]
    segment_conditions = {
        segment: value < curve[name] for segment, name in enumerate(INNER_DEVIATIONS)
    }
    segment = first_true_key(segment_conditions).otherwise(len(segment_conditions))
    lower = get(scale, segment)
    upper = get(scale, segment + 1)
    return try_divide(value - lower, upper - lower) + (
        segment - SD_COLUMNS.index("des_0")
    )


def deviation_scale() -> Column:
    """Return a curve row's -3 to +3 SD thresholds for :func:`z_score`, or null if not strictly increasing."""
    thresholds = [col(name) for name in SD_COLUMNS]
    is_who = col("standard") == WHO.name
    thresholds[0] = when(is_who, 2 * thresholds[1] - thresholds[2]).otherwise(
        thresholds[0]
    )
    thresholds[-1] = when(is_who, 2 * thresholds[-2] - thresholds[-3]).otherwise(
        thresholds[-1]
    )
    return when(
        all_of(lower < upper for lower, upper in pairwise(thresholds)),
        array(*thresholds),
    )


def outlier_fence(curve: Column, num_sd: float) -> Column:
    """Return the value ``num_sd`` standard deviations from the median, using ``des_1 - des_0`` as one SD."""
    return curve["des_0"] + num_sd * (curve["des_1"] - curve["des_0"])
