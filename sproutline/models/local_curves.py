"""Fit the programme's local daily SD curves by smoothing quantiles of its measurements."""

from __future__ import annotations

import sys
from statistics import NormalDist

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    floor,
    least,
    lit,
    log,
    percentile_approx,
)

from sproutline.functions.bands import INNER_DEVIATIONS, in_curve_unit, sex_name
from sproutline.plans.series import compute_cohort_means, unpivot_measures
from sproutline.schemas import (
    AGE_DAYS,
    DOUBLE,
    LONG,
    SEX,
    SEX_NAMES,
    STRING,
    build_schema,
)
from sproutline.sources.curves import get_sd_file_specs, write_curve_files
from sproutline.storage import ScratchDir, materialise

LOCAL_STANDARD = "local"
FIRST_DAY, LAST_DAY = 224, 643

# Pad the day range so that the median trend has support beyond both ends of the curves.
_PADDED_DAYS = np.arange(FIRST_DAY - 56, LAST_DAY + 57)
_CHART_RANGE_MASK = (_PADDED_DAYS >= FIRST_DAY) & (_PADDED_DAYS <= LAST_DAY)
_QUANTILE_PROBS = [NormalDist().cdf(z_score) for z_score in range(-2, 3)]
_CURVE_KEYS = ("sex", "measure")
_CURVE_DAY_SCHEMA = build_schema(sex=STRING, measure=STRING, days=LONG)

# Weekly medians are noisy and need strong smoothing. Four-week quantiles already aggregate many
# values, so the same penalty would smooth away their corrections to the trend.
_TREND_STIFFNESS, _SPREAD_STIFFNESS = 1e6, 1e5
_MIN_LOG_STEP = 1e-3

# Period weights are row counts rescaled to this maximum, so smoothing does not depend on cohort size.
_MAX_PERIOD_WEIGHT = 5000

# Cauchy scale for each refit: a period with a log residual of this size gets half its weight.
_OUTLIER_SCALES = (1.0, 0.5, 0.25)


def fit_local_curves(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Fit non-decreasing, non-crossing thresholds from -2 to +2 SD for each sex, measure and day.

    The fit is non-parametric. The first pass smooths approximate weekly medians into a trend. The
    second computes approximate quantiles of the detrended values, so that growth within a period does
    not inflate the spread. Smoothing runs only on these aggregates, a few dozen rows per curve.
    """
    means = compute_cohort_means(
        measurements, patients.where(col(SEX).isin(*SEX_NAMES)), AGE_DAYS
    )
    day = least(col(AGE_DAYS), lit(int(_PADDED_DAYS[-1]) + 1)).alias("days")
    log_values = unpivot_measures(
        log_value=lambda measure: log(
            least(in_curve_unit(measure), lit(sys.float_info.max))
        )
    )
    with ScratchDir(measurements.sparkSession) as scratch:
        values = scratch.keep(
            means.select(sex_name(col(SEX)).alias("sex"), day, log_values)
        )
        medians = _compute_period_quantiles(values, col("log_value"), [0.5], 7)
        trends = medians.groupBy(*_CURVE_KEYS).applyInPandas(
            _fit_trend, build_schema(_CURVE_DAY_SCHEMA, trend=DOUBLE)
        )
        trends = scratch.keep(trends)

        # Safe to broadcast: there are only six curves, each with a fixed number of days.
        with_trend = values.join(broadcast(trends), [*_CURVE_KEYS, "days"])
        spreads = _compute_period_quantiles(
            with_trend, col("log_value") - col("trend"), _QUANTILE_PROBS, 28
        )
        curves = (
            trends.groupBy(*_CURVE_KEYS)
            .cogroup(spreads.groupBy(*_CURVE_KEYS))
            .applyInPandas(
                _fit_thresholds,
                build_schema(
                    _CURVE_DAY_SCHEMA, **dict.fromkeys(INNER_DEVIATIONS, DOUBLE)
                ),
            )
        )
        return materialise(curves)


def write_local_curves(curves: DataFrame, output_dir: str) -> None:
    """Write the curves as SD files for the ``local`` standard, one per sex and measure."""
    file_specs = get_sd_file_specs(LOCAL_STANDARD, INNER_DEVIATIONS)
    write_curve_files(
        curves.withColumn("standard", lit(LOCAL_STANDARD)), file_specs, output_dir
    )


def _compute_period_quantiles(
    df: DataFrame, value: Column, probabilities: list[float], period_days: int
) -> DataFrame:
    return df.groupBy(
        *_CURVE_KEYS, floor(col("days") / period_days).alias("period")
    ).agg(
        F.round(avg("days")).cast("long").alias("middle"),
        count("*").alias("weight"),
        percentile_approx(value, probabilities, 1000).alias("quantiles"),
    )


def _smooth_quantiles(periods: pd.DataFrame, stiffness: float) -> np.ndarray:
    """Smooth per-period quantiles into daily curves with a Whittaker smoother (Eilers, Anal. Chem. 2003).

    Each curve starts as a constant and is refitted with Cauchy weights to downweight outliers in sparse periods.
    """
    day_indices = (
        np.clip(periods["middle"], _PADDED_DAYS[0], _PADDED_DAYS[-1]).to_numpy()
        - _PADDED_DAYS[0]
    )
    # Days past the padded range are mostly mistyped dates, so they matter only when there is no other data.
    raw_weights = (
        np.where(periods["middle"] > _PADDED_DAYS[-1], 1e-6, 1.0)
        * periods["weight"].to_numpy()
    )
    weights = _MAX_PERIOD_WEIGHT * raw_weights / raw_weights.max()
    first_diff, second_diff = (
        np.diff(np.eye(len(_PADDED_DAYS)), order, axis=0) for order in (1, 2)
    )
    penalty = first_diff.T @ first_diff + stiffness * second_diff.T @ second_diff

    def fit_curve(values: np.ndarray) -> np.ndarray:
        fitted = np.full(
            len(_PADDED_DAYS),
            np.quantile(values, 0.5, weights=weights, method="inverted_cdf"),
        )
        for scale in _OUTLIER_SCALES:
            robust_weights = weights / (
                1 + ((values - fitted[day_indices]) / scale) ** 2
            )
            day_weights, rhs = (
                np.bincount(day_indices, terms, len(_PADDED_DAYS))
                for terms in (robust_weights, robust_weights * values)
            )
            fitted = np.linalg.solve(np.diag(day_weights) + penalty, rhs)
        return fitted

    return np.column_stack(
        [fit_curve(values) for values in np.stack(periods["quantiles"]).T]
    )


def _fit_trend(curve: tuple, medians: pd.DataFrame) -> pd.DataFrame:
    trend = _smooth_quantiles(medians, _TREND_STIFFNESS)[_CHART_RANGE_MASK, 0]
    return pd.DataFrame(
        {
            **dict(zip(_CURVE_KEYS, curve)),
            "days": _PADDED_DAYS[_CHART_RANGE_MASK],
            "trend": trend,
        }
    )


def _fit_thresholds(trend: pd.DataFrame, spreads: pd.DataFrame) -> pd.DataFrame:
    trend, spreads = trend.sort_values("days"), spreads.sort_values("middle")
    offsets, weights = np.zeros((len(trend), len(_QUANTILE_PROBS))), np.ones(len(trend))
    if len(spreads):
        offsets = _smooth_quantiles(spreads, _SPREAD_STIFFNESS)[_CHART_RANGE_MASK]
        weights = np.interp(trend["days"], spreads["middle"], spreads["weight"])
    monotonic = np.array(
        [
            _fit_isotonic(trend["trend"].to_numpy() + offset, weights)
            for offset in offsets.T
        ]
    )
    min_gaps = _MIN_LOG_STEP * np.arange(len(_QUANTILE_PROBS))[:, None]
    non_crossing = np.maximum.accumulate(monotonic - min_gaps) + min_gaps
    return trend.drop(columns="trend").assign(
        **dict(zip(INNER_DEVIATIONS, np.exp(non_crossing)))
    )


def _fit_isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Fit the closest non-decreasing curve by pooling adjacent violators. Heavily weighted days change least."""
    pools: list[tuple[float, float, int]] = []
    for value, weight in zip(values, weights):
        length = 1
        while pools and pools[-1][0] > value:
            prev_value, prev_weight, prev_length = pools.pop()
            value = (value * weight + prev_value * prev_weight) / (weight + prev_weight)
            weight = weight + prev_weight
            length = length + prev_length
        pools.append((value, weight, length))
    pool_means, _, lengths = zip(*pools)
    return np.repeat(pool_means, lengths)
