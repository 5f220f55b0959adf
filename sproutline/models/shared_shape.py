"""Fit a cohort mean weight curve with per-infant size, timing and speed random effects.

This is the SITAR model (Cole, Donaldson and Ben-Shlomo, Int. J. Epidemiol. 2010). With ``t`` the days
since term, an infant's log weight is ``size + shape((t - timing) * exp(speed))``. The three effects follow
a normal distribution that is estimated jointly with the shape, so infants with few visits are shrunk towards
the cohort mean while those with many follow their own data.

In each iteration, the executors estimate the per-infant effects and return only the sufficient statistics
needed to update the shape and the distribution.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    atan,
    avg,
    col,
    collect_list,
    count,
    floor,
    inline,
    least,
    lit,
    log,
    percentile_approx,
    posexplode,
    sort_array,
    struct,
)

from sproutline.models.regression import ConvergenceError
from sproutline.plans.series import compute_cohort_means
from sproutline.schemas import (
    AGE_DAYS,
    DOUBLE,
    LONG,
    MILESTONE_WEEKS,
    PATIENT_ID,
    STRING,
    TERM_DAY,
    WEEK,
    WEIGHT,
    build_schema,
)
from sproutline.summaries import create_small_dataframe

# The shape is a cubic B-spline on an age axis that is nearly linear around term and increasingly compressed later.
# The knots are therefore five weeks apart in infancy but still cover every age, including mistyped ones.
_KNOT_STEP, _AXIS_SCALE = 35.0, 600.0
_KNOTS = _KNOT_STEP * np.arange(-6, 30)
_SMOOTHING_PENALTY = 1e3

# Residuals follow Student's t with this many degrees of freedom, which limits the influence of mistyped weights.
_TAIL_DOF = 5.0

_EFFECT_NAMES = ("size_factor", "timing_days", "speed_factor")
INFANT_FIT_SCHEMA = build_schema(
    build_schema(Paciente_ID=STRING, points=LONG),
    **dict.fromkeys((*_EFFECT_NAMES, "size_se", "typical_error"), DOUBLE),
    **{f"fitted_peso_{week}": DOUBLE for week in MILESTONE_WEEKS},
)
MEAN_CURVE_SCHEMA = build_schema(days=LONG, peso=DOUBLE)


class SharedShapeModel(NamedTuple):
    """The spline's coefficients, the covariance of size, timing and speed, and the residual variance."""

    coefficients: np.ndarray
    covariance: np.ndarray
    noise: float

    def log_weight(
        self, days: np.ndarray, effects: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the log weight at ``days`` since term and its Jacobians for the effects and the coefficients."""
        size, timing, speed = effects.T
        warped_days = (days - timing) * np.exp(speed)
        basis, slopes = _spline_basis(warped_days)
        growth_rate = slopes @ self.coefficients
        jacobian = np.column_stack(
            [
                np.ones(len(days)),
                -growth_rate * np.exp(speed),
                growth_rate * warped_days,
            ]
        )
        return size + basis @ self.coefficients, jacobian, basis


def build_weight_series(measurements: DataFrame, patients: DataFrame) -> DataFrame:
    """Collect each cohort patient's observed weeks into two arrays: days since term and log weights."""
    means = compute_cohort_means(
        measurements, patients, WEEK, (avg(AGE_DAYS) - TERM_DAY).alias("days")
    )
    log_weights = log(least(WEIGHT, lit(sys.float_info.max))).alias("log_weights")
    series = means.groupBy(PATIENT_ID).agg(
        sort_array(collect_list(struct("days", log_weights))).alias("points")
    )
    return series.select(PATIENT_ID, "points.days", "points.log_weights")


def fit_shared_shape(
    series: DataFrame, max_passes: int = 200, tolerance: float = 0.001
) -> SharedShapeModel | None:
    """Fit the model to all points of materialised :func:`build_weight_series` output; return None if empty.

    The fit converges once the curve's mean absolute change per point is below ``tolerance``. The step size is
    halved whenever the change stops decreasing, which prevents oscillation on small or noisy cohorts.
    """
    points = series.select(inline(arrays_zip("days", "log_weights")))
    knot_interval = floor(_AXIS_SCALE * atan(col("days") / _AXIS_SCALE) / _KNOT_STEP)
    medians = (percentile_approx(name, 0.5) for name in points.columns)
    interval_stats = sorted(
        points.groupBy(knot_interval).agg(count("*"), *medians).collect()
    )
    if not interval_stats:
        return None
    _, counts, days, log_weights = map(np.array, zip(*interval_stats))
    basis, _ = _spline_basis(days)
    model = SharedShapeModel(
        np.interp(_KNOTS, _transform_age_axis(days), log_weights),
        np.diag([0.12, 8.0, 0.15]) ** 2,
        0.04**2,
    )
    step_size, change = 1.0, np.inf
    for _ in range(max_passes):
        model, prev_model = _run_em_step(model, series, step_size), model
        abs_changes = np.abs(basis @ (model.coefficients - prev_model.coefficients))
        change, prev_change = np.average(abs_changes, weights=counts), change
        if change < tolerance:
            return model
        step_size = step_size if change < prev_change else step_size / 2
    raise ConvergenceError(
        f"The common curve was still moving after {max_passes} passes"
    )


def estimate_infant_effects(model: SharedShapeModel, series: DataFrame) -> DataFrame:
    """Estimate each infant's effects and milestone weights, including milestones beyond their follow-up.

    A ``size_factor`` of 1.1 means 10% heavier than the mean curve throughout, positive ``timing_days``
    means later growth, and a ``speed_factor`` above 1 means faster progress along the curve.
    """

    def fit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            fit = _InfantBatchFit(model, batch)
            size, timing, speed = fit.effects.T
            weighted_rmse = np.sqrt(
                fit.total(fit.weights * fit.residuals**2) / fit.total(fit.weights)
            )
            midweek_days = (
                np.full(len(batch), 7 * week + 3 - TERM_DAY) for week in MILESTONE_WEEKS
            )
            fitted = (
                np.exp(model.log_weight(day, fit.effects)[0]) for day in midweek_days
            )
            columns = [
                np.exp(size),
                timing,
                np.exp(speed),
                np.sqrt(fit.uncertainty[:, 0, 0]),
                weighted_rmse,
                *fitted,
            ]
            yield pa.RecordBatch.from_arrays(
                [batch[PATIENT_ID], fit.points, *columns], INFANT_FIT_SCHEMA.names
            )

    return series.mapInArrow(fit_batches, INFANT_FIT_SCHEMA)


def build_mean_curve(
    spark: SparkSession, model: SharedShapeModel, weeks: range = range(24, 105)
) -> DataFrame:
    """Return the average infant's weight in grams for each day in the given weeks of age."""
    ages = np.arange(7 * weeks.start, 7 * weeks.stop)
    log_weights, _, _ = model.log_weight(ages - TERM_DAY, np.zeros((len(ages), 3)))
    return create_small_dataframe(spark, days=ages, peso=np.exp(log_weights))


class _InfantBatchFit:
    """Maximum a posteriori effects for a batch of infants, estimated by Gauss-Newton iteration."""

    def __init__(
        self, model: SharedShapeModel, batch: pa.RecordBatch, num_steps: int = 6
    ):
        self.points = batch["days"].value_lengths().to_numpy().astype(np.int64)
        self.owner = np.repeat(np.arange(len(batch)), self.points)
        days, observed = (
            batch[name].flatten().to_numpy() for name in ("days", "log_weights")
        )
        prior_precision = np.linalg.inv(model.covariance)
        self.effects = update = np.zeros((len(batch), 3))
        for step in range(num_steps):
            self.effects = self.effects + update
            expected, self.by_effect, self.basis = model.log_weight(
                days, self.effects[self.owner]
            )
            self.residuals = observed - expected
            # Inflate the variance in early steps, since their residuals still include the effects being estimated.
            variance = model.noise + model.covariance[0, 0] * 0.1**step
            self.weights = (_TAIL_DOF + 1) / (_TAIL_DOF * variance + self.residuals**2)
            self.pull = self.by_effect * self.weights[:, None]
            self.uncertainty = np.linalg.inv(
                self.total(self.pull[:, :, None] * self.by_effect[:, None])
                + prior_precision
            )
            gradient = (
                self.total(self.pull * self.residuals[:, None])
                - self.effects @ prior_precision
            )
            update = np.einsum("nij,nj->ni", self.uncertainty, gradient)

    def total(self, per_point: np.ndarray) -> np.ndarray:
        return np.add.reduceat(per_point, np.cumsum(self.points) - self.points)

    def sums(self) -> dict[str, np.ndarray]:
        """Return the next update's sufficient statistics, with the effects integrated out of the spline equations."""
        offsets = self.residuals + np.einsum(
            "pi,pi->p", self.by_effect, self.effects[self.owner]
        )
        design = np.column_stack([self.basis, offsets])
        cross_products = self.total(self.pull[:, :, None] * design[:, None])
        explained = np.tensordot(
            cross_products, self.uncertainty @ cross_products, axes=([0, 1], [0, 1])
        )
        fitted_variance = np.einsum(
            "pi,pij,pj->p", self.by_effect, self.uncertainty[self.owner], self.by_effect
        )
        return {
            "equations": (design.T * self.weights) @ design - explained,
            "effects": self.effects.T @ self.effects + self.uncertainty.sum(axis=0),
            "residuals": self.weights @ (self.residuals**2 + fitted_variance),
            "counts": np.array([len(self.points), len(self.owner)], float),
        }


def _run_em_step(
    model: SharedShapeModel, series: DataFrame, step_size: float
) -> SharedShapeModel:
    """Run one expectation-maximisation iteration over all infants."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = _InfantBatchFit(model, batch).sums()
            yield pa.record_batch(
                {
                    "name": list(sums),
                    "values": [np.ravel(stat) for stat in sums.values()],
                }
            )

    partial_sums = series.mapInArrow(
        compute_partial_sums, "name string, values array<double>"
    ).select("name", posexplode("values"))
    totals: dict[str, list[float]] = {}
    for name, _, value in sorted(
        partial_sums.groupBy("name", "pos").sum("col").collect()
    ):
        totals.setdefault(name, []).append(value)

    equations = np.reshape(totals["equations"], (len(_KNOTS) + 1, -1))[:-1]
    second_diff = np.diff(np.eye(len(_KNOTS)), 2, axis=0)
    penalty = _SMOOTHING_PENALTY * second_diff.T @ second_diff
    system = equations[:, :-1] + penalty + np.eye(len(_KNOTS))
    update = np.linalg.solve(system, equations[:, -1] - penalty @ model.coefficients)
    num_infants, num_points = totals["counts"]
    noise = model.noise * totals["residuals"][0] / num_points
    return SharedShapeModel(
        model.coefficients + step_size * update,
        np.reshape(totals["effects"], (3, 3)) / num_infants,
        noise,
    )


def _transform_age_axis(days: np.ndarray) -> np.ndarray:
    return _AXIS_SCALE * np.arctan(days / _AXIS_SCALE)


def _spline_basis(days: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Evaluate the cubic B-spline basis and its derivatives at each day. The spline is constant beyond its knots."""
    position = (_transform_age_axis(days) - _KNOTS[1]) / _KNOT_STEP
    clipped = np.clip(position, 0, len(_KNOTS) - 3 - 1e-9)
    knot_index = clipped.astype(int)
    fraction = clipped % 1
    blending_matrix = (
        np.array([[1, 4, 1, 0], [-3, 0, 3, 0], [3, -6, 3, 0], [-1, 3, -3, 1]]) / 6
    )
    powers = np.vander(fraction, 4, increasing=True)
    knots_per_day = (position == clipped) / _KNOT_STEP / (1 + (days / _AXIS_SCALE) ** 2)
    derivatives = (
        (powers[:, :3] * [1, 2, 3]) @ blending_matrix[1:] * knots_per_day[:, None]
    )
    basis, slopes = np.zeros((2, len(days), len(_KNOTS)))
    np.put_along_axis(
        basis, knot_index[:, None] + np.arange(4), powers @ blending_matrix, axis=1
    )
    np.put_along_axis(slopes, knot_index[:, None] + np.arange(4), derivatives, axis=1)
    return basis, slopes
