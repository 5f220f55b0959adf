"""Estimate each site's systematic measurement bias."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, log

from sproutline.operators.sizing import broadcast_if_small
from sproutline.plans.series import compute_cohort_means
from sproutline.schemas import MEASURES, SEX, SEX_NAMES, SITE, WEEK
from sproutline.storage import ScratchDir
from sproutline.summaries import create_small_dataframe

_MEASURE_NAMES = [measure.name for measure in MEASURES]


def site_measurement_bias(
    measurements: DataFrame, patients: DataFrame, shrinkage: float = 1.0
) -> DataFrame:
    """Estimate a multiplicative bias factor per measure and site, adjusted for sex and week of age.

    Log weekly means are modelled as an intercept per sex and week plus a ridge-penalised effect per site.
    The fit needs only a count and a sum per site, sex and week. Those aggregates stay in Spark, which
    reduces them to one equation per site in each solver iteration.
    """
    spark = measurements.sparkSession
    means = compute_cohort_means(
        measurements, patients.filter(col(SEX).isin(*SEX_NAMES)), WEEK
    )
    mean_logs = (avg(log(measure.column)).alias(measure.name) for measure in MEASURES)
    with ScratchDir(spark) as scratch:
        aggregates = scratch.keep(
            means.groupBy(SITE, SEX, WEEK).agg(F.count("*").alias("count"), *mean_logs)
        )
        sites, counts, residual_sums = _sum_residuals_by_site(aggregates)

        def matvec(effects: np.ndarray) -> np.ndarray:
            effects_df = broadcast_if_small(
                create_small_dataframe(
                    spark, Iden_Sede=sites, **dict(zip(_MEASURE_NAMES, effects.T))
                )
            )
            return (
                _sum_residuals_by_site(
                    aggregates.drop(*_MEASURE_NAMES).join(effects_df, SITE)
                )[2]
                + shrinkage * effects
            )

        effects = _solve_conjugate_gradient(
            matvec, residual_sums, counts[:, None] + shrinkage
        )
    return create_small_dataframe(
        spark,
        measure=pa.array(np.repeat(_MEASURE_NAMES, len(sites)), pa.string()),
        Iden_Sede=np.tile(sites, len(MEASURES)),
        observations=np.tile(counts, len(MEASURES)),
        bias_factor=np.exp(effects.T.ravel()),
    )


def _sum_residuals_by_site(
    aggregates: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sites, their observation counts, and per-measure sums of residuals from the sex and week means."""
    stratum = Window.partitionBy(SEX, WEEK)
    count = col("count")
    stratum_means = {
        name: F.sum(count * col(name)).over(stratum) / F.sum(count).over(stratum)
        for name in _MEASURE_NAMES
    }
    residuals = aggregates.withColumns(
        {name: count * (col(name) - mean) for name, mean in stratum_means.items()}
    )
    sites, counts, *sums = (
        residuals.groupBy(SITE)
        .sum("count", *_MEASURE_NAMES)
        .toArrow()
        .sort_by(SITE)
        .columns
    )
    return sites.to_numpy(), counts.to_numpy(), np.column_stack(sums)


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray],
    rhs: np.ndarray,
    preconditioner: np.ndarray,
) -> np.ndarray:
    """Solve ``matvec(effects) = rhs`` for all columns at once, under a sum-to-zero constraint.

    The exact solution already sums to zero. Its mean is poorly conditioned, and floating-point error in sums
    over billions of observations would shift it, so it is excluded from the search space.
    """

    def precondition(residual: np.ndarray) -> np.ndarray:
        return (
            residual - np.average(residual, axis=0, weights=1 / preconditioner[:, 0])
        ) / preconditioner

    effects, residual, tiny = np.zeros(rhs.shape), rhs, np.finfo(float).tiny
    if len(rhs) < 2:
        return effects
    direction = scaled_residual = precondition(residual)
    while np.abs(scaled_residual).max() > 1e-13:
        squared_norm = (preconditioner * scaled_residual**2).sum(axis=0)
        product = matvec(direction)
        step_size = squared_norm / ((direction * product).sum(axis=0) + tiny)
        effects, residual = (
            effects + step_size * direction,
            residual - step_size * product,
        )
        scaled_residual = precondition(residual)
        direction = scaled_residual + direction * (
            preconditioner * scaled_residual**2
        ).sum(axis=0) / (squared_norm + tiny)
    return effects
