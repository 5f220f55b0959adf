"""Sigma clipping: means and standard deviations that are robust to outliers."""

from __future__ import annotations

import itertools
import math
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    isnotnull,
    least,
    lit,
    nanvl,
    percentile_approx,
    sqrt,
    try_divide,
    when,
)

from sproutline.operators.joins import skew_safe_join
from sproutline.operators.sizing import LOOKUP_BROADCAST_BYTES
from sproutline.storage import ScratchDir, materialise

# Floating-point tolerance: a value that exceeds a bound by less than this is treated as within bounds.
_TOLERANCE = 1e-10


def clip_outliers(
    df: DataFrame, keys: Sequence[str], value_col: str, num_sigmas: float
) -> DataFrame:
    """Per key, drop values more than ``num_sigmas`` sample standard deviations from the mean until none remain.

    Returns the ``kept`` and ``discarded`` counts, the number of ``passes`` that dropped values, and the
    ``mean`` and ``sd`` of the retained values. The input is scanned once and reduced to counts per distinct
    value. Each group's progress is tracked by its current bounds alone, and each iteration aggregates only
    the groups that have not converged. Keys must not be null.
    """
    with ScratchDir(df.sparkSession) as scratch:
        counts = scratch.keep(
            df.filter(isnotnull(value_col)).groupBy(*keys, value_col).count()
        )
        active_groups = counts.groupBy(*keys).agg(
            F.sum("count").alias("total"),
            percentile_approx(value_col, 0.5, 100).alias("centre"),
            lit(-math.inf).alias("low"),
            lit(math.inf).alias("high"),
        )
        state_cols, converged = active_groups.columns, []
        for iteration in itertools.count():
            candidates = skew_safe_join(
                counts, active_groups, keys, max_broadcast_bytes=LOOKUP_BROADCAST_BYTES
            )
            inliers = candidates.filter(col(value_col).between(col("low"), col("high")))
            groups = scratch.keep(
                _update_bounds(inliers, state_cols, value_col, num_sigmas)
            )
            converged.append(
                groups.filter(~col("shrinks")).withColumn(
                    "passes", lit(iteration).cast("long")
                )
            )
            active_groups = groups.filter("shrinks").select(*state_cols)
            if active_groups.isEmpty():
                break
        discarded = (col("total") - col("kept")).alias("discarded")
        all_groups = reduce(DataFrame.unionByName, converged)
        return materialise(
            all_groups.select(*keys, "kept", discarded, "passes", "mean", "sd")
        )


def _update_bounds(
    inliers: DataFrame, state_cols: Sequence[str], value_col: str, num_sigmas: float
) -> DataFrame:
    """Compute each group's moments and next bounds; ``shrinks`` flags groups whose new bounds drop more values."""
    # Centre the values before summing squares to avoid catastrophic cancellation in the variance.
    offset = col(value_col) - col("centre")
    weight = col("count")
    num_inliers = F.sum("count")
    mean_offset = F.sum(weight * offset) / num_inliers
    sum_squares = greatest(
        F.sum(weight * offset * offset) - num_inliers * mean_offset * mean_offset,
        lit(0.0),
    )
    has_variance = F.min(value_col) < F.max(value_col)
    moments = inliers.groupBy(*state_cols).agg(
        num_inliers.alias("kept"),
        when(has_variance, col("centre") + mean_offset)
        .otherwise(F.min(value_col))
        .alias("mean"),
        sqrt(
            try_divide(when(has_variance, sum_squares).otherwise(0.0), num_inliers - 1)
        ).alias("sd"),
        F.min(value_col).alias("smallest"),
        F.max(value_col).alias("largest"),
    )
    half_width = nanvl(col("sd"), lit(None)) * num_sigmas + _TOLERANCE
    bounds = {
        "low": greatest("low", col("mean") - half_width),
        "high": least("high", col("mean") + half_width),
    }
    has_outliers = (col("smallest") < col("low")) | (col("largest") > col("high"))
    return moments.withColumns(bounds).withColumn("shrinks", has_outliers)
