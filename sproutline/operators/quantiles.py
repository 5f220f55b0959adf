"""Exact percentiles of groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, floor, log1p, signum, when

from sproutline.functions.values import any_of
from sproutline.operators.joins import skew_safe_join
from sproutline.operators.sizing import LOOKUP_BROADCAST_BYTES
from sproutline.storage import materialise

# Histogram bins have equal width on a log scale; each spans about 0.1% of its value.
BINS_PER_LOG_UNIT = 1024


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, percentiles: Mapping[str, float]
) -> DataFrame:
    """Return one row per key with its non-null value count ``n`` and the named percentiles.

    Percentile P lies at position ``(n - 1) * P / 100`` of the ascending values, with linear interpolation.
    Spark's built-in ``percentile`` collects a group's values in one task. Here the first pass builds a
    histogram to find the few bins that contain the target positions, and the second pass ranks only
    the distinct values in those bins. Keys must not be null.
    """
    value = col(value_col)
    bin_index = floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
    binned = df.filter(value.isNotNull()).select(
        *keys, value_col, bin_index.alias("_bin")
    )
    bin_keys = [*keys, "_bin"]
    positions = {
        name: (col("n") - 1) * percentile / 100
        for name, percentile in percentiles.items()
    }
    ranks = [
        round_fn(position)
        for position in positions.values()
        for round_fn in (floor, ceil)
    ]

    def contains_rank(rank: Column) -> Column:
        return rank.between(col("_before"), col("_before") + col("count") - 1)

    def count_preceding(partition_by: Sequence[str], order_by: str) -> Column:
        return F.sum("count").over(
            Window.partitionBy(*partition_by).orderBy(order_by)
        ) - col("count")

    def interpolate_percentile(position: Column) -> Column:
        low, high = (
            F.max(when(contains_rank(round_fn(position)), value))
            for round_fn in (floor, ceil)
        )
        return when(low == high, low).otherwise(
            low + (high - low) * (position - floor(position))
        )

    histogram = (
        binned.groupBy(*bin_keys)
        .count()
        .withColumn("n", F.sum("count").over(Window.partitionBy(*keys)))
        .withColumn("_before", count_preceding(keys, "_bin"))
    )
    target_bins = materialise(
        histogram.filter(any_of(contains_rank(rank) for rank in ranks)).drop("count")
    )
    ranked_values = (
        skew_safe_join(
            binned, target_bins, bin_keys, max_broadcast_bytes=LOOKUP_BROADCAST_BYTES
        )
        .groupBy(*bin_keys, "n", "_before", value_col)
        .count()
        .withColumn("_before", col("_before") + count_preceding(bin_keys, value_col))
    )
    return ranked_values.groupBy(*keys, "n").agg(
        *(
            interpolate_percentile(position).alias(name)
            for name, position in positions.items()
        )
    )
