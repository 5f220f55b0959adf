"""Resampling of irregular series onto a regular grid."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    array_remove,
    coalesce,
    col,
    explode,
    first,
    lead,
    sequence,
    when,
)

from sproutline.functions.values import interpolate_linear


def build_segments(
    points: DataFrame, key: str, axis_col: str, value_cols: Sequence[str]
) -> DataFrame:
    """Pair each point with the next one for its key, so that gaps can be filled without another shuffle.

    ``points`` must have one row per key and position, which bounds each window by the length of the axis
    regardless of the number of raw rows.
    """
    window = Window.partitionBy(key).orderBy(axis_col)
    lead_exprs = {
        f"_next_{name}": lead(name).over(window) for name in (axis_col, *value_cols)
    }
    return points.withColumns({**lead_exprs, "_origin": first(axis_col).over(window)})


def interpolate_gaps(
    segments: DataFrame,
    axis_col: str,
    value_cols: Sequence[str],
    targets: Collection[int] | None = None,
) -> DataFrame:
    """Add a row at every integer between the points from :func:`build_segments`, or only at ``targets`` if given.

    ``value_cols`` are interpolated linearly and never extrapolated; other columns are forward-filled. Adds
    ``observed``, true for the original points, and ``step``, the distance from the key's first point.
    """
    start = col(axis_col)
    end = col(f"_next_{axis_col}")
    current = col("_here")
    if targets is None:
        positions = sequence(start, coalesce(end - 1, start))
    else:
        interior = (
            when((start < target) & (target < end), target).otherwise(start - 1)
            for target in set(targets)
        )
        positions = array_remove(array(start, *interior), start - 1)
    filled = {
        name: interpolate_linear(current, start, col(name), end, col(f"_next_{name}"))
        for name in value_cols
    }
    return (
        segments.withColumn("_here", explode(positions))
        .withColumns(
            {
                **filled,
                axis_col: current,
                "observed": current == start,
                "step": current - col("_origin"),
            }
        )
        .drop(
            *(f"_next_{name}" for name in (axis_col, *value_cols)), "_origin", "_here"
        )
    )
