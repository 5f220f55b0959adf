"""Approximate k-nearest-neighbour search for low-dimensional points, at a fixed cost per point."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    conv,
    explode,
    flatten,
    floor,
    lit,
    posexplode,
    row_number,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    sqrt,
    struct,
    transform,
    xxhash64,
)

from sproutline.operators.joins import skew_safe_join
from sproutline.operators.ordering import add_row_numbers
from sproutline.operators.sizing import (
    repartition_by_keys,
    repartition_if_small,
    estimate_num_partitions,
)
from sproutline.storage import materialise

_POINTS_PER_STRETCH = 2048

# Approximate ratio of a collected neighbour's size in memory to a point's size on disk.
_NEIGHBOUR_EXPANSION = 3


def find_nearest_neighbours(
    points: DataFrame,
    id_col: str,
    group_col: str,
    coordinate_cols: Sequence[str],
    *,
    k: int,
    resolution: float,
    curves: int = 8,
) -> DataFrame:
    """Find each point's ``k`` approximate nearest neighbours in its group, or all of them if there are fewer.

    Returns ``id_col``, ``neighbour_no``, ``neighbour_id`` and the exact Euclidean ``distance``, with ties broken
    by id. Points are sorted along several shifted Z-order curves (Liao et al., ICDE 2001), and each keeps the
    nearest of its candidates across all curves. Eight ``curves`` give about 98% recall in four dimensions.
    ``resolution`` is the smallest significant difference between coordinates.
    """
    if not 2 <= len(coordinate_cols) <= 5:
        raise ValueError("Z-order curves only help in two to five dimensions")
    axes = [f"x{axis}" for axis in range(len(coordinate_cols))]
    location_keys = ["group", *axes]
    locations = materialise(
        points.select(id_col, group_col, *coordinate_cols).toDF("id", *location_keys)
    )

    # Search each distinct location once, for k + 1 points, because every point there must exclude itself.
    # At most k + 1 of the points at one location can be selected as neighbours.
    limit = k + 1
    numbered = locations.withColumn(
        "copy", row_number().over(Window.partitionBy(*location_keys).orderBy("id"))
    )
    candidates = _beside_on_curves(
        numbered.filter(col("copy") <= limit), axes, resolution, curves, reach=limit + 2
    )

    def score_candidate(candidate: Column) -> Column:
        deltas = (col(axis) - candidate[axis] for axis in axes)
        distance = sqrt(reduce(operator.add, (delta * delta for delta in deltas)))
        return struct(distance.alias("distance"), candidate["id"].alias("id"))

    nearest_per_curve = F.slice(
        sort_array(transform("candidates", score_candidate)), 1, limit
    )
    nearest_overall = F.slice(
        array_distinct(sort_array(flatten(collect_list("on_curve")))), 1, limit
    )
    # Collecting lists sorts the input rows, so prune them first and co-locate each location's rows before the sort.
    pruned = candidates.filter(col("copy") == 1).select(
        "id", *location_keys, nearest_per_curve.alias("on_curve")
    )
    partitions = estimate_num_partitions(
        locations, curves * limit * _NEIGHBOUR_EXPANSION
    )
    repartitioned = repartition_by_keys(
        pruned, partitions or points.sparkSession.sparkContext.defaultParallelism, "id"
    )
    nearest = (
        repartitioned.groupBy("id", *location_keys)
        .agg(nearest_overall.alias("closest"))
        .drop("id")
    )
    neighbours = F.slice(
        F.filter("closest", lambda candidate: candidate["id"] != col("id")), 1, k
    )
    exploded = skew_safe_join(locations, nearest, location_keys).select(
        "id", posexplode(neighbours)
    )
    ranked = exploded.select(
        "id", (col("pos") + 1).cast("long"), "col.id", "col.distance"
    )
    return ranked.toDF(id_col, "neighbour_no", "neighbour_id", "distance")


def _beside_on_curves(
    targets: DataFrame, axes: Sequence[str], resolution: float, curves: int, reach: int
) -> DataFrame:
    """Collect ``candidates`` per target and curve: the target and ``reach`` points of its group on either side."""
    bits_per_axis = 62 // len(axes)

    def encode_z_order(dropped_bits: int) -> Column:
        def spread_axis_bits(axis_index: int) -> Column:
            shift = shiftrightunsigned(xxhash64("curve", lit(axis_index)), 2)
            quantised = (
                floor(col(axes[axis_index]) / resolution).bitwiseAND(2**62 - 1) + shift
            )
            axis_bits = shiftright(quantised, dropped_bits).bitwiseAND(
                2**bits_per_axis - 1
            )
            # Parsing binary digits in base 2^d spaces them d bits apart, so the other axes can be interleaved.
            return shiftleft(
                conv(F.bin(axis_bits), 2 ** len(axes), 10).cast("long"), axis_index
            )

        return reduce(operator.add, map(spread_axis_bits, range(len(axes))))

    replicated = repartition_if_small(targets).withColumn(
        "curve", explode(lit(list(range(curves))))
    )
    encoded = replicated.withColumns(
        {"coarse": encode_z_order(bits_per_axis), "fine": encode_z_order(0)}
    )
    numbered = add_row_numbers(
        encoded, ["curve", "group", "coarse", "fine", *axes, "id"], "number"
    )

    # Replicate points near a window partition boundary to the adjacent partition so that no neighbours are missed.
    first, current, last = (
        floor((col("number") + sign * reach) / _POINTS_PER_STRETCH)
        for sign in (-1, 0, 1)
    )
    window = (
        Window.partitionBy("stretch", "curve", "group")
        .orderBy("number")
        .rowsBetween(-reach, reach)
    )
    return (
        numbered.withColumn("stretch", explode(sequence(first, last)))
        .withColumn("candidates", collect_list(struct("id", *axes)).over(window))
        .filter(col("stretch") == current)
    )
