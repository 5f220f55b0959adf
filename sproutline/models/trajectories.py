"""Nearest-neighbour search and k-means clustering of infant weight curves."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    try_divide,
)

from sproutline.analytics.individual import value_at_week, milestone_snapshots
from sproutline.functions.bands import in_curve_unit
from sproutline.functions.values import clamp, count_true
from sproutline.models.regression import ConvergenceError
from sproutline.operators.neighbours import find_nearest_neighbours
from sproutline.plans.series import build_cohort_weeks
from sproutline.plans.standards import join_sd_curves
from sproutline.schemas import MILESTONE_WEEKS, PATIENT_ID, WEIGHT_MEASURE, SEX

EARLY_WEEKS = (40, 44, 48, 53)
RATIO_COLUMNS = tuple(f"ratio_{week}" for week in MILESTONE_WEEKS)


def similar_growth_curves(
    measurements: DataFrame, patients: DataFrame, k: int = 5
) -> DataFrame:
    """Find each infant's ``k`` nearest neighbours of the same sex by weight, in kg, from term to 3 months."""
    weight_columns = [f"peso_{week}" for week in EARLY_WEEKS]
    subjects = milestone_snapshots(measurements, patients, EARLY_WEEKS).dropna(
        subset=weight_columns
    )
    subjects_kg = subjects.withColumns(
        {
            name: col(name) / WEIGHT_MEASURE.units_per_curve_unit
            for name in weight_columns
        }
    )
    return find_nearest_neighbours(
        subjects_kg, PATIENT_ID, SEX, weight_columns, k=k, resolution=0.001
    )


def build_weight_profiles(
    measurements: DataFrame, patients: DataFrame, sd_curves: DataFrame
) -> DataFrame:
    """Compute the weight-to-median ratio at each milestone, clamped to 0.5..1.5, for infants who reach all four."""
    ratio = clamp(
        try_divide(in_curve_unit(WEIGHT_MEASURE), col(WEIGHT_MEASURE.name)["des_0"]),
        0.5,
        1.5,
    )
    milestones = build_cohort_weeks(measurements, patients, MILESTONE_WEEKS)
    profiles = (
        join_sd_curves(milestones, sd_curves)
        .groupBy(PATIENT_ID)
        .agg(
            *(
                value_at_week(week, ratio).alias(name)
                for week, name in zip(MILESTONE_WEEKS, RATIO_COLUMNS)
            )
        )
    )
    return profiles.dropna().withColumn(
        "mean_ratio", reduce(operator.add, map(col, RATIO_COLUMNS)) / len(RATIO_COLUMNS)
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    tolerance: float = 0.005,
    max_passes: int = 1000,
) -> DataFrame:
    """Add a k-means ``cluster`` to materialised :func:`build_weight_profiles` output, numbered by mean ratio.

    Lloyd's algorithm is initialised with quantile buckets of mean ratio rather than random centroids, so it
    needs no seed and cannot end worse than that grouping. Each iteration is one aggregation that returns a row
    per cluster. It converges once the fraction of infants that would be reassigned is at most ``tolerance``.
    """
    splits = profiles.approxQuantile(
        "mean_ratio", [index / num_clusters for index in range(1, num_clusters)], 0.0005
    )
    if not splits:
        return profiles.withColumn("cluster", lit(0).cast("long"))
    assignment = count_true(col("mean_ratio") > split for split in splits)
    stats = _collect_cluster_stats(profiles, assignment, assignment)
    for _ in range(max_passes):
        centroids = [[row[name] for name in RATIO_COLUMNS] for row in stats]
        if len(centroids) < num_clusters:
            centroids += _find_farthest_profile(profiles, centroids)
        next_assignment = _nearest_centroid(centroids)["cluster"]
        next_stats = _collect_cluster_stats(
            profiles, next_assignment, _renumber_clusters(assignment, stats)
        )
        num_reassigned, num_patients = (
            sum(row[name] for row in next_stats) for name in ("moved", "patients")
        )
        if len(next_stats) == len(stats) and num_reassigned <= tolerance * num_patients:
            return profiles.withColumn("cluster", _renumber_clusters(assignment, stats))
        assignment, stats = next_assignment, next_stats
    raise ConvergenceError(
        f"The clusters were still changing after {max_passes} passes"
    )


def summarize_clusters(clustered: DataFrame) -> DataFrame:
    """Return each cluster's size and mean profile."""
    return clustered.groupBy("cluster").agg(*_cluster_aggregates())


def _cluster_aggregates() -> list[Column]:
    return [
        count("*").alias("patients"),
        *(avg(name).alias(name) for name in (*RATIO_COLUMNS, "mean_ratio")),
    ]


def _collect_cluster_stats(
    profiles: DataFrame, assignment: Column, prev_assignment: Column
) -> list[Row]:
    """Collect cluster statistics by ascending mean ratio; ``moved`` counts the infants reassigned to each cluster."""
    assigned = profiles.withColumns({"cluster": assignment, "earlier": prev_assignment})
    num_reassigned = count_if(col("cluster") != col("earlier")).alias("moved")
    stats = (
        assigned.groupBy("cluster")
        .agg(*_cluster_aggregates(), num_reassigned)
        .collect()
    )
    return sorted(stats, key=lambda row: (row["mean_ratio"], row["cluster"]))


def _renumber_clusters(assignment: Column, stats: Sequence[Row]) -> Column:
    return array_position(lit([row["cluster"] for row in stats]), assignment) - 1


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the squared ``distance`` to the nearest centroid and that centroid's ``cluster``."""

    def build_candidate_sql(cluster: int, centroid: Sequence[float]) -> str:
        offsets = (
            f"({name} - {value!r}D)" for name, value in zip(RATIO_COLUMNS, centroid)
        )
        return f"named_struct('distance', {' + '.join(f'{x} * {x}' for x in offsets)}, 'cluster', {cluster}L)"

    return array_min(
        array(
            *(
                expr(build_candidate_sql(*candidate))
                for candidate in enumerate(centroids)
            )
        )
    )


def _find_farthest_profile(
    profiles: DataFrame, centroids: Sequence[Sequence[float]]
) -> list[list[float]]:
    """Find the profile farthest from its nearest centroid to reseed an empty cluster, unless all match a centroid."""
    distance, *profile = profiles.agg(
        F.max(struct(_nearest_centroid(centroids)["distance"], *RATIO_COLUMNS))
    ).first()[0]
    return [profile] if distance > 1e-18 else []
