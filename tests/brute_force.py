"""Brute-force reference implementations of the iterative jobs that are hard to express in SQL."""

from __future__ import annotations

import statistics
from collections.abc import Iterator, Sequence


def sigma_clip(values: Sequence[float]) -> tuple:
    """Apply iterative 5-sigma clipping and return (inlier count, outlier count, passes, mean, standard deviation)."""
    remaining, passes = [float(value) for value in values], 0
    while True:
        mean, sd = statistics.mean(remaining), (
            statistics.stdev(remaining) if len(remaining) > 1 else None
        )
        inliers = [
            value for value in remaining if sd is None or abs(value - mean) <= 5 * sd
        ]
        if len(inliers) == len(remaining):
            return len(remaining), len(values) - len(remaining), passes, mean, sd
        remaining, passes = inliers, passes + 1


def find_spikes(points: Sequence[tuple[int, float]]) -> Iterator[tuple]:
    """Iteratively remove the largest spike from a series, yielding (day, iteration, ratio, expected ratio, factor)."""
    points, iteration = sorted(points), 0
    while len(points) >= 3:
        scored_points = []
        for index, (day, ratio) in enumerate(points):
            if index in (0, len(points) - 1):
                expected = statistics.mean(
                    r for _, r in (points[1:3] if index == 0 else points[-3:-1])
                )
            else:
                (prev_day, prev_ratio), (next_day, next_ratio) = (
                    points[index - 1],
                    points[index + 1],
                )
                expected = (
                    prev_ratio * (next_day - day) + next_ratio * (day - prev_day)
                ) / (next_day - prev_day)
            scored_points.append(
                (day, ratio, expected, max(ratio / expected, expected / ratio))
            )
        max_factor = max(factor for *_, factor in scored_points)
        if max_factor <= 1.5:
            return
        day, ratio, expected, factor = next(
            point for point in scored_points if point[-1] >= max_factor - 1e-9
        )
        points.remove((day, ratio))
        iteration += 1
        yield day, iteration, ratio, expected, factor
