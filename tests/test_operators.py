"""Test the generic operators against naive, non-scalable reference implementations."""

import itertools
import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    col,
    desc,
    expr,
    lag,
    last,
    row_number,
    spark_partition_id,
    when,
)

from sproutline.operators import neighbours
from sproutline.operators.clipping import clip_outliers
from sproutline.operators.components import connected_components, build_edges_by_key
from sproutline.operators.joins import find_nearby_pairs, salted_join, skew_safe_join
from sproutline.operators.keys import (
    get_latest_records,
    filter_duplicate_keys,
    filter_unique_keys,
    deduplicate_by_key,
)
from sproutline.operators.neighbours import find_nearest_neighbours
from sproutline.operators.ordering import (
    add_start_offsets,
    add_row_numbers,
    add_window_columns,
)
from sproutline.operators.quantiles import compute_exact_percentiles
from sproutline.operators.sizing import broadcast_if_small, repartition_if_small
from sproutline.session import settings_applied
from tests.brute_force import sigma_clip
from tests.builders import make_dataframe
from tests.comparing import assert_same_rows, approx_rows, collect_sorted_rows

NUM_ROWS = 12_000


@pytest.fixture(scope="module")
def skewed(cluster):
    """Return skewed data: a third of the rows have key "hot", a third are null-keyed, and other keys have 2-3 rows."""
    key = expr("CASE id % 3 WHEN 0 THEN 'hot' WHEN 1 THEN string(id DIV 8) END")
    value = when(col("id") % 700 < 2, col("id") % 97)
    return cluster.range(0, NUM_ROWS, 1, 16).select(
        "id", key.alias("key"), value.alias("value")
    )


def max_partition_size(df) -> int:
    return max(count for _, count in df.groupBy(spark_partition_id()).count().collect())


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_safe_and_salted_joins_match_plain_join(cluster, skewed, how):
    right_df = make_dataframe(
        cluster,
        "key string, label long",
        [("hot", 1), ("hot", 2), ("7", 3), (None, 4), ("absent", 5)],
    )
    expected = skewed.join(right_df, "key", how)
    assert_same_rows(skew_safe_join(skewed, right_df, ["key"], how), expected)
    assert_same_rows(
        salted_join(
            skewed, right_df, ["key"], how, rows_per_piece=250, salt=F.hash("id")
        ),
        expected,
    )


def test_skew_safe_join_splits_hot_and_null_keys_with_identical_rows(cluster, skewed):
    left_df = skewed.select("key")
    right_df = skewed.groupBy("key").count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    }
    left_df = left_df.filter("key = 'hot' OR key IS NULL")
    with settings_applied(cluster, low_skew_thresholds):
        plain_df = left_df.join(right_df, "key", "left")
        skew_safe_df = skew_safe_join(left_df, right_df, ["key"], "left")
        # Reference a right-side column so the optimiser does not eliminate the join.
        count_predicate = "count IS NULL OR count > 0"
        assert max_partition_size(plain_df.filter(count_predicate)) >= NUM_ROWS / 3
        assert max_partition_size(skew_safe_df.filter(count_predicate)) < NUM_ROWS / 4


def test_salted_join_splits_many_hot_keys_across_partitions(cluster):
    left_df = cluster.range(12_000 * 8).selectExpr("id DIV 8 AS key", "id")
    joined_df = salted_join(
        left_df,
        cluster.range(12_000).toDF("key"),
        ["key"],
        rows_per_piece=1,
        salt=col("id"),
    )
    partition_counts_df = (
        joined_df.select("key", spark_partition_id()).distinct().groupBy("key").count()
    )
    assert partition_counts_df.filter("count > 1").count() == 12_000


@pytest.mark.parametrize("how", ["inner", "left", "left_anti"])
def test_skew_safe_join_handles_small_left_and_large_right_side(cluster, skewed, how):
    small_df = make_dataframe(
        cluster, "key string", [("hot",), ("7",), ("7",), (None,), ("absent",)]
    )
    assert_same_rows(
        skew_safe_join(small_df, skewed, ["key"], how),
        small_df.join(skewed, "key", how),
    )


def test_skew_safe_join_rejects_full_outer_join(skewed):
    with pytest.raises(ValueError, match="full"):
        skew_safe_join(skewed, skewed, ["key"], "full")


@pytest.mark.parametrize(("size", "broadcast"), [(100, True), (10**9, False)])
def test_only_small_lookups_are_broadcast(cluster, skewed, size, broadcast):
    joined_df = skewed.join(broadcast_if_small(cluster.range(size)), "id")
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == broadcast


def test_only_small_inputs_are_repartitioned_to_default_parallelism(spark):
    small_df = spark.range(0, 100, 1, 1)
    large_df = spark.range(10**12)
    assert (
        repartition_if_small(small_df).rdd.getNumPartitions()
        == spark.sparkContext.defaultParallelism
    )
    assert repartition_if_small(large_df) is large_df


def test_unique_and_duplicate_key_filters_cover_all_rows(cluster):
    rows = [
        (1, 7, "a"),
        (1, 7, "b"),
        (2, 7, "c"),
        (None, None, "d"),
        (None, None, "d"),
        (None, 7, "e"),
    ]
    df = make_dataframe(cluster, "site long, code long, name string", rows)
    assert collect_sorted_rows(filter_unique_keys(df, ["site", "code"]), "name") == [
        ("c",),
        ("e",),
    ]
    assert collect_sorted_rows(filter_duplicate_keys(df, ["site", "code"]), "name") == [
        ("a",),
        ("b",),
        ("d",),
        ("d",),
    ]
    assert collect_sorted_rows(get_latest_records(df, ["code"], ["site", "name"])) == [
        (None, None, "d"),
        (2, 7, "c"),
    ]


def test_deduplicates_without_shuffling_unique_rows(cluster):
    df = make_dataframe(
        cluster,
        "line string, id long",
        [("a", 1), ("b", 2), ("b", 2), (None, 3), (None, 3)],
    )
    deduplicated_df = deduplicate_by_key(df, "id")
    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (
        plan.index("LeftAnti")
        < plan.index("Exchange hashpartitioning")
        < plan.index("LeftSemi")
    )
    assert collect_sorted_rows(deduplicated_df) == [(None, 3), ("a", 1), ("b", 2)]


def test_start_offsets_are_cumulative_sum_of_preceding_lengths(cluster):
    offsets_df = add_start_offsets(
        cluster.range(1000).withColumn("length", col("id") % 3),
        ["id"],
        "length",
        "start",
    )
    assert [start for *_, start in collect_sorted_rows(offsets_df)] == list(
        itertools.accumulate((n % 3 for n in range(999)), initial=0)
    )


def test_row_numbers_are_ordered_and_ties_span_partitions(skewed):
    numbered_df = add_row_numbers(skewed.select("key"), ["key"], "n")
    assert numbered_df.collect() == [
        (n, key) for n, (key,) in enumerate(collect_sorted_rows(skewed, "key"), 1)
    ]
    assert max_partition_size(numbered_df) < NUM_ROWS / 4


def test_results_are_deterministic_after_shuffle_output_loss(cluster, skewed):
    labels_df = make_dataframe(
        cluster, "key string, label long", [("hot", 1), ("7", 2)]
    )
    joined_df = skew_safe_join(skewed, labels_df, ["key"], "left")
    rdds = [joined_df.rdd, add_row_numbers(joined_df, ["key"], "n").rdd]
    before = [set(rdd.collect()) for rdd in rdds]
    spark_env = cluster.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnHost(
        spark_env.blockManager().blockManagerId().host()
    )
    assert [set(rdd.collect()) for rdd in rdds] == before


def test_window_columns_match_native_window_functions(skewed):
    df = skewed.fillna({"key": "sparse"})
    df = df.withColumn(
        "value", expr("if(key = 'sparse', if(id IN (2, 11999), id, NULL), value)")
    )
    asc_window, desc_window = (
        Window.partitionBy("key").orderBy(order("id")) for order in (asc, desc)
    )
    expected = df.withColumns(
        {
            "before": lag("id").over(asc_window),
            "last_value": last("value", True).over(
                asc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "next_value": last("value", True).over(
                desc_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
            "place": row_number().over(asc_window).cast("long"),
        }
    )
    previous = {"before": "id", "last_value": "value"}
    following = {"next_value": "value"}
    actual = add_window_columns(
        df, ["key"], ["id"], previous=previous, following=following, position="place"
    )
    assert_same_rows(actual, expected)


def test_exact_percentiles_match_numpy(cluster):
    rng = np.random.default_rng(1)
    groups = {
        "wide": rng.normal(0, 1000, 3001),
        "tied": rng.integers(-2, 3, 2000).astype(float),
        "one bin": 1 + rng.random(500) * 1e-9,
        "single": np.array([4.5]),
        "far apart": np.array([-1e300, 0.0, 1e-300, 1e300]),
    }
    rows = [
        (name, float(value)) for name, group in groups.items() for value in group
    ] + [("single", None)]
    percents = {"least": 0, "p3": 3, "median": 50, "most": 100}
    result = compute_exact_percentiles(
        make_dataframe(cluster, "name string, value double", rows),
        ["name"],
        "value",
        percents,
    )
    for name, count, *percentiles in result.collect():
        assert count == len(groups[name])
        assert percentiles == pytest.approx(
            np.percentile(groups.pop(name), list(percents.values())), rel=1e-13
        )
    assert not groups


def test_sigma_clipping_iterates_until_convergence(cluster):
    rng = np.random.default_rng(2)
    groups = {
        "masked": [*rng.normal(3000, 100, 400).round(), 4000.0, 30_000.0, 3e9],
        "equal once clipped": [33.3] * 60 + [333.0],
        "single": [1.0],
        "too few to clip": [1.0, 2.0, 1e6],
    }
    rows = [(name, float(value)) for name, group in groups.items() for value in group]
    actual = collect_sorted_rows(
        clip_outliers(
            make_dataframe(cluster, "name string, value double", rows),
            ["name"],
            "value",
            5,
        )
    )
    assert actual == approx_rows(
        ((name, *sigma_clip(groups[name])) for name in sorted(groups)), rel=1e-10
    )
    assert actual[1][:4] == ("masked", 400, 3, 3)


def test_connected_components_handles_long_chains_and_large_groups(spark):
    chain = random.Random(3).sample(range(1000, 1060), 60)
    node_keys = [
        (node, f"link {index + offset}")
        for index, node in enumerate(chain)
        for offset in (0, 1)
    ]
    node_keys += [(node, "crowd") for node in range(500)] + [
        (600, "alone"),
        (601, None),
        (602, None),
    ]
    edges_df = build_edges_by_key(
        make_dataframe(spark, "node long, key string", node_keys), "node", ["key"]
    )
    assert edges_df.count() == 59 + 499
    expected = [(node, 0, 500) for node in range(500)] + [
        (node, 1000, 60) for node in range(1000, 1060)
    ]
    assert collect_sorted_rows(connected_components(edges_df)) == expected


def test_finds_all_nearby_pairs_within_both_tolerances(cluster):
    randrange = random.Random(4).randrange
    points = [
        (n, randrange(2), randrange(-40, 40) * 20, randrange(-30, 30) * 2.5)
        for n in range(900)
    ]
    points += [(900, 0, 0, float("inf")), (901, 0, 0, 1e300), (902, 0, 0, 1e300)]
    expected = [
        (a[0], b[0])
        for a, b in itertools.combinations(points, 2)
        if a[1] == b[1] and abs(a[2] - b[2]) <= 60 and abs(a[3] - b[3]) <= 10
    ]
    df = make_dataframe(cluster, "id long, kind long, x long, y double", points)
    pairs_df = find_nearby_pairs(df, "id", ["kind"], {"x": 60, "y": 10})
    assert collect_sorted_rows(pairs_df, "a.id", "b.id") == expected


def test_neighbours_are_complete_for_small_groups_and_duplicate_points(cluster):
    points = [(n, "crowd", 1.0, 1.0) for n in range(1500)]
    points += [
        (2000, "alone", 0.0, 0.0),
        (2001, "few", 0.0, 0.0),
        (2002, "few", 3.0, 4.0),
        (2003, "few", -3.0, -4.0),
    ]
    df = make_dataframe(cluster, "id long, kind string, x double, y double", points)
    result = find_nearest_neighbours(df, "id", "kind", ["x", "y"], k=3, resolution=0.01)
    zero_distance_df = result.filter(
        "id < 1500 AND neighbour_id < 1500 AND neighbour_id != id AND distance = 0"
    )
    assert zero_distance_df.select("id", "neighbour_id").distinct().count() == 3 * 1500
    assert collect_sorted_rows(result.filter("id IN (1, 1499)"), "neighbour_id") == [
        (0,),
        (0,),
        (1,),
        (2,),
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(result.filter("id IN (2000, 2001, 2002)")) == [
        (2001, 1, 2002, 5.0),
        (2001, 2, 2003, 5.0),
        (2002, 1, 2001, 5.0),
        (2002, 2, 2003, 10.0),
    ]


def test_neighbour_search_has_high_recall_and_bounded_cost_on_dense_grid_and_outlier_points(
    cluster, monkeypatch
):
    rng = np.random.default_rng(8)
    samples = [
        rng.normal(0, 1e-4, (300, 3)),
        rng.integers(-3, 4, (500, 3)),
        rng.standard_cauchy((700, 3)) ** 3,
    ]
    vectors = np.vstack(samples)
    distances = np.sqrt(((vectors[:, None] - vectors) ** 2).sum(axis=2)) + np.diag(
        np.full(len(vectors), np.inf)
    )
    points = [
        (point_id, 0, *vector) for point_id, vector in enumerate(vectors.tolist())
    ]
    df = make_dataframe(
        cluster, "id long, kind long, x double, y double, z double", points
    )
    original_search = neighbours._beside_on_curves
    candidate_dfs = []

    def spy_on_search(*args, **kwargs):
        candidate_dfs.append(original_search(*args, **kwargs))
        return candidate_dfs[-1]

    monkeypatch.setattr(neighbours, "_beside_on_curves", spy_on_search)

    actual = collect_sorted_rows(
        find_nearest_neighbours(df, "id", "kind", ["x", "y", "z"], k=4, resolution=1e-5)
    )
    ids, ranks, neighbour_ids, actual_distances = map(np.array, zip(*actual))
    assert ranks.tolist() == [1, 2, 3, 4] * len(vectors) and len(
        set(zip(ids, neighbour_ids))
    ) == len(actual)
    np.testing.assert_allclose(
        actual_distances, distances[ids, neighbour_ids], rtol=1e-12
    )
    assert (distances[ids, neighbour_ids] <= np.sort(distances)[ids, 3]).mean() > 0.95
    assert candidate_dfs[0].agg(F.sum(F.size("candidates"))).first()[0] <= 8 * 15 * len(
        vectors
    )
