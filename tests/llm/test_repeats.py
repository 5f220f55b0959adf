"""Tests for substring deduplication against a brute-force sliding window search."""

import random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from sproutline.llm import queries, suffix_ranks
from sproutline.llm.frames import read_documents
from sproutline.llm.minimisers import compute_window_runs
from sproutline.llm.repeats import remove_duplicate_substrings
from sproutline.llm.tandems import split_segment
from sproutline.llm.workspace import Workspace
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.watching import before_each_write


def brute_force_remove_repeats(texts, width):
    """Yield the removed ranges and remaining bytes for each text, in order."""
    seen = set()
    for text in texts:
        data, ranges = (text or "").encode(), []
        for start in range(len(data) - width + 1):
            if data[start : start + width] in seen:
                range_start = (
                    ranges.pop()[0] if ranges and ranges[-1][1] >= start else start
                )
                ranges.append((range_start, start + width))
            seen.add(data[start : start + width])
        boundaries = [0, *(boundary for span in ranges for boundary in span), len(data)]
        yield ranges, b"".join(
            data[begin:end] for begin, end in zip(boundaries[::2], boundaries[1::2])
        )


def assert_matches_brute_force(spark, texts, width, **options):
    actual = collect_sorted_rows(
        remove_duplicate_substrings(documents(spark, texts), width, **options),
        "doc_id",
        "removed",
        "kept",
    )
    assert [
        (list(map(tuple, ranges)), bytes(remaining)) for _, ranges, remaining in actual
    ] == list(brute_force_remove_repeats(texts, width))


def test_handles_duplicates_overlaps_boundaries_and_long_texts(cluster):
    text_a = generate_text(1)
    text_b = generate_text(2)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        text_a,
        text_b,
        f"<{text_a[200:299]}>",
        f"<{text_a[300:400]}>",
        text_a[-60:] + text_b[:60],
        text_a[:100] + text_b[100:200],
        text_a,
        long_text + long_text[65_000:66_000],
        long_text[131_000:140_000],
        "é" + text_b[300:420] + "è",
        "©" + text_b[300:420] + "é",
        text_b[:150] + "spam " * 30_000 + "=" * 201 + "-" * 200 + text_a[:150],
        "am " + "spam " * 20,
        "spam " * 12 + "=" * 60,
        "=" * 99,
    ]
    assert_matches_brute_force(cluster, texts, 100)


@pytest.mark.parametrize(("width", "seed_bytes", "busy"), [(13, 2, 2000), (20, 9, 3)])
def test_prefix_doubling_and_hot_key_splitting_on_binary_alphabet(
    spark, monkeypatch, width, seed_bytes, busy
):
    monkeypatch.setattr(suffix_ranks, "MERGE_ABOVE_RUNS", busy)
    monkeypatch.setattr(suffix_ranks, "SPLIT_ABOVE_RUNS", busy)
    rng = random.Random(width)
    texts = [
        "".join(rng.choices("ab", (3, 1), k=rng.randrange(120))) for _ in range(60)
    ]
    assert_matches_brute_force(spark, texts, width, seed_bytes=seed_bytes)


def test_handles_partial_overlaps_across_pages_with_seeds_longer_than_rank_block(spark):
    rng = random.Random(0)
    long_text = generate_text(4, 24_000)
    starts = [
        boundary + rng.randrange(-2500, 500)
        for boundary in (3000, 1 << 16, 1 << 17)
        for _ in range(8)
    ]
    excerpts = [
        long_text[start : start + rng.randrange(1000, 4000)] for start in starts
    ]
    assert_matches_brute_force(
        spark,
        [*excerpts[::2], long_text, "|".join(excerpts[1::2])],
        1100,
        seed_bytes=400,
    )


def test_groups_equal_keys_despite_hash_collisions(monkeypatch):
    monkeypatch.setattr(suffix_ranks, "hash_columns", lambda keys: keys[0] % 2)
    keys = np.array([3, 1, 2, 3, 1, 4, 2])
    order, group_starts = suffix_ranks._group_equal_keys([keys])
    assert sorted(keys[order][group_starts]) == [1, 2, 3, 4]


def test_null_ids_sort_last_and_duplicate_rows_count_as_one_document(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    docs = documents(
        spark, [text_a, text_a, text_a, text_b, text_a], [None, -5, -5, -5, 1 << 62]
    )
    result = remove_duplicate_substrings(
        with_conflicting_columns(docs, "kept", "digest", "order")
    )
    sizes = collect_sorted_rows(
        result.selectExpr("doc_id", "length(kept)", "digest"), "*"
    )
    expected = [
        (None, 0),
        *sorted([(-5, len(text_a)), (-5, len(text_a)), (-5, len(text_b))]),
        (1 << 62, 0),
    ]
    assert sizes == [(*row, "extra") for row in expected]


def test_handles_empty_input(spark):
    assert remove_duplicate_substrings(documents(spark, [])).collect() == []


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    ids, texts = zip(
        *collect_sorted_rows(read_documents(spark, sample_dir), "doc_id", "text")
    )
    expected = [
        (doc_id, sum(end - start for start, end in ranges), len(ranges))
        for doc_id, (ranges, _) in zip(ids, brute_force_remove_repeats(texts, 100))
    ]
    assert (
        collect_sorted_rows(
            queries.suffix_dedup(spark, sample_dir), "doc_id", "n_removed", "n_spans"
        )
        == expected
    )


@given(st.lists(st.text("ab", max_size=60), max_size=4), st.integers(2, 20))
def test_runs_cover_each_window_once_and_equal_windows_share_a_minimiser(texts, width):
    covered, minimiser_by_window = [], {}
    for runs in compute_window_runs(
        [(doc_id, 0, text.encode()) for doc_id, text in enumerate(texts)], width
    ):
        for doc_id, start, length, minimiser in zip(
            runs.owner, runs.start, runs.length, runs.minimiser
        ):
            windows = {
                texts[doc_id][offset : offset + width]
                for offset in range(start, start + length)
            }
            assert len(windows) == length
            assert all(
                minimiser_by_window.setdefault(window, minimiser) == minimiser
                for window in windows
            )
            covered += [(doc_id, offset) for offset in range(start, start + length)]
    assert covered == [
        (doc_id, offset)
        for doc_id, text in enumerate(texts)
        for offset in range(len(text) - width + 1)
    ]


@given(
    st.lists(st.tuples(st.text("ab", max_size=4), st.integers(1, 30)), max_size=5),
    st.integers(2, 9),
)
def test_split_covers_each_window_once_and_tandem_windows_are_duplicates(
    repeats, width
):
    data = "".join(unit * count for unit, count in repeats).encode()
    covered = []
    last_end = -1
    for part in split_segment(0, data, width):
        assert part["position"] > last_end and data.startswith(
            part["bytes"], part["position"]
        )
        last_end = part["position"] + len(part["bytes"])
        covered += range(part["position"], last_end - width + 1)
        if tandem := part["tandem"]:
            tandem_offsets = range(
                tandem["position"], tandem["position"] + tandem["length"]
            )
            assert all(
                data.index(data[offset : offset + width]) < offset
                for offset in tandem_offsets
            )
            covered += tandem_offsets
    assert covered == list(range(len(data) - width + 1))


def test_split_keeps_only_ends_of_long_tandem_repeat():
    assert [
        len(part["bytes"])
        for part in split_segment(0, b"<" + b"spam " * 100_000 + b">", 100)
    ] == [105, 100]


def test_ranker_sorts_uniform_keys_and_merges_only_the_hot_key(spark):
    route_expr = "if(id < 500000, -1, id % 4000) AS route"
    runs = spark.range(8_000_000).selectExpr(
        route_expr, "id AS position", "1L AS length", "0L AS rank", "1L AS gap"
    )
    merged = []
    with Workspace(spark) as workspace:
        ranker = suffix_ranks._Ranker(
            ["rank", "gap"], suffix_ranks._slice_pair_runs, workspace
        )
        ranker.by_load(
            runs,
            suffix_ranks.MERGE_ABOVE_RUNS,
            lambda skewed_runs: merged.append(skewed_runs)
            or ranker.by_sorting(skewed_runs),
        )
        assert [
            collect_sorted_rows(skewed_runs.groupBy("route").count())
            for skewed_runs in merged
        ] == [[(-1, 500_000)]]


def test_frequent_passage_is_grouped_before_join_and_removed_from_every_copy(spark):
    passage = generate_text(5)[:400]
    join_row_counts = []
    texts = [f"{i} {passage} {i}" for i in range(3000)]

    def count_skewed_runs(df):
        if {"prefixes", "position"} <= set(df.columns):
            join_row_counts.append(df.count())

    with before_each_write(count_skewed_runs):
        assert_matches_brute_force(spark, [passage[150:300], *texts, passage[50:]], 100)
    # Only runs that overlap the numeric prefix or suffix differ between texts.
    assert join_row_counts and max(join_row_counts) < 4 * len(texts)
