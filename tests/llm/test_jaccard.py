"""Tests for the grouped prefix Jaccard join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import pytest

from sproutline.llm import queries
from sproutline.llm.frames import read_documents
from sproutline.llm.jaccard import drop_near_duplicates, cluster_near_duplicates
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

COLUMNS = ("doc_id", "n_shingles", "component_id")


def brute_force_components(texts, width, percent):
    shingle_sets = []
    for text in texts:
        words = (text or "").encode().lower().split()
        shingle_sets.append(
            {
                tuple(words[start : start + width])
                for start in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components, link_counts = list(range(len(shingle_sets))), Counter()
    for (left_id, left), (right_id, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= percent * (len(left) + len(right) - overlap):
            link_counts.update((left_id, right_id))
            low, high = sorted((components[left_id], components[right_id]))
            components = [low if label == high else label for label in components]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, link_counts[doc_id])
        for doc_id, label in enumerate(components)
    ]


def apply_random_edits(text, rng, num_edits):
    words = text.split()
    for _ in range(num_edits):
        start = rng.randrange(len(words))
        inserted = rng.choices(["xa", "xb", f"x{rng.random()}"], k=rng.randint(0, 2))
        words[start : start + rng.randint(0, 2)] = inserted
    return " ".join(words)


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (1, 60)])
def test_matches_brute_force_on_near_threshold_clusters_chains_and_edge_cases(
    cluster, width, percent
):
    rng = random.Random(percent)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "É b",
        "é B",
        generate_text(9, 20_000),
        generate_text(9, 19_000),
    ]
    texts += [
        apply_random_edits(generate_text(seed), rng, rng.randrange(6))
        for seed in range(3)
        for _ in range(40)
    ]
    texts += [
        " ".join(rng.choices("abcdefghijklmnopqrst", k=rng.randint(1, 9)))
        for _ in range(80)
    ]
    for _ in range(20):
        texts.append(
            apply_random_edits(
                texts[-1] if len(texts[-1]) > 99 else generate_text(7), rng, 2
            )
        )
    rng.shuffle(texts)
    docs = documents(cluster, texts)
    expected = brute_force_components(texts, width, percent)
    assert collect_sorted_rows(
        cluster_near_duplicates(docs, width, percent).members, *COLUMNS
    ) == [row[:3] for row in expected]
    assert (
        collect_sorted_rows(
            cluster_near_duplicates(docs, width, percent, all_links=True).members,
            *COLUMNS,
            "n_links",
        )
        == expected
    )


def test_threshold_is_inclusive_and_large_cluster_needs_few_links(spark):
    words = generate_text(1, 103).split()
    texts = [" ".join(words), " ".join(words[:88]), " ".join(words[16:])]
    texts += [f"{generate_text(2)} tail{i}" for i in range(400)]
    members, links = cluster_near_duplicates(documents(spark, texts), 4, 85)
    actual = collect_sorted_rows(members, *COLUMNS)
    assert actual[:3] == [(0, 100, 0), (1, 85, 0), (2, 84, 2)]
    assert {label for _, _, label in actual[3:]} == {3}
    assert links.count() == 400


def test_keeps_one_row_per_cluster_with_duplicate_and_null_ids(spark):
    text_a = generate_text(1)
    text_b = generate_text(2)
    text_c = generate_text(3)
    docs = documents(
        spark,
        [text_a, text_a, text_a + " more", text_b, text_a, text_c, None, ""],
        [4, 4, 9, 4, None, None, 7, 8],
    )
    docs = with_conflicting_columns(docs, "order", "leads", "size")
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert collect_sorted_rows(deduplicated, "doc_id", "text") == [
        (None, text_c),
        *sorted([(4, text_a), (4, text_b)]),
        (7, None),
        (8, ""),
    ]


def test_handles_empty_input(spark):
    assert [df.count() for df in cluster_near_duplicates(documents(spark, []))] == [
        0,
        0,
    ]


def test_report_matches_brute_force_on_sample_data(spark, sample_dir):
    texts = [
        text
        for _, text in collect_sorted_rows(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert collect_sorted_rows(queries.jaccard_join(spark, sample_dir)) == [
        row[:3] for row in brute_force_components(texts, 4, 85)
    ]
