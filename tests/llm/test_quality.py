"""Tests for quality metrics, filtering policies and rule ablations."""

from sproutline.llm import quality, queries, sql
from tests.comparing import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)

LINES = generate_text(5).splitlines()
WORDS = [f"word{first}{second}" for first in "abcdefghij" for second in "abcdefghij"]

# Map each test text to the quality rules it is designed to fail.
EXPECTED_FAILURES_BY_TEXT = {
    generate_text(1): [],
    generate_text(2, 50): [],
    generate_text(2, 49): ["too_short"],
    " ".join(WORDS[:75] + WORDS[:25]): [],
    " ".join(WORDS[:74] + WORDS[:26]): ["repetitive"],
    " ".join(WORDS) + "#" * 25: ["some_symbols"],
    " ".join(WORDS) + "#" * 26: ["symbols", "some_symbols"],
    generate_text(3).upper(): ["shouting"],
    " ".join(map(str, range(1000, 1100))): ["few_letters"],
    "\nmenu\n".join(LINES): ["duplicate_lines"],
    " ".join(word * 2 for word in WORDS): ["odd_word_length"],
    "\n".join(f" - {line} …" for line in LINES): ["bullet_list", "trailing_off"],
    None: ["too_short"],
}


def test_each_rule_sets_its_own_bit_and_policies_differ(spark):
    metrics = quality.with_quality_metrics(documents(spark, EXPECTED_FAILURES_BY_TEXT))
    assert collect_sorted_rows(metrics, "doc_id", "failed_bits") == list(
        enumerate(map(quality.mask, EXPECTED_FAILURES_BY_TEXT.values()))
    )
    rejected = [
        collect_sorted_rows(
            quality.apply_policy(metrics, policy).filter("NOT kept"), "doc_id"
        )
        for policy in quality.POLICIES
    ]
    assert [[doc_id for (doc_id,) in ids] for ids in rejected] == [
        [2, 4, 12],
        [2, 4, 6, 7, 8, 11, 12],
        [2, 4, 5, 6, 7, 8, 9, 10, 11, 12],
    ]


def test_metrics_match_hand_computed_values(spark):
    metrics = quality.with_quality_metrics(
        documents(spark, ["a b c\na b c\n \n \né|\xa0x a b c\r", "a a a a"])
    )
    columns = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert collect_sorted_rows(metrics, *columns) == [
        (4, 4, 0, 0, 4),
        (10, 13, 1, 1, 9),
    ]


def test_ablations_count_data_recovered_by_dropping_each_rule(spark, tmp_path):
    metrics = quality.write_quality_metrics(
        documents(spark, EXPECTED_FAILURES_BY_TEXT), str(tmp_path / "ledger")
    )
    ablations = (
        quality.compute_rule_ablations(metrics)
        .filter("policy = '2-standard'")
        .drop("policy")
    )
    counts_by_rule = {
        rule: tuple(counts) for rule, *counts in collect_sorted_rows(ablations)
    }
    assert counts_by_rule["too_short"] == (6, 2, 2, 49)
    assert counts_by_rule["symbols"] == (6, 1, 1, 100)
    assert counts_by_rule["some_symbols"] == (6, 2, 0, 0)
    assert (
        counts_by_rule["bullet_list"][:3]
        == counts_by_rule["trailing_off"][:3]
        == (6, 1, 1)
    )


def test_filter_preserves_columns_duplicate_rows_and_null_ids(spark):
    docs = with_conflicting_columns(
        documents(
            spark,
            [generate_text(1), generate_text(1), generate_text(2), ""],
            [1, 1, None, 2],
        ),
        "kept",
        "N_WORDS",
    )
    filtered = quality.filter_by_quality(docs)
    assert filtered.columns == docs.columns
    assert collect_sorted_rows(filtered, "doc_id", "kept") == [
        (None, "extra"),
        (1, "extra"),
        (1, "extra"),
    ]
    assert collect_sorted_rows(quality.with_quality_metrics(docs), "n_words") == [
        (0,),
        (120,),
        (120,),
        (120,),
    ]


def test_handles_empty_input(spark):
    metrics = quality.with_quality_metrics(documents(spark, []))
    assert metrics.collect() == quality.compute_rule_ablations(metrics).collect() == []


def test_report_matches_reference_sql(spark, sample_dir, tmp_path):
    documents(
        spark, [*EDGE_CASE_TEXTS, *EXPECTED_FAILURES_BY_TEXT, generate_text(4, 200_000)]
    ).write.parquet(f"{tmp_path}/documents.parquet")
    for data_dir in (sample_dir, str(tmp_path)):
        assert_same_rows(
            queries.quality_rules(spark, data_dir),
            run_sql(sql.QUALITY_LEDGER, data_dir),
        )
