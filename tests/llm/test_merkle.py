"""Tests for Merkle fingerprints against reference trees built with hashlib."""

import re

import pytest
from pyspark.sql.functions import col

from sproutline.llm import merkle
from tests.builders import make_dataframe
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    generate_text,
    sha256,
    with_conflicting_columns,
)

LINES = generate_text(1, 900).splitlines()


def compute_merkle_root(text):
    sections = [""]
    for paragraph in (text or "").split("\n"):
        sentence_hashes = "".join(
            sha256(f"sentence:{sentence}")
            for sentence in re.split(r"(?<=[.!?]) ", paragraph)
        )
        sections[-1] += (digest := sha256(f"paragraph:{sentence_hashes}"))
        if not paragraph or digest[0] in "01":
            sections.append("")
    return sha256(
        "document:"
        + "".join(
            sha256(f"section:{paragraph_hashes}")
            for paragraph_hashes in sections
            if paragraph_hashes
        )
    )


def compare_pairs(spark, compare_fn, pairs):
    texts = make_dataframe(
        spark,
        "place long, one string, other string",
        [(i, *pair) for i, pair in enumerate(pairs)],
    )
    trees = texts.withColumns(
        {name: merkle.build_merkle_tree(name) for name in ("one", "other")}
    )
    return [
        value
        for _, value in collect_sorted_rows(
            trees.select("place", compare_fn(col("one"), col("other")).alias("value"))
        )
    ]


def test_roots_match_hashlib_without_python_udfs(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1),
        generate_text(1),
        "\n".join(map(str, range(100_000))),
    ]
    texts += [
        "a. b",
        "a.  b",
        "a.b",
        "a. ",
        ". ! ? ",
        "? ".join(map(str, range(100_000))),
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, [None, *[1] * (len(texts) - 1)]), "tree", "Fingerprint"
    )
    result = merkle.with_fingerprints(docs)
    assert "Python" not in get_physical_plan(result) and result.columns == [
        "doc_id",
        "text",
        "row",
        "a.b",
        "fingerprint",
        "tree",
    ]
    assert collect_sorted_rows(result, "fingerprint") == sorted(
        (compute_merkle_root(text),) for text in texts
    )


def test_similarity_is_overlap_ratio_and_one_only_for_identical_texts(spark):
    pairs = [
        (None, ""),
        *(("aaaa\nbbbb", other) for other in ("aaaa\nbbbb", "bbbb\naaaa", "aaaa\nc")),
        ("a", "b"),
    ]
    assert compare_pairs(spark, merkle.likeness, pairs) == pytest.approx(
        [1, 1, 20 / 21, 10 / 18, 0]
    )


def test_first_edit_finds_changed_paragraph_at_any_position(spark):
    original = "\n".join(LINES)
    positions = range(1, len(LINES))
    changed = [
        (original, "\n".join([*LINES[:i], "new", *LINES[i + 1 :]])) for i in positions
    ]
    truncated = [("\n".join(LINES[:i]), original) for i in positions]
    pairs = [*changed, *truncated, (original, original), ("", "a")]
    assert compare_pairs(spark, merkle.first_edit, pairs) == [
        *positions,
        *positions,
        None,
        0,
    ]


def test_snapshot_diff_locates_edits_despite_shifted_paragraphs(spark):
    revised = [*LINES[:3], "inserted", *LINES[3:40], "rewritten", *LINES[41:]]
    before = documents(
        spark, ["\n".join(LINES), generate_text(2), "gone", "old"], [0, 1, 2, None]
    )
    after = documents(
        spark, ["\n".join(revised), generate_text(2), "old\nnew"], [0, 1, None]
    )
    edits = merkle.diff_snapshots(
        merkle.with_fingerprints(before), merkle.with_fingerprints(after)
    )
    assert collect_sorted_rows(edits, "doc_id", "paragraph", "change") == [
        (None, 1, "added"),
        (0, 3, "added"),
        (0, 40, "removed"),
        (0, 41, "added"),
        (2, 0, "removed"),
    ]


def test_similarity_and_diff_detect_sentence_edit_in_long_paragraph(spark):
    original = " ".join(LINES)
    revised = " ".join([*LINES[:40], "Rewritten!", *LINES[41:]])
    expected = 2 * (len(original) - len(LINES[40])) / (len(original) + len(revised) + 3)
    assert compare_pairs(
        spark, merkle.likeness, [(original, revised)]
    ) == pytest.approx([expected])
    before, after = (
        merkle.with_fingerprints(documents(spark, [f"Title\n{text}"]))
        for text in (original, revised)
    )
    edits = merkle.diff_snapshots(before, after, by_sentence=True)
    assert collect_sorted_rows(edits, "change", "paragraph", "sentence") == [
        ("added", 1, 40),
        ("removed", 1, 40),
    ]


def test_handles_empty_input(spark):
    empty_df = merkle.with_fingerprints(documents(spark, []))
    assert (
        empty_df.collect() == merkle.diff_snapshots(empty_df, empty_df).collect() == []
    )
