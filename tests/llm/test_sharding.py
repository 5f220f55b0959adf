"""Tests for the shard lookup table, shard assignment and writing shards to disk."""

from collections import Counter

import pytest

from sproutline.llm import queries, sharding
from sproutline.llm.frames import read_documents
from tests.comparing import collect_sorted_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    get_physical_plan,
    sha256,
    with_conflicting_columns,
)


def test_lookup_table_assigns_preferred_slots_round_robin(monkeypatch):
    preferences = {0: [3, 0, 4, 1, 2], 1: [3, 4, 0, 1, 2], 2: [0, 2, 4, 1, 3]}
    monkeypatch.setattr(
        sharding, "_preferences", lambda shard, n_slots: iter(preferences[shard])
    )
    assert sharding.build_lookup_table([2, 0, 1], 5) == [2, 0, 1, 0, 1]


def test_lookup_table_is_balanced_and_removing_a_shard_remaps_few_other_slots():
    table = sharding.build_lookup_table(range(100))
    reduced_table = sharding.build_lookup_table(set(range(100)) - {37})
    assert set(Counter(table).values()) == {655, 656}
    assert sum(
        old not in (new, 37) for old, new in zip(table, reduced_table)
    ) < 0.01 * len(table)


@pytest.mark.parametrize(
    ("shards", "n_slots"), [(range(3), 9), (range(3), 1), (range(8), 7), ([], 7)]
)
def test_lookup_table_rejects_invalid_arguments(shards, n_slots):
    with pytest.raises(ValueError):
        sharding.build_lookup_table(shards, n_slots)


def test_assignment_avoids_shuffle_and_adding_a_shard_moves_a_proportional_share(
    cluster,
):
    sharded_df = sharding.assign_shards(cluster.range(20_000).toDF("doc_id"), range(9))
    assert "hashpartitioning" not in get_physical_plan(sharded_df)
    destinations = Counter(
        shard
        for (shard,) in collect_sorted_rows(
            sharding.moves(sharded_df, range(10)), "shard"
        )
    )
    assert (
        destinations.pop(9) == pytest.approx(2000, rel=0.1)
        and destinations.total() < 200
    )


@pytest.mark.parametrize("ids", [[None, None, 1, 1, -7, 1 << 62, 2, 3, 3], []])
def test_written_shards_match_input_rows(spark, tmp_path, ids):
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_TEXTS, EDGE_CASE_TEXTS[-1]][: len(ids)], ids),
        "shard",
        "SLOT",
    )
    sharded_df = sharding.assign_shards(docs_df, range(4), n_slots=101)
    written_df = sharding.write_shards(sharded_df, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        written_df, "doc_id", "text", "`a.b`"
    ) == collect_sorted_rows(docs_df, "doc_id", "text", "`a.b`")
    assert collect_sorted_rows(
        sharding.build_manifest(written_df)
    ) == collect_sorted_rows(sharding.build_manifest(sharded_df))
    assert written_df.select("doc_id", "shard").distinct().count() == len(set(ids))


def test_shard_placement_matches_sample_documents_and_lookup_table(spark, sample_dir):
    actual = collect_sorted_rows(queries.shard_placement(spark, sample_dir))
    table = sharding.build_lookup_table(range(queries.N_SHARDS))
    expected = [
        (doc_id, sha256(text))
        for doc_id, text in collect_sorted_rows(
            read_documents(spark, sample_dir), "doc_id", "text"
        )
    ]
    assert [(doc_id, digest) for doc_id, _, _, digest in actual] == expected
    assert all(table[slot] == shard for _, shard, slot, _ in actual)
