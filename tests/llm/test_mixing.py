"""Tests for source mixing against sequential Sainte-Lague apportionment of blocks."""

from collections import Counter
from fractions import Fraction

import pytest

from sproutline.llm import mixing, queries
from tests.builders import make_dataframe
from tests.comparing import approx_rows, collect_sorted_rows
from tests.llm.corpora import with_conflicting_columns

SCHEMA = "doc_id long, source string, text string"


def make_cycling_recipe():
    return mixing.MixConfig(mixing.cycling_weights((5, 2, 1)))


def test_quotas_follow_highest_quotients_and_all_blocks_are_full(cluster):
    weights = {"a": 5, "b": 3, "c": 1.5}
    sizes = {"a": 1000, "b": 20_000, "c": 19_000}
    sources = [source for source, size in sizes.items() for _ in range(size // 125)]
    docs = make_dataframe(
        cluster,
        SCHEMA,
        [(doc_id, source, "w " * 125) for doc_id, source in enumerate(sources)],
    )
    mix = mixing.plan_mix(
        docs,
        mixing.MixConfig(
            mixing.named_weights(weights), max_block_words=10, blocks_per_shard=64
        ),
    )

    allocated, quotas = Counter(), Counter()
    for block in range(4000):
        eligible_sources = [
            source for source in weights if 10 * allocated[source] < 3 * sizes[source]
        ]
        selected_source = max(
            eligible_sources,
            key=lambda source: Fraction(weights[source]) / (2 * allocated[source] + 1),
        )
        allocated[selected_source] += 1
        quotas[block // 64, selected_source] += 1
    assert collect_sorted_rows(mix.quotas) == sorted(
        (*key, num_blocks) for key, num_blocks in quotas.items()
    )
    totals = mix.documents.groupBy("source", "target").sum("taken")
    assert collect_sorted_rows(totals) == approx_rows(
        [("a", 3000, 3000), ("b", 74_000 / 3, 24_670), ("c", 37_000 / 3, 12_330)]
    )

    chunks = mix.pieces.collect()
    filled_slots = {
        (chunk.seat, chunk.offset + i) for chunk in chunks for i in range(chunk.n_words)
    }
    used_words = {
        (chunk.doc_id, chunk.epoch, chunk.first_word + i)
        for chunk in chunks
        for i in range(chunk.n_words)
    }
    assert (
        filled_slots
        == {(block, offset) for block in range(1, 4001) for offset in range(10)}
        and len(used_words) == 40_000
    )


def test_handles_edge_case_rows_and_source_ordering(spark):
    rows = [
        (1, "Z", "w " * 90),
        (1, "Z", "w " * 90),
        (None, "a", "w " * 50_000),
        (3, "é", None),
        (4, "é", ""),
    ]
    rows += [(5, None, "w " * 30_000), (6, "😀", "w " * 20)]
    docs = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows), "size", "weight", "taken"
    )
    actual = collect_sorted_rows(
        mixing.plan_mix(docs, make_cycling_recipe()).documents,
        "source",
        "size",
        "source_size",
        "target",
        "taken",
    )
    assert actual == [
        (None, 30_000, 30_000, 39_800, pytest.approx(39_800, abs=15)),
        *[("Z", 90, 180, 540, 270)] * 2,
        ("a", 50_000, 50_000, 39_800, pytest.approx(39_800, abs=15)),
        *[("é", 0, 0, 0, 0)] * 2,
        ("😀", 20, 20, 60, 60),
    ]


def test_mix_depends_on_seed_but_not_partitioning(spark):
    sources = ["big"] * 80 + ["small"] * 10 + ["unwanted"] * 10
    rows = [(doc_id, source, "w w w") for doc_id, source in enumerate(sources)]
    docs = with_conflicting_columns(
        make_dataframe(spark, SCHEMA, rows), "times", "order"
    )

    def count_sampled_docs(num_partitions, seed):
        config = mixing.MixConfig(
            mixing.named_weights({"big": 1, "small": 1}), seed=seed
        )
        result = mixing.mix_documents(docs.repartition(num_partitions), config)
        assert result.columns == docs.columns
        return Counter(doc_id for (doc_id,) in collect_sorted_rows(result, "doc_id"))

    doc_counts = count_sampled_docs(1, seed=0)
    assert Counter((doc_id // 80, count) for doc_id, count in doc_counts.items()) == {
        (0, 1): 70,
        (1, 3): 10,
    }
    assert doc_counts == count_sampled_docs(5, seed=0) != count_sampled_docs(1, seed=1)


def test_handles_empty_input(spark):
    assert [
        df.count()
        for df in mixing.plan_mix(
            make_dataframe(spark, SCHEMA, []), make_cycling_recipe()
        )
    ] == [0, 0, 0]


def test_source_totals_approximate_targets_on_sample_data(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    sources = mix.groupby("source").agg({"target": "first", "taken": "sum"})
    assert sources["target"].sum() == pytest.approx(mix["size"].sum())
    assert sources["taken"].tolist() == pytest.approx(
        sources["target"].tolist(), rel=0.005
    )
    assert (mix["taken"] <= 3 * mix["size"]).all() and (
        mix["taken"] % mix["size"] > 0
    ).sum() <= len(sources)
