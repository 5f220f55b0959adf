"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size word blocks.

Each source's documents are concatenated into a stream, in a seeded random order that changes every epoch.
The stream is split into blocks with quotients weight / 1, weight / 3, weight / 5 and so on. The highest
quotients fill the slots of the mix (the ``seat`` column), and consecutive slots form a shard, so every shard
has a whole number of blocks from each source and reflects the weights. When a source runs out of blocks, its
share is redistributed to the others. Sorts and shuffles are range-partitioned and carry only numeric
metadata, so they scale to sources of any size.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from sproutline.llm.frames import pack_rows, doc_id_sort_key, unpack_rows, word_count
from sproutline.operators.ordering import add_start_offsets, add_row_numbers
from sproutline.operators.sizing import broadcast_if_small
from sproutline.storage import materialise

# To limit rounding error, reduce the block size if sources would average fewer blocks than this.
_BLOCKS_PER_SOURCE = 1024
_BLOCKS_PER_SAMPLING_WINDOW = 4096
_DOCUMENT_KEY = ["order", "content"]
_BLOCK_KEY = ["source_number", "block"]


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``share`` times the corpus word count, using each document up to ``max_epochs`` times."""

    weight: Column
    share: float = 1.0
    max_epochs: int = 3
    max_block_words: int = 1024
    blocks_per_shard: int = 1024
    seed: int = 0


class MixPlan(NamedTuple):
    """Allocation of documents and blocks to the shards of a mix.

    ``documents``: each row's ``doc_id``, ``source``, ``size``, ``source_size``, source ``target``, and
    number of words sampled (``taken``).
    ``quotas``: the number of ``blocks`` per ``source`` and ``shard``.
    ``pieces``: spans of ``n_words`` from ``first_word`` of ``doc_id``, at ``offset`` in each ``shard`` and ``seat``.
    """

    documents: DataFrame
    quotas: DataFrame
    pieces: DataFrame


def named_weights(weights: Mapping[str | None, float], default: float = 0.0) -> Column:
    """Look up each source's weight by name. A None key matches documents with a null source."""
    cases = (
        when(col("source").eqNullSafe(source), float(weight))
        for source, weight in weights.items()
    )
    return coalesce(*cases, lit(default))


def cycling_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to the sources, sorted in code point order with null last."""
    weight_index = ((col("source_number") - 1) % len(weights)).cast("int")
    return lit([float(weight) for weight in weights])[weight_index]


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Assign document word spans to shards. The plan is deterministic regardless of input partitioning.

    Each source gets within about one block of its target, with at most one document truncated. Null is
    treated as a regular source. Texts that are null or have no words have size 0 and are never sampled, nor
    are sources without a positive weight. Duplicate rows count as separate documents, ties go to the earlier
    source, and long texts span multiple blocks. Empty input returns an empty plan.
    """
    plan = _build_mix_plan(docs, config)
    return plan._replace(documents=plan.documents.drop(*_DOCUMENT_KEY))


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row as many times as it is sampled. A truncated document counts if at least half is sampled."""
    repeat_count = F.sum(expr("(2 * taken + size) div (2 * size)")).alias("times")
    sampled_docs = _build_mix_plan(docs, config).documents.filter("taken > 0")
    doc_counts = materialise(
        sampled_docs.groupBy(*_DOCUMENT_KEY).agg(repeat_count).filter("times > 0")
    )
    distinct_docs = (
        pack_rows(docs, **_identity())
        .join(doc_counts, _DOCUMENT_KEY)
        .dropDuplicates(_DOCUMENT_KEY)
    )
    return unpack_rows(distinct_docs.select("row", explode(sequence(lit(1), "times"))))


def _identity() -> dict[str, Column]:
    return dict(
        zip(
            _DOCUMENT_KEY,
            (doc_id_sort_key(), xxhash64(isnull("source"), "source", "text")),
        )
    )


def _build_mix_plan(docs: DataFrame, config: MixConfig) -> MixPlan:
    metadata_columns = {
        **_identity(),
        "size": word_count(),
        "row_id": monotonically_increasing_id(),
    }
    doc_metadata = materialise(
        docs.select("doc_id", "source", "text")
        .withColumns(metadata_columns)
        .drop("text")
    )
    sources, budget, n_sources = _compute_source_targets(doc_metadata, config)
    block_words = max(
        1,
        min(config.max_block_words, budget // (_BLOCKS_PER_SOURCE * max(n_sources, 1))),
    )
    source_lookup = broadcast_if_small(sources.withColumnRenamed("source", "name"))
    enriched_docs = doc_metadata.join(
        source_lookup, col("source").eqNullSafe(col("name"))
    )

    candidate_spans = materialise(
        _split_into_blocks(
            enriched_docs.filter("size > 0"), config, block_words
        ).filter("weight > 0")
    )
    slots = _apportion_slots(
        candidate_spans.filter("offset = 0"), math.ceil(budget / block_words)
    )
    shard = expr(f"(seat - 1) div {config.blocks_per_shard}").alias("shard")
    spans = candidate_spans.join(_sample_blocks(slots, config.seed), _BLOCK_KEY)
    doc_usage = enriched_docs.join(
        spans.groupBy("row_id").agg(F.sum("n_words").alias("taken")), "row_id", "left"
    )
    return MixPlan(
        doc_usage.fillna({"taken": 0}).select(
            "doc_id", "source", "size", "source_size", "target", "taken", *_DOCUMENT_KEY
        ),
        slots.groupBy(shard, "source").agg(count("*").alias("blocks")),
        spans.select(
            shard,
            "seat",
            "offset",
            "source",
            "doc_id",
            "epoch",
            "first_word",
            "n_words",
        ),
    )


def _compute_source_targets(
    doc_metadata: DataFrame, config: MixConfig
) -> tuple[DataFrame, int, int]:
    """Compute each source's ``target``: its weight times a common scale factor, capped at its capacity.

    Return the sources with their targets, the total word budget and the number of sources.
    """
    totals = doc_metadata.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = add_row_numbers(
        totals.withColumn("unnamed", isnull("source")),
        ["unnamed", "source"],
        "source_number",
    )
    weighted = numbered.withColumn(
        "weight", greatest(config.weight.cast("double"), lit(0.0))
    )
    sources = materialise(
        add_start_offsets(weighted, ["source_number"], "source_size", "origin")
    )
    weight = col("weight")
    capacity = config.max_epochs * col("source_size")

    def collect_sums(*columns: Column) -> list:
        return [total or 0 for total in sources.agg(*map(F.sum, columns)).first()]

    total_words, available_words, n_sources = collect_sums(
        col("source_size"), when(weight > 0, capacity), lit(1)
    )
    budget = min(round(config.share * total_words), available_words)
    scale = 0.0
    while True:
        is_capped = capacity <= scale * weight
        capped_words, uncapped_weight = collect_sums(
            when(is_capped, capacity), when(~is_capped, weight)
        )
        if not uncapped_weight or (budget - capped_words) / uncapped_weight <= scale:
            return (
                sources.withColumn("target", least(capacity, scale * weight)),
                budget,
                n_sources,
            )
        scale = (budget - capped_words) / uncapped_weight


def _split_into_blocks(
    docs: DataFrame, config: MixConfig, block_words: int
) -> DataFrame:
    """Split each source's stream into blocks, returning one row per document, epoch and overlapping block."""
    epochs = docs.withColumn("epoch", explode(sequence(lit(1), lit(config.max_epochs))))
    shuffled = epochs.withColumn(
        "lot", xxhash64(lit(config.seed), "epoch", *_DOCUMENT_KEY)
    )
    passthrough_columns = [
        "source_number",
        "source",
        "weight",
        "epoch",
        "doc_id",
        "row_id",
    ]
    sort_keys = ["source_number", "epoch", "lot", "doc_id", "row_id"]
    streams = add_start_offsets(
        shuffled.select(*passthrough_columns, "lot", "size", "origin"),
        sort_keys,
        "size",
        "start",
    )
    source_streams = streams.withColumn(
        "start", col("start") - config.max_epochs * col("origin")
    )
    blocks = expr(
        f"explode(sequence(start div {block_words}, (start + size - 1) div {block_words}))"
    )
    doc_start = col("start")
    block_start = col("block") * block_words
    span_start = greatest(doc_start, block_start)
    span_end = least(doc_start + col("size"), block_start + block_words)
    span_columns = {
        "offset": span_start - block_start,
        "first_word": span_start - doc_start,
        "n_words": span_end - span_start,
    }
    return (
        source_streams.withColumn("block", blocks)
        .withColumns(span_columns)
        .select(*passthrough_columns, "block", *span_columns)
    )


def _apportion_slots(blocks: DataFrame, n_slots: int) -> DataFrame:
    """Return the top ``n_slots`` blocks by descending quotient, with their rank in ``seat``."""
    quotients = blocks.select(
        *_BLOCK_KEY,
        "source",
        (-col("weight") / (2 * col("block") + 1)).alias("negated_quotient"),
    )
    return add_row_numbers(quotients, ["negated_quotient", *_BLOCK_KEY], "seat").filter(
        col("seat") <= n_slots
    )


def _sample_blocks(slots: DataFrame, seed: int) -> DataFrame:
    """Randomly permute nearby blocks of each source across their slots to spread out the spans of long texts."""
    shuffled_blocks = sort_array(
        collect_list(struct(xxhash64(lit(seed), *_BLOCK_KEY), "block"))
    )["block"]
    by_window = slots.groupBy(
        "source_number", expr(f"block div {_BLOCKS_PER_SAMPLING_WINDOW}")
    )
    assignments = by_window.agg(
        sort_array(collect_list("seat")).alias("seat"), shuffled_blocks.alias("block")
    )
    return assignments.select("source_number", inline(arrays_zip("seat", "block")))
