"""Exact substring deduplication using suffix ranks (based on Lee et al., ACL 2022)."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    explode,
    greatest,
    inline,
    lead,
    lit,
    sequence,
    sha2,
    shiftleft,
    shiftright,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from sproutline.functions.values import let
from sproutline.llm.frames import pack_rows, doc_id_sort_key, unpack_rows, utf8_bytes
from sproutline.llm.minimisers import WindowRuns, compute_window_runs
from sproutline.llm.portions import batch_by_size
from sproutline.llm.suffix_ranks import PAGE_BITS, rank_suffixes
from sproutline.llm.tandems import split_at_tandem_repeats
from sproutline.llm.workspace import Workspace
from sproutline.operators.ordering import add_start_offsets
from sproutline.storage import materialise

_MAX_BATCH_RUNS = 500_000


def remove_duplicate_substrings(
    docs: DataFrame, min_bytes: int = 100, seed_bytes: int = 32
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` bytes that also starts earlier in the corpus.

    Earlier means in a document with a smaller id, or at a lower offset in the same text. Matches never cross
    documents, may overlap, and are computed on the original input. Every row is returned with ``n_bytes``,
    the maximal ``removed`` byte ranges (``start``, exclusive ``end``) and the ``kept`` bytes. ``kept`` is
    binary because a range may end inside a multi-byte character.

    Prefix doubling starts from ``seed_bytes`` bytes. It skips positions whose outcome is already known:
    those in later copies of a whole text or inside a tandem repeat, and those with a unique minimiser.

    Null texts are treated as empty, and texts shorter than ``min_bytes`` are unchanged. Null ids sort last.
    Duplicate rows count as one document and get the same result; different texts with the same id are
    ordered by SHA-256. Long texts are ranked page by page. Empty input produces empty output.
    """
    if min(min_bytes, seed_bytes) < 2:
        raise ValueError("min_bytes and seed_bytes must be at least 2")
    key_columns = {"order": doc_id_sort_key(), "digest": unhex(sha2(utf8_bytes(), 256))}
    texts = docs.select(
        utf8_bytes(), xxhash64(utf8_bytes()), *key_columns.values()
    ).toDF("bytes", "owner", *key_columns)
    duplicate_ranges = _find_duplicate_ranges(
        texts.where(F.length("bytes") >= min_bytes), min_bytes, seed_bytes
    )

    text = utf8_bytes("row.text")
    full_range = array(_range_struct(lit(0), F.length(text)))
    removed = when(col("order") > col("first"), full_range).otherwise(
        coalesce("ranges", F.slice(full_range, 1, 0))
    )
    docs_with_ranges = (
        pack_rows(docs, **key_columns)
        .join(duplicate_ranges, "digest", "left")
        .withColumn("removed", removed)
    )
    output_columns = {
        "n_bytes": F.length(text).cast("long"),
        "kept": let(text, partial(_remove_ranges, col("removed"))),
    }
    return unpack_rows(
        docs_with_ranges.withColumns(output_columns), "n_bytes", "removed", "kept"
    )


def _find_duplicate_ranges(
    texts: DataFrame, min_bytes: int, seed_bytes: int
) -> DataFrame:
    """Return the ``first`` document with each distinct text and the ``ranges`` to remove from that document."""
    with Workspace(texts.sparkSession) as workspace:
        grouped = texts.groupBy(
            "digest", "owner", F.length("bytes").cast("long").alias("size")
        )
        first_occurrences = workspace.keep(grouped.agg(F.min("order").alias("order")))
        # Align each text to a page boundary, so a position's page identifies the text it belongs to.
        page_counts = first_occurrences.withColumn(
            "pages", shiftright("size", PAGE_BITS) + 1
        )
        candidates = workspace.keep(
            page_counts.join(
                _find_candidate_ranges(texts, min_bytes, workspace), "owner"
            )
        )
        candidates_with_offsets = workspace.keep(
            add_start_offsets(candidates, ["order", "digest"], "pages", "first_page")
        )
        base_offset = shiftleft("first_page", PAGE_BITS)

        distinct_texts = texts.join(
            candidates_with_offsets, ["order", "digest"]
        ).dropDuplicates(["order", "digest"])
        segments = transform(
            "ranges",
            lambda byte_range: struct(
                (base_offset + byte_range["start"]).alias("position"),
                _slice_range(
                    col("bytes"), byte_range["start"], byte_range["end"]
                ).alias("bytes"),
            ),
        )
        split_segments = workspace.keep(
            split_at_tandem_repeats(distinct_texts.select(inline(segments)), min_bytes)
        )
        ranks = rank_suffixes(
            split_segments.drop("tandem"), min_bytes, seed_bytes, workspace
        )
        duplicates = ranks.drop("rank").union(
            split_segments.where("tandem IS NOT NULL").select("tandem.*")
        )

        pages = explode(sequence("first_page", col("first_page") + col("pages") - 1))
        page_lookup = candidates_with_offsets.select(
            "digest", base_offset.alias("base"), pages.alias("page")
        )
        duplicates_with_page = duplicates.withColumn(
            "page", shiftright("position", PAGE_BITS)
        )
        runs = duplicates_with_page.join(page_lookup, "page").withColumn(
            "start", col("position") - col("base")
        )
        duplicate_ranges = first_occurrences.join(
            _merge_runs_into_ranges(runs, "digest", min_bytes), "digest", "left"
        )
        return materialise(
            duplicate_ranges.select("digest", col("order").alias("first"), "ranges")
        )


def _find_candidate_ranges(
    texts: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Find ranges covering all repeated windows in each text. Hash collisions can only widen the ranges."""
    schema = "minimiser long, owner long, start long, length long, recurs boolean"
    runs = texts.select("owner", "bytes").mapInArrow(
        partial(_compute_minimiser_runs, width=width), schema
    )
    location_hash = xxhash64("owner", "start")
    minimiser_window = Window.partitionBy("minimiser")
    is_recurring = col("recurs") | (
        F.min(location_hash).over(minimiser_window)
        != F.max(location_hash).over(minimiser_window)
    )
    return _merge_runs_into_ranges(
        runs.withColumn("recurs", is_recurring).where("recurs").distinct(),
        "owner",
        width,
    )


def _compute_minimiser_runs(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Yield the minimiser runs of each input batch's distinct texts, in batches of bounded size."""
    for batch in batches:
        text_hashes, indices = np.unique(batch["owner"], return_index=True)
        segments = (
            (text_hash, 0, batch["bytes"][index].as_py())
            for text_hash, index in zip(text_hashes.tolist(), indices.tolist())
        )
        for run_chunks in batch_by_size(
            compute_window_runs(segments, width),
            lambda runs: len(runs.start),
            _MAX_BATCH_RUNS,
        ):
            yield _flag_recurring_minimisers(run_chunks)


def _flag_recurring_minimisers(run_chunks: list[WindowRuns]) -> pa.RecordBatch:
    """Combine runs into one batch, setting ``recurs`` where a minimiser occurs more than once in it.

    Only the first run with each minimiser still needs to be compared across batches. Later runs are merged
    when adjacent in the same text and given their own keys, to avoid hot keys in the shuffle.
    """
    text_hash, start, length, minimiser = (
        np.concatenate([getattr(runs, name) for runs in run_chunks])
        for name in ("owner", "start", "length", "minimiser")
    )
    codes, _ = pd.factorize(minimiser)
    is_recurring = np.bincount(codes)[codes] > 1
    already_seen = np.diff(np.maximum.accumulate(codes), prepend=-1) == 0
    extends_previous = (
        already_seen[1:] & already_seen[:-1] & (text_hash[1:] == text_hash[:-1])
    )
    group_starts = np.flatnonzero(np.append(True, ~extends_previous))
    shuffle_key = np.where(already_seen, text_hash + start, minimiser)
    columns = {
        "minimiser": shuffle_key[group_starts],
        "owner": text_hash[group_starts],
        "start": start[group_starts],
    }
    return pa.record_batch(
        {
            **columns,
            "length": np.add.reduceat(length, group_starts),
            "recurs": is_recurring[group_starts],
        }
    )


def _merge_runs_into_ranges(runs: DataFrame, text: str, width: int) -> DataFrame:
    """Merge possibly overlapping window runs into maximal ``ranges``, grouped by the key column named by ``text``."""
    start_window = Window.partitionBy(text).orderBy("start")
    start = col("start")
    run_end = col("start") + col("length") + width - 1
    prev_max_end = F.max(run_end).over(
        start_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    end = greatest(prev_max_end, run_end)
    is_range_start = coalesce(start > prev_max_end, lit(True))
    is_range_end = coalesce(end < lead(start).over(start_window), lit(True))
    boundaries = runs.select(
        text,
        when(is_range_start, start).alias("start"),
        when(is_range_end, end).alias("end"),
    )
    starts, ends = (sort_array(collect_list(name)) for name in ("start", "end"))
    non_null_boundaries = boundaries.dropna(how="all", subset=["start", "end"])
    return non_null_boundaries.groupBy(text).agg(
        zip_with(starts, ends, _range_struct).alias("ranges")
    )


def _range_struct(start: Column, end: Column) -> Column:
    return struct(start.cast("int").alias("start"), end.cast("int").alias("end"))


def _slice_range(text: Column, start: Column, end: Column) -> Column:
    return substring(text, start + 1, end - start)


def _remove_ranges(ranges: Column, text: Column) -> Column:
    """Remove sorted byte ranges from a text. ``array_join`` requires strings, but does not decode their bytes."""
    starts = array_prepend(ranges["end"], 0)
    ends = array_append(ranges["start"], F.length(text))
    gaps = zip_with(
        starts, ends, lambda start, end: _slice_range(text, start, end).cast("string")
    )
    return array_join(gaps, "").cast("binary")
