"""Suffix ranking by distributed prefix doubling (Manber and Myers, 1993).

Suffixes with the same first h bytes form one interval of the suffix array and share a *rank*. Each
pass pairs a position's rank with the rank h bytes ahead, then sorts and re-ranks the pairs, which
doubles h. This repeats until every suffix is unique or h reaches the target depth.

An interval's rank is its earliest position rather than its lexicographic order. Unique suffixes and first
occurrences therefore have a rank equal to their position and are not stored. Positions in a duplicated passage have
consecutive ranks, so they are run-length encoded as one row (``position``, ``length``, ``rank``). Spark shuffles and
sorts the runs, and tasks process them in batches with a bounded number of positions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    col,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    sequence,
    shiftleft,
    shiftright,
    size,
    substring,
    xxhash64,
)

from sproutline.llm.minimisers import (
    WindowRuns,
    pack_windows,
    hash_columns,
    compute_window_runs,
)
from sproutline.llm.portions import batch_by_size
from sproutline.llm.workspace import Workspace, as_lookup

PAGE_BITS = 16

# Run limits per route (the partition key): merge duplicates above the first, and split if still above the second.
MERGE_ABOVE_RUNS = 1_000
SPLIT_ABOVE_RUNS = 20_000

# As a corpus grows, more ordinary phrases exceed any fixed run count. A route is therefore treated as skewed only if
# it also holds this fraction of all positions, or more positions than one task should sort at once.
_BUSY_SHARE = 1 / 2_000
_MOST_POSITIONS = 1_500_000

# Route load is estimated from a 1-in-N sample of runs. This affects the ranking strategy, never the result.
_LOAD_SAMPLING = 64

# Pair runs are split at multiples of 256 ranks, which bounds the number of distinct runs that can overlap.
_RUN_BITS = 8
_POSITIONS_AT_ONCE = 50_000

# Batch size for deduplicating runs within a task, and the minimum number that must share a minimiser to be compared.
_RUNS_AT_ONCE = 200_000
_BUNDLE_FROM_RUNS = 8


class _Slices(NamedTuple):
    """Run slices of ``span`` positions starting at offset ``skip``. Slices with the same ``kind`` have equal keys."""

    run: np.ndarray
    skip: np.ndarray
    span: np.ndarray
    kind: np.ndarray


Batches = Iterator[pa.RecordBatch]
SliceFunction = Callable[[pa.RecordBatch], _Slices]
RankFunction = Callable[[DataFrame], DataFrame]


def rank_suffixes(
    segments: DataFrame, depth: int, seed_bytes: int, workspace: Workspace
) -> DataFrame:
    """Return runs of positions whose next ``depth`` bytes also occur earlier, ranked by their first occurrence.

    ``segments`` holds ``bytes`` and their start ``position``. Segments must not touch or overlap, and matches never
    span segments. Initial ranks compare ``seed_bytes`` bytes. Ranks are exact and unaffected by hash collisions.
    """
    prefix_length = min(seed_bytes, depth)
    ranker = _Ranker(["rank", "gap"], _slice_pair_runs, workspace)
    ranks = _filter_repeat_occurrences(
        _compute_initial_ranks(segments, prefix_length, workspace)
    )
    while prefix_length < depth:
        offset = min(prefix_length, depth - prefix_length)
        pairs = workspace.keep(_build_rank_pairs(ranks, offset))
        if pairs.isEmpty():
            return _filter_repeat_occurrences(pairs)
        # If both halves first occur side by side, the full prefix first occurs there too, so its rank is unchanged.
        is_unchanged = col("gap") == offset
        reranked = ranker.by_load(
            _add_partition_key(pairs.filter(~is_unchanged)),
            MERGE_ABOVE_RUNS,
            ranker.merging_copies,
        )
        ranks = _filter_repeat_occurrences(pairs.filter(is_unchanged)).union(
            _filter_repeat_occurrences(reranked)
        )
        prefix_length = prefix_length + offset
    return ranks


class _Ranker:
    """Strategies for ranking the positions in runs by key. Positions equal to their rank may be omitted.

    A run's ``content`` columns determine its keys, and equal keys share the partition key ``route``. Merged runs have
    two extra columns: a ``copies`` count and an ``origin`` that is carried through to the ranked output. Runs grouped
    within a task have one instead: the ``distances`` to later duplicates, which are not stored as rows.
    """

    def __init__(
        self, content: Sequence[str], slicing: SliceFunction, workspace: Workspace
    ):
        self._identity = ["route", *content, "length"]
        self._slicing = slicing
        self._work = workspace

    def by_sorting(self, runs: DataFrame) -> DataFrame:
        """Repartition by route and rank each route's positions by sorting."""
        by_route = _ensure_merge_columns(
            _explode_run_copies(runs).repartition("route").sortWithinPartitions("route")
        )
        schema = "origin long, position long, length long, rank long"
        return by_route.mapInArrow(partial(_rank_runs, slicing=self._slicing), schema)

    def merging_copies(
        self, runs: DataFrame, rank_distinct: RankFunction | None = None
    ) -> DataFrame:
        """Rank deduplicated runs, then propagate the ranks to duplicates with a join that Spark can split."""
        runs = _ensure_merge_columns(runs)
        persist = self._work.keep
        position = col("position")
        grouped_runs = runs.groupBy(*self._identity)
        merged = persist(
            grouped_runs.agg(
                F.min(position).alias("origin"), F.sum("copies").alias("copies")
            )
        )
        ranked = (rank_distinct or self.by_sorting)(
            merged.withColumn("position", col("origin"))
        )
        slices = ranked.select("origin", position - col("origin"), "length", "rank")
        rank_lookup = merged.join(
            slices.toDF("origin", "skip", "span", "new_rank"), "origin"
        ).drop("origin", "copies")
        all_copies = _explode_run_copies(runs.join(rank_lookup, self._identity))
        propagated = all_copies.select(
            "origin", position + col("skip"), "span", "new_rank"
        )
        return persist(propagated.toDF(*ranked.columns))

    def by_load(
        self, runs: DataFrame, max_runs: int, rank_busy: RankFunction
    ) -> DataFrame:
        """Rank by sorting, using ``rank_busy`` for routes above roughly ``max_runs`` runs that would overload a task."""
        sample = _explode_run_copies(runs).filter(
            xxhash64("position") % _LOAD_SAMPLING == 0
        )
        loads = sample.rollup("route").agg(
            (count("*") * _LOAD_SAMPLING).alias("runs"),
            (F.sum("length") * _LOAD_SAMPLING).alias("positions"),
        )
        frequent_routes = self._work.keep(loads.filter(col("runs") > max_runs))
        total = frequent_routes.filter(isnull("route")).first()
        skew_threshold = (
            min(total["positions"] * _BUSY_SHARE, _MOST_POSITIONS) if total else 0
        )
        skewed_routes = (
            frequent_routes.filter(col("positions") > skew_threshold)
            .select("route")
            .dropna()
        )
        if skewed_routes.isEmpty():
            return self.by_sorting(runs)
        regular_runs, skewed_runs = (
            runs.join(as_lookup(skewed_routes), "route", how)
            for how in ("left_anti", "left_semi")
        )
        return self.by_sorting(regular_runs).union(
            rank_busy(self._work.keep(skewed_runs))
        )


def _ensure_merge_columns(runs: DataFrame) -> DataFrame:
    copies = size("distances") + 1 if "distances" in runs.columns else lit(1)
    return (
        runs
        if "copies" in runs.columns
        else runs.withColumns({"origin": col("position"), "copies": copies})
    )


def _explode_run_copies(runs: DataFrame) -> DataFrame:
    if "distances" not in runs.columns:
        return runs
    exploded = runs.withColumn("distance", explode(array_prepend("distances", 0)))
    return exploded.withColumn("position", col("position") + col("distance")).drop(
        "distance", "distances"
    )


def _filter_repeat_occurrences(ranks: DataFrame) -> DataFrame:
    return ranks.filter("rank < position").select("position", "length", "rank")


def _compute_initial_ranks(
    segments: DataFrame, width: int, workspace: Workspace
) -> DataFrame:
    """Rank by the first ``width`` bytes, partitioning by minimiser or, if it is skewed, by each position's prefix."""
    ranker = _Ranker(["prefixes"], partial(_slice_seed_runs, width=width), workspace)

    def rank_per_position(runs: DataFrame) -> DataFrame:
        exploded = runs.withColumn(
            "step", explode(sequence(lit(0), col("length").cast("int") - 1))
        )
        prefix = substring("prefixes", col("step") + 1, width)
        position = col("position") + col("step")
        columns = {
            "route": F.hash(prefix),
            "prefixes": prefix,
            "length": lit(1).cast("long"),
            "position": position,
        }
        return ranker.merging_copies(exploded.withColumns(columns))

    def rank_skewed(runs: DataFrame) -> DataFrame:
        rank_distinct = partial(
            ranker.by_load, max_runs=SPLIT_ABOVE_RUNS, rank_busy=rank_per_position
        )
        return ranker.merging_copies(runs, rank_distinct)

    # The prefixes of adjacent runs overlap, so store them as offsets into the text and extract them on read.
    run_type = "struct<route: int, index: long, length: long, position: long, distances: array<long>>"
    slabs = workspace.keep(
        segments.mapInArrow(
            partial(_compute_seed_runs, width=width),
            f"slab binary, runs array<{run_type}>",
        )
    )
    prefixes = substring(
        "slab", (col("index") + 1).cast("int"), (col("length") + width - 1).cast("int")
    )
    seed_runs = (
        slabs.select("slab", inline("runs"))
        .withColumn("prefixes", prefixes)
        .drop("slab", "index")
    )
    return ranker.by_load(seed_runs, MERGE_ABOVE_RUNS, rank_skewed)


def _build_rank_pairs(ranks: DataFrame, offset: int) -> DataFrame:
    """Return runs of positions with their ``rank`` and its ``gap`` to the rank ``offset`` bytes ahead."""
    first = col("position") - offset
    last = col("position") + col("length") - 1
    pages = explode(sequence(shiftright(first, PAGE_BITS), shiftright(last, PAGE_BITS)))
    by_page = (
        ranks.withColumn("page", pages).repartition("page").sortWithinPartitions("page")
    )
    return by_page.mapInArrow(
        partial(_compute_pair_runs, offset=offset),
        "position long, length long, rank long, gap long",
    )


def _add_partition_key(pairs: DataFrame) -> DataFrame:
    """Split pair runs at rank block boundaries and add a ``route`` partition key that co-locates equal pairs."""
    rank = col("rank")
    length = col("length")
    block = col("block")
    blocks = explode(
        sequence(shiftright(rank, _RUN_BITS), shiftright(rank + length - 1, _RUN_BITS))
    )
    start = greatest(shiftleft(block, _RUN_BITS) - rank, lit(0))
    end = least(shiftleft(block + 1, _RUN_BITS) - rank, length)
    clipped = {
        "position": col("position") + start,
        "length": end - start,
        "rank": rank + start,
    }
    return (
        pairs.withColumn("block", blocks)
        .withColumns({**clipped, "route": xxhash64(block, "gap")})
        .drop("block")
    )


def _compute_seed_runs(batches: Batches, width: int) -> Batches:
    rows = (row for batch in batches for row in zip(batch["position"], batch["bytes"]))
    slabs = compute_window_runs(
        ((0, position.as_py(), text.as_py()) for position, text in rows), width
    )
    for slab_batch in batch_by_size(slabs, lambda runs: len(runs.start), _RUNS_AT_ONCE):
        yield _group_duplicate_runs(slab_batch, width)


def _group_duplicate_runs(slabs: list[WindowRuns], width: int) -> pa.RecordBatch:
    """Return slabs with their runs, deduplicating frequent runs so that each passes through joins as one row."""
    minimiser, index, length, position = (
        np.concatenate([getattr(runs, name) for runs in slabs])
        for name in ("minimiser", "index", "length", "start")
    )
    texts, (slab_ids, _) = [runs.slab for runs in slabs], _expand_counts(
        np.array([len(runs.start) for runs in slabs])
    )
    minimiser_ids = pa.array(minimiser).dictionary_encode().indices.to_numpy()
    frequent = np.flatnonzero(
        np.bincount(minimiser_ids)[minimiser_ids] >= _BUNDLE_FROM_RUNS
    )
    frequent = frequent[np.argsort(position[frequent])]
    spans = zip(
        frequent.tolist(),
        *(
            values[frequent].tolist()
            for values in (slab_ids, index, index + length + width - 1)
        ),
    )
    seen: dict[bytes, int] = {}
    earliest = np.arange(len(position))
    earliest[frequent] = [
        seen.setdefault(texts[slab_id][start:end], run_id)
        for run_id, slab_id, start, end in spans
    ]

    distance = position - position[earliest]
    originals = np.flatnonzero(distance == 0)
    duplicates = np.flatnonzero(distance)
    duplicates = duplicates[np.argsort(earliest[duplicates])]
    distances = _group_into_lists(distance[duplicates], earliest[duplicates], originals)
    columns = {
        "route": (minimiser >> 16).astype(np.int32),
        "index": index,
        "length": length,
        "position": position,
    }
    run_structs = (
        pa.record_batch(columns)
        .take(originals)
        .append_column("distances", distances)
        .to_struct_array()
    )
    return pa.record_batch(
        {
            "slab": texts,
            "runs": _group_into_lists(
                run_structs, slab_ids[originals], np.arange(len(slabs))
            ),
        }
    )


def _group_into_lists(
    values: np.ndarray | pa.Array, owner: np.ndarray, group_ids: np.ndarray
) -> pa.ListArray:
    """Return one list per ID in the ascending ``group_ids``. Values must be sorted by their group ID, ``owner``."""
    return pa.ListArray.from_arrays(
        np.append(np.searchsorted(owner, group_ids), len(values)), values
    )


def _compute_pair_runs(batches: Batches, offset: int) -> Batches:
    for runs in _rebatch_by_key(batches, "page"):
        pages = np.unique(runs["page"])
        start, unique_indices = np.unique(runs["position"], return_index=True)
        end, lag = (
            start + runs["length"].to_numpy()[unique_indices],
            start - runs["rank"].to_numpy()[unique_indices],
        )
        bounds = np.sort(
            np.r_[
                start,
                end,
                start - offset,
                end - offset,
                pages << PAGE_BITS,
                (pages + 1) << PAGE_BITS,
            ]
        )
        left_lag, right_lag = (
            _lag_at(bounds + shift, start, end, lag) for shift in (0, offset)
        )
        group_starts = _find_group_starts(left_lag, right_lag, bounds >> PAGE_BITS)
        position, left_lag, right_lag = (
            values[group_starts[:-1]] for values in (bounds, left_lag, right_lag)
        )
        pairs = {
            "position": position,
            "length": np.diff(bounds[group_starts]),
            "rank": position - left_lag,
        }
        keep_mask = np.isin(position >> PAGE_BITS, pages) & (left_lag + right_lag > 0)
        yield pa.record_batch({**pairs, "gap": offset + left_lag - right_lag}).filter(
            keep_mask
        )


def _lag_at(
    positions: np.ndarray, start: np.ndarray, end: np.ndarray, lag: np.ndarray
) -> np.ndarray:
    """Return each position minus its rank: the ``lag`` of the run containing it, or 0 if there is none."""
    run_ids = np.searchsorted(start, positions, "right") - 1
    return np.where((run_ids >= 0) & (positions < end[run_ids]), lag[run_ids], 0)


def _rank_runs(batches: Batches, slicing: SliceFunction) -> Batches:
    for runs in _rebatch_by_key(batches, "route"):
        run_ids, offsets, lengths, key_ids = slicing(runs)
        position = runs["position"].to_numpy()[run_ids] + offsets
        earliest = np.full(key_ids.max() + 1, position.max())
        np.minimum.at(earliest, key_ids, position)
        lag = position - earliest[key_ids]
        group_starts = _find_group_starts(run_ids, lag)
        run_ids = run_ids[group_starts]
        position = position[group_starts]
        lag = lag[group_starts]
        ranked = {
            "position": position,
            "length": np.add.reduceat(lengths, group_starts),
            "rank": position - lag,
        }
        keep_mask = (lag > 0) | (runs["copies"].to_numpy()[run_ids] > 1)
        yield pa.record_batch(
            {"origin": runs["origin"].take(run_ids), **ranked}
        ).filter(keep_mask)


def _slice_seed_runs(runs: pa.RecordBatch, width: int) -> _Slices:
    """Slice runs into single positions keyed by their next ``width`` bytes. Duplicate runs are sorted only once."""
    encoded = runs["prefixes"].dictionary_encode()
    buffer = b"".join(encoded.dictionary.to_numpy(zero_copy_only=False))
    sizes = pc.binary_length(encoded.dictionary).to_numpy()
    starts = np.cumsum(sizes) - sizes
    prefix_ids, window_offsets = _expand_counts(sizes - width + 1)
    window_starts = starts[prefix_ids] + window_offsets
    order, is_new_key = _group_equal_keys(pack_windows(buffer, width, window_starts))
    key_ids = np.empty(len(buffer), np.int64)
    key_ids[window_starts[order]] = np.cumsum(is_new_key)
    run_ids, offsets = _expand_counts(runs["length"].to_numpy())
    return _Slices(
        run_ids,
        offsets,
        np.ones_like(run_ids),
        key_ids[starts[encoded.indices.to_numpy()][run_ids] + offsets],
    )


def _slice_pair_runs(runs: pa.RecordBatch) -> _Slices:
    """Split runs at the endpoints of all runs with the same gap, so that two slices share all their pairs or none."""
    rank, length, gap = (runs[name].to_numpy() for name in ("rank", "length", "gap"))
    endpoints = np.r_[rank, rank + length]
    gaps = np.r_[gap, gap]
    order = np.lexsort((endpoints, gaps))
    group_starts = _find_group_starts(endpoints[order], gaps[order])
    endpoint_ids = np.empty_like(order)
    endpoint_ids[order], _ = _expand_counts(np.diff(group_starts, append=len(order)))
    start_ids, end_ids = np.split(endpoint_ids, 2)
    run_ids, slice_indices = _expand_counts(end_ids - start_ids)
    key_ids = start_ids[run_ids] + slice_indices
    bounds = endpoints[order[group_starts]]
    return _Slices(
        run_ids,
        bounds[key_ids] - rank[run_ids],
        bounds[key_ids + 1] - bounds[key_ids],
        key_ids,
    )


def _group_equal_keys(keys: Sequence[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Return sort indices that make equal keys adjacent, and a mask marking where each new key starts.

    A single sort by hash is almost always enough, and is much faster than the multi-column sort used on a collision.
    """

    def mark_new_keys(columns: Sequence[np.ndarray], order: np.ndarray) -> np.ndarray:
        return np.append(
            True, np.any([np.diff(column[order]) != 0 for column in columns], axis=0)
        )

    hashes = hash_columns(keys)
    order = np.argsort(hashes)
    if np.array_equal(
        is_new_key := mark_new_keys(keys, order), mark_new_keys([hashes], order)
    ):
        return order, is_new_key
    order = np.lexsort(keys)
    return order, mark_new_keys(keys, order)


def _expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based offset of each repetition."""
    index = np.repeat(np.arange(len(counts)), counts)
    return index, np.arange(len(index)) - (np.cumsum(counts) - counts)[index]


def _find_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return index 0 and every index where any column differs from the previous row."""
    return np.flatnonzero(
        np.append(
            True, np.any([column[1:] != column[:-1] for column in columns], axis=0)
        )
    )


def _rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch sorted runs to limit the positions per batch, keeping rows with the same ``key`` together."""
    pending = []
    for batch in filter(len, batches):
        runs = pa.concat_batches([*pending, batch])
        starts = _find_group_starts(runs[key].to_numpy())
        batch_ids = (
            np.r_[0, np.cumsum(runs["length"].to_numpy())][starts] // _POSITIONS_AT_ONCE
        )
        bounds = np.union1d(starts[_find_group_starts(batch_ids)], starts[-1:])
        yield from (runs[start:end] for start, end in pairwise(bounds))
        pending = [runs[bounds[-1] :]]
    yield from pending
