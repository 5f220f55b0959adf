"""Vectorised byte-pair encoding (BPE) merges over batches of words stored as flat symbol arrays."""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Mapping, Set

import numpy as np
import pandas as pd

# Each round merges one pair per word, so a word of n symbols costs O(n^2). Longer words use a priority queue.
LONG_WORD_THRESHOLD = 512

_NO_MERGE_RANK = 1 << 30


class MergeRules:
    """BPE merge rules, applied lowest rank first, with ties going to the leftmost pair.

    ``rules`` maps a symbol pair to its rank and merged symbol. ``adjacent_pairs`` holds the character pairs
    that are adjacent in some merged symbol. A word can be split at any other pair without affecting its merges.
    """

    def __init__(
        self,
        rules: Mapping[tuple[int, int], tuple[int, int]],
        adjacent_pairs: Set[tuple[int, int]],
    ):
        self._pairs, self._neighbours = (
            pd.Index([a << 32 | b for a, b in pairs])
            for pairs in (rules, adjacent_pairs)
        )
        # Looking up a missing pair returns index -1, which selects the sentinel appended here.
        self._ranks, self._merged = np.array([*rules.values(), (_NO_MERGE_RANK, -1)]).T

    def apply(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge until no rule applies. Input and output word ids map each symbol to its word, in ascending order."""
        # Split first to keep words short in scripts that do not use spaces.
        is_split_point = (
            self._neighbours.get_indexer(np.roll(symbols, 1) << 32 | symbols) < 0
        )
        is_segment_start = (np.diff(word_ids, prepend=-1) != 0) | is_split_point
        symbols, segment_ids = self._merge_words(
            symbols, np.cumsum(is_segment_start) - 1
        )
        return symbols, word_ids[is_segment_start][segment_ids]

    def _merge_words(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        sizes = np.bincount(word_ids)
        is_short = sizes[word_ids] <= LONG_WORD_THRESHOLD
        results = [
            (symbols[:0], word_ids[:0]),
            *self._in_rounds(symbols[is_short], word_ids[is_short]),
        ]
        for word_id in np.flatnonzero(sizes > LONG_WORD_THRESHOLD):
            start = np.searchsorted(word_ids, word_id)
            merged = self._by_queue(symbols[start : start + sizes[word_id]].tolist())
            results.append((np.array(merged), np.full(len(merged), word_id)))
        symbols, word_ids = map(np.concatenate, zip(*results))
        order = np.argsort(word_ids, kind="stable")
        return symbols[order], word_ids[order]

    def _in_rounds(
        self, symbols: np.ndarray, word_ids: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Merge the lowest-rank pair of every word in each round, yielding words once they are fully merged."""
        while len(symbols):
            is_word_end = np.append(word_ids[1:] != word_ids[:-1], True)
            word_starts = np.flatnonzero(np.roll(is_word_end, 1))
            rule_indices = np.where(
                is_word_end,
                -1,
                self._pairs.get_indexer(symbols << 32 | np.roll(symbols, -1)),
            )
            best_pairs = np.minimum.reduceat(
                self._ranks[rule_indices] << 32 | np.arange(len(symbols)), word_starts
            )
            has_merge = best_pairs >> 32 < _NO_MERGE_RANK
            is_active = np.repeat(has_merge, np.diff(word_starts, append=len(symbols)))
            yield symbols[~is_active], word_ids[~is_active]
            left = best_pairs[has_merge] & 0xFFFFFFFF
            symbols[left], is_active[left + 1] = self._merged[rule_indices[left]], False
            symbols = symbols[is_active]
            word_ids = word_ids[is_active]

    def _by_queue(self, symbols: list[int | None]) -> list[int]:
        """Merge one word in O(n log n) using a priority queue, in the same order as :meth:`_in_rounds`."""
        end = len(symbols)
        prev_pos = list(range(-1, end))
        next_pos = list(range(1, end + 1))
        heap = []

        def push_candidate(left: int) -> None:
            if (
                left >= 0
                and next_pos[left] < end
                and (pair := symbols[left] << 32 | symbols[next_pos[left]])
                in self._pairs
            ):
                rule_index = self._pairs.get_loc(pair)
                heapq.heappush(
                    heap,
                    (
                        int(self._ranks[rule_index]),
                        left,
                        pair,
                        int(self._merged[rule_index]),
                    ),
                )

        for pos in range(end):
            push_candidate(pos)
        while heap:
            _, left, pair, merged = heapq.heappop(heap)
            right = next_pos[left]
            if (
                symbols[left] is not None
                and right < end
                and symbols[left] << 32 | symbols[right] == pair
            ):
                symbols[left], symbols[right] = merged, None
                next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
                push_candidate(prev_pos[left])
                push_candidate(left)
        return [symbol for symbol in symbols if symbol is not None]
