"""Split texts into runs of consecutive byte windows that share a minimiser (Schleimer et al., SIGMOD 2003).

A window's minimiser is its leftmost fixed-length substring with the smallest hash. It depends only on the
window's bytes, so identical windows have the same minimiser, and a run never contains two identical windows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

from sproutline.llm.portions import batch_by_size

# Process texts in buffers of about this size so that memory usage is independent of text length.
_BUFFER_BYTES = 1 << 15
_INDEX_MASK = np.uint64((1 << 24) - 1)
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

TextChunk = tuple[int, int, bytes]


class WindowRuns(NamedTuple):
    """Runs of ``length`` windows, each at offset ``index`` in the ``slab`` buffer and ``start`` in text ``owner``."""

    slab: bytes
    index: np.ndarray
    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    minimiser: np.ndarray


def compute_window_runs(
    chunks: Iterable[TextChunk], width: int
) -> Iterator[WindowRuns]:
    """Yield runs that cover each ``width``-byte window exactly once. Chunks are (owner, start, bytes) tuples."""
    ngram_size = max(min(width // 3, 32), 1)
    for batch in batch_by_size(
        _split_chunks(chunks, width), lambda chunk: len(chunk[2]), _BUFFER_BYTES
    ):
        owners, starts, texts = zip(*batch)
        buffer = b"".join(texts)
        sizes = np.array([len(text) for text in texts])
        hashes = _ngram_hashes(buffer, ngram_size)
        indexed_hashes = hashes & ~_INDEX_MASK | np.arange(len(hashes), dtype=np.uint64)
        window_minima = _sliding_reduce(
            indexed_hashes, np.minimum, 1, width - ngram_size + 1
        )
        chunk_offsets = np.cumsum(sizes) - sizes
        chunk_stops = chunk_offsets + sizes - width + 1
        is_boundary = np.r_[True, window_minima[1:] != window_minima[:-1], True]
        is_boundary[chunk_offsets] = is_boundary[chunk_stops] = True
        boundaries = np.flatnonzero(is_boundary)
        chunk_indices = np.searchsorted(chunk_offsets, boundaries[:-1], "right") - 1
        is_within_chunk = boundaries[:-1] < chunk_stops[chunk_indices]
        buffer_offsets = boundaries[:-1][is_within_chunk]
        chunk_indices = chunk_indices[is_within_chunk]
        text_offsets = (
            np.array(starts)[chunk_indices]
            + buffer_offsets
            - chunk_offsets[chunk_indices]
        )
        minimisers = hashes[window_minima[buffer_offsets] & _INDEX_MASK].view(np.int64)
        yield WindowRuns(
            buffer,
            buffer_offsets,
            np.array(owners)[chunk_indices],
            text_offsets,
            np.diff(boundaries)[is_within_chunk],
            minimisers,
        )


def pack_windows(
    data: bytes, width: int, offsets: np.ndarray | slice
) -> list[np.ndarray]:
    """Pack the ``width``-byte window at each offset into integer columns, one per eight bytes."""
    uint64_view = np.ndarray(len(data), "<u8", data + bytes(8), strides=1)
    return [
        uint64_view[pos:][offsets] & np.uint64(256 ** min(8, width - pos) - 1)
        for pos in range(0, width, 8)
    ]


def hash_columns(columns: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a 64-bit hash per row from columns of 64-bit integers."""
    first, *rest = (column.view(np.uint64) for column in columns)
    return reduce(_mix_hashes, rest, first * _GOLDEN_RATIO)


def _mix_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    mixed = hashes >> np.uint64(32)
    mixed ^= hashes
    mixed += values
    mixed *= _GOLDEN_RATIO
    return mixed


def _ngram_hashes(data: bytes, ngram_size: int) -> np.ndarray:
    """Hash every substring of ``ngram_size`` bytes."""
    word_size = min(ngram_size, 8)
    return _sliding_reduce(
        hash_columns(pack_windows(data, word_size, slice(len(data) - word_size + 1))),
        _mix_hashes,
        word_size,
        ngram_size,
    )


def _split_chunks(chunks: Iterable[TextChunk], width: int) -> Iterator[TextChunk]:
    for owner, start, text in chunks:
        for offset in range(0, len(text) - width + 1, _BUFFER_BYTES):
            yield owner, start + offset, text[
                offset : offset + _BUFFER_BYTES + width - 1
            ]


def _sliding_reduce(
    values: np.ndarray, combine: Callable, current_width: int, target_width: int
) -> np.ndarray:
    """Widen sliding-window aggregates from ``current_width`` to ``target_width`` by combining them pairwise."""
    while current_width < target_width:
        step = min(current_width, target_width - current_width)
        values = combine(values[:-step], values[step:])
        current_width = current_width + step
    return values
