"""Size-based batching of a task's input."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], limit: int
) -> Iterator[list]:
    """Yield batches of items in order, flushing each batch once its total size reaches or exceeds ``limit``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= limit:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch
