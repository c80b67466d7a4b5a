"""Split files or partitions into size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

T = TypeVar("T")


def batch_by_size(
    items: Iterable[T], get_size: Callable[[T], int], max_size: int
) -> Iterator[list[T]]:
    """Yield ``items`` in order, in batches whose total size is at most ``max_size``.

    An item larger than ``max_size`` gets its own batch.
    """
    batch, batch_size = [], 0
    for item in items:
        if batch and batch_size + get_size(item) > max_size:
            yield batch
            batch, batch_size = [], 0
        batch.append(item)
        batch_size += get_size(item)
    if batch:
        yield batch
