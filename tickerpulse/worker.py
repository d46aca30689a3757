"""What a Python worker keeps between tasks, and what it gives back."""

from __future__ import annotations

import functools
import sys
from collections.abc import Callable, Iterator

import pyarrow as pa


def kept(name: str, make: Callable):
    """``make()``, called once in the life of a worker process for each name.

    Functions reach the workers by value, so a module's own globals start
    anew with each task; the ``sys`` module is the process's own.
    """
    store = sys.__dict__.setdefault("_tickerpulse_kept", {})
    if name not in store:
        store[name] = make()
    return store[name]


def thrifty(rows: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``rows``, after each of whose batches Arrow's free memory goes back to the system.

    Arrow would keep the room of the largest batches for as long as the worker
    lives, also while it is idle, and an executor has several workers.
    """
    @functools.wraps(rows)
    def run(batches: Iterator) -> Iterator:
        for batch in rows(batches):
            yield batch
            del batch
            pa.default_memory_pool().release_unused()
        pa.default_memory_pool().release_unused()

    return run
