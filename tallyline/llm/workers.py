"""Returning memory from Python workers.

Spark keeps a worker for the next task. What its last task freed would still
count as the worker's, beside that of the workers now busy.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import TypeVar

import pyarrow as pa

T = TypeVar("T")


def released(result: T) -> T:
    """Gives freed memory back to the system and passes ``result`` on."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
    return result


def batch_work(work: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """A function over batches that leaves no freed memory behind."""
    def run(source):
        yield from work(source)
        released(None)

    return run


def group_work(work: Callable[[pa.Table], pa.Table]) -> Callable[[pa.Table], pa.Table]:
    """A function over a group that leaves no freed memory behind."""
    return lambda table: released(work(table))


def pair_work(work: Callable[[pa.Table, pa.Table], pa.Table]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A function over two groups of one key that leaves no freed memory behind."""
    return lambda left, right: released(work(left, right))
