"""Memory of Python workers between tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa


def return_free_memory() -> None:
    """Give memory that this process has freed back to the system.

    Spark keeps Python workers for later tasks, and takes them in turn.  What each
    allocator holds on to would otherwise add up over all workers of an executor.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # GNU systems have it
    if trim:
        trim(0)
