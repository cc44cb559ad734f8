"""Arrow batches cut to a bounded amount of text, so that one batch of long documents never fills a worker."""

from __future__ import annotations

import ctypes
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20
ROWS_AT_ONCE = 500


def bounded(batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Slices of the batches whose texts (or binaries) in ``column`` add up to about chunk_bytes; a longer row comes alone."""
    try:
        yield from _slices(batches, column, chunk_bytes)
    finally:
        give_back_memory()


def give_back_memory() -> None:
    """Return free memory to the system at the end of a task, as Spark keeps its Python workers for later tasks."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only glibc has it
    if trim:
        trim(0)


def _slices(batches: Iterator[pa.RecordBatch], column: str, chunk_bytes: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // chunk_bytes
        edges = [0, *(np.flatnonzero(part[1:] != part[:-1]) + 1).tolist(), batch.num_rows]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield batch.slice(a, b - a)


def narrow_batches(spark: SparkSession) -> None:
    """From now on the session sends at most ROWS_AT_ONCE rows at a time to Python, as rows with whole texts are wide."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= ROWS_AT_ONCE:
        spark.conf.set(setting, ROWS_AT_ONCE)
