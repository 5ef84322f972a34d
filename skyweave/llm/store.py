"""Shared-storage helpers: materialized steps, small batches, coalesced range reads."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyweave.session import scratch_path


def materialize(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and read it back.

    Cuts the lineage: a lost executor later costs a reread, not a recomputation.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def small_batches(batches: Iterable[pa.RecordBatch], most: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``most`` bytes, so that a task holds few whole texts at once."""
    for batch in batches:
        start, size = 0, batch.num_rows
        while start < batch.num_rows:
            part = batch.slice(start, size)
            while part.nbytes > most and part.num_rows > 1:
                part = part.slice(0, max(1, min(part.num_rows // 2, part.num_rows * most // part.nbytes)))
            yield part
            start, size = start + part.num_rows, max(1, 2 * part.num_rows)


def read_runs(file, starts: np.ndarray, sizes: np.ndarray, most: int = 8 << 20) -> Iterator[bytes]:
    """Each range of an open file in the given order; neighbours come in one read of up to ``most`` bytes."""
    i = 0
    while i < len(starts):
        first, end, j = int(starts[i]), int(starts[i] + sizes[i]), i + 1
        while j < len(starts) and starts[j] == end and end + sizes[j] - first <= most:
            end += int(sizes[j])
            j += 1
        data = file.read_at(end - first, first)
        for k in range(i, j):
            at = int(starts[k]) - first
            yield data[at : at + int(sizes[k])]
        i = j
