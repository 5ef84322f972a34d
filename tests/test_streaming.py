"""Stream equals batch: the streaming jobs, stopped and restarted from their
checkpoints, store what the batch queries return.

Each delivery of the small test tables is written as one landing file whose
modification time follows ``received_at``; the first half lands before the
first run, the rest before the restart.
"""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skyweave.plans import episodes, ingest
from skyweave.sinks.batches import BatchStore
from skyweave.sinks.ingest_store import add_events, read_ingest
from tests.conftest import assert_same_rows


def _land(table: pa.Table, keys: list[str], landing: str, part: int) -> None:
    df = table.to_pandas()
    groups = sorted(df.groupby(keys + ["received_at"]), key=lambda g: (g[0][-1],) + tuple(g[0][:-1]))
    half = len(groups) // 2
    chosen = groups[:half] if part == 0 else groups[half:]
    offset = 0 if part == 0 else half
    os.makedirs(landing, exist_ok=True)
    for i, (_, g) in enumerate(chosen, start=offset):
        path = f"{landing}/{i:06d}.parquet"
        pq.write_table(pa.Table.from_pandas(g, schema=table.schema, preserve_index=False), path)
        os.utime(path, (1_700_000_000 + i, 1_700_000_000 + i))


def test_events_merged_into_one_batch(spark, sf0001, tmp_path):
    points = ingest.Survey(spark, sf0001).observations.where("is_variable").persist()
    for i in (3, 0, 2, 1, 1):
        add_events(spark, str(tmp_path), points.where(f"imageid % 4 = {i}"), str(i), most_batches=2)
    assert len(BatchStore(spark, str(tmp_path)).commits) <= 2
    want = episodes.block_event_counts(spark, sf0001).toPandas()
    assert_same_rows(read_ingest(spark, str(tmp_path), "block_counts").toPandas()[list(want)], want)
    want = episodes.build_episodes(spark, sf0001).toPandas()
    assert_same_rows(read_ingest(spark, str(tmp_path), "episodes").toPandas()[list(want)], want)
