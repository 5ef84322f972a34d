"""Stores that take one night after another hold what one ingest of everything gives."""

from __future__ import annotations

import os

import pytest

from skyweave.plans import files, ingest, stored
from skyweave.plans.core import Survey
from skyweave.session import scratch_path
from skyweave.sinks.batches import BatchStore
from skyweave.sinks.ingest_store import read_ingest, store_ingest
from skyweave.sources.tables import CATALOG_COLUMNS
from tests.conftest import assert_same_rows

TABLES = ["archive", "ingest", "observations", "photometry", "transient_candidates", "frame_summary", "episode_points",
          "block_counts", "episodes"]


def add(spark, root, store, rows):
    store_ingest(Survey(spark, root, detection_columns=CATALOG_COLUMNS, raw_detections=rows), store)


def everything(spark, store):
    return {t: read_ingest(spark, store, t).toPandas() for t in TABLES}


@pytest.fixture(scope="module")
def at_once(spark, sf0001):
    out = scratch_path(spark, "at-once")
    ingest.ingest_frames(spark, sf0001, out=out)
    return everything(spark, out)


@pytest.mark.parametrize("first", ["imageid % 2 = 0", "timestamp < {middle}", "false"])
def test_frames_added_later(spark, sf0001, at_once, first):
    """In time order, with late frames between earlier ones, and starting from an empty store."""
    det, out = spark.read.parquet(f"{sf0001}/detections.parquet"), scratch_path(spark, "growing")
    middle = det.approxQuantile("timestamp", [0.5], 0.01)[0]
    add(spark, sf0001, out, det.where(first.format(middle=middle)))
    before = stored.live_answers(spark, out).groupBy("query").count().toPandas()
    assert {"count_episodes", "count_episodes_exact"} <= set(before["query"])
    add(spark, sf0001, out, det)
    for _ in range(2):
        for table, got in everything(spark, out).items():
            assert_same_rows(got[sorted(got)], at_once[table][sorted(got)])
        n = len(BatchStore(spark, out).commits)
        add(spark, sf0001, out, det.where("imageid % 3 = 0"))  # nothing new
        assert len(BatchStore(spark, out).commits) == n


@pytest.mark.parametrize("write", [files.write_observations_by_star, files.write_observations_by_ccd,
                                   files.write_photometry_by_block, files.archive_frames])
def test_layouts_take_later_frames(spark, sf0001, tmp_path, write):
    det = spark.read.parquet(f"{sf0001}/detections.parquet").persist()
    for name in ("ref_stars", "ccd_layout"):
        os.symlink(f"{sf0001}/{name}.parquet", tmp_path / f"{name}.parquet")
    out = scratch_path(spark, "layout")
    counts = []
    for i, rows in enumerate([det.limit(0), det.where("imageid % 2 = 0"), det, det]):
        root = tmp_path / str(i)
        root.mkdir()
        for name in ("ref_stars", "ccd_layout"):
            os.symlink(f"{sf0001}/{name}.parquet", root / f"{name}.parquet")
        rows.write.parquet(f"{root}/detections.parquet")
        counts.append(write(spark, str(root), out=out).count())
    want = write(spark, sf0001).toPandas()
    assert counts[0] == 0 < counts[1] < counts[2] == counts[3] == len(want)
    assert_same_rows(write(spark, sf0001, out=out).toPandas(), want)


def test_killed_ingest_is_never_read(spark, sf0001):
    out = scratch_path(spark, "killed")
    det = spark.read.parquet(f"{sf0001}/detections.parquet")
    add(spark, sf0001, out, det.where("imageid % 2 = 0"))
    n = read_ingest(spark, out, "archive").count()
    BatchStore(spark, out).write("leftover", [(read_ingest(spark, out, "archive"), "archive", ["night", "ccd_num"], [])])
    assert read_ingest(spark, out, "archive").count() == n
