"""Ingest straight from folders of camera catalog files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.plans.alerts import TEXT, ingest_lines
from skyweave.sinks.batches import BatchStore
from skyweave.sinks.ingest_store import read_ingest
from skyweave.sources import tables, text
from skyweave.sources.tables import FRAME_KEY


def ingest_catalog_files(spark: SparkSession, root: str, store: str, folder: str, templates: str) -> DataFrame:
    """Add the frames in a folder of catalog files to a store, and report every stored frame.

    Frames that the store has change nothing, so a folder may be ingested again or in
    parts; an empty one is no error.  ``templates`` holds a file per camera (see
    :func:`skyweave.sources.tables.template_files`); the camera layout comes from ``root``.
    Bad lines are set aside in the store's ``rejects``.  One row per frame: detections,
    matches and variables, abnormal stars and new episodes, and whether it came from a
    catalog file (``is_new``) rather than an earlier ingest of detections.
    """
    ingest_lines(spark, root, store, text.read_catalog_files(spark, folder), tables.template_files(spark, templates))
    new = BatchStore(spark, store).read("frame_summary", TEXT).select(*FRAME_KEY, F.lit(True).alias("is_new"))
    events = read_ingest(spark, store, "block_counts").groupBy(*FRAME_KEY).agg(
        F.sum("n_active").alias("n_active"), F.sum("n_new").alias("n_new"))
    frames = read_ingest(spark, store, "frame_summary").join(events, FRAME_KEY, "left").join(new, FRAME_KEY, "left")
    return frames.select(*FRAME_KEY, "n_detections", "n_matched", "n_unmatched", "n_variable",
                         *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("n_active", "n_new")],
                         F.coalesce("is_new", F.lit(False)).alias("is_new"))
