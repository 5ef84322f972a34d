"""Repeated deliveries of the same detection count once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave.sources.tables import DETECTION_KEY, FRAME_KEY

# Columns most jobs need from a detection.
CORE_DETECTION_COLUMNS = ["timestamp", "mag", "mag_err", "x_pix", "y_pix", "ra", "dec"]


def distinct_detections(det: DataFrame, cols: Sequence[str] = CORE_DETECTION_COLUMNS,
                        by_frame: bool = True) -> DataFrame:
    """One row per ``(ccd_num, imageid, orig_catid)``: the earliest delivery.

    A frame may land twice (exact copy or resent later).  The row kept is the
    one with the earliest ``received_at``, so the choice is deterministic even
    if a resend differed; ``n_copies`` counts the deliveries.  The grouping
    runs with map-side partial aggregation, so copies collapse inside each
    input task before anything is shuffled, however many copies one frame
    or detection has.  With ``by_frame`` the distinct rows are then range
    partitioned by (camera, frame): every per-frame step after this reuses
    that partitioning (calibration windows, frame summaries, the kept
    observation) instead of shuffling again, and a task holds consecutive
    frames of one camera, so partitioned writes produce few files per camera
    and night.
    """
    cols = [c for c in cols if c not in DETECTION_KEY and c != "received_at"]
    src = det.select(*DETECTION_KEY, *cols, "received_at")
    best = F.min_by(F.struct(*[F.col(c) for c in cols], F.col("received_at")),
                    F.col("received_at"))
    out = src.groupBy(*DETECTION_KEY).agg(best.alias("_d"), F.count(F.lit(1)).alias("n_copies"))
    out = out.select(*DETECTION_KEY, *[F.col(f"_d.{c}").alias(c) for c in cols],
                     F.col("_d.received_at").alias("received_at"), "n_copies")
    return out.repartitionByRange(*FRAME_KEY) if by_frame else out
