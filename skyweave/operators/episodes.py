"""Observations, episode labels and episodes.

The observation kept for a star in a frame is chosen inside the frame: the
window is keyed by (camera, frame, star), which the frame partitioning of
the calibrated detections already satisfies, so no shuffle is needed.  Only
abnormal observations are then hash partitioned by ``star_id`` for the
gaps-and-islands numbering of runs and the per-episode aggregation, so the
one star shuffle moves a small fraction of the data.  A star contributes at
most one row per frame, so no group grows beyond the number of frames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave.functions.ids import episode_id


def with_kept(calibrated: DataFrame) -> DataFrame:
    """Adds ``is_kept``: the matched detection closest to its star in a frame.

    Ties go to the lowest ``orig_catid``; unmatched rows are never kept.  A
    star belongs to one camera, so keying the window by (camera, frame, star)
    groups the same rows as (star, frame) and reuses the frame partitioning.
    """
    w = Window.partitionBy("ccd_num", "imageid", "star_id").orderBy("dist", "orig_catid")
    kept = F.col("star_id").isNotNull() & (F.row_number().over(w) == 1)
    return calibrated.withColumn("is_kept", kept)


def observations(calibrated: DataFrame) -> DataFrame:
    """One row per (star, frame): the kept matched detection.

    The block is the template star's (``s_block_index``), not the detection's.
    """
    obs = with_kept(calibrated).where(F.col("is_kept")).drop("is_kept")
    return obs.withColumnRenamed("s_block_index", "block_index")


def label_points(obs: DataFrame, flag: str = "is_variable") -> DataFrame:
    """Adds ``state`` ('normal', 'new', 'continuing') and ``episode_id``.

    An episode is a maximal run of abnormal observations of a star with
    consecutive ``imageid``: a frame where the star is normal or absent ends
    it.  Runs are numbered by ``imageid - row_number()`` among the star's
    abnormal rows; the id is ``ab_<star>_<timestamp of the first point>``.
    Normal rows never leave their partition.
    """
    ab_flag = F.coalesce(F.col(flag), F.lit(False))
    df = obs.withColumn("_ab", ab_flag)
    ab = df.where(F.col("_ab"))
    run = Window.partitionBy("star_id").orderBy("imageid")
    ab = ab.withColumn("_grp", F.col("imageid") - F.row_number().over(run))
    island = Window.partitionBy("star_id", "_grp")
    ab = ab.withColumns({"_first": F.min("imageid").over(island),
                         "_t0": F.min_by("timestamp", "imageid").over(island)})
    ab = ab.withColumns({
        "state": F.when(F.col("imageid") == F.col("_first"), F.lit("new")).otherwise(F.lit("continuing")),
        "episode_id": episode_id("star_id", "_t0"),
    }).drop("_grp", "_first", "_t0")
    normal = df.where(~F.col("_ab")).withColumns({"state": F.lit("normal"),
                                                  "episode_id": F.lit(None).cast("string")})
    return ab.unionByName(normal)


EPISODE_COLUMNS = ["episode_id", "star_id", "ccd_num", "block_index", "x_pix", "y_pix",
                   "t_begin", "t_end", "first_imageid", "last_imageid", "n_points"]


def episodes(labeled: DataFrame) -> DataFrame:
    """One row per episode with its template star's camera, block and position.

    Grouping on (star_id, episode_id) reuses the star partitioning.
    """
    pts = labeled.where(F.col("_ab"))
    agg = pts.groupBy("star_id", "episode_id").agg(
        F.first("ccd_num").alias("ccd_num"),
        F.first("block_index").alias("block_index"),
        F.first("s_x").alias("x_pix"),
        F.first("s_y").alias("y_pix"),
        F.min_by("timestamp", "imageid").alias("t_begin"),
        F.max_by("timestamp", "imageid").alias("t_end"),
        F.min("imageid").alias("first_imageid"),
        F.max("imageid").alias("last_imageid"),
        F.count(F.lit(1)).alias("n_points"),
    )
    return agg.select(*EPISODE_COLUMNS)


def block_event_counts(labeled: DataFrame) -> DataFrame:
    """Per (camera, template block, frame): abnormal observations and new ones."""
    pts = labeled.where(F.col("_ab"))
    return pts.groupBy("ccd_num", "block_index", "imageid").agg(
        F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("n_active"),
        F.count(F.when(F.col("state") == "new", 1)).alias("n_new"),
    )


def recovered_stars(labeled: DataFrame, frames: DataFrame) -> DataFrame:
    """Stars abnormal in the previous frame of their camera but not in this one.

    ``frames`` lists existing (ccd_num, imageid); absent frames give no rows.
    """
    ab = labeled.where(F.col("_ab")).select("star_id", "ccd_num", "imageid")
    nxt = ab.select("star_id", "ccd_num", (F.col("imageid") + 1).alias("imageid"))
    present = nxt.join(frames.select("ccd_num", "imageid"), ["ccd_num", "imageid"], "left_semi")
    return present.join(ab, ["star_id", "imageid"], "left_anti").select("ccd_num", "imageid", "star_id")
