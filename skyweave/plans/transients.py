"""Transients: unmatched detections that recur at one place in consecutive frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.operators.linking import connected_groups, next_frame_links
from skyweave.plans.ingest import transient_candidates
from skyweave.session import scratch_path, shared_dir
from skyweave.sinks.writers import write_parquet
from skyweave.sources.tables import DETECTION_KEY

TRANSIENT_KEY = ["ccd_num", "first_imageid", "first_orig_catid"]
POINTS_SCHEMA = ("ccd_num int, first_imageid int, first_orig_catid int, imageid int, orig_catid int, timestamp bigint, "
                 "x_pix double, y_pix double, mag double")


def transient_points(candidates: DataFrame, radius: float = settings.MATCH_RADIUS_PX, least_frames: int = 2) -> DataFrame:
    """The candidates that belong to a transient, each named by the transient's first point.

    Points less than ``radius`` pixels apart in consecutive frames of a camera belong
    together, directly or through others. A group counts as a transient from
    ``least_frames`` frames on; a lost frame ends it.
    """
    points = candidates.withColumn("p", F.struct(*DETECTION_KEY))
    groups = connected_groups(next_frame_links(points, radius))
    named = points.join(groups.withColumnRenamed("node", "p"), "p", "left").withColumn("group", F.coalesce("group", "p"))
    frames = named.groupBy("group").agg(F.countDistinct("imageid").alias("n")).where(F.col("n") >= least_frames).select("group")
    return named.join(frames, "group").select(
        "ccd_num", F.col("group.imageid").alias("first_imageid"), F.col("group.orig_catid").alias("first_orig_catid"),
        "imageid", "orig_catid", "timestamp", "x_pix", "y_pix", "mag")


def summarize_transients(points: DataFrame) -> DataFrame:
    """One row per transient: its frames, times, mean position and brightest magnitude."""
    return points.groupBy(*TRANSIENT_KEY).agg(
        F.max("imageid").alias("last_imageid"), F.min("timestamp").alias("t_begin"), F.max("timestamp").alias("t_end"),
        F.count("*").alias("n_points"), F.countDistinct("imageid").alias("n_frames"), F.avg("x_pix").alias("x_pix"),
        F.avg("y_pix").alias("y_pix"), F.min("mag").alias("peak_mag"))


def confirm_transients(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX, least_frames: int = 2,
                       out: str | None = None) -> DataFrame:
    """Transients behind recurring unmatched detections, one row each.

    Their points are stored under ``out`` (a fresh folder by default) as light curves,
    by camera and in time order within a transient.
    """
    shared_dir(spark)
    candidates = transient_candidates(spark, root, radius).checkpoint()
    path = out or scratch_path(spark, "transients")
    write_parquet(transient_points(candidates, radius, least_frames), path, sort_by=[*TRANSIENT_KEY, "imageid", "orig_catid"])
    return summarize_transients(spark.read.schema(POINTS_SCHEMA).parquet(path)).select(
        *TRANSIENT_KEY, "last_imageid", "t_begin", "t_end", "n_points", "n_frames", "x_pix", "y_pix", "peak_mag")


CONFIRM_TRANSIENTS_SQL = """
, pts AS (SELECT *, ccd_num * 1000000000000 + imageid * 1000000::BIGINT + orig_catid AS id FROM matched WHERE star_id IS NULL),
link AS (
  SELECT a.id AS a, b.id AS b FROM pts a JOIN pts b ON a.ccd_num = b.ccd_num AND abs(a.imageid - b.imageid) = 1
   AND (a.x_pix - b.x_pix) * (a.x_pix - b.x_pix) + (a.y_pix - b.y_pix) * (a.y_pix - b.y_pix) < 2.25),
reach(id, other) AS (SELECT id, id FROM pts UNION SELECT r.id, l.b FROM reach r JOIN link l ON l.a = r.other),
named AS (SELECT p.*, g.head FROM pts p JOIN (SELECT id, min(other) AS head FROM reach GROUP BY id) g USING (id))
SELECT ccd_num, min(imageid) AS first_imageid, arg_min(orig_catid, id) AS first_orig_catid, max(imageid) AS last_imageid,
       min(timestamp) AS t_begin, max(timestamp) AS t_end, count(*) AS n_points, count(DISTINCT imageid) AS n_frames,
       avg(x_pix) AS x_pix, avg(y_pix) AS y_pix, min(mag) AS peak_mag
FROM named GROUP BY ccd_num, head HAVING count(DISTINCT imageid) >= 2
"""
