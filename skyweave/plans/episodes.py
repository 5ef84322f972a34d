"""Episode queries: building, labelling and counting runs of abnormal frames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.operators import episodes as ep
from skyweave.plans.core import ids_frame, survey_of


def build_episodes(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Each star's maximal runs of consecutive abnormal frames, one row per episode."""
    return survey_of(spark, root, **settings_kw).episodes


BUILD_EPISODES_SQL = """
SELECT episode_id, star_id, ccd_num, block_index, x_pix, y_pix, t_begin, t_end,
       first_imageid, last_imageid, n_points FROM episodes
"""


def label_episode_points(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Every observation labelled 'normal', 'new' (first point) or 'continuing'."""
    lab = survey_of(spark, root, **settings_kw).labeled
    return lab.select("star_id", "imageid", "timestamp", "mag", "state", "episode_id")


LABEL_EPISODE_POINTS_SQL = """
SELECT star_id, imageid, timestamp, mag, state, episode_id FROM labeled
"""


def block_event_counts(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per (camera, template block, frame): abnormal stars and new episodes."""
    lab = survey_of(spark, root, **settings_kw).labeled
    return ep.block_event_counts(lab).select(
        "ccd_num", "block_index", "imageid", "timestamp", "n_active", "n_new")


BLOCK_EVENT_COUNTS_SQL = """
SELECT ccd_num, block_index, imageid, any_value(timestamp) AS timestamp,
       count(*) AS n_active, count(*) FILTER (WHERE state = 'new') AS n_new
FROM labeled WHERE state <> 'normal' GROUP BY ccd_num, block_index, imageid
"""


def recovered_stars(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Stars abnormal in the previous frame of their camera but not in this existing one."""
    s = survey_of(spark, root, **settings_kw)
    return ep.recovered_stars(s.labeled, s.frames)


RECOVERED_STARS_SQL = """
, ab AS (SELECT star_id, ccd_num, imageid FROM labeled WHERE state <> 'normal')
SELECT DISTINCT a.ccd_num, a.imageid + 1 AS imageid, a.star_id
FROM ab a
WHERE EXISTS (SELECT 1 FROM detections d WHERE d.ccd_num = a.ccd_num AND d.imageid = a.imageid + 1)
  AND NOT EXISTS (SELECT 1 FROM ab b WHERE b.star_id = a.star_id AND b.imageid = a.imageid + 1)
"""


def abnormal_star_total(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per camera of the layout, distinct stars that ever had an episode (0 if none)."""
    s = survey_of(spark, root, **settings_kw)
    per = s.episodes.groupBy("ccd_num").agg(F.countDistinct("star_id").alias("n_stars"))
    cams = s.ccd_layout.select("ccd_num")
    return (cams.join(per, "ccd_num", "left")
            .select("ccd_num", F.coalesce("n_stars", F.lit(0)).cast("bigint").alias("n_stars")))


ABNORMAL_STAR_TOTAL_SQL = """
SELECT CAST(c.ccd_num AS INT) AS ccd_num, count(DISTINCT e.star_id) AS n_stars
FROM ccd_layout c LEFT JOIN episodes e ON e.ccd_num = c.ccd_num GROUP BY c.ccd_num
"""


def episodes_active_at(spark: SparkSession, root: str, instants: Iterable[int] | None = None,
                       bin_seconds: int = 3600, **settings_kw) -> DataFrame:
    """Episodes covering each instant, both ends inclusive.

    Without a list, the instants are every frame time of the survey.  The
    range join ``t_begin <= t <= t_end`` runs as an equi-join on time bins:
    an episode is copied to each bin it overlaps (episodes last minutes, so
    one or two), instants fall in one bin each.
    """
    s = survey_of(spark, root, **settings_kw)
    if instants is None:
        ts = s.raw_detections.select(F.col("timestamp").alias("t")).distinct()
    else:
        ts = ids_frame(spark, [int(v) for v in instants], "t", "long")
    e = s.episodes.select("episode_id", "star_id", "t_begin", "t_end")
    e = e.withColumn("_bin", F.explode(F.sequence(F.floor(F.col("t_begin") / bin_seconds),
                                                  F.floor(F.col("t_end") / bin_seconds))))
    ts = ts.withColumn("_bin", F.floor(F.col("t") / bin_seconds))
    j = ts.join(e, "_bin").where((F.col("t_begin") <= F.col("t")) & (F.col("t") <= F.col("t_end")))
    return j.select(F.col("t").cast("bigint").alias("t"), "episode_id", "star_id")


EPISODES_ACTIVE_AT_SQL = """
, ts AS (SELECT DISTINCT timestamp AS t FROM detections)
SELECT ts.t, e.episode_id, e.star_id FROM ts JOIN episodes e ON e.t_begin <= ts.t AND ts.t <= e.t_end
"""
