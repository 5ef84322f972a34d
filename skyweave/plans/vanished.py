"""Template stars that drop out of sight for several frames."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.operators.cumulative import running_sums
from skyweave.plans.core import survey_of
from skyweave.session import shared_dir
from skyweave.sources.tables import FRAME_KEY


def find_vanished_stars(spark: SparkSession, root: str, least_frames: int = 2, **settings_kw) -> DataFrame:
    """Runs of at least ``least_frames`` successive frames of a camera that don't show a template star.

    Frames that were lost don't end a run.  ``others_seen`` is the share of the camera's other
    stars, over the frames of the run, that were seen: a low one means clouds.  It is null
    for a camera with one star.

    Only frames with the star are rows here: with a camera's frames numbered, a run is a
    gap between two of a star's numbers, and running totals of stars seen per frame give
    the share without visiting the frames of the run.
    """
    if least_frames < 1:
        raise ValueError("least_frames must be positive")
    shared_dir(spark)
    s = survey_of(spark, root, **settings_kw)
    seen = s.observations.select("star_id", *FRAME_KEY).checkpoint()
    per_frame = seen.groupBy(*FRAME_KEY).agg(F.count("*").alias("n_seen"))
    frames = s.raw_detections.groupBy(*FRAME_KEY).agg(F.min("timestamp").alias("timestamp"))
    frames = frames.join(per_frame, FRAME_KEY, "left").fillna(0, ["n_seen"])
    frames = running_sums(frames, ["imageid"], F.floor(F.col("imageid") / 1000), ["n_seen"], number="place",
                          partition_by=["ccd_num"]).select(*FRAME_KEY, "timestamp", "n_seen", "cum_n_seen", "place").checkpoint()

    cameras = s.ref_stars.groupBy("ccd_num").agg((F.count("*") - 1).alias("n_others")).join(
        frames.groupBy("ccd_num").agg((F.max("place") + 1).alias("after")), "ccd_num")
    stars = s.ref_stars.select("star_id", "ccd_num", F.col("mag").alias("ref_mag")).join(F.broadcast(cameras), "ccd_num")
    places = seen.join(frames.select(*FRAME_KEY, "place"), FRAME_KEY).select("star_id", "place", F.lit(True).alias("came_back"))
    places = places.union(stars.select("star_id", F.col("after"), F.lit(False)))
    last = F.lag("place", 1, 0).over(Window.partitionBy("star_id").orderBy("place"))
    gaps = (places.withColumn("first", last + 1).withColumn("last", F.col("place") - 1)
            .where(F.col("last") - F.col("first") + 1 >= least_frames).join(stars, "star_id"))

    begin = frames.select("ccd_num", F.col("place").alias("first"), F.col("imageid").alias("first_imageid"),
                          F.col("timestamp").alias("t_begin"), (F.col("cum_n_seen") - F.col("n_seen")).alias("before"))
    end = frames.select("ccd_num", F.col("place").alias("last"), F.col("imageid").alias("last_imageid"),
                        F.col("timestamp").alias("t_end"), F.col("cum_n_seen").alias("through"))
    n = F.col("last") - F.col("first") + 1
    return gaps.join(begin, ["ccd_num", "first"]).join(end, ["ccd_num", "last"]).select(
        "star_id", "ccd_num", "first_imageid", "last_imageid", "t_begin", "t_end", n.cast("long").alias("n_frames"), "ref_mag",
        "came_back", F.try_divide(F.col("through") - F.col("before"), n * F.col("n_others")).alias("others_seen"))


FIND_VANISHED_STARS_SQL = """
, frames AS (SELECT ccd_num, imageid, min(timestamp) AS timestamp, row_number() OVER (PARTITION BY ccd_num ORDER BY imageid) AS place
             FROM detections GROUP BY ccd_num, imageid),
looks AS (SELECT s.star_id, s.ccd_num, s.mag, f.imageid, f.timestamp, f.place, o.star_id IS NOT NULL AS seen
          FROM ref_stars s JOIN frames f USING (ccd_num) LEFT JOIN obs o ON o.star_id = s.star_id AND o.imageid = f.imageid),
per AS (SELECT ccd_num, place, count(*) FILTER (WHERE seen) AS n_seen, count(*) - 1 AS n_others FROM looks GROUP BY ALL),
missed AS (SELECT p.*, place - row_number() OVER (PARTITION BY star_id ORDER BY place) AS run FROM looks p WHERE NOT seen)
SELECT m.star_id, m.ccd_num, min(m.imageid) AS first_imageid, max(m.imageid) AS last_imageid, min(m.timestamp) AS t_begin,
       max(m.timestamp) AS t_end, count(*) AS n_frames, any_value(m.mag) AS ref_mag,
       coalesce(max(m.imageid) < any_value(l.last_seen), false) AS came_back,
       sum(n_seen) / nullif(sum(n_others), 0) AS others_seen
FROM missed m JOIN per USING (ccd_num, place)
LEFT JOIN (SELECT star_id, max(imageid) AS last_seen FROM looks WHERE seen GROUP BY star_id) l ON l.star_id = m.star_id
GROUP BY m.star_id, m.ccd_num, m.run HAVING count(*) >= 2
"""
