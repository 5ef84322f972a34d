"""Event injection: overlay requested magnitudes on observations, then measure
whether the variability flag recovers them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.operators import calibration, episodes as ep
from skyweave.plans.core import Survey, survey_of
from skyweave.session import scratch_path
from skyweave.sources import tables


def injection_points(requests: DataFrame) -> DataFrame:
    """One row per (request, frame) a request covers, with its magnitude.

    Request ``q`` covers ``s .. s+n-1`` but stops before the start of any later
    request (by ``requested_at``, then id) on the same star that starts at or
    before ``s+n-1``.  The earliest start among later requests comes from a
    window per star, so no pairs of requests are formed.
    """
    r = requests.withColumn("_n", F.size("mags")).where(F.col("_n") > 0)
    r = r.withColumn("_end", F.col("start_imageid") + F.col("_n") - 1)
    later = (Window.partitionBy("star_id").orderBy("requested_at", "injection_id")
             .rowsBetween(1, Window.unboundedFollowing))
    r = r.withColumn("_next", F.min("start_imageid").over(later))
    stop = F.when(F.col("_next").isNotNull() & (F.col("_next") <= F.col("_end")),
                  F.col("_next") - 1).otherwise(F.col("_end"))
    r = r.withColumn("_stop", stop)
    pts = r.select("injection_id", "star_id", "start_imageid", "_stop",
                   F.posexplode("mags").alias("_i", "inj_mag"))
    pts = pts.withColumn("imageid", (F.col("start_imageid") + F.col("_i")).cast("int"))
    return pts.where(F.col("imageid") <= F.col("_stop")).select("injection_id", "star_id", "imageid", "inj_mag")


def overlay(obs: DataFrame, requests: DataFrame) -> DataFrame:
    """Observations with covered magnitudes replaced: ``mag``, ``is_injected``, ``injection_id``."""
    pts = injection_points(requests)
    j = obs.join(pts, ["star_id", "imageid"], "left")
    return (j.withColumn("is_injected", F.col("injection_id").isNotNull())
             .withColumn("mag", F.when(F.col("is_injected"), F.col("inj_mag")).otherwise(F.col("mag")))
             .drop("inj_mag"))


def overlay_injections(spark: SparkSession, root: str) -> DataFrame:
    """Every observation with its magnitude after users' injection requests."""
    s = survey_of(spark, root)
    out = overlay(s.observations, tables.injections(spark, root))
    return out.select("star_id", "imageid", "mag", "is_injected",
                      F.col("injection_id").cast("bigint").alias("injection_id"))


def injected_detections(s: Survey, requests: DataFrame) -> DataFrame:
    """Matched detections with the magnitudes of covered observations replaced.

    Adds ``is_kept`` and ``injection_id`` (null where no request applies).  Which
    detection stands for its star doesn't depend on magnitudes, so one match serves
    both the choice of observations and the calibration that follows.
    """
    pts = injection_points(requests).withColumn("is_kept", F.lit(True))
    det = ep.with_kept(s.matched).join(pts, ["star_id", "imageid", "is_kept"], "left")
    return det.withColumn("mag", F.coalesce("inj_mag", "mag")).drop("inj_mag")


def inject_and_recover(spark: SparkSession, root: str, k: float = settings.VARIABILITY_K,
                       out: str | None = None) -> DataFrame:
    """Per request: observations it changed, how many the flag marks, recovered.

    The overlaid magnitudes replace those of the kept detections, then the
    frames are recalibrated (cell statistics and flags) and episodes rebuilt on
    the changed data and stored under ``out`` (a fresh folder by default).
    """
    s = survey_of(spark, root, k=k)
    reqs = tables.injections(spark, root)
    cal = calibration.calibrate(injected_detections(s, reqs), k)
    flagged = cal.where(F.col("injection_id").isNotNull()).groupBy("injection_id").agg(
        F.count(F.lit(1)).alias("n_points"), F.count(F.when(F.col("is_variable"), 1)).alias("n_flagged"))
    eps = ep.episodes(ep.label_points(ep.observations(cal.drop("injection_id", "is_kept"))))
    eps.write.mode("errorifexists").parquet(out or scratch_path(spark, "injected-episodes"))
    res = reqs.select("injection_id").join(flagged, "injection_id", "left")
    return res.select(F.col("injection_id").cast("bigint").alias("injection_id"),
                      F.coalesce("n_points", F.lit(0)).cast("bigint").alias("n_points"),
                      F.coalesce("n_flagged", F.lit(0)).cast("bigint").alias("n_flagged"),
                      (F.coalesce("n_flagged", F.lit(0)) > 0).alias("recovered"))


def detection_efficiency(spark: SparkSession, root: str, factors: Sequence[float] = (2, 3, 4, 5)) -> DataFrame:
    """Events recovered and untouched observations flagged, for each threshold and star brightness.

    One row per factor ``k`` and whole template magnitude with an observation.  Cell
    statistics don't depend on the threshold, so the frames are matched and calibrated
    once and every factor is judged on the same rows.  A share is null where there is
    nothing to divide by.
    """
    ks = list(dict.fromkeys(float(k) for k in factors))
    cal = calibration.calibrate(injected_detections(survey_of(spark, root), tables.injections(spark, root)))
    obs = cal.where("is_kept").withColumn("mag_bin", F.floor("s_mag").cast("int"))
    away = F.abs(F.col("ratio") - F.col("median_ratio"))
    per = obs.groupBy("mag_bin", "injection_id").agg(
        F.count("*").alias("n"), *[F.count_if(away > k * F.col("dev_ratio")).alias(f"f{i}") for i, k in enumerate(ks)])
    event = F.col("injection_id").isNotNull()
    counts = [F.struct(F.lit(k).alias("k"), F.count_if(event & (F.col(f"f{i}") > 0)).alias("n_recovered"),
                       F.coalesce(F.sum(F.when(~event, F.col(f"f{i}"))), F.lit(0)).alias("n_flagged")) for i, k in enumerate(ks)]
    bins = per.groupBy("mag_bin").agg(F.count("injection_id").alias("n_events"),
                                      F.coalesce(F.sum(F.when(~event, F.col("n"))), F.lit(0)).alias("n_untouched"),
                                      F.array(*counts).alias("counts"))
    each = bins.select("mag_bin", "n_events", "n_untouched", F.inline("counts"))
    return each.select("k", "mag_bin", "n_events", "n_recovered", F.try_divide("n_recovered", "n_events").alias("efficiency"),
                       "n_untouched", "n_flagged", F.try_divide("n_flagged", "n_untouched").alias("flagged_share"))


OVERLAY_INJECTIONS_SQL = """
, req AS (
  SELECT injection_id, star_id, start_imageid, mags, start_imageid + len(mags) - 1 AS end_imageid,
         min(start_imageid) OVER (PARTITION BY star_id ORDER BY requested_at, injection_id
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_start
  FROM injections WHERE len(mags) > 0),
pts AS (
  SELECT injection_id, star_id, CAST(start_imageid + i - 1 AS INTEGER) AS imageid, mags[i] AS inj_mag,
         CASE WHEN next_start IS NOT NULL AND next_start <= end_imageid THEN next_start - 1 ELSE end_imageid END AS stop
  FROM req, generate_series(1, len(mags)) AS g(i))
SELECT o.star_id, o.imageid, CASE WHEN p.injection_id IS NOT NULL THEN p.inj_mag ELSE o.mag END AS mag,
       p.injection_id IS NOT NULL AS is_injected, p.injection_id
FROM obs o LEFT JOIN (SELECT * FROM pts WHERE imageid <= stop) p USING (star_id, imageid)
"""


DETECTION_EFFICIENCY_SQL = """
, req AS (
  SELECT injection_id, star_id, start_imageid, mags, start_imageid + len(mags) - 1 AS end_imageid,
         min(start_imageid) OVER (PARTITION BY star_id ORDER BY requested_at, injection_id
                                  ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS next_start
  FROM injections WHERE len(mags) > 0),
pts AS (
  SELECT injection_id, star_id, CAST(start_imageid + i - 1 AS INTEGER) AS imageid, mags[i] AS inj_mag
  FROM req, generate_series(1, len(mags)) AS g(i)
  WHERE next_start IS NULL OR next_start > end_imageid OR start_imageid + i - 1 < next_start),
changed AS (
  SELECT c.ccd_num, c.imageid, c.cell, c.star_id, c.s_mag, c.mag_err, c.is_kept, p.injection_id,
         pow(10, -0.4 * (c.s_mag - coalesce(p.inj_mag, c.mag))) AS ratio
  FROM kept c LEFT JOIN pts p ON c.is_kept AND p.star_id = c.star_id AND p.imageid = c.imageid),
stats AS (
  SELECT ccd_num, imageid, cell, stddev_pop(ratio) AS dev, quantile_cont(ratio, 0.5) FILTER (WHERE mag_err < 0.05) AS median
  FROM changed WHERE ratio IS NOT NULL GROUP BY ALL),
judged AS (
  SELECT k.k, CAST(floor(s_mag) AS INTEGER) AS mag_bin, injection_id, coalesce(abs(ratio - median) > k.k * dev, false) AS flagged
  FROM changed LEFT JOIN stats USING (ccd_num, imageid, cell), (SELECT CAST(unnest([2, 3, 4, 5]) AS DOUBLE) AS k) k WHERE is_kept),
bins AS (
  SELECT k, mag_bin, count(DISTINCT injection_id) AS n_events, count(DISTINCT injection_id) FILTER (WHERE flagged) AS n_recovered,
         count(*) FILTER (WHERE injection_id IS NULL) AS n_untouched,
         count(*) FILTER (WHERE injection_id IS NULL AND flagged) AS n_flagged
  FROM judged GROUP BY ALL)
SELECT k, mag_bin, n_events, n_recovered, n_recovered / nullif(n_events, 0) AS efficiency, n_untouched, n_flagged,
       n_flagged / nullif(n_untouched, 0) AS flagged_share FROM bins
"""
