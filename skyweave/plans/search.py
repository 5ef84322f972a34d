"""User queries over episodes and light curves, by time range and region.

Parameters shared by the episode searches:

* ``a``, ``b``: survey seconds, inclusive; ``None`` leaves a side unbounded.
  An episode is found when it overlaps the range: ``t_end >= a`` and
  ``t_begin <= b``.
* ``circle``: ``(x, y, r)`` in mosaic pixels, or ``None`` for the whole sky.
  By default a star counts when its template block meets the circle (fast,
  whole-block answers); with ``exact=True`` its template position must lie
  within ``r``.

Star lists (``star_ids``) and block lists accept ``None`` for "all".
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.functions.ids import star_of_episode
from skyweave.operators import episodes as ep
from skyweave.operators.index import select_in_circle
from skyweave.plans.catalog import cone_stars, neighbor_stars
from skyweave.plans.core import Survey, survey_of, ids_frame, time_filter
from skyweave.plans.reference import bound_sql

Circle = tuple[float, float, float]

CURVE_COLUMNS = ["star_id", "imageid", "mag", "timestamp"]


def select_episodes(e: DataFrame, blocks: DataFrame, a=None, b=None, circle: Circle | None = None,
                    exact: bool = False) -> DataFrame:
    """Episodes overlapping ``[a, b]`` whose template star's block meets the
    circle, or with ``exact`` whose template position lies within it."""
    if a is not None:
        e = e.where(F.col("t_end") >= F.lit(a))
    if b is not None:
        e = e.where(F.col("t_begin") <= F.lit(b))
    if circle is None:
        return e
    x, y, r = (float(v) for v in circle)
    if exact:
        dx, dy = F.col("x_pix") - F.lit(x), F.col("y_pix") - F.lit(y)
        return e.where(dx * dx + dy * dy <= F.lit(r) * F.lit(r))
    sel = select_in_circle(blocks, x, y, r).select("ccd_num", "block_index")
    return e.join(sel, ["ccd_num", "block_index"], "left_semi")


def found_episodes(s: Survey, a=None, b=None, circle: Circle | None = None,
                   exact: bool = False) -> DataFrame:
    return select_episodes(s.episodes, s.sky_index.blocks, a, b, circle, exact)


def found_sql(a=None, b=None, circle: Circle | None = None, exact: bool = False) -> str:
    """CTE ``found`` of the reference SQL for the same parameters."""
    conds = []
    if a is not None:
        conds.append(f"e.t_end >= {a}")
    if b is not None:
        conds.append(f"e.t_begin <= {b}")
    if circle is not None:
        x, y, r = (float(v) for v in circle)
        if exact:
            conds.append(f"(e.x_pix - {x!r}) * (e.x_pix - {x!r}) + (e.y_pix - {y!r}) * (e.y_pix - {y!r}) <= {r!r} * {r!r}")
        else:
            conds.append(f"EXISTS (SELECT 1 FROM sel_blocks sb WHERE sb.ccd_num = e.ccd_num AND sb.block_index = e.block_index)")
    where = " AND ".join(conds) if conds else "TRUE"
    blocks = ""
    if circle is not None and not exact:
        blocks = f", sel_blocks AS ({selected_blocks_sql(circle)})"
    return f"""{blocks}
, found AS (SELECT e.* FROM episodes e WHERE {where})
"""


def selected_blocks_sql(circle: Circle) -> str:
    x, y, r = (float(v) for v in circle)
    dx = f"greatest(min_x - {x!r}, 0, {x!r} - max_x)"
    dy = f"greatest(min_y - {y!r}, 0, {y!r} - max_y)"
    return (f"SELECT ccd_num, block_index, sqrt({dx} * {dx} + {dy} * {dy}) AS dist FROM blocks "
            f"WHERE {dx} * {dx} + {dy} * {dy} <= {r!r} * {r!r}")


# ---------------------------------------------------------------- episode lists

def find_episodes(spark: SparkSession, root: str, a=None, b=None, circle: Circle | None = None,
                  exact: bool = False, **settings_kw) -> DataFrame:
    """Episodes overlapping ``[a, b]`` whose star lies in the circle's blocks
    (or, with ``exact``, in the circle itself)."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, exact)
    return f.select("episode_id", "star_id", "ccd_num", "block_index", "x_pix", "y_pix",
                    "t_begin", "t_end", "n_points")


def find_episodes_sql(a=None, b=None, circle=None, exact=False) -> str:
    return found_sql(a, b, circle, exact) + """
SELECT episode_id, star_id, ccd_num, block_index, x_pix, y_pix, t_begin, t_end, n_points FROM found
"""


def count_episodes(spark: SparkSession, root: str, a=None, b=None, circle: Circle | None = None,
                   **settings_kw) -> DataFrame:
    """Number of episodes (not stars) found in the range and the circle's blocks."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, False)
    return f.agg(F.count(F.lit(1)).alias("n_episodes"))


def count_episodes_sql(a=None, b=None, circle=None, exact=False) -> str:
    return found_sql(a, b, circle, exact) + "SELECT count(*) AS n_episodes FROM found\n"


def count_episodes_exact(spark: SparkSession, root: str, a=None, b=None,
                         circle: Circle | None = None, **settings_kw) -> DataFrame:
    """Number of episodes whose template star lies inside the circle (inclusive)."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, True)
    return f.agg(F.count(F.lit(1)).alias("n_episodes"))


def episodes_per_star(spark: SparkSession, root: str, a=None, b=None,
                      circle: Circle | None = None, **settings_kw) -> DataFrame:
    """Found episodes per star."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, False)
    return f.groupBy("star_id").agg(F.count(F.lit(1)).alias("n_episodes"))


def episodes_per_star_sql(a=None, b=None, circle=None) -> str:
    return found_sql(a, b, circle) + "SELECT star_id, count(*) AS n_episodes FROM found GROUP BY star_id\n"


def abnormal_stars(spark: SparkSession, root: str, a=None, b=None,
                   circle: Circle | None = None, **settings_kw) -> DataFrame:
    """Distinct stars behind the found episodes, with their camera."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, False)
    return f.select("star_id", "ccd_num").distinct()


def abnormal_stars_sql(a=None, b=None, circle=None) -> str:
    return found_sql(a, b, circle) + "SELECT DISTINCT star_id, ccd_num FROM found\n"


def most_active_stars(spark: SparkSession, root: str, a=None, b=None,
                      circle: Circle | None = None, k: int = 10, **settings_kw) -> DataFrame:
    """Top ``k`` stars by number of found episodes; ties broken by star id."""
    f = found_episodes(survey_of(spark, root, **settings_kw), a, b, circle, False)
    per = f.groupBy("star_id").agg(F.count(F.lit(1)).alias("n_episodes"))
    top = per.orderBy(F.desc("n_episodes"), "star_id").limit(int(k))
    w = Window.orderBy(F.desc("n_episodes"), "star_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "star_id", "n_episodes")


def most_active_stars_sql(a=None, b=None, circle=None, k: int = 10) -> str:
    return found_sql(a, b, circle) + f"""
SELECT CAST(row_number() OVER (ORDER BY n_episodes DESC, star_id) AS INT) AS rank, star_id, n_episodes
FROM (SELECT star_id, count(*) AS n_episodes FROM found GROUP BY star_id)
ORDER BY n_episodes DESC, star_id LIMIT {int(k)}
"""


def count_episodes_fast(spark: SparkSession, root: str, a=None, b=None,
                        circle: Circle | None = None, **settings_kw) -> DataFrame:
    """Per camera, episodes from the stored per-block counters alone.

    ``f0`` is the camera's first frame time in ``[a, b]``; the count is the
    selected blocks' ``n_active`` at ``f0`` plus their ``n_new`` at later
    frames up to ``b``.  It reads neither episodes nor light curves.
    """
    s = survey_of(spark, root, **settings_kw)
    return fast_counts(ep.block_event_counts(s.labeled), s.sky_index.blocks, s.frames, a, b, circle)


def fast_counts(counts: DataFrame, blocks: DataFrame, frames: DataFrame, a=None, b=None,
                circle: Circle | None = None) -> DataFrame:
    """Per camera with a selected block: ``n_active`` at its first frame ``f0``
    in ``[a, b]`` plus ``n_new`` at later frames up to ``b``, summed over the
    selected blocks (0 without a frame in range)."""
    sel = (blocks if circle is None else select_in_circle(blocks, *circle)).select("ccd_num", "block_index")
    f0 = (frames.where(time_filter("timestamp", a, b))
          .groupBy("ccd_num").agg(F.min("timestamp").alias("f0")))
    c = counts.join(sel, ["ccd_num", "block_index"], "left_semi").join(f0, "ccd_num")
    upper = F.lit(True) if b is None else (F.col("timestamp") <= F.lit(b))
    val = (F.when(F.col("timestamp") == F.col("f0"), F.col("n_active"))
           .when((F.col("timestamp") > F.col("f0")) & upper, F.col("n_new")).otherwise(F.lit(0)))
    per = c.groupBy("ccd_num").agg(F.sum(val).alias("n"))
    cams = sel.select("ccd_num").distinct()
    return cams.join(per, "ccd_num", "left").select(
        "ccd_num", F.coalesce(F.col("n"), F.lit(0)).cast("bigint").alias("n_episodes"))


def count_episodes_fast_sql(a=None, b=None, circle=None) -> str:
    sel = "SELECT ccd_num, block_index FROM blocks" if circle is None else selected_blocks_sql(circle)
    upper = "TRUE" if b is None else f"c.timestamp <= {b}"
    return f"""
, sel AS ({sel}),
counts AS (SELECT ccd_num, block_index, imageid, any_value(timestamp) AS timestamp, count(*) AS n_active,
                  count(*) FILTER (WHERE state = 'new') AS n_new
           FROM labeled WHERE state <> 'normal' GROUP BY ALL),
f0 AS (SELECT ccd_num, min(timestamp) AS f0 FROM detections WHERE {bound_sql('timestamp', a, b)} GROUP BY ccd_num),
per AS (SELECT c.ccd_num, sum(CASE WHEN c.timestamp = f.f0 THEN n_active
                                  WHEN c.timestamp > f.f0 AND {upper} THEN n_new ELSE 0 END) AS n
        FROM counts c JOIN f0 f USING (ccd_num)
        WHERE EXISTS (SELECT 1 FROM sel WHERE sel.ccd_num = c.ccd_num AND sel.block_index = c.block_index)
        GROUP BY c.ccd_num)
SELECT s.ccd_num, CAST(coalesce(p.n, 0) AS BIGINT) AS n_episodes
FROM (SELECT DISTINCT ccd_num FROM sel) s LEFT JOIN per p USING (ccd_num)
"""


# ---------------------------------------------------------------- curves

def episode_curves(spark: SparkSession, root: str, a=None, b=None,
                   circle: Circle | None = None, **settings_kw) -> DataFrame:
    """Abnormal points of each found episode, whole (not clipped to the range)."""
    s = survey_of(spark, root, **settings_kw)
    f = found_episodes(s, a, b, circle, False).select("episode_id")
    pts = s.labeled.where(F.col("_ab"))
    return pts.join(f, "episode_id", "left_semi").select("episode_id", "imageid", "mag", "timestamp")


def episode_curves_sql(a=None, b=None, circle=None) -> str:
    return found_sql(a, b, circle) + """
SELECT episode_id, imageid, mag, timestamp FROM labeled
WHERE state <> 'normal' AND episode_id IN (SELECT episode_id FROM found)
"""


def context_curves(spark: SparkSession, root: str, a=None, b=None,
                   circle: Circle | None = None, exact: bool = False, **settings_kw) -> DataFrame:
    """Full light curves (normal and abnormal points) of stars with a found
    episode, clipped to ``[a, b]``."""
    s = survey_of(spark, root, **settings_kw)
    stars = found_episodes(s, a, b, circle, exact).select("star_id").distinct()
    obs = s.observations_between(a, b)
    return obs.join(stars, "star_id", "left_semi").select(
        *CURVE_COLUMNS, F.col("is_variable").alias("is_abnormal"))


def context_curves_sql(a=None, b=None, circle=None, exact=False) -> str:
    return found_sql(a, b, circle, exact) + f"""
SELECT star_id, imageid, mag, timestamp, is_variable AS is_abnormal FROM obs
WHERE {bound_sql('timestamp', a, b)} AND star_id IN (SELECT star_id FROM found)
"""


def episode_star_curve(spark: SparkSession, root: str, episode_id: str | None = None,
                       a=None, b=None, **settings_kw) -> DataFrame:
    """Light curve in ``[a, b]`` of the star named inside an episode id.

    The star is the text between the leading ``ab_`` and the last ``_``; the
    episode need not exist.  Without an id, the curves of every star behind
    any episode.
    """
    s = survey_of(spark, root, **settings_kw)
    if episode_id is None:
        stars = s.episodes.select("star_id").distinct()
    else:
        stars = ids_frame(spark, [episode_id], "episode_id").select(
            star_of_episode("episode_id").alias("star_id"))
    obs = s.observations_between(a, b)
    return obs.join(stars, "star_id", "left_semi").select(
        *CURVE_COLUMNS, F.col("is_variable").alias("is_abnormal"))


def episode_star_curve_sql(a=None, b=None) -> str:
    return f"""
SELECT star_id, imageid, mag, timestamp, is_variable AS is_abnormal FROM obs
WHERE {bound_sql('timestamp', a, b)} AND star_id IN (SELECT star_id FROM episodes)
"""


def _stars(spark, star_ids: Iterable[str] | None):
    return None if star_ids is None else ids_frame(spark, list(star_ids), "star_id")


def _cameras(star_ids: Iterable[str] | None) -> list[int] | None:
    """Cameras named in the star ids (all when ``None``); other ids match no star."""
    if star_ids is None:
        return None
    return sorted({int(m[1]) for i in star_ids if (m := re.match(r"ref_(\d{1,9})_", i or ""))})


def _curves(s: Survey, stars: DataFrame | None, a, b, closed: bool, ccds: list[int] | None = None) -> DataFrame:
    obs = s.observations_between(a, b, closed, ccds)
    if stars is not None:
        obs = obs.join(stars, "star_id", "left_semi")
    return obs.select(*CURVE_COLUMNS)


def light_curves(spark: SparkSession, root: str, star_ids: Iterable[str] | None = None,
                 a=None, b=None, **settings_kw) -> DataFrame:
    """Curves of the listed stars (all when ``None``) with ``a < t < b``, ordered
    by star then time."""
    s = survey_of(spark, root, **settings_kw)
    return _curves(s, _stars(spark, star_ids), a, b, False, _cameras(star_ids)).orderBy("star_id", "timestamp")


def light_curves_sql(a=None, b=None) -> str:
    return f"""
SELECT star_id, imageid, mag, timestamp FROM obs WHERE {bound_sql('timestamp', a, b, False)}
ORDER BY star_id, timestamp
"""


def star_curve(spark: SparkSession, root: str, star_id: str | None = None, a=None, b=None,
               **settings_kw) -> DataFrame:
    """One star's curve with ``a <= t <= b`` (every star's when no id is given)."""
    s = survey_of(spark, root, **settings_kw)
    ids = None if star_id is None else [star_id]
    return _curves(s, _stars(spark, ids), a, b, True, _cameras(ids))


def star_curve_sql(a=None, b=None) -> str:
    return f"SELECT star_id, imageid, mag, timestamp FROM obs WHERE {bound_sql('timestamp', a, b)}\n"


def cone_curves(spark: SparkSession, root: str, ra: float | None = None, dec: float | None = None,
                radius_arcsec: float = 3600.0, a=None, b=None, closed: bool = False,
                **settings_kw) -> DataFrame:
    """Curves of all template stars in a cone (see ``cone_search``)."""
    s = survey_of(spark, root, **settings_kw)
    stars = cone_stars(s.ref_stars, ra, dec, radius_arcsec).select("star_id")
    return _curves(s, stars, a, b, closed)


def neighbor_curves(spark: SparkSession, root: str, star_id: str | None = None,
                    radius_arcsec: float = 3600.0, a=None, b=None, **settings_kw) -> DataFrame:
    """Curves, ``a < t < b``, of a star and its neighbours within the radius."""
    s = survey_of(spark, root, **settings_kw)
    stars = neighbor_stars(s.ref_stars, star_id, radius_arcsec).select("star_id")
    return _curves(s, stars, a, b, False)


def scan_blocks(spark: SparkSession, root: str, blocks: Sequence[tuple[int, int]] | None = None,
                a=None, b=None, **settings_kw) -> DataFrame:
    """Observations in the listed (camera, template block) pairs with ``a <= t <= b``."""
    s = survey_of(spark, root, **settings_kw)
    obs = s.observations_between(a, b, ccds=None if blocks is None else sorted({c for c, _ in blocks}))
    if blocks is not None:
        sel = spark.createDataFrame([(int(c), int(k)) for c, k in dict.fromkeys(blocks)],
                                    "ccd_num int, block_index int")
        obs = obs.join(sel, ["ccd_num", "block_index"], "left_semi")
    return obs.select("ccd_num", "block_index", "star_id", "imageid", "mag", "timestamp")


def scan_blocks_sql(a=None, b=None) -> str:
    return f"""
SELECT ccd_num, block_index, star_id, imageid, mag, timestamp FROM obs WHERE {bound_sql('timestamp', a, b)}
"""


OBS_ATTRIBUTES = ["ccd_num", "imageid", "orig_catid", "ra", "dec", "mag", "x_pix", "y_pix",
                  "mag_err", "timestamp"]


def scan_stars(spark: SparkSession, root: str, star_ids: Iterable[str] | None = None,
               **settings_kw) -> DataFrame:
    """Every stored attribute of every observation of the listed stars, no time filter."""
    s = survey_of(spark, root, **settings_kw)
    obs = s.observations_between(None, None, ccds=_cameras(star_ids))
    stars = _stars(spark, star_ids)
    if stars is not None:
        obs = obs.join(stars, "star_id", "left_semi")
    return obs.select("star_id", *OBS_ATTRIBUTES)


SCAN_STARS_SQL = """
SELECT star_id, ccd_num, imageid, orig_catid, ra, dec, mag, x_pix, y_pix, mag_err, timestamp FROM obs
"""


def scan_episode(spark: SparkSession, root: str, episode_ids: Iterable[str] | None = None,
                 **settings_kw) -> DataFrame:
    """Every attribute of every point of the listed episodes (all when ``None``)."""
    s = survey_of(spark, root, **settings_kw)
    pts = s.labeled.where(F.col("_ab"))
    if episode_ids is not None:
        pts = pts.join(ids_frame(spark, list(episode_ids), "episode_id"), "episode_id", "left_semi")
    return pts.select("episode_id", "star_id", (F.col("state") == "new").alias("is_new"),
                      "ccd_num", "imageid", "orig_catid", "ra", "dec", "mag", "x_pix", "y_pix",
                      "timestamp")


SCAN_EPISODE_SQL = """
SELECT l.episode_id, l.star_id, l.state = 'new' AS is_new, o.ccd_num, o.imageid, o.orig_catid,
       o.ra, o.dec, o.mag, o.x_pix, o.y_pix, o.timestamp
FROM labeled l JOIN obs o USING (star_id, imageid) WHERE l.state <> 'normal'
"""


def ccd_coverage(spark: SparkSession, root: str, star_ids: Iterable[str] | None = None,
                 a=None, b=None, **settings_kw) -> DataFrame:
    """Observations per star and camera with ``a < t < b`` (open)."""
    s = survey_of(spark, root, **settings_kw)
    obs = s.observations_between(a, b, False, _cameras(star_ids))
    stars = _stars(spark, star_ids)
    if stars is not None:
        obs = obs.join(stars, "star_id", "left_semi")
    return obs.groupBy("star_id", "ccd_num").agg(F.count(F.lit(1)).alias("n_obs"))


def ccd_coverage_sql(a=None, b=None) -> str:
    return f"""
SELECT star_id, ccd_num, count(*) AS n_obs FROM obs WHERE {bound_sql('timestamp', a, b, False)}
GROUP BY star_id, ccd_num
"""


# ---------------------------------------------------------------- light-curve statistics

def episode_light_curve_stats(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per episode, the peak change against the template magnitude, duration and number of points.

    The peak is the calibrated magnitude that differs most from the template's, the
    earliest on a tie; null when no point could be calibrated.
    """
    s = survey_of(spark, root, **settings_kw)
    change = F.col("mag_norm") - F.col("s_mag")
    peak = F.when(change.isNotNull(), F.struct(F.abs(change).alias("size"), (-F.col("timestamp")).alias("t"), change.alias("change")))
    stats = s.labeled.where(F.col("_ab")).groupBy("episode_id").agg(
        F.first("star_id").alias("star_id"), F.first("s_mag").alias("ref_mag"), F.max(peak).alias("_p"),
        (F.max("timestamp") - F.min("timestamp")).alias("duration"), F.count(F.lit(1)).alias("n_points"))
    return stats.select("episode_id", "star_id", "ref_mag", F.col("_p.change").alias("peak_change"),
                        (-F.col("_p.t")).alias("peak_timestamp"), "duration", "n_points")


def star_variability(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per template star with observations: how often it was abnormal and how much
    its calibrated magnitude varies.

    ``n_obs`` observations, ``n_abnormal`` flagged ones, ``mean_mag_norm`` and
    ``std_mag_norm`` (population) over non-null calibrated magnitudes, their
    range, and the first and last observation time.  Grouping by star after
    the frame-partitioned calibration is one shuffle with partial aggregation.
    """
    obs = survey_of(spark, root, **settings_kw).observations
    return obs.groupBy("star_id").agg(
        F.first("ccd_num").alias("ccd_num"),
        F.count(F.lit(1)).alias("n_obs"),
        F.count(F.when(F.col("is_variable"), 1)).alias("n_abnormal"),
        F.avg("mag_norm").alias("mean_mag_norm"),
        F.stddev_pop("mag_norm").alias("std_mag_norm"),
        F.min("mag_norm").alias("min_mag_norm"),
        F.max("mag_norm").alias("max_mag_norm"),
        F.min("timestamp").alias("first_ts"),
        F.max("timestamp").alias("last_ts"))


STAR_VARIABILITY_SQL = """
SELECT star_id, any_value(ccd_num) AS ccd_num, count(*) AS n_obs, count(*) FILTER (WHERE is_variable) AS n_abnormal,
       avg(mag_norm) AS mean_mag_norm, stddev_pop(mag_norm) AS std_mag_norm, min(mag_norm) AS min_mag_norm,
       max(mag_norm) AS max_mag_norm, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM obs GROUP BY star_id
"""


def frame_zero_points(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per camera, night and frame: the frame's magnitude offset and its spread
    over calibration cells, a time series of transparency and detector drift."""
    from skyweave.functions.ids import night_label
    c = survey_of(spark, root, **settings_kw).calibrated.where(F.col("is_cell_rep"))
    return c.groupBy("ccd_num", "imageid").agg(
        F.first("timestamp").alias("timestamp"),
        F.count(F.lit(1)).alias("n_cells"),
        F.avg("mag_diff").alias("mag_diff"),
        F.stddev_pop("mag_diff").alias("cell_spread"),
    ).withColumn("night", night_label("timestamp")).select(
        "ccd_num", "night", "imageid", "timestamp", "n_cells", "mag_diff", "cell_spread")


FRAME_ZERO_POINTS_SQL = """
SELECT c.ccd_num, strftime(DATE '2017-10-12' + CAST(floor((c.timestamp - 43200) / 86400) AS INTEGER), '%Y%m%d') AS night,
       c.imageid, c.timestamp, f.n_cells, f.mag_diff, c.cell_spread
FROM (SELECT ccd_num, imageid, any_value(m.timestamp) AS timestamp, stddev_pop(s.mag_diff) AS cell_spread
      FROM cellstats s JOIN (SELECT DISTINCT ccd_num, imageid, timestamp FROM det) m USING (ccd_num, imageid)
      GROUP BY ALL) c
JOIN framestats f USING (ccd_num, imageid)
"""


def cone_curves_sql(radius_arcsec: float = 3600.0) -> str:
    """Curves of the stars in the default cone (around the brightest star), all times."""
    from skyweave.plans.catalog import cone_search_sql
    return f"""
, cone AS ({cone_search_sql(radius_arcsec)})
SELECT star_id, imageid, mag, timestamp FROM obs WHERE star_id IN (SELECT star_id FROM cone)
"""


def neighbor_curves_sql(radius_arcsec: float = 3600.0) -> str:
    from skyweave.plans.catalog import neighbors_of_star_sql
    return f"""
, near AS ({neighbors_of_star_sql(radius_arcsec)})
SELECT star_id, imageid, mag, timestamp FROM obs WHERE star_id IN (SELECT star_id FROM near)
"""
