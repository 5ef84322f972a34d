"""Episode and light-curve queries answered from a stored ingest.

:func:`skyweave.plans.ingest.ingest_frames` stores episodes, their points,
observations (partitioned by night and camera), per-block counters, frame
summaries and the sky index.  A survey serves users from these tables: the
functions here read them instead of recomputing matching and calibration,
and a time range becomes a night-partition filter as well as a row filter,
so Parquet pruning skips whole nights and row groups.

Parameters and results are those of the same-named functions in
:mod:`skyweave.plans.search`.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.operators.index import select_in_circle
from skyweave.plans.catalog import load_sky_index
from skyweave.plans.core import ids_frame, time_filter
from skyweave.plans.search import CURVE_COLUMNS, Circle, fast_counts, select_episodes
from skyweave.sinks.batches import BatchStore
from skyweave.sinks.ingest_store import read_ingest
from skyweave.sinks.writers import read_stored
from skyweave.functions.ids import star_of_episode

FOUND_COLUMNS = ["episode_id", "star_id", "ccd_num", "block_index", "x_pix", "y_pix", "t_begin", "t_end",
                 "n_points"]


def night_of(t: int) -> str:
    """The yyyyMMdd night label of a survey second (same rule as the stored column)."""
    base = dt.date.fromisoformat(settings.NIGHT_BASE_DATE)
    return (base + dt.timedelta(days=(int(t) - settings.NIGHT_SHIFT_S) // 86400)).strftime("%Y%m%d")


def _nights(a, b):
    """Partition filter on ``night`` for survey seconds ``[a, b]`` (null bounds open)."""
    cond = F.lit(True)
    if a is not None:
        cond = cond & (F.col("night") >= F.lit(night_of(a)))
    if b is not None:
        cond = cond & (F.col("night") <= F.lit(night_of(b)))
    return cond


def _found(spark: SparkSession, store: str, a, b, circle, exact) -> DataFrame:
    eps = read_ingest(spark, store, "episodes")
    blocks = read_stored(spark, f"{store}/sky_index/blocks")
    return select_episodes(eps, blocks, a, b, circle, exact)


def find_episodes(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None,
                  exact: bool = False) -> DataFrame:
    """Stored episodes overlapping ``[a, b]`` in the circle's blocks (or exactly in it)."""
    return _found(spark, store, a, b, circle, exact).select(*FOUND_COLUMNS)


def count_episodes(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None,
                   exact: bool = False) -> DataFrame:
    return _found(spark, store, a, b, circle, exact).agg(F.count(F.lit(1)).alias("n_episodes"))


def episodes_per_star(spark: SparkSession, store: str, a=None, b=None,
                      circle: Circle | None = None) -> DataFrame:
    return _found(spark, store, a, b, circle, False).groupBy("star_id").agg(
        F.count(F.lit(1)).alias("n_episodes"))


def count_episodes_fast(spark: SparkSession, store: str, a=None, b=None,
                        circle: Circle | None = None) -> DataFrame:
    """Per camera, from the stored per-block counters and frame times only."""
    counts = read_ingest(spark, store, "block_counts")
    blocks = read_stored(spark, f"{store}/sky_index/blocks")
    frames = read_ingest(spark, store, "frame_summary").select("ccd_num", "imageid", "timestamp")
    return fast_counts(counts, blocks, frames, a, b, circle)


def episode_curves(spark: SparkSession, store: str, a=None, b=None,
                   circle: Circle | None = None) -> DataFrame:
    """Stored points of the found episodes, whole (not clipped to the range)."""
    found = _found(spark, store, a, b, circle, False).select("episode_id")
    pts = read_ingest(spark, store, "episode_points")
    return pts.join(found, "episode_id", "left_semi").select("episode_id", "imageid", "mag", "timestamp")


def _observations(spark: SparkSession, store: str, a, b) -> DataFrame:
    obs = read_ingest(spark, store, "observations")
    return obs.where(_nights(a, b)).where(time_filter("timestamp", a, b))


def context_curves(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None,
                   exact: bool = False) -> DataFrame:
    """Stored light curves of stars with a found episode, clipped to ``[a, b]``."""
    stars = _found(spark, store, a, b, circle, exact).select("star_id").distinct()
    return _observations(spark, store, a, b).join(stars, "star_id", "left_semi").select(
        *CURVE_COLUMNS, F.col("is_variable").alias("is_abnormal"))


def episode_star_curve(spark: SparkSession, store: str, episode_id: str | None = None, a=None,
                       b=None) -> DataFrame:
    """Stored curve in ``[a, b]`` of the star named in an episode id (every episode's star without one)."""
    if episode_id is None:
        stars = read_ingest(spark, store, "episodes").select("star_id").distinct()
    else:
        stars = ids_frame(spark, [episode_id], "episode_id").select(star_of_episode("episode_id").alias("star_id"))
    return _observations(spark, store, a, b).join(stars, "star_id", "left_semi").select(
        *CURVE_COLUMNS, F.col("is_variable").alias("is_abnormal"))


def abnormal_stars(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None) -> DataFrame:
    """Distinct stars (with camera) behind the stored episodes found."""
    return _found(spark, store, a, b, circle, False).select("star_id", "ccd_num").distinct()


def most_active_stars(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None,
                      k: int = 10) -> DataFrame:
    """Top ``k`` stars by number of stored episodes found; ties broken by star id."""
    from pyspark.sql import Window
    per = episodes_per_star(spark, store, a, b, circle)
    top = per.orderBy(F.desc("n_episodes"), "star_id").limit(int(k))
    w = Window.orderBy(F.desc("n_episodes"), "star_id")
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "star_id", "n_episodes")


def live_answers(spark: SparkSession, store: str, a=None, b=None, circle: Circle | None = None,
                 episode: str | None = None) -> DataFrame:
    """The usual questions about a time range and circle, answered at once.

    ``query`` names the answer that a row belongs to; columns that it doesn't have are
    null.  The star curve is that of ``episode``, by default the found episode with the
    lowest id.
    """
    found = find_episodes(spark, store, a, b, circle)
    if episode is None:
        episode = found.agg(F.min("episode_id")).first()[0]
    answers = {
        "count_episodes_fast": count_episodes_fast(spark, store, a, b, circle),
        "find_episodes": found,
        "episode_curves": episode_curves(spark, store, a, b, circle),
        "episodes_per_star": episodes_per_star(spark, store, a, b, circle),
        "context_curves": context_curves(spark, store, a, b, circle),
        "count_episodes": count_episodes(spark, store, a, b, circle),
        "episode_star_curve": episode_star_curve(spark, store, episode or "", a, b),
        "count_episodes_exact": count_episodes(spark, store, a, b, circle, True),
    }
    kinds = {"ccd_num": "int", "block_index": "int", "episode_id": "string", "star_id": "string", "x_pix": "double",
             "y_pix": "double", "t_begin": "bigint", "t_end": "bigint", "n_points": "bigint", "imageid": "int",
             "timestamp": "bigint", "mag": "double", "is_abnormal": "boolean", "n_episodes": "bigint"}
    parts = [df.select(F.lit(name).alias("query"), *[(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c)
                                                     for c, t in kinds.items()]) for name, df in answers.items()]
    return reduce(DataFrame.unionByName, parts)


def star_curves(spark: SparkSession, by_star: str, star_ids: Iterable[str] | None = None, a=None, b=None) -> DataFrame:
    """Curves, ``a < t < b``, of the listed stars from the observations stored by star.

    Ids reach the scan as a filter, so files and row groups of other stars are skipped.
    Unknown ids give nothing; without a list every star is returned.
    """
    obs = BatchStore(spark, by_star).read("rows").where(time_filter("timestamp", a, b, closed=False))
    if star_ids is not None:
        obs = obs.where(F.col("star_id").isin(list(dict.fromkeys(star_ids))))
    return obs.select(*CURVE_COLUMNS)


def stars_in_circle(spark: SparkSession, sky_index: str, circle: Circle | None = None) -> DataFrame:
    """Stars of the stored sky index in blocks that meet the circle, with the block's distance.

    ``in_circle`` tells whether the star itself lies in the circle.  Without a circle
    every star is returned.
    """
    idx = load_sky_index(spark, sky_index)
    stars = idx.template.select("star_id", "ccd_num", "block_index", "x_pix", "y_pix")
    if circle is None:
        return stars.select("star_id", "ccd_num", "block_index", F.lit(None).cast("double").alias("block_dist"),
                            F.lit(True).alias("in_circle"))
    x, y, r = (float(v) for v in circle)
    blocks = select_in_circle(idx.blocks, x, y, r).select("ccd_num", "block_index", F.col("dist").alias("block_dist"))
    near = (F.col("x_pix") - x) ** 2 + (F.col("y_pix") - y) ** 2 <= r * r
    return (stars.join(blocks, ["ccd_num", "block_index"])
            .join(idx.bounds.select("ccd_num"), "ccd_num", "left_semi")
            .select("star_id", "ccd_num", "block_index", "block_dist", near.alias("in_circle")))
