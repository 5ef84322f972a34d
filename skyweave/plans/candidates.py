"""What the external catalog knows at the places of variable stars and transients."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import local_pixel_to_sky
from skyweave.operators.matching import sky_pairs
from skyweave.plans.core import survey_of
from skyweave.plans.transients import TRANSIENT_KEY, confirm_transients
from skyweave.session import shared_dir
from skyweave.sources import tables, text


def known_stars(lines: DataFrame) -> DataFrame:
    """Survey stars with a position, one row per id (lowest record): magnitude and color (B - V)."""
    p = text.parse_survey_lines(lines).where("survey_id is not null and ra is not null and dec is not null")
    best = p.groupBy("survey_id").agg(F.min_by(F.struct("ra", "dec", "mag", "b_mag", "v_mag"), "rec_no").alias("s"))
    return best.select("survey_id", "s.ra", "s.dec", F.col("s.mag").alias("survey_mag"), (F.col("s.b_mag") - F.col("s.v_mag")).alias("color"))


def nearest_known(places: DataFrame, known: DataFrame, radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Each place (``kind``, ``id``, ``ra``, ``dec``) with its nearest known star strictly within the radius.

    Ties go to the lowest survey_id; without a known star its columns are null.  Only the
    few places are copied to neighbouring sky cells, the catalog is read once.
    """
    r = places.where("ra is not null and dec is not null").select("kind", "id", F.col("ra").alias("r_ra"), F.col("dec").alias("r_dec"))
    pairs = sky_pairs(known, r, radius_deg, "inner")
    best = pairs.groupBy("kind", "id").agg(F.min(F.struct("sep_deg", "survey_id", "survey_mag", "color")).alias("s"))
    return places.join(best, ["kind", "id"], "left").select(
        "kind", "id", "ra", "dec", "s.survey_id", (F.col("s.sep_deg") * 3600).alias("sep_arcsec"), "s.survey_mag", "s.color")


def identify_candidates(spark: SparkSession, root: str, radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Every variable star and transient with the nearest external catalog star and its color."""
    shared_dir(spark)
    s = survey_of(spark, root)
    variable = s.episodes.select("star_id").distinct()
    stars = s.ref_stars.join(variable, "star_id", "left_semi").select(F.lit("star").alias("kind"), F.col("star_id").alias("id"), "ra", "dec")
    cameras = F.broadcast(s.ccd_layout.drop("host"))
    sky = local_pixel_to_sky(F.col("x_pix") - F.col("x_off"), F.col("y_pix") - F.col("y_off"), "ra0", "dec0", "pixel_scale", "width", "height")
    transients = confirm_transients(spark, root).join(cameras, "ccd_num", "left").select(
        F.lit("transient").alias("kind"), F.concat_ws("_", *TRANSIENT_KEY).alias("id"), sky["ra"].alias("ra"), sky["dec"].alias("dec"))
    places = stars.union(transients).checkpoint()
    return nearest_known(places, known_stars(tables.survey_stars(spark, root)), radius_deg)
