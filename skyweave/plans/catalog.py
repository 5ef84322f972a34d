"""Template catalog queries, the sky index and sky/pixel geometry.

Camera-level inputs (``ccd_layout``, per-camera boxes) hold one row per
camera and are broadcast; everything per star stays distributed.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import (local_pixel_to_sky, separation_deg,
                                         sky_to_local_pixel, tangent_plane)
from skyweave.operators import index
from skyweave.operators.dedup import distinct_detections
from skyweave.session import scratch_path
from skyweave.sinks import writers
from skyweave.sources import tables

TEMPLATE_COLUMNS = ["star_id", "ccd_num", "orig_catid", "ra", "dec", "mag", "x_pix", "y_pix", "mag_err"]

# Circle used by the camera and block selections when none is given: centred on
# the edge shared by the first two cameras of a mosaic row of 4096-pixel cameras.
DEFAULT_CIRCLE = (4096.0, 2048.0, 3000.0)


def template_stars(spark: SparkSession, root: str, ccd: int | None = None) -> DataFrame:
    """The template, whole or for one camera; columns copied unchanged."""
    ref = tables.ref_stars(spark, root)
    if ccd is not None:
        ref = ref.where(F.col("ccd_num") == F.lit(int(ccd)))
    return ref.select(*TEMPLATE_COLUMNS)


TEMPLATE_STARS_SQL = "SELECT star_id, ccd_num, orig_catid, ra, dec, mag, x_pix, y_pix, mag_err FROM ref_stars"


def stars_by_mag(spark: SparkSession, root: str, lo: float | None = None,
                 hi: float | None = None) -> DataFrame:
    """Stars with ``lo < mag < hi`` (strict; a missing bound is open)."""
    ref = tables.ref_stars(spark, root)
    if lo is not None:
        ref = ref.where(F.col("mag") > F.lit(float(lo)))
    if hi is not None:
        ref = ref.where(F.col("mag") < F.lit(float(hi)))
    return ref.select("star_id", "mag")


STARS_BY_MAG_SQL = "SELECT star_id, mag FROM ref_stars WHERE mag IS NOT NULL"


def star_position(spark: SparkSession, root: str, star_id: str | None = None) -> DataFrame:
    """Sky position of one star (exact id match), or of every star without an id."""
    ref = tables.ref_stars(spark, root)
    if star_id is not None:
        ref = ref.where(F.col("star_id") == F.lit(star_id))
    return ref.select("star_id", "ra", "dec")


STAR_POSITION_SQL = "SELECT star_id, ra, dec FROM ref_stars"


def stars_on_ccd(spark: SparkSession, root: str, ccd: int | None = None) -> DataFrame:
    """Ids of one camera's stars (every camera's without a number)."""
    ref = tables.ref_stars(spark, root)
    if ccd is not None:
        ref = ref.where(F.col("ccd_num") == F.lit(int(ccd)))
    return ref.select("star_id", "orig_catid")


STARS_ON_CCD_SQL = "SELECT star_id, orig_catid FROM ref_stars"


def star_block(spark: SparkSession, root: str, star_id: str | None = None,
               n_blocks: int = settings.N_BLOCKS) -> DataFrame:
    """Camera and block of one star (every star without an id)."""
    t = index.build_sky_index(tables.ref_stars(spark, root), n_blocks).template
    if star_id is not None:
        t = t.where(F.col("star_id") == F.lit(star_id))
    return t.select("star_id", "ccd_num", "block_index")


STAR_BLOCK_SQL = "SELECT star_id, ccd_num, block_index FROM tmpl"
ASSIGN_BLOCKS_SQL = STAR_BLOCK_SQL


def assign_blocks(spark: SparkSession, root: str, n_blocks: int = settings.N_BLOCKS) -> DataFrame:
    """Block index of every template star."""
    return star_block(spark, root, None, n_blocks)


# ---------------------------------------------------------------- cones

def _center(ref: DataFrame, ra, dec, star_id: str | None = None) -> tuple[float, float] | None:
    """The cone centre as two numbers: the given position, the named star's, or
    the brightest star's (ties by id).  Only this one position is fetched, so
    the cone becomes literal predicates the scan can use."""
    if ra is not None and dec is not None:
        return float(ra), float(dec)
    if star_id is not None:
        rows = ref.where(F.col("star_id") == F.lit(star_id)).select("ra", "dec").limit(1).collect()
    else:
        rows = ref.where(F.col("mag").isNotNull()).orderBy("mag", "star_id").select("ra", "dec").limit(1).collect()
    return (float(rows[0][0]), float(rows[0][1])) if rows else None


def cone_stars(ref: DataFrame, ra=None, dec=None, radius_arcsec: float = 3600.0,
               ccd: int | None = None, star_id: str | None = None) -> DataFrame:
    """Stars strictly closer than the radius (arcseconds) with ``sep_arcsec``.

    The centre is a position, a named star or (by default) the brightest
    star; an unknown star gives no rows.  A declination band is applied
    first: a range predicate the parquet scan can use.
    """
    centre = _center(ref, ra, dec, star_id)
    if centre is None:
        return ref.where(F.lit(False)).withColumn("sep_arcsec", F.lit(None).cast("double"))
    c_ra, c_dec = centre
    if ccd is not None:
        ref = ref.where(F.col("ccd_num") == F.lit(int(ccd)))
    r_deg = float(radius_arcsec) / 3600.0
    ref = ref.where(F.col("dec").between(c_dec - r_deg, c_dec + r_deg))
    sep = separation_deg(F.lit(c_ra), F.lit(c_dec), "ra", "dec") * 3600.0
    return ref.withColumn("sep_arcsec", sep).where(F.col("sep_arcsec") < F.lit(float(radius_arcsec)))


def cone_search(spark: SparkSession, root: str, ra: float | None = None, dec: float | None = None,
                radius_arcsec: float = 3600.0, ccd: int | None = None,
                n_blocks: int = settings.N_BLOCKS) -> DataFrame:
    """Template stars within an angular radius of a position, with their block.

    Without a position the cone is centred on the brightest template star.
    """
    t = index.build_sky_index(tables.ref_stars(spark, root), n_blocks).template
    if ra is None or dec is None:
        ra, dec = _center(tables.ref_stars(spark, root), None, None) or (None, None)
    out = cone_stars(t, ra, dec, radius_arcsec, ccd) if ra is not None else \
        t.where(F.lit(False)).withColumn("sep_arcsec", F.lit(None).cast("double"))
    return out.select("star_id", "ccd_num", "block_index", "sep_arcsec")


def neighbor_stars(ref: DataFrame, star_id: str | None, radius_arcsec: float) -> DataFrame:
    return cone_stars(ref, None, None, radius_arcsec, star_id=star_id)


def neighbors_of_star(spark: SparkSession, root: str, star_id: str | None = None,
                      radius_arcsec: float = 3600.0) -> DataFrame:
    """Stars of any camera within the radius of a named star, itself included
    (at 0).  Without an id the brightest star is the centre."""
    if radius_arcsec <= 0:
        raise ValueError("radius must be positive")
    return neighbor_stars(tables.ref_stars(spark, root), star_id, radius_arcsec).select(
        "star_id", "sep_arcsec")


# ---------------------------------------------------------------- sky index

def field_bounds(spark: SparkSession, root: str) -> DataFrame:
    """Pixel box of each camera's template, padded by one pixel."""
    return index.field_bounds(tables.ref_stars(spark, root))


FIELD_BOUNDS_SQL = "SELECT ccd_num, min_x, min_y, max_x, max_y, n_stars FROM bounds"


def sky_bounds(spark: SparkSession, root: str,
               radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Sky box per camera padded by the match radius, rounded outward."""
    return index.sky_bounds(tables.ref_stars(spark, root), radius_deg)


def sky_bounds_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    r = repr(float(radius_deg))
    rr = repr(math.sin(math.radians(radius_deg)))
    w = f"CASE WHEN abs(dec) + {r} >= 90 THEN 180.0 ELSE degrees(asin({rr} / cos(radians(dec)))) END"
    return f"""
SELECT ccd_num, CAST(floor(min(ra - {w})) AS DOUBLE) AS ra_min, CAST(ceil(max(ra + {w})) AS DOUBLE) AS ra_max,
       CAST(greatest(floor(min(dec) - {r}), -90) AS DOUBLE) AS dec_min,
       CAST(least(ceil(max(dec) + {r}), 90) AS DOUBLE) AS dec_max
FROM ref_stars GROUP BY ccd_num
"""


def cell_occupancy(spark: SparkSession, root: str, min_side: float = 0.0) -> DataFrame:
    """Template stars per non-empty square match cell of each camera."""
    return index.cell_occupancy(tables.ref_stars(spark, root), min_side)


CELL_OCCUPANCY_SQL = """
, occ AS (SELECT ccd_num, min_x, min_y, greatest(sqrt((max_x - min_x) * (max_y - min_y) / n_stars), 0.0) AS s,
                 ceil((max_x - min_x) / greatest(sqrt((max_x - min_x) * (max_y - min_y) / n_stars), 0.0)) AS ncols
          FROM bounds)
SELECT r.ccd_num, CAST(floor((r.y_pix - o.min_y) / o.s) * o.ncols + floor((r.x_pix - o.min_x) / o.s) AS BIGINT) AS cell_id,
       count(*) AS n_stars
FROM ref_stars r JOIN occ o USING (ccd_num) GROUP BY ALL
"""


def build_sky_index(spark: SparkSession, root: str, n_blocks: int = settings.N_BLOCKS,
                    out: str | None = None) -> DataFrame:
    """Build and store the sky index; returns the stored non-empty blocks.

    Writes ``ccds`` (camera boxes), ``blocks`` and ``template`` (tagged with
    ``block_index``, partitioned by camera) under ``out``.
    """
    idx = index.build_sky_index(tables.ref_stars(spark, root), n_blocks)
    path = out or scratch_path(spark, "sky-index")
    writers.write_sky_index(idx, path)
    return writers.read_stored(spark, f"{path}/blocks").select(
        "ccd_num", "block_index", "min_x", "min_y", "max_x", "max_y", "n_stars")


def load_sky_index(spark: SparkSession, path: str) -> index.SkyIndex:
    """A sky index stored by :func:`build_sky_index` (camera boxes, blocks, tagged template)."""
    return index.SkyIndex(bounds=writers.read_stored(spark, f"{path}/ccds"),
                          blocks=writers.read_stored(spark, f"{path}/blocks"),
                          template=writers.read_stored(spark, f"{path}/template"))


BUILD_SKY_INDEX_SQL = "SELECT ccd_num, block_index, min_x, min_y, max_x, max_y, n_stars FROM blocks"


def ccds_in_circle(spark: SparkSession, root: str, circle=DEFAULT_CIRCLE) -> DataFrame:
    """Cameras whose template box meets the circle (inclusive), with the distance."""
    b = index.field_bounds(tables.ref_stars(spark, root))
    return index.select_in_circle(b, *circle).select("ccd_num", "dist")


def ccds_in_circle_sql(circle=DEFAULT_CIRCLE) -> str:
    x, y, r = (float(v) for v in circle)
    dx = f"greatest(min_x - {x!r}, 0, {x!r} - max_x)"
    dy = f"greatest(min_y - {y!r}, 0, {y!r} - max_y)"
    return (f"SELECT ccd_num, sqrt({dx} * {dx} + {dy} * {dy}) AS dist FROM bounds "
            f"WHERE {dx} * {dx} + {dy} * {dy} <= {r!r} * {r!r}")


def blocks_in_circle(spark: SparkSession, root: str, circle=DEFAULT_CIRCLE,
                     n_blocks: int = settings.N_BLOCKS) -> DataFrame:
    """Non-empty blocks whose box meets the circle (inclusive), with the distance."""
    blocks = index.build_sky_index(tables.ref_stars(spark, root), n_blocks).blocks
    return index.select_in_circle(blocks, *circle).select("ccd_num", "block_index", "dist")


def blocks_in_circle_sql(circle=DEFAULT_CIRCLE) -> str:
    from skyweave.plans.search import selected_blocks_sql
    return selected_blocks_sql(circle)


# ---------------------------------------------------------------- geometry

def _with_layout(df: DataFrame, layout: DataFrame) -> DataFrame:
    cams = layout.select(F.col("ccd_num").alias("_l_ccd"), "ra0", "dec0", "x_off", "y_off",
                         "width", "height", "pixel_scale")
    return df.join(F.broadcast(cams), df["ccd_num"] == F.col("_l_ccd")).drop("_l_ccd")


def to_tangent_plane(spark: SparkSession, root: str) -> DataFrame:
    """Gnomonic coordinates of each template star about its camera pointing."""
    j = _with_layout(tables.ref_stars(spark, root), tables.ccd_layout(spark, root))
    tp = tangent_plane("ra", "dec", "ra0", "dec0")
    return j.select("star_id", F.degrees(tp["xi"]).alias("xi_deg"),
                    F.degrees(tp["eta"]).alias("eta_deg"), tp["status"].alias("status"))


def sky_to_pixel(spark: SparkSession, root: str) -> DataFrame:
    """Each template star projected onto its camera's zero-based local pixels."""
    j = _with_layout(tables.ref_stars(spark, root), tables.ccd_layout(spark, root))
    p = sky_to_local_pixel("ra", "dec", "ra0", "dec0", "pixel_scale", "width", "height")
    return j.select("star_id", p["x_local"].alias("x_local"), p["y_local"].alias("y_local"),
                    p["status"].alias("status"))


def pixel_to_sky(spark: SparkSession, root: str) -> DataFrame:
    """Sky position of each template star from its camera-local pixel position."""
    j = _with_layout(tables.ref_stars(spark, root), tables.ccd_layout(spark, root))
    s = local_pixel_to_sky(F.col("x_pix") - F.col("x_off"), F.col("y_pix") - F.col("y_off"),
                           "ra0", "dec0", "pixel_scale", "width", "height")
    return j.select("star_id", s["ra"].alias("ra"), s["dec"].alias("dec"))


def clip_to_detector(spark: SparkSession, root: str) -> DataFrame:
    """Distinct detections strictly inside their camera's detector, in local pixels."""
    det = distinct_detections(tables.detections(spark, root), ["x_pix", "y_pix"], by_frame=False)
    j = _with_layout(det, tables.ccd_layout(spark, root))
    xl = F.col("x_pix") - F.col("x_off")
    yl = F.col("y_pix") - F.col("y_off")
    return (j.select("ccd_num", "imageid", "orig_catid", xl.alias("x_local"), yl.alias("y_local"),
                     "width", "height")
            .where((F.col("x_local") > 0) & (F.col("x_local") < F.col("width"))
                   & (F.col("y_local") > 0) & (F.col("y_local") < F.col("height")))
            .drop("width", "height"))


CLIP_TO_DETECTOR_SQL = """
SELECT d.ccd_num, d.imageid, d.orig_catid, d.x_pix - c.x_off AS x_local, d.y_pix - c.y_off AS y_local
FROM det d JOIN ccd_layout c ON c.ccd_num = d.ccd_num
WHERE d.x_pix - c.x_off > 0 AND d.x_pix - c.x_off < c.width AND d.y_pix - c.y_off > 0 AND d.y_pix - c.y_off < c.height
"""


# ---------------------------------------------------------------- reference SQL, geometry

_TP = """
  sin(radians(r.dec)) * sin(radians(c.dec0)) + cos(radians(r.dec)) * cos(radians(c.dec0)) * cos(radians(r.ra) - radians(c.ra0))
"""
_TP_STATUS = f"CASE WHEN ({_TP}) > 1e-6 THEN 0 WHEN ({_TP}) >= 0 THEN 1 WHEN ({_TP}) > -1e-6 THEN 2 ELSE 3 END"
_TP_D = (f"CASE WHEN ({_TP}) > 1e-6 THEN ({_TP}) WHEN ({_TP}) >= 0 THEN 1e-6 "
         f"WHEN ({_TP}) > -1e-6 THEN -1e-6 ELSE ({_TP}) END")
_XI = f"(cos(radians(r.dec)) * sin(radians(r.ra) - radians(c.ra0)) / ({_TP_D}))"
_ETA = (f"((sin(radians(r.dec)) * cos(radians(c.dec0)) - cos(radians(r.dec)) * sin(radians(c.dec0))"
        f" * cos(radians(r.ra) - radians(c.ra0))) / ({_TP_D}))")

TO_TANGENT_PLANE_SQL = f"""
SELECT r.star_id, degrees({_XI}) AS xi_deg, degrees({_ETA}) AS eta_deg, CAST({_TP_STATUS} AS INTEGER) AS status
FROM ref_stars r JOIN ccd_layout c ON c.ccd_num = r.ccd_num
"""

SKY_TO_PIXEL_SQL = f"""
SELECT r.star_id, c.width / 2 - 0.5 + degrees({_XI}) * 3600.0 / c.pixel_scale AS x_local,
       c.height / 2 - 0.5 + degrees({_ETA}) * 3600.0 / c.pixel_scale AS y_local,
       CAST({_TP_STATUS} AS INTEGER) AS status
FROM ref_stars r JOIN ccd_layout c ON c.ccd_num = r.ccd_num
"""

PIXEL_TO_SKY_SQL = """
WITH p AS (
  SELECT r.star_id, c.ra0, c.dec0,
         radians((r.x_pix - c.x_off - c.width / 2 + 0.5) * c.pixel_scale / 3600.0) AS xi,
         radians((r.y_pix - c.y_off - c.height / 2 + 0.5) * c.pixel_scale / 3600.0) AS eta
  FROM ref_stars r JOIN ccd_layout c ON c.ccd_num = r.ccd_num)
SELECT star_id,
       ((ra0 + degrees(atan2(xi, cos(radians(dec0)) - eta * sin(radians(dec0))))) % 360.0 + 360.0) % 360.0 AS ra,
       degrees(atan2(sin(radians(dec0)) + eta * cos(radians(dec0)),
                     sqrt(xi * xi + (cos(radians(dec0)) - eta * sin(radians(dec0)))
                                  * (cos(radians(dec0)) - eta * sin(radians(dec0)))))) AS dec
FROM p
"""

_SEP_ARCSEC = """degrees(2 * asin(sqrt(least(pow(sin((radians(r.dec) - radians(c.c_dec)) / 2), 2)
    + cos(radians(c.c_dec)) * cos(radians(r.dec)) * pow(sin((radians(r.ra) - radians(c.c_ra)) / 2), 2), 1)))) * 3600.0"""
_BRIGHTEST = "(SELECT ra AS c_ra, dec AS c_dec FROM ref_stars WHERE mag IS NOT NULL ORDER BY mag, star_id LIMIT 1)"


def cone_search_sql(radius_arcsec: float = 3600.0) -> str:
    """Cone around the brightest template star (the query's default centre)."""
    return f"""
SELECT r.star_id, r.ccd_num, r.block_index, {_SEP_ARCSEC} AS sep_arcsec
FROM tmpl r, {_BRIGHTEST} c WHERE {_SEP_ARCSEC} < {float(radius_arcsec)!r}
"""


def neighbors_of_star_sql(radius_arcsec: float = 3600.0) -> str:
    return f"""
SELECT r.star_id, {_SEP_ARCSEC} AS sep_arcsec
FROM ref_stars r, {_BRIGHTEST} c WHERE {_SEP_ARCSEC} < {float(radius_arcsec)!r}
"""
