"""Cross-match, calibration and per-detection ingest queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import sky_to_local_pixel
from skyweave.functions.photometry import expected_mag_error as exp_err
from skyweave.functions.photometry import flux_mjy, unit_vector, zone
from skyweave.operators import calibration, matching
from skyweave.operators.dedup import distinct_detections
from skyweave.plans.core import Survey, survey_of
from skyweave.session import shared_dir
from skyweave.sources import tables
from skyweave.sources.tables import DETECTION_KEY

KEY = list(DETECTION_KEY)


def _truncate(c):
    """Toward zero, as an integer."""
    return F.when(c >= 0, F.floor(c)).otherwise(F.ceil(c))


# ---------------------------------------------------------------- plane match

def match_plane(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """Nearest same-camera template star strictly within ``radius`` pixels, or nulls."""
    s = survey_of(spark, root, radius=radius)
    m = matching.match_plane(s.detections, s.ref_stars, radius)
    return m.select(*KEY, "star_id", F.col("s_mag").alias("ref_mag"), "dist")


MATCH_PLANE_SQL = "SELECT ccd_num, imageid, orig_catid, star_id, s_mag AS ref_mag, dist FROM matched"


def matched_pairs(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """Matched detection/star pairs with both positions and their distance."""
    s = survey_of(spark, root, radius=radius)
    m = matching.match_plane(s.detections, s.ref_stars, radius)
    return m.where(F.col("star_id").isNotNull()).select(
        *KEY, "star_id", F.col("x_pix").alias("det_x"), F.col("y_pix").alias("det_y"),
        F.col("s_x").alias("star_x"), F.col("s_y").alias("star_y"), "dist")


MATCHED_PAIRS_SQL = """
SELECT ccd_num, imageid, orig_catid, star_id, x_pix AS det_x, y_pix AS det_y, s_x AS star_x, s_y AS star_y, dist
FROM matched WHERE star_id IS NOT NULL
"""


def match_report(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """Every distinct detection with its match, nulls (never 0) when unmatched."""
    s = survey_of(spark, root, radius=radius)
    m = matching.match_plane(s.detections, s.ref_stars, radius)
    return m.select(*KEY, F.col("x_pix").alias("det_x"), F.col("y_pix").alias("det_y"), "star_id",
                    F.col("s_x").alias("star_x"), F.col("s_y").alias("star_y"), "dist")


MATCH_REPORT_SQL = """
SELECT ccd_num, imageid, orig_catid, x_pix AS det_x, y_pix AS det_y, star_id, s_x AS star_x, s_y AS star_y, dist
FROM matched
"""


def transient_candidates(spark: SparkSession, root: str,
                         radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """Detections with no same-camera star within the radius."""
    s = survey_of(spark, root, radius=radius)
    pairs = matching.plane_pairs(s.detections, s.ref_stars, radius, "left_anti")
    return pairs.select(*KEY, "timestamp", "x_pix", "y_pix", "mag")


TRANSIENT_CANDIDATES_SQL = """
SELECT ccd_num, imageid, orig_catid, timestamp, x_pix, y_pix, mag FROM matched WHERE star_id IS NULL
"""


def identify_observations(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """One observation per (star, frame): the closest matched detection, with the
    template star's block."""
    obs = survey_of(spark, root, **settings_kw).observations
    return obs.select("star_id", "ccd_num", "imageid", "orig_catid", "timestamp", "mag", "dist",
                      "block_index")


IDENTIFY_OBSERVATIONS_SQL = """
SELECT star_id, ccd_num, imageid, orig_catid, timestamp, mag, dist, block_index FROM obs
"""


def nearest_plane(spark: SparkSession, root: str) -> DataFrame:
    """Nearest same-camera star with no radius limit."""
    shared_dir(spark)
    s = survey_of(spark, root)
    return matching.nearest_plane(s.detections, s.ref_stars)


NEAREST_PLANE_SQL = """
SELECT ccd_num, imageid, orig_catid, star_id, dist FROM (
  SELECT d.ccd_num, d.imageid, d.orig_catid, s.star_id,
         sqrt((d.x_pix - s.x_pix) * (d.x_pix - s.x_pix) + (d.y_pix - s.y_pix) * (d.y_pix - s.y_pix)) AS dist,
         row_number() OVER (PARTITION BY d.ccd_num, d.imageid, d.orig_catid
                            ORDER BY (d.x_pix - s.x_pix) * (d.x_pix - s.x_pix) + (d.y_pix - s.y_pix) * (d.y_pix - s.y_pix),
                                     s.orig_catid) AS rk
  FROM det d LEFT JOIN ref_stars s ON s.ccd_num = d.ccd_num) WHERE rk = 1
"""


# ---------------------------------------------------------------- calibration

def assign_flux_cells(spark: SparkSession, root: str, grid=settings.FLUX_GRID) -> DataFrame:
    """Calibration cell of each distinct detection (frame box cut into a grid)."""
    det = distinct_detections(tables.detections(spark, root), ["x_pix", "y_pix"])
    return calibration.with_flux_cells(det, grid).select(*KEY, "cell")


ASSIGN_FLUX_CELLS_SQL = "SELECT ccd_num, imageid, orig_catid, cell FROM matched"


def cell_flux_stats(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per frame and cell: ratio mean, population deviation, calibrator median, offset."""
    return calibration.cell_flux_stats(survey_of(spark, root, **settings_kw).calibrated)


CELL_FLUX_STATS_SQL = """
SELECT ccd_num, imageid, cell, n_matched, mean_ratio, dev_ratio, median_ratio, mag_diff FROM cellstats
"""


def frame_flux_stats(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per frame: the cell statistics averaged over cells with equal weight."""
    return calibration.frame_flux_stats(survey_of(spark, root, **settings_kw).calibrated)


FRAME_FLUX_STATS_SQL = """
SELECT ccd_num, imageid, n_cells, mean_ratio, dev_ratio, median_ratio, mag_diff FROM framestats
"""


def normalize_mags(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Calibrated magnitude: the cell's offset for matches, else the frame's."""
    return survey_of(spark, root, **settings_kw).calibrated.select(*KEY, "mag_norm")


NORMALIZE_MAGS_SQL = "SELECT ccd_num, imageid, orig_catid, mag_norm FROM calibrated"


def flag_variables(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Matched detections with their variability flag."""
    c = survey_of(spark, root, **settings_kw).calibrated
    return c.where(F.col("star_id").isNotNull()).select(*KEY, "star_id", "is_variable")


FLAG_VARIABLES_SQL = """
SELECT ccd_num, imageid, orig_catid, star_id, is_variable FROM calibrated WHERE star_id IS NOT NULL
"""


def _in_area(df: DataFrame, layout: DataFrame, x_local, y_local) -> DataFrame:
    cams = layout.select(F.col("ccd_num").alias("_l_ccd"), "x_off", "y_off", "width", "height",
                         "ra0", "dec0", "pixel_scale")
    j = df.join(F.broadcast(cams), df["ccd_num"] == F.col("_l_ccd"), "left")
    xi, yi = _truncate(x_local), _truncate(y_local)
    inside = (xi > 0) & (xi < F.col("width")) & (yi > 0) & (yi < F.col("height"))
    flag = (F.when(F.col("star_id").isNotNull(), F.lit(0))
            .when(F.col("_l_ccd").isNull(), F.lit(-1))
            .when(inside, F.lit(1)).otherwise(F.lit(-1)))
    return j.withColumn("in_area", flag.cast("int"))


def with_in_area(df: DataFrame, layout: DataFrame) -> DataFrame:
    """``in_area``: 0 matched, 1 unmatched inside its camera's field, -1 outside."""
    out = _in_area(df, layout, F.col("x_pix") - F.col("x_off"), F.col("y_pix") - F.col("y_off"))
    return out.drop("_l_ccd", "x_off", "y_off", "width", "height", "ra0", "dec0", "pixel_scale")


def flag_in_field(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """Matched (0), unmatched inside the camera field (1) or outside it (-1)."""
    s = survey_of(spark, root, radius=radius)
    m = matching.match_plane(s.detections, s.ref_stars, radius)
    return with_in_area(m, s.ccd_layout).select(*KEY, "in_area")


FLAG_IN_FIELD_SQL = """
SELECT m.ccd_num, m.imageid, m.orig_catid,
       CAST(CASE WHEN m.star_id IS NOT NULL THEN 0 WHEN c.ccd_num IS NULL THEN -1
            WHEN trunc(m.x_pix - c.x_off) > 0 AND trunc(m.x_pix - c.x_off) < c.width
             AND trunc(m.y_pix - c.y_off) > 0 AND trunc(m.y_pix - c.y_off) < c.height THEN 1 ELSE -1 END AS INT) AS in_area
FROM matched m LEFT JOIN ccd_layout c ON c.ccd_num = m.ccd_num
"""


def flag_in_field_sky(spark: SparkSession, root: str,
                      radius: float = settings.MATCH_RADIUS_PX) -> DataFrame:
    """The field flag from ra/dec projected onto the camera (TAN, no rotation)."""
    s = survey_of(spark, root, radius=radius)
    m = matching.match_plane(s.detections, s.ref_stars, radius)
    p = sky_to_local_pixel("ra", "dec", "ra0", "dec0", "pixel_scale", "width", "height")
    cams = s.ccd_layout.select(F.col("ccd_num").alias("_l_ccd"), "width", "height", "ra0", "dec0",
                               "pixel_scale")
    j = m.join(F.broadcast(cams), m["ccd_num"] == F.col("_l_ccd"), "left")
    xi, yi = _truncate(p["x_local"]), _truncate(p["y_local"])
    inside = (xi > 0) & (xi < F.col("width")) & (yi > 0) & (yi < F.col("height"))
    flag = (F.when(F.col("star_id").isNotNull(), F.lit(0))
            .when(F.col("_l_ccd").isNull(), F.lit(-1))
            .when(F.col("ra").isNull() | F.col("dec").isNull() | (p["status"] != 0), F.lit(None))
            .when(inside, F.lit(1)).otherwise(F.lit(-1)))
    return j.select(*KEY, flag.cast("int").alias("in_area"))


def frame_summary_df(s: Survey) -> DataFrame:
    c = s.calibrated
    return c.groupBy("ccd_num", "imageid").agg(
        F.first("timestamp").alias("timestamp"),
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_detections"),
        F.count("star_id").alias("n_matched"),
        F.count(F.when(F.col("star_id").isNull(), 1)).alias("n_unmatched"),
        F.count(F.when(F.col("is_variable"), 1)).alias("n_variable"),
    )


def frame_summary(spark: SparkSession, root: str, **settings_kw) -> DataFrame:
    """Per frame: rows received (repeats included), distinct detections,
    matched, unmatched and variable counts."""
    return frame_summary_df(survey_of(spark, root, **settings_kw))


FRAME_SUMMARY_SQL = """
, raw AS (SELECT ccd_num, imageid, count(*) AS n_rows FROM detections GROUP BY ALL)
SELECT c.ccd_num, c.imageid, any_value(c.timestamp) AS timestamp, any_value(r.n_rows) AS n_rows,
       count(*) AS n_detections, count(c.star_id) AS n_matched,
       count(*) FILTER (WHERE c.star_id IS NULL) AS n_unmatched,
       count(*) FILTER (WHERE c.is_variable) AS n_variable
FROM calibrated c JOIN raw r USING (ccd_num, imageid) GROUP BY c.ccd_num, c.imageid
"""


def expected_mag_error(spark: SparkSession, root: str) -> DataFrame:
    """Expected magnitude error from a piecewise cubic in magnitude."""
    det = distinct_detections(tables.detections(spark, root), ["mag", "mag_err"], by_frame=False)
    return det.select(*KEY, "mag_err", exp_err("mag").alias("expected_err"))


EXPECTED_MAG_ERROR_SQL = """
SELECT ccd_num, imageid, orig_catid, mag_err,
       abs(CASE WHEN mag > 14 THEN -73.7154 + 15.7868 * mag + -1.13085 * mag * mag + 0.0271142 * mag * mag * mag
                ELSE -1.2375 + 0.362355 * mag + -0.035126 * mag * mag + 0.00113084 * mag * mag * mag END) AS expected_err
FROM det
"""


def derive_catalog_columns(spark: SparkSession, root: str) -> DataFrame:
    """Zone, unit vector and flux recomputed from each detection's ra, dec, mag."""
    det = distinct_detections(tables.detections(spark, root), ["ra", "dec", "mag"], by_frame=False)
    v = unit_vector("ra", "dec")
    return det.select(*KEY, zone("dec").alias("zone"), v["x"].alias("x"), v["y"].alias("y"),
                      v["z"].alias("z"), flux_mjy("mag").alias("flux"))


# ---------------------------------------------------------------- sky match

def _sky_inputs(spark, root):
    det = distinct_detections(tables.detections(spark, root), ["ra", "dec"], by_frame=False)
    return det, tables.ref_stars(spark, root)


def match_sphere(spark: SparkSession, root: str,
                 radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Nearest star of any camera strictly within ``radius_deg`` on the sky."""
    det, ref = _sky_inputs(spark, root)
    return matching.match_sphere(det, ref, radius_deg)


def match_any(spark: SparkSession, root: str, radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Some star within the radius: the smallest star id, or null."""
    det, ref = _sky_inputs(spark, root)
    return matching.match_any(det, ref, radius_deg)


def has_counterpart(spark: SparkSession, root: str,
                    radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Whether any star of any camera lies within the radius."""
    det, ref = _sky_inputs(spark, root)
    return matching.has_counterpart(det, ref, radius_deg)


def count_counterparts(spark: SparkSession, root: str,
                       radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Number of stars within the radius of each detection, zero included."""
    det, ref = _sky_inputs(spark, root)
    return matching.count_counterparts(det, ref, radius_deg)


def match_multiplicity(spark: SparkSession, root: str,
                       radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """How many detections have no (0), one (1) or several (2) counterparts."""
    cnt = count_counterparts(spark, root, radius_deg)
    per = cnt.groupBy(F.least(F.col("n_counterparts"), F.lit(2)).cast("int").alias("n_class")) \
             .agg(F.count(F.lit(1)).alias("n_sources"))
    classes = spark.createDataFrame([(0,), (1,), (2,)], "n_class int")
    return classes.join(per, "n_class", "left").select(
        "n_class", F.coalesce("n_sources", F.lit(0)).cast("bigint").alias("n_sources"))


def nearest_sphere(spark: SparkSession, root: str) -> DataFrame:
    """Nearest star anywhere on the sky, no radius limit."""
    shared_dir(spark)
    det, ref = _sky_inputs(spark, root)
    return matching.nearest_sphere(det, ref)


def compare_matches(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX,
                    radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Plane match against sky match of the same detections, counted by outcome."""
    s = survey_of(spark, root, radius=radius, detection_columns=["x_pix", "y_pix", "ra", "dec"])
    plane = matching.match_plane(s.detections, s.ref_stars, radius).select(
        *KEY, F.col("star_id").alias("p_star"))
    sky = matching.match_sphere(s.detections, s.ref_stars, radius_deg).select(
        *KEY, F.col("star_id").alias("k_star"))
    j = plane.join(sky, KEY)
    outcome = (F.when(F.col("p_star").isNotNull() & F.col("k_star").isNotNull(),
                      F.when(F.col("p_star") == F.col("k_star"), "same").otherwise("differ"))
               .when(F.col("p_star").isNotNull(), "plane_only")
               .when(F.col("k_star").isNotNull(), "sky_only").otherwise("neither"))
    per = j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("n"))
    names = spark.createDataFrame([(o,) for o in ("same", "differ", "plane_only", "sky_only", "neither")],
                                  "outcome string")
    return names.join(per, "outcome", "left").select(
        "outcome", F.coalesce("n", F.lit(0)).cast("bigint").alias("n_detections"))


# ---------------------------------------------------------------- whole ingest

INGEST_COLUMNS = ["ccd_num", "imageid", "orig_catid", "timestamp", "star_id", "dist", "mag_norm",
                  "is_variable", "in_area", "is_kept"]


def ingest_result(s: Survey) -> DataFrame:
    """Per distinct detection: match, calibrated magnitude, flags and whether it
    is the observation kept for its star and frame."""
    from skyweave.operators.episodes import with_kept
    return with_kept(with_in_area(s.calibrated, s.ccd_layout))


def ingest_frames(spark: SparkSession, root: str, out: str | None = None, **settings_kw) -> DataFrame:
    """Batch ingest of every frame: match, calibrate, flag and store.

    Writes under ``out``: the per-detection ``ingest`` table, ``observations``
    (by night and camera), ``photometry`` (sorted by block and time),
    ``archive`` (every detection), ``transient_candidates``, ``frame_summary``,
    ``block_counts``, ``episodes``, ``episode_points`` and the ``sky_index``.  A
    folder that earlier ingests filled only takes frames that it lacks, so nights can
    be added one by one.  Returns the stored ingest table; :mod:`skyweave.plans.stored`
    answers the episode and curve queries from these tables without recomputing anything.
    """
    from skyweave.sinks.ingest_store import store_ingest
    s = survey_of(spark, root, detection_columns=tables.CATALOG_COLUMNS, **settings_kw)
    return store_ingest(s, out)


# ---------------------------------------------------------------- reference SQL, sky match

def sky_pairs_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    """CTE ``sky``: all detection/star pairs closer than the radius, by brute force."""
    return f"""
, sp AS (
  SELECT d.ccd_num, d.imageid, d.orig_catid, s.star_id, s.ccd_num AS s_ccd, s.orig_catid AS s_catid,
         degrees(2 * asin(sqrt(least(pow(sin((radians(s.dec) - radians(d.dec)) / 2), 2)
             + cos(radians(d.dec)) * cos(radians(s.dec)) * pow(sin((radians(s.ra) - radians(d.ra)) / 2), 2), 1)))) AS sep
  FROM det d, ref_stars s WHERE d.ra IS NOT NULL AND d.dec IS NOT NULL
),
sky AS (SELECT * FROM sp WHERE sep < {float(radius_deg)!r}),
sky_best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY ccd_num, imageid, orig_catid ORDER BY sep, s_ccd, s_catid) AS rk
                 FROM sky) WHERE rk = 1
)
"""


def match_sphere_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
SELECT d.ccd_num, d.imageid, d.orig_catid, b.star_id, b.sep AS sep_deg
FROM det d LEFT JOIN sky_best b USING (ccd_num, imageid, orig_catid)
"""


def match_any_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
SELECT d.ccd_num, d.imageid, d.orig_catid, min(k.star_id) AS star_id
FROM det d LEFT JOIN sky k USING (ccd_num, imageid, orig_catid) GROUP BY ALL
"""


def has_counterpart_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
SELECT d.ccd_num, d.imageid, d.orig_catid, count(k.star_id) > 0 AS has_match
FROM det d LEFT JOIN sky k USING (ccd_num, imageid, orig_catid) GROUP BY ALL
"""


def count_counterparts_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
SELECT d.ccd_num, d.imageid, d.orig_catid, count(k.star_id) AS n_counterparts
FROM det d LEFT JOIN sky k USING (ccd_num, imageid, orig_catid) GROUP BY ALL
"""


def match_multiplicity_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
, cnt AS (SELECT d.ccd_num, d.imageid, d.orig_catid, count(k.star_id) AS n
          FROM det d LEFT JOIN sky k USING (ccd_num, imageid, orig_catid) GROUP BY ALL)
SELECT c.n_class, count(cnt.n) AS n_sources
FROM (SELECT CAST(unnest([0, 1, 2]) AS INT) AS n_class) c LEFT JOIN cnt ON least(cnt.n, 2) = c.n_class
GROUP BY c.n_class
"""


def compare_matches_sql(radius_deg: float = settings.MATCH_RADIUS_DEG) -> str:
    return sky_pairs_sql(radius_deg) + """
, o AS (SELECT CASE WHEN m.star_id IS NOT NULL AND b.star_id IS NOT NULL
                    THEN CASE WHEN m.star_id = b.star_id THEN 'same' ELSE 'differ' END
                    WHEN m.star_id IS NOT NULL THEN 'plane_only' WHEN b.star_id IS NOT NULL THEN 'sky_only'
                    ELSE 'neither' END AS outcome
        FROM matched m LEFT JOIN sky_best b USING (ccd_num, imageid, orig_catid))
SELECT n.outcome, count(o.outcome) AS n_detections
FROM (SELECT unnest(['same', 'differ', 'plane_only', 'sky_only', 'neither']) AS outcome) n
LEFT JOIN o USING (outcome) GROUP BY n.outcome
"""


NEAREST_SPHERE_SQL = """
, sp AS (
  SELECT d.ccd_num, d.imageid, d.orig_catid, s.star_id, s.ccd_num AS s_ccd, s.orig_catid AS s_catid,
         degrees(2 * asin(sqrt(least(pow(sin((radians(s.dec) - radians(d.dec)) / 2), 2)
             + cos(radians(d.dec)) * cos(radians(s.dec)) * pow(sin((radians(s.ra) - radians(d.ra)) / 2), 2), 1)))) AS sep
  FROM det d, ref_stars s WHERE d.ra IS NOT NULL AND d.dec IS NOT NULL
)
SELECT ccd_num, imageid, orig_catid, star_id, sep AS sep_deg FROM (
  SELECT *, row_number() OVER (PARTITION BY ccd_num, imageid, orig_catid ORDER BY sep, s_ccd, s_catid) AS rk FROM sp)
WHERE rk = 1
"""

DERIVE_CATALOG_COLUMNS_SQL = """
SELECT ccd_num, imageid, orig_catid, CAST(floor(dec * 3600 / 10) AS BIGINT) AS zone,
       cos(radians(dec)) * cos(radians(ra)) AS x, cos(radians(dec)) * sin(radians(ra)) AS y,
       sin(radians(dec)) AS z, pow(10, -0.4 * mag) * 3640000.0 AS flux
FROM det
"""


FLAG_IN_FIELD_SKY_SQL = """
, pr AS (
  SELECT m.ccd_num, m.imageid, m.orig_catid, m.star_id, m.ra, m.dec, c.ccd_num AS l_ccd, c.width, c.height,
         c.pixel_scale, c.ra0, c.dec0,
         sin(radians(m.dec)) * sin(radians(c.dec0))
           + cos(radians(m.dec)) * cos(radians(c.dec0)) * cos(radians(m.ra) - radians(c.ra0)) AS d
  FROM matched m LEFT JOIN ccd_layout c ON c.ccd_num = m.ccd_num),
px AS (
  SELECT *, trunc(width / 2 - 0.5 + degrees(cos(radians(dec)) * sin(radians(ra) - radians(ra0)) / d) * 3600.0 / pixel_scale) AS xi,
            trunc(height / 2 - 0.5 + degrees((sin(radians(dec)) * cos(radians(dec0))
                 - cos(radians(dec)) * sin(radians(dec0)) * cos(radians(ra) - radians(ra0))) / d) * 3600.0 / pixel_scale) AS yi
  FROM pr)
SELECT ccd_num, imageid, orig_catid,
       CAST(CASE WHEN star_id IS NOT NULL THEN 0 WHEN l_ccd IS NULL THEN -1
                 WHEN ra IS NULL OR dec IS NULL OR NOT (d > 1e-6) THEN NULL
                 WHEN xi > 0 AND xi < width AND yi > 0 AND yi < height THEN 1 ELSE -1 END AS INTEGER) AS in_area
FROM px
"""

INGEST_FRAMES_SQL = """
SELECT k.ccd_num, k.imageid, k.orig_catid, k.timestamp, k.star_id, k.dist, k.mag_norm, k.is_variable,
       CAST(CASE WHEN k.star_id IS NOT NULL THEN 0 WHEN c.ccd_num IS NULL THEN -1
            WHEN trunc(k.x_pix - c.x_off) > 0 AND trunc(k.x_pix - c.x_off) < c.width
             AND trunc(k.y_pix - c.y_off) > 0 AND trunc(k.y_pix - c.y_off) < c.height THEN 1 ELSE -1 END AS INTEGER)
         AS in_area,
       k.is_kept
FROM kept k LEFT JOIN ccd_layout c ON c.ccd_num = k.ccd_num
"""
