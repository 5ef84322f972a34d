"""Jobs that read raw inputs or write stored tables, returning what was stored.

Each writing job writes into a new folder (``out`` or a fresh folder under
the shared checkpoint folder) and returns the stored rows read back, so the
result shows what a reader of the files gets.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from skyweave import settings
from skyweave.functions.geometry import sky_to_local_pixel
from skyweave.functions.ids import night_label, star_id
from skyweave.operators import episodes as ep
from skyweave.operators.cumulative import running_sums
from skyweave.operators.dedup import distinct_detections
from skyweave.plans.core import Survey, survey_of
from skyweave.plans.ingest import frame_summary_df
from skyweave.plans.search import context_curves, found_episodes
from skyweave.session import scratch_path
from skyweave.sinks import writers
from skyweave.sinks.batches import BatchStore, append_frames
from skyweave.sources import tables, text
from skyweave.sources.tables import CATALOG_COLUMNS, DETECTION_KEY


def _out(spark, out, name):
    return out or scratch_path(spark, name)


# ---------------------------------------------------------------- raw text

def convert_catalogs(spark: SparkSession, lines: DataFrame, out: str) -> tuple[str, str]:
    """Parse catalog lines and store good rows and rejects as Parquet."""
    good, rejects = text.parse_catalog_lines(lines)
    writers.write_parquet(good, f"{out}/rows", sort_by=["file_name", "line_no"])
    writers.write_parquet(rejects, f"{out}/rejects", sort_by=["file_name", "line_no"])
    return f"{out}/rows", f"{out}/rejects"


def convert_text_catalogs(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raw frame catalog text to typed rows, bad lines set aside; returns the stored rows."""
    path = _out(spark, out, "catalogs")
    rows, _ = convert_catalogs(spark, tables.catalog_lines(spark, root), path)
    return writers.read_stored(spark, rows).select("file_name", "line_no", *CATALOG_COLUMNS)


def parse_survey_lines(spark: SparkSession, root: str) -> DataFrame:
    """The external survey catalog's fixed-width lines as positions and magnitudes."""
    return text.parse_survey_lines(tables.survey_stars(spark, root))


def parse_xy_lines(spark: SparkSession, root: str) -> DataFrame:
    """Leading x, y, magnitude of each catalog line, with the raw text."""
    return text.parse_xy_lines(tables.catalog_lines(spark, root))


def frame_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One row per raw catalog file: name fields, content lines, size, arrival."""
    return text.frame_manifest(tables.catalog_lines(spark, root))


# ---------------------------------------------------------------- templates

def survey_catalog(spark: SparkSession, root: str, with_mag: bool = False) -> DataFrame:
    """Parsed survey stars, one row per survey id (lowest rec_no) with a position, and a magnitude if asked for."""
    p = text.parse_survey_lines(tables.survey_stars(spark, root))
    p = p.where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    if with_mag:
        p = p.where(F.col("mag").isNotNull())
    best = F.min_by(F.struct("rec_no", "ra", "dec", "mag"), "rec_no")
    return p.groupBy("survey_id").agg(best.alias("_s")).select(
        "survey_id", F.col("_s.rec_no").alias("rec_no"), F.col("_s.ra").alias("ra"),
        F.col("_s.dec").alias("dec"), F.col("_s.mag").alias("mag"))


def field_boxes(layout: DataFrame, area_sq_deg: float = 225.0) -> DataFrame:
    """Per camera, the half height and half RA width of its sky box of given area."""
    s = math.sqrt(area_sq_deg)
    h = math.floor(s)
    sa = area_sq_deg / (180.0 / math.pi) ** 2
    band = (F.sin(F.radians(F.col("dec0") + s / 2)) - F.sin(F.radians(F.col("dec0") - s / 2)))
    w = F.degrees(F.lit(sa) / band)
    return layout.select("ccd_num", "ra0", "dec0", "x_off", "y_off", "width", "height", "pixel_scale",
                         F.lit(h / 2.0).alias("half_h"), (w / 2).alias("half_w"))


def select_field_df(survey: DataFrame, layout: DataFrame, area_sq_deg: float = 225.0) -> DataFrame:
    """Survey stars inside each camera's box.

    Each camera box is copied to the whole-degree declination bands it
    spans (one small row per camera and band, broadcast); survey stars join
    on their own band, then the exact box test applies, so no star meets a
    camera whose band it is not in.
    """
    boxes = field_boxes(layout, area_sq_deg)
    bands = boxes.withColumn("_band", F.explode(F.sequence(
        F.floor(F.col("dec0") - F.col("half_h")).cast("int"), F.ceil(F.col("dec0") + F.col("half_h")).cast("int"))))
    s = survey.withColumn("_band", F.floor(F.col("dec")).cast("int"))
    dra = F.abs(F.pmod(F.col("ra") - F.col("ra0") + 540.0, F.lit(360.0)) - 180.0)
    cond = (F.abs(F.col("dec") - F.col("dec0")) <= F.col("half_h")) & (dra <= F.col("half_w"))
    return s.join(F.broadcast(bands), "_band").where(cond).drop("_band")


def select_field(spark: SparkSession, root: str, area_sq_deg: float = 225.0) -> DataFrame:
    """Survey stars inside each camera's sky box of the given solid angle."""
    sel = select_field_df(survey_catalog(spark, root), tables.ccd_layout(spark, root), area_sq_deg)
    return sel.select("ccd_num", "survey_id")


def build_template_from_survey(spark: SparkSession, root: str, area_sq_deg: float = 225.0,
                               out: str | None = None) -> DataFrame:
    """Every camera's template from the survey: select, project, clip, number.

    Stars are numbered per camera from 1 by survey id, in buckets of survey
    ids, so a dense field is not numbered by a single task.
    """
    sur = survey_catalog(spark, root, with_mag=True)
    sel = select_field_df(sur, tables.ccd_layout(spark, root), area_sq_deg)
    p = sky_to_local_pixel("ra", "dec", "ra0", "dec0", "pixel_scale", "width", "height")
    sel = sel.withColumn("_x", p["x_local"]).withColumn("_y", p["y_local"])
    sel = sel.where((F.col("_x") > 0) & (F.col("_x") < F.col("width"))
                    & (F.col("_y") > 0) & (F.col("_y") < F.col("height")))
    t = running_sums(sel, ["survey_id"], F.floor(F.col("survey_id") / 100_000), [], number="orig_catid",
                     partition_by=["ccd_num"]).withColumn("orig_catid", F.col("orig_catid").cast("int"))
    t = t.select(star_id("ccd_num", "orig_catid").alias("star_id"), "ccd_num", "orig_catid",
                 "survey_id", "ra", "dec", "mag", (F.col("_x") + F.col("x_off")).alias("x_pix"),
                 (F.col("_y") + F.col("y_off")).alias("y_pix"))
    path = _out(spark, out, "template")
    writers.write_parquet(t, path, ["ccd_num"], ["orig_catid"])
    return writers.read_stored(spark, path).select("star_id", "ccd_num", "orig_catid", "survey_id", "ra", "dec",
                                           "mag", "x_pix", "y_pix")


def promote_first_frame_template(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Each camera's earliest frame becomes its template; returns the stored template."""
    det = distinct_detections(tables.detections(spark, root),
                              ["ra", "dec", "mag", "x_pix", "y_pix"], by_frame=False)
    first = det.groupBy("ccd_num").agg(F.min("imageid").alias("imageid"))
    t = det.join(F.broadcast(first), ["ccd_num", "imageid"], "left_semi")
    t = t.select(star_id("ccd_num", "orig_catid").alias("star_id"), "ccd_num", "orig_catid",
                 "ra", "dec", "mag", "x_pix", "y_pix")
    path = _out(spark, out, "first-frame-template")
    writers.write_parquet(t, path, ["ccd_num"], ["orig_catid"])
    return writers.read_stored(spark, path).select("star_id", "ccd_num", "orig_catid", "ra", "dec", "mag",
                                           "x_pix", "y_pix")


# ---------------------------------------------------------------- stores

def archive_frames(spark: SparkSession, root: str, radius: float = settings.MATCH_RADIUS_PX,
                   out: str | None = None) -> DataFrame:
    """Archive every distinct detection, matched or not, with its star id, by night and camera.

    Frames that the folder already holds change nothing, so later nights can be added to it.
    """
    from skyweave.operators.matching import match_plane
    path = _out(spark, out, "archive")
    unseen = BatchStore(spark, path).unseen(tables.detections(spark, root))
    s = Survey(spark, root, radius=radius, detection_columns=CATALOG_COLUMNS, raw_detections=unseen)
    rows = writers.with_night(match_plane(s.detections, s.ref_stars, radius).select(*CATALOG_COLUMNS, "star_id"))
    stored = append_frames(spark, path, rows, ["night", "ccd_num"], ["imageid", "orig_catid"])
    return stored.select("ccd_num", "imageid", "orig_catid", "night", "star_id", "timestamp", "mag")


def compact_frames(spark: SparkSession, root: str, ratio: int = 200, out: str | None = None) -> DataFrame:
    """Merge runs of ``ratio`` consecutive frames of a camera into one file group;
    returns per-group row counts and frame ranges read back from the files."""
    path = _out(spark, out, "compacted")
    writers.compact_frames(tables.detections(spark, root), path, ratio)
    stored = writers.read_stored(spark, path)
    return stored.groupBy("ccd_num", "file_group").agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("imageid").alias("first_imageid"),
        F.max("imageid").alias("last_imageid"))


def load_with_row_ids(spark: SparkSession, root: str, mode: str = "recreate",
                      target: str | None = None) -> DataFrame:
    """Bulk-load distinct detections with sequential row ids; returns the target's rows."""
    det = distinct_detections(tables.detections(spark, root), CATALOG_COLUMNS[2:-2] + ["timestamp"],
                              by_frame=False).drop("received_at", "n_copies")
    path = target or scratch_path(spark, "loaded")
    writers.append_with_ids(spark, det, path, mode)
    return writers.read_loaded(spark, path).select("row_id", "ccd_num", "imageid", "orig_catid")


def _store_observations(spark: SparkSession, root: str, path: str, rows, partition_by, sort_by) -> DataFrame:
    """Store ``rows`` of the observations of frames that the folder doesn't hold yet; returns all stored rows."""
    unseen = BatchStore(spark, path).unseen(tables.detections(spark, root))
    obs = rows(Survey(spark, root, raw_detections=unseen).observations)
    clustered = obs.repartitionByRange(*partition_by, *sort_by)
    return append_frames(spark, path, clustered, partition_by, sort_by)


OBSERVATION_COLUMNS = ["star_id", "imageid", "ccd_num", "timestamp", "mag"]


def write_observations_by_star(spark: SparkSession, root: str, buckets: int = 16,
                               out: str | None = None) -> DataFrame:
    """Observations stored by camera and star bucket, each star's rows in time order; returns the stored rows.

    Frames that the folder already holds change nothing, so later nights can be added to it.
    """
    stored = _store_observations(spark, root, _out(spark, out, "by-star"),
                                 lambda obs: writers.with_bucket(obs.select(*OBSERVATION_COLUMNS), buckets),
                                 ["ccd_num", "bucket"], ["star_id", "timestamp"])
    return stored.select("star_id", "imageid", "ccd_num", "bucket", "timestamp", "mag")


def write_observations_by_ccd(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Observations stored by night and camera in time order; returns the stored rows.

    Frames that the folder already holds change nothing, so later nights can be added to it.
    """
    stored = _store_observations(spark, root, _out(spark, out, "by-ccd"),
                                 lambda obs: writers.with_night(obs.select(*OBSERVATION_COLUMNS)),
                                 ["night", "ccd_num"], ["timestamp", "star_id"])
    return stored.select("star_id", "imageid", "ccd_num", "night", "timestamp", "mag")


def write_photometry_by_block(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Narrow photometry stored by night and camera, sorted by block and time.

    Frames that the folder already holds change nothing, so later nights can be added to it.
    """
    cols = ["ccd_num", "block_index", "star_id", "imageid", "mag", "timestamp"]
    stored = _store_observations(spark, root, _out(spark, out, "photometry"),
                                 lambda obs: writers.with_night(obs.select(*cols)), ["night", "ccd_num"], ["block_index", "timestamp"])
    return stored.select(*cols)


def format_catalog_text(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Distinct detections written back as 24-field text lines; rows with a null
    go to a reject list.  Each frame's file has its own name; ``files`` lists them.
    Returns the formatted lines."""
    det = distinct_detections(tables.detections(spark, root), CATALOG_COLUMNS + ["file_name"],
                              by_frame=False)
    complete = F.lit(True)
    for c in CATALOG_COLUMNS:
        complete = complete & F.col(c).isNotNull()
    lines = writers.catalog_line(det.where(complete))
    path = _out(spark, out, "catalog-text")
    writers.write_parquet(writers.write_catalog_text(lines, f"{path}/text"), f"{path}/files")
    writers.write_parquet(det.where(~complete).select(*DETECTION_KEY, "file_name"), f"{path}/rejects")
    return lines.select(*DETECTION_KEY, "file_name", "line")


def export_light_curves_json(spark: SparkSession, root: str, a=None, b=None, circle=None,
                             exact: bool = False, out: str | None = None) -> DataFrame:
    """Context light curves exported as JSON lines and read back."""
    curves = context_curves(spark, root, a, b, circle, exact).select("star_id", "mag", "timestamp")
    path = _out(spark, out, "curves-json")
    writers.export_json(curves, path)
    schema = StructType([StructField("star_id", StringType()), StructField("mag", DoubleType()),
                         StructField("timestamp", LongType())])
    return spark.read.schema(schema).json(path)


def export_episode_ids_text(spark: SparkSession, root: str, a=None, b=None, circle=None,
                            exact: bool = False, out: str | None = None) -> DataFrame:
    """Found episode ids and per-star episode counts as two text outputs, read back."""
    found = found_episodes(survey_of(spark, root), a, b, circle, exact)
    path = _out(spark, out, "episode-text")
    writers.export_text(found.select("episode_id"), f"{path}/ids")
    per = found.groupBy("star_id").agg(F.count(F.lit(1)).alias("n"))
    writers.export_text(per.select(F.concat_ws(" ", "star_id", F.col("n").cast("string"))), f"{path}/counts")
    ids = spark.read.text(f"{path}/ids").select(F.lit("id").alias("kind"), F.col("value").alias("line"))
    counts = spark.read.text(f"{path}/counts").select(F.lit("count").alias("kind"),
                                                      F.col("value").alias("line"))
    return ids.unionByName(counts)


FRAME_SUMMARY_SCHEMA = StructType([
    StructField("ccd_num", IntegerType()), StructField("imageid", IntegerType()),
    StructField("timestamp", LongType()), StructField("n_rows", LongType()),
    StructField("n_detections", LongType()), StructField("n_matched", LongType()),
    StructField("n_unmatched", LongType()), StructField("n_variable", LongType())])


def export_result_csv(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The frame summary as CSV with a header, read back with its schema."""
    path = _out(spark, out, "summary-csv")
    writers.export_csv(frame_summary_df(survey_of(spark, root)), path)
    return spark.read.schema(FRAME_SUMMARY_SCHEMA).option("header", True).csv(path)


# ---------------------------------------------------------------- episode store

STORE_POINT_COLUMNS = ["star_id", "ccd_num", "imageid", "orig_catid", "timestamp", "mag", "s_x", "s_y",
                       "block_index", "is_variable"]


def write_episode_store(spark: SparkSession, root: str, out: str | None = None,
                        slices: list | None = None) -> DataFrame:
    """Keep an episode store current while detections load slice by slice.

    Slices are night labels or time ranges (first second, second after the last),
    by default every night, loaded in time order.  Per slice the new
    abnormal points are appended (points already stored are skipped, so a
    rerun changes nothing) and episode versions are appended for the stars
    that received points: the star's last stored episode plus the new points
    are re-run through the gaps-and-islands labelling, so an episode open at
    the end of a slice is extended under its original id.  Readers take the
    latest version of each episode.
    """
    path = _out(spark, out, "episode-store")
    raw = tables.detections(spark, root).withColumn("_night", night_label("timestamp"))
    if slices is None:
        slices = [r[0] for r in raw.select("_night").distinct().orderBy("_night").collect()]
    newest = _read_or_empty(spark, f"{path}/episode_versions", EPISODE_VERSION_SCHEMA).agg(F.max("version")).first()[0]
    for version, part in enumerate(slices, start=(newest or 0) + 1):
        chosen = F.col("_night") == part if isinstance(part, str) else (
            (F.col("timestamp") >= part[0]) & (F.col("timestamp") < part[1]))
        append_episode_slice(spark, Survey(spark, root, raw_detections=raw.where(chosen).drop("_night")), path, version)
    return read_episode_store(spark, path, missing_ok=True)


def _read_or_empty(spark, p: str, schema: StructType) -> DataFrame:
    try:
        return spark.read.schema(schema).parquet(p)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            return spark.createDataFrame([], schema)
        raise


POINT_SCHEMA = StructType([
    StructField("star_id", StringType()), StructField("ccd_num", IntegerType()),
    StructField("imageid", IntegerType()), StructField("orig_catid", IntegerType()),
    StructField("timestamp", LongType()), StructField("mag", DoubleType()),
    StructField("s_x", DoubleType()), StructField("s_y", DoubleType()),
    StructField("block_index", IntegerType()), StructField("is_variable", BooleanType())])

EPISODE_VERSION_SCHEMA = StructType([
    StructField("episode_id", StringType()), StructField("star_id", StringType()),
    StructField("ccd_num", IntegerType()), StructField("block_index", IntegerType()),
    StructField("x_pix", DoubleType()), StructField("y_pix", DoubleType()),
    StructField("t_begin", LongType()), StructField("t_end", LongType()),
    StructField("first_imageid", IntegerType()), StructField("last_imageid", IntegerType()),
    StructField("n_points", LongType()), StructField("version", LongType())])


def append_episode_slice(spark: SparkSession, s: Survey, path: str, version: int) -> None:
    """Add one slice to the episode store; safe to rerun after a failure.

    Episode versions are written before the points: a run stopped between
    the two rewrites the same versions (identical rows) on the rerun, and a
    run that stored its points finds nothing new and writes nothing.
    """
    points_path, versions_path = f"{path}/points", f"{path}/episode_versions"
    stored = _read_or_empty(spark, points_path, POINT_SCHEMA)
    new = s.observations.where(F.col("is_variable")).select(*STORE_POINT_COLUMNS)
    new = new.join(stored.select("star_id", "imageid"), ["star_id", "imageid"], "left_anti")
    new = new.checkpoint(eager=True)
    if new.isEmpty():
        return
    stars = new.select("star_id").distinct()
    latest = read_episode_store(spark, path, missing_ok=True)
    last = (latest.join(stars, "star_id", "left_semi")
            .groupBy("star_id").agg(F.max("first_imageid").alias("_from")))
    pts = stored.join(stars, "star_id", "left_semi").unionByName(new)
    ctx = pts.join(last, "star_id", "left") \
             .where(F.col("_from").isNull() | (F.col("imageid") >= F.col("_from"))).drop("_from")
    eps = ep.episodes(ep.label_points(ctx))
    eps.withColumn("version", F.lit(version).cast("bigint")).write.mode("append").parquet(versions_path)
    new.write.mode("append").parquet(points_path)


def read_episode_store(spark: SparkSession, path: str, missing_ok: bool = False) -> DataFrame:
    """Latest version of every stored episode."""
    v = _read_or_empty(spark, f"{path}/episode_versions", EPISODE_VERSION_SCHEMA) if missing_ok \
        else spark.read.schema(EPISODE_VERSION_SCHEMA).parquet(f"{path}/episode_versions")
    cols = [c for c in ep.EPISODE_COLUMNS if c != "episode_id"]
    best = F.max_by(F.struct(*cols), "version")
    return v.groupBy("episode_id").agg(best.alias("_e")).select(
        "episode_id", *[F.col(f"_e.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- reference SQL

NIGHT_SQL = "strftime(DATE '2017-10-12' + CAST(floor((timestamp - 43200) / 86400) AS INTEGER), '%Y%m%d')"

ARCHIVE_FRAMES_SQL = f"""
SELECT ccd_num, imageid, orig_catid, {NIGHT_SQL} AS night, star_id, timestamp, mag FROM matched
"""

WRITE_OBSERVATIONS_BY_STAR_SQL = """
SELECT star_id, imageid, ccd_num,
       CAST(((CAST(regexp_extract(star_id, '_(-?[0-9]+)$', 1) AS BIGINT) % 16) + 16) % 16 AS INT) AS bucket,
       timestamp, mag
FROM obs
"""

WRITE_OBSERVATIONS_BY_CCD_SQL = f"SELECT star_id, imageid, ccd_num, {NIGHT_SQL} AS night, timestamp, mag FROM obs"

WRITE_PHOTOMETRY_BY_BLOCK_SQL = "SELECT ccd_num, block_index, star_id, imageid, mag, timestamp FROM obs"

COMPACT_FRAMES_SQL = """
SELECT ccd_num, CAST(floor((imageid - 1) / 200) + 1 AS INT) AS file_group, count(*) AS n_rows,
       min(imageid) AS first_imageid, max(imageid) AS last_imageid
FROM detections GROUP BY ALL
"""

LOAD_WITH_ROW_IDS_SQL = """
SELECT row_number() OVER (ORDER BY ccd_num, imageid, orig_catid) AS row_id, ccd_num, imageid, orig_catid FROM det
"""

PROMOTE_FIRST_FRAME_TEMPLATE_SQL = """
SELECT 'ref_' || ccd_num || '_' || orig_catid AS star_id, ccd_num, orig_catid, ra, dec, mag, x_pix, y_pix
FROM det WHERE (ccd_num, imageid) IN (SELECT ccd_num, min(imageid) FROM det GROUP BY ccd_num)
"""

EXPORT_EPISODE_IDS_TEXT_SQL = """
SELECT 'id' AS kind, episode_id AS line FROM episodes
UNION ALL
SELECT 'count' AS kind, star_id || ' ' || CAST(count(*) AS VARCHAR) AS line FROM episodes GROUP BY star_id
"""

EXPORT_LIGHT_CURVES_JSON_SQL = """
SELECT star_id, mag, timestamp FROM obs WHERE star_id IN (SELECT star_id FROM episodes)
"""

# DuckDB statements of the text parsers: cleaned line, tokens, token checks.
_CLEAN = r"regexp_replace(regexp_replace(line, '\r$', ''), '^[ \t]+|[ \t]+$', '', 'g')"
_INT = r"'^[+-]?[0-9]+$'"
_DEC = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"
_NUM = r"'^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$'"
_DISTINCT_LINES = """
lines AS (SELECT file_name, line_no, arg_min(line, received_at) AS line, min(received_at) AS received_at
          FROM catalog_lines GROUP BY file_name, line_no)
"""


def _catalog_columns_sql() -> str:
    cols, checks = [], []
    for i, c in enumerate(CATALOG_COLUMNS, start=1):
        integer = c in ("ccd_num", "imageid", "zone", "orig_catid", "timestamp")
        t = "BIGINT" if c == "timestamp" else ("INTEGER" if integer else "DOUBLE")
        cols.append(f"TRY_CAST(t[{i}] AS {t}) AS {c}")
        checks.append(f"regexp_full_match(t[{i}], {_INT if integer else _DEC})")
    return ", ".join(cols), " AND ".join(checks)


_COLS, _CHECKS = _catalog_columns_sql()

CONVERT_TEXT_CATALOGS_SQL = f"""
WITH {_DISTINCT_LINES},
c AS (SELECT file_name, line_no, {_CLEAN} AS c FROM lines),
t AS (SELECT file_name, line_no, string_split_regex(c, '[ \\t]+') AS t FROM c WHERE c <> '' AND NOT starts_with(c, '#'))
SELECT file_name, line_no, {_COLS} FROM t
WHERE len(t) = 24 AND {_CHECKS}
"""

PARSE_XY_LINES_SQL = f"""
WITH {_DISTINCT_LINES},
t AS (SELECT file_name, line_no, line, string_split_regex({_CLEAN}, '[ \\t]+') AS t FROM lines),
k AS (SELECT * FROM t WHERE len(t) >= 3 AND regexp_full_match(t[1], {_DEC}) AND regexp_full_match(t[2], {_DEC})
      AND regexp_full_match(t[3], {_DEC}))
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_id,
       CAST(t[1] AS DOUBLE) AS x, CAST(t[2] AS DOUBLE) AS y, CAST(t[3] AS DOUBLE) AS mag, line AS raw
FROM k
"""

_FRAME_RE = r"'^RA(-?[0-9]+)_DEC(-?[0-9]+)_sqd([0-9]+)-ccd([0-9]+)-([0-9]+)\.cat$'"

FRAME_MANIFEST_SQL = f"""
WITH {_DISTINCT_LINES}
SELECT file_name,
       TRY_CAST(nullif(regexp_extract(file_name, {_FRAME_RE}, 1), '') AS INTEGER) AS ra0,
       TRY_CAST(nullif(regexp_extract(file_name, {_FRAME_RE}, 2), '') AS INTEGER) AS dec0,
       TRY_CAST(nullif(regexp_extract(file_name, {_FRAME_RE}, 3), '') AS INTEGER) AS area,
       TRY_CAST(nullif(regexp_extract(file_name, {_FRAME_RE}, 4), '') AS INTEGER) AS ccd_num,
       TRY_CAST(nullif(regexp_extract(file_name, {_FRAME_RE}, 5), '') AS INTEGER) AS imageid,
       count(*) FILTER (WHERE {_CLEAN} <> '' AND NOT starts_with({_CLEAN}, '#')) AS n_lines,
       CAST(sum(octet_length(encode(line)) + 1) AS BIGINT) AS size_bytes,
       CAST(timezone('UTC', min(received_at)) AS TIMESTAMP) AS received_at
FROM lines GROUP BY file_name
"""


def _survey_field_sql(name: str, start: int, end: int, t: str) -> str:
    piece = f"trim(substr(trim(line, ' '), {start + 1}, {end - start}), ' ')"
    return f"CASE WHEN regexp_full_match({piece}, {_NUM}) THEN TRY_CAST({piece} AS {t}) END AS {name}"


PARSE_SURVEY_LINES_SQL = "SELECT rec_no, " + ", ".join(
    _survey_field_sql(n, a, b, "BIGINT" if t == "bigint" else "DOUBLE") for n, a, b, t in text.SURVEY_FIELDS
) + " FROM survey_stars"


def select_field_sql(area_sq_deg: float = 225.0) -> str:
    s = math.sqrt(area_sq_deg)
    h = math.floor(s)
    sa = area_sq_deg / (180.0 / math.pi) ** 2
    return f"""
WITH p AS ({PARSE_SURVEY_LINES_SQL}),
sur AS (SELECT survey_id, arg_min(ra, rec_no) AS ra, arg_min(dec, rec_no) AS dec
        FROM p WHERE ra IS NOT NULL AND dec IS NOT NULL GROUP BY survey_id),
box AS (SELECT CAST(ccd_num AS INTEGER) AS ccd_num, ra0, dec0, {h / 2.0!r} AS half_h,
               degrees({sa!r} / (sin(radians(dec0 + {s / 2!r})) - sin(radians(dec0 - {s / 2!r})))) / 2 AS half_w
        FROM ccd_layout)
SELECT b.ccd_num, s.survey_id FROM sur s JOIN box b
  ON abs(s.dec - b.dec0) <= b.half_h AND abs(((s.ra - b.ra0 + 540.0) % 360.0 + 360.0) % 360.0 - 180.0) <= b.half_w
"""


def build_template_from_survey_sql(area_sq_deg: float = 225.0) -> str:
    """Survey stars selected per camera, projected (TAN), clipped strictly to
    the detector and numbered from 1 by survey id."""
    s = math.sqrt(area_sq_deg)
    h = math.floor(s)
    sa = area_sq_deg / (180.0 / math.pi) ** 2
    d = ("sin(radians(s.dec)) * sin(radians(b.dec0)) + cos(radians(s.dec)) * cos(radians(b.dec0))"
         " * cos(radians(s.ra) - radians(b.ra0))")
    dd = f"(CASE WHEN ({d}) > 1e-6 THEN ({d}) WHEN ({d}) >= 0 THEN 1e-6 WHEN ({d}) > -1e-6 THEN -1e-6 ELSE ({d}) END)"
    xi = f"(cos(radians(s.dec)) * sin(radians(s.ra) - radians(b.ra0)) / {dd})"
    eta = (f"((sin(radians(s.dec)) * cos(radians(b.dec0)) - cos(radians(s.dec)) * sin(radians(b.dec0))"
           f" * cos(radians(s.ra) - radians(b.ra0))) / {dd})")
    return f"""
WITH p AS ({PARSE_SURVEY_LINES_SQL}),
sur AS (SELECT survey_id, arg_min(ra, rec_no) AS ra, arg_min(dec, rec_no) AS dec, arg_min(mag, rec_no) AS mag
        FROM p WHERE ra IS NOT NULL AND dec IS NOT NULL GROUP BY survey_id),
box AS (SELECT CAST(ccd_num AS INTEGER) AS ccd_num, ra0, dec0, x_off, y_off, width, height, pixel_scale,
               {h / 2.0!r} AS half_h,
               degrees({sa!r} / (sin(radians(dec0 + {s / 2!r})) - sin(radians(dec0 - {s / 2!r})))) / 2 AS half_w
        FROM ccd_layout),
px AS (SELECT b.ccd_num, s.survey_id, s.ra, s.dec, s.mag, b.x_off, b.y_off, b.width, b.height,
              b.width / 2 - 0.5 + degrees({xi}) * 3600.0 / b.pixel_scale AS x,
              b.height / 2 - 0.5 + degrees({eta}) * 3600.0 / b.pixel_scale AS y
       FROM sur s JOIN box b
         ON abs(s.dec - b.dec0) <= b.half_h
        AND abs(((s.ra - b.ra0 + 540.0) % 360.0 + 360.0) % 360.0 - 180.0) <= b.half_w
       WHERE s.mag IS NOT NULL),
kept AS (SELECT *, CAST(row_number() OVER (PARTITION BY ccd_num ORDER BY survey_id) AS INTEGER) AS orig_catid
         FROM px WHERE x > 0 AND x < width AND y > 0 AND y < height)
SELECT 'ref_' || ccd_num || '_' || orig_catid AS star_id, ccd_num, orig_catid, survey_id, ra, dec, mag,
       x + x_off AS x_pix, y + y_off AS y_pix
FROM kept
"""
