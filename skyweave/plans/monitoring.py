"""Ingest monitoring: delivery, losses, node reports, rounds and running totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.ids import survey_seconds
from skyweave.operators.cumulative import running_sums
from skyweave.operators.dedup import distinct_detections
from skyweave.plans.core import survey_of
from skyweave.plans.ingest import frame_summary_df
from skyweave.sources import tables


def frame_delivery_report(spark: SparkSession, root: str, late_after_s: float = 60.0) -> DataFrame:
    """Per frame: delay from frame time to first landing, deliveries, rows, lateness."""
    det = tables.detections(spark, root)
    per = det.groupBy("ccd_num", "imageid").agg(
        F.min("timestamp").alias("timestamp"),
        F.min("received_at").alias("first_at"),
        F.countDistinct("received_at").alias("n_deliveries"),
        F.count(F.lit(1)).alias("n_rows"))
    delay = survey_seconds("first_at") - F.col("timestamp")
    return per.select("ccd_num", "imageid", delay.alias("delay_s"), "n_deliveries", "n_rows",
                      (delay > F.lit(float(late_after_s))).alias("is_late"))


FRAME_DELIVERY_REPORT_SQL = f"""
SELECT ccd_num, imageid,
       (epoch_us(min(received_at)) - CAST({settings.SURVEY_EPOCH_UNIX} AS BIGINT) * 1000000) / 1e6 - min(timestamp) AS delay_s,
       count(DISTINCT received_at) AS n_deliveries, count(*) AS n_rows,
       (epoch_us(min(received_at)) - CAST({settings.SURVEY_EPOCH_UNIX} AS BIGINT) * 1000000) / 1e6 - min(timestamp) > 60.0 AS is_late
FROM detections GROUP BY ccd_num, imageid
"""


def _latest_reports(reports: DataFrame) -> DataFrame:
    """One report per frame: the latest, ties to the highest report id."""
    cols = [c for c in reports.columns if c not in ("ccd_num", "imageid")]
    best = F.max_by(F.struct(*cols), F.struct("reported_at", "report_id"))
    return reports.groupBy("ccd_num", "imageid").agg(best.alias("_r")).select(
        "ccd_num", "imageid", *[F.col(f"_r.{c}").alias(c) for c in cols])


def lost_frames(spark: SparkSession, root: str, chunk_frames: int = 100_000) -> DataFrame:
    """Frame numbers missing between each camera's first and last frame."""
    frames = tables.detections(spark, root).select("ccd_num", "imageid").distinct()
    span = frames.groupBy("ccd_num").agg(F.min("imageid").alias("lo"), F.max("imageid").alias("hi"))
    # frame numbers are generated in chunks spread over tasks, not all in the camera's task
    chunk = int(chunk_frames)
    starts = span.select("ccd_num", "hi", F.explode(F.sequence("lo", "hi", F.lit(chunk))).alias("_s"))
    expected = starts.repartition("ccd_num", "_s").select(
        "ccd_num", F.explode(F.sequence("_s", F.least(F.col("_s") + chunk - 1, F.col("hi")))).alias("imageid"))
    missing = expected.join(frames, ["ccd_num", "imageid"], "left_anti")
    rep = tables.frame_reports(spark, root).select("ccd_num", "imageid").distinct() \
        .withColumn("reported", F.lit(True))
    return missing.join(rep, ["ccd_num", "imageid"], "left").select(
        "ccd_num", "imageid", F.coalesce("reported", F.lit(False)).alias("reported"))


LOST_FRAMES_SQL = """
WITH f AS (SELECT DISTINCT ccd_num, imageid FROM detections),
span AS (SELECT ccd_num, min(imageid) AS lo, max(imageid) AS hi FROM f GROUP BY ccd_num),
exp AS (SELECT ccd_num, CAST(unnest(range(lo, hi + 1)) AS INT) AS imageid FROM span)
SELECT e.ccd_num, e.imageid,
       EXISTS (SELECT 1 FROM frame_reports r WHERE r.ccd_num = e.ccd_num AND r.imageid = e.imageid) AS reported
FROM exp e WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.ccd_num = e.ccd_num AND f.imageid = e.imageid)
"""


def reconcile_reported_rows(spark: SparkSession, root: str) -> DataFrame:
    """Reported rows per frame (latest report) against distinct rows stored."""
    rep = _latest_reports(tables.frame_reports(spark, root)).select(
        "ccd_num", "imageid", F.col("n_rows").alias("reported_rows"))
    det = distinct_detections(tables.detections(spark, root), [], by_frame=False)
    stored = det.groupBy("ccd_num", "imageid").agg(F.count(F.lit(1)).alias("stored_rows"))
    j = rep.join(stored, ["ccd_num", "imageid"], "full")
    status = (F.when(F.col("stored_rows").isNull(), "lost")
              .when(F.col("reported_rows").isNull(), "unreported")
              .when(F.col("reported_rows") == F.col("stored_rows"), "ok").otherwise("differs"))
    return j.select("ccd_num", "imageid", F.col("reported_rows").cast("bigint").alias("reported_rows"),
                    F.coalesce("stored_rows", F.lit(0)).cast("bigint").alias("stored_rows"),
                    status.alias("status"))


RECONCILE_REPORTED_ROWS_SQL = """
WITH rep AS (SELECT ccd_num, imageid, arg_max(n_rows, (reported_at, report_id)) AS reported_rows
             FROM frame_reports GROUP BY ALL),
st AS (SELECT ccd_num, imageid, count(DISTINCT orig_catid) AS stored_rows FROM detections GROUP BY ALL)
SELECT coalesce(r.ccd_num, s.ccd_num) AS ccd_num, coalesce(r.imageid, s.imageid) AS imageid,
       r.reported_rows, coalesce(s.stored_rows, 0) AS stored_rows,
       CASE WHEN s.stored_rows IS NULL THEN 'lost' WHEN r.reported_rows IS NULL THEN 'unreported'
            WHEN r.reported_rows = s.stored_rows THEN 'ok' ELSE 'differs' END AS status
FROM rep r FULL JOIN st s ON r.ccd_num = s.ccd_num AND r.imageid = s.imageid
"""


def node_ingest_rates(spark: SparkSession, root: str) -> DataFrame:
    """Per ingest node and night: frames, rows, volume and processing rate.

    A night is the date of ``reported_at + 8 h - 12 h``.
    """
    rep = _latest_reports(tables.frame_reports(spark, root))
    day = F.floor((F.unix_micros("reported_at") - F.lit(4 * 3600 * 1_000_000)) / F.lit(86_400_000_000))
    night = F.date_format(F.date_add(F.lit("1970-01-01").cast("date"), day.cast("int")), "yyyyMMdd")
    timed = F.col("elapsed_s").isNotNull()
    g = rep.groupBy("host", night.alias("night")).agg(
        F.count(F.lit(1)).alias("n_frames"),
        F.sum("n_rows").cast("bigint").alias("n_rows"),
        F.sum("size_mib").alias("size_mib"),
        F.avg("elapsed_s").alias("mean_elapsed_s"),
        F.sum(F.when(timed, F.col("n_rows"))).alias("_rows_t"),
        F.sum("elapsed_s").alias("_secs"))
    rate = F.when(F.col("_secs") > 0, F.col("_rows_t") / F.col("_secs"))
    return g.select("host", "night", "n_frames", "n_rows", "size_mib", "mean_elapsed_s",
                    rate.alias("rows_per_s"))


NODE_INGEST_RATES_SQL = """
WITH rep AS (SELECT ccd_num, imageid, arg_max(host, (reported_at, report_id)) AS host,
                    arg_max(n_rows, (reported_at, report_id)) AS n_rows, arg_max(size_mib, (reported_at, report_id)) AS size_mib,
                    arg_max(elapsed_s, (reported_at, report_id)) AS elapsed_s, max(reported_at) AS reported_at
             FROM frame_reports GROUP BY ALL)
SELECT host, strftime(CAST(timezone('UTC', reported_at) - INTERVAL 4 HOUR AS DATE), '%Y%m%d') AS night,
       count(*) AS n_frames, CAST(sum(n_rows) AS BIGINT) AS n_rows, sum(size_mib) AS size_mib,
       avg(elapsed_s) AS mean_elapsed_s,
       CASE WHEN sum(elapsed_s) > 0 THEN sum(n_rows) FILTER (WHERE elapsed_s IS NOT NULL) / sum(elapsed_s) END AS rows_per_s
FROM rep GROUP BY ALL
"""


def round_completeness(spark: SparkSession, root: str, cadence_s: int = settings.CADENCE_S) -> DataFrame:
    """Per exposure round: cameras that delivered a frame and those missing.

    Camera lists are bounded by the number of cameras: the layout's camera
    numbers become a literal array compared with each round's set.
    """
    layout = tables.ccd_layout(spark, root).select("ccd_num")
    frames = tables.detections(spark, root).select("ccd_num", "timestamp") \
        .join(F.broadcast(layout), "ccd_num", "left_semi")
    rounds = frames.groupBy(F.floor(F.col("timestamp") / F.lit(cadence_s)).alias("round")) \
        .agg(F.collect_set("ccd_num").alias("present"))
    cams = sorted(r[0] for r in layout.collect())
    all_ccds = F.array(*[F.lit(int(c)) for c in cams]).cast("array<int>")
    missing = F.array_sort(F.array_except(all_ccds, F.col("present")))
    return rounds.select((F.col("round") * cadence_s).cast("bigint").alias("round_ts"),
                    F.size("present").cast("bigint").alias("n_reported"),
                    F.size(missing).cast("bigint").alias("n_missing"),
                    missing.alias("missing_ccds"))


ROUND_COMPLETENESS_SQL = """
WITH f AS (SELECT DISTINCT CAST(floor(timestamp / 15) AS BIGINT) AS rnd, ccd_num FROM detections
           WHERE ccd_num IN (SELECT ccd_num FROM ccd_layout)),
r AS (SELECT rnd, count(*) AS n_reported FROM f GROUP BY rnd),
m AS (SELECT r.rnd, c.ccd_num FROM r CROSS JOIN ccd_layout c
      WHERE NOT EXISTS (SELECT 1 FROM f WHERE f.rnd = r.rnd AND f.ccd_num = c.ccd_num))
SELECT r.rnd * 15 AS round_ts, r.n_reported, count(m.ccd_num) AS n_missing,
       coalesce(list_sort(list(CAST(m.ccd_num AS INT)) FILTER (WHERE m.ccd_num IS NOT NULL)), []) AS missing_ccds
FROM r LEFT JOIN m USING (rnd) GROUP BY r.rnd, r.n_reported
"""


def running_totals(spark: SparkSession, root: str, every: int = 5,
                   cadence_s: int = settings.CADENCE_S, **settings_kw) -> DataFrame:
    """Cumulative ingest totals by exposure round, one row every ``every`` rounds.

    Per-round sums (one row per round) are accumulated in buckets of 1000
    rounds, so no task has to see every round.
    """
    fs = frame_summary_df(survey_of(spark, root, **settings_kw))
    per = fs.groupBy(F.floor(F.col("timestamp") / F.lit(cadence_s)).alias("round")).agg(
        F.sum("n_rows").alias("r_rows"), F.sum("n_detections").alias("r_det"),
        F.sum("n_matched").alias("r_m"), F.sum("n_unmatched").alias("r_u"))
    cum = running_sums(per, ["round"], F.floor(F.col("round") / 1000), ["r_rows", "r_det", "r_m", "r_u"],
                       number="round_no")
    out = cum.select(
        F.col("round_no").cast("bigint").alias("round_no"),
        (F.col("round") * cadence_s).cast("bigint").alias("round_ts"),
        F.col("cum_r_rows").cast("bigint").alias("cum_rows"),
        F.col("cum_r_det").cast("bigint").alias("cum_detections"),
        F.col("cum_r_m").cast("bigint").alias("cum_matched"),
        F.col("cum_r_u").cast("bigint").alias("cum_unmatched"))
    return out.where(F.col("round_no") % every == 0)


RUNNING_TOTALS_SQL = """
, fs AS (SELECT c.ccd_num, c.imageid, any_value(c.timestamp) AS timestamp, any_value(r.n_rows) AS n_rows,
                count(*) AS n_detections, count(c.star_id) AS n_matched,
                count(*) FILTER (WHERE c.star_id IS NULL) AS n_unmatched
         FROM calibrated c JOIN (SELECT ccd_num, imageid, count(*) AS n_rows FROM detections GROUP BY ALL) r
              USING (ccd_num, imageid) GROUP BY c.ccd_num, c.imageid),
per AS (SELECT CAST(floor(timestamp / 15) AS BIGINT) AS rnd, sum(n_rows) AS r_rows, sum(n_detections) AS r_det,
               sum(n_matched) AS r_m, sum(n_unmatched) AS r_u FROM fs GROUP BY ALL),
cum AS (SELECT row_number() OVER w AS round_no, rnd * 15 AS round_ts,
               CAST(sum(r_rows) OVER w AS BIGINT) AS cum_rows, CAST(sum(r_det) OVER w AS BIGINT) AS cum_detections,
               CAST(sum(r_m) OVER w AS BIGINT) AS cum_matched, CAST(sum(r_u) OVER w AS BIGINT) AS cum_unmatched
        FROM per WINDOW w AS (ORDER BY rnd ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
SELECT * FROM cum WHERE round_no % 5 = 0
"""
