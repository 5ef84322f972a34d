"""The store that ingests fill, night after night.

An ingest skips frames that the store holds, and writes the per-detection result (all
catalog columns, match, calibration, flags) once as the archive, by night and camera.
Every other table is derived from reading that back, the independent writes running as
concurrent Spark jobs.  The archive is the lineage cut: an executor lost while writing a
later output recomputes from the archive files, not from the raw frames.

Tables of frames only grow.  Episodes can change with later frames: of every star with
new abnormal points all episodes and points are written again, and readers take each
star's latest.  Per-block counters are kept as changes, which readers add up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.operators import episodes as ep
from skyweave.session import scratch_path, shared_dir
from skyweave.sinks import writers
from skyweave.sinks.batches import BatchStore, new_batch
from skyweave.sources.tables import CATALOG_COLUMNS

ARCHIVE_EXTRA = ["star_id", "s_catid", "s_x", "s_y", "s_mag", "s_block_index", "dist", "cell", "n_copies",
                 "mag_norm", "is_variable", "in_area", "is_kept"]
POINT_COLUMNS = ["star_id", "ccd_num", "imageid", "orig_catid", "ra", "dec", "mag", "x_pix", "y_pix", "timestamp",
                 "block_index", "s_x", "s_y"]
BLOCK_KEY = ["ccd_num", "block_index", "imageid"]


def _relabelled(store: BatchStore, new: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Labelled points of the stars with new abnormal points, and the changed block counters."""
    new = new.select(*POINT_COLUMNS, F.lit(True).alias("is_variable"))
    if not store.commits:
        labeled = ep.label_points(new).persist()
        return labeled, ep.block_event_counts(labeled)
    stars = new.select("star_id").distinct()
    old = store.latest("episode_points").join(stars, "star_id", "left_semi").persist()
    labeled = ep.label_points(new.unionByName(old.select(*POINT_COLUMNS, F.lit(True).alias("is_variable")))).persist()
    was = ep.block_event_counts(old).withColumns({c: -F.col(c) for c in ("n_active", "n_new")})
    return labeled, sum_block_counts(ep.block_event_counts(labeled).unionByName(was)).where("n_active != 0 or n_new != 0")


def sum_block_counts(changes: DataFrame) -> DataFrame:
    """Per (camera, block, frame) the sum of its counters' changes."""
    return changes.groupBy(*BLOCK_KEY).agg(F.first("timestamp").alias("timestamp"), F.sum("n_active").alias("n_active"),
                                           F.sum("n_new").alias("n_new"))


def _event_tables(labeled: DataFrame, counts: DataFrame) -> list[tuple]:
    points = labeled.select("episode_id", (F.col("state") == "new").alias("is_new"), "state", "_ab", *POINT_COLUMNS)
    return [(points, "episode_points", ["ccd_num"], ["episode_id", "imageid"]),
            (counts, "block_counts", ["ccd_num"], ["block_index", "timestamp"]),
            (ep.episodes(labeled), "episodes", ["ccd_num"], ["t_end"])]


def add_events(spark: SparkSession, path: str, points: DataFrame, kind: str, most_batches: int = 200) -> None:
    """Bring episodes, their points and block counters up to date with new abnormal points.

    For jobs that add few points at a time: the tables are written anew as one batch
    when ``most_batches`` have piled up.  ``kind`` names the step; repeated, it changes nothing.
    """
    store = BatchStore(spark, path)
    if any(c.kind == kind for c in store.commits) or (store.commits and points.isEmpty()):
        return
    labeled, counts = _relabelled(store, points)
    batch = new_batch()
    store.write(batch, _event_tables(labeled, counts))
    store.commit(batch, kind)
    labeled.unpersist()
    if len(store.commits) > most_batches:
        batch, names = new_batch(), [("episode_points", ["episode_id", "imageid"]), ("block_counts", ["block_index", "timestamp"]), ("episodes", ["t_end"])]
        store.write(batch, [(read_ingest(spark, path, t), t, ["ccd_num"], order) for t, order in names])
        store.commit(batch, kind, is_whole=True)


def store_ingest(s, out: str | None = None, kind: str = "", rejects: DataFrame | None = None) -> DataFrame:
    """Ingest the frames of a :class:`skyweave.plans.core.Survey` that the store under ``out`` lacks.

    ``rejects`` (file_name, line_no, raw) are raw lines to set aside with the batch;
    those that the store has aren't added again.  Returns the stored ``ingest`` table.
    Without anything new nothing changes; a store without any frame can be read too.
    """
    from skyweave.plans.ingest import INGEST_COLUMNS, ingest_result
    spark = s.spark
    shared_dir(spark)
    path = out or scratch_path(spark, "ingest")
    store, batch = BatchStore(spark, path), new_batch()
    s = s.with_detections(store.unseen(s.raw_detections, "frame_summary"))

    enriched = writers.with_night(ingest_result(s).select(*CATALOG_COLUMNS, *ARCHIVE_EXTRA))
    first = [(enriched, "archive", ["night", "ccd_num"], ["imageid", "orig_catid"])]
    if rejects is not None:
        if any("rejects" in c.schemas for c in store.commits):
            rejects = rejects.join(store.read("rejects").select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
        first.append((rejects, "rejects", [], ["file_name", "line_no"]))
    store.write(batch, first)
    stored = store.written(batch, "archive")
    if store.commits and all(store.written(batch, table).isEmpty() for _, table, _, _ in first):
        return store.read("ingest").select(*INGEST_COLUMNS)

    obs = stored.where(F.col("is_kept")).withColumnRenamed("s_block_index", "block_index")
    summary = stored.groupBy("ccd_num", "imageid").agg(
        F.first("timestamp").alias("timestamp"),
        F.sum("n_copies").cast("bigint").alias("n_rows"),
        F.count(F.lit(1)).alias("n_detections"),
        F.count("star_id").alias("n_matched"),
        F.count(F.when(F.col("star_id").isNull(), 1)).alias("n_unmatched"),
        F.count(F.when(F.col("is_variable"), 1)).alias("n_variable"))
    labeled, counts = _relabelled(store, obs.where("is_variable"))
    store.write(batch, [
        (stored.select("night", *INGEST_COLUMNS), "ingest", ["night", "ccd_num"], ["imageid", "orig_catid"]),
        (obs.select("night", "star_id", "ccd_num", "imageid", "orig_catid", "timestamp", "mag", "mag_norm", "dist",
                    "block_index", "is_variable"), "observations", ["night", "ccd_num"], ["timestamp", "star_id"]),
        (obs.select("night", "ccd_num", "block_index", "star_id", "imageid", "mag", "timestamp"),
         "photometry", ["night", "ccd_num"], ["block_index", "timestamp"]),
        (stored.where("star_id is null").select("night", "ccd_num", "imageid", "orig_catid", "timestamp", "x_pix", "y_pix", "mag"),
         "transient_candidates", ["night", "ccd_num"], ["imageid", "orig_catid"]),
        (summary, "frame_summary", [], ["ccd_num", "imageid"]),
        *_event_tables(labeled, counts),
    ])
    writers.write_all([
        (s.sky_index.bounds, f"{path}/sky_index/ccds", [], ["ccd_num"]),
        (s.sky_index.blocks, f"{path}/sky_index/blocks", [], ["ccd_num", "block_index"]),
        (s.sky_index.template, f"{path}/sky_index/template", ["ccd_num"], ["block_index", "orig_catid"]),
    ], once=True)
    store.commit(batch, kind)
    labeled.unpersist()
    return store.read("ingest").select(*INGEST_COLUMNS)


def read_ingest(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A table of the store as of its last ingest."""
    store = BatchStore(spark, path)
    if table in ("episodes", "episode_points"):
        return store.latest(table)
    rows = store.read(table).drop("batch")
    if table == "block_counts" and len(store.commits) > 1:
        return sum_block_counts(rows).where("n_active > 0")
    return rows
