"""Parquet, text, JSON and CSV layouts of the survey's stored tables.

Directory layouts partition by night and camera (never one directory per
block or per star); finer grouping is a sort inside the files, which keeps
file counts bounded while Parquet min/max statistics still prune row groups.
Each writer fills one new folder and never rewrites a folder a stream reads.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
from pyarrow.fs import FileType
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException

from skyweave.functions.ids import catid_of_star, night_label
from skyweave.operators.cumulative import running_sums
from skyweave.operators.index import SkyIndex
from skyweave.sources.tables import CATALOG_COLUMNS, FRAME_KEY
from skyweave.storage import open_store


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = (),
                  sort_by: Sequence[str] = (), mode: str = "errorifexists", shuffle: bool = True) -> None:
    """Write a table, rows sorted by ``partition_by`` then ``sort_by`` inside files.

    With ``shuffle`` the rows are first range partitioned on those columns,
    so a directory's rows sit in few contiguous tasks (few, large files) and
    a busy camera-night is split across tasks instead of landing in one.
    Without it the existing partitioning is kept; use that when the input is
    already clustered by the directory columns (frames range partitioned by
    camera, or a table read back from such a layout).
    """
    keys = [*partition_by, *sort_by]
    out = df
    if keys:
        out = out.repartitionByRange(*keys).sortWithinPartitions(*keys) if shuffle \
            else out.sortWithinPartitions(*keys)
    w = out.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def _file_system(spark: SparkSession, path: str) -> tuple:
    """Spark's file system of a path, and the path as it takes it."""
    at = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), at


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether :func:`write_once` has published ``path``."""
    fs, at = _file_system(spark, path)
    return fs.exists(at)


def write_once(df: DataFrame, path: str, partition_by: Sequence[str] = (), sort_by: Sequence[str] = ()) -> None:
    """Write ``path`` unless an earlier attempt already published it.

    Used where a step may run again for the same output (a replayed
    micro-batch).  Each attempt writes a folder of its own, whose name readers
    skip, and renames it to ``path`` when complete.  So ``path`` always holds a
    whole output; what a killed attempt left behind is never read, and the next
    attempt doesn't meet it.
    """
    fs, final = _file_system(df.sparkSession, path)
    if fs.exists(final):
        return
    parent = path.rstrip("/").rpartition("/")[0]
    attempt = f"{parent}/_attempt-{uuid.uuid4().hex}"
    write_parquet(df, attempt, partition_by, sort_by, mode="errorifexists", shuffle=False)
    if not fs.rename(_file_system(df.sparkSession, attempt)[1], final):
        raise OSError(f"could not publish {path}")


def write_all(outputs: Sequence[tuple], shuffle: bool = False, mode: str = "errorifexists",
              once: bool = False) -> None:
    """Write independent tables as concurrent Spark jobs.

    Each item is ``(df, path, partition_by, sort_by)``.  The jobs share the
    cluster instead of running one after the other; the first failure is
    raised once all have finished.  With ``once``, outputs a completed
    earlier attempt already wrote are kept (see :func:`write_once`).
    """
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, len(outputs))) as pool:
        if once:
            futures = [pool.submit(write_once, df, path, part, sort) for df, path, part, sort in outputs]
        else:
            futures = [pool.submit(write_parquet, df, path, part, sort, mode, shuffle)
                       for df, path, part, sort in outputs]
    for f in futures:
        f.result()


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """Read a stored table back; partition values keep their stored types
    (``night`` labels stay strings, camera numbers ints)."""
    df = spark.read.parquet(path)
    casts = {"night": "string", "ccd_num": "int", "bucket": "int", "file_group": "int"}
    for c, t in casts.items():
        if c in df.columns:
            df = df.withColumn(c, F.col(c).cast(t))
    return df


def write_sky_index(idx: SkyIndex, path: str) -> None:
    """Camera boxes, non-empty blocks and the block-tagged template."""
    write_parquet(idx.bounds, f"{path}/ccds")
    write_parquet(idx.blocks, f"{path}/blocks", sort_by=["ccd_num", "block_index"])
    write_parquet(idx.template, f"{path}/template", ["ccd_num"], ["block_index", "orig_catid"])


def with_night(df: DataFrame) -> DataFrame:
    return df.withColumn("night", night_label("timestamp"))


def with_bucket(obs: DataFrame, buckets: int) -> DataFrame:
    """Adds ``bucket``, the number in the star's id modulo ``buckets``."""
    if buckets <= 0:
        raise ValueError("bucket count must be positive")
    return obs.withColumn("bucket", F.pmod(catid_of_star("star_id"), F.lit(buckets)).cast("int"))


def compact_frames(df: DataFrame, path: str, ratio: int = 200) -> None:
    """Merge each run of ``ratio`` frames of a camera into one file group.

    ``file_group = floor((imageid - 1) / ratio) + 1``; all rows of a group go to
    one task, so each group directory holds one file.
    """
    if ratio <= 0:
        raise ValueError("ratio must be positive")
    g = (F.floor((F.col("imageid") - 1) / F.lit(ratio)) + 1).cast("int")
    out = df.withColumn("file_group", g).repartition("ccd_num", "file_group")
    write_parquet(out, path, ["ccd_num", "file_group"], ["imageid", "orig_catid"], shuffle=False)


def append_with_ids(spark: SparkSession, df: DataFrame, target: str, mode: str = "recreate",
                    order: Sequence[str] = ("ccd_num", "imageid", "orig_catid")) -> None:
    """Load rows into ``target`` with sequential 64-bit ids after the existing maximum.

    The table is kept as generations, of which readers take the newest
    (:func:`read_loaded`).  ``recreate`` starts a new one with ids from 1 and
    leaves the older ones in place; ``append`` adds to the newest.

    Ids follow ``order``: frames by (ccd_num, imageid), rows by orig_catid.
    Offsets are running sums of per-frame counts (one small row per frame,
    accumulated in buckets of frames), so rows are numbered inside their
    frame without gathering the table anywhere.
    """
    if mode not in ("recreate", "append"):
        raise ValueError("mode must be 'recreate' or 'append'")
    start, generation = 0, 1
    try:
        stored = spark.read.parquet(target)
        generation = stored.agg(F.max("generation")).first()[0] or 1
        if mode == "append":
            start = stored.where(F.col("generation") == generation).agg(F.max("row_id")).first()[0] or 0
        else:
            generation += 1
    except AnalysisException as exc:  # a missing target starts from 0
        if exc.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
    counts = df.groupBy(*FRAME_KEY).agg(F.count(F.lit(1)).alias("_n"))
    bucket = F.struct(F.col("ccd_num"), F.floor(F.col("imageid") / 1000))
    offsets = running_sums(counts, FRAME_KEY, bucket, ["_n"]).select(
        *FRAME_KEY, (F.col("cum__n") - F.col("_n")).alias("_off"))
    within = Window.partitionBy(*FRAME_KEY).orderBy(*[c for c in order if c not in FRAME_KEY])
    rows = df.join(offsets, list(FRAME_KEY)).withColumn(
        "row_id", (F.lit(start) + F.col("_off") + F.row_number().over(within)).cast("bigint"))
    rows = rows.drop("_off")
    write_parquet(rows, f"{target}/generation={generation}", mode="append")


def read_loaded(spark: SparkSession, target: str) -> DataFrame:
    """The rows of a table that :func:`append_with_ids` loaded, without older generations."""
    stored = spark.read.parquet(target)
    newest = stored.agg(F.max("generation")).first()[0]
    return stored.where(F.col("generation") == newest).drop("generation")


def export_json(df: DataFrame, path: str) -> None:
    """JSON lines; null values are written as ``null``."""
    df.write.mode("errorifexists").option("ignoreNullFields", False).json(path)


def export_text(lines: DataFrame, path: str) -> None:
    """One line per row of a single string column."""
    lines.write.mode("errorifexists").text(path)


def export_csv(df: DataFrame, path: str) -> None:
    """CSV with a header row; nulls as empty fields."""
    df.write.mode("errorifexists").option("header", True).option("nullValue", "").csv(path)


def _fmt(c: str, decimals: int):
    return F.format_string(f"%.{decimals}f", F.col(c))


def catalog_line(df: DataFrame) -> DataFrame:
    """Adds ``line``: the 24 catalog fields in order, single spaces; integers
    plain, x, y, z with 16 decimals, other doubles with 4."""
    parts = []
    for c in CATALOG_COLUMNS:
        if c in ("ccd_num", "imageid", "zone", "orig_catid", "timestamp"):
            parts.append(F.col(c).cast("string"))
        elif c in ("x", "y", "z"):
            parts.append(_fmt(c, 16))
        else:
            parts.append(_fmt(c, 4))
    return df.withColumn("line", F.concat_ws(" ", *parts))


def write_catalog_text(df: DataFrame, path: str) -> DataFrame:
    """Text catalogs ``night=.../ccd_num=.../<file_name>`` under ``path``, lines ordered by orig_catid.

    Returns a row per file (night, ccd_num, file_name, n_lines); the files are written
    when it is computed.  A file appears under its name only when complete, so a
    repeated task does no harm.  A slash in a name is written as %2F, and lines
    without a file name go to ``unnamed``.
    """
    key = ["night", "ccd_num", "file_name"]

    def write(batches):
        current = out = fs = part = None
        count = 0

        def publish():
            out.close()
            final = f"{part.rsplit('/', 1)[0]}/{current[2].replace('/', '%2F')}"
            if fs.get_file_info(final).type == FileType.NotFound:
                fs.move(part, final)
            else:  # an earlier attempt of this task wrote the same lines
                fs.delete_file(part)
            return pa.RecordBatch.from_pylist([dict(zip([*key, "n_lines"], [*current, count], strict=True))], schema=written)

        for b in batches:
            for *file, line in zip(*(b[c].to_pylist() for c in [*key, "line"]), strict=True):
                if file != current:
                    if out:
                        yield publish()
                    current, count = file, 0
                    fs, top = open_store(path)
                    folder = f"{top}/night={file[0]}/ccd_num={file[1]}"
                    fs.create_dir(folder)
                    part = f"{folder}/.{uuid.uuid4().hex}"
                    out = fs.open_output_stream(part)
                out.write(line.encode() + b"\n")
                count += 1
        if out:
            yield publish()

    written = pa.schema([("night", pa.string()), ("ccd_num", pa.int32()), ("file_name", pa.string()), ("n_lines", pa.int64())])
    rows = with_night(df).select(F.col("night").cast("string").alias("night"), F.col("ccd_num").cast("int").alias("ccd_num"),
                                 F.coalesce("file_name", F.lit("unnamed")).alias("file_name"), "orig_catid", "line")
    return (rows.repartition(*key).sortWithinPartitions(*key, "orig_catid").select(*key, "line")
            .mapInArrow(write, "night string, ccd_num int, file_name string, n_lines long"))
