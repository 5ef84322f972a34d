"""Stored tables that grow batch by batch.

A store is a folder of Parquet tables.  Each ingest writes its rows of every table into
folders of its own (``<table>/batch=<name>``) and then adds one line to the store's list
of commits.  Readers follow that list, so they see a batch in all tables or in none, and
what a killed ingest left behind is never read.  One ingest at a time may write to a store.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from skyweave.sinks.writers import write_all
from skyweave.sources.tables import FRAME_KEY

_COMMITS = "number long, batch string, kind string, is_whole boolean, schemas map<string, string>"


class BatchStore:
    """The tables under ``path`` as of now; a new object shows what was committed since."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path.rstrip("/")
        try:
            self.commits = spark.read.schema(_COMMITS).parquet(f"{self.path}/commits").orderBy("number").collect()
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            self.commits = []
        whole = [i for i, c in enumerate(self.commits) if c.is_whole]
        self.commits = self.commits[whole[-1] :] if whole else self.commits
        self._schemas: dict[str, dict[str, StructType]] = {}

    def write(self, batch: str, outputs: Sequence[tuple]) -> None:
        """Write rows of several tables, ``(df, table, partition_by, sort_by)``, as concurrent jobs."""
        write_all([(df, f"{self.path}/{table}/batch={batch}", part, sort) for df, table, part, sort in outputs])
        for df, table, part, _ in outputs:
            fields = [f for f in df.schema if f.name not in part] + [df.schema[c] for c in part]
            self._schemas.setdefault(batch, {})[table] = StructType([StructField(f.name, f.dataType) for f in fields])

    def written(self, batch: str, table: str) -> DataFrame:
        """Rows of a batch that this object wrote, committed or not."""
        return self.spark.read.schema(self._schemas[batch][table]).parquet(f"{self.path}/{table}/batch={batch}")

    def commit(self, batch: str, kind: str = "", is_whole: bool = False) -> None:
        """Show a batch to readers. ``kind`` tells later ingests what it came from.

        A batch that ``is_whole`` stands for everything before it too.
        """
        number = max((c.number for c in self.commits), default=0) + 1
        schemas = {table: schema.json() for table, schema in self._schemas[batch].items()}
        line = self.spark.createDataFrame([(number, batch, kind, is_whole, schemas)], _COMMITS)
        line.coalesce(1).write.mode("append").parquet(f"{self.path}/commits")
        self.commits = [*([] if is_whole else self.commits), line.first()]

    def read(self, table: str, kind: str | None = None) -> DataFrame:
        """Committed rows of a table (of one kind of batch if given) with their ``batch``."""
        known = [c for c in self.commits if table in c.schemas]
        if not known:
            raise ValueError(f"nothing was ever committed to {self.path}/{table}")
        schema = StructType.fromJson(json.loads(known[-1].schemas[table])).add("batch", StringType())
        folders = [f"{self.path}/{table}/batch={c.batch}" for c in known if kind in (None, c.kind)]
        if not folders:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.path}/{table}").parquet(*folders)

    def latest(self, table: str, key: str = "star_id") -> DataFrame:
        """The rows of each key's latest batch, for tables whose batches replace all rows of a key."""
        rows = self.read(table)
        if len(self.commits) < 2:
            return rows.drop("batch")
        numbers = F.create_map(*[F.lit(x) for c in self.commits for x in (c.batch, c.number)])
        rows = rows.withColumn("_number", F.element_at(numbers, F.col("batch"))).drop("batch")
        newest = rows.groupBy(key).agg(F.max("_number").alias("_number"))
        return rows.join(newest, [key, "_number"]).drop("_number")

    def unseen(self, detections: DataFrame, table: str = "frames") -> DataFrame:
        """Detections of frames that no committed batch holds; ``table`` lists the stored frames."""
        if not self.commits:
            return detections
        return detections.join(self.read(table).select(*FRAME_KEY).distinct(), FRAME_KEY, "left_anti")


def new_batch() -> str:
    return uuid.uuid4().hex[:12]


def append_frames(spark: SparkSession, path: str, rows: DataFrame, partition_by: Sequence[str], sort_by: Sequence[str]) -> DataFrame:
    """Add the rows of new frames to a store of one table and return the whole table.

    Nothing is committed when there are no rows, unless the store is still empty.
    """
    store, batch = BatchStore(spark, path), new_batch()
    store.write(batch, [(rows, "rows", partition_by, sort_by)])
    written = store.written(batch, "rows")
    store.write(batch, [(written.select(*FRAME_KEY).distinct(), "frames", [], [])])
    if not store.commits or not written.isEmpty():
        store.commit(batch)
    return store.read("rows").drop("batch")
