"""Running sums and sequence numbers without a single-partition window.

A window ordered over a whole table runs in one task.  Here rows are cut into
buckets of consecutive keys: each bucket is numbered inside its own window
partition, and the offsets of earlier buckets come from a table with one row
per bucket (``1 / bucket size`` of the input), small enough to order in one
task; it is joined back on the bucket, and Spark broadcasts it when its
measured size allows.  The result equals the global running sum.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_sums(df: DataFrame, order: Sequence[str], bucket: Column, values: Sequence[str],
                 number: str | None = None, partition_by: Sequence[str] = ()) -> DataFrame:
    """Adds ``cum_<v>`` (sum over rows up to this one in ``order``) for each value
    column and, with ``number``, a 1-based row number under that name.

    Sums restart for each value of ``partition_by``.  ``bucket`` must be
    non-decreasing in ``order`` (for example ``floor(key / 1000)``) and
    ``order`` unique within a partition.
    """
    parts = list(partition_by)
    b = df.withColumn("_bucket", bucket)
    totals = b.groupBy(*parts, "_bucket").agg(*[F.sum(v).alias(f"_t_{v}") for v in values],
                                              F.count(F.lit(1)).alias("_t_n"))
    before = Window.partitionBy(*parts).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*parts, "_bucket",
                            *[F.coalesce(F.sum(f"_t_{v}").over(before), F.lit(0)).alias(f"_o_{v}") for v in values],
                            F.coalesce(F.sum("_t_n").over(before), F.lit(0)).alias("_o_n"))
    inside = Window.partitionBy(*parts, "_bucket").orderBy(*order)
    running = inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = b.join(offsets, [*parts, "_bucket"])
    cols = {f"cum_{v}": F.col(f"_o_{v}") + F.sum(v).over(running) for v in values}
    if number:
        cols[number] = F.col("_o_n") + F.row_number().over(inside)
    out = out.withColumns(cols)
    return out.drop("_bucket", "_o_n", *[f"_o_{v}" for v in values])
