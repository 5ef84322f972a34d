"""Per-frame photometric calibration and variability flags.

Every statistic here is scoped to one frame (or one cell of a frame), so all
of it runs as window aggregates over the frame-hash partitioning that
:func:`skyweave.operators.dedup.distinct_detections` set up: no further
shuffle, and a group is never larger than one frame.  The calibrator median
is exact and interpolated (``percentile``), not approximate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.photometry import flux_ratio, mag_offset
from skyweave.sources.tables import FRAME_KEY



def _frame():
    return Window.partitionBy(*FRAME_KEY)


def _cell():
    return Window.partitionBy(*FRAME_KEY, "cell")


def with_flux_cells(det: DataFrame, grid: tuple[int, int] = settings.FLUX_GRID) -> DataFrame:
    """Adds ``cell``: the frame's detection box, padded by 1 and rounded outward,
    cut into a ``gx`` by ``gy`` grid; ``cell = iy * gx + ix`` with clamped indices."""
    gx, gy = grid
    lo_x = F.floor(F.greatest(F.min("x_pix").over(_frame()) - 1, F.lit(0.0)))
    hi_x = F.ceil(F.max("x_pix").over(_frame()) + 1)
    lo_y = F.floor(F.greatest(F.min("y_pix").over(_frame()) - 1, F.lit(0.0)))
    hi_y = F.ceil(F.max("y_pix").over(_frame()) + 1)

    def idx(v, lo, hi, n):
        raw = F.floor((F.col(v) - lo) * F.lit(n) / (hi - lo))
        return F.least(F.greatest(raw, F.lit(0)), F.lit(n - 1))

    cell = idx("y_pix", lo_y, hi_y, gy) * F.lit(gx) + idx("x_pix", lo_x, hi_x, gx)
    return det.withColumn("cell", cell.cast("int"))


def calibrate(matched: DataFrame, k: float = settings.VARIABILITY_K,
              max_mag_err: float = settings.CALIBRATOR_MAX_MAG_ERR) -> DataFrame:
    """Cell and frame statistics, calibrated magnitude and variability flag.

    Input: distinct detections with ``cell`` and the match columns
    (``star_id``, ``s_mag``).  Statistics use matched rows with a magnitude;
    the ratio is ``10^(-0.4*(ref_mag - mag))``.  Adds ``ratio``,
    ``n_matched``, ``mean_ratio``, ``dev_ratio`` (population),
    ``median_ratio`` (calibrators only), ``mag_diff``, ``f_*`` frame means over
    cells with equal weight, ``mag_norm`` and ``is_variable``.
    """
    used = F.col("star_id").isNotNull() & F.col("mag").isNotNull()
    df = matched.withColumns({"ratio": F.when(used, flux_ratio("s_mag", "mag")), "_used": used})
    calib = F.when(F.col("_used") & (F.col("mag_err") < F.lit(max_mag_err)), F.col("ratio"))
    cell = _cell()
    df = df.withColumns({
        "n_matched": F.count(F.when(F.col("_used"), 1)).over(cell),
        "mean_ratio": F.avg("ratio").over(cell),
        "dev_ratio": F.stddev_pop("ratio").over(cell),
        "median_ratio": F.percentile(calib, F.lit(0.5)).over(cell),
        "_rep_catid": F.min(F.when(F.col("_used"), F.col("orig_catid"))).over(cell),
    })
    df = df.withColumn("mag_diff", mag_offset("median_ratio"))
    # one representative row per cell that has statistics: frame means weight cells equally
    rep = F.col("_used") & (F.col("orig_catid") == F.col("_rep_catid"))
    frame = _frame()
    frame_stats = {f"f_{c}": F.avg(F.when(rep, F.col(c))).over(frame)
                   for c in ("mean_ratio", "dev_ratio", "median_ratio", "mag_diff")}
    frame_stats["f_n_cells"] = F.count(F.when(rep, 1)).over(frame)
    df = df.withColumns(frame_stats)
    matched_flag = F.col("star_id").isNotNull()
    offset = F.coalesce(F.when(matched_flag, F.col("mag_diff")), F.col("f_mag_diff"))
    variable = (matched_flag & F.col("mag").isNotNull() & F.col("median_ratio").isNotNull()
                & F.col("dev_ratio").isNotNull()
                & (F.abs(F.col("ratio") - F.col("median_ratio")) > F.lit(float(k)) * F.col("dev_ratio")))
    return df.withColumns({
        "mag_norm": F.col("mag") + offset,
        "is_variable": F.coalesce(variable, F.lit(False)),
        "is_cell_rep": F.coalesce(rep, F.lit(False)),
    }).drop("_used", "_rep_catid")


def cell_flux_stats(calibrated: DataFrame) -> DataFrame:
    """One row per (frame, cell) holding a matched detection with a magnitude."""
    return calibrated.where(F.col("is_cell_rep")).select(
        *FRAME_KEY, "cell", F.col("n_matched").cast("bigint").alias("n_matched"),
        "mean_ratio", "dev_ratio", "median_ratio", "mag_diff")


def frame_flux_stats(calibrated: DataFrame) -> DataFrame:
    """Per frame: each cell statistic averaged over its cells, never weighted."""
    return calibrated.where(F.col("is_cell_rep")).select(
        *FRAME_KEY, F.col("f_n_cells").cast("bigint").alias("n_cells"),
        F.col("f_mean_ratio").alias("mean_ratio"), F.col("f_dev_ratio").alias("dev_ratio"),
        F.col("f_median_ratio").alias("median_ratio"), F.col("f_mag_diff").alias("mag_diff"),
    ).dropDuplicates(FRAME_KEY)
