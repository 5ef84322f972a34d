"""Sky index: camera boxes, equal blocks per camera, match cells, sky boxes.

Camera-level tables hold one row per camera, so they are broadcast: their
size is bounded by the number of cameras, not by the data volume.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import box_distance_sq, ra_halfwidth_deg


def field_bounds(ref: DataFrame) -> DataFrame:
    """Pixel box of each camera's template, padded by 1, lower edges not below 0."""
    return ref.groupBy("ccd_num").agg(
        F.greatest(F.min("x_pix") - 1, F.lit(0.0)).alias("min_x"),
        F.greatest(F.min("y_pix") - 1, F.lit(0.0)).alias("min_y"),
        (F.max("x_pix") + 1).alias("max_x"),
        (F.max("y_pix") + 1).alias("max_y"),
        F.count(F.lit(1)).alias("n_stars"),
    )


def block_factors(n_blocks: int) -> tuple[int, int]:
    """(p, n/p) with p the largest divisor of n not above sqrt(n).

    Prime counts and counts below 2 cannot be split into a grid and are refused.
    """
    if n_blocks <= 1:
        raise ValueError(f"block count must exceed 1, got {n_blocks}")
    p = max(d for d in range(1, math.isqrt(n_blocks) + 1) if n_blocks % d == 0)
    if p == 1:
        raise ValueError(f"block count {n_blocks} is prime")
    return p, n_blocks // p


def _grid(bounds: DataFrame, n_blocks: int) -> DataFrame:
    """Per camera: its box and the block grid, the longer side taking more blocks."""
    small, large = block_factors(n_blocks)
    wide = (F.col("max_x") - F.col("min_x")) > (F.col("max_y") - F.col("min_y"))
    return bounds.select(
        "ccd_num", "min_x", "min_y", "max_x", "max_y",
        F.when(wide, large).otherwise(small).cast("int").alias("nx"),
        F.when(wide, small).otherwise(large).cast("int").alias("ny"),
    )


def _cell_index(v, lo, hi, n) -> F.Column:
    return F.least(F.floor((F.col(v) - F.col(lo)) * F.col(n) / (F.col(hi) - F.col(lo))),
                   F.col(n) - 1).cast("int")


@dataclass
class SkyIndex:
    bounds: DataFrame      # ccd_num, min_x, min_y, max_x, max_y, n_stars
    blocks: DataFrame      # ccd_num, block_index, min_x, min_y, max_x, max_y, n_stars
    template: DataFrame    # template rows plus block_index


def build_sky_index(ref: DataFrame, n_blocks: int = settings.N_BLOCKS) -> SkyIndex:
    """Camera boxes, non-empty equal blocks and the block of every template star.

    A star's block comes from its own position:
    ``ix = min(floor((x - min_x) * nx / width), nx - 1)``, likewise ``iy``,
    ``block_index = iy * nx + ix``.
    """
    bounds = field_bounds(ref)
    grid = _grid(bounds, n_blocks)
    g = F.broadcast(grid.withColumnRenamed("ccd_num", "_g_ccd")
                    .select("_g_ccd", *[F.col(c).alias(f"_g_{c}") for c in
                                        ("min_x", "min_y", "max_x", "max_y", "nx", "ny")]))
    tagged = ref.join(g, ref["ccd_num"] == g["_g_ccd"])
    ix = _cell_index("x_pix", "_g_min_x", "_g_max_x", "_g_nx")
    iy = _cell_index("y_pix", "_g_min_y", "_g_max_y", "_g_ny")
    tagged = tagged.withColumn("block_index", (iy * F.col("_g_nx") + ix).cast("int"))
    template = tagged.select(*ref.columns, "block_index")

    per_block = tagged.groupBy("ccd_num", "block_index").agg(
        F.count(F.lit(1)).alias("n_stars"),
        F.first("_g_nx").alias("nx"), F.first("_g_ny").alias("ny"),
        F.first("_g_min_x").alias("gx0"), F.first("_g_min_y").alias("gy0"),
        F.first("_g_max_x").alias("gx1"), F.first("_g_max_y").alias("gy1"),
    )
    bx = F.col("block_index") % F.col("nx")
    by = F.floor(F.col("block_index") / F.col("nx"))
    w = (F.col("gx1") - F.col("gx0")) / F.col("nx")
    h = (F.col("gy1") - F.col("gy0")) / F.col("ny")
    blocks = per_block.select(
        "ccd_num", "block_index",
        (F.col("gx0") + bx * w).alias("min_x"),
        (F.col("gy0") + by * h).alias("min_y"),
        (F.col("gx0") + (bx + 1) * w).alias("max_x"),
        (F.col("gy0") + (by + 1) * h).alias("max_y"),
        "n_stars",
    )
    return SkyIndex(bounds=bounds, blocks=blocks, template=template)


def select_in_circle(boxes: DataFrame, x: float, y: float, r: float) -> DataFrame:
    """Boxes (min_x..max_y columns) that meet a circle, inclusive, with the distance."""
    d2 = box_distance_sq(F.lit(float(x)), F.lit(float(y)), "min_x", "min_y", "max_x", "max_y")
    return boxes.where(d2 <= F.lit(float(r)) * F.lit(float(r))).withColumn("dist", F.sqrt(d2))


def cell_occupancy(ref: DataFrame, min_side: float = 0.0) -> DataFrame:
    """Template stars per non-empty square match cell.

    The side ``max(sqrt(W*H/n), min_side)`` gives about one star per cell;
    cells are numbered row-major from the camera box's lower-left corner.
    """
    b = field_bounds(ref)
    side = F.greatest(F.sqrt((F.col("max_x") - F.col("min_x")) * (F.col("max_y") - F.col("min_y"))
                             / F.col("n_stars")), F.lit(float(min_side)))
    b = b.select(F.col("ccd_num").alias("_b_ccd"), F.col("min_x").alias("_b_x0"),
                 F.col("min_y").alias("_b_y0"), side.alias("_b_s"),
                 F.ceil((F.col("max_x") - F.col("min_x")) / side).alias("_b_ncols"))
    j = ref.select("ccd_num", "x_pix", "y_pix").join(F.broadcast(b), F.col("ccd_num") == F.col("_b_ccd"))
    ix = F.floor((F.col("x_pix") - F.col("_b_x0")) / F.col("_b_s"))
    iy = F.floor((F.col("y_pix") - F.col("_b_y0")) / F.col("_b_s"))
    return (j.select("ccd_num", (iy * F.col("_b_ncols") + ix).cast("bigint").alias("cell_id"))
            .groupBy("ccd_num", "cell_id").agg(F.count(F.lit(1)).alias("n_stars")))


def sky_bounds(ref: DataFrame, radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """RA/Dec box per camera, padded by the radius, rounded outward; RA not wrapped."""
    w = ra_halfwidth_deg("dec", radius_deg)
    r = F.lit(float(radius_deg))
    return ref.groupBy("ccd_num").agg(
        F.floor(F.min(F.col("ra") - w)).cast("double").alias("ra_min"),
        F.ceil(F.max(F.col("ra") + w)).cast("double").alias("ra_max"),
        F.greatest(F.floor(F.min("dec") - r), F.lit(-90)).cast("double").alias("dec_min"),
        F.least(F.ceil(F.max("dec") + r), F.lit(90)).cast("double").alias("dec_max"),
    )
