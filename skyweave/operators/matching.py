"""Cross-matching detections to template stars, in the pixel plane and on the sky.

A bare distance predicate makes Spark compare all pairs, so both matchers are
equi-joins on a grid followed by an exact distance filter:

* plane: square cells of side ``10 * R``.  Each template star is copied to
  every cell its ``+/-R`` box touches (at most 4, about 1.4 on average) and each
  detection falls in exactly one cell, so every pair within ``R`` meets once
  and no pair is produced twice.
* sky: declination zones of height ``h``; zone ``z`` holds
  ``max(1, floor(360 * cos(poleward edge) / h))`` RA cells so cells stay about
  square up to the poles.  Stars are copied over the zones within ``R`` and
  the RA cells within the circle's true RA half-width, wrapped with ``pmod``.

The template side is small (one frame per camera) and carries only keys and
positions; Spark broadcasts it when its size is below the broadcast
threshold and shuffles both sides on the cell key otherwise.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import ra_halfwidth_deg, separation_deg
from skyweave.sources.tables import DETECTION_KEY

STAR_COLUMNS = ["star_id", "s_catid", "s_x", "s_y", "s_mag"]


def _star_side(tmpl: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    cols = [F.col("ccd_num").alias("s_ccd"), "star_id",
            F.col("orig_catid").alias("s_catid"), F.col("x_pix").alias("s_x"),
            F.col("y_pix").alias("s_y"), F.col("mag").alias("s_mag")]
    cols += [F.col(c).alias(f"s_{c}") for c in extra]
    return tmpl.select(*cols)


def _halo(stars: DataFrame, radius: float) -> DataFrame:
    """Stars copied to every cell of side ``10 * radius`` that their ``+/-radius`` box touches."""
    side = 10.0 * radius
    lo_x, hi_x = F.floor((F.col("s_x") - radius) / side), F.floor((F.col("s_x") + radius) / side)
    lo_y, hi_y = F.floor((F.col("s_y") - radius) / side), F.floor((F.col("s_y") + radius) / side)
    return (stars.withColumn("s_cx", F.explode(F.sequence(lo_x, hi_x)))
            .withColumn("s_cy", F.explode(F.sequence(lo_y, hi_y))))


def plane_pairs(det: DataFrame, tmpl: DataFrame, radius: float = settings.MATCH_RADIUS_PX,
                how: str = "left", star_extra: Sequence[str] = ()) -> DataFrame:
    """Detection/star pairs of the same camera closer than ``radius`` (strict).

    With ``how='left'`` detections without a candidate appear once with null
    star columns.  Output keeps the detection's cell (``cx``, ``cy``).  Spark
    sends the star side to every task if it is small enough; the detections
    then keep their partitioning.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    side = 10.0 * radius
    halo = _halo(_star_side(tmpl, star_extra), radius)
    d = det.withColumns({"cx": F.floor(F.col("x_pix") / side), "cy": F.floor(F.col("y_pix") / side)})
    dx = F.col("x_pix") - F.col("s_x")
    dy = F.col("y_pix") - F.col("s_y")
    cond = ((F.col("ccd_num") == F.col("s_ccd")) & (F.col("cx") == F.col("s_cx"))
            & (F.col("cy") == F.col("s_cy")) & (dx * dx + dy * dy < F.lit(radius * radius)))
    pairs = d.join(halo, cond, how)
    if how in ("left_anti", "left_semi"):
        return pairs
    return pairs.withColumn(
        "dist", F.when(F.col("star_id").isNotNull(), F.sqrt(dx * dx + dy * dy)))


def match_plane(det: DataFrame, tmpl: DataFrame, radius: float = settings.MATCH_RADIUS_PX,
                star_extra: Sequence[str] = ()) -> DataFrame:
    """Each detection with its nearest same-camera star strictly within ``radius``.

    Ties go to the star with the lowest ``orig_catid``.  Adds ``star_id``,
    ``s_catid``, ``s_x``, ``s_y``, ``s_mag`` (the reference magnitude),
    ``dist`` and any ``s_<extra>`` template columns; all null when unmatched.
    The stars of a cell are joined as one row, so a detection meets them in
    its own row: choosing the nearest neither sorts nor groups detections.
    """
    if radius <= 0:
        raise ValueError("radius must be positive")
    side = 10.0 * radius
    fields = ["s_catid", "star_id", "s_x", "s_y", "s_mag", *[f"s_{c}" for c in star_extra]]
    cells = _halo(_star_side(tmpl, star_extra), radius).groupBy("s_ccd", "s_cx", "s_cy").agg(
        F.collect_list(F.struct(*fields)).alias("_stars"))
    d = det.withColumns({"_cx": F.floor(F.col("x_pix") / side), "_cy": F.floor(F.col("y_pix") / side)})
    met = d.join(cells, (F.col("ccd_num") == F.col("s_ccd")) & (F.col("_cx") == F.col("s_cx"))
                 & (F.col("_cy") == F.col("s_cy")), "left")

    def at_distance(star):
        dx, dy = F.col("x_pix") - star["s_x"], F.col("y_pix") - star["s_y"]
        return F.struct((dx * dx + dy * dy).alias("d2"), *[star[c].alias(c) for c in fields])

    near = F.filter(F.transform("_stars", at_distance), lambda star: star["d2"] < F.lit(radius * radius))
    out = met.withColumn("_b", F.array_min(near))
    return out.select(*DETECTION_KEY, *[c for c in det.columns if c not in DETECTION_KEY],
                      *[F.col(f"_b.{c}").alias(c) for c in fields], F.sqrt("_b.d2").alias("dist"))


def _nearest_by_rounds(points: DataFrame, tmpl: DataFrame, radius: float) -> DataFrame:
    """Exact nearest star by rounds of the cell join with a doubling radius.

    A star found within radius ``R`` is the true nearest, so each round is
    exact; unresolved rows are checkpointed and tried again with ``2R``.
    ``points`` must only hold cameras that have stars.
    """
    key = list(DETECTION_KEY)
    results = []
    pending = points
    while True:
        m = match_plane(pending, tmpl, radius).checkpoint(eager=True)
        results.append(m.where(F.col("star_id").isNotNull()).select(*key, "star_id", "s_catid", "dist"))
        pending = m.where(F.col("star_id").isNull()).select(*key, "x_pix", "y_pix")
        if pending.isEmpty():
            break
        radius *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out


def nearest_plane(det: DataFrame, tmpl: DataFrame, start_radius: float = 16.0, cell: float = 64.0) -> DataFrame:
    """Nearest same-camera star with no radius limit.

    Detections inside their camera's star box are resolved by rounds of the
    cell join with a doubling radius, which stay local.  A detection ``p``
    outside the box (pushed off its camera) would make those rounds scan
    most of the camera, so it is bounded first: with ``q`` its projection
    onto the box, ``D = |p - q|`` and ``e`` the distance from ``q`` to its own
    nearest star (found by rounds, since ``q`` is on the box), every star
    ``s`` obeys ``|p - s|^2 >= D^2 + |q - s|^2``, so the nearest star lies
    within ``sqrt(e^2 + 2 D e)`` of ``q``.  Only that disk is searched, as an
    equi-join of the detection, copied over the ``cell``-sized cells the disk
    touches, with the stars of those cells.  Ties go to the lowest
    ``orig_catid``; rows of cameras without stars stay null.
    """
    key = list(DETECTION_KEY)
    base = det.select(*key, "x_pix", "y_pix")
    box = tmpl.groupBy(F.col("ccd_num").alias("_c")).agg(
        F.min("x_pix").alias("_x0"), F.max("x_pix").alias("_x1"),
        F.min("y_pix").alias("_y0"), F.max("y_pix").alias("_y1"))
    b = F.broadcast(box)
    with_box = base.join(b, base["ccd_num"] == F.col("_c")).drop("_c")
    without = base.join(b, base["ccd_num"] == F.col("_c"), "left_anti")
    qx = F.least(F.greatest(F.col("x_pix"), F.col("_x0")), F.col("_x1"))
    qy = F.least(F.greatest(F.col("y_pix"), F.col("_y0")), F.col("_y1"))
    pts = with_box.withColumns({"_qx": qx, "_qy": qy})
    inside = pts.where((F.col("_qx") == F.col("x_pix")) & (F.col("_qy") == F.col("y_pix"))).select(*key, "x_pix", "y_pix")
    outside = pts.where((F.col("_qx") != F.col("x_pix")) | (F.col("_qy") != F.col("y_pix")))
    near_in = _nearest_by_rounds(inside, tmpl, start_radius).select(*key, "star_id", "dist")

    proj = outside.select(*key, F.col("_qx").alias("x_pix"), F.col("_qy").alias("y_pix"))
    e = _nearest_by_rounds(proj, tmpl, start_radius).select(*key, F.col("dist").alias("_e"))
    dx0, dy0 = F.col("x_pix") - F.col("_qx"), F.col("y_pix") - F.col("_qy")
    far = (outside.join(e, key)
           .withColumn("_rho", F.sqrt(F.col("_e") * F.col("_e") + 2.0 * F.sqrt(dx0 * dx0 + dy0 * dy0) * F.col("_e"))))
    far = far.withColumns({
        "_cx": F.explode(F.sequence(F.floor((F.col("_qx") - F.col("_rho")) / cell),
                                    F.floor((F.col("_qx") + F.col("_rho")) / cell)))})
    far = far.withColumn("_cy", F.explode(F.sequence(F.floor((F.col("_qy") - F.col("_rho")) / cell),
                                                     F.floor((F.col("_qy") + F.col("_rho")) / cell))))
    stars = _star_side(tmpl).withColumns({"s_cx": F.floor(F.col("s_x") / cell),
                                          "s_cy": F.floor(F.col("s_y") / cell)})
    qs2 = (F.col("_qx") - F.col("s_x")) ** 2 + (F.col("_qy") - F.col("s_y")) ** 2
    cand = far.join(stars, (F.col("ccd_num") == F.col("s_ccd")) & (F.col("_cx") == F.col("s_cx"))
                    & (F.col("_cy") == F.col("s_cy")))
    cand = cand.where(qs2 <= F.col("_rho") * F.col("_rho") * (1 + 1e-9))
    pdx, pdy = F.col("x_pix") - F.col("s_x"), F.col("y_pix") - F.col("s_y")
    best = cand.groupBy(*key).agg(F.min(F.struct((pdx * pdx + pdy * pdy).alias("d2"), "s_catid", "star_id")).alias("_b"))
    near_out = best.select(*key, F.col("_b.star_id").alias("star_id"), F.sqrt("_b.d2").alias("dist"))

    none = without.select(*key, F.lit(None).cast("string").alias("star_id"),
                          F.lit(None).cast("double").alias("dist"))
    return near_in.unionByName(near_out).unionByName(none)


# ---------------------------------------------------------------- sky matching

def _zone_height(radius_deg: float) -> float:
    return max(4.0 * radius_deg, 1e-6)


def _zone_cells(z, h: float):
    """RA cell count of zone ``z``: about square cells, at least one."""
    lo = z * F.lit(h) - 90.0
    hi = lo + F.lit(h)
    pole = F.least(F.greatest(F.abs(lo), F.abs(hi)), F.lit(90.0))
    return F.greatest(F.floor(F.lit(360.0) * F.cos(F.radians(pole)) / F.lit(h)), F.lit(1)).cast("long")


def sky_pairs(left: DataFrame, right: DataFrame, radius_deg: float = settings.MATCH_RADIUS_DEG,
              how: str = "left") -> DataFrame:
    """Pairs with great-circle separation strictly below ``radius_deg``.

    ``left`` needs ``ra``, ``dec``; ``right`` needs ``r_ra``, ``r_dec`` and any
    ``r_``-prefixed columns to carry.  Adds ``sep_deg``.  RA wraps at 0/360
    and zones reaching a pole take every RA cell.
    """
    if radius_deg <= 0:
        raise ValueError("radius must be positive")
    h = _zone_height(radius_deg)
    zmax = math.ceil(180.0 / h) - 1

    def zone_of(dec):
        return F.least(F.greatest(F.floor((dec + 90.0) / h), F.lit(0)), F.lit(zmax))

    rz_lo = zone_of(F.col("r_dec") - radius_deg)
    rz_hi = zone_of(F.col("r_dec") + radius_deg)
    r = right.withColumn("_z", F.explode(F.sequence(rz_lo, rz_hi)))
    n = _zone_cells(F.col("_z"), h)
    width = F.lit(360.0) / n
    half = ra_halfwidth_deg("r_dec", radius_deg)
    c_lo = F.floor((F.col("r_ra") - half) / width)
    c_hi = F.floor((F.col("r_ra") + half) / width)
    span_all = (half >= 180.0) | (c_hi - c_lo + 1 >= n)
    first = F.when(span_all, F.lit(0)).otherwise(c_lo)
    last = F.when(span_all, n - 1).otherwise(c_hi)
    r = (r.withColumn("_n", n)
         .withColumn("_c", F.explode(F.sequence(first.cast("long"), last.cast("long"))))
         .withColumn("_c", F.pmod(F.col("_c"), F.col("_n")))
         .drop("_n"))

    lz = zone_of(F.col("dec"))
    ln = _zone_cells(lz, h)
    lra = F.pmod(F.col("ra"), F.lit(360.0))
    lc = F.least(F.floor(lra / (F.lit(360.0) / ln)), ln - 1)
    l_ = left.withColumn("_lz", F.when(F.col("ra").isNotNull() & F.col("dec").isNotNull(), lz)) \
             .withColumn("_lc", F.when(F.col("_lz").isNotNull(), lc))
    sep = separation_deg("ra", "dec", "r_ra", "r_dec")
    cond = ((F.col("_lz") == F.col("_z")) & (F.col("_lc") == F.col("_c"))
            & (sep < F.lit(float(radius_deg))))
    pairs = l_.join(r, cond, how)
    return pairs.withColumn("sep_deg", F.when(F.col("_z").isNotNull(), sep)) \
                .drop("_z", "_c")


def _sky_right(tmpl: DataFrame) -> DataFrame:
    return tmpl.select(F.col("star_id").alias("r_star_id"), F.col("ccd_num").alias("r_ccd"),
                       F.col("orig_catid").alias("r_catid"), F.col("ra").alias("r_ra"),
                       F.col("dec").alias("r_dec"))


def _sky_group(pairs: DataFrame, aggs) -> DataFrame:
    return pairs.groupBy(*DETECTION_KEY, "_lz", "_lc").agg(*aggs).drop("_lz", "_lc")


def match_sphere(det: DataFrame, tmpl: DataFrame,
                 radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Nearest star of any camera strictly within ``radius_deg``; ties to (ccd, catid)."""
    pairs = sky_pairs(det.select(*DETECTION_KEY, "ra", "dec"), _sky_right(tmpl), radius_deg)
    best = F.min(F.when(F.col("r_star_id").isNotNull(),
                        F.struct("sep_deg", "r_ccd", "r_catid", "r_star_id")))
    g = _sky_group(pairs, [best.alias("_b")])
    return g.select(*DETECTION_KEY, F.col("_b.r_star_id").alias("star_id"),
                    F.col("_b.sep_deg").alias("sep_deg"))


def match_any(det: DataFrame, tmpl: DataFrame,
              radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Some star within the radius: the smallest ``star_id``, for determinism."""
    pairs = sky_pairs(det.select(*DETECTION_KEY, "ra", "dec"), _sky_right(tmpl), radius_deg)
    return _sky_group(pairs, [F.min("r_star_id").alias("star_id")])


def count_counterparts(det: DataFrame, tmpl: DataFrame,
                       radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Number of stars of any camera within the radius, zero included."""
    pairs = sky_pairs(det.select(*DETECTION_KEY, "ra", "dec"), _sky_right(tmpl), radius_deg)
    return _sky_group(pairs, [F.count("r_star_id").alias("n_counterparts")])


def has_counterpart(det: DataFrame, tmpl: DataFrame,
                    radius_deg: float = settings.MATCH_RADIUS_DEG) -> DataFrame:
    """Whether any star of any camera lies within the radius."""
    pairs = sky_pairs(det.select(*DETECTION_KEY, "ra", "dec"), _sky_right(tmpl), radius_deg)
    return _sky_group(pairs, [(F.count("r_star_id") > 0).alias("has_match")])


def _sphere_rounds(points: DataFrame, tmpl: DataFrame, radius: float, stop_radius: float) -> tuple[DataFrame, DataFrame]:
    """Rounds of the sky join with a doubling radius; returns (resolved, unresolved).

    A star found within radius ``R`` is the true nearest, so every round is
    exact; unresolved rows are checkpointed between rounds.
    """
    key = list(DETECTION_KEY)
    results = []
    pending = points
    while True:
        m = match_sphere(pending, tmpl, min(radius, 180.0)).checkpoint(eager=True)
        results.append(m.where(F.col("star_id").isNotNull()))
        pending = (m.where(F.col("star_id").isNull()).select(*key)
                   .join(points, key)).checkpoint(eager=True)
        if radius >= stop_radius or pending.isEmpty():
            break
        radius *= 2.0
    out = results[0]
    for r in results[1:]:
        out = out.unionByName(r)
    return out, pending


def _unit(ra, dec) -> list:
    r, d = F.radians(F.col(ra)), F.radians(F.col(dec))
    return [F.cos(d) * F.cos(r), F.cos(d) * F.sin(r), F.sin(d)]


def nearest_sphere(det: DataFrame, tmpl: DataFrame, start_radius_deg: float = 60.0 / 3600.0,
                   near_limit_deg: float = 1.0) -> DataFrame:
    """Nearest star anywhere on the sky, with no radius limit.

    Positions with a star within ``near_limit_deg`` are resolved by rounds of
    the sky join with a doubling radius.  A position ``p`` farther from every
    star is bounded per camera instead of widening the search over the whole
    sky: with ``q`` the projection of ``p`` (a unit vector) onto the box of a
    camera's star vectors and ``D = |p - q|``, every star ``s`` of that camera
    obeys ``|p - s|^2 >= D^2 + |q - s|^2``.  An upper bound ``U`` is the chord
    to the nearest star of ``q / |q|`` for the closest box; cameras with
    ``D <= U`` are searched only within chord ``|1 - |q|| + sqrt(U^2 - D^2)``
    of ``q / |q|``.  Camera boxes are one row per camera.  Ties go to the
    lowest (camera, orig_catid), as in :func:`match_sphere`.
    """
    key = list(DETECTION_KEY)
    pts = det.select(*key, "ra", "dec").where(F.col("ra").isNotNull() & F.col("dec").isNotNull())
    near, far = _sphere_rounds(pts, tmpl, start_radius_deg, near_limit_deg)
    if far.isEmpty():
        return near

    ux, uy, uz = _unit("ra", "dec")
    stars = tmpl.select("ccd_num", "star_id", "orig_catid", "ra", "dec")
    boxes = stars.select("ccd_num", ux.alias("_x"), uy.alias("_y"), uz.alias("_z")).groupBy("ccd_num").agg(
        *[f(c).alias(f"{n}{c}") for c in ("_x", "_y", "_z") for n, f in (("lo", F.min), ("hi", F.max))])
    # one box per camera: a literal array, so each position meets every box in its own row
    cams = F.array(*[F.struct(F.lit(int(r["ccd_num"])).alias("cam"),
                              *[F.lit(float(r[f"{n}_{a}"])).alias(f"{n}_{a}")
                                for a in ("x", "y", "z") for n in ("lo", "hi")])
                     for r in boxes.collect()])
    fv = far.select(*key, "ra", "dec", ux.alias("px"), uy.alias("py"), uz.alias("pz"))

    def project(b):
        qx = F.least(F.greatest(F.col("px"), b["lo_x"]), b["hi_x"])
        qy = F.least(F.greatest(F.col("py"), b["lo_y"]), b["hi_y"])
        qz = F.least(F.greatest(F.col("pz"), b["lo_z"]), b["hi_z"])
        d = F.sqrt((F.col("px") - qx) ** 2 + (F.col("py") - qy) ** 2 + (F.col("pz") - qz) ** 2)
        qn = F.sqrt(qx * qx + qy * qy + qz * qz)
        return F.struct(d.alias("d"), b["cam"].alias("cam"), qx.alias("qx"), qy.alias("qy"), qz.alias("qz"),
                        qn.alias("qn"))

    fv = fv.withColumn("_boxes", F.transform(cams, project)).checkpoint(eager=True)
    closest = fv.select(*key, F.array_min("_boxes").alias("_b"))
    q_ra = F.pmod(F.degrees(F.atan2("_b.qy", "_b.qx")), F.lit(360.0))
    q_dec = F.degrees(F.asin(F.least(F.greatest(F.col("_b.qz") / F.col("_b.qn"), F.lit(-1.0)), F.lit(1.0))))

    # upper bound: the nearest star of the projection on the closest box
    probe = closest.select(*key, q_ra.alias("ra"), q_dec.alias("dec"))
    found, _ = _sphere_rounds(probe, tmpl, start_radius_deg, 180.0)
    s_at = stars.select(F.col("star_id").alias("_s"), F.col("ra").alias("_sra"), F.col("dec").alias("_sdec"))
    sx, sy, sz = _unit("_sra", "_sdec")
    ub = (found.join(s_at, found["star_id"] == s_at["_s"]).join(fv.select(*key, "px", "py", "pz"), key)
          .select(*key, F.sqrt((F.col("px") - sx) ** 2 + (F.col("py") - sy) ** 2
                               + (F.col("pz") - sz) ** 2).alias("_u")))

    # cameras whose box lies within the bound, one row each
    cand = fv.join(ub, key).select(*key, "ra", "dec", "_u", F.explode(F.filter(
        "_boxes", lambda b: b["d"] <= F.col("_u") * (1 + 1e-9) + 1e-12)).alias("_b"))
    tau = (F.abs(F.lit(1.0) - F.col("_b.qn"))
           + F.sqrt(F.greatest(F.col("_u") ** 2 - F.col("_b.d") ** 2, F.lit(0.0)))) * (1 + 1e-9) + 1e-12
    cand = cand.withColumn("_theta", F.degrees(F.lit(2.0) * F.asin(F.least(tau / 2, F.lit(1.0)))) + 1e-9)
    cand = cand.withColumn("_cls", F.greatest(F.ceil(F.log2(F.col("_theta") / start_radius_deg)), F.lit(0)))
    cand = cand.select(*key, F.col("ra").alias("p_ra"), F.col("dec").alias("p_dec"),
                       F.col("_b.cam").alias("_cam"),
                       F.pmod(F.degrees(F.atan2("_b.qy", "_b.qx")), F.lit(360.0)).alias("q_ra"),
                       F.degrees(F.asin(F.least(F.greatest(F.col("_b.qz") / F.col("_b.qn"), F.lit(-1.0)),
                                                F.lit(1.0)))).alias("q_dec"),
                       "_theta", "_cls").checkpoint(eager=True)
    right = tmpl.select(F.col("star_id").alias("r_star_id"), F.col("ccd_num").alias("r_ccd"),
                        F.col("orig_catid").alias("r_catid"), F.col("ra").alias("r_ra"),
                        F.col("dec").alias("r_dec"))
    parts = []
    for (cls,) in cand.select("_cls").distinct().collect():
        radius = min(start_radius_deg * 2.0 ** int(cls), 180.0)
        left = cand.where(F.col("_cls") == cls).withColumnsRenamed({"q_ra": "ra", "q_dec": "dec"})
        pairs = sky_pairs(left, right.where(F.col("r_ccd").isNotNull()), radius, "inner")
        pairs = pairs.where((F.col("r_ccd") == F.col("_cam")) & (F.col("sep_deg") <= F.col("_theta")))
        parts.append(pairs.select(*key, separation_deg("p_ra", "p_dec", "r_ra", "r_dec").alias("_sep"),
                                  "r_ccd", "r_catid", "r_star_id"))
    allc = parts[0]
    for p in parts[1:]:
        allc = allc.unionByName(p)
    best = allc.groupBy(*key).agg(F.min(F.struct("_sep", "r_ccd", "r_catid", "r_star_id")).alias("_b"))
    far_res = best.select(*key, F.col("_b.r_star_id").alias("star_id"), F.col("_b._sep").alias("sep_deg"))
    return near.unionByName(far_res)
