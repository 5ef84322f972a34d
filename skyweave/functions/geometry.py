"""Sky and pixel geometry as native Spark column expressions.

All angles are in degrees unless a name says otherwise.  Everything here is a
``Column`` so it stays inside whole-stage code generation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def separation_deg(ra1, dec1, ra2, dec2) -> Column:
    """Great-circle angle between two positions by the haversine formula."""
    ra1, dec1, ra2, dec2 = (F.radians(col(c)) for c in (ra1, dec1, ra2, dec2))
    h = (F.pow(F.sin((dec2 - dec1) / 2), 2)
         + F.cos(dec1) * F.cos(dec2) * F.pow(F.sin((ra2 - ra1) / 2), 2))
    return F.degrees(F.lit(2.0) * F.asin(F.sqrt(F.least(h, F.lit(1.0)))))


def pixel_distance(x1, y1, x2, y2) -> Column:
    dx = col(x1) - col(x2)
    dy = col(y1) - col(y2)
    return F.sqrt(dx * dx + dy * dy)


def ra_halfwidth_deg(dec, radius_deg: float) -> Column:
    """Largest RA offset reached by a circle of the radius centred at ``dec``.

    180 when the circle reaches a pole.
    """
    d = col(dec)
    r = math.radians(radius_deg)
    inner = F.degrees(F.asin(F.lit(math.sin(r)) / F.cos(F.radians(d))))
    return F.when(F.abs(d) + F.lit(radius_deg) >= 90, F.lit(180.0)).otherwise(inner)


def box_distance_sq(x, y, min_x, min_y, max_x, max_y) -> Column:
    """Squared distance from a point to an axis-aligned box (0 inside)."""
    dx = F.greatest(col(min_x) - col(x), F.lit(0.0), col(x) - col(max_x))
    dy = F.greatest(col(min_y) - col(y), F.lit(0.0), col(y) - col(max_y))
    return dx * dx + dy * dy


def tangent_plane(ra, dec, ra0, dec0) -> dict[str, Column]:
    """Gnomonic projection about (ra0, dec0).

    Returns ``xi``, ``eta`` (radians) and ``status``: 0 when the cosine ``d``
    of the distance to the centre exceeds 1e-6, 1 when ``d >= 0``, 2 when
    ``d > -1e-6``, else 3; for 1 and 2, ``d`` is clamped to +/-1e-6.
    """
    ra_r, dec_r = F.radians(col(ra)), F.radians(col(dec))
    ra0_r, dec0_r = F.radians(col(ra0)), F.radians(col(dec0))
    dra = ra_r - ra0_r
    d = F.sin(dec_r) * F.sin(dec0_r) + F.cos(dec_r) * F.cos(dec0_r) * F.cos(dra)
    status = (F.when(d > 1e-6, 0).when(d >= 0, 1).when(d > -1e-6, 2).otherwise(3))
    d_used = (F.when(d > 1e-6, d).when(d >= 0, F.lit(1e-6))
              .when(d > -1e-6, F.lit(-1e-6)).otherwise(d))
    xi = F.cos(dec_r) * F.sin(dra) / d_used
    eta = (F.sin(dec_r) * F.cos(dec0_r)
           - F.cos(dec_r) * F.sin(dec0_r) * F.cos(dra)) / d_used
    return {"xi": xi, "eta": eta, "status": status.cast("int")}


def sky_to_local_pixel(ra, dec, ra0, dec0, scale, width, height) -> dict[str, Column]:
    """TAN projection onto a camera's zero-based local pixel grid, no rotation."""
    tp = tangent_plane(ra, dec, ra0, dec0)
    x = col(width) / 2 - 0.5 + F.degrees(tp["xi"]) * 3600.0 / col(scale)
    y = col(height) / 2 - 0.5 + F.degrees(tp["eta"]) * 3600.0 / col(scale)
    return {"x_local": x, "y_local": y, "status": tp["status"]}


def local_pixel_to_sky(x, y, ra0, dec0, scale, width, height) -> dict[str, Column]:
    """Inverse of :func:`sky_to_local_pixel`; RA wrapped into [0, 360)."""
    xi = F.radians((col(x) - col(width) / 2 + 0.5) * col(scale) / 3600.0)
    eta = F.radians((col(y) - col(height) / 2 + 0.5) * col(scale) / 3600.0)
    dec0_r = F.radians(col(dec0))
    denom = F.cos(dec0_r) - eta * F.sin(dec0_r)
    ra = F.pmod(col(ra0) + F.degrees(F.atan2(xi, denom)), F.lit(360.0))
    dec = F.degrees(F.atan2(F.sin(dec0_r) + eta * F.cos(dec0_r),
                            F.sqrt(xi * xi + denom * denom)))
    return {"ra": ra, "dec": dec}
