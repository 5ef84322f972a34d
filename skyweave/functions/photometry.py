"""Photometric column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.functions.geometry import col

# Expected magnitude error: cubic coefficients c0..c3 (constant term first),
# for magnitudes above 14 and for the rest.
FAINT_ERROR_CUBIC = (-73.7154, 15.7868, -1.13085, 0.0271142)
BRIGHT_ERROR_CUBIC = (-1.2375, 0.362355, -0.035126, 0.00113084)


def flux_ratio(ref_mag, mag) -> Column:
    """Flux of a detection relative to its template star: 10^(-0.4*(ref_mag - mag))."""
    return F.pow(F.lit(10.0), F.lit(-0.4) * (col(ref_mag) - col(mag)))


def mag_offset(median_ratio) -> Column:
    """Magnitude offset of a median flux ratio: -2.5*log10(median)."""
    return F.lit(-2.5) * F.log10(col(median_ratio))


def _cubic(m: Column, c) -> Column:
    return F.lit(c[0]) + F.lit(c[1]) * m + F.lit(c[2]) * m * m + F.lit(c[3]) * m * m * m


def expected_mag_error(mag) -> Column:
    m = col(mag)
    return F.abs(F.when(m > 14, _cubic(m, FAINT_ERROR_CUBIC))
                 .when(m.isNotNull(), _cubic(m, BRIGHT_ERROR_CUBIC)))


def flux_mjy(mag) -> Column:
    return F.pow(F.lit(10.0), F.lit(-0.4) * col(mag)) * F.lit(settings.FLUX_ZERO_JY * 1000.0)


def zone(dec, arcsec: float = settings.ZONE_ARCSEC) -> Column:
    return F.floor(col(dec) * F.lit(3600.0) / F.lit(float(arcsec))).cast("bigint")


def unit_vector(ra, dec) -> dict[str, Column]:
    ra_r, dec_r = F.radians(col(ra)), F.radians(col(dec))
    return {"x": F.cos(dec_r) * F.cos(ra_r),
            "y": F.cos(dec_r) * F.sin(ra_r),
            "z": F.sin(dec_r)}
