"""Search for periodic variables in calibrated light curves."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.plans.core import survey_of

#: Longest transform; longer time spans are summed directly, for some frequencies at a time.
MOST_STEPS, FREQUENCIES = 1 << 25, 256


def strongest_period(t: np.ndarray, m: np.ndarray, span: int, shortest: float = 60.0,
                     longest: float = 3600.0) -> tuple[float, float, float] | None:
    """Period, power and amplitude of the strongest sinusoid in magnitudes ``m`` at whole seconds ``t``.

    Trial periods are ``4 * span / j`` for whole ``j``. Frames come on a grid of some
    seconds, so all trials together are one Fourier transform over that grid. None
    without a trial period between the bounds.
    """
    first, last = max(1, int(np.ceil(4 * span / longest))), int(4 * span // shortest)
    if first > last:
        return None
    t, d = t - t.min(), m - m.mean()
    step = int(np.gcd.reduce(np.append(t, 4 * span)))
    n = 4 * span // step
    if n <= MOST_STEPS and last <= n // 2:
        series = np.zeros(n)
        np.add.at(series, t // step % n, d)
        size = abs(np.fft.rfft(series)[first : last + 1])
    else:
        size = np.concatenate([abs(np.exp(-2j * np.pi * (np.outer(np.arange(j, min(j + FREQUENCIES, last + 1)), t) % (4 * span)) / (4 * span)) @ d)
                               for j in range(first, last + 1, FREQUENCIES)])
    best = int(size.argmax())
    return 4 * span / (first + best), float(2 * size[best] ** 2 / (len(d) * (d @ d))), float(2 * size[best] / len(d))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for b in batches:
        found = []
        for name, span, points in zip(b["star_id"], b["span"], b["points"], strict=True):
            t, m = (points.values.field(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            order = np.argsort(t)  # sums don't depend on the order in which rows arrived
            best = strongest_period(t[order], m[order], span.as_py())
            if best:
                found.append((name.as_py(), len(t), *best))
        if found:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*found, strict=True)],
                                             names=["star_id", "n_points", "period", "power", "amplitude"])


def find_periodic_stars(spark: SparkSession, root: str, least_points: int = 10, least_range: float = 0.0001,
                        **settings_kw) -> DataFrame:
    """Strongest period between 1 and 60 minutes of every template star that varies.

    Stars need ``least_points`` calibrated magnitudes that span more than
    ``least_range``. ``power`` is about 1 for a pure sinusoid. A star has at most one point in
    a frame, so its points fit in one row.
    """
    s = survey_of(spark, root, **settings_kw)
    spans = s.raw_detections.groupBy("ccd_num").agg((F.max("timestamp") - F.min("timestamp")).alias("span"))
    curves = (s.observations.where(F.col("mag_norm").isNotNull()).groupBy("star_id", "ccd_num")
              .agg(F.collect_list(F.struct("timestamp", "mag_norm")).alias("points"),
                   (F.max("mag_norm") - F.min("mag_norm")).alias("range"))
              .where((F.size("points") >= least_points) & (F.col("range") > least_range)))
    return (curves.join(F.broadcast(spans), "ccd_num").select("star_id", "span", "points")
            .mapInArrow(_search, "star_id string, n_points bigint, period double, power double, amplitude double"))
