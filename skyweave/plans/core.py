"""The survey's shared lineage: distinct detections -> match -> calibration ->
observations -> episode labels -> episodes.

Named queries build on one :class:`Survey`, so a plan only contains the steps
it needs and Catalyst prunes unused columns down to the parquet scan.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave import settings
from skyweave.operators import calibration, episodes as ep
from skyweave.operators.dedup import CORE_DETECTION_COLUMNS, distinct_detections
from skyweave.operators.index import SkyIndex, build_sky_index
from skyweave.operators.matching import match_plane
from skyweave.sources import tables
from skyweave.sources.tables import FRAME_KEY


class Survey:
    """Lazily built DataFrames of one survey root with one set of settings."""

    def __init__(self, spark: SparkSession, root: str,
                 radius: float = settings.MATCH_RADIUS_PX,
                 grid: tuple[int, int] = settings.FLUX_GRID,
                 k: float = settings.VARIABILITY_K,
                 n_blocks: int = settings.N_BLOCKS,
                 detection_columns: Sequence[str] = CORE_DETECTION_COLUMNS,
                 raw_detections: DataFrame | None = None,
                 template: DataFrame | None = None):
        self.spark = spark
        self.root = root
        self.radius = radius
        self.grid = grid
        self.k = k
        self.n_blocks = n_blocks
        self.detection_columns = list(detection_columns)
        self._raw = raw_detections
        self._ref_stars = template

    # ---------------------------------------------------------------- inputs
    @cached_property
    def raw_detections(self) -> DataFrame:
        return self._raw if self._raw is not None else tables.detections(self.spark, self.root)

    @cached_property
    def ref_stars(self) -> DataFrame:
        return self._ref_stars if self._ref_stars is not None else tables.ref_stars(self.spark, self.root)

    @cached_property
    def ccd_layout(self) -> DataFrame:
        return tables.ccd_layout(self.spark, self.root)

    @cached_property
    def detections(self) -> DataFrame:
        """Distinct detections, hash partitioned by frame."""
        return distinct_detections(self.raw_detections, self.detection_columns)

    @cached_property
    def frames(self) -> DataFrame:
        """Existing frames (ccd_num, imageid) with their time.

        Taken from the distinct detections, whose frame partitioning the
        grouping reuses, so the plan shares that shuffle instead of a new one.
        """
        return self.detections.groupBy(*FRAME_KEY).agg(F.min("timestamp").alias("timestamp"))

    # ---------------------------------------------------------------- index
    @cached_property
    def sky_index(self) -> SkyIndex:
        """Camera boxes, blocks and the block-tagged template."""
        return build_sky_index(self.ref_stars, self.n_blocks)

    @cached_property
    def template(self) -> DataFrame:
        """Template stars tagged with their block."""
        return self.sky_index.template

    # ---------------------------------------------------------------- ingest
    @cached_property
    def matched(self) -> DataFrame:
        """Distinct detections with calibration cell and nearest star (or nulls)."""
        det = calibration.with_flux_cells(self.detections, self.grid)
        return match_plane(det, self.template, self.radius, star_extra=["block_index"])

    @cached_property
    def calibrated(self) -> DataFrame:
        return calibration.calibrate(self.matched, self.k)

    @cached_property
    def observations(self) -> DataFrame:
        return ep.observations(self.calibrated)

    @cached_property
    def labeled(self) -> DataFrame:
        return ep.label_points(self.observations)

    @cached_property
    def episodes(self) -> DataFrame:
        return ep.episodes(self.labeled)

    def observations_between(self, a, b, closed: bool = True, ccds: Sequence[int] | None = None) -> DataFrame:
        """Observations with ``a <= t <= b`` (strict when not closed), of some cameras only if given.

        A frame has one time and one camera and is matched and calibrated on its own, so
        whole frames are left out at the scan, before deduplication.  Episodes need a
        star's whole run of frames and must not be built from this.
        """
        raw = self.raw_detections.where(time_filter("timestamp", a, b, closed))
        if ccds is not None:
            raw = raw.where(F.col("ccd_num").isin([int(c) for c in ccds]))
        return self.with_detections(raw).observations

    def with_detections(self, raw: DataFrame) -> Survey:
        """The same survey, sky index and settings over other raw detections."""
        other = Survey(self.spark, self.root, self.radius, self.grid, self.k, self.n_blocks, self.detection_columns, raw,
                       self._ref_stars)
        other.sky_index = self.sky_index
        return other


def survey_of(spark: SparkSession, root: str, **settings_kw) -> Survey:
    """The :class:`Survey` of a root as its tables are now; frames added later show in the next one."""
    return Survey(spark, root, **settings_kw)


def time_filter(col: str, a, b, closed: bool = True):
    """``a <= t <= b`` (or strict when not closed); a null bound is unbounded."""
    cond = F.lit(True)
    c = F.col(col)
    if a is not None:
        cond = cond & ((c >= F.lit(a)) if closed else (c > F.lit(a)))
    if b is not None:
        cond = cond & ((c <= F.lit(b)) if closed else (c < F.lit(b)))
    return cond


def ids_frame(spark: SparkSession, values, name: str, dtype: str = "string") -> DataFrame:
    """A one-column DataFrame of parameter values (duplicates removed)."""
    from pyspark.sql.types import LongType, StringType, StructField, StructType
    t = StringType() if dtype == "string" else LongType()
    rows = [(v,) for v in dict.fromkeys(values)]
    return spark.createDataFrame(rows, StructType([StructField(name, t, True)]))


def preview(df: DataFrame, order, n: int = 20) -> DataFrame:
    """The first ``n`` rows of a result in the given order (a top-n, not a sample)."""
    cols = [order] if isinstance(order, str) else list(order)
    return df.orderBy(*cols).limit(int(n))


def union_catalogs(*dfs: DataFrame) -> DataFrame:
    """Bag union of catalogs with the same columns (per camera or per bucket)."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d)
    return out
