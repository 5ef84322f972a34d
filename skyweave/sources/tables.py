"""Typed access to the survey's parquet tables under one root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.functions.ids import star_id

# The 24 catalog columns of a frame, in file order.
CATALOG_COLUMNS = [
    "ccd_num", "imageid", "zone", "ra", "dec", "mag", "x_pix", "y_pix",
    "ra_err", "dec_err", "x", "y", "z", "flux", "flux_err", "normmag", "flag",
    "background", "threshold", "mag_err", "ellipticity", "class_star",
    "orig_catid", "timestamp",
]
INT_CATALOG_COLUMNS = {"ccd_num", "imageid", "zone", "orig_catid"}
DETECTION_KEY = ["ccd_num", "imageid", "orig_catid"]
FRAME_KEY = ["ccd_num", "imageid"]

TABLES = ("detections", "ref_stars", "ccd_layout", "catalog_lines",
          "survey_stars", "injections", "frame_reports")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One table of the survey, read from ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def detections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "detections")


def ref_stars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ref_stars")


#: Columns of a camera's template file.
TEMPLATE_FILE = ("orig_catid int, zone int, ra double, dec double, mag double, x_pix double, y_pix double, ra_err double, "
                 "dec_err double, x double, y double, z double, flux double, flux_err double, normmag double, flag double, "
                 "background double, threshold double, mag_err double, ellipticity double, class_star double")


def template_files(spark: SparkSession, path: str) -> DataFrame:
    """The template from one CSV file per camera, ``ccd_num=<camera>/<any name>`` under ``path``.

    Files have a header; a star's id follows from its camera and row number.
    """
    rows = (spark.read.schema(f"{TEMPLATE_FILE}, ccd_num int").option("header", True).option("enforceSchema", False)
            .csv(path))
    return rows.select(star_id("ccd_num", "orig_catid").alias("star_id"), "*")


def ccd_layout(spark: SparkSession, root: str) -> DataFrame:
    """Camera layout with ``ccd_num`` as int, the type every other table uses."""
    return read_table(spark, root, "ccd_layout").withColumn(
        "ccd_num", F.col("ccd_num").cast("int"))


def catalog_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "catalog_lines")


def survey_stars(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "survey_stars")


def injections(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "injections")


def frame_reports(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "frame_reports")
