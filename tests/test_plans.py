"""Physical plan checks: grid joins stay equi-joins without Python, filters and
column pruning reach the parquet scan, per-frame steps reuse one shuffle."""

from __future__ import annotations

import re

from skyweave.operators.matching import match_plane
from skyweave.plans import catalog, ingest, search
from skyweave.plans.core import Survey


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_plane_match_is_an_equi_join_without_python(spark, sf001):
    plan = _plan(ingest.match_plane(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
    assert "HashJoin" in plan or "SortMergeJoin" in plan


def test_plane_match_neither_sorts_nor_groups_detections(spark):
    """A task's memory for the match would grow with its detections."""
    tmpl = spark.createDataFrame([("ref_1_1", 1, 1, 10.0, 10.0, 10.0)],
                                 "star_id string, ccd_num int, orig_catid int, x_pix double, y_pix double, mag double")
    det = spark.createDataFrame([(1, 1, 1, 10.5, 10.0)],
                                "ccd_num int, imageid int, orig_catid int, x_pix double, y_pix double")
    plan = _plan(match_plane(det, tmpl))
    assert "SortAggregate" not in plan
    assert "imageid" not in " ".join(line for line in plan.splitlines() if "Aggregate" in line)


def test_sky_match_is_an_equi_join(spark, sf001):
    plan = _plan(ingest.match_sphere(spark, sf001))
    assert "CartesianProduct" not in plan and "NestedLoopJoin" not in plan
    assert "Python" not in plan


def test_time_filters_and_columns_reach_the_scan(spark, sf001):
    plan = _plan(catalog.stars_by_mag(spark, sf001, 9.0, 12.0))
    assert "PushedFilters: [IsNotNull(mag), GreaterThan(mag,9.0), LessThan(mag,12.0)]" in plan
    assert "ReadSchema: struct<star_id:string,mag:double>" in plan


def test_ingest_core_shuffles_once_per_partitioning(spark, sf001):
    s = Survey(spark, sf001)
    plan = _plan(s.episodes)
    # copies collapse map-side before the detection-key shuffle; then one
    # shuffle by frame (match, calibration, kept observation) and one by star,
    # of the abnormal observations only (episodes)
    assert len(re.findall(r"Exchange hashpartitioning\(ccd_num#\d+, imageid#\d+, orig_catid#\d+", plan)) == 1
    assert len(re.findall(r"Exchange rangepartitioning\(ccd_num#\d+ ASC NULLS FIRST, imageid#\d+", plan)) == 1
    assert plan.count("Exchange hashpartitioning(star_id") == 1
    assert "NestedLoopJoin" not in plan and "Python" not in plan


def test_curve_query_prunes_detection_columns(spark, sf001):
    plan = _plan(search.light_curves(spark, sf001, ["ref_1_1"], 0, 10**9))
    scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "detections" in line]
    assert scan and "background" not in scan[0] and "class_star" not in scan[0]


def test_curve_of_one_star_reads_its_camera_and_times_only(spark, sf001):
    spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
    plan = search.star_curve(spark, sf001, "ref_1_1", 0, 300)._jdf.queryExecution().toString()
    spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = next(x for x in plan.splitlines() if "FileScan parquet" in x and "detections" in x)
    assert "GreaterThanOrEqual(timestamp,0)" in scan and "LessThanOrEqual(timestamp,300)" in scan
    assert "EqualTo(ccd_num,1)" in scan or "In(ccd_num, [1])" in scan
