"""Hand-worked cases, each on a few rows built here.

The small survey folder below is made up for these tests: camera 1 has
eleven template stars on a row and one of them turns faint in frames 1, 2
and 4; camera 2's detections are all 0.25 mag fainter than their stars;
camera 3 has three stars with flux ratios 1, 2 and 9.
"""

from __future__ import annotations

import datetime as dt
import math

import pytest

from skyweave.functions.geometry import separation_deg
from skyweave.operators import episodes as ep
from skyweave.operators.index import block_factors, select_in_circle
from skyweave.operators.matching import match_plane, match_sphere
from skyweave.plans import catalog, episodes, ingest, search
from skyweave.sources.tables import CATALOG_COLUMNS

GRID1 = dict(grid=(1, 1))


def _det_row(ccd, imageid, catid, x, y, mag, mag_err=0.01, ts=None, ra=10.0, dec=10.0):
    row = {c: 0.5 for c in CATALOG_COLUMNS}
    row.update(ccd_num=ccd, imageid=imageid, zone=0, ra=ra, dec=dec, mag=mag, x_pix=float(x), y_pix=float(y),
               mag_err=mag_err, orig_catid=catid, timestamp=ts if ts is not None else 1000 + 15 * (imageid - 1),
               x=0.1, y=0.1, z=0.1)
    row["file_name"] = f"RA10_DEC10_sqd225-ccd{ccd}-{imageid}.cat"
    row["received_at"] = dt.datetime(2017, 11, 1, tzinfo=dt.timezone.utc) + dt.timedelta(seconds=row["timestamp"])
    return row


def _star(ccd, catid, x, y, mag):
    return {"star_id": f"ref_{ccd}_{catid}", "ccd_num": ccd, "orig_catid": catid, "zone": 0, "ra": 10.0,
            "dec": 10.0, "mag": mag, "x_pix": float(x), "y_pix": float(y), "mag_err": 0.01}


@pytest.fixture(scope="module")
def tiny(spark, sf0001, tmp_path_factory):
    """A made-up survey folder with the three cameras described above."""
    root = str(tmp_path_factory.mktemp("tiny"))
    stars, dets = [], []
    for i in range(11):
        stars.append(_star(1, i + 1, 100 + 20 * i, 100, 10.0))
    for f in range(1, 6):
        for i in range(11):
            faint = i == 0 and f in (1, 2, 4)
            dets.append(_det_row(1, f, i + 1, 100 + 20 * i, 100, 12.5 if faint else 10.0))
    for i in range(5):
        stars.append(_star(2, i + 1, 4200 + 30 * i, 300, 11.0 + 0.1 * i))
        dets.append(_det_row(2, 1, i + 1, 4200 + 30 * i, 300, 11.25 + 0.1 * i))
    for i, (ratio, err) in enumerate([(1.0, 0.01), (2.0, 0.01), (9.0, 0.05)]):
        stars.append(_star(3, i + 1, 8300 + 40 * i, 500, 10.0))
        dets.append(_det_row(3, 1, i + 1, 8300 + 40 * i, 500, 10.0 + 2.5 * math.log10(ratio), err))
    det_schema = spark.read.parquet(f"{sf0001}/detections.parquet").schema
    ref_schema = spark.read.parquet(f"{sf0001}/ref_stars.parquet").schema
    lay_schema = spark.read.parquet(f"{sf0001}/ccd_layout.parquet").schema
    full_ref = [{**{f.name: None for f in ref_schema.fields}, **s} for s in stars]
    spark.createDataFrame([tuple(r[f.name] for f in det_schema.fields) for r in dets], det_schema) \
        .write.parquet(f"{root}/detections.parquet")
    spark.createDataFrame([tuple(r[f.name] for f in ref_schema.fields) for r in full_ref], ref_schema) \
        .write.parquet(f"{root}/ref_stars.parquet")
    layout = [(1, "node-a", 10.0, 10.0, 0, 0, 4096, 4096, 11.7), (2, "node-b", 20.0, 10.0, 4096, 0, 4096, 4096, 11.7),
              (3, "node-c", 30.0, 10.0, 8192, 0, 4096, 4096, 11.7)]
    spark.createDataFrame(layout, lay_schema).write.parquet(f"{root}/ccd_layout.parquet")
    return root


def test_strict_radius(spark):
    tmpl = spark.createDataFrame([("ref_1_1", 1, 1, 10.0, 10.0, 10.0)],
                                 "star_id string, ccd_num int, orig_catid int, x_pix double, y_pix double, mag double")
    det = spark.createDataFrame([(1, 1, 1, 11.5, 10.0), (1, 1, 2, 11.25, 10.0)],
                                "ccd_num int, imageid int, orig_catid int, x_pix double, y_pix double")
    got = {r.orig_catid: r.star_id for r in match_plane(det, tmpl, 1.5).collect()}
    assert got == {1: None, 2: "ref_1_1"}


def test_cell_border_is_searched(spark):
    tmpl = spark.createDataFrame([("ref_1_1", 1, 1, 14.75, 5.0, 10.0)],
                                 "star_id string, ccd_num int, orig_catid int, x_pix double, y_pix double, mag double")
    det = spark.createDataFrame([(1, 1, 1, 15.25, 5.0)],
                                "ccd_num int, imageid int, orig_catid int, x_pix double, y_pix double")
    r = match_plane(det, tmpl, 1.5).collect()[0]
    assert r.star_id == "ref_1_1" and r.dist == pytest.approx(0.5)


def test_tie_goes_to_lowest_catid(spark):
    tmpl = spark.createDataFrame([("ref_1_2", 1, 2, 11.0, 10.0, 10.0), ("ref_1_1", 1, 1, 10.0, 10.0, 10.0)],
                                 "star_id string, ccd_num int, orig_catid int, x_pix double, y_pix double, mag double")
    det = spark.createDataFrame([(1, 1, 1, 10.5, 10.0)],
                                "ccd_num int, imageid int, orig_catid int, x_pix double, y_pix double")
    assert match_plane(det, tmpl, 1.5).collect()[0].star_id == "ref_1_1"


def test_block_edge_selected(spark):
    blocks = spark.createDataFrame([(1, 0, 109.5, 5.0, 120.0, 15.0)],
                                   "ccd_num int, block_index int, min_x double, min_y double, max_x double, max_y double")
    rows = select_in_circle(blocks, 100, 10, 10).collect()
    assert len(rows) == 1 and rows[0].dist == pytest.approx(9.5)


def _one_episode(spark):
    return spark.createDataFrame([("ab_ref_1_1_100", "ref_1_1", 1, 0, 1.0, 1.0, 100, 200)],
                                 "episode_id string, star_id string, ccd_num int, block_index int, "
                                 "x_pix double, y_pix double, t_begin long, t_end long")


def test_unbounded_start_and_touching_ranges(spark):
    e = _one_episode(spark)
    blocks = spark.createDataFrame([], "ccd_num int, block_index int, min_x double, min_y double, "
                                       "max_x double, max_y double")
    assert search.select_episodes(e, blocks, None, 150).count() == 1
    assert search.select_episodes(e, blocks, 200, 300).count() == 1
    assert search.select_episodes(e, blocks, 201, 300).count() == 0


def test_quiet_frame_splits_episodes(spark, tiny):
    eps = episodes.build_episodes(spark, tiny, **GRID1).where("ccd_num = 1").collect()
    spans = sorted((r.first_imageid, r.last_imageid) for r in eps)
    assert spans == [(1, 2), (4, 4)]
    assert {r.episode_id for r in eps} == {"ab_ref_1_1_1000", "ab_ref_1_1_1045"}


def test_fast_count_active_plus_new(spark, tiny):
    got = search.count_episodes_fast(spark, tiny, 1015, 1045, **GRID1).where("ccd_num = 1").collect()
    assert got[0].n_episodes == 2


def test_clipping_of_episode_and_context_curves(spark, tiny):
    ec = search.episode_curves(spark, tiny, 1015, 1045, **GRID1).collect()
    assert sorted(r.imageid for r in ec) == [1, 2, 4]
    cc = search.context_curves(spark, tiny, 1015, 1045, **GRID1).collect()
    assert sorted(r.imageid for r in cc) == [2, 3, 4]
    assert [r.is_abnormal for r in sorted(cc, key=lambda r: r.imageid)] == [True, False, True]


def test_zero_point_recovers_template_magnitude(spark, tiny):
    stats = ingest.frame_flux_stats(spark, tiny, **GRID1).where("ccd_num = 2").collect()[0]
    assert stats.mag_diff == pytest.approx(-0.25)
    norm = ingest.normalize_mags(spark, tiny, **GRID1).where("ccd_num = 2").orderBy("orig_catid").collect()
    assert [r.mag_norm for r in norm] == pytest.approx([11.0 + 0.1 * i for i in range(5)])


def test_calibrator_cut(spark, tiny):
    r = ingest.cell_flux_stats(spark, tiny, **GRID1).where("ccd_num = 3").collect()[0]
    assert r.median_ratio == pytest.approx(1.5)
    assert r.mean_ratio == pytest.approx(4.0)
    assert r.dev_ratio == pytest.approx(math.sqrt(38 / 3))
    assert r.n_matched == 3


def test_field_edge(spark):
    layout = spark.createDataFrame([(1, 4096, 0, 4096, 4096, 0.0, 0.0, 11.7)],
                                   "ccd_num int, x_off int, y_off int, width int, height int, ra0 double, "
                                   "dec0 double, pixel_scale double")
    det = spark.createDataFrame([(1, 1, 1, 4096.9, 50.0, None), (1, 1, 2, 4097.0, 50.0, None),
                                 (2, 1, 3, 10.0, 10.0, None)],
                                "ccd_num int, imageid int, orig_catid int, x_pix double, y_pix double, star_id string")
    got = {r.orig_catid: r.in_area for r in ingest.with_in_area(det, layout).collect()}
    assert got == {1: -1, 2: 1, 3: -1}


def test_ra_wrap_and_pole_separation(spark):
    df = spark.createDataFrame([(359.999, 0.0, 0.001, 0.0), (0.0, 89.999, 180.0, 89.999)],
                               "ra1 double, dec1 double, ra2 double, dec2 double")
    seps = [r[0] * 3600 for r in df.select(separation_deg("ra1", "dec1", "ra2", "dec2")).collect()]
    assert seps == pytest.approx([7.2, 7.2], abs=1e-6)


def test_sky_match_across_ra_zero_and_pole(spark):
    tmpl = spark.createDataFrame([("ref_1_1", 1, 1, 0.001, 0.0), ("ref_1_2", 1, 2, 180.0, 89.999)],
                                 "star_id string, ccd_num int, orig_catid int, ra double, dec double")
    det = spark.createDataFrame([(1, 1, 1, 359.999, 0.0), (1, 1, 2, 0.0, 89.999), (1, 1, 3, None, 0.0)],
                                "ccd_num int, imageid int, orig_catid int, ra double, dec double")
    got = {r.orig_catid: (r.star_id, r.sep_deg) for r in match_sphere(det, tmpl, 10 / 3600).collect()}
    assert got[1][0] == "ref_1_1" and got[1][1] * 3600 == pytest.approx(7.2)
    assert got[2][0] == "ref_1_2"
    assert got[3] == (None, None)


def test_projection_center(spark, tiny):
    px = catalog.sky_to_pixel(spark, tiny).collect()
    assert px  # every star here sits at ra 10, dec 10: the pointing of camera 1
    centre = [r for r in px if r.star_id.startswith("ref_1_")]
    assert all(r.x_local == pytest.approx(2047.5) and r.y_local == pytest.approx(2047.5) for r in centre)
    assert all(r.status == 0 for r in centre)


def test_block_factors_refuse_primes():
    assert block_factors(10_000) == (100, 100)
    assert block_factors(64) == (8, 8)
    assert block_factors(12) == (3, 4)
    for bad in (0, 1, 7, 9973):
        with pytest.raises(ValueError):
            block_factors(bad)


def test_labels_new_and_continuing(spark):
    obs = spark.createDataFrame(
        [("s", 1, f, 1000 + 15 * f, f in (1, 2, 4), 0, 1.0, 1.0) for f in range(1, 6)],
        "star_id string, ccd_num int, imageid int, timestamp long, is_variable boolean, block_index int, "
        "s_x double, s_y double")
    lab = {r.imageid: (r.state, r.episode_id) for r in ep.label_points(obs).collect()}
    assert lab[1] == ("new", "ab_s_1015")
    assert lab[2] == ("continuing", "ab_s_1015")
    assert lab[3] == ("normal", None)
    assert lab[4] == ("new", "ab_s_1060")


def test_episode_id_star_extraction(spark):
    df = spark.createDataFrame([("ab_ref_1_22_2232046",), ("bogus",), ("ab_x_y_z_10",)], "e string")
    from skyweave.functions.ids import star_of_episode
    got = [r[0] for r in df.select(star_of_episode("e")).collect()]
    assert got == ["ref_1_22", "", "x_y_z"]


def test_night_label_spans_midnight(spark):
    from skyweave.functions.ids import night_label
    df = spark.createDataFrame([(43199,), (43200,), (129599,), (2232001,)], "t long")
    got = [r[0] for r in df.select(night_label("t")).collect()]
    assert got == ["20171011", "20171012", "20171012", "20171106"]


def test_split_ids(spark):
    from skyweave.functions.ids import split_ids
    df = spark.createDataFrame([("ref_3_17",), ("ref_3_42_17",), ("ab_ref_1_22_2232046",), ("junk",)], "i string")
    parts = split_ids("i")
    got = [tuple(r) for r in df.select(*[v.alias(k) for k, v in parts.items()]).collect()]
    assert got == [(3, None, 17, None), (3, 42, 17, None), (1, None, 22, 2232046), (None, None, None, None)]


def test_running_sums_match_a_global_window(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from skyweave.operators.cumulative import running_sums
    df = spark.range(0, 5000).withColumn("v", (F.col("id") % 7).cast("long"))
    got = running_sums(df, ["id"], F.floor(F.col("id") / 333), ["v"], number="n").orderBy("id").toPandas()
    w = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    want = df.select("id", F.sum("v").over(w).alias("c")).orderBy("id").toPandas()
    assert (got.cum_v.values == want.c.values).all() and (got.n.values == got.id.values + 1).all()


def test_small_helpers(spark, sf0001):
    from skyweave.functions.geometry import pixel_distance
    from skyweave.functions.ids import block_star_id
    from skyweave.plans.core import preview, union_catalogs
    df = spark.createDataFrame([(3, 42, 17, 0.0, 0.0, 3.0, 4.0)],
                               "c int, b int, k int, x1 double, y1 double, x2 double, y2 double")
    r = df.select(block_star_id("c", "b", "k").alias("i"), pixel_distance("x1", "y1", "x2", "y2").alias("d")).first()
    assert (r.i, r.d) == ("ref_3_42_17", 5.0)
    ref = spark.read.parquet(f"{sf0001}/ref_stars.parquet")
    one, two = ref.where("ccd_num = 1"), ref.where("ccd_num <> 1")
    assert union_catalogs(one, two).count() == ref.count()
    top = preview(ref, "mag", 3).collect()
    assert [r.mag for r in top] == sorted(r.mag for r in ref.orderBy("mag").limit(3).collect())


def test_stored_sky_index_reads_back(spark, sf0001):
    from skyweave.plans import catalog
    from skyweave.session import scratch_path
    out = scratch_path(spark, "index-test")
    built = catalog.build_sky_index(spark, sf0001, out=out)
    idx = catalog.load_sky_index(spark, out)
    assert idx.blocks.count() == built.count()
    assert idx.template.count() == spark.read.parquet(f"{sf0001}/ref_stars.parquet").count()
    assert idx.bounds.count() == spark.read.parquet(f"{sf0001}/ref_stars.parquet").select("ccd_num").distinct().count()


def test_python_and_spark_night_labels_agree(spark):
    from skyweave.functions.ids import night_label
    from skyweave.plans.stored import night_of
    ts = [0, 43199, 43200, 86399, 129599, 129600, 2232001, 2318400, 2404846, 10**8 + 7]
    df = spark.createDataFrame([(t,) for t in ts], "t long")
    assert [r[0] for r in df.select(night_label("t")).collect()] == [night_of(t) for t in ts]


def test_range_narrower_than_a_cadence_is_allowed(spark, tiny):
    # 1020..1025 lies between the frames at 1015 and 1030
    assert search.context_curves(spark, tiny, 1020, 1025, **GRID1).count() == 0
    assert search.episode_star_curve(spark, tiny, None, 1020, 1025, **GRID1).count() == 0
    fast = {r.ccd_num: r.n_episodes for r in search.count_episodes_fast(spark, tiny, 1020, 1025, **GRID1).collect()}
    assert fast.get(1, 0) == 0
    # the episode spanning 1000..1015 overlaps a range touching its end
    assert search.count_episodes(spark, tiny, 1015, 1016, **GRID1).first().n_episodes == 1
