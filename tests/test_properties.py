"""Laws between queries, brute-force equality of the grid joins, and
independence from the number of partitions."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyweave.operators.matching import match_plane, match_sphere
from skyweave.plans import catalog, episodes, ingest, search

CIRCLE = (4096.0, 2048.0, 3000.0)


def test_plane_cell_join_equals_brute_force(spark):
    rng = np.random.default_rng(7)
    n_st, n_det = 400, 3000
    sx = np.round(rng.uniform(0, 300, n_st) * 4) / 4
    sy = np.round(rng.uniform(0, 300, n_st) * 4) / 4
    stars = pd.DataFrame({"star_id": [f"s{i}" for i in range(n_st)], "ccd_num": 1,
                          "orig_catid": np.arange(n_st), "x_pix": sx, "y_pix": sy, "mag": 10.0})
    pick = rng.integers(0, n_st, n_det)
    dx = np.round(rng.normal(0, 1.2, n_det) * 8) / 8
    dy = np.round(rng.normal(0, 1.2, n_det) * 8) / 8
    det = pd.DataFrame({"ccd_num": 1, "imageid": 1, "orig_catid": np.arange(n_det),
                        "x_pix": sx[pick] + dx, "y_pix": sy[pick] + dy})
    got = match_plane(spark.createDataFrame(det), spark.createDataFrame(stars), 1.5) \
        .select("orig_catid", "star_id").toPandas().set_index("orig_catid").sort_index()
    d2 = (det.x_pix.values[:, None] - sx[None, :]) ** 2 + (det.y_pix.values[:, None] - sy[None, :]) ** 2
    want = []
    for i in range(n_det):
        ok = np.where(d2[i] < 2.25)[0]
        if len(ok) == 0:
            want.append(None)
        else:
            best = min(ok, key=lambda j: (d2[i, j], j))
            want.append(f"s{best}")
    assert got.star_id.tolist() == want


def _sep(ra1, dec1, ra2, dec2):
    r1, d1, r2, d2 = map(np.radians, (ra1, dec1, ra2, dec2))
    h = np.sin((d2 - d1) / 2) ** 2 + np.cos(d1) * np.cos(d2) * np.sin((r2 - r1) / 2) ** 2
    return np.degrees(2 * np.arcsin(np.sqrt(np.minimum(h, 1))))


@pytest.mark.parametrize("centre", [(0.0, 0.0), (180.0, 89.99), (300.0, -89.99), (359.99, 45.0)])
def test_sphere_join_equals_brute_force(spark, centre):
    rng = np.random.default_rng(int(centre[0] + 100 * abs(centre[1])))
    ra0, dec0 = centre
    n_st, n_det = 300, 1500
    sra = np.mod(ra0 + rng.uniform(-0.05, 0.05, n_st) / max(math.cos(math.radians(dec0)), 0.01), 360)
    sdec = np.clip(dec0 + rng.uniform(-0.05, 0.05, n_st), -90, 90)
    pick = rng.integers(0, n_st, n_det)
    dra = np.mod(sra[pick] + rng.normal(0, 0.004, n_det), 360)
    ddec = np.clip(sdec[pick] + rng.normal(0, 0.004, n_det), -90, 90)
    stars = pd.DataFrame({"star_id": [f"s{i:04d}" for i in range(n_st)], "ccd_num": 1,
                          "orig_catid": np.arange(n_st), "ra": sra, "dec": sdec})
    det = pd.DataFrame({"ccd_num": 1, "imageid": 1, "orig_catid": np.arange(n_det), "ra": dra, "dec": ddec})
    r = 10.0 / 3600
    got = match_sphere(spark.createDataFrame(det), spark.createDataFrame(stars), r) \
        .select("orig_catid", "star_id").toPandas().set_index("orig_catid").sort_index()
    s = _sep(det.ra.values[:, None], det.dec.values[:, None], sra[None, :], sdec[None, :])
    want = []
    for i in range(n_det):
        ok = np.where(s[i] < r)[0]
        want.append(None if len(ok) == 0 else f"s{min(ok, key=lambda j: (s[i, j], j)):04d}")
    assert got.star_id.tolist() == want


def test_matched_plus_unmatched_is_every_detection(spark, sf001):
    n = spark.read.parquet(f"{sf001}/detections.parquet").select("ccd_num", "imageid", "orig_catid") \
        .distinct().count()
    pairs = ingest.matched_pairs(spark, sf001).count()
    trans = ingest.transient_candidates(spark, sf001).count()
    assert pairs + trans == n == ingest.match_report(spark, sf001).count()


def test_results_do_not_depend_on_partition_count(spark, sf001):
    def run():
        return episodes.build_episodes(spark, sf001).toPandas().sort_values("episode_id").reset_index(drop=True)
    old = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "1")
        one = run()
        spark.conf.set("spark.sql.shuffle.partitions", "13")
        many = run()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", old)
    pd.testing.assert_frame_equal(one, many)


def test_exact_search_within_block_search(spark, sf001):
    exact = search.find_episodes(spark, sf001, circle=CIRCLE, exact=True).select("episode_id")
    block = search.find_episodes(spark, sf001, circle=CIRCLE).select("episode_id")
    assert exact.subtract(block).count() == 0
    n_exact = search.count_episodes_exact(spark, sf001, circle=CIRCLE).first().n_episodes
    n_block = search.count_episodes(spark, sf001, circle=CIRCLE).first().n_episodes
    assert n_exact <= n_block


def test_count_laws(spark, sf001):
    total = search.count_episodes(spark, sf001).first().n_episodes
    per_star = search.episodes_per_star(spark, sf001).agg(F.sum("n_episodes")).first()[0]
    assert per_star == total == episodes.build_episodes(spark, sf001).count()
    news = episodes.label_episode_points(spark, sf001).where("state = 'new'").count()
    counted = episodes.block_event_counts(spark, sf001).agg(F.sum("n_new")).first()[0]
    assert news == counted == total
    per_ccd = {r.ccd_num: r.n_stars for r in episodes.abnormal_star_total(spark, sf001).collect()}
    distinct = search.abnormal_stars(spark, sf001).groupBy("ccd_num").count().collect()
    assert all(per_ccd[r.ccd_num] == r["count"] for r in distinct)


def test_fast_count_equals_episode_count_from_a_frame(spark, sf001):
    frames = spark.read.parquet(f"{sf001}/detections.parquet").groupBy("ccd_num") \
        .agg(F.min("timestamp").alias("t0")).collect()
    for row in frames:
        fast = search.count_episodes_fast(spark, sf001, a=row.t0).where(F.col("ccd_num") == row.ccd_num).first()
        slow = search.find_episodes(spark, sf001, a=row.t0).where(F.col("ccd_num") == row.ccd_num).count()
        assert fast.n_episodes == slow


def test_recovered_rows_follow_episode_ends(spark, sf001):
    rec = episodes.recovered_stars(spark, sf001).select("star_id", (F.col("imageid") - 1).alias("last_imageid"))
    ends = episodes.build_episodes(spark, sf001).select("star_id", "last_imageid")
    assert rec.subtract(ends).count() == 0


def test_pixel_sky_round_trip(spark, sf001):
    sky = catalog.pixel_to_sky(spark, sf001)
    ref = spark.read.parquet(f"{sf001}/ref_stars.parquet").drop("ra", "dec").join(sky, "star_id")
    lay = spark.read.parquet(f"{sf001}/ccd_layout.parquet").withColumn("ccd_num", F.col("ccd_num").cast("int"))
    from skyweave.functions.geometry import sky_to_local_pixel
    p = sky_to_local_pixel("ra", "dec", "ra0", "dec0", "pixel_scale", "width", "height")
    back = ref.join(lay, "ccd_num").select(
        (p["x_local"] - (F.col("x_pix") - F.col("x_off"))).alias("dx"),
        (p["y_local"] - (F.col("y_pix") - F.col("y_off"))).alias("dy")).toPandas()
    assert back.abs().max().max() < 1e-6


def test_tangent_plane_consistent_with_pixels(spark, sf001):
    tp = catalog.to_tangent_plane(spark, sf001)
    px = catalog.sky_to_pixel(spark, sf001).drop("status")
    lay = spark.read.parquet(f"{sf001}/ccd_layout.parquet").select(F.col("ccd_num").cast("int").alias("ccd_num"),
                                                                   "pixel_scale")
    ref = spark.read.parquet(f"{sf001}/ref_stars.parquet").select("star_id", "ccd_num")
    j = tp.join(px, "star_id").join(ref, "star_id").join(lay, "ccd_num").toPandas()
    assert np.allclose(j.x_local, 2047.5 + j.xi_deg * 3600 / j.pixel_scale)
    assert (j.status == 0).all()


def test_cone_search_brute_force(spark, sf001):
    ref = spark.read.parquet(f"{sf001}/ref_stars.parquet").toPandas()
    ra, dec, radius = float(ref.ra.iloc[0]), float(ref.dec.iloc[0]), 7200.0
    got = set(catalog.cone_search(spark, sf001, ra, dec, radius).toPandas().star_id)
    want = set(ref.star_id[_sep(ra, dec, ref.ra.values, ref.dec.values) * 3600 < radius])
    assert got == want and ref.star_id.iloc[0] in got


def test_neighbors_include_the_star_at_zero(spark, sf001):
    sid = spark.read.parquet(f"{sf001}/ref_stars.parquet").first().star_id
    rows = {r.star_id: r.sep_arcsec for r in catalog.neighbors_of_star(spark, sf001, sid, 5400).collect()}
    assert rows[sid] == 0.0
    assert catalog.neighbors_of_star(spark, sf001, "no_such_star", 5400).count() == 0


def test_overlay_marks_only_covered_points(spark, sf001):
    from skyweave.plans import injection
    ov = injection.overlay_injections(spark, sf001)
    assert ov.count() == ingest.identify_observations(spark, sf001).count()
    assert ov.where("is_injected").groupBy("star_id", "imageid").count().where("count > 1").count() == 0
    rec = injection.inject_and_recover(spark, sf001)
    assert rec.count() == spark.read.parquet(f"{sf001}/injections.parquet").count()
    covered = ov.where("is_injected").groupBy("injection_id").count()
    mismatched = rec.join(covered, "injection_id", "left").fillna(0, ["count"]).where("n_points != count")
    assert mismatched.count() == 0


def test_nearest_plane_far_outside_equals_brute_force(spark):
    from skyweave.operators.matching import nearest_plane
    rng = np.random.default_rng(11)
    n_st = 500
    sx, sy = rng.uniform(1000, 1400, n_st), rng.uniform(2000, 2400, n_st)
    stars = pd.DataFrame({"star_id": [f"s{i}" for i in range(n_st)], "ccd_num": 1, "orig_catid": np.arange(n_st),
                          "x_pix": sx, "y_pix": sy, "mag": 10.0})
    # made-up detections: some near stars, some pushed far off the field, one on a camera without stars
    px = np.concatenate([sx[:50] + 0.3, rng.uniform(-3000, 5000, 200)])
    py = np.concatenate([sy[:50] - 0.2, rng.uniform(-3000, 6000, 200)])
    det = pd.DataFrame({"ccd_num": 1, "imageid": 1, "orig_catid": np.arange(len(px)), "x_pix": px, "y_pix": py})
    det = pd.concat([det, pd.DataFrame({"ccd_num": [2], "imageid": [1], "orig_catid": [0], "x_pix": [1.0],
                                        "y_pix": [1.0]})])
    got = nearest_plane(spark.createDataFrame(det), spark.createDataFrame(stars)).toPandas()
    got = got.set_index(["ccd_num", "orig_catid"]).sort_index()
    d2 = (px[:, None] - sx[None, :]) ** 2 + (py[:, None] - sy[None, :]) ** 2
    for i in range(len(px)):
        j = min(range(n_st), key=lambda k: (d2[i, k], k))
        row = got.loc[(1, i)]
        assert row.star_id == f"s{j}" and abs(row.dist - math.sqrt(d2[i, j])) < 1e-9
    assert got.loc[(2, 0)].star_id is None


def test_nearest_sphere_far_positions_equal_brute_force(spark):
    from skyweave.operators.matching import nearest_sphere
    rng = np.random.default_rng(5)
    # made-up star fields around three pointings, one across RA 0 and one near a pole
    centres = [(0.5, 10.0), (120.0, -40.0), (200.0, 85.0)]
    rows = []
    for c, (ra0, dec0) in enumerate(centres, start=1):
        for k in range(120):
            rows.append((f"s{c}_{k}", c, k, (ra0 + rng.uniform(-3, 3)) % 360, float(np.clip(dec0 + rng.uniform(-3, 3), -90, 90))))
    stars = pd.DataFrame(rows, columns=["star_id", "ccd_num", "orig_catid", "ra", "dec"])
    n = 150
    det = pd.DataFrame({"ccd_num": 1, "imageid": 1, "orig_catid": np.arange(n),
                        "ra": rng.uniform(0, 360, n), "dec": np.degrees(np.arcsin(rng.uniform(-1, 1, n)))})
    got = nearest_sphere(spark.createDataFrame(det), spark.createDataFrame(stars), near_limit_deg=0.5) \
        .toPandas().set_index("orig_catid").sort_index()
    s = _sep(det.ra.values[:, None], det.dec.values[:, None], stars.ra.values[None, :], stars.dec.values[None, :])
    for i in range(n):
        j = min(range(len(stars)), key=lambda k: (s[i, k], stars.ccd_num[k], stars.orig_catid[k]))
        assert got.loc[i].star_id == stars.star_id[j]
        assert abs(got.loc[i].sep_deg - s[i, j]) < 1e-9


def test_lost_frames_do_not_depend_on_chunking(spark, sf001, odd):
    from skyweave.plans import monitoring
    for root in (sf001, odd):
        a = monitoring.lost_frames(spark, root).toPandas().sort_values(["ccd_num", "imageid"]).reset_index(drop=True)
        b = monitoring.lost_frames(spark, root, chunk_frames=2).toPandas().sort_values(
            ["ccd_num", "imageid"]).reset_index(drop=True)
        pd.testing.assert_frame_equal(a, b)
