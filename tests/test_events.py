"""Transients, periodic stars, thresholds and identifications against plain computations."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyweave.operators.linking import connected_groups
from skyweave.plans import candidates, injection, periods, transients, vanished
from skyweave.plans.reference import with_core


def groups_by_union_find(links):
    head = {}

    def find(x):
        while head.setdefault(x, x) != x:
            x = head[x]
        return x

    for a, b in links:
        a, b = find(a), find(b)
        head[max(a, b)] = min(a, b)
    return {x: find(x) for x in head}


def test_long_chains_equal_union_find(spark):
    """Chains in order, in reverse and shuffled, with branches, repeated links and self links."""
    rng = random.Random(5)
    links = [(i, i + 1) for i in range(300)] + [(1000 - i, 999 - i) for i in range(300)]
    names = rng.sample(range(2000, 9000), 200)
    links += list(zip(names[:-1], names[1:], strict=True)) + [(5, 5), (7, 8), (20_000, 20_000)]
    links += [(rng.choice(names), 30_000 + i) for i in range(40)]
    got = {r.node: r.group for r in connected_groups(spark.createDataFrame(links, "a long, b long")).collect()}
    want = groups_by_union_find([e for e in links if e[0] != e[1]])
    assert got == want


def test_no_links(spark):
    assert connected_groups(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_transients_equal_sql(spark, check_sql, request, folder):
    root = request.getfixturevalue(folder)
    assert len(check_sql(transients.confirm_transients(spark, root), with_core(transients.CONFIRM_TRANSIENTS_SQL), root))


def test_transient_points(spark, tmp_path):
    """A slow drift stays one transient although its ends lie apart; a lost frame ends it."""
    rows = [(1, f, 1, f * 15, 100 + f * 1.4, 50.0, None) for f in range(1, 30)]
    rows += [(1, f, 1, f * 15, 100 + f * 1.4, 50.0, 9.5) for f in range(31, 33)]
    rows += [(2, 5, 1, 75, 101.4, 50.0, 8.0), (1, 2, 2, 30, 102.9, 50.0, 12.0), (1, 40, 1, 600, 9.0, 9.0, 1.0)]
    c = spark.createDataFrame(rows, "ccd_num int, imageid int, orig_catid int, timestamp long, x_pix double, y_pix double, mag double")
    got = {r.first_imageid: r for r in transients.summarize_transients(transients.transient_points(c)).collect()}
    assert set(got) == {1, 31} and got[1].n_points == 30 and got[1].n_frames == 29 and got[1].peak_mag == 12 and got[31].n_frames == 2
    singles = transients.transient_points(c, least_frames=1)
    assert singles.count() == len(rows)
    assert transients.transient_points(c.limit(0)).count() == 0


def direct_search(t, m, span):
    js = np.arange(max(1, -(-4 * span // 3600)), 4 * span // 60 + 1)
    d = m - m.mean()
    size = abs(np.exp(-2j * np.pi * np.outer(js / (4 * span), t)) @ d)
    return js, 2 * size**2 / (len(d) * (d**2).sum()), 2 * size / len(d)


@pytest.mark.parametrize("most", [1 << 25, 0])
def test_strongest_period(most, monkeypatch):
    """The transform, and direct sums for long spans, find what every trial in turn finds."""
    monkeypatch.setattr(periods, "MOST_STEPS", most)
    rng = np.random.default_rng(2)
    for _ in range(20):
        t = np.sort(rng.choice(400, 60, replace=False)) * rng.choice([1, 15]) + 777
        span, truth = int(np.ptp(t)) + 30, rng.uniform(90, 300)
        m = 12 + 0.3 * np.sin(2 * np.pi * t / truth) + rng.normal(size=60) * 0.05
        js, power, amplitude = direct_search(t, m, span)
        period, p, a = periods.strongest_period(t, m, span)
        at = int(np.flatnonzero(np.isclose(4 * span / js, period))[0])
        assert p == pytest.approx(power.max()) == pytest.approx(power[at]) and a == pytest.approx(amplitude[at])
    assert periods.strongest_period(t, m, 10) is None


def test_periodic_stars_of_the_survey(spark, sf001):
    got = periods.find_periodic_stars(spark, sf001).toPandas().set_index("star_id")
    curves = periods.survey_of(spark, sf001).observations.where("mag_norm is not null").select("star_id", "ccd_num", "timestamp", "mag_norm").toPandas()
    spans = spark.read.parquet(f"{sf001}/detections.parquet").groupBy("ccd_num").agg((F.max("timestamp") - F.min("timestamp")).alias("s")).toPandas()
    spans, found = dict(zip(spans.ccd_num, spans.s, strict=True)), 0
    for (star, ccd), c in list(curves.groupby(["star_id", "ccd_num"]))[::20]:
        if len(c) >= 10 and np.ptp(c.mag_norm) > 0.0001:
            _, power, _ = direct_search(c.timestamp.to_numpy(), c.mag_norm.to_numpy(), int(spans[ccd]))
            assert got.power[star] == pytest.approx(power.max(), rel=1e-6) and got.n_points[star] == len(c)
            found += 1
    assert found > 5


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_efficiency_equals_sql(spark, check_sql, request, folder):
    root = request.getfixturevalue(folder)
    got = check_sql(injection.detection_efficiency(spark, root, [2, 3, 3, 4, 5]), with_core(injection.DETECTION_EFFICIENCY_SQL), root)
    recovered = injection.inject_and_recover(spark, root).where("recovered").count()
    assert got[got.k == 3].n_recovered.sum() == recovered


def test_nearest_known_star(spark):
    """Right ascension wraps, near the poles true separations count, ties go to the lowest id."""
    rng = np.random.default_rng(4)
    spots = [(0.0, 0.0), (359.999, 10.0), (120.0, 89.999), (10.0, -89.9995), (200.0, 45.0)]
    stars = [(i, float((ra + rng.normal() * 0.004 / max(np.cos(np.radians(dec)), 1e-4)) % 360), float(np.clip(dec + rng.normal() * 0.004, -90, 90)), 9.0, 0.5)
             for i, (ra, dec) in enumerate(spots * 60)]
    stars += [(1000, 50.0, 5.0, 1.0, None), (999, 50.0, 5.0, 2.0, None)]
    places = [("star", f"p{i}", ra, dec) for i, (ra, dec) in enumerate(spots)] + [("transient", "t", None, None), ("star", "tie", 50.0, 5.0)]
    got = candidates.nearest_known(spark.createDataFrame(places, "kind string, id string, ra double, dec double"),
                                   spark.createDataFrame(stars, "survey_id long, ra double, dec double, survey_mag double, color double")).collect()

    def apart(a, b):
        (r1, d1), (r2, d2) = np.radians(a), np.radians(b)
        h = np.sin((d2 - d1) / 2) ** 2 + np.cos(d1) * np.cos(d2) * np.sin((r2 - r1) / 2) ** 2
        return np.degrees(2 * np.arcsin(np.sqrt(h))) * 3600

    assert len(got) == len(places)
    for r in got:
        near = sorted((apart((r.ra, r.dec), s[1:3]), s[0]) for s in stars) if r.ra is not None else []
        if near and near[0][0] < 20:
            assert r.survey_id == near[0][1] and r.sep_arcsec == pytest.approx(near[0][0], abs=1e-6)
        else:
            assert r.survey_id is None and r.sep_arcsec is None
    assert sum(r.survey_id is not None for r in got) >= 5


def test_candidates_name_every_variable_star_and_transient(spark, sf001):
    got = candidates.identify_candidates(spark, sf001).toPandas()
    assert not got.duplicated(["kind", "id"]).any() and (got[got.survey_id.notna()].sep_arcsec < 20).all()
    assert (got.kind == "transient").sum() == transients.confirm_transients(spark, sf001).count()
    assert got[got.kind == "star"].survey_id.notna().mean() > 0.9


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_vanished_stars_equal_sql(spark, check_sql, request, folder):
    root = request.getfixturevalue(folder)
    got = check_sql(vanished.find_vanished_stars(spark, root), with_core(vanished.FIND_VANISHED_STARS_SQL), root)
    assert got.came_back.any() and not got.came_back.all()
