"""Raw-input parsers and stored layouts: exact round trips and read-backs."""

from __future__ import annotations

import os

import pandas as pd
from pyspark.sql import functions as F

from skyweave.plans import files, ingest, search
from skyweave.session import scratch_path
from skyweave.sinks import writers
from skyweave.sources.tables import CATALOG_COLUMNS


def test_catalog_text_files_have_their_own_names(spark, sf001, tmp_path):
    lines = files.format_catalog_text(spark, sf001, out=str(tmp_path / "catalogs"))
    want = {}
    for r in lines.orderBy("orig_catid").collect():
        want.setdefault((r.ccd_num, r.file_name), []).append(r.line)
    found = {(int(p.parent.name.removeprefix("ccd_num=")), p.name): p.read_text().splitlines()
             for p in (tmp_path / "catalogs" / "text").glob("night=*/ccd_num=*/*")}
    assert found == want
    listed = spark.read.parquet(str(tmp_path / "catalogs" / "files"))
    assert {(r.ccd_num, r.file_name): r.n_lines for r in listed.collect()} == {k: len(v) for k, v in want.items()}


def test_convert_text_catalogs_once_per_line(spark, sf001, check_sql):
    got = files.convert_text_catalogs(spark, sf001)
    assert got.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    xy = files.parse_xy_lines(spark, sf001)
    assert xy.count() >= got.count()


def test_frame_manifest_names(spark, sf001):
    m = files.frame_manifest(spark, sf001).toPandas()
    assert m.file_name.is_unique
    ok = m.dropna(subset=["ccd_num"])
    assert len(ok) > 0
    assert all(f"-ccd{int(c)}-{int(i)}.cat" in f for f, c, i in zip(ok.file_name, ok.ccd_num, ok.imageid))


def test_csv_and_json_exports_read_back(spark, sf001):
    from tests.conftest import assert_same_rows
    assert_same_rows(files.export_result_csv(spark, sf001).toPandas(), ingest.frame_summary(spark, sf001).toPandas())
    js = files.export_light_curves_json(spark, sf001).toPandas()
    cc = search.context_curves(spark, sf001).select("star_id", "mag", "timestamp").toPandas()
    assert_same_rows(js, cc)


def test_row_ids_recreate_then_append(spark, sf0001):
    target = scratch_path(spark, "ids-test")
    first = files.load_with_row_ids(spark, sf0001, "recreate", target).toPandas()
    n = len(first)
    assert sorted(first.row_id) == list(range(1, n + 1))
    again = files.load_with_row_ids(spark, sf0001, "append", target).toPandas()
    assert sorted(again.row_id) == list(range(1, 2 * n + 1))
    order = first.sort_values(["ccd_num", "imageid", "orig_catid"]).row_id.tolist()
    assert order == list(range(1, n + 1))


def test_compaction_keeps_every_row(spark, sf001):
    out = files.compact_frames(spark, sf001, ratio=5).toPandas()
    n = spark.read.parquet(f"{sf001}/detections.parquet").count()
    assert out.n_rows.sum() == n
    assert ((out.last_imageid - 1) // 5 + 1 == out.file_group).all()


def test_stored_layouts(spark, sf001):
    obs = ingest.identify_observations(spark, sf001).count()
    for fn in (files.write_observations_by_ccd, files.write_photometry_by_block):
        assert fn(spark, sf001).count() == obs
    by_star = files.write_observations_by_star(spark, sf001, buckets=4).toPandas()
    assert len(by_star) == obs
    cat = by_star.star_id.str.rsplit("_", n=1).str[1].astype(int)
    assert (cat % 4 == by_star.bucket).all()


def test_episode_store_equals_batch(spark, sf0001):
    from tests.conftest import assert_same_rows
    from skyweave.plans import episodes
    store = files.write_episode_store(spark, sf0001).toPandas()
    want = episodes.build_episodes(spark, sf0001).toPandas()
    assert_same_rows(store[want.columns.tolist()], want)


def test_archive_and_ingest_store(spark, sf0001):
    out = scratch_path(spark, "ingest-test")
    res = ingest.ingest_frames(spark, sf0001, out=out)
    n = spark.read.parquet(f"{sf0001}/detections.parquet").select("ccd_num", "imageid", "orig_catid") \
        .distinct().count()
    assert res.count() == n
    local = out[len("file:"):] if out.startswith("file:") else out
    for part in ("ingest", "archive", "observations", "photometry", "frame_summary", "block_counts",
                 "episodes", "episode_points"):
        assert os.path.isdir(os.path.join(local, part)), part
    archive = writers.read_stored(spark, f"{out}/archive")
    assert archive.count() == n and set(CATALOG_COLUMNS) <= set(archive.columns)
    assert pd.Series(archive.select("night").distinct().toPandas().night).str.len().eq(8).all()


def test_catalog_line_formats(spark):
    row = {c: 1.23456 for c in CATALOG_COLUMNS}
    row.update(ccd_num=1, imageid=2, zone=-3, orig_catid=4, timestamp=5, x=-0.5)
    df = spark.createDataFrame([tuple(row[c] for c in CATALOG_COLUMNS)],
                               ", ".join(f"{c} {'long' if c == 'timestamp' else 'int' if c in ('ccd_num', 'imageid', 'zone', 'orig_catid') else 'double'}"
                                         for c in CATALOG_COLUMNS))
    line = writers.catalog_line(df).first().line
    parts = line.split(" ")
    assert parts[:3] == ["1", "2", "-3"] and parts[10] == "-0.5000000000000000" and parts[3] == "1.2346"


def test_stored_queries_equal_computed(spark, sf001):
    from tests.conftest import assert_same_rows
    from skyweave.plans import stored
    out = scratch_path(spark, "store-test")
    ingest.ingest_frames(spark, sf001, out=out)
    a, b, c = 2232100, 2318500, (4096.0, 2048.0, 3000.0)
    pairs = [
        (stored.find_episodes(spark, out, a, b, c), search.find_episodes(spark, sf001, a, b, c)),
        (stored.find_episodes(spark, out, a, b, c, True), search.find_episodes(spark, sf001, a, b, c, True)),
        (stored.count_episodes(spark, out, a, b, c), search.count_episodes(spark, sf001, a, b, c)),
        (stored.episodes_per_star(spark, out, a, b, c), search.episodes_per_star(spark, sf001, a, b, c)),
        (stored.count_episodes_fast(spark, out, a, b, c), search.count_episodes_fast(spark, sf001, a, b, c)),
        (stored.episode_curves(spark, out, a, b, c), search.episode_curves(spark, sf001, a, b, c)),
        (stored.context_curves(spark, out, a, b, c), search.context_curves(spark, sf001, a, b, c)),
        (stored.episode_star_curve(spark, out, None, a, b), search.episode_star_curve(spark, sf001, None, a, b)),
        (stored.abnormal_stars(spark, out, a, b, c), search.abnormal_stars(spark, sf001, a, b, c)),
        (stored.most_active_stars(spark, out, a, b, c, k=4), search.most_active_stars(spark, sf001, a, b, c, k=4)),
    ]
    for got, want in pairs:
        assert_same_rows(got.toPandas(), want.toPandas())
    plan = stored.context_curves(spark, out, a, b, c)._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(night" in plan


def test_episode_store_rerun_of_a_slice_changes_nothing(spark, sf0001):
    from tests.conftest import assert_same_rows
    from skyweave.plans import episodes
    from skyweave.plans.core import Survey
    from skyweave.functions.ids import night_label
    out = scratch_path(spark, "store-rerun")
    raw = spark.read.parquet(f"{sf0001}/detections.parquet").withColumn("_night", night_label("timestamp"))
    nights = [r[0] for r in raw.select("_night").distinct().orderBy("_night").collect()]
    for v, night in enumerate(nights, start=1):
        part = raw.where(F.col("_night") == night).drop("_night")
        for _ in range(2):
            files.append_episode_slice(spark, Survey(spark, sf0001, raw_detections=part), out, v)
    assert_same_rows(files.read_episode_store(spark, out).toPandas()[episodes.ep.EPISODE_COLUMNS],
                     episodes.build_episodes(spark, sf0001).toPandas())


def test_output_is_published_whole_after_a_killed_attempt(spark, tmp_path):
    out = tmp_path / "rows" / "batch_id=0"
    # what a killed writer leaves: a part file of an attempt that never finished
    spark.range(9).write.parquet(str(tmp_path / "rows" / "_attempt-dead"))
    os.remove(tmp_path / "rows" / "_attempt-dead" / "_SUCCESS")
    writers.write_once(spark.range(3), str(out))
    writers.write_once(spark.range(5), str(out))
    assert spark.read.parquet(str(tmp_path / "rows")).count() == 3


def test_frames_added_later_show_in_the_next_query(spark, sf0001, tmp_path):
    from skyweave.plans import ingest
    for t in ("ref_stars", "ccd_layout", "detections"):
        spark.read.parquet(f"{sf0001}/{t}.parquet").write.parquet(str(tmp_path / f"{t}.parquet"))
    root, before = str(tmp_path), ingest.frame_summary(spark, str(tmp_path)).count()
    later = spark.read.parquet(f"{sf0001}/detections.parquet").withColumn("imageid", F.col("imageid") + 100_000)
    later.write.mode("append").parquet(f"{root}/detections.parquet")
    assert ingest.frame_summary(spark, root).count() == 2 * before


def test_episode_store_loaded_call_by_call(spark, sf0001, tmp_path):
    from skyweave.plans import episodes, files
    times = sorted(r[0] for r in spark.read.parquet(f"{sf0001}/detections.parquet").select("timestamp").distinct().collect())
    cuts = [times[0], times[len(times) // 3], times[len(times) // 2], times[-1] + 1]
    for part in zip(cuts, cuts[1:]):
        got = files.write_episode_store(spark, sf0001, str(tmp_path / "store"), [part])
    want = episodes.build_episodes(spark, sf0001)
    cols = ["episode_id", "t_begin", "t_end", "n_points"]
    assert sorted(map(tuple, got.select(cols).collect())) == sorted(map(tuple, want.select(cols).collect()))


def test_reloading_a_table_replaces_its_rows(spark, sf0001, tmp_path):
    from skyweave.plans import files
    n = files.load_with_row_ids(spark, sf0001, "recreate", str(tmp_path / "t")).count()
    again = files.load_with_row_ids(spark, sf0001, "recreate", str(tmp_path / "t"))
    assert again.count() == n and again.agg(F.max("row_id")).first()[0] == n
    assert files.load_with_row_ids(spark, sf0001, "append", str(tmp_path / "t")).count() == 2 * n


def test_json_keeps_null_magnitudes(spark, tmp_path):
    writers.export_json(spark.sql("SELECT 'a' AS star_id, CAST(NULL AS DOUBLE) AS mag"), str(tmp_path / "j"))
    assert [r[0] for r in spark.read.text(str(tmp_path / "j")).collect()] == ['{"star_id":"a","mag":null}']
