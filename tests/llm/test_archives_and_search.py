from __future__ import annotations

import hashlib
import io
import zipfile

import numpy as np
import pyarrow as pa

from skyweave.llm.exact_search import exact_top_k, quantize
from skyweave.llm.warc_zip import read_archives, with_revisits, write_archives, zip_members


def test_pages_come_back_and_equal_ones_are_stored_once(spark, tmp_path):
    big, rows = "é" * 600, []
    rows = [(1, "http://a/", big), (2, "http://b/\r\nX: y", big), (3, None, big), (4, "u", "small"), (5, "u", "small"),
            (6, "u", None), (7, "u", ""), (None, "u", big), (8, "u", "x" * 3_000_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    archives = write_archives(with_revisits(pages), str(tmp_path / "a"), most_bytes=500)
    got = {r["page_id"]: r for r in read_archives(archives, run_bytes=300).collect()}
    assert len(got) == len(rows)
    for page, _, html in rows:
        data, r = (html or "").encode(), got[page]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(data), hashlib.sha1(data).hexdigest())
        revisit = html == big and page != 3
        assert (r["record_type"], r["refers_to"]) == (("revisit", 3) if revisit else ("response", None))
        assert r["payload"] == (None if revisit else data)
    assert read_archives(write_archives(with_revisits(pages.limit(0)), str(tmp_path / "b"))).count() == 0


def test_zip64_directory_is_read():
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        with z.open("big", "w", force_zip64=True) as f:
            f.write(b"stored data")
        z.writestr("packed", b"x" * 100, zipfile.ZIP_DEFLATED)
        z.comment = b"a comment"
    members = zip_members(pa.PythonFile(io.BytesIO(buffer.getvalue()), mode="r"))
    start, size = members["big"]
    assert buffer.getvalue()[start : start + size] == b"stored data" and "packed" not in members


def test_search_against_all_products(spark):
    rng = np.random.default_rng(1)
    rows = [(i, rng.integers(-3, 4, 4).astype(float).tolist()) for i in range(300)]  # few values make many ties
    rows += [(0, [9.0] * 4), (400, None), (401, [None, 1.0, 1.0, 1.0]), (402, [float("nan")] * 4), (403, []), (404, [1.0])]
    v = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    got = {}
    for r in exact_top_k(v.filter("vec_id % 50 = 0"), v, 5).orderBy("query_id", "rank").collect():
        got.setdefault(r["query_id"], []).append((-r["score"], r["vec_id"]))
    known = {r["vec_id"]: np.array(r["v"]) for r in v.collect() if len(r["v"]) == 4}
    assert set(got) == {i for i in known if i % 50 == 0} and 404 not in got
    for q, best in got.items():
        assert best == sorted((-int(known[q] @ x), i) for i, x in known.items() if i != q)[:5]
    assert exact_top_k(v.limit(0), v, 5).count() == 0 and exact_top_k(v, v.limit(0), 5).count() == 0


def test_search_broadcasts_no_tiles(spark):
    """Copies of the query tiles grow with both tables and must not gather in one process."""
    rows = [(i, [float(i % 7) * 10.0**(i % 5), -128.0 / 256]) for i in range(100)]
    v = quantize(spark.createDataFrame(rows, "vec_id long, embedding array<double>"))
    best = exact_top_k(v.filter("vec_id % 50 = 0"), v, 1)
    plan = best._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan
    known = {r["vec_id"]: np.array(r["v"]) for r in v.collect()}
    for r in best.collect():
        assert r["score"] == max(int(known[r["query_id"]] @ x) for i, x in known.items() if i != r["query_id"])
