"""Catalog files by path: names, line numbers in split files, and ingest into a store."""

from __future__ import annotations

import pytest

from skyweave.plans import ingest
from skyweave.session import scratch_path
from skyweave.sources import tables
from tests.conftest import assert_same_rows


def write_files(folder, lines):
    """The table's lines as files, one for each delivery."""
    for (name, at), rows in lines.drop_duplicates().groupby(["file_name", "received_at"]):
        to = folder / f"received_at={at.value // 1000}"
        to.mkdir(parents=True, exist_ok=True)
        (to / name).write_bytes(b"".join(x.encode() + b"\n" for x in rows.sort_values("line_no").line))


@pytest.fixture(scope="module")
def templates(spark, sf0001):
    path = scratch_path(spark, "templates")
    cols = [c.split()[0] for c in tables.TEMPLATE_FILE.split(", ")]
    (tables.ref_stars(spark, sf0001).select(*cols, "ccd_num").repartition("ccd_num").write.partitionBy("ccd_num")
     .option("header", True).csv(path))
    return path


def test_template_files_equal_table(spark, sf0001, templates):
    want = tables.ref_stars(spark, sf0001).toPandas()
    assert_same_rows(tables.template_files(spark, templates).toPandas()[list(want)], want, tol=0)
