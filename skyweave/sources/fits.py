"""FITS catalog files: header values and binary source tables, read in parallel.

Files are listed with Spark's ``binaryFile`` source (one row per file, so
files are spread over tasks) and decoded inside the tasks with NumPy:
header cards are 80-character records, table rows are fixed-width
big-endian records described by ``TFORMn``.  Only the catalog layout of the
camera pipeline is supported: a primary header, a table extension whose
first row holds the image header text (HDU 2 by default) and the source
table (HDU 3 by default).
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# The decoders run in Python workers: ship them by value, so a worker needs
# only NumPy and PyArrow, not this package on its path.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK = 2880
CARD = 80
# Binary table column codes and their NumPy types (big-endian).
TFORM_TYPES = {"L": "i1", "B": "u1", "I": ">i2", "J": ">i4", "K": ">i8", "E": ">f4", "D": ">f8", "A": "S1"}

# Source table columns, in file order: 14 always, the last two optional.
CATALOG_FIELDS = ["number", "ra", "dec", "x_image", "y_image", "mag", "mag_err", "theta", "flags",
                  "ellipticity", "class_star", "background", "fwhm", "vignet", "x_win", "y_win"]


def parse_cards(header: bytes) -> list[tuple[str, str]]:
    """(keyword, value text) of each card with a value; quotes and comments removed."""
    out = []
    for i in range(0, len(header) - CARD + 1, CARD):
        card = header[i:i + CARD].decode("ascii", "replace")
        key = card[:8].strip()
        if key == "END":
            break
        if card[8:10] != "= ":
            continue
        raw = card[10:]
        if raw.lstrip().startswith("'"):
            s = raw.lstrip()[1:]
            end = s.find("'")
            while end >= 0 and s[end + 1:end + 2] == "'":
                end = s.find("'", end + 2)
            value = s[:end if end >= 0 else None].replace("''", "'").rstrip()
        else:
            value = raw.split("/", 1)[0].strip()
        out.append((key, value))
    return out


def _hdus(buf: bytes):
    """Yield (header bytes, data bytes, cards) for each HDU of a FITS file."""
    pos = 0
    n = len(buf)
    while pos + BLOCK <= n:
        start = pos
        while True:
            block = buf[pos:pos + BLOCK]
            pos += BLOCK
            if any(block[i:i + 3] == b"END" and block[i + 3:i + 8].strip() == b"" for i in range(0, BLOCK, CARD)):
                break
            if pos >= n:
                return
        header = buf[start:pos]
        cards = dict(parse_cards(header))
        naxis = int(cards.get("NAXIS", "0"))
        size = 0
        if naxis > 0:
            size = abs(int(cards.get("BITPIX", "8"))) // 8
            for k in range(1, naxis + 1):
                size *= int(cards.get(f"NAXIS{k}", "0"))
            size += int(cards.get("PCOUNT", "0"))
        data = buf[pos:pos + size]
        pos += -(-size // BLOCK) * BLOCK
        yield header, data, cards


def _table_dtype(cards: dict) -> np.dtype:
    fields = []
    for k in range(1, int(cards["TFIELDS"]) + 1):
        form = cards[f"TFORM{k}"].strip()
        digits = "".join(ch for ch in form if ch.isdigit())
        code = form[len(digits):][:1]
        rep = int(digits) if digits else 1
        name = cards.get(f"TTYPE{k}", f"col{k}").strip() or f"col{k}"
        base = TFORM_TYPES[code]
        if code == "A":
            fields.append((name, f"S{rep}"))
        elif rep == 1:
            fields.append((name, base))
        else:
            fields.append((name, base, (rep,)))
    return np.dtype(fields)


def read_table_hdu(buf: bytes, hdu: int) -> np.ndarray:
    """The rows of binary table extension number ``hdu`` (1 = primary)."""
    for i, (_, data, cards) in enumerate(_hdus(buf), start=1):
        if i == hdu:
            if cards.get("XTENSION", "").strip() != "BINTABLE":
                raise ValueError(f"HDU {hdu} is not a binary table")
            dt = _table_dtype(cards)
            rows = int(cards["NAXIS2"])
            return np.frombuffer(data, dtype=dt, count=rows)
    raise ValueError(f"file has no HDU {hdu}")


def _header_rows(batches: Iterator[pa.RecordBatch], keys: Sequence[str], hdu: int) -> Iterator[pa.RecordBatch]:
    wanted = set(keys)
    for b in batches:
        paths, ks, vs = [], [], []
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            table = read_table_hdu(content, hdu)
            text = b"".join(bytes(v) for v in table[table.dtype.names[0]][:1])
            for key, value in parse_cards(text):
                if key in wanted:
                    paths.append(path)
                    ks.append(key)
                    vs.append(value)
        yield pa.RecordBatch.from_pydict({"path": paths, "key": ks, "value": vs})


def read_fits_headers(spark: SparkSession, path: str, keys: Sequence[str] = ("AIRMASS", "JD"),
                      hdu: int = 2) -> DataFrame:
    """Header values of every file under ``path``: one row per file, one column per key.

    Numeric values become doubles (null when a card is missing or not a
    number); the table extension ``hdu`` holds the image header as text in
    its first row.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.fits") \
        .option("recursiveFileLookup", "true").load(path).select("path", "content")
    cards = files.mapInArrow(lambda it: _header_rows(it, list(keys), hdu), "path string, key string, value string")
    wide = cards.groupBy("path").pivot("key", list(keys)).agg(F.first("value"))
    return wide.select(F.regexp_extract("path", r"([^/]+)$", 1).alias("file_name"),
                       *[F.col(k).try_cast("double").alias(k.lower().replace("-", "_")) for k in keys])


CATALOG_SCHEMA = ("file_name string, row_no long, number long, ra double, dec double, x_image double, "
                  "y_image double, mag double, mag_err double, theta double, flags double, ellipticity double, "
                  "class_star double, background double, fwhm double, vignet double, x_win double, y_win double")


def _catalog_rows(batches: Iterator[pa.RecordBatch], hdu: int) -> Iterator[pa.RecordBatch]:
    for b in batches:
        for path, content in zip(b.column("path").to_pylist(), b.column("content").to_pylist()):
            rows = read_table_hdu(content, hdu)
            names = rows.dtype.names
            if len(names) not in (14, 16):
                raise ValueError(f"{path}: expected 14 or 16 columns, found {len(names)}")
            n = len(rows)
            cols = {"file_name": [path.rsplit("/", 1)[-1]] * n, "row_no": np.arange(1, n + 1, dtype="int64")}
            for i, field in enumerate(CATALOG_FIELDS):
                if i < len(names):
                    v = rows[names[i]]
                    # NaN marks an undefined float in FITS tables: it becomes null
                    cols[field] = v.astype("int64") if field == "number" else \
                        pa.array(v.astype("float64"), from_pandas=True)
                else:
                    cols[field] = pa.nulls(n, pa.float64())
            yield pa.RecordBatch.from_pydict(cols)


def read_fits_catalog(spark: SparkSession, path: str, hdu: int = 3) -> DataFrame:
    """Source tables of every FITS file under ``path``, one row per source.

    14-column tables leave ``x_win``, ``y_win`` null.  Files are decoded in
    parallel, one file per record of the ``binaryFile`` listing.
    """
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.fits") \
        .option("recursiveFileLookup", "true").load(path).select("path", "content")
    return files.mapInArrow(lambda it: _catalog_rows(it, hdu), CATALOG_SCHEMA)
