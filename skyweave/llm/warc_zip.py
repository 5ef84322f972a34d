"""Web archives packed in ZIP files: writing pages, and reading records in place.

An archive holds two stored (uncompressed) members: ``archive/data.warc.gz`` with one
gzip member per record, and ``indexes/offsets.bin`` with the records' offsets. Readers
parse the central directory, with its ZIP64 fields, find where the members lie in the
file, cut the records into runs by the index and read those byte ranges on their own;
nothing is extracted.
"""

from __future__ import annotations

import base64
import gzip
import struct
import uuid
import zipfile
import zlib
from collections.abc import Iterator
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.store import materialize
from skyweave.session import scratch_path
from skyweave.storage import open_store

DATA, INDEX = "archive/data.warc.gz", "indexes/offsets.bin"
#: Payloads from this size on are stored once.
LEAST_SHARED = 1000


def with_revisits(pages: DataFrame, least: int = LEAST_SHARED) -> DataFrame:
    """Add payload_digest (hex SHA-1), payload_bytes and refers_to to pages (page_id, url, html).

    Of pages with equal payloads of at least ``least`` bytes, the one with the largest
    page_id is stored; the others get its page_id in refers_to. Pages that share this
    largest id are all stored, and so is a group without any page_id.
    """
    rows = pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html")).select(
        "*", F.sha1(F.col("html").cast("binary")).alias("payload_digest"),
        F.octet_length("html").cast("long").alias("payload_bytes"))
    # digests of repeated payloads only; written out so that a very common one can be split in the join
    held = materialize(rows.filter(F.col("payload_bytes") >= least).groupBy("payload_digest")
                       .agg(F.max("page_id").alias("holder"), F.count("*").alias("n")).filter("n > 1").drop("n"), "payloads")
    other = F.coalesce(F.col("page_id") != F.col("holder"), F.col("holder").isNotNull())
    return (rows.join(held, "payload_digest", "left")
            .withColumn("refers_to", F.when(other, F.col("holder"))).drop("holder"))


def _record(page: dict, date: str) -> bytes:
    """A response record, or a revisit record with the headers of its response only."""
    payload = b"" if page["refers_to"] is not None else page["html"].encode()
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {page['payload_bytes']}\r\n\r\n"
    head = ["WARC/1.1", f"WARC-Type: {'response' if page['refers_to'] is None else 'revisit'}", f"WARC-Date: {date}",
            f"WARC-Record-ID: <urn:{f'page:{page["page_id"]}' if page['page_id'] is not None else f'uuid:{uuid.uuid4()}'}>",
            "WARC-Payload-Digest: sha1:" + base64.b32encode(bytes.fromhex(page["payload_digest"])).decode(),
            "Content-Type: application/http; msgtype=response", f"Content-Length: {len(http) + len(payload)}"]
    if page["url"] is not None:  # characters that would end the header are escaped
        head.append("WARC-Target-URI: " + quote(page["url"], safe="%/:=&?~#+!$,;'@()*[]"))
    if page["refers_to"] is not None:
        head += [f"WARC-Refers-To: <urn:page:{page['refers_to']}>",
                 "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return ("\r\n".join(head) + "\r\n\r\n" + http).encode() + payload + b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str, most_bytes: int = 256 << 20,
                   date: str = "1970-01-01T00:00:00Z") -> DataFrame:
    """Write the rows of ``with_revisits`` to ZIP archives in ``folder``; returns the archives' paths.

    Each task writes files of its own, of about ``most_bytes``. The returned list, kept
    in the shared folder, names only files of tasks that completed, so a repeated task
    leaves nothing that is read twice.
    """
    def run(batches):
        fs, inner = open_store(folder)
        fs.create_dir(inner)
        rows = (r for b in batches for r in b.to_pylist())
        page = next(rows, None)
        while page is not None:
            name, offsets, at = f"pages-{uuid.uuid4().hex}.zip", [], 0
            with fs.open_output_stream(f"{inner}/{name}") as f, zipfile.ZipFile(f, "w", zipfile.ZIP_STORED) as z:
                with z.open(DATA, "w", force_zip64=True) as data:
                    while page is not None and at < most_bytes:
                        offsets.append(at)
                        at += data.write(gzip.compress(_record(page, date), 6, mtime=0))
                        page = next(rows, None)
                z.writestr(INDEX, np.array([*offsets, at], "<u8").tobytes())
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "records": [len(offsets)]})

    return materialize(pages.select("page_id", "url", "html", "payload_digest", "payload_bytes", "refers_to")
                       .mapInArrow(run, "path string, records long"), "archives")


def zip_members(file) -> dict[str, tuple[int, int]]:
    """Start and size of the data of each stored member of an open ZIP file.

    Compressed members are left out: their bytes can't be read in place.
    """
    size = file.size()
    start = max(0, size - 65557 - 20)  # the end record and the longest comment, and the ZIP64 locator before it
    tail = file.read_at(size - start, start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("not a ZIP archive: no end of central directory")
    length, at = struct.unpack_from("<II", tail, end + 12)
    if end >= 20 and tail[end - 20 : end - 16] == b"PK\x06\x07":
        (end64,) = struct.unpack_from("<Q", tail, end - 12)
        length, at = struct.unpack_from("<QQ", file.read_at(56, end64), 40)
    entries, found, i = file.read_at(length, at), {}, 0
    while entries[i : i + 4] == b"PK\x01\x02":
        method, = struct.unpack_from("<H", entries, i + 10)
        packed, plain, n, extra, comment = struct.unpack_from("<IIHHH", entries, i + 20)
        header, = struct.unpack_from("<I", entries, i + 42)
        name = entries[i + 46 : i + 46 + n].decode()
        j, stop = i + 46 + n, i + 46 + n + extra
        while j + 4 <= stop:
            kind, width = struct.unpack_from("<HH", entries, j)
            if kind == 1:  # holds, in this order, only the values that don't fit above
                values = iter(struct.unpack_from(f"<{width // 8}Q", entries, j + 4))
                plain = next(values) if plain == 0xFFFFFFFF else plain
                packed = next(values) if packed == 0xFFFFFFFF else packed
                header = next(values) if header == 0xFFFFFFFF else header
            j += 4 + width
        if method == 0:
            n_local, extra_local = struct.unpack("<HH", file.read_at(4, header + 26))
            found[name] = header + 30 + n_local + extra_local, packed
        i = stop + comment
    return found


def _fields(lines: bytes) -> dict[str, str]:
    pairs = (x.split(": ", 1) for x in lines.decode(errors="replace").split("\r\n")[1:])
    return {k.lower(): v for k, v in (p for p in pairs if len(p) == 2)}


def _read_record(data: bytes) -> dict:
    head, _, rest = data.partition(b"\r\n\r\n")
    warc = _fields(head)
    http, _, payload = rest[: int(warc["content-length"])].partition(b"\r\n\r\n")

    def page(name: str) -> int | None:
        value = warc.get(name, "")
        return int(value[10:-1]) if value.startswith("<urn:page:") else None

    revisit = warc["warc-type"] == "revisit"
    return {"page_id": page("warc-record-id"), "url": warc.get("warc-target-uri"), "record_type": warc["warc-type"],
            "refers_to": page("warc-refers-to"), "payload": None if revisit else payload,
            "payload_bytes": int(_fields(http).get("content-length", 0)) if revisit else len(payload),
            "payload_digest": base64.b32decode(warc["warc-payload-digest"][5:]).hex()}


def _gzip_members(data: bytes) -> Iterator[bytes]:
    while data:
        one = zlib.decompressobj(31)
        yield one.decompress(data)
        data = one.unused_data


def read_archives(archives: DataFrame, run_bytes: int = 4 << 20) -> DataFrame:
    """The records of archives (column ``path``): page_id, url, record_type, refers_to, payload, payload_bytes, payload_digest.

    Revisits have no payload; payload_bytes and payload_digest are those of the page
    they stand for. Runs of about ``run_bytes`` are spread over the cluster. An archive
    without index is read as one run.
    """
    def locate(batches):
        for b in batches:
            for path in b["path"].to_pylist():
                fs, inner = open_store(path)
                with fs.open_input_file(inner) as f:
                    members = zip_members(f)
                    start, size = members[DATA]
                    at = np.array([0, size], "u8")
                    if INDEX in members:
                        at = np.frombuffer(f.read_at(members[INDEX][1], members[INDEX][0]), "<u8")
                cuts = np.unique(np.searchsorted(at, np.arange(0, size, run_bytes)))
                edges = np.unique(np.append(at[cuts], size)).astype(np.int64)
                yield pa.RecordBatch.from_pydict(
                    {"path": [path] * (len(edges) - 1), "start": edges[:-1] + start, "size": np.diff(edges)})

    def read(batches):
        for b in batches:
            for r in b.to_pylist():
                fs, inner = open_store(r["path"])
                with fs.open_input_file(inner) as f:
                    data = f.read_at(r["size"], r["start"])
                yield pa.RecordBatch.from_pylist([_read_record(x) for x in _gzip_members(data)], schema=schema)

    schema = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("payload", pa.binary()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string())])
    runs = materialize(archives.select("path").mapInArrow(locate, "path string, start long, size long"), "runs")
    # by number: these rows are small, but what they stand for is not
    tasks = max(1, min(runs.count(), max(runs.sparkSession.sparkContext.defaultParallelism, runs.count() // 16)))
    return runs.repartition(tasks, "path", "start").mapInArrow(
        read, "page_id long, url string, record_type string, refers_to long, payload binary, payload_bytes long, payload_digest string")


def archive_pages(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Archive every page and read the archives back.

    Digest and size of a response are taken anew from the payload that was read. A null
    page has an empty payload.
    """
    pages = with_revisits(spark.read.parquet(f"{root}/pages.parquet"))
    records = read_archives(write_archives(pages, folder or scratch_path(spark, "page-archives")))
    return records.select("page_id", F.coalesce(F.octet_length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
                          F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")
