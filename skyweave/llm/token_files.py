"""Token-id files with constant-time access by document.

Documents are written in ascending doc_id order as shards: a payload of raw ids (16-bit
where the vocabulary allows it, else 32-bit, little-endian) and an index. The index is
a minimal perfect hash: each level hashes the remaining keys to a bit array and settles
those that are alone in their place; a settled key's slot is the number of bits set
before its own. A slot stores a fingerprint, which tells absent keys, and the position
of the document.
"""

from __future__ import annotations

import functools
import io
import uuid

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.llm.store import materialize, read_runs, small_batches
from skyweave.llm.tokens import library_encoder, tokenizer_file
from skyweave.session import scratch_path
from skyweave.storage import open_store

#: Limits of a shard, which bound the memory of its writer and of its index.
MOST_DOCS, MOST_IDS = 1_000_000, 1 << 28
#: Key that stands for a null doc_id, which sorts first.
NULL_KEY = -(2**63)


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """64-bit hash of integer keys."""
    with np.errstate(over="ignore"):
        x = keys.astype(np.int64).view(np.uint64) + np.uint64((seed + 1) * 0x9E3779B97F4A7C15 % 2**64)
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        return x ^ (x >> np.uint64(31))


class PerfectHash:
    """Maps n distinct integer keys to the slots 0 to n - 1. Other keys get any slot, or -1."""

    def __init__(self, bits: np.ndarray, sizes: np.ndarray):
        self.bits, self.sizes = bits, sizes
        self._before = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        levels, sizes = [], []
        while len(keys):
            size = -(-max(64, 2 * len(keys)) // 64) * 64
            at = _mix(keys, len(sizes)) % np.uint64(size)
            alone = np.bincount(at.astype(np.int64), minlength=size) == 1
            levels.append(np.packbits(alone, bitorder="little").view("<u8"))
            sizes.append(size)
            keys = keys[~alone[at.astype(np.int64)]]
        return cls(np.concatenate([*levels, np.zeros(0, "<u8")]), np.array(sizes, np.int64))

    def slots(self, keys: np.ndarray) -> np.ndarray:
        out, left, start = np.full(len(keys), -1), np.arange(len(keys)), 0
        for seed, size in enumerate(self.sizes.tolist()):
            at = start + (_mix(keys[left], seed) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[at // 64], (at % 64).astype(np.uint64)
            hit = (word >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (self._before[at // 64] + below)[hit]
            left, start = left[~hit], start + size
        return out


def _fingerprints(keys: np.ndarray) -> np.ndarray:
    return (_mix(keys, 1 << 20) >> np.uint64(32)).astype(np.uint32)


def _write_shard(folder: str, docs: list[tuple[int, int]], payload: str, width: int) -> dict:
    """Write the index of a shard; docs: key and number of ids of each document, in order."""
    keys, sizes = (np.array(x, np.int64) for x in zip(*docs, strict=True))
    distinct, first, copies = np.unique(keys, return_index=True, return_counts=True)
    table = PerfectHash.build(distinct)
    at = np.argsort(table.slots(distinct))
    fs, inner = open_store(folder)
    with fs.open_output_stream(f"{inner}/{payload}.index") as f:
        np.savez(buffer := io.BytesIO(), bits=table.bits, sizes=table.sizes, width=width, first=first[at], copies=copies[at],
                 fingerprints=_fingerprints(distinct[at]), bounds=np.concatenate([[0], np.cumsum(sizes)]))
        f.write(buffer.getvalue())
    return {"shard": f"{folder}/{payload}", "first_key": int(keys[0]), "docs": len(docs), "ids": int(sizes.sum())}


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0) -> DataFrame:
    """Encode ``docs`` (doc_id, text) and write shards to ``folder``; returns the list of shards.

    Null texts count as empty; each document ends with ``end_id``. Rows with equal
    doc_id lie side by side, null ids first. The list (shard, first_key, docs, ids,
    start: ids in earlier shards) is kept in the shared folder and names only files of
    completed tasks.
    """
    from tokenizers import Tokenizer

    width = 2 if max(Tokenizer.from_file(tokenizer).get_vocab_size(), end_id + 1) <= 1 << 16 else 4

    def run(batches):
        fs, inner = open_store(folder)
        fs.create_dir(inner)
        encoder, end = library_encoder(tokenizer), np.array([end_id], "<u4").tobytes()
        f, name, held, ids = None, "", [], 0

        def close():
            f.close()
            return pa.RecordBatch.from_pylist([_write_shard(folder, held, name, width)])

        for b in small_batches(batches):
            for key, data in zip(b["doc_id"].to_pylist(), encoder.encode(b["text"].to_pylist()), strict=True):
                key = NULL_KEY if key is None else key
                # copies of a key stay in one shard
                if f and (len(held) >= MOST_DOCS or ids >= MOST_IDS) and held[-1][0] != key:
                    yield close()
                    f = None
                if f is None:
                    name, held, ids = f"ids-{uuid.uuid4().hex}", [], 0
                    f = fs.open_output_stream(f"{inner}/{name}")
                row = np.frombuffer(data + end, "<u4")
                f.write(row.astype(f"<u{width}").tobytes())
                held.append((key, len(row)))
                ids += len(row)
        if f:
            yield close()

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    shards = materialize(rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
                         .mapInArrow(run, "shard string, first_key long, docs long, ids long"), "shards")
    # one row per shard
    before = Window.orderBy("first_key").rowsBetween(Window.unboundedPreceding, -1)
    return shards.withColumn("start", F.coalesce(F.sum("ids").over(before), F.lit(0)))


@functools.lru_cache(2)
def _open_shard(shard: str):
    fs, inner = open_store(shard)
    with fs.open_input_stream(f"{inner}.index") as f:
        index = dict(np.load(io.BytesIO(f.read())))
    return fs.open_input_file(inner), index, PerfectHash(index["bits"], index["sizes"])


def fetch_tokens(shards: DataFrame, keys: DataFrame) -> DataFrame:
    """The documents with the given doc_ids (distinct): doc_id, start, n_tokens and ids (unsigned 32-bit, little-endian).

    start counts the ids of all documents before. Absent keys give no row, and a doc_id
    that several documents share gives one for each.
    """
    listed = shards.select("first_key", "shard", "start", "ids").orderBy("first_key").collect()  # one row per shard
    firsts, names = np.array([r["first_key"] for r in listed], np.int64), [r["shard"] for r in listed]
    starts = [r["start"] for r in listed]

    def route(batches):
        for b in batches:
            key = np.array([NULL_KEY if k is None else k for k in b["doc_id"].to_pylist()], np.int64)
            at = np.searchsorted(firsts, key, "right") - 1
            yield pa.RecordBatch.from_pydict({"at": at[at >= 0], "key": key[at >= 0]})

    def read(batches):
        for b in batches:
            ats, all_keys = b["at"].to_numpy(), b["key"].to_numpy()
            for at in np.unique(ats):
                file, index, table = _open_shard(names[at])
                keys, width = all_keys[ats == at], int(index["width"])
                slots = table.slots(keys)
                known = (slots >= 0) & (index["fingerprints"][slots] == _fingerprints(keys))
                keys, slots = keys[known], slots[known]
                copies = index["copies"][slots]
                doc = np.repeat(index["first"][slots], copies) + np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
                begin, size = index["bounds"][doc], index["bounds"][doc + 1] - index["bounds"][doc]
                ids = [np.frombuffer(x, f"<u{width}").astype("<u4").tobytes() for x in read_runs(file, begin * width, size * width)]
                key = np.repeat(keys, copies)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(key, mask=key == NULL_KEY), pa.array(begin + starts[at]), pa.array(size), pa.array(ids, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "ids"])

    routed = keys.select(F.col("doc_id").cast("long").alias("doc_id")).distinct().mapInArrow(route, "at long, key long")
    # by number: keys are small, but the payloads behind them are not
    tasks = max(keys.sparkSession.sparkContext.defaultParallelism, sum(r["ids"] for r in listed) >> 25)
    return (routed.repartitionByRange(tasks, "at", "key").sortWithinPartitions("at", "key")
            .mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary"))


def stored_tokens(spark: SparkSession, root: str, tokenizers: str | None = None, folder: str | None = None) -> DataFrame:
    """Write every document's ids to token files and fetch each by its doc_id."""
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    shards = write_token_files(docs, tokenizer_file("byte_bpe_50k.json", tokenizers), folder or scratch_path(spark, "token-files"))
    return fetch_tokens(shards, docs).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
