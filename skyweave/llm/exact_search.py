"""Exact top-k search by integer inner product.

Vectors are packed into tiles. Every tile of queries meets every tile of candidates
in one matrix product; each product keeps only the k best per query, and the short
lists are merged level by level.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.llm.store import materialize

#: Vectors of a tile of queries and of candidates, and lists merged at a time.
QUERY_TILE, SHARD_TILE, FAN_IN = 2048, 8192, 64


def quantize(vectors: DataFrame, scale: int = 256, vector: str = "embedding") -> DataFrame:
    """vec_id and ``v``, the components as ``floor(scale * x)``.

    Leaves out rows without an id, without components, or with a null or non-finite
    one. A repeated vec_id counts once, with its smallest vector.
    """
    x = F.col(vector).cast("array<double>")
    finite = F.forall(x, lambda e: e.isNotNull() & ~F.isnan(e) & (F.abs(e) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.col(vector).isNotNull() & (F.size(x) > 0) & finite)
            .select("vec_id", F.transform(x, lambda e: F.floor(e * scale)).alias("v"))
            .groupBy("vec_id").agg(F.min("v").alias("v")))


def _tiles(vectors: DataFrame, size: int, n: int) -> DataFrame:
    """One row for about ``size`` vectors of equal length: tile number, dimension, ids and values as bytes.

    Values take the smallest integer type that holds all of the row's.
    """
    count = max(1, -(-n // size))

    def pack(batches):
        held: dict[tuple[int, int], list] = {}

        def row(key):
            ids, values = zip(*held.pop(key), strict=True)
            x = np.array(values, "<i8")
            kind = next(t for t in ("<i1", "<i2", "<i4", "<i8") if np.iinfo(t).min <= x.min() and x.max() <= np.iinfo(t).max)
            return {"tile": key[0], "dim": key[1], "ids": np.array(ids, "<i8").tobytes(), "values": x.astype(kind).tobytes()}

        for b in batches:
            out = []
            for t, i, v in zip(b["tile"].to_pylist(), b["vec_id"].to_pylist(), b["v"].to_pylist(), strict=True):
                held.setdefault((t, len(v)), []).append((i, v))
                if len(held[t, len(v)]) == 2 * size:
                    out.append(row((t, len(v))))
            if out:
                yield pa.RecordBatch.from_pylist(out, schema=schema)
        for key in list(held):
            yield pa.RecordBatch.from_pylist([row(key)], schema=schema)

    schema = pa.schema([("tile", pa.int64()), ("dim", pa.int32()), ("ids", pa.binary()), ("values", pa.binary())])
    tile = F.pmod(F.xxhash64("vec_id"), F.lit(count))
    return (vectors.withColumn("tile", tile).repartition(count, "tile").sortWithinPartitions("tile", "vec_id")
            .mapInArrow(pack, "tile long, dim int, ids binary, values binary"))


def _matrix(values: bytes, dim: int, n: int) -> np.ndarray:
    """The ``n`` vectors of a tile."""
    return np.frombuffer(values, f"<i{len(values) // (dim * n)}").reshape(n, dim).astype(np.int64)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to the smaller id; ``ids`` ascends."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, equal = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        at = np.concatenate([above, equal[: k - len(above)]])
    else:
        at = np.arange(len(scores))
    return at[np.lexsort((ids[at], -scores[at]))]


def exact_top_k(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """The k candidates with the highest inner product for each query.

    Both inputs hold vec_id and integer components ``v``; a query is no candidate of
    its own, and only vectors of its length are. Returns query_id, rank from 1, vec_id
    and score; ties go to the smaller vec_id. Fewer than k candidates give fewer rows.
    """
    n_queries, n = queries.count(), vectors.count()
    q = materialize(_tiles(queries, QUERY_TILE, n_queries), "query-tiles")
    s = materialize(_tiles(vectors, SHARD_TILE, n), "vector-tiles")
    shards = -(-n // SHARD_TILE)

    def products(batches):
        for b in batches:
            for r in b.to_pylist():
                ids, qids = np.frombuffer(r["ids"], "<i8"), np.frombuffer(r["qids"], "<i8")
                a, c = _matrix(r["qvalues"], r["dim"], len(qids)), _matrix(r["values"], r["dim"], len(ids))
                # doubles are exact while no sum can pass 2**53, and far faster
                if float(abs(a).max(initial=0)) * float(abs(c).max(initial=0)) * a.shape[1] < 2**53:
                    a, c = a.astype(float), c.astype(float)
                for i in range(0, len(qids), 256):
                    out = []
                    for qid, scores in zip(qids[i : i + 256], a[i : i + 256] @ c.T, strict=True):
                        own = np.searchsorted(ids, qid)
                        at = _best(scores, ids, k + 1)
                        at = at[at != own][:k] if own < len(ids) and ids[own] == qid else at[:k]
                        out.append((np.full(len(at), qid), ids[at], scores[at].astype(np.int64)))
                    cols = [np.concatenate(x) for x in zip(*out, strict=True)]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(cols[0]), r["tile"])), *map(pa.array, cols)],
                        names=["tile", "query_id", "vec_id", "score"])

    # Each tile of queries goes once to each tile of candidates. These copies grow with both
    # tables, which the size of the stored tiles doesn't show, so they must not be broadcast.
    meet = q.select("dim", F.col("ids").alias("qids"), F.col("values").alias("qvalues"),
                    F.explode(F.expr(f"sequence(0L, {max(shards - 1, 0)}L)")).alias("tile"))
    lists = (meet.join(s.hint("merge"), ["tile", "dim"]).select("tile", "dim", "ids", "values", "qids", "qvalues")
             .mapInArrow(products, "tile long, query_id long, vec_id long, score long"))
    while True:
        over = Window.partitionBy("query_id", "tile").orderBy(F.desc("score"), "vec_id")
        shards = -(-shards // FAN_IN)
        lists = (lists.withColumn("tile", F.floor(F.col("tile") / FAN_IN) if shards > 1 else F.lit(0))
                 .withColumn("rank", F.row_number().over(over)).filter(F.col("rank") <= k))
        if shards <= 1:
            return lists.select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, root: str, every: int = 50, k: int = 5) -> DataFrame:
    """The k best matches of each embedding whose vec_id is divisible by ``every``, among all others."""
    vectors = materialize(quantize(spark.read.parquet(f"{root}/embeddings.parquet")), "vectors")
    return exact_top_k(vectors.filter(F.col("vec_id") % every == 0), vectors, k)
