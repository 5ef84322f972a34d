"""Ranked word search: the documents whose words weigh most for each query.

A document is a vector of integer impacts over the queries' words, a query a set of
words; a score is the sum of the impacts of its words. Documents are ordered by the
length of their vectors and cut into buckets. The longest are searched first, and their
k-th best score is a floor for every other bucket: by the Cauchy-Schwarz inequality a
query skips a bucket whose longest vector can't reach its floor, and inside a bucket the
largest impact of each word bounds what a document can still gain. What survives is
scored exactly, in integers.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyweave.llm.store import materialize, small_batches
from skyweave.llm.tokens import slices

#: ASCII letters and digits and everything beyond ASCII, over UTF-8 bytes.
_TERM = re.compile(rb"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
#: Distinct words of the queries that one pass over the documents serves, and documents of a bucket.
MOST_TERMS, BUCKET = 1_000_000, 8192
#: Share of the documents, those with the longest vectors, that set the floors.
FIRST = 0.02
_FOUND = "query_id long, doc_id long, score long"


def count_terms(text: str | None) -> Counter:
    """Occurrences of each term; only A-Z are lower-cased. The text is read in parts that end between words."""
    found: Counter = Counter()
    for part in slices(text or ""):
        found.update(_TERM.findall(part.encode().lower()))
    return found


@dataclass
class _Best:
    """The k best documents of one query so far; equal scores go to the smaller doc_id."""

    ids: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))
    scores: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))

    def add(self, ids: np.ndarray, scores: np.ndarray, k: int) -> None:
        ids, scores = np.concatenate([self.ids, ids]), np.concatenate([self.scores, scores])
        at = np.lexsort((ids, -scores))[:k]
        self.ids, self.scores = ids[at], scores[at]


class Bucket:
    """Documents with vectors of similar length, the entries grouped by term."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray):
        """``terms`` and ``impacts`` hold the entries of one document after the other, ``sizes`` how many each has."""
        self.ids, self.starts, self.sizes = ids, np.cumsum(sizes) - sizes, sizes
        self.terms, self.impacts = terms, impacts
        owner = np.repeat(np.arange(len(ids)), sizes)
        self.lengths = np.sqrt(np.bincount(owner, impacts.astype(float) ** 2, len(ids)))
        order = np.argsort(terms, kind="stable")
        self.by_term, first = np.unique(terms[order], return_index=True)
        self.bounds = np.append(first, len(terms))
        self.docs, self.weights = owner[order], impacts[order]
        self.most = np.maximum.reduceat(self.weights, first) if len(first) else first

    def search(self, query: np.ndarray, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """doc_id and exact score of every document that may score ``floor`` or more, at least 1."""
        none = np.zeros(0, np.int64), np.zeros(0, np.int64)
        safe = 1 + 1e-9  # rounding of lengths must not prune
        if len(self.ids) == 0 or np.sqrt(len(query)) * self.lengths.max() * safe < floor:
            return none
        at = np.searchsorted(self.by_term, query)
        at = at[(at < len(self.by_term)) & (self.by_term[np.minimum(at, len(self.by_term) - 1)] == query)]
        if len(at) == 0 or self.most[at].sum() < floor:
            return none
        # with terms in falling order of their largest impact, a document that has none of the
        # first ones can't reach the floor by the rest
        at = at[np.argsort(-self.most[at], kind="stable")]
        rest = self.most[at].sum() - np.cumsum(self.most[at])
        n = int(np.argmax(rest < max(floor, 1))) + 1
        lists = [slice(self.bounds[i], self.bounds[i + 1]) for i in at[:n]]
        docs = np.concatenate([self.docs[s] for s in lists])
        part = np.bincount(docs, np.concatenate([self.weights[s] for s in lists]), len(self.ids))
        left = np.minimum(float(rest[n - 1]), np.sqrt(len(at) - n) * self.lengths * safe)
        docs = np.flatnonzero((part > 0) & (part + left >= floor))
        if len(docs) == 0:
            return none
        sizes = self.sizes[docs]
        ends = np.cumsum(sizes)
        entries = np.arange(ends[-1]) + np.repeat(self.starts[docs] - (ends - sizes), sizes)
        wanted = np.isin(self.terms[entries], query)
        scores = np.add.reduceat(np.where(wanted, self.impacts[entries], 0), ends - sizes)
        kept = (scores >= floor) & (scores > 0)
        return self.ids[docs[kept]], scores[kept]


def _term_counts(docs: DataFrame, known: dict[bytes, int], text: str) -> DataFrame:
    """doc_id, number of terms, and the known terms' numbers with their occurrences."""
    def run(batches):
        for b in small_batches(batches):
            n, terms, counts = [], [], []
            for t in b["text"].to_pylist():
                found = count_terms(t)
                n.append(found.total())
                mine = {known[w]: c for w, c in found.items() if w in known}
                terms.append(list(mine))
                counts.append(list(mine.values()))
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], pa.array(n, pa.int64()), pa.array(terms, pa.list_(pa.int32())), pa.array(counts, pa.list_(pa.int64()))],
                names=["doc_id", "n", "terms", "counts"])

    rows = docs.filter("doc_id is not null").select(F.col("doc_id").cast("long"), F.col(text).alias("text"))
    return rows.mapInArrow(run, "doc_id long, n long, terms array<int>, counts array<long>")


def _search(vectors: DataFrame, queries: dict[int, np.ndarray], floors: dict[int, int], k: int) -> DataFrame:
    """The k best documents of each query in every task, from vectors in falling order of length."""
    def run(batches):
        best = {q: _Best() for q in queries}
        for batch in batches:
            for at in range(0, batch.num_rows, BUCKET):
                b = batch.slice(at, BUCKET)
                bucket = Bucket(b["doc_id"].to_numpy(), b["terms"].value_lengths().to_numpy(),
                                b["terms"].flatten().to_numpy(), b["impacts"].flatten().to_numpy())
                for q, terms in queries.items():
                    floor = floors.get(q, 0)
                    if len(best[q].ids) == k:
                        floor = max(floor, int(best[q].scores[-1]))
                    best[q].add(*bucket.search(terms, floor), k)
        for q, found in best.items():
            if len(found.ids):
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found.ids), q)), pa.array(found.ids), pa.array(found.scores)],
                                                 names=["query_id", "doc_id", "score"])

    return vectors.select("doc_id", "terms", "impacts").mapInArrow(run, _FOUND)


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)


def _rank(docs: DataFrame, items: dict[int, set[bytes]], k: int, text: str) -> DataFrame:
    known = {w: i for i, w in enumerate(sorted(set().union(*items.values())))}
    queries = {q: np.array(sorted(known[w] for w in words)) for q, words in items.items()}
    counts = materialize(_term_counts(docs, known, text), "term-counts")
    n_docs, n_terms = counts.filter("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    df = counts.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.floor(1000 * F.ln(F.lit(2.0 * n_docs + 2) / (2 * F.col("df") + 1)))
    weights = np.zeros(len(known), np.int64)
    for r in df.select("term", weight.alias("w")).collect():
        weights[r["term"]] = r["w"]

    def impacts(batches):
        for b in batches:
            sizes, terms = b["terms"].value_lengths().to_numpy(), b["terms"].flatten().to_numpy()
            tf, n = b["counts"].flatten().to_numpy(), b["n"].to_numpy()
            m = 50 + 50 * n * n_docs // max(n_terms, 1)
            p = weights[terms] * (10**9 * tf // (1000 * tf + 20 * np.repeat(m, sizes)))
            owner = np.repeat(np.arange(len(sizes)), sizes)
            length = np.sqrt(np.bincount(owner, p.astype(float) ** 2, len(sizes)))
            ends = np.append(0, np.cumsum(sizes)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([b["doc_id"], pa.ListArray.from_arrays(ends, terms), pa.ListArray.from_arrays(ends, p),
                                              pa.array(length)], names=["doc_id", "terms", "impacts", "length"])

    vectors = materialize(counts.filter(F.size("terms") > 0).mapInArrow(
        impacts, "doc_id long, terms array<int>, impacts array<long>, length double"), "impact-vectors")
    cut = vectors.agg(F.percentile_approx("length", 1 - FIRST)).first()[0]
    if cut is None:
        return docs.sparkSession.createDataFrame([], _FOUND + ", rank int")
    longest = materialize(_top(_search(vectors.filter(F.col("length") >= cut), queries, {}, k), k), "longest-found")
    floors = {r["query_id"]: r["score"] for r in longest.filter(F.col("rank") == k).select("query_id", "score").collect()}
    shorter = (vectors.filter(F.col("length") < cut).repartitionByRange(F.desc("length"), "doc_id")
               .sortWithinPartitions(F.desc("length"), "doc_id"))
    return _top(longest.drop("rank").union(_search(shorter, queries, floors, k)), k)


def search_documents(docs: DataFrame, items: DataFrame, k: int = 50, text: str = "text") -> DataFrame:
    """The k documents with the highest score above 0 for each item.

    ``docs`` has doc_id and the text column, ``items`` item_id and text. Returns item_id,
    rank from 1, doc_id and score; equal scores go by ascending doc_id. Whole texts
    count. A null text has no terms; rows without a doc_id or item_id take no part, and
    of a repeated item_id the words count together. Repeated rows of a document are
    ranked one by one. Items may be many: each pass over the documents serves those with
    up to ``MOST_TERMS`` words, which is what tasks hold besides their documents.
    """
    spark, found = docs.sparkSession, []
    rows = items.filter("item_id is not null").select(F.col("item_id").cast("long"), "text").orderBy("item_id")
    for block in _blocks(rows.toLocalIterator()):
        found.append(_rank(docs, block, k, text))
    out = found[0] if found else spark.createDataFrame([], _FOUND + ", rank int")
    for more in found[1:]:
        out = out.union(more)
    return out.select(F.col("query_id").alias("item_id"), "rank", "doc_id", "score")


def _blocks(rows: Iterable) -> Iterator[dict[int, set[bytes]]]:
    block: dict[int, set[bytes]] = {}
    held = 0
    for r in rows:
        words = set(count_terms(r["text"]))
        if block and held + len(words) > MOST_TERMS and r["item_id"] not in block:
            yield block
            block, held = {}, 0
        if words:
            block.setdefault(r["item_id"], set()).update(words)
            held += len(words)
    if block:
        yield block


def rank_for_benchmark(spark: SparkSession, root: str, k: int = 50) -> DataFrame:
    """The documents that share most with each benchmark item, for checks of leaked test data."""
    docs, items = (spark.read.parquet(f"{root}/{t}.parquet") for t in ("documents", "benchmark"))
    return search_documents(docs, items, k)
