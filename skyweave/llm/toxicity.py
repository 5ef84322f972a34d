"""Toxicity scores from confirmed toxic examples and unlabelled text.

Non-negative positive-unlabelled learning: only toxic examples are confirmed, the
rest is a mixture. With the class prior p, the risk of a scorer is
``p * E_pos[loss(+)] + max(0, E_unl[loss(-)] - p * E_pos[loss(-)])``; the bracket
estimates the risk on clean text and is kept from going below zero, which would be
overfitting. The classifier is a logistic model over words and word beginnings.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.tokens import slices

_WORD = re.compile(r"\w+")
#: Lengths of the word beginnings that serve as features, which catch inflected and compound words.
STEMS = (4, 5)


def text_features(text: str | None, wanted: frozenset[str] | None = None) -> set[str]:
    """Distinct lower-case words and word beginnings (marked with ``*``), or those of ``wanted``."""
    found: set[str] = set()
    for part in slices(text or ""):
        words = set(_WORD.findall(part.lower()))
        new = words | {w[:n] + "*" for w in words if len(w) > STEMS[0] for n in STEMS if len(w) > n}
        found |= new if wanted is None else new & wanted
    return found


@dataclass(frozen=True)
class ToxicityModel:
    """Weights by feature, and the bias."""

    weights: dict[str, float]
    bias: float

    def score(self, text: str | None) -> float:
        """Probability of being toxic, from 0 to 1; a text without known features gets the bias alone."""
        z = self.bias + sum(self.weights[f] for f in sorted(text_features(text, frozenset(self.weights))))
        return float(1 / (1 + np.exp(-np.clip(z, -60, 60))))


def fit_nnpu(rows: np.ndarray, cols: np.ndarray, positive: np.ndarray, n_features: int, prior: float,
             steps: int = 600, rate: float = 0.1, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias that minimize the non-negative risk, by full-batch Adam.

    rows, cols: the set entries of the example-by-feature matrix. positive: the
    confirmed examples; every example counts as unlabelled too.
    """
    n, w = len(positive), np.zeros(n_features + 1)
    w[-1] = np.log(prior / (1 - prior))
    m, v = np.zeros_like(w), np.zeros_like(w)
    pos, unl = positive / max(positive.sum(), 1), np.full(n, 1 / max(n, 1))
    for t in range(1, steps + 1):
        z = np.bincount(rows, w[cols], n) + w[-1]
        p = 1 / (1 + np.exp(-np.clip(z, -60, 60)))
        clean = (unl - prior * pos) @ np.logaddexp(0, z)
        # d loss(+)/dz = p - 1 and d loss(-)/dz = p; an overfitted clean part is climbed back
        g = (unl - prior * pos) * p
        g = prior * pos * (p - 1) + g if clean >= 0 else -g
        grad = np.append(np.bincount(cols, g[rows], n_features), g.sum()) + decay * np.append(w[:-1], 0)
        m, v = 0.9 * m + 0.1 * grad, 0.999 * v + 0.001 * grad**2
        w -= rate * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.999**t)) + 1e-8)
    return w[:-1], float(w[-1])


def train_toxicity(docs: DataFrame, labels: DataFrame, max_examples: int = 20_000,
                   max_features: int = 2_000) -> ToxicityModel:
    """Train on ``docs`` (doc_id, text) with the toxic rows of ``labels`` (doc_id, toxic).

    The class prior comes from all of ``labels``. The classifier is fitted on at most
    ``max_examples`` labelled documents, chosen by a hash of doc_id, of which only the
    toxic ones keep their label; so both the broadcast of ids and what reaches the
    driver are bounded. Features are those most over-represented in toxic examples.
    Null ids, labels without a document and conflicting labels (the larger holds) do no
    harm; without a toxic example every score is 0.
    """
    labels = labels.filter("doc_id is not null and toxic is not null").groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    prior = labels.agg(F.avg((F.col("toxic") > 0).cast("double"))).first()[0]
    if not prior:
        return ToxicityModel({}, -60.0)
    sample = labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)

    def run(batches):
        for b in batches:
            yield pa.RecordBatch.from_arrays(
                [b["doc_id"], b["toxic"], pa.array([sorted(text_features(t)) for t in b["text"].to_pylist()],
                                                   pa.list_(pa.string()))], names=["doc_id", "toxic", "features"])

    examples = (docs.select("doc_id", "text").join(F.broadcast(sample.withColumn("toxic", F.col("toxic") > 0)), "doc_id")
                .select("doc_id", "toxic", "text")
                .mapInArrow(run, "doc_id long, toxic boolean, features array<string>").persist())
    sizes = {r["toxic"]: r["n"] for r in examples.groupBy("toxic").agg(F.count("*").alias("n")).collect()}
    n_pos, n = sizes.get(True, 0), sum(sizes.values())
    if not n_pos:
        examples.unpersist()
        return ToxicityModel({}, -60.0)
    # at least two toxic examples and a clear excess over the mixture
    share = F.col("n_pos") / n_pos
    top = (examples.select("toxic", F.explode("features").alias("feature")).groupBy("feature")
           .agg(F.count_if("toxic").alias("n_pos"), F.count("*").alias("n_all"))
           .filter((F.col("n_pos") >= min(3, n_pos)) & (share > 3 * F.col("n_all") / n))
           .orderBy((share - F.col("n_all") / n).desc(), "feature").limit(max_features))
    names = [r["feature"] for r in top.select("feature").collect()]
    if not names:
        examples.unpersist()
        return ToxicityModel({}, -60.0)
    wanted = F.array_intersect("features", F.lit(names))
    data = examples.select("doc_id", "toxic", wanted.alias("f")).orderBy("doc_id").collect()
    examples.unpersist()
    at = {f: i for i, f in enumerate(names)}
    rows = np.array([i for i, r in enumerate(data) for _ in r["f"]], int)
    cols = np.array([at[f] for r in data for f in r["f"]], int)
    weights, bias = fit_nnpu(rows, cols, np.array([r["toxic"] for r in data]), len(names), min(float(prior), 0.99))
    return ToxicityModel({f: float(w) for f, w in zip(names, weights, strict=True) if abs(w) > 1e-6}, bias)


def score_toxicity(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """Add ``score`` to every row, from the whole text; null and empty texts get one too."""
    def run(batches):
        for b in batches:
            scores = pa.array([model.score(t) for t in b[text].to_pylist()], pa.float64())
            yield pa.RecordBatch.from_arrays([*b.columns, scores], names=[*b.schema.names, "score"])

    docs = docs.drop("score")
    return docs.mapInArrow(run, docs.withColumn("score", F.lit(0.0)).schema)


def toxicity_scores(spark: SparkSession, root: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document; a third of the labels is held out for evaluation.

    Returns doc_id, held_out, score and predicted (1 from ``threshold``). Rows without
    a doc_id are scored and not held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 1, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{root}/labels.parquet").filter(~held_out)
    scored = score_toxicity(docs, train_toxicity(docs, labels))
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= threshold).cast("int").alias("predicted"))
