"""Language of documents, and of the spans of documents that mix languages.

Every word gets a score for each learned language: how likely its letter triples are in
that language. The word's script narrows the candidates first. The best sequence of
labels (Viterbi) pays a penalty for each switch, so a stray word doesn't open a span,
but a foreign sentence does.
"""

from __future__ import annotations

import functools
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyweave.llm.store import small_batches
from skyweave.llm.tokens import slices

#: First and last code point of the scripts' main ranges. Letters elsewhere count as one more script.
SCRIPTS = {
    "Latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)], "Greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)], "Cyrillic": [(0x400, 0x52F)],
    "Armenian": [(0x530, 0x58F)], "Hebrew": [(0x590, 0x5FF)], "Arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "Devanagari": [(0x900, 0x97F)], "Bengali": [(0x980, 0x9FF)], "Tamil": [(0xB80, 0xBFF)], "Telugu": [(0xC00, 0xC7F)],
    "Thai": [(0xE00, 0xE7F)], "Georgian": [(0x10A0, 0x10FF)], "Hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x137F)], "Khmer": [(0x1780, 0x17FF)], "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x323AF)],
}
#: Cells that letter triples are counted in, and the score lost by a language that doesn't use a word's script.
CELLS, WRONG_SCRIPT = 1 << 16, 50.0
#: A language uses a script that holds at least this share of its letters.
LEAST_SHARE = 0.01


@functools.cache
def _letters() -> tuple[np.ndarray, np.ndarray]:
    """Lower case of each code point (0: no letter) and the number of its script."""
    n = 0x323B0
    lower = np.zeros(n + 1, np.uint32)
    for c in range(n):
        if chr(c).isalpha():
            small = chr(c).lower()
            lower[c] = ord(small) if len(small) == 1 else c
    script = np.full(n + 1, len(SCRIPTS), np.uint8)
    for i, ranges in enumerate(SCRIPTS.values()):
        for first, last in ranges:
            script[first : last + 1] = i
    return lower, script


def _words(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Cell of each letter's triple, position of the letters, where words start among them, and the words' scripts.

    A word is a run of letters; its ends count as letters of their own in the triples.
    """
    lower, script = _letters()
    codes = np.minimum(np.frombuffer(text.encode("utf-32-le"), "<u4"), len(lower) - 1)
    a = np.zeros(len(codes) + 2, np.uint32)
    a[1:-1] = lower[codes]
    at = np.flatnonzero(a[1:-1])
    cells = (a[at] * np.uint32(0x9E3779B1) ^ a[at + 1] * np.uint32(0x85EBCA6B) ^ a[at + 2] * np.uint32(0xC2B2AE35))
    cells = (cells * np.uint32(0x27D4EB2F)) >> np.uint32(16)
    starts = np.flatnonzero(np.diff(at, prepend=-2) != 1)
    return cells, at, starts, script[codes[at[starts]]]


@dataclass(frozen=True)
class LanguageModel:
    """Scores of letter triples (a row per cell, a column per language) and of scripts."""

    languages: tuple[str, ...]
    triples: np.ndarray
    scripts: np.ndarray
    switch: float = 20.0

    def spans(self, text: str | None) -> list[tuple[int, int, str]]:
        """Start, end (exclusive, in characters) and language of each span, from its first to its last letter.

        A text without letters has none, nor has any text if no language was learned.
        """
        scores, firsts, lasts, offset = [], [], [], 0
        for part in slices(text or "", 1 << 20):
            cells, at, starts, script = _words(part)
            if len(at):
                scores.append(np.add.reduceat(self.triples.take(cells, axis=0), starts, axis=0) + self.scripts[script])
                firsts.append(offset + at[starts])
                lasts.append(offset + at[np.append(starts[1:], len(at)) - 1])
            offset += len(part)
        if not scores or not self.languages:
            return []
        path = best_path(np.concatenate(scores), self.switch)
        first, last = np.concatenate(firsts), np.concatenate(lasts)
        edges = np.append(np.flatnonzero(np.diff(path, prepend=-1)), len(path))
        return [(int(first[a]), int(last[b - 1]) + 1, self.languages[path[a]]) for a, b in zip(edges[:-1], edges[1:])]


def best_path(scores: np.ndarray, switch: float) -> np.ndarray:
    """The column for each row that maximizes the sum of scores less ``switch`` for every change of column."""
    total = scores.sum(0)
    main = int(total.argmax())
    gain = np.cumsum(scores - scores[:, [main]], axis=0, dtype=float)
    low = np.minimum.accumulate(np.vstack([np.zeros(len(total)), gain[:-1]]), axis=0)
    if (gain - low).max() <= switch / 2:  # no stretch gains enough elsewhere to pay its share of switches
        return np.full(len(scores), main)
    best, seen = [0.0] * scores.shape[1], []
    for row in scores.tolist():
        seen.append(best)
        least = max(best) - switch
        best = [(b if b > least else least) + s for b, s in zip(best, row, strict=True)]
    path, now = np.empty(len(scores), np.int64), best.index(max(best))
    for t in range(len(scores) - 1, -1, -1):
        path[t], top = now, max(seen[t])
        if seen[t][now] < top - switch:
            now = seen[t].index(top)
    return path


def train_languages(docs: DataFrame, switch: float = 20.0, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn every value of ``lang`` from all rows that have one, and text.

    Tasks count letter triples and scripts for each language, and Spark adds the counts
    up; what reaches this process is at most ``CELLS`` counts per language.
    """
    size = CELLS + len(SCRIPTS) + 1

    def run(batches):
        found: dict[str, np.ndarray] = {}
        for b in small_batches(batches):
            for name, t in zip(b["lang"].to_pylist(), b["text"].to_pylist(), strict=True):
                counts = found.setdefault(name, np.zeros(size, np.int64))
                for part in slices(t, 1 << 20):
                    cells, at, starts, script = _words(part)
                    if len(at):
                        np.add.at(counts, cells, 1)
                        np.add.at(counts, CELLS + script.astype(int), np.diff(np.append(starts, len(at))))
        for name, counts in found.items():
            at = np.flatnonzero(counts)
            yield pa.RecordBatch.from_arrays([pa.array([name] * len(at), pa.string()), pa.array(at), pa.array(counts[at])],
                                             names=["lang", "cell", "n"])

    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).alias("text")).dropna()
    found = (rows.mapInArrow(run, "lang string, cell long, n long").groupBy("lang", "cell").agg(F.sum("n").alias("n"))
             .toArrow())
    names, at = np.unique(found["lang"].to_numpy().astype(str), return_inverse=True)
    counts = np.zeros((size, len(names)))
    counts[found["cell"].to_numpy(), at] = found["n"].to_numpy()
    triples, scripts = counts[:CELLS] + 0.5, counts[CELLS:]
    used = scripts >= LEAST_SHARE * scripts.sum(0)
    # where no language uses a script, it tells nothing
    penalty = np.where(used | ~used.any(1, keepdims=True), 0, -WRONG_SCRIPT)
    return LanguageModel(tuple(map(str, names)), np.log(triples / triples.sum(0)).astype(np.float32), penalty.astype(np.float32),
                         switch)


def label_languages(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add ``languages`` (spans with start, end and lang), ``lang_pred`` and ``score`` to every row.

    ``lang_pred`` is the language of most characters in spans, ``score`` its share of
    them. A text that is null or has no letter gets no spans, ``und`` and 0. Columns
    named like the results are replaced.
    """
    span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("lang", pa.string())]))

    def run(batches):
        for b in small_batches(batches):
            spans, names, scores = [], [], []
            for t in b[text].to_pylist():
                found = model.spans(t)
                sizes: dict[str, int] = {}
                for start, end, name in found:
                    sizes[name] = sizes.get(name, 0) + end - start
                best = max(sorted(sizes), key=sizes.get, default="und")
                spans.append([{"start": s, "end": e, "lang": n} for s, e, n in found])
                names.append(best)
                scores.append(sizes[best] / sum(sizes.values()) if sizes else 0.0)
            yield pa.RecordBatch.from_arrays([*b.columns, pa.array(spans, span), pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             names=[*b.schema.names, "languages", "lang_pred", "score"])

    docs = docs.drop("languages", "lang_pred", "score")
    schema = (docs.withColumn("languages", F.lit(None).cast("array<struct<start: long, end: long, lang: string>>"))
              .withColumn("lang_pred", F.lit("")).withColumn("score", F.lit(0.0)).schema)
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Predicted language of every document; a quarter is held out from training.

    Returns doc_id, held_out, lang_pred and score. Rows without a doc_id aren't held out.
    """
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text", "lang")
    model = train_languages(docs.filter(~held_out))
    return (label_languages(docs.drop("lang"), model)
            .select("doc_id", held_out.alias("held_out"), "lang_pred", "score"))
