"""Text quality with a factorisation machine.

A text's features are its hashed words, figures on its structure, and its
length class. The machine scores every feature and every pair of features; a
pair's weight is the product of two short vectors, so that the sum over all
pairs follows in linear time from the square of the sum less the sum of the
squares.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.hashing import BREAK, mix, word_hashes
from utility_ledger.llm.sampling import sample_per_label
from utility_ledger.llm.storage import table

#: Places for hashed words, and the length of a feature's vector.
PLACES, RANK = 1 << 12, 8
#: Labelled texts per label to learn from.
SAMPLE = 4000
THRESHOLD = 0.7
#: Steps of structure figures; each figure is one feature per step that it reaches.
STEPS = 12
LETTERS, CAPITALS, MARKS, DIGITS = (np.zeros(256, bool) for _ in range(4))
CAPITALS[65:91] = True
LETTERS[65:91] = LETTERS[97:123] = LETTERS[128:] = True
DIGITS[48:58] = True
MARKS[33:128] = ~(LETTERS | DIGITS)[33:128]
FIGURES = 9
FEATURES = PLACES + FIGURES * STEPS


def features(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Places and values of a text's features; the values' squares add up to about 2."""
    codes = np.frombuffer(text, np.uint8)
    words = word_hashes(text)
    count = max(len(words), 1)
    distinct, times = np.unique(words, return_counts=True)
    size = max(len(codes) - int(BREAK[codes].sum()), 1)
    repeated = int((words[1:] == words[:-1]).sum())
    pairs = np.unique(mix(words[1:], 1) + words[:-1]) if len(words) > 1 else words
    marked = MARKS[codes]
    runs = int((marked[1:] & marked[:-1]).sum())
    figures = np.array([
        CAPITALS[codes].sum() / size, marked.sum() / size * 4, DIGITS[codes].sum() / size * 4, runs / count,
        repeated / count, 1 - len(pairs) / max(len(words) - 1, 1) if len(words) > 1 else 0.0,
        times.max(initial=0) / count, min(size / count / 16, 1), np.log2(count + 1) / 16])
    steps = np.minimum(np.sqrt(np.clip(figures, 0, 1)) * STEPS, STEPS - 1).astype(np.int64)
    hashed = (distinct % np.uint64(PLACES)).astype(np.int64)
    at = np.concatenate([hashed, PLACES + np.arange(FIGURES) * STEPS + steps])
    share = np.sqrt(times / max(float(times.sum()), 1.0))
    return at, np.concatenate([share, np.full(FIGURES, 1 / np.sqrt(FIGURES))]).astype(np.float32)


def matrix(texts: list[bytes | None]) -> np.ndarray:
    out = np.zeros((len(texts), FEATURES), np.float32)
    for row, text in zip(out, texts, strict=True):
        at, value = features(text or b"")
        np.add.at(row, at, value)
    return out


def raw_scores(x: np.ndarray, bias: float, linear: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    return bias + x @ linear + 0.5 * ((x @ vectors) ** 2 - (x * x) @ (vectors * vectors)).sum(axis=1)


def fit(labelled: DataFrame, key: str, passes: int = 12, steps: int = 400, batch: int = 128) -> tuple[float, np.ndarray, np.ndarray] | None:
    """Weights learnt from all rows (key, text, quality), a bounded sample; None unless both labels occur.

    The texts reach the driver as sparse features. They are read ``passes`` times,
    or more often if that makes fewer than ``steps`` steps.
    """
    def sparse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [features(text or b"") for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([
                part.column("key"), part.column("quality"), pa.array([a.tolist() for a, _ in found], pa.list_(pa.int32())),
                pa.array([v.tolist() for _, v in found], pa.list_(pa.float32()))], names=["key", "quality", "at", "value"])

    rows = labelled.filter(F.col("quality").isin(0, 1)).select(
        F.xxhash64(key).alias("key"), F.col("quality").cast("int").alias("quality"), F.col("text").cast("binary").alias("text"),
    ).mapInArrow(sparse, "key long, quality int, at array<int>, value array<float>").toArrow().sort_by("key")
    truth = rows.column("quality").to_numpy()
    if len(set(truth.tolist())) < 2:
        return None
    at, value = (rows.column(c).combine_chunks() for c in ("at", "value"))
    offsets, at, value = at.offsets.to_numpy(), at.values.to_numpy(), value.values.to_numpy()
    random = np.random.default_rng(0)
    weights = [np.zeros(1, np.float32), np.zeros(FEATURES, np.float32), random.normal(0, 0.05, (FEATURES, RANK)).astype(np.float32)]
    means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
    balance = len(truth) / (2 * np.bincount(truth, minlength=2))
    step, passes = 0, max(passes, -(-steps * batch // len(truth)))
    for turn in range(passes):
        order = random.permutation(len(truth))
        for chosen in (order[k:k + batch] for k in range(0, len(order), batch)):
            x = np.zeros((len(chosen), FEATURES), np.float32)
            for row, k in zip(x, chosen, strict=True):
                np.add.at(row, at[offsets[k]:offsets[k + 1]], value[offsets[k]:offsets[k + 1]])
            error = 1 / (1 + np.exp(-raw_scores(x, weights[0][0], weights[1], weights[2]))) - truth[chosen]
            error = (error * balance[truth[chosen]] / len(chosen)).astype(np.float32)
            summed = x @ weights[2]
            slopes = [error.sum(keepdims=True), x.T @ error + 1e-5 * weights[1],
                      x.T @ (error[:, None] * summed) - ((x * x).T @ error)[:, None] * weights[2] + 1e-4 * weights[2]]
            step += 1
            for w, slope, mean, square in zip(weights, slopes, means, squares, strict=True):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                w -= 0.03 / (1 + 3 * turn / passes) * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-6)
    return float(weights[0][0]), weights[1], weights[2]


def scored(docs: DataFrame, model: tuple[float, np.ndarray, np.ndarray] | None) -> DataFrame:
    """Every row of ``docs`` as column ``row``, with a score from 0 to 1: the higher, the likelier good quality.

    Null and empty texts are scored by their missing words alone. Without a model
    every text gets 0.5.
    """
    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                raw = raw_scores(matrix(part.column("text").to_pylist()), *model) if model else np.zeros(len(part))
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(1 / (1 + np.exp(-raw.astype(np.float64))))],
                                                 names=["row", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("row"), F.col("text").cast("binary").alias("text"))
    return rows.mapInArrow(scores, rows.select("row").schema.add("score", "double"))


def quality_model(docs: DataFrame, labels: DataFrame, held_out: Column):
    """A model from about SAMPLE rows of ``docs`` per label that are not held out.

    They are chosen by id before any text is read, so their number bounds what is broadcast.
    """
    marked = labels.filter(F.col("quality").isin(0, 1) & ~held_out).groupBy("doc_id").agg(F.min("quality").alias("quality"))
    present = marked.join(docs.select("doc_id"), "doc_id", "left_semi")
    chosen = sample_per_label(present, "quality", "doc_id", SAMPLE)
    return fit(docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "doc_id")


def held_out_fold(doc_id: str = "doc_id", folds: int = 4, fold: int = 2) -> Column:
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % folds == fold, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document, learnt from labels outside the held-out fold."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality_model(docs, table(spark, tables_dir, "labels"), held_out_fold())
    return scored(docs, model).select("row.doc_id", held_out_fold("row.doc_id").alias("held_out"), "score",
                                      (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
