"""Language identification with a string kernel.

Two texts are alike as far as the same character n-grams occur in them: the
blended-spectrum presence kernel counts common n-grams of one to MAX_GRAM
characters over the geometric mean of both texts' counts. Presence is kept in
BITS hashed places, which a long text would fill in any language. So a text is
read in blocks that together cover all of it, and its vector is their mean.

A few labelled texts serve as Nystroem landmarks. Kernel ridge regression, one
against the rest for each language, is solved on them once, and a batch of
texts is scored by two matrix products.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.hashing import mix
from utility_ledger.llm.sampling import sample_per_label
from utility_ledger.llm.storage import table

MAX_GRAM = 4
BITS = 1 << 13
#: Labelled texts per language to learn from, and how many of them serve as landmarks.
SAMPLE, LANDMARKS = 400, 60
RIDGE = 1e-3
#: Most characters of a block, few enough to leave most places free.
BLOCK = 1 << 12
UNKNOWN = "und"


def presence(block: str) -> np.ndarray:
    """Which of the hashed places hold an n-gram of the lower-cased block."""
    seen = np.zeros(BITS, bool)
    codes = np.frombuffer(block.lower().encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.uint64)
    gram = np.zeros(len(codes), np.uint64)
    for size in range(1, min(MAX_GRAM, len(codes)) + 1):
        gram = gram[:len(codes) - size + 1] * np.uint64(0x100000001B3) + codes[size - 1:]
        seen[mix(gram, size) >> np.uint64(64 - 13)] = True
    return seen


def vector(text: str) -> np.ndarray:
    """Mean of the text's equally long blocks, each scaled so that products are kernel values."""
    blocks = max(1, -(-len(text) // BLOCK))
    total = np.zeros(BITS, np.float32)
    for k in range(blocks):
        seen = presence(text[k * len(text) // blocks:(k + 1) * len(text) // blocks + (MAX_GRAM - 1 if blocks > 1 else 0)])
        total[seen] += np.float32(1 / np.sqrt(max(np.count_nonzero(seen), 1)))
    return total / np.float32(blocks)


def packed_vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
            packed = [vector(text).astype(np.float16).tobytes() for text in part.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays([part.column("lang"), pa.array(packed, pa.binary())], names=["lang", "vector"])


def fit(labelled: DataFrame, key: str) -> tuple[list[str], np.ndarray, np.ndarray] | None:
    """Languages, landmark vectors and weights, learnt from rows (key, text, lang); None without any label.

    At most about SAMPLE texts of each language reach the driver, as 2 * BITS bytes each.
    """
    known = labelled.filter(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}"))
    rows = sample_per_label(known, "lang", key, SAMPLE).select("lang", "text").mapInArrow(packed_vectors, "lang string, vector binary").collect()
    if not rows:
        return None
    rows.sort(key=lambda r: (r["lang"], bytes(r["vector"])))
    languages = sorted({r["lang"] for r in rows})
    truth = np.array([languages.index(r["lang"]) for r in rows])
    vectors = np.array([np.frombuffer(r["vector"], np.float16) for r in rows]).astype(np.float32)
    chosen = np.concatenate([(own := np.flatnonzero(truth == k))[np.linspace(0, len(own) - 1, min(LANDMARKS, len(own))).astype(int)]
                             for k in range(len(languages))])
    landmarks = vectors[chosen]
    among = (landmarks @ landmarks.T).astype(np.float64)
    values, axes = np.linalg.eigh(among)
    root = axes / np.sqrt(np.maximum(values, 1e-6))
    features = (vectors @ landmarks.T).astype(np.float64) @ root
    balance = 1 / np.bincount(truth)[truth][:, None]
    targets = np.eye(len(languages))[truth]
    gram = features.T @ (features * balance) + RIDGE * np.eye(features.shape[1])
    weights = root @ np.linalg.solve(gram, features.T @ (targets * balance))
    return languages, landmarks, weights.astype(np.float32)


def predicted(docs: DataFrame, model: tuple[list[str], np.ndarray, np.ndarray] | None) -> DataFrame:
    """Every row of ``docs`` as column ``row``, with lang_pred and a score from 0 to 1.

    Texts that are null or have no letter are ``und`` with score 0, as is every
    text if there was nothing to learn from.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
                names, scores = [UNKNOWN] * len(part), np.zeros(len(part))
                lettered = np.flatnonzero(part.column("lettered").to_numpy(zero_copy_only=False))
                if model and len(lettered):
                    languages, landmarks, weights = model
                    texts = part.column("text").take(pa.array(lettered)).to_pylist()
                    values = np.array([vector(text) for text in texts]) @ landmarks.T @ weights
                    best = values.argmax(axis=1)
                    scores[lettered] = np.clip(values[np.arange(len(best)), best], 0, 1)
                    for at, k in zip(lettered, best, strict=True):
                        names[at] = languages[k]
                yield pa.RecordBatch.from_arrays([part.column("row"), pa.array(names, pa.string()), pa.array(scores)],
                                                 names=["row", "lang_pred", "score"])

    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"), "text",
                       F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("lettered"))
    return rows.mapInArrow(scored, rows.select("row").schema.add("lang_pred", "string").add("score", "double"))


def document_languages(spark: SparkSession, tables_dir: str, folds: int = 5) -> DataFrame:
    """Language of every document, learnt from all folds but the held-out one."""
    docs = table(spark, tables_dir, "documents")
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % folds == 0, F.lit(False))
    model = fit(docs.filter(~held_out).select("doc_id", "text", "lang"), "doc_id")
    slim = docs.select("doc_id", held_out.alias("held_out"), "text")
    return predicted(slim, model).select("row.doc_id", "row.held_out", "lang_pred", "score")
