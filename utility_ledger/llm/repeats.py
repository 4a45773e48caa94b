"""Removal of every passage of 200 bytes that also starts somewhere else.

Three steps find the repeated passages without sorting every suffix of the
corpus:

1. Every text marks anchors: of the 101 runs of 100 bytes inside a 200-byte
   string, the one with the smallest fingerprint. Equal strings have their anchor
   at the same place, so a string can only repeat where its anchor does.
2. Anchors are grouped by fingerprint. An anchor whose surroundings (100 bytes
   on either side) occur twice is settled: all strings around it repeat. An
   anchor that occurs once is settled too.
3. Surroundings that differ go to a suffix array. Spark brings those with equal
   anchors together, a difference cover sorts their suffixes, and neighbours in
   suffix order are compared on their first 200 bytes.

Texts are known by a hash, so copies of a text share their results.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.hashing import mix, prefix_sums, range_hashes
from utility_ledger.llm.storage import staged, table
from utility_ledger.llm.suffix_order import PIECE, sorted_positions

LENGTH = 200
ANCHOR = LENGTH // 2
SIDE = LENGTH - ANCHOR
#: Texts are scanned in blocks of this many bytes.
BLOCK = 1 << 20
#: Suffixes are sorted in lots of about this many bytes, small enough for a processor's cache; one anchor's are never split.
LOT = 1 << 16
SETTLED, OPEN, SAMPLE = 1, 2, 3


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values = np.minimum(values[:-span], values[span:])
        span *= 2
    return np.minimum(values[:len(values) - (width - span)], values[width - span:])


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Positions of a text's anchors, their fingerprints and those of their surroundings."""
    found = []
    for start in range(0, max(1, len(text) - LENGTH + 1), BLOCK):
        # strings that start in this block, with what surrounds their anchors
        low, high = max(0, start - SIDE), min(len(text), start + BLOCK + 2 * LENGTH)
        if high - start < LENGTH:
            continue
        codes = np.frombuffer(text, np.uint8, high - low, low)
        sums = prefix_sums(codes)
        at = np.arange(start - low, min(start + BLOCK + LENGTH - 1, high) - low - ANCHOR + 1)
        hashes = range_hashes(sums, at, at + ANCHOR)
        packed = (hashes & np.uint64(2**64 - 2**24)) | np.arange(len(at), dtype=np.uint64)
        chosen = (sliding_minimum(packed, SIDE + 1) & np.uint64(2**24 - 1)).astype(np.int64)
        chosen = chosen[np.r_[True, chosen[1:] != chosen[:-1]]]
        at = at[chosen]
        left, right = np.maximum(at - SIDE, 0), np.minimum(at + LENGTH, len(codes))
        around = mix(range_hashes(sums, left, right) + (at - left).astype(np.uint64), 2)
        found.append((at + low, hashes[chosen], around))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64)
    at, hashes, around = (np.concatenate(x) for x in zip(*found, strict=True))
    at, first = np.unique(at, return_index=True)
    return at, hashes[first], around[first]


def anchor_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    done: set[int] = set()
    for batch in batches:
        # of a large group of copies, each task reports one text
        fresh = [k for k, text_id in enumerate(batch.column("text_id").to_pylist()) if not (text_id in done or done.add(text_id))]
        batch = batch.take(pa.array(fresh, pa.int64()))
        for texts in (batch.slice(k, 256) for k in range(0, len(batch), 256)):
            found = [anchors(text) for text in texts.column("text").to_pylist()]
            at, hashes, around = (np.concatenate(x) for x in zip(*found, strict=True))
            owner = np.repeat(texts.column("text_id").to_numpy(), [len(x[0]) for x in found])
            yield pa.RecordBatch.from_arrays([
                pa.array(hashes.view(np.int64)), pa.array(around.view(np.int64)), pa.array(owner), pa.array(at),
            ], names=["anchor", "around", "text_id", "at"])


def settle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tell anchors whose surroundings repeat from those left for the suffix array; drop those that occur once."""
    parts = [[b.column(k).to_numpy() for k in range(4)] for b in batches]
    if not parts:
        return
    anchor, around, text_id, at = (np.concatenate(x) for x in zip(*parts, strict=True))
    order = np.lexsort((at, text_id, around, anchor))
    anchor, around, text_id, at = anchor[order], around[order], text_id[order], at[order]
    changed = [np.r_[True, x[1:] != x[:-1]] for x in (anchor, around, text_id, at)]
    fresh = changed[0] | changed[1] | changed[2] | changed[3]  # copies of a text count once
    new_anchor, new_around = changed[0][fresh], (changed[0] | changed[1])[fresh]
    anchor, text_id, at = anchor[fresh], text_id[fresh], at[fresh]
    of_anchor, of_around = np.cumsum(new_anchor) - 1, np.cumsum(new_around) - 1
    same = np.bincount(of_around)[of_around]
    kinds = np.bincount(of_anchor[new_around])[of_anchor]
    state = np.where(same == 1, OPEN, np.where(new_around & (kinds > 1), SAMPLE, SETTLED))
    keep = (same > 1) | (kinds > 1)
    for k in range(0, int(keep.sum()), 100_000):
        yield pa.RecordBatch.from_arrays(
            [pa.array(x[keep][k:k + 100_000]) for x in (text_id, at, state.astype(np.int32), anchor)],
            names=["text_id", "at", "state", "anchor"])


def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes around each anchor that the suffix array has to compare."""
    for batch in batches:
        for text_id, text, marks in zip(*(batch.column(k).to_pylist() for k in ("text_id", "text", "marks")), strict=True):
            lefts = [max(0, m["at"] - SIDE) for m in marks]
            yield pa.RecordBatch.from_arrays([
                pa.array([m["anchor"] for m in marks], pa.int64()), pa.array([text_id] * len(marks), pa.int64()),
                pa.array(lefts, pa.int64()),
                pa.array([text[a:m["at"] + LENGTH] for a, m in zip(lefts, marks, strict=True)], pa.binary()),
            ], names=["anchor", "text_id", "start", "piece"])


def repeated_starts(pieces: list[bytes], text_id: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Texts and positions of the 200-byte strings in ``pieces`` that start at two places or more."""
    sizes = np.array([len(p) for p in pieces])
    whole = np.frombuffer(b"".join(pieces) + bytes(LENGTH), np.uint8)
    sums, length = prefix_sums(whole), int(sizes.sum())
    at = np.arange(length)
    order = sorted_positions(range_hashes(sums, at, at + PIECE))
    first = np.cumsum(sizes) - sizes
    piece = np.repeat(np.arange(len(pieces)), sizes)
    inside = order[order - first[piece[order]] + LENGTH <= sizes[piece[order]]]
    if not len(inside):
        return text_id[:0], start[:0]
    prefix = range_hashes(sums, inside, inside + LENGTH)
    run = np.cumsum(np.r_[True, prefix[1:] != prefix[:-1]]) - 1
    owner, place = text_id[piece[inside]], start[piece[inside]] + inside - first[piece[inside]]
    # pieces of one text can overlap: a string repeats only if it has two different places
    opens = np.flatnonzero(np.r_[True, run[1:] != run[:-1]])
    other = (owner != owner[opens][run]) | (place != place[opens][run])
    repeats = np.bincount(run, other)[run] > 0
    return owner[repeats], place[repeats]


def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated stretches (text_id, first start, last start) among rows sorted by anchor."""
    held: list[tuple] = []
    size, last = 0, None

    def compared() -> pa.RecordBatch:
        owner, place = repeated_starts([x[3] for x in held], np.array([x[1] for x in held]), np.array([x[2] for x in held]))
        order = np.lexsort((place, owner))
        owner, place = owner[order], place[order]
        opens = np.flatnonzero(np.r_[True, (owner[1:] != owner[:-1]) | (place[1:] > place[:-1] + 1)]) if len(owner) else order
        closes = np.r_[opens[1:], len(owner)] - 1 if len(owner) else order
        return pa.RecordBatch.from_arrays([pa.array(owner[opens]), pa.array(place[opens]), pa.array(place[closes] + LENGTH)],
                                          names=["text_id", "start", "stop"])

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if size > LOT and row[0] != last:
                yield compared()
                held, size = [], 0
            held.append(row)
            size, last = size + len(row[3]), row[0]
    if held:
        yield compared()


def cut(text: bytes, spans: list[tuple[int, int]]) -> tuple[bytes, int]:
    """What is left of ``text`` without the spans, and how many separate stretches went."""
    kept, end, runs = [], 0, 0
    reached = -1
    for start, stop in sorted(spans):
        if start > reached:
            kept.append(text[end:start])
            runs += 1
        reached = max(reached, stop)
        end = reached
    return b"".join([*kept, text[end:]]), runs


def cut_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, copies, spans in zip(*(batch.column(k).to_pylist() for k in ("text", "copies", "spans")), strict=True):
            text = text or b""
            spans = [(0, len(text))] if copies and len(text) >= LENGTH else [(s["start"], min(s["stop"], len(text))) for s in spans or ()]
            kept, runs = cut(text, spans)
            rows.append((len(text), len(text) - len(kept), runs, kept))
        sizes, removed, runs, kept = zip(*rows, strict=True) if rows else ((), (), (), ())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), pa.array(sizes, pa.int64()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64()),
             pa.array(kept, pa.binary()), pa.array([hashlib.sha256(k).hexdigest() for k in kept], pa.string())],
            names=["row", "n_bytes", "n_removed", "n_spans", "kept", "kept_sha256"])


def without_repeats(docs: DataFrame) -> DataFrame:
    """All rows of ``docs`` as column ``row``, with what is left of their text (``kept``) and how much went.

    A null text counts as empty. Equal texts of 200 bytes or more lose everything;
    strings that reach over the end of a text do not count. Repeated rows are
    copies like any others, and other columns play no part.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns if c != "text"]).alias("row"),
                       F.col("text").cast("binary").alias("text"), F.xxhash64("text").alias("text_id"))
    long = rows.filter(F.length("text") >= LENGTH).select("text_id", "text")
    found = long.mapInArrow(anchor_batches, "anchor long, around long, text_id long, at long")
    marks = staged(found.repartition("anchor").mapInArrow(
        settle_batches, "text_id long, at long, state int, anchor long"), "repeat_marks")

    open_marks = marks.filter(F.col("state") != SETTLED).groupBy("text_id").agg(F.collect_list(F.struct("at", "anchor")).alias("marks"))
    holders = long.join(open_marks, "text_id").mapInArrow(surroundings, "anchor long, text_id long, start long, piece binary")
    compared = holders.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(
        compare_batches, "text_id long, start long, stop long")
    settled = marks.filter(F.col("state") != OPEN).select(
        "text_id", F.greatest(F.col("at") - SIDE, F.lit(0)).alias("start"), (F.col("at") + LENGTH).alias("stop"))
    spans = settled.unionByName(compared).groupBy("text_id").agg(F.collect_set(F.struct("start", "stop")).alias("spans"))
    copies = rows.groupBy("text_id").count().filter("count > 1").select("text_id", F.lit(True).alias("copies"))
    facts = staged(spans.join(copies, "text_id", "full_outer"), "repeat_spans")
    schema = rows.select("row").schema.add("n_bytes", "long").add("n_removed", "long").add("n_spans", "long").add(
        "kept", "binary").add("kept_sha256", "string")
    return rows.join(facts, "text_id", "left").select("row", "text", "copies", "spans").mapInArrow(cut_batches, schema)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a digest of the rest."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "text")
    return without_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
