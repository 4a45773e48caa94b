"""Benchmark items that occur in documents, exactly or with a few edits.

1. An item that may have k edits is cut into k + 1 pieces, so every occurrence
   keeps one piece whole. All pieces are looked up at every byte of the documents.
2. At one of the whole pieces, the next n pieces have at most n edits together,
   for every n. Each edit spoils one half of a piece at most, so counting the
   halves that are still near their place rules out most chance hits.
3. The exact edit distance decides. A match has at most EDITS edits per byte
   of the item.

No step loses an occurrence, whatever its edits and however many items there are.

Items under SHORTEST bytes would match by chance if edits or parts of words
counted. They are looked up as whole runs of words, without edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm.hashing import BREAK, LOWER, mix, placed_words, run_hashes
from utility_ledger.llm.storage import table

EDITS = 0.1
#: Items below this many bytes have to occur exactly.
SHORTEST = 32
#: Bytes of a piece that are looked up, and of its halves.
GRAM, HALF = 8, 4
#: Following pieces whose halves are counted.
AHEAD = 4
#: Bytes of items that are sent to the tasks at once; more items are searched in several passes.
LOT = 1 << 24
#: Bytes of documents that are searched at once, and hits that are examined at once.
BLOCK, HITS = 1 << 20, 1 << 17
FOLD = LOWER.copy()
FOLD[BREAK] = 32


class Pieces(NamedTuple):
    """Items and their pieces; an item's pieces are neighbours, in order."""

    item_id: list[int | None]
    text: list[bytes]
    edits: np.ndarray  # allowed for each item
    first: np.ndarray  # each item's first piece, and one past the last item's last
    item: np.ndarray  # of each piece
    place: np.ndarray  # of each piece in its item
    halves: np.ndarray
    grams: list[tuple[int, np.ndarray, np.ndarray, np.ndarray]]  # length, which slots are taken, sorted grams and their pieces


def folded(text: str | bytes | None) -> np.ndarray:
    """Bytes of a text with A-Z lower-cased and every break as a space."""
    return FOLD[np.frombuffer(text.encode() if isinstance(text, str) else text or b"", np.uint8)]


def numbers(codes: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` bytes from each place on as one number, without a copy."""
    return np.ndarray(len(codes) - size + 1, f"<u{size}", codes, strides=(1,))


def slots(grams: np.ndarray, taken: np.ndarray) -> np.ndarray:
    return (mix(grams) & np.uint64(len(taken) - 1)).astype(np.int64)


def pieces(item_id: list[int | None], texts: list[bytes], edits: float) -> Pieces:
    sizes = np.array([len(t) for t in texts], np.int64)
    allowed = (sizes * edits).astype(np.int64)
    counts = np.minimum(allowed + 1, sizes)
    first = np.r_[0, np.cumsum(counts)]
    item = np.repeat(np.arange(len(texts)), counts)
    place = (np.arange(first[-1]) - first[item]) * sizes[item] // counts[item]
    codes = np.frombuffer(b"".join(texts) + bytes(GRAM), np.uint8)
    at = (np.cumsum(sizes) - sizes)[item] + place
    whole, half = numbers(codes, GRAM)[at], numbers(codes, HALF)
    length = np.minimum(sizes // np.maximum(counts, 1), GRAM)[item]
    grams = []
    for size in np.unique(length).tolist():
        own = np.flatnonzero(length == size)
        values = whole[own] & np.uint64(256**size - 1)
        order = np.argsort(values, kind="stable")
        taken = np.zeros(1 << (16 * len(own)).bit_length(), bool)
        taken[slots(values, taken)] = True
        grams.append((size, taken, values[order], own[order]))
    return Pieces(item_id, texts, allowed, first, item, place, np.stack([half[at], half[at + HALF]], axis=1), grams)


def halves_near(codes: np.ndarray, at: np.ndarray, halves: np.ndarray, reach: int) -> np.ndarray:
    """How many of the two halves of each piece are at most ``reach`` bytes from their place."""
    half, found = numbers(codes, HALF), np.zeros(len(at), np.int64)
    near = at[:, None] + np.arange(-reach, reach + 1)
    for k in range(2):
        found += (half[np.clip(near + k * HALF, 0, len(half) - 1)] == halves[:, k, None]).any(axis=1)
    return found


def plausible(codes: np.ndarray, at: np.ndarray, piece: np.ndarray, known: Pieces) -> np.ndarray:
    """Which hits can belong to an occurrence, by the halves of the pieces around them."""
    item = known.item[piece]
    last, edits = known.first[item + 1] - 1, known.edits[item]
    start = at - known.place[piece]
    alive, intact = np.arange(len(at)), np.zeros(len(at), np.int64)
    for n in range(1, AHEAD + 1):
        more = alive[piece[alive] + n <= last[alive]]
        following = piece[more] + n
        intact[more] += halves_near(codes, start[more] + known.place[following], known.halves[following], n)
        alive = alive[(intact[alive] >= n) | (piece[alive] + n > last[alive])]
    # hits at an item's end have few pieces that follow: there, all pieces before count, with all edits
    ends = alive[last[alive] - piece[alive] < AHEAD]
    sure = np.setdiff1d(alive, ends, assume_unique=True)
    kept = [sure]
    scale = np.frexp(edits[ends])[1]
    for alike in np.unique(scale):
        own = ends[scale == alike]
        reach = int(edits[own].max())
        intact[own] += 2
        for n in range(1, reach + 1):
            before = own[piece[own] - n >= known.first[item[own]]]
            earlier = piece[before] - n
            intact[before] += halves_near(codes, start[before] + known.place[earlier], known.halves[earlier], reach)
            # at most two halves for each piece that was not looked at yet
            own = own[intact[own] + 2 * np.maximum(piece[own] - n - known.first[item[own]], 0) >= edits[own] + 2]
        kept.append(own)
    return np.sort(np.concatenate(kept))


def hits(codes: np.ndarray, known: Pieces) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Items and the places where they would start, by pieces found in ``codes``, which end with GRAM spare bytes."""
    for low in range(0, len(codes) - GRAM, BLOCK):
        block = numbers(codes, GRAM)[low:min(low + BLOCK, len(codes) - GRAM)].copy()
        for size, taken, values, owners in known.grams:
            grams = block & np.uint64(256**size - 1)
            at = np.flatnonzero(taken[slots(grams, taken)])
            opens, closes = (np.searchsorted(values, grams[at], side) for side in ("left", "right"))
            at, opens, count = at[closes > opens], opens[closes > opens], (closes - opens)[closes > opens]
            total = np.cumsum(count)
            cuts = np.unique(np.r_[0, np.searchsorted(total, np.arange(HITS, total[-1] if len(total) else 0, HITS)) + 1, len(at)])
            for a, b in zip(cuts[:-1], cuts[1:], strict=True):
                before = total[a:b] - count[a:b]
                piece = owners[np.repeat(opens[a:b] - before, count[a:b]) + np.arange(before[0], total[b - 1])]
                place = np.repeat(at[a:b], count[a:b]) + low
                if size == GRAM:
                    kept = plausible(codes, place, piece, known)
                    place, piece = place[kept], piece[kept]
                yield known.item[piece], place - known.place[piece]


def closest(item: bytes, text: bytes) -> tuple[int, int]:
    """Least edits that turn the item into some stretch of ``text``, and where the first such stretch ends.

    Bit-parallel, one step per character.
    """
    whole, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    match: dict[int, int] = {}
    for k, char in enumerate(item):
        match[char] = match.get(char, 0) | 1 << k
    up, down, now = whole, 0, len(item)
    least = now, 0
    for end, char in enumerate(text, 1):
        equal = match.get(char, 0)
        diagonal = (((equal & up) + up) ^ up) | equal | down
        rise, fall = down | (whole & ~(diagonal | up)), up & diagonal
        now += bool(rise & top) - bool(fall & top)
        rise, fall = rise << 1 & whole, fall << 1 & whole
        up, down = fall | (whole & ~(diagonal | rise)), rise & diagonal
        if now < least[0]:
            least = now, end
    return least


def edit_distance(item: bytes, text: bytes) -> int:
    return closest(item, text)[0]


def occurrences(texts: list[np.ndarray], known: Pieces) -> Iterator[tuple[int, int, int, int]]:
    """Each text's number with an item's, the place where that item starts and its edits."""
    codes = np.concatenate([*texts, np.zeros(GRAM, np.uint8)])
    ends = np.cumsum([len(t) for t in texts])
    found = [np.unique(np.stack(pair), axis=1) for pair in hits(codes, known)]
    item, start = np.unique(np.concatenate(found, axis=1), axis=1) if found else np.zeros((2, 0), np.int64)
    size = np.array([len(t) for t in known.text], np.int64)[item]
    slack = known.edits[item]
    # hits whose stretches overlap are examined together
    opens = np.flatnonzero(np.r_[True, (item[1:] != item[:-1]) | (start[1:] - start[:-1] > (size + 2 * slack)[1:])]) if len(item) else item
    closes = np.r_[opens[1:], len(item)] - 1 if len(item) else item
    for k, low, high in zip(item[opens].tolist(), (start - slack)[opens].tolist(), (start + size + slack)[closes].tolist(), strict=True):
        sought, low, high = known.text[k], max(low, 0), min(high, len(codes) - GRAM)
        for doc in range(int(np.searchsorted(ends, low, "right")), int(np.searchsorted(ends, high - 1, "right")) + 1):
            begin = int(ends[doc]) - len(texts[doc])
            left = max(low, begin)
            piece = codes[left:min(high, int(ends[doc]))].tobytes()
            if len(piece) < len(sought) - known.edits[k]:
                continue
            exact = piece.find(sought)
            distance, end = (0, exact + len(sought)) if exact >= 0 else closest(sought, piece)
            if distance <= known.edits[k]:
                yield doc, k, max(left + end - len(sought) - begin, 0), distance


def word_runs(item_id: list[int | None], texts: list[bytes]) -> dict[int, tuple[np.ndarray, np.ndarray, list[int | None]]]:
    """By number of words: sorted fingerprints of short items, where each fingerprint's items begin, and the items."""
    grouped: dict[int, list[tuple[int, int | None]]] = {}
    for item, text in zip(item_id, texts, strict=True):
        words = placed_words(text)[0]
        if len(words):
            grouped.setdefault(len(words), []).append((int(run_hashes(words, len(words))[0]), item))
    found = {}
    for count, rows in grouped.items():
        rows.sort(key=lambda row: row[0])
        values, first = np.unique(np.array([row[0] for row in rows], np.uint64), return_index=True)
        found[count] = values, np.r_[first, len(rows)], [row[1] for row in rows]
    return found


def short_occurrences(text: bytes, known: dict[int, tuple[np.ndarray, np.ndarray, list[int | None]]]) -> Iterator[tuple[int | None, int]]:
    """Short items among the runs of words of ``text``, and where each occurs first."""
    if not known:
        return
    words, start = placed_words(text)
    for count, (values, first, items) in known.items():
        runs, at = np.unique(run_hashes(words, count), return_index=True)
        same, own, other = np.intersect1d(runs, values, assume_unique=True, return_indices=True)
        for place, k in zip(start[at[own]].tolist(), other.tolist(), strict=True):
            for item in items[first[k]:first[k + 1]]:
                yield item, place


def leaked(docs: DataFrame, items: DataFrame, edits: float = EDITS) -> DataFrame:
    """Pairs (doc_id, item_id, place, distance) of documents and the benchmark items they contain.

    ``place`` is the byte near which the item starts and ``distance`` the number of
    edits; of several occurrences in a document the closest counts, then the first.
    Case and kinds of white space are ignored. Items under 32 bytes match only as
    whole words without edits. Null texts and items without words match nothing.
    """
    items = items.select("item_id", F.col("text").cast("binary").alias("text")).filter("text is not null").distinct()
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    lots = int(items.agg(F.sum(F.length("text"))).first()[0] or 0) // LOT + 1

    def searched(lot: int) -> DataFrame:
        rows = items.filter(F.pmod(F.xxhash64("text"), F.lit(lots)) == lot).toArrow()
        items_here = [(k, folded(t).tobytes()) for k, t in zip(rows.column("item_id").to_pylist(), rows.column("text").to_pylist(), strict=True)]
        long, short = ([row for row in items_here if (len(row[1]) >= SHORTEST) == wanted] for wanted in (True, False))
        known = docs.sparkSession.sparkContext.broadcast((
            pieces([k for k, _ in long], [t for _, t in long], edits), word_runs([k for k, _ in short], [t for _, t in short])))

        def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            pieces_known, runs_known = known.value
            for batch in batches:
                codes = [folded(text) for text in batch.column("text").to_pylist()]
                part = np.cumsum([len(c) for c in codes]) // BLOCK
                for own in np.split(np.arange(len(codes)), np.flatnonzero(np.diff(part)) + 1):
                    found = [(own[doc], pieces_known.item_id[item], place, distance) for doc, item, place, distance in
                             (occurrences([codes[k] for k in own], pieces_known) if len(own) else ())]
                    found += [(k, item, place, 0) for k in own for item, place in short_occurrences(codes[k].tobytes(), runs_known)]
                    if found:
                        doc, item, place, distance = zip(*found, strict=True)
                        yield pa.RecordBatch.from_arrays([
                            batch.column("doc_id").take(pa.array(doc, pa.int64())), pa.array(item, pa.int64()),
                            pa.array(place, pa.int64()), pa.array(distance, pa.int64())], names=["doc_id", "item_id", "place", "distance"])

        return texts.mapInArrow(search, "doc_id long, item_id long, place long, distance long")

    found = searched(0)
    for lot in range(1, lots):
        found = found.unionByName(searched(lot))
    best = F.min(F.struct("distance", "place")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.place", "best.distance")


def document_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items found in the whole documents table."""
    return leaked(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))
