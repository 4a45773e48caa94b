"""Hard negatives for contrastive training, found with an inverted multi-index.

Vectors are cut into two halves, and each half has its own small codebook. A
vector's two codes name its cell. For an anchor, the score of anything in a cell
is at most the sum of two half bounds: the score of the half's centre, plus the
anchor's length times the radius around that centre. A heap walks the cells from
the highest sum down, and the walk stops once no cell left can change the result.
So results are exact, however well the codebooks fit.

An anchor's positives are the vectors of its own label with the highest scores.
For each positive, its hard negatives are the best-scoring vectors of other labels
within a window below the positive's score: close enough to be hard, and never
closer than the positive itself.

Rows are dealt to blocks by a hash of their id, and each block has an index of its
own. So copies of one vector spread over all blocks, whatever their number.
"""

from __future__ import annotations

import heapq
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from utility_ledger.llm.storage import staged

POSITIVES, NEGATIVES = 5, 5
#: Negatives score at least this many percent of their positive.
LEAST_PERCENT = 80
#: Steps that a component of 1 is divided into.
SCALE = 256
CODES, SAMPLE, TURNS = 16, 10_000, 8
#: Vectors of a block, anchors compared with it at a time, and vectors scored together during a walk.
BLOCK, CHUNK, STEP = 40_000, 40_000, 1024
#: Covers rounding in the bounds; scores are whole numbers.
MARGIN = 1e-3


def usable(vectors: DataFrame) -> DataFrame:
    """Distinct rows (vec_id, label, vector) with an id, a label and a vector of finite numbers, in whole steps of 1 / SCALE.

    Of vectors that differ in length, the most frequent length counts.
    """
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0)).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("long").alias("label"),
        F.transform(vector, lambda v: F.floor(v * SCALE).cast("double")).alias("vector")).distinct()
    length = rows.groupBy(F.size("vector").alias("length")).count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    return rows.join(length, F.size("vector") == F.col("length"), "left_semi")


def matrix(rows: pa.Table) -> np.ndarray:
    vectors = rows.column("vector").combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def nearest_code(points: np.ndarray, book: np.ndarray) -> np.ndarray:
    return np.argmin((book * book).sum(axis=1) - 2 * points @ book.T, axis=1)


def codebooks(sample: np.ndarray) -> list[np.ndarray]:
    """Centres for both halves of the vectors, by k-means on a sample."""
    books = []
    for half in np.array_split(sample, 2, axis=1):
        distinct = np.unique(half, axis=0)
        book = distinct[np.linspace(0, len(distinct) - 1, min(CODES, len(distinct))).astype(int)]
        for _ in range(TURNS):
            codes = nearest_code(half, book)
            book = np.stack([half[codes == k].mean(axis=0) if (codes == k).any() else centre for k, centre in enumerate(book)])
        books.append(book)
    return books


class MultiIndex:
    """Vectors in cells, one for each pair of half codes."""

    def __init__(self, vectors: np.ndarray, books: list[np.ndarray]):
        self.books, self.radii, codes = books, [], []
        for half, book in zip(np.array_split(vectors, 2, axis=1), books, strict=True):
            code = nearest_code(half, book)
            radius = np.zeros(len(book))
            np.maximum.at(radius, code, np.sqrt(((half - book[code]) ** 2).sum(axis=1)))
            self.radii.append(radius)
            codes.append(code)
        cell = codes[0] * len(books[1]) + codes[1]
        self.rows = np.argsort(cell, kind="stable")
        self.edges = np.searchsorted(cell[self.rows], np.arange(len(books[0]) * len(books[1]) + 1))

    def walk(self, anchor: np.ndarray) -> Iterator[tuple[np.ndarray, float]]:
        """Rows in batches, from the cells with the highest bound on; with each, the bound of everything that follows."""
        bounds, orders = [], []
        for half, book, radius in zip(np.array_split(anchor, 2), self.books, self.radii, strict=True):
            bound = book @ half + np.sqrt(half @ half) * radius
            order = np.argsort(-bound)
            bounds.append(bound[order])
            orders.append(order)
        (first, second), found, held = bounds, [], 0
        heap = [(-first[0] - second[0], 0, 0)]
        while heap:
            _, a, b = heapq.heappop(heap)
            # each cell enters the heap once: a row's next cell follows it, and a new row follows the first cell of the last
            if b + 1 < len(second):
                heapq.heappush(heap, (-first[a] - second[b + 1], a, b + 1))
            if b == 0 and a + 1 < len(first):
                heapq.heappush(heap, (-first[a + 1] - second[0], a + 1, 0))
            cell = orders[0][a] * len(second) + orders[1][b]
            start, end = self.edges[cell], self.edges[cell + 1]
            if end > start:
                found.append(self.rows[start:end])
                held += end - start
            if held >= STEP or (held and not heap):
                yield np.concatenate(found), -heap[0][0] + MARGIN if heap else -np.inf
                found, held = [], 0


class Best:
    """The highest scores so far within [low, high]; of equal scores those with the smaller ids."""

    def __init__(self, count: int, low: float = -np.inf, high: float = np.inf):
        self.count, self.low, self.high = count, low, high
        self.scores, self.ids = np.zeros(0), np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        least = self.scores[-1] if len(self.scores) == self.count else self.low
        fits = (scores >= max(least, self.low)) & (scores <= self.high)
        if fits.any():
            scores, ids = np.concatenate([self.scores, scores[fits]]), np.concatenate([self.ids, ids[fits]])
            order = np.lexsort((ids, -scores))[:self.count]
            self.scores, self.ids = scores[order], ids[order]

    def certain(self, bound: float) -> bool:
        """Whether nothing that scores at most ``bound`` can change the result."""
        return bound < self.low or (len(self.scores) == self.count and bound < self.scores[-1])


def searched(rows: DataFrame, anchors: DataFrame, books: list[np.ndarray], total: int, asked: int, same_label: bool,
             wanted: Callable[[dict], list[tuple[float, Best]]]) -> DataFrame:
    """For each anchor and each of its ``wanted`` results: anchor_id, mark, vec_id, score.

    Only rows of the anchor's label are searched, or only those of other labels.
    Every block of rows returns its own best, so callers keep the best of all.
    """
    blocks, chunks = max(1, -(-total // BLOCK)), max(1, -(-asked // CHUNK))
    place = F.xxhash64("vec_id")

    def every(count: int) -> Column:
        return F.explode(F.expr(f"sequence(0L, {count - 1}L)"))

    held = rows.select("*", F.pmod(place, F.lit(blocks)).alias("block"), every(chunks).alias("chunk"))
    sought = anchors.select("*", every(blocks).alias("block"), F.pmod(place, F.lit(chunks)).alias("chunk"))
    schema = pa.schema([("anchor_id", pa.int64()), ("mark", pa.float64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def compared(own: pa.Table, other: pa.Table) -> pa.Table:
        if not len(own) or not len(other):
            return schema.empty_table()
        vectors, ids, labels = matrix(own), own.column("vec_id").to_numpy(), own.column("label").to_numpy()
        index, found = MultiIndex(vectors, books), []
        for anchor, query in zip(other.drop_columns("vector").to_pylist(), matrix(other), strict=True):
            results = wanted(anchor)
            for near, bound in index.walk(query) if results else ():
                near = near[((labels[near] == anchor["label"]) == same_label) & (ids[near] != anchor["vec_id"])]
                scores = vectors[near] @ query
                for _, best in results:
                    best.add(scores, ids[near])
                if all(best.certain(bound) for _, best in results):
                    break
            found += [(anchor["vec_id"], mark, *pair) for mark, best in results for pair in zip(best.ids.tolist(), best.scores.tolist(), strict=True)]
        return pa.table([pa.array(c, f.type) for c, f in zip(zip(*found, strict=True), schema, strict=True)], schema) if found else schema.empty_table()

    keys = ["block", "chunk"]
    return held.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(compared, "anchor_id long, mark double, vec_id long, score double")


def mined(vectors: DataFrame, anchors: DataFrame) -> DataFrame:
    """Rows (anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor.

    ``vectors`` and ``anchors`` have (vec_id, embedding, label). Equal scores go to
    the smaller vec_id. A positive without negatives in its window has no rows.
    """
    rows, asked = staged(usable(vectors), "labelled_vectors"), staged(usable(anchors), "anchors")
    sample = rows.orderBy(F.xxhash64("vec_id")).limit(SAMPLE).select("vector").toArrow()
    total, count = rows.count(), asked.count()
    books = codebooks(matrix(sample)) if total else []

    def best(found: DataFrame, keep: int, *group: str) -> DataFrame:
        order = Window.partitionBy(*group).orderBy(F.desc("score"), "vec_id")
        return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= keep)

    positives = staged(best(searched(rows, asked, books, total, count, True, lambda _: [(0.0, Best(POSITIVES))]),
                            POSITIVES, "anchor_id").select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("mark")), "positives")
    marks = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("mark").alias("marks"))

    def windows(anchor: dict) -> list[tuple[float, Best]]:
        return [(m, Best(NEGATIVES, -(-LEAST_PERCENT * m // 100), m)) for m in anchor["marks"] if m >= 0]

    negatives = best(searched(rows, asked.join(marks, "vec_id"), books, total, count, False, windows), NEGATIVES, "anchor_id", "mark")
    return positives.join(negatives, ["anchor_id", "mark"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"),
        F.col("mark").cast("long").alias("positive_score"), F.col("score").cast("long").alias("negative_score"))
