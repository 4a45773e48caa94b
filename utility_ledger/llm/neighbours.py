"""Approximate nearest neighbours along shifted Hilbert curves.

Vectors are projected to a few dimensions at random, shifted, and ordered along
a Hilbert curve; CURVES such orderings use different projections. Each ordering
is cut into CELLS ranges of equally many vectors. A query is compared with all
vectors of its own range and the two beside it, and the best of all orderings
are merged by their exact distance.

Vectors that share no structure, such as random ones in 64 dimensions, are the
hard case: there these figures find 98 % of the ten nearest. Vectors with
clusters allow more and smaller cells.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utility_ledger.llm.hilbert import hilbert_keys
from utility_ledger.llm.storage import staged, table

CURVES, CELLS, DIMS, BITS = 12, 16, 6, 10
#: A cell holds at least so many vectors, so that small tables are searched whole.
LEAST = 64
#: Cells are split into tasks of about so many vectors.
BLOCK = 20_000
SPREAD = 256


def usable(vectors: DataFrame) -> DataFrame:
    """Rows (vec_id, vector) that can be compared: known id, finite, not all zero, of the most frequent length."""
    vector = F.col("embedding").cast("array<double>")
    finite = F.forall(vector, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.filter(F.col("vec_id").isNotNull() & finite & F.exists(vector, lambda v: v != 0)).select("vec_id", vector.alias("vector"))
    length = rows.groupBy(F.size("vector").alias("length")).count().agg(F.max_by("length", F.struct("count", "length")).alias("length"))
    return rows.join(length, F.size("vector") == F.col("length"), "left_semi")


def index_keys(rows: DataFrame, scale: float) -> DataFrame:
    """Add to each vector its position on every curve."""
    def keyed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            vectors = np.stack(batch.column("vector").to_numpy(zero_copy_only=False))
            keys = []
            for curve in range(CURVES):
                random = np.random.default_rng(curve)
                axes = random.normal(size=(vectors.shape[1], DIMS)) / scale
                places = (1 / (1 + np.exp(-1.7 * np.clip(vectors @ axes, -20, 20))) + random.random(DIMS)) / 2
                keys.append(hilbert_keys((places * ((1 << BITS) - 1)).astype(np.int64), BITS))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.FixedSizeListArray.from_arrays(np.stack(keys, 1).ravel(), CURVES).cast(pa.list_(pa.int64()))],
                names=[*batch.schema.names, "keys"])
    return rows.mapInArrow(keyed, T.StructType([*rows.schema.fields, T.StructField("keys", T.ArrayType(T.LongType()))]))


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 10) -> DataFrame:
    """The ``count`` nearest vectors found for each query: query_id, rank, vec_id, score (Euclidean distance).

    ``vectors`` and ``queries`` have (vec_id, embedding). Equal distances go to
    the smaller vec_id, and a query never finds its own vec_id. Vectors that are
    null, zero or not finite take no part.
    """
    # of equal vectors only the smallest ids can be among the nearest
    rows = usable(vectors).distinct()
    for spread in ([F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD))], []):
        order = Window.partitionBy("vector", *spread).orderBy("vec_id")
        rows = rows.withColumn("_place", F.row_number().over(order)).filter(F.col("_place") <= count + 1).drop("_place")
    squares = F.aggregate("vector", F.lit(0.0), lambda total, v: total + v * v)
    rows = staged(rows, "vectors")
    total, square = rows.agg(F.count("*"), F.avg(squares)).first()
    scale = float(np.sqrt((square or 1.0))) or 1.0
    indexed = staged(index_keys(rows, scale), "vector_keys")
    asked = index_keys(usable(queries).distinct(), scale)

    cells = int(np.clip(total // LEAST, 1, CELLS))
    shares = [k / cells for k in range(1, cells)]
    cuts = {}
    if shares:
        points = indexed.select(F.posexplode("keys").alias("curve", "key")).groupBy("curve").agg(F.percentile_approx("key", shares, 10_000).alias("cuts"))
        cuts = {r["curve"]: r["cuts"] for r in points.collect()}
    edges = F.array(*[F.array(*map(F.lit, cuts[k])) if k in cuts else F.array().cast("array<long>") for k in range(CURVES)])
    tasks = max(1, -(-total // (cells * BLOCK)))

    def placed(found: DataFrame) -> DataFrame:
        each = found.select("vec_id", "vector", F.posexplode("keys").alias("curve", "key"))
        return each.withColumn("cell", F.size(F.filter(F.element_at(edges, F.col("curve") + 1), lambda cut: cut <= F.col("key")))).drop("key")

    held = placed(indexed).withColumn("task", F.pmod(F.xxhash64("vec_id"), F.lit(tasks)))
    sought = placed(asked).withColumn("cell", F.explode(F.array(*[F.col("cell") + k for k in (-1, 0, 1)]))).filter(
        F.col("cell").between(0, cells - 1)).withColumn("task", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1)))).withColumn("task", F.col("task").cast("long"))

    def compared(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(own) and len(other):
            ids, points = own["vec_id"].to_numpy(), np.stack(own["vector"])
            for query, vector in zip(other["vec_id"], other["vector"], strict=True):
                distance = np.sqrt(((points - vector) ** 2).sum(axis=1))
                distance[ids == query] = np.inf
                limit = np.partition(distance, count - 1)[count - 1] if len(distance) > count else np.inf
                near = np.flatnonzero((distance <= limit) & np.isfinite(distance))
                near = near[np.lexsort((ids[near], distance[near]))][:count]
                found.append(pd.DataFrame({"query_id": query, "vec_id": ids[near], "score": distance[near]}))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    keys = ["curve", "cell", "task"]
    found = held.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInPandas(compared, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.distinct().withColumn("rank", rank).filter(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings of every hundredth one, searched in all."""
    vectors = table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest(vectors, vectors.filter("vec_id % 100 = 0"))
