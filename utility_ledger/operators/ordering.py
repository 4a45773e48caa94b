"""Consecutive row numbers in a global order without funnelling rows into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def numbered(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``.

    Rows are range-partitioned on the order columns, numbered inside each
    partition, and shifted by the row counts of the partitions before it; only
    the per-partition counts (one row per partition) are gathered. The partitioned
    rows are checkpointed, because numbers and counts have to see the same partitions.
    """
    local = ranged(df, order).withColumn("_local", F.row_number().over(Window.partitionBy("_part").orderBy(*order)))
    sizes = local.groupBy("_part").agg(F.count("*").alias("_size"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    return (
        local.join(offsets, "_part")
        .withColumn(name, F.col("_offset") + F.col("_local"))
        .drop("_part", "_local", "_offset")
    )


def ranged(df: DataFrame, order: list[str]) -> DataFrame:
    """Rows range-partitioned on ``order`` with their partition as ``_part``, fixed by a checkpoint.

    A key with very many rows then lies in several partitions, which follow each other in order.
    """
    return df.repartitionByRange(*order).withColumn("_part", F.spark_partition_id()).checkpoint()


def running_sums(df: DataFrame, key: str, order: list[str], sums: dict[str, str]) -> DataFrame:
    """Add, per ``key`` and in ``order``, the running sum of each column in ``sums`` (new name: column).

    Sums run inside each range partition and are shifted by the key's totals in
    the partitions before it, so no key has to fit into one task.
    """
    parts = ranged(df, [key, *order])
    totals = parts.groupBy("_part", key).agg(*[F.sum(c).alias(f"_{name}") for name, c in sums.items()])
    before = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("_part", key, *[F.sum(f"_{name}").over(before).alias(f"_{name}") for name in sums])
    inside = Window.partitionBy("_part", key).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = parts.select("*", *[F.sum(c).over(inside).alias(name) for name, c in sums.items()])
    shifted = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in sums}
    return local.join(offsets, ["_part", key]).withColumns(shifted).drop("_part", *[f"_{name}" for name in sums])
