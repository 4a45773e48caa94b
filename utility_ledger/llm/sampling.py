"""Bounded samples of labelled rows to fit models on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def sample_per_label(rows: DataFrame, label: str, key: str, count: int) -> DataFrame:
    """About ``count`` rows of every label, or all of a rarer one; the choice depends on ``key`` only.

    Every task gets the labels' shares, one number a label, and picks its rows without a shuffle.
    """
    share = rows.groupBy(label).count().select(F.col(label).alias("_label"), (F.lit(float(count)) / F.col("count")).alias("_share"))
    chance = F.pmod(F.xxhash64(key), F.lit(1 << 30)) / float(1 << 30)
    return rows.join(F.broadcast(share), F.col(label) == F.col("_label")).filter(chance < F.col("_share")).drop("_label", "_share")
