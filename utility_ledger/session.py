"""Session settings sized for the jobs in this library.

``cluster_conf`` returns the settings the jobs are designed around: adaptive
execution (runtime broadcast decisions, partition coalescing and skew-join
splitting), UTC timestamps, shuffle partitions sized from the input so each
holds about ``partition_bytes``, a RocksDB state store so the streams' dedup
state can grow beyond executor memory, and JSON decoding that accepts a
repeated key (last value wins) instead of rejecting the body.
"""

from __future__ import annotations

import math

from pyspark.sql import SparkSession

MB = 1024 * 1024


def shuffle_partitions(input_bytes: int, cores: int, partition_bytes: int = 128 * MB) -> int:
    """Enough partitions for ``partition_bytes`` each, and at least two per core."""
    return max(2 * cores, math.ceil(input_bytes / partition_bytes))


def cluster_conf(input_bytes: int, cores: int, partition_bytes: int = 128 * MB) -> dict[str, str]:
    return {
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.shuffle.partitions": str(shuffle_partitions(input_bytes, cores, partition_bytes)),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        # Request bodies with a repeated key decode with the last value, as JSON readers commonly do.
        "spark.sql.variant.allowDuplicateKeys": "true",
    }


def build_session(app_name: str, input_bytes: int, cores: int, checkpoint_dir: str | None = None,
                  master: str | None = None) -> SparkSession:
    """A session with :func:`cluster_conf`; ``checkpoint_dir`` must be a shared folder."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in cluster_conf(input_bytes, cores).items():
        builder = builder.config(key, value)
    if checkpoint_dir:
        builder = builder.config("spark.checkpoint.dir", checkpoint_dir)
    return builder.getOrCreate()
