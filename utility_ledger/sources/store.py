"""Where jobs write, and how a table is replaced without readers seeing half of it.

Jobs write below the shared folder the cluster names in ``spark.checkpoint.dir``.
A :class:`VersionedTable` never overwrites in place: each publish writes a whole
new version into a staging folder and then renames it to the next version name,
which is a single atomic step on HDFS and local file systems. Readers open the
newest version, so they see the old or the new table and never a partial one.

Versions that a process published itself are removed some time after newer ones
took their place, so a service that publishes again and again needs a bounded
amount of disk. Versions of other processes are never touched.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder; jobs must not fall back to local disk."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a folder every executor can reach")
    return base.rstrip("/")


def workspace(spark: SparkSession, *parts: str) -> str:
    return "/".join([shared_dir(spark), "utility_ledger", *parts])


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job; runs never share or delete folders."""
    return workspace(spark, job, f"run-{int(time.time() * 1000):015d}-{uuid.uuid4().hex[:8]}")


def _filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def qualified(spark: SparkSession, path: str) -> str:
    """The path with its scheme and authority, the same from every working directory for full paths."""
    fs, hadoop_path = _filesystem(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, root = _filesystem(spark, path)
    if not fs.exists(root):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(root) if status.isDirectory())


def make_dir(spark: SparkSession, path: str) -> None:
    fs, hadoop_path = _filesystem(spark, path)
    fs.mkdirs(hadoop_path)


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, root = _filesystem(spark, path)
    return bool(fs.exists(root))


def fingerprint(spark: SparkSession, paths: list[str]) -> str:
    """A short text that changes with the names, sizes or times of the files below ``paths``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(paths)
    sums = files.select(F.xxhash64("path", "length", "modificationTime").alias("h")).agg(F.count("h"), F.bit_xor("h"), F.bit_xor(F.xxhash64("h"))).first()
    return hashlib.sha1(repr(tuple(sums)).encode()).hexdigest()[:12]


class VersionedTable:
    """A Parquet table replaced atomically by publishing whole new versions.

    A reader can rely on its version for ``hold`` seconds after a newer one is published.
    """

    #: Versions that this process published, and since when a newer one has replaced them.
    _own: dict[str, float | None] = {}

    def __init__(self, spark: SparkSession, root: str, hold: float = 24 * 3600):
        self.spark = spark
        self.root = root.rstrip("/")
        self.hold = hold

    def latest(self) -> str | None:
        versions = [d for d in list_dirs(self.spark, self.root) if d.startswith("v")]
        return f"{self.root}/{versions[-1]}" if versions else None

    def publish(self, df: DataFrame, partition_by: list[str] | None = None,
                sort_within: list[str] | None = None) -> str:
        token = uuid.uuid4().hex[:8]
        staging = f"{self.root}/_staging-{token}"
        writer_df = df.sortWithinPartitions(*sort_within) if sort_within else df
        writer = writer_df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(staging)
        previous = self.latest()
        stamp = int(time.time() * 1000)
        if previous is not None:
            stamp = max(stamp, int(previous.rsplit("/v", 1)[1].split("-")[0]) + 1)
        target = f"{self.root}/v{stamp:015d}-{token}"
        fs, src = _filesystem(self.spark, staging)
        dst = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(target)
        if not fs.rename(src, dst):
            raise RuntimeError(f"could not publish {staging} as {target}")
        self._own[target] = None
        self._retire(target)
        return target

    def _retire(self, newest: str) -> None:
        """Remove own versions of this table that were replaced more than ``hold`` seconds ago."""
        now = time.monotonic()
        for path in [p for p in self._own if p.rsplit("/", 1)[0] == self.root and p != newest]:
            replaced = self._own[path]
            if replaced is None:
                self._own[path] = replaced = now
            if now - replaced >= self.hold:
                fs, old = _filesystem(self.spark, path)
                fs.delete(old, True)
                del self._own[path]

    def read(self, schema: T.StructType | None = None) -> DataFrame:
        path = self.latest()
        if path is None:
            raise FileNotFoundError(f"no published version under {self.root}")
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        return reader.parquet(path)
