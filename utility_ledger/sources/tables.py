"""Read the ledger and queue tables with their declared schemas.

A table is read with an explicit schema so that Spark never infers types, and
the stored schema (from the Parquet footers) is checked first: a missing column
or a column of another type fails the read instead of silently turning into
nulls or wrong values.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from utility_ledger.sources import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def check_schema(name: str, declared: T.StructType, found: T.StructType) -> None:
    stored = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in stored:
            problems.append(f"missing column {field.name}")
        elif stored[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {stored[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"table {name}: " + "; ".join(problems))


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one table with its explicit declared schema after checking the stored one.

    The check reads only Parquet footer metadata (one footer, no schema merge),
    so it costs the same for a small table and a large one.
    """
    declared = schemas.SCHEMAS[name]
    path = table_path(tables_dir, name)
    check_schema(name, declared, spark.read.parquet(path).schema)
    return spark.read.schema(declared).parquet(path)


@dataclass(frozen=True)
class Ledger:
    """The five billing tables, read as they are stored (copies included).

    ``bills_once`` tells that no bill id repeats, so that jobs need not look for copies.
    """

    users: DataFrame
    apartments: DataFrame
    ownerships: DataFrame
    utilities: DataFrame
    bills: DataFrame
    bills_once: bool = False

    def with_bills(self, bills: DataFrame, once: bool = False) -> "Ledger":
        return Ledger(self.users, self.apartments, self.ownerships, self.utilities, bills, once)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


def read_ledger(spark: SparkSession, tables_dir: str) -> Ledger:
    return Ledger(*(read_table(spark, tables_dir, name) for name in schemas.LEDGER_TABLES))


def spread(df: DataFrame) -> DataFrame:
    """Spread an under-split scan over all cores before CPU-heavy per-row work.

    A table stored as a few large row groups scans as a few tasks, and per-row
    work before the first shuffle (JSON decoding, text parsing) would run in
    them alone. When the scan has fewer partitions than the cluster's default
    parallelism, rows are dealt round-robin over that many partitions; a table
    already split wider (the normal case for large inputs) is left untouched.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(target) if df.rdd.getNumPartitions() < target else df


def read_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "queue_messages"))


def read_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "deliveries")


def read_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "bill_uploads"))
