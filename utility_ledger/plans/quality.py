"""Ledger integrity jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utility_ledger.operators import quality
from utility_ledger.sources.store import new_run_dir
from utility_ledger.sources.tables import read_ledger


def scan_ledger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read the five tables with their declared schemas (failing on a mismatch) and count them."""
    return quality.scan_report(read_ledger(spark, tables_dir))


def check_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_columns(read_ledger(spark, tables_dir))


def check_foreign_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_foreign_keys(read_ledger(spark, tables_dir))


def check_unique_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.check_unique_keys(read_ledger(spark, tables_dir))


def ledger_integrity_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write every violation, then summarize the written list per table and rule."""
    ledger = read_ledger(spark, tables_dir)
    run = new_run_dir(spark, "integrity")
    violations = quality.all_violations(ledger)
    violations.write.partitionBy("table_name").parquet(f"{run}/violations")
    written = spark.read.schema(violations.schema).parquet(f"{run}/violations")
    summary = quality.integrity_report(ledger, written)
    summary.write.parquet(f"{run}/summary")
    return spark.read.parquet(f"{run}/summary")
