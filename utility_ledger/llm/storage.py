"""Reading the text tables, and writing intermediate results where every executor can read them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utility_ledger.sources.store import new_run_dir
from utility_ledger.sources.tables import table_path


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def staged(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder below ``spark.checkpoint.dir`` and read it back.

    Several later steps can then read it without computing it again, and a lost
    executor costs only a reread.
    """
    path = new_run_dir(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
