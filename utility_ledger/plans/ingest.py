"""Load raw meter-export files into the bills table, and whole ledgers from text exports."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.operators import uploads
from utility_ledger.plans.serving import store_dir
from utility_ledger.sources.store import new_run_dir, path_exists
from utility_ledger.sources.schemas import LEDGER_TABLES
from utility_ledger.sources.tables import Ledger, read_ledger, read_uploads, table_path
from utility_ledger.sources.text import BAD_LINE, read_text_table

STATUS_COLUMNS = ["batch_file", "line_no", "status", "reason", "new_id"]


def coerce_bill_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.coerce(read_uploads(spark, tables_dir))


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.assign_ids(read_uploads(spark, tables_dir), read_ledger(spark, tables_dir).bills)


APPENDED = ("id bigint, util_id bigint, apart_id bigint, pay_period date, value decimal(10,2), pay_date date, "
            "line_no int, batch_file string, load string")


def loads_dir(spark: SparkSession, tables_dir: str) -> str:
    return f"{store_dir(spark, tables_dir)}/loads"


def _load_table(spark: SparkSession, store: str, name: str, schema: str) -> DataFrame:
    path = f"{store}/{name}"
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def appended_bills(spark: SparkSession, store: str) -> DataFrame:
    """The accepted lines of every file's newest load, each with the id it was given.

    Every load keeps its lines to itself and lists its files once they are complete.
    So a load counts as a whole or not at all, and takes the place of earlier loads
    of the same files even where it accepted none of their lines.
    """
    newest = _load_table(spark, store, "files", "batch_file string, load string").groupBy("batch_file").agg(F.max("load").alias("load"))
    return _load_table(spark, store, "bills", APPENDED).join(newest, ["batch_file", "load"], "left_semi")


def loaded_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The bills table plus every line loaded so far."""
    bills = read_ledger(spark, tables_dir).bills
    return bills.unionByName(appended_bills(spark, loads_dir(spark, tables_dir)).select(*bills.columns))


def load_files(lines: DataFrame, ledger: Ledger, store: str, files: DataFrame | None = None) -> DataFrame:
    """Load whole export files into ``store`` in place of what their earlier versions loaded; returns the judged lines.

    ``files`` (batch_file) also names files that have no line left. Lines are judged
    against the bills and the loads of *other* files. A line accepted before keeps
    its id, so loading the same files again changes nothing; the ids of withdrawn
    lines are never given again. Rejected lines are written with their reason.
    """
    spark = lines.sparkSession
    load = new_run_dir(spark, "load").rsplit("/", 1)[1]
    files = (lines if files is None else files).select("batch_file").distinct()
    appended = appended_bills(spark, store)
    bills = ledger.bills.unionByName(appended.join(files, "batch_file", "left_anti").select(*ledger.bills.columns))
    given = appended.join(files, "batch_file", "left_semi").select(*uploads.LINE_KEY, "id")
    used = _load_table(spark, store, "bills", APPENDED).select("id")
    judged = uploads.validate(uploads.coerce(lines), bills, ledger.utilities, ledger.apartments, given, used)
    judged.write.parquet(f"{store}/judged/load={load}")
    judged = spark.read.schema(judged.schema).parquet(f"{store}/judged/load={load}")
    judged.filter(F.col("status") == "rejected").select(*uploads.LINE_KEY, "reason").write.parquet(f"{store}/rejects/load={load}")
    judged.filter(F.col("status") == "accepted").select(
        F.col("new_id").alias("id"), "util_id", "apart_id", "pay_period", "value", "pay_date", *uploads.LINE_KEY,
    ).write.parquet(f"{store}/bills/load={load}")
    files.write.parquet(f"{store}/files/load={load}")
    return judged


def ingest_bill_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate upload lines, append accepted ones to the bills store, write rejects."""
    judged = load_files(read_uploads(spark, tables_dir), read_ledger(spark, tables_dir), loads_dir(spark, tables_dir))
    return judged.select(*STATUS_COLUMNS)


def load_text_ledger(spark: SparkSession, export_dir: str, text_format: str, tables_dir: str) -> DataFrame:
    """Load the five ledger tables from ``<export_dir>/<name>`` into ``tables_dir``, where every other job can read them.

    Lines that do not fit their table go to ``unreadable/<name>`` with their text.
    Returns one row per loaded row, with its other columns as text, and one per
    unreadable line: table_name, id, fields, bad_line.
    """
    listed = []
    for name in LEDGER_TABLES:
        parsed = read_text_table(spark, f"{export_dir}/{name}", name, text_format)
        parsed.write.parquet(f"{tables_dir}/parsed/{name}")
        rows = spark.read.schema(parsed.schema).parquet(f"{tables_dir}/parsed/{name}")
        bad = F.col(BAD_LINE).isNotNull()
        rows.filter(~bad).drop(BAD_LINE).write.parquet(table_path(tables_dir, name))
        rows.filter(bad).select(BAD_LINE).write.parquet(f"{tables_dir}/unreadable/{name}")
        fields = F.array(*[F.col(c).cast("string") for c in rows.columns if c not in ("id", BAD_LINE)])
        listed.append(rows.select(F.lit(name).alias("table_name"), "id", F.when(~bad, fields).alias("fields"), BAD_LINE))
    return reduce(DataFrame.unionByName, listed)
