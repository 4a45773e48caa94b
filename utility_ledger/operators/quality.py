"""Integrity rules over the ledger: required columns, text limits, references, keys.

Each rule is one built-in expression evaluated in a single scan of its table;
violations come out as (table_name, rule, row_id) rows. Duplicate detection
groups by the key and joins the offending keys back, so no group is ever
collected into one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.sources import schemas
from utility_ledger.sources.tables import Ledger

# Columns that may be null; every other ledger column is required.
NULLABLE = {("utilities", "end_date"), ("bills", "pay_date")}

# Declared text limits, in characters.
TEXT_LIMITS = {
    "users": {"first_name": 64, "last_name": 64, "phone_num": 64},
    "apartments": {"country": 100, "city": 100, "street": 100, "building": 10, "apartment": 10},
    "utilities": {"util_name": 100, "company_name": 100},
}

# Foreign keys: (child table, column, parent table).
FOREIGN_KEYS = [
    ("ownerships", "user_id", "users"),
    ("ownerships", "apart_id", "apartments"),
    ("bills", "util_id", "utilities"),
    ("bills", "apart_id", "apartments"),
]

# Unique keys beyond the primary key: (table, rule, key columns, ignore rows with a null key).
UNIQUE_KEYS = [
    ("users", "duplicate_phone", ["phone_num"]),
    ("apartments", "duplicate_address", ["country", "city", "street", "building", "apartment"]),
    ("bills", "duplicate_bill_key", ["util_id", "apart_id", "pay_period"]),
    ("ownerships", "duplicate_ownership", ["user_id", "apart_id"]),
]

VIOLATION_COLUMNS = ["table_name", "rule", "row_id"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def column_rules(table: str) -> list[tuple[str, F.Column]]:
    """(rule name, condition that breaks it) for one table's column rules."""
    rules = []
    for field in schemas.SCHEMAS[table].fields:
        if (table, field.name) not in NULLABLE:
            rules.append((f"null_{field.name}", F.col(field.name).isNull()))
    for column, limit in TEXT_LIMITS.get(table, {}).items():
        rules.append((f"long_{column}", F.char_length(F.col(column)) > limit))
    return rules


def check_columns(ledger: Ledger) -> DataFrame:
    frames = []
    for table in schemas.LEDGER_TABLES:
        broken = F.array_compact(F.array(*[
            F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for rule, cond in column_rules(table)
        ]))
        frames.append(
            ledger.table(table)
            .select(F.lit(table).alias("table_name"), F.explode(broken).alias("rule"), F.col("id").alias("row_id"))
        )
    return _union(frames).distinct()


def check_foreign_keys(ledger: Ledger) -> DataFrame:
    frames = []
    for child, column, parent in FOREIGN_KEYS:
        parents = ledger.table(parent).select(F.col("id").alias(column))
        frames.append(
            ledger.table(child)
            .filter(F.col(column).isNotNull())
            .join(parents, column, "left_anti")
            .select(F.lit(child).alias("table_name"), F.lit(f"orphan_{column}").alias("rule"),
                    F.col("id").alias("row_id"))
        )
    return _union(frames).distinct()


def _shared_key(df: DataFrame, keys: list[str]) -> DataFrame:
    """Distinct ids whose key is shared with at least one other distinct id."""
    ids = df.filter(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in keys])).select("id", *keys).distinct()
    crowded = ids.groupBy(*keys).agg(F.count_distinct("id").alias("ids")).filter(F.col("ids") > 1).drop("ids")
    return ids.join(crowded, keys, "left_semi").select("id").distinct()


def check_unique_keys(ledger: Ledger) -> DataFrame:
    frames = []
    for table in schemas.LEDGER_TABLES:
        frames.append(
            ledger.table(table).groupBy("id").count().filter(F.col("count") > 1)
            .select(F.lit(table).alias("table_name"), F.lit("duplicate_id").alias("rule"), F.col("id").alias("row_id"))
        )
    for table, rule, keys in UNIQUE_KEYS:
        frames.append(
            _shared_key(ledger.table(table), keys)
            .select(F.lit(table).alias("table_name"), F.lit(rule).alias("rule"), F.col("id").alias("row_id"))
        )
    return _union(frames)


def defined_rules(spark: SparkSession) -> DataFrame:
    """Every (table, rule) the checks define, so a clean rule still reports zero."""
    rows = []
    for table in schemas.LEDGER_TABLES:
        rows += [(table, rule) for rule, _ in column_rules(table)]
        rows.append((table, "duplicate_id"))
    rows += [(child, f"orphan_{column}") for child, column, _ in FOREIGN_KEYS]
    rows += [(table, rule) for table, rule, _ in UNIQUE_KEYS]
    return spark.createDataFrame(rows, "table_name string, rule string")


def all_violations(ledger: Ledger) -> DataFrame:
    return _union([check_columns(ledger), check_foreign_keys(ledger), check_unique_keys(ledger)])


def integrity_report(ledger: Ledger, violations: DataFrame | None = None) -> DataFrame:
    found = all_violations(ledger) if violations is None else violations
    counts = found.groupBy("table_name", "rule").agg(F.count_distinct("row_id").alias("violations"))
    return (
        defined_rules(ledger.bills.sparkSession)
        .join(counts, ["table_name", "rule"], "left")
        .select("table_name", "rule", F.coalesce("violations", F.lit(0).cast("bigint")).alias("violations"))
    )


def scan_report(ledger: Ledger) -> DataFrame:
    """Per table: rows read, distinct ids and rows that repeat an earlier identical row."""
    frames = []
    for table in schemas.LEDGER_TABLES:
        df = ledger.table(table)
        others = [c for c in df.columns if c != "id"]
        per_id = df.groupBy("id").agg(
            F.count("*").alias("n"), F.count_distinct(F.struct(*others)).alias("variants"),
        )
        frames.append(per_id.agg(
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("rows_read"),
            F.count("id").alias("distinct_ids"),
            (F.coalesce(F.sum("n"), F.lit(0)) - F.coalesce(F.sum("variants"), F.lit(0))).cast("bigint")
            .alias("repeated_rows"),
        ).select(F.lit(table).alias("table_name"), "*"))
    return _union(frames)
