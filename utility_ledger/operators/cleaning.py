"""Split ledger tables into rows that meet every declared constraint and rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utility_ledger.operators.quality import FOREIGN_KEYS, UNIQUE_KEYS, column_rules

#: Parents come before the tables that refer to them.
LOAD_ORDER = ("users", "apartments", "utilities", "ownerships", "bills")


def judged_rows(table: str, rows: DataFrame, accepted: dict[str, DataFrame]) -> DataFrame:
    """Distinct rows of a table with the first ``reason`` to reject each, null for accepted ones.

    ``accepted`` holds the accepted rows of the tables it refers to. Of rows that
    share a unique key, the one with the smallest id stays.
    """
    def broken(prefix: str) -> F.Column:
        rules = [F.coalesce(rule, F.lit(False)) for name, rule in column_rules(table) if name.startswith(prefix)]
        return reduce(lambda a, b: a | b, rules, F.lit(False))

    judged = rows.distinct().withColumn("reason", F.when(broken("null_"), "null").when(broken("long_"), "long"))
    for child, column, parent in FOREIGN_KEYS:
        if child == table:
            parents = accepted[parent].select(F.col("id").alias(column), F.lit(True).alias("_found"))
            judged = judged.join(parents, column, "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("_found").isNull(), "orphan"))).drop("_found")
    for child, _, keys in UNIQUE_KEYS:
        if child == table:
            firsts = judged.filter(F.col("reason").isNull()).groupBy(*keys).agg(F.min("id").alias("_first"))
            judged = judged.join(firsts, keys, "left").withColumn(
                "reason", F.coalesce("reason", F.when(F.col("id") > F.col("_first"), "duplicate"))).drop("_first")
    return judged.select(*rows.columns, "reason")
