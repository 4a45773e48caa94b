"""Statement and ledger jobs over the billing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.operators import billing
from utility_ledger.sources.tables import read_ledger, read_table


def unpaid_statement(spark: SparkSession, tables_dir: str, per_owner: bool = False) -> DataFrame:
    """What every owned apartment owes, per utility and provider, as aligned lists."""
    return billing.unpaid_statement(read_ledger(spark, tables_dir), per_owner=per_owner)


def paid_statement(spark: SparkSession, tables_dir: str, per_owner: bool = False) -> DataFrame:
    """What every owned apartment paid, per pay day, utility and provider."""
    return billing.paid_statement(read_ledger(spark, tables_dir), per_owner=per_owner)


def debt_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.debt_summary(read_ledger(spark, tables_dir))


def priced_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.priced_bills(read_table(spark, tables_dir, "bills"), read_table(spark, tables_dir, "utilities"))


def owned_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.owned_bills(read_ledger(spark, tables_dir))


def unpaid_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct bills without a pay date; the filter is pushed into the scan."""
    return billing.distinct_bills(read_table(spark, tables_dir, "bills").filter(F.col("pay_date").isNull()))


def paid_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct settled bills; pay_date is already a day."""
    return billing.distinct_bills(read_table(spark, tables_dir, "bills").filter(F.col("pay_date").isNotNull()))


def user_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return billing.user_apartments(read_ledger(spark, tables_dir))
