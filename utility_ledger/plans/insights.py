"""Delivery health, households, SQL access to statements and late-payment risk."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession

from utility_ledger.operators import deliveries, households, late_payment, sql_views
from utility_ledger.sources.tables import read_deliveries, read_ledger


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return deliveries.dead_letters(read_deliveries(spark, tables_dir))


def co_ownership_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    return households.co_ownership_groups(read_ledger(spark, tables_dir))


def predict_late_payment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_payment.predict_late_payment(read_ledger(spark, tables_dir))


def statement_sql_views(spark: SparkSession, tables_dir: str, apart_id: int = 100,
                        date_up: str | None = "2024-06-30 00:00:00", date_down: str | None = None) -> DataFrame:
    """Register both statement views, then run the history statement with bound parameters."""
    sql_views.register_statement_views(spark, read_ledger(spark, tables_dir))
    return sql_views.history_statement(spark, apart_id, date_up, date_down)


