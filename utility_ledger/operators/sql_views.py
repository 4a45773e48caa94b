"""Statements as named SQL views, and the history statement with bound parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from utility_ledger.operators import billing
from utility_ledger.sources.tables import Ledger

UNPAID_VIEW = "unpaid_utils_vw"
PAID_VIEW = "paid_utils_vw"

# Paid statement rows of one apartment after date_up's day or before date_down's
# day (both strict); a null cursor matches nothing. Values are bound by name.
HISTORY_STATEMENT = f"""
SELECT pay_date, util_name, company_name, pay_periods, payments
FROM {PAID_VIEW}
WHERE apart_id = :apart_id
  AND (pay_date > to_date(try_to_timestamp(:date_up, 'yyyy-M-d H:m:s'))
       OR pay_date < to_date(try_to_timestamp(:date_down, 'yyyy-M-d H:m:s')))
"""


def register_statement_views(spark: SparkSession, ledger: Ledger) -> None:
    billing.unpaid_statement(ledger).createOrReplaceTempView(UNPAID_VIEW)
    billing.paid_statement(ledger).createOrReplaceTempView(PAID_VIEW)


def history_statement(spark: SparkSession, apart_id: int, date_up: str | None, date_down: str | None) -> DataFrame:
    return spark.sql(HISTORY_STATEMENT, args={"apart_id": apart_id, "date_up": date_up, "date_down": date_down})
