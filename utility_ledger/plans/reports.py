"""Debt, collection, consumption and tariff reports."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from utility_ledger.operators import analytics, billing
from utility_ledger.sources.tables import read_ledger, read_table


def user_debt_overview(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.user_debt_overview(read_ledger(spark, tables_dir))


def debt_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.debt_by_provider(read_ledger(spark, tables_dir))


def debt_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.debt_by_city(read_ledger(spark, tables_dir))


def top_debtor_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.top_debtor_apartments(read_ledger(spark, tables_dir))


def debt_aging_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.debt_aging_buckets(read_ledger(spark, tables_dir))


def collection_rate_by_period(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.collection_rate_by_period(read_ledger(spark, tables_dir))


def payment_delay_by_provider(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.payment_delay_by_provider(read_ledger(spark, tables_dir))


def debt_as_of_month_end(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.debt_as_of_month_end(read_ledger(spark, tables_dir))


def monthly_consumption(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.monthly_consumption(read_ledger(spark, tables_dir))


def consumption_spikes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.consumption_spikes(read_ledger(spark, tables_dir))


def missing_bill_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.missing_bill_periods(read_ledger(spark, tables_dir))


def prepaid_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.prepaid_bills(read_table(spark, tables_dir, "bills"))


def bills_outside_tariff_window(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.bills_outside_tariff_window(read_ledger(spark, tables_dir))


def tariff_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.tariff_versions(read_table(spark, tables_dir, "utilities"))


def duplicate_addresses(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.duplicate_addresses(read_table(spark, tables_dir, "apartments"))


def ownerless_debts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.ownerless_debts(read_ledger(spark, tables_dir))


def co_owned_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.co_owned_apartments(read_ledger(spark, tables_dir))


def select_bills_to_pay(spark: SparkSession, tables_dir: str, period_to: dt.date = dt.date(2024, 11, 1)) -> DataFrame:
    """Standing choices (any provider, periods up to ``period_to``) resolved to unpaid bill ids."""
    ledger = read_ledger(spark, tables_dir)
    unpaid = billing.unpaid_counted(ledger)
    return analytics.select_bills_to_pay(unpaid, analytics.standing_choices(unpaid, period_to))


def amount_quantiles_by_utility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return analytics.amount_quantiles_by_utility(read_ledger(spark, tables_dir))


def debt_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each utility's unpaid debt held by its top 1% of owing apartments."""
    return analytics.debt_concentration(read_ledger(spark, tables_dir))


def payment_streaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Longest run of consecutive on-time billing months per apartment and utility."""
    return analytics.payment_streaks(read_ledger(spark, tables_dir))


def tariff_price_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Price changes between consecutive tariffs of each provider, with the bills on either side."""
    return analytics.tariff_price_changes(read_ledger(spark, tables_dir))
