"""Pricing, ownership and the unpaid and paid statements.

Shared rules:

* A bill is one distinct ``bills.id``. Rows with equal ids are copies, so copies
  collapse with ``dropDuplicates(["id"])``; that shuffle spreads evenly because ids
  are unique apart from copies, and it combines partially on the map side.
* An apartment is *owned* when it exists and some ownership row links it to an
  existing user. A bill is *counted* when its apartment is owned, its tariff
  exists and its value is known. Co-owners never repeat a bill.
* A bill's amount is ``value * price_per_unit`` in exact decimals, each bill at
  its own tariff's price. Tariffs with equal names merge into one group.

Joins against ``utilities`` and the owned-apartment set are plain joins: Spark's
planner broadcasts a side only when its measured size is under
``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution re-checks at run
time) and falls back to a shuffle join, with skew splitting, beyond it.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utility_ledger.functions.columns import (
    amount, date_lit, day_text, empty_array, joined, money_text, utc_midnight,
)
from utility_ledger.sources.tables import Ledger

AS_OF = dt.date(2025, 1, 1)


def distinct_bills(bills: DataFrame) -> DataFrame:
    """One row per bill id; identical redelivered rows count once."""
    return bills.dropDuplicates(["id"])


def tariffs(utilities: DataFrame) -> DataFrame:
    return utilities.select(
        F.col("id").alias("util_id"), "util_name", "company_name", "price_per_unit",
    )


def priced_bills(bills: DataFrame, utilities: DataFrame, once: bool = False) -> DataFrame:
    """Each distinct bill with a known tariff, its names, price and exact amount.

    The tariff is found by id only; its dates are not checked. ``once`` tells that
    ``bills`` has no copies, which saves a shuffle.
    """
    return (
        (bills if once else distinct_bills(bills))
        .join(tariffs(utilities), "util_id", "inner")
        .select(
            "id", "util_id", "apart_id", "pay_period", "value", "pay_date",
            "util_name", "company_name", "price_per_unit",
            amount().alias("amount"),
        )
    )


def valid_links(ledger: Ledger) -> DataFrame:
    """Distinct (user_id, apart_id) pairs whose user and apartment both exist."""
    users = ledger.users.select(F.col("id").alias("user_id"))
    apartments = ledger.apartments.select(F.col("id").alias("apart_id"))
    return (
        ledger.ownerships.select("user_id", "apart_id")
        .join(users, "user_id", "left_semi")
        .join(apartments, "apart_id", "left_semi")
        .dropDuplicates(["user_id", "apart_id"])
    )


def owned_apartments(ledger: Ledger) -> DataFrame:
    """Ids of apartments linked to at least one existing user (apartment ids are unique)."""
    users = ledger.users.select(F.col("id").alias("user_id"))
    owned_links = ledger.ownerships.select("user_id", "apart_id").join(users, "user_id", "left_semi")
    return (
        ledger.apartments.select(F.col("id").alias("apart_id"))
        .join(owned_links.select("apart_id"), "apart_id", "left_semi")
    )


def counted_bills(ledger: Ledger, bills: DataFrame | None = None, once: bool = False) -> DataFrame:
    """Priced bills with a value, of owned apartments, each once.

    ``once`` tells that the given ``bills`` have no copies.

    Columns: id, util_id, apart_id, pay_period, value, pay_date, util_name,
    company_name, price_per_unit, amount.
    """
    source = ledger.bills if bills is None else bills
    return (
        priced_bills(source.filter(F.col("value").isNotNull()), ledger.utilities, once or (bills is None and ledger.bills_once))
        .join(owned_apartments(ledger), "apart_id", "left_semi")
    )


def owned_bills(ledger: Ledger) -> DataFrame:
    return counted_bills(ledger).select(
        "id", "apart_id", "util_name", "company_name", "pay_period", "pay_date", "amount",
    )


def unpaid_counted(ledger: Ledger, bills: DataFrame | None = None) -> DataFrame:
    source = ledger.bills if bills is None else bills
    return counted_bills(ledger, source.filter(F.col("pay_date").isNull()), bills is None and ledger.bills_once)


def paid_counted(ledger: Ledger, bills: DataFrame | None = None) -> DataFrame:
    source = ledger.bills if bills is None else bills
    return counted_bills(ledger, source.filter(F.col("pay_date").isNotNull()), bills is None and ledger.bills_once)


def _newest_first_items() -> F.Column:
    """Bills of one group, newest period first, then highest id first."""
    return F.sort_array(F.collect_list(F.struct("pay_period", "id", "amount")), asc=False)


def _render_lists(items: F.Column) -> list[F.Column]:
    return [
        joined(items, "id", lambda c: c.cast("string")).alias("bills_id"),
        joined(items, "pay_period", day_text).alias("pay_periods"),
        joined(items, "amount", money_text).alias("payments"),
    ]


def _repeat_per_owner(bills: DataFrame, ledger: Ledger) -> DataFrame:
    """Each bill once per ownership row of an existing user, as a join through owners lists it."""
    users = ledger.users.select(F.col("id").alias("user_id"))
    owner_rows = ledger.ownerships.select("user_id", "apart_id").join(users, "user_id", "left_semi")
    return bills.join(owner_rows.select("apart_id"), "apart_id", "inner")


def unpaid_statement(ledger: Ledger, per_owner: bool = False) -> DataFrame:
    """Per owned apartment, utility and provider: aligned ';'-lists of unpaid ids, periods, amounts.

    ``per_owner=True`` repeats every bill once per ownership row, the listing a
    plain join through the owners produces; by default a bill appears once.
    """
    keys = ["apart_id", "util_name", "company_name"]
    bills = unpaid_counted(ledger)
    if per_owner:
        bills = _repeat_per_owner(bills, ledger)
    grouped = bills.groupBy(*keys).agg(_newest_first_items().alias("items"))
    return grouped.select(*keys, *_render_lists(F.col("items")))


def paid_statement(ledger: Ledger, bills: DataFrame | None = None, per_owner: bool = False) -> DataFrame:
    """Per owned apartment, pay day, utility and provider: aligned ';'-lists of paid bills.

    ``per_owner`` as in :func:`unpaid_statement`.
    """
    keys = ["apart_id", "pay_date", "util_name", "company_name"]
    paid = paid_counted(ledger, bills)
    if per_owner:
        paid = _repeat_per_owner(paid, ledger)
    grouped = paid.groupBy(*keys).agg(_newest_first_items().alias("items"))
    return grouped.select(*keys, *_render_lists(F.col("items")))


def debt_summary(ledger: Ledger, as_of: dt.date = AS_OF) -> DataFrame:
    """Per owned apartment, utility and provider: owed, bill count, oldest/newest period, debt days."""
    return (
        unpaid_counted(ledger)
        .groupBy("apart_id", "util_name", "company_name")
        .agg(
            F.sum("amount").cast("decimal(31,4)").alias("owed"),
            F.count("*").alias("bills"),
            F.min("pay_period").alias("oldest_period"),
            F.max("pay_period").alias("newest_period"),
        )
        .withColumn("debt_days", F.datediff(date_lit(as_of), F.col("oldest_period")))
    )


def debt_documents(ledger: Ledger, bills: DataFrame | None = None) -> DataFrame:
    """One debt document per owned apartment; an empty array when nothing is owed.

    Groups are ordered by util_name, then company_name; inside a group the three
    lists are aligned, newest period (then highest id) first.
    """
    groups = (
        unpaid_counted(ledger, bills)
        .groupBy("apart_id", "util_name", "company_name")
        .agg(_newest_first_items().alias("items"))
        .select(
            "apart_id",
            F.struct(
                "util_name", "company_name",
                F.transform("items", lambda x: x["id"]).alias("bills_id"),
                F.transform("items", lambda x: x["pay_period"]).alias("pay_periods"),
                F.transform("items", lambda x: x["amount"]).alias("payments"),
            ).alias("grp"),
        )
    )
    documents = groups.groupBy("apart_id").agg(F.sort_array(F.collect_list("grp")).alias("bills"))
    return (
        owned_apartments(ledger)
        .join(documents, "apart_id", "left")
        .select("apart_id", F.coalesce("bills", empty_array(
            "struct<util_name:string,company_name:string,bills_id:array<bigint>,"
            "pay_periods:array<date>,payments:array<decimal(21,4)>>"
        )).alias("bills"))
    )


def history_bounds(ledger: Ledger, bills: DataFrame | None = None) -> DataFrame:
    """Per owned apartment: newest and oldest pay day of its counted paid bills, at midnight UTC."""
    days = paid_counted(ledger, bills).groupBy("apart_id").agg(
        F.max("pay_date").alias("newest"), F.min("pay_date").alias("oldest"),
    )
    return (
        owned_apartments(ledger)
        .join(days, "apart_id", "left")
        .select(
            "apart_id",
            utc_midnight(F.col("newest")).alias("newest_paid"),
            utc_midnight(F.col("oldest")).alias("oldest_paid"),
        )
    )


def user_apartments(ledger: Ledger) -> DataFrame:
    """Each user's existing apartments, ascending; an empty list when none."""
    links = (
        ledger.ownerships.select("user_id", "apart_id")
        .join(ledger.apartments.select(F.col("id").alias("apart_id")), "apart_id", "left_semi")
        .groupBy("user_id")
        .agg(F.sort_array(F.collect_set("apart_id")).alias("apartments"))
    )
    return (
        ledger.users.select(F.col("id").alias("user_id"))
        .join(links, "user_id", "left")
        .select("user_id", F.coalesce("apartments", empty_array("bigint")).alias("apartments"))
    )
