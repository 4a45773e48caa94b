"""Debt, collection and consumption reports over the priced ledger.

Each report pre-aggregates per apartment (or per bill group) before the final
grouping, so the final shuffles move a few rows per key instead of whole bills,
and a hot apartment is combined on the map side.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from utility_ledger.functions.columns import date_lit, months_index
from utility_ledger.operators import billing
from utility_ledger.sources.tables import Ledger

SUM = "decimal(31,4)"
def zero() -> F.Column:
    return F.lit(0).cast(SUM)


def _owed(df: DataFrame, *keys: str) -> DataFrame:
    return df.groupBy(*keys).agg(F.sum("amount").alias("owed"), F.count("*").alias("bills"))


def apartment_debts(ledger: Ledger) -> DataFrame:
    """Per owned apartment with counted unpaid bills: owed and bill count."""
    return _owed(billing.unpaid_counted(ledger), "apart_id")


def user_debt_overview(ledger: Ledger) -> DataFrame:
    """Per user: owned apartments and the full debt of each (co-owners each see all of it)."""
    per_user = (
        billing.valid_links(ledger)
        .join(apartment_debts(ledger), "apart_id", "left")
        .groupBy("user_id")
        .agg(
            F.count("apart_id").alias("apartments"),
            F.sum("owed").alias("owed"),
            F.sum("bills").alias("unpaid_bills"),
        )
    )
    return (
        ledger.users.select(F.col("id").alias("user_id"))
        .join(per_user, "user_id", "left")
        .select(
            "user_id",
            F.coalesce("apartments", F.lit(0).cast("bigint")).alias("apartments"),
            F.coalesce(F.col("owed").cast(SUM), zero()).alias("owed"),
            F.coalesce("unpaid_bills", F.lit(0).cast("bigint")).alias("unpaid_bills"),
        )
    )


def _rollup(per_apartment: DataFrame, *keys: str) -> DataFrame:
    """Totals per key from per-(key, apartment) sums: owed, bills and apartments owing."""
    return per_apartment.groupBy(*keys).agg(
        F.sum("owed").cast(SUM).alias("owed"),
        F.sum("bills").alias("bills"),
        F.count("*").alias("apartments"),
    )


def debt_by_provider(ledger: Ledger) -> DataFrame:
    per = _owed(billing.unpaid_counted(ledger), "util_name", "company_name", "apart_id")
    return _rollup(per, "util_name", "company_name").select("util_name", "company_name", "owed", "bills", "apartments")


def debt_by_city(ledger: Ledger) -> DataFrame:
    places = ledger.apartments.select(F.col("id").alias("apart_id"), "country", "city")
    per = apartment_debts(ledger).join(places, "apart_id", "inner")
    return _rollup(per, "country", "city").select("country", "city", "owed", "bills", "apartments")


def top_debtor_apartments(ledger: Ledger, top: int = 100) -> DataFrame:
    """The apartments owing the most; a top-k, planned as a per-partition heap, not a full sort."""
    best = (
        apartment_debts(ledger)
        .filter(F.col("owed") > 0)
        .orderBy(F.col("owed").desc(), F.col("apart_id").asc())
        .limit(top)
    )
    order = Window.orderBy(F.col("owed").desc(), F.col("apart_id").asc())
    return best.select(
        F.row_number().over(order).alias("rank"), "apart_id", F.col("owed").cast(SUM).alias("owed"),
    )


AGE_BUCKETS = [(1, "1"), (3, "2-3"), (6, "4-6"), (12, "7-12")]
OLDEST_BUCKET = "13+"


def debt_aging_buckets(ledger: Ledger, as_of_month: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """Unpaid debt per utility by the age of its billing period in months."""
    age = months_index(date_lit(as_of_month)) - months_index(F.col("pay_period"))
    bucket = F.lit(OLDEST_BUCKET)
    for upper, label in reversed(AGE_BUCKETS):
        bucket = F.when(age <= upper, F.lit(label)).otherwise(bucket)
    per = _owed(billing.unpaid_counted(ledger).withColumn("bucket", bucket), "util_name", "bucket", "apart_id")
    return _rollup(per, "util_name", "bucket").select("util_name", "bucket", "bills", "apartments", "owed")


def _billed(ledger: Ledger) -> DataFrame:
    """Distinct priced bills with a value, owned or not."""
    return billing.priced_bills(ledger.bills.filter(F.col("value").isNotNull()), ledger.utilities)


def collection_rate_by_period(ledger: Ledger) -> DataFrame:
    paid = F.col("pay_date").isNotNull()
    return (
        _billed(ledger)
        .groupBy("pay_period", "util_name")
        .agg(
            F.count("*").alias("bills"),
            F.count_if(paid).alias("paid_bills"),
            F.sum("amount").cast(SUM).alias("billed"),
            F.coalesce(F.sum(F.when(paid, F.col("amount"))).cast(SUM), zero()).alias("paid"),
        )
        .withColumn(
            "paid_share",
            F.when(F.col("billed") != 0, F.col("paid").cast("double") / F.col("billed").cast("double")),
        )
    )


def payment_delay_by_provider(ledger: Ledger) -> DataFrame:
    delay = F.datediff("pay_date", "pay_period")
    return (
        billing.priced_bills(ledger.bills.filter(F.col("pay_date").isNotNull()), ledger.utilities)
        .withColumn("delay", delay)
        .groupBy("util_name", "company_name")
        .agg(
            F.count("*").alias("paid_bills"),
            F.avg("delay").alias("avg_delay"),
            F.max("delay").alias("max_delay"),
            F.count_if(F.col("delay") < 0).alias("prepaid"),
        )
    )


def monthly_consumption(ledger: Ledger) -> DataFrame:
    per = (
        _billed(ledger)
        .groupBy("pay_period", "util_name", "apart_id")
        .agg(F.sum("value").alias("units"), F.sum("amount").alias("amount"), F.count("*").alias("bills"))
    )
    return per.groupBy("pay_period", "util_name").agg(
        F.sum("units").cast("decimal(20,2)").alias("units"),
        F.sum("amount").cast(SUM).alias("amount"),
        F.sum("bills").alias("bills"),
        F.count("*").alias("apartments"),
    )


def debt_as_of_month_end(ledger: Ledger, first_month: dt.date = dt.date(2021, 1, 1), months: int = 48) -> DataFrame:
    """Outstanding debt at each month end, from bill periods and pay dates.

    A bill is outstanding from the end of its period's month up to the last month
    end before its pay day. Instead of pairing every bill with every month, each
    bill adds itself at its first month end and removes itself after its last, and
    a running sum over the (few) month ends gives the totals. Distinct apartments
    use the same idea per apartment: a running bill count over its own events marks
    the month spans in which it owes anything.
    """
    spark = ledger.bills.sparkSession
    base = months_index(date_lit(first_month))
    start = F.greatest(months_index(F.col("pay_period")) - base, F.lit(0))
    stop = F.least(
        F.coalesce(months_index(F.col("pay_date")) - base, F.lit(months)), F.lit(months),
    )
    spans = (
        billing.counted_bills(ledger)
        .select("apart_id", "amount", start.alias("k0"), stop.alias("k1"))
        .filter(F.col("k0") < F.col("k1"))
    )
    events = spans.select(
        "apart_id",
        F.explode(F.array(
            F.struct(F.col("k0").alias("k"), F.col("amount").alias("amount"), F.lit(1).alias("n")),
            F.struct(F.col("k1").alias("k"), (-F.col("amount")).alias("amount"), F.lit(-1).alias("n")),
        )).alias("e"),
    ).select("apart_id", "e.*")
    per_apartment = events.groupBy("apart_id", "k").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    by_apartment = Window.partitionBy("apart_id").orderBy("k")
    owing = (
        per_apartment
        .withColumn("open", F.sum("n").over(by_apartment))
        .withColumn("next_k", F.lead("k", 1, months).over(by_apartment))
        .filter(F.col("open") > 0)
        .select(F.explode(F.array(
            F.struct(F.col("k").alias("k"), F.lit(1).alias("a")),
            F.struct(F.col("next_k").alias("k"), F.lit(-1).alias("a")),
        )).alias("e"))
        .select("e.*")
        .groupBy("k").agg(F.sum("a").alias("a"))
    )
    money = per_apartment.groupBy("k").agg(F.sum("amount").alias("amount"), F.sum("n").alias("n"))
    calendar = spark.range(months).select(F.col("id").cast("int").alias("k"))
    running = Window.orderBy("k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (
        calendar.join(money, "k", "left").join(owing, "k", "left")
        .select(
            F.last_day(F.add_months(date_lit(first_month), F.col("k"))).alias("month_end"),
            F.coalesce(F.sum("amount").over(running), zero()).cast(SUM).alias("outstanding"),
            F.coalesce(F.sum("n").over(running), F.lit(0)).cast("bigint").alias("bills"),
            F.coalesce(F.sum("a").over(running), F.lit(0)).cast("bigint").alias("apartments"),
        )
    )


def exact_median(sorted_values: F.Column) -> F.Column:
    """Median of a sorted decimal(10,2) array, exact: the mean of the two middle values when even."""
    n = F.size(sorted_values)
    upper = F.try_element_at(sorted_values, (F.floor(n / 2) + 1).cast("int"))
    lower = F.try_element_at(sorted_values, F.greatest(F.floor(n / 2).cast("int"), F.lit(1)))
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, upper.cast("decimal(12,3)")).otherwise(
        ((lower + upper) / F.lit(2)).cast("decimal(12,3)")
    )


def consumption_spikes(ledger: Ledger, months_back: int = 12, min_history: int = 3, factor: int = 5) -> DataFrame:
    """Bills far above the median of the same apartment's previous year for that utility.

    The window is partitioned by apartment and utility name, so a partition holds
    one apartment's bills of one utility: bounded by the number of periods.
    """
    bills = _billed(ledger).withColumn("m", months_index(F.col("pay_period")))
    history = (
        Window.partitionBy("apart_id", "util_name").orderBy("m").rangeBetween(-months_back, -1)
    )
    return (
        bills
        .withColumn("before", F.array_sort(F.collect_list("value").over(history)))
        .withColumn("n_before", F.size("before"))
        .withColumn("baseline", exact_median(F.col("before")))
        .filter((F.col("n_before") >= min_history) & (F.col("value") > F.lit(factor) * F.col("baseline")))
        .select(F.col("id").alias("bill_id"), "apart_id", "util_name", "pay_period", "value", "baseline")
    )


def missing_bill_periods(ledger: Ledger) -> DataFrame:
    """Months with no bill between an apartment's first and last bill of a utility and provider."""
    keys = ["apart_id", "util_name", "company_name"]
    months = (
        billing.priced_bills(ledger.bills, ledger.utilities)
        .select(*keys, F.trunc("pay_period", "month").alias("month"))
        .distinct()
    )
    step = Window.partitionBy(*keys).orderBy("month")
    return (
        months.withColumn("next_month", F.lead("month").over(step))
        .filter(F.col("next_month") > F.add_months(F.col("month"), 1))
        .select(*keys, F.explode(F.sequence(
            F.add_months(F.col("month"), 1), F.add_months(F.col("next_month"), -1), F.expr("interval 1 month"),
        )).alias("missing_period"))
    )


def prepaid_bills(bills: DataFrame) -> DataFrame:
    return (
        billing.distinct_bills(bills.filter(F.col("pay_date") < F.col("pay_period")))
        .select(
            F.col("id").alias("bill_id"), "apart_id", "pay_period", "pay_date",
            F.datediff("pay_period", "pay_date").alias("days_early"),
        )
    )


def bills_outside_tariff_window(ledger: Ledger) -> DataFrame:
    window = ledger.utilities.select(F.col("id").alias("util_id"), "start_date", "end_date")
    outside = (F.col("pay_period") < F.col("start_date")) | (
        F.col("end_date").isNotNull() & (F.col("pay_period") > F.col("end_date"))
    )
    return (
        billing.distinct_bills(ledger.bills)
        .join(window, "util_id", "inner")
        .filter(outside)
        .select(F.col("id").alias("bill_id"), "util_id", "pay_period", "start_date", "end_date")
    )


FOREVER = dt.date(9999, 12, 31)


def tariff_versions(utilities: DataFrame) -> DataFrame:
    """Each provider's tariffs in start order and whether two of them share a day.

    Sorted by start, tariffs overlap exactly when one starts on or before the
    latest end seen so far; the fold walks the list once.
    """
    items = F.sort_array(F.collect_list(F.struct(
        "start_date", "id", "price_per_unit", F.coalesce("end_date", date_lit(FOREVER)).alias("end_date"),
    )))
    initial = F.struct(F.lit(None).cast("date").alias("last_end"), F.lit(False).alias("overlap"))
    fold = F.aggregate(
        F.col("items"), initial,
        lambda acc, t: F.struct(
            F.greatest(acc["last_end"], t["end_date"]).alias("last_end"),
            (acc["overlap"] | F.coalesce(t["start_date"] <= acc["last_end"], F.lit(False))).alias("overlap"),
        ),
        lambda acc: acc["overlap"],
    )
    return (
        utilities.groupBy("util_name", "company_name").agg(items.alias("items"))
        .select(
            "util_name", "company_name",
            F.transform("items", lambda t: t["id"]).alias("tariff_ids"),
            F.transform("items", lambda t: t["price_per_unit"]).alias("prices"),
            fold.alias("overlapping"),
        )
    )


ADDRESS_FIELDS = ["country", "city", "street", "building", "apartment"]


def normalized_address(field: str) -> F.Column:
    """Trimmed, inner white space runs made one space, lower-cased by Unicode rules."""
    return F.lower(F.trim(F.regexp_replace(F.col(field), r"(?U)\s+", " ")))


def duplicate_addresses(apartments: DataFrame) -> DataFrame:
    """Apartments whose normalized five-field addresses coincide; group_id is the group's smallest id."""
    keyed = apartments.select(
        F.col("id").alias("apart_id"), *[normalized_address(f).alias(f"n_{f}") for f in ADDRESS_FIELDS],
    )
    keys = [f"n_{f}" for f in ADDRESS_FIELDS]
    groups = (
        keyed.groupBy(*keys)
        .agg(F.min("apart_id").alias("group_id"), F.count("*").alias("members"))
        .filter(F.col("members") >= 2)
    )
    return keyed.join(groups, keys, "inner").select("apart_id", "group_id")


def ownerless_debts(ledger: Ledger) -> DataFrame:
    unowned = (
        ledger.apartments.select(F.col("id").alias("apart_id"))
        .join(billing.owned_apartments(ledger), "apart_id", "left_anti")
    )
    bills = billing.priced_bills(
        ledger.bills.filter(F.col("pay_date").isNull() & F.col("value").isNotNull()), ledger.utilities,
    ).join(unowned, "apart_id", "left_semi")
    return bills.groupBy("apart_id").agg(F.count("*").alias("bills"), F.sum("amount").cast(SUM).alias("owed"))


def co_owned_apartments(ledger: Ledger) -> DataFrame:
    owners = (
        billing.valid_links(ledger)
        .groupBy("apart_id")
        .agg(F.sort_array(F.collect_list("user_id")).alias("owners"))
        .filter(F.size("owners") >= 2)
    )
    return owners.join(apartment_debts(ledger), "apart_id", "left").select(
        "apart_id", "owners", F.coalesce(F.col("owed").cast(SUM), zero()).alias("owed"),
    )


def select_bills_to_pay(unpaid: DataFrame, choices: DataFrame) -> DataFrame:
    """Resolve payer choices to unpaid bill ids; a null choice field means any.

    ``choices`` has apart_id, util_name, company_name, period_from and period_to;
    ``unpaid`` has counted unpaid bills. Equal choices resolve a bill once.
    """
    c = choices.alias("c")
    b = unpaid.alias("b")
    cond = (
        (F.col("c.apart_id") == F.col("b.apart_id"))
        & (F.col("c.util_name") == F.col("b.util_name"))
        & (F.col("c.company_name").isNull() | (F.col("c.company_name") == F.col("b.company_name")))
        & (F.col("c.period_from").isNull() | (F.col("b.pay_period") >= F.col("c.period_from")))
        & (F.col("c.period_to").isNull() | (F.col("b.pay_period") <= F.col("c.period_to")))
    )
    return (
        c.join(b, cond, "inner")
        .select(
            F.col("b.apart_id").alias("apart_id"), F.col("b.util_name").alias("util_name"),
            F.col("b.id").alias("bill_id"), F.col("b.company_name").alias("company_name"),
            F.col("b.pay_period").alias("pay_period"),
        )
        .dropDuplicates(["apart_id", "util_name", "bill_id"])
    )


def standing_choices(unpaid: DataFrame, period_to: dt.date) -> DataFrame:
    """One choice per apartment and utility with unpaid bills: any provider, periods up to ``period_to``."""
    return unpaid.select("apart_id", "util_name").distinct().select(
        "apart_id", "util_name",
        F.lit(None).cast("string").alias("company_name"),
        F.lit(None).cast("date").alias("period_from"),
        date_lit(period_to).alias("period_to"),
    )


def amount_quantiles_by_utility(ledger: Ledger, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of bill amounts per utility (rank error about 1/accuracy)."""
    q = F.percentile_approx(F.col("amount"), [0.5, 0.9, 0.99], accuracy)
    return (
        _billed(ledger).groupBy("util_name").agg(q.alias("q"))
        .select(
            "util_name",
            F.col("q")[0].cast("double").alias("p50"),
            F.col("q")[1].cast("double").alias("p90"),
            F.col("q")[2].cast("double").alias("p99"),
        )
    )




def debt_concentration(ledger: Ledger, top_share: float = 0.01, accuracy: int = 10000) -> DataFrame:
    """Per utility: how much of the unpaid debt the most indebted apartments hold.

    The "top" apartments are those owing at least the (1 - top_share) quantile
    of per-apartment debt for that utility. The quantile is approximate (rank
    error about 1/accuracy) so no utility's apartments are ever ranked in one
    task; sums are exact.
    """
    per = _owed(billing.unpaid_counted(ledger), "util_name", "apart_id")
    cut = per.groupBy("util_name").agg(
        F.percentile_approx("owed", 1.0 - top_share, accuracy).alias("threshold"),
        F.sum("owed").alias("total"),
        F.count("*").alias("apartments"),
    )
    top = per.join(cut.select("util_name", "threshold"), "util_name").filter(F.col("owed") >= F.col("threshold"))
    held = top.groupBy("util_name").agg(F.sum("owed").alias("top_owed"), F.count("*").alias("top_apartments"))
    return cut.join(held, "util_name", "left").select(
        "util_name", "apartments", F.col("total").cast(SUM).alias("owed"),
        F.coalesce("top_apartments", F.lit(0)).cast("bigint").alias("top_apartments"),
        F.coalesce(F.col("top_owed").cast(SUM), zero()).alias("top_owed"),
        F.when(F.col("total") != 0, F.col("top_owed").cast("double") / F.col("total").cast("double"))
        .alias("top_share"),
    )


def payment_streaks(ledger: Ledger, grace_days: int = 60) -> DataFrame:
    """Per owned apartment and utility: the longest run of consecutive billing months paid on time.

    A month is on time when every counted bill of that apartment, utility and
    month was paid within ``grace_days`` of its period. Runs are found with the
    gaps-and-islands method: for on-time months, month index minus their row
    number is constant within a run. Windows are per apartment and utility, so a
    partition holds one apartment's months of one utility.
    """
    on_time = F.col("pay_date").isNotNull() & (F.datediff("pay_date", "pay_period") <= grace_days)
    months = (
        billing.counted_bills(ledger)
        .groupBy("apart_id", "util_name", months_index(F.col("pay_period")).alias("m"))
        .agg(F.bool_and(on_time).alias("on_time"))
    )
    keys = ["apart_id", "util_name"]
    runs = (
        months.filter("on_time")
        .withColumn("island", F.col("m") - F.row_number().over(Window.partitionBy(*keys).orderBy("m")))
        .groupBy(*keys, "island").agg(F.count("*").alias("length"))
        .groupBy(*keys).agg(F.max("length").alias("longest_on_time_streak"))
    )
    totals = months.groupBy(*keys).agg(
        F.count("*").alias("months_billed"), F.count_if("on_time").alias("months_on_time"),
    )
    return totals.join(runs, keys, "left").select(
        *keys, "months_billed", "months_on_time",
        F.coalesce("longest_on_time_streak", F.lit(0)).cast("bigint").alias("longest_on_time_streak"),
    )


def tariff_price_changes(ledger: Ledger) -> DataFrame:
    """Each change of price between consecutive tariffs of a utility and provider.

    Tariffs of one (util_name, company_name) are ordered by start_date, then id;
    a row is written where the next tariff's price differs. Bills are counted per
    tariff first (a partial aggregate over the bills), so the bills never meet
    the window, which only orders the few tariffs of one provider.
    """
    per_tariff = (
        billing.distinct_bills(ledger.bills)
        .groupBy("util_id")
        .agg(F.count("*").alias("bills"), F.sum("value").alias("units"))
    )
    order = Window.partitionBy("util_name", "company_name").orderBy("start_date", "id")
    steps = ledger.utilities.select(
        "util_name", "company_name",
        F.col("id").alias("from_tariff"), F.col("price_per_unit").alias("old_price"),
        F.lead("id").over(order).alias("to_tariff"),
        F.lead("start_date").over(order).alias("changed_on"),
        F.lead("price_per_unit").over(order).alias("new_price"),
    ).filter(F.col("to_tariff").isNotNull() & (F.col("new_price") != F.col("old_price")))
    before = per_tariff.select(F.col("util_id").alias("from_tariff"), F.col("bills").alias("bills_before"),
                               F.col("units").alias("units_before"))
    after = per_tariff.select(F.col("util_id").alias("to_tariff"), F.col("bills").alias("bills_after"),
                              F.col("units").alias("units_after"))
    return (
        steps.join(before, "from_tariff", "left").join(after, "to_tariff", "left")
        .select(
            "util_name", "company_name", "from_tariff", "to_tariff", "changed_on", "old_price", "new_price",
            F.coalesce("bills_before", F.lit(0)).cast("bigint").alias("bills_before"),
            F.coalesce("bills_after", F.lit(0)).cast("bigint").alias("bills_after"),
            F.coalesce("units_before", F.lit(0)).cast("decimal(20,2)").alias("units_before"),
            F.coalesce("units_after", F.lit(0)).cast("decimal(20,2)").alias("units_after"),
        )
    )
