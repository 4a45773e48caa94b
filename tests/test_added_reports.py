"""Debt concentration and on-time payment streaks against direct Python versions."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.conftest import tables
from utility_ledger.plans import reports, statements


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_payment_streaks(spark, dataset):
    folder = tables(dataset)
    months = defaultdict(lambda: defaultdict(list))
    for r in statements.owned_bills(spark, folder).collect():
        m = r["pay_period"].year * 12 + r["pay_period"].month - 1
        ok = r["pay_date"] is not None and (r["pay_date"] - r["pay_period"]).days <= 60
        months[(r["apart_id"], r["util_name"])][m].append(ok)
    want = {}
    for key, per_month in months.items():
        flags = {m: all(v) for m, v in per_month.items()}
        best = run = 0
        previous = None
        for m in sorted(flags):
            run = run + 1 if flags[m] and previous is not None and m == previous + 1 and flags[previous] else (
                1 if flags[m] else 0)
            best = max(best, run)
            previous = m
        want[key] = (len(flags), sum(flags.values()), best)
    got = {(r["apart_id"], r["util_name"]): (r["months_billed"], r["months_on_time"], r["longest_on_time_streak"])
           for r in reports.payment_streaks(spark, folder).collect()}
    assert got == want


def test_debt_concentration_sums(spark):
    folder = tables("sf0.01")
    owed = defaultdict(lambda: defaultdict(int))
    for r in statements.owned_bills(spark, folder).collect():
        if r["pay_date"] is None:
            owed[r["util_name"]][r["apart_id"]] += r["amount"]
    got = {r["util_name"]: r for r in reports.debt_concentration(spark, folder).collect()}
    assert set(got) == set(owed)
    for name, per in owed.items():
        row = got[name]
        assert row["owed"] == sum(per.values()) and row["apartments"] == len(per)
        values = sorted(per.values(), reverse=True)
        assert 1 <= row["top_apartments"] <= max(1, int(0.02 * len(values)) + 1)
        assert row["top_owed"] == sum(values[: row["top_apartments"]])
