"""The current and the clean ledger, logins, cache entries, forecasts and long runs over several partitions."""

from __future__ import annotations

import datetime as dt
import json
from decimal import Decimal
from utility_ledger.operators.ordering import running_sums
from utility_ledger.sources import schemas
from utility_ledger.sources.tables import Ledger, read_ledger


def small_ledger(spark, bills, utilities) -> Ledger:
    rows = {
        "users": [(1, "Ada", "Moss", "1")], "apartments": [(10, "A", "B", "C", "1", "1"), (11, "A", "B", "C", "1", "2")],
        "ownerships": [(1, 1, 10)], "utilities": utilities, "bills": bills,
    }
    return Ledger(**{name: spark.createDataFrame(r, schemas.SCHEMAS[name]) for name, r in rows.items()})


def test_running_sums_of_one_large_key_over_many_partitions(spark):
    rows = spark.range(50_000).selectExpr("id", "if(id % 10 = 0, id % 7, 99) as key", "1 as one", "id % 5 as n")
    found = running_sums(rows, "key", ["id"], {"line": "one", "total": "n"}).filter("key = 99").orderBy("id").collect()
    total = 0
    for line, row in enumerate(found, 1):
        total += row.n
        assert (row.line, row.total) == (line, total)
