"""Parsing, numbering and loading of raw meter-export lines."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tests.fixtures import seed_tables, write_tables
from utility_ledger.operators import uploads
from utility_ledger.plans import ingest
from utility_ledger.sources.tables import read_table

# Made-up export lines: (batch_file, line_no, util_id, apart_id, pay_period, value, pay_date).
LINES = [
    ("a.csv", 1, "1", "2", "2025-01-01", "12.50", None),
    ("a.csv", 2, " 1\t", " 3 ", "2025-01-01 00:00:00", "7", ""),
    ("a.csv", 3, "x1", "2", "01.01.2025", "1,5", "2025-13-01"),
    ("a.csv", 4, None, None, None, None, None),
    ("a.csv", 5, "1", "2", "2025-02-30", "-3.25", "2025-01-15"),
    ("a.csv", 6, "2", "2", "2025-01-01", "123456789.00", None),
    ("a.csv", 7, "7", "2", "2025-01-01", "1.999", None),
    ("a.csv", 8, "1", "42", "2025-01-01", "1.", "  "),
    ("b.csv", 1, "1", "2", "2025-01-01", "3.00", None),
    ("b.csv", 2, "1", "1", "2023-05-01", "3.00", None),
    ("b.csv", 3, "2", "3", "2025-01-01", "0", "2025-01-20"),
    ("a.csv", 1, "1", "2", "2025-01-01", "12.50", None),
]


def test_coerce_fields(spark, tmp_path):
    folder = write_tables(str(tmp_path), bill_uploads=LINES)
    got = {(r["batch_file"], r["line_no"]): r for r in uploads.coerce(read_table(spark, folder, "bill_uploads")).collect()}
    assert len(got) == 11
    a1 = got[("a.csv", 1)]
    assert (a1["util_id"], a1["apart_id"], a1["pay_period"], a1["value"], a1["pay_date"], a1["errors"]) == (
        1, 2, dt.date(2025, 1, 1), Decimal("12.50"), None, [])
    assert got[("a.csv", 2)]["errors"] == [] and got[("a.csv", 2)]["apart_id"] == 3
    assert got[("a.csv", 3)]["errors"] == ["bad_util_id", "bad_period", "bad_value", "bad_pay_date"]
    assert got[("a.csv", 4)]["errors"] == ["bad_util_id", "bad_apart_id", "bad_period", "bad_value"]
    assert got[("a.csv", 5)]["errors"] == ["bad_period"] and got[("a.csv", 5)]["value"] == Decimal("-3.25")
    assert got[("a.csv", 6)]["errors"] == ["bad_value"]
    assert got[("a.csv", 7)]["errors"] == ["bad_value"]
    assert got[("a.csv", 8)]["errors"] == [] and got[("a.csv", 8)]["value"] == Decimal("1.00")


def test_assign_ids_ignore_input_order(spark, tmp_path):
    folder = write_tables(str(tmp_path), **seed_tables(bill_uploads=LINES))
    bills = read_table(spark, folder, "bills")
    raw = read_table(spark, folder, "bill_uploads")
    first = {(r[0], r[1]): r[2] for r in uploads.assign_ids(raw, bills).collect()}
    shuffled = {(r[0], r[1]): r[2] for r in uploads.assign_ids(raw.repartition(5).orderBy("value"), bills).collect()}
    assert first == shuffled
    ordered = [first[k] for k in sorted(first)]
    assert ordered == list(range(100, 100 + len(first)))


def test_ingest_rejects_with_first_reason_and_reruns_cleanly(spark, tmp_path):
    folder = write_tables(str(tmp_path), **seed_tables(bill_uploads=LINES))
    got = {(r["batch_file"], r["line_no"]): (r["status"], r["reason"], r["new_id"])
           for r in ingest.ingest_bill_uploads(spark, folder).collect()}
    assert got == {
        ("a.csv", 1): ("accepted", None, 100),
        ("a.csv", 2): ("accepted", None, 101),
        ("a.csv", 3): ("rejected", "bad_util_id", None),
        ("a.csv", 4): ("rejected", "bad_util_id", None),
        ("a.csv", 5): ("rejected", "bad_period", None),
        ("a.csv", 6): ("rejected", "bad_value", None),
        ("a.csv", 7): ("rejected", "bad_value", None),
        ("a.csv", 8): ("rejected", "unknown_apartment", None),
        ("b.csv", 1): ("rejected", "duplicate_key", None),
        ("b.csv", 2): ("rejected", "duplicate_key", None),
        ("b.csv", 3): ("accepted", None, 102),
    }
    loaded = ingest.loaded_bills(spark, folder)
    assert loaded.count() == 15 + 3
    again = {(r["batch_file"], r["line_no"]): (r["status"], r["reason"], r["new_id"])
             for r in ingest.ingest_bill_uploads(spark, folder).collect()}
    assert again == got
    assert ingest.loaded_bills(spark, folder).count() == 15 + 3
    assert ingest.loaded_bills(spark, folder).select("id").distinct().count() == 18
