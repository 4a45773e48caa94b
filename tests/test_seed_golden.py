"""Hand-derived results on the three-apartment seed: statements, history and payment."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from tests.fixtures import body, d, seed_tables, ts, write_tables
from utility_ledger.plans import insights, reports, serving, statements


@pytest.fixture(scope="module")
def seed_dir(tmp_path_factory):
    return write_tables(str(tmp_path_factory.mktemp("seed")), **seed_tables())


def rows(df, *order):
    return [r.asDict() for r in df.orderBy(*order).collect()]


def test_unpaid_statement(spark, seed_dir):
    got = rows(statements.unpaid_statement(spark, seed_dir), "util_name")
    assert [(r["util_name"], r["bills_id"], r["pay_periods"], r["payments"]) for r in got] == [
        ("Util_1", "13;10", "2023-05-01;2023-04-01", "121.8000;138.6000"),
        ("Util_2", "14;11", "2023-05-01;2023-04-01", "119.8500;71.4000"),
        ("Util_3", "15;12", "2023-05-01;2023-04-01", "17.2000;36.5500"),
    ]


def test_debt_summary_totals(spark, seed_dir):
    got = rows(statements.debt_summary(spark, seed_dir), "util_name")
    assert [r["owed"] for r in got] == [Decimal("260.4000"), Decimal("191.2500"), Decimal("53.7500")]
    assert sum(r["owed"] for r in got) == Decimal("505.4000")
    assert got[0]["oldest_period"] == d("2023-04-01") and got[0]["debt_days"] == (dt.date(2025, 1, 1) - d("2023-04-01")).days


def test_paid_statement(spark, seed_dir):
    got = rows(statements.paid_statement(spark, seed_dir), "pay_date", "util_name")
    assert [(str(r["pay_date"]), r["util_name"], r["bills_id"], r["pay_periods"], r["payments"]) for r in got] == [
        ("2023-01-22", "Util_1", "7;1", "2023-03-01;2023-01-01", "109.2000;75.6000"),
        ("2023-01-23", "Util_2", "5;2", "2023-02-01;2023-01-01", "82.4500;95.2000"),
        ("2023-01-23", "Util_3", "3", "2023-01-01", "19.3500"),
        ("2023-02-18", "Util_1", "4", "2023-02-01", "88.2000"),
        ("2023-03-18", "Util_3", "9;6", "2023-03-01;2023-02-01", "23.6500;30.1000"),
        ("2023-04-01", "Util_2", "8", "2023-03-01", "110.5000"),
    ]


PAY_DAYS = {"A": "2023-01-22", "B": "2023-01-23", "C": "2023-01-23", "D": "2023-02-18", "E": "2023-03-18",
            "F": "2023-04-01"}
ROW_KEYS = {"A": ("2023-01-22", "Util_1"), "B": ("2023-01-23", "Util_2"), "C": ("2023-01-23", "Util_3"),
            "D": ("2023-02-18", "Util_1"), "E": ("2023-03-18", "Util_3"), "F": ("2023-04-01", "Util_2")}

HISTORY_CASES = [
    ("h1", "", "2023-09-05 23:09:10", "ABCDEF"),
    ("h2", "", "2023-02-18 12:00:00", "ABC"),
    ("h3", "2023-03-18 00:00:00", "2023-01-23 00:00:00", "AF"),
    ("h4", "2023-04-01 00:00:00", "2023-03-01 00:00:00", ""),
    ("h5", "", "", ""),
    ("h6", "2023-01-01 00:00:00", "", "ABCDEF"),
]


@pytest.fixture(scope="module")
def history_dir(tmp_path_factory):
    messages = [
        (mid, "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up=up, date_down=down))
        for mid, up, down, _ in HISTORY_CASES
    ]
    # Made-up bad requests: a cursor with no time part, a missing cursor key and an unknown apartment.
    messages += [
        ("bad1", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="2023-09-05", date_down="")),
        ("bad2", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="")),
        ("bad3", "histories", ts("2023-09-06 00:00:00"), body("q1", "99", date_up="", date_down="")),
        ("bad4", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="2023-03-18 00:00:60",
                                                              date_down="")),
        ("bad5", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="23-03-18 00:00:00",
                                                              date_down="")),
        ("bad6", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="2023-02-30 00:00:00",
                                                              date_down="")),
        ("loose", "histories", ts("2023-09-06 00:00:00"), body("q1", "1", date_up="2023-3-18 0:0:0",
                                                               date_down=None)),
    ]
    return write_tables(str(tmp_path_factory.mktemp("history")), **seed_tables(queue_messages=messages))


def test_history_answers(spark, history_dir):
    got = {r["message_id"]: r for r in serving.answer_history_requests(spark, history_dir).collect()}
    for mid, _, _, expected in HISTORY_CASES:
        keys = [(str(x["pay_date"]), x["util_name"]) for x in got[mid]["rows"]]
        assert got[mid]["status_code"] == 200
        assert keys == sorted(ROW_KEYS[c] for c in expected), mid
    bad = ("bad1", "bad2", "bad3", "bad4", "bad5", "bad6")
    assert [got[m]["status_code"] for m in bad] == [400] * len(bad)
    assert all(got[m]["rows"] is None for m in bad)
    assert [(str(x["pay_date"]), x["util_name"]) for x in got["loose"]["rows"]] == [ROW_KEYS["F"]]


def test_history_page_keeps_three_days(spark, history_dir):
    page = serving.history_page(spark, history_dir).collect()
    h1 = sorted((str(r["pay_date"]), r["util_name"]) for r in page if r["message_id"] == "h1")
    assert h1 == sorted(ROW_KEYS[c] for c in "DEF")
    h6 = sorted((str(r["pay_date"]), r["util_name"]) for r in page if r["message_id"] == "h6")
    assert h6 == sorted(ROW_KEYS[c] for c in "ABCD")


def test_sql_views_history_statement(spark, history_dir):
    got = insights.statement_sql_views(spark, history_dir, apart_id=1, date_up="2023-03-18 00:00:00",
                                       date_down=None).collect()
    assert [(str(r["pay_date"]), r["util_name"]) for r in got] == [ROW_KEYS["F"]]
    assert spark.table("unpaid_utils_vw").count() == 3
    assert spark.table("paid_utils_vw").count() == 6


@pytest.fixture(scope="module")
def payment_dir(tmp_path_factory):
    # Made-up payment requests covering each outcome and each rejection.
    messages = [
        ("p1", "payments", ts("2023-06-01 10:00:00"), body("q1", "1", bills_id=[10, 11, 13, 14])),
        ("p2", "payments", ts("2023-06-02 10:00:00"), body("q1", "1", bills_id=[10, 10, 1, 999, None])),
        ("p3", "payments", ts("2023-06-01 09:00:00"), body("q2", "2", bills_id=[12])),
        ("p4", "payments", ts("2023-06-03 10:00:00"), body("q1", "1", bills_id=[12, "x"])),
        ("p5", "payments", ts("2023-06-04 10:00:00"), body("q1", "1", bills_id=["15"])),
        ("p6", "payments", ts("2023-06-05 10:00:00"), body("q1", "1", bills_id=[])),
        ("p7", "payments", ts("2023-06-05 10:00:00"), body("q1", " 1 ", bills_id=[15])),
        ("p8", "payments", ts("2023-06-05 10:00:00"), "{not json"),
    ]
    messages.append(messages[0])
    return write_tables(str(tmp_path_factory.mktemp("payments")), **seed_tables(queue_messages=messages))


def test_payment_outcomes(spark, payment_dir):
    got = {(r["message_id"], r["position"]): (r["status_code"], r["bill_id"], r["outcome"])
           for r in serving.apply_payment_requests(spark, payment_dir).collect()}
    assert got == {
        ("p1", 0): (204, 10, "settled"), ("p1", 1): (204, 11, "settled"),
        ("p1", 2): (204, 13, "settled"), ("p1", 3): (204, 14, "settled"),
        ("p2", 0): (204, 10, "already_paid"), ("p2", 1): (204, 10, "duplicate"),
        ("p2", 2): (204, 1, "already_paid"), ("p2", 3): (204, 999, "unknown"), ("p2", 4): (204, None, "unknown"),
        ("p3", 0): (204, 12, "foreign"),
        ("p4", None): (400, None, None),
        ("p5", 0): (204, 15, "settled"),
        ("p6", None): (204, None, None),
        ("p7", 0): (204, 15, "already_paid"),
    }


def test_settled_ledger_and_snapshot(spark, payment_dir):
    merged = {r["id"]: r["pay_date"] for r in serving.merge_settlements_into_bills(spark, payment_dir).collect()}
    assert len(merged) == 15
    assert {b for b, p in merged.items() if p is None} == {12}
    assert merged[10] == d("2023-06-01") and merged[15] == d("2023-06-04")
    again = {r["id"]: r["pay_date"] for r in serving.merge_settlements_into_bills(spark, payment_dir).collect()}
    assert again == merged
    pruned = serving.prune_snapshot(spark, payment_dir).filter("apart_id = 1").collect()[0]["bills"]
    assert [(g["util_name"], g["bills_id"], [str(x) for x in g["payments"]]) for g in pruned] == [
        ("Util_1", [], []), ("Util_2", [], []), ("Util_3", [12], ["36.5500"]),
    ]
    assert serving.snapshot_rebuild_check(spark, payment_dir).count() == 0


def test_reconciliation_laws(spark, payment_dir):
    for r in serving.settlement_reconciliation(spark, payment_dir).collect():
        assert r["unpaid_before"] + r["paid_before"] == r["unpaid_after"] + r["paid_after"]
        assert r["unpaid_before"] - r["unpaid_after"] == r["settled"]
    row = serving.settlement_reconciliation(spark, payment_dir).filter("apart_id = 1").collect()[0]
    assert row["unpaid_after"] == Decimal("36.5500")


def test_failed_and_classified(spark, payment_dir):
    failed = {r["message_id"]: r["reason"] for r in serving.failed_messages(spark, payment_dir).collect()}
    assert failed == {"p8": "not_json"}
    classified = {r["message_id"]: (r["status_code"], r["reason"])
                  for r in serving.classify_requests(spark, payment_dir).collect()}
    assert classified["p4"] == (400, "bad_bills_id") and classified["p8"] == (None, "unreadable")
    assert classified["p1"] == (204, None)


def test_debt_requests(spark, tmp_path):
    # Made-up debt requests: owned apartment with debt, owned without, unknown, and a bad id.
    messages = [
        ("u1", "utils", ts("2023-06-01 00:00:00"), body("q1", "1")),
        ("u2", "utils", ts("2023-06-01 00:00:00"), body("q1", "2")),
        ("u3", "utils", ts("2023-06-01 00:00:00"), body("q1", "99")),
        ("u4", "utils", ts("2023-06-01 00:00:00"), body("q1", "x1")),
        ("u5", "utils", ts("2023-06-01 00:00:00"), json_without_queue()),
    ]
    folder = write_tables(str(tmp_path), **seed_tables(queue_messages=messages))
    got = {r["message_id"]: r for r in serving.answer_debt_requests(spark, folder).collect()}
    assert set(got) == {"u1", "u2", "u3", "u4"}
    assert got["u1"]["status_code"] == 200 and [g["util_name"] for g in got["u1"]["bills"]] == ["Util_1", "Util_2", "Util_3"]
    assert got["u2"]["status_code"] == 200 and got["u2"]["bills"] == []
    assert (got["u3"]["status_code"], got["u3"]["bills"]) == (500, None)
    assert got["u4"]["status_code"] == 400


def json_without_queue() -> str:
    return '{"request_body": {"date_up": null}, "path_params": {"apartment_id": "1"}}'


def test_co_owner_lists_bills_once(spark, tmp_path):
    tables = seed_tables()
    tables["ownerships"] = tables["ownerships"] + [(103, 2, 1), (104, 2, 1)]
    folder = write_tables(str(tmp_path), **tables)
    got = rows(statements.unpaid_statement(spark, folder), "util_name")
    assert got[0]["bills_id"] == "13;10"
    co = reports.co_owned_apartments(spark, folder).collect()
    assert [(r["apart_id"], r["owners"], r["owed"]) for r in co] == [(1, [1, 2], Decimal("505.4000"))]
