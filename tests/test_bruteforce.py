"""Request jobs against straightforward Python versions of the same rules, on whole test tables."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from tests.conftest import tables
from utility_ledger.plans import serving, statements
from utility_ledger.sources.tables import read_table

DATASETS = ["sf0.01", "odd"]
DIGITS = re.compile(r"^[0-9]+$")


def _messages(spark, folder):
    seen = {}
    for r in read_table(spark, folder, "queue_messages").collect():
        seen.setdefault(r["message_id"], r)
    return seen


def _decode(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict) or not isinstance(doc.get("request_body"), dict):
        return None
    if not isinstance(doc["request_body"].get("queue_name"), str):
        return None
    return doc


def _apart(doc):
    params = doc.get("path_params")
    text = params.get("apartment_id") if isinstance(params, dict) else None
    if isinstance(text, bool) or text is None:
        return None
    text = str(text).strip(" ")
    return int(text) if DIGITS.match(text) and int(text) < 2**63 else None


def _bill_ids(doc):
    """The list as bigints, or None when the request must be rejected."""
    ids = doc["request_body"].get("bills_id")
    if not isinstance(ids, list):
        return None
    out = []
    for x in ids:
        if x is None:
            out.append(None)
        elif isinstance(x, bool):
            return None
        elif isinstance(x, int) and -(2**63) <= x < 2**63:
            out.append(x)
        elif isinstance(x, str) and DIGITS.match(x) and int(x) < 2**63:
            out.append(int(x))
        else:
            return None
    return out


def expected_outcomes(spark, folder):
    bills = {}
    for r in read_table(spark, folder, "bills").collect():
        bills[r["id"]] = (r["apart_id"], r["pay_date"])
    requests = []
    for mid, m in _messages(spark, folder).items():
        if m["kind"] != "payments":
            continue
        doc = _decode(m["body"])
        if doc is None:
            continue
        requests.append((m["ts"], mid, _apart(doc), _bill_ids(doc)))
    requests.sort(key=lambda r: (r[0], r[1]))
    settled = set()
    out = {}
    for ts, mid, apart, ids in requests:
        if apart is None or ids is None:
            out[(mid, None)] = (400, None, None)
            continue
        if not ids:
            out[(mid, None)] = (204, None, None)
        listed = set()
        for pos, bid in enumerate(ids):
            if bid is not None and bid in listed:
                outcome = "duplicate"
            elif bid is None or bid not in bills:
                outcome = "unknown"
            elif bills[bid][0] != apart:
                outcome = "foreign"
            elif bills[bid][1] is not None or bid in settled:
                outcome = "already_paid"
            else:
                outcome = "settled"
                settled.add(bid)
            if bid is not None:
                listed.add(bid)
            out[(mid, pos)] = (204, bid, outcome)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_payment_outcomes_match_sequential_replay(spark, dataset):
    folder = tables(dataset)
    got = {(r["message_id"], r["position"]): (r["status_code"], r["bill_id"], r["outcome"])
           for r in serving.apply_payment_requests(spark, folder).collect()}
    want = expected_outcomes(spark, folder)
    assert len(got) == len(want)
    diff = [(k, got.get(k), v) for k, v in want.items() if got.get(k) != v]
    assert not diff, diff[:5]


CURSOR = re.compile(r"^(\d{4})-(\d{1,2})-(\d{1,2}) (\d{1,2}):(\d{1,2}):(\d{1,2})$")


def _cursor(text):
    m = CURSOR.match(text)
    if not m:
        return "bad"
    try:
        return dt.datetime(*map(int, m.groups()))
    except ValueError:
        return "bad"


def expected_histories(spark, folder):
    statement = defaultdict(list)
    for r in statements.paid_statement(spark, folder).collect():
        statement[r["apart_id"]].append(r)
    owned = {r["apart_id"] for r in spark.read.parquet(f"{folder}/apartments.parquet").selectExpr("id as apart_id")
             .join(spark.read.parquet(f"{folder}/ownerships.parquet").join(
                 spark.read.parquet(f"{folder}/users.parquet").selectExpr("id as user_id"), "user_id", "left_semi"),
                 "apart_id", "left_semi").collect()}
    out = {}
    for mid, m in _messages(spark, folder).items():
        if m["kind"] != "histories":
            continue
        doc = _decode(m["body"])
        if doc is None:
            continue
        apart = _apart(doc)
        rb = doc["request_body"]
        if apart is None or "date_up" not in rb or "date_down" not in rb:
            out[mid] = (400, None)
            continue
        up = rb["date_up"] if rb["date_up"] not in (None, "") else None
        down = rb["date_down"] if rb["date_down"] not in (None, "") else None
        up_t = _cursor(str(up)) if up is not None else None
        down_t = _cursor(str(down)) if down is not None else None
        if up_t == "bad" or down_t == "bad" or apart not in owned:
            out[mid] = (400, None)
            continue
        days = [r["pay_date"] for r in statement[apart]]
        newest = dt.datetime.combine(max(days), dt.time()) if days else None
        oldest = dt.datetime.combine(min(days), dt.time()) if days else None
        if up_t is not None:
            behind = newest is not None and up_t < newest
        elif down_t is not None:
            behind = oldest is not None and down_t > oldest
        else:
            behind = False
        rows = []
        if behind:
            for r in statement[apart]:
                if (up_t is not None and r["pay_date"] > up_t.date()) or (
                        down_t is not None and r["pay_date"] < down_t.date()):
                    rows.append((r["pay_date"], r["util_name"], r["company_name"], r["pay_periods"], r["payments"]))
        out[mid] = (200, sorted(rows))
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_history_answers_match_direct_rules(spark, dataset):
    folder = tables(dataset)
    got = {}
    for r in serving.answer_history_requests(spark, folder).collect():
        rows = None if r["rows"] is None else [tuple(x) for x in r["rows"]]
        got[r["message_id"]] = (r["status_code"], rows)
    want = expected_histories(spark, folder)
    assert set(got) == set(want)
    diff = [(k, got[k][0], v[0]) for k, v in want.items() if got[k] != v]
    assert not diff, diff[:5]
