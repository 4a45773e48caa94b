"""Decoding, classification and request statistics against direct Python versions."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from tests.test_bruteforce import _apart, _bill_ids, _cursor, _decode, _messages
from utility_ledger.operators import requests
from utility_ledger.plans import reports, serving, statements
from utility_ledger.sources.tables import read_messages, read_table

DATASETS = ["sf0.001", "odd"]
KINDS = ("utils", "histories", "payments")


def _reason(body):
    try:
        doc = json.loads(body)
    except (ValueError, TypeError):
        return "not_json"
    if not isinstance(doc, dict):
        return "not_json"
    if not isinstance(doc.get("request_body"), dict):
        return "no_request_body"
    if not isinstance(doc["request_body"].get("queue_name"), str):
        return "no_queue_name"
    return None


def _owned(spark, folder):
    users = {r["id"] for r in read_table(spark, folder, "users").collect()}
    aparts = {r["id"] for r in read_table(spark, folder, "apartments").collect()}
    return {r["apart_id"] for r in read_table(spark, folder, "ownerships").collect()
            if r["user_id"] in users and r["apart_id"] in aparts}


@pytest.mark.parametrize("dataset", DATASETS)
def test_failed_messages(spark, dataset):
    folder = tables(dataset)
    want = {mid: _reason(m["body"]) for mid, m in _messages(spark, folder).items() if m["kind"] in KINDS}
    want = {k: v for k, v in want.items() if v is not None}
    got = {r["message_id"]: r["reason"] for r in serving.failed_messages(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("dataset", DATASETS)
def test_decoded_fields(spark, dataset):
    folder = tables(dataset)
    got = {r["message_id"]: r for r in serving.decode_requests(spark, folder).collect()}
    messages = _messages(spark, folder)
    assert set(got) == set(messages)
    for mid, m in messages.items():
        row = got[mid]
        assert row["answerable"] == (_reason(m["body"]) is None), mid
        try:
            doc = json.loads(m["body"])
        except (ValueError, TypeError):
            doc = None
        if not (isinstance(doc, dict) and isinstance(doc.get("request_body"), dict)):
            assert (row["queue_name"], row["apartment_id"], row["has_date_up"], row["bills_id"]) == (
                None, None, False, None), mid
            continue
        rb = doc["request_body"]
        assert row["has_date_up"] == ("date_up" in rb) and row["has_date_down"] == ("date_down" in rb), mid
        if isinstance(rb.get("date_up"), str):
            assert row["date_up"] == rb["date_up"], mid
        ids = rb.get("bills_id")
        if isinstance(ids, list):
            expect = [None if x is None else (x if isinstance(x, str) else json.dumps(x)) for x in ids]
            if all(x is None or isinstance(x, (str, int)) for x in ids):
                assert row["bills_id"] == expect, mid
        else:
            assert row["bills_id"] is None, mid
        params = doc.get("path_params")
        raw = params.get("apartment_id") if isinstance(params, dict) else None
        if raw is None or isinstance(raw, str):
            assert row["apartment_id"] == raw, mid
        assert row["apart_id"] == _apart(doc), mid


def expected_classes(spark, folder):
    owned = _owned(spark, folder)
    out = {}
    for mid, m in _messages(spark, folder).items():
        if m["kind"] not in KINDS:
            continue
        doc = _decode(m["body"])
        if doc is None:
            out[mid] = (None, "unreadable")
            continue
        apart = _apart(doc)
        rb = doc["request_body"]
        if apart is None:
            out[mid] = (400, "bad_apartment_id")
        elif m["kind"] == "histories":
            if "date_up" not in rb or "date_down" not in rb:
                out[mid] = (400, "missing_cursor")
            elif any(rb[k] not in (None, "") and _cursor(str(rb[k])) == "bad" for k in ("date_up", "date_down")):
                out[mid] = (400, "bad_cursor")
            elif apart not in owned:
                out[mid] = (400, "no_bounds")
            else:
                out[mid] = (200, None)
        elif m["kind"] == "payments":
            out[mid] = (400, "bad_bills_id") if _bill_ids(doc) is None else (204, None)
        else:
            out[mid] = (500, "no_snapshot") if apart not in owned else (200, None)
    return out


@pytest.mark.parametrize("dataset", DATASETS)
def test_classify_requests(spark, dataset):
    folder = tables(dataset)
    got = {r["message_id"]: (r["status_code"], r["reason"]) for r in serving.classify_requests(spark, folder).collect()}
    want = expected_classes(spark, folder)
    assert {k: (got.get(k), v) for k, v in want.items() if got.get(k) != v} == {}
    assert len(got) == len(want)
    kinds = {mid: m["kind"] for mid, m in _messages(spark, folder).items()}
    counts = Counter((kinds[mid], status, reason) for mid, (status, reason) in want.items())
    got_counts = {(r["kind"], r["status_code"], r["reason"]): r["requests"]
                  for r in serving.request_outcome_counts(spark, folder).collect()}
    assert got_counts == dict(counts)


def _requesters(spark, folder):
    rows = []
    for mid, m in _messages(spark, folder).items():
        if m["kind"] not in KINDS:
            continue
        doc = _decode(m["body"])
        if doc is None or _apart(doc) is None:
            continue
        rows.append((m["ts"], _apart(doc)))
    return rows


@pytest.mark.parametrize("dataset", DATASETS)
def test_hot_apartments(spark, dataset):
    folder = tables(dataset)
    rows = _requesters(spark, folder)
    counts = Counter(a for _, a in rows)
    best = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:10]
    want = [(i + 1, a, n, n / len(rows)) for i, (a, n) in enumerate(best)]
    got = sorted((r["rank"], r["apart_id"], r["messages"], r["share"])
                 for r in serving.hot_apartments(spark, folder).collect())
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert all(abs(g[3] - w[3]) < 1e-12 for g, w in zip(got, want))


def test_approx_distinct_requesters_within_five_percent(spark):
    folder = tables("sf0.01")
    exact = defaultdict(set)
    for ts, apart in _requesters(spark, folder):
        exact[ts.astimezone(dt.timezone.utc).date() if ts.tzinfo else ts.date()].add(apart)
    got = {r["day"]: r["apartments"] for r in serving.approx_distinct_requesters_daily(spark, folder).collect()}
    assert set(got) == set(exact)
    assert all(abs(got[d] - len(a)) <= 0.05 * len(a) for d, a in exact.items())


def test_amount_quantiles_within_one_percent_rank(spark):
    folder = tables("sf0.01")
    amounts = defaultdict(list)
    for r in statements.priced_bills(spark, folder).collect():
        if r["amount"] is not None:
            amounts[r["util_name"]].append(float(r["amount"]))
    got = {r["util_name"]: r for r in reports.amount_quantiles_by_utility(spark, folder).collect()}
    assert set(got) == set(amounts)
    for name, values in amounts.items():
        values.sort()
        n = len(values)
        for q, column in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            low = values[max(0, int((q - 0.01) * n) - 1)]
            high = values[min(n - 1, int((q + 0.01) * n))]
            assert low <= got[name][column] <= high, (name, column)


@pytest.mark.parametrize("dataset", DATASETS)
def test_explode_payments(spark, dataset):
    folder = tables(dataset)
    want = {}
    for mid, m in _messages(spark, folder).items():
        doc = _decode(m["body"]) if m["kind"] == "payments" else None
        if doc is None or _apart(doc) is None or _bill_ids(doc) is None:
            continue
        day = m["ts"].astimezone(dt.timezone.utc).date() if m["ts"].tzinfo else m["ts"].date()
        for pos, bid in enumerate(_bill_ids(doc)):
            want[(mid, pos)] = (bid, _apart(doc), day)
    got = {(r["message_id"], r["position"]): (r["bill_id"], r["apart_id"], r["pay_day"])
           for r in serving.explode_payments(spark, folder).collect()}
    assert got == want


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_request_counts_parse_each_body_once(spark):
    decoded = requests.decode(read_messages(spark, tables("sf0.001")))
    counted = decoded.filter(F.col("answerable") & F.col("apart_id").isNotNull()).groupBy("apart_id").count()
    assert physical_plan(counted).count("parseJson") == 1


def test_hot_apartments_count_copies_once(spark):
    decoded = requests.decode_each(read_messages(spark, tables("sf0.001")))
    assert requests.hot_apartments(decoded.union(decoded)).collect() == requests.hot_apartments(decoded).collect()


def test_daily_requesters_shuffle_no_messages(spark):
    assert "message_id" not in physical_plan(serving.approx_distinct_requesters_daily(spark, tables("sf0.001"))).replace("message_id:", "")
