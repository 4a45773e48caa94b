"""Registered jobs agree with each other on whole test tables."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F
from tests.conftest import tables
from utility_ledger.plans import serving


@pytest.fixture(scope="module")
def folder():
    return tables("sf0.001")


def test_reply_queue_is_the_busiest_queue_in_send_order(spark, folder):
    responses = serving.answer_all_requests(spark, folder).collect()
    counts = Counter(r["queue_name"] for r in responses)
    busiest = min(counts, key=lambda q: (-counts[q], q))
    got = serving.read_reply_queue(spark, folder).collect()
    assert [r["ord"] for r in got] == list(range(1, counts[busiest] + 1))
    assert {r["message_id"] for r in got} == {r["message_id"] for r in responses if r["queue_name"] == busiest}
    keys = [(r["ts"], r["message_id"]) for r in got]
    assert keys == sorted(keys)


def test_every_answerable_request_gets_one_response(spark, folder):
    responses = serving.answer_all_requests(spark, folder)
    assert responses.count() == responses.select("message_id").distinct().count()
    classified = serving.classify_requests(spark, folder).filter(F.col("status_code").isNotNull())
    assert responses.count() == classified.count()
    by_kind = {r["kind"]: r["n"] for r in responses.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    assert set(by_kind) <= {"utils", "histories", "payments"}


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_settlement_laws(spark, dataset):
    folder = tables(dataset)
    for r in serving.settlement_reconciliation(spark, folder).collect():
        assert r["unpaid_before"] + r["paid_before"] == r["unpaid_after"] + r["paid_after"]
        assert r["unpaid_before"] - r["unpaid_after"] == r["settled"]
    assert serving.snapshot_rebuild_check(spark, folder).count() == 0
