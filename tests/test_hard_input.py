"""Odd messages, repeated loads, clean ledgers and interrupted streams."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tests.conftest import tables
from utility_ledger.operators import late_payment, quality, requests, uploads
from utility_ledger.operators.ordering import numbered
from utility_ledger.plans import ingest
from utility_ledger.plans import quality as quality_jobs
from utility_ledger.sources.tables import read_ledger

TS = dt.datetime(2024, 12, 1)
# Bodies made up for this test.
OBJECT = '{"request_body": {"queue_name": "q", "bills_id": [%s]}, "path_params": {"apartment_id": "%s"}}'
BODIES = {
    "plain": (OBJECT % ("1", "5"), None, True, 5),
    "huge text id": (OBJECT % ('"99999999999999999999"', "99999999999999999999"), None, True, None),
    "huge number": (OBJECT % ("99999999999999999999", "5"), None, True, 5),
    "fraction": (OBJECT % ("1.5", "5"), None, False, 5),
    "line break": (OBJECT % ('"5\\n"', "5"), None, False, 5),
    "text that imitates the end": (OBJECT % ("1", "5") + ",0] junk", "not_json", False, None),
    "trailing text": (OBJECT % ("1", "5") + " junk", "not_json", False, None),
    "two objects": (OBJECT % ("1", "5") + OBJECT % ("1", "5"), "not_json", False, None),
    "two in a row": (OBJECT % ("1", "5") + "," + OBJECT % ("1", "5"), "not_json", False, None),
    "extra bracket": (OBJECT % ("1", "5") + "]", "not_json", False, None),
    "repeated key": ('{"x": 1, "x": 2, ' + (OBJECT % ("1", "5"))[1:], None, True, 5),
}


def test_every_message_decodes_to_one_row(spark):
    rows = [(name, "payments", TS, body[0]) for name, body in BODIES.items()]
    decoded = requests.decode(spark.createDataFrame(rows, "message_id string, kind string, ts timestamp, body string")).collect()
    assert {r["message_id"]: (r["reason"], bool(r["bills_valid"]), r["apart_id"]) for r in decoded} == {
        name: body[1:] for name, body in BODIES.items()}


def test_upload_ids_too_large_are_errors(spark):
    line = [("a", 1, "99999999999999999999", "1", "2025-01-01", "1", None), ("a", 2, "1\n", "1", "2025-01-01", "1", None)]
    schema = "batch_file string, line_no int, util_id string, apart_id string, pay_period string, value string, pay_date string"
    assert [r["errors"] for r in uploads.coerce(spark.createDataFrame(line, schema)).collect()] == [["bad_util_id"]] * 2


def test_numbers_are_consecutive_over_many_partitions(spark):
    rows = spark.range(1_000_000).select((F.col("id") * 7919 % 1_000_003).alias("k"), F.sha1(F.col("id").cast("string")).alias("extra"))
    got = numbered(rows, ["k"], "n").agg(F.count("*"), F.count_distinct("n"), F.min("n"), F.max("n")).first()
    assert tuple(got) == (1_000_000, 1_000_000, 1, 1_000_000)


@pytest.fixture()
def upload_folder(spark, scratch_dir):
    """A ledger folder whose upload table can be replaced."""
    for name in ("users", "apartments", "ownerships", "utilities", "bills"):
        spark.read.parquet(f"{tables('sf0.001')}/{name}.parquet").write.parquet(f"{scratch_dir}/{name}.parquet")
    ledger = read_ledger(spark, scratch_dir)
    util, apart = ledger.utilities.first()["id"], ledger.apartments.first()["id"]
    schema = spark.read.parquet(f"{tables('sf0.001')}/bill_uploads.parquet").schema

    def load(file: str, period: str, value: str = "3") -> list:
        rows = [(file, 1, str(util), str(apart), period, value, None)]
        spark.createDataFrame(rows, schema).write.mode("overwrite").parquet(f"{scratch_dir}/bill_uploads.parquet")
        return [tuple(r) for r in ingest.ingest_bill_uploads(spark, scratch_dir).select("status", "new_id").collect()]

    return load


def test_reloading_a_file_keeps_its_ids(upload_folder):
    rejected = upload_folder("bad", "never")
    assert rejected == [("rejected", None)]
    first = upload_folder("a", "2031-01-01")
    second = upload_folder("b", "2031-02-01")
    assert first[0][0] == second[0][0] == "accepted" and second[0][1] == first[0][1] + 1
    assert upload_folder("a", "2031-01-01") == first


def test_clean_ledger_reports_every_rule(spark, monkeypatch):
    violations = quality.all_violations(read_ledger(spark, tables("sf0.001")))
    monkeypatch.setattr(quality, "all_violations", lambda ledger: violations.limit(0))
    report = quality_jobs.ledger_integrity_report(spark, tables("sf0.001"))
    counts = [c for c, kind in report.dtypes if kind in ("bigint", "int") and "violation" in c]
    assert report.count() > 0 and counts
    assert report.agg(*[F.sum(c) for c in counts]).first()[0] == 0


def test_long_unpaid_bills_are_late(spark):
    scored = late_payment.predict_late_payment(read_ledger(spark, tables("sf0.001")))
    assert scored.filter("age_days >= 60 and p_late < 1").count() == 0
