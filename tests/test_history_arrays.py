"""Array-based ranking and paging equal their direct definitions."""

from __future__ import annotations

import glob
import itertools

import pyarrow.parquet as pq
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows, spark_rows
from tests.conftest import tables
from tests.fixtures import body, seed_tables, ts, write_tables
from utility_ledger.plans import serving
from utility_ledger.sources.store import list_dirs, workspace


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_rank_pay_days_equals_window_ranks(spark, dataset):
    folder = tables(dataset)
    ranged = serving.history_range(spark, folder)
    per_request = Window.partitionBy("message_id")
    expected = ranged.select(
        "message_id", "pay_date", "util_name", "company_name",
        F.dense_rank().over(per_request.orderBy(F.col("pay_date").desc())).cast("int").alias("pay_rank_down"),
        F.dense_rank().over(per_request.orderBy(F.col("pay_date").asc())).cast("int").alias("pay_rank_up"),
    )
    assert_same_rows(spark_rows(serving.rank_pay_days(spark, folder)), spark_rows(expected), dataset)


def test_rank_pay_days_does_not_sort_the_rows_in_range(spark):
    ranked = serving.rank_pay_days(spark, tables("sf0.001"))
    assert "windowspecdefinition(message_id" not in ranked._jdf.queryExecution().optimizedPlan().toString()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
def test_history_page_keeps_nearest_days(spark, dataset):
    folder = tables(dataset)
    answers = {r["message_id"]: r["rows"] for r in serving.answer_history_requests(spark, folder).collect()}
    cursors = {r["message_id"]: (r["up_day"], r["down_day"]) for r in serving._history_requests(
        serving.read_ledger(spark, folder), serving.decoded_queue(spark, folder)).collect()}
    expected = []
    for mid, rows in answers.items():
        if not rows:
            continue
        up, down = cursors[mid]
        after = [r for r in rows if up is not None and r["pay_date"] > up]
        before = [r for r in rows if down is not None and r["pay_date"] < down]
        keep_up = set(sorted({r["pay_date"] for r in after})[:3])
        keep_down = set(sorted({r["pay_date"] for r in before})[-3:])
        expected += [(mid, "up", *r) for r in after if r["pay_date"] in keep_up]
        expected += [(mid, "down", *r) for r in before if r["pay_date"] in keep_down]
    got = serving.history_page(spark, folder)
    columns = ["message_id", "direction", "pay_date", "util_name", "company_name", "pay_periods", "payments"]
    assert_same_rows(spark_rows(got), (columns, [tuple(e) for e in expected]), dataset)


def test_history_replies_stay_where_their_apartment_is(spark, tmp_path):
    """Replies are many times their requests, so they are written where they were made and found by a Bloom filter."""
    asked = [(f"{queue}{apart}", "histories", ts("2024-12-01 10:00:00"), body(queue, str(apart), date_up="", date_down="2024-01-01 00:00:00"))
             for queue in ("a", "b", "c", "d") for apart in (1, 2, 3)]
    folder = write_tables(str(tmp_path), **seed_tables(queue_messages=asked))
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as with tables too large to broadcast
    try:
        assert serving.answer_history_requests(spark, folder).count() == len(asked)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    jobs = workspace(spark, "history_requests")
    stored = f"{jobs}/{list_dirs(spark, jobs)[-1]}/responses"
    for path in glob.glob(f"{stored}/*.parquet"):
        aparts = pq.read_table(path)["apart_id"].to_pylist()
        assert len([*itertools.groupby(aparts)]) == len(set(aparts))
    assert {r["message_id"] for r in spark.read.parquet(stored).filter("queue_name = 'b'").collect()} == {"b1", "b2", "b3"}
