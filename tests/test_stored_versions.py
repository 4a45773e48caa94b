"""Published versions make way for newer ones, and stored replies belong to the tables they were made from."""

from __future__ import annotations

import datetime as dt
import glob
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.fixtures import body, seed_tables, ts, write_tables
from utility_ledger.plans import serving
from utility_ledger.sources.store import VersionedTable
from utility_ledger.sources.tables import read_ledger


def test_replaced_versions_go_once_their_time_is_over(spark, tmp_path):
    root = str(tmp_path / "table")
    foreign = VersionedTable(spark, root).publish(spark.range(1))
    VersionedTable._own.pop(foreign)
    held = VersionedTable(spark, root)
    for n in range(2, 5):
        held.publish(spark.range(n))
    reader = held.read()
    held.publish(spark.range(9))
    assert reader.count() == 4 and len(os.listdir(root)) == 5
    VersionedTable(spark, root, hold=0).publish(spark.range(10))
    # a version that another process published stays
    assert sorted(os.listdir(root))[0] == os.path.basename(foreign) and len(os.listdir(root)) == 2
    assert held.read().count() == 10


def test_stored_replies_are_read_only_while_the_tables_are_the_same(spark, tmp_path):
    def queue(*ids):
        return [(i, "utils", ts("2024-12-01 10:00:00"), body("q", "1")) for i in ids]

    folder = write_tables(str(tmp_path), **seed_tables(queue_messages=queue("a", "b")))
    assert {r["message_id"] for r in serving.read_reply_queue(spark, folder).collect()} == {"a", "b"}
    run = serving.finished_run(spark, folder)
    assert serving.finished_run(spark, folder) == run
    write_tables(str(tmp_path), **seed_tables(queue_messages=queue("c")))
    spark.catalog.clearCache()
    summary = serving.reply_queue_summary(spark, folder).collect()
    assert [(r["queue_name"], r["responses"], r["errors"], r["apartments"], r["last_status"]) for r in summary] == [("q", 1, 0, 1, 200)]
    assert [r["message_id"] for r in serving.read_reply_queue(spark, folder).collect()] == ["c"]


def test_debt_replies_print_short_amounts(spark, tmp_path):
    queue = [("a", "utils", ts("2024-12-01 10:00:00"), body("q", "1"))]
    folder = write_tables(str(tmp_path), **seed_tables(queue_messages=queue))
    payload = serving.answer_all_requests(spark, folder).first()["payload"]
    assert payload.startswith('{"bills":[{"util_name":"Util_1","company_name":"Company_1","bills_id":[13,10],"pay_periods":["2023-05-01","2023-04-01"]')
    assert '"payments":[121.8,138.6]' in payload


def test_stored_replies_are_packed_tightly(spark, tmp_path):
    queue = [("a", "utils", ts("2024-12-01 10:00:00"), body("q", "1"))]
    run = serving.serve_queue(spark, write_tables(str(tmp_path), **seed_tables(queue_messages=queue)))
    chunks = [pq.ParquetFile(path).metadata.row_group(0).column(0) for path in glob.glob(f"{run}/responses/*.parquet")
              if pq.ParquetFile(path).metadata.num_row_groups]
    assert {chunk.compression for chunk in chunks} == {"ZSTD"}


def test_history_replies_are_stored_by_reply_queue_where_they_are_made(spark, tmp_path):
    def asked(n, queue, apartment):
        return (f"m{n}", "histories", ts("2024-12-01 10:00:00"), body(queue, apartment, date_up="2020-01-01 00:00:00", date_down=""))

    queue = [asked(n, f"q{n % 5}", str(1 + n % 2)) for n in range(40)] + [("u", "utils", ts("2024-12-01 10:00:00"), body("q0", "1"))]
    folder = write_tables(str(tmp_path), **seed_tables(queue_messages=queue))
    run = serving.serve_queue(spark, folder)
    folders = {}
    for path in glob.glob(f"{run}/history_responses/*/*.parquet"):
        names = pq.ParquetFile(path).read(["queue_name"])["queue_name"].to_pylist()
        assert names == sorted(names)
        for name in names:
            folders.setdefault(name, set()).add(os.path.dirname(path))
    assert sorted(folders) == [f"q{n}" for n in range(5)] and all(len(found) == 1 for found in folders.values())
    replies = serving.stored_responses(spark, run)
    assert sorted(r["message_id"] for r in replies.collect()) == sorted(m[0] for m in queue)
    assert {r["queue_name"]: r["responses"] for r in serving.reply_queue_summary(spark, folder).collect()} == {
        "q0": 9, "q1": 8, "q2": 8, "q3": 8, "q4": 8}


def test_grouped_rows_are_written_without_a_shuffle(spark, tmp_path):
    rows = spark.range(0, 100, 1, 4).select(F.spark_partition_id().alias("made_in"), (F.col("id") % 7).cast("string").alias("name"))
    stored = serving.write_grouped(rows, str(tmp_path / "grouped"), "name")
    assert stored.columns == ["made_in", "name"] and stored.count() == 100
    for path in glob.glob(f"{tmp_path}/grouped/*/*.parquet"):
        assert len(set(pq.ParquetFile(path).read(["made_in"])["made_in"].to_pylist())) == 1
