"""Corrected export files replace what they loaded before, and text exports load without losing a row."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from tests.fixtures import d, seed_tables, write_tables
from tests.test_uploads import LINES
from utility_ledger.plans import ingest
from utility_ledger.sources.tables import read_ledger, read_table, read_uploads


def stored(spark, store):
    return {(r["batch_file"], r["line_no"]): r["id"] for r in ingest.appended_bills(spark, store).collect()}


def test_corrected_file_replaces_its_earlier_version(spark, tmp_path):
    folder, store = write_tables(str(tmp_path / "tables"), **seed_tables(bill_uploads=LINES)), str(tmp_path / "store")
    ledger, lines = read_ledger(spark, folder), read_uploads(spark, folder)
    ingest.load_files(lines, ledger, store)
    assert stored(spark, store) == {("a.csv", 1): 100, ("a.csv", 2): 101, ("b.csv", 3): 102}

    # line 1 no longer parses, which frees its bill for line 8; line 2 stays and keeps its id
    spoilt = F.when(F.col("line_no") == 1, "x").otherwise(F.col("util_id"))
    fixed = F.when(F.col("line_no") == 8, "2").otherwise(F.col("apart_id"))
    a_again = lines.filter("batch_file = 'a.csv'").withColumns({"util_id": spoilt, "apart_id": fixed})
    for _ in range(2):
        judged = {r["line_no"]: r for r in ingest.load_files(a_again, ledger, store).collect()}
        assert (judged[1]["reason"], judged[1]["new_id"]) == ("bad_util_id", None)
        assert stored(spark, store) == {("a.csv", 2): 101, ("a.csv", 8): 103, ("b.csv", 3): 102}

    # a version without valid lines, and one without lines, leave no bill; withdrawn ids are not given again
    ingest.load_files(a_again.withColumn("value", F.lit("x")), ledger, store)
    ingest.load_files(lines.limit(0), ledger, store, files=lines.filter("batch_file = 'b.csv'"))
    assert stored(spark, store) == {}
    ingest.load_files(lines, ledger, store)
    assert stored(spark, store) == {("a.csv", 1): 104, ("a.csv", 2): 105, ("b.csv", 3): 106}


# Made-up names that are hard to keep apart or to quote as text.
NAMES = ["", None, " padded ", 'a "quoted" word', "back\\slash", '\\"', "comma, semicolon;", "line\nbreak", "\r\n", "é 中", "null", "\\N", "#", '"', "\t"]


def test_text_exports_load_every_readable_row(spark, tmp_path):
    users = [(k + 1, name, f"last {k}", name) for k, name in enumerate(NAMES)]
    folder = write_tables(str(tmp_path / "tables"), **seed_tables(users=users))
    for text_format in ("csv", "json"):
        export, loaded = str(tmp_path / text_format / "export"), str(tmp_path / text_format / "tables")
        for name in ingest.LEDGER_TABLES:
            rows = read_table(spark, folder, name).coalesce(1)
            writer = rows.write.options(header="true", escape='"', ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false", ignoreNullFields="false")
            writer.format(text_format).save(f"{export}/{name}")
        part = next(f for f in os.listdir(f"{export}/bills") if f.startswith("part-"))
        with open(f"{export}/bills/{part}", "a") as file:
            file.write("not a bill\n")
        os.remove(f"{export}/bills/.{part}.crc")
        listed = ingest.load_text_ledger(spark, export, text_format, loaded)
        assert [r["bad_line"] for r in listed.filter("bad_line is not null").collect()] == ["not a bill"]
        for name in ingest.LEDGER_TABLES:
            want, got = read_table(spark, folder, name), read_table(spark, loaded, name)
            assert want.exceptAll(got).count() == got.exceptAll(want).count() == 0, (text_format, name)
        bill = listed.filter("table_name = 'bills' and id = 2").first()
        assert bill["fields"][1:3] == ["1", "2023-01-01"]
    assert d("2023-01-01") == dt.date(2023, 1, 1)
