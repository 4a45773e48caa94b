"""Serve the request queue: decode, classify, settle payments, answer debts and histories.

Jobs that must persist results write them below ``spark.checkpoint.dir`` and
return the written table read back, so what a caller sees is exactly what was
stored. Derived tables (settled ledger, debt snapshot, bounds) are published as
whole new versions; responses and quarantined messages go to a fresh folder per
run. One client's replies are read with row-group skipping instead of a full scan:
responses are sorted by reply queue, in one folder per group of queues where they
are long, or, where only histories are answered, carry a Bloom filter on it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from utility_ledger.operators import billing, history, payments, requests
from utility_ledger.operators.accounts import document_json
from utility_ledger.operators.ordering import numbered
from utility_ledger.sources.schemas import LEDGER_TABLES
from utility_ledger.sources.store import VersionedTable, fingerprint, list_dirs, new_run_dir, path_exists, qualified, workspace
from utility_ledger.sources.tables import Ledger, read_ledger, read_messages, table_path


def store_dir(spark: SparkSession, tables_dir: str) -> str:
    """The folder of tables derived from one ledger (one folder per source ledger)."""
    key = hashlib.sha1(qualified(spark, tables_dir).encode()).hexdigest()[:12]
    return workspace(spark, "store", key)


def derived_table(spark: SparkSession, tables_dir: str, name: str) -> VersionedTable:
    return VersionedTable(spark, f"{store_dir(spark, tables_dir)}/{name}")


def decoded_queue(spark: SparkSession, tables_dir: str, reused: bool = True, kind: str | None = None) -> DataFrame:
    """The decoded queue; checkpointed to the shared folder when several branches read it.

    Request jobs often read the decoded queue from several branches (quarantine,
    payments, debts, histories, empty replies); Spark cannot reuse the JSON
    decoding across branches that prune different columns, so it is computed
    once and read back, which also cuts the lineage. A job that reads it once
    (``reused=False``) skips the extra write. With ``kind`` only messages of that
    kind are read and parsed.
    """
    messages = read_messages(spark, tables_dir)
    decoded = requests.decode(messages if kind is None else messages.filter(F.col("kind") == kind))
    return decoded.checkpoint() if reused else decoded


def write_keyed(df: DataFrame, path: str, key: str, *order: str) -> DataFrame:
    """Write a table clustered by ``key`` (each key in one file, files sorted by it) and read it back.

    Hash partitioning needs no sampling pass over the input (range partitioning
    would compute the whole input twice); sorted files still let a reader of one
    key skip the row groups that cannot hold it. Zstandard halves the long reply texts.
    """
    df.repartition(key).sortWithinPartitions(key, *order).write.parquet(path, compression="zstd")
    return df.sparkSession.read.parquet(path)


def write_in_place(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write a table without moving its rows and read it back; a Bloom filter tells which row groups hold a ``key``.

    For rows much larger than what they are made from: clustering them would
    shuffle more than all steps before. Row groups are small, so a reader of one
    key skips nearly all of them.
    """
    (df.write.option("parquet.block.size", 16 * 1024 * 1024)
     .option(f"parquet.bloom.filter.enabled#{key}", "true").option(f"parquet.bloom.filter.expected.ndv#{key}", 50_000)
     .parquet(path, compression="zstd"))
    return df.sparkSession.read.parquet(path)


def write_grouped(df: DataFrame, path: str, key: str, *order: str, groups: int = 8) -> DataFrame:
    """Write a table into one folder per group of keys without shuffling its rows, and read it back.

    For rows much larger than what they are made from. All rows of a key are in
    one folder, side by side in each of its files. A long text that repeats in a
    file is stored once there, as dictionaries may grow to 32 MB.
    """
    grouped = df.withColumn("key_group", F.pmod(F.xxhash64(key), F.lit(groups)).cast("int"))
    (grouped.sortWithinPartitions("key_group", key, *order).write.partitionBy("key_group")
     .option("parquet.dictionary.page.size", 32 * 1024 * 1024).parquet(path, compression="zstd"))
    return read_grouped(df.sparkSession, path, df.schema)


def read_grouped(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def quarantine(decoded: DataFrame, run: str, kinds: list[str]) -> None:
    requests.failed_messages(decoded, kinds).write.parquet(f"{run}/quarantine")


# ---------------------------------------------------------------- decoding and status

def decode_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed requests from the raw queue, read with an explicit schema."""
    return requests.decode_requests(read_messages(spark, tables_dir))


def deduplicate_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.deduplicate_messages(read_messages(spark, tables_dir))


def failed_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.failed_messages(decoded_queue(spark, tables_dir, reused=False))


def classify_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    return requests.classify(decoded_queue(spark, tables_dir, reused=False), billing.owned_apartments(ledger))


def request_outcome_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.outcome_counts(classify_requests(spark, tables_dir))


def hot_apartments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.hot_apartments(requests.decode_each(read_messages(spark, tables_dir)))


def approx_distinct_requesters_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return requests.approx_distinct_requesters_daily(requests.decode_each(read_messages(spark, tables_dir)))


# ---------------------------------------------------------------- snapshot and bounds

def build_debt_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish one debt document per owned apartment, keyed and sorted by apart_id."""
    documents = billing.debt_documents(read_ledger(spark, tables_dir))
    table = derived_table(spark, tables_dir, "debt_snapshots")
    path = table.publish(documents.repartition("apart_id"), sort_within=["apart_id"])
    return spark.read.parquet(path)


def build_history_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish per owned apartment the newest and oldest pay day, keyed by apart_id."""
    bounds = billing.history_bounds(read_ledger(spark, tables_dir))
    table = derived_table(spark, tables_dir, "history_bounds")
    path = table.publish(bounds.repartition("apart_id"), sort_within=["apart_id"])
    return spark.read.parquet(path)


# ---------------------------------------------------------------- debts

def debt_answers(decoded: DataFrame, documents: DataFrame) -> DataFrame:
    """Status and document for every answerable debt request."""
    asked = decoded.filter((F.col("kind") == "utils") & F.col("answerable"))
    found = asked.join(documents.select("apart_id", "bills", F.lit(True).alias("has_doc")), "apart_id", "left")
    status, _ = requests.debt_status(F.coalesce(F.col("has_doc"), F.lit(False)))
    return found.select(
        "message_id", "queue_name", "apart_id", status.alias("status_code"),
        F.when(status == 200, F.col("bills")).alias("bills"), "ts",
    )


def answer_debt_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    decoded = decoded_queue(spark, tables_dir, kind="utils")
    run = new_run_dir(spark, "debt_requests")
    quarantine(decoded, run, ["utils"])
    answers = debt_answers(decoded, billing.debt_documents(ledger))
    written = write_keyed(answers, f"{run}/responses", "queue_name", "ts", "message_id")
    return written.select("message_id", "queue_name", "apart_id", "status_code", "bills")


# ---------------------------------------------------------------- histories

def _history_requests(ledger: Ledger, decoded: DataFrame) -> DataFrame:
    return history.history_requests(decoded, billing.history_bounds(ledger))


def history_answers(ledger: Ledger, decoded: DataFrame) -> DataFrame:
    asked = _history_requests(ledger, decoded)
    return history.answer_history(asked, billing.paid_statement(ledger), keep=["ts"])


def answer_history_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    decoded = decoded_queue(spark, tables_dir, kind="histories")
    run = new_run_dir(spark, "history_requests")
    quarantine(decoded, run, ["histories"])
    written = write_in_place(history_answers(ledger, decoded), f"{run}/responses", "queue_name")
    return written.select("message_id", "queue_name", "apart_id", "status_code", "rows")


def history_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    asked = _history_requests(ledger, decoded_queue(spark, tables_dir, reused=False, kind="histories"))
    return history.history_range(asked, billing.paid_statement(ledger))


def history_freshness(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    return history.history_freshness(_history_requests(ledger, decoded_queue(spark, tables_dir, reused=False, kind="histories")))


def rank_pay_days(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    asked = _history_requests(ledger, decoded_queue(spark, tables_dir, reused=False, kind="histories"))
    return history.rank_pay_days(asked, billing.paid_statement(ledger))


def history_page(spark: SparkSession, tables_dir: str, max_days: int = 3) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    asked = _history_requests(ledger, decoded_queue(spark, tables_dir, reused=False, kind="histories"))
    answered = history.answer_history(asked, billing.paid_statement(ledger), keep=["up_day", "down_day"])
    return history.history_page(answered, max_days)


# ---------------------------------------------------------------- payments

def _outcomes(ledger: Ledger, decoded: DataFrame) -> DataFrame:
    return payments.payment_outcomes(payments.payment_requests(decoded), ledger.bills)


def explode_payments(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.explode_payments(payments.payment_requests(decoded_queue(spark, tables_dir, reused=False, kind="payments")))


def settle_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    outcomes = _outcomes(read_ledger(spark, tables_dir), decoded_queue(spark, tables_dir, kind="payments"))
    return payments.settlements(outcomes).select("bill_id", "message_id", "pay_date")


def payment_id_outcomes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return payments.outcome_counts(_outcomes(read_ledger(spark, tables_dir), decoded_queue(spark, tables_dir, kind="payments")))


def prune_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    ledger = read_ledger(spark, tables_dir)
    settled = payments.settlements(_outcomes(ledger, decoded_queue(spark, tables_dir, kind="payments")))
    return payments.prune_documents(billing.debt_documents(ledger), settled)


def settle_ledger(spark: SparkSession, tables_dir: str, ledger: Ledger, decoded: DataFrame, run: str,
                  published: str = "bills") -> tuple[DataFrame, DataFrame]:
    """Apply all payment requests to ``ledger``; returns the written outcomes and the bills published under that name."""
    outcomes = _outcomes(ledger, decoded)
    outcomes.drop("acting").write.parquet(f"{run}/outcomes", compression="zstd")
    outcomes = spark.read.parquet(f"{run}/outcomes")
    merged = payments.merge_settlements(ledger.bills, payments.settlements(outcomes))
    path = derived_table(spark, tables_dir, published).publish(merged.repartition("id"), sort_within=["id"])
    return outcomes, spark.read.schema(ledger.bills.schema).parquet(path)


def merge_settlements_into_bills(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the bills table with settled pay dates; a replay publishes the same table."""
    run = new_run_dir(spark, "merge_settlements")
    decoded = decoded_queue(spark, tables_dir, kind="payments")
    _, settled_bills = settle_ledger(spark, tables_dir, read_ledger(spark, tables_dir), decoded, run)
    return settled_bills


def apply_payment_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Settle every payment once, publish the settled ledger and the pruned snapshot."""
    decoded = decoded_queue(spark, tables_dir, kind="payments")
    run = new_run_dir(spark, "payment_requests")
    quarantine(decoded, run, ["payments"])
    ledger = read_ledger(spark, tables_dir)
    outcomes, _ = settle_ledger(spark, tables_dir, ledger, decoded, run)
    snapshots = derived_table(spark, tables_dir, "debt_snapshots")
    current = snapshots.read() if snapshots.latest() else billing.debt_documents(ledger)
    pruned = payments.prune_documents(current, payments.settlements(outcomes))
    snapshots.publish(pruned.repartition("apart_id"), sort_within=["apart_id"])
    return outcomes.select(*payments.OUTCOME_COLUMNS)


def settlement_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per owned apartment, money before and after settling: nothing is created or lost."""
    ledger = read_ledger(spark, tables_dir)
    settled = payments.settlements(_outcomes(ledger, decoded_queue(spark, tables_dir, kind="payments")))
    bills = billing.counted_bills(ledger).join(
        settled.select(F.col("bill_id").alias("id"), F.lit(True).alias("settled")), "id", "left",
    )
    now_settled = F.coalesce(F.col("settled"), F.lit(False))
    unpaid = F.col("pay_date").isNull()

    def total(cond) -> F.Column:
        return F.coalesce(F.sum(F.when(cond, F.col("amount"))), F.lit(0)).cast("decimal(31,4)")

    sums = bills.groupBy("apart_id").agg(
        total(unpaid).alias("unpaid_before"),
        total(~unpaid).alias("paid_before"),
        total(unpaid & ~now_settled).alias("unpaid_after"),
        total(~unpaid | now_settled).alias("paid_after"),
        total(now_settled).alias("settled"),
    )
    zero = F.lit(0).cast("decimal(31,4)")
    columns = ["unpaid_before", "paid_before", "unpaid_after", "paid_after", "settled"]
    return billing.owned_apartments(ledger).join(sums, "apart_id", "left").select(
        "apart_id", *[F.coalesce(c, zero).alias(c) for c in columns],
    )


def snapshot_rebuild_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apartments whose pruned debt document differs from one rebuilt from the settled ledger."""
    ledger = read_ledger(spark, tables_dir)
    settled = payments.settlements(_outcomes(ledger, decoded_queue(spark, tables_dir, kind="payments")))
    pruned = payments.prune_documents(billing.debt_documents(ledger), settled).select(
        "apart_id", F.filter("bills", lambda g: F.size(g["bills_id"]) > 0).alias("pruned"),
    )
    rebuilt = billing.debt_documents(ledger, payments.merge_settlements(ledger.bills, settled)).select(
        "apart_id", F.col("bills").alias("rebuilt"),
    )
    both = pruned.join(rebuilt, "apart_id", "full_outer")
    issue = (
        F.when(F.col("pruned").isNull(), "missing")
        .when(F.col("rebuilt").isNull(), "extra")
        .when(F.col("pruned") != F.col("rebuilt"), "different")
    )
    return both.select("apart_id", issue.alias("issue")).filter(F.col("issue").isNotNull())


# ---------------------------------------------------------------- the whole queue

def _error(reason: F.Column) -> F.Column:
    return F.to_json(F.struct(reason.alias("error")))


def _debt_payload() -> F.Column:
    """The debt document for 200, else an error object naming the reason."""
    return (
        F.when(F.col("status_code") == 200, document_json(F.col("bills")))
        .when(F.col("status_code") == 400, _error(F.lit("bad_apartment_id")))
        .otherwise(_error(F.lit("no_snapshot")))
    )


def served_dir(spark: SparkSession, tables_dir: str) -> str:
    """Where the replies to this queue from this ledger go; tables that changed since get a new folder."""
    tables = [table_path(tables_dir, name) for name in (*LEDGER_TABLES, "queue_messages")]
    return f"{store_dir(spark, tables_dir)}/served/{fingerprint(spark, tables)}"


def serve_queue(spark: SparkSession, tables_dir: str) -> str:
    """Apply payments, rebuild snapshot and bounds from the settled ledger, answer everything.

    Returns the folder of the run, whose replies :func:`stored_responses` reads. They are
    grouped by queue_name. Replies with histories, by far the longest, are written
    where they are made; the short ones are clustered.
    """
    decoded = decoded_queue(spark, tables_dir)
    run = f"{served_dir(spark, tables_dir)}/{new_run_dir(spark, 'serve_queue').rsplit('/', 1)[1]}"
    quarantine(decoded, run, requests.REQUEST_KINDS)
    ledger = read_ledger(spark, tables_dir)
    _, settled_bills = settle_ledger(spark, tables_dir, ledger, decoded, run)
    settled_ledger = ledger.with_bills(settled_bills, once=True)

    documents = billing.debt_documents(settled_ledger)
    bounds = billing.history_bounds(settled_ledger)
    derived_table(spark, tables_dir, "debt_snapshots").publish(
        documents.repartition("apart_id"), sort_within=["apart_id"])
    derived_table(spark, tables_dir, "history_bounds").publish(
        bounds.repartition("apart_id"), sort_within=["apart_id"])
    documents = derived_table(spark, tables_dir, "debt_snapshots").read()
    bounds = derived_table(spark, tables_dir, "history_bounds").read()

    debts = debt_answers(decoded, documents).select(
        "message_id", F.lit("utils").alias("kind"), "queue_name", "apart_id", "status_code", "ts",
        _debt_payload().alias("payload"),
    )
    # requests and bills meet by apartment: with equal partitions, each is shuffled once for all steps that follow
    asked = decoded.filter((F.col("kind") == "histories") & F.col("answerable"))
    parts = reply_partitions(asked)
    statement = billing.paid_statement(ledger.with_bills(settled_bills.repartition(parts, "apart_id"), once=True))
    answered = history.answer_history(
        history.history_requests(asked.repartition(parts, "apart_id"), bounds), statement, keep=["ts", "reason"])
    histories = answered.select(
        "message_id", F.lit("histories").alias("kind"), "queue_name", "apart_id", "status_code", "ts",
        F.when(F.col("status_code") == 200, F.to_json(F.struct(F.transform("rows", lambda r: F.array(
            F.date_format(r["pay_date"], "yyyy-MM-dd"), r["util_name"], r["company_name"],
            r["pay_periods"], r["payments"],
        )).alias("payments")))).otherwise(_error(F.col("reason"))).alias("payload"),
    )
    paid = payments.payment_requests(decoded).select(
        "message_id", F.lit("payments").alias("kind"), "queue_name", "apart_id", "status_code", "ts",
        F.when(F.col("status_code") == 204, F.lit("{}")).otherwise(_error(F.col("reason"))).alias("payload"),
    )
    write_grouped(histories, f"{run}/history_responses", "queue_name", "ts", "message_id")
    # last, as a run counts as finished once these are written
    write_keyed(debts.unionByName(paid), f"{run}/responses", "queue_name", "ts", "message_id")
    return run


def reply_partitions(asked: DataFrame, each: int = 50_000) -> int:
    """Partitions for about ``each`` requests at most, so that a task can sort its long replies in memory."""
    return max(asked.sparkSession.sparkContext.defaultParallelism, -(-asked.count() // each))


def stored_responses(spark: SparkSession, run: str) -> DataFrame:
    """All replies that a run has written."""
    short = spark.read.parquet(f"{run}/responses")
    return short.unionByName(read_grouped(spark, f"{run}/history_responses", short.schema))


RESPONSE_COLUMNS = ["message_id", "kind", "queue_name", "status_code", "payload"]


def answer_all_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    run = serve_queue(spark, tables_dir)
    return stored_responses(spark, run).select(*RESPONSE_COLUMNS)


def busiest_queue(responses: DataFrame) -> DataFrame:
    """The reply queue with the most responses; ties go to the smallest name."""
    return (
        responses.groupBy("queue_name").count()
        .orderBy(F.col("count").desc(), F.col("queue_name").asc())
        .limit(1).select("queue_name")
    )


def finished_run(spark: SparkSession, tables_dir: str) -> str:
    """The newest run over the same tables that has written all its responses; serves the queue if there is none."""
    served = served_dir(spark, tables_dir)
    done = [f"{served}/{run}" for run in list_dirs(spark, served)
            if all(path_exists(spark, f"{served}/{run}/{part}/_SUCCESS") for part in ("history_responses", "responses"))]
    return done[-1] if done else serve_queue(spark, tables_dir)


def read_reply_queue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every response sent to the busiest reply queue, in send order, numbered from 1."""
    responses = stored_responses(spark, finished_run(spark, tables_dir))
    chosen = responses.join(busiest_queue(responses), "queue_name", "left_semi")
    return numbered(chosen, ["ts", "message_id"], "ord").select(
        F.col("ord").cast("int").alias("ord"), "message_id", "kind", "ts", "status_code",
    ).orderBy("ord")


def reply_queue_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reply queue: responses written to it, how many were errors, and when the first and last were asked for."""
    responses = stored_responses(spark, finished_run(spark, tables_dir))
    # one shuffle for both the apartments' and the queues' groups; a queue's replies are stored side by side and so pack well
    return responses.repartition("queue_name").groupBy("queue_name").agg(
        F.count("*").alias("responses"),
        F.count_if(F.col("status_code") >= 400).alias("errors"),
        F.count_distinct("apart_id").alias("apartments"),
        F.min("ts").alias("first_sent"), F.max("ts").alias("last_sent"),
        F.max_by("status_code", F.struct("ts", "message_id")).alias("last_status"),
    )
