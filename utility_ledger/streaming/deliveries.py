"""Delivery state from the receipt log read as a stream.

The streaming aggregation keeps, per message, the set of failed attempt
numbers and whether any attempt succeeded. Both are idempotent under
duplicate log rows and independent of arrival order, so the state after the
whole log equals the batch answer. Each micro-batch writes the changed
messages (update mode) into its own batch folder; the current state table is
the newest row per message.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.operators.deliveries import failure_state
from utility_ledger.streaming.sources import batch_path, run_until_caught_up


def track_delivery_status(receipts: DataFrame, out_dir: str) -> None:
    state = receipts.groupBy("message_id").agg(
        F.collect_set(F.when(~F.col("ok"), F.col("attempt"))).alias("failed"),
        F.bool_or("ok").alias("any_ok"),
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(
            "message_id", F.size("failed").cast("int").alias("failures"),
            failure_state(F.col("failed"), F.col("any_ok")).alias("state"),
        ).write.mode("overwrite").parquet(batch_path(f"{out_dir}/changes", batch_id))

    run_until_caught_up(state, write, f"{out_dir}/_checkpoint", output_mode="update")


def delivery_state(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current state table: the latest written row of each message."""
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = F.max_by(F.struct("failures", "state"), "batch_id")
    return changes.groupBy("message_id").agg(latest.alias("s")).select("message_id", "s.failures", "s.state")
