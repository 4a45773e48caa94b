"""Queue load in 15-minute windows of send time, counted from the queue as a stream.

Copies of a message share its ts, so ``dropDuplicatesWithinWatermark`` on
message_id removes redeliveries with bounded state. The watermark trails the
newest ts by three days: later arrivals within that bound still count in their
own window; the state of older windows is dropped. Two queries share the counts:
one writes each micro-batch's changed windows (update mode) into its own batch
folder, and the result table keeps the newest count per window, so it is
complete once the input ends; the other appends each window to ``closed`` once
the watermark has passed it, exactly once, through the file sink's commit log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.streaming.sources import batch_path, run_until_caught_up


def count_load_windows(messages: DataFrame, out_dir: str, lateness: str = "3 days",
                       width: str = "15 minutes") -> None:
    counts = (
        messages.withWatermark("ts", lateness)
        .dropDuplicatesWithinWatermark(["message_id"])
        .groupBy("kind", F.window("ts", width).alias("w"))
        .agg(F.count("*").alias("messages"))
    )

    def flat(df: DataFrame) -> DataFrame:
        return df.select(
            "kind", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "messages",
        )

    def write(batch: DataFrame, batch_id: int) -> None:
        flat(batch).write.mode("overwrite").parquet(batch_path(f"{out_dir}/changes", batch_id))

    run_until_caught_up(counts, write, f"{out_dir}/_checkpoint", output_mode="update")
    closed = (
        flat(counts).writeStream.outputMode("append").format("parquet")
        .option("path", f"{out_dir}/closed").option("checkpointLocation", f"{out_dir}/_checkpoint_closed")
        .trigger(availableNow=True).start()
    )
    closed.awaitTermination()
    if closed.exception() is not None:
        raise closed.exception()


def closed_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    """Windows the watermark has passed, each written once when it could no longer change."""
    return spark.read.parquet(f"{out_dir}/closed")


def load_windows(spark: SparkSession, out_dir: str) -> DataFrame:
    changes = spark.read.parquet(f"{out_dir}/changes")
    latest = F.max_by(F.struct("window_end", "messages"), "batch_id")
    return changes.groupBy("kind", "window_start").agg(latest.alias("s")).select(
        "kind", "window_start", "s.window_end", "s.messages",
    )
