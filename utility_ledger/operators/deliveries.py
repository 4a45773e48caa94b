"""Delivery state of each queue message from its receipt log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_FAILURES = 5


def failure_state(grouped_failed_attempts: F.Column, any_ok: F.Column) -> F.Column:
    return (
        F.when(any_ok, F.lit("done"))
        .when(F.size(grouped_failed_attempts) >= MAX_FAILURES, F.lit("dead"))
        .otherwise(F.lit("retry"))
    )


def dead_letters(deliveries: DataFrame) -> DataFrame:
    """Per message: distinct failed attempts and whether it is done, worth retrying or dead.

    A log row written twice repeats an attempt number, so failed attempts are
    counted as a set; the set per message is bounded by the delivery limit.
    """
    per_message = deliveries.groupBy("message_id").agg(
        F.collect_set(F.when(~F.col("ok"), F.col("attempt"))).alias("failed"),
        F.bool_or("ok").alias("any_ok"),
    )
    return per_message.select(
        "message_id", F.size("failed").cast("int").alias("failures"),
        failure_state(F.col("failed"), F.col("any_ok")).alias("state"),
    )
