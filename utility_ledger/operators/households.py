"""Households: apartments linked through shared owners (connected components).

The owner-apartment graph is bipartite. Labels start as each apartment's own
id and spread by alternating minimums: a user takes the smallest label of its
apartments, an apartment the smallest label of its users; then each apartment
jumps to its label's label. When no label changes, every apartment carries the
smallest apartment id of its component. Each round is a few partially
aggregated group-bys and joins; the loop only checks on the driver whether any
label changed, and lineage is cut every round with a reliable checkpoint in
the cluster's checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from utility_ledger.operators.billing import valid_links
from utility_ledger.sources.tables import Ledger


def component_labels(edges: DataFrame) -> DataFrame:
    """Smallest reachable apartment id per apartment; ``edges`` holds (user_id, apart_id).

    Each round spreads labels through users and then jumps pointers (an
    apartment takes the label of its label), which halves the remaining
    distance along a chain, so rounds grow with the logarithm of the longest
    chain. Labels only decrease and stay inside their component, so the loop
    ends exactly when every apartment holds its component's minimum.
    """
    labels = edges.select("apart_id").distinct().withColumn("label", F.col("apart_id")).checkpoint()
    while True:
        user_labels = edges.join(labels, "apart_id").groupBy("user_id").agg(F.min("label").alias("label"))
        offered = edges.join(user_labels, "user_id").groupBy("apart_id").agg(F.min("label").alias("offer"))
        spread = labels.join(offered, "apart_id", "left").select(
            "apart_id", F.least("label", F.coalesce("offer", "label")).alias("label"),
        )
        jumped = spread.join(
            spread.select(F.col("apart_id").alias("label"), F.col("label").alias("label_of_label")), "label", "left",
        ).select("apart_id", F.least("label", F.coalesce("label_of_label", "label")).alias("label")).checkpoint()
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "apart_id").filter(
            F.col("label") != F.col("old")
        ).limit(1).count()
        labels = jumped
        if changed == 0:
            return labels


def co_ownership_groups(ledger: Ledger) -> DataFrame:
    edges = valid_links(ledger).select("user_id", "apart_id").checkpoint()
    labels = component_labels(edges)
    apartments = labels.groupBy("label").agg(F.count("*").alias("apartments"))
    users = (
        edges.join(labels, "apart_id").select("label", "user_id").distinct()
        .groupBy("label").agg(F.count("*").alias("users"))
    )
    return (
        labels.join(apartments, "label").join(users, "label")
        .select("apart_id", F.col("label").alias("group_id"), "apartments", "users")
    )
