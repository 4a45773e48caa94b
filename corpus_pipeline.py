"""Turn raw documents into a training mix.

Five stages run in order: drop texts of poor quality, keep one document of each
near-duplicate group, cut passages that repeat across documents, drop documents
that contain benchmark items, and mix the sources. Each stage's result is
written as Parquet below ``spark.checkpoint.dir`` and read again by the next.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from utility_ledger.llm import leaks, mixing, quality, repeats, set_join
from utility_ledger.llm.storage import staged, table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality model, learnt from the labels table, scores below its threshold.

    All documents stay if there is no model, as the labelled documents do not carry both labels.
    """
    model = quality.quality_model(docs, table(spark, sf_dir, "labels"), F.lit(False))
    if model is None:
        return docs
    return quality.scored(docs, model).filter(F.col("score") >= quality.THRESHOLD).select("row.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each group of near duplicates, and one row of a repeated doc_id.

    Documents without an id, and those without words, all stay.
    """
    others = set_join.components(docs).filter("doc_id <> component_id").select("doc_id")
    rest = docs.join(others, "doc_id", "left_anti").select(*docs.columns)
    # few ids repeat, if any, so only their rows are compared
    repeated = docs.groupBy("doc_id").count().filter("count > 1 and doc_id is not null").select("doc_id")
    once = rest.join(repeated, "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)
    return rest.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut repeated passages out of the texts; documents of which nothing is left go. Null texts stay null."""
    cut = repeats.without_repeats(docs.withColumn("_null", F.col("text").isNull())).filter("n_removed = 0 or n_removed < n_bytes")
    text = F.when(~F.col("row._null"), F.make_valid_utf8(F.col("kept").cast("string")))
    rest = cut.select("row.*", text.alias("text")).withColumn("n_chars", F.length("text").cast("long"))
    return rest.select(*docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, exactly or with few edits.

    Any text may hold an item of one or two words, so such items do not count.
    """
    items = table(spark, sf_dir, "benchmark").filter(F.col("text").rlike(r"\S\s+\S+\s+\S"))
    found = leaks.leaked(docs, items).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the mix, with how often each is read (``copies``) and its source's words and target.

    A column of the documents that has one of the added names is kept as ``<name>_before``.
    """
    taken = (F.col("copies") * F.col("size")).alias("taken")
    added = {"size", "source_size", "target", "taken", "copies"}
    named = docs.withColumnsRenamed({c: f"{c}_before" for c in docs.columns if c.lower() in added})
    return mixing.mixed(named).filter("copies > 0").select("row.*", "size", "source_size", "target", taken, "copies")


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", cut_repeated_passages),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("mix", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return docs
