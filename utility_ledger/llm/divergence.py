"""How far the sources of a language differ in the words they use.

For each source, every term gets a smoothed share in parts per billion. The
divergence of one source from another is the sum of f = (p - q)**2 / q over all
terms of the language, with p and q the term's shares in the two sources.

Shares depend on a term's count alone, so terms need no comparison one by one. A
source keeps, for each count, a bitmap of the terms that occur so often in it.
ANDing two sources' bitmaps and counting the bits tells how many terms have both
counts, and f is worked out once for all of them. Terms that a source lacks need
no bitmap: they are the complement, and follow from the sizes of the others.

Bitmaps are cut into words of 64 terms, which spreads them over the cluster.
Terms are dealt to words by how frequent they are, so that the terms of a word
share few counts.

Nulls in text, language or source count as empty. A source without terms takes
part with a count of 0 for every term. A language without kept terms has only
divergences of 0.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utility_ledger.llm.storage import staged, table
from utility_ledger.operators.ordering import numbered

#: Lower-cases A-Z and blanks every ASCII byte that is no letter; bytes from 128 on belong to letters.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b > 127 else 32 for b in range(256))
#: Bytes of text split into words at a time, and terms counted in a task before it passes them on.
WINDOW, HELD = 1 << 20, 400_000
LEAST_DOCUMENTS, TOP_TERMS = 3, 200
#: Terms with more occurrences per source than this hardly share a count, so each has a word of its own.
SHARED = 16


def term_lists(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of about WINDOW bytes of text."""
    at, blanked = 0, text.translate(LETTERS)
    while at < len(blanked):
        end = blanked.find(b" ", at + WINDOW)
        end = len(blanked) if end < 0 else end
        yield blanked[at:end].split()
        at = end


def term_counts(docs: DataFrame) -> DataFrame:
    """Occurrences of every term and documents with it, per (lang, source).

    Every (lang, source) also has a row with an empty term and a count of 0.
    """
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[tuple[str, str], Counter] = {}
        holders: dict[tuple[str, str], Counter] = {}

        def passed_on() -> Iterator[pa.RecordBatch]:
            for (lang, source), terms in counts.items():
                found = holders[lang, source]
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * len(terms), pa.string()), pa.array([source] * len(terms), pa.string()),
                    pa.array(list(terms), pa.binary()), pa.array(list(terms.values()), pa.int64()),
                    pa.array([found[t] for t in terms], pa.int64())], names=["lang", "source", "term", "count", "docs"])
            counts.clear()
            holders.clear()

        for batch in batches:
            for lang, source, text in zip(*(batch.column(c).to_pylist() for c in ("lang", "source", "text")), strict=True):
                terms = counts.setdefault((lang, source), Counter({b"": 0}))
                distinct = set()
                for words in term_lists(text):
                    terms.update(words)
                    distinct.update(words)
                holders.setdefault((lang, source), Counter()).update(distinct)
            if sum(map(len, counts.values())) > HELD:
                yield from passed_on()
        yield from passed_on()

    rows = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source")],
                       F.coalesce(F.col("text").cast("binary"), F.lit("").cast("binary")).alias("text"))
    each = rows.mapInArrow(counted, "lang string, source string, term binary, count long, docs long")
    return each.groupBy("lang", "source", F.col("term").cast("string").alias("term")).agg(
        F.sum("count").alias("count"), F.sum("docs").alias("docs"))


def share(count: Column, total: Column, terms: Column) -> Column:
    """1 + floor(10**9 * (count + 1) / (total + terms)), exactly."""
    def exact(c: Column) -> Column:
        return c.cast("decimal(20,0)")

    parts = F.call_function("div", exact(count + 1) * F.lit(10**9).cast("decimal(10,0)"), exact(total + terms))
    return F.when(terms > 0, parts.cast("long") + 1)


def distance(p: Column, q: Column) -> Column:
    return F.call_function("div", (p - q) * (p - q), q)


def divergences(docs: DataFrame) -> DataFrame:
    """Rows (lang, source, part, item, value, rank) for every (lang, source) of ``docs`` (text, lang, source).

    Part ``pair`` ranks the other sources of the language by how far this one
    diverges from them. Part ``term`` lists the TOP_TERMS terms that are most
    typical of the source, compared with its whole language.
    """
    counts = staged(term_counts(docs), "term_counts")
    of_term = Window.partitionBy("lang", "term")
    kept = staged(counts.filter("term <> ''").withColumns({"_docs": F.sum("docs").over(of_term), "total": F.sum("count").over(of_term)})
                  .filter(F.col("_docs") >= LEAST_DOCUMENTS).select("lang", "source", "term", "count", "total"), "kept_terms")
    terms = kept.select("lang", "term", "total").distinct()
    languages = counts.select("lang", "source").distinct().groupBy("lang").agg(F.count("*").alias("sources")).join(
        terms.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("total").alias("lang_total")), "lang", "left").na.fill(0)
    sizes = kept.groupBy("lang", "source").agg(F.sum("count").alias("size"))
    groups = counts.select("lang", "source").distinct().join(sizes, ["lang", "source"], "left").na.fill(0, ["size"]).join(languages, "lang")
    groups = staged(groups.withColumn("absent", share(F.lit(0), F.col("size"), F.col("terms"))), "term_groups")
    shares = kept.join(groups, ["lang", "source"]).withColumn("p", share(F.col("count"), F.col("size"), F.col("terms")))
    found = ranked_pairs(shares, terms, groups).unionByName(typical_terms(shares))
    return found.select("lang", "source", "part", "item", "value", F.col("rank").cast("int").alias("rank"))


def ranking() -> Column:
    return F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))


def typical_terms(shares: DataFrame) -> DataFrame:
    q = share(F.col("total"), F.col("lang_total"), F.col("terms"))
    above = shares.withColumn("q", q).filter("count > 0 and p > q")
    return above.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), distance(F.col("p"), F.col("q")).alias("value")
                        ).withColumn("rank", ranking()).filter(F.col("rank") <= TOP_TERMS)


def ranked_pairs(shares: DataFrame, terms: DataFrame, groups: DataFrame) -> DataFrame:
    """The divergence of every source from each other source of its language.

    Were all terms absent from both sources, each would add f(absent, absent). The
    bitmap sizes correct that for terms found in one of them, and the ANDed
    bitmaps for those found in both.
    """
    placed = numbered(terms, ["lang", "total", "term"], "id").select("lang", "term", "id")
    word = F.when(F.col("total") > SHARED * F.col("sources"), -F.col("id")).otherwise(F.shiftright("id", 6))
    bit = F.expr("shiftleft(1L, cast(id % 64 as int))")
    bitmaps = staged(shares.join(placed, ["lang", "term"]).withColumn("word", word).groupBy(
        "lang", "word", "source", "absent", "count", "p").agg(F.bit_or(bit).alias("bits")), "count_bitmaps")

    def side(rows: DataFrame, name: str, *keys: str) -> DataFrame:
        return rows.select(*keys, *[F.col(c).alias(f"{name}_{c}") for c in rows.columns if c not in keys])

    def each_way(rows: DataFrame, value: Callable[[str, str], Column]) -> DataFrame:
        """``value(one, other)`` for how far source one diverges from the other, both ways round."""
        ways = [F.struct(F.col(f"{one}_source").alias("source"), F.col(f"{other}_source").alias("item"), value(one, other).alias("value"))
                for one, other in (("a", "b"), ("b", "a"))]
        return rows.select("lang", F.explode(F.array(*ways)).alias("way")).groupBy("lang", "way.source", "way.item").agg(F.sum("way.value").alias("value"))

    def f(p: str, q: str) -> Column:
        return distance(F.col(p), F.col(q))

    def found_in_both(one: str, other: str) -> Column:
        extra = (f(f"{one}_p", f"{other}_p") - f(f"{one}_p", f"{other}_absent") - f(f"{one}_absent", f"{other}_p")
                 + f(f"{one}_absent", f"{other}_absent"))
        return F.bit_count(F.col("a_bits").bitwiseAND(F.col("b_bits"))) * extra

    def found_in_first(one: str, other: str) -> Column:
        counted = f("a_p", "b_absent") if one == "a" else f("b_absent", "a_p")
        return F.col("a_terms") * (counted - f(f"{one}_absent", f"{other}_absent"))

    joint = side(bitmaps, "a", "lang", "word").join(side(bitmaps, "b", "lang", "word"), ["lang", "word"]).filter("a_source < b_source and a_bits & b_bits <> 0")
    single = bitmaps.groupBy("lang", "source", "absent", "p").agg(F.sum(F.bit_count("bits")).alias("terms"))
    others = side(groups.select("lang", "source", "absent"), "b", "lang")
    alone = side(single, "a", "lang").join(others, "lang").filter("a_source <> b_source")
    nowhere = side(groups.select("lang", "source", "absent", "terms"), "a", "lang").join(others, "lang").filter("a_source <> b_source")
    base = nowhere.select("lang", F.col("a_source").alias("source"), F.col("b_source").alias("item"),
                          F.coalesce(F.col("a_terms") * f("a_absent", "b_absent"), F.lit(0)).alias("value"))
    parts = base.unionByName(each_way(joint, found_in_both)).unionByName(each_way(alone, found_in_first))
    pairs = parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))
    return pairs.select("lang", "source", F.lit("pair").alias("part"), "item", "value").withColumn("rank", ranking())


def source_divergence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of all sources of the documents, per language."""
    return divergences(table(spark, tables_dir, "documents"))
