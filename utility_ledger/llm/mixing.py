"""Mix sources to target shares of words by entropy balancing.

Every document gets a rate, the number of times it is to be read. Among all
rates that give each source its target of words, entropy balancing takes those
closest to one in relative entropy. Its dual has one multiplier per source, and
a document's rate is its exponential tilt: odds of ``exp(multiplier * x)``
between 0 and MOST, where x grows with the document's size but stays below one.
Newton steps solve the dual; each is one aggregation over the distinct sizes of
every source. Rates are then rounded to whole copies.

Everything runs as DataFrame expressions. Documents are only read to count their
words and to hand out copies; in between, each step works on counts per source
and size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utility_ledger.llm.storage import staged, table

WORD = r"[^\x20\x09-\x0D]+"
#: A document is read at most so many times.
MOST = 3
#: Weights of the sources in order of their names, repeating.
WEIGHTS = (5.0, 2.0, 1.0)
#: Documents of one source and size are dealt into this many groups, so that no group of copies meets in one task.
DEALT = 256


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Words each source should give: all words shared by weight, at most MOST times what it has.

    ``sources`` has a row (source, source_size) per source. What a capped source
    cannot take goes to the others by weight: with sources ordered by cap for each
    unit of weight, the first k are capped once the level of the rest is below
    the next cap.
    """
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    cap = MOST * F.col("source_size").cast("double")
    rows = sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int")))
    order = Window.orderBy(F.col("cap") / F.col("weight"), F.col("source").asc_nulls_last())
    before, rest = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy().orderBy(F.lit(1)).rangeBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    levels = rows.withColumn("cap", cap).select(
        "*", ((F.sum("source_size").over(everything) - F.coalesce(F.sum("cap").over(before), F.lit(0.0)))
              / F.sum("weight").over(rest)).alias("level"))
    free = F.min(F.when(F.col("level") * F.col("weight") <= F.col("cap"), F.struct(F.col("cap") / F.col("weight"), "level")))
    return levels.withColumn("level", free.over(everything)["level"]).select(
        "source", "source_size", F.least("cap", F.coalesce(F.col("level") * F.col("weight"), "cap")).alias("target"))


def rate(multiplier: Column, x: Column) -> Column:
    """Tilted rate of a document: 1 for multiplier 0, between 0 and MOST for any other."""
    return F.lit(float(MOST)) / (1 + (MOST - 1) * F.exp(-multiplier * x))


def solved(cells: DataFrame, steps: int = 16) -> DataFrame:
    """Add every source's ``multiplier`` to ``cells`` (source, size, n, target, typical).

    Newton steps are kept inside a bracket that each step narrows. A source's
    cells are its distinct sizes, at most as many as its longest document has
    words, and all steps share one shuffle by source.
    """
    source = Window.partitionBy("source")
    x = F.col("size") / (F.col("size") + F.col("typical"))
    cells = cells.select("*", F.lit(0.0).alias("multiplier"), F.lit(-40.0).alias("low"), F.lit(40.0).alias("high"))
    for _ in range(steps):
        now, words = rate(F.col("multiplier"), x), F.col("n") * F.col("size")
        sums = cells.select("*", (words * now).alias("words"), (words * x * now * (1 - now / MOST)).alias("change")).select(
            "*", (F.sum("words").over(source) - F.col("target")).alias("over"), F.sum("change").over(source).alias("slope"))
        newton = F.col("multiplier") - F.try_divide(F.col("over"), F.col("slope"))
        bracket = sums.select(
            "source", "size", "n", "target", "typical", newton.alias("newton"),
            F.when(F.col("over") > 0, F.col("low")).otherwise(F.col("multiplier")).alias("low"),
            F.when(F.col("over") > 0, F.col("multiplier")).otherwise(F.col("high")).alias("high"))
        cells = bracket.select(
            "source", "size", "n", "target", "typical", "low", "high",
            F.when((F.col("newton") >= F.col("low")) & (F.col("newton") <= F.col("high")), F.col("newton"))
            .otherwise((F.col("low") + F.col("high")) / 2).alias("multiplier"))
    return cells.drop("low", "high")


def rounded(cells: DataFrame, rounds: int = 10) -> DataFrame:
    """Copies to hand out among the n documents of each source and size.

    Rates are rounded per size. Each further round moves a source's remaining
    error into the size that can take most of it in whole documents.
    """
    source = Window.partitionBy("source")
    x = F.col("size") / (F.col("size") + F.col("typical"))
    copies = F.round(F.col("n") * rate(F.col("multiplier"), x)).cast("long")
    cells = cells.select("source", "size", "n", "target", copies.alias("copies"))
    for _ in range(rounds):
        missing = F.col("target") - F.sum(F.col("copies") * F.col("size")).over(source)
        room = F.when(F.col("missing") > 0, MOST * F.col("n") - F.col("copies")).otherwise(F.col("copies"))
        moved = F.least(room, F.round(F.abs("missing") / F.col("size")).cast("long"))
        left = F.abs(F.abs("missing") - F.col("moved") * F.col("size"))
        moves = cells.select("*", missing.alias("missing")).select("*", moved.alias("moved")).select("*", left.alias("left"))
        chosen = F.min(F.struct("left", "size")).over(source)["size"] == F.col("size")
        cells = moves.select("*", chosen.alias("chosen")).select(
            "source", "size", "n", "target",
            (F.col("copies") + F.when(F.col("chosen"), F.signum("missing").cast("long") * F.col("moved")).otherwise(0)).alias("copies"))
    return cells.select("source", "size", "n", "copies")


def mixed(docs: DataFrame, weights: tuple[float, ...] = WEIGHTS) -> DataFrame:
    """Every row of ``docs`` (as column ``row``) with its size in words, and the copies the mix takes of it.

    A null text has no words. Documents without words have nothing to give and are
    taken once. Null is a source of its own, last in order. The result depends on
    the rows only: equal inputs give equal mixes, and repeated rows count as
    separate documents.
    """
    row = F.struct(*[docs[c] for c in docs.columns])
    sized = docs.select(row.alias("row"), "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                        F.xxhash64("doc_id").alias("spread"))
    sized = sized.withColumn("dealt", F.pmod("spread", F.lit(DEALT)))
    groups = staged(sized.groupBy("source", "size", "dealt").agg(F.count("*").alias("members")), "mix_sizes")
    every = staged(groups.groupBy("source", "size").agg(F.sum("members").alias("n")), "mix_sizes")
    sources = every.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"), F.sum("n").alias("docs"))
    targets = source_targets(sources.drop("docs"), weights)
    typical = sources.select(F.col("source").alias("s"), (F.col("source_size") / F.col("docs")).alias("typical"))
    targets = targets.join(typical, F.col("source").eqNullSafe(F.col("s"))).drop("s")
    targets = staged(targets, "mix_targets")

    cells = every.filter("size > 0").join(targets.alias("t"), every["source"].eqNullSafe(F.col("t.source"))).select(
        every["source"], "size", "n", "target", "typical")
    copies = staged(rounded(solved(cells)), "mix_copies")
    # copies of one source and size go to its groups in proportion, and then to the first documents of each
    upto = Window.partitionBy("source", "size").orderBy("dealt")
    extra, end = F.expr("copies % n"), F.sum("members").over(upto)
    shares = groups.alias("g").join(copies.alias("c"), F.col("g.source").eqNullSafe(F.col("c.source")) & (F.col("g.size") == F.col("c.size"))).select(
        "g.source", "g.size", "dealt", "members", "n", "copies").select(
        F.col("source").alias("s"), F.col("size").alias("z"), F.col("dealt").alias("d"), F.expr("copies div n").alias("each"),
        (F.floor(extra * end / F.col("n")) - F.floor(extra * (end - F.col("members")) / F.col("n"))).alias("extra"))
    order = Window.partitionBy("source", "size", "dealt").orderBy("spread")
    numbered = sized.withColumn("place", F.row_number().over(order))
    given = numbered.join(shares, F.col("source").eqNullSafe(F.col("s")) & (F.col("size") == F.col("z")) & (F.col("dealt") == F.col("d")), "left")
    times = F.coalesce(F.col("each") + (F.col("place") <= F.col("extra")).cast("long"), F.lit(1).cast("long"))
    return given.select("row", "source", "size", times.alias("copies")).join(
        targets.select(F.col("source").alias("t"), "source_size", "target"), F.col("source").eqNullSafe(F.col("t")), "left").drop("t")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the mix takes of every document, beside its source's words and target."""
    docs = table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    slim = docs.select("doc_id", "source", "text")
    return mixed(slim).select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")
