"""Documents whose sets of five-word shingles overlap, joined through parity sketches.

A parity sketch deals a set's shingles into parts by hash and keeps the XOR of
each part. A shingle that only one of two sets holds changes one part, so the
number of differing parts never exceeds the sets' symmetric difference. Sets
with a Jaccard similarity of at least 0.8 differ in at most a ninth of their
summed sizes; with more parts than that some parts must be equal (pigeonhole),
and an equi-join on (size band, part, XOR) finds the pair. The same bound, on 256
parity bits a set and then on about one bit a shingle, rules out most candidates;
the rest are verified on the full sets, and only those sets are built.

Work per step stays in proportion to the documents:

* Documents with equal sets are one node, so a group of exact copies costs as
  much as a single document.
* Sketches of large sets read a hash-chosen fraction of the shingles, so that a
  long text has no more parts than one of 256 shingles. Sets that qualify still
  share more than 25 parts on average; the chance that none of them is read is
  below 1e-10.
* In a part shared by many sets, each set is compared with one pivot instead of
  every other set. All parts of a near-copy group have the same few pivots, so
  the group hangs together through them; small groups are compared in full. A
  large group is also compared with the set that shares most with its pivot, as
  edited copies may resemble their original but not each other.
* Sets that met only under pivots and may still have a similar one elsewhere are
  joined at the end on their rarest shingles, so that no link depends on the pivots.
* Pairs whose ends are already connected are not verified.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from utility_ledger.llm.hashing import mix, shingles
from utility_ledger.llm.storage import staged, table
from utility_ledger.operators.households import component_labels

#: Sets up to this size use one part for each shingle.
WHOLE = 64
#: Larger sketches hold at most this many shingles, in PARTS parts for each shingle of the band's largest set.
SKETCHED, PARTS = 256, 0.35
#: Up to so many sets that share a part are compared with each other, more only with their pivot.
SMALL_GROUP = 12
#: Columns that hold a set's parity bits.
PARITY = ["parity_0", "parity_1", "parity_2", "parity_3"]


def band_parts(found: np.ndarray, band: int) -> np.ndarray:
    """Join keys of a set in the band of sets with up to 2**band shingles."""
    largest = 1 << band
    if largest <= WHOLE:
        return mix(found, 100 + band)
    hashed = mix(found, 7)
    kept = (hashed >> np.uint64(40)) % np.uint64(max(1, largest // SKETCHED)) == 0
    found, hashed = found[kept], hashed[kept]
    part = (hashed & np.uint64(0xFFFFFFFF)) % np.uint64(int(min(largest, SKETCHED) * PARTS))
    order = np.argsort(part, kind="stable")
    part, first = np.unique(part[order], return_index=True)
    parity = np.bitwise_xor.reduceat(mix(found[order], 9), first) if len(first) else found[:0]
    return mix(mix(parity, 100 + band) + part, 1)


def sketch_keys(found: np.ndarray) -> np.ndarray:
    """Keys of the set's own size band, and of the next one if a similar set can lie there."""
    band = int(len(found) - 1).bit_length()
    keys = band_parts(found, band)
    return np.concatenate([keys, band_parts(found, band + 1)]) if len(found) * 5 > 4 << band else keys


def set_identity(found: np.ndarray) -> int:
    return int((mix(found, 3).sum(dtype=np.uint64) + np.uint64(len(found))).astype(np.int64))


def parity_bits(found: np.ndarray, size: int = 256) -> np.ndarray:
    """``size`` bits, each the parity of the shingles dealt to it; bits that differ never outnumber the shingles that do."""
    bits = np.bincount((mix(found, 11) % np.uint64(size)).astype(np.int64), minlength=size) & 1
    return np.packbits(bits.astype(np.uint8)).view(np.int64)


def differing_bits(one: np.ndarray, other: np.ndarray) -> int:
    """Parity bits that differ; with sizes that are powers of two, XOR of its halves gives a set's next smaller sketch."""
    while len(one) != len(other):
        one, other = (one, other) if len(one) > len(other) else (other, one)
        one = one[:len(one) // 2] ^ one[len(one) // 2:]
    return int(np.bitwise_count((one ^ other).view(np.uint64)).sum())


def wide_parity(found: np.ndarray) -> bytes | None:
    """At least one bit a shingle, for sets that 256 bits cannot tell apart."""
    return parity_bits(found, 1 << int(len(found) - 1).bit_length()).tobytes() if len(found) > 256 else None


def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, sizes, keys, parity, wide = [], [], [], [], []
        for text in batch.column("text").to_pylist():
            found = shingles(text)
            ids.append(set_identity(found) if len(found) else None)
            sizes.append(len(found))
            keys.append(sketch_keys(found).astype(np.int64) if len(found) else np.zeros(0, np.int64))
            parity.append(parity_bits(found))
            wide.append(wide_parity(found))
        offsets = np.concatenate([[0], np.cumsum([len(k) for k in keys])]).astype(np.int32)
        yield pa.RecordBatch.from_arrays([
            batch.column("doc_id"), pa.array(ids, pa.int64()), pa.array(sizes, pa.int64()),
            pa.ListArray.from_arrays(offsets, np.concatenate(keys) if keys else np.zeros(0, np.int64)),
            *(pa.array([p[k] for p in parity], pa.int64()) for k in range(len(PARITY))), pa.array(wide, pa.binary()),
        ], names=["doc_id", "set_id", "n_shingles", "keys", *PARITY, "wide"])


def pair_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs among sets with an equal key; a task gets all rows of its keys."""
    parts = [(b.column("key").to_numpy(), b.column("set_id").to_numpy()) for b in batches]
    if not parts:
        return
    key, node = (np.concatenate(x) for x in zip(*parts, strict=True))
    rank = mix(node.view(np.uint64), 5)
    order = np.lexsort((rank, key))
    key, node = key[order], node[order]
    fresh = np.ones(len(key), bool)
    fresh[1:] = (key[1:] != key[:-1]) | (node[1:] != node[:-1])
    key, node = key[fresh], node[fresh]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    size = np.diff(np.r_[first, len(key)])
    group = np.repeat(np.arange(len(first)), size)
    place = np.arange(len(key)) - first[group]
    left, right = [], []
    for step in range(SMALL_GROUP - 1):
        # the pivot is at place 0; small groups also use every later member as a pivot
        members = np.flatnonzero((place > step) & ((size[group] <= SMALL_GROUP) if step else True))
        left.append(node[first[group[members]] + step])
        right.append(node[members])
    pairs, count = np.unique(np.stack([np.concatenate(left), np.concatenate(right)]), axis=1, return_counts=True)
    for at in range(0, len(count), 100_000):
        cut = slice(at, at + 100_000)
        yield pa.RecordBatch.from_arrays([pa.array(pairs[0, cut]), pa.array(pairs[1, cut]), pa.array(count[cut])],
                                         names=["a", "b", "shared"])


def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sets named by ``set_id``; other texts with the same doc_id are passed over."""
    for batch in batches:
        found = [shingles(text) for text in batch.column("text").to_pylist()]
        named = pa.array([set_identity(f) == k for f, k in zip(found, batch.column("set_id").to_pylist(), strict=True)], pa.bool_())
        yield pa.RecordBatch.from_arrays(
            [batch.column("set_id"), pa.array([f.tobytes() for f in found], pa.binary())], names=["set_id", "found"]).filter(named)


def word_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            words = np.frombuffer(batch.column("found")[row].as_buffer(), np.int64)
            others = [pa.repeat(batch.column(name)[row], len(words)) for name in ("set_id", "n_shingles", "label")]
            yield pa.RecordBatch.from_arrays([*others, pa.array(words)], names=["set_id", "n_shingles", "label", "word"])


def wide_filter(percent: int):
    """Keep pairs whose wide parities, where both have one, allow the similarity."""
    def kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("sizes", "wide_a", "wide_b")), strict=True)
            keep = [one is None or other is None or (100 + percent) * differing_bits(
                np.frombuffer(one, np.int64), np.frombuffer(other, np.int64)) <= (100 - percent) * total for total, one, other in rows]
            yield batch.select(["a", "b", "shared"]).filter(pa.array(keep, pa.bool_()))
    return kept


def verifier(percent: int):
    def verified(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("found_a"), batch.column("found_b"), strict=True):
                a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
                both = len(a) + len(b) - len(np.union1d(a, b)) if min(len(a), len(b)) * 100 >= percent * max(len(a), len(b)) else 0
                keep.append(100 * both >= percent * (len(a) + len(b) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))
    return verified


def can_be_similar(one: str, other: str, percent: int) -> Column:
    """Whether sizes and parity bits of two sets allow the similarity; ``one`` and ``other`` precede their columns' names."""
    differing = " + ".join(f"bit_count({one}{p} ^ {other}{p})" for p in PARITY)
    sizes = f"{one}n_shingles, {other}n_shingles"
    return F.expr(f"""
        100 * least({sizes}) >= {percent} * greatest({sizes})
        and {100 + percent} * ({differing}) <= {100 - percent} * ({one}n_shingles + {other}n_shingles)""")


def needed_parts(size: str) -> Column:
    """Fewest parts that a set of this many shingles shares with a similar one.

    Small sets share four fifths of their shingles. Larger ones share more than a
    third of their parts on average; an eighth leaves room for uneven sketches.
    """
    largest = F.least(F.pow(2.0, F.ceil(F.log2(size))), F.lit(SKETCHED))
    return F.when(F.col(size) <= 0.8 * WHOLE, F.col(size) * 0.8).otherwise(largest * PARTS / 8)


def unsettled(pairs: DataFrame, sizes: DataFrame, labels: DataFrame) -> DataFrame:
    """Sets (set_id, n_shingles, label) that may be similar to one with another label they were never compared with.

    Two such sets only share parts of large groups, and so have met the same
    pivots; each has as many parts in common with pivots of mixed company as
    similar sets share.
    """
    large = pairs.groupBy("a").agg(F.count("*").alias("members")).filter(F.col("members") >= SMALL_GROUP).select("a")
    met = (
        pairs.join(large, "a", "left_semi").withColumnRenamed("b", "set_id").join(labels, "set_id", "left")
        .withColumn("label", F.coalesce("label", "set_id"))
    )
    mixed = met.groupBy("a").agg(F.min("label").alias("low"), F.max("label").alias("high")).filter("low < high").select("a")
    return (
        met.join(mixed, "a", "left_semi").groupBy("set_id", "label").agg(F.sum("shared").alias("total")).join(sizes, "set_id")
        .filter(F.col("total") >= needed_parts("n_shingles")).select("set_id", "n_shingles", "label")
    )


def rare_word_pairs(words: DataFrame, nodes: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) of sets with different labels, none of the similar ones missing.

    ``words`` holds (set_id, n_shingles, label, word), a row for each shingle. In
    any fixed order of all shingles, similar sets share one among the first fifth
    (and one more) of each. The order starts with shingles of one label, which
    join nothing, and goes on from rare to common: edited copies of one text
    mostly fill their first fifth with edits of their own. What lies before the
    first common shingle of two sets is not shared, and the parity bits in ``nodes`` bound the number of shingles that
    differ; both rule out most other pairs.
    """
    seen = words.groupBy("word").agg(F.count("*").alias("holders"), (F.min("label") < F.max("label")).alias("mixed"))
    order = Window.partitionBy("set_id").orderBy("mixed", "holders", "word")
    first = staged(
        words.join(seen, "word").withColumn("place", F.row_number().over(order))
        .filter(F.col("mixed") & (F.col("place") <= F.floor(F.col("n_shingles") * (100 - percent) / 100) + 1))
        .withColumn("left", F.col("n_shingles") - F.col("place") + 1).select("word", "set_id", "n_shingles", "label", "left")
        .join(nodes.select("set_id", *PARITY), "set_id"), "rare_words")
    return first.alias("one").join(first.alias("other"), F.expr(f"""
        one.word = other.word and one.label < other.label
        and {100 + percent} * least(one.left, other.left) >= {percent} * (one.n_shingles + other.n_shingles)""")
        & can_be_similar("one.", "other.", percent)
    ).select(F.col("one.set_id").alias("a"), F.col("other.set_id").alias("b")).distinct()


def similar_sets(docs: DataFrame, percent: int = 80) -> tuple[DataFrame, DataFrame]:
    """Each document's set (doc_id, set_id, n_shingles) and the smallest linked set_id of every linked set.

    ``percent`` is the least Jaccard similarity of linked sets; sketches are laid out for 80 or more.
    """
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))
    sketched = staged(texts.mapInArrow(
        sketch_batches, "doc_id long, set_id long, n_shingles long, keys array<long>, " + ", ".join(f"{p} long" for p in PARITY) + ", wide binary"),
        "set_sketches")
    members = sketched.select("doc_id", "set_id", "n_shingles")
    # equal sets have equal sizes and parities, so any row's will do
    nodes = staged(sketched.filter("n_shingles > 0").groupBy("set_id").agg(
        *[F.min(c).alias(c) for c in ("doc_id", "n_shingles", *PARITY)]), "sets")

    wide = staged(sketched.filter("wide is not null").groupBy("set_id").agg(F.min("wide").alias("wide")), "wide_parities")

    def possible(pairs: DataFrame) -> DataFrame:
        """Those of the pairs (a, b, shared) that can be similar."""
        for end in ("a", "b"):
            pairs = pairs.join(nodes.select(F.col("set_id").alias(end), *[F.col(c).alias(f"{end}_{c}") for c in ("n_shingles", *PARITY)]), end)
        pairs = pairs.filter(can_be_similar("a_", "b_", percent)).select("a", "b", "shared", F.expr("a_n_shingles + b_n_shingles as sizes"))
        for end in ("a", "b"):
            pairs = pairs.join(wide.select(F.col("set_id").alias(end), F.col("wide").alias(f"wide_{end}")), end, "left")
        return staged(pairs.mapInArrow(wide_filter(percent), "a long, b long, shared long"), "possible_pairs")

    def shingled(set_ids: DataFrame) -> DataFrame:
        """The sets (set_id, found), built anew from one text each."""
        holders = staged(nodes.join(set_ids, "set_id", "left_semi").select("set_id", "doc_id"), "set_holders")
        return staged(texts.join(holders, "doc_id").select("set_id", "text").mapInArrow(
            shingle_batches, "set_id long, found binary"), "shingle_sets")

    def linked(candidates: DataFrame) -> DataFrame:
        candidates = staged(candidates.select("a", "b"), "set_candidates")
        sets = shingled(candidates.select(F.explode(F.array("a", "b")).alias("set_id")))
        for end in ("a", "b"):
            candidates = candidates.join(sets.select(F.col("set_id").alias(end), F.col("found").alias(f"found_{end}")), end)
        return staged(candidates.select("a", "b", "found_a", "found_b").mapInArrow(verifier(percent), "a long, b long"), "set_links")

    keyed = sketched.select("set_id", F.explode("keys").alias("key")).repartition("key")
    pairs = staged(
        keyed.mapInArrow(pair_batches, "a long, b long, shared long").groupBy("a", "b").agg(F.sum("shared").alias("shared")),
        "set_pairs")
    likely = possible(pairs)
    best = likely.groupBy("b").agg(F.max_by("a", F.struct("shared", "a")).alias("a")).select("a", "b")
    links = linked(best)
    labels = connected(links)
    # a pivot may be an edited copy; the set that shares most with it is closer to what they were all copied from
    centre = pairs.groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("centre"), F.count("*").alias("members"))
    central = pairs.join(centre.filter(F.col("members") >= SMALL_GROUP), "a").filter("b <> centre").select(
        F.col("centre").alias("a"), "b").distinct().withColumn("shared", F.lit(0).cast("long"))
    apart = (
        likely.select("a", "b").unionByName(possible(central).select("a", "b")).distinct()
        .join(labels.select(F.col("set_id").alias("a"), F.col("label").alias("label_a")), "a", "left")
        .join(labels.select(F.col("set_id").alias("b"), F.col("label").alias("label_b")), "b", "left")
        .filter(F.coalesce("label_a", "a") != F.coalesce("label_b", "b"))
        .join(best, ["a", "b"], "left_anti")
    )
    links = links.unionByName(linked(apart))
    labels = connected(links)
    rest = staged(unsettled(pairs, nodes.select("set_id", "n_shingles"), labels), "unsettled_sets")
    if rest.isEmpty():
        return members, labels
    words = shingled(rest).join(rest, "set_id").mapInArrow(word_batches, "set_id long, n_shingles long, label long, word long")
    return members, connected(links.unionByName(linked(rare_word_pairs(words, nodes, percent))))


def connected(links: DataFrame) -> DataFrame:
    """The smallest set_id that each linked set reaches."""
    ends = links.select(F.xxhash64("a", "b").alias("user_id"), F.explode(F.array("a", "b")).alias("apart_id"))
    return component_labels(ends).withColumnRenamed("apart_id", "set_id")


def components(docs: DataFrame, percent: int = 80) -> DataFrame:
    """Per document its number of distinct shingles and the smallest doc_id it is linked to, directly or not.

    Texts that are null or hold no word have an empty set and stay alone, as do
    documents without a similar one. Other columns of ``docs`` are ignored.
    """
    members, labels = similar_sets(docs, percent)
    sets = members.filter("n_shingles > 0").groupBy("set_id").agg(F.min("doc_id").alias("first"))
    classes = sets.join(labels, "set_id", "left").withColumn("label", F.coalesce("label", "set_id"))
    smallest = classes.groupBy("label").agg(F.min("first").alias("component_id"))
    named = classes.join(smallest, "label").select("set_id", "component_id")
    return members.join(named, "set_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def document_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate classes of the whole documents table."""
    return components(table(spark, tables_dir, "documents"))
