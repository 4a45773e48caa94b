"""Pack tokenised documents into as few training sequences as possible.

Only documents longer than a sequence are cut. How pieces combine depends on
their lengths alone, and there are at most as many lengths as a sequence has
tokens. So Spark counts the pieces of each length, those counts are packed as a
whole, and every piece then takes the next free place for its length.

The counts are packed in two steps. ``reduced`` fixes combinations that are
provably at least as good as every alternative for their longest piece (the
dominance rule of Martello and Toth). ``best_fit`` packs the rest, longest
first, each piece where it leaves the least room.

A null or empty text is a document of one token, the separator. Rows that share
a doc_id are packed as documents of their own.
"""

from __future__ import annotations

import os
import re
import struct
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from utility_ledger.llm.storage import staged, table

CAPACITY, SEPARATOR = 2048, 0
#: Characters of a text tokenised at a time.
WINDOW = 1 << 20
#: Words whose tokens a Python worker remembers, longer words that it tokenises anew each time, and words tokenised together.
REMEMBERED, LONG_WORD, TOGETHER = 600_000, 100, 2000
#: Between a Latin letter and an ASCII mark or digit, where tokens always end. Not at ' as in "don't", nor at the marks of special tokens.
#: İ is left out: its lower case ends in a mark.
LETTER, MARK = r"[A-Za-zÀ-ÖØ-öø-įı-ɏ]", r"[!-&(-;=?@\[-`{}~]"
BOUNDARY = re.compile(rf"(?<={LETTER})(?={MARK})|(?<={MARK})(?={LETTER})")
#: What byte-level vocabularies write for each byte: itself if it prints in Latin-1, else the next free character from 256 on.
PRINTED = {b for b in range(256) if 33 <= b <= 126 or b >= 161 and b != 173}
BYTES = {b: 256 + k for k, b in enumerate(b for b in range(256) if b not in PRINTED)}
#: A way to fill a sequence, as (length, how often) in order, and how many sequences are filled like that.
Filling = tuple[tuple[tuple[int, int], ...], int]


class WordTokens:
    """Tokens of whole texts as little-endian 32-bit ids, for tokenizers that drop white space and case.

    Such a tokenizer reads each word by itself, so the tokens of a word are worked
    out once, and those of its parts once for all words with them.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(path)
        self.words: dict[str, bytes] = {}
        self.parts: dict[str, bytes] = {}
        if self.encode(["A b\nwörds.d"]) != [b"".join([*map(self.plain, ["a", "b", "wörds"]), *self.encode([".", "d"])])]:
            raise ValueError(f"{path} has tokens for white space or capitals, so words cannot be read one by one")

    def encode(self, texts: list[str]) -> list[bytes]:
        return [struct.pack(f"<{len(e.ids)}I", *e.ids) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]

    def plain(self, letters: str) -> bytes:
        """Tokens of lower-case Latin letters, which need no normalising and no splitting."""
        ids = [t.id for t in self.tokenizer.model.tokenize(letters.encode().decode("latin-1").translate(BYTES))]
        return struct.pack(f"<{len(ids)}I", *ids)

    def learn(self, words: set[str]) -> None:
        split, other = {}, set()
        for word in words:
            split[word] = parts = BOUNDARY.split(word)
            for k, part in enumerate(parts):
                if part.isalpha() and max(part) < "\u0250" and (lower := part.lower()).isalpha():
                    parts[k] = lower
                    if lower not in self.parts:
                        self.parts[lower] = self.plain(lower)
                elif part not in self.parts:
                    other.add(part)
        new = list(other)
        for k in range(0, len(new), TOGETHER):
            self.parts.update(zip(new[k:k + TOGETHER], self.encode(new[k:k + TOGETHER]), strict=True))
        self.words.update((w, b"".join(map(self.parts.__getitem__, parts))) for w, parts in split.items())

    def forget(self) -> None:
        for known in (self.words, self.parts):
            if len(known) > REMEMBERED:
                known.clear()
            for word in [w for w in known if len(w) > LONG_WORD]:
                del known[word]

    def of(self, text: str) -> bytes:
        found, at = [], 0
        while at < len(text):
            end = text.find(" ", at + WINDOW)
            end = len(text) if end < 0 else end
            words = text[at:end].replace("\n", " ").split(" ")
            new = set(words).difference(self.words)
            self.learn(new)
            found += map(self.words.__getitem__, words)
            if len(self.parts) > REMEMBERED or len(self.words) > REMEMBERED or any(len(w) > LONG_WORD for w in new):
                self.forget()
            at = end
        return b"".join(found)


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    """One instance for all tasks of a Python worker."""
    return WordTokens(path)


def pieces(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids, part, nth): the documents' tokens in pieces of at most ``capacity``.

    ``nth`` numbers the pieces of one length within a task's ``part``.
    """
    end = np.array([SEPARATOR], "<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens, seen, part = word_tokens(tokenizer), Counter(), TaskContext.get().partitionId()
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True):
                ids = tokens.of(text or "") + end
                for k in range(0, len(ids), 4 * capacity):
                    chunk = ids[k:k + 4 * capacity]
                    length = len(chunk) // 4
                    rows.append((doc_id, k // (4 * capacity), k // 4, length, chunk, part, seen[length]))
                    seen[length] += 1
            if rows:
                types = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                                 names=["doc_id", "piece", "start", "length", "ids", "part", "nth"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        cut, "doc_id long, piece int, start long, length long, ids binary, part int, nth long")


def reduced(counts: dict[int, int], capacity: int) -> tuple[list[Filling], dict[int, int]]:
    """Fillings that dominate every other one with the same longest piece, and the counts of the remaining pieces.

    For the longest piece, a filling dominates another if each of the other's
    pieces, or group of them, can be swapped for one at least as long. With room
    for one more piece the longest that fits is best, and so is one that fills the
    sequence. With room for two, the fullest pair is best if its longer piece is
    the longest that fits and no pair of pieces longer than its shorter one fits.
    A filling stays dominant while its pieces last, so it is used that often.
    """
    left, fixed = {k: n for k, n in counts.items() if n}, []
    for longest in sorted(left, reverse=True):
        while left.get(longest):
            chosen = dominant(left, longest, capacity - longest)
            if chosen is None:
                break
            filling = Counter([longest, *chosen])
            times = min(left[k] // n for k, n in filling.items())
            fixed.append((tuple(sorted(filling.items(), reverse=True)), times))
            for k, n in filling.items():
                left[k] -= n * times
                if not left[k]:
                    del left[k]
    return fixed, left


def dominant(left: dict[int, int], longest: int, room: int) -> tuple[int, ...] | None:
    """The pieces beside ``longest`` in a filling that dominates all others, if the rule finds one."""
    rest = Counter(left)
    rest[longest] -= 1
    sizes = sorted(k for k, n in rest.items() if n > 0 and k <= room)
    if not sizes:
        return ()
    best = sizes[-1]
    smallest = [k for k in sizes[:3] for _ in range(min(rest[k], 3))][:3]
    if best == room or sum(smallest[:2]) > room or len(smallest) == 1:
        return (best,)
    if len(smallest) == 3 and sum(smallest) <= room:
        return None
    first, second = fullest_pair(sizes, rest, room)
    if first + second <= best:
        return (best,)
    between = [k for k in sizes if k > second for _ in range(min(rest[k] - (k == first), 2))][:2]
    if first == best and (len(between) < 2 or sum(between) > room):
        return (first, second)
    return None


def fullest_pair(sizes: list[int], rest: Counter, room: int) -> tuple[int, int]:
    """The two pieces with the greatest sum that fits; of equal sums the one with the longest piece."""
    pair, low = (0, 0), 0
    for high in range(len(sizes) - 1, -1, -1):
        while low < high and sizes[low + 1] + sizes[high] <= room:
            low += 1
        at = min(low, high)
        if at == high and rest[sizes[high]] < 2:
            at -= 1
        if at >= 0 and sizes[at] + sizes[high] <= room and sizes[at] + sizes[high] > sum(pair):
            pair = (sizes[high], sizes[at])
    return pair


def best_fit(counts: dict[int, int], capacity: int) -> list[Filling]:
    """Best fit, longest pieces first; sequences filled alike are handled together."""
    open_ones: dict[int, list[Filling]] = {}
    for length in sorted(counts, reverse=True):
        count = counts[length]
        while count:
            room = min((r for r in open_ones if r >= length), default=capacity)
            filling, times = open_ones[room].pop() if room in open_ones else ((), -(-count // (capacity // length)))
            if room in open_ones and not open_ones[room]:
                del open_ones[room]
            each = min(room // length, count)
            full = min(times, count // each)
            count -= full * each
            open_ones.setdefault(room - each * length, []).append(((*filling, (length, each)), full))
            if times > full:
                if filling:
                    open_ones.setdefault(room, []).append((filling, times - full))
    return [f for fillings in open_ones.values() for f in fillings]


def places(fillings: list[Filling]) -> np.ndarray:
    """Rows (length, first, each, sequence, offset): where the pieces of a length go, from number ``first`` on.

    The next ``each`` of them lie side by side from ``offset`` on in ``sequence``, the next ones in the sequence after it.
    """
    rows, used, sequence = [], Counter(), 0
    for filling, times in fillings:
        offset = 0
        for length, each in filling:
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def packed(docs: DataFrame, tokenizer: str, capacity: int = CAPACITY) -> DataFrame:
    """Rows (doc_id, piece, start, length, ids, sequence_id, offset) for the pieces of all ``docs`` (doc_id, text).

    ``ids`` holds the piece's tokens as little-endian unsigned 32-bit numbers, and
    ``start`` counts the document's tokens before it. The pieces of a sequence fill
    it from offset 0 without gaps.
    """
    cut = staged(pieces(docs, tokenizer, capacity), "pieces")
    per_part = cut.groupBy("part", "length").agg(F.count("*").alias("count"))
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = staged(per_part.withColumn("before", F.coalesce(F.sum("count").over(earlier), F.lit(0))), "piece_counts")
    counts = {r["length"]: r["count"] for r in before.groupBy("length").agg(F.sum("count").alias("count")).collect()}
    fixed, rest = reduced(counts, capacity)
    slots = places(fixed + best_fit(rest, capacity))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        starts = slots[:, 0] << 48 | slots[:, 1]
        for batch in batches:
            length, number = (batch.column(c).to_numpy() for c in ("length", "number"))
            _, first, each, sequence, offset = slots[np.searchsorted(starts, length << 48 | number, "right") - 1].T
            row, column = np.divmod(number - first, each)
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(sequence + row), pa.array(offset + column * length)],
                                             names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    numbers = cut.join(before.drop("count"), ["part", "length"]).select(
        "doc_id", "piece", "start", "length", "ids", (F.col("nth") + F.col("before")).alias("number"))
    return numbers.mapInArrow(placed, "doc_id long, piece int, start long, length long, ids binary, sequence_id long, offset long")


def sequences(pieces_packed: DataFrame) -> DataFrame:
    """The packed sequences themselves: (sequence_id, ids)."""
    joined = F.aggregate(F.sort_array("pieces"), F.lit(b""), lambda ids, piece: F.concat(ids, piece["ids"]))
    return pieces_packed.groupBy("sequence_id").agg(F.collect_list(F.struct("offset", "ids")).alias("pieces")).select("sequence_id", joined.alias("ids"))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of the documents lies in the training sequences, with a checksum of its tokens."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packed(table(spark, tables_dir, "documents"), tokenizer).select(
        "doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")
