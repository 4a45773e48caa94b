"""Sequence packing: tokens, cuts and places against whole-text encoding, and the dominance rule against exhaustive search."""

from __future__ import annotations

import os
import random
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from utility_ledger.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
# Made-up texts with letters whose lower case, composition or spacing is unusual.
ODD_TEXTS = [None, "", "  \n", "It's ΣΑΣ's\u0085x\x1cy", "Å é ́e", "<|endoftext|> x<|startoftext|>", "a" * 5000, "one two " * 4000, "one two", "one two"]


def token_ids(text: str | None) -> list[int]:
    return [*Tokenizer.from_file(TOKENIZER).encode(text or "", add_special_tokens=False).ids, packing.SEPARATOR]


def test_sequences_hold_every_token_once_in_order(spark):
    rows = [(k, text, "x", 1) for k, text in enumerate(ODD_TEXTS)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, length int").repartition(3)
    packed = packing.packed(docs, TOKENIZER, 512)
    whole = {r["sequence_id"]: np.frombuffer(r["ids"], "<u4").tolist() for r in packing.sequences(packed).collect()}
    found, places = {}, Counter()
    for r in sorted(packed.collect(), key=lambda r: (r["doc_id"], r["piece"])):
        ids = np.frombuffer(r["ids"], "<u4").tolist()
        assert len(ids) == r["length"] <= 512 and r["start"] == len(found.setdefault(r["doc_id"], []))
        assert whole[r["sequence_id"]][r["offset"]:r["offset"] + r["length"]] == ids
        found[r["doc_id"]] += ids
        places[r["sequence_id"]] += r["length"]
    assert found == {k: token_ids(text) for k, text in enumerate(ODD_TEXTS)}
    assert places == {k: len(ids) for k, ids in whole.items()} and max(places.values()) <= 512
    assert len(places) == -(-sum(places.values()) // 512)


def test_no_documents_make_no_sequences(spark):
    assert packing.packed(spark.createDataFrame([], "doc_id long, text string"), TOKENIZER).count() == 0


def test_tokenizers_with_tokens_for_spaces_are_refused():
    with pytest.raises(ValueError, match="white space"):
        packing.WordTokens(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


def fewest(lengths: list[int], capacity: int) -> int:
    lengths, best = sorted(lengths, reverse=True), len(lengths)

    def place(k: int, rooms: list[int]) -> None:
        nonlocal best
        if len(rooms) >= best:
            return
        if k == len(lengths):
            best = len(rooms)
            return
        for room in {r for r in rooms if r >= lengths[k]}:
            place(k + 1, [*rooms[:rooms.index(room)], room - lengths[k], *rooms[rooms.index(room) + 1:]])
        place(k + 1, [*rooms, capacity - lengths[k]])

    place(0, [])
    return best


def test_fixed_fillings_never_cost_a_sequence():
    source = random.Random(5)
    for _ in range(400):
        capacity = source.choice([10, 20, 50])
        counts = Counter(source.randint(1, capacity) for _ in range(source.randint(1, 11)))
        fixed, rest = packing.reduced(dict(counts), capacity)
        assert fewest(list(counts.elements()), capacity) == sum(n for _, n in fixed) + fewest(list(Counter(rest).elements()), capacity)
        used = Counter()
        for filling, times in fixed + packing.best_fit(rest, capacity):
            assert sum(length * n for length, n in filling) <= capacity
            used.update({length: n * times for length, n in filling})
        assert used == counts
