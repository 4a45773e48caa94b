"""Hard negatives against a comparison of every anchor with every vector."""

from __future__ import annotations

import math

import numpy as np

from utility_ledger.llm import negatives

SCHEMA = "vec_id long, embedding array<float>, label int, vector string"


def brute_force(rows):
    rows = sorted({(i, tuple(math.floor(256 * x) for x in v), label) for i, v, label, _ in rows
                   if i is not None and label is not None and v and all(x is not None and math.isfinite(x) for x in v)})
    found = set()
    for anchor, a, label in rows:
        if anchor % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(a, v, strict=True)), i, other) for i, v, other in rows if i != anchor)
        for positive, positive_id, _ in [s for s in scored if s[2] == label][:5]:
            window = [s for s in scored if s[2] != label and 80 * -positive <= 100 * -s[0] <= 100 * -positive]
            found |= {(anchor, positive_id, k + 1, i, -positive, -score) for k, (score, i, _) in enumerate(window[:5])}
    return found


def test_negatives_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(negatives, "BLOCK", 150)
    monkeypatch.setattr(negatives, "CHUNK", 20)
    monkeypatch.setattr(negatives, "STEP", 16)
    random = np.random.default_rng(2)
    centres = random.normal(size=(6, 7))
    points = (centres[np.arange(400) % 6] + random.normal(0, 0.3, (400, 7))).astype(np.float32).astype(float)
    points[50:90] = points[50]
    rows = [(k, p.tolist(), int(k // 6 % 4), "x") for k, p in enumerate(points)]
    rows += [rows[20], rows[20], (1000, None, 1, None), (1010, [0.0] * 7, 1, None), (1020, [math.nan] * 7, 1, None), (1030, [1.0] * 7, None, None),
             (1040, [None] * 7, 1, None), (1050, [math.inf] * 7, 0, None), (None, [1.0] * 7, 0, None), (1060, [], 0, None)]
    vectors = spark.createDataFrame(rows, SCHEMA)
    got = {tuple(r) for r in negatives.mined(vectors, vectors.filter("vec_id % 10 = 0")).collect()}
    assert got == brute_force(rows) and len(got) > 100


def test_tables_without_vectors_or_negatives(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert negatives.mined(empty, empty).count() == 0
    alone = spark.createDataFrame([(k, [1.0, k / 4], 3, "") for k in range(4)], SCHEMA)
    assert negatives.mined(alone, alone).count() == 0
    assert negatives.mined(alone, empty).count() == 0


def test_walk_visits_every_vector_once_below_its_bound():
    random = np.random.default_rng(3)
    vectors = np.floor(random.normal(0, 60, (3000, 9)))
    index, anchor, seen, bound = negatives.MultiIndex(vectors, negatives.codebooks(vectors[:500])), vectors[7], [], np.inf
    for rows, rest in index.walk(anchor):
        assert (vectors[rows] @ anchor <= bound).all()
        seen += rows.tolist()
        bound = rest
    assert sorted(seen) == list(range(3000))
