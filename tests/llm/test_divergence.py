"""Source divergence against sums over every single term."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

from utility_ledger.llm import divergence

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    groups, holders, found = defaultdict(Counter), defaultdict(Counter), set()
    for text, lang, source in rows:
        terms = TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        holders[lang or ""].update(set(terms))
    for lang, documents in holders.items():
        kept = [t for t, n in documents.items() if n >= 3]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 1) // (total + len(kept)) for t in kept}

        counts = {source: c for (own, source), c in groups.items() if own == lang}
        p, q = {source: shares(c) for source, c in counts.items()}, shares(sum(counts.values(), Counter()))
        for source in counts:
            pairs = [(-sum((p[source][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o) for o in counts if o != source]
            typical = [(-((p[source][t] - q[t]) ** 2 // q[t]), t) for t in kept if counts[source][t] and p[source][t] > q[t]]
            for part, items in (("pair", pairs), ("term", typical)):
                order = sorted(items, key=lambda v: (v[0], v[1].encode()))[:200 if part == "term" else None]
                found |= {(lang, source, part, item, -value, k + 1) for k, (value, item) in enumerate(order)}
    return found


def test_divergences_equal_sums_over_all_terms(spark, monkeypatch):
    monkeypatch.setattr(divergence, "HELD", 50)
    monkeypatch.setattr(divergence, "WINDOW", 64)
    source = random.Random(4)
    words = ["".join(source.choices("abCéЖ中", k=source.randint(1, 4))) for _ in range(600)]
    rows = [(source.choice([" ", ", ", "\n9"]).join(source.choices(words, weights=[1 / (k + 1) for k in range(600)], k=source.randint(1, 80))),
             source.choice(["en", "fr"]), source.choice(["a", "b", "c", None, ""])) for _ in range(300)]
    rows += [(None, "en", "no text"), ("1 2 3", "xx", "a"), ("once", "xx", "b"), ("b b b", None, None), *[rows[0]] * 5]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "text string, lang string, source string, count int")
    result = divergence.divergences(docs)
    got = [tuple(r) for r in result.collect()]
    assert len(got) == len(set(got)) and set(got) == brute_force(rows)
    assert dict(result.dtypes)["value"] == "bigint"


def test_no_documents_have_no_divergence(spark):
    assert divergence.divergences(spark.createDataFrame([], "text string, lang string, source string")).count() == 0
