"""Text operators against brute-force versions and exact round trips, on small rows with odd ones among them."""

from __future__ import annotations

import base64
import hashlib
import itertools
import random
import re
import textwrap

import numpy as np
import pytest

import corpus_pipeline
from utility_ledger.llm import chat, language, leaks, license_scan, mixing, neighbours, quality, repeats, set_join, warc
from utility_ledger.llm.hilbert import hilbert_keys
from utility_ledger.llm.suffix_order import sort_suffixes

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, words: int) -> str:
    source = random.Random(seed)
    return " ".join("".join(source.choices("abcdefghij", k=source.randint(2, 8))) for _ in range(words))


def documents(spark, texts):
    """Rows with an extra column whose name clashes with one that the operators use inside."""
    rows = [(k, text, ["a", "b", None][k % 3], "en", "x") for k, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, size string")


def odd_texts():
    base = prose(1, 300)
    words = base.split()
    edited = [*words[:100], "changed", *words[101:]]
    return [base, base, " ".join(edited), base.upper(), " ".join(words[150:] + prose(2, 150).split()), prose(3, 400) + " " + base[:500],
            None, "", "  \n", "one two", "One Two", "é" * 150, "é" * 150, "ab " * 3000, prose(4, 30_000), base[:199], base[:200]]


def test_shingle_components_equal_brute_force(spark):
    texts = odd_texts()
    sets = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        sets.append({tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set())
    label = list(range(len(texts)))
    for _ in texts:
        for a, b in itertools.combinations(range(len(texts)), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                label[a] = label[b] = min(label[a], label[b])
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in set_join.components(documents(spark, texts)).collect()}
    assert got == {k: (len(s), label[k]) for k, s in enumerate(sets)}


def test_copies_that_only_resemble_their_original_are_linked_through_it(spark):
    source, base = random.Random(3), prose(1, 300).split()
    texts = [" ".join(base)]
    for k in range(80):
        words = list(base)
        for at in source.sample(range(5, 295, 6), 5):
            words[at] = f"edit{k}"
        texts.append(" ".join(words))
    source.shuffle(texts)
    assert {r["component_id"] for r in set_join.components(documents(spark, texts)).collect()} == {0}


def test_similar_copies_far_from_the_rest_of_a_large_group_are_linked(spark):
    source, base = random.Random(7), prose(1, 300).split()

    def edited(words, name, count):
        words = list(words)
        for at in source.sample(range(5, 295, 6), count):
            words[at] = name
        return words

    texts = [edited(base, "first", 3), edited(base, "second", 3)]
    for k in range(30):
        far = edited(base, f"far{k}", 9)
        texts += [far, edited(far, f"twin{k}", 1)]
    sets = [{tuple(words[k:k + 5]) for k in range(296)} for words in texts]
    links = {(a, b) for a, b in itertools.combinations(range(62), 2) if 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])}
    assert links == {(k, k + 1) for k in range(0, 62, 2)}
    got = {r["doc_id"]: r["component_id"] for r in set_join.components(documents(spark, map(" ".join, texts))).collect()}
    assert got == {k: k - k % 2 for k in range(62)}


def test_parity_bits_never_exceed_the_difference():
    source = np.random.default_rng(4)
    for first, second, shared in ((300, 300, 0), (300, 1500, 250), (5000, 4100, 4000), (600, 600, 600)):
        drawn = np.unique(source.integers(0, 2**63, 20_000, dtype=np.uint64))
        source.shuffle(drawn)
        one, other = drawn[:first], np.r_[drawn[:shared], drawn[first:first + second - shared]]
        bits = set_join.differing_bits(*(np.frombuffer(set_join.wide_parity(x), np.int64) for x in (one, other)))
        assert bits <= first + second - 2 * shared and bits % 2 == (first + second) % 2
        assert bits > (first + second) / 9 or shared >= 0.8 * max(first, second)


def test_suffix_order_equals_sorting():
    source = np.random.default_rng(0)
    for size in (1, 2, 3, 4, 5, 50, 51, 52, 400):
        symbols = source.integers(1, 3, size)
        assert list(sort_suffixes(symbols)) == sorted(range(size), key=lambda k: bytes(symbols[k:].astype(np.uint8)))


def test_repeats_equal_brute_force(spark):
    texts = [t.encode() if t else b"" for t in odd_texts()]
    places = {}
    for k, text in enumerate(texts):
        for at in range(len(text) - 199):
            places.setdefault(text[at:at + 200], []).append((k, at))
    covered = [bytearray(len(t)) for t in texts]
    for found in places.values():
        for k, at in found if len(found) > 1 else ():
            covered[k][at:at + 200] = b"\1" * 200
    expected = {k: (len(t), sum(c), len(re.findall(b"\1+", c)), hashlib.sha256(bytes(x for x, gone in zip(t, c) if not gone)).hexdigest())
                for k, (t, c) in enumerate(zip(texts, covered))}
    rows = repeats.without_repeats(documents(spark, odd_texts())).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256").collect()
    assert {r[0]: tuple(r[1:]) for r in rows} == expected


def test_mix_reaches_targets_in_whole_copies(spark):
    texts = [prose(k, 5 + k * 7 % 90) for k in range(300)] + [None, ""]
    rows = mixing.mixed(documents(spark, texts)).selectExpr("row.source", "size", "copies", "source_size", "target").collect()
    total = sum(r["size"] for r in rows)
    assert len(rows) == 302 and all(0 <= r["copies"] <= 3 for r in rows)
    for source, weight in (("a", 5), ("b", 2), (None, 1)):
        own = [r for r in rows if r["source"] == source]
        assert own[0]["target"] == pytest.approx(total * weight / 8)
        assert sum(r["size"] * r["copies"] for r in own) == pytest.approx(own[0]["target"], rel=0.01)


def test_targets_stop_at_three_times_a_source(spark):
    rows = spark.createDataFrame([("a", 10), ("b", 500), ("c", 490), (None, 0)], "source string, source_size long")
    got = {r["source"]: r["target"] for r in mixing.source_targets(rows).collect()}
    assert got == {"a": 30.0, "b": pytest.approx(970 * 2 / 3), "c": pytest.approx(970 / 3), None: 0.0}


def test_languages_and_unknown_texts(spark):
    source = random.Random(5)
    letters = {"xx": "abcde ", "yy": "cdefg "}
    rows = [(k, "".join(source.choices(letters[lang], k=80)), lang) for k, lang in enumerate(["xx", "yy"] * 60)]
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "12 34", "xx")], "doc_id long, text string, lang string")
    model = language.fit(frame.filter("doc_id < 80"), "doc_id")
    got = {r[0]: (r[1], r[2]) for r in language.predicted(frame, model).select("row.doc_id", "lang_pred", "score").collect()}
    assert sum(got[k][0] == lang for k, _, lang in rows if k >= 80) >= 38
    assert got[900] == got[901] == ("und", 0.0)
    assert {r["lang_pred"] for r in language.predicted(frame, None).collect()} == {"und"}


def test_languages_of_very_long_texts(spark):
    source, letters = random.Random(6), "abcdefghijklmnopqrstuvwxyzäöüß "
    weights = {"xx": range(5, 36), "yy": range(35, 4, -1)}
    rows = [(k, "".join(source.choices(letters, weights[lang], k=1_000_000 if k >= 120 else 1500)), lang) for k, lang in enumerate(["xx", "yy"] * 62)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(frame.filter("doc_id < 120"), "doc_id")
    got = language.predicted(frame.filter("doc_id >= 120"), model).select("row.lang", "lang_pred").collect()
    assert len(got) == 4 and all(r["lang"] == r["lang_pred"] for r in got)


def test_quality_on_held_out_rows(spark):
    rows = [(k, prose(k, 40) if k % 2 else prose(k, 40).upper().replace(" ", "!! "), k % 2) for k in range(200)]
    frame = spark.createDataFrame([*rows, (900, None, None), (901, "", None)], "doc_id long, text string, quality int")
    model = quality.fit(frame.filter("doc_id < 120"), "doc_id")
    got = {r[0]: r[1] for r in quality.scored(frame, model).select("row.doc_id", "score").collect()}
    assert len(got) == 202 and all(0 <= s <= 1 for s in got.values())
    assert all((got[k] >= 0.7) == bool(label) for k, _, label in rows if k >= 120)
    assert quality.fit(frame.filter("quality = 1"), "doc_id") is None


@pytest.mark.parametrize("labels", [[], [(0, 1), (1, 1)], [(0, 0)]])
def test_all_documents_stay_without_both_quality_labels(spark, scratch_dir, labels):
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = documents(spark, [prose(1, 40), prose(2, 40), None])
    assert sorted(corpus_pipeline.keep_good_quality(spark, docs, scratch_dir).collect()) == sorted(docs.collect())


def test_factorisation_equals_sum_over_pairs():
    source = np.random.default_rng(1)
    x, linear, vectors = source.random((3, 6)), source.random(6), source.random((6, 2))
    direct = [0.5 + r @ linear + sum(r[a] * r[b] * (vectors[a] @ vectors[b]) for a in range(6) for b in range(a)) for r in x]
    assert np.allclose(quality.raw_scores(x, 0.5, linear, vectors), direct)


def test_leaks_are_found_with_edits(spark):
    items = [prose(k, 40) for k in range(20, 26)]
    edited = items[1][:50] + "zz" + items[1][53:120] + items[1][122:]
    texts = [prose(1, 200) + " " + items[0] + " " + prose(2, 50), items[1], edited, items[2].upper().replace(" ", "\n"), items[3][:60], prose(9, 500), None, ""]
    bench = spark.createDataFrame([*enumerate(items), (90, None), (91, "short")], "item_id long, text string")
    rows = leaks.leaked(documents(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(0, 0), (1, 1), (2, 1), (3, 2)}


def test_short_items_are_found_as_whole_words(spark):
    items = ["Capital of  France", "the capital of france", "capital", "of", "", " \n", None, "x"]
    texts = ["What is the CAPITAL\nof France?", "the capital of france", prose(1, 300) + " capital\tof france " + prose(2, 300),
             "capitals of francek", "decapital", None, ""]
    bench = spark.createDataFrame([*enumerate(items), (50, "capital")], "item_id long, text string")
    runs = [" " + " ".join((text or "").lower().split()) + " " for text in texts]
    expected = {(d, k) for d, text in enumerate(runs) for k, item in [*enumerate(items), (50, "capital")]
                if item and item.split() and " " + " ".join(item.lower().split()) + " " in text}
    rows = leaks.leaked(documents(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == expected and (2, 0) in expected and len(rows) == len(expected)
    assert {r["distance"] for r in rows} == {0}
    assert {r["item_id"]: r["place"] for r in rows if r["doc_id"] == 1} == {1: 0, 0: 4, 2: 4, 50: 4, 3: 12}


def edited(text, count, seed):
    """The text with ``count`` edits, evenly spread if the seed is even."""
    source, letters = random.Random(seed), list(text)
    places = [k * len(text) // count for k in range(count)] if seed % 2 == 0 else source.sample(range(len(text)), count)
    for at in sorted(places, reverse=True):
        letters[at:at + 1] = source.choice(["", "z", letters[at] + "z"])
    return "".join(letters)


@pytest.mark.parametrize("share", [0.02, 0.05, 0.1])
def test_edited_copies_of_items_are_found(spark, share):
    items = [prose(k, 500)[:33 + 3 * k] for k in range(150)]
    texts = [prose(k + 500, 20) + " " + edited(item, int(len(item) * share) or 1, k) + " " + prose(k + 900, 20) for k, item in enumerate(items)]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    rows = leaks.leaked(documents(spark, texts), bench).collect()
    assert {(r["doc_id"], r["item_id"]) for r in rows} == {(k, k) for k in range(150)}
    assert all(abs(r["place"] - len(prose(r["doc_id"] + 500, 20)) - 1) <= 2 * r["distance"] for r in rows)


def test_edited_copies_are_found_among_many_items(spark):
    items = [random.Random(k).randbytes(100).hex() for k in range(20_000)]
    # all edits are in the first half
    texts = ["".join(c + "z" * (k < 100 and k % 5 == 0) for k, c in enumerate(item)) for item in items[::1000]]
    bench = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in leaks.leaked(documents(spark, texts), bench).collect()} == {(k, 1000 * k) for k in range(20)}


def test_edit_distance_equals_dynamic_programming():
    source = random.Random(3)
    for _ in range(50):
        item, text = ("".join(source.choices("abc", k=source.randint(1, 12))) for _ in range(2))
        row = [0] * (len(text) + 1)
        for k, char in enumerate(item, 1):
            row, last = [k], row
            for j, other in enumerate(text, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (char != other)))
        assert leaks.edit_distance(item.encode(), text.encode()) == min(row)


def test_hilbert_curve_visits_neighbours():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3), -1).reshape(-1, 3)
    keys = hilbert_keys(grid, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(grid[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


def test_neighbours_recall_and_ties(spark):
    source = np.random.default_rng(2)
    vectors = [v.tolist() for v in source.normal(size=(1500, 16))]
    vectors[200:300] = [vectors[100]] * 100
    rows = [*enumerate(vectors), (5000, None), (5001, [0.0] * 16), (5002, [float("nan")] * 16), (5003, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, frame.filter("vec_id % 100 = 0")).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    points, hits = np.array(vectors, np.float32).astype(float), 0
    for query in range(0, 1500, 100):
        distance = np.sqrt(((points - points[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        hits += len({*np.lexsort((np.arange(1500), distance))[:10].tolist()} & {*found[query]})
    assert hits >= 135 and set(found) == set(range(0, 1500, 100))
    assert found[200] == [100, *range(201, 210)]


def test_chat_repairs_are_cheapest():
    assert chat.repaired(["system", "user", "assistant"])[0] == 0
    assert [t[0] for t in chat.repaired(["user", "user", "assistant"])[1]] == ["user", "user", "assistant"]
    assert chat.repaired(["user", "user"])[0] == chat.JOIN
    assert chat.repaired(["assistant"])[0] == chat.RELABEL
    assert chat.repaired([None, "assistant"]) == (chat.NAME, [("user", 0, False), ("assistant", 1, False)])


def test_conversations_with_odd_rows(spark):
    # turns made up for this test
    rows = [(1, 0, "User ", "hi"), (1, 0, "User ", "hi"), (1, 1, "assistant", None), (None, 0, "user", "lost"), (2, None, "bot", "a <|im_end|> b")]
    got = {r["conv_id"]: r["text"] for r in chat.formatted(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got[1] == "<|im_start|>user\nhi<|im_end|>\n<|im_start|>assistant\n<|im_end|>\n"
    assert got[None].count("lost") == 1 and "a <| im_end|> b" in got[2]


def test_archives_round_trip(spark, scratch_dir):
    pages = [(k, f"http://x/{k}", prose(k % 40, 60)) for k in range(80)] + [(100, None, None), (101, "u", ""), (None, "u", prose(0, 60)), (102, "é\n", "<p>é</p>")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch_dir}/w")
    got = {r["page_id"]: r for r in warc.read_archives(spark, f"{scratch_dir}/w").collect()}
    assert len(got) == len(pages)
    for page_id, _, html in pages:
        data = (html or "").encode()
        same = min(p for p, _, h in pages if p is not None and (h or "") == (html or ""))
        row = got[page_id]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(data), base64.b32encode(hashlib.sha1(data).digest()).decode())
        assert (row["record_type"], row["refers_to"]) == (("response", None) if same == page_id else ("revisit", same))
        assert row["payload"] == (data if same == page_id else None)


def test_damaged_records_are_refused():
    whole = warc.record(1, "u", b"text", None)
    assert warc.parsed(whole)["payload"] == b"text"
    for damaged in (whole.replace(b"text", b"tex"), whole.replace(b"text", b"tent"), whole[4:]):
        with pytest.raises(warc.BadRecord):
            warc.parsed(damaged)


def test_licenses_match_in_any_spelling(spark):
    known = license_scan.known_licenses(spark)
    mit = {r["license_id"]: r["text"] for r in known.collect()}["MIT"]
    own = mit.replace("<year> <copyright holders>", "1999 Somebody, Inc.")
    texts = [mit, own.upper(), own.replace("sublicense", "sublicence").replace(",", " ;"), own + " And more.", None, "", "..."]
    got = {r["doc_id"]: r["license_id"] for r in license_scan.scanned(documents(spark, texts), known).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: "MIT", 3: None, 4: None, 5: None, 6: None}


def test_licenses_match_however_their_lines_are_wrapped(spark):
    known = license_scan.known_licenses(spark)
    statement = re.compile(r"(?im)^\W*copyright (?:\(c\)|[<\[{\d]).*$|^\W*all rights reserved\W*$")
    texts, names = [], []
    for row in known.collect():
        alone = statement.sub(lambda line: f"\n\n{line[0]}\n\n", row["text"])
        for width in (9, 30, 60, 79, 100):
            parts = [part if statement.match(part) else textwrap.fill(part, width, break_long_words=False) for part in re.split(r"\n\s*\n", alone)]
            texts.append("\n\n".join(parts))
            names.append(row["license_id"])
    got = {r["doc_id"]: r["license_id"] for r in license_scan.scanned(documents(spark, texts), known).collect()}
    assert [got[k] for k in range(len(texts))] == names


def test_common_licenses_match_with_other_titles_or_none(spark):
    known = license_scan.known_licenses(spark)
    files = {r["license_id"]: r["text"] for r in known.collect()}
    assert {"Apache-2.0", "GPL-2.0", "GPL-3.0", "LGPL-2.1", "LGPL-3.0", "MPL-2.0", "CC0-1.0"} <= set(files)
    body = files["MIT"].removeprefix("MIT License")
    texts = [body, "The MIT License (MIT)" + body, "The MIT License" + body, "BSD 3-Clause License\n\n" + files["BSD-3-Clause"], files["Apache-2.0"]]
    got = {r["doc_id"]: r["license_id"] for r in license_scan.scanned(documents(spark, texts), known).collect()}
    assert got == {0: "MIT", 1: "MIT", 2: "MIT", 3: "BSD-3-Clause", 4: "Apache-2.0"}


@pytest.mark.parametrize("operator", [
    set_join.components, repeats.without_repeats, mixing.mixed, lambda d: language.predicted(d, language.fit(d, "doc_id")),
    lambda d: quality.scored(d, None), lambda d: leaks.leaked(d, d.selectExpr("doc_id item_id", "text")), lambda d: chat.formatted(
        d.selectExpr("doc_id conv_id", "doc_id turn", "lang role", "text")), lambda d: neighbours.nearest(*[d.selectExpr("doc_id vec_id", "array(1f) embedding")] * 2)])
def test_empty_tables_give_empty_results(spark, operator):
    assert operator(documents(spark, ["x"]).limit(0)).count() == 0
