"""Every stage of the corpus pipeline with repeated rows, null texts and columns of clashing names."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from tests.llm.test_text_operators import prose

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, copies int"


def test_stages_lose_no_document(spark, tmp_path):
    texts = {1: prose(1, 200), 2: None, 3: prose(3, 150), 4: "", 5: prose(5, 90)}
    rows = [(k, text, "en", "a" if k % 2 else None, None if text is None else len(text), "large", 7) for k, text in texts.items()]
    docs = spark.createDataFrame([*rows, rows[0], rows[1]], SCHEMA)
    tables = str(tmp_path)
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(f"{tables}/labels.parquet")
    spark.createDataFrame([(1, prose(99, 30))], "item_id long, text string").write.parquet(f"{tables}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables).checkpoint()
        assert docs.columns == SCHEMA.replace(",", "").split()[::2], name
        copies = 2 if name == "quality" else 1
        assert Counter(r["doc_id"] for r in docs.collect()) == {1: copies, 2: copies, 3: 1, 4: 1, 5: 1}, name
        assert {r["doc_id"]: r["text"] for r in docs.collect()} == texts, name
    mixed = {r["doc_id"]: r for r in corpus_pipeline.mix_sources(spark, docs, tables).collect()}
    assert {2, 4} < set(mixed) <= set(texts)
    assert all(r["size_before"] == "large" and r["copies_before"] == 7 and r["taken"] == r["copies"] * r["size"] for r in mixed.values())
