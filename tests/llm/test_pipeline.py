"""Stages of the corpus pipeline on small rows made up here."""

from __future__ import annotations

from collections import Counter

from corpus_pipeline import drop_near_duplicates, mix
from farebox.llm.mixing import mix_sources


def test_a_text_that_shares_its_id_with_a_copy_stays(spark):
    rows = [(3, "one two three four five six"), (5, "one two three four five six"), (5, "a text of its own"), (5, "a text of its own"), (7, None), (8, "")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = drop_near_duplicates(spark, documents, "").collect()
    assert sorted(map(tuple, kept), key=str) == [(3, rows[0][1]), (5, rows[2][1]), (7, None), (8, "")]


def test_mixed_documents_stand_in_reading_order(spark):
    rows = [(i, f"a b c {i}", "large" if i % 10 else "small") for i in range(2000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string")
    places = {(r.doc_id, r["pass"]): (r["pass"], r.block_order) for r in mix_sources(documents).collect()}
    seen: Counter[int] = Counter()
    order = []
    for row in mix(spark, documents, "").collect():
        order.append(places[row.doc_id, seen[row.doc_id]])
        seen[row.doc_id] += 1
    assert order == sorted(places.values()) and max(seen.values()) > 1
