"""Document operators on small rows made up here, odd ones included."""

from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from farebox.llm.jaccard_join import similar_groups
from farebox.llm.licences import scan_licences
from farebox.llm.mixing import mix_sources
from farebox.llm.packing import END_OF_DOCUMENT, choose_cuts, default_tokenizer, pack_sequences
from farebox.llm.quality_classifier import isotonic, score_quality
from farebox.llm.quality_rules import apply_quality_rules, ratio_weights, text_measures
from farebox.llm.site_lines import drop_site_boilerplate

SCHEMA = "doc_id long, text string, source string, weight int"


def _words(seed, count):
    chosen = random.Random(seed)
    return ["".join(chosen.choices("abcdefgh", k=5)) for _ in range(count)]


def _documents(spark, texts):
    """Texts with ids from 0, and a column whose name clashes with a result's."""
    return spark.createDataFrame([(i, text, f"s{i % 2}", 1) for i, text in enumerate(texts)], SCHEMA)


def _near_copies():
    base = _words(1, 120)
    texts = [" ".join(base), " ".join(base).upper(), None, "", "one two", "one two", " ".join(_words(2, 60))]
    for k in range(12):
        changed = list(base)
        for place in range(k, 120, 60 - 4 * k):
            changed[place] = f"x{k}"
        texts.append("\n".join(changed))
    return texts


def _brute_groups(texts, width, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    group = list(range(len(texts)))
    for _ in texts:
        for a, one in enumerate(sets):
            for b, other in enumerate(sets):
                if one and other and 100 * len(one & other) >= percent * len(one | other):
                    group[a] = group[b] = min(group[a], group[b])
    return [(i, len(own), group[i]) for i, own in enumerate(sets)]


@pytest.mark.parametrize(("width", "percent"), [(4, 85), (5, 80)])
def test_similar_groups_equal_those_of_all_pairs(spark, width, percent):
    texts = _near_copies()
    found = similar_groups(_documents(spark, texts), width, percent).orderBy("doc_id").collect()
    assert [tuple(r) for r in found] == _brute_groups(texts, width, percent)


def test_no_documents_give_no_rows(spark):
    none = _documents(spark, ["x"]).where("false")
    assert similar_groups(none).count() == scan_licences(none).count() == pack_sequences(none).count() == 0
    assert mix_sources(none).count() == drop_site_boilerplate(none).count() == 0


def test_licence_phrases_are_found_at_their_words(spark):
    texts = ["A CC-BY text, cc by", None, "General public\nlicense", "general license public", "all rights reservedé",
             "Licensed under the Apache License, Version 2.0."]
    rows = scan_licences(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels, r.labels) for r in rows] == [
        (6, 2, 1, 4, "cc-by", "cc-by"), (0, 0, None, None, "", ""), (3, 1, 0, 0, "gpl", "gpl"), (3, 0, None, None, "", ""),
        (3, 0, None, None, "", ""), (8, 0, None, None, "", "apache-2.0"),
    ]


def test_quality_measures(spark):
    eight = " ".join(_words(3, 8))
    texts = [f"{eight} {eight} tail", None, "a\n \na\na #*", " ".join(_words(4, 40))]
    documents = _documents(spark, texts)
    rows = apply_quality_rules(documents, documents.where("doc_id = 3")).orderBy("doc_id").collect()
    assert [(r.n_words, r.n_symbols, r.n_dup_lines, r.n_repeat_words, r.base_failed) for r in rows] == [
        (17, 0, 0, 16, True), (0, 0, 0, 0, True), (4, 2, 1, 0, True), (40, 0, 0, 0, False),
    ]
    assert rows[3].kept and rows[0].word_chars == 84


def test_every_trusted_document_counts(spark):
    documents = spark.range(25_000).select(F.col("id").alias("doc_id"), F.concat(F.lit("w"), "id").alias("text"))
    assert set(ratio_weights(documents, documents).first()["weights"]) == {0.0}


def test_repeated_windows_equal_a_plain_count(spark):
    chosen = random.Random(5)
    texts = [" ".join(chosen.choices("ab", k=chosen.randrange(40))) for _ in range(60)]
    texts += [" ".join(_words(k, 30) + _words(k, k) + _words(k + 99, 9)) for k in range(5, 12)]
    wanted = []
    for text in texts:
        words = text.split()
        windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
        wanted.append(len({i + k for i, window in enumerate(windows) if windows.count(window) > 1 for k in range(8)}))
    rows = text_measures(_documents(spark, texts)).orderBy("doc_id").collect()
    assert [r.n_repeat_words for r in rows] == wanted and any(wanted) and not all(wanted)


def test_lines_of_many_pages_go_and_null_texts_stay(spark):
    rows = [(i, f"menu\nown {i}\n", None, 0) for i in range(10)] + [(10, None, None, 0), (11, "menu", "small", 0)]
    found = drop_site_boilerplate(spark.createDataFrame(rows, SCHEMA), ratio=0.5).orderBy("doc_id").collect()
    assert [r.text for r in found] == [f"own {i}\n" for i in range(10)] + [None, "menu"]


def test_boilerplate_equals_a_plain_count(spark):
    chosen = random.Random(8)
    rows = []
    for i in range(400):
        lines = [f" line {chosen.randrange(40)} " if chosen.random() < 0.3 else f"own {i} {k}" for k in range(chosen.randrange(6))]
        rows.append((i, "\n".join(lines), chosen.choice(["a", "a", "b", None, f"small {i % 9}"]), "x", "y"))
    rows += [(400 + i, "only page\nof its site", f"single {i}", "x", "y") for i in range(2)] + [(402, "word " * 300_000, "a", "x", "y")]
    pages = {}
    for _, text, site, *_ in rows:
        pages.setdefault(site, set()).add(text)
    carrying = {site: Counter(line for text in own for line in {line.strip() for line in text.split("\n")}) for site, own in pages.items()}
    wanted = {}
    for i, text, site, *_ in rows:
        kept = [line for line in text.split("\n") if not line.strip() or not (
            carrying[site][line.strip()] >= 2 and carrying[site][line.strip()] > 0.1 * len(pages[site])
        )]
        wanted[i] = "\n".join(kept)
    # The last two columns bear names that the operator uses itself.
    documents = spark.createDataFrame(rows, "doc_id long, text string, source string, site string, boilerplate string")
    found = drop_site_boilerplate(documents, ratio=0.1)
    assert found.columns == [*documents.columns, "dropped_lines"]
    assert {r.doc_id: r.text for r in found.collect()} == wanted and wanted[400] == rows[400][1]


def test_mixing_reads_all_and_small_sources_more_often(spark):
    rows = [(i, "a b c d", "large" if i % 10 else None, 0) for i in range(2000)]
    documents = spark.createDataFrame(rows, SCHEMA).withColumn("_name", F.lit("x")).withColumn("_part", F.lit(1))
    found = mix_sources(documents, entropy_share=1.0, max_repeats=3.0)
    assert found.columns == ["doc_id", "text", "source", "_name", "_part", "pass", "block_order", "weight"]
    counts = {r["source"]: (r["count"], r["ids"]) for r in found.groupBy("source").agg(F.count("*").alias("count"), F.count_distinct("doc_id").alias("ids")).collect()}
    assert counts["large"] == (1800, 1800) and counts[None][1] == 200 and 590 <= counts[None][0] <= 610


def test_packed_pieces_join_to_each_documents_ids(spark):
    from tokenizers import Tokenizer

    texts = [" ".join(_words(k, 900)) + ". End!" for k in range(6)] + [None, "", "Don't  stop***, ÉCOLE <|endoftext|>\n3x"]
    texts += ["\u09b9\u09df, \u0915\u095c, KAP\u0130. caf\u00e9! e\u0301; a1?"]
    tokenizer = Tokenizer.from_file(default_tokenizer())
    ids = [np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, END_OF_DOCUMENT], "<u4") for text in texts]
    wanted = [len(own) for own in ids]
    pieces = pack_sequences(_documents(spark, texts)).toPandas()
    assert pieces.groupby("doc_id")["length"].sum().tolist() == wanted
    assert pieces.groupby("doc_id")["doc_tokens"].max().tolist() == wanted
    assert all(zlib.crc32(ids[p.doc_id][p.start : p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    for _, own in pieces.sort_values("offset").groupby("sequence_id"):
        assert own["offset"].tolist() == [0, *own["length"].cumsum().tolist()[:-1]] and own["length"].sum() <= 2048


def test_cuts_prefer_document_ends():
    assert choose_cuts(np.array([50]), np.array([64, 128, 192]), 64) == [64, 128]


def test_scores_tell_noise_from_prose_and_need_labels(spark):
    texts = [" ".join(_words(k, 50)) if k % 2 else " ".join(w.upper() + "!!" for w in _words(k, 50)) for k in range(300)] + [None]
    documents = _documents(spark, texts)
    labels = documents.select("doc_id", (F.col("doc_id") % 2).cast("int").alias("quality"))
    rows = score_quality(documents, labels).where("held_out and doc_id < 300").collect()
    assert rows and all(r.predicted == r.doc_id % 2 for r in rows)
    assert {r.score for r in score_quality(documents, labels.where("quality = 1")).collect()} == {0.5}


def test_isotonic_fit_pools_what_falls():
    assert isotonic(np.array([0.0, 1.0, 0.0, 1.0]), np.ones(4)).tolist() == [0.0, 0.5, 0.5, 1.0]
