"""Corpus jobs over the tables of a folder; each takes a session and the folder."""

from __future__ import annotations

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.jaccard_join import similar_groups
from farebox.llm.licences import scan_licences
from farebox.llm.main_text import extract_main_text
from farebox.llm.mixing import mix_sources
from farebox.llm.neighbours import nearest
from farebox.llm.packing import pack_sequences
from farebox.llm.personal_data import KINDS, find_personal_data
from farebox.llm.quality_classifier import score_quality
from farebox.llm.quality_rules import apply_quality_rules
from farebox.llm.site_lines import drop_site_boilerplate
from farebox.llm.vector_codes import code_vectors
from farebox.llm.warc import archive_pages


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One of the folder's Parquet tables."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is to be labelled good."""
    return score_quality(table(spark, folder, "documents"), table(spark, folder, "labels"))


def licence_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in each document."""
    return scan_licences(table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of each web page."""
    return extract_main_text(table(spark, folder, "pages"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    vectors = table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), 20)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Measures of each document and whether the quality rules keep it; good labelled documents are the trusted ones."""
    trusted = table(spark, folder, "labels").where("quality = 1")
    return apply_quality_rules(table(spark, folder, "documents"), trusted).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "ratio"
    )


def page_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Each page's record in newly written web archives."""
    return archive_pages(table(spark, folder, "pages"))


def mixing_schedule(spark: SparkSession, folder: str) -> DataFrame:
    """When and how often training reads each document, so that small sources weigh more."""
    return mix_sources(table(spark, folder, "documents")).select("doc_id", "source", "pass", "block_order", "weight")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least 85 % of their runs of four words."""
    return similar_groups(table(spark, folder, "documents"), width=4, percent=85)


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without the lines that their source repeats on many pages."""
    return drop_site_boilerplate(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document's tokens stand in training sequences."""
    return pack_sequences(table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """How much personal data each document holds and where, words that disclose it included."""
    of_kinds = lambda *kinds: F.filter("spans", lambda s: s["kind"].isin(*kinds))
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return find_personal_data(table(spark, folder, "documents")).select(
        "doc_id",
        *(F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in KINDS),
        F.sha2(listed(of_kinds(*KINDS)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def vector_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector's code and how far it is off, with the total for its label."""
    rows, codebooks = code_vectors(table(spark, folder, "embeddings"))
    entries = ",".join(str(x) for own in codebooks for entry in own for x in entry)
    totals = rows.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error"))
    return rows.join(totals, F.col("label").eqNullSafe(F.col("_label"))).select(
        "vec_id",
        F.array_join(F.transform("codes", lambda code: F.lpad(F.lower(F.hex(code)), 2, "0")), "").alias("code"),
        "error", "label_error", F.lit(sha256(entries.encode()).hexdigest()).alias("codebooks_sha256"),
    )
