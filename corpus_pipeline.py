"""From raw documents to packed training sequences, in five stages.

Each stage takes the session, the documents that the stage before it kept, and
the folder that holds the other tables.  All but the last return the columns
of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.llm.jaccard_join import similar_groups
from farebox.llm.mixing import mix_sources
from farebox.llm.packing import pack_sequences
from farebox.llm.quality_rules import apply_quality_rules
from farebox.llm.site_lines import drop_site_boilerplate
from farebox.llm.storage import keep


def reject_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the quality rules; good labelled ones are the trusted text."""
    trusted = spark.read.parquet(f"{sf_dir}/labels.parquet").where("quality = 1")
    return apply_quality_rules(docs, trusted).where("kept").select(docs.columns)


def drop_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without lines that recur across their source, with their new lengths."""
    return drop_site_boilerplate(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that of the smallest id, of each group sharing 80 % of their runs of five words.

    Rows are told apart by id and text, so that one which shares only its id with a copy stays.
    """
    keyed = docs.withColumn("_key", F.xxhash64("doc_id", "text"))
    groups = similar_groups(keyed.select(F.col("_key").alias("doc_id"), "text")).select(F.col("doc_id").alias("_key"), "component_id").distinct()
    first = keyed.select("_key", "doc_id").join(groups, "_key").groupBy("component_id").agg(F.min(F.struct("doc_id", "_key")).alias("first"))
    return keyed.join(first.select("first._key"), "_key", "left_semi").dropDuplicates(["_key", "doc_id", "text"]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Every document in reading order, those of small sources repeated so that these weigh more."""
    return mix_sources(docs).orderBy("pass", "block_order", F.xxhash64("source", "doc_id")).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents' tokens in training sequences."""
    return pack_sequences(docs)


STAGES = [
    ("quality rules", reject_poor),
    ("line dedup", drop_boilerplate),
    ("near duplicates", drop_near_duplicates),
    ("source mixing", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; what each keeps is written to the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES[:-1]:
        docs = keep(stage(spark, docs, sf_dir))
    return STAGES[-1][1](spark, docs, sf_dir)
