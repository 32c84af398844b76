"""A Spark session configured for the survey jobs.

The settings matter at cluster scale: adaptive execution sizes shuffle
partitions from runtime statistics (reports shuffle only a few rows per key,
the duplicate-ID check shuffles one digest per response), splits skewed join
partitions, and turns joins whose runtime size is small into broadcasts.
The checkpoint folder must be shared by every executor: staging, saved
waves and streaming progress live under it.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_CONF: Mapping[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.files.maxPartitionBytes": "128m",
    "spark.sql.parquet.filterPushdown": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.showConsoleProgress": "false",
}


def survey_session(
    app_name: str = "farebox",
    master: str | None = None,
    checkpoint_dir: str | None = None,
    extra: Mapping[str, str] | None = None,
) -> SparkSession:
    """Get or create a session with :data:`RECOMMENDED_CONF` applied.

    ``checkpoint_dir`` is set only when the cluster names none, so a
    cluster-wide ``spark.checkpoint.dir`` always wins.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(extra or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if checkpoint_dir and not spark.conf.get("spark.checkpoint.dir", None):
        # Kept as a setting too: Spark adds a folder of its own per session to the
        # path below, where a later session wouldn't find staged tables.
        spark.conf.set("spark.checkpoint.dir", checkpoint_dir)
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return spark
