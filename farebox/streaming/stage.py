"""Stage response rows continuously as files arrive.

The file source records in its checkpoint which files each micro-batch read,
and the Parquet sink records in its own metadata log which files each batch
committed.  A restart therefore resumes after the last committed batch: no
arrived row is dropped and none is written twice.  Readers of the staged
folder go through the sink's log, so files of an interrupted batch are never
seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.plans.waves import WAVE_2023, WaveSpec
from farebox.sources.responses import load_responses, response_schema


def stage_stream(
    spark: SparkSession,
    source: str,
    target: str,
    checkpoint: str,
    spec: WaveSpec = WAVE_2023,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start staging the response files arriving in ``source`` into ``target``.

    Each row gets the missing-value rule and keeps the wave's string
    columns; rows are never deduplicated.  With ``available_now`` the query
    processes what has arrived and stops; otherwise it runs every
    ``processing_time``.  ``files_per_batch`` bounds each micro-batch; without it
    the first batch takes the whole backlog of files at once.
    """
    reader = spark.readStream.schema(response_schema(spec))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    loaded = load_responses(reader.parquet(source), spec)
    writer = (
        loaded.writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def staged_rows(spark: SparkSession, target: str, spec: WaveSpec = WAVE_2023) -> DataFrame:
    """The committed rows of a staged folder."""
    return spark.read.schema(response_schema(spec)).parquet(target)
