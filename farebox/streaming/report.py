"""Keep a wave report current while responses arrive as a stream.

The stream is reduced to the report's running state: per key value (the
transit mode, null included) the number of rows, of complete rows and the
weight sums.  That state lives in Spark's state store and is checkpointed
with every batch, so a restart continues from the last committed batch
without losing or recounting a row.  After each batch the full state (a
handful of rows) is turned into the report and published as a new complete
run; readers take the newest one.  Earlier runs stay where they are (one
small file each); the storage's retention rules decide how long.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from farebox.operators.frequency import DEFAULT_WEIGHTS, finish_frequency, key_aggregates
from farebox.operators.lookup import routes_dimension
from farebox.plans.reports import TOPICS, shows_empty_levels, topic_levels
from farebox.plans.topics import topic_rows
from farebox.plans.waves import WAVE_2023, WaveSpec
from farebox.sources.publish import latest_complete, new_run_path
from farebox.sources.responses import load_responses, response_schema


def report_stream(
    spark: SparkSession,
    source: str,
    network: DataFrame,
    output: str,
    checkpoint: str,
    topic: str = "transit_mode",
    spec: WaveSpec = WAVE_2023,
    files_per_batch: int | None = None,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the streaming report over response files arriving in ``source``.

    ``network`` is read whole (a static side, broadcast into the stream).  A
    used route with several dimension rows fails the query, as in the batch
    report.  ``files_per_batch`` bounds each micro-batch; without it
    the first batch takes the whole backlog of files at once.
    """
    reader = spark.readStream.schema(response_schema(spec))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    loaded = load_responses(reader.parquet(source), spec)
    t = TOPICS[topic]
    routes = routes_dimension(network) if t.needs_routes else None
    rows = topic_rows(loaded, spec, routes, reject_ambiguous=True, groups=t.groups)
    state = key_aggregates(rows, t.key, DEFAULT_WEIGHTS, t.complete_over)
    levels = topic_levels(topic, spec)
    include_empty = shows_empty_levels(topic, spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        report = finish_frequency(
            batch,
            levels,
            DEFAULT_WEIGHTS,
            include_empty=include_empty,
            key_required=t.key in t.complete_over,
        )
        report.coalesce(1).write.parquet(new_run_path(output))

    writer = (
        state.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def latest_report(spark: SparkSession, output: str) -> DataFrame:
    """The most recently published report under ``output``."""
    run = latest_complete(spark, output)
    if run is None:
        raise FileNotFoundError(f"no report published under {output} yet")
    return spark.read.parquet(run)
