"""Streaming staging and the streaming report survive a stop and restart."""

from __future__ import annotations

import shutil
import time
from pathlib import Path

from farebox.operators.lookup import routes_dimension
from farebox.plans.reports import wave_report
from farebox.plans.waves import WAVE_2023
from farebox.sources.responses import load_responses
from farebox.sources.tables import SurveyFolder
from farebox.streaming import latest_report, report_stream, stage_stream, staged_rows
from tests.compare import assert_same_rows, spark_rows


def _arrival_files(spark, data_dir, scratch, parts=4):
    pool = f"{scratch}/pool"
    SurveyFolder(spark, str(data_dir / "sf0.001")).responses(2023).repartition(parts).write.parquet(pool)
    return sorted(Path(pool).glob("*.parquet"))


def _arrive(files, source):
    Path(source).mkdir(parents=True, exist_ok=True)
    for f in files:
        shutil.copy(f, Path(source) / f.name)


def test_stage_stream_stop_and_restart_writes_each_row_once(spark, data_dir, scratch):
    files = _arrival_files(spark, data_dir, scratch)
    source, target, checkpoint = f"{scratch}/source", f"{scratch}/staged", f"{scratch}/checkpoint"
    _arrive(files, source)
    query = stage_stream(spark, source, target, checkpoint, files_per_batch=1,
                         available_now=False, processing_time="1 second")
    deadline = time.time() + 120
    while (query.lastProgress is None or query.lastProgress["batchId"] < 0) and time.time() < deadline:
        time.sleep(0.2)
    query.stop()
    stage_stream(spark, source, target, checkpoint, files_per_batch=1).awaitTermination()
    expected = load_responses(SurveyFolder(spark, str(data_dir / "sf0.001")).responses(2023), WAVE_2023)
    assert_same_rows(spark_rows(staged_rows(spark, target)), spark_rows(expected))


def test_report_stream_equals_the_batch_report(spark, data_dir, scratch):
    files = _arrival_files(spark, data_dir, scratch)
    source, output, checkpoint = f"{scratch}/source", f"{scratch}/report", f"{scratch}/checkpoint"
    folder = SurveyFolder(spark, str(data_dir / "sf0.001"))
    for batch in (files[:1], files[1:]):
        _arrive(batch, source)
        report_stream(spark, source, folder.network(), output, checkpoint, files_per_batch=1).awaitTermination()
    batch_report = wave_report(
        load_responses(folder.responses(2023), WAVE_2023), WAVE_2023, "transit_mode", routes_dimension(folder.network())
    )
    assert_same_rows(spark_rows(latest_report(spark, output)), spark_rows(batch_report))


def test_report_stream_of_a_page_with_empty_levels(spark, data_dir, scratch):
    from farebox.plans.waves import WAVE_2015

    folder = SurveyFolder(spark, str(data_dir / "sf0.001"))
    pool = f"{scratch}/pool"
    folder.responses(2015).repartition(3).write.parquet(pool)
    source, output, checkpoint = f"{scratch}/source", f"{scratch}/report", f"{scratch}/checkpoint"
    _arrive(sorted(Path(pool).glob("*.parquet")), source)
    report_stream(
        spark, source, folder.network(), output, checkpoint, topic="access_abm", spec=WAVE_2015, files_per_batch=1
    ).awaitTermination()
    batch_report = wave_report(load_responses(folder.responses(2015), WAVE_2015), WAVE_2015, "access_abm")
    streamed = latest_report(spark, output)
    assert streamed.count() == 8
    assert_same_rows(spark_rows(streamed), spark_rows(batch_report))
