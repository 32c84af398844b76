"""End-to-end jobs that write tables: wave saves, staging and the script extract.

Outputs are published as new run folders (see :mod:`farebox.sources.publish`):
an earlier run's tables are replaced for readers by the newer complete run,
and nothing is ever deleted.  A job that fails leaves an incomplete run that
readers ignore.
"""

from __future__ import annotations

import json
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.operators.charts import chart_series
from farebox.operators.deliveries import delivery_changes
from farebox.operators.display import format_report
from farebox.operators.lookup import routes_dimension
from farebox.operators.recode import build_codebook
from farebox.operators.release import hide_rare_traits
from farebox.operators.screening import repeated_id_rows, with_reasons
from farebox.plans.reports import report_pack
from farebox.plans.topics import (
    DECODED_ANSWERS,
    WEIGHT_COLUMNS,
    access_egress_table,
    age_table,
    script_wide,
    topic_rows,
    transit_mode_table,
    weights_table,
    with_decoded,
)
from farebox.plans.waves import WAVE_2023, WAVES, WaveSpec
from farebox.sources.publish import (
    COMPLETE,
    elected,
    latest_complete,
    mark_complete,
    new_run_path,
    write_text,
)
from farebox.sources.responses import load_responses
from farebox.sources.staging import restage, stage_once
from farebox.sources.workbook import read_sheet

WAVE_TABLES = ("routes", "results", "transit_mode", "access_egress_mode", "age", "weights")
PAGE_TABLES = ("reports", "display", "charts")
# The file that names the saved tables from which pages were built.
SOURCES = "sources.json"
# The sheet of a survey workbook that holds the responses.
RESPONSE_SHEET = "OD_RESULTS"
# What a public file may tell about a rider, most useful first.
PUBLIC_TRAITS = (
    "transit_mode", "age_category", "access_mode_abm", "student_status", "employment_status", "hh_income", "hh_employed",
)


def save_wave(responses: DataFrame, network: DataFrame, spec: WaveSpec, output: str) -> DataFrame:
    """Derive and write a wave's six tables; return its topic rows.

    Required columns are checked before any row is read.  The responses are
    loaded and written once as ``results``; the four topic tables are then
    derived from the written copy, each scan pruned to the columns it needs,
    and written as concurrent jobs.
    The run is marked complete only after all six tables are written.  The
    returned rows (one per ``transit_mode`` row, other topics beside it) are
    derived from the written ``results`` and ``routes``.
    """
    saved = _written_tables(responses.sparkSession, write_wave(responses, network, spec, output))
    return topic_rows(saved["results"], spec, saved["routes"], reject_ambiguous=False)


def write_wave(responses: DataFrame, network: DataFrame, spec: WaveSpec, output: str) -> str:
    """Write a wave's six tables (see :func:`save_wave`) and return the folder of the run."""
    spark = responses.sparkSession
    loaded = load_responses(responses, spec)
    run = new_run_path(output)
    routes_dimension(network).write.parquet(f"{run}/routes")
    loaded.write.parquet(f"{run}/results")
    results = spark.read.parquet(f"{run}/results")
    routes = spark.read.parquet(f"{run}/routes")
    topics = {
        "transit_mode": transit_mode_table(results, routes, spec),
        "access_egress_mode": access_egress_table(results, spec),
        "age": age_table(results, spec),
        "weights": weights_table(results, spec),
    }
    # The four topic tables are independent jobs over the written results;
    # submitting them together lets the scheduler run them side by side.
    with ThreadPoolExecutor(max_workers=len(topics)) as pool:
        writes = [pool.submit(df.write.parquet, f"{run}/{name}") for name, df in topics.items()]
        for write in writes:
            write.result()
    mark_complete(spark, run)
    return run


def _written_tables(spark: SparkSession, run: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{run}/{name}") for name in WAVE_TABLES}


def saved_wave_tables(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """The six tables of the newest complete wave run under ``output``."""
    run = latest_complete(spark, output, COMPLETE)
    if run is None:
        raise FileNotFoundError(f"no complete wave run under {output}")
    return _written_tables(spark, run)


def save_waves_from_workbooks(
    spark: SparkSession, workbooks: Mapping[int, str], network: DataFrame, output: str, sheet: str = RESPONSE_SHEET
) -> DataFrame:
    """Save each wave from its folder of workbooks; return the topic rows of all, with ``wave`` in front.

    ``workbooks`` maps a wave's year to its folder.  Every workbook needs the
    response sheet with the wave's required columns, and only the wave's
    columns are decoded.  The sheets are decoded once, while the responses are
    written; all topic tables come from the written copy.
    """

    def save(year: int) -> DataFrame:
        spec = WAVES[year]
        responses = read_sheet(spark, workbooks[year], sheet, spec.columns, spec.required_columns)
        saved = save_wave(responses, network, spec, f"{output.rstrip('/')}/{year}")
        return saved.select(F.lit(year).cast("int").alias("wave"), "*")

    # A workbook can't be split, so a wave's last ones leave cores idle; the other wave's fill them.
    with ThreadPoolExecutor(max_workers=len(workbooks)) as pool:
        return reduce(DataFrame.unionByName, pool.map(save, workbooks))


def publish_waves(responses: Mapping[int, DataFrame], network: DataFrame, output: str) -> DataFrame:
    """Save the waves and publish all their report pages together, built from the saved tables alone.

    The pages' rows (``reports``), display text (``display``) and chart series
    (``charts``) are written as one run, each dealt to folders by wave and
    report, with a file that names the saved tables they were built from.  The
    run counts only once all of it is written, so readers see the pages of one
    snapshot.  Returns the report rows as written.

    Every saved response counts with its own weights: pages are computed from
    whole saved rows, never by matching IDs, which repeat.
    """
    spark = network.sparkSession
    base = output.rstrip("/")
    sources = {year: write_wave(rows, network, WAVES[year], f"{base}/waves/{year}") for year, rows in responses.items()}
    packs = []
    for year, source in sources.items():
        saved = _written_tables(spark, source)
        packs.append(report_pack(saved["results"], WAVES[year], saved["routes"]).select(F.lit(year).cast("int").alias("wave"), "*"))
    run = new_run_path(f"{base}/pages")
    # The pages are a few dozen rows; one file per page is enough.
    reduce(DataFrame.unionByName, packs).repartition("wave", "report").write.partitionBy("wave", "report").parquet(f"{run}/reports")
    reports = _pages(spark, run, "reports")
    format_report(reports).repartition("wave", "report").write.partitionBy("wave", "report").parquet(f"{run}/display")
    chart_series(reports, keep=("wave", "report")).repartition("wave", "report").write.partitionBy("wave", "report").parquet(f"{run}/charts")
    write_text(spark, f"{run}/{SOURCES}", json.dumps(sources))
    mark_complete(spark, run)
    return reports


def _pages(spark: SparkSession, run: str, kind: str) -> DataFrame:
    pages = spark.read.parquet(f"{run}/{kind}")
    return pages.select(F.col("wave").cast("int").alias("wave"), F.col("report").cast("string").alias("report"), *pages.columns[:-2])


def published_pages(spark: SparkSession, output: str) -> dict[str, DataFrame]:
    """``reports``, ``display`` and ``charts`` of the newest complete publication under ``output``."""
    run = latest_complete(spark, f"{output.rstrip('/')}/pages", COMPLETE)
    if run is None:
        raise FileNotFoundError(f"no complete publication under {output}")
    return {kind: _pages(spark, run, kind) for kind in PAGE_TABLES}


def screen_waves(responses: Mapping[int, DataFrame], output: str) -> DataFrame:
    """Write each wave's accepted and set-aside responses; return ``wave, ID, reasons`` of those set aside.

    ``accepted`` holds rows as loaded, ``set_aside`` all columns and the
    reasons (see :func:`farebox.operators.screening.with_reasons`).  Together
    they are the whole table.  The repeated IDs are written first, so Spark
    knows how many there are when it plans to match them.
    """
    run = new_run_path(output)
    aside = []
    for year, rows in responses.items():
        spark, spec, folder = rows.sparkSession, WAVES[year], f"{run}/{year}"
        loaded = load_responses(rows, spec)
        repeated_id_rows(loaded).write.parquet(f"{folder}/repeated_ids")
        screened = with_reasons(loaded, spec, spark.read.parquet(f"{folder}/repeated_ids"))
        screened.where(F.size("reasons") == 0).drop("reasons").write.parquet(f"{folder}/accepted")
        screened.where(F.size("reasons") > 0).write.parquet(f"{folder}/set_aside")
        aside.append(spark.read.parquet(f"{folder}/set_aside").select(F.lit(year).cast("int").alias("wave"), "ID", "reasons"))
    mark_complete(spark, run)
    return reduce(DataFrame.unionByName, aside)


def accepted_responses(spark: SparkSession, output: str, year: int) -> DataFrame:
    """A wave's accepted responses of the newest complete screening under ``output``."""
    run = latest_complete(spark, output, COMPLETE)
    if run is None:
        raise FileNotFoundError(f"no complete screening under {output}")
    return spark.read.parquet(f"{run}/{year}/accepted")


def stage_responses(responses: DataFrame, staging: str, spec: WaveSpec = WAVE_2023) -> DataFrame:
    """Loaded responses staged once under ``staging``; later calls read the copy."""
    return stage_once(load_responses(responses, spec), staging)


def refresh_staged(responses: DataFrame, staging: str, spec: WaveSpec = WAVE_2023) -> DataFrame:
    """Replace the staged responses by a new delivery of the sheet; return what changed per response ID.

    See :func:`farebox.operators.deliveries.delivery_changes`.  If nothing was
    staged yet, every ID counts as added.
    """
    spark = responses.sparkSession
    delivery = load_responses(responses, spec)
    earlier = elected(spark, staging)
    before = spark.read.schema(delivery.schema).parquet(earlier) if earlier else delivery.limit(0)
    return delivery_changes(before, restage(delivery, staging), new_run_path(f"{staging.rstrip('/')}/changes"))


def release_responses(responses: DataFrame, network: DataFrame, dictionary: DataFrame, output: str) -> DataFrame:
    """Write the 2023 responses as a table fit for the public and return it.

    One row per response with both weights and, of :data:`PUBLIC_TRAITS`, as
    many as enough riders share (see :func:`farebox.operators.release.hide_rare_traits`);
    weighted totals stay as they are.
    """
    spark = responses.sparkSession
    answers = with_decoded(load_responses(responses, WAVE_2023), build_codebook(dictionary), list(DECODED_ANSWERS))
    rows = topic_rows(answers, WAVE_2023, routes_dimension(network), keep=tuple(DECODED_ANSWERS))
    run = new_run_path(output)
    hide_rare_traits(rows.select("ID", *PUBLIC_TRAITS, *WEIGHT_COLUMNS), PUBLIC_TRAITS, f"{run}/steps").write.parquet(f"{run}/responses")
    mark_complete(spark, run)
    return spark.read.parquet(f"{run}/responses")


def extract_script(
    responses: DataFrame,
    network: DataFrame,
    dictionary: DataFrame,
    staging: str,
    output: str,
) -> DataFrame:
    """The script job: stage responses once, decode answers, write the wide table.

    The routes dimension and the codebook are rebuilt on every run; the
    responses come from the staged copy.  The wide table is written as a new
    run under ``output`` and returned as read back from it.
    """
    spark = responses.sparkSession
    staged = stage_once(
        load_responses(responses, WAVE_2023, required=tuple(WAVE_2023.coded_columns)), staging
    )
    wide = script_wide(staged, routes_dimension(network), build_codebook(dictionary))
    run = new_run_path(output)
    wide.write.parquet(run)
    return spark.read.parquet(run)
