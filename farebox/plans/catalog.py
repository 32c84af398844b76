"""Ready-made survey queries over a folder of survey tables.

Each function takes a Spark session and a folder holding ``responses_2015``,
``responses_2023``, ``route_network`` and ``data_dictionary`` (one Parquet
dataset each) and returns a lazy DataFrame.  Jobs that write (staging and
saving) place their output under the session's ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from farebox.functions.parse import first_timestamp
from farebox.operators.align import align_on_key
from farebox.operators.charts import chart_series
from farebox.operators.compare import change_precision, compare_waves
from farebox.operators.display import format_report
from farebox.operators.frequency import DEFAULT_WEIGHTS, frequency_table
from farebox.operators.lookup import routes_dimension, routes_for_display
from farebox.operators.quality import (
    codebook_conflicts as find_codebook_conflicts,
    completeness,
    dimension_conflicts,
    repeated_ids,
    route_counts,
    unknown_codes,
    unlisted_answers,
)
from farebox.operators.quality import unmatched_routes as find_unmatched_routes
from farebox.operators.recode import build_codebook, codebook_levels
from farebox.plans.jobs import extract_script, publish_waves, release_responses, save_wave, screen_waves, stage_responses
from farebox.plans.reports import TOPICS, report_pack, rider_profile, same_mix_change, wave_report
from farebox.plans.topics import (
    DECODED_ANSWERS,
    TOPIC_COLUMNS,
    access_egress_table,
    age_table,
    decoded_table,
    route_column,
    script_age_columns,
    script_age_table,
    script_route_table,
    topic_rows,
    transit_mode_table,
    weight_columns,
    weights_table,
    with_decoded,
)
from farebox.plans.waves import (
    ABM_ACCESS_CLASSES,
    AGE_BANDS,
    LIFE_STAGES,
    SCRIPT_AGE_BANDS,
    SHARED_EGRESS_LEVELS,
    TRANSIT_MODES,
    WAVE_2023,
    WAVES,
)
from farebox.sources.publish import source_tag, work_location
from farebox.sources.responses import load_responses
from farebox.sources.tables import SurveyFolder


def _loaded(spark: SparkSession, folder: str, year: int) -> DataFrame:
    return load_responses(SurveyFolder(spark, folder).responses(year), WAVES[year])


def _routes(spark: SparkSession, folder: str) -> DataFrame:
    return routes_dimension(SurveyFolder(spark, folder).network())


def _codebook(spark: SparkSession, folder: str) -> DataFrame:
    return build_codebook(SurveyFolder(spark, folder).dictionary())


# --- loading and dimensions -------------------------------------------------


def load_responses_2015(spark: SparkSession, folder: str) -> DataFrame:
    """The 2015 response sheet as text, missing-value text as null."""
    return _loaded(spark, folder, 2015)


def load_responses_2023(spark: SparkSession, folder: str) -> DataFrame:
    """The 2023 response sheet as text, missing-value text as null."""
    return _loaded(spark, folder, 2023)


def routes(spark: SparkSession, folder: str) -> DataFrame:
    """The routes dimension: route → transit mode, plus the supplement routes.

    Displayed with the network routes ascending and the supplement after
    them in its listed order.
    """
    return routes_for_display(SurveyFolder(spark, folder).network())


def codebook(spark: SparkSession, folder: str) -> DataFrame:
    """The data dictionary as code → label rows in sheet order."""
    return _codebook(spark, folder)


# --- topic tables ------------------------------------------------------------


def transit_mode_2015(spark: SparkSession, folder: str) -> DataFrame:
    return transit_mode_table(_loaded(spark, folder, 2015), _routes(spark, folder), WAVES[2015])


def transit_mode_2023(spark: SparkSession, folder: str) -> DataFrame:
    return transit_mode_table(_loaded(spark, folder, 2023), _routes(spark, folder), WAVES[2023])


def access_egress_2015(spark: SparkSession, folder: str) -> DataFrame:
    return access_egress_table(_loaded(spark, folder, 2015), WAVES[2015])


def access_egress_2023(spark: SparkSession, folder: str) -> DataFrame:
    return access_egress_table(_loaded(spark, folder, 2023), WAVES[2023])


def age_2015(spark: SparkSession, folder: str) -> DataFrame:
    return age_table(_loaded(spark, folder, 2015), WAVES[2015])


def age_2023(spark: SparkSession, folder: str) -> DataFrame:
    return age_table(_loaded(spark, folder, 2023), WAVES[2023])


def weights_2015(spark: SparkSession, folder: str) -> DataFrame:
    return weights_table(_loaded(spark, folder, 2015), WAVES[2015])


def weights_2023(spark: SparkSession, folder: str) -> DataFrame:
    return weights_table(_loaded(spark, folder, 2023), WAVES[2023])


def script_route(spark: SparkSession, folder: str) -> DataFrame:
    return script_route_table(_loaded(spark, folder, 2023), _routes(spark, folder))


def script_age(spark: SparkSession, folder: str) -> DataFrame:
    return script_age_table(_loaded(spark, folder, 2023))


def income(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_table(_loaded(spark, folder, 2023), _codebook(spark, folder), ["hh_income"])


def employment(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_table(
        _loaded(spark, folder, 2023), _codebook(spark, folder), ["employment_status", "hh_employed"]
    )


def student(spark: SparkSession, folder: str) -> DataFrame:
    return decoded_table(_loaded(spark, folder, 2023), _codebook(spark, folder), ["student_status"])


# --- wave reports --------------------------------------------------------------


def _report(spark: SparkSession, folder: str, year: int, topic: str) -> DataFrame:
    routes_df = _routes(spark, folder) if TOPICS[topic].needs_routes else None
    return wave_report(_loaded(spark, folder, year), WAVES[year], topic, routes_df)


def report_transit_mode_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "transit_mode")


def report_transit_mode_2023(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship report: 2023 riders by transit mode, unweighted and weighted."""
    return _report(spark, folder, 2023, "transit_mode")


def report_age_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "age")


def report_age_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "age")


def report_life_stage_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "life_stage")


def report_life_stage_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "life_stage")


def report_access_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "access")


def report_access_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "access")


def report_egress_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "egress")


def report_egress_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "egress")


def report_access_abm_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "access_abm")


def report_access_abm_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "access_abm")


def report_route_2015(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2015, "route")


def report_route_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _report(spark, folder, 2023, "route")


def report_pack_2015(spark: SparkSession, folder: str) -> DataFrame:
    return report_pack(_loaded(spark, folder, 2015), WAVES[2015], _routes(spark, folder))


def report_pack_2023(spark: SparkSession, folder: str) -> DataFrame:
    return report_pack(_loaded(spark, folder, 2023), WAVES[2023], _routes(spark, folder))


# --- script reports ------------------------------------------------------------


def _script_age_report(spark: SparkSession, folder: str, key: str, levels) -> DataFrame:

    loaded = _loaded(spark, folder, 2023)
    cols = {**script_age_columns(), **weight_columns(WAVE_2023)}
    rows = loaded.select(*[c.alias(n) for n, c in cols.items()])
    return frequency_table(
        rows, key, levels, DEFAULT_WEIGHTS, ("age", "hhts_age", "yas") + tuple(DEFAULT_WEIGHTS)
    )


def report_script_age_2023(spark: SparkSession, folder: str) -> DataFrame:

    return _script_age_report(spark, folder, "hhts_age", SCRIPT_AGE_BANDS)


def report_script_life_stage_2023(spark: SparkSession, folder: str) -> DataFrame:

    return _script_age_report(spark, folder, "yas", LIFE_STAGES)


def _decoded_report(spark: SparkSession, folder: str, key: str, topic: tuple[str, ...]) -> DataFrame:

    loaded = _loaded(spark, folder, 2023)
    book = _codebook(spark, folder)
    rows = with_decoded(loaded, book, list(topic))
    weights = weight_columns(WAVE_2023)
    rows = rows.select(*topic, *[c.alias(n) for n, c in weights.items()])
    levels = codebook_levels(book, DECODED_ANSWERS[key][1])
    return frequency_table(rows, key, levels, DEFAULT_WEIGHTS, topic + tuple(DEFAULT_WEIGHTS))


def report_income_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_report(spark, folder, "hh_income", ("hh_income",))


def report_employment_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_report(spark, folder, "employment_status", ("employment_status", "hh_employed"))


def report_hh_employed_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_report(spark, folder, "hh_employed", ("employment_status", "hh_employed"))


def report_student_2023(spark: SparkSession, folder: str) -> DataFrame:
    return _decoded_report(spark, folder, "student_status", ("student_status",))


# --- charts, display forms and comparisons --------------------------------------


def chart_age_2015(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_age_2015(spark, folder))


def chart_age_2023(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_age_2023(spark, folder))


def chart_transit_mode_2015(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_transit_mode_2015(spark, folder))


def chart_transit_mode_2023(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_transit_mode_2023(spark, folder))


def chart_access_2015(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_access_2015(spark, folder))


def chart_access_2023(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_access_2023(spark, folder))


def chart_access_abm_2015(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_access_abm_2015(spark, folder))


def chart_access_abm_2023(spark: SparkSession, folder: str) -> DataFrame:
    return chart_series(report_access_abm_2023(spark, folder))


def formatted_age_2015(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_age_2015(spark, folder))


def formatted_age_2023(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_age_2023(spark, folder))


def formatted_transit_mode_2015(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_transit_mode_2015(spark, folder))


def formatted_transit_mode_2023(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_transit_mode_2023(spark, folder))


def formatted_access_2015(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_access_2015(spark, folder))


def formatted_access_2023(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_access_2023(spark, folder))


def formatted_access_abm_2015(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_access_abm_2015(spark, folder))


def formatted_access_abm_2023(spark: SparkSession, folder: str) -> DataFrame:
    return format_report(report_access_abm_2023(spark, folder))


def compare_transit_mode_waves(spark: SparkSession, folder: str) -> DataFrame:
    return compare_waves(
        report_transit_mode_2015(spark, folder), report_transit_mode_2023(spark, folder), TRANSIT_MODES
    )


def compare_access_abm_waves(spark: SparkSession, folder: str) -> DataFrame:
    return compare_waves(
        report_access_abm_2015(spark, folder), report_access_abm_2023(spark, folder), ABM_ACCESS_CLASSES
    )


def compare_age_waves(spark: SparkSession, folder: str) -> DataFrame:
    return compare_waves(report_age_2015(spark, folder), report_age_2023(spark, folder), AGE_BANDS)


def compare_egress_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Egress shares of both waves over the levels that both questionnaires offer."""
    return compare_waves(
        report_egress_2015(spark, folder), report_egress_2023(spark, folder), tuple(SHARED_EGRESS_LEVELS), SHARED_EGRESS_LEVELS
    )


def compare_route_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Responses and boardings by route in both waves; a wave that lacks a route has nulls for it.

    The routes come from the answers alone, so routes that the network lacks
    are kept and none counts twice.
    """
    waves = []
    for year in (2015, 2023):
        spec = WAVES[year]
        rows = _loaded(spark, folder, year).select(
            route_column(spec).alias("route"), weight_columns(spec)["unlinked_weight"].alias("weight")
        )
        waves.append(rows.groupBy("route").agg(
            F.count(F.lit(1)).alias(f"responses_{year}"), F.coalesce(F.sum("weight"), F.lit(0.0)).alias(f"boardings_{year}")
        ))
    return align_on_key(*waves, key="route").select(
        "route", "responses_2015", "responses_2023", "boardings_2015", "boardings_2023",
        (F.col("boardings_2023") - F.col("boardings_2015")).alias("boardings_change"),
    )


def wave_change_precision(spark: SparkSession, folder: str) -> DataFrame:
    """Standard error and 95 % interval of each change in linked share between the waves."""
    levels = {"age": AGE_BANDS, "transit_mode": TRANSIT_MODES, "access_abm": ABM_ACCESS_CLASSES}
    squares = {"squared_linked_weight": F.col("linked_weight") * F.col("linked_weight")}
    packs = [
        report_pack(_loaded(spark, folder, year), WAVES[year], _routes(spark, folder), tuple(levels), squares) for year in (2015, 2023)
    ]
    return change_precision(*packs, levels, "linked_weight", *squares)


def rider_profile_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Age, access class, income, work and study of the riders of each transit mode."""
    return rider_profile(_loaded(spark, folder, 2023), WAVE_2023, _routes(spark, folder), _codebook(spark, folder))


def access_change_same_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of the change in access to transit remains with the same mix of ages and transit modes."""
    return same_mix_change(*[topic_rows(_loaded(spark, folder, year), WAVES[year], _routes(spark, folder)) for year in (2015, 2023)])


# --- data-quality checks -----------------------------------------------------------


def duplicate_response_ids(spark: SparkSession, folder: str) -> DataFrame:
    """IDs on more than one row per wave, telling exact repeats from conflicts."""
    return repeated_ids(_loaded(spark, folder, 2015), 2015).unionByName(
        repeated_ids(_loaded(spark, folder, 2023), 2023)
    )


def route_dimension_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Routes with several dimension rows, and how many responses name them."""
    usage = {}
    for year in (2015, 2023):
        parsed = _loaded(spark, folder, year).select(route_column(WAVES[year]).alias("route"))
        usage[f"responses_{year}"] = route_counts(parsed)
    return dimension_conflicts(_routes(spark, folder), usage, TRANSIT_MODES)


def unmatched_routes(spark: SparkSession, folder: str) -> DataFrame:
    """Surveyed routes without a mode from the dimension, per wave."""
    routes_df = _routes(spark, folder)
    parts = []
    for year in (2015, 2023):
        spec = WAVES[year]
        rows = _loaded(spark, folder, year).select(
            route_column(spec).alias("route"),
            weight_columns(spec)["unlinked_weight"].alias("unlinked_weight"),
        )
        parts.append(find_unmatched_routes(rows, routes_df, year))
    return parts[0].unionByName(parts[1])


def unlisted_mode_answers(spark: SparkSession, folder: str) -> DataFrame:
    """Access and egress answers that match no declared level, per wave and column."""
    parts = []
    for year in (2015, 2023):
        spec = WAVES[year]
        parts.append(
            unlisted_answers(
                _loaded(spark, folder, year),
                year,
                {spec.access_column: spec.access_levels, spec.egress_column: spec.egress_levels},
            )
        )
    return parts[0].unionByName(parts[1])


def unparsed_dates_2015(spark: SparkSession, folder: str) -> DataFrame:
    """2015 date texts that are no date, with their responses and weight."""
    spec = WAVES[2015]
    loaded = _loaded(spark, folder, 2015)
    parsed = first_timestamp(F.col(spec.date_column), spec.date_formats, False, spec.date_column)
    unparsed = F.when(F.col(spec.date_column).isNotNull() & parsed.value.isNull(), F.col(spec.date_column))
    weights = weight_columns(spec)
    # Grouping every row (parsed dates fall in one null group) checks both
    # weights of every row, as the weights table does, in the same single pass.
    weight = F.struct(weights["unlinked_weight"].alias("unlinked"), weights["linked_weight"].alias("linked"))
    loaded = loaded.withColumn("__weights", weight)
    grouped = loaded.groupBy(unparsed.alias("date_text")).agg(
        F.count(F.lit(1)).alias("responses"),
        F.coalesce(F.sum("__weights.unlinked"), F.lit(0.0)).alias("unlinked_weight"),
        F.count("__weights.linked").alias("__linked"),
    )
    return grouped.where(F.col("date_text").isNotNull() & (F.col("__linked") >= 0)).drop("__linked")


def unknown_codes_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Coded 2023 answers that the data dictionary does not decode."""
    coded = {c: c[: -len("_CODE")] for c in WAVE_2023.coded_columns}
    return unknown_codes(_loaded(spark, folder, 2023), _codebook(spark, folder), coded)


def topic_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Filled rows and weight per derived column and wave."""
    routes_df = _routes(spark, folder)
    parts = []
    for year in (2015, 2023):
        rows = topic_rows(_loaded(spark, folder, year), WAVES[year], routes_df, reject_ambiguous=True)
        parts.append(completeness(rows, year, [c for c in TOPIC_COLUMNS if c != "ID"]))
    return parts[0].unionByName(parts[1])


def codebook_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Dictionary fields that list one code or one label twice."""
    return find_codebook_conflicts(_codebook(spark, folder))


# --- jobs that write ------------------------------------------------------------------


def wave_2015_save(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2015 wave's six tables under the session's shared folder."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "waves", f"2015-{source_tag(tables.path('responses_2015'))}")
    return save_wave(tables.responses(2015), tables.network(), WAVES[2015], output)


def wave_2023_save(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2023 wave's six tables under the session's shared folder."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "waves", f"2023-{source_tag(tables.path('responses_2023'))}")
    return save_wave(tables.responses(2023), tables.network(), WAVES[2023], output)


def _staging_for(spark: SparkSession, tables: SurveyFolder) -> str:

    return work_location(spark, "staged", f"responses_2023-{source_tag(tables.path('responses_2023'))}")


def stage_responses_2023(spark: SparkSession, folder: str) -> DataFrame:
    """The loaded 2023 responses, staged once per source and read from the copy."""
    tables = SurveyFolder(spark, folder)
    return stage_responses(tables.responses(2023), _staging_for(spark, tables))


def script_extract_2023(spark: SparkSession, folder: str) -> DataFrame:
    """The script job's wide table, written under the session's shared folder."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "script", f"wide-{source_tag(tables.path('responses_2023'))}")
    return extract_script(
        tables.responses(2023), tables.network(), tables.dictionary(), _staging_for(spark, tables), output
    )


def publish_saved_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Save both waves and publish every report page from the saved tables."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "published", source_tag(tables.folder))
    return publish_waves({year: tables.responses(year) for year in (2015, 2023)}, tables.network(), output)


def screen_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Responses of both waves to set aside before saving, with the reasons."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "screened", source_tag(tables.folder))
    return screen_waves({year: tables.responses(year) for year in (2015, 2023)}, output)


def public_release_2023(spark: SparkSession, folder: str) -> DataFrame:
    """Write the 2023 responses without identifiers or traits that few riders share."""
    tables = SurveyFolder(spark, folder)
    output = work_location(spark, "released", source_tag(tables.path("responses_2023")))
    return release_responses(tables.responses(2023), tables.network(), tables.dictionary(), output)


# --- further reports ------------------------------------------------------------------


def report_trip_purpose_2015(spark: SparkSession, folder: str) -> DataFrame:
    """2015 riders by trip purpose, as answered, with both weights and footers.

    The questionnaire declares no purpose vocabulary, so the levels are the
    purposes that occur, in ascending order; a valid row needs a purpose and
    both weights.
    """
    spec = WAVES[2015]
    weights = weight_columns(spec)
    rows = _loaded(spark, folder, 2015).select(
        F.col("TRIP_PURPOSE").alias("trip_purpose"), *[c.alias(n) for n, c in weights.items()]
    )
    return frequency_table(rows, "trip_purpose", None, DEFAULT_WEIGHTS, ("trip_purpose",) + DEFAULT_WEIGHTS)


def compare_life_stage_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Youth, adult and senior shares of both waves side by side."""
    return compare_waves(report_life_stage_2015(spark, folder), report_life_stage_2023(spark, folder), LIFE_STAGES)


def report_survey_language_2023(spark: SparkSession, folder: str) -> DataFrame:
    """2023 riders by interview language as recorded, with both weights.

    Languages are listed as they occur, ascending; a valid row needs a
    language and both weights.
    """
    rows = _loaded(spark, folder, 2023).select(
        F.col("SURVEY_LANGUAGE").alias("survey_language"),
        *[c.alias(n) for n, c in weight_columns(WAVE_2023).items()],
    )
    return frequency_table(rows, "survey_language", None, DEFAULT_WEIGHTS, ("survey_language",) + DEFAULT_WEIGHTS)


def _interview_month_report(spark: SparkSession, folder: str, year: int) -> DataFrame:
    spec = WAVES[year]
    stamp = first_timestamp(F.col(spec.date_column), spec.date_formats, spec.strict_dates, spec.date_column)
    rows = _loaded(spark, folder, year).select(
        F.date_format(stamp.column(), "yyyy-MM").alias("interview_month"),
        *[c.alias(n) for n, c in weight_columns(spec).items()],
    )
    return frequency_table(rows, "interview_month", None, DEFAULT_WEIGHTS, ("interview_month",) + DEFAULT_WEIGHTS)


def report_interview_month_2015(spark: SparkSession, folder: str) -> DataFrame:
    """2015 riders by interview month (``yyyy-MM``), showing fieldwork and late interviews.

    Dates are read as in the 2015 age topic; unreadable dates count as a
    missing month.
    """
    return _interview_month_report(spark, folder, 2015)


def report_interview_month_2023(spark: SparkSession, folder: str) -> DataFrame:
    """2023 riders by interview month (``yyyy-MM``); an unreadable date fails the job."""
    return _interview_month_report(spark, folder, 2023)
