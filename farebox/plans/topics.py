"""Topic tables derived from loaded responses, one projection each.

Every topic keeps one row per response row (repeats included) and carries
``ID`` as an ordinary column.  Several topics of the same response row are
computed side by side in one ``select``, so reports never need to re-align
tables on ``ID``, which would be ambiguous when IDs repeat.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.functions.categories import (
    as_category,
    band_by_upper_bounds,
    cut_right_closed,
    map_values,
)
from farebox.functions.parse import (
    decimal_number,
    first_timestamp,
    guarded,
    integer_text,
    whole_number,
)
from farebox.operators.lookup import attach_mode
from farebox.operators.recode import decode_answers
from farebox.plans.waves import (
    ABM_ACCESS_CLASSES,
    AGE_BAND_UPPER_BOUNDS,
    AGE_BANDS,
    LIFE_STAGE_UPPER_BOUNDS,
    LIFE_STAGES,
    SCRIPT_AGE_BANDS,
    SCRIPT_AGE_EDGES,
    SCRIPT_LIFE_STAGE_EDGES,
    TRANSIT_MODES,
    WAVE_2023,
    WaveSpec,
)

TRANSIT_COLUMNS = ("route", "transit_mode")
LEVELS_KEY = "levels"
ACCESS_COLUMNS = ("access_mode", "egress_mode", "access_mode_abm")
AGE_COLUMNS = ("age", "age_category", "age_yas")
WEIGHT_COLUMNS = ("unlinked_weight", "linked_weight")
TOPIC_COLUMNS = ("ID",) + TRANSIT_COLUMNS + ACCESS_COLUMNS + AGE_COLUMNS + WEIGHT_COLUMNS


def category_levels_of(spec: WaveSpec) -> dict[str, tuple[str, ...]]:
    """Ordered levels of each categorical topic column of a wave."""
    return {
        "transit_mode": TRANSIT_MODES,
        "mode": TRANSIT_MODES,
        "access_mode": spec.access_levels,
        "egress_mode": spec.egress_levels,
        "access_mode_abm": ABM_ACCESS_CLASSES,
        "age_category": AGE_BANDS,
        "age_yas": LIFE_STAGES,
        "hhts_age": SCRIPT_AGE_BANDS,
        "yas": LIFE_STAGES,
    }


def named(column: Column, name: str, spec: WaveSpec) -> Column:
    """``column`` named ``name``; a categorical column carries its level order.

    Spark has no ordered category type, so the levels travel as column
    metadata (``{"levels": [...]}``), which Parquet keeps across writes.
    """
    levels = category_levels_of(spec).get(name)
    if levels is None:
        return column.alias(name)
    return column.alias(name, metadata={LEVELS_KEY: list(levels)})


def category_levels(df: DataFrame, column: str) -> list[str] | None:
    """The level order stored on a categorical column, if any."""
    return df.schema[column].metadata.get(LEVELS_KEY)


def route_column(spec: WaveSpec) -> Column:
    """The surveyed route number; a code the wave's parser rejects fails the job."""
    return spec.parse_route(F.col(spec.route_column)).column()


def with_transit_mode(
    loaded: DataFrame,
    routes: DataFrame,
    spec: WaveSpec,
    reject_ambiguous: bool = False,
    out: str = "transit_mode",
) -> DataFrame:
    """Add ``route`` and the route's mode (the wave's default where none)."""
    rows = loaded.withColumn("route", route_column(spec))
    return attach_mode(rows, routes, "route", spec.default_mode, reject_ambiguous, out)


def access_egress_columns(spec: WaveSpec) -> dict[str, Column]:
    """Access and egress as declared levels, and the travel-model access class."""
    access = as_category(F.col(spec.access_column), spec.access_levels)
    egress = as_category(F.col(spec.egress_column), spec.egress_levels)
    return {
        "access_mode": access,
        "egress_mode": egress,
        "access_mode_abm": map_values(access, spec.access_classes),
    }


def age_columns(spec: WaveSpec) -> dict[str, Column]:
    """Age at interview (calendar years, no birthday adjustment) and its bands.

    Age 0 counts as unknown for the bands; negative ages fall in the youngest
    band.  Date texts follow the wave's date policy (null or failure).
    """
    ts = first_timestamp(
        F.col(spec.date_column), spec.date_formats, spec.strict_dates, spec.date_column
    )
    born = integer_text(F.col(spec.birth_year_column), spec.birth_year_column, "int")
    age = guarded((F.year(ts.value) - born.value).cast("int"), ts, born)
    return {
        "age": age,
        "age_category": band_by_upper_bounds(age, AGE_BAND_UPPER_BOUNDS, AGE_BANDS),
        "age_yas": band_by_upper_bounds(age, LIFE_STAGE_UPPER_BOUNDS, LIFE_STAGES),
    }


def weight_columns(spec: WaveSpec) -> dict[str, Column]:
    """Unlinked (boardings) and linked (whole trips) expansion weights.

    The linked weight is used as given, not multiplied by the unlinked one.
    """
    return {
        "unlinked_weight": decimal_number(F.col(spec.unlinked_column), spec.unlinked_column).column(),
        "linked_weight": decimal_number(F.col(spec.linked_column), spec.linked_column).column(),
    }


def _select(df: DataFrame, columns: dict[str, Column], spec: WaveSpec) -> DataFrame:
    return df.select("ID", *[named(c, n, spec) for n, c in columns.items()])


def transit_mode_table(loaded: DataFrame, routes: DataFrame, spec: WaveSpec) -> DataFrame:
    """``ID, route, transit_mode``; a route with k dimension rows gives k rows."""
    rows = with_transit_mode(loaded, routes, spec)
    return rows.select("ID", "route", named(F.col("transit_mode"), "transit_mode", spec))


def access_egress_table(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    return _select(loaded, access_egress_columns(spec), spec)


def age_table(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    return _select(loaded, age_columns(spec), spec)


def weights_table(loaded: DataFrame, spec: WaveSpec) -> DataFrame:
    return _select(loaded, weight_columns(spec), spec)


def topic_rows(
    loaded: DataFrame,
    spec: WaveSpec,
    routes: DataFrame | None = None,
    reject_ambiguous: bool = True,
    groups: tuple[str, ...] = ("access", "age", "weights"),
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Topic columns of each response row side by side.

    ``groups`` picks the column groups besides the transit columns: any of
    ``access``, ``age`` and ``weights``; ``keep`` names columns of ``loaded``
    to carry along.  Without ``routes`` the transit
    columns are left out (and no join runs).  With ``reject_ambiguous`` a
    used route with several dimension rows fails the job instead of
    repeating the response; weighted tables need that.  Catalyst prunes
    whatever a query does not use, down to the Parquet scan.
    """
    builders = {"access": access_egress_columns, "age": age_columns, "weights": weight_columns}
    cols: dict[str, Column] = {}
    for group in groups:
        cols.update(builders[group](spec))
    base = loaded
    lead = ["ID"]
    if routes is not None:
        base = with_transit_mode(loaded, routes, spec, reject_ambiguous)
        lead += ["route", named(F.col("transit_mode"), "transit_mode", spec)]
    return base.select(*lead, *[named(c, n, spec) for n, c in cols.items()], *keep)


# ---------------------------------------------------------------------------
# The script pipeline's topics (2023 only)


def script_route_table(loaded: DataFrame, routes: DataFrame) -> DataFrame:
    """``ID, route, mode``; a used route with several dimension rows fails."""
    rows = with_transit_mode(loaded, routes, WAVE_2023, reject_ambiguous=True, out="mode")
    return rows.select("ID", "route", named(F.col("mode"), "mode", WAVE_2023))


def script_age_columns() -> dict[str, Column]:
    """Age with the household-survey bands of the script (right-closed bins).

    The birth year must be a whole number (``1985.0`` reads as 1985).  Its
    bands deliberately keep the script's labels: ``17-18`` for age 18 and
    ``25-34`` for ages 19 to 34.
    """
    spec = WAVE_2023
    ts = first_timestamp(F.col(spec.date_column), spec.date_formats, True, spec.date_column)
    born = whole_number(F.col(spec.birth_year_column), spec.birth_year_column)
    age = guarded((F.year(ts.value).cast("bigint") - born.value), ts, born)
    return {
        "age": age,
        "hhts_age": cut_right_closed(age, SCRIPT_AGE_EDGES, SCRIPT_AGE_BANDS),
        "yas": cut_right_closed(age, SCRIPT_LIFE_STAGE_EDGES, LIFE_STAGES),
    }


def script_age_table(loaded: DataFrame) -> DataFrame:
    return _select(loaded, script_age_columns(), WAVE_2023)


# Decoded answers of the script: output column → (code column, variable).
DECODED_ANSWERS: dict[str, tuple[str, str]] = {
    "hh_income": ("INCOME_CODE", "INCOME"),
    "employment_status": ("EMPLOYMENT_STATUS_CODE", "EMPLOYMENT_STATUS"),
    "hh_employed": ("EMPLOYED_IN_HH_CODE", "EMPLOYED_IN_HH"),
    "student_status": ("STUDENT_STATUS_CODE", "STUDENT_STATUS"),
}


def with_decoded(loaded: DataFrame, codebook: DataFrame, outputs: list[str]) -> DataFrame:
    """Add decoded answer columns."""
    return decode_answers(loaded, codebook, {out: DECODED_ANSWERS[out] for out in outputs})


def decoded_table(loaded: DataFrame, codebook: DataFrame, outputs: list[str]) -> DataFrame:
    return with_decoded(loaded, codebook, outputs).select("ID", *outputs)


def script_wide(loaded: DataFrame, routes: DataFrame, codebook: DataFrame) -> DataFrame:
    """One row per response row with six topic groups as struct columns.

    One scan of the responses and broadcast lookups only: the response rows
    are never shuffled.
    """
    rows = with_transit_mode(loaded, routes, WAVE_2023, reject_ambiguous=True, out="mode")
    rows = with_decoded(rows, codebook, list(DECODED_ANSWERS))
    age = script_age_columns()
    weights = weight_columns(WAVE_2023)
    return rows.select(
        "ID",
        F.struct(F.col("route"), F.col("mode")).alias("route"),
        F.struct(age["age"].alias("age"), age["hhts_age"].alias("hhts_age"), age["yas"].alias("yas")).alias("age"),
        F.struct(F.col("hh_income")).alias("income"),
        F.struct(F.col("employment_status"), F.col("hh_employed")).alias("employment"),
        F.struct(F.col("student_status")).alias("student"),
        F.struct(
            weights["unlinked_weight"].alias("unlinked_weight"),
            weights["linked_weight"].alias("linked_weight"),
        ).alias("weight"),
    )
