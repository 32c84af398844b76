"""Wave specifications: each survey wave is data, not a class.

A :class:`WaveSpec` names the input columns of one wave and carries its
vocabularies, route parser, default mode and date policy, so that both waves
share a single implementation of every topic and report.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column

from farebox.functions.parse import Checked, route_after_prefix, route_from_token

# Network mode codes and the transit mode each one stands for.
NETWORK_MODE_CODES: Mapping[int, str] = {
    4: "Commuter Rail",
    5: "LRT",
    6: "Rapid",
    7: "Rapid",
    8: "Express",
    9: "Express",
    10: "Local",
}

# Transit mode levels, in report order.
TRANSIT_MODES: tuple[str, ...] = ("Local", "Rapid", "Express", "LRT", "Commuter Rail")

# Hand-entered routes that the network export lacks, with their modes, in the
# order they are appended to the routes dimension.
SUPPLEMENT_ROUTES: tuple[tuple[int, str], ...] = (
    (651, "Local"),
    (652, "Local"),
    (280, "Express"),
    (888, "Local"),
    (891, "Local"),
    (892, "Local"),
    (950, "Express"),
)

# Travel-model (ABM) access classes, in report order.
ABM_ACCESS_CLASSES: tuple[str, ...] = (
    "Walk to transit",
    "Bike to transit",
    "Micromobility to transit",
    "PNR to transit",
    "KNR to transit",
    "TNC to transit",
)

# Eleven age bands of the wave jobs and their exclusive upper bounds.
AGE_BANDS: tuple[str, ...] = (
    "Under 5",
    "5-15",
    "16-17",
    "18-24",
    "25-34",
    "35-44",
    "45-54",
    "55-64",
    "65-74",
    "75-84",
    "85 or Older",
)
AGE_BAND_UPPER_BOUNDS: tuple[int, ...] = (5, 16, 18, 25, 35, 45, 55, 65, 75, 85)

# Life stages of the wave jobs and their exclusive upper bounds.
LIFE_STAGES: tuple[str, ...] = ("Youth", "Adult", "Senior")
LIFE_STAGE_UPPER_BOUNDS: tuple[int, ...] = (18, 65)

# Household-survey age bands of the script job, with right-closed edges.  The
# fourth band is labelled 17-18 and the fifth, 25-34, covers ages 19 to 34;
# both are kept on purpose so the script's published tables stay reproducible.
SCRIPT_AGE_BANDS: tuple[str, ...] = (
    "Under 5",
    "5-15",
    "16-17",
    "17-18",
    "25-34",
    "35-44",
    "45-54",
    "55-64",
    "65-74",
    "75-84",
    "85 or Older",
)
SCRIPT_AGE_EDGES: tuple[float, ...] = (0, 4, 15, 17, 18, 34, 44, 54, 64, 74, 84, float("inf"))
SCRIPT_LIFE_STAGE_EDGES: tuple[float, ...] = (0, 18, 64, float("inf"))

# Names of the three share series of a chart.
CHART_SERIES: tuple[str, ...] = ("Unweighted", "Weighted (Unlinked)", "Weighted (Linked)")

# 2015 access levels, in questionnaire order.
ACCESS_LEVELS_2015: tuple[str, ...] = (
    "Walked",
    "Bike",
    "Was dropped off by someone",
    "Drove alone and parked",
    "Drove or rode with others and parked",
    "Wheelchair",
    "Skateboard",
    "Carshare (i.e. car2go, Zipcar, etc.)",
    "Taxi, Uber, Lyft, etc.",
    "Free Shuttle",
    "Other",
)

# 2015 egress levels, in questionnaire order.
EGRESS_LEVELS_2015: tuple[str, ...] = (
    "Walk",
    "Bike",
    "Be picked up by someone",
    "Get in a parked vehicle and drive alone",
    "Get in a parked vehicle and drive/ride with others",
    "Wheelchair",
    "Skateboard",
    "Carshare (i.e. car2go, Zipcar, etc.)",
    "Taxi, Uber, Lyft, etc.",
    "Free Shuttle",
    "Other",
)

# 2015 access level → travel-model access class (Other has none).
ACCESS_CLASS_2015: Mapping[str, str | None] = {
    "Walked": "Walk to transit",
    "Bike": "Bike to transit",
    "Was dropped off by someone": "KNR to transit",
    "Drove alone and parked": "PNR to transit",
    "Drove or rode with others and parked": "PNR to transit",
    "Wheelchair": "Walk to transit",
    "Skateboard": "Walk to transit",
    "Carshare (i.e. car2go, Zipcar, etc.)": "TNC to transit",
    "Taxi, Uber, Lyft, etc.": "TNC to transit",
    "Free Shuttle": "TNC to transit",
    "Other": None,
}

# 2023 access levels, in questionnaire order.
ACCESS_LEVELS_2023: tuple[str, ...] = (
    "Walk",
    "Wheelchair",
    "Bike (personal)",
    "E-Bike (personal)",
    "E-Bike (shared)",
    "Skateboard",
    "E-scooter (personal)",
    "E-scooter (shared)",
    "Uber, Lyft, etc. (private)",
    "Uber, Lyft, etc. (pool or shared)",
    "Taxi",
    "Was dropped off by someone",
    "Drove alone and parked",
    "Drove or rode with others and parked",
    "Electric vehicle shuttle",
    "Other shuttle",
    "Other",
)

# 2023 egress levels, in questionnaire order.
EGRESS_LEVELS_2023: tuple[str, ...] = (
    "Walk",
    "Wheelchair",
    "Bike (personal)",
    "E-Bike (personal)",
    "E-Bike (shared)",
    "Skateboard",
    "E-scooter (personal)",
    "E-scooter (shared)",
    "Uber, Lyft, etc. (private)",
    "Uber, Lyft, etc. (pool or shared)",
    "Taxi",
    "Be picked up by someone",
    "Get in a parked vehicle & drive alone",
    "Get in a parked vehicle & drive/ride w/others",
    "Electric vehicle shuttle",
    "Other shuttle",
    "Other",
    "Refused/No Answer",
)

# Egress levels that both questionnaires offer: 2015 wording and 2023 wording.
SHARED_EGRESS_LEVELS: dict[str, str] = {
    "Walk": "Walk",
    "Be picked up by someone": "Be picked up by someone",
    "Get in a parked vehicle and drive alone": "Get in a parked vehicle & drive alone",
    "Get in a parked vehicle and drive/ride with others": "Get in a parked vehicle & drive/ride w/others",
    "Wheelchair": "Wheelchair",
    "Skateboard": "Skateboard",
    "Other": "Other",
}

# 2023 access level → travel-model access class (Other has none).
ACCESS_CLASS_2023: Mapping[str, str | None] = {
    "Walk": "Walk to transit",
    "Wheelchair": "Walk to transit",
    "Bike (personal)": "Bike to transit",
    "E-Bike (personal)": "Micromobility to transit",
    "E-Bike (shared)": "Micromobility to transit",
    "Skateboard": "Walk to transit",
    "E-scooter (personal)": "Micromobility to transit",
    "E-scooter (shared)": "Micromobility to transit",
    "Uber, Lyft, etc. (private)": "TNC to transit",
    "Uber, Lyft, etc. (pool or shared)": "TNC to transit",
    "Taxi": "TNC to transit",
    "Was dropped off by someone": "KNR to transit",
    "Drove alone and parked": "PNR to transit",
    "Drove or rode with others and parked": "PNR to transit",
    "Electric vehicle shuttle": "TNC to transit",
    "Other shuttle": "TNC to transit",
    "Other": None,
}

# Line colours written in 2023 route codes, and the route numbers they stand for.
LINE_COLOUR_ROUTES: tuple[tuple[str, str], ...] = (
    ("Blue", "510"),
    ("Orange", "520"),
    ("Green", "530"),
)


def _route_2015(code: Column) -> Checked:
    return route_after_prefix(code, start=2, length=3)


def _route_2023(code: Column) -> Checked:
    return route_from_token(code, LINE_COLOUR_ROUTES, separator="_", position=3)


@dataclass(frozen=True)
class WaveSpec:
    """Everything that differs between survey waves."""

    year: int
    columns: tuple[str, ...]
    id_column: str
    route_column: str
    access_column: str
    egress_column: str
    date_column: str
    birth_year_column: str
    unlinked_column: str
    linked_column: str
    parse_route: Callable[[Column], Checked]
    default_mode: str | None
    date_formats: tuple[str, ...]
    strict_dates: bool
    access_levels: tuple[str, ...]
    egress_levels: tuple[str, ...]
    access_classes: Mapping[str, str | None]
    coded_columns: Mapping[str, str] = field(default_factory=dict)

    @property
    def required_columns(self) -> tuple[str, ...]:
        """Columns the wave jobs read; loading fails early if one is absent."""
        return (
            self.id_column,
            self.route_column,
            self.access_column,
            self.egress_column,
            self.date_column,
            self.birth_year_column,
            self.unlinked_column,
            self.linked_column,
        )


WAVE_2015 = WaveSpec(
    year=2015,
    columns=(
        "ID",
        "ROUTE_SURVEYED_CODE",
        "ACCESS_MODE",
        "EGRESS_MODE",
        "DATE",
        "YEAR_OF_BIRTH",
        "UNLINKED_WEIGHT_FACTOR",
        "FACTOR_TO_EXPAND_TO_LINKED_TRIPS",
        "TRIP_PURPOSE",
        "COMMENTS",
    ),
    id_column="ID",
    route_column="ROUTE_SURVEYED_CODE",
    access_column="ACCESS_MODE",
    egress_column="EGRESS_MODE",
    date_column="DATE",
    birth_year_column="YEAR_OF_BIRTH",
    unlinked_column="UNLINKED_WEIGHT_FACTOR",
    linked_column="FACTOR_TO_EXPAND_TO_LINKED_TRIPS",
    parse_route=_route_2015,
    default_mode="Local",
    date_formats=("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd", "M/d/yyyy"),
    strict_dates=False,
    access_levels=ACCESS_LEVELS_2015,
    egress_levels=EGRESS_LEVELS_2015,
    access_classes=ACCESS_CLASS_2015,
)

WAVE_2023 = WaveSpec(
    year=2023,
    columns=(
        "ID",
        "ROUTE_DIRECTION_CODE",
        "ORIGIN_TRANSPORT",
        "DESTIN_TRANSPORT",
        "DATE_COMPLETED",
        "YEAR_BORN",
        "UNLINKED_WGHT_FCTR",
        "LINKED_WGHT_FCTR",
        "INCOME_CODE",
        "EMPLOYMENT_STATUS_CODE",
        "EMPLOYED_IN_HH_CODE",
        "STUDENT_STATUS_CODE",
        "SURVEY_LANGUAGE",
        "COMMENTS",
    ),
    id_column="ID",
    route_column="ROUTE_DIRECTION_CODE",
    access_column="ORIGIN_TRANSPORT",
    egress_column="DESTIN_TRANSPORT",
    date_column="DATE_COMPLETED",
    birth_year_column="YEAR_BORN",
    unlinked_column="UNLINKED_WGHT_FCTR",
    linked_column="LINKED_WGHT_FCTR",
    parse_route=_route_2023,
    default_mode=None,
    date_formats=("yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd"),
    strict_dates=True,
    access_levels=ACCESS_LEVELS_2023,
    egress_levels=EGRESS_LEVELS_2023,
    access_classes=ACCESS_CLASS_2023,
    # Coded answer column → dictionary variable that decodes it.
    coded_columns={
        "INCOME_CODE": "INCOME",
        "EMPLOYMENT_STATUS_CODE": "EMPLOYMENT_STATUS",
        "EMPLOYED_IN_HH_CODE": "EMPLOYED_IN_HH",
        "STUDENT_STATUS_CODE": "STUDENT_STATUS",
    },
)

WAVES: Mapping[int, WaveSpec] = {2015: WAVE_2015, 2023: WAVE_2023}
