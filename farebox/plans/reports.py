"""Survey reports: weighted frequency tables of one topic of one wave.

Each report scans the responses once (pruned to the columns it needs),
computes its topic in the same projection as the weights, and aggregates with
a partial (map-side) aggregation.  Reports on the transit mode or route join
the routes dimension by broadcast and fail when a route that responses use
has several dimension rows, because those responses would otherwise be
counted, and weighted, more than once.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.operators.frequency import (
    DEFAULT_WEIGHTS,
    Levels,
    Page,
    all_present,
    finish_pages,
    frequency_table,
)
from farebox.operators.literal import literal_table
from farebox.operators.recode import codebook_levels
from farebox.operators.reweight import mix_factors
from farebox.plans.topics import (
    ACCESS_COLUMNS,
    AGE_COLUMNS,
    DECODED_ANSWERS,
    TRANSIT_COLUMNS,
    WEIGHT_COLUMNS,
    topic_rows,
    with_decoded,
)
from farebox.plans.waves import (
    ABM_ACCESS_CLASSES,
    AGE_BANDS,
    LIFE_STAGES,
    TRANSIT_MODES,
    WaveSpec,
)


@dataclass(frozen=True)
class Topic:
    """What a wave report tabulates: its key, the columns a valid row needs,
    and the topic column groups it reads."""

    key: str
    complete_over: tuple[str, ...]
    needs_routes: bool = False
    groups: tuple[str, ...] = ("weights",)


TOPICS: dict[str, Topic] = {
    "transit_mode": Topic("transit_mode", TRANSIT_COLUMNS + WEIGHT_COLUMNS, True),
    "route": Topic("route", TRANSIT_COLUMNS + WEIGHT_COLUMNS, True),
    "age": Topic("age_category", AGE_COLUMNS + WEIGHT_COLUMNS, groups=("age", "weights")),
    "life_stage": Topic("age_yas", AGE_COLUMNS + WEIGHT_COLUMNS, groups=("age", "weights")),
    "access": Topic("access_mode", ACCESS_COLUMNS + WEIGHT_COLUMNS, groups=("access", "weights")),
    "egress": Topic("egress_mode", ACCESS_COLUMNS + WEIGHT_COLUMNS, groups=("access", "weights")),
    "access_abm": Topic("access_mode_abm", ACCESS_COLUMNS + WEIGHT_COLUMNS, groups=("access", "weights")),
}


def topic_levels(topic: str, spec: WaveSpec) -> Levels:
    """Declared levels of a topic in report order (``None``: occurring values)."""
    return {
        "transit_mode": TRANSIT_MODES,
        "route": None,
        "age": AGE_BANDS,
        "life_stage": LIFE_STAGES,
        "access": spec.access_levels,
        "egress": spec.egress_levels,
        "access_abm": ABM_ACCESS_CLASSES,
    }[topic]


def shows_empty_levels(topic: str, spec: WaveSpec) -> bool:
    """Whether unobserved levels get zero rows: the 2015 access class page lists all six."""
    return topic == "access_abm" and spec.year == 2015


def wave_report(
    loaded: DataFrame,
    spec: WaveSpec,
    topic: str,
    routes: DataFrame | None = None,
) -> DataFrame:
    """The frequency table of one topic of one wave."""
    t = TOPICS[topic]
    if t.needs_routes and routes is None:
        raise ValueError(f"the {topic} report needs the routes dimension")
    rows = topic_rows(loaded, spec, routes if t.needs_routes else None, reject_ambiguous=True, groups=t.groups)
    return frequency_table(
        rows,
        t.key,
        topic_levels(topic, spec),
        DEFAULT_WEIGHTS,
        t.complete_over,
        include_empty=shows_empty_levels(topic, spec),
    )


def report_pack(
    loaded: DataFrame,
    spec: WaveSpec,
    routes: DataFrame,
    topics: Sequence[str] = ("age", "transit_mode", "access", "access_abm"),
    more_weights: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Several report pages of one wave in one job, tagged by ``report``.

    The responses are scanned once: each row is expanded into one
    ``(report, key, complete)`` entry per page before the partial
    aggregation, and all pages are finished together from that one small
    aggregated result, with windows partitioned by page.  The job fails,
    returning nothing, if any page fails.  ``more_weights`` adds weights made
    from the topic columns, with a count and a percent column each.
    """
    if any(TOPICS[t].key == "route" for t in topics):
        raise ValueError("the route report orders routes by number; run it on its own")
    groups = tuple(dict.fromkeys(g for name in topics for g in TOPICS[name].groups))
    needs_routes = any(TOPICS[name].needs_routes for name in topics)
    rows = topic_rows(loaded, spec, routes if needs_routes else None, reject_ambiguous=True, groups=groups)
    rows = rows.withColumns(dict(more_weights or {}))
    weights = (*WEIGHT_COLUMNS, *(more_weights or ()))
    entries = F.array(
        *[
            F.struct(
                F.lit(name).alias("report"),
                F.col(TOPICS[name].key).cast("string").alias("key"),
                all_present(TOPICS[name].complete_over).alias("complete"),
            )
            for name in topics
        ]
    )
    expanded = rows.select(F.explode(entries).alias("e"), *weights).select("e.*", *weights)
    aggregates = expanded.groupBy("report", "key").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("complete")).alias("complete_rows"),
        *[F.coalesce(F.sum(F.col(w)), F.lit(0.0)).alias(f"sum_{i}") for i, w in enumerate(weights)],
    )
    pages = [
        Page(
            name,
            topic_levels(name, spec),
            include_empty=shows_empty_levels(name, spec),
            key_required=TOPICS[name].key in TOPICS[name].complete_over,
        )
        for name in topics
    ]
    return finish_pages(aggregates, pages, weights)


def rider_profile(loaded: DataFrame, spec: WaveSpec, routes: DataFrame, codebook: DataFrame) -> DataFrame:
    """Who rides each transit mode: several topics by mode, unweighted and under both weights.

    One row per ``topic``, ``transit_mode`` and ``label`` that occur together.
    Shares are those of a label among all labels of its topic within its mode,
    null where these add up to nothing.  The responses are scanned once and
    added up before anything is shuffled.
    """
    topics = {"age_category": AGE_BANDS, "access_mode_abm": ABM_ACCESS_CLASSES}
    levels = literal_table(
        loaded.sparkSession,
        [(topic, label, i + 1) for topic, labels in topics.items() for i, label in enumerate(labels)],
        [("topic", "string"), ("label", "string"), ("ordinal", "int")],
    )
    for topic, (_, variable) in DECODED_ANSWERS.items():
        levels = levels.unionByName(codebook_levels(codebook, variable).withColumn("topic", F.lit(topic)))
    rows = topic_rows(with_decoded(loaded, codebook, list(DECODED_ANSWERS)), spec, routes, keep=tuple(DECODED_ANSWERS))
    entries = F.array(*[
        F.struct(F.lit(topic).alias("topic"), F.col(topic).cast("string").alias("label")) for topic in (*topics, *DECODED_ANSWERS)
    ])
    counted = (
        rows.select("transit_mode", *WEIGHT_COLUMNS, F.explode(entries).alias("e")).select("e.*", "transit_mode", *WEIGHT_COLUMNS)
        .groupBy("topic", "transit_mode", "label")
        .agg(
            F.count(F.lit(1)).alias("unweighted_count"),
            *[F.coalesce(F.sum(w), F.lit(0.0)).alias(f"{w}_count") for w in WEIGHT_COLUMNS],
        )
        .where("transit_mode IS NOT NULL AND label IS NOT NULL")
    )
    within = Window.partitionBy("topic", "transit_mode")
    measures = [c for name in ("unweighted", *WEIGHT_COLUMNS) for c in (
        F.col(f"{name}_count"),
        F.try_divide(F.col(f"{name}_count"), F.sum(f"{name}_count").over(within)).alias(f"{name}_percent"),
    )]
    return counted.join(levels, ["topic", "label"]).select("topic", "transit_mode", "ordinal", "label", *measures)


def same_mix_change(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """How the linked shares of the access classes change, as they are and with the later wave's riders.

    Both inputs are topic rows.  Complete rows with a linked weight above zero
    count; later rows of an age band or transit mode without earlier rows
    don't.  ``adjusted_share_2015`` weights the earlier rows so that their
    shares by age band and by transit mode are the later wave's.

    Each wave is added up to one row per combination of declared levels, a few
    hundred at most whatever its size; factors are fitted to these.
    """
    levels = AGE_BANDS, TRANSIT_MODES, ABM_ACCESS_CLASSES
    places = [{label: place for place, label in enumerate(labels)} for labels in levels]
    waves = []
    for rows in (earlier, later):
        weight = F.when(F.col("linked_weight") > 0, F.col("linked_weight"))
        # All rows are grouped, and both weights read, so that a bad answer on any row fails the job.
        cells = rows.groupBy("age_category", "transit_mode", "access_mode_abm").agg(F.sum(weight).alias("weight"), F.count("unlinked_weight").alias("read"))
        sums = np.zeros([len(labels) for labels in levels])
        for *key, weight, _ in cells.collect():
            if weight is not None and None not in key:
                sums[tuple(own[label] for own, label in zip(places, key))] = weight
        waves.append(sums)
    old, new = waves
    new = new * (old.sum(axis=(1, 2)) > 0)[:, None, None] * (old.sum(axis=(0, 2)) > 0)[None, :, None]
    measures = np.full((3, len(ABM_ACCESS_CLASSES)), None)
    if new.any():
        total = new.sum()
        ages, modes = mix_factors(old.sum(axis=2), new.sum(axis=(1, 2)) / total, new.sum(axis=(0, 2)) / total)
        adjusted = old * ages[:, None, None] * modes[None, :, None]
        measures = np.array([w.sum(axis=(0, 1)) / w.sum() for w in (old, adjusted, new)])
    shares = literal_table(
        earlier.sparkSession,
        [(place + 1, label, *own) for place, (label, own) in enumerate(zip(ABM_ACCESS_CLASSES, measures.T.tolist()))],
        [("ordinal", "int"), ("label", "string"), ("share_2015", "double"), ("adjusted_share_2015", "double"), ("share_2023", "double")],
    )
    return shares.select(
        "*",
        (F.col("share_2023") - F.col("share_2015")).alias("change"),
        (F.col("share_2023") - F.col("adjusted_share_2015")).alias("adjusted_change"),
    )
