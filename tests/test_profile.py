"""Rider profiles and the precision of changes, against plain counts over the same rows."""

from __future__ import annotations

import math
from collections import defaultdict

from farebox.plans import catalog
from farebox.plans.topics import topic_rows
from farebox.plans.waves import WAVES
from farebox.sources.responses import load_responses
from farebox.sources.tables import SurveyFolder


def _topics(spark, folder, year):
    tables = SurveyFolder(spark, folder)
    return topic_rows(load_responses(tables.responses(year), WAVES[year]), WAVES[year], catalog.routes_dimension(tables.network())).collect()


def test_shares_within_a_mode_add_up_and_equal_a_plain_count(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    counts, weights, sums = defaultdict(int), defaultdict(float), defaultdict(float)
    for row in _topics(spark, folder, 2023):
        if row.transit_mode and row.age_category:
            counts[row.transit_mode, row.age_category] += 1
            weights[row.transit_mode, row.age_category] += row.linked_weight or 0
    profile = catalog.rider_profile_2023(spark, folder).collect()
    ages = [r for r in profile if r.topic == "age_category"]
    assert {(r.transit_mode, r.label): r.unweighted_count for r in ages} == counts
    assert all(math.isclose(r.linked_weight_count, weights[r.transit_mode, r.label], abs_tol=1e-9) for r in ages)
    for r in profile:
        sums[r.topic, r.transit_mode] += r.unweighted_percent
    assert len({topic for topic, _ in sums}) == 6 and all(math.isclose(total, 1) for total in sums.values())


def test_standard_errors_equal_a_sum_over_the_responses(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    variance = defaultdict(float)
    for year in WAVES:
        rows = [(r.age_category, r.linked_weight) for r in _topics(spark, folder, year) if r.age_category and r.linked_weight is not None]
        total = sum(w for _, w in rows)
        for label in {label for label, _ in rows}:
            share = sum(w for own, w in rows if own == label) / total
            variance[label] += sum((w * ((own == label) - share)) ** 2 for own, w in rows) / total**2
    found = [r for r in catalog.wave_change_precision(spark, folder).collect() if r.report == "age"]
    changes = {r.label: r.linked_change for r in catalog.compare_age_waves(spark, folder).collect()}
    assert len(found) == len(changes)
    for r in found:
        assert math.isclose(r.standard_error, math.sqrt(variance[r.label]), abs_tol=1e-12)
        assert math.isclose(r.linked_change, changes[r.label], abs_tol=1e-12)
        assert math.isclose(r.high - r.low, 2 * 1.96 * r.standard_error, abs_tol=1e-12)
