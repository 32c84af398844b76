"""Weighting one survey to another's mix: against scaling rows and columns in turn, and over the responses themselves."""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pytest

from farebox.operators.reweight import mix_factors
from farebox.plans import catalog
from farebox.plans.topics import topic_rows
from farebox.plans.waves import WAVES
from farebox.sources.responses import load_responses
from farebox.sources.tables import SurveyFolder


def _shares(table):
    return table.sum(axis=1) / table.sum(), table.sum(axis=0) / table.sum()


def test_factors_equal_scaling_in_turn():
    random = np.random.default_rng(5)
    weights, mix = random.uniform(0, 9, (11, 5)) ** 3, random.uniform(0, 9, (11, 5))
    rows, columns = _shares(mix)
    scaled = weights.copy()
    for _ in range(2000):
        scaled *= (rows / scaled.sum(axis=1))[:, None]
        scaled *= columns / scaled.sum(axis=0)
    by_row, by_column = mix_factors(weights, rows, columns)
    found = weights * by_row[:, None] * by_column
    assert np.allclose(found / found.sum(), scaled, atol=1e-9)


@pytest.mark.parametrize("weights, rows, columns", [
    ([[1, 1], [0, 1]], [0.5, 0.5], [0.5, 0.5]),  # the upper right cell can only shrink
    ([[1, 2], [3, 4]], [1, 0], [0.25, 0.75]),  # a category that isn't wanted
    ([[1e-9, 5], [7, 1e6]], [0.9, 0.1], [0.9, 0.1]),
])
def test_factors_give_unusual_mixes(weights, rows, columns):
    by_row, by_column = mix_factors(np.array(weights, float), np.array(rows, float), np.array(columns, float))
    found = np.array(weights) * by_row[:, None] * by_column
    for got, asked in zip(_shares(found), (rows, columns)):
        assert np.abs(got - asked).max() <= 1e-10


def test_an_impossible_mix_fails():
    with pytest.raises(ValueError, match="no factors"):
        mix_factors(np.array([[1.0, 0.0], [1.0, 1.0]]), np.array([0.8, 0.2]), np.array([0.5, 0.5]))


def test_access_changes_equal_weighting_each_response(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    tables, waves = SurveyFolder(spark, folder), {}
    for year, spec in WAVES.items():
        rows = topic_rows(load_responses(tables.responses(year), spec), spec, catalog.routes_dimension(tables.network())).collect()
        waves[year] = [
            [r.age_category, r.transit_mode, r.access_mode_abm, r.linked_weight] for r in rows
            if r.age_category and r.transit_mode and r.access_mode_abm and (r.linked_weight or 0) > 0
        ]
    known = [{r[k] for r in waves[2015]} for k in (0, 1)]
    waves[2023] = [r for r in waves[2023] if r[0] in known[0] and r[1] in known[1]]

    def shares(rows, k):
        sums = defaultdict(float)
        for row in rows:
            sums[row[k]] += row[3]
        return defaultdict(float, {key: value / sum(sums.values()) for key, value in sums.items()})

    plain = {year: shares(rows, 2) for year, rows in waves.items()}
    for _ in range(60):
        for k in (0, 1):
            now, asked = shares(waves[2015], k), shares(waves[2023], k)
            for row in waves[2015]:
                row[3] *= asked[row[k]] / now[row[k]]
    adjusted = shares(waves[2015], 2)
    for r in catalog.access_change_same_mix(spark, folder).collect():
        assert math.isclose(r.share_2015, plain[2015][r.label], abs_tol=1e-12)
        assert math.isclose(r.adjusted_share_2015, adjusted[r.label], abs_tol=1e-9)
        assert math.isclose(r.adjusted_change, plain[2023][r.label] - adjusted[r.label], abs_tol=1e-9)
