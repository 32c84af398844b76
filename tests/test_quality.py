"""Data-quality checks against brute-force counts over the same rows."""

from __future__ import annotations

import math

from farebox.operators.lookup import routes_dimension
from farebox.operators.quality import completeness, repeated_ids
from farebox.plans import catalog
from farebox.plans.topics import TOPIC_COLUMNS, topic_rows
from farebox.plans.waves import WAVES
from farebox.sources.responses import load_responses
from farebox.sources.tables import SurveyFolder


def test_topic_completeness_matches_a_count_over_the_topic_rows(spark, data_dir):
    folder = str(data_dir / "sf0.01")
    tables = SurveyFolder(spark, folder)
    got = {(r["wave"], r["column"]): r for r in catalog.topic_completeness(spark, folder).collect()}
    assert len(got) == 20
    for year in (2015, 2023):
        rows = topic_rows(load_responses(tables.responses(year), WAVES[year]), WAVES[year], routes_dimension(tables.network()))
        data = rows.toPandas()
        total_weight = data["unlinked_weight"].sum()
        for column in TOPIC_COLUMNS[1:]:
            filled = data[column].notna()
            r = got[(year, column)]
            assert r["rows"] == len(data) and r["filled"] == int(filled.sum())
            assert math.isclose(r["filled_share"], filled.mean())
            assert math.isclose(r["filled_unlinked_weight"], data.loc[filled, "unlinked_weight"].sum(), rel_tol=1e-9)
            assert math.isclose(r["filled_unlinked_share"], data.loc[filled, "unlinked_weight"].sum() / total_weight, rel_tol=1e-9)


def test_completeness_share_is_null_without_weight(spark):
    rows = spark.createDataFrame([("a", None), (None, None)], "x string, unlinked_weight double")
    (r,) = completeness(rows, 2015, ["x"]).collect()
    assert (r["rows"], r["filled"], r["filled_share"], r["filled_unlinked_weight"], r["filled_unlinked_share"]) == (
        2, 1, 0.5, 0.0, None,
    )


def test_repeated_ids_tell_exact_copies_from_conflicts(spark):
    # Made-up responses: ID 1 is copied exactly, ID 2 carries two different answers.
    rows = spark.createDataFrame(
        [("1", "a", None), ("1", "a", None), ("2", "a", None), ("2", None, "a"), ("3", "b", "c")],
        "ID string, x string, y string",
    )
    got = sorted(tuple(r) for r in repeated_ids(rows, 2023).collect())
    assert got == [(2023, "1", 2, 1), (2023, "2", 2, 2)]


def test_row_digest_tells_shifted_text_and_null_from_empty_apart(spark):
    # Made-up rows that a plain concatenation of fields would confuse.
    rows = spark.createDataFrame(
        [("1", "ab", "c"), ("1", "a", "bc"), ("2", "", None), ("2", None, ""), ("3", "1:", "x"), ("3", None, "x")],
        "ID string, x string, y string",
    )
    got = sorted(tuple(r) for r in repeated_ids(rows, 2015).collect())
    assert got == [(2015, "1", 2, 2), (2015, "2", 2, 2), (2015, "3", 2, 2)]
