"""Loading sheets whose cells are not all text, and the session helper."""

from __future__ import annotations

from farebox.plans.waves import WAVE_2015
from farebox.session import RECOMMENDED_CONF, survey_session
from farebox.sources.responses import load_responses


def test_numeric_cells_are_loaded_as_text_and_missing_columns_as_null(spark):
    # A made-up sheet export whose reader inferred numbers for two columns
    # and dropped the two optional ones.
    raw = spark.createDataFrame(
        [("1", "1007N", "Walked", "Walk", "2015-03-05", 1985, 12.5, "6.25"),
         ("2", "1007N", "NA", "None", "", None, None, "nan")],
        "ID string, ROUTE_SURVEYED_CODE string, ACCESS_MODE string, EGRESS_MODE string, DATE string, "
        "YEAR_OF_BIRTH int, UNLINKED_WEIGHT_FACTOR double, FACTOR_TO_EXPAND_TO_LINKED_TRIPS string",
    )
    loaded = load_responses(raw, WAVE_2015)
    assert loaded.columns == list(WAVE_2015.columns)
    assert all(t == "string" for _, t in loaded.dtypes)
    rows = sorted(tuple(r) for r in loaded.collect())
    assert rows == [
        ("1", "1007N", "Walked", "Walk", "2015-03-05", "1985", "12.5", "6.25", None, None),
        ("2", "1007N", None, None, None, None, None, None, None, None),
    ]


def test_survey_session_keeps_an_existing_checkpoint_folder(spark):
    before = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    same = survey_session(checkpoint_dir="/tmp/never-used-because-one-is-set")
    assert same is spark or same.sparkContext is spark.sparkContext
    after = same.conf.get("spark.checkpoint.dir", None) or same.sparkContext.getCheckpointDir()
    assert after == before
    assert RECOMMENDED_CONF["spark.sql.adaptive.enabled"] == "true"
