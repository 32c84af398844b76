"""Plan shape: reports scan once, prune columns, broadcast lookups, stay in the JVM."""

from __future__ import annotations

import re

from farebox.plans import catalog


def _formatted(spark, df) -> str:
    df.collect()
    mode = spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def _scans(text: str, table: str) -> list[str]:
    """ReadSchema of every scan of ``table`` in a formatted plan."""
    blocks = re.split(r"\n\(\d+\) ", text)
    return [
        re.search(r"ReadSchema: (.*)", b).group(1)
        for b in blocks
        if b.startswith("Scan parquet") and f"{table}.parquet" in b
    ]


def test_flagship_report_scans_responses_once_with_pruned_columns(spark, data_dir):
    text = _formatted(spark, catalog.report_transit_mode_2023(spark, str(data_dir / "sf0.001")))
    assert _scans(text, "responses_2023") == [
        "struct<ROUTE_DIRECTION_CODE:string,UNLINKED_WGHT_FCTR:string,LINKED_WGHT_FCTR:string>"
    ]
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_reports_and_jobs_run_no_python(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    for name in ("report_transit_mode_2023", "report_income_2023", "report_pack_2023", "unknown_codes_2023"):
        text = _formatted(spark, getattr(catalog, name)(spark, folder))
        for python_node in ("PythonUDF", "ArrowEvalPython", "BatchEvalPython", "MapInPandas"):
            assert python_node not in text, (name, python_node)


def test_report_pack_scans_responses_once(spark, data_dir):
    text = _formatted(spark, catalog.report_pack_2015(spark, str(data_dir / "sf0.001")))
    assert len(_scans(text, "responses_2015")) == 1


def test_decoding_reads_the_dictionary_once_and_joins_nothing(spark, data_dir):
    text = _formatted(spark, catalog.employment(spark, str(data_dir / "sf0.001")))
    assert len(_scans(text, "data_dictionary")) == 1 and "Join" not in text
    assert len(_scans(text, "responses_2023")) == 1
