"""Stage a table once and read the staged copy until it is replaced on purpose."""

from __future__ import annotations

from pyspark.sql import DataFrame

from farebox.sources.publish import elect, elected, new_run_path


def stage_once(rows: DataFrame, location: str) -> DataFrame:
    """Write ``rows`` under ``location`` unless a complete copy exists; read it.

    The copy stays as it is, even when the source has changed since, until
    :func:`restage` replaces it.
    A write that was stopped is ignored; the next call writes a new copy.  Of
    several copies written at once, the first to be complete is elected, and
    every reader uses that one from then on.
    """
    spark = rows.sparkSession
    staged = elected(spark, location)
    if staged is None:
        run = new_run_path(location)
        rows.write.parquet(run)
        elect(spark, run)
        staged = elected(spark, location)
    return spark.read.schema(rows.schema).parquet(staged)


def restage(rows: DataFrame, location: str) -> DataFrame:
    """Replace the staged copy under ``location`` by ``rows``, if there is one, and read the new copy.

    Readers change over once the new copy is complete; a job stopped before
    that leaves the earlier one in place.  Earlier copies are kept.
    """
    spark = rows.sparkSession
    run = new_run_path(location)
    rows.write.parquet(run)
    elect(spark, run, replace=True)
    return spark.read.schema(rows.schema).parquet(run)
