"""Single responses for the public, showing only traits that enough riders share."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Different response IDs that must share what a released row shows.
LEAST_IDS = 10


def hide_rare_traits(rows: DataFrame, traits: Sequence[str], folder: str, id_column: str = "ID", least: int = LEAST_IDS) -> DataFrame:
    """``rows`` without ``id_column``, each showing as many leading ``traits`` as enough others share.

    Rows that agree in all traits, null being a value, show them if they have
    ``least`` different IDs.  The remaining rows alone are tried again without
    the last trait, and so on; traits not shown are null.  Null IDs don't count.

    Only the first step reads all rows.  A group that fails has fewer than
    ``least`` IDs, so the later steps work on those few IDs of each group, and
    of a group that passes no more than ``least`` are ever brought together.
    The steps' tables are written to the new folder ``folder``.
    """
    spark = rows.sparkSession
    left = rows.select(F.array(*traits).alias("traits"), F.col(id_column).alias("id"))
    in_group = Window.partitionBy("traits").orderBy(F.col("id").asc_nulls_last())
    steps = {}
    for depth in range(len(traits), 0, -1):
        ids = left.select(F.slice("traits", 1, depth).alias("traits"), "id").distinct()
        first = ids.withColumn("number", F.row_number().over(in_group)).where(F.col("number") <= least)
        first.groupBy("traits").agg(F.collect_list("id").alias("ids")).write.parquet(f"{folder}/traits-{depth}")
        steps[depth] = spark.read.parquet(f"{folder}/traits-{depth}")
        left = steps[depth].where(F.size("ids") < least).select("traits", F.explode("ids").alias("id"))

    shared = reduce(DataFrame.unionByName, [step.where(F.size("ids") >= least).select(F.col("traits").alias("leading")) for step in steps.values()])
    depths = F.explode(F.sequence(F.lit(1), F.lit(len(traits))))
    candidates = steps[len(traits)].select("traits", depths.alias("depth")).select("traits", F.slice("traits", 1, F.col("depth")).alias("leading"))
    shown = candidates.join(shared, "leading").groupBy("traits").agg(F.max(F.size("leading")).alias("__shown"))
    # Written, so that Spark knows its size and need not shuffle the rows.
    shown.write.parquet(f"{folder}/shown")
    matched = rows.join(spark.read.parquet(f"{folder}/shown").withColumnRenamed("traits", "__traits"), F.array(*traits) == F.col("__traits"), "left")
    return matched.select(
        *[F.when(F.col("__shown") > position, F.col(trait)).alias(trait) for position, trait in enumerate(traits)],
        *[c for c in rows.columns if c not in (*traits, id_column)],
    )
