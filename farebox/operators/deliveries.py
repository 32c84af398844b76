"""What changed between two deliveries of one sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.operators.quality import row_digest


def delivery_changes(before: DataFrame, after: DataFrame, folder: str, id_column: str = "ID") -> DataFrame:
    """``ID, status, rows_before, rows_after, changed_columns`` for every ID whose rows aren't the same in both.

    An ID's rows are compared with their repeats, in any order; null equals
    null, also as an ID.  ``status`` is ``added``, ``removed`` or ``changed``.
    ``changed_columns`` lists, for changed IDs, the columns whose set of values
    over the ID's rows differs; it is empty if only the number or pairing of
    values does.

    Rows are compared through digests, added up within each task first, so an
    ID on very many rows costs no more than others.  Single values are compared
    only for changed IDs, which are written to the new folder ``folder`` first.
    """
    spark, columns = before.sparkSession, before.columns
    sides = [
        side.select(*columns, F.lit(was).cast("long").alias("__was"), F.lit(1 - was).cast("long").alias("__is"))
        for side, was in ((before, 1), (after, 0))
    ]
    both = sides[0].unionByName(sides[1])
    per_row = both.groupBy(F.col(id_column).alias("ID"), row_digest(columns).alias("digest")).agg(
        F.sum("__was").alias("was"), F.sum("__is").alias("is")
    )
    per_id = per_row.groupBy("ID").agg(
        F.sum("was").alias("rows_before"), F.sum("is").alias("rows_after"), F.max(F.col("was") != F.col("is")).alias("differs")
    )
    per_id.where("differs").drop("differs").write.parquet(folder)
    ids = spark.read.parquet(folder)

    changed = ids.where("rows_before > 0 AND rows_after > 0").select(F.col("ID").alias("__id"))
    digests = F.array(*[F.unhex(F.sha2(F.col(c).cast("string"), 256)) for c in columns])
    values = (
        both.join(changed, F.col(id_column).eqNullSafe(F.col("__id")))
        .select("__id", "__was", "__is", F.posexplode(digests).alias("position", "value"))
        .groupBy("__id", "position", "value").agg(F.max("__was").alias("was"), F.max("__is").alias("is"))
    )
    differing = values.where(F.col("was") != F.col("is")).groupBy("__id").agg(F.sort_array(F.collect_set("position")).alias("positions"))
    names = F.array(*map(F.lit, columns))
    named = F.transform(F.coalesce("positions", F.array().cast("array<int>")), lambda position: F.get(names, position))
    status = F.when(F.col("rows_before") == 0, "added").when(F.col("rows_after") == 0, "removed").otherwise("changed")
    return ids.join(differing, F.col("ID").eqNullSafe(F.col("__id")), "left").select(
        "ID", status.alias("status"), "rows_before", "rows_after", F.when(status == "changed", named).alias("changed_columns")
    )
