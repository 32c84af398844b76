"""The routes dimension and the route → mode lookup join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.functions.categories import map_values
from farebox.functions.parse import Checked, guarded, route_before_suffix
from farebox.operators.literal import literal_table
from farebox.plans.waves import NETWORK_MODE_CODES, SUPPLEMENT_ROUTES

def _dimension_parts(network: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct network pairs, and the supplement with its listed position."""
    route = route_before_suffix(F.col("Route_Name").cast("string"))
    mode = map_values(F.col("Mode").try_cast("bigint"), NETWORK_MODE_CODES, key_type="bigint")
    network_pairs = network.select(route.column().alias("route"), mode.alias("mode")).distinct()
    supplement = literal_table(
        network.sparkSession,
        [(r, m, i + 1) for i, (r, m) in enumerate(SUPPLEMENT_ROUTES)],
        [("route", "bigint"), ("mode", "string"), ("position", "int")],
    )
    return network_pairs, supplement


def routes_dimension(network: DataFrame) -> DataFrame:
    """``(route, mode)`` from the network export plus the supplement routes.

    ``route`` is ``Route_Name`` without its last three characters; ``mode``
    maps the network ``Mode`` code (others and null give null).  Each
    distinct pair is kept once, then the supplement is appended without
    merging, so a route may occur more than once.
    """
    network_pairs, supplement = _dimension_parts(network)
    return network_pairs.unionByName(supplement.drop("position"))


def routes_for_display(network: DataFrame) -> DataFrame:
    """The routes dimension sorted for display: network routes ascending,
    then the supplement routes in their listed order (a small sort)."""
    network_pairs, supplement = _dimension_parts(network)
    tagged = network_pairs.withColumn("position", F.lit(None).cast("int")).unionByName(supplement)
    return tagged.orderBy(F.col("position").asc_nulls_first(), "route", "mode").drop("position")


def with_dimension_rows(routes: DataFrame) -> DataFrame:
    """The routes dimension with ``dimension_rows``: how many rows share the route."""
    return routes.withColumn("dimension_rows", F.count(F.lit(1)).over(Window.partitionBy("route")))


def attach_mode(
    rows: DataFrame,
    routes: DataFrame,
    route_col: str = "route",
    default_mode: str | None = None,
    reject_ambiguous: bool = False,
    out: str = "transit_mode",
) -> DataFrame:
    """Left-join each row's route to the routes dimension; add column ``out``.

    A route with k dimension rows gives k rows (``reject_ambiguous=False``)
    or fails the job (``True``), which is what tables that add up weights
    need.  Unmatched routes, and matched routes with a null mode, get
    ``default_mode``.  Spark broadcasts the dimension while it is small, so
    the response rows aren't shuffled, and shuffles both if it ever isn't.
    """
    dim = with_dimension_rows(routes).select(
        F.col("route").alias("__route"),
        F.col("mode").alias("__mode"),
        F.col("dimension_rows").alias("__dimension_rows"),
    )
    joined = rows.join(dim, F.col(route_col) == F.col("__route"), "left")
    mode: Column = F.col("__mode")
    if default_mode is not None:
        mode = F.coalesce(mode, F.lit(default_mode))
    if reject_ambiguous:
        ambiguous = Checked(
            mode,
            F.coalesce(F.col("__dimension_rows") > 1, F.lit(False)),
            F.concat(
                F.lit("route "),
                F.col(route_col).cast("string"),
                F.lit(" matches "),
                F.col("__dimension_rows").cast("string"),
                F.lit(" rows of the routes dimension"),
            ),
        )
        mode = guarded(mode, ambiguous)
    return joined.withColumn(out, mode).drop("__route", "__mode", "__dimension_rows")
