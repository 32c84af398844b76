"""Nearest vectors by inner product, found through learned partitions.

A sample's neighbour graph is cut into parts of equal size that keep
neighbours together.  A softmax classifier learns the parts.  It places every
vector in its most probable part and sends a query to several of them, as many
as a trial on the sample shows to be needed.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from farebox.llm.storage import keep

#: Vectors from which the partitions are learned; all others are placed by them.
SAMPLE = 8_000
#: Vectors that a part should hold, and the most parts.
PART_ROWS, MOST_PARTS = 2_000, 256
#: Share of true neighbours that the trial must find.
TRIAL_RECALL = 0.96
#: Vectors and queries that one task compares.
BLOCK_ROWS, BLOCK_QUERIES = 20_000, 4_000
_STRETCH = 500


class Router(NamedTuple):
    """The classifier and the number of parts that a query visits."""

    weights: np.ndarray
    visits: int

    def parts(self, vectors: np.ndarray, count: int) -> np.ndarray:
        """The ``count`` most probable parts of each vector."""
        return np.argsort(-(_with_one(vectors) @ self.weights), axis=1, kind="stable")[:, :count]


def nearest(vectors: DataFrame, queries: DataFrame, count: int = 20) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query the ``count`` largest inner products found.

    Both tables hold ``vec_id`` and ``embedding``.  A query's own ``vec_id``
    is no candidate.  Ties go to the smaller ``vec_id``; scores are in double
    precision.  Vectors that are null, zero, of another length than most, or
    hold null or non-finite numbers take no part.  Of rows with one id, the
    smallest vector counts.  Other columns are ignored.
    """
    vectors, rows, length = _usable(vectors)
    queries = _usable(queries)[0].where(F.size("embedding") == length)
    vectors = vectors.where(F.size("embedding") == length)
    sample = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).select("embedding").toPandas()["embedding"]
    router = learn_router(np.stack(sample).astype(float), max(1, min(MOST_PARTS, rows // PART_ROWS)), count) if rows else Router(np.zeros((1, 1)), 1)

    placed = keep(_route(vectors, router, 1).drop("rank"))
    routed = keep(_route(queries, router, router.visits).withColumn("least", F.lit(float("-inf"))))
    near = keep(_compared(placed, routed.where("rank = 0"), count))
    # What a query found in its own part is the least that the other parts must offer.
    reached = near.groupBy(F.col("query_id").alias("vec_id")).agg(F.sort_array(F.collect_list("score"), False).alias("scores"))
    asking = routed.where("rank > 0").drop("least").join(
        reached.select("vec_id", F.get("scores", F.lit(count - 1)).alias("least")), "vec_id", "left"
    ).fillna(float("-inf"), "least")
    found = near.union(_compared(placed, asking, count))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count).select("query_id", "rank", "vec_id", "score")


def _compared(placed: DataFrame, routed: DataFrame, count: int) -> DataFrame:
    """``(query_id, vec_id, score)``: the best of each part that a query visits, none below its ``least``.

    Large parts and those with many queries are split into blocks.
    """
    sizes = placed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_ROWS).cast("int").alias("blocks"))
    asked = routed.groupBy("part").agg(F.ceil(F.count("*") / BLOCK_QUERIES).cast("int").alias("query_blocks"))
    dealt = sizes.join(asked, "part")
    keys = ["part", "block", "query_block"]
    rows_side = (
        placed.join(dealt, "part").withColumn("block", F.pmod(F.xxhash64("vec_id"), "blocks").cast("int"))
        .withColumn("query_block", F.explode(F.sequence(F.lit(0), F.col("query_blocks") - 1)))
    )
    query_side = (
        routed.join(dealt, "part").withColumn("query_block", F.pmod(F.xxhash64("vec_id"), "query_blocks").cast("int"))
        .withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    )

    def compare(own: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        if own.empty or asking.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return best_matches(
            own["vec_id"].to_numpy(), np.stack(own["embedding"]).astype(float),
            asking["vec_id"].to_numpy(), np.stack(asking["embedding"]).astype(float), asking["least"].to_numpy(), count,
        )

    return (
        rows_side.select("vec_id", "embedding", *keys).groupBy(*keys)
        .cogroup(query_side.select("vec_id", "embedding", "least", *keys).groupBy(*keys))
        .applyInPandas(compare, "query_id long, vec_id long, score double")
    )


def _usable(vectors: DataFrame) -> tuple[DataFrame, int, int]:
    """The vectors that take part, how many have the most common length, and that length."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    ).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    common = usable.groupBy(F.size("embedding").alias("length")).count().orderBy(F.desc("count"), "length").first()
    return usable, common["count"] if common else 0, common["length"] if common else 0


def _route(vectors: DataFrame, router: Router, count: int) -> DataFrame:
    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                values = batch.column(1).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
                parts = pa.array(list(router.parts(values, count)), pa.list_(pa.int32()))
                yield pa.record_batch([*batch.columns, parts], ["vec_id", "embedding", "parts"])

    return vectors.mapInArrow(route, "vec_id long, embedding array<double>, parts array<int>").select(
        "vec_id", "embedding", F.posexplode("parts").alias("rank", "part")
    )


def best_matches(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, least: np.ndarray, count: int
) -> pd.DataFrame:
    """The best ``count`` rows for each query that score its ``least`` or more; equal vectors score the same."""
    found = []
    for query_id, query, bound, near in zip(query_ids, queries, least, queries @ rows.T, strict=True):
        near[ids == query_id] = -np.inf
        if count < len(near):
            bound = max(bound, np.partition(near, -count)[-count])
        if np.isfinite(bound):
            near[near < bound - 1e-9 * max(1.0, abs(bound))] = -np.inf
        close = np.flatnonzero(near > -np.inf)
        scores = (rows[close] * query).sum(axis=1)
        best = np.lexsort((ids[close], -scores))[:count]
        found.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[close][best], "score": scores[best]}))
    return pd.concat(found)


def _with_one(vectors: np.ndarray) -> np.ndarray:
    return np.hstack([vectors, np.ones((len(vectors), 1))])


def learn_router(sample: np.ndarray, parts: int, count: int) -> Router:
    """Fit the classifier to a balanced cut of the sample's neighbour graph.

    How many parts a query needs is tried on every fifth vector, which takes no part in the fit.
    """
    trial = np.arange(len(sample)) % 5 == 4
    fitted, asked = sample[~trial], sample[trial]
    target = balanced_cut(fitted, _neighbours(fitted, fitted, count), parts)
    inputs = _with_one(fitted)
    weights = np.zeros((inputs.shape[1], parts))
    moving = np.zeros_like(weights)
    wanted = np.eye(parts)[target]
    for _ in range(200):
        logits = inputs @ weights
        chance = np.exp(logits - logits.max(axis=1, keepdims=True))
        chance /= chance.sum(axis=1, keepdims=True)
        moving = 0.9 * moving + inputs.T @ (wanted - chance) / len(fitted)
        weights += 4.0 * moving
    router = Router(weights, parts)
    place = np.argsort(router.parts(asked, parts), axis=1)
    home = router.parts(fitted, 1)[:, 0]
    needed = np.take_along_axis(place, home[_neighbours(asked, fitted, count)], axis=1).ravel()
    visits = int(np.quantile(needed, TRIAL_RECALL, method="higher")) + 1 if len(needed) else parts
    return router._replace(visits=visits)


def _neighbours(asked: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Positions in ``rows`` of the vectors nearest to each one asked, itself left out.

    Stretches of queries bound the products held at once.
    """
    own = asked is rows
    count = min(count, len(rows) - own)
    found = [np.zeros((0, count), int)]
    for start in range(0, len(asked) if count else 0, _STRETCH):
        near = -(asked[start : start + _STRETCH] @ rows.T)
        if own:
            near[np.arange(len(near)), start + np.arange(len(near))] = np.inf
        found.append(np.argpartition(near, count - 1, axis=1)[:, :count])
    return np.concatenate(found) if count else np.zeros((len(asked), 0), int)


def balanced_cut(sample: np.ndarray, neighbours: np.ndarray, parts: int) -> np.ndarray:
    """A part for each node, of equal sizes, moved towards where its neighbours are."""
    size = -(-len(sample) // parts)
    random = np.random.default_rng(5)
    wish = sample @ sample[random.choice(len(sample), parts, replace=len(sample) < parts)].T
    for _ in range(12):
        part = np.full(len(sample), -1)
        room = np.full(parts, size)
        choices = np.argsort(-wish, axis=1)
        certain = np.take_along_axis(wish, choices[:, :1], 1)[:, 0] - wish.mean(axis=1)
        for node in np.argsort(-certain):
            own = choices[node][room[choices[node]] > 0][0]
            part[node] = own
            room[own] -= 1
        wish = np.zeros((len(sample), parts))
        for column in neighbours.T:
            np.add.at(wish, (np.arange(len(sample)), part[column]), 1.0)
            np.add.at(wish, (column, part), 1.0)
        wish[np.arange(len(sample)), part] += 0.5
    return part
