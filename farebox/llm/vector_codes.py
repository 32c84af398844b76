"""Short codes for vectors: for each stretch of components, the nearest of a few learned entries.

Vectors become integers first, so that all sums and distances are exact and
don't depend on how rows are spread.  Each stretch's distances to a few fixed
pivots are computed once.  By the triangle inequality, what separates them from
an entry's distances to the same pivots is the least that the two can lie
apart; entries are tried in that order, and those that can't win aren't tried.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from farebox.llm.storage import keep

#: Fixed points to which every stretch's distance is kept.
PIVOTS = 4
#: Components beyond this size would overflow exact 64-bit distances.
MOST = 1 << 26


class Coded(NamedTuple):
    """Coded vectors, and per stretch the array of its entries."""

    rows: DataFrame
    codebooks: list[np.ndarray]


def code_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096) -> Coded:
    """``vectors`` with ``codes`` and ``error`` in place of ``embedding``, and the codebooks.

    A component ``x`` counts as ``floor(scale * x)``.  Each of the ``parts``
    equal stretches starts from those of the ``entries`` rows of smallest
    ``vec_id`` and is fitted in ``rounds`` rounds of assigning every row and
    moving each entry to the floored mean of its rows; an entry without rows
    stays.  ``codes`` holds each stretch's nearest entry, from 0, the first
    among equally near ones; ``error`` is the sum of the squared distances.

    Left out are vectors that are null, empty, not as long as that of the
    smallest ``vec_id``, or hold null or non-finite numbers.  Repeated rows all
    count.  Fewer rows than ``entries`` give as many entries; an empty table
    gives no rows and no codebooks.  Other columns stay, but for those named
    as a result.  Components of 2**26 or more in size, once scaled, fail the job.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = vectors.drop("codes", "error", "_pivots").where(finite & (F.size("embedding") > 0))
    order = F.asc_nulls_last("vec_id"), F.asc("embedding")
    smallest = usable.orderBy(*order).first()
    fields = [f for f in usable.schema if f.name != "embedding"]
    coded = StructType([*fields, StructField("codes", ArrayType(LongType())), StructField("error", LongType())])
    if smallest is None:
        return Coded(vectors.sparkSession.createDataFrame([], coded), [])
    length = len(smallest.embedding)
    if length % parts:
        raise ValueError(f"vectors of {length} components can't be cut into {parts} equal parts")
    usable = usable.where(F.size("embedding") == length)
    start = [row.embedding for row in usable.orderBy(*order).limit(entries).collect()]
    codebooks = np.split(_whole(np.array(start, float), scale), parts, axis=1)
    pivots = [spread_points(own, PIVOTS) for own in codebooks]

    def measure(batch: pa.RecordBatch) -> list[pa.Array]:
        values = _whole(_matrix(batch.column("embedding"), float), scale)
        return [_lists(values), _lists(np.hstack([distances(own, fixed) for own, fixed in zip(np.split(values, parts, axis=1), pivots)]))]

    measured = StructType([*fields, StructField("embedding", ArrayType(LongType())), StructField("_pivots", ArrayType(DoubleType()))])
    rows = keep(usable.mapInArrow(_replacing(measure, measured), measured))
    for _ in range(rounds):
        codebooks = _moved(rows, codebooks, pivots)

    def code(batch: pa.RecordBatch) -> list[pa.Array]:
        nearest = _assigned(batch, codebooks, pivots)
        return [_lists(np.stack([index for index, _ in nearest], axis=1)), pa.array(sum(apart for _, apart in nearest))]

    return Coded(rows.mapInArrow(_replacing(code, coded), coded), codebooks)


def _moved(rows: DataFrame, codebooks: list[np.ndarray], pivots: list[np.ndarray]) -> list[np.ndarray]:
    """Codebooks with each entry moved to the mean of its rows; tasks send sums, not rows."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = [np.zeros((len(own), own.shape[1] + 1), np.int64) for own in codebooks]
        for batch in batches:
            values = np.split(_matrix(batch.column("embedding"), np.int64), len(codebooks), axis=1)
            for total, own, (index, _) in zip(sums, values, _assigned(batch, codebooks, pivots)):
                np.add.at(total, index, np.hstack([own, np.ones((len(own), 1), np.int64)]))
        places = np.indices((len(sums), *sums[0].shape)).reshape(3, -1)
        yield pa.record_batch([*map(pa.array, places), pa.array(np.stack(sums).ravel())], ["part", "entry", "place", "total"])

    totals = rows.mapInArrow(add, "part long, entry long, place long, total long").groupBy("part", "entry", "place")
    moved = [own.copy() for own in codebooks]
    sums: dict[tuple[int, int], dict[int, int]] = {}
    for part, entry, place, total in totals.agg(F.sum(F.col("total").cast("decimal(38,0)"))).collect():
        sums.setdefault((part, entry), {})[place] = int(total)
    for (part, entry), own in sums.items():
        count = own.pop(codebooks[part].shape[1])
        if count:
            moved[part][entry] = [own[place] // count for place in range(len(own))]
    return moved


def _assigned(batch: pa.RecordBatch, codebooks: list[np.ndarray], pivots: list[np.ndarray]) -> list[tuple[np.ndarray, np.ndarray]]:
    parts = len(codebooks)
    values = np.split(_matrix(batch.column("embedding"), np.int64), parts, axis=1)
    near = np.split(_matrix(batch.column("_pivots"), float), parts, axis=1)
    return [nearest_entries(*own) for own in zip(values, near, codebooks, pivots)]


def nearest_entries(values: np.ndarray, near: np.ndarray, entries: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each row of ``values`` its nearest entry, the first of equal ones, and the squared distance.

    ``near`` holds the rows' distances to ``pivots``.
    """
    least = np.zeros((len(values), len(entries)))
    for own, known in zip(near.T, distances(entries, pivots).T):
        # The margin outweighs rounding, so no entry that could win or tie is passed over.
        np.maximum(least, np.abs(own[:, None] - known) - 1e-12 * (own[:, None] + known), out=least)
    order = np.argsort(least, axis=1, kind="stable")
    index = order[:, 0]
    apart = _squared(values, entries[index])
    active = np.arange(len(values))
    for tried in range(1, len(entries)):
        entry = order[active, tried]
        open_ = least[active, entry] ** 2 <= apart[active]
        active, entry = active[open_], entry[open_]
        if not len(active):
            break
        found = _squared(values[active], entries[entry])
        better = (found < apart[active]) | ((found == apart[active]) & (entry < index[active]))
        index[active[better]], apart[active[better]] = entry[better], found[better]
    return index, apart


def spread_points(points: np.ndarray, count: int) -> np.ndarray:
    """``count`` rows of ``points``: the first, then always the one farthest from those taken."""
    taken = points[:1]
    while len(taken) < count:
        taken = np.vstack([taken, points[distances(points, taken).min(axis=1).argmax()]])
    return taken


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of every row of ``points`` to every row of ``others``."""
    return np.sqrt(np.stack([_squared(points, other) for other in others], axis=1))


def _squared(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    return ((points - others) ** 2).sum(axis=1)


def _whole(values: np.ndarray, scale: int) -> np.ndarray:
    scaled = np.floor(values * scale)
    if len(scaled) and np.abs(scaled).max() >= MOST:
        raise ValueError(f"a component is {MOST // scale} or more in size")
    return scaled.astype(np.int64)


def _matrix(column: pa.Array, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(len(column), -1)


def _lists(matrix: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel())


def _replacing(results: Callable[[pa.RecordBatch], list[pa.Array]], schema: StructType) -> Callable:
    """A batch function that puts ``results`` behind the columns that stay."""
    names = schema.names

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                yield pa.record_batch([*(batch.column(name) for name in names[:-2]), *results(batch)], names)

    return replace
