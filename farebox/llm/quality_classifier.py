"""A learned quality score from document statistics.

Random Fourier features of the statistics approximate a Gaussian kernel.
Every task adds up the normal equations of its labelled rows; their sum gives
the ridge weights.  An isotonic fit on other labelled rows turns the raw
scores into probabilities.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import keep, values

#: Random features, and the ridge penalty per labelled row.
FEATURES, RIDGE = 256, 1e-4
#: Score from which a document is predicted to be good.
GOOD_SCORE = 0.3
#: Parts of the raw score's range in which labels are counted for the calibration.
BINS = 500
#: Share of the uncalibrated score kept in the result, which orders documents within a step.
RAW_SHARE = 0.01

_UPPER, _LOWER, _DIGIT = slice(65, 91), slice(97, 123), slice(48, 58)
_STATISTICS = 16


def fold(doc_id: Column) -> Column:
    """The fifth of the documents that one belongs to, 0 to 4; 0 is never learned from."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5


def text_statistics(text: str | None) -> np.ndarray:
    """Numbers that describe a whole text's make-up; all 0 for an empty or null one."""
    data = (text or "").encode("utf-8", "surrogatepass")
    words = data.split()
    if not words:
        return np.zeros(_STATISTICS)
    size, n = len(data), len(words)
    count = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    shares = count[count > 0] / size
    letters = max(1, int(count[_UPPER].sum() + count[_LOWER].sum()))
    lines = [line for line in data.split(b"\n") if line.strip()]
    often = Counter(words)
    return np.array([
        np.log1p(n), size / n, len(often) / n, often.most_common(1)[0][1] / n,
        sum(a == b for a, b in zip(words, words[1:], strict=False)) / n,
        count[_UPPER].sum() / letters, count[_DIGIT].sum() / size, count[128:].sum() / size,
        (count[44] + count[46]) / n, count[33] / n, count[124] / n, count[[35, 36, 37, 38, 42]].sum() / n,
        count[[60, 62, 64, 92, 94, 95, 123, 125, 126]].sum() / n,
        -(shares * np.log(shares)).sum(), np.log1p(n / len(lines)), 1 - len(set(lines)) / len(lines),
    ])


class Model(NamedTuple):
    """What scoring needs: scales of the statistics, random projection, ridge weights and calibration steps."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    raw: np.ndarray
    calibrated: np.ndarray

    def raw_scores(self, statistics: np.ndarray) -> np.ndarray:
        return fourier_features((statistics - self.mean) / self.scale) @ self.weights

    def scores(self, statistics: np.ndarray) -> np.ndarray:
        raw = self.raw_scores(statistics)
        return np.clip((1 - RAW_SHARE) * np.interp(raw, self.raw, self.calibrated) + RAW_SHARE * np.clip(raw, 0, 1), 0, 1)


def fourier_features(scaled: np.ndarray) -> np.ndarray:
    """Cosine features whose inner products approximate a Gaussian kernel, and a constant."""
    random = np.random.default_rng(3)
    directions = random.normal(size=(_STATISTICS, FEATURES)) / np.sqrt(_STATISTICS)
    waves = np.cos(np.clip(scaled, -8, 8) @ directions + random.uniform(0, 2 * np.pi, FEATURES))
    return np.hstack([waves * np.sqrt(2 / FEATURES), np.ones((len(scaled), 1))])


def score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` for every row of ``documents(doc_id, text)``.

    ``labels(doc_id, quality)`` holds 1 for good documents and 0 for others;
    null ones are left out, and of several for one id the mean counts.  Only
    rows outside fold 0 are learned from.  A null text counts as empty.
    Without labels of both kinds every score is 0.5.
    """
    statistics = keep(documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _describe, "doc_id long, statistics array<double>"
    ))
    marks = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").cast("double").alias("label"))
    labelled = keep(statistics.join(marks, "doc_id").withColumn("fold", fold(F.col("doc_id"))).where("fold <> 0"))
    model = fit_model(labelled)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = _matrix(batch.column(1))
            found = model.scores(rows) if model else np.full(len(rows), 0.5)
            yield pa.record_batch([batch.column(0), pa.array(found)], ["doc_id", "score"])

    return statistics.mapInArrow(score, "doc_id long, score double").select(
        "doc_id", (fold(F.col("doc_id")) == 0).alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted")
    )


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [text_statistics(text) for text in values(batch.column(1))]
        yield pa.record_batch([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], ["doc_id", "statistics"])


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, _STATISTICS)


def fit_model(labelled: DataFrame) -> Model | None:
    """Fit on rows of ``labelled(statistics, label, fold)`` outside fold 4, and calibrate on fold 4."""
    kinds = labelled.agg(F.min("label"), F.max("label")).first()
    if kinds[0] == kinds[1]:
        return None
    each = [F.get("statistics", F.lit(k)) for k in range(_STATISTICS)]
    moments = labelled.agg(*map(F.avg, each), *map(F.stddev_pop, each)).first()
    mean, spread = np.array(moments[:_STATISTICS]), np.array(moments[_STATISTICS:])
    model = Model(mean, np.where(spread > 1e-9, spread, 1.0), np.zeros(FEATURES + 1), np.zeros(1), np.zeros(1))

    def equations(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES + 1, FEATURES + 3))
        for batch in batches:
            features = fourier_features((_matrix(batch.column(0)) - model.mean) / model.scale)
            label = batch.column(1).to_numpy(zero_copy_only=False)
            total += features.T @ np.column_stack([features, label, np.ones(len(label))])
        yield pa.record_batch([pa.array(range(FEATURES + 1)), pa.array(list(total))], ["row", "sums"])

    def add_up(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"row": rows["row"].iloc[:1], "sums": [np.sum(np.stack(rows["sums"]), axis=0)]})

    schema = "row long, sums array<double>"
    sums = labelled.where("fold <> 4").select("statistics", "label").mapInArrow(equations, schema).groupBy("row").applyInPandas(add_up, schema)
    total = np.stack(sums.toPandas().sort_values("row")["sums"])
    count = max(total[-1, -1], 1.0)
    model = model._replace(weights=np.linalg.solve(total[:, :-2] + RIDGE * count * np.eye(FEATURES + 1), total[:, -2]))

    def rate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch([pa.array(model.raw_scores(_matrix(batch.column(0)))), batch.column(1)], ["raw", "label"])

    part = F.floor(F.greatest(F.lit(-0.5), F.least(F.lit(1.5), "raw")) * BINS)
    rated = labelled.where("fold = 4").select("statistics", "label").mapInArrow(rate, "raw double, label double")
    steps = rated.groupBy(part.alias("part")).agg(F.avg("raw").alias("raw"), F.sum("label").alias("good"), F.count("*").alias("rows")).toPandas()
    if steps.empty:
        return model._replace(raw=np.array([0.0, 1.0]), calibrated=np.array([0.0, 1.0]))
    steps = steps.sort_values("raw")
    return model._replace(raw=steps["raw"].to_numpy(), calibrated=isotonic(steps["good"].to_numpy() / steps["rows"].to_numpy(), steps["rows"].to_numpy()))


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The rising sequence nearest to ``values`` by weighted squares, from pooling neighbours that fall."""
    pools: list[list[float]] = []
    for value, weight in zip(values.tolist(), weights.tolist(), strict=True):
        pools.append([value, weight, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            (a, m, i), (b, n, j) = pools[-2:]
            pools[-2:] = [[(a * m + b * n) / (m + n), m + n, i + j]]
    return np.repeat([pool[0] for pool in pools], [int(pool[2]) for pool in pools])
