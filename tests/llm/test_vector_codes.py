"""Vector codes of small vectors made up here, against trying every entry."""

from __future__ import annotations

import numpy as np

from farebox.llm.vector_codes import code_vectors, distances, nearest_entries, spread_points


def test_codes_equal_those_of_trying_every_entry(spark):
    values = np.random.default_rng(1).normal(size=(300, 12)).round(1)
    values[40:60] = values[3]
    odd = [(900, None, 1), (901, [float("inf")] * 12, 1), (902, [None] * 12, 1), (903, [1.0] * 4, 1), (904, [], 1)]
    vectors = spark.createDataFrame([(i, v.tolist(), i % 3) for i, v in enumerate(values)] + odd, "vec_id long, embedding array<double>, error int")
    found = code_vectors(vectors, parts=3, entries=8, rounds=4, scale=64)

    stretches = np.split(np.floor(values * 64).astype(int), 3, axis=1)
    books = [own[:8].copy() for own in stretches]
    for last in (False,) * 4 + (True,):
        apart = [((own[:, None] - book) ** 2).sum(axis=2) for own, book in zip(stretches, books)]
        codes = [own.argmin(axis=1) for own in apart]
        for own, book, code in zip(stretches, books, codes):
            for k in set(code) if not last else ():
                book[k] = own[code == k].sum(axis=0) // (code == k).sum()
    rows = found.rows.orderBy("vec_id").collect()
    assert [r.codes for r in rows] == np.stack(codes, axis=1).tolist()
    assert [r.error for r in rows] == sum(own.min(axis=1) for own in apart).tolist()
    assert all((own == book).all() for own, book in zip(found.codebooks, books))


def test_the_first_of_equally_near_entries_counts():
    entries = np.array([[5, 0], [-5, 0], [5, 0], [0, 5]])
    rows = np.array([[0, 0], [5, 0], [-1, 0]])
    pivots = spread_points(entries, 4)
    index, apart = nearest_entries(rows, distances(rows, pivots), entries, pivots)
    assert index.tolist() == [0, 0, 1] and apart.tolist() == [25, 0, 16]


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(2, [1.0, 2.0]), (2, [1.0, 2.0]), (None, [3.0, 4.0])], "vec_id long, embedding array<float>")
    found = code_vectors(rows, parts=2)
    assert sorted(r.error for r in found.rows.collect()) == [0, 0, 0] and [len(own) for own in found.codebooks] == [3, 3]
    assert code_vectors(rows.where("false")).rows.count() == 0
