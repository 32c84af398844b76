"""Periodic runs of small texts made up here, against a plain search."""

from __future__ import annotations

import random

from farebox.llm.periodic_runs import collapse_runs, runs_of


def _plain_runs(words):
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(6, 4 * period):
                found.setdefault((start, end + period - start), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_runs_equal_those_of_a_plain_search():
    chosen = random.Random(4)
    texts = []
    for _ in range(1200):
        unit = chosen.choices("abc", k=chosen.randrange(1, 9))
        ends = chosen.choices("abc", k=5)
        texts.append(ends[:2] + (unit * 12)[: chosen.randrange(90)] + ends[2:] + chosen.choices("ab", k=chosen.randrange(40)))
    found = [runs for k in range(0, len(texts), 40) for runs in runs_of(texts[k : k + 40])]
    assert found == [_plain_runs(words) for words in texts] and max(map(len, found)) > 2


def test_runs_collapse_to_one_period(spark):
    texts = ["so\n\nha ha  ha ha ha ha\tha then", "a b a b a b a", None, "", "x y " * 4, "w " * 50_000 + " ".join(map(str, range(50_000)))]
    rows = spark.createDataFrame([(i, text, "extra") for i, text in enumerate(texts)], "doc_id long, text string, runs string")
    found = {r.doc_id: ([tuple(run) for run in r.runs], r.text) for r in collapse_runs(rows).collect()}
    assert found[0] == ([(1, 7, 1)], "so ha then")
    assert found[1] == ([], "a b a b a b a") and found[2] == found[3] == ([], "")
    assert found[4] == ([(0, 8, 2)], "x y") and found[5][0] == [(0, 50_000, 1)]
    assert found[5][1] == "w " + " ".join(map(str, range(50_000)))
    assert collapse_runs(rows.where("false")).count() == 0
