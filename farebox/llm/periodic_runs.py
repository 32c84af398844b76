"""Stretches of a text that repeat the same few words over and over.

A run of period q goes on for as long as words q apart are equal.  Candidates
are found on a grid: a run of four periods or more holds three neighbouring
grid points, q apart, whose words equal those q further on.  How far such a
match reaches on both sides is read off a grammar of the text, built by
recompression: repeats of one symbol, then pairs of symbols, are named by new
symbols until little is left.  Equal stretches get equal names, so they are
compared by large symbols, not word by word.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.storage import values

#: A run repeats its period this often at least, and has this many words.
LEAST_PERIODS, LEAST_WORDS = 4, 6
#: Words handled together, which bounds memory; a longer text is handled on its own.
CHUNK_WORDS = 200_000

RESULT = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"


def collapse_runs(documents: DataFrame) -> DataFrame:
    """``(doc_id, runs, text)``: each document's periodic runs, and its words with every run cut to one period.

    A run is a stretch of at least ``LEAST_WORDS`` words and ``LEAST_PERIODS``
    times its smallest period that no neighbouring word extends.  ``runs`` are
    ordered by start and period, with words counted from 0.  ``text`` joins
    the words kept by one space.  Words are runs between ASCII white space and
    equal only if written alike.  A null or empty text has no runs and an
    empty text; repeated rows each give a row; an empty table gives none.
    Other columns are ignored.
    """

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, texts, held = [], [], 0
            for doc_id, text in zip(values(batch.column(0)), values(batch.column(1))):
                ids.append(doc_id)
                texts.append((text or "").encode().split())
                held += len(texts[-1])
                if held >= CHUNK_WORDS:
                    yield _collapsed(ids, texts)
                    ids, texts, held = [], [], 0
            if ids:
                yield _collapsed(ids, texts)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(collapse, RESULT)


def _collapsed(ids: list, texts: list[list[bytes]]) -> pa.RecordBatch:
    found = runs_of(texts)
    rows = []
    for words, runs in zip(texts, found):
        kept, end = [], 0
        # A run leaves its first period; what an earlier run has dropped stays dropped.
        for start, stop in _joined((start + period, start + length) for start, length, period in runs):
            kept += words[end:start]
            end = stop
        rows.append(b" ".join(kept + words[end:]).decode())
    runs = [[{"start": s, "length": n, "period": p} for s, n, p in own] for own in found]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))
    return pa.record_batch([pa.array(ids, pa.int64()), pa.array(runs, kind), pa.array(rows, pa.string())], ["doc_id", "runs", "text"])


def _joined(stretches: Iterator[tuple[int, int]]) -> list[tuple[int, int]]:
    """The stretches in order, overlapping ones made one."""
    joined: list[tuple[int, int]] = []
    for start, end in sorted(stretches):
        if joined and start <= joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def runs_of(texts: list[list]) -> list[list[tuple[int, int, int]]]:
    """``(start, length, period)`` of every run of each word list, by start and period."""
    found: list[list[tuple[int, int, int]]] = [[] for _ in texts]
    order = sorted((k for k, words in enumerate(texts) if len(words) >= LEAST_WORDS), key=lambda k: -len(texts[k]))
    names = {word: k for k, word in enumerate(set().union(*(texts[k] for k in order)))}
    named = [np.fromiter(map(names.__getitem__, texts[k]), np.int64, len(texts[k])) for k in order]
    line, starts = _line(named, len(names))
    at, period = grid_matches(line, starts)
    if not len(at):
        return found
    # Only texts with a match need a grammar.
    chosen, own = np.unique(np.searchsorted(starts, at, side="right") - 1, return_inverse=True)
    at -= starts[chosen][own]
    line, starts = _line([named[k] for k in chosen], len(names))
    start, length, period = extended(line, at + starts[own], period)
    runs = pd.DataFrame({"start": start, "length": length, "period": period})
    runs = runs[runs["length"] >= np.maximum(LEAST_WORDS, LEAST_PERIODS * runs["period"])]
    # A multiple of a period gives the same stretch again.
    runs = runs.groupby(["start", "length"], as_index=False)["period"].min().sort_values(["start", "period"])
    own = np.searchsorted(starts, runs["start"], side="right") - 1
    for k, start, length, period in zip(own, runs["start"] - starts[own], runs["length"], runs["period"]):
        found[order[chosen[k]]].append((int(start), int(length), int(period)))
    return found


def _line(texts: list[np.ndarray], unused: int) -> tuple[np.ndarray, np.ndarray]:
    """The texts in one array, each between symbols that occur nowhere else, and where each starts."""
    pieces = [np.array([unused])]
    for k, own in enumerate(texts):
        pieces += [own, np.array([unused + k + 1])]
    starts = np.cumsum([1, *(len(own) + 1 for own in texts)])[:-1]
    return np.concatenate(pieces), starts


def grid_matches(line: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Grid points, and their periods, at which three neighbours in a row equal the word a period on.

    The texts in ``line`` stand in order of falling length, so that those
    long enough for a period come first.
    """
    ends = np.append(starts[1:], len(line))
    lengths = ends - starts - 1
    at, periods = [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    every = np.arange(1, lengths.max(initial=0) // LEAST_PERIODS + 1)
    long_enough = np.searchsorted(-lengths, -LEAST_PERIODS * every, side="right")
    for period, end in zip(every.tolist(), ends[long_enough - 1].tolist() if len(every) else []):
        grid = line[:end:period]
        same = grid[:-1] == grid[1:]
        match = np.flatnonzero(same[:-2] & same[1:-1] & same[2:])
        if len(match):
            at.append(match * period)
            periods.append(np.full(len(match), period))
    at, periods = np.concatenate(at), np.concatenate(periods)
    within = np.searchsorted(starts, at, side="right") == np.searchsorted(starts, at + 3 * periods, side="right")
    return at[within], periods[within]


def extended(line: np.ndarray, at: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, length and period of the widest stretches around grid matches.

    A stretch often holds a whole series of neighbouring matches.  Each series
    is tried from its front, twice as many matches each time, and those that
    lie in a stretch already found are passed over.
    """
    grammar, found, tries = Grammar(line), [], 1
    while len(at):
        head = np.append(True, (period[1:] != period[:-1]) | (at[1:] - at[:-1] != period[1:]))
        first = np.flatnonzero(head)
        size = np.diff(np.append(first, len(at)))
        tried = np.arange(len(at)) - np.repeat(first, size) < tries
        here, apart = at[tried], period[tried]
        start = here - grammar.common(here, here + apart, -1)
        end = here + apart + grammar.common(here, here + apart, 1)
        found.append((start, end - start, apart))
        covered = (end - apart)[np.cumsum(np.minimum(size, tries)) - 1]
        left = ~tried & (at >= np.repeat(covered, size))
        at, period, tries = at[left], period[left], 2 * tries
    return tuple(map(np.concatenate, zip(*found)))


class _Level(NamedTuple):
    """A text as symbols of one level of the grammar."""

    symbols: np.ndarray
    #: Where each symbol starts in the text; the text's length ends the list.
    starts: np.ndarray
    #: The first and last symbol of the repeat in which each symbol stands.
    first: np.ndarray
    last: np.ndarray


class Grammar:
    """A grammar of ``line``, whose first and last symbol occur nowhere else in it."""

    def __init__(self, line: np.ndarray):
        symbols, starts, unused = line, np.arange(len(line) + 1), int(line.max()) + 1
        self.levels = []
        while True:
            heads = np.flatnonzero(np.append(True, symbols[1:] != symbols[:-1]))
            ends = np.append(heads[1:], len(symbols))
            block = np.repeat(np.arange(len(heads)), ends - heads)
            self.levels.append(_Level(symbols, starts, heads[block], ends[block] - 1))
            if len(symbols) <= 3:
                return
            repeats = ends - heads
            symbols, unused = _renamed(symbols[heads], repeats, repeats > 1, unused)
            starts = np.append(starts[heads], starts[-1])
            # A symbol is a left or a right one by its name alone, so equal stretches pair up alike.
            side = (symbols * 0x9E3779B1 + len(self.levels) * 0x85EBCA77 >> 15) & 1
            paired = np.append((side[:-1] == 0) & (side[1:] == 1), False)
            symbols, unused = _renamed(symbols, np.append(symbols[1:], 0), paired, unused)
            stays = np.append(True, ~paired[:-1])
            symbols, starts = symbols[stays], starts[np.append(stays, True)]

    def common(self, one: np.ndarray, other: np.ndarray, way: int) -> np.ndarray:
        """How many symbols agree from ``one`` and ``other`` on (``way`` 1), or before them (``way`` -1).

        Each pair of places climbs until no larger symbol starts at both,
        then comes down again to where the two differ.
        """
        here, there = one.copy(), other.copy()
        top = len(self.levels) - 1
        for up, number in [*((True, k) for k in range(top)), *((False, k) for k in range(top, -1, -1))]:
            level = self.levels[number]
            active = np.arange(len(here))
            while len(active):
                a, b = _place(level, here[active], way), _place(level, there[active], way)
                go = (a >= 0) & (b >= 0) & (level.symbols[a] == level.symbols[b])
                if up:
                    above = self.levels[number + 1]
                    go &= (_place(above, here[active], way) < 0) | (_place(above, there[active], way) < 0)
                active, a, b = active[go], a[go], b[go]
                # Repeats of one symbol are passed at once, as far as both go.
                if way > 0:
                    steps = np.minimum(level.last[a] - a, level.last[b] - b) + 1
                    width = level.starts[a + steps] - level.starts[a]
                else:
                    steps = np.minimum(a - level.first[a], b - level.first[b]) + 1
                    width = level.starts[a + 1] - level.starts[a + 1 - steps]
                here[active] += way * width
                there[active] += way * width
        return np.abs(here - one)


def _place(level: _Level, at: np.ndarray, way: int) -> np.ndarray:
    """The symbol that starts (or, going back, ends) at each place; -1 where none does."""
    place = np.searchsorted(level.starts, at)
    return np.where(level.starts[place] == at, place if way > 0 else place - 1, -1)


def _renamed(symbols: np.ndarray, besides: np.ndarray, chosen: np.ndarray, unused: int) -> tuple[np.ndarray, int]:
    """``symbols`` with a new name for each different chosen pair of a symbol and what stands beside it."""
    codes, different = pd.factorize(symbols[chosen] * (int(besides.max()) + 1) + besides[chosen])
    renamed = symbols.copy()
    renamed[chosen] = unused + codes
    return renamed, unused + len(different)
