"""Word shingles as sorted arrays of 64-bit hashes, computed without a loop over words."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
#: Runs hashed together, which bounds the memory that a very long text takes.
_STRETCH = 20_000
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64, at least ``length`` of each."""
    if len(_powers[0]) < length:
        size = 1 << max(16, (length - 1).bit_length())
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            _powers[k] = np.multiply.accumulate(table)
    return _powers[0], _powers[1]


def mix(values: np.ndarray) -> np.ndarray:
    """Spread the information of 64-bit values over all their bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of a text's runs of ``width`` words.

    Words are the runs between ASCII white space, with A-Z in lower case.  A
    text of fewer words has its whole word sequence as its one shingle; a
    text without words, or null, has none.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    starts = range(0, max(1, len(words) - width + 1), _STRETCH)
    return np.unique(np.concatenate([_hashes(words[k : k + _STRETCH + width - 1], width) for k in starts]))


def _hashes(words: list[bytes], width: int) -> np.ndarray:
    """Hashes of all runs of words, from differences of one running sum over the bytes."""
    line = np.frombuffer(b" ".join(words) + b" ", np.uint8)
    power, inverse = _power_tables(len(line))
    running = np.zeros(len(line) + 1, np.uint64)
    np.cumsum(_BYTE_VALUES[line] * power[: len(line)], out=running[1:])
    ends = np.flatnonzero(line == 32) + 1
    starts = np.concatenate(([0], ends[:-1]))[: max(1, len(words) - width + 1)]
    return mix((running[ends[min(width, len(words)) - 1 :]] - running[starts]) * inverse[starts])
