"""Weighting one survey to the mix of another, by one factor per category."""

from __future__ import annotations

import numpy as np

#: How far the weighted shares may be from those asked for.
TOLERANCE = 1e-10
_STEPS = 500


def mix_factors(weights: np.ndarray, row_shares: np.ndarray, column_shares: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A factor per row and per column of ``weights`` that give its weight these shares by row and by column.

    A category whose share is to be zero gets the factor zero.  Fails if no
    factors give the shares, which happens where empty cells rule them out.

    The factors' logarithms minimise a convex function whose slopes are the
    errors of the shares; Newton's steps, halved where they would not lower it,
    also settle mixes that scaling rows and columns in turn approaches slowly.
    """
    rows, columns = row_shares > 0, column_shares > 0
    cells = weights[np.ix_(rows, columns)] / weights.sum()
    asked = np.concatenate([row_shares[rows], column_shares[columns]])
    split = int(rows.sum())

    def scaled(logs: np.ndarray) -> np.ndarray:
        return cells * np.exp(logs[:split, None] + logs[None, split:])

    def height(logs: np.ndarray) -> float:
        return scaled(logs).sum() - asked @ logs

    logs = np.zeros(len(asked))
    with np.errstate(over="ignore", invalid="ignore"):
        for _ in range(_STEPS):
            now = scaled(logs)
            sums = np.concatenate([now.sum(axis=1), now.sum(axis=0)])
            if np.abs(sums / now.sum() - asked).max() <= TOLERANCE / 10:
                factors = np.zeros(len(row_shares)), np.zeros(len(column_shares))
                factors[0][rows], factors[1][columns] = np.exp(logs[:split]), np.exp(logs[split:])
                return factors
            slopes = np.diag(sums)
            slopes[:split, split:], slopes[split:, :split] = now, now.T
            step = np.linalg.lstsq(slopes, asked - sums, rcond=None)[0]
            size = 1.0
            while size > 1e-6 and not height(logs + size * step) <= height(logs) + 1e-15:
                size /= 2
            logs = logs + size * step
    raise ValueError("no factors per category give the weights this mix")
