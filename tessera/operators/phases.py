"""Split a series into phases of steady change by exact change-point search."""

from __future__ import annotations

import numpy as np

#: Costs are compared after rounding to so many decimals, so that equal ones tie.
DECIMALS = 9


class LineFits:
    """Least-squares lines through any stretch of a series, from running sums."""

    def __init__(self, values: np.ndarray):
        day = np.arange(len(values)) - len(values) / 2
        terms = (np.ones(len(values)), day, day * day, values, day * values, values * values)
        self.sums = np.concatenate([np.zeros((6, 1)), np.cumsum(terms, axis=1)], axis=1)

    def _moments(self, start, end) -> tuple:
        n, t, tt, y, ty, yy = (s[end] - s[start] for s in self.sums)
        return tt - t * t / n, ty - t * y / n, yy - y * y / n

    def residual(self, start, end):
        """Squared residuals of the lines from each ``start`` up to before its ``end``."""
        tt, ty, yy = self._moments(start, end)
        return np.maximum(yy - ty * ty / tt, 0)

    def slope(self, start: int, end: int) -> float:
        tt, ty, _ = self._moments(start, end)
        return float(ty / tt)


def split_phases(values: np.ndarray, shortest: int, penalty: float, prune: bool = True) -> list[int]:
    """First places of the phases that fit ``values`` at the least cost.

    A phase has ``shortest`` values at least (2 or more) and costs the squared
    residuals of its own line, plus ``penalty``. Equal costs go to fewer phases,
    then to the earlier one of the first starts that differ. A series shorter
    than ``shortest`` is one phase.

    The best split up to each place is found from the best ones before it. A start
    from which a place was reached at more than its least cost cannot win again
    once a phase may begin at that place, so it is left out from then on. No phase
    begins and ends within ``shortest`` places, so as many are worked out at once.
    """
    if len(values) < 2 * shortest:
        return [0]
    fits, last = LineFits(np.asarray(values, np.float64)), len(values)
    costs = np.zeros(last + 1)  # of the best phases up to a place
    best = {0: (0, [])}  # their number and starts
    starts = np.array([0])
    lost_from = np.full(last + 1, last + 1)  # the place from which a start cannot win
    for first in range(shortest, last + 1, shortest):
        ends = np.arange(first, min(first + shortest, last + 1))[:, None]
        if prune:
            starts = starts[lost_from[starts] > first]
        latest = ends - shortest
        fitted = np.round(costs[starts] + fits.residual(np.minimum(starts, latest), ends), DECIMALS)
        fitted[starts > latest] = np.inf
        least = fitted.min(axis=1, keepdims=True)
        for i, k in np.argwhere(fitted == least).tolist():
            end, s = first + i, int(starts[k])
            found = (best[s][0] + 1, [*best[s][1], s])
            best[end] = min(best.get(end, found), found)
        costs[ends] = least + penalty
        late = (fitted > costs[ends]) & (starts <= latest)
        lost = np.where(late, ends + shortest, last + 1).min(axis=0)
        lost_from[starts] = np.minimum(lost_from[starts], lost)
        starts = np.append(starts, ends)
    return best[last][1]
