"""Difference covers: few places that any two sequences share after a short step.

A cover of period ``v`` is a set of remainders such that every remainder is the
difference of two of them.  From any two positions, one step of less than ``v``
leads both to places whose remainders are in the cover.
"""

from __future__ import annotations

import numpy as np

#: Covers in which each difference but 0 occurs once, by period.
COVERS = {7: (0, 1, 3), 13: (0, 1, 3, 9), 31: (0, 1, 3, 8, 12, 18)}


def covered(positions: np.ndarray, period: int) -> np.ndarray:
    """Which positions are in the cover."""
    marks = np.zeros(period, dtype=bool)
    marks[list(COVERS[period])] = True
    return marks[positions % period]


def common_steps(period: int) -> np.ndarray:
    """For remainders ``a`` and ``b``, the shortest step that leads both into the cover."""
    a, b, step = np.ogrid[:period, :period, :period]
    return (covered(a + step, period) & covered(b + step, period)).argmax(axis=2)
