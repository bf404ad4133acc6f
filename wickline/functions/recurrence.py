"""The arithmetic of an exponential moving average, on NumPy arrays inside a task.

A missing close leaves the average as it is but ages it, so the next close counts for more.
"""

from __future__ import annotations

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

# Sent along with the task, so executors need not have this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class EmaState(NamedTuple):
    """The average, the number of closes seen, and the number of rows since the last one."""

    level: np.ndarray
    observed: np.ndarray
    missing: np.ndarray


class SegmentSummary(NamedTuple):
    """All that a stretch of consecutive rows does to the average, whatever came before it.

    ``level``, ``observed`` and ``missing`` are the state after the stretch on its own. ``first``
    is its first close and ``leading`` the number of missing rows ahead of that. ``decay`` is the
    part of the average at that first close which is left at the end.
    """

    level: np.ndarray
    observed: np.ndarray
    missing: np.ndarray
    first: np.ndarray
    leading: np.ndarray
    decay: np.ndarray


def smoothing_factor(span: int) -> float:
    return 2 / (span + 1)


def advance(
    closes: np.ndarray, starts: np.ndarray, seeds: EmaState, span: int
) -> EmaState:
    """The state after each row.

    ``closes`` holds many runs of rows back to back, with NaN for missing. ``starts`` has the
    index of each run's first row, from 0, and ``seeds`` the state before each run.
    """
    return _compute_states_and_weights(closes, starts, seeds, span)[0]


def extend_stretches(
    closes: np.ndarray, starts: np.ndarray, before: SegmentSummary, span: int
) -> SegmentSummary:
    """Each of ``before`` followed by its whole run, repeated for every row of that run."""
    lengths = np.diff(starts, append=len(closes))
    alone, kept = _compute_states_and_weights(
        closes, starts, EmaState(*np.zeros((3, len(starts)))), span
    )
    leading = np.add.reduceat(alone.observed == 0, starts)
    runs = SegmentSummary(
        *(field[starts + lengths - 1] for field in alone),
        first=alone.level[starts + np.minimum(leading, lengths - 1)],
        leading=leading,
        decay=np.multiply.reduceat(np.where(alone.observed > 1, kept, 1.0), starts),
    )
    return SegmentSummary(
        *(np.repeat(field, lengths) for field in merge_segments(before, runs, span))
    )


def merge_segments(
    earlier: SegmentSummary, later: SegmentSummary, span: int
) -> SegmentSummary:
    """The stretches made by putting each of ``later`` directly after each of ``earlier``."""
    begun = earlier.observed > 0
    goes_on = later.observed > 0
    inherited = later.decay * _weight_after_gap(earlier.missing + later.leading, span)
    level = later.level + np.where(
        begun, inherited * (earlier.level - later.first), 0.0
    )
    return SegmentSummary(
        level=np.where(goes_on, level, earlier.level),
        observed=earlier.observed + later.observed,
        missing=np.where(goes_on, later.missing, earlier.missing + later.missing),
        first=np.where(begun, earlier.first, later.first),
        leading=np.where(begun, earlier.leading, earlier.leading + later.leading),
        decay=np.where(
            begun, earlier.decay * np.where(goes_on, inherited, 1.0), later.decay
        ),
    )


def _compute_states_and_weights(
    closes: np.ndarray, starts: np.ndarray, seeds: EmaState, span: int
) -> tuple[EmaState, np.ndarray]:
    """``advance``, and the part of the previous average that each row keeps."""
    index = np.arange(len(closes))
    run = np.repeat(np.arange(len(starts)), np.diff(starts, append=len(closes)))
    present = ~np.isnan(closes)
    seen = np.cumsum(present)
    last_present = np.maximum.accumulate(np.where(present, index, -1))
    run_has_close = last_present >= starts[run]

    observed = seen + (seeds.observed - seen[starts] + present[starts])[run]
    missing = index - np.where(
        run_has_close, last_present, (starts - 1 - seeds.missing)[run]
    )
    gaps = _lag(missing, starts, seeds.missing)
    kept = np.where(present, _weight_after_gap(0, span), 1.0)
    after_gap = present & (gaps > 0)
    kept[after_gap] = _weight_after_gap(gaps[after_gap], span)
    kept[present & (observed == 1)] = 0.0

    # Following the distance from the latest close keeps a flat series exactly flat.
    latest = np.where(run_has_close, closes[last_present], seeds.level[run])
    linked = kept.copy()
    linked[starts] = 0.0
    distance = _linear_scan(linked, kept * (_lag(latest, starts, seeds.level) - latest))
    return EmaState(latest + distance, observed, missing), kept


def _weight_after_gap(gap: np.ndarray | int, span: int) -> np.ndarray:
    """The weight of the old average against a close that follows ``gap`` missing rows."""
    alpha = smoothing_factor(span)
    aged = (1 - alpha) ** (np.maximum(gap, 0) + 1.0)
    return aged / (aged + alpha)


def _lag(values: np.ndarray, starts: np.ndarray, at_starts: np.ndarray) -> np.ndarray:
    shifted = np.roll(values, 1)
    shifted[starts] = at_starts
    return shifted


def _linear_scan(factors: np.ndarray, terms: np.ndarray) -> np.ndarray:
    """Solve ``y[i] = factors[i] * y[i - 1] + terms[i]`` in place, doubling the reach each pass."""
    reach = 1
    while factors[reach:].any():
        weights = factors[reach:]
        terms[reach:] += weights * np.where(weights > 0, terms[:-reach], 0.0)
        factors[reach:] = weights * factors[:-reach]
        reach *= 2
    return terms
