"""Test the vectorized EMA against pandas, the reference for how missing closes are weighted."""

import numpy as np
import pandas as pd
from hypothesis import given, settings
from hypothesis import strategies as st

from wickline.functions.recurrence import (
    EmaState,
    SegmentSummary,
    advance,
    extend_stretches,
    merge_segments,
)

close_lists = st.lists(
    st.one_of(st.just(np.nan), st.floats(0.001, 1e4)), min_size=1, max_size=60
)
spans = st.sampled_from([1, 2, 10, 50])
hypothesis_settings = settings(deadline=None, database=None, derandomize=True)


def pandas_ema(values, span):
    return pd.Series(values).ewm(span=span, adjust=False).mean().fillna(0).to_numpy()


def follow(runs, span, initial_state=None):
    start_offsets = np.cumsum([0, *map(len, runs[:-1])])
    return advance(
        np.concatenate(runs),
        start_offsets,
        initial_state or EmaState(*np.zeros((3, len(runs)))),
        span,
    )


def summarize_segment(values, span):
    """Return the segment summary of ``values``, computed as the second of two runs."""
    empty_summaries = SegmentSummary(*np.zeros((6, 2)))
    summaries = extend_stretches(
        np.array([7.0, *values]), np.array([0, 1]), empty_summaries, span
    )
    return SegmentSummary(*(field[-1] for field in summaries))


@hypothesis_settings
@given(st.lists(close_lists, min_size=1, max_size=5), spans)
def test_concatenated_runs_are_independent(runs, span):
    expected = np.concatenate([pandas_ema(run, span) for run in runs])
    np.testing.assert_allclose(follow(runs, span).level, expected, rtol=1e-11)


@hypothesis_settings
@given(close_lists, close_lists, spans)
def test_ema_resumes_from_saved_state(earlier, later, span):
    saved_state = EmaState(*(field[-1:] for field in follow([earlier], span)))
    expected = pandas_ema(earlier + later, span)[len(earlier) :]
    np.testing.assert_allclose(
        follow([later], span, saved_state).level, expected, rtol=1e-11
    )


@hypothesis_settings
@given(close_lists, close_lists, close_lists, spans)
def test_merge_segments_is_associative(first, second, third, span):
    a, b, c = (summarize_segment(values, span) for values in (first, second, third))
    expected = summarize_segment(first + second + third, span)
    np.testing.assert_allclose(
        merge_segments(merge_segments(a, b, span), c, span), expected, 1e-10
    )
    np.testing.assert_allclose(
        merge_segments(a, merge_segments(b, c, span), span), expected, 1e-10
    )


def test_overflow_does_not_propagate_to_next_run():
    with np.errstate(over="ignore", invalid="ignore"):
        state = follow([[1.7e308, -1.7e308, 1.0], [2.0, 2.0, 2.0]], 10)
    assert state.level[3:].tolist() == [2.0, 2.0, 2.0]
