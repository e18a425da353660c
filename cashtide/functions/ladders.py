"""Delay ladders: short, ascending arrays of a customer's candidate payment delays.

An open invoice is predicted using its customer's shortest candidate delay. If that date passes
without payment, the next candidate becomes the prediction, and so on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable

from cashtide.functions.expressions import literal

LADDER_STATISTICS = ("median", "mode", "mean", "p80", "p100")

# Smaller differences are floating-point error and must not affect comparisons.
TOLERANCE = literal(1e-9)


def round_days(days: str) -> str:
    """Round days to an integer (half to even), allowing for floating-point error."""
    nearest_half = f"rint(2 * ({days})) / 2"
    return f"int(rint(IF(abs({days} - {nearest_half}) < {TOLERANCE}, {nearest_half}, {days})))"


def floor_days(days: str) -> str:
    """Round days towards negative infinity, allowing for floating-point error."""
    return f"int(floor({days} + {TOLERANCE}))"


def candidates(extra_offsets: Iterable[int] = ()) -> str:
    """Return a profile's candidate delays, plus one at each of ``extra_offsets`` days past its maximum."""
    delays = [*LADDER_STATISTICS, *(f"p100 + {offset}" for offset in extra_offsets)]
    return f"array({', '.join(delays)})"


def thin_by_gap(delays: str, gap_days: str | int) -> str:
    """Sort the delays and keep those that exceed the last retained delay by more than ``gap_days``."""
    return _thin_delays(delays, lambda previous: f"{previous} + {gap_days}")


def thin_by_ratio(delays: str, ratio: float) -> str:
    """Sort the delays and keep those that exceed the last retained delay times ``1 + ratio``."""
    return _thin_delays(delays, lambda previous: f"{previous} * {literal(1.0 + ratio)}")


def _thin_delays(delays: str, threshold_fn: Callable[[str], str]) -> str:
    exceeds_threshold = (
        f"delay - ({threshold_fn('try_element_at(kept, -1)')}) >= {TOLERANCE}"
    )
    return f"""aggregate(
        sort_array({delays}),
        CAST(array() AS array<double>),
        (kept, delay) -> IF(size(kept) = 0 OR {exceeds_threshold}, array_append(kept, delay), kept))"""


def first_delay_after(
    ladder: str, delay_to_date: Callable[[str], str], cutoff: str
) -> str:
    """Return the first candidate dated after the cutoff as ``struct(rung, day)``, or null if there is none.

    ``rung`` is the candidate's 1-based position. ``delay_to_date`` converts a delay to a date
    expression, which is not evaluated for candidates after the first match.
    """
    is_after_cutoff = f"found.day > {cutoff}"
    next_candidate = (
        f"named_struct('rung', found.rung + 1, 'day', {delay_to_date('delay')})"
    )
    return f"""aggregate(
        {ladder},
        named_struct('rung', 0, 'day', CAST(NULL AS date)),
        (found, delay) -> IF({is_after_cutoff}, found, {next_candidate}),
        found -> IF({is_after_cutoff}, found, NULL))"""
