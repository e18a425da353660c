"""Business-day calendar for payment dates.

A calendar holds only a few dozen dates per year, regardless of ledger size. Offsets for the days
around each holiday are precomputed and compiled into expressions, so date adjustment needs no join
and works inside the array lambdas that iterate over a customer's delays and weekdays.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from datetime import date, timedelta
from functools import cached_property

from cashtide.functions.dates import (
    FRIDAY,
    MONDAY,
    SATURDAY,
    SUNDAY,
    THURSDAY,
    TO_NEAREST_WEEKDAY,
    TO_NEXT_WEEKDAY,
    next_weekday_on_or_after,
)
from cashtide.functions.expressions import array_of, array_literal

DEFAULT_YEARS = range(2023, 2028)

# US federal holidays on a fixed date, as (month, day, first year in force).
FIXED_HOLIDAYS = (
    (1, 1, 1870),
    (6, 19, 2021),
    (7, 4, 1870),
    (11, 11, 1938),
    (12, 25, 1870),
)
# US federal holidays on a fixed weekday, as (month, earliest possible day, weekday).
FLOATING_HOLIDAYS = (
    (1, 15, MONDAY),
    (2, 15, MONDAY),
    (5, 25, MONDAY),
    (9, 1, MONDAY),
    (10, 8, MONDAY),
    (11, 22, THURSDAY),
)

_EPOCH = date(1970, 1, 1)


def federal_holidays(years: Iterable[int] = DEFAULT_YEARS) -> frozenset[date]:
    """Return the US federal holidays in the given years, including their observed dates."""
    years = set(years)
    holidays = set()
    # New Year's Day on a Saturday is observed in the previous year, so look one year ahead.
    for year in years | {year + 1 for year in years}:
        fixed = [
            date(year, month, day)
            for month, day, first_year in FIXED_HOLIDAYS
            if year >= first_year
        ]
        holidays.update(
            fixed, (day + timedelta(TO_NEAREST_WEEKDAY[day.weekday()]) for day in fixed)
        )
        for month, day, weekday in FLOATING_HOLIDAYS:
            earliest = date(year, month, day)
            holidays.add(earliest + timedelta((weekday - earliest.weekday()) % 7))
    return frozenset(day for day in holidays if day.year in years)


@dataclass(frozen=True)
class BusinessCalendar:
    """A Monday-to-Friday calendar that excludes ``holidays``. Date methods return SQL expressions."""

    holidays: frozenset[date] = field(default_factory=federal_holidays, repr=False)

    def with_closures(self, days: Iterable[date]) -> BusinessCalendar:
        """Return a copy of this calendar with additional non-business days."""
        return BusinessCalendar(self.holidays | frozenset(days))

    def is_holiday(self, day: str) -> str:
        """Check whether the date is a holiday, even if it falls on a weekend."""
        return _is_date_in(day, self._closed)

    def day_label(self, day: str) -> str:
        """Return 'Saturday', 'Sunday' or 'Holiday', or null for a business day. Weekends take precedence."""
        return day_label(day, self.is_holiday(day))

    def following(self, day: str) -> str:
        """Return the first business day on or after the date."""
        return f"date_add({day}, {self._move(day, self._following, TO_NEXT_WEEKDAY)})"

    def adjusted(self, day: str) -> str:
        """Adjust a scheduled payment date to the business day on which it is paid.

        Payers settle before a weekend if they can: a Saturday rolls back to Friday, and a Friday
        holiday to Thursday if that is a business day. All other non-business days roll forward.
        """
        return f"date_add({day}, {self._move(day, self._adjusted, TO_NEAREST_WEEKDAY)})"

    def aligned(self, day: str, weekdays: str) -> str:
        """Align the date to a business day using the customer's preferred payment weekdays.

        ``weekdays`` is an array of weekday numbers in order of preference. For each one, roll
        forward to that weekday and stop if it is a business day; otherwise adjust the date and try
        the next weekday from there. If the array is null or empty, the date is only adjusted.
        """
        target = next_weekday_on_or_after("attempt.day", "favourite")
        return f"""aggregate(
            coalesce({weekdays}, array()),
            named_struct('day', {day}, 'settled', false),
            (attempt, favourite) -> CASE
                WHEN attempt.settled THEN attempt
                WHEN favourite < {SATURDAY} AND NOT {self.is_holiday(target)}
                    THEN named_struct('day', {target}, 'settled', true)
                ELSE named_struct('day', {self.adjusted(target)}, 'settled', false) END,
            attempt -> IF(attempt.settled, attempt.day, {self.adjusted("attempt.day")}))"""

    def _move(
        self, day: str, rule: Callable[[int], int], default_offsets: tuple[int, ...]
    ) -> str:
        """Compile ``rule`` into a day offset: ``default_offsets`` by weekday, with overrides near holidays."""
        nearby_days = sorted(
            {holiday + delta for holiday in self._closed for delta in range(-2, 2)}
        )
        offsets = {epoch_day: rule(epoch_day) - epoch_day for epoch_day in nearby_days}
        overrides = {
            d: offset
            for d, offset in offsets.items()
            if offset != default_offsets[_weekday(d)]
        }
        by_weekday = f"get({array_of(default_offsets)}, weekday({day}))"
        if not overrides:
            return by_weekday
        offset_map = f"map_from_arrays({array_literal(overrides, 'int')}, {array_literal(overrides.values(), 'int')})"
        by_date = f"try_element_at({offset_map}, unix_date({day}))"
        # Spark scans maps linearly but hashes IN lists, so check membership first to skip the map for most dates.
        return f"IF({_is_date_in(day, overrides)}, {by_date}, {by_weekday})"

    @cached_property
    def _closed(self) -> frozenset[int]:
        """Holidays as epoch days, which unlike dates cannot overflow after year 9999."""
        return frozenset((day - _EPOCH).days for day in self.holidays)

    def _following(self, epoch_day: int) -> int:
        while _weekday(epoch_day) >= SATURDAY or epoch_day in self._closed:
            epoch_day += 1
        return epoch_day

    def _adjusted(self, epoch_day: int) -> int:
        start = epoch_day - 1 if _weekday(epoch_day) == SATURDAY else epoch_day
        if (
            _weekday(start) == FRIDAY
            and start in self._closed
            and start - 1 not in self._closed
        ):
            return start - 1
        return self._following(start)


def day_label(day: str, is_holiday: str) -> str:
    """Return 'Saturday' or 'Sunday' on weekends, 'Holiday' on other days where ``is_holiday`` is true, else null."""
    return f"""CASE WHEN weekday({day}) = {SATURDAY} THEN 'Saturday'
                    WHEN weekday({day}) = {SUNDAY} THEN 'Sunday'
                    WHEN {is_holiday} THEN 'Holiday' END"""


def _weekday(epoch_day: int) -> int:
    return (epoch_day + _EPOCH.weekday()) % 7


def _is_date_in(day: str, epoch_days: Iterable[int]) -> str:
    in_list = ", ".join(map(str, sorted(epoch_days)))
    return f"(unix_date({day}) IN ({in_list}))" if in_list else "false"
