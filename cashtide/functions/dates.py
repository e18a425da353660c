"""Date arithmetic that does not depend on a holiday calendar."""

from __future__ import annotations

from datetime import date

from cashtide.functions.expressions import array_of, literal

# Ordered to match Spark's ``weekday``: Monday is 0.
WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)
MONDAY, TUESDAY, WEDNESDAY, THURSDAY, FRIDAY, SATURDAY, SUNDAY = range(7)

# Day offsets that roll a weekend date to a weekday, indexed Monday to Sunday.
TO_NEAREST_WEEKDAY = (0, 0, 0, 0, 0, -1, 1)
TO_NEXT_WEEKDAY = (0, 0, 0, 0, 0, 2, 1)

# Epoch for spreadsheet serial dates. Serials outside the valid range are data entry errors.
SERIAL_ORIGIN = date(1899, 12, 30)
FIRST_VALID_DATE = date(1678, 1, 1)
LAST_VALID_DATE = date(2261, 12, 31)


def to_serial(day: date) -> int:
    """Convert a date to a spreadsheet serial number."""
    return (day - SERIAL_ORIGIN).days


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month ``month_offset`` months after the month of ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def from_serial(serial: str) -> str:
    """Convert a spreadsheet serial to a date, dropping the time. NaN and out-of-range values become null."""
    is_valid = f"{serial} >= {to_serial(FIRST_VALID_DATE)} AND {serial} < {to_serial(LAST_VALID_DATE) + 1}"
    return f"IF({is_valid}, date_add({literal(SERIAL_ORIGIN)}, try_cast(floor({serial}) AS int)), NULL)"


def weekday_name(day: str) -> str:
    """Return the full English name of a date's weekday."""
    return f"get({array_of(WEEKDAYS)}, weekday({day}))"


def forecast_week(day: str, cutoff: str) -> str:
    """Return a date's forecast week: days 1 to 7 after the cutoff are week 1, and days -6 to 0 are week 0."""
    return f"int(ceil(datediff({day}, {cutoff}) / 7))"


def next_weekday_on_or_after(day: str, weekday: str) -> str:
    """Return the first date on or after ``day`` that falls on the given weekday number."""
    return f"date_add({day}, pmod({weekday} - weekday({day}), 7))"


def past_weekend(day: str) -> str:
    """Roll a Saturday or Sunday forward to Monday, leaving other dates unchanged. Holidays are ignored."""
    return f"date_add({day}, get({array_of(TO_NEXT_WEEKDAY)}, weekday({day})))"


def months_apart(end: str, start: str) -> str:
    """Return the number of calendar months from ``start`` to ``end``, ignoring the day of the month."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}))"


def seconds_between(end: str, start: str) -> str:
    """Return the exact seconds between two TIMESTAMP_NTZ values, regardless of the session time zone."""
    return f"CAST({end} - {start} AS decimal(20,6))"
