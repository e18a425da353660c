"""Test holidays, business day adjustment rules and forecast weeks."""

from datetime import date, timedelta

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cashtide.functions.business_days import BusinessCalendar, federal_holidays
from cashtide.functions.dates import (
    WEEKDAYS,
    from_serial,
    month_start,
    past_weekend,
    forecast_week,
)
from cashtide.functions.expressions import array_of, literal
from cashtide.plans.calendars.days import (
    business_day_calendar,
    list_holidays,
    build_calendar_table,
)
from tests.books import CUTOFF, write_books
from tests.compare import collect_sorted_rows, eval_expression

FEDERAL_CALENDAR = BusinessCalendar()


def test_weekend_holidays_are_observed_on_the_nearest_weekday():
    assert {
        date(2026, 7, 3),
        date(2026, 7, 4),
        date(2023, 1, 2),
        date(2027, 12, 31),
    } <= FEDERAL_CALENDAR.holidays
    assert date(2028, 1, 1) not in FEDERAL_CALENDAR.holidays
    assert len(federal_holidays([2024])) == 11
    assert date(2019, 6, 19) not in federal_holidays([2019])


@pytest.mark.parametrize(
    ("day", "closure", "expected"),
    [
        ("2024-07-30", None, "2024-07-30"),
        ("2024-08-03", None, "2024-08-02"),
        ("2024-08-04", None, "2024-08-05"),
        ("2024-09-01", None, "2024-09-03"),
        ("2024-07-04", None, "2024-07-05"),
        ("2025-07-04", None, "2025-07-03"),
        ("2025-07-05", None, "2025-07-03"),
        ("2024-12-24", "2024-12-24", "2024-12-26"),
        ("2024-12-25", "2024-12-24", "2024-12-26"),
        ("2024-11-28", "2024-11-29", "2024-12-02"),
        ("2024-11-29", "2024-11-29", "2024-12-02"),
        ("2024-11-30", "2024-11-29", "2024-12-02"),
        ("2028-07-04", "9999-12-31", "2028-07-04"),
    ],
)
def test_adjusts_date_to_business_day(spark, day, closure, expected):
    calendar = FEDERAL_CALENDAR.with_closures(
        [date.fromisoformat(closure)] if closure else []
    )
    assert str(eval_expression(spark, calendar.adjusted(f"DATE'{day}'"))) == expected


@pytest.mark.parametrize(
    ("day", "favourites", "expected"),
    [
        ("2024-08-03", [], "2024-08-02"),
        ("2024-07-31", ["Wednesday"], "2024-07-31"),
        ("2024-07-31", ["Tuesday"], "2024-08-06"),
        ("2024-08-30", ["Monday", "Thursday"], "2024-09-05"),
        ("2024-08-30", ["Monday"], "2024-09-03"),
        ("2024-08-03", ["Saturday"], "2024-08-02"),
        ("2024-07-29", ["Saturday", "Wednesday"], "2024-08-07"),
    ],
)
def test_aligns_date_to_preferred_weekdays(spark, day, favourites, expected):
    weekdays = f"CAST({array_of(map(WEEKDAYS.index, favourites))} AS array<int>)"
    assert (
        str(eval_expression(spark, FEDERAL_CALENDAR.aligned(f"DATE'{day}'", weekdays)))
        == expected
    )


def test_the_three_weekend_rules_differ_before_labor_day(spark):
    rules = (FEDERAL_CALENDAR.adjusted, past_weekend, FEDERAL_CALENDAR.following)
    adjusted_dates = [
        eval_expression(spark, rule("DATE'2024-08-31'")) for rule in rules
    ]
    assert adjusted_dates == [date(2024, 8, 30), date(2024, 9, 2), date(2024, 9, 3)]


@settings(max_examples=20, deadline=None, database=None)
@given(closures=st.frozensets(st.dates(date(2030, 3, 1), date(2030, 3, 28))))
def test_dates_roll_to_correct_business_day_for_arbitrary_closures(spark, closures):
    def is_business_day(day):
        return day.weekday() < 5 and day not in closures

    def roll_forward(day):
        return next(
            candidate
            for candidate in (day + timedelta(n) for n in range(60))
            if is_business_day(candidate)
        )

    calendar = BusinessCalendar(closures | {date(2000, 1, 3)})
    holidays = list_holidays(
        spark.sql("SELECT date(NULL) AS closure_date"), calendar
    ).where("calendar = 'federal'")
    calendar_df = build_calendar_table(
        holidays, ["federal"], date(2030, 2, 20), date(2030, 4, 5)
    )
    rule_exprs = [
        rule("calendar_date")
        for rule in (calendar.day_label, calendar.following, calendar.adjusted)
    ]
    for row in calendar_df.selectExpr("*", *rule_exprs).collect():
        assert row[-3:] == (row.day_label, row.following_date, row.adjusted_date)
        day = row.calendar_date
        back_to_thursday = (
            [day - timedelta(n) for n in range(day.weekday() - 2)]
            if day.weekday() in (4, 5)
            else []
        )
        assert (row.day_label is None) == is_business_day(day)
        assert row.following_date == roll_forward(day)
        assert row.adjusted_date == next(
            filter(is_business_day, back_to_thursday), roll_forward(day)
        )


def test_dates_roll_past_week_long_closure_spanning_year_end_and_table_end(
    spark, tmp_path
):
    # Friday 27 December 2030 to Thursday 2 January 2031.
    closures = [
        {"closure_date": date(2030, 12, 27) + timedelta(days)} for days in range(7)
    ]
    data_dir = write_books(tmp_path, closure_days=closures)
    table = business_day_calendar(
        spark, data_dir, first=date(2030, 12, 26), last=date(2030, 12, 30)
    )
    assert collect_sorted_rows(
        table.where("calendar = 'extended'"),
        "day(calendar_date)",
        "following_date",
        "adjusted_date",
    ) == [
        (26, date(2030, 12, 26), date(2030, 12, 26)),
        (27, date(2031, 1, 3), date(2030, 12, 26)),
        (28, date(2031, 1, 3), date(2030, 12, 26)),
        (29, date(2031, 1, 3), date(2031, 1, 3)),
        (30, date(2031, 1, 3), date(2031, 1, 3)),
    ]
    assert [file.rpartition("/")[2] for file in table.inputFiles()] == [
        "closure_days.parquet"
    ]


def test_week_one_is_the_seven_days_after_the_cutoff(spark):
    weeks = (
        forecast_week(literal(CUTOFF + timedelta(days)), literal(CUTOFF))
        for days in (-7, -6, 0, 1, 7, 8)
    )
    assert eval_expression(spark, f"array({', '.join(weeks)})") == [-1, 0, 0, 1, 1, 2]


@pytest.mark.parametrize(
    ("serial", "expected"),
    [
        ("45501.99", CUTOFF),
        ("-0.5", date(1899, 12, 29)),
        ("-81081", date(1678, 1, 1)),
        ("-81081.5", None),
        ("132219.9", date(2261, 12, 31)),
        ("132220", None),
        ("NaN", None),
        ("-Infinity", None),
    ],
)
def test_from_serial_returns_date_or_null(spark, serial, expected):
    assert eval_expression(spark, from_serial(f"double('{serial}')")) == expected


def test_month_start_crosses_year_boundaries():
    assert [month_start(CUTOFF, n) for n in (-7, 0, 6)] == [
        date(2023, 12, 1),
        date(2024, 7, 1),
        date(2025, 1, 1),
    ]
