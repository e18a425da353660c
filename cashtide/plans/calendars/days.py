"""Holiday and business-day calendar tables, and the ledger reports that use them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.business_days import BusinessCalendar, day_label
from cashtide.functions.dates import FRIDAY, SATURDAY, past_weekend
from cashtide.functions.expressions import array_of, derive, literal, aliased_columns
from cashtide.functions.money import safe_divide, total
from cashtide.operators.cleaning import IS_OPEN, PAYER_KEY, get_payments
from cashtide.operators.joins import lookup
from cashtide.operators.prediction import INVOICE_COLUMNS
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_table

CALENDARS = ("federal", "extended")


def list_holidays(closures: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Return the holidays per calendar: 'federal' has those of ``calendar``, and 'extended' adds closure days."""
    public_holidays = (
        closures.sparkSession.range(1, numPartitions=1)
        .selectExpr(f"explode({array_of(CALENDARS)}) AS calendar")
        .selectExpr(
            "calendar",
            f"explode({array_of(sorted(calendar.holidays))}) AS holiday_date",
        )
    )
    closure_days = closures.selectExpr(
        "'extended' AS calendar", "closure_date AS holiday_date"
    )
    holidays = public_holidays.unionByName(
        closure_days.where("holiday_date IS NOT NULL")
    ).distinct()
    return derive(holidays, day_label=day_label("holiday_date", "true"))


def build_calendar_table(
    holidays: DataFrame, calendars: Sequence[str], first: date, last: date
) -> DataFrame:
    """Build one row per calendar and date, with its label and the results of the three date adjustment rules.

    ``holidays`` has ``calendar`` and ``holiday_date`` columns. Each holiday is exploded over the next three
    days, so every date has flags for recent holidays and every closure is followed by a business-day row.
    The next business day is looked up within the year, falling back to the first one in any later year.
    """
    date_range = holidays.sparkSession.range((last - first).days + 3).selectExpr(
        f"explode({array_of(calendars)}) AS calendar",
        f"date_add({literal(first)}, int(id)) AS day",
    )
    holiday_offsets = derive(holidays, after="explode(sequence(0, 3))").selectExpr(
        "calendar", "date_add(holiday_date, after) AS day", "after"
    )
    days = (
        date_range.unionByName(holiday_offsets, allowMissingColumns=True)
        .groupBy("calendar", "day")
        .agg(
            *aliased_columns(
                **{f"closed_{lag}_ago": f"bool_or(after <=> {lag})" for lag in range(3)}
            )
        )
        .transform(derive, year="year(day)", day_label=day_label("day", "closed_0_ago"))
    )
    first_business_day = "min(IF(day_label IS NULL, day, NULL))"
    later_years_window = "PARTITION BY calendar ORDER BY year DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    years = (
        days.groupBy("calendar", "year")
        .agg(*aliased_columns(opens=first_business_day))
        .selectExpr(
            "calendar", "year", f"min(opens) OVER ({later_years_window}) AS reopens"
        )
    )
    following = f"coalesce({first_business_day} OVER (PARTITION BY calendar, year ORDER BY day DESC), reopens)"
    adjusted = f"""CASE WHEN weekday(day) = {SATURDAY} AND NOT closed_1_ago THEN day - 1
                        WHEN weekday(day) = {SATURDAY} AND NOT closed_2_ago THEN day - 2
                        WHEN weekday(day) = {FRIDAY} AND closed_0_ago AND NOT closed_1_ago THEN day - 1
                        ELSE following_date END"""
    return (
        derive(days.join(years, ["calendar", "year"]), following_date=following)
        .where(f"day BETWEEN {literal(first)} AND {literal(last)}")
        .transform(
            derive,
            calendar_date="day",
            adjusted_date=adjusted,
            rolled_date=past_weekend("day"),
        )
        .select(
            "calendar",
            "calendar_date",
            "day_label",
            "following_date",
            "adjusted_date",
            "rolled_date",
        )
    )


def aligned_due_dates(ledger: DataFrame, calendar: BusinessCalendar) -> DataFrame:
    """Align each open invoice's due date to a business day on one of the payer's preferred weekdays."""
    invoices = lookup(ledger.where(IS_OPEN), get_preferred_weekdays(ledger), PAYER_KEY)
    aligned_date = calendar.aligned("due_date", "weekdays")
    return invoices.selectExpr(
        *INVOICE_COLUMNS, "due_date", f"{aligned_date} AS aligned_date"
    )


def summarise_payments_by_day_class(
    ledger: DataFrame, calendar: BusinessCalendar
) -> DataFrame:
    """Aggregate payments by company and the day class of the collection date."""
    return (
        derive(
            get_payments(ledger),
            day_class=f"coalesce({calendar.day_label('collection_date')}, 'Business')",
            is_holiday=calendar.is_holiday("collection_date"),
        )
        .groupBy("company", "day_class", "is_holiday")
        .agg(*aliased_columns(payments="count(*)", amount=total("amount")))
        .transform(
            derive,
            amount_share=safe_divide(
                "amount", "sum(amount) OVER (PARTITION BY company)"
            ),
        )
    )


def holiday_calendar(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the non-payment days: US federal holidays, with and without the group's closure days."""
    return list_holidays(read_table(spark, data_dir, "closure_days"), settings.calendar)


def business_day_calendar(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    first: date = date(2022, 1, 1),
    last: date = date(2028, 12, 31),
) -> DataFrame:
    """Return each date's label and its adjusted date under each rule, with and without closure days."""
    return build_calendar_table(
        holiday_calendar(spark, data_dir, settings), CALENDARS, first, last
    )


def align_due_dates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open invoice's payment date, assuming the customer pays on a preferred weekday once it is due."""
    return aligned_due_dates(read_ledger(spark, data_dir), settings.calendar)


def payment_day_classes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report cash received by day class, including weekends and holidays, when the forecast expects none."""
    return summarise_payments_by_day_class(
        read_ledger(spark, data_dir), settings.calendar
    )
