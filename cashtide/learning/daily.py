"""Top-down forecast of each company's daily payments, used to cross-check the invoice forecast."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.business_days import BusinessCalendar
from cashtide.functions.expressions import (
    array_of,
    derive,
    literal,
    aliased_columns,
    round_double,
)
from cashtide.functions.money import total
from cashtide.operators.cleaning import get_payments
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger

HOLDOUT_WEEKS = 8
# Weekly exponential decay factors. Payment volume changes faster than weekday seasonality
# or payment size.
LEVEL_MEMORY, PATTERN_MEMORY = 0.85, 0.97
# Prior weight, in payments, that shrinks a company's weekday seasonality towards the pooled estimate.
PATTERN_PRIOR_PAYMENTS = 30


def forecast_daily_payments(
    ledger_df: DataFrame,
    train_end: date,
    calendar: BusinessCalendar,
    horizon_days: int = 28,
) -> DataFrame:
    """Fit on payments through ``train_end`` and return later predictions and actuals by company and day.

    Uses seasonal exponential smoothing: the product of a weekly level, a weekday share and a
    holiday factor. Smoothing is a weighted sum, so all companies are fitted in one aggregation.
    """
    origin = literal(train_end)
    daily_df = materialize(
        get_payments(ledger_df)
        .where(f"collection_date <= date_add({origin}, {horizon_days})")
        .groupBy("company", "collection_date")
        .agg(
            *aliased_columns(actual_payments="count(*)", actual_amount=total("amount"))
        )
    )
    history_df = derive(
        daily_df.where(f"collection_date <= {origin}"),
        weeks_ago=f"datediff({origin}, collection_date) div 7",
    ).transform(derive, weight=f"pow({PATTERN_MEMORY}, weeks_ago)")
    weekday_sums = ", ".join(
        f"sum(IF(weekday(collection_date) = {n}, weight * actual_payments, 0))"
        for n in range(7)
    )
    pooled_shares, holiday_factor = _fit_pooled_seasonality(
        history_df, weekday_sums, calendar
    )

    effective_weeks = (
        f"(1 - pow({LEVEL_MEMORY}, max(weeks_ago) + 1)) / (1 - {LEVEL_MEMORY})"
    )
    models_df = history_df.groupBy("company").agg(
        *aliased_columns(
            weekly_level=f"sum(pow({LEVEL_MEMORY}, weeks_ago) * actual_payments) / ({effective_weeks})",
            pattern=f"array({weekday_sums})",
            evidence="sum(weight * actual_payments)",
            mean_amount="coalesce(try_divide(sum(weight * actual_amount), sum(weight * actual_payments)), 0)",
        )
    )
    weekday = "weekday(collection_date)"
    prior = f"{PATTERN_PRIOR_PAYMENTS} * {array_of(pooled_shares)}[{weekday}]"
    weekday_share = (
        f"(pattern[{weekday}] + {prior}) / (evidence + {PATTERN_PRIOR_PAYMENTS})"
    )
    holiday_adjustment = (
        f"IF({calendar.is_holiday('collection_date')}, {literal(holiday_factor)}, 1)"
    )
    prediction = f"weekly_level * {weekday_share} * {holiday_adjustment}"
    return (
        derive(models_df, days_ahead=f"explode(sequence(1, {horizon_days}))")
        .transform(derive, collection_date=f"date_add({origin}, days_ahead)")
        .join(daily_df, ["company", "collection_date"], "left")
        .select(
            "company",
            "collection_date",
            *aliased_columns(
                actual_payments="coalesce(actual_payments, 0)",
                actual_amount="coalesce(actual_amount, 0)",
                predicted_payments=round_double(prediction, 4),
                predicted_amount=round_double(f"{prediction} * mean_amount", 2),
            ),
        )
    )


def _fit_pooled_seasonality(
    history_df: DataFrame, weekday_sums: str, calendar: BusinessCalendar
) -> tuple[list[float], float]:
    """Estimate weekday shares and the holiday factor across all companies.

    The factor is the ratio of mean payment counts on holidays to those a week before and after.
    """
    is_holiday = calendar.is_holiday("collection_date")
    is_baseline = " OR ".join(
        calendar.is_holiday(f"date_add(collection_date, {offset})")
        for offset in (-7, 7)
    )

    def daily_mean(condition: str) -> str:
        return f"avg(IF({condition}, actual_payments, NULL))"

    pooled = (
        history_df.groupBy("collection_date", "weight")
        .agg(*aliased_columns(actual_payments="sum(actual_payments)"))
        .select(
            *aliased_columns(
                pattern=f"array({weekday_sums})",
                holiday_factor=f"{daily_mean(is_holiday)} / {daily_mean(f'({is_baseline}) AND NOT {is_holiday}')}",
            )
        )
        .first()
    )
    smoothed_counts = [(count or 0.0) + 1 for count in pooled.pattern]
    return [
        count / sum(smoothed_counts) for count in smoothed_counts
    ], pooled.holiday_factor or 0.0


def learn_daily_collections(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Forecast each company's daily payment counts and amounts over a four-week holdout period."""
    train_end = settings.cutoff - timedelta(weeks=HOLDOUT_WEEKS)
    return forecast_daily_payments(
        read_ledger(spark, data_dir), train_end, settings.calendar
    )
