"""Alternative payment date predictions, used as fallbacks or for comparison with the standard forecast."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cashtide.functions.business_days import BusinessCalendar
from cashtide.functions.dates import weekday_name
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.ladders import (
    LADDER_STATISTICS,
    candidates,
    thin_by_gap,
    round_days,
)
from cashtide.functions.money import total
from cashtide.operators.cleaning import ACCOUNT_KEY, PAYER_KEY
from cashtide.operators.dashboards import PLANNED_TYPE, RECEIVABLES_TYPE
from cashtide.operators.joins import lookup
from cashtide.operators.planning import (
    billing_habits,
    build_expected_invoices,
    build_forecast_records,
    id_contains,
    planned_payment_date,
    schedule_plan,
    still_to_invoice,
)
from cashtide.operators.prediction import (
    INVOICE_COLUMNS,
    PaymentHabits,
    date_after_delay,
    aggregate_invoices,
    date_by_ladder,
    build_candidate_delays,
    compute_delay_statistics,
    get_known_delays,
    open_invoices,
    predict_payments,
    with_week,
)
from cashtide.operators.statistics import select_grain, describe_grains, grain_name
from cashtide.operators.weekdays import get_preferred_weekdays
from cashtide.plans.quality.customers import resolve_customer_identities
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import (
    ForecastInputs,
    read_forecast_inputs,
    read_calendar,
    read_ledger,
)

# The conservative plan forecast excludes ids that contain any of these tokens.
UNUSABLE_ID_TOKENS = ("TBD", "NAN", "NaN", "0")

# Offsets in days, added to the longest observed delay to extend the candidate delays.
EXTRA_DELAY_OFFSETS = range(15, 136, 15)

# Candidate dates from 6 days before to 9 days after the cutoff move to 2 days after the cutoff;
# later ones move a week earlier.
NEAR_CUTOFF_DAYS = (-6, 9)
NEAR_CUTOFF_TARGET = 2


def predict_by_mean_delay(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict payment dates for open invoices from the account's mean delay, rolled forward to a business day."""
    mean_delays = compute_delay_statistics(
        ledger, settings, statistics=["mean"]
    ).selectExpr(*ACCOUNT_KEY, f"{round_days('mean')} AS delay_days")
    return (
        lookup(open_invoices(ledger, settings), mean_delays, ACCOUNT_KEY)
        .transform(
            derive,
            pred_date=settings.calendar.following("date_add(doc_date, delay_days)"),
        )
        .transform(derive, pred_weekday=weekday_name("pred_date"))
    )


def predict_with_fallback_grains(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict payment dates from the account's candidate delays, falling back to legal entity, then company.

    The three candidate lists are concatenated and tried in order; ``basis`` is the selected candidate's grain.
    """
    grains = {
        "account": ACCOUNT_KEY,
        "company_id": ("company_id",),
        "company": ("company",),
    }
    history = get_known_delays(ledger, settings)
    profiles = materialize(
        describe_grains(history, list(grains.values()), "dso_days", LADDER_STATISTICS)
    )
    invoices = lookup(
        open_invoices(ledger, settings), get_preferred_weekdays(ledger), PAYER_KEY
    )
    delay_arrays, basis_cases = [], []
    for name, keys in grains.items():
        delays_expr = thin_by_gap(candidates(), settings.gap_days)
        profile = select_grain(profiles, keys)
        invoices = lookup(
            invoices,
            profile.selectExpr(
                *keys, f"median AS {name}_median", f"{delays_expr} AS {name}_ladder"
            ),
            keys,
        )
        delay_arrays.append(f"coalesce({name}_ladder, array())")
        basis_cases.append(
            f"WHEN rung <= size(concat({', '.join(delay_arrays)})) THEN {literal(grain_name(keys))}"
        )
    return (
        derive(invoices, ladder=f"concat({', '.join(delay_arrays)})")
        .transform(date_by_ladder, settings)
        .transform(derive, basis=f"CASE {' '.join(basis_cases)} END")
        .transform(with_week, settings.cutoff_sql)
    )


def pulled_towards_cutoff(delay: str, settings: Settings = DEFAULT_SETTINGS) -> str:
    """Build SQL for an optimistic candidate date: no lead days, shifted into the first week or a week earlier."""
    min_offset, max_offset = NEAR_CUTOFF_DAYS
    days_from_cutoff = f"datediff(day, {settings.cutoff_sql})"
    shifted_date = f"""CASE WHEN {days_from_cutoff} > {max_offset} THEN date_sub(day, 7)
                     WHEN {days_from_cutoff} >= {min_offset} THEN date_add({settings.cutoff_sql}, {NEAR_CUTOFF_TARGET})
                     ELSE day END"""
    return f"transform(array({date_after_delay(delay, 0)}), day -> {shifted_date})[0]"


def predict_near_cutoff(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict payment dates for open invoices using candidate dates from :func:`pulled_towards_cutoff`."""
    invoices = PaymentHabits.learn(ledger, settings).attach(
        open_invoices(ledger, settings)
    )
    predictions = date_by_ladder(
        invoices, settings, candidate=partial(pulled_towards_cutoff, settings=settings)
    )
    return with_week(predictions, settings.cutoff_sql)


def predict_by_other_keys(
    ledger: DataFrame,
    keys: Sequence[str],
    settings: Settings = DEFAULT_SETTINGS,
    add_keys: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Predict payment dates from delays grouped by ``keys``, with ``standard_pred_date`` for comparison.

    ``add_keys`` adds any key columns that are missing from the ledger.
    """
    invoices = add_keys(
        PaymentHabits.learn(ledger, settings).attach(open_invoices(ledger, settings))
    )
    pooled_delays = build_candidate_delays(
        compute_delay_statistics(add_keys(ledger), settings, keys), settings, keys
    )
    return (
        date_by_ladder(invoices, settings)
        .withColumnRenamed("pred_date", "standard_pred_date")
        .drop("ladder")
        .transform(lookup, pooled_delays, keys)
        .transform(date_by_ladder, settings)
        .transform(with_week, settings.cutoff_sql)
    )


def compare_calendars(
    inputs: ForecastInputs,
    extended_calendar: BusinessCalendar,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Return daily cash for both forecasts under the configured calendar and under ``extended_calendar``.

    Payment profiles do not depend on the calendar, so they are joined once and reused for both predictions.
    """
    payment_profiles = PaymentHabits.learn(inputs.ledger, settings)
    receivables = (
        date_by_ladder(
            payment_profiles.attach(
                aggregate_invoices(open_invoices(inputs.ledger, settings))
            ),
            settings,
        )
        .withColumnRenamed("pred_date", "usual_date")
        .transform(date_by_ladder, replace(settings, calendar=extended_calendar))
        .selectExpr(
            f"{RECEIVABLES_TYPE} AS source",
            "amount",
            "array(usual_date, pred_date) AS dates",
        )
    )
    billing_profiles = billing_habits(inputs.ledger, settings)
    expected_invoices = build_expected_invoices(
        inputs.plan,
        inputs.mapping,
        billing_profiles,
        payment_profiles.weekdays,
        settings,
    )
    dates_expr = f"array({planned_payment_date(settings.calendar)}, {planned_payment_date(extended_calendar)})"
    planned = still_to_invoice(expected_invoices, settings).selectExpr(
        f"{PLANNED_TYPE} AS source", "amount", f"{dates_expr} AS dates"
    )
    return (
        receivables.unionByName(planned)
        .selectExpr(
            "source", "amount", "posexplode_outer(dates) AS (version, pred_date)"
        )
        .where("pred_date IS NOT NULL")
        .groupBy("source", "pred_date")
        .agg(
            *aliased_columns(
                federal_amount=total("amount", "version = 0"),
                extended_amount=total("amount", "version = 1"),
            )
        )
    )


def filter_conservative_records(
    records: DataFrame, ledger: DataFrame, tokens: Iterable[str] = UNUSABLE_ID_TOKENS
) -> DataFrame:
    """Keep forecast records with a valid customer id and an invoice date after the latest ledger document."""
    max_doc_date = ledger.agg(F.max("doc_date")).scalar()
    valid_records = records.where(f"cust_id IS NOT NULL AND NOT {id_contains(tokens)}")
    return valid_records.where(
        F.coalesce(F.col("invoice_date") > max_doc_date, F.lit(True))
    )


def following_business_day(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the baseline prediction: document date plus mean delay, rolled forward to a business day."""
    predictions = predict_by_mean_delay(read_ledger(spark, data_dir), settings)
    return predictions.selectExpr(
        *INVOICE_COLUMNS, "delay_days", "pred_date", "pred_weekday"
    )


def company_stats_fallback(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict payment dates, falling back to legal entity or company delays when account history yields none."""
    return predict_with_fallback_grains(
        read_ledger(spark, data_dir), settings
    ).selectExpr(
        *INVOICE_COLUMNS,
        "company_id",
        "company_id_median",
        "company_median",
        "basis",
        "pred_date",
        "week",
    )


def due_date_fallback(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tries: int = 3,
) -> DataFrame:
    """Predict payment dates, falling back to two-week steps from the due date when history yields none."""
    predictions = predict_payments(
        read_ledger(spark, data_dir), replace(settings, due_date_tries=tries)
    )
    return predictions.selectExpr(
        *INVOICE_COLUMNS,
        "due_date",
        "history_pred_date",
        "due_pred_date",
        "pred_date",
        "week",
    )


def extended_candidates_prediction(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    beyond_longest: Iterable[int] = EXTRA_DELAY_OFFSETS,
) -> DataFrame:
    """Predict payment dates with extra candidate delays for invoices older than the customer's longest delay."""
    ledger = read_ledger(spark, data_dir)
    payment_profiles = PaymentHabits.learn(
        ledger, settings, beyond_longest=beyond_longest
    )
    predictions = predict_payments(ledger, settings, payment_profiles)
    return predictions.selectExpr(*INVOICE_COLUMNS, "rung", "pred_date", "week")


def near_cutoff_prediction(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return an optimistic prediction that shifts payments expected near the cutoff into the first week."""
    predictions = predict_near_cutoff(read_ledger(spark, data_dir), settings)
    return predictions.selectExpr(*INVOICE_COLUMNS, "pred_date", "week")


def predict_by_customer_name(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict from delays grouped by customer name across companies and ids, alongside the standard prediction."""
    predictions = predict_by_other_keys(
        read_ledger(spark, data_dir), ["customer_name"], settings
    )
    return predictions.selectExpr(
        *INVOICE_COLUMNS, "standard_pred_date", "pred_date", "week"
    )


def predict_by_identity_group(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict payment dates, falling back to ids linked by name so that a renumbered account keeps its history.

    A prediction from the account's own delays always takes precedence. Only payments to the same company
    are pooled, and ``basis`` records whether the date came from the 'account' or its 'group'.
    """
    ledger = read_ledger(spark, data_dir)
    identity_groups = materialize(
        resolve_customer_identities(ledger)
        .where("cust_id != group_id")
        .select("cust_id", "group_id")
    )

    def add_group_id(df: DataFrame) -> DataFrame:
        return derive(
            lookup(df, identity_groups, ["cust_id"]),
            group_id="coalesce(group_id, cust_id)",
        )

    basis_expr = "CASE WHEN standard_pred_date IS NOT NULL THEN 'account' WHEN pred_date IS NOT NULL THEN 'group' END"
    return (
        predict_by_other_keys(ledger, ["company", "group_id"], settings, add_group_id)
        .transform(
            derive,
            basis=basis_expr,
            pred_date="coalesce(standard_pred_date, pred_date)",
        )
        .transform(with_week, settings.cutoff_sql)
        .selectExpr(
            *INVOICE_COLUMNS,
            "group_id",
            "standard_pred_date",
            "pred_date",
            "week",
            "basis",
        )
    )


def forecast_with_closures(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compare daily cash for both forecasts with and without the group's closure days."""
    extended_calendar = read_calendar(spark, data_dir, settings.calendar)
    return compare_calendars(
        read_forecast_inputs(spark, data_dir, settings), extended_calendar, settings
    )


def strict_plan_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULT_SETTINGS,
    tokens: Iterable[str] = UNUSABLE_ID_TOKENS,
) -> DataFrame:
    """Build a conservative plan forecast, excluding suspect customer ids and records that may already be invoiced."""
    inputs = read_forecast_inputs(spark, data_dir, settings)
    return filter_conservative_records(
        build_forecast_records(schedule_plan(*inputs, settings), settings),
        inputs.ledger,
        tokens,
    )
