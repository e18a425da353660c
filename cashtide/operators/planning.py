"""Convert a monthly revenue plan into future invoices and their payment dates."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from cashtide.functions.business_days import BusinessCalendar
from cashtide.functions.dates import months_apart, past_weekend
from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.ladders import floor_days
from cashtide.operators.cleaning import IS_PAID, MISSING_ID, PAYER_KEY
from cashtide.operators.joins import lookup, lookup_all
from cashtide.operators.prediction import with_week
from cashtide.operators.timelines import (
    VALIDITY_COLUMNS,
    with_unbounded_validity,
    as_of,
    resolve_cutoff_maps,
    collect_cutoff_maps,
)
from cashtide.operators.weekdays import (
    get_preferred_weekdays,
    get_preferred_weekdays_as_of,
)
from cashtide.schemas import BILLING_KEY
from cashtide.session import materialize, spread
from cashtide.settings import DEFAULT_SETTINGS, Settings

SCHEDULE_COLUMNS = (
    *BILLING_KEY,
    *PAYER_KEY,
    "mean_dso",
    "invoice_day",
    "month_offset",
    "amount",
    "invoice_date",
    "expected_date",
    "pred_date",
)
RECORD_COLUMNS = (
    "invoice_date",
    "amount",
    "pred_date",
    *PAYER_KEY,
    "bfc",
    "sfc",
    "billing_customer_id",
    "unique_id",
)


def map_customers(plan: DataFrame, mapping: DataFrame) -> DataFrame:
    """Left join each plan row to its ledger customer, flagging matches in ``mapped``.

    Duplicate billing keys in the mapping duplicate the plan row. Additional mapping columns are
    included, prefixed with ``mapping_`` if their names collide with plan columns.
    """
    colliding_columns = (
        set(plan.columns).intersection(mapping.columns).difference(BILLING_KEY)
    )
    customers_df = derive(mapping, mapped="true").withColumnsRenamed(
        {c: f"mapping_{c}" for c in colliding_columns}
    )
    return derive(
        lookup_all(spread(plan), customers_df, BILLING_KEY), mapped="mapped IS NOT NULL"
    )


def id_contains(tokens: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether ``cust_id`` contains any token; false for a null ID."""
    conditions = [f"contains(cust_id, {literal(token)})" for token in tokens]
    return f"coalesce({' OR '.join(conditions) or 'false'}, false)"


def get_plan_by_customer(
    plan: DataFrame, mapping: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return positive amounts for known, non-placeholder customers, one row per plan row and ``plan_month``."""
    return (
        map_customers(plan, mapping)
        .where(
            f"cust_id != {MISSING_ID} AND NOT {id_contains(settings.placeholder_tokens)}"
        )
        .transform(unpivot_months, settings)
        .where("amount > 0")
    )


def unpivot_months(plan: DataFrame, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
    """Unpivot the plan's month columns into ``plan_month`` and ``amount``."""
    month_structs = ", ".join(
        f"named_struct('plan_month', {literal(month)}, 'amount', {column})"
        for column, month in settings.plan_columns.items()
    )
    return plan.selectExpr("*", f"inline(array({month_structs}))").drop(
        *settings.plan_columns
    )


def billing_habits(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the trailing mean payment delay and invoice day of month for each customer ID.

    The trailing window ends at the customer's latest paid invoice for the delay, and at its latest
    invoice in a closed month for the invoice day. Rows are pre-aggregated by customer and date, so
    the window that finds those dates has at most one row per calendar day. A timeline is also grouped
    by validity period, and is exploded by cutoff only after repartitioning by customer.
    """
    keys = ["cust_id", *settings.scope]
    customer_window = f"OVER (PARTITION BY {', '.join(keys)})"
    in_closed_month = f"doc_date < trunc({settings.cutoff_sql}, 'month')"
    recently_paid = (
        f"datediff(latest_paid_date, doc_date) BETWEEN 0 AND {settings.trailing_days}"
    )
    recently_billed = (
        f"datediff(latest_closed_date, doc_date) BETWEEN 0 AND {settings.trailing_days}"
    )
    version_columns = VALIDITY_COLUMNS if settings.timeline_days else settings.scope
    daily_df = ledger.groupBy("cust_id", *version_columns, "doc_date").agg(
        *aliased_columns(
            invoices="count(*)",
            has_paid=f"count_if({IS_PAID}) > 0",
            delays=f"count(IF({IS_PAID}, dso_days, NULL))",
            delay_sum=f"sum(IF({IS_PAID}, dso_days, NULL))",
        )
    )
    if settings.timeline_days:
        daily_df = as_of(daily_df.repartition("cust_id"), settings.timeline_days)
    return (
        derive(
            daily_df,
            latest_paid_date=f"max(IF(has_paid, doc_date, NULL)) {customer_window}",
            latest_closed_date=f"max(IF({in_closed_month}, doc_date, NULL)) {customer_window}",
        )
        .groupBy(*keys, "latest_paid_date", "latest_closed_date")
        .agg(
            *aliased_columns(
                match_id="upper(cust_id)",
                has_paid="bool_or(has_paid)",
                mean_dso=_ratio_of_sums("delay_sum", "delays", recently_paid),
                invoice_day=_ratio_of_sums(
                    "invoices * day(doc_date)", "invoices", recently_billed
                ),
            )
        )
    )


def _ratio_of_sums(numerator: str, denominator: str, condition: str) -> str:
    return f"try_divide(sum(IF({condition}, {numerator}, NULL)), sum(IF({condition}, {denominator}, NULL)))"


def compute_trailing_delays(habits: DataFrame) -> DataFrame:
    """Return the trailing mean delay for each customer with at least one paid invoice."""
    return habits.where("has_paid").selectExpr(
        "cust_id", "match_id", "latest_paid_date AS latest_doc_date", "mean_dso"
    )


def compute_trailing_invoice_days(habits: DataFrame) -> DataFrame:
    """Return the trailing mean invoice day for each customer invoiced in a closed month."""
    return habits.where("latest_closed_date IS NOT NULL").selectExpr(
        "cust_id", "match_id", "latest_closed_date AS latest_doc_date", "invoice_day"
    )


def with_billing_habits(
    rows: DataFrame, habits: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``mean_dso`` and ``invoice_day`` by customer ID, with defaults for unknown customers.

    The missing-ID sentinel 'Not Available' and a literal 'NOT AVAILABLE' share a ``match_id``. Only that ID
    can have two delays and two invoice days, and its plan rows get every combination. For a timeline, rows
    are joined and materialized once, then exploded by ``cutoff``, so reading a cutoff does not rerun the join.
    """
    default_dso = literal(float(settings.default_dso))
    default_day = literal(float(settings.default_invoice_day))
    habits_by_id_df = (
        habits.groupBy(*settings.scope, "match_id")
        .agg(
            *aliased_columns(
                delays=f"collect_list(IF(has_paid, coalesce(mean_dso, {default_dso}), NULL))",
                days="collect_list(invoice_day)",
            )
        )
        .withColumnRenamed("match_id", "cust_id")
    )
    if settings.timeline_days:
        joined_df = materialize(
            lookup(rows, collect_cutoff_maps(habits_by_id_df, ["cust_id"]), ["cust_id"])
        )
        joined_df = resolve_cutoff_maps(
            as_of(with_unbounded_validity(joined_df), settings.timeline_days),
            "delays",
            "days",
        )
    else:
        joined_df = lookup(rows, habits_by_id_df, [*settings.scope, "cust_id"])
    return (
        derive(
            joined_df,
            mean_dso=f"explode(IF(size(delays) > 0, delays, array({default_dso})))",
        )
        .transform(
            derive,
            invoice_day=f"explode(IF(size(days) > 0, days, array({default_day})))",
        )
        .drop("delays", "days")
    )


def build_monthly_invoices(
    rows: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Expand plan rows with billing habits into one invoice per month, starting in the cutoff month."""
    return invoice_months(unpivot_months(rows, settings), settings.cutoff_sql)


def invoice_months(months: DataFrame, cutoff: str) -> DataFrame:
    """Add an invoice date for each ``plan_month`` in or after the month of ``cutoff``, a date expression.

    The first invoice falls on the customer's usual day and the rest at monthly intervals, each clamped
    to month end. ``expected_date`` adds the customer's delay, before any calendar adjustment.
    """
    first_month = f"trunc({cutoff}, 'month')"
    first_invoice_date = (
        f"least(date_add({first_month}, int(invoice_day) - 1), last_day({first_month}))"
    )
    return (
        months.where(f"plan_month >= {first_month}")
        .transform(derive, month_offset=months_apart("plan_month", first_month))
        .transform(
            derive, invoice_date=f"add_months({first_invoice_date}, month_offset)"
        )
        .transform(
            derive, expected_date=f"date_add(invoice_date, {floor_days('mean_dso')})"
        )
    )


def build_expected_invoices(
    plan: DataFrame,
    mapping: DataFrame,
    habits: DataFrame,
    weekdays: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build monthly invoices with each payer's ``weekdays``, excluding placeholder customers.

    All joins run before the months are unpivoted, so they shuffle only one row per plan line.
    """
    df = map_customers(plan, mapping).where(
        f"NOT {id_contains(settings.placeholder_tokens)}"
    )
    if settings.timeline_days:
        df = resolve_cutoff_maps(
            with_billing_habits(lookup(df, weekdays, PAYER_KEY), habits, settings),
            "weekdays",
        )
    else:
        df = lookup(
            with_billing_habits(df, habits, settings),
            weekdays,
            [*settings.scope, *PAYER_KEY],
        )
    return build_monthly_invoices(df, settings).drop("mapped", "plan_month")


def planned_payment_date(calendar: BusinessCalendar) -> str:
    """Build SQL that rolls ``expected_date`` past a weekend, then aligns it to the payer's weekdays."""
    return calendar.aligned(past_weekend("expected_date"), "weekdays")


def date_invoices(
    expected: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``pred_date`` to the output of :func:`build_expected_invoices` to produce the plan schedule."""
    return derive(expected, pred_date=planned_payment_date(settings.calendar)).drop(
        "weekdays"
    )


def schedule_plan(
    ledger: DataFrame,
    plan: DataFrame,
    mapping: DataFrame,
    settings: Settings = DEFAULT_SETTINGS,
    weekdays: DataFrame | None = None,
) -> DataFrame:
    """Build the plan schedule, deriving billing habits and weekdays (unless provided) from a cleaned ledger."""
    if weekdays is None and settings.timeline_days:
        weekdays = collect_cutoff_maps(
            get_preferred_weekdays_as_of(ledger, settings.timeline_days), PAYER_KEY
        )
    elif weekdays is None:
        weekdays = get_preferred_weekdays(ledger, settings.scope)
    expected_df = build_expected_invoices(
        plan, mapping, billing_habits(ledger, settings), weekdays, settings
    )
    return date_invoices(expected_df, settings)


def still_to_invoice(
    schedule: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return positive invoices dated after the cutoff. Earlier ones should already be in the ledger."""
    return schedule.where(f"invoice_date > {settings.cutoff_sql} AND amount > 0")


def build_forecast_records(
    schedule: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a schedule's future invoices with their predicted payment week."""
    records_df = still_to_invoice(schedule, settings).selectExpr(
        *RECORD_COLUMNS, *settings.scope
    )
    return with_week(records_df, settings.cutoff_sql)
