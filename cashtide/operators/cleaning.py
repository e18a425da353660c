"""Clean the ledger, plan and mapping inputs, and filter the ledger to the subsets used by the jobs.

Extra columns pass through unchanged.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashtide.functions.dates import from_serial, to_serial, weekday_name
from cashtide.functions.expressions import derive, literal

# Placeholders for null keys: NOT_AVAILABLE in the ledger, MISSING_ID in the plan and mapping.
NOT_AVAILABLE = literal("Not Available")
MISSING_ID = literal("NAN")

IS_PAID = "status = 'past'"
IS_OPEN = "status = 'present'"

# Date on which a row with known history leaves the open balance; null while it is still open.
CLOSED_ON = f"IF({IS_PAID}, greatest(collection_date, doc_date), NULL)"

# Input delays beyond this many days are treated as data entry errors.
MAX_DELAY_DAYS = 100_000

LEDGER_KEYS = ("company", "company_id", "cust_id", "customer_name")
STAFF_COLUMNS = ("bu_leader", "collection_agent")
LEDGER_DATES = ("doc", "due", "collection")

# Payment delays are estimated per account, and payment weekdays per payer.
ACCOUNT_KEY = ("company", "cust_id")
PAYER_KEY = ("customer_name", "cust_id")

CLEAN_COLUMNS = (
    "ref_nbr",
    *LEDGER_KEYS,
    *STAFF_COLUMNS,
    "amount",
    "status",
    "dso_days",
    *(
        f"{kind}_{part}"
        for kind in LEDGER_DATES
        for part in ("date", "day", "month", "year", "weekday")
    ),
    "terms_days",
    "days_to_pay",
)


def standardise_ledger(raw: DataFrame) -> DataFrame:
    """Upper-case key and staff columns, fill null keys, and derive dates and day counts from date serials.

    Does not trim whitespace or drop rows.
    """
    return derive(
        raw,
        **{key: f"coalesce(upper({key}), {NOT_AVAILABLE})" for key in LEDGER_KEYS},
        **{column: f"upper({column})" for column in STAFF_COLUMNS},
        **{f"{kind}_date": from_serial(f"{kind}_serial") for kind in LEDGER_DATES},
        dso_days=f"IF(abs(dso_days) <= {MAX_DELAY_DAYS}, dso_days, NULL)",
    ).transform(
        derive,
        terms_days="datediff(due_date, doc_date)",
        days_to_pay="datediff(collection_date, doc_date)",
    )


def clean_ledger(raw: DataFrame) -> DataFrame:
    """Return standardised rows with a positive amount. Credit notes are excluded as they generate no cash."""
    return standardise_ledger(raw.where("amount > 0"))


def with_date_parts(ledger: DataFrame) -> DataFrame:
    """Format cleaned rows for output, replacing each date serial with day, month, year and weekday columns."""
    date_parts = {}
    for kind in LEDGER_DATES:
        date_parts |= {
            f"{kind}_{part}": f"{part}({kind}_date)"
            for part in ("day", "month", "year")
        }
        date_parts[f"{kind}_weekday"] = weekday_name(f"{kind}_date")
    known_columns = {*CLEAN_COLUMNS, *(f"{kind}_serial" for kind in LEDGER_DATES)}
    extra_columns = [
        f"`{column.replace('`', '``')}`"
        for column in ledger.columns
        if column not in known_columns
    ]
    return derive(ledger, **date_parts).selectExpr(*CLEAN_COLUMNS, *extra_columns)


def filter_since(ledger: DataFrame, kind: str, start: date) -> DataFrame:
    """Return rows whose ``kind`` date ('doc', 'due' or 'collection') is on or after ``start``.

    Also filters on the raw serial column if present. Unlike the derived date, it is stored in
    the source files, so predicate pushdown can skip older files.
    """
    if f"{kind}_serial" in ledger.columns:
        ledger = ledger.where(f"{kind}_serial >= {to_serial(start)}")
    return ledger.where(f"{kind}_date >= {literal(start)}")


def get_payments(ledger: DataFrame) -> DataFrame:
    """Return paid rows with a non-null collection date."""
    return ledger.where(f"{IS_PAID} AND collection_date IS NOT NULL")


def get_delay_history(ledger: DataFrame, start: date) -> DataFrame:
    """Return payments collected on or after ``start``, used to estimate payment delays."""
    return filter_since(ledger.where(IS_PAID), "collection", start)


def filter_known_history(ledger: DataFrame) -> DataFrame:
    """Return rows whose past state can be reconstructed: dated, and either open or paid on a known date."""
    return ledger.where(
        f"doc_date IS NOT NULL AND ({IS_OPEN} OR {IS_PAID} AND collection_date IS NOT NULL)"
    )


def normalise_plan(raw: DataFrame) -> DataFrame:
    """Upper-case the plan's ids and customer name. Null ids become 'NAN'; null names stay null."""
    id_exprs = _normalise_ids("unique_id", "billing_customer_id")
    return derive(raw, customer_name1="upper(customer_name1)", **id_exprs)


def normalise_mapping(raw: DataFrame) -> DataFrame:
    """Upper-case the mapping's ids and names, fill nulls with 'NAN', and rename ``ext_ref`` to ``cust_id``."""
    columns = (
        "unique_id",
        "billing_customer_id",
        "customer_name1",
        "customer_name",
        "ext_ref",
    )
    return derive(raw, **_normalise_ids(*columns)).withColumnRenamed(
        "ext_ref", "cust_id"
    )


def _normalise_ids(*columns: str) -> dict[str, str]:
    return {column: f"coalesce(upper({column}), {MISSING_ID})" for column in columns}
