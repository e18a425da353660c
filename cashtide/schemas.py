"""Input table schemas and their CSV header mappings."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

from cashtide.functions.money import AMOUNT_TYPE
from cashtide.settings import DEFAULT_SETTINGS, Settings

# Month abbreviations used in the plan's column headers.
_MONTHS = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)


class Field(NamedTuple):
    """A column definition: CSV header, internal column name and Spark type."""

    header: str
    name: str
    data_type: str = "string"


@dataclass(frozen=True)
class Feed:
    """The schema of a CSV export whose files are stored in the directory ``name``."""

    name: str
    fields: tuple[Field, ...]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def number_fields(self) -> list[Field]:
        return [field for field in self.fields if field.data_type != "string"]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.data_type}" for field in self.fields)


LEDGER = Feed(
    "ledger",
    (
        Field("Ref Nbr", "ref_nbr"),
        Field("Company", "company"),
        Field("Company ID", "company_id"),
        Field("Cust ID", "cust_id"),
        Field("Customer Name", "customer_name"),
        Field("BU Leader", "bu_leader"),
        Field("Collection Agent", "collection_agent"),
        Field("Doc Date", "doc_serial", "double"),
        Field("Due Date", "due_serial", "double"),
        Field("Collection Date", "collection_serial", "double"),
        Field("Collection Amount", "amount", AMOUNT_TYPE),
        Field("Data", "status"),
        Field("DSO (days)", "dso_days", "double"),
    ),
)

_BILLING_FIELDS = (
    Field("BFC", "bfc"),
    Field("SFC", "sfc"),
    Field("Billing Customer ID", "billing_customer_id"),
    Field("Unique ID", "unique_id"),
    Field("Customer Name1", "customer_name1"),
)
BILLING_KEY = tuple(field.name for field in _BILLING_FIELDS)

MAPPING = Feed(
    "mapping",
    (
        *_BILLING_FIELDS,
        Field("Customer Name", "customer_name"),
        Field("Ext. Ref.", "ext_ref"),
    ),
)

ORGANISATION = Feed(
    "organisation",
    (
        Field("Cust ID", "cust_id"),
        Field("Customer Name", "customer_name"),
        Field("Company", "company"),
        Field("Company ID", "company_id"),
        Field("BU Leader", "bu_leader"),
        Field("Collection Agent", "collection_agent"),
    ),
)


def month_header(month: date) -> str:
    """Return the plan's column header for a month, such as ``Jul'24 Fcst``."""
    return f"{_MONTHS[month.month - 1]}'{month:%y} Fcst"


def plan_feed(
    settings: Settings = DEFAULT_SETTINGS, month_headers: Sequence[str] | None = None
) -> Feed:
    """Build the revenue plan feed from ``month_headers``, defaulting to the plan months in ``settings``."""
    if month_headers is None:
        month_headers = [
            month_header(month) for month in settings.plan_columns.values()
        ]
    month_fields = (
        Field(header, f"fcst_{i}", AMOUNT_TYPE)
        for i, header in enumerate(month_headers)
    )
    return Feed("plan", (*_BILLING_FIELDS, *month_fields))


TABLE_SCHEMAS = {
    "invoice_ledger": LEDGER.schema,
    "revenue_plan": plan_feed().schema,
    "plan_history": f"plan_cutoff date, {plan_feed().schema}",
    "customer_mapping": MAPPING.schema,
    "org_mapping": ORGANISATION.schema,
    "closure_days": "closure_date date, reason string",
    "ledger_updates": (
        "update_id bigint, posted_at timestamp_ntz, received_at timestamp_ntz, "
        f"change_type string, {LEDGER.schema}"
    ),
    "export_lines": "file_name string, line_no bigint, raw_bytes binary",
}
