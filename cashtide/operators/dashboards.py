"""Build the published forecast outputs: dashboard rows and weekly totals."""

from __future__ import annotations

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.cleaning import LEDGER_KEYS, PAYER_KEY, STAFF_COLUMNS
from cashtide.operators.joins import lookup_all
from cashtide.session import materialize

# Output labels for cash from open invoices and from planned revenue.
RECEIVABLES_TYPE = literal("ARAging")
PLANNED_TYPE = literal("Forecast")

ORGANISATION_COLUMNS = ("company", "company_id", *STAFF_COLUMNS)
DASHBOARD_COLUMNS = (
    *LEDGER_KEYS,
    *STAFF_COLUMNS,
    "ref_nbr",
    "doc_date",
    "amount",
    "pred_date",
    "type",
)


def filter_predicted(receivables: DataFrame) -> DataFrame:
    """Return the receivables detail rows that have a predicted date."""
    return receivables.where("pred_date IS NOT NULL")


def build_receivables_rows(receivables: DataFrame) -> DataFrame:
    """Build dashboard rows for open invoices that have a predicted date."""
    return derive(filter_predicted(receivables), type=RECEIVABLES_TYPE).selectExpr(
        *DASHBOARD_COLUMNS
    )


def build_planned_rows(
    planned_invoices: DataFrame, organisation: DataFrame | None = None
) -> DataFrame:
    """Build dashboard rows for planned invoices.

    Company and staff columns are joined from ``organisation``, so a customer listed twice there has
    its rows duplicated. If ``organisation`` is None, these columns are empty strings.
    """
    if organisation is None:
        enriched = derive(planned_invoices, **dict.fromkeys(ORGANISATION_COLUMNS, "''"))
    else:
        # Materialize first: the invoices are read twice and are already partitioned by the join keys.
        enriched = lookup_all(
            materialize(planned_invoices),
            organisation.selectExpr(*PAYER_KEY, *ORGANISATION_COLUMNS),
            PAYER_KEY,
        )
    dashboard_rows = derive(
        enriched, ref_nbr="''", doc_date="invoice_date", type=PLANNED_TYPE
    )
    return dashboard_rows.selectExpr(*DASHBOARD_COLUMNS)


def sum_receivables_by_week(receivables: DataFrame) -> DataFrame:
    """Sum open amounts by predicted payment week."""
    return (
        filter_predicted(receivables)
        .groupBy("week")
        .agg(*aliased_columns(amount=total("amount")))
    )


def sum_plan_by_week(planned_invoices: DataFrame) -> DataFrame:
    """Sum planned amounts by predicted payment week, including each week's earliest predicted date."""
    return planned_invoices.groupBy("week").agg(
        *aliased_columns(amount=total("amount"), first_pred_date="min(pred_date)")
    )


def summarise_weekly_by_source(
    receivables: DataFrame, planned_invoices: DataFrame
) -> DataFrame:
    """Aggregate both forecasts by ``source`` and week: row count, total amount and earliest predicted date."""
    columns = ("week", "amount", "pred_date")
    return (
        filter_predicted(receivables)
        .selectExpr(f"{RECEIVABLES_TYPE} AS source", *columns)
        .unionByName(planned_invoices.selectExpr(f"{PLANNED_TYPE} AS source", *columns))
        .groupBy("source", "week")
        .agg(
            *aliased_columns(
                row_count="count(*)",
                amount=total("amount"),
                first_pred_date="min(pred_date)",
            )
        )
    )
