"""Data quality checks and duplicate detection for the ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.functions.money import TOTAL_TYPE, total
from cashtide.operators.cleaning import (
    ACCOUNT_KEY,
    IS_OPEN,
    IS_PAID,
    LEDGER_KEYS,
    NOT_AVAILABLE,
    standardise_ledger,
)
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_table


def build_quality_checks(settings: Settings = DEFAULT_SETTINGS) -> dict[str, str]:
    """Map check names to failure predicates on standardised rows. Rows that cleaning drops fail only the first."""
    retained_row_checks = {
        "missing_key": f"{NOT_AVAILABLE} IN ({', '.join(LEDGER_KEYS)})",
        "padded_key": "cust_id != trim(cust_id) OR customer_name != trim(customer_name)",
        "unknown_status": f"NOT coalesce({IS_PAID} OR {IS_OPEN}, false)",
        "no_doc_date": "doc_date IS NULL",
        "no_due_date": "due_date IS NULL",
        "due_before_doc": "terms_days < 0",
        "open_with_collection_date": f"{IS_OPEN} AND collection_date IS NOT NULL",
        "paid_without_date": f"{IS_PAID} AND collection_date IS NULL",
        "paid_without_dso": f"{IS_PAID} AND dso_days IS NULL",
        "paid_before_doc": f"{IS_PAID} AND days_to_pay < 0",
        "paid_after_cutoff": f"{IS_PAID} AND collection_date > {settings.cutoff_sql}",
        "dso_mismatch": f"{IS_PAID} AND abs(dso_days - days_to_pay) >= 1",
    }
    return {
        "not_positive": "amount IS NULL OR amount <= 0",
        **{
            name: f"amount > 0 AND ({predicate})"
            for name, predicate in retained_row_checks.items()
        },
    }


def count_quality_failures(
    raw_ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute the failing row count and amount for each check in a single pass over the raw ledger."""
    result_structs = (
        f"named_struct('fault', {literal(name)}, 'row_count', count_if({predicate}), 'amount', {total('amount', predicate)})"
        for name, predicate in build_quality_checks(settings).items()
    )
    summary = standardise_ledger(raw_ledger).selectExpr(
        f"array({', '.join(result_structs)}) AS findings"
    )
    return summary.selectExpr("inline(findings)")


def find_duplicates(ledger: DataFrame) -> DataFrame:
    """Find groups of duplicate rows with the same account, document date and amount.

    A group is 'rekeyed' if it has several document numbers, else 'repeated'. All but one of its
    rows count as excess, open rows first.
    """
    duplicate_key = (*ACCOUNT_KEY, "doc_date", "amount")
    return (
        ledger.where(f"doc_date IS NOT NULL AND cust_id != {NOT_AVAILABLE}")
        .groupBy(*duplicate_key, "ref_nbr")
        .agg(*aliased_columns(copies="count(*)", open_copies=f"count_if({IS_OPEN})"))
        .groupBy(*duplicate_key)
        .agg(
            *aliased_columns(
                row_count="sum(copies)",
                open_rows="sum(open_copies)",
                distinct_refs="count(ref_nbr)",
                first_ref="min(ref_nbr)",
            )
        )
        .where("row_count > 1")
        .transform(
            derive,
            kind="IF(distinct_refs > 1, 'rekeyed', 'repeated')",
            excess_open_amount=f"CAST(amount * least(open_rows, row_count - 1) AS {TOTAL_TYPE})",
        )
    )


def ledger_quality_report(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the ledger row count and amount for each of thirteen data quality issues that affect the forecast."""
    return count_quality_failures(
        read_table(spark, data_dir, "invoice_ledger"), settings
    )


def duplicate_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report suspected duplicate invoices and how much they overstate the open amount."""
    return find_duplicates(read_ledger(spark, data_dir))
