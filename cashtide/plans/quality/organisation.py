"""Deduplicate and backfill the manually maintained customer-to-organisation mapping."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import aliased_columns
from cashtide.operators.cleaning import NOT_AVAILABLE
from cashtide.operators.dashboards import ORGANISATION_COLUMNS
from cashtide.sources.books import read_ledger, read_table
from cashtide.sources.outputs import Outputs

_CUSTOMER_KEY = ("cust_id", "customer_name")
_COLUMNS = (*_CUSTOMER_KEY, *ORGANISATION_COLUMNS)


def repair_organisation(organisation: DataFrame, ledger: DataFrame) -> DataFrame:
    """Select one *assignment* (company, entity, leader and agent) for each customer with an id and a name.

    ``listed`` counts the customer's distinct upper-cased assignments in ``organisation``. The ``action``
    is ``kept`` for one, ``resolved`` for several and ``added`` for none, in which case the candidates come
    from the cleaned ledger. Assignments are ranked by completeness, then by latest ledger document
    (``last_doc_date``), then alphabetically.

    Both inputs are reduced to distinct assignments before the shuffle, so large customers cause no skew.
    """
    org_assignments = organisation.selectExpr(
        *(f"upper({column}) AS {column}" for column in _COLUMNS), "true AS is_listed"
    )
    ledger_assignments = ledger.selectExpr(
        *(f"nullif({column}, {NOT_AVAILABLE}) AS {column}" for column in _COLUMNS),
        "doc_date",
    )
    sort_keys = [
        "NOT is_listed",
        " + ".join(f"int({column} IS NULL)" for column in ORGANISATION_COLUMNS),
        "last_doc_date IS NULL, -unix_date(last_doc_date), last_doc_date",
        *(f"{column} IS NULL, {column}" for column in ORGANISATION_COLUMNS),
    ]
    return (
        org_assignments.unionByName(ledger_assignments, allowMissingColumns=True)
        .dropna(subset=_CUSTOMER_KEY)
        .groupBy(*_COLUMNS)
        .agg(
            *aliased_columns(
                is_listed="count(is_listed) > 0", last_doc_date="max(doc_date)"
            )
        )
        .groupBy(*_CUSTOMER_KEY)
        .agg(
            *aliased_columns(
                listed="count_if(is_listed)",
                best=f"min(struct({', '.join(sort_keys)}))",
            )
        )
        .selectExpr(
            *_CUSTOMER_KEY,
            *(f"best.{column}" for column in ORGANISATION_COLUMNS),
            "listed",
            "CASE listed WHEN 0 THEN 'added' WHEN 1 THEN 'kept' ELSE 'resolved' END AS action",
            "best.last_doc_date",
        )
    )


def org_mapping_repair(
    spark: SparkSession, data_dir: str, outputs: Outputs | None = None
) -> DataFrame:
    """Write an organisation table with one row per known customer, so planned cash is not double-counted."""
    repaired = repair_organisation(
        read_table(spark, data_dir, "org_mapping"), read_ledger(spark, data_dir)
    )
    return (outputs or Outputs(spark)).table("org_mapping_repaired").replace(repaired)
