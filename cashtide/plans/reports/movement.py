"""Weekly roll-forward of each company's open receivables from opening to closing balance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import forecast_week
from cashtide.functions.expressions import array_of, derive, aliased_columns
from cashtide.functions.money import TOTAL_TYPE, total
from cashtide.operators.changes import IS_UPSERT, get_valid_updates
from cashtide.operators.cleaning import IS_OPEN, IS_PAID, standardise_ledger
from cashtide.operators.joins import lookup
from cashtide.operators.ordering import with_lag
from cashtide.session import materialize_all
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_table

MOVEMENT_TYPES = ("invoiced", "settled", "voided", "reopened", "adjusted")

_IS_OPEN_RECEIVABLE = f"{IS_OPEN} AND amount > 0"


def compute_weekly_roll_forward(
    raw_ledger: DataFrame, updates: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute ``opening``, the five :data:`MOVEMENT_TYPES` and ``closing`` per company and week with postings.

    Each update reverses its document's previous open amount and posts the new one. The signed change is
    'voided' for a delete, 'settled' for a payment, 'invoiced' for a new document,
    'reopened' for one that had no open amount, and otherwise 'adjusted'.
    """
    postings = standardise_ledger(get_valid_updates(updates)).select(
        *("ref_nbr", "posted_at", "update_id", "company"),
        *aliased_columns(
            week=forecast_week("date(posted_at)", settings.cutoff_sql),
            ending=f"CASE WHEN NOT {IS_UPSERT} THEN 'voided' WHEN {IS_PAID} THEN 'settled' END",
            money=f"CAST(IF({IS_UPSERT} AND {_IS_OPEN_RECEIVABLE}, amount, 0) AS {TOTAL_TYPE})",
        ),
    )
    snapshot, postings = materialize_all(
        standardise_ledger(raw_ledger)
        .groupBy("ref_nbr", "company")
        .agg(*aliased_columns(money=total("amount", _IS_OPEN_RECEIVABLE))),
        with_lag(
            postings.distinct(),
            ["ref_nbr"],
            ["posted_at", "update_id"],
            "struct(company, money)",
            "last",
        ),
    )
    # Safe to collect to the driver: there is only one value per calendar week in the feed.
    weeks_expr = f"CAST({array_of(row.week for row in postings.select('week').distinct().collect())} AS array<int>)"
    totals = (
        _compute_balance_changes(snapshot, postings)
        .unionByName(
            snapshot.where("money > 0").select("company", "money"),
            allowMissingColumns=True,
        )
        .groupBy("company", "week", "kind")
        .agg(*aliased_columns(money=total("money")))
    )
    week_spine = (
        totals.select("company")
        .distinct()
        .selectExpr("company", f"explode({weeks_expr}) AS week")
    )
    return (
        totals.unionByName(week_spine, allowMissingColumns=True)
        .groupBy("company", "week")
        .agg(
            *aliased_columns(
                change=total("money"),
                **{kind: total("money", f"kind = '{kind}'") for kind in MOVEMENT_TYPES},
            )
        )
        .transform(
            derive,
            closing="sum(change) OVER (PARTITION BY company ORDER BY week NULLS FIRST)",
        )
        .where("week IS NOT NULL")
        .selectExpr(
            "company", "week", "closing - change AS opening", *MOVEMENT_TYPES, "closing"
        )
    )


def _compute_balance_changes(snapshot: DataFrame, postings: DataFrame) -> DataFrame:
    """Compute each posting's signed changes to each company's open balance, classified by ``kind``."""
    document_balances = snapshot.groupBy("ref_nbr").agg(
        *aliased_columns(exported_money="sum(money)")
    )
    kind = """CASE WHEN ending IS NOT NULL THEN ending
                   WHEN last IS NULL AND exported_money IS NULL THEN 'invoiced'
                   WHEN coalesce(last.money, exported_money) = 0 THEN 'reopened'
                   ELSE 'adjusted' END"""
    classified = derive(lookup(postings, document_balances, ["ref_nbr"]), kind=kind)
    first_postings = classified.where("last IS NULL").select("ref_nbr", "week", "kind")
    return (
        classified.selectExpr(
            "week",
            "kind",
            "stack(2, company, money, last.company, -last.money) AS (company, money)",
        )
        .union(
            lookup(snapshot, first_postings, ["ref_nbr"], "inner").selectExpr(
                "week", "kind", "company", "-money"
            )
        )
        .where("money != 0")
    )


def receivables_movement(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Roll each company's open receivables forward through weekly invoices, payments and corrections."""
    ledger, updates = (
        read_table(spark, data_dir, name)
        for name in ("invoice_ledger", "ledger_updates")
    )
    return compute_weekly_roll_forward(ledger, updates, settings)
