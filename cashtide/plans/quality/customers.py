"""Customer identity consistency checks across the plan, mapping and ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.expressions import derive, aliased_columns
from cashtide.functions.money import total
from cashtide.operators.cleaning import (
    IS_OPEN,
    IS_PAID,
    MISSING_ID,
    NOT_AVAILABLE,
    PAYER_KEY,
    get_payments,
)
from cashtide.operators.components import connected_components
from cashtide.operators.joins import lookup
from cashtide.operators.planning import billing_habits, id_contains
from cashtide.operators.similarity import fuzzy_match_names
from cashtide.schemas import BILLING_KEY
from cashtide.session import materialize, materialize_all
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import ForecastInputs, read_forecast_inputs, read_ledger


def _is_populated(column: str) -> str:
    """Whether a cleaned key is neither missing nor typed in as 'Not Available'."""
    return f"{column} NOT IN ({NOT_AVAILABLE}, upper({NOT_AVAILABLE}))"


def audit_mapping(
    inputs: ForecastInputs, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report the first failing mapping or payment history check for each billing key in the plan.

    Plan and mapping are each aggregated to one row per key before the join, so duplicates do not fan out.
    """
    positive_total = " + ".join(
        total(column, f"{column} > 0") for column in settings.plan_columns
    )
    plan_totals = inputs.plan.groupBy(*BILLING_KEY).agg(
        *aliased_columns(plan_rows="count(*)", plan_amount=positive_total)
    )
    payer_struct = f"struct({', '.join(PAYER_KEY)})"
    matches = (
        inputs.mapping.groupBy(*BILLING_KEY)
        .agg(
            *aliased_columns(
                matches="count(*)",
                first=f"min({payer_struct})",
                last=f"max({payer_struct})",
            )
        )
        .selectExpr(*BILLING_KEY, "matches", "first != last AS in_conflict", "first.*")
    )
    customers_with_history = (
        billing_habits(inputs.ledger.where(IS_PAID), settings)
        .where("mean_dso IS NOT NULL")
        .selectExpr("match_id AS cust_id", "true AS has_history")
        .distinct()
    )
    payers_with_weekdays = (
        get_payments(inputs.ledger)
        .selectExpr(*PAYER_KEY, "true AS has_weekdays")
        .distinct()
    )
    finding = f"""CASE WHEN matches IS NULL THEN 'unmapped'
                       WHEN in_conflict THEN 'conflicting'
                       WHEN matches > 1 THEN 'repeated'
                       WHEN {id_contains(settings.placeholder_tokens)} OR cust_id = {MISSING_ID} THEN 'placeholder'
                       WHEN has_history IS NULL THEN 'no_history'
                       WHEN has_weekdays IS NULL THEN 'no_weekday_profile'
                       ELSE 'ok' END"""
    return (
        lookup(plan_totals, matches, BILLING_KEY)
        .transform(lookup, customers_with_history, ["cust_id"])
        .transform(lookup, payers_with_weekdays, PAYER_KEY)
        .selectExpr(
            *BILLING_KEY,
            "plan_rows",
            "coalesce(matches, 0) AS mapping_rows",
            "plan_amount",
            f"{finding} AS finding",
        )
    )


def suggest_matches(inputs: ForecastInputs) -> DataFrame:
    """Fuzzy-match each unmapped plan name to ledger customers; return the candidate count and best match.

    Candidates are ranked by smallest distance, then by most ledger rows.
    """
    unmapped_names = (
        lookup(
            inputs.plan,
            inputs.mapping.select(*BILLING_KEY).distinct(),
            BILLING_KEY,
            "anti",
        )
        .where("customer_name1 IS NOT NULL")
        .selectExpr("customer_name1 AS wanted")
        .distinct()
    )
    ledger_names = (
        inputs.ledger.where(" AND ".join(map(_is_populated, PAYER_KEY)))
        .groupBy(*PAYER_KEY)
        .agg(*aliased_columns(fewest_rows="-count(*)"))
        .groupBy("customer_name")
        .agg(
            *aliased_columns(
                ids="count(*)", busiest="min(struct(fewest_rows, cust_id))"
            )
        )
        .selectExpr("customer_name AS known", "ids", "busiest.*")
    )
    unmapped_names, ledger_names = materialize_all(unmapped_names, ledger_names)
    suggestions = (
        lookup(
            fuzzy_match_names(unmapped_names, ledger_names.select("known")),
            ledger_names,
            ["known"],
            "inner",
        )
        .groupBy("wanted")
        .agg(
            *aliased_columns(
                candidates="sum(ids)",
                best="min(struct(distance, fewest_rows, known, cust_id))",
            )
        )
    )
    return unmapped_names.join(suggestions, "wanted", "left").select(
        *aliased_columns(
            customer_name1="wanted",
            candidates="coalesce(candidates, 0)",
            customer_name="best.known",
            cust_id="best.cust_id",
            distance="best.distance",
            ledger_rows="-best.fewest_rows",
        )
    )


def resolve_customer_identities(ledger: DataFrame) -> DataFrame:
    """Group customer ids into connected components linked by shared names.

    Each id is linked only to the minimum id (the anchor) of each of its names. This gives the same
    components as linking all pairs, with one edge per id instead of one per pair.
    """
    aliases = materialize(
        ledger.where(_is_populated("cust_id"))
        .transform(
            derive,
            customer_name=f"IF({_is_populated('customer_name')}, customer_name, NULL)",
        )
        .groupBy(*PAYER_KEY)
        .agg(*aliased_columns(open_amount=total("amount", IS_OPEN)))
    )
    anchor_ids = (
        aliases.dropna()
        .groupBy("customer_name")
        .agg(*aliased_columns(anchor="min(cust_id)"))
    )
    edges = lookup(aliases, anchor_ids, ["customer_name"])
    components = connected_components(edges.select("cust_id", "anchor")).toDF(
        "cust_id", "component"
    )
    # Count each name only on its anchor id, so it is counted once per group.
    members = materialize(
        edges.groupBy("cust_id")
        .agg(
            *aliased_columns(
                names="count_if(cust_id = anchor)", open_amount="sum(open_amount)"
            )
        )
        .join(components, "cust_id", "left")
        .transform(derive, group_id="coalesce(component, cust_id)")
    )
    groups = members.groupBy("group_id").agg(
        *aliased_columns(
            group_ids="count(*)",
            group_names="sum(names)",
            group_open_amount="sum(open_amount)",
        )
    )
    return lookup(members.select("cust_id", "group_id"), groups, ["group_id"], "inner")


def mapping_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report whether the mapping drops each plan key, duplicates it or leaves it on default payment habits."""
    return audit_mapping(read_forecast_inputs(spark, data_dir, settings), settings)


def suggest_customer_matches(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Suggest a similarly named ledger customer for each unmapped plan name, to help repair the mapping."""
    return suggest_matches(read_forecast_inputs(spark, data_dir, settings))


def customer_identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customer ids by shared names, so renamed and renumbered accounts resolve to one customer."""
    return resolve_customer_identities(read_ledger(spark, data_dir))
