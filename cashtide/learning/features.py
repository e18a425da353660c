"""Leave-one-out invoice features derived from each customer's payment history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame

from cashtide.functions.expressions import derive, literal, aliased_columns
from cashtide.operators.joins import lookup

DELAY_FEATURES = (
    "terms",
    "usual_lateness",
    "terms_shortfall",
    "relative_size",
    "log_amount",
    "credibility",
    "spread",
)

# An invoice is late when it is still unpaid this many days after it was due.
GRACE_DAYS = 14

# Terms outside this range are data entry errors; fall back to the customer's usual terms, then the default.
PLAUSIBLE_TERMS = (0, 180)
DEFAULT_TERMS = 30
# Clip lateness to +/- this many days so that a single dispute cannot dominate a customer's history.
MAX_LATENESS = 60
HALF_LIFE_DAYS = 365

# Priors for customers with little or no history. Prior strength is given as an invoice pseudo-count.
PRIOR_INVOICES = {"mean": 0.7, "variance": 4.0, "late_share": 2.0}
PRIOR_LATE_SHARE = 0.3
PRIOR_VARIANCE_WITHIN = 100.0
PRIOR_VARIANCE_BETWEEN = 150.0


def with_payment_history_features(df: DataFrame, as_of: date) -> DataFrame:
    """Add :data:`DELAY_FEATURES` and ``late_odds`` to dated ledger rows.

    ``known_delay`` holds the days to pay for training rows and is null otherwise. Each row's
    features are recency-weighted aggregates of the same customer's other training rows.
    The row's own contribution is subtracted from the customer totals to prevent target leakage.
    """
    min_terms, max_terms = PLAUSIBLE_TERMS
    decay = f"pow(0.5D, greatest(datediff({literal(as_of)}, doc_date), 0) / {HALF_LIFE_DAYS})"
    lateness = (
        f"least({MAX_LATENESS}, greatest(-{MAX_LATENESS}, known_delay - own_terms))"
    )
    metrics = {
        "invoices": "1",
        "lateness": lateness,
        "squares": f"pow({lateness}, 2)",
        "late": f"int({lateness} > {GRACE_DAYS})",
        "terms": "own_terms",
        "log_amount": "log_amount",
    }
    weighted = {name: f"coalesce(weight * {expr}, 0)" for name, expr in metrics.items()}
    invoices_df = derive(
        df,
        own_terms=f"IF(terms_days BETWEEN {min_terms} AND {max_terms}, terms_days, NULL)",
        log_amount="ln(amount)",
    ).transform(
        derive, weight=f"IF(known_delay IS NULL OR own_terms IS NULL, 0, {decay})"
    )
    customer_totals_df = (
        invoices_df.where("weight > 0")
        .groupBy("cust_id")
        .agg(
            *aliased_columns(
                **{f"all_{name}": f"sum({expr})" for name, expr in weighted.items()}
            )
        )
    )

    def smoothed_deviation(name: str, baseline: str) -> str:
        """Return SQL for the leave-one-out mean minus ``baseline``, shrunk towards zero for small samples."""
        return f"(other_{name} - other_invoices * {baseline}) / (other_invoices + {PRIOR_INVOICES['mean']})"

    sum_squared_deviations = "greatest(0, other_squares - pow(other_lateness, 2) / greatest(other_invoices, 1e-6))"
    variance = f"""({sum_squared_deviations} + {PRIOR_INVOICES["variance"] * PRIOR_VARIANCE_WITHIN})
                   / (greatest(other_invoices - 1, 0) + {PRIOR_INVOICES["variance"]})"""
    prior_late = PRIOR_INVOICES["late_share"] * PRIOR_LATE_SHARE
    prior_on_time = PRIOR_INVOICES["late_share"] - prior_late
    return (
        lookup(invoices_df, customer_totals_df, ["cust_id"])
        .transform(
            derive,
            **{
                f"other_{name}": f"coalesce(all_{name}, 0) - {weighted[name]}"
                for name in metrics
            },
        )
        .transform(
            derive,
            credibility=f"other_invoices / (other_invoices + {PRIOR_INVOICES['mean']})",
            terms=f"coalesce(own_terms, {DEFAULT_TERMS} + {smoothed_deviation('terms', str(DEFAULT_TERMS))})",
        )
        .transform(
            derive,
            usual_lateness=smoothed_deviation("lateness", "0"),
            terms_shortfall=smoothed_deviation("terms", "terms"),
            relative_size=f"-{smoothed_deviation('log_amount', 'log_amount')}",
            spread=f"sqrt({variance} + (1 - credibility) * {PRIOR_VARIANCE_BETWEEN})",
            late_odds=f"ln((other_late + {prior_late}) / (other_invoices - other_late + {prior_on_time}))",
        )
        .selectExpr(*df.columns, *DELAY_FEATURES, "late_odds")
    )
