"""Per-customer anomaly detection for ledger rows.

Each feature of a row is compared with the customer's other rows. When there are few, the mean and
standard deviation shrink towards pooled estimates, so new customers are neither over-flagged nor exempt.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession

from cashtide.functions.dates import WEEKDAYS
from cashtide.functions.expressions import (
    array_of,
    derive,
    literal,
    aliased_columns,
    array_literal,
    round_double,
)
from cashtide.operators.cleaning import ACCOUNT_KEY, IS_PAID
from cashtide.operators.joins import lookup
from cashtide.session import materialize
from cashtide.sources.books import read_ledger


class FeatureSpec(NamedTuple):
    """A feature's SQL expression, clipping bounds for fitting, and minimum standard deviation."""

    value: str
    low: float
    high: float
    least_spread: float


# Clipping prevents one extreme outlier from masking others. Rows are scored on their unclipped values.
FEATURE_SPECS = {
    "amount": FeatureSpec("ln(amount)", -5.0, 40.0, 0.1),
    "terms": FeatureSpec("terms_days", -15.0, 180.0, 2.0),
    "delay": FeatureSpec(
        f"IF({IS_PAID}, coalesce(dso_days, days_to_pay), NULL)", -15.0, 240.0, 2.0
    ),
}
# Prior weight, in rows, of the pooled variance and weekday distribution.
PRIOR_ROWS = 5
REASONS = (*FEATURE_SPECS, "weekday")

# Absolute z-scores are capped at this value and counted in a fixed number of log-scale bins.
_MAX_Z = 1000


def score_anomalies(ledger_df: DataFrame) -> DataFrame:
    """Return the output of :func:`compute_z_scores` with ``anomaly_score`` and ``main_reason`` added.

    Z-scores are not comparable across features: terms are constant with occasional jumps, while
    amounts vary smoothly. Each is therefore converted to a rarity, the negative log10 of its empirical
    tail probability (2 is one row in 100, 3 is one in 1,000). The score is the L2 norm of the rarities,
    so deviations accumulate but one extreme deviation outweighs several mild ones.
    """
    scored_df = compute_z_scores(ledger_df)
    bin_exprs = [
        f"int(8 * log2(1 + IF(abs({reason}_z) > {_MAX_Z}, {_MAX_Z}, abs({reason}_z))))"
        for reason in REASONS
    ]
    hist_df = (
        scored_df.selectExpr(f"posexplode(array({', '.join(bin_exprs)}))")
        .dropna()
        .groupBy("pos", "col")
        .count()
    )
    counts = np.zeros((len(REASONS), int(8 * np.log2(1 + _MAX_Z)) + 1))
    for reason_index, bin_index, row_count in hist_df.collect():
        counts[reason_index, bin_index] = row_count
    tail_counts = np.maximum(counts[:, ::-1].cumsum(axis=1)[:, ::-1], 1)
    tables = np.log10(tail_counts[:, :1] / tail_counts).round(3).tolist()

    rarities = (
        f"coalesce({array_literal(table, 'double')}[{expr}], 0)"
        for table, expr in zip(tables, bin_exprs)
    )
    return (
        derive(scored_df, rarities=f"array({', '.join(rarities)})")
        .transform(
            derive,
            anomaly_score=round_double(
                "sqrt(aggregate(rarities, 0D, (squares, r) -> squares + r * r))", 3
            ),
            main_reason=f"element_at({array_of(REASONS)}, int(array_position(rarities, array_max(rarities))))",
        )
        .drop("rarities")
    )


def compute_z_scores(ledger_df: DataFrame) -> DataFrame:
    """Compute each row's z-scores against its customer's baseline. Missing features score null.

    Delay is scored on its residual after controlling for terms and amount, since longer terms and
    larger invoices are paid later across all customers. The weekday is scored by how rare it is
    relative to the customer's most frequent payment weekday.
    """
    features_df = derive(
        ledger_df,
        **{
            f"{name}_value": f"double({spec.value})"
            for name, spec in FEATURE_SPECS.items()
        },
        paid_on=f"IF({IS_PAID}, weekday(collection_date), NULL)",
    ).transform(
        derive, **{f"{name}_clipped": _clip_feature(name) for name in FEATURE_SPECS}
    )
    moments_df = materialize(_compute_customer_moments(features_df))
    pooled = _compute_pooled_moments(moments_df)
    explained_delay = " + ".join(
        f"{literal(pooled[f'{covariate}_effect'] or 0.0)} * coalesce({covariate}_clipped - {covariate}_centre, 0)"
        for covariate in ("terms", "amount")
    )
    return (
        lookup(features_df, _with_weekday_weights(moments_df, pooled), ["cust_id"])
        .transform(
            derive,
            **{
                column: sql
                for name in FEATURE_SPECS
                for column, sql in _leave_one_out_stats(name, pooled).items()
            },
        )
        .transform(
            derive,
            **{
                column: sql
                for name in FEATURE_SPECS
                for column, sql in _leave_one_out_baseline(name, pooled).items()
            },
        )
        .select(
            *("ref_nbr", *ACCOUNT_KEY, "status", "doc_date", "amount", "terms_days"),
            *aliased_columns(
                delay_days="delay_value",
                collection_weekday=f"get({array_of(WEEKDAYS)}, paid_on)",
                amount_z="(amount_value - amount_centre) / amount_spread",
                terms_z="(terms_value - terms_centre) / terms_spread",
                delay_z=f"(delay_value - delay_centre - ({explained_delay})) / delay_spread",
                weekday_z="sqrt(2 * ln(favourite_weight / weekday_weights[paid_on]))",
            ),
        )
    )


def _clip_feature(name: str) -> str:
    value = f"{name}_value"
    low = literal(FEATURE_SPECS[name].low)
    high = literal(FEATURE_SPECS[name].high)
    return f"CASE WHEN {value} < {low} THEN {low} WHEN {value} > {high} THEN {high} ELSE {value} END"


def _compute_customer_moments(features_df: DataFrame) -> DataFrame:
    """Aggregate feature counts, means, sums of squares, delay regression sums and weekday counts by customer."""
    moments = {
        "weekdays": f"array({', '.join(f'count_if(paid_on = {n})' for n in range(7))})"
    }
    for name in FEATURE_SPECS:
        value = f"{name}_clipped"
        moments[f"{name}_rows"] = f"double(count({value}))"
        moments[f"{name}_mean"] = f"avg({value})"
        moments[f"{name}_scatter"] = f"var_pop({value}) * count({value})"
    for covariate in ("terms", "amount"):
        moments[f"{covariate}_with_delay"] = (
            f"regr_sxy(delay_clipped, {covariate}_clipped)"
        )
        moments[f"{covariate}_when_paid"] = (
            f"regr_sxx(delay_clipped, {covariate}_clipped)"
        )
    return features_df.groupBy("cust_id").agg(*aliased_columns(**moments))


def _compute_pooled_moments(moments_df: DataFrame) -> Row:
    """Return pooled means, between- and within-customer variances, delay coefficients and weekday counts."""
    pooled = {
        "weekdays": f"array({', '.join(f'sum(weekdays[{n}])' for n in range(7))})"
    }
    for name in FEATURE_SPECS:
        pooled[f"{name}_mean"] = f"avg({name}_mean)"
        pooled[f"{name}_between"] = f"var_pop({name}_mean)"
        pooled[f"{name}_within"] = (
            f"try_divide(sum({name}_scatter), sum(greatest({name}_rows - 1, 0)))"
        )
    for covariate in ("terms", "amount"):
        pooled[f"{covariate}_effect"] = (
            f"sum({covariate}_with_delay) / (sum({covariate}_when_paid) + 1)"
        )
    return moments_df.select(*aliased_columns(**pooled)).first()


def _with_weekday_weights(moments_df: DataFrame, pooled: Row) -> DataFrame:
    """Add weekday weights: the customer's leave-one-out payment counts, smoothed with the pooled prior."""
    counts = [(count or 0) + 1 for count in pooled.weekdays]
    weights = (
        f"weekdays[{n}] - 1 + {literal(PRIOR_ROWS * count / sum(counts))}"
        for n, count in enumerate(counts)
    )
    weighted_df = derive(moments_df, weekday_weights=f"array({', '.join(weights)})")
    return derive(weighted_df, favourite_weight="array_max(weekday_weights)")


def _variance(name: str, kind: str, pooled: Row) -> float:
    return max(pooled[f"{name}_{kind}"] or 0.0, FEATURE_SPECS[name].least_spread ** 2)


def _leave_one_out_stats(name: str, pooled: Row) -> dict[str, str]:
    """Return expressions for a feature's leave-one-out sample size (including the prior) and sum of squares."""
    prior_rows = literal(
        _variance(name, "within", pooled) / _variance(name, "between", pooled)
    )
    row_contribution = f"pow({name}_clipped - {name}_mean, 2) * {name}_rows / greatest({name}_rows - 1, 1)"
    return {
        f"{name}_evidence": f"greatest({name}_rows - 1, 0) + {prior_rows}",
        f"{name}_scatter": f"greatest({name}_scatter - {row_contribution}, 0)",
    }


def _leave_one_out_baseline(name: str, pooled: Row) -> dict[str, str]:
    """Return expressions for a feature's leave-one-out mean and standard deviation, shrunk towards the prior."""
    prior_mean = literal(pooled[f"{name}_mean"] or 0.0)
    deviation_sum = (
        f"{name}_rows * ({name}_mean - {prior_mean}) - ({name}_clipped - {prior_mean})"
    )
    prior_sum_squares = literal(PRIOR_ROWS * _variance(name, "within", pooled))
    variance = f"({name}_scatter + {prior_sum_squares}) / (greatest({name}_rows - 2, 0) + {PRIOR_ROWS})"
    return {
        f"{name}_centre": f"{prior_mean} + ({deviation_sum}) / {name}_evidence",
        f"{name}_spread": f"greatest(sqrt({variance} * (1 + 1 / {name}_evidence)), {FEATURE_SPECS[name].least_spread})",
    }


def payment_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each ledger row is for its customer, for review before forecasting."""
    return score_anomalies(read_ledger(spark, data_dir))
