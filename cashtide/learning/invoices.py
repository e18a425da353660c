"""Invoice-level models for payment delay, late payment risk and payment week."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cashtide.functions.dates import month_start, forecast_week
from cashtide.functions.expressions import (
    derive,
    literal,
    aliased_columns,
    array_literal,
    round_double,
)
from cashtide.learning.features import (
    DELAY_FEATURES,
    GRACE_DAYS,
    with_payment_history_features,
)
from cashtide.learning.linear import (
    LinearModel,
    fit_logistic_regression,
    fit_median_regression,
)
from cashtide.operators.cleaning import ACCOUNT_KEY, IS_PAID, filter_known_history
from cashtide.operators.prediction import open_invoices
from cashtide.plans.evaluation.outcomes import with_outcomes
from cashtide.session import materialize
from cashtide.settings import DEFAULT_SETTINGS, Settings
from cashtide.sources.books import read_ledger, read_table

# The train/test split falls this many months before the start of the cutoff month.
HOLDOUT_MONTHS = 3
HORIZON_WEEKS = 4

# Weekly payment hazards are bucketed by how overdue an invoice is and by its customer's delay spread.
OVERDUE_STEPS, SPREAD_STEPS = 30, 8
# Smoothing strength: a cell's observed rate outweighs the prior after this many invoice-weeks.
CELL_PRIOR_WEEKS = 20

_INVOICE_COLUMNS = ("ref_nbr", *ACCOUNT_KEY, "doc_date", "amount")


def fit_delay_model(features_df: DataFrame) -> LinearModel:
    """Fit a median regression on ``known_delay``. With no training rows, predict payment on the due date."""
    train_df = features_df.where("known_delay IS NOT NULL")
    if train_df.isEmpty():
        return LinearModel(weights={"terms": 1.0})
    # Clip the label: multi-year delays are data entry errors and would distort the unweighted first iteration.
    return fit_median_regression(
        train_df,
        DELAY_FEATURES,
        "least(730, greatest(-365, known_delay))",
        small_error=3.0,
    )


def predict_delays(ledger: DataFrame, split_date: date) -> DataFrame:
    """Predict delays for invoices dated on or after ``split_date``, training on those issued and paid before it."""
    split_sql = literal(split_date)
    df = ledger.where("doc_date IS NOT NULL").selectExpr(
        *_INVOICE_COLUMNS,
        "terms_days",
        f"IF({IS_PAID}, dso_days, NULL) AS actual_days",
        f"IF({IS_PAID} AND doc_date < {split_sql} AND collection_date < {split_sql}, dso_days, NULL) AS known_delay",
    )
    features_df = materialize(
        with_payment_history_features(
            df.where(f"known_delay IS NOT NULL OR doc_date >= {split_sql}"), split_date
        )
    )
    return features_df.where(f"doc_date >= {split_sql}").selectExpr(
        *_INVOICE_COLUMNS,
        "actual_days",
        f"{round_double(fit_delay_model(features_df).score, 4)} AS predicted_days",
    )


def predict_late_risk(
    ledger: DataFrame, split_date: date, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability of being unpaid two weeks past due for invoices dated on or after ``split_date``.

    The model is trained on invoices whose grace period ended before the split. Delays of invoices
    still unpaid at the split are censored at that date, so later payments cannot leak into training.
    """
    split_sql = literal(split_date)
    deadline = f"date_add(due_date, {GRACE_DAYS})"
    censored_delay = f"datediff(IF({IS_PAID}, least(collection_date, {split_sql}), {split_sql}), doc_date)"
    df = (
        filter_known_history(ledger)
        .where(
            f"due_date IS NOT NULL AND (doc_date >= {split_sql} OR {deadline} < {split_sql})"
        )
        .selectExpr(
            *_INVOICE_COLUMNS,
            "due_date",
            "terms_days",
            f"NOT ({IS_PAID}) OR collection_date > {deadline} AS is_late",
            f"IF(doc_date < {split_sql}, {censored_delay}, NULL) AS known_delay",
        )
    )
    # Difference between out-of-range terms and their imputed value; the deadline shifts by the same amount.
    terms_offset = "least(90, greatest(-90, terms_days - terms))"
    features_df = materialize(
        derive(with_payment_history_features(df, split_date), misdated=terms_offset)
    )
    train_df = features_df.where("known_delay IS NOT NULL")
    features = (*DELAY_FEATURES, "late_odds", "misdated")
    model = (
        LinearModel()
        if train_df.isEmpty()
        else fit_logistic_regression(train_df, features, "is_late")
    )
    return features_df.where(f"doc_date >= {split_sql}").selectExpr(
        "ref_nbr",
        *ACCOUNT_KEY,
        "doc_date",
        "due_date",
        "amount",
        f"IF({deadline} <= {settings.cutoff_sql}, is_late, NULL) AS was_late",
        f"{round_double(f'1 / (1 + exp(-{model.score}))', 6)} AS late_probability",
    )


def predict_payment_weeks(
    ledger: DataFrame, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each open invoice's probability of payment in each week of the horizon, or after it.

    Uses a discrete-time survival model. The delay model predicts the payment date, and each week's
    hazard is the historical weekly payment rate of invoices at a similar offset from their predicted date.
    """
    is_collected = (
        f"{IS_PAID} AND greatest(doc_date, collection_date) <= {settings.cutoff_sql}"
    )
    df = filter_known_history(ledger).selectExpr(
        *_INVOICE_COLUMNS,
        "status",
        "terms_days",
        f"IF({is_collected}, greatest(days_to_pay, 0), NULL) AS known_delay",
    )
    features_df = materialize(with_payment_history_features(df, settings.cutoff))
    expected_day = f"datediff(doc_date, {settings.cutoff_sql}) + {fit_delay_model(features_df).score}"
    scored_df = derive(features_df, expected_day=expected_day)
    hazard_table = array_literal(
        _estimate_weekly_hazards(scored_df, settings), "double"
    )

    weeks = range(1, HORIZON_WEEKS + 1)
    invoiced_week = forecast_week("doc_date", settings.cutoff_sql)
    hazards = {
        f"hazard_{week}": f"IF({invoiced_week} > {week}, 0, {hazard_table}[{_hazard_cell(str(week))}])"
        for week in weeks
    }
    probabilities, survival = {}, "1"
    for week in weeks:
        probabilities[f"p_week_{week}"] = f"{survival} * hazard_{week}"
        survival += f" * (1 - hazard_{week})"
    return derive(open_invoices(scored_df, settings), **hazards).select(
        *_INVOICE_COLUMNS, *aliased_columns(**probabilities, p_later=survival)
    )


def _hazard_cell(week: str) -> str:
    """Return SQL for an invoice's hazard table index in ``week``. Buckets are narrowest near ``expected_day``."""

    def bucket_index(expr: str, num_buckets: int) -> str:
        return f"least({num_buckets - 1}, greatest(0, int(floor({expr}))))"

    overdue_bucket = bucket_index(
        f"3 * asinh((7 * {week} - expected_day) / spread) + {OVERDUE_STEPS // 2}",
        OVERDUE_STEPS,
    )
    return f"{overdue_bucket} * {SPREAD_STEPS} + {bucket_index('2 * log2(spread) - 3', SPREAD_STEPS)}"


def _estimate_weekly_hazards(scored_df: DataFrame, settings: Settings) -> list[float]:
    """Estimate each cell's hazard as the fraction of historical invoice-weeks that ended in payment.

    An invoice contributes one observation per week until it is paid, becomes too old to forecast or reaches the cutoff.
    Sparse cells are smoothed towards the pooled rate of their overdue bucket. The table has a fixed size.
    """
    max_weeks = settings.max_age_days // 7 + HORIZON_WEEKS + 1
    counts_df = (
        scored_df.where(f"doc_date <= {settings.cutoff_sql}")
        .transform(
            derive,
            first_week=forecast_week("doc_date", settings.cutoff_sql),
            paid_week=forecast_week(
                "date_add(doc_date, known_delay)", settings.cutoff_sql
            ),
        )
        .transform(
            derive,
            week=f"explode(sequence(first_week, least(paid_week, first_week + {max_weeks}, 0)))",
        )
        .groupBy(*aliased_columns(cell=_hazard_cell("week")))
        .agg(*aliased_columns(paid="count_if(week = paid_week)", waiting="count(*)"))
    )
    counts_by_cell = {row.cell: (row.paid, row.waiting) for row in counts_df.collect()}
    hazards = []
    for first_cell in range(0, OVERDUE_STEPS * SPREAD_STEPS, SPREAD_STEPS):
        cells = [
            counts_by_cell.get(first_cell + bucket, (0, 0))
            for bucket in range(SPREAD_STEPS)
        ]
        pooled_rate = (sum(paid for paid, _ in cells) + 0.1) / (
            sum(at_risk for _, at_risk in cells) + 1
        )
        hazards += [
            (paid + CELL_PRIOR_WEEKS * pooled_rate) / (at_risk + CELL_PRIOR_WEEKS)
            for paid, at_risk in cells
        ]
    return hazards


def learn_payment_delay(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return predicted and actual payment delays for recent invoices, including those of new customers."""
    return predict_delays(
        read_ledger(spark, data_dir), month_start(settings.cutoff, -HOLDOUT_MONTHS)
    )


def learn_late_risk(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict the probability that each recent invoice is unpaid two weeks after its due date."""
    split_date = month_start(settings.cutoff, -HOLDOUT_MONTHS)
    return predict_late_risk(read_ledger(spark, data_dir), split_date, settings)


def learn_payment_week(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each open invoice's payment probabilities for the next four weeks, with the actual outcome.

    ``actual_class`` is the payment week from the change feed, or 5 if paid later or still unpaid.
    """
    predictions_df = predict_payment_weeks(read_ledger(spark, data_dir), settings)
    later_class = HORIZON_WEEKS + 1
    return with_outcomes(
        predictions_df, read_table(spark, data_dir, "ledger_updates"), settings
    ).selectExpr(
        *_INVOICE_COLUMNS,
        f"least({later_class}, greatest(1, coalesce(actual_week, {later_class}))) AS actual_class",
        *predictions_df.columns[len(_INVOICE_COLUMNS) :],
    )
