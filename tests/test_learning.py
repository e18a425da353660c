"""Test that the models beat simple baselines on holdout data, avoid data leakage and handle edge cases."""

import random
from datetime import date
from decimal import Decimal

import numpy as np
import pyarrow.parquet as pq
import pytest

from cashtide.definitions import render_definition
from cashtide.functions.dates import to_serial
from cashtide.jobs import JOBS
from cashtide.learning.realisation import (
    build_customer_months,
    fit_realisation,
    get_planned_invoices,
    summarise_recent_billing,
)
from cashtide.plans.evaluation.outcomes import read_current_ledger
from cashtide.session import materialize_all
from cashtide.sources.books import read_forecast_inputs
from tests.books import make_invoice, write_books
from tests.compare import (
    assert_matches_reference,
    assert_same_rows,
    get_reference_rows,
    collect_sorted_rows,
    run_sql,
)

WEEK_PROBABILITY_COLUMNS = ["p_week_1", "p_week_2", "p_week_3", "p_week_4", "p_later"]

# Maps each job to its prediction columns and the SQL definition of its model-independent columns.
ML_JOBS = {
    "learn_payment_delay": (["predicted_days"], "delay_holdout_rows"),
    "learn_late_risk": (["late_probability"], "late_risk_holdout_rows"),
    "learn_payment_week": (WEEK_PROBABILITY_COLUMNS, "payment_week_outcomes"),
    "learn_daily_collections": (
        ["predicted_payments", "predicted_amount"],
        "daily_collection_actuals",
    ),
    "customer_payment_segments": (["segment"], "segment_features"),
    "payment_anomaly_scores": (["anomaly_score"], "row_traits"),
}


@pytest.fixture(scope="module")
def lonely_books(tmp_path_factory):
    rows = [
        make_invoice("old", "2024-01-08", paid="2024-02-01"),
        make_invoice("new", "2024-07-01", cust_id="c2"),
    ]
    return write_books(tmp_path_factory.mktemp("lonely"), invoice_ledger=rows)


def read_ledger_rows(data_dir):
    return pq.read_table(f"{data_dir}/invoice_ledger.parquet").to_pylist()


@pytest.mark.parametrize("job", ML_JOBS)
@pytest.mark.parametrize("books", ["awkward_books", "lonely_books", "empty_books"])
def test_every_row_has_finite_predictions(spark, request, books, job):
    data_dir, (prediction_columns, definition_name) = (
        request.getfixturevalue(books),
        ML_JOBS[job],
    )
    result_df = JOBS[job](spark, data_dir)
    assert_matches_reference(
        result_df.select(run_sql(data_dir, render_definition(definition_name)).columns),
        definition_name,
        data_dir,
    )
    assert np.isfinite(
        np.array(collect_sorted_rows(result_df, *prediction_columns), float)
    ).all()


def test_delay_model_halves_mae_of_median_baseline(spark, sample_books):
    scored = (
        JOBS["learn_payment_delay"](spark, sample_books)
        .where("actual_days IS NOT NULL")
        .toPandas()
    )
    [(median,)] = get_reference_rows("training_median_delay", sample_books)
    assert (scored.actual_days - scored.predicted_days).abs().mean() < 0.5 * (
        scored.actual_days - median
    ).abs().mean()


def test_late_risk_model_meets_auc_threshold_and_is_calibrated(spark, sample_books):
    scored = (
        JOBS["learn_late_risk"](spark, sample_books)
        .where("was_late IS NOT NULL")
        .toPandas()
    )
    late_scores, on_time_scores = (
        scored.late_probability[scored.was_late == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert np.mean(late_scores[:, None] > on_time_scores) > 0.78
    assert scored.late_probability.mean() == pytest.approx(
        scored.was_late.mean(), abs=0.05
    )


def test_payment_week_model_beats_brier_score_of_class_priors(spark, sample_books):
    scored = JOBS["learn_payment_week"](spark, sample_books).toPandas()
    probabilities = scored[WEEK_PROBABILITY_COLUMNS].to_numpy()
    actual = np.eye(5)[scored.actual_class - 1]
    assert (probabilities >= 0).all() and np.allclose(probabilities.sum(axis=1), 1)
    assert ((probabilities - actual) ** 2).sum() < 0.8 * (
        (actual.mean(axis=0) - actual) ** 2
    ).sum()


def test_daily_collections_model_beats_mean_baseline(spark, sample_books):
    scored = JOBS["learn_daily_collections"](spark, sample_books).toPandas()
    means = dict(get_reference_rows("recent_daily_means", sample_books))
    baseline_error = (
        (scored.actual_payments - scored.company.map(means).fillna(0)).abs().sum()
    )
    assert (
        scored.actual_payments - scored.predicted_payments
    ).abs().sum() < 0.7 * baseline_error


def test_segments_are_compact_converged_and_ordered_by_dso(spark, sample_books):
    accounts = JOBS["customer_payment_segments"](spark, sample_books).toPandas()
    features = accounts[["median_dso", "iqr_dso", "tail_days"]]
    scaled = (features - features.mean()) / features.std(ddof=0)
    centroids = scaled.groupby(accounts.segment).mean()
    distances = ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2).sum(axis=2)
    assert (
        list(centroids.index) == [1, 2, 3, 4, 5]
        and centroids.median_dso.is_monotonic_increasing
    )
    assert (
        distances[np.arange(len(accounts)), accounts.segment - 1].sum()
        < 0.4 * scaled.size
    )
    assert np.mean(distances.argmin(axis=1) + 1 == accounts.segment) > 0.98


@pytest.mark.parametrize(
    ("job", "is_held_out"),
    [
        (
            "learn_payment_delay",
            lambda row: (row["doc_serial"] or 0) >= to_serial(date(2024, 4, 1)),
        ),
        (
            "learn_late_risk",
            lambda row: to_serial(date(2024, 4, 1))
            <= (row["collection_serial"] or 0)
            < 50_000,
        ),
        (
            "learn_daily_collections",
            lambda row: (row["collection_serial"] or 0) >= to_serial(date(2024, 6, 3)),
        ),
    ],
)
def test_holdout_payments_do_not_leak_into_predictions(
    spark, small_books, tmp_path, job, is_held_out
):
    overrides = {"collection_serial": 45600.0, "dso_days": 999.0}
    modified_rows = [
        row | overrides if is_held_out(row) else row
        for row in read_ledger_rows(small_books)
    ]
    data_dirs = (small_books, write_books(tmp_path, invoice_ledger=modified_rows))
    assert_same_rows(
        *(
            collect_sorted_rows(JOBS[job](spark, data_dir), "company", *ML_JOBS[job][0])
            for data_dir in data_dirs
        )
    )


def test_injected_anomalies_score_highest_with_correct_reason(
    spark, sample_books, tmp_path
):
    # Synthetic data entry errors, applied to copies of normal payments.
    injectors = {
        "amount": lambda row: {"amount": row["amount"] * Decimal(100_000)},
        "terms": lambda row: {"due_serial": row["due_serial"] + 3650},
        "delay": lambda row: {"dso_days": row["dso_days"] + 365},
    }
    rows = read_ledger_rows(sample_books)
    required_columns = ("amount", "dso_days", "doc_serial", "due_serial")
    paid_rows = (row for row in rows if row["status"] == "past")
    normal_rows = [
        row
        for row in paid_rows
        if all(0 < (row[column] or 0) < 50_000 for column in required_columns)
    ]
    sampled_rows = random.Random(2).sample(normal_rows, 20 * len(injectors))
    injected_rows = [
        row | inject_error(row) | {"ref_nbr": reason}
        for n, (reason, inject_error) in enumerate(injectors.items())
        for row in sampled_rows[n::3]
    ]
    scored = JOBS["payment_anomaly_scores"](
        spark, write_books(tmp_path, invoice_ledger=rows + injected_rows)
    ).toPandas()
    anomalies = scored[scored.ref_nbr.isin(injectors)]
    assert np.mean(anomalies.anomaly_score > scored.anomaly_score.quantile(0.98)) > 0.9
    assert np.mean(anomalies.main_reason == anomalies.ref_nbr) > 0.9


def test_detects_subtle_anomalies(spark, sample_books, tmp_path):
    # Synthetic data entry errors: a misplaced decimal point, and a payment backdated to the previous Sunday.
    injectors = {
        "amount": lambda row: {"amount": row["amount"] * 100},
        "weekday": lambda row: {
            "collection_serial": row["collection_serial"]
            - (row["collection_serial"] - 1) % 7
        },
    }
    rows = read_ledger_rows(sample_books)
    required_columns = ("amount", "dso_days", "doc_serial", "collection_serial")
    paid_rows = (row for row in rows if row["status"] == "past")
    normal_rows = [
        row
        for row in paid_rows
        if all(0 < (row[column] or 0) < 50_000 for column in required_columns)
    ]
    sampled_rows = random.Random(4).sample(normal_rows, 80)
    injected_rows = [
        row | injectors[kind](row) | {"ref_nbr": kind}
        for n, kind in enumerate(injectors)
        for row in sampled_rows[n::2]
    ]
    scored = JOBS["payment_anomaly_scores"](
        spark, write_books(tmp_path, invoice_ledger=rows + injected_rows)
    ).toPandas()
    for reason in injectors:
        anomalies = scored[scored.ref_nbr == reason]
        assert (
            np.mean(anomalies.anomaly_score > scored.anomaly_score.quantile(0.95)) > 0.8
        )
        assert np.mean(anomalies.main_reason == reason) > 0.8


def test_learned_timing_allocates_future_month_cash_to_correct_weeks(spark, tmp_path):
    # Every month Acme is billed 100 on the 4th and 100 on the 25th, as ten invoices each, and pays the same day.
    # The baseline forecast expects everything in mid-month. The ledger has no September rows.
    invoice_dates = [
        f"2024-0{month}-{day:02d}" for month in range(1, 9) for day in (4, 25)
    ]
    join_key = {"unique_id": "u1", "customer_name1": "x"}
    data_dir = write_books(
        tmp_path,
        invoice_ledger=[make_invoice("i", day, paid=day) for day in invoice_dates * 10],
        revenue_plan=[join_key | {f"fcst_{month}": Decimal(400) for month in range(4)}],
        customer_mapping=[join_key | {"ext_ref": "c1"}],
    )
    september = (
        JOBS["learn_plan_realisation"](spark, data_dir)
        .where("month(plan_month) = 9")
        .toPandas()
    )
    actual = september.week.map({6: 100, 9: 100}).fillna(0)
    assert actual.sum() == 200 and not september.learned_from.any()
    assert (september.corrected_amount.astype(float) - actual).abs().sum() < 10
    assert (september.planned_amount.astype(float) / 2 - actual).abs().sum() == 400


def test_realisation_model_trained_on_july_improves_august_forecast(
    spark, sample_books
):
    july, august = date(2024, 7, 1), date(2024, 8, 1)
    ledger_df = read_current_ledger(spark, sample_books)
    invoices_df, train_billing_df, eval_billing_df = materialize_all(
        get_planned_invoices(read_forecast_inputs(spark, sample_books)),
        summarise_recent_billing(ledger_df, [july]),
        summarise_recent_billing(ledger_df, [july, august]),
    )
    model = fit_realisation(
        build_customer_months(invoices_df, train_billing_df), train_billing_df, [july]
    )
    holdout_df = build_customer_months(invoices_df, eval_billing_df).where(
        f"cust_id IS NOT NULL AND plan_month = '{august}'"
    )
    scored = holdout_df.selectExpr(
        "invoiced", "planned", f"planned * {model.factor} AS corrected"
    ).toPandas()
    baseline_errors = scored.planned - scored.invoiced
    corrected_errors = scored.corrected - scored.invoiced
    assert (corrected_errors**2).sum() < (baseline_errors**2).sum()
    assert abs(corrected_errors.sum()) < abs(baseline_errors.sum()) / 2


@pytest.mark.parametrize("books", ["small_books", "awkward_books", "empty_books"])
def test_uncorrected_amounts_match_plan_forecast(spark, request, books):
    data_dir = request.getfixturevalue(books)
    result_df = JOBS["learn_plan_realisation"](spark, data_dir)
    weekly_df = (
        result_df.where("planned_amount > 0").groupBy("week").sum("planned_amount")
    )
    assert_same_rows(
        weekly_df.collect(),
        [row[:2] for row in get_reference_rows("plan_cash_forecast", data_dir)],
    )
    assert result_df.where("corrected_amount < 0").isEmpty()
