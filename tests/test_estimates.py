"""Test that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import numpy as np
import pytest

from cashtide.plans.forecast.uncertainty import QUANTILES, weekly_cash_range
from cashtide.plans.reports.overview import (
    PERCENTILES,
    approx_active_customers,
    approx_ledger_percentiles,
)
from tests.books import make_invoice, write_books
from tests.compare import get_reference_rows, collect_sorted_rows

BOOKS_FIXTURES = ["sample_books", "awkward_books", "empty_books"]


@pytest.mark.parametrize("books", BOOKS_FIXTURES)
def test_percentile_rank_error_is_within_half_a_percent(spark, request, books):
    data_dir = request.getfixturevalue(books)
    groups = {
        tuple(key): values
        for *key, values in get_reference_rows("sorted_payment_values", data_dir)
    }
    for row in approx_ledger_percentiles(spark, data_dir).collect():
        values = groups.pop(row[:3])
        assert (row.value_count, row.min_value, row.max_value) == (
            len(values),
            values[0],
            values[-1],
        )
        for percent in PERCENTILES:
            min_rank, max_rank = (
                search(values, row[f"p{percent}"]) / len(values)
                for search in (bisect_left, bisect_right)
            )
            assert min_rank - 0.005 <= percent / 100 <= max_rank + 0.005
    assert not groups


@pytest.mark.parametrize("books", BOOKS_FIXTURES)
def test_active_customers_are_within_five_percent(spark, request, books):
    data_dir = request.getfixturevalue(books)
    windows = {
        row[:2]: row[2:]
        for row in get_reference_rows("exact_active_customers", data_dir)
    }
    for row in approx_active_customers(spark, data_dir).collect():
        invoices, customers = windows.pop(row[:2])
        assert row.invoices == invoices
        assert row.active_customers == pytest.approx(customers, rel=0.05)
    assert not windows


def assert_range_matches_simulation(spark, data_dir):
    """Check the cash range against a much larger Monte Carlo simulation that samples each invoice's payment week."""
    outcomes = defaultdict(list)
    for invoice_id, amount, week, probability in get_reference_rows(
        "payment_week_chances", data_dir
    ):
        outcomes[invoice_id, amount].append((week, probability))
    rng = np.random.default_rng(0)
    trials = 20_000
    weeks = np.arange(1, 14)
    cents = np.zeros((trials, 13), np.int64)
    means = np.zeros(13)
    invoice_counts = Counter(
        (amount, tuple(sorted(distribution)))
        for (_, amount), distribution in outcomes.items()
    )
    for (amount, distribution), count in sorted(invoice_counts.items()):
        payment_weeks, probabilities = map(np.array, zip(*distribution))
        is_paid_by = payment_weeks[:, None] <= weeks
        if count == 1:
            paid = is_paid_by[rng.choice(len(distribution), trials, p=probabilities)]
        else:
            paid = rng.multinomial(count, probabilities, trials) @ is_paid_by
        cents += round(amount * 100) * paid
        means += count * amount * (probabilities @ is_paid_by)

    rows = sorted(weekly_cash_range(spark, data_dir).collect())
    assert [row.week for row in rows] == list(weeks)
    for row, totals, mean in zip(rows, cents.T / 100, means):
        assert row.expected_cash == pytest.approx(mean, rel=1e-9)
        assert row.cash_p10 <= row.cash_p50 <= row.cash_p90
        for name, fraction in QUANTILES.items():
            assert np.mean(totals < row[name] - 0.01) <= fraction + 0.04
            assert np.mean(totals > row[name] + 0.01) <= 1 - fraction + 0.04


@pytest.mark.parametrize("books", ["sample_books", "empty_books"])
def test_cash_range_matches_monte_carlo_simulation(spark, request, books):
    assert_range_matches_simulation(spark, request.getfixturevalue(books))


@pytest.mark.parametrize(
    "amounts",
    [
        [100.01, 100.05],
        [70] * 4,
        [1e6, *range(1, 40)],
        [25] * 9000,
        [5000, 400, *(20 + n / 100 for n in range(900))] * 9,
    ],
    ids=["two", "copies", "one giant", "all normal", "giants over a normal bulk"],
)
def test_cash_range_matches_simulation_for_discrete_and_near_normal_totals(
    spark, tmp_path, amounts
):
    history = [
        make_invoice("h", "2024-02-01", paid="2024-03-01", dso_days=days)
        for days in (2, 10, 17, 17, 24, 40, 200)
    ]
    open_invoices = [
        make_invoice("o", "2024-07-25", round(amount, 2)) for amount in amounts
    ]
    assert_range_matches_simulation(
        spark, write_books(tmp_path, invoice_ledger=history + open_invoices)
    )


def test_cash_range_does_not_depend_on_partitioning(spark, small_books, request):
    before = collect_sorted_rows(
        weekly_cash_range(spark, small_books), "week", *QUANTILES
    )
    request.getfixturevalue("many_slices")
    assert (
        collect_sorted_rows(weekly_cash_range(spark, small_books), "week", *QUANTILES)
        == before
    )
