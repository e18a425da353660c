"""Tests for thinning candidate delays and rounding them to whole days."""

import pytest

from cashtide.functions.expressions import array_of, literal
from cashtide.functions.ladders import (
    floor_days,
    thin_by_gap,
    thin_by_ratio,
    round_days,
)
from tests.compare import eval_expression


@pytest.mark.parametrize(
    ("delays", "expected"),
    [
        ([10, 20, 30, 40], [10, 30]),
        ([10, 24, 25], [10, 25]),
        ([75, 20, 39, 30, 35], [20, 35, 75]),
        ([25, 39.00000000000001], [25]),
    ],
)
def test_candidate_must_exceed_last_retained_delay_by_more_than_gap(
    spark, delays, expected
):
    assert (
        eval_expression(spark, thin_by_gap(array_of(map(float, delays)), 14))
        == expected
    )


@pytest.mark.parametrize(
    ("delays", "expected"),
    [([10, 15, 16, 24, 25], [10, 16, 25]), ([-4, -4, 0, 0, 1], [-4, -4, 0, 1])],
)
def test_thinning_by_ratio(spark, delays, expected):
    assert (
        eval_expression(spark, thin_by_ratio(array_of(map(float, delays)), 0.5))
        == expected
    )


@pytest.mark.parametrize(
    ("days", "expected"),
    [(26.5, 26), (27.5, 28), (26.500000000001, 26), (26.50001, 27), (-2.5, -2)],
)
def test_round_days_rounds_half_to_even_despite_floating_point_error(
    spark, days, expected
):
    assert eval_expression(spark, round_days(literal(days))) == expected


def test_floor_days_tolerates_floating_point_error(spark):
    assert [
        eval_expression(spark, floor_days(literal(days)))
        for days in (29.999999999999996, 29.9, -0.5)
    ] == [30, 29, -1]


def test_string_literal_preserves_special_characters(spark):
    text = 'it\'s a \\ "test" ${HOME}\n'
    assert eval_expression(spark, literal(text)) == text
