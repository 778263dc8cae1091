"""Tests that compare column expressions with hand-computed values."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from forkprint.functions import numbers, probability, text, units
from tests.support import table

NAN = float("nan")


def evaluate(spark, data_type, expression, values):
    return [
        row[0]
        for row in table(spark, f"x {data_type}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def assert_expression_results(spark, data_type, expression, cases):
    assert evaluate(spark, data_type, expression, list(cases)) == list(cases.values())


def test_format_mass(spark):
    cases = {
        1e12: "1.00 Gt",
        5e10: "50.00 Mt",
        1e9: "1.00 Mt",
        1_005_000.0: "1.01 kt",
        999_999.5: "1.00 kt",
        999_999.4: "1,000 t",
        2_500.0: "3 t",
        1e3: "1 t",
        0.0: "0 t",
        -2.5e15: "-2500.00 Gt",
        None: "N/A",
        NAN: "N/A",
    }
    assert_expression_results(spark, "double", units.format_mass("x"), cases)


def test_converts_kilotonnes_to_megatonnes(spark):
    assert_expression_results(
        spark,
        "double",
        units.kg_to_megatonnes(units.kilotonnes_to_kg("x")),
        {1000.0: 1.0, None: None},
    )


def test_parse_number_accepts_only_plain_numbers(spark):
    invalid_cases = dict.fromkeys(
        ["12,5", "n/a", "..", "", "NaN", "Infinity", "1d", "0x10", None]
    )
    assert_expression_results(
        spark,
        "string",
        numbers.parse_number("x"),
        {"1.5": 1.5, " -2 ": -2.0, "1e3": 1000.0, **invalid_cases},
    )


def test_to_int_if_whole(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.to_int_if_whole(col("x")),
        {2013.0: 2013, 2013.5: None, 1e30: None, NAN: None},
    )


def test_row_sum_is_null_only_when_all_inputs_are_null(spark):
    df = table(spark, "a double, b double", [(None, None), (2.0, None), (2.0, 3.0)])
    assert [
        row[0] for row in df.select(numbers.sum_ignore_nulls("a", "b")).collect()
    ] == [None, 2.0, 5.0]


def test_division_by_zero_does_not_raise(spark):
    assert_expression_results(
        spark, "double", numbers.percent_change(lit(3.0), "x"), {2.0: 50.0, 0.0: None}
    )
    assert_expression_results(
        spark, "double", numbers.percent_or_zero("x", "x"), {0.0: 0.0, None: None}
    )


def test_clamp(spark):
    assert_expression_results(
        spark,
        "double",
        numbers.clamp(col("x"), 0, 100),
        {-1.0: 0, 7.0: 7, 101.0: 100, NAN: 0, None: 0},
    )


def test_normalize_name(spark):
    cases = {
        " CÔTE ": "cote",
        "Côte": "cote",
        "Việt": "viet",
        "Bœuf\t": "bœuf\t",
        None: None,
    }
    assert_expression_results(spark, "string", text.normalize_name("x"), cases)


def test_sort_words(spark):
    assert_expression_results(
        spark,
        "string",
        text.sort_words("x"),
        {" b\ta  B ": "B a b", "b a": "b a", " ": ""},
    )


@pytest.mark.parametrize(
    ("statistic", "numerator", "denominator"),
    [
        (4.964603, 1, 10),
        (2.689628, 4, 30),
        (3.841459, 1, math.inf),
        (9.487729 / 4, 4, math.inf),
        (7.814728 / 3, 3, 9e7),
    ],
)
def test_f_survival_function_matches_published_five_percent_critical_values(
    statistic, numerator, denominator
):
    assert probability.f_survival_function(
        statistic, numerator, denominator
    ) == pytest.approx(0.05, abs=1e-7)


@settings(deadline=None, derandomize=True)
@given(st.floats(1e-6, 200), st.integers(1, 10**15))
def test_f_survival_function_matches_closed_form_for_two_numerator_dof(
    statistic, freedom
):
    expected = math.exp(-freedom / 2 * math.log1p(2 * statistic / freedom))
    assert probability.f_survival_function(statistic, 2, freedom) == pytest.approx(
        expected, rel=1e-7
    )


@pytest.mark.parametrize("n_rows", [5, 40, 30_000])
def test_correlation_p_values_match_numerical_integration(spark, n_rows):
    def integrate_upper_tail(lower_bound):
        angles = np.linspace(np.arcsin(lower_bound), np.pi / 2, 400_001)
        return np.trapezoid(np.cos(angles) ** (n_rows - 3), angles)

    coefficients = [0.0, 0.004, -0.02, 0.5, 1.0]
    expected = [
        integrate_upper_tail(abs(r)) / integrate_upper_tail(0) for r in coefficients
    ]
    actual = evaluate(
        spark,
        "double",
        probability.correlation_p_value(col("x"), lit(n_rows)),
        coefficients,
    )
    assert actual == pytest.approx(expected, rel=1e-5, abs=1e-12)


def test_chi_square_p_value_handles_extreme_and_null_statistics(spark):
    p_value = probability.chi_square_p_value(col("x"), lit(3))
    assert_expression_results(
        spark, "double", p_value, {70.0: 0.0, 0.0: 1.0, None: None}
    )


def test_significance_stars(spark):
    cases = {0.0: "***", 0.001: "**", 0.01: "*", 0.05: "", None: ""}
    assert_expression_results(
        spark, "double", probability.significance_stars(col("x")), cases
    )
