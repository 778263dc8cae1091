"""Upper-tail probabilities (p-values) of test statistics, intended for small aggregated results."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, lit, try_divide, when
from pyspark.sql.types import DoubleType

SMALLEST_P_VALUE = 1e-12

# Nodes and log weights for exp-sinh quadrature from 0 to infinity (Takahasi and Mori, 1974).
_STEPS = np.arange(-5, 3, 1 / 1024)
_NODES = np.exp(np.pi / 2 * np.sinh(_STEPS))
_LOG_WEIGHTS = np.log(_NODES * np.cosh(_STEPS))
_MAX_DEGREES_OF_FREEDOM = 1e100


def f_survival_function(
    statistic: float, numerator_dof: int, denominator_dof: float
) -> float:
    """Return P(F > statistic) for the given degrees of freedom. ``denominator_dof`` may be infinite.

    With ``a = denominator_dof / 2``, the variable ``t = a * log(1 + numerator_dof * F / denominator_dof)`` has a
    density proportional to ``exp(-t) * (a - a * exp(-t / a)) ** (numerator_dof / 2 - 1)``. Integrating this form
    avoids catastrophic cancellation, so it is numerically stable for any sample size.
    """
    if statistic <= 0:
        return 1.0
    if math.isinf(statistic):
        return 0.0
    a = min(denominator_dof, _MAX_DEGREES_OF_FREEDOM) / 2

    def log_tail_integral(start: float) -> float:
        t = start + _NODES
        return np.logaddexp.reduce(
            _LOG_WEIGHTS - t + (numerator_dof / 2 - 1) * np.log(-a * np.expm1(-t / a))
        )

    return min(
        1.0,
        math.exp(
            log_tail_integral(a * math.log1p(numerator_dof / 2 * statistic / a))
            - log_tail_integral(0)
        ),
    )


@arrow_udf(DoubleType())
def _f_p_values(
    statistics: pa.Array, numerators: pa.Array, denominators: pa.Array
) -> pa.Array:
    def compute_p_value(statistic, numerator_dof, denominator_dof):
        if (
            None in (statistic, numerator_dof, denominator_dof)
            or math.isnan(statistic)
            or min(numerator_dof, denominator_dof) < 1
        ):
            return None
        p_value = f_survival_function(statistic, numerator_dof, denominator_dof)
        return p_value if p_value >= SMALLEST_P_VALUE else 0.0

    return pa.array(
        map(
            compute_p_value,
            statistics.to_pylist(),
            numerators.to_pylist(),
            denominators.to_pylist(),
        ),
        "double",
    )


def f_p_value(
    statistic: Column, numerator_dof: Column, denominator_dof: Column
) -> Column:
    """Return the upper-tail p-value of an F statistic. Throughout this module, p-values below 1e-12 become 0."""
    return _f_p_values(
        statistic.cast("double"),
        numerator_dof.cast("long"),
        denominator_dof.cast("double"),
    )


def chi_square_p_value(statistic: Column, dof: Column) -> Column:
    """Return the upper-tail p-value of a chi-square statistic."""
    return f_p_value(try_divide(statistic, dof), dof, lit(math.inf))


def correlation_p_value(coefficient: Column, n_rows: Column) -> Column:
    """Return the two-sided p-value of a correlation using Student's t, whose square follows F(1, n - 2)."""
    r_squared = coefficient * coefficient
    t_squared = when(r_squared >= 1, math.inf).otherwise(
        try_divide(r_squared * (n_rows - 2), 1 - r_squared)
    )
    return f_p_value(t_squared, lit(1), n_rows - 2)


def significance_stars(p_value: Column) -> Column:
    """Return three, two or one stars for p below 0.001, 0.01 or 0.05, otherwise an empty string."""
    return (
        when(p_value < 0.001, "***")
        .when(p_value < 0.01, "**")
        .when(p_value < 0.05, "*")
        .otherwise("")
    )
