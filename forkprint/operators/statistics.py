"""Correlations, tests of group differences and histograms, implemented as Spark aggregations."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import starmap

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    floor,
    greatest,
    grouping,
    least,
    lit,
    try_divide,
    var_pop,
    when,
)

from forkprint.functions.numbers import clamp, nan_to_null
from forkprint.functions.probability import (
    chi_square_p_value,
    correlation_p_value,
    f_p_value,
)
from forkprint.operators.ordering import mean_ranks
from forkprint.operators.small_results import literal_table

ColumnPairs = Sequence[tuple[str, str]]


def _is_non_constant(name: str) -> Column:
    """Return an aggregate that is true if the column is not constant.

    Compares min and max because floating-point error can give a constant column a non-zero variance.
    """
    return F.min(name) < F.max(name)


def _distinct_columns(pairs: ColumnPairs) -> list[str]:
    return sorted({name for pair in pairs for name in pair})


def pearson(rows: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute the Pearson correlation of each column pair in a single pass.

    Returns ``column_a``, ``column_b``, ``n_rows`` and ``r``, which is null if either column is constant.
    Rows with a missing value in any requested column are excluded from all pairs.
    """
    columns = _distinct_columns(pairs)

    def cov_alias(a: str, b: str) -> str:
        return "_covariance_{}_{}".format(*sorted(map(columns.index, (a, b))))

    def stack_args(a: str, b: str) -> str:
        return f"'{a}', '{b}', try_divide({cov_alias(a, b)}, sqrt({cov_alias(a, a)} * {cov_alias(b, b)}))"

    moments = {cov_alias(a, b): covar_pop(a, b) for a, b in pairs}
    moments |= {
        cov_alias(name, name): when(_is_non_constant(name), var_pop(name))
        for name in columns
    }
    r = nan_to_null("r")
    return (
        rows.dropna(subset=columns)
        .agg(
            count("*").alias("n_rows"),
            *(moment.alias(name) for name, moment in moments.items()),
        )
        .selectExpr(
            "n_rows",
            f"stack({len(pairs)}, {', '.join(starmap(stack_args, pairs))}) AS (column_a, column_b, r)",
        )
        .select(
            "column_a",
            "column_b",
            "n_rows",
            when(r.isNotNull(), clamp(r, -1, 1)).alias("r"),
        )
    )


def spearman(rows: DataFrame, pairs: ColumnPairs) -> DataFrame:
    """Compute Spearman correlations by applying :func:`pearson` to mean ranks. ``rows`` is scanned once."""
    columns = _distinct_columns(pairs)
    return pearson(mean_ranks(rows.select(*columns).dropna(), columns), pairs)


def with_significance(correlations: DataFrame) -> DataFrame:
    """Add the two-sided ``p_value``. ``r`` is set to null below three rows, as two points are always collinear."""
    masked = correlations.withColumn("r", when(col("n_rows") >= 3, col("r")))
    return masked.withColumn("p_value", correlation_p_value(col("r"), col("n_rows")))


def _sums_of_squares(rows: DataFrame, value: str, group: str) -> DataFrame:
    """Decompose the ``total`` sum of squares into its ``within``-group and ``between``-group components."""
    sum_of_squares = when(
        _is_non_constant(value), var_pop(value) * count("*")
    ).otherwise(0.0)
    group_stats = rows.rollup(group).agg(
        grouping(group).alias("pooled"),
        count("*").alias("n"),
        sum_of_squares.alias("squares"),
    )
    is_grand_total = col("pooled") == 1
    return group_stats.agg(
        coalesce(F.max("n"), lit(0)).alias("n_rows"),
        count_if(~is_grand_total).alias("n_groups"),
        F.sum(when(is_grand_total, col("squares"))).alias("total"),
        F.sum(when(~is_grand_total, col("squares"))).alias("within"),
    ).withColumn(
        "between",
        when(col("n_groups") > 1, greatest(col("total") - col("within"), lit(0.0))),
    )


def anova(rows: DataFrame, value: str, group: str) -> DataFrame:
    """Run a one-way ANOVA.

    Returns one row with ``n_rows``, ``n_groups``, the F ``statistic`` and its ``p_value``, null where undefined.
    """
    dof_between = col("n_groups") - 1
    dof_within = col("n_rows") - col("n_groups")
    statistic = try_divide(col("between") * dof_within, col("within") * dof_between)
    return (
        _sums_of_squares(rows.dropna(subset=[value, group]), value, group)
        .select("n_rows", "n_groups", statistic.alias("statistic"))
        .withColumn("p_value", f_p_value(col("statistic"), dof_between, dof_within))
    )


def kruskal_wallis(rows: DataFrame, value: str, group: str) -> DataFrame:
    """Run a Kruskal-Wallis test and return the tie-corrected H in the same schema as :func:`anova`.

    H is n - 1 times the between-group share of the rank variance, so no separate tie correction is
    needed. ``rows`` is scanned twice, so pass a materialized DataFrame.
    """
    ranked = mean_ranks(rows.select(group, value).dropna(), [value])
    statistic = (col("n_rows") - 1) * try_divide("between", "total")
    return (
        _sums_of_squares(ranked, value, group)
        .select("n_rows", "n_groups", statistic.alias("statistic"))
        .withColumn(
            "p_value", chi_square_p_value(col("statistic"), col("n_groups") - 1)
        )
    )


def histogram(rows: DataFrame, value: str, bins: int) -> DataFrame:
    """Count the values in ``bins`` equal-width bins between their minimum and maximum, including empty bins."""
    spark = rows.sparkSession
    values = rows.select(value).dropna()
    low, high = values.agg(F.min(value), F.max(value)).first()
    if low is None:
        return literal_table(spark, [], "bin int, lower_edge double, n_values bigint")
    bin_index = (
        floor(bins * (col(value) - low) / (high - low)) if high > low else lit(0)
    )
    binned = values.select(
        least(bin_index, lit(bins - 1)).alias("bin"), lit(1).alias("hit")
    )
    all_bins = spark.range(bins, numPartitions=1).select(
        col("id").alias("bin"), lit(0).alias("hit")
    )
    return (
        binned.unionByName(all_bins)
        .groupBy(col("bin").cast("int").alias("bin"))
        .agg(F.sum("hit").alias("n_values"))
        .select(
            "bin",
            (low + col("bin") * (high - low) / bins).alias("lower_edge"),
            "n_values",
        )
    )
