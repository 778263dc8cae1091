"""Test ranking, quartiles, interpolation and sampling against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, lit

from forkprint.operators.dedupe import keep_first, keep_last
from forkprint.operators.ordering import mean_ranks, row_numbers
from forkprint.operators.quantiles import describe, quartile_edges, with_quartile
from forkprint.operators.reshape import pivot_to_columns, unpivot_years
from forkprint.operators.sampling import uniform_sample
from forkprint.operators.series import interpolate_nulls
from forkprint.operators.statistics import anova, histogram, kruskal_wallis, pearson
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    table,
)

pytestmark = pytest.mark.usefixtures("many_tasks")


def test_deduplication_keeps_entire_row_including_nulls(spark):
    df = table(
        spark,
        "key string, line_id long, value double",
        [(None, 2, 5.0), (None, 1, None), (None, 1, None)],
    )
    assert collect_sorted_rows(keep_first(df, ["key"])) == [(None, 1, None)]
    assert collect_sorted_rows(keep_last(df, ["key"], ["line_id"])) == [(None, 2, 5.0)]


def test_unpivot_and_pivot_round_trip(spark):
    schema = "area string, Y2010 double, y2010f string, y2011 double"
    wide_df = table(spark, schema, [("a", 1, "A", None), (None, 3, "E", 4)])
    long_df = unpivot_years(wide_df, ["area"])
    assert collect_sorted_rows(long_df) == [
        ("a", 2010, 1.0),
        ("a", 2011, None),
        (None, 2010, 3.0),
        (None, 2011, 4.0),
    ]
    pivoted_df = pivot_to_columns(
        long_df, ["area"], "year", "value", {2010: "Y2010", 2011: "y2011"}
    )
    assert_same_rows(pivoted_df, wide_df.drop("y2010f"))


def test_interpolation_uses_row_position_and_keeps_boundary_nulls(spark):
    values = [None, 10.0, None, None, 40.0, 50.0, None]
    rows = [
        ("a", year, value) for year, value in zip([1, 2, 3, 30, 31, 32, 33], values)
    ] + [("b", 4, None)]
    filled_df = interpolate_nulls(
        table(spark, "key string, year int, value double", rows),
        ["key"],
        "year",
        ["value"],
    )
    assert [row[2] for row in collect_sorted_rows(filled_df)] == [
        None,
        10,
        20,
        30,
        40,
        50,
        None,
        None,
    ]
    assert [row[3] for row in collect_sorted_rows(filled_df)] == [
        0,
        0,
        1,
        1,
        0,
        0,
        0,
        0,
    ]
    refilled_df = interpolate_nulls(
        filled_df.drop("n_filled"), ["key"], "year", ["value"]
    )
    assert_same_rows(refilled_df.drop("n_filled"), filled_df.drop("n_filled"))


@pytest.mark.parametrize("groups", [[], ["key"]])
def test_row_numbers_are_consecutive_across_partitions(spark, groups):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        {
            "key": rng.choice(["hot", "hot", "hot", "rare", None], 3000),
            "value": rng.permutation(3000),
        }
    )
    df = table(spark, "key string, value long", pdf.values.tolist())
    values = pdf.groupby("key", dropna=False)["value"] if groups else pdf["value"]
    expected = dict(zip(pdf["value"], values.rank(ascending=False)))
    assert (
        dict(
            row_numbers(df, [desc("value")], "n", groups).select("value", "n").collect()
        )
        == expected
    )


def test_ties_share_their_mean_rank(spark):
    df = table(spark, "id long, x long", list(enumerate([1, 2, 2, 3, 10, 11, 4, None])))
    assert [row[1] for row in collect_sorted_rows(mean_ranks(df, ["x"]))] == [
        1,
        2.5,
        2.5,
        4,
        6,
        7,
        5,
        None,
    ]


def test_ranking_more_columns_does_not_add_joins(spark):
    pdf = pd.DataFrame(
        np.random.default_rng(0).integers(0, 20, (100, 5)), columns=list("abcde")
    ).reset_index()
    df = spark.createDataFrame(pdf)
    two_ranks_df = mean_ranks(df, list("ab"))
    five_ranks_df = mean_ranks(df, list("abcde"))
    assert get_physical_plan(two_ranks_df).count("Join") == get_physical_plan(
        five_ranks_df
    ).count("Join")
    assert [list(row[1:]) for row in collect_sorted_rows(five_ranks_df)] == pdf[
        list("abcde")
    ].rank().values.tolist()


def test_quartiles_are_exact_for_any_group_size_and_distribution(spark):
    rng = np.random.default_rng(2)
    groups = {
        f"n={size}": rng.normal(size=size)
        for size in (1, 2, 3, 4, 5, 6, 7, 100, 3333, 4999, 5001, 10_002)
    }
    groups["skewed"] = rng.lognormal(0, 4, 150_002)
    groups["mostly one value"] = np.where(
        rng.random(60_000) < 0.4, 0.0, rng.normal(size=60_000)
    )
    groups["narrow"] = 1e9 + rng.normal(size=1001)
    groups["two values"] = np.repeat([1.0, 2.0], 20_000)
    df = table(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in [*values, None]],
    )
    summary_rows = describe(df, ["x"], ["key"]).collect()
    assert len(summary_rows) == len(groups)
    for row in summary_rows:
        expected = np.quantile(groups[row.key], [0, 0.25, 0.5, 0.75, 1])
        assert [
            row.min_value,
            row.q1,
            row.median_value,
            row.q3,
            row.max_value,
        ] == pytest.approx(expected, rel=1e-12)


def test_weighted_quartiles_and_boundary_values(spark):
    values = [1.0, 2.0, 3.0, 4.0, 9.0]
    weights = [1, 3, 1, 2, 2]
    df = table(spark, "x double, weight long", list(zip(values, weights)))
    edges = quartile_edges(df, "x", col("weight"))
    assert (
        edges
        == np.quantile(np.repeat(values, weights), [0.25, 0.5, 0.75, 1]).tolist()
        == [2, 3, 4, 9]
    )
    assert dict(with_quartile(df, "x", edges).select("x", "quartile").collect()) == {
        1: 1,
        2: 1,
        3: 2,
        4: 3,
        9: 4,
    }


def test_statistics_of_constant_data_are_null(spark):
    df = spark.range(30, numPartitions=4).selectExpr(
        "id % 3 AS key", "0.1D AS x", "double(id) AS y"
    )
    assert pearson(df, [("x", "y")]).first().r is None
    assert tuple(anova(df, "x", "key").first()) == (30, 3, None, None)
    assert tuple(kruskal_wallis(df.withColumn("key", lit(1)), "y", "key").first()) == (
        30,
        1,
        None,
        None,
    )
    assert collect_sorted_rows(histogram(df, "x", 2)) == [(0, 0.1, 30), (1, 0.1, 0)]


def test_anova_and_kruskal_wallis_on_textbook_example(spark):
    groups = {
        "a": [6, 8, 4, 5, 3, 4],
        "b": [8, 12, 9, 11, 6, 8],
        "c": [13, 9, 11, 8, 7, 12],
    }
    df = table(
        spark,
        "key string, x double",
        [(key, x) for key, values in groups.items() for x in values],
    )
    assert tuple(anova(df, "x", "key").first()) == pytest.approx(
        (18, 3, 9.264706, 0.002399), abs=1e-6
    )
    kruskal_result = kruskal_wallis(df, "x", "key").first()
    assert kruskal_result.p_value == pytest.approx(
        np.exp(-kruskal_result.statistic / 2)
    )


def test_uniform_sample_ignores_duplicates_order_and_partitioning(spark):
    unique_df = spark.range(20_000)
    duplicated_df = unique_df.union(
        spark.range(10_000).selectExpr("id % 10")
    ).repartition(7)
    sample = collect_sorted_rows(uniform_sample(duplicated_df, ["id"], 2000, seed=42))
    assert sample == collect_sorted_rows(
        uniform_sample(unique_df, ["id"], 2000, seed=42)
    )
    draws, ids = zip(*sample)
    assert draws == tuple(range(1, 2001))
    assert len(set(ids)) == 2000
    assert np.histogram(ids, 4, (0, 20_000))[0] / 2000 == pytest.approx(0.25, abs=0.03)


def test_ranks_are_exact_across_blocks_and_ranges_without_explode(spark, monkeypatch):
    monkeypatch.setattr("forkprint.operators.ordering._BLOCK_BITS", 6)
    monkeypatch.setattr("forkprint.operators.ordering._RANGE_ROWS", 100)
    rng = np.random.default_rng(4)
    edge_cases = rng.choice([-np.inf, -0.0, 0.0, 1.0, 1.0, 1.0, np.inf, np.nan], 900)
    pdf = pd.DataFrame(
        {
            "a": rng.normal(size=900),
            "b": edge_cases,
            "c": np.arange(900.0) // 7,
            "d": np.nan,
        }
    )
    ranked_df = mean_ranks(spark.createDataFrame(pdf.reset_index()), list("abcd"))
    assert "Generate" not in get_physical_plan(ranked_df)
    np.testing.assert_array_equal(
        np.array([row[1:] for row in collect_sorted_rows(ranked_df)], float),
        pdf.rank().values,
    )
