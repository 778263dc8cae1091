"""Tests that large fact tables are shuffled once, with a partition count that scales with the row count."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, spark_partition_id

from forkprint.operators.dealing import (
    repartition_for_grouping,
    join_dimension,
    lookup_by_key,
)
from forkprint.warehouse import facts
from tests.support import (
    assert_same_rows,
    make_balance_lines,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_partitionings,
    table,
)

pytestmark = pytest.mark.usefixtures("small_tasks")


@pytest.mark.parametrize(("n_copies", "n_shuffles"), [(0, 1), (3000, 2)])
def test_production_fact_has_bounded_partitions_ordered_by_year(
    spark, n_copies, n_shuffles
):
    countries = table(spark, "area string", [(f"area {i}",) for i in range(10)])
    fact_df = facts.production_fact(
        make_balance_lines(spark, 400, n_copies), broadcast(countries)
    )
    assert len(get_shuffle_partitionings(fact_df)) == n_shuffles
    pdf = fact_df.select(
        "line_id", "year", spark_partition_id().alias("task")
    ).toPandas()
    assert sorted(pdf["line_id"]) == list(range(400))
    assert pdf["task"].value_counts().max() <= 200
    assert pdf.sort_values(["task", "year"])["year"].is_monotonic_increasing


def test_repartitions_before_grouping_unless_key_is_skewed(spark):
    food_df = facts.food_quantities(make_balance_lines(spark, 500))
    (partitioning,) = get_shuffle_partitionings(food_df)
    assert "product_id" not in partitioning and ", 5)" in partitioning
    assert collect_sorted_rows(food_df.select("line_id")) == [(i,) for i in range(500)]
    assert not get_shuffle_partitionings(
        repartition_for_grouping(make_balance_lines(spark, 500, 3000), facts.AREA_ITEM)
    )


@pytest.mark.parametrize("n_rows", [100, 6000])
def test_lookup_matches_left_join_and_avoids_window_on_skewed_key(spark, n_rows):
    df = spark.range(n_rows).selectExpr("nullif(id % 2, 0) AS a", "id % 5 AS b", "id")
    lookup_df = table(
        spark,
        "a bigint, b bigint, note string",
        [(None, 0, "x"), (1, 1, "y"), (7, 7, "z")],
    )
    result_df = lookup_by_key(df, lookup_df, ["a", "b"], ["a"])
    assert ("Window" in get_physical_plan(result_df)) == (n_rows == 100)
    assert_same_rows(
        result_df,
        df.selectExpr("*", "CASE id % 10 WHEN 0 THEN 'x' WHEN 1 THEN 'y' END AS note"),
    )


def test_footprint_fact_from_year_partitioned_input_has_bounded_partitions_without_shuffle(
    spark, tmp_path
):
    n_years = 6 * spark.sparkContext.defaultParallelism
    key_exprs = (
        "id AS country_id",
        f"int(nullif(id % {n_years}, 0)) AS year",
        "id % 3 AS product_id",
    )
    df = spark.range(50 * n_years, numPartitions=1).selectExpr(
        *key_exprs, "id / 8 AS quantite_1000t"
    )
    df.write.partitionBy("year").parquet(str(tmp_path / "food"))
    food_df = spark.read.parquet(str(tmp_path / "food"))
    factor_exprs = (f"id + 0.5D AS {name}" for name in facts.IMPACT_FACTORS.values())
    factors = spark.range(2).selectExpr("id AS product_id", *factor_exprs)
    footprints = facts.footprint_fact(food_df, factors, stored_by_year=True)
    assert not get_shuffle_partitionings(footprints)
    assert (
        footprints.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        <= 200
    )
    assert_same_rows(footprints, facts.footprint_fact(food_df, factors))


def test_dimension_joins_add_no_shuffle_above_auto_broadcast_threshold(spark, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    lines = make_balance_lines(spark, 400)
    dimensions = (
        spark.range(1, 20).selectExpr(f"concat('{name} ', id) AS {name}")
        for name in facts.AREA_ITEM
    )
    fact_df = facts.production_fact(lines, *dimensions)
    assert len(get_shuffle_partitionings(fact_df)) == 1
    expected_df = lines.where("line_id < 400 AND area != 'area 0' AND item != 'item 0'")
    assert_same_rows(fact_df.select("line_id"), expected_df.select("line_id"))


@pytest.mark.parametrize("how", ["left", "left_semi", "left_anti"])
def test_join_splits_skewed_key_when_dimension_is_too_large_to_broadcast(
    spark, settings, monkeypatch, how
):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    monkeypatch.setattr("forkprint.operators.dealing.MAX_BROADCAST_BYTES", 100)
    fact_df = spark.range(4500).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 100 END AS key"
    )
    dimension_df = spark.range(0, 200, 2).selectExpr(
        "id AS key", "concat('member ', id) AS name"
    )
    joined_df = join_dimension(fact_df, dimension_df, "key", how)
    assert_same_rows(joined_df, fact_df.join(dimension_df, "key", how))
    assert (
        get_shuffle_partitionings(joined_df)
        and joined_df.select(spark_partition_id()).toPandas().value_counts().max() < 750
    )


def test_factor_join_preserves_partitioning_above_auto_broadcast_threshold(
    spark, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "1")
    key_exprs = "id AS country_id", "2020 AS year", "id % 3 AS product_id"
    food_df = spark.range(90).selectExpr(*key_exprs, "1D AS quantite_1000t")
    factor_exprs = (f"id + 0.5D AS {name}" for name in facts.IMPACT_FACTORS.values())
    footprints = facts.footprint_fact(
        food_df,
        spark.range(2).selectExpr("id AS product_id", *factor_exprs),
        stored_by_year=True,
    )
    assert not get_shuffle_partitionings(footprints)
    product_counts = footprints.groupBy("product_id", "co2_total_kg").count()
    assert collect_sorted_rows(product_counts) == [
        (0, 5e5, 30),
        (1, 15e5, 30),
        (2, None, 30),
    ]
