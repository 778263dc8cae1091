"""Test the physical plan properties that determine how jobs scale."""

import re
from dataclasses import replace

import pytest

from forkprint.analytics import countries
from forkprint.analytics import queries as analytics
from forkprint.warehouse import facts
from forkprint.warehouse.star import source_countries, source_products
from forkprint.warehouse.store import open_star
from tests.support import (
    assert_same_rows,
    make_balance_lines,
    get_physical_plan,
    get_shuffle_partitionings,
)


@pytest.fixture(scope="module")
def star(spark, odd_dir):
    return open_star(spark, odd_dir)


def find_balance_scan(plan: str) -> str:
    (scan,) = {
        block.partition("Location")[2]
        for block in plan.split("\n\n")
        if "balance_long.parquet" in block
    }
    return scan


def test_balance_scan_uses_predicate_pushdown_and_column_pruning(star):
    scan = find_balance_scan(
        get_physical_plan(countries.build_country_snapshot(star, year=2020))
    )
    assert "EqualTo(element,Food)" in scan
    assert "EqualTo(year,2020)" in scan
    assert (
        "struct<line_id:bigint,area:string,item:string,element:string,year:int,value:double>"
        in scan
    )


def test_facts_use_partial_aggregation_and_stay_in_jvm(star):
    plan = get_physical_plan(countries.build_yearly_summary(star))
    assert "partial_min_by" in plan
    assert "partial_sum" in plan
    assert not re.search(
        "Python|Arrow|Window|SortAggregate|CartesianProduct|NestedLoop", plan
    )


@pytest.mark.parametrize("dimension", [source_countries, source_products])
def test_names_are_deduplicated_before_python_udfs(odd_sources, dimension):
    operators = re.findall(
        r"^\(\d+\) (\w+)", get_physical_plan(dimension(odd_sources)), re.MULTILINE
    )
    post_filter_operators = re.findall(r"Scan Filter (\w+)", " ".join(operators))
    assert "HashAggregate" in post_filter_operators
    assert "ArrowEvalPython" not in post_filter_operators


def test_dimensions_above_broadcast_threshold_are_shuffled_with_same_result(
    star, odd_sql, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    summary_df = countries.build_yearly_summary(star)
    assert "Broadcast" not in get_physical_plan(summary_df)
    assert_same_rows(summary_df, odd_sql["country_year_summary"])


def test_shuffle_join_splits_skewed_country_partition(star, odd_sql, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    settings("spark.sql.adaptive.coalescePartitions.enabled", "false")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionFactor", "1.1")
    settings("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "1k")
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1k")
    view_df = star.view()
    assert_same_rows(view_df, odd_sql["footprint_star_view"])
    assert "skew=true" in get_physical_plan(view_df)


def test_diet_change_is_partially_aggregated_before_single_shuffle(spark, odd_dir):
    plan = get_physical_plan(analytics.diet_change_by_food(spark, odd_dir))
    assert "partial_max_by" in plan
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(("query", "n_shuffles"), [(analytics.diet_footprint, 1)])
def test_common_views_have_no_extra_shuffles(spark, odd_dir, query, n_shuffles):
    assert (
        len(
            re.findall(
                r"^\(\d+\) Exchange",
                get_physical_plan(query(spark, odd_dir)),
                re.MULTILINE,
            )
        )
        == n_shuffles
    )


@pytest.mark.usefixtures("small_tasks")
def test_indicator_join_reuses_fact_partitioning(spark, star):
    lines_df = make_balance_lines(spark, 2000)
    footprints_df = facts.with_impacts(facts.food_quantities(lines_df), star.products)
    plan = get_physical_plan(
        replace(
            star,
            footprints=footprints_df,
            lines=lines_df,
            indicators=star.indicators.hint("merge"),
        ).view()
    )
    shuffle_inputs = re.findall(r"^\(\d+\) Exchange\nInput (.*)", plan, re.MULTILINE)
    assert sum("quantite_1000t" in columns for columns in shuffle_inputs) == 1


def test_stored_star_omits_impact_columns_and_builds_view_without_shuffle(
    spark, star, odd_sql
):
    stored_star = replace(star, indicators=star.indicators.hint("merge")).stored()
    assert not set(facts.IMPACTS) & set(
        spark.read.parquet(*stored_star.footprints.inputFiles()).columns
    )
    assert not get_shuffle_partitionings(stored_star.view())
    assert_same_rows(stored_star.view(), odd_sql["footprint_star_view"])


def test_stored_star_reads_measures_from_existing_files(star):
    stored_star = star.stored()
    measures_df = stored_star.usable_columns("category", *facts.IMPACTS)
    assert set(stored_star.footprints.inputFiles()) <= set(measures_df.inputFiles())
    assert_same_rows(measures_df, star.usable().select(*measures_df.columns))
