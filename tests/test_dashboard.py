"""Test dashboard views on a persisted warehouse and against manually computed values."""

import math
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from forkprint.analytics import countries, diet, queries
from forkprint.analytics.dashboard import (
    Request,
    get_default_request,
    panels,
    build_panels_for_requests,
)
from forkprint.plans.rebuild import load_dimensions, load_facts
from forkprint.quality.balance_lines import rejected_lines
from forkprint.runtime import get_checkpoint_dir
from forkprint.sources.tables import FIXED_SCHEMAS
from forkprint.warehouse.star import Star
from forkprint.warehouse.store import Warehouse
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_partitionings,
    table,
)


@pytest.fixture(scope="module")
def warehouse(spark, odd_sources, tmp_path_factory) -> Warehouse:
    store = Warehouse(spark, str(tmp_path_factory.mktemp("served")))
    load_dimensions(odd_sources, store)
    load_facts(odd_sources, store)
    return store


@pytest.fixture(scope="module")
def tiny_star(spark) -> Star:
    """Build a star schema with one country under two names and another in its region whose data ends a year earlier."""
    fact_rows = [
        (1, 2000, 1.0, 365.0),
        (1, 2001, 2.0, 730.0),
        (2, 2001, 9.0, 1460.0),
        (3, 2000, 0.5, 3285.0),
    ]
    country_rows = [
        (1, "Zembla", "ZEM", "Europe"),
        (2, "Ägra", "ZEM", "Europe"),
        (3, "bora", "BOR", "Europe"),
    ]
    return Star(
        table(
            spark,
            "country_id long, year int, quantite_1000t double, co2_total_kg double",
            fact_rows,
        ),
        table(
            spark,
            "country_id long, area string, iso3 string, region string",
            country_rows,
        ),
        table(spark, "product_id long", []),
        table(
            spark,
            "iso3 string, year int, population long",
            [("ZEM", 2000, 1), ("ZEM", 2001, 2), ("BOR", 2000, 9)],
        ),
    )


def test_requests_return_matching_rows_without_writing_checkpoints(
    spark, warehouse, odd_sql
):
    all_panels_df = spark.createDataFrame(odd_sql["dashboard_panels"])
    default_request = get_default_request(warehouse)
    years_by_country = (
        odd_sql["footprint_star_view"].to_pandas().groupby("iso3")["year"]
    )
    assert default_request == (
        years_by_country.size().idxmax(),
        years_by_country.max()[default_request.iso3],
    )
    assert get_default_request(warehouse, "Nowhere") == Request()

    checkpoints_before = set(
        Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir()
    )
    actual_df = build_panels_for_requests(
        warehouse, {"one": default_request, "quoted": Request("x' OR '1'='1")}
    )
    year_filter = (col("year") == default_request.year) | (col("panel") == "timeline")
    expected_df = all_panels_df.where(
        (col("iso3") == default_request.iso3) & year_filter
    )
    assert_same_rows(actual_df, expected_df.select(lit("one").alias("request"), "*"))
    assert (
        set(Path(get_checkpoint_dir(spark).removeprefix("file:")).iterdir())
        <= checkpoints_before
    )


def test_prunes_year_partitions_and_pushes_down_country_filter(warehouse):
    plan = get_physical_plan(
        panels(warehouse.star(), Request("ALBRA", 2020)).where("panel = 'card'")
    )
    (scan,) = (
        block for block in plan.split("\n\n") if "fait_impact_pays_annee" in block
    )
    assert "= 2020)]" in scan.partition("PartitionFilters")[2].splitlines()[0]
    assert "In(country_id" in scan.partition("PushedFilters")[2]


@pytest.mark.parametrize("query", [queries.footprint_by_stage])
def test_named_query_runs_on_persisted_warehouse(spark, warehouse, odd_sql, query):
    expected_df = spark.createDataFrame(odd_sql[query.__name__]).where("iso3 = 'ALBRA'")
    assert_same_rows(query(spark, warehouse.root, iso3="ALBRA"), expected_df)


def test_country_filter_options_are_alphabetical_and_include_iso3(tiny_star):
    options_df = (
        countries.get_filter_options(tiny_star)
        .where("picker = 'area'")
        .select("position", "choice", "iso3")
    )
    assert collect_sorted_rows(options_df) == [
        (1, "Ägra", "ZEM"),
        (2, "bora", "BOR"),
        (3, "Zembla", "ZEM"),
    ]


def test_daily_baselines_match_expected_values(tiny_star):
    assert collect_sorted_rows(countries.compute_daily_baselines(tiny_star)) == [
        ("country", "BOR", 2000, 3285.0, 9, 1.0),
        ("country", "ZEM", 2001, 2190.0, 2, 3.0),
        ("region", "Europe", 2001, 2190.0, 2, 3.0),
        ("world", "World", 2001, 2190.0, 2, 3.0),
    ]


def test_country_timelines_match_expected_values(tiny_star):
    assert collect_sorted_rows(
        countries.build_country_timelines(tiny_star).select(
            "iso3", "year", "co2_per_capita"
        )
    ) == [
        ("BOR", 2000, 365.0),
        ("ZEM", 2000, 365.0),
        ("ZEM", 2001, 1095.0),
    ]


def test_rejected_lines_report_expected_reasons(spark, tiny_star):
    lines = [
        (1, "bora", "Rice", "Food", 2000, 1.0, None),
        (2, "bora", "Rice", "Food", 2000, 2.0, "repeated_key"),
        (3, "Atlantis", None, "food", 1960, None, "element"),
        (4, "Atlantis", None, "Feed", 1960, math.nan, "value"),
        (5, "Atlantis", None, "Feed", 1960, 1.0, "area"),
        (6, "bora", None, "Feed", 1960, 1.0, "item"),
        (7, "bora", "Rice", "Feed", 1960, 1.0, "year"),
    ]
    schema = (
        "line_id long, area string, item string, element string, year int, value double"
    )
    rejected_df = rejected_lines(
        table(spark, schema, [line[:-1] for line in lines * 2]), tiny_star.countries
    )
    assert collect_sorted_rows(rejected_df.select("line_id", "reason")) == [
        (line[0], line[-1]) for line in lines[1:]
    ]


def test_menu_comparison_matches_expected_values(spark):
    foods_df = table(
        spark,
        FIXED_SCHEMAS["diet_foods"],
        [("Boeuf", "Meat", 100, 60.0), ("Riz", "Cereals", 250, 4.0)],
    )
    schema = "user_id long, menu_id long, saved_at int, menu_kind string, portion_size string, "
    schema += "foods array<struct<food: string, frequency: string>>"
    menus = [
        (1, 1, 10, "reference", "Normale", [("Boeuf", "1×/jour")]),
        (1, 2, 11, "current", "Normale", [("Boeuf", "2×/jour")]),
        (1, 3, 12, "current", "Normale", [("Boeuf", "1×/semaine"), ("Riz", "2×/jour")]),
        (2, 4, 12, "current", "Normale", [("Riz", "1×/jour")]),
    ]
    changes = collect_sorted_rows(
        diet.compare_menus_by_food(table(spark, schema, menus), foods_df)
    )
    assert [row[:2] for row in changes] == [(1, "Boeuf"), (1, "Riz")]
    assert [value for row in changes for value in row[2:]] == pytest.approx(
        [42, 6, -52.380952, 0, 14, -52.380952]
    )


def test_join_based_menu_footprints_match_sql_definition(odd_sources, odd_sql):
    actual_df = diet.compute_menu_footprints(
        odd_sources["diet_menus"],
        odd_sources["diet_foods"],
        ["user_id"],
        max_inline_foods=0,
    )
    assert_same_rows(actual_df, odd_sql["diet_footprint"])


def test_category_and_item_shuffle_partitions_scale_with_fact_table_size(
    warehouse, monkeypatch
):
    monkeypatch.setattr(Star, "most_rows", lambda _: 450_000_000)
    shuffles = get_shuffle_partitionings(panels(warehouse.star()))
    assert sum(", 900)" in shuffle for shuffle in shuffles) == 2
    assert not any("category" in shuffle for shuffle in shuffles)
