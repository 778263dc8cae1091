"""Test source readers, raw data ingestion and in-place updates."""

import logging
from datetime import datetime

import pytest

from forkprint.sources import queries
from forkprint.sources.columns import clean_header, find_column
from forkprint.sources.meat_files import current_meat_supply, meat_records
from forkprint.sources.partitioned import PartitionedTable
from forkprint.sources.service_pages import country_records, get_latest_countries
from forkprint.sources.tables import FIXED_SCHEMAS, first_non_empty
from forkprint.warehouse.dimensions import indicators_by_code
from forkprint.warehouse.facts import get_factors_by_name
from tests.support import collect_sorted_rows, table


def downloads(spark, kind, bodies):
    rows = [
        (download_id, kind, datetime(2024, 1, 1), body)
        for download_id, body in enumerate(bodies)
    ]
    return table(spark, FIXED_SCHEMAS["downloads"], rows)


def test_headers_are_cleaned():
    assert clean_header(" Land use per 100g (m²) ") == "land_use_per_100g_m"
    assert clean_header("__Area  Code") == "area_code"


def test_find_column_prioritizes_pattern_order_over_column_order():
    columns = ["Bovine offal", "Beef per kg", "Beef total"]
    assert find_column(columns, ["beef", "bovine"]) == "Beef per kg"
    assert find_column(columns, ["total beef"]) == "Beef total"
    assert find_column(columns, ["pork"]) is None


def test_indicators_handle_renamed_missing_and_string_columns(spark):
    schema = "line_id long, Code string, annee string, NY_GDP string, urban_population double, SP_POP string"
    df = table(
        spark,
        schema,
        [(1, "ALB", "2013.0", "n/a", 40.0, "2.5"), (2, "ALB", "soon", "1", 1.0, "1")],
    )
    assert collect_sorted_rows(indicators_by_code(df)) == [
        ("ALB", 2013, None, 40.0, 3, None)
    ]


def test_factors_use_per_kilogram_columns_and_accept_alternate_spellings(spark):
    schema = "line_id long, food_product string, land_use_per_1000kcal int, land_use_per_kilogram int, packaging int"
    factors = get_factors_by_name(table(spark, schema, [(1, "Rice", 1, 2, 3)])).first()
    assert (
        factors.land_use_per_kg,
        factors.co2_packaging_per_kg,
        factors.co2_farm_per_kg,
    ) == (2.0, 3.0, None)


def test_malformed_pages_and_records_are_skipped_without_affecting_valid_records(spark):
    # The response bodies are intentionally malformed.
    malformed_bodies = [
        '[{},[{"id":"A"},{"id":',
        '[{},[{"id":"B"}]]]',
        "[{},[{'id':'C'}]]",
        '[{},{"id":"D"}]',
        '[{},[{"id":"E"}]',
        '[{},[{"id":"H"}]],"x":1',
        '[{},[{"id":"I"}]],["more"]',
        '[{},"[{\\"id\\":\\"J\\"}]"]',
    ]
    valid_body = (
        '[{},[7,{"id":"F","region":"flat","name":"\\u00c9\\""},{"id":"G"}],"extra"]\n'
    )
    countries_df = get_latest_countries(
        country_records(downloads(spark, "countries", [*malformed_bodies, valid_body]))
    )
    assert collect_sorted_rows(countries_df) == [
        ("F", None, 'É"', None),
        ("G", None, None, None),
    ]


def test_meat_csv_parsing_handles_bom_blank_lines_and_long_fields(spark):
    name = 'a "long", name ' * 5000
    escaped_name = name.replace('"', '""')
    body = f'﻿Entity,Code,Year,Beef,Pork\n\n"{escaped_name}",A,2013,1,2\n5" disk,B,2013,"3",4,extra\n'
    supply_df = current_meat_supply(meat_records(downloads(spark, "meat", [body])))
    assert [row[:5] for row in collect_sorted_rows(supply_df)] == [
        ("A", 2013, name, 1.0, 2.0),
        ("B", 2013, '5" disk', 3.0, 4.0),
    ]


def test_downloads_without_records_are_reported(spark, odd_dir, tmp_path, caplog):
    with caplog.at_level(logging.WARNING, "forkprint"):
        queries.country_list_scan(spark, odd_dir, str(tmp_path))
    assert "9 downloads gave no records" in caplog.text
    assert spark.read.parquet(str(tmp_path / "empty_country_pages")).count() == 9


def test_first_non_empty_short_circuits(spark):
    def generate_candidates():
        yield spark.range(0)
        yield spark.range(2)
        pytest.fail("The third candidate was opened.")

    assert first_non_empty(generate_candidates()).count() == 2
    assert first_non_empty([spark.range(0)]).count() == 0


def test_merge_interrupted_during_partition_overwrite_loses_no_data(
    spark, tmp_path, monkeypatch
):
    schema = "year int, value long"
    fact_table = PartitionedTable(spark, str(tmp_path / "facts"), schema, "year")
    fact_table.replace(table(spark, schema, [(2000, 1), (2001, 2)]))
    original_replace_folders = PartitionedTable.replace_folders

    def interrupt_after_partial_overwrite(self, df):
        original_replace_folders(self, df.filter("value = 3"))
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            PartitionedTable, "replace_folders", interrupt_after_partial_overwrite
        )
        fact_table.merge(table(spark, schema, [(2001, 3)]), ["value"])
    assert fact_table.is_interrupted()
    assert collect_sorted_rows(fact_table.read()) == [(2000, 1), (2001, 2), (2001, 3)]

    fact_table.merge(table(spark, schema, []), ["value"])
    assert not fact_table.is_interrupted()
    assert collect_sorted_rows(fact_table.read()) == [(2000, 1), (2001, 2), (2001, 3)]
