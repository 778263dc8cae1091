"""Tests for the enrichment pipeline and its exports."""

import logging

import pytest

from forkprint.enrichment import balances, queries
from forkprint.plans.enrich import enrich
from tests.support import collect_sorted_rows, get_shuffle_partitionings


@pytest.fixture(scope="module")
def exports(odd_sources, odd_sql, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("exports"))
    balance_summary, meat_summary, indicator_summary = collect_sorted_rows(
        enrich(odd_sources, output_dir)
    )
    for summary, name, location_col in [
        (balance_summary, "balance_consolidate", "area"),
        (meat_summary, "meat_files_scan", "iso3"),
    ]:
        pdf = odd_sql[name].to_pandas()
        assert summary[1:] == (
            len(pdf),
            pdf[location_col].nunique(),
            pdf["year"].min(),
            pdf["year"].max(),
        )
    assert indicator_summary[0] == "socio_series"
    return output_dir


def test_missing_meat_emission_factors_are_logged(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "forkprint"):
        queries.meat_footprint(spark, odd_dir, candidates=["absent", "meat_supply"])
    assert "No emission factor for Poultry Meat, Lamb & Mutton" in caplog.text
    assert "sheep_co2_per_cap=0.0" in caplog.text


def test_consolidation_repartitions_before_counting_duplicate_keys(
    spark, small_dir, small_tasks, monkeypatch
):
    partitionings = []
    original_fn = balances.repeated_keys
    monkeypatch.setattr(
        balances,
        "repeated_keys",
        lambda df, by: partitionings.extend(get_shuffle_partitionings(df))
        or original_fn(df, by),
    )
    queries.balance_consolidate(spark, small_dir)
    assert "REPARTITION_BY_NUM" in partitionings[-1]
