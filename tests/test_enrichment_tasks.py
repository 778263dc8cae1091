"""Tests that enrichment sorts and windows use a partition count that scales with the row count."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, spark_partition_id

from forkprint.enrichment.balances import consolidate_balances
from forkprint.enrichment.indicators import fill_indicator_gaps
from forkprint.runtime import materialize
from forkprint.sources.meat_files import current_meat_supply
from forkprint.sources.service_pages import current_observations
from forkprint.vocabulary import INDICATORS
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("small_tasks")

RECENCY_EXPRS = "0 AS fetched_at", "id AS download_id", "0 AS position"


def max_partition_rows(df: DataFrame) -> int:
    return (
        df.withColumn("task", spark_partition_id())
        .toPandas()["task"]
        .value_counts()
        .max()
    )


def test_duplicate_series_are_consolidated_in_bounded_partitions(spark):
    name_exprs = (
        "string(id div 2) AS area",
        "'item' AS item",
        "'Food' AS element",
        "'t' AS unit",
    )
    code_exprs = (f"1 AS {name}_code" for name in ("area", "item", "element"))
    series_df = materialize(
        spark.range(800).selectExpr("id AS line_id", *code_exprs, *name_exprs)
    )
    balances = consolidate_balances(
        *(
            series_df.withColumn(year_col, col("line_id") % 2)
            for year_col in ("y2013", "y2014")
        )
    )
    assert collect_sorted_rows(balances.groupBy("year", "value").count()) == [
        (2013, 0.0, 400),
        (2014, 0.0, 400),
    ]
    assert max_partition_rows(balances) <= 200


@pytest.mark.parametrize("current", [current_observations, current_meat_supply])
def test_latest_records_are_selected_in_bounded_partitions(spark, current):
    code_exprs = (f"string(id div 2) AS {name}" for name in ("iso3", "countryiso3code"))
    observation_exprs = (
        "named_struct('id', 'SP.POP.TOTL') AS indicator",
        "'2020' AS date",
        "2020 AS year",
        "id % 2 AS value",
    )
    latest_df = current(
        spark.range(2000).selectExpr(*code_exprs, *observation_exprs, *RECENCY_EXPRS)
    )
    assert collect_sorted_rows(latest_df.groupBy("value").count()) == [(1, 1000)]
    assert max_partition_rows(latest_df) <= 200


def test_indicator_gaps_are_filled_in_bounded_partitions(spark):
    indicator_exprs = (f"double(nullif(id % 3, 1)) AS {name}" for name in INDICATORS)
    filled_df = fill_indicator_gaps(
        spark.range(1500).selectExpr(
            "string(id div 3) AS iso3", "id % 3 AS year", *indicator_exprs
        )
    )
    assert collect_sorted_rows(filled_df.groupBy("year", "population").count()) == [
        (year, year, 500) for year in range(3)
    ]
    assert max_partition_rows(filled_df) <= 300
