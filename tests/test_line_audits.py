"""Tests that balance audits shuffle the full input only once, even when nothing is small enough to broadcast."""

from pyspark.sql.functions import broadcast, expr

from forkprint.quality.balance_lines import find_duplicate_keys, rejected_lines
from tests.support import (
    make_balance_lines,
    get_physical_plan,
    collect_sorted_rows,
    table,
)


def test_finds_duplicate_keys_without_join(spark, small_tasks):
    duplicates_df = find_duplicate_keys(
        make_balance_lines(spark, 400, 1).filter("line_id < 403")
    )
    assert "Join" not in get_physical_plan(duplicates_df)
    assert collect_sorted_rows(
        duplicates_df.select("first_line_id", "n_rows", "n_lines")
    ) == [(0, 3, 2), (1, 2, 2), (2, 2, 2)]


def test_rejects_lower_priority_duplicates_without_self_join(
    spark, small_tasks, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    countries = table(
        spark, "area string, iso3 string", [(f"area {i}", "ABC") for i in range(10)]
    )
    lines = (
        make_balance_lines(spark, 400, 1)
        .filter("line_id < 403")
        .withColumn("value", expr("nullif(value, 1)"))
    )
    rejected_df = rejected_lines(lines, broadcast(countries))
    assert "SortMergeJoin" not in get_physical_plan(rejected_df)
    assert collect_sorted_rows(rejected_df.select("line_id", "reason")) == [
        (1, "value"),
        (400, "repeated_key"),
        (402, "repeated_key"),
    ]
