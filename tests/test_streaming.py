"""Test that streaming feeds match batch results regardless of micro-batch boundaries or interruptions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import monotonically_increasing_id

from forkprint.sources.partitioned import PartitionedTable
from forkprint.streaming.balances import CountryFootprintFeed, ProductionFeed
from forkprint.streaming.indicators import IndicatorFeed
from forkprint.streaming.menus import DailyDietFeed
from forkprint.warehouse.store import PRODUCTION, Warehouse
from tests.support import assert_same_rows

BATCH_QUERY_BY_FEED = {
    ProductionFeed: "build_fact_production",
    CountryFootprintFeed: "yearly_country_totals",
    IndicatorFeed: "indicators_side_by_side",
    DailyDietFeed: "daily_menu_figures",
}


@pytest.mark.parametrize("kind", BATCH_QUERY_BY_FEED)
def test_feed_resumes_after_failure(odd_sources, odd_sql, tmp_path, monkeypatch, kind):
    landing_dir = str(tmp_path / "landing")
    feed_dir = str(tmp_path / "feed")
    source_df = odd_sources[kind.source].withColumn(
        "late", monotonically_increasing_id() % 2 == 1
    )
    source_df.filter("NOT late").drop("late").write.parquet(landing_dir)
    feed = kind.from_sources(odd_sources, feed_dir)
    assert feed.current().isEmpty()
    process_batch = feed.absorb

    def process_batch_then_fail(batch_df, batch_id):
        process_batch(batch_df, batch_id)
        raise RuntimeError("Stopped before the delivery was recorded as done.")

    monkeypatch.setattr(feed, "absorb", process_batch_then_fail)
    with pytest.raises(StreamingQueryException):
        feed.catch_up(landing_dir)

    source_df.filter("late").drop("late").write.mode("append").parquet(landing_dir)
    assert_same_rows(
        kind.from_sources(odd_sources, feed_dir).catch_up(landing_dir),
        odd_sql[BATCH_QUERY_BY_FEED[kind]],
    )


@pytest.mark.parametrize("kind", [ProductionFeed, CountryFootprintFeed])
def test_single_country_rewrites_one_bucket_and_replay_is_noop(
    spark, odd_sources, odd_sql, tmp_path, kind
):
    def list_bucket_files() -> set:
        return set(tmp_path.rglob("bucket=*/*.parquet"))

    feed = kind.from_sources(odd_sources, str(tmp_path))
    lines_df = odd_sources["balance_long"]
    feed.absorb(lines_df.filter("area != 'Albora'"), 0)
    files_before = list_bucket_files()
    feed.absorb(lines_df.filter("area = 'Albora'"), 1)
    files_after = list_bucket_files()
    assert (
        len({file.parent.name for file in files_before ^ files_after})
        == 1
        < len({file.parent.name for file in files_after})
    )

    feed.absorb(lines_df, 2)
    assert list_bucket_files() == files_after
    assert_same_rows(feed.current(), odd_sql[BATCH_QUERY_BY_FEED[kind]])
    if kind is ProductionFeed:
        assert (
            Warehouse(spark, str(tmp_path)).read(PRODUCTION).count()
            == feed.current().count()
        )


def test_totals_stay_consistent_when_interrupted_between_table_writes(
    odd_sources, odd_sql, tmp_path, monkeypatch
):
    feed = CountryFootprintFeed.from_sources(odd_sources, str(tmp_path))
    lines_df = odd_sources["balance_long"]
    original_replace_folders = PartitionedTable.replace_folders

    def interrupt_before_totals_write(table, df):
        if table is feed.totals:
            raise KeyboardInterrupt
        original_replace_folders(table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(
            PartitionedTable, "replace_folders", interrupt_before_totals_write
        )
        feed.absorb(lines_df, 0)
    assert_same_rows(feed.current(), odd_sql["yearly_country_totals"])
    feed.absorb(lines_df, 0)
    assert feed.totals.read().count() == odd_sql["yearly_country_totals"].num_rows


def test_malformed_pages_are_recorded_without_failing_feed(
    spark, odd_sources, tmp_path
):
    odd_sources["downloads"].filter(
        "kind = 'indicator' AND body LIKE '<%'"
    ).write.parquet(str(tmp_path / "landing"))
    assert (
        IndicatorFeed(spark, str(tmp_path / "feed"))
        .catch_up(str(tmp_path / "landing"))
        .isEmpty()
    )
    assert spark.read.parquet(str(tmp_path / "feed/empty_pages")).count() == 1


def test_merge_first_keeps_lowest_line_id_and_skips_unchanged_partitions(
    spark, tmp_path, small_tasks
):
    def make_lines(start: int, end: int, key_expr: str):
        return spark.range(start, end).selectExpr(
            f"int({key_expr} % 2) AS year", f"{key_expr} AS key", "id AS line_id"
        )

    table = PartitionedTable(
        spark, str(tmp_path / "a table"), "year int, key bigint, line_id bigint", "year"
    )
    table.merge_first(make_lines(1000, 3000, "id % 1000"), ["key"])
    files_before = set(tmp_path.rglob("year=0/*.parquet"))
    hot_key_df = make_lines(3000, 5000, "bigint(4)")
    replayed_df = make_lines(1000, 1010, "id % 1000")
    lower_id_df = make_lines(7, 8, "id")
    table.merge_first(hot_key_df.union(replayed_df).union(lower_id_df), ["key"])
    assert files_before and set(tmp_path.rglob("year=0/*.parquet")) == files_before
    assert sorted(row.line_id for row in table.read().collect()) == [
        7,
        *range(1000, 1007),
        *range(1008, 2000),
    ]
