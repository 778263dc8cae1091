"""Test warehouse rebuilds, restarts, data releases and validation."""

import shutil
from pathlib import Path

import pytest
from pyspark.sql.functions import col, count_if, expr, lit, xxhash64

from forkprint import cli
from forkprint.analytics.countries import compute_daily_baselines
from forkprint.plans.append import append_batch, production_ledger
from forkprint.plans.rebuild import apply_release, rebuild, reload_facts
from forkprint.sources.partitioned import PartitionedTable
from forkprint.sources.tables import Sources
from forkprint.warehouse import load, store
from forkprint.warehouse.facts import LINE_KEY
from forkprint.warehouse.release import annotate_merge_changes
from forkprint.warehouse.store import Warehouse
from forkprint.warehouse.validation import passed, validate
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    collect_sorted_rows,
    get_shuffle_partitionings,
)

RELAXED_ROW_BOUNDS = dict.fromkeys(store.SCHEMAS, (1, 10**6))


def list_parquet_files(path: str) -> set[Path]:
    return set(Path(path).rglob("*.parquet"))


@pytest.fixture(scope="module")
def built(spark, odd_sources, tmp_path_factory) -> Warehouse:
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    assert passed(rebuild(odd_sources, warehouse, row_bounds=RELAXED_ROW_BOUNDS))
    return warehouse


@pytest.fixture
def copy(spark, built, tmp_path) -> Warehouse:
    return Warehouse(spark, shutil.copytree(built.root, str(tmp_path / "copy")))


def test_stored_star_matches_sql_definitions(built, odd_sql):
    star = built.star()
    assert_same_rows(star.view(), odd_sql["footprint_star_view"])
    assert_same_rows(compute_daily_baselines(star), odd_sql["footprint_baselines"])


def test_read_prunes_year_partitions_and_pushes_down_country_filter(built):
    plan = get_physical_plan(
        built.read(store.FOOTPRINTS).filter("year = 2020 AND country_id = 7")
    )
    assert "PartitionFilters: [isnotnull(year" in plan
    assert "EqualTo(country_id,7)" in plan


def test_parameter_binding_prevents_sql_injection(built):
    query = "SELECT iso3 FROM dim_pays WHERE area = :area"
    assert collect_sorted_rows(built.sql(query, area="Old Albora")) == [("ALBRA",)]
    assert built.sql(query, area="x' OR '1'='1").isEmpty()


def test_restarting_interrupted_rebuild_produces_same_warehouse(
    built, copy, odd_sources, monkeypatch
):
    def interrupt_footprints_load(food_df, warehouse):
        Path(warehouse.path(store.FOOTPRINTS), "_SUCCESS").unlink()
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(load, "load_footprints", interrupt_footprints_load)
        rebuild(odd_sources, copy, "facts")
    with pytest.raises(FileNotFoundError, match="incomplete"):
        copy.star()

    assert passed(rebuild(odd_sources, copy, "dwh", RELAXED_ROW_BOUNDS))
    for table_name in store.SCHEMAS:
        assert_same_rows(copy.read(table_name), built.read(table_name))


def test_rebuild_fails_before_writing_when_source_is_missing(spark, odd_dir, tmp_path):
    sources = Sources(
        spark, odd_dir, elsewhere={"category_rules": str(tmp_path / "gone")}
    )
    with pytest.raises(FileNotFoundError, match="gone"):
        rebuild(sources, Warehouse(spark, str(tmp_path / "warehouse")))
    assert not (tmp_path / "warehouse").exists()


def test_reload_facts_preserves_dimensions_and_counts_unmatched_rows(
    built, copy, odd_sources
):
    copy.write(store.PRODUCTS, built.read(store.PRODUCTS).filter("item != 'Pig Meat'"))
    copy.write(store.COUNTRIES, built.read(store.COUNTRIES).filter("area != 'Dumar'"))
    dimension_files = list_parquet_files(
        copy.path(store.PRODUCTS)
    ) | list_parquet_files(copy.path(store.COUNTRIES))
    report_df = reload_facts(odd_sources, copy)

    is_new = expr("item = 'Pig Meat' OR area = 'Dumar'")
    production_df = built.read(store.PRODUCTION)
    assert_same_rows(copy.read(store.PRODUCTION), production_df.filter(~is_new))
    expected_df = production_df.groupBy("year").agg(count_if(~is_new), count_if(is_new))
    assert collect_sorted_rows(
        report_df.select("year", "n_production", "n_left_out")
    ) == collect_sorted_rows(expected_df)
    assert dimension_files <= list_parquet_files(copy.root)


def test_append_recovers_from_interruption_and_preserves_existing_files(
    built, copy, odd_sources, monkeypatch
):
    excluded_ids = {
        "country_id": xxhash64(lit("Albora")),
        "product_id": xxhash64(lit("Pig Meat")),
    }
    for table_name in store.SCHEMAS:
        table_df = built.read(table_name)
        for column in excluded_ids.keys() & table_df.columns:
            table_df = table_df.filter(col(column) != excluded_ids[column])
        copy.write(table_name, table_df)
    files_before = list_parquet_files(copy.root)
    is_new = expr("area = 'Albora' OR item = 'Pig Meat'")
    # The batch repeats existing keys with different values, which the append must ignore.
    batch_df = odd_sources["balance_long"].withColumn(
        "value", col("value") + (~is_new).cast("int")
    )
    original_append = Warehouse.append

    def interrupt_before_footprints_append(warehouse, table, df):
        if table == store.FOOTPRINTS:
            raise KeyboardInterrupt
        original_append(warehouse, table, df)

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(Warehouse, "append", interrupt_before_footprints_append)
        append_batch(batch_df.filter("year < 2020"), odd_sources, copy)
    appended_df = append_batch(batch_df, odd_sources, copy)
    for table_name in store.SCHEMAS:
        assert_same_rows(copy.read(table_name), built.read(table_name))
    assert (
        production_ledger(copy, appended_df)
        .filter(col("appended") != (is_new & (col("year") >= 2020)))
        .isEmpty()
    )

    files_after = list_parquet_files(copy.root)
    assert append_batch(batch_df, odd_sources, copy).isEmpty()
    assert files_before < files_after == list_parquet_files(copy.root)


def test_validation_marks_tables_unreadable_only_on_read_errors(
    spark, built, tmp_path, monkeypatch
):
    passed_checks = [
        check.check_name
        for check in validate(Warehouse(spark, str(tmp_path)))
        if check.ok
    ]
    assert passed_checks == ["first_year", "last_year", "categories"]
    original_read = Warehouse.read
    monkeypatch.setattr(
        Warehouse,
        "read",
        lambda *args: original_read(*args).filter(
            "assert_true(rand() < 0, 'lost') IS NULL"
        ),
    )
    with pytest.raises(Exception, match="lost"):
        validate(built)


def test_validation_detects_corruption_without_writing(built, copy):
    duplicates_df = built.read(store.FOOTPRINTS).filter("year = 2020")
    copy.append(store.FOOTPRINTS, duplicates_df)
    copy.append(
        store.FOOTPRINTS, duplicates_df.limit(1).withColumn("country_id", lit(-1))
    )
    # This file is corrupted on purpose.
    next(iter(list_parquet_files(copy.path(store.CALENDAR)))).write_bytes(
        b"not parquet"
    )
    files_before = list_parquet_files(copy.root)

    failed_checks = {
        check.check_name: check.observed
        for check in validate(copy, RELAXED_ROW_BOUNDS)
        if not check.ok
    }
    assert failed_checks == {
        store.CALENDAR: None,
        "orphans": 1,
        "repeated_keys": duplicates_df.count(),
    }
    assert list_parquet_files(copy.root) == files_before


def test_exit_code_reflects_validation_result(built, odd_dir):
    command = ["rebuild", odd_dir, built.root, "--validate-only"]
    assert cli.main(command) == 1
    assert (
        cli.main(
            [
                *command,
                *(f"--bounds={table_name}=[1,1000000]" for table_name in store.SCHEMAS),
            ]
        )
        == 0
    )


def test_training_fails_fast_without_facts(spark, tmp_path):
    assert cli.main(["train", str(tmp_path / "nothing"), str(tmp_path / "models")]) == 1
    assert not (tmp_path / "models").exists()


def test_production_ledger_does_not_shuffle_facts_by_full_key(built, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    ledger_df = production_ledger(
        built, built.read(store.PRODUCTION).filter("year = 2020")
    )
    assert not any(
        "element" in partitioning
        for partitioning in get_shuffle_partitionings(ledger_df)
    )
    assert collect_sorted_rows(
        ledger_df.filter("appended").select("year").distinct()
    ) == [(2020,)]


def test_annotate_merge_changes_shuffles_once_without_broadcast(built, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "-1")
    production_df = built.read(store.PRODUCTION)
    changes_df = production_df.filter("year = 2020").selectExpr(
        *LINE_KEY, "1D AS previous_1000t", "'updated' AS action"
    )
    annotated_df = annotate_merge_changes(production_df, changes_df)
    assert len(get_shuffle_partitionings(annotated_df)) == 1
    actions_df = annotated_df.selectExpr("year = 2020 AS released", "action").distinct()
    assert collect_sorted_rows(actions_df) == [(False, "unchanged"), (True, "updated")]


def test_merge_compresses_table_and_journal_with_zstd(spark, tmp_path):
    fact_table = PartitionedTable(
        spark, str(tmp_path / "fact"), "year int, key bigint, line_id bigint", "year"
    )
    fact_table.merge_first(
        spark.range(9).selectExpr("2020 AS year", "id % 3 AS key", "id AS line_id"),
        ["key"],
    )
    assert collect_sorted_rows(fact_table.read()) == [
        (2020, key, key) for key in range(3)
    ]
    dir_codec_pairs = {
        (file.parent.name, file.suffixes[-2])
        for file in list_parquet_files(fact_table.path)
    }
    assert dir_codec_pairs == {("year=2020", ".zstd"), ("rows", ".zstd")}


def test_apply_release_refreshes_footprints_without_shuffle(
    copy, odd_sources, monkeypatch
):
    has_shuffle_by_path = {}
    original_replace_folders = PartitionedTable.replace_folders

    def spy_on_replace_folders(fact_table: PartitionedTable, df) -> None:
        has_shuffle_by_path[fact_table.path] = fact_table.rebalances or bool(
            get_shuffle_partitionings(df)
        )
        original_replace_folders(fact_table, df)

    monkeypatch.setattr(PartitionedTable, "replace_folders", spy_on_replace_folders)
    apply_release(odd_sources, copy)
    assert has_shuffle_by_path[copy.path(store.FOOTPRINTS)] is False


def test_stored_facts_join_small_product_tables_without_shuffle(built, settings):
    settings("spark.sql.autoBroadcastJoinThreshold", "100k")
    assert not get_shuffle_partitionings(built.star().footprints)
