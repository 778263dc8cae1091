"""Unpivot and union the historical and recent wide-format balance files into one long-format table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, lit, xxhash64

from forkprint.functions.numbers import is_not_null_or_nan
from forkprint.operators.dealing import repartition_for_grouping, join_dimension
from forkprint.operators.dedupe import keep_first, repeated_keys
from forkprint.operators.reshape import year_columns, unpivot_years
from forkprint.runtime import materialize, log_metrics, run_concurrently
from forkprint.sources.csv_files import write_csv
from forkprint.warehouse.facts import AREA_ITEM, LINE_KEY

HISTORY_SOURCE = "FAO_historique"
RECENT_SOURCE = "FBS_bulk"
FIRST_RECENT_YEAR = 2014

_SERIES_COLUMNS = (
    "line_id",
    "area_code",
    "area",
    "item_code",
    "item",
    "element_code",
    "element",
    "unit",
)


class _WideFile(NamedTuple):
    """A wide-format file's time series, source label and first year to include."""

    series: DataFrame
    source: str
    since: int = 0

    def cells(self) -> DataFrame:
        """Unpivot to one row per series and year, including missing values."""
        return unpivot_years(self.series, _SERIES_COLUMNS, self.since).withColumn(
            "source", lit(self.source)
        )

    def first_values(self) -> DataFrame:
        """Deduplicate by key and year, keeping the first row whose value is not null or NaN.

        Duplicate keys are detected before unpivoting, so only the values of the few duplicated
        series have to be shuffled.
        """
        hashed = self.series.withColumn("key_hash", xxhash64("area", "item", "element"))
        hashes = repartition_for_grouping(hashed.select("key_hash"), ["key_hash"])
        duplicate_hashes = materialize(
            repeated_keys(hashes, ["key_hash"]).select("key_hash")
        )
        unique_rows, duplicate_rows = (
            self._replace(
                series=join_dimension(hashed, duplicate_hashes, "key_hash", how)
            )
            .cells()
            .filter(is_not_null_or_nan("value"))
            for how in ("left_anti", "left_semi")
        )
        return unique_rows.union(
            keep_first(repartition_for_grouping(duplicate_rows, AREA_ITEM), LINE_KEY)
        )


def _prepare_wide_files(
    history: DataFrame, recent: DataFrame
) -> tuple[_WideFile, _WideFile]:
    """Wrap both files, restricting the recent one to later years of the historical areas and elements."""
    for join_key in ("area", "element_code"):
        recent = join_dimension(
            recent,
            materialize(history.select(join_key).distinct()),
            join_key,
            "left_semi",
        )
    start_year = max(FIRST_RECENT_YEAR, max(year_columns(history).values()) + 1)
    return _WideFile(history, HISTORY_SOURCE), _WideFile(
        recent, RECENT_SOURCE, start_year
    )


def consolidate_balances(history: DataFrame, recent: DataFrame) -> DataFrame:
    """Combine both files into a long-format table with one non-missing value per area, item, element and year."""
    return _union_wide_files(*_prepare_wide_files(history, recent))


def _union_wide_files(history: _WideFile, recent: _WideFile) -> DataFrame:
    return DataFrame.union(
        *run_concurrently(
            history.series.sparkSession, history.first_values, recent.first_values
        )
    )


def publish_balances(history: DataFrame, recent: DataFrame, out_dir: str) -> DataFrame:
    """Export the recent extract and the consolidated table as CSV, and return the latter."""
    spark = history.sparkSession
    history_file, recent_file = _prepare_wide_files(history, recent)
    balances, _ = run_concurrently(
        spark,
        lambda: materialize(_union_wide_files(history_file, recent_file)),
        lambda: write_csv(recent_file.cells(), f"{out_dir}/balance_recent_long.csv"),
    )

    def log_dropped_counts() -> None:
        log_metrics(
            "Consolidated balances",
            history_file.cells().union(recent_file.cells()),
            null_values_dropped=count_if(~is_not_null_or_nan("value")),
            repeated_keys_dropped=count_if(is_not_null_or_nan("value"))
            - balances.count(),
        )

    def validate_and_export() -> None:
        if not repeated_keys(
            repartition_for_grouping(balances, AREA_ITEM), LINE_KEY
        ).isEmpty():
            raise RuntimeError("The consolidated balances hold a key twice.")
        # The raw load assigns new line ids to the export; the original id is kept only for lineage.
        write_csv(
            balances.withColumnRenamed("line_id", "wide_line_id"),
            f"{out_dir}/balance_long.csv",
        )

    run_concurrently(spark, log_dropped_counts, validate_and_export)
    return balances
