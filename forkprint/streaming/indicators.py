"""Streaming feed for downloaded indicator pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, struct, when

from forkprint.runtime import materialize, run_concurrently
from forkprint.sources import service_pages
from forkprint.sources.downloads import RECENCY_COLUMNS, report_empty_downloads
from forkprint.sources.partitioned import PartitionedTable
from forkprint.streaming.feed import MIN_BUCKETS, Feed
from forkprint.vocabulary import INDICATORS

# The version fields come first, so the greater of two structs is the more recent one.
_VERSIONED_VALUE_TYPE = "struct<fetched_at: timestamp_ntz, download_id: bigint, position: int, value: double>"
_KEY = ("iso3", "year")


class IndicatorFeed(Feed):
    """Maintains the four indicators per country and year, keeping the most recently fetched values."""

    source = "downloads"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        schema = "iso3 string, year int, " + ", ".join(
            f"{name} {_VERSIONED_VALUE_TYPE}" for name in INDICATORS
        )
        self.table = PartitionedTable(
            spark,
            f"{folder}/indicators",
            schema,
            sort_by=_KEY,
            bucket_by="iso3",
            min_buckets=MIN_BUCKETS,
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        records = materialize(service_pages.indicator_records(batch_df))
        columns = {
            name: when(col("indicator") == name, struct(*RECENCY_COLUMNS, "value"))
            for name in INDICATORS
        }
        updates = service_pages.filter_observations(records).withColumns(columns)
        run_concurrently(
            self.spark,
            lambda: self.table.merge(updates, _KEY, _get_latest_values),
            lambda: report_empty_downloads(
                records, f"{self.folder}/empty_pages/delivery={batch_id}"
            ),
        )

    def current(self) -> DataFrame:
        return self.table.read().select(
            "iso3",
            "year",
            *(col(f"{name}.value").alias(name) for name in INDICATORS),
            greatest(*(f"{name}.fetched_at" for name in INDICATORS)).alias(
                "last_fetched_at"
            ),
        )


def _get_latest_values(versions: DataFrame) -> DataFrame:
    return versions.groupBy(*_KEY).agg(
        *(F.max(name).alias(name) for name in INDICATORS)
    )
