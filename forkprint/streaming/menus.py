"""Streaming feed for saved menus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, trunc

from forkprint.analytics.diet import compute_menu_footprints
from forkprint.sources.partitioned import PartitionedTable
from forkprint.sources.tables import Sources
from forkprint.streaming.feed import Feed


class DailyDietFeed(Feed):
    """Maintains the daily count of saved menus and their mean and maximum CO2.

    Menus are deduplicated against a ledger of those already processed. Both tables are partitioned
    by week, so a micro-batch only rewrites the weeks in which its menus were saved.
    """

    source = "diet_menus"

    def __init__(self, spark: SparkSession, folder: str, foods: DataFrame):
        super().__init__(spark, folder)
        self.foods = foods
        ledger_schema = "week date, saved_day date, menu_id bigint, co2_daily double"
        daily_schema = "week date, saved_day date, n_menus bigint, mean_co2_daily double, max_co2_daily double"
        self.days = PartitionedTable(spark, f"{folder}/menu_days", daily_schema, "week")
        self.ledger = PartitionedTable(
            spark,
            f"{folder}/menu_ledger",
            ledger_schema,
            "week",
            on_merge=lambda menus: self.days.replace_folders(
                _aggregate_daily_metrics(menus)
            ),
        )

    @classmethod
    def from_sources(cls, sources: Sources, folder: str) -> DailyDietFeed:
        return cls(sources.spark, folder, sources["diet_foods"])

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        menus = batch_df.withColumn("saved_day", col("saved_at").cast("date"))
        footprints = compute_menu_footprints(
            menus, self.foods, ["saved_day"]
        ).withColumn("week", trunc("saved_day", "week"))
        self.ledger.merge(footprints, ["menu_id"], _deduplicate_menus)

    def current(self) -> DataFrame:
        return (
            _aggregate_daily_metrics(self.ledger.read())
            if self.ledger.is_interrupted()
            else self.days.read()
        ).drop("week")


def _deduplicate_menus(menus: DataFrame) -> DataFrame:
    return menus.groupBy("week", "saved_day", "menu_id").agg(
        F.min("co2_daily").alias("co2_daily")
    )


def _aggregate_daily_metrics(menus: DataFrame) -> DataFrame:
    return menus.groupBy("week", "saved_day").agg(
        count("*").alias("n_menus"),
        avg("co2_daily").alias("mean_co2_daily"),
        F.max("co2_daily").alias("max_co2_daily"),
    )
