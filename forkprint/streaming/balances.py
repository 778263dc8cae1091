"""Streaming feeds for balance lines. Valid lines are deduplicated by key, keeping the lowest ``line_id``."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from forkprint.analytics.countries import sum_co2
from forkprint.runtime import materialize
from forkprint.sources.partitioned import PartitionedTable
from forkprint.sources.tables import Sources
from forkprint.streaming.feed import MIN_BUCKETS, Feed
from forkprint.warehouse import facts, store
from forkprint.warehouse.dimensions import country_dimension
from forkprint.warehouse.star import Star
from forkprint.warehouse.store import Warehouse

# The production fact table is also partitioned by year, so even a few buckets produce many partitions.
_MIN_FACT_BUCKETS = 4


class ProductionFeed(Feed):
    """Maintains the production fact table. Areas, including new ones, are resolved in each micro-batch."""

    source = "balance_long"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        overrides: DataFrame,
        registry: DataFrame,
    ):
        super().__init__(spark, folder)
        self.overrides = overrides
        self.registry = registry
        self.fact = Warehouse(spark, folder).yearly(store.PRODUCTION, _MIN_FACT_BUCKETS)

    @classmethod
    def from_sources(cls, sources: Sources, folder: str) -> ProductionFeed:
        return cls(
            sources.spark,
            folder,
            sources["area_overrides"],
            sources["country_registry"],
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        countries = materialize(
            country_dimension(batch_df, self.overrides, self.registry).select("area")
        )
        lines = facts.with_dimension_ids(facts.filter_valid_lines(batch_df)).join(
            countries, "area", "left_semi"
        )
        self.fact.merge_first(lines, facts.LINE_KEY, **facts.dimension_id_columns())

    def current(self) -> DataFrame:
        return self.fact.read().drop("country_id", "product_id")


class CountryFootprintFeed(Feed):
    """Maintains food quantity and CO2 per country and year, using a static country dimension and factor table.

    The deduplicated item lines are also stored, because a late line can replace an item's contribution to the total.
    """

    source = "balance_long"

    def __init__(
        self, spark: SparkSession, folder: str, countries: DataFrame, factors: DataFrame
    ):
        super().__init__(spark, folder)
        self.countries = countries
        self.factors = factors
        lines_schema = "country_id bigint, year int, product_id bigint, line_id bigint, quantite_1000t double"
        totals_schema = "country_id bigint, area string, year int, n_items bigint, quantite_total double, co2_total double"
        bucketed_table = partial(
            PartitionedTable, spark, bucket_by="country_id", min_buckets=MIN_BUCKETS
        )
        self.totals = bucketed_table(f"{folder}/country_totals", totals_schema)
        self.lines = bucketed_table(
            f"{folder}/food_lines",
            lines_schema,
            on_merge=lambda lines: self.totals.replace_folders(self._sum(lines)),
        )

    @classmethod
    def from_sources(cls, sources: Sources, folder: str) -> CountryFootprintFeed:
        star = Star.from_sources(sources, with_indicators=False)
        return cls(sources.spark, folder, star.countries, star.products)

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        self.lines.merge_first(facts.food_lines(batch_df), facts.FOOTPRINT_KEY)

    def current(self) -> DataFrame:
        totals = (
            self._sum(self.lines.read())
            if self.lines.is_interrupted()
            else self.totals.read()
        )
        return totals.select("area", "year", "n_items", "quantite_total", "co2_total")

    def _sum(self, lines: DataFrame) -> DataFrame:
        """Aggregate by country and year, preserving buckets. ``lines`` must be complete for each country."""
        return (
            facts.with_impacts(lines, self.factors)
            .groupBy(
                *(
                    name
                    for name in ("bucket", "country_id", "year")
                    if name in lines.columns
                )
            )
            .agg(
                count("*").alias("n_items"),
                F.sum("quantite_1000t").alias("quantite_total"),
                sum_co2(),
            )
            .join(self.countries.select("country_id", "area"), "country_id")
        )
