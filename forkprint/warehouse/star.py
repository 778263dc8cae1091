"""Query interface for the warehouse: the footprint fact table and its dimensions.

All analytics and models take a :class:`Star`, which is either read from a stored warehouse or
built directly from the source tables.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull

from forkprint.functions.numbers import decade
from forkprint.operators.dealing import repartition_for_grouping
from forkprint.operators.small_results import collect_if_small
from forkprint.runtime import materialize, run_concurrently
from forkprint.sources.tables import Sources
from forkprint.vocabulary import ANIMAL_CATEGORIES, INDICATORS
from forkprint.warehouse import dimensions, facts

PRODUCT_ATTRIBUTES = ("product_id", "item", "category", *facts.IMPACT_FACTORS.values())
PRODUCT_FACTOR_COLUMNS = ("product_id", "item", "category", *facts.FACTORS)

_MAX_PUSHDOWN_IDS = 1000


def is_animal() -> Column:
    """Return a predicate for rows whose ``category`` is of animal origin."""
    return col("category").isin(*ANIMAL_CATEGORIES)


def is_valid_footprint() -> Column:
    """Return a predicate for footprints usable in statistics and models: non-null CO2 and a positive quantity."""
    return isnotnull("co2_total_kg") & (col("quantite_1000t") > 0)


@dataclass(frozen=True)
class Star:
    """Footprint facts pre-joined with product attributes, plus their dimension tables.

    ``footprints`` may include non-country areas; :meth:`items` and :meth:`totals` filter them out.
    ``indicators`` is unique on ``iso3`` and year, so joins cannot double-count a population.
    ``lines`` holds the stored balances when ``footprints`` is a lazy plan over all of them.
    """

    footprints: DataFrame
    countries: DataFrame
    products: DataFrame
    indicators: DataFrame | None
    lines: DataFrame | None = None

    @classmethod
    def from_sources(cls, sources: Sources, with_indicators: bool = True) -> Star:
        """Build the star schema from source tables without writing a warehouse.

        The dimensions are materialized to scratch space first, so the join strategy is based on their
        actual size. The footprints remain a lazy plan over the balances to allow predicate pushdown.
        """
        area_item_groups = sources["balance_long"].groupingSets(
            [["area"], ["item"]], "area", "item"
        )
        names = materialize(area_item_groups.count())

        def build_countries() -> DataFrame:
            overrides = sources["area_overrides"]
            registry = sources["country_registry"]
            return materialize(dimensions.country_dimension(names, overrides, registry))

        def build_products() -> DataFrame:
            matched_df = dimensions.product_dimension(
                names, sources["category_rules"], sources["product_factors"]
            )
            joined_df = matched_df.join(
                facts.get_factors_by_name(sources["product_factors"]),
                "factor_name",
                "left",
            )
            return materialize(joined_df.select(*PRODUCT_FACTOR_COLUMNS))

        def build_indicators() -> DataFrame | None:
            return (
                materialize(dimensions.indicators_by_code(sources["socio_series"]))
                if with_indicators
                else None
            )

        countries, products, indicators, food = run_concurrently(
            sources.spark,
            build_countries,
            build_products,
            build_indicators,
            lambda: facts.food_quantities(sources["balance_long"]),
        )
        footprints = facts.with_impacts(food, products.select(*PRODUCT_ATTRIBUTES))
        return cls(footprints, countries, products, indicators, sources["balance_long"])

    @property
    def spark(self) -> SparkSession:
        """The Spark session that the tables belong to."""
        return self.footprints.sparkSession

    def most_rows(self) -> int:
        """Return an upper bound on the footprint row count that is cheaper than computing the footprints."""
        return (self.footprints if self.lines is None else self.lines).count()

    def stored(self) -> Star:
        """Return a copy with materialized footprints, for jobs that read them repeatedly.

        Footprints derived from the balances are pre-joined with their indicators, so views need no further shuffle.
        Their impact columns are not materialized, because recomputing them is cheaper than reading them.
        """
        if self.lines is None:
            return replace(self, footprints=materialize(self.footprints))
        df = (
            self.footprints
            if self.indicators is None
            else self._footprints_with_indicators()
        )
        quantities = materialize(df.drop("line_id", "quantite_kg", *facts.IMPACTS))
        return replace(self, footprints=facts.compute_impacts(quantities), lines=None)

    def narrowed(self, iso3: str | None = None, year: int | None = None) -> Star:
        """Filter by country code, year or both. Values are bound as parameters and pushed down to the fact scan."""

        def filter_by(df: DataFrame, column: str, value: str | int | None) -> DataFrame:
            query = f"SELECT * FROM {{rows}} WHERE {column} = :value"
            return (
                df
                if value is None
                else self.spark.sql(query, args={"value": value}, rows=df)
            )

        countries = filter_by(self.countries, "iso3", iso3)
        footprints = filter_by(self.footprints, "year", year)
        # Push the ids down to the scan. The country join would drop the same rows, but only after reading them.
        if (
            iso3 is not None
            and (country_rows := collect_if_small(countries, _MAX_PUSHDOWN_IDS))
            is not None
        ):
            footprints = footprints.filter(
                col("country_id").isin([row.country_id for row in country_rows])
            )
        balances = self.lines if iso3 is None and year is None else None
        return replace(self, footprints=footprints, countries=countries, lines=balances)

    def items(self) -> DataFrame:
        """Return one row per country, year and item, with ``area``, ``iso3`` and ``region``."""
        return self._with_country(self.footprints)

    def totals(
        self,
        *aggregates: Column,
        by: Sequence[str] = ("year",),
        where: Column | None = None,
    ) -> DataFrame:
        """Aggregate footprints by country and the ``by`` columns before joining the country attributes."""
        df = self.footprints if where is None else self.footprints.filter(where)
        return self._with_country(df.groupBy("country_id", *by).agg(*aggregates))

    def latest_year(self, where: Column | None = None) -> int | None:
        """Return the latest year in which any country has a footprint."""
        df = self.footprints if where is None else self.footprints.filter(where)
        return (
            self._with_country(df.select("country_id", "year").distinct())
            .agg(F.max("year"))
            .first()[0]
        )

    def with_indicators(self, df: DataFrame) -> DataFrame:
        """Left-join the four indicators on ``iso3`` and ``year``."""
        return df.join(self._known_indicators(), ["iso3", "year"], "left")

    def view(self) -> DataFrame:
        """Return footprints denormalized with their country, year, product and socio-economic attributes."""
        return self._with_country(self._footprints_with_indicators()).select(
            "area",
            "year",
            "item",
            "iso3",
            "region",
            decade("year").alias("decade"),
            "category",
            "quantite_1000t",
            *facts.IMPACTS,
            *INDICATORS,
            is_animal().alias("is_animal"),
            is_valid_footprint().alias("usable"),
        )

    def usable(self) -> DataFrame:
        """Return the rows of :meth:`view` with non-null CO2 and a positive quantity."""
        return self.view().filter("usable")

    def usable_columns(self, *columns: str) -> DataFrame:
        """Select ``columns`` from the valid :meth:`items`, materialized for reuse unless already stored."""
        valid_df = self.items().filter(is_valid_footprint()).select(*columns)
        return valid_df if self.lines is None else materialize(valid_df)

    def _known_indicators(self) -> DataFrame:
        if self.indicators is None:
            raise ValueError("This star was derived without its indicators.")
        return self.indicators

    def _footprints_with_indicators(self) -> DataFrame:
        """Join the indicators to footprints partitioned by country and year, which keeps task sizes bounded."""
        if set(INDICATORS) <= set(self.footprints.columns):
            return self.footprints
        country_indicators = self.countries.select("country_id", "iso3").join(
            self._known_indicators(), "iso3"
        )
        partitioned_df = (
            repartition_for_grouping(self.footprints, facts.COUNTRY_YEAR)
            if self.lines is None
            else self.footprints
        )
        return partitioned_df.join(
            country_indicators.select(*facts.COUNTRY_YEAR, *INDICATORS),
            list(facts.COUNTRY_YEAR),
            "left",
        )

    def _with_country(self, df: DataFrame) -> DataFrame:
        return df.join(
            self.countries.select("country_id", "area", "iso3", "region"), "country_id"
        )


def source_countries(sources: Sources) -> DataFrame:
    """Build the country dimension from the source tables."""
    return dimensions.country_dimension(
        sources["balance_long"], sources["area_overrides"], sources["country_registry"]
    )


def source_products(sources: Sources) -> DataFrame:
    """Build the product dimension from the source tables."""
    return dimensions.product_dimension(
        sources["balance_long"], sources["category_rules"], sources["product_factors"]
    )
