"""Warehouse storage: a raw layer and seven fixed-schema tables under one root directory."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from forkprint import filesystem
from forkprint.operators.dealing import with_exists_flag
from forkprint.operators.dedupe import keep_first
from forkprint.runtime import materialize
from forkprint.sources.partitioned import PartitionedTable
from forkprint.sources.tables import Sources, replace_table
from forkprint.warehouse.facts import FACTORS, FOOTPRINT_MEASURES, IMPACT_FACTORS
from forkprint.warehouse.star import PRODUCT_FACTOR_COLUMNS, Star

COUNTRIES = "dim_pays"
CALENDAR = "dim_temps"
PRODUCTS = "dim_produits"
SOCIO = "dim_socio_economique"
PRODUCT_FACTORS = "fait_impact"
PRODUCTION = "fait_production"
FOOTPRINTS = "fait_impact_pays_annee"

SCHEMAS = {
    COUNTRIES: "country_id bigint, area string, iso3 string, iso2 string, region string, method string",
    CALENDAR: "year int, decade int, period string",
    PRODUCTS: (
        "product_id bigint, item string, category string, sub_category string, "
        "factor_name string, score int, match_quality string"
    ),
    SOCIO: (
        "country_id bigint, year int, "
        "pib_per_capita double, taux_urbanisation double, population bigint, surface_agricole double"
    ),
    PRODUCT_FACTORS: "product_id bigint, "
    + ", ".join(f"{name} double" for name in FACTORS),
    # Releases and streams can deliver an area or item before its dimension row exists (late-arriving
    # dimensions), so this fact table stores natural keys alongside the surrogate keys.
    PRODUCTION: (
        "country_id bigint, product_id bigint, area string, item string, element string, year int, "
        "line_id bigint, quantite_1000t double"
    ),
    FOOTPRINTS: (
        "country_id bigint, year int, product_id bigint, "
        + ", ".join(f"{name} double" for name in FOOTPRINT_MEASURES)
    ),
}
YEARLY_FACTS = (PRODUCTION, FOOTPRINTS)


def _conform(table: str, df: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(SCHEMAS[table])
    return df.select(*schema.names).to(schema)


@dataclass(frozen=True)
class Warehouse:
    """A warehouse stored under ``root``, on any file system that Spark can write to."""

    spark: SparkSession
    root: str

    @property
    def raw_folder(self) -> str:
        """The path of the raw layer."""
        return f"{self.root}/raw"

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return f"{self.root}/{table}"

    def yearly(self, table: str, min_buckets: int = 1) -> PartitionedTable:
        """Return a yearly fact table, partitioned so a year or country can be read or rewritten independently."""
        sort_cols = ("country_id", "product_id")
        return PartitionedTable(
            self.spark,
            self.path(table),
            SCHEMAS[table],
            "year",
            sort_cols,
            "country_id",
            min_buckets,
        )

    def holds(self, table: str) -> bool:
        """Return whether ``table`` was fully written, based on its ``_SUCCESS`` marker."""
        return filesystem.exists(self.spark, f"{self.path(table)}/_SUCCESS")

    def read(self, table: str) -> DataFrame:
        """Read a table. Raise ``FileNotFoundError`` if it is missing or its last write did not finish."""
        if not self.holds(table):
            raise FileNotFoundError(
                f"{self.path(table)} is absent or incomplete; rebuild the warehouse."
            )
        if table not in YEARLY_FACTS:
            return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))
        if self.yearly(table).is_interrupted():
            raise FileNotFoundError(
                f"A merge into {self.path(table)} is incomplete; run it again."
            )
        return self.yearly(table).read()

    def write(self, table: str, df: DataFrame, laid_out: bool = False) -> DataFrame:
        """Overwrite ``table`` with ``df`` and return the stored table.

        Set ``laid_out`` to skip the shuffle for facts that are already partitioned by year.
        """
        if table in YEARLY_FACTS:
            fact_table = self.yearly(table)
            (fact_table.without_shuffle() if laid_out else fact_table).replace(
                _conform(table, df)
            )
        else:
            replace_table(_conform(table, df), self.path(table))
        return self.read(table)

    def append(self, table: str, df: DataFrame) -> None:
        """Append ``df`` to a table, matching columns by name."""
        if table in YEARLY_FACTS:
            self.yearly(table).append(_conform(table, df))
        else:
            _conform(table, df).write.parquet(self.path(table), mode="append")

    def append_missing(
        self, table: str, df: DataFrame, key_cols: Sequence[str]
    ) -> DataFrame:
        """Append and return the rows whose key is not yet in the table. Skip the write if there are none."""
        if table in YEARLY_FACTS:
            partition_cols = [
                name for name in key_cols if name in ("country_id", "area", "year")
            ] or key_cols
            missing_df = (
                with_exists_flag(df, self.read(table), key_cols, partition_cols)
                .filter("NOT present")
                .drop("present")
            )
        else:
            missing_df = df.join(self.read(table), list(key_cols), "left_anti")
        missing_df = materialize(missing_df)
        if not missing_df.isEmpty():
            self.append(table, missing_df)
        return missing_df

    def star(self) -> Star:
        """Return the stored tables as a star schema for analytics and models."""
        countries, product_dim, factors = map(
            self.read, (COUNTRIES, PRODUCTS, PRODUCT_FACTORS)
        )
        products = product_dim.join(factors, "product_id", "left").select(
            *PRODUCT_FACTOR_COLUMNS
        )
        country_indicators = self.read(SOCIO).join(
            countries.select("country_id", "iso3"), "country_id"
        )
        indicators = keep_first(
            country_indicators, ["iso3", "year"], ["country_id"]
        ).drop("country_id")
        # Join each table separately: Spark knows their sizes, but estimates their join as too large to broadcast.
        footprints = (
            self.read(FOOTPRINTS)
            .join(product_dim.select("product_id", "item", "category"), "product_id")
            .join(
                factors.select("product_id", *IMPACT_FACTORS.values()),
                "product_id",
                "left",
            )
        )
        return Star(footprints, countries, products, indicators)

    def sql(self, query: str, **parameters: Any) -> DataFrame:
        """Run SQL over the seven tables. Parameters are bound to ``:name`` markers, never interpolated."""
        for table in SCHEMAS.keys() & re.findall(r"\w+", query.lower()):
            self.read(table).createOrReplaceTempView(table)
        return self.spark.sql(query, args=parameters)

    def inventory(self) -> DataFrame:
        """Return each table's row count, total quantity (if applicable) and size in bytes."""

        def get_table_stats(table: str) -> DataFrame:
            df = self.read(table)
            quantity_sum = (
                F.sum("quantite_1000t")
                if "quantite_1000t" in df.columns
                else lit(None).cast("double")
            )
            return df.agg(
                lit(table).alias("table_name"),
                count("*").alias("n_rows"),
                quantity_sum.alias("quantity_sum"),
                lit(filesystem.size_in_bytes(self.spark, self.path(table)))
                .cast("bigint")
                .alias("size_bytes"),
            )

        return reduce(DataFrame.unionByName, map(get_table_stats, SCHEMAS))


def open_star(spark: SparkSession, data_dir: str, with_indicators: bool = True) -> Star:
    """Read the star schema if ``data_dir`` is a warehouse; otherwise build it from the source tables there."""
    warehouse = Warehouse(spark, data_dir)
    if filesystem.exists(spark, warehouse.path(FOOTPRINTS)):
        return warehouse.star()
    return Star.from_sources(Sources(spark, data_dir), with_indicators)
