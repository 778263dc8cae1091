"""Schemas and I/O helpers for the source tables used by every job."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession

from forkprint import filesystem

# Tables with a stable schema. The others gain a column every year or have columns renamed by their
# publisher, so their schema is inferred from the files.
FIXED_SCHEMAS = {
    "balance_long": (
        "line_id bigint, area_code bigint, area string, item_code bigint, item string, element_code bigint, "
        "element string, unit string, year int, value double, source string, released_at timestamp_ntz"
    ),
    "downloads": "download_id bigint, kind string, fetched_at timestamp_ntz, body string",
    "country_registry": "iso3 string, iso2 string, short_name string, official_name string, region string",
    "area_overrides": "area string, iso3 string",
    "category_rules": "rule_no bigint, keyword string, category string, sub_category string",
    "diet_menus": (
        "menu_id bigint, user_id bigint, saved_at timestamp_ntz, menu_kind string, portion_size string, "
        "compare_scope string, compare_name string, foods array<struct<food: string, frequency: string>>"
    ),
    "diet_foods": "food string, category string, portion_g int, co2_per_kg double",
}


def require_paths(spark: SparkSession, paths: Iterable[str]) -> None:
    """Raise ``FileNotFoundError`` listing all missing paths, if there are any."""
    missing = [path for path in paths if not filesystem.exists(spark, path)]
    if missing:
        raise FileNotFoundError(f"Missing sources: {', '.join(missing)}")


class Sources:
    """A directory of Parquet tables named ``<table>.parquet``, read by name: ``sources["balance_long"]``.

    ``elsewhere`` maps table names to path overrides for tables stored outside the directory.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        elsewhere: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self._elsewhere = dict(elsewhere or {})
        self._opened: dict[str, DataFrame] = {}

    def path(self, table: str) -> str:
        """Return the storage path of ``table``."""
        return self._elsewhere.get(table, f"{self.folder}/{table}.parquet")

    def require(self, tables: Iterable[str]) -> None:
        """Fail fast if any of ``tables`` is missing."""
        require_paths(self.spark, map(self.path, tables))

    def __contains__(self, table: str) -> bool:
        return filesystem.exists(self.spark, self.path(table))

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._opened:
            reader = (
                self.spark.read.schema(FIXED_SCHEMAS[table])
                if table in FIXED_SCHEMAS
                else self.spark.read
            )
            self._opened[table] = reader.parquet(self.path(table))
        return self._opened[table]


def replace_table(
    df: DataFrame, path: str, compression: str | None = None
) -> DataFrame:
    """Overwrite the Parquet table at ``path`` with ``df`` and read it back."""
    filesystem.safe_overwrite_writer(df, path).parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def first_non_empty(candidates: Iterable[DataFrame]) -> DataFrame:
    """Return the first non-empty candidate without evaluating the rest, or the first one if all are empty."""
    fallback = None
    for candidate in candidates:
        if not candidate.isEmpty():
            return candidate
        fallback = candidate if fallback is None else fallback
    if fallback is None:
        raise FileNotFoundError("None of the candidate sources exists.")
    return fallback
