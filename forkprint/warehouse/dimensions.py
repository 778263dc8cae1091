"""Build the country, product, calendar and socio-economic dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count,
    explode,
    floor,
    format_string,
    isnotnull,
    lit,
    raise_error,
    struct,
    when,
    xxhash64,
)

from forkprint.functions.numbers import decade, to_int_if_whole
from forkprint.functions.text import normalize_name
from forkprint.operators.containment import extract_candidate_substrings, classify
from forkprint.operators.dedupe import keep_first
from forkprint.operators.similarity import best_match
from forkprint.sources.columns import find_column, numeric_column, require_column
from forkprint.vocabulary import FIRST_YEAR, INDICATORS, LAST_YEAR

MIN_PRODUCT_SCORE = 55
HIGH_PRODUCT_SCORE = 80
DEFAULT_CATEGORY = "Other"

# Substrings used to identify the columns of an indicator file, in priority order.
CODE_FRAGMENTS = ("iso3", "alpha_3", "iso_3", "code")
YEAR_FRAGMENTS = ("year", "annee")
INDICATOR_FRAGMENTS = {
    "pib_per_capita": ("gdp", "pib"),
    "taux_urbanisation": ("urb",),
    "population": ("pop",),
    "surface_agricole": ("agri", "ag_lnd", "land"),
}


def surrogate_key(col_name: str) -> Column:
    """Hash the natural key in ``col_name`` into a surrogate key.

    The hash is deterministic, so keys are stable across loads and facts need no dimension lookup.
    """
    return xxhash64(col_name)


def _checked_surrogate_key(col_name: str) -> Column:
    """Apply :func:`surrogate_key` to a column of distinct values, failing the load on a hash collision."""
    is_unique = count("*").over(Window.partitionBy(surrogate_key(col_name))) == 1
    return when(is_unique, surrogate_key(col_name)).otherwise(
        raise_error(concat(lit("Id collision for "), col_name))
    )


def distinct_names(balances: DataFrame, col_name: str) -> DataFrame:
    """Return the distinct non-null values of a balance column."""
    return balances.select(col_name).filter(isnotnull(col_name)).distinct()


def with_override(areas: DataFrame, overrides: DataFrame) -> DataFrame:
    """Add ``overridden`` and ``override_iso3``. An override with a null code means "not a country"."""
    lookup = overrides.select(
        "area", col("iso3").alias("override_iso3"), lit(True).alias("overridden")
    )
    return areas.join(lookup, "area", "left").fillna({"overridden": False})


def resolve_areas(
    areas: DataFrame, overrides: DataFrame, registry: DataFrame
) -> DataFrame:
    """Add each area's ``iso3`` code and match ``method``; both are null if no rule applies.

    Rules in order of precedence: an ``override``, an ``exact`` match on a registry name (ignoring case
    and accents), then a ``partial`` match on the registry name containing the area at the lowest offset.
    """
    normalized_areas = areas.withColumn("fragment", normalize_name("area"))
    names = registry.select(
        "iso3", explode(array("short_name", "official_name")).alias("name")
    )
    match_priority = struct(
        (col("fragment") != col("name")).alias("partial"), "position", "iso3"
    )
    matches = (
        extract_candidate_substrings(
            names.withColumn("name", normalize_name("name")),
            "name",
            normalized_areas,
            "fragment",
        )
        .groupBy("fragment")
        .agg(F.min(match_priority).alias("hit"))
    )
    overridden = col("overridden")
    hit = col("hit")
    return (
        with_override(normalized_areas, overrides)
        .join(matches, "fragment", "left")
        .select(
            *areas.columns,
            when(overridden, col("override_iso3")).otherwise(hit.iso3).alias("iso3"),
            when(overridden, "override")
            .when(hit.partial, "partial")
            .when(~hit.partial, "exact")
            .alias("method"),
        )
    )


def reported_areas(
    balances: DataFrame, overrides: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return all reported areas, including non-countries, with the country dimension's columns."""
    return (
        resolve_areas(distinct_names(balances, "area"), overrides, registry)
        .join(registry.select("iso3", "iso2", "region"), "iso3", "left")
        .select(
            _checked_surrogate_key("area").alias("country_id"),
            "area",
            "iso3",
            "iso2",
            "region",
            "method",
        )
    )


def country_dimension(
    balances: DataFrame, overrides: DataFrame, registry: DataFrame
) -> DataFrame:
    """Return one row per reported area that is a country. Former and current names share an ``iso3``."""
    return reported_areas(balances, overrides, registry).filter(isnotnull("iso3"))


def product_dimension(
    balances: DataFrame, rules: DataFrame, product_factors: DataFrame
) -> DataFrame:
    """Return one row per reported item, with its food category and best fuzzy-matched factor name."""
    items = distinct_names(balances, "item").withColumn(
        "product_id", _checked_surrogate_key("item")
    )
    classified_items = classify(items, "item", rules, ["category", "sub_category"])
    score = col("score")
    return (
        best_match(
            classified_items,
            "item",
            product_factors,
            "food_product",
            "line_id",
            MIN_PRODUCT_SCORE,
        )
        .join(
            product_factors.select("line_id", col("food_product").alias("factor_name")),
            "line_id",
            "left",
        )
        .select(
            "product_id",
            "item",
            coalesce("category", lit(DEFAULT_CATEGORY)).alias("category"),
            "sub_category",
            "factor_name",
            floor(score).cast("int").alias("score"),
            when(score >= HIGH_PRODUCT_SCORE, "high")
            .when(score.isNotNull(), "medium")
            .alias("match_quality"),
        )
    )


def calendar_dimension(spark: SparkSession) -> DataFrame:
    """Return one row per year in the warehouse's range, with decade and period label. The year is the key."""
    return (
        spark.range(FIRST_YEAR, LAST_YEAR + 1, numPartitions=1)
        .select(col("id").cast("int").alias("year"))
        .withColumn("decade", decade("year"))
        .withColumn("period", format_string("%ds", "decade"))
    )


def indicator_series(socio_series: DataFrame) -> DataFrame:
    """Standardise column names, cast indicators to numbers and keep the first row per country code and year."""
    indicator_cols, unmapped_cols = [], list(socio_series.columns)
    for indicator, fragments in INDICATOR_FRAGMENTS.items():
        source_col = find_column(unmapped_cols, fragments)
        unmapped_cols = [name for name in unmapped_cols if name != source_col]
        indicator_cols.append(numeric_column(socio_series, source_col).alias(indicator))
    typed_df = socio_series.select(
        "line_id",
        col(require_column(socio_series, CODE_FRAGMENTS)).alias("iso3"),
        to_int_if_whole(
            numeric_column(socio_series, require_column(socio_series, YEAR_FRAGMENTS))
        ).alias("year"),
        *indicator_cols,
    )
    return keep_first(
        typed_df.filter(isnotnull("iso3") & isnotnull("year")), ["iso3", "year"]
    ).drop("line_id")


def indicators_by_code(socio_series: DataFrame) -> DataFrame:
    """Filter :func:`indicator_series` to the warehouse's year range and round population to an integer."""
    return (
        indicator_series(socio_series)
        .filter(col("year").between(FIRST_YEAR, LAST_YEAR))
        .withColumn("population", F.round("population").try_cast("bigint"))
    )


def socio_dimension(socio_series: DataFrame, countries: DataFrame) -> DataFrame:
    """Return the indicators per country and year. Areas that share an ``iso3`` each get that code's rows."""
    return (
        indicators_by_code(socio_series)
        .join(countries.select("iso3", "country_id"), "iso3")
        .select("country_id", "year", *INDICATORS)
    )
