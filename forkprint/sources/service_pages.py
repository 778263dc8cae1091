"""Parsers for the indicator service's JSON pages: ``[{paging}, [record, ...]]``, one per download."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    concat,
    create_map,
    from_json,
    get,
    get_json_object,
    inline_outer,
    isnotnull,
    isnull,
    lit,
    posexplode_outer,
    sha2,
    size,
    trim,
    try_element_at,
    when,
)

from forkprint.operators.dedupe import keep_last
from forkprint.sources.downloads import RECENCY_COLUMNS, get_latest_records
from forkprint.vocabulary import FIRST_YEAR, LAST_YEAR

# Maps the service's indicator codes to warehouse column names.
INDICATOR_CODES = {
    "NY.GDP.PCAP.CD": "pib_per_capita",
    "SP.URB.TOTL.IN.ZS": "taux_urbanisation",
    "SP.POP.TOTL": "population",
    "AG.LND.AGRI.ZS": "surface_agricole",
}
AGGREGATE_REGION = "Aggregates"

_COUNTRY_RECORD_SCHEMA = (
    "id string, iso2Code string, name string, region struct<value: string>"
)
_INDICATOR_RECORD_SCHEMA = (
    "indicator struct<id: string>, countryiso3code string, date string, value double"
)
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _parse_records(downloads: DataFrame, kind: str, schema: str) -> DataFrame:
    """Explode pages into one row per record with its ``position``. An empty page yields one row of null fields."""
    # The parser only reaches the sentinel after one complete JSON value.
    # A body cannot forge the sentinel because it cannot contain its own hash.
    sentinel = sha2("body", 256)
    wrapped = concat(lit('{"pages":['), "body", lit(',["'), sentinel, lit('"]]}'))
    parsed = from_json(
        wrapped,
        "pages array<array<string>>, _corrupt_record string",
        _STRICT_JSON_OPTIONS,
    )
    pages = col("parsed.pages")
    is_single_value = (
        (size(pages) == 2)
        & (get(pages, 1) == array(sentinel))
        & isnull("parsed._corrupt_record")
    )
    is_valid = is_single_value & isnotnull(get_json_object("body", "$[1][*]"))
    records = when(is_valid, from_json(get(get(pages, 0), 1), "array<string>"))
    return (
        downloads.filter(col("kind") == kind)
        .select("download_id", "fetched_at", "body", parsed.alias("parsed"))
        .select(
            "download_id",
            "fetched_at",
            posexplode_outer(records).alias("position", "record"),
        )
        .select(*RECENCY_COLUMNS, inline_outer(array(from_json("record", schema))))
    )


def country_records(downloads: DataFrame) -> DataFrame:
    """Parse all records from the downloaded country lists."""
    return _parse_records(downloads, "countries", _COUNTRY_RECORD_SCHEMA)


def indicator_records(downloads: DataFrame) -> DataFrame:
    """Parse all records from the downloaded indicator pages."""
    return _parse_records(downloads, "indicator", _INDICATOR_RECORD_SCHEMA)


def get_latest_countries(records: DataFrame) -> DataFrame:
    """Return the latest record for each country, excluding the service's regional aggregates."""
    countries = records.filter(col("id") != "").select(
        col("id").alias("iso3"),
        trim("iso2Code").alias("iso2"),
        col("name").alias("listed_name"),
        col("region.value").alias("region_wb"),
        *RECENCY_COLUMNS,
    )
    return (
        keep_last(countries, ["iso3"], RECENCY_COLUMNS)
        .filter(~col("region_wb").eqNullSafe(AGGREGATE_REGION))
        .drop(*RECENCY_COLUMNS)
    )


def filter_observations(records: DataFrame) -> DataFrame:
    """Keep records with a supported indicator, a country code and a year within the warehouse range."""
    code_to_name = create_map(
        *(lit(text) for pair in INDICATOR_CODES.items() for text in pair)
    )
    return records.select(
        try_element_at(code_to_name, "indicator.id").alias("indicator"),
        col("countryiso3code").alias("iso3"),
        when(col("date").rlike(r"\A\d{4}\z"), col("date").try_cast("int")).alias(
            "year"
        ),
        "value",
        *RECENCY_COLUMNS,
    ).filter(
        isnotnull("indicator")
        & (col("iso3") != "")
        & col("year").between(FIRST_YEAR, LAST_YEAR)
    )


def current_observations(records: DataFrame) -> DataFrame:
    """Return the latest value per indicator, country and year, even if it is null (withdrawn)."""
    return get_latest_records(
        filter_observations(records), ["indicator", "iso3", "year"]
    ).drop("fetched_at", "position")
