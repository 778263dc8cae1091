"""Parse downloaded meat CSV files. Headers vary by file, so column positions are resolved per row, in the JVM."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    concat,
    get,
    isnotnull,
    lit,
    lower,
    ltrim,
    nullif,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    transform,
    try_element_at,
    when,
)

from forkprint.functions.numbers import sum_columns, parse_number, to_int_if_whole
from forkprint.sources.downloads import RECENCY_COLUMNS, get_latest_records

# Accepted header names for the three key columns.
KEY_HEADERS = {
    "entity": ("entity", "entityname", "country"),
    "iso3": ("code", "entitycode", "iso_code", "iso3"),
    "year": ("year",),
}
# Header keywords for each meat type and for the overall total, in priority order.
TYPE_KEYWORDS = {
    "beef_kg_per_cap": ("beef", "bovine"),
    "pork_kg_per_cap": ("pig", "pork"),
    "poultry_kg_per_cap": ("poultry",),
    "sheep_kg_per_cap": ("sheep", "mutton", "goat"),
}
TOTAL_MEAT_KEYWORDS = ("total", "meat", "consumption")
TOTAL_MEAT_COLUMN = "unsplit_kg_per_cap"
MIN_TYPES = 2

_QUOTED = r'"((?:[^"]++|"")*+)"'
_FIELD = rf"(?:{_QUOTED})?+[^,\r\n]*+"
_LINE = rf"(?=[^\r\n]){_FIELD}(?:,{_FIELD})*+"
_BYTE_ORDER_MARK = "﻿"


def _split_csv_line(line: Column) -> Column:
    def unquote_field(field: Column) -> Column:
        content = replace(
            regexp_replace(field, f"^{_QUOTED}", "$1"), lit('""'), lit('"')
        )
        return when(field.startswith('"'), content).otherwise(field)

    return transform(
        regexp_extract_all(concat(line, lit(",")), lit(f"({_FIELD}),"), 1),
        unquote_field,
    )


def _first_position(values: Column | str, target: str | bool) -> Column:
    return nullif(array_position(values, target), lit(0)).cast("int")


def _find_header_by_name(names: Sequence[str]) -> Column:
    return coalesce(*(_first_position("header", name) for name in names))


def _find_header_by_keyword(keywords: Sequence[str]) -> Column:
    def match_headers(keyword: str) -> Column:
        key_positions = [col(name) for name in KEY_HEADERS]
        return transform(
            "header",
            lambda header, index: header.contains(keyword)
            & ~(index + 1).isin(*key_positions),
        )

    return coalesce(
        *(_first_position(match_headers(keyword), True) for keyword in keywords)
    )


def meat_records(downloads: DataFrame) -> DataFrame:
    """Parse each data line into a typed row. A file with no data lines or a missing key column yields one null row."""
    lines = regexp_extract_all(ltrim("body", lit(_BYTE_ORDER_MARK)), lit(_LINE), 0)
    n_types = sum_columns(*(isnotnull(name).cast("int") for name in TYPE_KEYWORDS))
    # At this stage, each output column holds its 1-based position in the file's header rather than a value.
    layouts = (
        downloads.filter(col("kind") == "meat")
        .select("download_id", "fetched_at", lines.alias("lines"))
        .withColumn("header", _split_csv_line(lower(get("lines", 0))))
        .withColumns(
            {
                name: _find_header_by_name(headers)
                for name, headers in KEY_HEADERS.items()
            }
        )
        .withColumns(
            {
                name: _find_header_by_keyword(keywords)
                for name, keywords in TYPE_KEYWORDS.items()
            }
        )
        .withColumn(
            TOTAL_MEAT_COLUMN,
            when(n_types < MIN_TYPES, _find_header_by_keyword(TOTAL_MEAT_KEYWORDS)),
        )
    )
    has_key_columns = isnotnull("entity") & isnotnull("iso3") & isnotnull("year")
    data_lines = when(has_key_columns, F.slice("lines", 2, size("lines")))

    def get_field(name: str) -> Column:
        return nullif(try_element_at("cells", name), lit(""))

    return (
        layouts.select("*", posexplode_outer(data_lines).alias("position", "line"))
        .withColumn("cells", _split_csv_line(col("line")))
        .select(
            get_field("iso3").alias("iso3"),
            to_int_if_whole(parse_number(get_field("year"))).alias("year"),
            get_field("entity").alias("entity"),
            *(
                parse_number(get_field(name)).alias(name)
                for name in (*TYPE_KEYWORDS, TOTAL_MEAT_COLUMN)
            ),
            *RECENCY_COLUMNS,
        )
    )


def current_meat_supply(records: DataFrame) -> DataFrame:
    """Return the latest record for each country and year."""
    return get_latest_records(
        records.dropna(subset=["iso3", "year"]), ["iso3", "year"]
    ).drop(*RECENCY_COLUMNS)
