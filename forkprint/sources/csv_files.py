"""Read and write CSV in a single dialect that preserves commas, quotes, line breaks and surrounding whitespace."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    collect_list,
    count,
    first,
    lit,
    octet_length,
    replace,
    sort_array,
    trim,
    when,
    xxhash64,
)

from forkprint.filesystem import safe_overwrite_writer
from forkprint.sources.columns import clean_header

UTF_8 = "UTF-8"
LATIN_1 = "ISO-8859-1"

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def read_csv(
    spark: SparkSession,
    path: str,
    get_column_type: Callable[[str], str],
    encoding: str = UTF_8,
    cast_failures: Observation | None = None,
) -> DataFrame:
    """Read a CSV file or a directory of part files, normalizing the column names.

    Part files are unioned by name and must all have the same columns. ``get_column_type`` supplies
    each column's type, so there is no schema inference. Values that fail to cast become null, and
    ``cast_failures`` counts them per column. Files are split across tasks unless they contain
    multiline quoted fields.
    """
    layouts = _group_files_by_layout(spark, path)
    if not layouts:
        raise ValueError(f"{path} has no header.")
    parts = [
        _read_as_text(spark, files, encoding, multiline) for multiline, files in layouts
    ]
    if len({frozenset(part.columns) for part in parts}) > 1:
        raise ValueError(
            f"The parts of {path} have different columns: {[part.columns for part in parts]}"
        )
    raw_df = reduce(DataFrame.unionByName, parts)
    typed_columns = {
        name: col(name).try_cast(get_column_type(name)) for name in raw_df.columns
    }
    if cast_failures is not None:
        failure_counts = (
            (count(name) - count(value)).alias(name)
            for name, value in typed_columns.items()
        )
        raw_df = raw_df.observe(cast_failures, *failure_counts)
    return raw_df.withColumns(typed_columns)


def _group_files_by_layout(
    spark: SparkSession, path: str
) -> list[tuple[bool, list[str]]]:
    """Group files by header line and by whether any line has unbalanced quotes, indicating a multiline field."""
    line = col("value")
    n_quotes = octet_length(line) - octet_length(replace(line, lit('"')))
    header_hash = first(
        when(col("_metadata.file_block_start") == 0, xxhash64(line)), ignorenulls=True
    )
    layouts = (
        spark.read.text(path)
        .filter(trim(line) != "")
        .groupBy(col("_metadata.file_path").alias("file"))
        .agg(
            header_hash.alias("header"), bool_or(n_quotes % 2 == 1).alias("spans_lines")
        )
        .groupBy("header", "spans_lines")
        .agg(sort_array(collect_list("file")).alias("files"))
    )
    return sorted(layouts.drop("header").collect(), key=lambda layout: layout.files)


def _read_as_text(
    spark: SparkSession, files: list[str], encoding: str, multiline: bool
) -> DataFrame:
    paths = [re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(file)) for file in files]
    options = {**_CSV_OPTIONS, "multiLine": multiline, "encoding": encoding}
    names = [
        clean_header(header)
        for header in spark.read.options(**options).csv(paths[0]).columns
    ]
    if not all(names) or len(set(names)) < len(names):
        raise ValueError(
            f"The headers of {files[0]} do not give distinct column names: {names}"
        )
    return (
        spark.read.options(**options)
        .schema(", ".join(f"`{name}` string" for name in names))
        .csv(paths)
    )


def write_csv(df: DataFrame, path: str, encoding: str = UTF_8) -> None:
    """Write ``df`` as a directory of CSV part files, overwriting any previous export."""
    safe_overwrite_writer(df, path).options(
        **_CSV_OPTIONS, encoding=encoding, timestampNTZFormat=_TIMESTAMP_FORMAT
    ).csv(path)
