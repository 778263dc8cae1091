"""Resolve and cast source columns whose names change between releases."""

from __future__ import annotations

import re
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StringType

from forkprint.functions.numbers import nan_to_null, parse_number


def clean_header(header: str) -> str:
    """Normalize a header to alphanumeric snake_case, e.g. ``Area Code`` to ``area_code``."""
    return "_".join(re.findall("[a-z0-9]+", header.lower()))


def find_column(columns: Sequence[str], keywords: Sequence[str]) -> str | None:
    """Return the leftmost column whose name contains a keyword, trying ``keywords`` in order, or None.

    A multi-word keyword, such as ``"land_use per_kilogram"``, matches only if the name contains every word.
    """
    for keyword, name in product(keywords, columns):
        if all(word in name.lower() for word in keyword.split()):
            return name
    return None


def require_column(df: DataFrame, keywords: Sequence[str]) -> str:
    """Like :func:`find_column`, but raise ``ValueError`` if no column matches."""
    name = find_column(df.columns, keywords)
    if name is None:
        raise ValueError(
            f"No column named like {' or '.join(keywords)} among {df.columns}"
        )
    return name


def numeric_column(df: DataFrame, name: str | None) -> Column:
    """Cast the column to double. Return null for unparseable values, for NaN, or if ``name`` is None."""
    if name is None:
        return lit(None).cast("double")
    column = col(f"`{name}`")
    if isinstance(df.schema[name].dataType, StringType):
        return parse_number(column)
    return nan_to_null(column.cast("double"))
