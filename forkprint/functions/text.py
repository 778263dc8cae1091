"""Name normalization for matching across sources."""

import unicodedata
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    arrow_udf,
    lower,
    sort_array,
    split,
)
from pyspark.sql.types import StringType


def _normalize_string(name: str) -> str:
    decomposed = unicodedata.normalize("NFD", name.lower().strip(" "))
    return "".join(char for char in decomposed if unicodedata.category(char) != "Mn")


@arrow_udf(StringType())
def _normalize_batch(names: pa.Array) -> pa.Array:
    return pa.array(
        [
            None if name is None else _normalize_string(name)
            for name in names.to_pylist()
        ],
        pa.string(),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase the name, trim spaces and strip accents.

    Spark has no Unicode decomposition, so this uses a Python UDF and should be applied to distinct names. The UDF
    is marked non-deterministic only to stop the optimizer from pushing it below that ``distinct``.
    """
    return _normalize_batch.asNondeterministic()(name)


def sort_words(name: Column | str) -> Column:
    """Sort the name's words by code point so that matching ignores word order and spacing."""
    return array_join(sort_array(array_remove(split(name, r"\s+"), "")), " ")


def matches_any_pattern(text: Column | str, patterns: Iterable[str]) -> Column:
    """Check whether the text contains a match for any of the regexes, ignoring case. Patterns must be lowercase."""
    return lower(text).rlike("|".join(patterns))
