"""Helpers for span columns: sorted arrays of zero-based, half-open ``(start, stop)`` intervals."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import aggregate, array, coalesce, col, lit

from forkprint.llm.buffers import SPANS_SCHEMA
from forkprint.llm.frames import hint_hash_join, wrap_row


def with_spans(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Left-join each document, wrapped in a ``row`` struct, to its ``spans``, defaulting to an empty array."""
    joined = wrap_row(docs).join(
        hint_hash_join(spans), col("row.doc_id") == col("doc_id"), "left"
    )
    return joined.select(
        "row", coalesce("spans", array().cast(SPANS_SCHEMA)).alias("spans")
    )


def total_length(spans: Column | str) -> Column:
    """Return the total length of non-overlapping spans."""
    return aggregate(
        spans,
        lit(0).cast("long"),
        lambda total, span: total + span["stop"] - span["start"],
    )
