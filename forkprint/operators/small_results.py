"""Helpers for moving small datasets between the Python driver and Spark."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql.functions import from_json, inline, lit, struct
from pyspark.sql.types import ArrayType, StructType


def collect_if_small(df: DataFrame, max_rows: int) -> list[Row] | None:
    """Collect ``df`` if it has at most ``max_rows`` rows, otherwise return ``None``."""
    head = df.take(max_rows + 1)
    return head if len(head) <= max_rows else None


def rows_literal(rows: Iterable[Sequence], schema: StructType) -> Column:
    """Encode a small set of rows as a literal array of structs."""
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    return from_json(lit(rows_json), ArrayType(schema))


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame embedded in the query plan, so reading it does not start a Python worker."""
    return spark.range(1, numPartitions=1).select(
        inline(rows_literal(rows, StructType.fromDDL(schema)))
    )


def with_scalar_columns(df: DataFrame, scalars: DataFrame) -> DataFrame:
    """Add the columns of single-row ``scalars`` to every row via a scalar subquery; they are null if it is empty."""
    subquery = scalars.select(struct(*scalars.columns)).scalar()
    return df.withColumn("_figures", subquery).select(*df.columns, "_figures.*")
