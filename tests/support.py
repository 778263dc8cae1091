"""Helpers for comparing Spark results with SQL definitions and hard-coded expected values."""

from __future__ import annotations

import io
import math
import re
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from forkprint import sql_definitions


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        # Parquet statistics ignore NaN, so by default DuckDB infers from them that no NaN values exist.
        connection.execute(
            f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}', can_have_nan = true)"
        )
    return connection


class SqlDefinitionRunner:
    """Run SQL definitions against a data directory, materializing each at most once."""

    def __init__(self, data_dir: str | Path, *extra_sql_dirs: Path):
        self.connection = connect_duckdb(data_dir)
        self.texts = sql_definitions.load(sql_definitions.SQL_DIR, *extra_sql_dirs)

    def __getitem__(self, name: str) -> pa.Table:
        for table_name in (
            *sql_definitions.resolve_dependencies(name, self.texts),
            name,
        ):
            self.connection.execute(
                f"CREATE TABLE IF NOT EXISTS {table_name} AS\n{self.texts[table_name]}"
            )
        return self.connection.table(name).to_arrow_table()


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and in-memory rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan, which is the final plan if ``df`` has been executed."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_shuffle_partitionings(df: DataFrame) -> list[str]:
    """Return the partitioning of each shuffle in the physical plan. ``df`` must not have been executed yet."""
    return re.findall(
        r"^\(\d+\) Exchange\n.*\nArguments: (.*)", get_physical_plan(df), re.MULTILINE
    )


def make_balance_lines(
    spark: SparkSession, n_keys: int, n_copies: int = 0
) -> DataFrame:
    """Generate two balance lines per key, the first with ``line_id < n_keys``, plus ``n_copies`` copies of line 0."""
    ids_df = spark.range(2 * n_keys + n_copies).selectExpr(
        f"if(id < {2 * n_keys}, id, 0) AS line_id"
    )
    return ids_df.selectExpr(
        "line_id",
        f"concat('area ', line_id % {n_keys} div 40) AS area",
        f"concat('item ', line_id % {n_keys} div 2 % 20) AS item",
        "line_id AS item_code",
        "'Food' AS element",
        f"int(2000 + line_id % {n_keys} % 2) AS year",
        "double(line_id) AS value",
        "'made up' AS source",
    )


def _sorted(data: DataFrame | pa.Table) -> pa.Table:
    """Sort by all non-nested columns, comparing floating-point columns after the others and placing nulls last."""
    data = data.toArrow() if isinstance(data, DataFrame) else data
    fields = sorted(data.schema, key=lambda field: pa.types.is_floating(field.type))
    return data.sort_by(
        [
            (field.name, "ascending")
            for field in fields
            if not pa.types.is_nested(field.type)
        ]
    )


def collect_sorted_rows(data: DataFrame | pa.Table) -> list[tuple]:
    """Return the sorted rows as tuples."""
    return list(zip(*(column.to_pylist() for column in _sorted(data).columns)))


def to_sorted_pandas(data: DataFrame | pa.Table) -> pd.DataFrame:
    """Return the sorted rows as a pandas DataFrame."""
    return _sorted(data).to_pandas()


def _values_match(actual, expected) -> bool:
    if isinstance(actual, float) and isinstance(expected, float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order. Floats use a tolerance because summation order can vary."""
    actual = _sorted(actual)
    expected = _sorted(expected)
    assert actual.column_names == expected.column_names, (
        actual.column_names,
        expected.column_names,
    )
    assert actual.num_rows == expected.num_rows, (actual.num_rows, expected.num_rows)
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(map(_values_match, actual_row, expected_row)), (
            actual.column_names,
            actual_row,
            expected_row,
        )
