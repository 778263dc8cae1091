"""Data quality checks for a stored warehouse, covering the key constraints that Parquet does not enforce."""

from __future__ import annotations

import logging
import re
from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from forkprint.operators.dealing import repartition_for_grouping
from forkprint.operators.dedupe import repeated_keys
from forkprint.operators.small_results import literal_table
from forkprint.runtime import log, run_concurrently
from forkprint.warehouse import store
from forkprint.warehouse.facts import COUNTRY_YEAR, FOOTPRINT_KEY
from forkprint.warehouse.store import Warehouse

Bounds = tuple[int, int]

# Expected row count ranges (inclusive) for the published sources.
ROW_BOUNDS: Mapping[str, Bounds] = {
    store.COUNTRIES: (100, 250),
    store.CALENDAR: (63, 63),
    store.PRODUCTS: (50, 200),
    store.SOCIO: (5_000, 20_000),
    store.PRODUCT_FACTORS: (10, 100),
    store.PRODUCTION: (500_000, 3_000_000),
    store.FOOTPRINTS: (200_000, 1_500_000),
}
_EXPECT_ZERO = (0, 0)
_READ_ERROR_PATTERN = re.compile(
    "FAILED_READ_FILE|CANNOT_READ_FILE_FOOTER|PATH_NOT_FOUND"
)


class Check(NamedTuple):
    """The result of one check. ``observed`` is ``None`` if the metric could not be computed."""

    check_name: str
    observed: int | None
    ok: bool


def validate(
    warehouse: Warehouse, row_bounds: Mapping[str, Bounds] = ROW_BOUNDS
) -> list[Check]:
    """Run read-only checks on row counts against ``row_bounds`` and on orphaned or duplicate footprint keys.

    An unreadable table fails the bounded checks that depend on it; the others still run. Year and
    category metrics are informational and never fail. The overall status is logged.
    """
    read_footprints = partial(warehouse.read, store.FOOTPRINTS)

    def count_rows(table: str) -> int:
        return warehouse.read(table).count()

    def count_orphan_rows() -> int:
        country_counts = read_footprints().groupBy("country_id").count()
        unmatched_df = country_counts.join(
            warehouse.read(store.COUNTRIES), "country_id", "left_anti"
        )
        return unmatched_df.agg(F.sum("count")).first()[0] or 0

    def count_duplicate_keys() -> int:
        return repeated_keys(
            repartition_for_grouping(read_footprints(), COUNTRY_YEAR), FOOTPRINT_KEY
        ).count()

    check_specs = [
        *(
            (table, partial(count_rows, table), bounds)
            for table, bounds in row_bounds.items()
        ),
        ("orphans", count_orphan_rows, _EXPECT_ZERO),
        ("repeated_keys", count_duplicate_keys, _EXPECT_ZERO),
        ("first_year", lambda: read_footprints().agg(F.min("year")).first()[0], None),
        ("last_year", lambda: read_footprints().agg(F.max("year")).first()[0], None),
        (
            "categories",
            lambda: warehouse.read(store.PRODUCTS)
            .select("category")
            .distinct()
            .count(),
            None,
        ),
    ]
    checks = run_concurrently(
        warehouse.spark, *(partial(_run_check, *spec) for spec in check_specs)
    )
    failed = [
        f"{check.check_name}={check.observed}" for check in checks if not check.ok
    ]
    status = f"failed ({', '.join(failed)})" if failed else "passed"
    log.log(
        logging.WARNING if failed else logging.INFO,
        "Validation of %s %s",
        warehouse.root,
        status,
    )
    return checks


def _run_check(
    name: str, measure: Callable[[], int | None], bounds: Bounds | None
) -> Check:
    try:
        observed = measure()
    except (FileNotFoundError, PySparkException, Py4JJavaError) as error:
        if not isinstance(error, FileNotFoundError) and not _READ_ERROR_PATTERN.search(
            str(error)
        ):
            raise
        log.warning(
            "Check %s could not read its table: %s", name, str(error).splitlines()[0]
        )
        return Check(name, None, bounds is None)
    return Check(name, observed, bounds is None or bounds[0] <= observed <= bounds[1])


def passed(checks: Sequence[Check]) -> bool:
    """Return whether all checks passed."""
    return all(check.ok for check in checks)


def checks_to_dataframe(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    """Convert check results to a DataFrame."""
    return literal_table(
        spark, checks, "check_name string, observed bigint, ok boolean"
    )
