"""Shared helpers for the parsers of downloaded response bodies.

Each parser converts a body into records with a ``position``. An unusable body produces a single
row with a null position.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnull

from forkprint.operators.dealing import repartition_for_grouping
from forkprint.operators.dedupe import keep_last
from forkprint.runtime import log, materialize
from forkprint.sources.tables import replace_table

# Sort order for deduplication: within a key, the record that sorts last is the latest.
RECENCY_COLUMNS = ("fetched_at", "download_id", "position")


def get_latest_records(records: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the latest record for each combination of ``keys``, which must include ``iso3``.

    A small file can hold many records, so the parsed records are materialized once and repartitioned based on count.
    """
    return keep_last(
        repartition_for_grouping(materialize(records), ["iso3"]), keys, RECENCY_COLUMNS
    )


def report_empty_downloads(records: DataFrame, path: str) -> int:
    """Write the downloads that produced no records to ``path`` so they can be retried, and return their count."""
    empty_downloads = (
        records.filter(isnull("position"))
        .select("download_id", "fetched_at")
        .distinct()
    )
    count = replace_table(empty_downloads, path).count()
    if count:
        log.warning("%d downloads gave no records; they are listed in %s", count, path)
    return count
