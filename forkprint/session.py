"""Spark session configuration for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # One country or staple food can account for a third of the fact rows, so always split skewed join partitions.
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Balances compress to a few bytes per row, so even small files benefit from being split across tasks.
    "spark.sql.files.openCostInBytes": "512k",
    # List a fact table's 63 year partitions on the driver to avoid the overhead of a separate Spark job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "64",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Jobs run many small, recurring plans; the default codegen cache size would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("forkprint").config(
        map={**DEFAULT_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return builder.getOrCreate()
