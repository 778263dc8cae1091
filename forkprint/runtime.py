"""Shared utilities for multi-step jobs: scratch space, lineage truncation, concurrent actions and metrics logging."""

from __future__ import annotations

import logging
import math
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

from pyspark import Broadcast, inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession

from forkprint import filesystem

log = logging.getLogger("forkprint")

MAX_CONCURRENT_ACTIONS = 8

_SMALL_PARTITION_ROWS = 25_000
_LARGE_PARTITION_ROWS = 5_000_000
_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory (``spark.checkpoint.dir``). Only a local session may leave it unconfigured."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        checkpoint_dir = f"{tempfile.gettempdir()}/forkprint-{uuid.uuid4().hex}"
        filesystem.create_temp_dir(spark, checkpoint_dir)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the scratch directories and broadcast variables created in the block when it exits.

    Intended for repeated steps, such as streaming micro-batches. Outside a scope, these resources live
    until the application ends, because a lazily evaluated result may still need them.
    """
    with ExitStack() as cleanup_stack:
        token = _scope.set(cleanup_stack)
        try:
            yield
        finally:
            _scope.reset(token)


def _register_cleanup(callback: Callable[[], Any]) -> None:
    if (cleanup_stack := _scope.get()) is not None:
        cleanup_stack.callback(callback)


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a temporary directory on shared storage."""
    scratch_dir = f"{get_checkpoint_dir(spark)}/forkprint-{label}-{uuid.uuid4().hex}"
    _register_cleanup(filesystem.create_temp_dir(spark, scratch_dir))
    return scratch_dir


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new scratch directory for a one-off run."""
    return out_dir or create_scratch_dir(spark, "output")


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and read them back, so they are computed only once.

    The result survives executor loss, and the planner sees its actual size rather than an estimate:
    it is broadcast when under the broadcast threshold and shuffled otherwise.
    """
    spark = rows.sparkSession
    staging_dir = create_scratch_dir(spark, "stage")
    rows.write.mode("append").parquet(staging_dir)
    return spark.read.schema(rows.schema).parquet(staging_dir)


def broadcast_arrays(spark: SparkSession, arrays: Any) -> Broadcast:
    """Broadcast ``arrays`` to the executors. The caller must bound their size."""
    broadcast_var = spark.sparkContext.broadcast(arrays)
    _register_cleanup(broadcast_var.destroy)
    return broadcast_var


def repartition_for_compute(
    rows: DataFrame, keys: Sequence[str], min_tasks: int = 1
) -> DataFrame:
    """Hash-partition ``rows`` across all cores before CPU-bound work.

    The ``keys`` should be nearly unique. Unlike round-robin, hashing sends a recomputed row to the same partition.
    """
    spark = rows.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", None) or 1)
    return rows.repartition(
        max(spark.sparkContext.defaultParallelism, shuffle_partitions, min_tasks), *keys
    )


def checkpoint_for_mllib(
    rows: DataFrame, keys: Sequence[str], n_rows: int, *columns: Column | str
) -> DataFrame:
    """Repartition, sort and checkpoint the selected ``columns`` for an iterative MLlib algorithm.

    MLlib's random sampling depends on partitioning and row order, so both are determined by the data alone.
    Each iteration incurs per-task overhead, so partitions grow in size as well as in number with ``n_rows``.
    """
    get_checkpoint_dir(rows.sparkSession)
    n_partitions = (
        2
        + math.isqrt(n_rows // _SMALL_PARTITION_ROWS)
        + n_rows // _LARGE_PARTITION_ROWS
    )
    return (
        rows.repartition(n_partitions, *keys)
        .sortWithinPartitions(*keys)
        .select(*columns)
        .checkpoint()
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    If one fails, those that have not started are cancelled.
    """
    pool = ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def log_metrics(title: str, rows: DataFrame, **metrics: Column) -> dict[str, Any]:
    """Aggregate ``metrics`` over ``rows``, log them under ``title`` and return them."""
    values = (
        rows.agg(*(metric.alias(name) for name, metric in metrics.items()))
        .first()
        .asDict()
    )
    log.info(
        "%s: %s", title, ", ".join(f"{name}={value}" for name, value in values.items())
    )
    return values
