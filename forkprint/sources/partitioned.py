"""A partitioned Parquet table with in-place upserts and crash recovery."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import reduce
from itertools import batched

from pyspark.sql import Column, DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    lit,
    min_by,
    pmod,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from forkprint import filesystem
from forkprint.operators.dealing import SizeEstimate, repartition_by_range
from forkprint.operators.dedupe import keep_first
from forkprint.operators.small_results import literal_table
from forkprint.runtime import materialize
from forkprint.sources.tables import replace_table

_PENDING, _APPLIED = "pending", "applied"
_SHUFFLE_PARTITIONS_PER_BUCKET = 256
# Compression matters here: these are the largest tables, and a merge writes each affected partition twice.
_COMPRESSION = "zstd"


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by ``period`` (e.g. year) and by a hash bucket of ``bucket_by``; either is optional.

    Filters on the period prune partitions, and filters on the first ``sort_by`` column skip row groups.
    A new table gets at least ``min_buckets`` buckets, or more if the session has many shuffle partitions.
    The bucket count is encoded in the partition names (``bucket=3-of-8``) and stays fixed afterwards.

    ``on_merge`` receives the new contents of the partitions rewritten by a merge, so that derived
    tables can be updated. It runs as part of the merge and is replayed during recovery. Concurrent
    writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    period: str | None = None
    sort_by: Sequence[str] = ()
    bucket_by: str | None = None
    min_buckets: int = 1
    on_merge: Callable[[DataFrame], None] | None = None
    rebalances: bool = True

    def without_shuffle(self) -> PartitionedTable:
        """Return a copy that skips rebalancing, for input whose tasks are bounded in size and span few partitions."""
        return replace(self, rebalances=False)

    def read(self) -> DataFrame:
        """Read the table, including pending changes from an interrupted merge. Empty before the first write."""
        df = self._stored()
        if self.is_interrupted():
            pending = self._journal_rows()
            df = df.filter(~self._in_folders_of(pending)).unionByName(pending)
        return self._conform(df)

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the whole table with ``rows``."""
        self._writer(self._bucketed(rows, anew=True), "static").parquet(self.path)

    def replace_folders(self, rows: DataFrame) -> None:
        """Overwrite only the partitions present in ``rows``. The input must not be derived from this table."""
        self._writer(self._bucketed(rows), "dynamic").parquet(self.path)

    def append(self, rows: DataFrame) -> None:
        """Append ``rows`` as new files."""
        self._writer(self._bucketed(rows), "static").mode("append").parquet(self.path)

    def merge(
        self,
        updates: DataFrame,
        key: Sequence[str],
        resolve: Callable[[DataFrame], DataFrame] | None = None,
    ) -> None:
        """Upsert ``updates`` on a non-null ``key``, rewriting only the partitions with changed rows.

        ``resolve`` reduces existing and incoming rows to one per key; by default, incoming rows take precedence.
        Partition overwrites are not atomic, so the new contents go to a write-ahead journal first. The next
        merge completes an interrupted one from the journal, so no existing rows can be lost.
        """
        self.recover()
        key = list(key)
        changes = materialize(self._conform(updates))
        if resolve:
            matched = self._beside(changes).join(changes, key, "left_semi")
            changes = materialize(
                self._conform(resolve(changes.unionByName(matched))).subtract(
                    self._conform(matched)
                )
            )
        if changes.isEmpty():
            return
        merged = self._bucketed(
            self._beside(changes).join(changes, key, "left_anti").unionByName(changes)
        )
        self._commit(
            merged.hint("rebalance", *self._partitions).withColumn(
                "_unchanged", lit(False)
            )
        )

    def merge_first(
        self,
        updates: DataFrame,
        key: Sequence[str],
        order: str = "line_id",
        **derived: Column,
    ) -> None:
        """Upsert like :meth:`merge`, keeping the row with the lowest ``order`` per key. Ties must be exact duplicates.

        A single shuffle deduplicates rows, detects changes and clusters the result by partition. Columns
        ``derived`` from the key are excluded from the shuffle and recomputed afterwards.
        """
        self.recover()
        incoming = self._bucketed(materialize(self._conform(updates)))
        if incoming.isEmpty():
            return
        estimate = SizeEstimate.of(incoming, key)
        existing = self._stored().filter(self._in_folders_of(incoming))
        incoming = (
            keep_first(incoming, key, [order]) if estimate.is_crowded else incoming
        )
        candidates = existing.withColumn("_stored", lit(True)).unionByName(
            incoming, allowMissingColumns=True
        )
        group_cols = list(dict.fromkeys((*self._partitions, *key)))
        aggs = (
            min_by(name, order).alias(name)
            for name in incoming.columns
            if name not in (*group_cols, *derived)
        )
        unchanged = (
            F.min(order)
            .eqNullSafe(F.min(when(col("_stored"), col(order))))
            .alias("_unchanged")
        )
        repartitioned = repartition_by_range(
            candidates.drop(*derived), group_cols, estimate.n_rows + existing.count()
        )
        self._commit(
            repartitioned.groupBy(*group_cols)
            .agg(*aggs, unchanged)
            .withColumns(derived)
        )

    def _commit(self, merged: DataFrame) -> None:
        """Write complete partitions to the journal, then apply those with changed rows to the table."""
        if not filesystem.exists(self.spark, self.path):
            filesystem.write_text(self.spark, f"{self.path}/_SUCCESS", "")
        if (
            not replace_table(merged, self._journal("rows"), _COMPRESSION)
            .filter("NOT _unchanged")
            .isEmpty()
        ):
            filesystem.write_text(self.spark, self._journal("state"), _PENDING)
            self.recover()

    def is_interrupted(self) -> bool:
        """Return whether the journal holds a merge that has not been marked as applied."""
        state_path = self._journal("state")
        return (
            filesystem.exists(self.spark, state_path)
            and filesystem.read_text(self.spark, state_path) == _PENDING
        )

    def recover(self) -> None:
        """Complete an interrupted merge, if there is one."""
        if self.is_interrupted():
            pending = self._journal_rows()
            self.without_shuffle().replace_folders(pending)
            if self.on_merge:
                self.on_merge(pending)
            filesystem.write_text(self.spark, self._journal("state"), _APPLIED)

    @property
    def _partitions(self) -> list[str]:
        return [name for name in (self.period, self.bucket_by and "bucket") if name]

    @property
    def _stored_schema(self) -> str:
        return f"{self.schema}, bucket string" if self.bucket_by else self.schema

    def _stored(self) -> DataFrame:
        if not filesystem.exists(self.spark, self.path):
            return literal_table(self.spark, [], self._stored_schema)
        return self.spark.read.schema(self._stored_schema).parquet(self.path)

    def _journal(self, name: str) -> str:
        return f"{self.path}/_journal/{name}"

    def _journal_rows(self) -> DataFrame:
        """Read changed partitions from the journal. Files are scanned in batches so each task gets about one file."""
        path = self._journal("rows")
        reader = self.spark.read.schema(f"{self._stored_schema}, _unchanged boolean")
        journal = reader.parquet(path)
        files = sorted(
            f"{path}/{file.rpartition('/')[2]}" for file in journal.inputFiles()
        )
        scans = (
            reader.parquet(*batch)
            for batch in batched(files, self.spark.sparkContext.defaultParallelism)
        )
        in_changed_partition = self._in_folders_of(
            journal.filter("_unchanged IS NOT TRUE")
        )
        return (
            reduce(DataFrame.union, scans)
            .filter(in_changed_partition)
            .drop("_unchanged")
        )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return rows.select(*StructType.fromDDL(self.schema).names)

    def _bucketed(self, rows: DataFrame, anew: bool = False) -> DataFrame:
        """Project ``rows`` to the storage schema, computing ``bucket`` if it is required and missing."""
        if self.bucket_by and "bucket" not in rows.columns:
            stored_row = None if anew else self._stored().select("bucket").first()
            n_default = (
                int(self.spark.conf.get("spark.sql.shuffle.partitions"))
                // _SHUFFLE_PARTITIONS_PER_BUCKET
            )
            n_buckets = (
                int(stored_row.bucket.rpartition("-")[2])
                if stored_row
                else max(self.min_buckets, n_default)
            )
            bucket = concat(
                pmod(xxhash64(self.bucket_by), n_buckets), lit(f"-of-{n_buckets}")
            )
            rows = rows.withColumn("bucket", bucket)
        return rows.select(*StructType.fromDDL(self._stored_schema).names)

    def _in_folders_of(self, bucketed: DataFrame) -> Column:
        partition_key = concat_ws("/", *self._partitions)
        return partition_key.isin(
            [value for (value,) in bucketed.select(partition_key).distinct().collect()]
        )

    def _beside(self, rows: DataFrame) -> DataFrame:
        """Read the existing contents of the partitions that ``rows`` belong to."""
        return self._conform(
            self._stored().filter(self._in_folders_of(self._bucketed(rows)))
        )

    def _writer(self, bucketed: DataFrame, overwrite_mode: str) -> DataFrameWriter:
        # Rebalancing limits the file count per partition while splitting partitions too large for one task.
        balanced = (
            bucketed.hint("rebalance", *self._partitions)
            if self.rebalances
            else bucketed
        )
        sorted_df = balanced.sortWithinPartitions(*self._partitions, *self.sort_by)
        writer = filesystem.safe_overwrite_writer(sorted_df, self.path).option(
            "compression", _COMPRESSION
        )
        return writer.option("partitionOverwriteMode", overwrite_mode).partitionBy(
            *self._partitions
        )
