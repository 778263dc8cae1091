"""Base class for feeds, which stream files from a landing directory and merge each micro-batch into tables.

Late data is always accepted, so there is no watermark, and state is kept in the tables rather than in
a state store that would grow without bound. Every merge is a minimum, a maximum or a set union, so
replaying a micro-batch after a restart is idempotent and batch order does not matter.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from forkprint.runtime import scratch_scope
from forkprint.sources.tables import FIXED_SCHEMAS, Sources

# A micro-batch for one country rewrites only that country's bucket of a table.
MIN_BUCKETS = 16


class Feed(ABC):
    """Incrementally updates the tables under ``folder`` from the Parquet files of one source table."""

    source: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    @classmethod
    def from_sources(cls, sources: Sources, folder: str) -> Self:
        """Create a feed under ``folder``, reading any static tables it needs from ``sources``."""
        return cls(sources.spark, folder)

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch into the stored tables."""

    @abstractmethod
    def current(self) -> DataFrame:
        """Return the result over all data processed so far."""

    def follow(
        self,
        landing_dir: str,
        interval: str | None = None,
        max_files: int | None = None,
    ) -> StreamingQuery:
        """Stream new files from ``landing_dir``, at most ``max_files`` per micro-batch, resuming from the checkpoint.

        The query stops once it has caught up, unless a trigger ``interval`` such as ``"5 minutes"`` is given.
        """
        reader = self.spark.readStream.schema(FIXED_SCHEMAS[self.source])
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            reader.parquet(landing_dir)
            .writeStream.foreachBatch(scratch_scope()(self.absorb))
            .option("checkpointLocation", f"{self.folder}/progress")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing_dir: str, max_files: int | None = None) -> DataFrame:
        """Process all new files in ``landing_dir`` and return :meth:`current`."""
        self.follow(landing_dir, max_files=max_files).awaitTermination()
        return self.current()
