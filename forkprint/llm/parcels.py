"""Shuffle large numbers of small records into buckets by packing many records into each row.

One Spark row per record would cost several times the record's size. Each task therefore emits one packed row (a
parcel) per bucket, with that bucket's records in a binary column. Records are stored as byte planes (byte-transposed),
so shuffle compression removes the nearly constant high bytes of ids and positions.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, pmod, spark_partition_id

from forkprint.llm.buffers import mark_run_starts, mix64
from forkprint.llm.frames import group_by_bucket

MAX_FAN_OUT = 4096

PACKED_RECORDS_SCHEMA = "bucket int, width int, records binary, onward binary"


def build_records(record_type: np.dtype, *columns: np.ndarray) -> np.ndarray:
    """Build a structured array with the given columns as its fields."""
    records = np.empty(len(columns[0]), record_type)
    for name, column in zip(record_type.names, columns):
        records[name] = column
    return records


def unpack(parcels: pa.Table, record_type: np.dtype) -> np.ndarray:
    """Unpack all records of one type. Types that share a shuffle are distinguished by their byte width."""
    width = record_type.itemsize
    payloads = parcels["records"].filter(pc.equal(parcels["width"], width))
    planes = [
        np.frombuffer(payload.as_buffer(), np.uint8).reshape(width, -1)
        for payload in payloads
    ]
    return (
        np.concatenate([np.empty((width, 0), np.uint8), *planes], axis=1)
        .T.ravel()
        .view(record_type)
    )


@dataclass(frozen=True)
class Buckets:
    """Partitions records into ``count`` buckets, each small enough to fit in a task's memory.

    With more than ``max_fan_out`` buckets, a task's packed rows would be nearly empty. The shuffle then runs in two
    stages: records are first sent to a range of buckets, then repacked together with records from other tasks.
    """

    count: int
    max_fan_out: int = MAX_FAN_OUT

    def of(self, keys: np.ndarray) -> np.ndarray:
        """Return the bucket id of each 64-bit key."""
        return (mix64(keys.astype(np.uint64)) % self.count).astype(np.int32)

    def pack(self, records: np.ndarray, bucket_ids: np.ndarray) -> pa.RecordBatch:
        """Pack ``records`` into shuffle rows according to their ``bucket_ids``."""
        return _pack(records, bucket_ids, self._range_size)

    def deliver(
        self, parcels: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Shuffle the packed rows by bucket and apply ``func`` to each bucket."""
        if self._range_size > 1:
            # Salt by partition id rather than by content, so a retried task routes its records the same way.
            salt = pmod(spark_partition_id(), self._range_size)
            parcels = group_by_bucket(
                parcels.withColumn("relay", col("bucket") + salt), self.count, "relay"
            )
            parcels = parcels.applyInArrow(_repack_by_bucket, PACKED_RECORDS_SCHEMA)
        return group_by_bucket(parcels, self.count, "bucket").applyInArrow(
            lambda table: func(table), schema
        )

    @property
    def _range_size(self) -> int:
        return math.isqrt(self.count) if self.count > self.max_fan_out else 1


def _pack(
    records: np.ndarray, bucket_ids: np.ndarray, range_size: int
) -> pa.RecordBatch:
    range_ids, bucket_offsets = np.divmod(bucket_ids, range_size)
    order = np.argsort(
        range_ids.astype(np.min_scalar_type(range_ids.max(initial=0))), kind="stable"
    )
    starts = np.flatnonzero(mark_run_starts(range_ids[order]))

    def serialize_by_range(values: np.ndarray) -> pa.Array:
        return pa.array(
            [
                part.T.tobytes()
                for part in np.split(values.take(order, axis=0), starts)[1:]
            ],
            pa.binary(),
        )

    return pa.record_batch(
        {
            "bucket": pa.array(range_ids[order[starts]] * range_size, pa.int32()),
            "width": np.full(len(starts), records.itemsize, np.int32),
            "records": serialize_by_range(
                records.view(np.uint8).reshape(-1, records.itemsize)
            ),
            "onward": (
                serialize_by_range(bucket_offsets.astype(np.uint16))
                if range_size > 1
                else pa.nulls(len(starts), pa.binary())
            ),
        }
    )


def _repack_by_bucket(parcels: pa.Table) -> pa.Table:
    """Repack the rows of one bucket range into rows for individual buckets."""
    batches = []
    for width in pc.unique(parcels["width"]).to_pylist():
        offset_bytes = b"".join(
            parcels["onward"].filter(pc.equal(parcels["width"], width)).to_pylist()
        )
        bucket_ids = parcels["bucket"][0].as_py() + np.frombuffer(
            offset_bytes, np.uint16
        ).astype(np.int32)
        batches.append(_pack(unpack(parcels, np.dtype(f"V{width}")), bucket_ids, 1))
    return pa.Table.from_batches(batches)
