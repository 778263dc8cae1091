"""DataFrame helpers shared by the corpus operators."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    coalesce,
    col,
    count,
    count_if,
    lit,
    octet_length,
    split,
    struct,
    xxhash64,
)

from forkprint.runtime import materialize, create_scratch_dir, scratch_scope

WHITE_SPACE = r"\x20\x09-\x0D"

_BUCKETS_PER_TASK = 64
_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text into words on ASCII whitespace. Null yields an empty array."""
    return array_remove(split(null_to_empty(text), f"[{WHITE_SPACE}]+"), "")


def wrap_row(rows: DataFrame) -> DataFrame:
    """Nest all input columns in a ``row`` struct to avoid name collisions with an operator's intermediate columns."""
    return rows.select(struct("*").alias("row"))


def unwrap_row(rows: DataFrame, **results: Column) -> DataFrame:
    """Flatten the ``row`` struct and append ``results``, replacing any column of the same name."""
    columns = {
        name.lower(): col("row")[name].alias(name)
        for name in rows.schema["row"].dataType.names
    }
    return rows.select(
        *(
            columns | {name: result.alias(name) for name, result in results.items()}
        ).values()
    )


def get_struct_fields(struct_col: str, *names: str) -> dict[str, Column]:
    """Return the given fields of a struct column, keyed by name."""
    return {name: col(struct_col)[name] for name in names}


def nondeterministic_arrow_udf(
    func: Callable, return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that the optimizer won't copy into filters, where each copy would need its own worker."""
    return arrow_udf(func, return_type).asNondeterministic()


def hint_hash_join(rows: DataFrame) -> DataFrame:
    """Mark ``rows`` as the build side of a shuffle hash join, to avoid sorting the larger text or token side."""
    return rows.hint("shuffle_hash")


def compute_num_partitions(
    spark: SparkSession, total_size: float, partition_size: int
) -> int:
    """Return the number of partitions needed for ``total_size``, at least ``spark.sql.shuffle.partitions``."""
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        math.ceil(total_size / partition_size),
    )


def group_by_bucket(
    rows: DataFrame, n_buckets: int, bucket_col: str, *keys: str
) -> GroupedData:
    """Group by the int column ``bucket_col`` and any additional ``keys``, assigning buckets to tasks round-robin.

    Hash partitioning would cause skew, giving some tasks several times as many buckets as others.
    """
    n_tasks = compute_num_partitions(rows.sparkSession, n_buckets, _BUCKETS_PER_TASK)
    return rows.repartitionById(n_tasks, bucket_col).groupBy(bucket_col, *keys)


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and have Spark delete the upstream shuffle files immediately."""
    with _enable_shuffle_cleanup(rows.sparkSession):
        return materialize(rows)


def materialize_and_clean_up(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and delete the intermediate tables it staged."""
    output_dir = create_scratch_dir(spark, "outcome")
    with scratch_scope(), _enable_shuffle_cleanup(spark):
        rows = build_df()
        rows.write.mode("append").parquet(output_dir)
    return spark.read.schema(rows.schema).parquet(output_dir)


def get_texts_with_unique_ids(docs: DataFrame) -> tuple[DataFrame, int]:
    """Return one ``(doc_id, text)`` row per id that maps to exactly one text, and the total text size in bytes.

    Identical rows are deduplicated. Rows with a null id, or whose id has conflicting texts, are dropped.
    """
    texts = docs.select(
        col("doc_id").cast("long"), null_to_empty("text").alias("text")
    ).dropna(subset="doc_id")
    text_hash = xxhash64("text")
    id_stats = stage(
        texts.groupBy("doc_id").agg(
            (count("*") > 1).alias("repeated"),
            (F.min(text_hash) == F.max(text_hash)).alias("agreed"),
            F.max(octet_length("text")).alias("n_bytes"),
        )
    )
    n_duplicate_ids, n_bytes = id_stats.agg(
        count_if("repeated"), F.sum("n_bytes")
    ).first()
    if n_duplicate_ids:
        deduplicated = texts.join(
            id_stats.filter("repeated AND agreed"), "doc_id", "left_semi"
        ).distinct()
        texts = stage(
            texts.join(id_stats.filter("repeated"), "doc_id", "left_anti").union(
                deduplicated
            )
        )
    return texts, n_bytes or 0
