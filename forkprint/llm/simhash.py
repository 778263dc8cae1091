"""Near-duplicate detection using SimHash fingerprints, joined on Golay keys and verified by Hamming distance.

Only distinct fingerprints are compared, so exact duplicates add no comparisons. A skewed key is replaced by finer
keys, and any key that remains skewed is split into blocks that are compared pairwise in separate tasks. Neither
step loses a match. Tasks return spanning trees of their matches rather than every matching pair.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrow_udf,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from forkprint.llm import buffers
from forkprint.llm.frames import (
    hint_hash_join,
    wrap_row,
    null_to_empty,
    compute_num_partitions,
    stage,
    materialize_and_clean_up,
    unwrap_row,
)
from forkprint.llm.golay import MAX_DISTANCE, GolayKeys
from forkprint.operators.arrays import as_lists
from forkprint.operators.components import (
    connected_components,
    local_connected_components,
    relabel,
)

SHINGLE_WORDS = 4
BLOCK_SIZE = 512

_SEED = 42
_FINGERPRINTS_PER_TASK = 1 << 18
_SHINGLES_PER_BATCH = 1 << 15
_PAIRS_PER_BATCH = 1 << 20


def fingerprint(text: Column | str, shingle: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash as a signed 64-bit integer: the bits set in over half of its shingles' XXH64 hashes.

    Only A-Z are lowercased. A text with fewer than ``shingle`` words is one shingle; null and blank texts hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array([_simhash(text.as_py(), shingle) for text in texts], pa.int64())

    return arrow_udf(compute_fingerprints, "bigint")(null_to_empty(text).cast("binary"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Group near duplicates, returning ``doc_id``, ``text_hash``, ``fingerprint`` and ``component_id`` for every row.

    Fingerprints are connected if they differ in at most ``max_distance`` bits, and ``component_id`` is the smallest id
    in the connected component. Null and blank texts share the fingerprint 0. Rows with a null or duplicate id are
    grouped like any other; a group with only null ids has a null ``component_id``. ``is_first`` marks the group's
    canonical document (smallest id, then smallest ``text_hash``), including all duplicates of that row.
    """

    def build_groups() -> DataFrame:
        text_hash = xxhash64("text").alias("text_hash")
        fingerprints = stage(
            docs.select(
                "doc_id", text_hash, fingerprint("text", shingle).alias("fingerprint")
            )
        )
        components = connected_components(
            build_similarity_edges(
                fingerprints.select("fingerprint"), max_distance, block_size
            )
        )
        members = stage(
            relabel(
                fingerprints.withColumn("group", col("fingerprint")),
                "group",
                components,
            )
        )
        sort_key = struct(
            col("doc_id").isNull().alias("nameless"), "doc_id", "text_hash"
        )
        canonical_docs = stage(
            members.groupBy("group").agg(F.min(sort_key).alias("first"))
        )
        return members.join(canonical_docs, "group").select(
            *fingerprints.columns,
            col("first.doc_id").alias("component_id"),
            (col("first") == sort_key).alias("is_first"),
        )

    return materialize_and_clean_up(docs.sparkSession, build_groups)


def drop_near_duplicates(
    docs: DataFrame, shingle: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep one row per near-duplicate group, choosing the smallest ``doc_id``."""
    canonical_docs = find_near_duplicate_groups(docs, shingle, max_distance).filter(
        "is_first"
    )
    key_counts = stage(
        canonical_docs.groupBy(struct("doc_id", "text_hash").alias("key")).agg(
            count("*").alias("n_rows")
        )
    )
    join_key = struct(
        col("row.doc_id").alias("doc_id"), xxhash64("row.text").alias("text_hash")
    )
    matched = (
        wrap_row(docs)
        .withColumn("key", join_key)
        .join(hint_hash_join(key_counts), "key")
    )
    return unwrap_row(
        matched
        if key_counts.filter("n_rows > 1").isEmpty()
        else stage(matched).dropDuplicates(["key"])
    )


def build_similarity_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    block_size: int = BLOCK_SIZE,
) -> DataFrame:
    """Build ``source``-``target`` edges with the same connected components as all matching ``fingerprint`` pairs."""
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(
            f"The keys find every pair only up to a distance of {MAX_DISTANCE}."
        )
    golay = GolayKeys()

    def compute_coarse_keys(values: pa.Array) -> pa.Array:
        return as_lists(golay.coarse(values.to_numpy()))

    def compute_fine_keys(values: pa.Array, keys: pa.Array) -> pa.Array:
        return as_lists(golay.fine(values.to_numpy(), keys.to_numpy()))

    def explode_keys(key_func, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return one row per fingerprint and key, and the block counts of keys that need more than one block."""
        keys = array_distinct(arrow_udf(key_func, "array<bigint>")(*df.columns))
        # Stored fingerprints are so small that a single file split would give one task far too many to explode.
        n_partitions = compute_num_partitions(
            df.sparkSession, df.count(), _FINGERPRINTS_PER_TASK
        )
        keyed = df.repartition(n_partitions, *df.columns).select(
            "fingerprint", explode(keys).alias("key")
        )
        block_counts = keyed.groupBy("key").agg(
            ceil(count("*") / block_size).alias("n_blocks")
        )
        return keyed, stage(block_counts.filter("n_blocks > 1"))

    keyed, skewed_keys = explode_keys(
        compute_coarse_keys, stage(fingerprints.select("fingerprint").distinct())
    )
    tiles = keyed.join(skewed_keys, "key", "left_anti").withColumn("tile", lit(0))
    if not skewed_keys.isEmpty():
        refined = explode_keys(
            compute_fine_keys,
            stage(
                keyed.join(skewed_keys, "key", "left_semi").select("fingerprint", "key")
            ),
        )
        tiles = tiles.unionByName(_tile_skewed_keys(*refined))
    candidates = tiles.groupBy("key", "tile").agg(
        collect_list("fingerprint").alias("rivals")
    )
    candidates = candidates.filter(size("rivals") > 1).select("rivals")
    # A retried task may emit different spanning trees, so materialize the edges before a shuffle can mix two attempts.
    return stage(
        candidates.mapInArrow(
            partial(_verify_candidate_pairs, max_distance),
            "source bigint, target bigint",
        )
    )


def _tile_skewed_keys(keyed: DataFrame, skewed_keys: DataFrame) -> DataFrame:
    """Hash-partition each skewed key's fingerprints into blocks and assign one tile to every pair of blocks."""
    n_blocks = coalesce("n_blocks", lit(1))
    block_id = pmod(xxhash64("fingerprint"), n_blocks)
    paired_blocks = F.filter(
        sequence(lit(0), n_blocks - 1),
        lambda other: (other != block_id) | (n_blocks == 1),
    )
    tiles = transform(
        paired_blocks,
        lambda other: least(block_id, other) * n_blocks + greatest(block_id, other),
    )
    return keyed.join(skewed_keys, "key", "left").select(
        "key", "fingerprint", explode(tiles).alias("tile")
    )


def _simhash(text: bytes, shingle: int) -> int:
    words = text.lower().split()
    windows = zip(
        *(islice(words, offset, None) for offset in range(min(shingle, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, windows), repeat(_SEED))
    bit_counts, n_shingles = np.zeros(64, np.int64), 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), ">u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles).tobytes(), signed=True
    )


def _verify_candidate_pairs(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = pc.list_value_length(batch["rivals"]).to_numpy().astype(np.int64)
        for part in buffers.slice_by_weight(sizes * sizes // 2, _PAIRS_PER_BATCH):
            values = batch["rivals"][part].flatten().to_numpy()
            pair_counts = np.repeat(
                sizes[part] - 1, sizes[part]
            ) - buffers.concat_ranges(0, sizes[part])
            left = np.repeat(values, pair_counts)
            right = values[
                buffers.concat_ranges(np.arange(len(values)) + 1, pair_counts)
            ]
            is_match = np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            nodes, endpoints = np.unique(
                np.concatenate([left[is_match], right[is_match]]), return_inverse=True
            )
            roots = nodes[
                local_connected_components(len(nodes), *endpoints.reshape(2, -1))
            ]
            yield pa.record_batch({"source": roots, "target": nodes}).filter(
                roots != nodes
            )
