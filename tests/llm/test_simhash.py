"""Test Golay keys, SimHash fingerprints and near-duplicate groups against brute force."""

import random
from itertools import combinations

import numpy as np
import pytest

from forkprint.llm import queries
from forkprint.llm.golay import GolayKeys
from forkprint.llm.simhash import (
    drop_near_duplicates,
    build_similarity_edges,
    find_near_duplicate_groups,
)
from tests.llm import brute_force
from tests.llm.corpora import DOCS_SCHEMA, EDGE_CASE_ROWS, generate_text
from tests.support import collect_sorted_rows, table


@pytest.mark.parametrize("seed", range(2))
def test_fingerprints_within_hamming_distance_four_share_coarse_and_fine_keys(seed):
    patterns = [
        sum(1 << bit for bit in bits)
        for n in range(5)
        for bits in combinations(range(64), n)
    ]
    error_masks = np.array(patterns, np.uint64).view(np.int64)
    golay = GolayKeys()
    for masks in np.array_split(error_masks, 40):
        left = np.random.default_rng([seed, masks[0] % 1000]).integers(
            -(2**63), 2**63, len(masks)
        )
        coarse_keys = golay.coarse(left)
        rows, cols = np.nonzero(
            (coarse_keys[:, :, None] == golay.coarse(left ^ masks)[:, None]).any(axis=2)
        )
        left_fine, right_fine = (
            golay.fine(values[rows], coarse_keys[rows, cols])
            for values in (left, left ^ masks)
        )
        assert len(
            np.unique(
                rows[(left_fine[:, :, None] == right_fine[:, None]).any(axis=(1, 2))]
            )
        ) == len(masks)


def test_unrelated_fingerprints_have_low_key_collision_rate():
    def compute_collision_rate(keys: np.ndarray) -> float:
        _, counts = np.unique(
            np.concatenate([np.unique(row) for row in keys]), return_counts=True
        )
        return (counts * (counts - 1)).sum() / len(keys) ** 2

    golay = GolayKeys()
    values = np.random.default_rng(0).integers(-(2**63), 2**63, 10_000)
    coarse_keys = golay.coarse(values)
    assert compute_collision_rate(coarse_keys) < 1e-4
    assert (
        compute_collision_rate(
            golay.fine(
                values.repeat(coarse_keys.shape[1]), coarse_keys.ravel()
            ).reshape(len(values), -1)
        )
        < 2e-6
    )


@pytest.mark.parametrize(("distance", "block_size"), [(4, 512), (4, 3), (2, 8)])
def test_similarity_graph_components_match_brute_force(spark, distance, block_size):
    rng = random.Random(distance)
    values = [rng.getrandbits(64) for _ in range(8)]
    for _ in range(400):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    signed = {value - (value >> 63 << 64) for value in values}
    edges = build_similarity_edges(
        table(spark, "fingerprint bigint", zip(signed)), distance, block_size
    ).collect()
    assert brute_force.components(signed, edges) == brute_force.cluster_near_duplicates(
        {v: v for v in signed}, distance
    )


def test_rejects_unsupported_hamming_distance(spark):
    with pytest.raises(ValueError, match="distance"):
        build_similarity_edges(table(spark, "fingerprint bigint", []), 5)


def test_fingerprints_and_groups_match_brute_force_on_edge_case_corpus(odd_docs):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in EDGE_CASE_ROWS
    }
    rows = find_near_duplicate_groups(odd_docs).collect()
    assert {row.doc_id: row.fingerprint % 2**64 for row in rows} == fingerprints
    assert {
        row.doc_id: row.component_id for row in rows
    } == brute_force.cluster_near_duplicates(fingerprints)


def test_deduplicates_to_one_row_per_group(spark):
    first, second, third = (generate_text(seed, 3000) for seed in "abc")
    rows = [
        (4, first),
        (2, f"{first} more"),
        (2, f"{first} more"),
        (None, first),
        (2, second),
        (None, third),
    ]
    rows += [(7, None), (8, "")]
    docs = table(
        spark,
        f"{DOCS_SCHEMA}, fingerprint string, key int",
        [(*row, "mine", 1) for row in rows],
    )
    expected = {(2, f"{first} more"), (2, second), (None, third), (7, None)}
    deduplicated = drop_near_duplicates(docs).collect()
    assert len(deduplicated) == 4 and set(map(tuple, deduplicated)) == {
        (*row, "mine", 1) for row in expected
    }


def test_handles_empty_input(no_docs):
    assert drop_near_duplicates(no_docs).collect() == []


def test_query_matches_brute_force_on_sample_corpus(spark, small_dir, sample_texts):
    fingerprints = {
        doc_id: brute_force.simhash(text) for doc_id, text in sample_texts.items()
    }
    groups = brute_force.cluster_near_duplicates(fingerprints)
    expected = [
        (doc_id, f"{value:016x}", groups[doc_id])
        for doc_id, value in fingerprints.items()
    ]
    assert collect_sorted_rows(queries.simhash_groups(spark, small_dir)) == sorted(
        expected
    )
