"""Tests that the trie self-join finds the same groups as a brute-force comparison of SimHash fingerprints."""

import random
import re

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from smeltery.llm.hamming_trie import find_close_leaf_pairs, link_close_fingerprints
from smeltery.llm.queries import near_duplicates
from smeltery.llm.simhash import drop_near_duplicates, near_duplicate_groups
from smeltery.runtime import create_literal_df, materialize
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    supplied,
)
from tests.support import to_multiset, get_data_folder, get_physical_plan


def compute_reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & 1).sum() > len(hashes)
    )


def find_close_pairs(fingerprints, max_distance):
    return {
        (a, b)
        for a in fingerprints
        for b in fingerprints
        if a < b and (a ^ b).bit_count() <= max_distance
    }


def find_connected_components(nodes, edges):
    components = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return components


def compute_reference_groups(rows):
    doc_fingerprints = [
        (doc_id, compute_reference_fingerprint(text)) for doc_id, text in rows
    ]
    fingerprints = {fp for _, fp in doc_fingerprints}
    components = find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )
    docs_with_id = [
        (doc_id, fp) for doc_id, fp in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            fp,
            min(
                (
                    other_id
                    for other_id, other_fp in docs_with_id
                    if other_fp in components[fp]
                ),
                default=None,
            ),
        )
        for doc_id, fp in doc_fingerprints
    ]


def generate_fingerprint_chains():
    """Generate chains of fingerprints across the 64-bit range by flipping a few bits at each step."""
    rng = random.Random(0)
    fingerprints = [0, 2**64 - 1, 2**63, 2**63 - 1]
    fingerprints += [rng.getrandbits(64) for _ in range(20)]
    for _ in range(400):
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    return sorted(set(fingerprints))


@pytest.mark.parametrize("budget", [0, 1, 2, 5])
def test_traversal_yields_each_close_pair_once(budget):
    fingerprints = generate_fingerprint_chains()
    all_indices = range(len(fingerprints))
    index_pairs = np.hstack(
        list(
            find_close_leaf_pairs(
                np.array(fingerprints, np.uint64), all_indices, all_indices, 0, budget
            )
        )
    )
    assert sorted(
        (fingerprints[a], fingerprints[b]) for a, b in index_pairs.T
    ) == sorted(find_close_pairs(fingerprints, budget))


@pytest.mark.parametrize("subtree_size", [45, 1000])
def test_trie_partitioning_preserves_connected_components(spark, subtree_size):
    fingerprints = generate_fingerprint_chains()
    signed_df = create_literal_df(
        spark,
        np.array([fingerprints], np.uint64).view(np.int64).T.tolist(),
        "fingerprint long",
    )
    edges = [
        (a % 2**64, b % 2**64)
        for a, b in link_close_fingerprints(signed_df, 2, subtree_size).collect()
    ]
    assert find_connected_components(fingerprints, edges) == find_connected_components(
        fingerprints, find_close_pairs(fingerprints, 2)
    )


def test_supplied_document_groups_match_brute_force(spark):
    expected = compute_reference_groups(
        supplied("sf0.01", "documents", "doc_id", "text")
    )
    assert to_multiset(
        near_duplicates(spark, get_data_folder("sf0.01"))
    ) == to_multiset((doc_id, f"{fp:016x}", min_id) for doc_id, fp, min_id in expected)


def test_edge_case_rows_and_many_near_duplicates_match_brute_force(spark, as_if_large):
    rows = make_edge_case_documents() + [
        (doc_id, f"{generate_text(3, 800)} {generate_text(doc_id // 2, 12)}")
        for doc_id in range(120)
    ]
    actual = near_duplicate_groups(documents(spark, rows)).collect()
    assert to_multiset(
        (doc_id, fp % 2**64, min_id) for doc_id, fp, min_id in actual
    ) == to_multiset(compute_reference_groups(rows))


def test_deduplication_keeps_one_row_per_group(spark, any_size):
    unique_rows = [
        (1, "Same  words\nhere"),
        (3, generate_text(3, 50)),
        (4, None),
        (None, "without an id"),
        (None, "nor has this one"),
    ]
    duplicates = [
        unique_rows[1],
        unique_rows[3],
        (2, "same words here"),
        (3, "same words here"),
        (None, "same words here"),
        (5, ""),
    ]
    assert to_multiset(
        drop_near_duplicates(documents(spark, unique_rows + duplicates))
    ) == to_multiset(documents(spark, unique_rows))


def test_dropping_few_duplicates_does_not_shuffle_text(spark):
    docs_df = materialize(
        documents(
            spark, [(doc_id, generate_text(doc_id % 18, 30)) for doc_id in range(20)]
        )
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert "hashpartitioning" not in get_physical_plan(deduplicated_df)
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == list(range(18))
