"""Tests that the shard lookup table is balanced and stable, and that sharding preserves every row."""

from collections import Counter
from pathlib import Path

import pytest
from xxhash import xxh64_intdigest

from smeltery.llm.queries import sharded_documents
from smeltery.llm.sharding import (
    DEFAULT_SLOTS,
    assign_shards,
    build_lookup_table,
    write_shards,
)
from tests.llm.support import documents, make_edge_case_documents, supplied
from tests.support import to_multiset, get_data_folder, get_physical_plan


@pytest.mark.parametrize(
    "shards, slots", [(1, 2), (7, 7), (10, 101), (64, DEFAULT_SLOTS)]
)
def test_slot_counts_per_shard_differ_by_at_most_one(shards, slots):
    slot_counts = Counter(build_lookup_table(range(shards), slots))
    assert (
        set(slot_counts) == set(range(shards))
        and max(slot_counts.values()) - min(slot_counts.values()) <= 1
    )


def test_removing_a_shard_reassigns_few_slots_of_other_shards():
    before = build_lookup_table(range(50))
    after = build_lookup_table([shard for shard in reversed(range(50)) if shard != 17])
    assert (
        sum(old != new and old != 17 for old, new in zip(before, after, strict=True))
        < 0.01 * DEFAULT_SLOTS
    )


@pytest.mark.parametrize("shards, slots", [(3, 100), (0, 101), (8, 7), (3, 2**31 - 1)])
def test_rejects_invalid_shard_or_slot_counts(shards, slots):
    with pytest.raises(ValueError):
        build_lookup_table(range(shards), slots)


def test_shard_assignment_uses_broadcast_join(spark, as_if_large):
    plan = get_physical_plan(
        assign_shards(spark.range(100), range(4), key="id", slots=101)
    )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_supplied_documents_are_sharded_by_hash_slot(spark, tmp_path):
    def get_shard_and_slot(doc_id):
        slot = (
            (xxh64_intdigest(str(doc_id).encode(), 42) + 2**63) % 2**64 - 2**63
        ) % DEFAULT_SLOTS
        return lookup_table[slot], slot

    lookup_table = build_lookup_table(range(5))
    docs = supplied("sf0.001", "documents", "doc_id", "text")
    sharded_df = sharded_documents(
        spark, get_data_folder("sf0.001"), str(tmp_path / "shards"), shards=5
    )
    expected = [
        (doc_id, *get_shard_and_slot(doc_id), len(text.encode()))
        for doc_id, text in docs
    ]
    assert to_multiset(sharded_df.drop("text_sha256")) == to_multiset(expected)
    assert len(list(Path(tmp_path, "shards").glob("shard=*"))) == 5


def test_write_preserves_edge_case_rows_and_colocates_equal_keys(spark, tmp_path):
    stored_df = write_shards(
        documents(spark, make_edge_case_documents()),
        str(tmp_path / "shards"),
        range(3),
        slots=101,
    )
    assert to_multiset(stored_df.select("doc_id", "text")) == to_multiset(
        make_edge_case_documents()
    )
    assert len(to_multiset(stored_df.select("doc_id", "shard"))) == len(
        dict(make_edge_case_documents())
    )
