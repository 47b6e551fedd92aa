"""Tests that all pairs within edit distance 2 are found without generating deletion variants for every string."""

from itertools import product

import pytest
from pyspark.sql import functions as F

from smeltery.operators import similarity
from smeltery.runtime import create_literal_df
from tests.support import to_multiset


@pytest.mark.parametrize("crowd", [12, 1000])
def test_pairs_match_brute_force_comparison(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWDED_THIRD", crowd)
    # Synthetic data: every short word over a small alphabet, with some duplicated or placed in another block.
    words = [
        "".join(letters)
        for length in range(8)
        for letters in product("aé" if length > 4 else "aéb", repeat=length)
    ]
    entries = [(1, word) for word in [*words, *words[:5], None]] + [
        (2, "a"),
        (2, "abc"),
        (None, "a"),
    ]
    df = create_literal_df(
        spark,
        [(row_id, *entry) for row_id, entry in enumerate(entries)],
        "id int, block int, text string",
    )
    all_pairs_df = df.toDF("id_a", "block", "a").join(
        df.toDF("id_b", "block", "b"), "block"
    )
    expected_df = all_pairs_df.filter("id_a < id_b AND levenshtein(a, b) <= 2").select(
        "id_a", "id_b"
    )
    assert to_multiset(
        similarity.find_pairs_within_two_edits(df, "id", "block", "text")
    ) == to_multiset(expected_df)


def test_dissimilar_strings_are_materialized_only_once(spark, writes):
    df = spark.range(300).select(
        "id", F.lit(1).alias("block"), F.md5(F.col("id").cast("string")).alias("text")
    )
    assert similarity.find_pairs_within_two_edits(df, "id", "block", "text").isEmpty()
    assert sum(spark.read.parquet(write.path).count() for write in writes) == 300
