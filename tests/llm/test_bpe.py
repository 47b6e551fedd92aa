"""Test that byte-level BPE produces the same token IDs as tiktoken and decodes to the original bytes."""

import unicodedata
from functools import cache
from hashlib import sha256

import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from smeltery.llm.bpe import decode_tokens, encode_texts, compute_bucket_count
from smeltery.llm.bpe_merges import SPLIT_PATTERN, encode_word, load_ranks, pre_tokenize
from smeltery.llm.packing import pack_numbers, pack_words, unpack_numbers, unpack_words
from smeltery.llm.queries import token_digests
from smeltery.runtime import configured, create_literal_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    supplied,
    with_conflicting_columns,
)
from tests.support import to_multiset, get_data_folder, get_physical_plan

ranks = cache(load_ranks)

EDGE_CASE_TEXT = st.text(
    st.sampled_from(" \t\n\r\x0b\x1c\x85\xa0\u1680\u2003’\u3000'slrevaé你1½.😀\x00"),
    max_size=30,
)


@cache
def library():
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks(), special_tokens={}
    )


def encode_text(text):
    words, word_indices, _ = pre_tokenize([text.encode()])
    word_token_ids = [encode_word(word, ranks()) for word in words]
    return [token_id for index in word_indices for token_id in word_token_ids[index]]


@given(st.lists(EDGE_CASE_TEXT, min_size=1, max_size=4))
@settings(deadline=None, max_examples=500)
def test_pre_tokenize_matches_regex_split(texts):
    words, word_indices, counts = pre_tokenize([text.encode() for text in texts])
    expected = [regex.findall(SPLIT_PATTERN, text) for text in texts]
    assert [words[index].decode() for index in word_indices] == sum(expected, [])
    assert counts.tolist() == list(map(len, expected))


@given(EDGE_CASE_TEXT | st.text() | st.text("ab=", max_size=200))
@settings(deadline=None, max_examples=500)
def test_encoding_matches_tiktoken(text):
    assert encode_text(text) == library().encode_ordinary(text)


def test_unicode_character_classes_match_tiktoken():
    characters = [
        chr(code)
        for code in range(0x34000)
        if unicodedata.category(chr(code)) not in ("Cn", "Cs")
    ]
    text = "".join(f"{character}'s" for character in characters)
    assert encode_text(text) == library().encode_ordinary(text)


def test_long_word_encoding_matches_tiktoken():
    word = "abracadabra" * 2000
    assert encode_text(word) == library().encode_ordinary(word)


@given(st.lists(st.integers(0, 2**32 - 1)), st.lists(st.text().map(str.encode)))
def test_pack_unpack_round_trip(numbers, words):
    assert (
        unpack_numbers(pack_numbers(numbers)).tolist() == numbers
        and unpack_words(pack_words(words)) == words
    )


@pytest.mark.parametrize("block_bytes", [10, 1 << 26])
def test_edge_case_rows_round_trip_for_any_block_size(spark, as_if_large, block_bytes):
    tokens_df = encode_texts(
        documents(spark, make_edge_case_documents()), ranks(), block_bytes=block_bytes
    )
    actual = [
        (row.doc_id, tuple(row.token_ids), bytes(row.decoded))
        for row in decode_tokens(tokens_df, ranks()).collect()
    ]
    texts = [(doc_id, text or "") for doc_id, text in make_edge_case_documents()]
    assert to_multiset(actual) == to_multiset(
        (doc_id, tuple(library().encode_ordinary(text)), text.encode())
        for doc_id, text in texts
    )


def test_bucket_count_scales_with_corpus_size_in_multiples_of_task_count():
    sizes = [0, 1 << 30, 1 << 38, 1 << 47, 1 << 200]
    assert [compute_bucket_count(size, 1 << 26, tasks=200) for size in sizes] == [
        200,
        200,
        4200,
        16_400,
        16_400,
    ]


def test_encoding_shuffles_words_and_token_ids_but_not_positions(spark):
    assert (
        get_physical_plan(
            encode_texts(documents(spark, [(1, "some words")]), ranks())
        ).count("Exchange")
        == 2
    )


def test_decodes_across_arrow_batches_without_shuffle(spark):
    cases = [
        ([64] * 10, b"a" * 10),
        (None, b""),
        ([], b""),
        ([64, None], None),
        ([64, 999_999], None),
        ([65], b"b"),
    ]
    tokens_df = with_conflicting_columns(
        create_literal_df(spark, cases, "token_ids array<int>, wanted binary").coalesce(
            1
        )
    )
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "3"}):
        decoded_df = decode_tokens(tokens_df, ranks())
        assert [row.decoded for row in decoded_df.collect()] == [
            expected for _, expected in cases
        ]
    assert "Exchange" not in get_physical_plan(decoded_df)


def test_token_digests_match_tiktoken_on_sample_documents(spark):
    def compute_digests(text):
        token_ids = library().encode_ordinary(text)
        return (
            len(token_ids),
            sha256(" ".join(map(str, token_ids)).encode()).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )

    expected = [
        (doc_id, *compute_digests(text))
        for doc_id, text in supplied("sf0.01", "documents", "doc_id", "text")
    ]
    assert to_multiset(token_digests(spark, get_data_folder("sf0.01"))) == to_multiset(
        expected
    )
