"""Test that the prefix-filtered join matches a brute-force comparison of every n-gram at every position."""

import pytest

from smeltery.llm.decontamination import benchmark_overlap, drop_contaminated
from smeltery.llm.queries import benchmark_contamination
from smeltery.llm.statements import BENCHMARK_CONTAMINATION_SQL
from smeltery.runtime import create_literal_df
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    run_duckdb_query,
    with_conflicting_columns,
    write_tables,
)
from tests.support import to_multiset, get_data_folder

QUESTION = "which of these thirteen made up words would a careful reader choose first"


def items(spark, *rows):
    return with_conflicting_columns(
        create_literal_df(spark, rows, "item_id long, text string")
    )


def test_matches_reference_sql_on_sample_data(spark):
    folder = get_data_folder("sf0.01")
    actual = benchmark_contamination(spark, folder).collect()
    assert to_multiset(actual) == to_multiset(
        run_duckdb_query(BENCHMARK_CONTAMINATION_SQL, folder)
    )
    assert any(row.contaminated for row in actual)


def test_matches_reference_sql_with_tiny_vocabulary_and_short_or_overlapping_items(
    spark, as_if_large, tmp_path
):
    lengths = [1, 2, 3, 4, 7, 12, 13, 14, 30, 30, 30, 30]
    benchmark = [
        (item_id, generate_text(item_id, length, 2 if length > 3 else 40))
        for item_id, length in enumerate(lengths)
    ]
    benchmark += [
        benchmark[8],
        (20, benchmark[9][1].upper()),
        (None, "É, é"),
        (21, None),
        (22, "?!"),
        (4, "ß你好"),
    ]
    texts = [
        generate_text(100 + seed, seed * 7, 2 if seed % 4 else 40) for seed in range(60)
    ]
    texts += [
        benchmark[9][1].replace(" ", "_\n"),
        "é É é",
        "É É",
        "ß你好.",
        None,
        "...",
        generate_text(9, 30_000, 2),
    ]
    folder = write_tables(
        tmp_path, documents=list(enumerate(texts)), benchmark=benchmark
    )
    assert to_multiset(benchmark_contamination(spark, folder)) == to_multiset(
        run_duckdb_query(BENCHMARK_CONTAMINATION_SQL, folder)
    )


def test_drops_documents_at_five_percent_overlap_and_keeps_edge_case_rows(spark):
    contaminated_rows = [
        (1, f"{generate_text(1, 247)} {QUESTION}"),
        (None, QUESTION),
        (907, QUESTION.upper()),
    ]
    clean_rows = [
        (2, f"{generate_text(1, 248)} {QUESTION}"),
        (3, QUESTION.replace("made", "thought")),
        *make_edge_case_documents(),
    ]
    result_df = drop_contaminated(
        documents(spark, contaminated_rows + clean_rows), items(spark, (1, QUESTION))
    )
    assert to_multiset(result_df) == to_multiset(documents(spark, clean_rows))


@pytest.mark.parametrize(
    "benchmark, hit",
    [([], 0), ([(7, "said twice"), (7, "Said, twice!"), (5, "twice")], 2)],
)
def test_overlap_returns_one_row_per_input_row(spark, benchmark, hit):
    actual = benchmark_overlap(
        documents(spark, make_edge_case_documents()), items(spark, *benchmark)
    ).collect()
    assert to_multiset((row.doc_id,) for row in actual) == to_multiset(
        (doc_id,) for doc_id, _ in make_edge_case_documents()
    )
    assert [tuple(row) for row in actual if row.n_hit] == [
        (906, 2, 2, [5, 7], True)
    ] * hit
    assert max(row.n_words for row in actual) == 200_000
