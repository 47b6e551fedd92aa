"""Test the output of each corpus pipeline stage and the handling of empty tables. All text is synthetic."""

from hashlib import sha256

import pytest

import corpus_pipeline
from smeltery.llm import queries
from smeltery.runtime import materialize
from tests.llm.support import (
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
    write_tables,
)
from tests.llm.test_decontamination import QUESTION
from tests.llm.test_toxicity import INSULTS, LABELS, TEXTS, generate_text_with_words


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    injected_docs = {
        500: generate_text_with_words(500, INSULTS),
        501: generate_text(501, 3000),
        502: generate_text(501, 3000).upper() + " too",
        503: f"{QUESTION} {generate_text(503, 30)}",
        504: "write to ann@example.org",
    }
    rows = [*TEXTS, *injected_docs.items(), *make_edge_case_documents()]
    folder = write_tables(
        tmp_path, documents=rows, labels=LABELS, benchmark=[(1, QUESTION)]
    )
    docs_df, removed_ids = (
        with_conflicting_columns(queries.read_table(spark, folder, "documents")),
        [],
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        output_df = materialize(stage(spark, docs_df, folder))
        assert output_df.dtypes == docs_df.dtypes
        removed_ids.append(
            {
                row.doc_id
                for row in docs_df.select("doc_id")
                .exceptAll(output_df.select("doc_id"))
                .collect()
            }
        )
        docs_df = output_df
    assert removed_ids == [{*range(60), 500}, {502, 902, 903, 906, None}, {503}, set()]
    assert docs_df.filter("doc_id = 504").select("text", "n_chars").first() == (
        "write to [EMAIL]",
        16,
    )

    token_rows = corpus_pipeline.STAGES[-1][1](spark, docs_df, folder).collect()
    assert len(token_rows) == docs_df.count() and all(
        row.n_tokens == len(row.token_ids) for row in token_rows
    )
    assert (
        next(row for row in token_rows if row.doc_id == 504).decoded_sha256
        == sha256(b"write to [EMAIL]").hexdigest()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.page_texts,
        queries.toxicity_scores,
        queries.token_digests,
        queries.sharded_documents,
        queries.benchmark_contamination,
        queries.likelihood_scores,
        queries.near_duplicates,
        queries.personal_data,
        queries.nearest_neighbours,
        queries.page_archive,
        corpus_pipeline.run,
    ],
)
def test_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_tables(tmp_path)).collect() == []
