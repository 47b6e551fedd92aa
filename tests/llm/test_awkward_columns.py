"""Test that operators preserve pass-through columns of any name and type. The email address is synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm.decontamination import drop_contaminated
from smeltery.llm.extraction import default_extractor, extract_main_text
from smeltery.llm.pii import find_personal_data, redact_personal_data
from smeltery.llm.pseudo_likelihood import score_texts, train_masked_model
from smeltery.llm.sharding import assign_shards
from smeltery.llm.simhash import drop_near_duplicates
from smeltery.llm.toxicity import ToxicityModel, drop_toxic
from smeltery.runtime import create_literal_df

ROWS = [
    (1, "write to ann@example.org"),
    (1, "write to ann@example.org"),
    (2, "a leaked question"),
    (None, None),
]

# Names that need quoting or collide case-insensitively with intermediate columns, plus a non-comparable map type.
EXTRA_COLUMNS = {
    "meta.url": "'u'",
    "a b": "1",
    "NAME": "2",
    "Stays": "3",
    "DIGEST": "4",
    "ID": "5",
    "tags": "map('k', 'v')",
}

OPERATORS = {
    "extraction": (lambda df: extract_main_text(df, default_extractor(), "body"), 4),
    "toxicity": (
        lambda df: drop_toxic(
            df, ToxicityModel.fit([], np.zeros(0), np.zeros(0)), "body"
        ),
        4,
    ),
    "sharding": (lambda df: assign_shards(df, range(3), "key", slots=101), 4),
    "decontamination": (
        lambda df: drop_contaminated(
            df, df.filter("key = 2").selectExpr("key item_id", "body text"), "body"
        ),
        3,
    ),
    "likelihood": (
        lambda df: score_texts(df, train_masked_model(df, "body"), "body"),
        4,
    ),
    "near duplicates": (lambda df: drop_near_duplicates(df, "key", "body"), 3),
    "personal data": (
        lambda df: redact_personal_data(find_personal_data(df, "body"), "body"),
        4,
    ),
}


@pytest.mark.parametrize("operator, n_rows", OPERATORS.values(), ids=OPERATORS)
def test_preserves_extra_columns(spark, operator, n_rows):
    extra_columns = [F.expr(expr).alias(name) for name, expr in EXTRA_COLUMNS.items()]
    docs_df = create_literal_df(spark, ROWS, "key long, body string").select(
        "*", *extra_columns
    )
    input_row = docs_df.first()
    actual = operator(docs_df).collect()
    assert [[row[name] for name in EXTRA_COLUMNS] for row in actual] == [
        [input_row[name] for name in EXTRA_COLUMNS]
    ] * n_rows
