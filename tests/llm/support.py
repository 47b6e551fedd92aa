"""Helpers for building small test corpora. All text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from smeltery.runtime import create_literal_df
from tests.support import get_data_folder

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
    "pages": "page_id long, url string, html string",
    "embeddings": "vec_id long, embedding array<float>",
}

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "id row token bytes block bucket slot shard digest words shingle fingerprint root count score spans toxic label "
    "vector list lists copy page payload original content_key n_tokens decoded component_id contaminated rank"
).split()


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add a string column for each name that could collide with an operator's own columns."""
    return df.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Create a multi-partition DataFrame from (doc_id, text) tuples, with conflicting extra columns."""
    return with_conflicting_columns(
        create_literal_df(spark, rows, "doc_id long, text string").repartition(3)
    )


def generate_text(seed: int, n_words: int, vocabulary: int = 500) -> str:
    """Return a string of words sampled at random from a small vocabulary."""
    return " ".join(
        f"w{word_id}x"
        for word_id in random.Random(seed).choices(range(vocabulary), k=n_words)
    )


def make_edge_case_documents() -> list[tuple]:
    """Return rows with null, empty, blank, very long and special-character text, and with null and duplicate IDs."""
    return [
        (901, None),
        (902, ""),
        (903, " \t\n\x0b\x0c\r "),
        (904, generate_text(1, 200_000)),
        (905, "É É é ß 你好 😀 \u00a0 a\u0301 \x00 <|endoftext|>"),
        (906, "said twice"),
        (906, "said twice"),
        (907, "one id"),
        (907, "but two texts"),
        (None, "without an id"),
        (None, None),
    ]


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Missing trailing columns are null, and omitted tables are empty."""
    for name, ddl in SCHEMAS.items():
        schema = to_arrow_schema(StructType.fromDDL(ddl))
        records = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def supplied(scale: str, table: str, *columns: str) -> list[tuple]:
    """Read the given columns of a sample table as a list of tuples."""
    rows = pq.read_table(
        f"{get_data_folder(scale)}/{table}.parquet", columns=list(columns)
    ).to_pylist()
    return [tuple(row.values()) for row in rows]


def run_duckdb_query(sql: str, folder: str) -> list[tuple]:
    """Run a DuckDB query against a folder of corpus tables."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).fetchall()
