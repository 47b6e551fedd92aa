"""Queries that run each corpus operator with production settings on a folder of Parquet tables.

The tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``benchmark`` (item_id, text), ``pages``
(page_id, url, html) and ``embeddings`` (vec_id, embedding). Large outputs such as token ids are reported as digests,
so that two runs can be compared cheaply.
"""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from smeltery.llm.bpe import encode_texts
from smeltery.llm.bpe_merges import Ranks, load_ranks
from smeltery.llm.decontamination import benchmark_overlap
from smeltery.llm.extraction import default_extractor, extract_main_text
from smeltery.llm.neighbours import (
    build_index,
    calibrate_ratio,
    search,
    materialize_valid_vectors,
)
from smeltery.llm.pii import BASE_PII_TYPES, find_personal_data
from smeltery.llm.pseudo_likelihood import train_and_score
from smeltery.llm.sharding import write_shards
from smeltery.llm.simhash import near_duplicate_groups
from smeltery.llm.tasks import repartition_if_small, get_column_type, to_utf8
from smeltery.llm.toxicity import (
    TOXICITY_THRESHOLD,
    ToxicityModel,
    score_toxicity,
    train_toxicity,
)
from smeltery.llm.warc import archived_pages, write_warc
from smeltery.llm.warc_reader import read_warc
from smeltery.runtime import new_scratch_path

DEFAULT_SHARDS = 64
# One in this many documents is held out of toxicity classifier training for evaluation.
HOLDOUT_MODULUS = 5
# Vectors whose id is a multiple of this are used as queries in the nearest neighbour search.
QUERY_ID_STEP = 20


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``<table>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def _read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return repartition_if_small(read_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main text of every page."""
    extracted = extract_main_text(
        repartition_if_small(read_table(spark, folder, "pages")), default_extractor()
    )
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def _is_held_out() -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % HOLDOUT_MODULUS == 0


def fit_toxicity_model(docs: DataFrame, folder: str) -> ToxicityModel:
    """Train the toxicity classifier on ``docs`` using the labels in ``folder``, excluding the holdout set."""
    return train_toxicity(
        docs, read_table(docs.sparkSession, folder, "labels").filter(~_is_held_out())
    )


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity and flag those in the holdout set."""
    model = fit_toxicity_model(read_table(spark, folder, "documents"), folder)
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(_read_documents(spark, folder), model)
    return scored.select("doc_id", _is_held_out().alias("held_out"), "score", predicted)


def encode_and_decode(docs: DataFrame, ranks: Ranks) -> DataFrame:
    """Round-trip documents through BPE. Return token ids, token counts, and digests of the ids and decoded bytes."""
    joined_ids = F.array_join(F.col("token_ids").cast("array<string>"), " ")
    summary_columns = {
        "n_tokens": F.size("token_ids").cast("long"),
        "ids_sha256": F.sha2(joined_ids, 256),
    }
    decoded = encode_texts(docs, ranks, decode=True).withColumns(summary_columns)
    return decoded.withColumn("decoded_sha256", F.sha2("decoded", 256)).drop("decoded")


def token_digests(
    spark: SparkSession, folder: str, rank_file: str | None = None
) -> DataFrame:
    """Return each document's BPE token count and digests of its token ids and decoded bytes."""
    return encode_and_decode(
        _read_documents(spark, folder), load_ranks(rank_file)
    ).drop("token_ids")


def sharded_documents(
    spark: SparkSession,
    folder: str,
    target: str | None = None,
    shards: int = DEFAULT_SHARDS,
) -> DataFrame:
    """Write the documents to shards and return each one's shard and slot with its stored text's size and digest."""
    docs = read_table(spark, folder, "documents")
    sharded = write_shards(
        docs, target or new_scratch_path(spark, "shards"), range(shards)
    )
    n_bytes = F.length(to_utf8("text")).cast("long")
    digest = F.sha2(to_utf8("text"), 256)
    return sharded.select(
        "doc_id", "shard", "slot", n_bytes.alias("n_bytes"), digest.alias("text_sha256")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Report each document's overlap with benchmark items and whether it counts as contaminated."""
    overlap = benchmark_overlap(
        _read_documents(spark, folder), read_table(spark, folder, "benchmark")
    )
    joined_ids = F.array_join(
        F.sort_array(F.col("item_ids").cast("array<string>")), ","
    )
    n_items = F.size("item_ids").cast("long").alias("n_items")
    digest = F.sha2(joined_ids, 256).alias("items_sha256")
    return overlap.select("doc_id", "n_words", "n_hit", n_items, digest, "contaminated")


def likelihood_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Train a masked language model on all documents, and score each by its pseudo-likelihood."""
    scored = train_and_score(read_table(spark, folder, "documents"))
    return scored.select("doc_id", "n_tokens", "log_likelihood", "pseudo_perplexity")


def near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(_read_documents(spark, folder))
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's emails, IP addresses, cards and phone numbers, and list all spans of personal data."""

    def filter_spans(*pii_types: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*pii_types))

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return find_personal_data(_read_documents(spark, folder)).select(
        "doc_id",
        *(
            F.size(filter_spans(pii_type)).cast("long").alias(f"n_{pii_type}")
            for pii_type in BASE_PII_TYPES
        ),
        F.sha2(format_spans(filter_spans(*BASE_PII_TYPES)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
    )


def nearest_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is a multiple of 20."""
    vectors = materialize_valid_vectors(read_table(spark, folder, "embeddings"))
    index = build_index(vectors)
    queries = vectors.filter(F.col("id") % QUERY_ID_STEP == 0)
    return search(index, queries, calibrate_ratio(index, queries))


def page_archive(
    spark: SparkSession, folder: str, target: str | None = None
) -> DataFrame:
    """Write all pages to WARC archives, then read back and return the records."""
    pages = read_table(spark, folder, "pages")
    path = target or new_scratch_path(spark, "archives")
    write_warc(pages, path, datetime.now(UTC))
    return archived_pages(read_warc(spark, path), get_column_type(pages, "page_id"))
