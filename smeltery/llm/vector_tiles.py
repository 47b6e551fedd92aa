"""Exact inner-product search over the inverted lists that each query probes, in tiles of bounded size."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from smeltery.llm.tasks import Batches, map_batches, lengths_to_offsets, ship_library
from smeltery.runtime import materialize

# Approximate number of rows on each side of a tile (queries and indexed vectors).
DEFAULT_TILE_ROWS = 2048

_HITS_SCHEMA = "query_id long, hits array<struct<loss: double, id: long>>"


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty array of equal-length vectors to a float64 matrix with one row per vector."""
    list_array = (
        vectors.combine_chunks() if isinstance(vectors, pa.ChunkedArray) else vectors
    )
    return (
        list_array.flatten().to_numpy().astype(np.float64).reshape(len(list_array), -1)
    )


def _top_k_in_tile(queries: pa.Table, entries: pa.Table, k: int) -> pa.Table:
    """Return each query's top ``k`` entries as (loss, id), excluding self-matches. The loss is the negated score."""
    query_ids = queries["id"].to_numpy()
    entry_ids = entries["id"].to_numpy()
    left = as_matrix(queries["vector"])
    right = as_matrix(entries["vector"])
    not_self = query_ids[:, None] != entry_ids
    scores = np.where(not_self, left @ right.T, -np.inf)
    # Matrix multiplication has no fixed summation order, so it only selects candidates, within a rounding tolerance.
    # Candidates are rescored in component order, so a pair has the same score in every tile and equal vectors tie.
    tolerance = 1e-9 * np.abs(left).sum(axis=1) * np.abs(right).max()
    kth = max(len(right) - k, 0)
    rows, cols = np.nonzero(
        not_self & (scores >= (np.partition(scores, kth)[:, kth] - tolerance)[:, None])
    )
    loss = np.zeros(len(rows))
    for left_column, right_column in zip(left.T.copy(), right.T.copy(), strict=True):
        loss -= left_column[rows] * right_column[cols]
    top_k = np.lexsort((entry_ids[cols], loss, rows))[
        np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    ]
    hits = pa.StructArray.from_arrays(
        [loss[top_k], entry_ids[cols[top_k]]], ["loss", "id"]
    )
    offsets = lengths_to_offsets(np.bincount(rows[top_k], minlength=len(left)))
    return pa.table(
        {"query_id": query_ids, "hits": pa.ListArray.from_arrays(offsets, hits)}
    )


def _group_hits_by_query(
    query_ids: np.ndarray, loss: np.ndarray, entry_ids: np.ndarray
) -> tuple:
    unique_query_ids, counts = np.unique(query_ids, return_counts=True)
    hits = pa.StructArray.from_arrays([loss, entry_ids], ["loss", "id"])
    return unique_query_ids, pa.ListArray.from_arrays(lengths_to_offsets(counts), hits)


def _merge_hits(k: int, batches: Batches) -> Iterator[tuple]:
    """Merge rows sorted by query into each query's top ``k`` distinct hits. At most ``k`` carry over between batches."""
    pending = np.zeros(0, np.int64), np.zeros(0), np.zeros(0, np.int64)
    for batch in batches:
        incoming = (
            np.repeat(batch["query_id"], batch["hits"].value_lengths()),
            *batch["hits"].flatten().flatten(),
        )
        query_ids, loss, entry_ids = columns = [
            np.concatenate(parts) for parts in zip(pending, incoming, strict=True)
        ]
        order = np.lexsort((entry_ids, loss, query_ids))
        duplicates = 1 + np.flatnonzero(
            (np.diff(query_ids[order]) == 0) & (np.diff(entry_ids[order]) == 0)
        )
        order = np.delete(order, duplicates)
        top_k = order[
            np.arange(len(order)) - np.searchsorted(query_ids[order], query_ids[order])
            < k
        ]
        is_last_query = np.isin(query_ids[top_k], query_ids[-1:])
        yield _group_hits_by_query(
            *(column[top_k[~is_last_query]] for column in columns)
        )
        pending = [column[top_k[is_last_query]] for column in columns]
    yield _group_hits_by_query(*pending)


def search_lists(
    probes: DataFrame, postings: DataFrame, k: int, tile_rows: int
) -> DataFrame:
    """Return each query's top ``k`` entries from its probed lists as query_id, rank, vec_id and score.

    Both inputs have the columns ``list``, ``id`` and ``vector``, and an entry may be in several lists. Long lists are
    split into pages and their queries into blocks. Each block-page pair is one tile, which bounds task size under skew.
    """

    def count_buckets(df: DataFrame, alias: str) -> DataFrame:
        return df.groupBy("list").agg(
            F.ceil(F.count("*") / tile_rows).cast("int").alias(alias)
        )

    # Safe to broadcast: there is one row per list, and the index bounds the number of lists.
    grid = F.broadcast(
        materialize(
            count_buckets(probes, "block").join(count_buckets(postings, "page"), "list")
        )
    )

    def assign_tiles(df: DataFrame, hash_column: str, replica_column: str) -> DataFrame:
        bucketed = df.join(grid, "list").withColumn(
            hash_column, F.pmod(F.hash("id"), F.col(hash_column))
        )
        replicated = bucketed.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.col(replica_column) - 1))
        )
        # Re-alias the columns to avoid ambiguous references when both sides come from the same table.
        return replicated.select(
            F.struct("list", "block", "page"), "id", "vector"
        ).toDF("tile", "id", "vector")

    def search_tile(queries: pa.Table, entries: pa.Table) -> pa.Table:
        return (
            _top_k_in_tile(queries, entries, k)
            if len(queries) and len(entries)
            else pa.table({})
        )

    def merge_top_k(hits: DataFrame) -> DataFrame:
        return map_batches(
            hits.sortWithinPartitions("query_id"), partial(_merge_hits, k), _HITS_SCHEMA
        )

    ship_library(probes.sparkSession)
    tiles = (
        assign_tiles(probes, "block", "page")
        .groupBy("tile")
        .cogroup(assign_tiles(postings, "page", "block").groupBy("tile"))
    )
    top_hits = merge_top_k(
        merge_top_k(tiles.applyInArrow(search_tile, _HITS_SCHEMA)).repartition(
            "query_id"
        )
    )
    ranked = top_hits.select("query_id", F.posexplode("hits").alias("place", "hit"))
    rank = (F.col("place") + 1).alias("rank")
    score = (0 - F.col("hit.loss")).alias("score")
    return ranked.select("query_id", rank, F.col("hit.id").alias("vec_id"), score)
