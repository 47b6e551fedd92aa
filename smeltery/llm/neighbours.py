"""Approximate maximum inner product search over balanced inverted lists (Chen et al., 2021).

Each vector is assigned to its nearest centroid's list, and boundary vectors are replicated to a few more. A query
finds its nearest centroid through an in-memory graph and probes every list whose centroid is within a ratio of that
distance. The ratio is calibrated against brute-force search to maintain recall even on poorly clustered data.
"""

import logging
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial
from math import ceil, sqrt

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from smeltery.llm.centroids import MIN_DISTANCE, CentroidGraph
from smeltery.llm.tasks import Batches, map_batches, sample_by_id
from smeltery.llm.vector_tiles import DEFAULT_TILE_ROWS, as_matrix, search_lists
from smeltery.runtime import materialize

log = logging.getLogger(__name__)

DEFAULT_NEIGHBOURS = 20
DEFAULT_LIST_SIZE = 256
# Maximum total vector components sampled to fit centroids. At least eight sampled vectors are used per centroid.
DEFAULT_SAMPLE_VALUES = 1 << 23
# Query sample size and target recall for calibrating the distance ratio.
DEFAULT_CALIBRATION_QUERIES = 256
DEFAULT_RECALL = 0.96

_BOUNDARY_RATIO, _REPLICAS = 1.05, 4


@dataclass(frozen=True)
class VectorIndex:
    """An index for top-``k`` search: materialized ``entries`` (id, vector, lists) and the broadcast centroid graph."""

    entries: DataFrame
    graph: Broadcast
    k: int


def materialize_valid_vectors(
    df: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Materialize the valid rows as ``id`` and ``vector``, dropping all other columns.

    Rows are filtered out if the id is null, or if the vector is null, is all zeros, has a null or non-finite component,
    or does not have the most common dimension. Rows are deduplicated by id, keeping the vector that sorts first.
    """

    def is_finite(value: Column) -> Column:
        return F.coalesce(F.abs(value) < float("inf"), F.lit(False))

    vectors = df.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    ).dropna()
    vectors = vectors.filter(
        F.forall("vector", is_finite) & F.exists("vector", lambda value: value != 0)
    )
    dim = vectors.agg(F.mode(F.size("vector"), deterministic=True)).first()[0]
    valid_vectors = vectors.filter(F.size("vector") == F.lit(dim))
    return materialize(valid_vectors.groupBy("id").agg(F.min("vector").alias("vector")))


def _transform_index_vectors(vectors: np.ndarray, max_norm: float) -> np.ndarray:
    """Map vectors to a unit sphere with one extra dimension, so a larger inner product means a smaller distance."""
    scaled = vectors / max_norm
    return np.column_stack(
        [scaled, np.sqrt(np.maximum(1 - (scaled**2).sum(axis=1), 0))]
    ).astype(np.float32)


def _transform_query_vectors(vectors: np.ndarray) -> np.ndarray:
    return np.pad(
        vectors / np.linalg.norm(vectors, axis=1, keepdims=True), ((0, 0), (0, 1))
    ).astype(np.float32)


def _assign_inverted_lists(
    vectors: DataFrame, get_list_ids: Callable[[np.ndarray], list[np.ndarray]]
) -> DataFrame:
    def assign_batches(batches: Batches) -> Iterator[tuple]:
        return (
            (batch["id"], batch["vector"], get_list_ids(as_matrix(batch["vector"])))
            for batch in batches
            if len(batch)
        )

    vector_type = vectors.schema["vector"].dataType.simpleString()
    return materialize(
        map_batches(
            vectors, assign_batches, f"id long, vector {vector_type}, lists array<int>"
        )
    )


def _explode_inverted_lists(assignments: DataFrame) -> DataFrame:
    return assignments.select(F.explode("lists").alias("list"), "id", "vector")


def build_index(
    vectors: DataFrame,
    k: int = DEFAULT_NEIGHBOURS,
    list_size: int = DEFAULT_LIST_SIZE,
    sample_values: int = DEFAULT_SAMPLE_VALUES,
) -> VectorIndex:
    """Index the output of ``materialize_valid_vectors``, fitting centroids on at most ``sample_values`` components.

    Ties are broken by smaller id, so only the first ``k`` + 1 copies of a vector can appear in a query's top ``k``.
    Dropping the remaining duplicates keeps the lists balanced without affecting results.
    """
    duplicate_rank = F.row_number().over(Window.partitionBy("vector").orderBy("id"))
    entries = materialize(
        vectors.withColumn("copy", duplicate_rank)
        .filter(F.col("copy") <= k + 1)
        .drop("copy")
    )
    norm = F.sqrt(
        F.aggregate("vector", F.lit(0.0), lambda acc, value: acc + F.pow(value, 2))
    )
    count, dim, max_norm = entries.agg(
        F.count("*"), F.max(F.size("vector")), F.max(norm)
    ).first()
    points = np.zeros((1, 1))
    if count:
        sample = sample_by_id(entries, max(sample_values // dim, 1), count)
        points = _transform_index_vectors(
            as_matrix(sample.toArrow()["vector"]), max_norm
        )
    n_lists = max(min(ceil(count / list_size), len(points) // 8), 1)
    graph = vectors.sparkSession.sparkContext.broadcast(
        CentroidGraph.fit(points, n_lists)
    )

    def get_list_ids(matrix: np.ndarray) -> list[np.ndarray]:
        return graph.value.assign(
            _transform_index_vectors(matrix, max_norm), _BOUNDARY_RATIO, _REPLICAS
        )

    return VectorIndex(_assign_inverted_lists(entries, get_list_ids), graph, k)


def exact_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int, tile_rows: int = DEFAULT_TILE_ROWS
) -> DataFrame:
    """Run a tiled brute-force search over all vectors. Equivalent to ``search`` at full recall."""
    probes, postings = (
        df.select(F.lit(0).alias("list"), "id", "vector") for df in (queries, vectors)
    )
    return search_lists(probes, postings, k, tile_rows)


def calibrate_ratio(
    index: VectorIndex,
    queries: DataFrame,
    target_recall: float = DEFAULT_RECALL,
    sample_queries: int = DEFAULT_CALIBRATION_QUERIES,
) -> float:
    """Return the smallest distance ratio at which sampled queries reach ``target_recall`` against exact search."""
    sample = materialize(sample_by_id(queries, sample_queries, queries.count()))
    ground_truth = exact_neighbours(index.entries, sample, index.k).select(
        "query_id", F.col("vec_id").alias("id")
    )
    expected_lists = (
        index.entries.join(F.broadcast(materialize(ground_truth)), "id")
        .select("query_id", "lists")
        .collect()
    )
    if not expected_lists:
        return 1.0
    sample_table = sample.toArrow()
    points = _transform_query_vectors(as_matrix(sample_table["vector"]))

    def compute_recall(ratio: float) -> float:
        routes = zip(
            sample_table["id"].to_pylist(),
            index.graph.value.route(points, ratio),
            strict=True,
        )
        probed = {query_id: set(lists.tolist()) for query_id, lists in routes}
        return sum(
            not probed[query_id].isdisjoint(lists) for query_id, lists in expected_lists
        ) / len(expected_lists)

    # Binary search for ratio - 1 on a log scale. Distances are at most 2, so the upper bound probes every list.
    low, high = 1e-3, 2 / MIN_DISTANCE
    while high > 1.02 * low:
        mid = sqrt(low * high)
        low, high = (
            (low, mid) if compute_recall(1 + mid) >= target_recall else (mid, high)
        )
    log.info(
        "Distance ratio %.3f gives a recall of %.3f on %d queries",
        1 + high,
        compute_recall(1 + high),
        len(sample_table),
    )
    return 1 + high


def _route_queries(
    graph: Broadcast, ratio: float, queries: np.ndarray
) -> list[np.ndarray]:
    return graph.value.route(_transform_query_vectors(queries), ratio)


def search(
    index: VectorIndex,
    queries: DataFrame,
    ratio: float,
    tile_rows: int = DEFAULT_TILE_ROWS,
) -> DataFrame:
    """Return each query's approximate nearest neighbours as query_id, rank, vec_id and score.

    ``queries`` should come from ``materialize_valid_vectors``. The score is the exact inner product in double
    precision, with ties broken by smaller id. The entry with the query's own id is excluded. A query whose lists have
    too few entries falls back to brute-force search, so it gets ``index.k`` results whenever that many exist. The
    result is empty if there are no queries or no entries.
    """
    probes = _explode_inverted_lists(
        _assign_inverted_lists(queries, partial(_route_queries, index.graph, ratio))
    )
    results = materialize(
        search_lists(probes, _explode_inverted_lists(index.entries), index.k, tile_rows)
    )
    complete_ids = results.filter(F.col("rank") == index.k).select("query_id")
    fallback_queries = materialize(
        queries.join(complete_ids.toDF("id"), "id", "left_anti")
    )
    if fallback_queries.isEmpty():
        return results
    return results.join(complete_ids, "query_id", "left_semi").union(
        exact_neighbours(index.entries, fallback_queries, index.k, tile_rows)
    )
