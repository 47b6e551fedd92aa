"""Test posting list balance and approximate nearest neighbour recall against brute-force search."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from smeltery.llm.centroids import CentroidGraph
from smeltery.llm.neighbours import (
    build_index,
    calibrate_ratio,
    exact_neighbours,
    search,
    materialize_valid_vectors,
)
from smeltery.llm.queries import nearest_neighbours
from smeltery.runtime import configured, create_literal_df
from tests.llm.support import supplied, with_conflicting_columns, write_tables
from tests.support import get_data_folder, get_physical_plan


def find_exact_neighbours(rows, k=20):
    ids = np.array([row[0] for row in rows])
    matrix = np.array([row[1] for row in rows], np.float32).astype(np.float64)
    neighbours = []
    for query_id, vector in zip(ids, matrix, strict=True):
        if query_id % 20 == 0:
            scores = (matrix * vector).cumsum(axis=1)[:, -1]
            top_k = [
                index
                for index in np.lexsort((ids, -scores))[: k + 1]
                if ids[index] != query_id
            ][:k]
            neighbours += [
                (query_id, rank, ids[index], scores[index])
                for rank, index in enumerate(top_k, 1)
            ]
    return sorted(neighbours)


def compute_recall(actual, expected):
    return len(
        {(row[0], *row[2:]) for row in actual}
        & {(row[0], *row[2:]) for row in expected}
    ) / len(expected)


def generate_clustered_vectors(count):
    rng = np.random.default_rng(0)
    return (
        rng.normal(size=(60, 16))[rng.integers(60, size=count)]
        + rng.normal(0, 0.3, (count, 16))
    ).astype("f4")


def make_vectors_df(spark, rows):
    return materialize_valid_vectors(
        with_conflicting_columns(
            create_literal_df(spark, rows, "vec_id long, embedding array<float>")
        )
    )


def test_graph_finds_nearest_centroids_and_balances_posting_lists():
    points = np.random.default_rng(0).normal(size=(8000, 8)).astype(np.float32)
    graph = CentroidGraph.fit(points, 200)
    distances = np.linalg.norm(points[:, None] - graph.centroids, axis=2)
    assignments = graph.assign(points, 1.05, 4)
    assert (
        np.mean([list_ids[0] for list_ids in assignments] == distances.argmin(axis=1))
        > 0.99
    )
    assert {len(list_ids) for list_ids in assignments} == {1, 2, 3, 4}
    assert (
        np.bincount([list_ids[0] for list_ids in assignments]).max() < 2.5 * 8000 / 200
    )
    expected_routes = [
        set(np.flatnonzero(row <= 1.6 * row.min())) for row in distances[:300]
    ]
    assert (
        np.mean(
            [
                set(route) == expected
                for route, expected in zip(
                    graph.route(points[:300], 1.6), expected_routes, strict=True
                )
            ]
        )
        > 0.97
    )


def test_recall_on_sample_embeddings(spark):
    expected = find_exact_neighbours(
        supplied("sf0.1", "embeddings", "vec_id", "embedding")
    )
    actual = sorted(
        map(tuple, nearest_neighbours(spark, get_data_folder("sf0.1")).collect())
    )
    assert [row[:2] for row in actual] == [
        row[:2] for row in expected
    ] and compute_recall(actual, expected) >= 0.9


def test_clustered_vectors_with_varying_norms_need_few_probes(spark):
    rows = list(
        enumerate(
            (
                generate_clustered_vectors(6000) * np.linspace(0.9, 1.1, 6000)[:, None]
            ).tolist()
        )
    )
    vectors_df = make_vectors_df(spark, rows)
    index = build_index(vectors_df, list_size=50)
    queries_df = vectors_df.filter(F.col("id") % 20 == 0)
    ratio = calibrate_ratio(index, queries_df, sample_queries=100)
    assert (
        ratio < 1.3
        and compute_recall(
            search(index, queries_df, ratio).collect(), find_exact_neighbours(rows)
        )
        >= 0.9
    )


def test_tie_breaking_matches_brute_force_with_small_tiles_and_duplicate_vectors(
    spark, as_if_large
):
    points = generate_clustered_vectors(300).tolist()
    rows = [(vec_id, points[0 if vec_id % 3 else vec_id]) for vec_id in range(300)]
    vectors_df = make_vectors_df(spark, rows)
    result_df = search(
        build_index(vectors_df, list_size=30),
        vectors_df.filter(F.col("id") % 20 == 0),
        ratio=1e4,
        tile_rows=7,
    )
    assert sorted(map(tuple, result_df.collect())) == find_exact_neighbours(rows)


def test_merges_tile_results_across_arrow_batches_without_collect_list(spark):
    rows = list(enumerate(generate_clustered_vectors(400).tolist()))
    vectors_df = make_vectors_df(spark, rows)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        result_df = exact_neighbours(
            vectors_df, vectors_df.filter(F.col("id") % 20 == 0), 20, tile_rows=10
        )
        assert "collect_list" not in get_physical_plan(result_df)
        assert sorted(map(tuple, result_df.collect())) == find_exact_neighbours(rows)


def test_excludes_invalid_vectors_and_returns_all_valid_ones(spark, tmp_path):
    valid_rows = [
        (0, [1.0, 0.0]),
        (-20, [3e38, -3e38]),
        (1, [-1.0, 0.0]),
        (2, [0.0, 1e-40]),
        (3, [0.0, 2.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
        [1.0, 2.0, 3.0],
    ]
    edge_case_rows = [
        valid_rows[0],
        (3, [5.0, 5.0]),
        (None, [1.0, 1.0]),
        *((20 * n, vector) for n, vector in enumerate(invalid_vectors, 1)),
    ]
    result_df = nearest_neighbours(
        spark, write_tables(tmp_path, embeddings=valid_rows + edge_case_rows)
    )
    assert sorted(map(tuple, result_df.collect())) == find_exact_neighbours(valid_rows)


@pytest.mark.parametrize("rows", [[(0, [1.0])], [(1, [1.0]), (2, [2.0])]])
def test_returns_no_rows_without_candidates_or_queries(spark, tmp_path, rows):
    assert nearest_neighbours(spark, write_tables(tmp_path, embeddings=rows)).isEmpty()
