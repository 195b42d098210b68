"""Test vector search against brute-force inner product search."""

from collections import defaultdict

import numpy as np
import pytest

from reelindex.llm.multiprobe import HashFamily
from reelindex.llm.queries import vector_search
from reelindex.llm.vector_search import nearest_neighbours
from tests.compare import read_table_rows
from tests.llm.documents import with_clashing_columns


def create_embeddings_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    return with_clashing_columns(df)


def validate_and_compute_recall(
    neighbours_df, vectors: np.ndarray, count: int
) -> float:
    """Validate ranks and scores and return recall at `count`. Every 20th vector must be a query."""
    rows_by_query = defaultdict(list)
    for row in neighbours_df.orderBy("rank").collect():
        rows_by_query[row.query_id].append(row)
    assert sorted(rows_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in rows_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        assert [row.rank for row in rows] == list(range(1, count + 1))
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        assert [row.score for row in rows] == pytest.approx(
            [scores[row.vec_id] for row in rows]
        )
        scores[query_id] = -np.inf
        hits += len(
            {row.vec_id for row in rows}
            & set(np.argsort(-scores, kind="stable")[:count])
        )
    return hits / count / len(rows_by_query)


def test_query_recall(spark, large_sample_dir):
    rows = sorted(
        read_table_rows(large_sample_dir, "embeddings"), key=lambda row: row["vec_id"]
    )
    vectors = np.array([row["embedding"] for row in rows])
    assert (
        validate_and_compute_recall(vector_search(spark, large_sample_dir), vectors, 20)
        >= 0.9
    )


def test_recall_with_unseen_queries_unequal_norms_and_dense_clusters(spark, configure):
    configure({"spark.sql.execution.arrow.maxRecordsPerBatch": "150"})
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(60, 16))[rng.integers(60, size=6000)]
    vectors = (vectors + 0.2 * rng.normal(size=(6000, 16))) * rng.uniform(
        0.7, 1, (6000, 1)
    )
    vectors[:1000], vectors[1000:2000] = (
        vectors[0],
        vectors[1000] + 0.01 * vectors[1000:2000],
    )
    df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    queries_df = df.filter("vec_id % 20 = 0")
    result = nearest_neighbours(
        df, queries_df, 10, tuning_queries=100, tile_bytes=400 * 16 * 8
    )
    assert result.family.probes > 1 and result.sample_recall >= 0.95
    assert validate_and_compute_recall(result.neighbours, vectors, 10) >= 0.9


def test_probes_start_at_query_bucket_and_decrease_in_hit_rate():
    rng = np.random.default_rng(2)
    queries = rng.normal(size=(400, 8))
    queries /= np.linalg.norm(queries, axis=1, keepdims=True)
    neighbours = queries + 0.1 * rng.normal(size=queries.shape)
    neighbours /= np.linalg.norm(neighbours, axis=1, keepdims=True)
    family = HashFamily.draw(8, 1.0, tables=1, hashes=8, width=1.0)
    probes = family.probe_keys(queries)
    assert (probes[:, :1] == family.bucket_keys(queries)).all()
    assert all(len(set(keys)) == len(keys) for keys in probes)
    hits = (probes == family.bucket_keys(neighbours)).sum(axis=0)
    assert hits[:4].sum() > hits[4:8].sum() > hits[40:44].sum()
    assert hits.sum() > 390


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark, as_if_large):
    invalid_vectors = [None, [], [0.0, -0.0], [1.0, None], [np.nan, 1.0], [np.inf, 1.0]]
    rows = [
        (1, [1.0, 0.0]),
        (2, [2.0, 1.0]),
        (2, [2.0, 1.0]),
        (3, [2.0]),
        (4, [-1.0, 0.0]),
    ]
    df = create_embeddings_df(
        spark, [*rows, (None, [1.0, 1.0]), *enumerate(invalid_vectors, 10)]
    )
    neighbours_df = nearest_neighbours(
        df, df.filter("vec_id = 1 OR vec_id >= 10")
    ).neighbours
    assert sorted(neighbours_df.collect()) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (1, 3, 4, -1.0),
    ]


def test_handles_empty_input(spark):
    df = create_embeddings_df(spark, [])
    assert nearest_neighbours(df, df).neighbours.collect() == []
