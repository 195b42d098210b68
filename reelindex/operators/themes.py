"""Topic modelling and related terms, based on term co-occurrence in descriptions.

This is latent semantic analysis with a varimax rotation, which turns principal components into
interpretable topics (Rohe and Zeng, "Vintage factor analysis with varimax performs statistical
inference", 2023). The full vocabulary is used. Loadings stay in a DataFrame and are refined with a
`TermMatrix`; only moment matrices, sized by the number of topics, are collected to the driver.
"""

from collections.abc import Callable, Iterable, Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.operators.neighbours import NeighbourSearch, assign_hyperplane_buckets
from reelindex.operators.skew import top_n_per_group
from reelindex.operators.term_matrix import (
    TermMatrix,
    vectors_to_matrix,
    matrix_to_vectors,
)
from reelindex.workspace import stored

# Oversampling speeds up subspace iteration. The basis is reorthogonalized after each pass.
_OVERSAMPLING_DIMS = 8
_STEPS_PER_PASS = 3
_NUM_PASSES = 4


def _compute_moments(
    df: DataFrame, expand: Callable = lambda block: block
) -> np.ndarray:
    """Sum the outer product of each row's (expanded) ``vector`` with itself."""

    def sum_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        expanded = (expand(vectors_to_matrix(batch["vector"])) for batch in batches)
        total = np.ravel(sum((block.T @ block for block in expanded), 0.0))
        yield pa.record_batch({"cell": np.arange(len(total)), "total": total})

    partial_sums = df.select("vector").mapInArrow(
        sum_partition, "cell long, total double"
    )
    cells = (
        partial_sums.groupBy("cell")
        .sum("total")
        .toArrow()
        .sort_by("cell")[1]
        .to_numpy()
    )
    return cells.reshape([isqrt(len(cells))] * 2)


def _multiply_vectors(df: DataFrame, matrix: np.ndarray) -> DataFrame:
    @F.arrow_udf("array<double>")
    def multiply(vectors: pa.Array) -> pa.Array:
        return matrix_to_vectors(vectors_to_matrix(vectors) @ matrix)

    return df.withColumn("vector", multiply("vector"))


def _varimax(loadings: DataFrame, count: int, iterations: int = 200) -> np.ndarray:
    """Compute the varimax rotation, which gives each topic a few large, positive loadings.

    The criterion is a sum of fourth powers, so the fourth moments are computed once and reused.
    """

    def append_pairwise_products(block: np.ndarray) -> np.ndarray:
        return np.c_[
            block, (block[:, :, None] * block[:, None]).reshape(len(block), -1)
        ]

    def outer_products(rotation: np.ndarray) -> np.ndarray:
        return (rotation[:, None] * rotation).reshape(-1, count)

    moments, rotation = _compute_moments(loadings, append_pairwise_products), np.eye(
        count
    )
    for _ in range(iterations):
        fourth = (moments[count:, count:] @ outer_products(rotation)).reshape(
            count, count, count
        )
        u, _, vh = np.linalg.svd((fourth * rotation).sum(axis=1))
        rotation = u @ vh
    skews = (moments[:count, count:] @ outer_products(rotation) * rotation).sum(axis=0)
    return (rotation * np.where(skews < 0, -1, 1))[:, np.argsort(abs(skews))]


def compute_term_loadings(matrix: TermMatrix, count: int) -> tuple[DataFrame, int]:
    """Return ``(term, vector)`` loadings on up to ``count`` topics, and the number of topics."""
    num_dims = count + _OVERSAMPLING_DIMS
    init_expr = f"transform(sequence(1, {num_dims}), place -> xxhash64(term, place) / 9E18) AS vector"
    terms = matrix.terms().selectExpr("term", init_expr)
    if not matrix.entries:
        return terms, num_dims
    for _ in range(_NUM_PASSES):
        for _ in range(_STEPS_PER_PASS):
            terms = matrix.to_texts_and_back(terms, num_dims)
        subspace = stored(terms)
        eigenvalues, eigenvectors = np.linalg.eigh(_compute_moments(subspace))
        is_nonzero = eigenvalues > 1e-12 * eigenvalues[-1]
        basis = (eigenvectors[:, is_nonzero] / np.sqrt(eigenvalues[is_nonzero]))[
            :, ::-1
        ]
        terms = _multiply_vectors(subspace, basis)
        num_dims = basis.shape[1]
    basis = basis[:, :count]
    count = min(count, num_dims)
    return (
        stored(
            _multiply_vectors(
                subspace, basis @ _varimax(_multiply_vectors(subspace, basis), count)
            )
        ),
        count,
    )


def assign_topics(texts: DataFrame, count: int = 24) -> DataFrame:
    """Assign each ``(id, terms)`` row its top ``topic`` and ``topic_terms`` (null if no terms)."""
    matrix = TermMatrix(texts)
    loadings, count = compute_term_loadings(matrix, count)
    exploded = loadings.selectExpr("term", "posexplode(vector) AS (topic, loading)")
    topic_terms = (
        top_n_per_group(exploded, ["topic"], ["loading DESC", "term"], 5)
        .groupBy("topic")
        .agg(F.expr("sort_array(collect_list(struct(rank, term))).term AS topic_terms"))
    )
    # Normalize scores per topic so the topic with the most frequent terms does not dominate.
    scores = stored(matrix.to_texts(loadings, count))
    scales = np.diag(1 / np.sqrt(_compute_moments(scores).diagonal() + 1e-300))
    topics = _multiply_vectors(scores, scales).selectExpr(
        "id", "int(array_position(vector, array_max(vector))) - 1 AS topic"
    )
    return texts.select("id").join(
        topics.join(F.broadcast(topic_terms), "topic"), "id", "left"
    )


def build_term_vectors(texts: DataFrame, count: int = 24) -> DataFrame:
    """Return each term's L2-normalized topic loadings as ``(node, features, weights)``."""
    loadings, _ = compute_term_loadings(TermMatrix(texts), count)
    norm = "sqrt(aggregate(vector, 0D, (total, loading) -> total + loading * loading))"
    return stored(
        loadings.selectExpr(
            "*", f"explode(array(greatest({norm}, 1E-300))) AS norm"
        ).selectExpr(
            "term AS node",
            "sequence(1L, size(vector)) AS features",
            "transform(vector, loading -> loading / norm) AS weights",
        )
    )


def find_similar_terms(vectors: DataFrame, top_k: int = 5) -> DataFrame:
    """Return ``(term, rank, related_term, similarity)`` by cosine over `build_term_vectors`."""
    neighbours = NeighbourSearch(top_k).run(vectors, assign_hyperplane_buckets(vectors))
    return neighbours.selectExpr(
        "node AS term", "rank", "other AS related_term", "least(dot, 1D) AS similarity"
    )
