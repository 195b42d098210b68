"""Test more-like-this links against brute-force pairwise cosine similarity."""

import random

import numpy as np
import pytest

from reelindex.operators.neighbours import NeighbourSearch
from reelindex.queries.learning import similar_films
from reelindex.queries.text import TEXT_POSTINGS_SQL
from tests.compare import run_duckdb_query


def compute_cosine_matrix(folder: str) -> tuple[dict[str, int], np.ndarray]:
    postings = run_duckdb_query(
        folder, f"FROM ({TEXT_POSTINGS_SQL}) WHERE field = 'description'"
    )
    ids, rows = np.unique([posting["id"] for posting in postings], return_inverse=True)
    terms, columns = np.unique(
        [posting["term"] for posting in postings], return_inverse=True
    )
    weights = np.zeros((len(ids), len(terms)))
    weights[rows, columns] = [posting["freq"] for posting in postings]
    weights *= np.log(1 + len(ids) / np.count_nonzero(weights, axis=0))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    cosines = weights @ weights.T
    np.fill_diagonal(cosines, 0)
    return {doc_id: row for row, doc_id in enumerate(ids)}, cosines


def validate_and_compute_recall(spark, folder: str) -> float:
    """Validate each link against the exact cosine similarity and return recall@5."""
    row_by_id, cosines = compute_cosine_matrix(folder)
    results = similar_films(spark, folder).collect()
    links = [(row_by_id[src], row_by_id[dst], score) for src, dst, score in results]
    assert len({link[:2] for link in links}) == len(links)
    assert np.bincount([src for src, _, _ in links]).max() <= 5
    assert all(
        0.5 <= score == pytest.approx(cosines[src, dst]) for src, dst, score in links
    )
    top_k_cutoffs = np.sort(cosines, axis=1)[:, -5]
    true_positives = sum(score >= top_k_cutoffs[src] - 1e-6 for src, _, score in links)
    return true_positives / np.minimum((cosines >= 0.5 - 1e-12).sum(axis=1), 5).sum()


def test_similar_films_has_full_recall(spark, data_dir):
    assert validate_and_compute_recall(spark, data_dir) == 1


def test_full_recall_with_duplicates_templates_and_near_duplicates(spark, make_tables):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(400)]
    texts = [
        *["no description yet"] * 700,
        *(
            f"episode e{n} of a long running daily show {'x' * (n % 2)}e{n}"
            for n in range(700)
        ),
        *(" ".join(words[:20] + rng.sample(words, 2)) for _ in range(700)),
        *(" ".join(rng.sample(words, 4)) for _ in range(700)),
        None,
        "...",
    ]
    folder = make_tables(
        movies=[{"id": str(n), "description": t} for n, t in enumerate(texts)]
    )
    assert validate_and_compute_recall(spark, folder) == 1


@pytest.mark.parametrize("unrelated", [0, 4000, 40_000])
def test_finds_unequally_weighted_pairs_at_any_corpus_size(
    spark, make_tables, unrelated
):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(2000)]
    texts = [" ".join(rng.sample(words, 20)) for _ in range(unrelated)]
    movies = [{"id": str(i), "description": text} for i, text in enumerate(texts)]
    for pair in range(300):
        # These term frequencies give cosine similarities of 0.6 and 0.508, respectively.
        high_freq, low_freq = (3, 1) if pair % 2 else (11, 3)
        for prefix, (p, q) in {
            "a": (high_freq, low_freq),
            "b": (low_freq, high_freq),
        }.items():
            movies.append(
                {
                    "id": f"{prefix}{pair}",
                    "description": f"p{pair} " * p + f"q{pair} " * q,
                }
            )
    links = (
        similar_films(spark, make_tables(movies=movies))
        .select("id", "other_id")
        .collect()
    )
    assert set(links) == {
        (f"{x}{n}", f"{y}{n}") for n in range(300) for x, y in ("ab", "ba")
    }


def test_bucket_tiling_preserves_neighbours(spark):
    weights = np.random.default_rng(0).random((60, 3))
    weights /= np.linalg.norm(weights, axis=1, keepdims=True)
    vectors = spark.createDataFrame(
        [(str(node), [1, 2, 3], row.tolist()) for node, row in enumerate(weights)],
        "node string, features array<bigint>, weights array<double>",
    )
    buckets = vectors.selectExpr("node", "0 AS bucket")
    untiled, tiled = (
        sorted(
            NeighbourSearch(3, 0.8, tile_size=size)
            .run(vectors, buckets)
            .drop("dot")
            .collect()
        )
        for size in (1000, 4)
    )
    assert len(untiled) == 180 and tiled == untiled
