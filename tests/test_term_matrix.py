"""Tests for document-term matrix products against a dense NumPy reference."""

from random import Random

import numpy as np
import pytest

from reelindex.operators.term_matrix import TermMatrix


@pytest.mark.parametrize("entries_per_block", [10, 10_000])
def test_matrix_products_are_independent_of_block_size(spark, entries_per_block):
    rng = Random(3)
    vocab = [f"{letter}{i}" for letter in "aЯé" for i in range(6)]
    texts = [(str(i % 50), rng.choices(vocab, k=rng.randint(1, 9))) for i in range(60)]
    incidence = np.array(
        [[term in terms for term in vocab] for _, terms in texts], float
    )
    doc_freqs = incidence.sum(axis=0)
    lengths = incidence.sum(axis=1, keepdims=True)
    squared_weights = (
        doc_freqs
        / (doc_freqs + 2)
        / (doc_freqs + doc_freqs.mean())
        / (lengths + lengths.mean() / 3)
    )
    dense = np.zeros((50, len(vocab)))
    input_vectors = np.random.default_rng(0).random((len(vocab), 3))
    np.add.at(dense, np.arange(60) % 50, incidence * np.sqrt(squared_weights))

    schema = "id string, terms array<string>"
    texts_df = spark.createDataFrame([*texts, ("empty", []), ("null", None)], schema)
    matrix = TermMatrix(texts_df, entries_per_block)
    vectors_df = spark.createDataFrame(
        zip(vocab, input_vectors.tolist()), "term string, vector array<double>"
    )
    text_vectors = dict(matrix.to_texts(vectors_df, 3).collect())
    term_vectors = dict(matrix.to_texts_and_back(vectors_df, 3).collect())
    assert len(text_vectors) == 50 and len(term_vectors) == len(vocab)
    assert np.array([text_vectors[str(i)] for i in range(50)]) == pytest.approx(
        dense @ input_vectors
    )
    assert np.array([term_vectors[term] for term in vocab]) == pytest.approx(
        dense.T @ dense @ input_vectors
    )
