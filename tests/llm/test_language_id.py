"""Test language identification on held-out documents and against a naive Bayes reference."""

import math
import zlib
from collections import Counter
from random import Random
from statistics import fmean

import pytest

from reelindex.llm.language_id import (
    NgramHasher,
    fit_language_model,
    identify_languages,
)
from reelindex.llm.queries import language_id
from tests.compare import read_table_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, generate_text

SYLLABLES = {
    "en": "th er on an re he",
    "de": "sch ei ung ü keit en",
    "ru": "ст ов на ки ра по",
}


@pytest.fixture(scope="module")
def model(spark):
    rng = Random(2)
    rows = [
        (n, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for n in range(20)
        for lang in SYLLABLES
    ]
    return fit_language_model(documents(spark, rows + EDGE_CASE_ROWS))


def test_held_out_accuracy(spark, sample_dir):
    labels = {
        row["doc_id"]: row["lang"] for row in read_table_rows(sample_dir, "documents")
    }
    rows = language_id(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(labels)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in rows
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (
        fmean(row.lang_pred == labels[row.doc_id] for row in rows if row.held_out)
        > 0.97
    )


def test_scores_match_naive_bayes_reference(spark):
    def extract_ngrams(text: str) -> list[str]:
        return [
            f" {text} "[i : i + order] for i in range(len(text) + 1) for order in (1, 2)
        ]

    def compute_unnormalized_score(lang: str) -> float:
        lang_texts = [text for _, text, label in rows if label == lang]
        counts = Counter(ngram for text in lang_texts for ngram in extract_ngrams(text))
        likelihoods = [
            0.5 * counts[ngram] / counts.total() + 0.5 / 2**20
            for ngram in extract_ngrams("ab")
        ]
        return len(lang_texts) * math.prod(likelihoods) ** 0.5

    rows = [(1, "aab", "x"), (2, "ab b", "x"), (3, "abbab", "y")]
    model = fit_language_model(
        documents(spark, rows), NgramHasher(2, 20), smoothing=0.5
    )
    prediction = identify_languages(documents(spark, [(4, "AB")]), model).first()
    assert prediction.lang_pred == "x"
    assert prediction.score == pytest.approx(
        compute_unnormalized_score("x")
        / (compute_unnormalized_score("x") + compute_unnormalized_score("y")),
        rel=1e-5,
    )


def test_handles_edge_case_rows(spark, as_if_large, model):
    rows = identify_languages(documents(spark, EDGE_CASE_ROWS), model).collect()
    assert [row[:2] for row in rows] == [row[:2] for row in EDGE_CASE_ROWS]
    for row in rows:
        has_letter = any(map(str.isalpha, row.text or ""))
        assert row.lang_pred in (SYLLABLES if has_letter else ["und"])
        assert (row.score > 0) == has_letter
        assert row["a.b"] == "extra"


def test_long_text_is_not_truncated(spark, model):
    rng = Random(3)
    text = f"{generate_text(rng, 30_000, SYLLABLES['en'])} {generate_text(rng, 90_000, SYLLABLES['ru'])}"
    assert (
        identify_languages(documents(spark, [(1, text)]), model).first().lang_pred
        == "ru"
    )


def test_breaks_ties_alphabetically(spark):
    docs = documents(spark, [(1, "same", "sv"), (2, "same", "da")])
    predictions = identify_languages(docs, fit_language_model(docs)).select(
        "lang_pred", "score"
    )
    assert predictions.collect() == [("da", 0.5)] * 2


def test_empty_input(spark, model):
    empty_docs = documents(spark, [])
    assert identify_languages(empty_docs, model).collect() == []
    untrained_predictions = identify_languages(
        documents(spark, [(1, "text")]), fit_language_model(empty_docs)
    )
    assert untrained_predictions.first().lang_pred == "und"
