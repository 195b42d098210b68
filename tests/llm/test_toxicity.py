"""Test the label model on voters of known accuracy and the classifier on unseen documents."""

import shutil
from random import Random
from statistics import fmean

import numpy as np
import pytest
from pyspark.sql import functions as F

from reelindex.llm.label_model import fit_label_model
from reelindex.llm.queries import HOLDOUT_PREDICATE, read, toxicity
from reelindex.llm.toxicity import fit_toxicity, score_toxicity
from reelindex.llm.voters import learn_lexicon_voters
from tests.compare import read_table_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_clashing_columns,
)


def create_labels_df(spark, rows):
    return with_clashing_columns(spark.createDataFrame(rows, "doc_id long, toxic int"))


def generate_toxicity_samples(
    rng: Random, doc_ids: range, toxic_terms: list[str]
) -> list[tuple]:
    """Generate synthetic (doc_id, text) rows, with toxic terms in every fifth document."""
    counts = {doc_id: 3 * (doc_id % 5 == 0) for doc_id in doc_ids}
    return [
        (n, " ".join([generate_text(rng, 30), *rng.sample(toxic_terms, counts[n])]))
        for n in doc_ids
    ]


def test_label_model_estimates_accuracies_and_correlations_without_labels():
    rng = np.random.default_rng(0)
    y_true = rng.random(50_000) < 0.2
    recalls = np.array([0.9, 0.7, 0.6, 0.5, 0.4])
    false_positive_rates = [0.02, 0.05, 0.01, 0.1, 0.2]
    votes = rng.random((len(y_true), 5)) < np.where(
        y_true[:, None], recalls, false_positive_rates
    )
    votes = np.c_[votes, votes[:, 4] ^ (rng.random(len(y_true)) < 0.02)]
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    model = fit_label_model(vote_patterns, counts, np.zeros((2, len(vote_patterns))))

    assert model.prior == pytest.approx(0.2, abs=0.02)
    assert model.recalls[:5] == pytest.approx(recalls, abs=0.04)
    assert model.precisions == pytest.approx(
        [y_true[mask].mean() for mask in votes.T], abs=0.04
    )
    assert model.correlations[4, 5] > 0.9 and abs(model.correlations[0, 1]) < 0.1
    assert 4 == model.parents[5] or 5 == model.parents[4]
    majority_vote_accuracy = np.mean((votes.sum(axis=1) >= 3) == y_true)
    assert (
        np.mean((model.posterior(votes) > 0.5) == y_true)
        > majority_vote_accuracy + 0.02
    )


def test_learns_new_toxic_terms_from_labels_with_edge_case_rows(spark, as_if_large):
    rng = Random(1)
    toxic_terms = ["zork", "blip", "quux", "grue", "wumpus"]
    rows = generate_toxicity_samples(rng, range(300), toxic_terms) + EDGE_CASE_ROWS
    labels = [(n, int(n % 5 == 0)) for n in range(150)]
    labels += [(None, 1), (9001, 0), (9002, None), (0, 0)]
    model = fit_toxicity(documents(spark, rows), create_labels_df(spark, labels))
    assert next(v.terms for v in model.voters if v.name == "learned_words") == sorted(
        toxic_terms
    )

    test_rows = generate_toxicity_samples(rng, range(1000, 1100), toxic_terms) + [
        (0, LONG_TEXT + " zork grue" * 300)
    ]
    scored = score_toxicity(
        documents(spark, test_rows + EDGE_CASE_ROWS), model
    ).collect()
    assert [row[:2] for row in scored] == [
        row[:2] for row in test_rows + EDGE_CASE_ROWS
    ]
    expected = [doc_id % 5 == 0 for doc_id, _ in test_rows] + [False] * len(
        EDGE_CASE_ROWS
    )
    assert [row.score >= 0.3 for row in scored] == expected
    assert len({row.score for row in scored if not row.text}) == 1


def test_lexicon_is_robust_to_label_noise_and_near_duplicates(spark):
    rng = Random(3)
    toxic_terms = ["zork", "blip", "quux", "grue", "wumpus"]
    rows = generate_toxicity_samples(rng, range(2000), toxic_terms)
    examples = [(text, n % 5 == 0 and rng.random() < 0.8) for n, text in rows]
    examples += [(f"{rows[0][1]} {i}", True) for i in range(700)]
    voters = learn_lexicon_voters(
        spark.createDataFrame(examples, "text string, is_toxic boolean")
    )
    lexicon = set(voters[0].terms)
    assert (
        fmean(lexicon.isdisjoint(text.split()) == bool(n % 5) for n, text in rows)
        > 0.97
    )


def test_trains_from_voters_without_labels(spark):
    rows = generate_toxicity_samples(
        Random(2), range(500), "idiot stupid scum shit trottel abruti idiota".split()
    )
    docs_df = documents(spark, rows)
    scored = score_toxicity(
        docs_df, fit_toxicity(docs_df, create_labels_df(spark, []))
    ).collect()
    assert all((row.score >= 0.3) == (row.doc_id % 5 == 0) for row in scored)


def test_handles_empty_input(spark):
    model = fit_toxicity(documents(spark, []), create_labels_df(spark, [(1, 1)]))
    assert score_toxicity(documents(spark, []), model).collect() == []
    assert score_toxicity(documents(spark, [(1, "text")]), model).first().score < 0.3


def test_holdout_precision_and_recall(spark, large_sample_dir):
    labels = {
        row["doc_id"]: row["toxic"]
        for row in read_table_rows(large_sample_dir, "labels")
    }
    rows = toxicity(spark, large_sample_dir).collect()
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.3) for row in rows
    )
    pairs = [
        (labels[row.doc_id], row.predicted)
        for row in rows
        if row.held_out and row[0] in labels
    ]
    assert fmean(predicted for label, predicted in pairs if label) > 0.88
    assert fmean(label for label, predicted in pairs if predicted) > 0.88


def test_holdout_labels_do_not_leak_into_training(spark, sample_dir, tmp_path):
    shutil.copy(f"{sample_dir}/documents.parquet", tmp_path)
    flipped_label = F.expr(f"if({HOLDOUT_PREDICATE}, 1 - toxic, toxic)")
    labels_df = read(spark, sample_dir, "labels").withColumn("toxic", flipped_label)
    labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    assert sorted(toxicity(spark, str(tmp_path)).collect()) == sorted(
        toxicity(spark, sample_dir).collect()
    )
