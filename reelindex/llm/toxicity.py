"""Toxicity scoring with weak supervision (Ratner et al., "Data programming", 2016).

Voters (labelling functions) are applied to the whole corpus. A generative label model estimates
their accuracies from their agreement, and a logistic regression is trained on the inferred labels.
The classifier uses word features as well as votes, so it can learn signals that no voter covers.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh32_intdigest

from reelindex.llm.batches import annotate, iter_text_slices
from reelindex.llm.corpus import bounded_sample, hash_sample
from reelindex.llm.label_model import LabelModel, fit_label_model, sigmoid
from reelindex.llm.optimize import minimize
from reelindex.llm.voters import (
    DEFAULT_VOTERS,
    Voter,
    build_vote_matrix,
    learn_lexicon_voters,
)
from reelindex.llm.words import split_words
from reelindex.workspace import stored

# The label model is fitted on document counts per distinct vote pattern.
MAX_VOTE_PATTERNS = 200_000

_WORD_BUCKETS = 1 << 18
_EXAMPLES_PER_SHARD = 2000
_REGULARIZATION = 0.1
# Prior log odds: the regression's starting point, and its prediction without training data.
_BASE_LOG_ODDS = -3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted toxicity model. ``weights`` is ordered as word buckets, voters, then intercept."""

    voters: Sequence[Voter]
    label_model: LabelModel
    weights: np.ndarray


def _extract_features(
    texts: pa.Array, voters: Sequence[Voter]
) -> tuple[np.ndarray, ...]:
    """Return the vote matrix and the sparse feature matrix in COO form (rows, columns, values)."""
    words = split_words(texts)
    votes = build_vote_matrix(voters, words)
    encoded = words.vocabulary.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    rows, buckets = words.distinct(
        np.fromiter(map(xxh32_intdigest, encoded), int) % _WORD_BUCKETS
    )
    indicator_rows, indicator_cols = np.nonzero(np.c_[votes, np.ones(len(votes))])
    values = np.r_[1 / np.sqrt(np.bincount(rows)[rows]), np.ones(len(indicator_cols))]
    return (
        votes,
        np.r_[rows, indicator_rows],
        np.r_[buckets, _WORD_BUCKETS + indicator_cols],
        values,
    )


def _fit_label_model_from_docs(docs: DataFrame, voters: Sequence[Voter]) -> LabelModel:
    def pack_votes(texts: pa.Array) -> tuple[list[bytes]]:
        return (
            list(
                map(
                    bytes,
                    np.packbits(build_vote_matrix(voters, split_words(texts)), axis=1),
                )
            ),
        )

    label_values = {"unknown": "NULL", "clean": "false", "toxic": "true"}
    pattern_counts = (
        annotate(docs, "text", pack_votes, "votes binary")
        .groupBy("votes")
        .agg(
            *(
                F.expr(f"count_if(is_toxic <=> {value}) AS {name}")
                for name, value in label_values.items()
            )
        )
        .transform(stored)
    )
    if pattern_counts.count() > MAX_VOTE_PATTERNS:
        raise ValueError(
            f"the voters vote in over {MAX_VOTE_PATTERNS} ways: use fewer of them"
        )
    table = pattern_counts.toArrow().sort_by("votes")
    packed = np.frombuffer(b"".join(table["votes"].to_pylist()), np.uint8)
    votes = np.unpackbits(
        packed.reshape(len(table), math.ceil(len(voters) / 8)), 1, len(voters)
    )
    unlabelled_counts, *labelled_counts = (
        table[name].to_numpy() for name in label_values
    )
    return fit_label_model(votes, unlabelled_counts, np.array(labelled_counts))


def _fit_shard(
    texts: pa.Array, voters: Sequence[Voter], label_model: LabelModel
) -> pa.Table:
    """Fit a logistic regression on a shard's posterior labels and return ``(feature, weight)``."""
    parts, row_offset = [], 0
    for text_slice in iter_text_slices(texts):
        votes, rows, columns, values = _extract_features(text_slice, voters)
        parts.append((label_model.posterior(votes), rows + row_offset, columns, values))
        row_offset += len(text_slice)
    labels, rows, columns, values = map(np.concatenate, zip(*parts))
    features, columns = np.unique(columns, return_inverse=True)

    def loss_and_gradient(weights: np.ndarray) -> tuple[float, np.ndarray]:
        log_odds = _BASE_LOG_ODDS + np.bincount(rows, weights[columns] * values)
        loss = (np.logaddexp(0, log_odds) - labels * log_odds).sum()
        gradient = np.bincount(columns, (sigmoid(log_odds) - labels)[rows] * values)
        return (
            loss + _REGULARIZATION / 2 * weights @ weights,
            gradient + _REGULARIZATION * weights,
        )

    return pa.table(
        {"feature": features, "weight": minimize(loss_and_gradient, len(features), 50)}
    )


def _fit_classifier(
    docs: DataFrame, voters: Sequence[Voter], label_model: LabelModel, max_examples: int
) -> np.ndarray:
    """Fit one regression per random shard, each in its own task, and average the weights."""

    def fit(shard: pa.Table) -> pa.Table:
        texts = shard.sort_by("text")["text"].combine_chunks()
        shard_weights = _fit_shard(texts, voters, label_model)
        return shard_weights.append_column(
            "examples", pa.repeat(len(texts), len(shard_weights))
        )

    num_docs = max(docs.count(), 1)
    num_shards = math.ceil(min(num_docs, max_examples) / _EXAMPLES_PER_SHARD)
    feature_totals = (
        hash_sample(docs, max_examples / num_docs, "text")
        .selectExpr("make_valid_utf8(text) AS text")
        .distinct()
        .groupBy(F.expr(f"pmod(hash(text), {num_shards}) AS shard"))
        .applyInArrow(fit, "feature long, weight double, examples long")
        .groupBy("feature")
        # Sum as decimals so the result does not depend on aggregation order.
        .agg(
            F.expr("double(sum(cast(weight * examples AS decimal(28, 12))))"),
            F.sum("examples"),
        )
        .toArrow()
    )
    features, weighted_sums, example_counts = (
        column.to_numpy() for column in feature_totals.columns
    )
    weights = np.zeros(_WORD_BUCKETS + len(voters) + 1)
    weights[features] = weighted_sums / example_counts.max(initial=1)
    return weights


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    voters: Sequence[Voter] = DEFAULT_VOTERS,
    max_labels: int = 20_000,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Fit a toxicity model from the votes on all ``docs`` and any ``(doc_id, toxic)`` labels.

    At most ``max_labels`` labels are used, both to extend ``voters`` with learned lexicons and to
    anchor the label model, which is fitted on the votes of every document. The classifier is
    trained on the distinct texts in a sample of about ``max_examples`` rows.

    Labels with a null value or id are ignored, and a document with multiple labels is toxic if any
    of them is. Without labels, only the supplied voters are used; without documents, all scores
    are low. Other columns are ignored.
    """
    doc_labels = labels.filter("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy(
        "doc_id"
    )
    doc_labels = bounded_sample(
        doc_labels.agg(F.expr("max(toxic) > 0 AS is_toxic")), max_labels, "doc_id"
    )
    docs_with_labels = docs.select("doc_id", "text").join(
        F.broadcast(doc_labels), "doc_id", "left"
    )
    voters = [
        *voters,
        *learn_lexicon_voters(docs_with_labels.filter("is_toxic IS NOT NULL")),
    ]
    label_model = _fit_label_model_from_docs(docs_with_labels, voters)
    weights = _fit_classifier(docs, voters, label_model, max_examples)
    return ToxicityModel(voters, label_model, weights)


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` as a whole is toxic.

    Null texts are scored like empty ones, using only the intercept. Rows are scored independently,
    so duplicates and null ids are preserved, and empty input gives empty output. An existing
    ``score`` column is replaced; other columns pass through.
    """
    voters = model.voters
    weights_bc = docs.sparkSession.sparkContext.broadcast(model.weights)

    def score_batch(texts: pa.Array) -> tuple[np.ndarray]:
        _, rows, columns, values = _extract_features(texts, voters)
        return (
            sigmoid(
                _BASE_LOG_ODDS + np.bincount(rows, weights_bc.value[columns] * values)
            ),
        )

    return annotate(docs, "text", score_batch, "score double")
