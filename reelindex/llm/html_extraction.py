"""Extract a page's main text as its maximum-scoring subsequence (Pasternack and Roth, 2009).

Words score positively and tags negatively, so the best region of a page has a high text-to-markup
ratio. Weights are learned from labelled pages. A token's weight is a product of one positive factor
per feature, so training can never flip the sign of its score.
"""

import math
from collections.abc import Mapping
from functools import cache, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import annotate, concat_ranges
from reelindex.llm.corpus import bounded_sample
from reelindex.llm.html_tokens import (
    INLINE_TAGS,
    PARAGRAPH_TAGS,
    Token,
    render,
    tokenize,
)
from reelindex.workspace import stored

# Maps each feature to the logarithm of its factor.
Weights = Mapping[str, float]

_EPOCHS = 8
_LEARNING_RATE = 0.1


def find_best_region(scores: np.ndarray) -> tuple[int, int]:
    """Return ``(start, end)`` of the first maximum-sum subarray; empty if no score is positive."""
    prefix_sums = np.concatenate([[0], scores.cumsum()])
    end = (prefix_sums - np.minimum.accumulate(prefix_sums)).argmax()
    return int(prefix_sums[: end + 1].argmin()), int(end)


def _prior_probability(kind: str) -> float:
    """Return the prior probability that a token of this kind is part of the main text."""
    if not kind.startswith("<"):
        return 0.9 if kind in PARAGRAPH_TAGS else 0.05 if kind == "link" else 0.5
    name = kind.strip("</>")
    return (
        0.7
        if name == "a"
        else 0.9 if name in INLINE_TAGS or name in PARAGRAPH_TAGS else 0.1
    )


def _log_factor(kind: str, probability: float) -> float:
    """Return the log of the main-text probability for words, or of its surprisal for tags."""
    return math.log(-math.log(probability) if kind.startswith("<") else probability)


def _token_signatures(tokens: list[Token]) -> list[str]:
    """Return the signature that determines each token's weight: kind, container and page zone."""
    default_zone = "outside" if any(any(token.landmarks) for token in tokens) else ""
    return [
        f"{kind} {container} {'article' if article else 'main' if main else default_zone}"
        for kind, container, (article, main), _, _ in tokens
    ]


def _signature_features(signature: str) -> tuple[str, str, str]:
    kind, container, zone = signature.split(" ")
    category = "tags" if kind.startswith("<") else "words"
    return kind, f"{category} in .{container}", f"{category} in {zone}"


def _signed_token_counts(tokens: list[Token]) -> list[int]:
    return [-1 if token.words is None else token.words for token in tokens]


def _extract_landmark_text(html: str) -> str | None:
    tokens = tokenize(html)
    for landmark in range(2):
        landmark_tokens = [token for token in tokens if token.landmarks[landmark]]
        if (
            len({token.landmarks[landmark] for token in landmark_tokens if token.words})
            == 1
        ):
            return render(landmark_tokens)
    return None


def auto_label_pages(pages: DataFrame, max_pages: int = 1000) -> DataFrame:
    """Derive ``(html, text)`` labels from the semantic markup of up to ``max_pages`` sampled pages.

    The text comes from a single ``article`` element, falling back to a single ``main`` element.
    Pages with neither are dropped.
    """
    sample = bounded_sample(
        pages.select("page_id", "html"), max_pages, "page_id", "html"
    )
    labelled = annotate(
        sample,
        "html",
        lambda htmls: [list(map(_extract_landmark_text, htmls.to_pylist()))],
        "text string",
    )
    return stored(labelled.select("html", "text").dropna())


def _align_text(html: str, text: str) -> tuple | None:
    """Return token signatures, signed counts and the token span of ``text``; None if not found."""
    tokens = tokenize(html)
    target = "".join(text.split())
    token_texts = ["".join((token.text or "").split()) for token in tokens]
    if not target or (offset := "".join(token_texts).find(target)) < 0:
        return None
    start, last = np.searchsorted(
        np.cumsum(list(map(len, token_texts))), [offset + 1, offset + len(target)]
    )
    return (
        _token_signatures(tokens),
        _signed_token_counts(tokens),
        int(start),
        int(last) + 1,
    )


def _train_perceptron(pages: pa.Table) -> Weights:
    """Train a structured perceptron, initialized from each token kind's main-text frequency.

    For tokens missing from the predicted region, an update raises word factors and lowers tag
    factors. For wrongly included tokens, it does the opposite.
    """
    encoded = pc.list_flatten(pages["signatures"]).combine_chunks().dictionary_encode()
    names, feature_ids = np.unique(
        list(map(_signature_features, encoded.dictionary.to_pylist())), False, True
    )
    features = feature_ids[encoded.indices]
    signed_counts = pc.list_flatten(pages["amounts"]).to_numpy()
    offsets = np.r_[0, np.cumsum(pc.list_value_length(pages["amounts"]))]
    starts = pages["start"].to_numpy()
    ends = pages["end"].to_numpy()

    main_indices = concat_ranges(offsets[:-1] + starts, ends - starts)
    total_counts = np.bincount(features[:, 0], abs(signed_counts), len(names))
    main_counts = np.bincount(
        features[main_indices, 0], abs(signed_counts[main_indices]), len(names)
    )
    log_factors = np.zeros(len(names))
    for kind in np.unique(features[:, 0]):
        probability = (main_counts[kind] + _prior_probability(names[kind])) / (
            total_counts[kind] + 1
        )
        log_factors[kind] = _log_factor(names[kind], probability)

    for epoch in range(1, _EPOCHS + 1):
        for page_start, page_end, start, end in zip(offsets, offsets[1:], starts, ends):
            scores = signed_counts[page_start:page_end] * np.exp(
                log_factors[features[page_start:page_end]].sum(axis=1)
            )
            residuals = np.zeros(len(scores))
            residuals[start:end] += 1
            residuals[slice(*find_best_region(scores))] -= 1
            if (errors := residuals * scores).any():
                update = np.bincount(
                    features[page_start:page_end].ravel(), errors.repeat(3), len(names)
                )
                log_factors += _LEARNING_RATE / epoch * np.sign(update)
    return dict(zip(names.tolist(), log_factors.tolist()))


def fit_extractor(
    labelled: DataFrame, max_pages: int = 1000, max_tokens: int = 5000
) -> Weights:
    """Learn weights from ``(html, text)`` pages labelled with their main text.

    Uses at most ``max_pages`` pages. Pages are skipped if they exceed ``max_tokens`` tokens, or if
    their text is null, empty or not a contiguous span of the page. If none remain, the result is
    empty and extraction falls back to default weights.
    """
    schema = "signatures array<string>, amounts array<int>, start int, end int"
    align_udf = F.udf(_align_text, schema, useArrow=True)
    sample = bounded_sample(labelled.select("html", "text").dropna(), max_pages, "html")
    pages = (
        sample.select(
            F.xxhash64("html").alias("key"),
            F.inline(F.array(align_udf("html", "text"))),
        )
        .filter(F.size("amounts").between(1, max_tokens))
        .toArrow()
    )
    return _train_perceptron(pages.sort_by("key")) if len(pages) else {}


def _extract_batch(htmls: pa.Array, weights: Weights) -> tuple[list[str]]:
    @cache
    def compute_factor(signature: str) -> float:
        kind, *context_features = _signature_features(signature)
        kind_weight = weights.get(kind, _log_factor(kind, _prior_probability(kind)))
        return math.exp(
            kind_weight + sum(weights.get(feature, 0) for feature in context_features)
        )

    def extract_text(html: str) -> str:
        tokens = tokenize(html)
        scores = np.multiply(
            _signed_token_counts(tokens),
            list(map(compute_factor, _token_signatures(tokens))),
        )
        return render(tokens[slice(*find_best_region(scores))])

    return (list(map(extract_text, htmls.to_pylist())),)


def extract_main_text(pages: DataFrame, weights: Weights) -> DataFrame:
    """Add ``text``: the highest-scoring region of the full ``html``, decoded, one line per block.

    Boilerplate such as menus, adverts, forms and comments is excluded even inside that region. Ties
    resolve to the first region, and malformed markup is parsed leniently.

    A null or empty page, or one without words, produces an empty text. Rows are processed
    independently, so duplicates and null ids are preserved, and empty input produces empty output.
    An existing ``text`` column is replaced; other columns pass through.
    """
    return annotate(
        pages, "html", partial(_extract_batch, weights=weights), "text string"
    )
