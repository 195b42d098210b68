"""Licence detection by matching word bigrams against templates using the Dice coefficient.

Dice is twice the shared bigram count divided by the combined bigram count. To reach threshold ``t``
against a template of ``n`` bigrams, a passage must share at least ``n * t / (2 - t)`` bigrams and
contain at most ``n * (2 - t) / t``. These bounds prune most templates for each document, and most
passages for the remaining templates.
"""

from collections import Counter
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from reelindex.llm.batches import annotate, concat_ranges
from reelindex.llm.license_templates import Template, common_templates
from reelindex.llm.words import Words, split_words

# Spelling variants to normalize before matching.
_CANONICAL_SPELLINGS = {
    "licence": "license",
    "licenced": "licensed",
    "sublicence": "sublicense",
    "noderivs": "noderivatives",
    "v": "version",
    "ver": "version",
    "https": "http",
}
_EPSILON = 1e-9


class _TemplateMatcher:
    """Matches texts to licence templates using an inverted index from bigram to template."""

    def __init__(self, templates: Sequence[Template], threshold: float) -> None:
        self.templates = templates
        self.threshold = threshold
        words = split_words(
            pa.array([template.text for template in templates], pa.string())
        )
        vocab = sorted(
            {
                *words.vocabulary.to_pylist(),
                *_CANONICAL_SPELLINGS,
                *_CANONICAL_SPELLINGS.values(),
            }
        )
        word_to_id = {word: i for i, word in enumerate(vocab)}
        self.known = pa.array(vocab)
        self.numbers = np.array(
            [*(word_to_id[_CANONICAL_SPELLINGS.get(w, w)] for w in vocab), len(vocab)]
        )

        positions, bigrams = self._bigrams(words)
        template_ids = words.rows[positions]
        self.bigrams, self.owners = np.unique([bigrams, template_ids], axis=1)
        self.counts = [
            Counter(bigrams[template_ids == i].tolist()) for i in range(len(templates))
        ]
        self.sizes = np.bincount(template_ids, minlength=len(templates))
        self.least = np.ceil(
            self.sizes * threshold / (2 - threshold) - _EPSILON
        ).astype(int)
        self.most = np.floor(
            self.sizes * (2 - threshold) / threshold + _EPSILON
        ).astype(int)

    def _bigrams(self, words: Words) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and ids of bigrams with both words in the template vocabulary."""
        vocab_indices = pc.index_in(words.vocabulary, self.known).fill_null(
            len(self.known)
        )
        word_ids = self.numbers[vocab_indices.to_numpy()][words.codes]
        in_vocab = word_ids < len(self.known)
        positions = np.flatnonzero(
            in_vocab[:-1] & in_vocab[1:] & (words.rows[:-1] == words.rows[1:])
        )
        return (
            positions,
            word_ids[positions] * len(self.known) + word_ids[positions + 1],
        )

    def _passages(
        self, template_id: int, positions: np.ndarray, bigrams: np.ndarray
    ) -> Iterator[tuple]:
        """Yield the best passage starting at each shared bigram, if it meets the threshold.

        Each result is ``(dice, shared bigram count, first word index, last word index)``.
        """
        size = self.sizes[template_id]
        stops = np.searchsorted(positions, positions + self.most[template_id])
        for first in np.flatnonzero(
            stops - np.arange(len(positions)) >= self.least[template_id]
        ):
            remaining = dict(self.counts[template_id])
            overlap = 0
            best = (0,)
            window = slice(first, stops[first])
            for last, bigram in zip(
                positions[window].tolist(), bigrams[window].tolist()
            ):
                if remaining[bigram]:
                    remaining[bigram] -= 1
                    overlap += 1
                    dice = 2 * overlap / (size + last - positions[first] + 1)
                    best = max(best, (dice, overlap, positions[first], last + 1))
            if best[0] >= self.threshold - _EPSILON:
                yield best

    def __call__(self, texts: pa.Array) -> tuple[list[list[tuple]]]:
        words = split_words(texts)
        positions, bigrams = self._bigrams(words)
        posting_starts = np.searchsorted(self.bigrams, bigrams)
        posting_counts = (
            np.searchsorted(self.bigrams, bigrams, "right") - posting_starts
        )
        positions = positions.repeat(posting_counts)
        bigrams = bigrams.repeat(posting_counts)
        pairs = (
            self.owners[concat_ranges(posting_starts, posting_counts)] * len(texts)
            + words.rows[positions]
        )
        order = pairs.argsort(kind="stable")
        pairs, starts, hits = np.unique(
            pairs[order], return_index=True, return_counts=True
        )
        is_candidate = hits >= self.least[pairs // len(texts)]

        passages = []
        for pair, start, count in np.c_[pairs, starts, hits][is_candidate]:
            template_id = pair // len(texts)
            indices = order[start : start + count]
            for dice, overlap, first, last in self._passages(
                template_id, positions[indices], bigrams[indices]
            ):
                passages.append((-dice * overlap, first, template_id, last, dice))

        matches = [[] for _ in range(len(texts))]
        is_matched = np.zeros(len(words.rows), bool)
        for _, first, template_id, last, dice in sorted(passages):
            if not is_matched[first : last + 1].any():
                is_matched[first : last + 1] = True
                match = (
                    *self.templates[template_id][:2],
                    dice,
                    words.starts[first],
                    words.ends[last],
                )
                matches[words.rows[first]].append(match)
        return (matches,)


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    threshold: float = 0.85,
) -> DataFrame:
    """Add ``licenses``, an array of ``(license, category, dice, start, end)`` matches in ``text``.

    The full text is scanned, ignoring case, punctuation, comment markers and line breaks. Offsets
    are in code points. Matches are ranked by Dice times shared bigram count, descending, and any
    that overlap a higher-ranked match are dropped. Ties are broken by position, then template order.

    Null or empty texts have no matches. Rows are scanned independently, so duplicates and null ids
    are preserved and empty input gives empty output. An existing ``licenses`` column is
    overwritten; other columns pass through.
    """
    matcher = _TemplateMatcher(
        common_templates() if templates is None else templates, threshold
    )
    match_schema = (
        "license: string, category: string, dice: double, start: int, end: int"
    )
    return annotate(docs, "text", matcher, f"licenses array<struct<{match_schema}>>")
