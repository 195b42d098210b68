"""Tokenize a batch of texts into flat arrays for vectorized processing without Python loops."""

from dataclasses import dataclass
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh64_intdigest

_SEED = 42


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words for a batch of texts.

    Word ``i`` is ``vocabulary[codes[i]]`` and spans ``starts[i]:ends[i]`` of text ``rows[i]``.
    """

    texts: pa.Array
    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def per_text(self, vocabulary_mask: np.ndarray | None = None) -> np.ndarray:
        """Count the words in each text, optionally only those selected by ``vocabulary_mask``."""
        rows = (
            self.rows
            if vocabulary_mask is None
            else self.rows[vocabulary_mask[self.codes]]
        )
        return np.bincount(rows, minlength=len(self.texts))

    def distinct(self, term_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the distinct (text index, term id) pairs, given an id per vocabulary entry."""
        size = int(term_ids.max(initial=0)) + 1
        pairs = np.sort(self.rows * size + term_ids[self.codes])
        return np.divmod(pairs[np.diff(pairs, prepend=-1) > 0], size)


def split_words(texts: pa.Array) -> Words:
    """Split texts into lowercase runs of Unicode letters, marks and digits.

    Offsets are measured in code points.
    """
    normalized = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM\pN ]", " ")
    tokens = pc.split_pattern(normalized, " ")
    rows = tokens.value_parent_indices().to_numpy()
    lengths = pc.utf8_length(tokens.values).to_numpy()
    offsets = np.r_[0, np.cumsum(lengths + 1)]
    starts = offsets[:-1] - offsets[tokens.offsets.to_numpy()][rows]
    is_word = lengths > 0
    encoded = tokens.values.filter(is_word).dictionary_encode()
    spans = starts[is_word], (starts + lengths)[is_word]
    return Words(
        texts, encoded.dictionary, encoded.indices.to_numpy(), rows[is_word], *spans
    )


def shingle_hashes(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the XXH64 hash of each shingle of ``shingle_words`` consecutive words.

    If the text has fewer words, they form a single shingle. Words are split on ASCII whitespace
    and joined with spaces, and only A-Z are lowercased.
    """
    words = text.lower().split()
    shifted = (
        islice(words, offset, None) for offset in range(min(shingle_words, len(words)))
    )
    return np.fromiter(
        map(xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)), "u8"
    )
