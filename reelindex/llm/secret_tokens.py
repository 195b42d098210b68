"""Tokenization and feature extraction (shape, context and file type) for the secret tagger."""

from collections.abc import Iterator, Sequence
from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np

FEATURE_BITS = 18

# Maximum feature lookback, in tokens. Each text is padded with this many newlines.
_CONTEXT_WINDOW = 4

_LOWER, _UPPER, _DIGIT, _FOREIGN, _MARK, _NOT_HEX = (1 << bit for bit in range(6))
_LENGTH_BINS = np.digitize(np.arange(65), [2, 3, 5, 8, 12, 16, 20, 24, 32, 40, 64])
_SWITCH_BINS = np.digitize(np.arange(17), [1, 2, 3, 5, 8, 16])
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _build_char_classes() -> np.ndarray:
    """Map code points through General Punctuation to classes; the last entry covers the rest."""
    classes = np.full(0x2071, _FOREIGN, np.uint8)
    classes[:0xC0] = classes[0x2000:0x2070] = _MARK
    for characters, char_class in [
        (" \t\r\xa0", 0),
        (digits, _DIGIT),
        (ascii_lowercase, _LOWER | _NOT_HEX),
        (ascii_uppercase, _UPPER | _NOT_HEX),
        ("abcdef", _LOWER),
        ("ABCDEF", _UPPER),
    ]:
        classes[list(map(ord, characters))] = char_class
    return classes


_CHAR_CLASSES = _build_char_classes()


class Tokens:
    """Texts tokenized into one sequence of alphanumeric runs, single symbols and newlines.

    ``starts`` and ``ends`` are code point offsets into the concatenated texts, where text ``i``
    begins at ``origins[i]``. ``in_text`` is false for the padding tokens between texts.
    """

    def __init__(self, texts: Sequence[str]) -> None:
        pad = "\n" * _CONTEXT_WINDOW
        lengths = np.fromiter(map(len, texts), np.int64)
        self._texts = texts
        self._codes = np.frombuffer(
            f"{pad}{pad.join(texts)}{pad * 2}".encode("utf-32-le"), "u4"
        )
        self._classes = _CHAR_CLASSES.take(self._codes, mode="clip")
        in_token = self._classes != 0
        in_word = in_token & (self._classes != _MARK)
        self._continues = np.r_[False, in_word[1:] & in_word[:-1]]
        self.starts = np.flatnonzero(in_token & ~self._continues)
        self.ends = np.flatnonzero(in_token & ~np.roll(self._continues, -1)) + 1
        self.origins = np.cumsum(lengths + _CONTEXT_WINDOW) - lengths
        boundaries = np.searchsorted(self.starts, self.origins[1:])
        self.rows = np.repeat(
            np.arange(len(texts)), np.diff(np.r_[0, boundaries, len(self.starts)])
        )
        offsets = self.starts - self.origins[self.rows]
        self.in_text = (offsets >= 0) & (offsets < lengths[self.rows])

    def _words(self) -> np.ndarray:
        """Pack each token's first eight characters into an integer, ignoring ASCII case."""
        lowered = (
            np.minimum(self._codes, 128).astype(np.uint8)
            | (self._classes & _UPPER) << 4
        )
        byte_windows = np.ndarray(
            len(lowered), "<u8", lowered.tobytes() + bytes(7), strides=1
        )
        unused_bits = 64 - 8 * np.minimum(self.ends - self.starts, 8).astype(np.uint64)
        return (byte_windows[self.starts] << unused_bits >> unused_bits).view(np.int64)

    def _file_kinds(self) -> np.ndarray:
        """Return per-token flags: its text looks like code/config (1) or has "PRIVATE KEY" (2)."""
        syntax_counts = np.array([sum(map(text.count, "=:;{")) for text in self._texts])
        is_code = syntax_counts > 0.08 * np.bincount(
            self.rows[self.in_text], minlength=len(syntax_counts)
        )
        return (
            is_code + 2 * np.array(["PRIVATE KEY" in text for text in self._texts])
        )[self.rows]

    def _templates(self) -> Iterator[np.ndarray]:
        char_types = self._classes & ~np.uint8(_NOT_HEX)
        transitions = np.add.reduceat(
            self._continues & (char_types != np.roll(char_types, 1)), self.starts
        )
        classes = np.bitwise_or.reduceat(self._classes, self.starts).astype(np.int64)
        length_bin = _LENGTH_BINS.take(self.ends - self.starts, mode="clip")
        coarse_shape = (classes & ~_NOT_HEX) << 3 | _SWITCH_BINS.take(
            transitions, mode="clip"
        )
        shape = coarse_shape << 4 | length_bin

        # A chunk is a run of tokens delimited by whitespace, including newlines.
        is_newline = self._codes[self.starts] == ord("\n")
        continues_chunk = (
            (self.starts == np.roll(self.ends, 1))
            & ~is_newline
            & ~np.roll(is_newline, 1)
        )
        chunk_starts = np.flatnonzero(~continues_chunk)
        chunk_lengths = np.add.reduceat(self.ends - self.starts, chunk_starts)
        chunk_length_bin = _LENGTH_BINS.take(chunk_lengths, mode="clip")
        chunk_transition_bin = _SWITCH_BINS.take(
            np.add.reduceat(transitions, chunk_starts), mode="clip"
        )
        chunk_classes = np.bitwise_or.reduceat(classes, chunk_starts)
        chunk_ids = np.cumsum(~continues_chunk) - 1

        yield coarse_shape
        yield shape << 1 | (classes >= _NOT_HEX)
        yield (chunk_length_bin << 3 | chunk_transition_bin)[chunk_ids]
        yield (chunk_classes << 3 | chunk_transition_bin)[chunk_ids]
        yield coarse_shape << 2 | self._file_kinds()
        yield np.roll(shape, 1) << 1 | continues_chunk
        yield np.roll(shape << 1 | continues_chunk, -1)
        words = self._words()
        for shift in range(-2, _CONTEXT_WINDOW + 1):
            yield np.roll(words, shift)
        yield np.roll(words, 1) * 31 + continues_chunk
        yield words * 31 + 2 * continues_chunk + np.roll(continues_chunk, -1)

    def features(self) -> Iterator[np.ndarray]:
        """Yield, per template, each token's hashed feature index (below ``2 ** FEATURE_BITS``)."""
        for template_id, values in enumerate(self._templates()):
            hashes = values.view(np.uint64) * _HASH_MULTIPLIER + np.uint64(template_id)
            yield (
                (hashes ^ hashes >> 32) * _HASH_MULTIPLIER >> 64 - FEATURE_BITS
            ).view(np.int64)
