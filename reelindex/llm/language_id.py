"""Language identification using multinomial naive Bayes over hashed character n-grams."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import annotate, concat_ranges, iter_text_slices
from reelindex.workspace import stored

UNDETERMINED = "und"

# Cap the broadcast log-probability matrix at 128 MB.
MAX_MODEL_CELLS = 1 << 25

_BLOCK_CHARS = 1 << 16
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_SPACE = np.uint32(ord(" "))


@dataclass(frozen=True)
class NgramHasher:
    """Hashes character n-grams of length 1 to ``max_order`` into ``2 ** bits`` buckets.

    Hashing is case-insensitive and treats non-letter ASCII characters as spaces.
    """

    max_order: int = 4
    bits: int = 17

    def blocks(
        self, texts: Iterable[str]
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the sparse n-gram count matrix in bounded-size ``(rows, starts, buckets)`` blocks.

        ``buckets`` has one row per n-gram order and one column per character. The columns for
        text ``rows[i]`` begin at ``starts[i]``. Long texts span multiple blocks.
        """
        rows, chunks, size = [], [], 0
        for row, text in enumerate(texts):
            padded = f" {text.lower()}{' ' * (self.max_order - 1)}"
            for offset in range(0, len(padded) - self.max_order + 1, _BLOCK_CHARS):
                rows.append(row)
                chunks.append(
                    padded[offset : offset + _BLOCK_CHARS + self.max_order - 1]
                )
                if (size := size + len(chunks[-1])) >= _BLOCK_CHARS:
                    yield np.array(rows), *self._hash(chunks)
                    rows, chunks, size = [], [], 0
        if rows:
            yield np.array(rows), *self._hash(chunks)

    def _hash(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        codes = np.frombuffer("".join(chunks).encode("utf-32-le"), np.uint32)
        codes = np.where(
            (codes < ord("a")) | ((codes > ord("z")) & (codes < 128)), _SPACE, codes
        )
        lengths = np.fromiter(map(len, chunks), np.int64)
        counts = lengths - self.max_order + 1
        positions = concat_ranges(np.cumsum(lengths) - lengths, counts)
        state = np.ones(len(positions), np.uint32)
        buckets = np.empty((self.max_order, len(positions)), np.intp)
        for order in range(self.max_order):
            state = (
                state ^ (state >> 15) ^ codes[order:].take(positions)
            ) * _HASH_MULTIPLIER
            buckets[order] = state >> (32 - self.bits)
        return np.cumsum(counts) - counts, buckets


@dataclass(frozen=True)
class LanguageModel:
    """Naive Bayes parameters: per-language log priors and ``log_probabilities[language, bucket]``."""

    languages: tuple[str, ...]
    log_priors: np.ndarray
    log_probabilities: np.ndarray
    hasher: NgramHasher


def _count_ngrams(
    batches: Iterable[pa.RecordBatch], hasher: NgramHasher
) -> Iterator[pa.RecordBatch]:
    """Yield per-partition ``(lang, bucket, count)`` totals.

    An extra bucket at the end holds the document count.
    """
    counts_by_lang = defaultdict(partial(np.zeros, (1 << hasher.bits) + 1, np.int64))
    for batch in batches:
        for lang in batch["lang"].unique():
            counts = counts_by_lang[lang.as_py()]
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["lang"], lang))
            ):
                counts[-1] += len(texts)
                for _, _, buckets in hasher.blocks(texts.to_pylist()):
                    counts += np.bincount(buckets.ravel(), minlength=len(counts))
    for lang, counts in counts_by_lang.items():
        seen = np.flatnonzero(counts)
        yield pa.record_batch(
            {"lang": [lang] * len(seen), "bucket": seen, "count": counts[seen]}
        )


def fit_language_model(
    docs: DataFrame, hasher: NgramHasher = NgramHasher(), smoothing: float = 0.001
) -> LanguageModel:
    """Fit a model on all rows with non-null ``lang`` and ``text``, including duplicates.

    ``smoothing`` is the fraction of each language's probability mass spread uniformly over all
    buckets. Unlike a pseudo-count, this does not favour languages with little training data.
    """
    labelled_df = docs.filter("lang IS NOT NULL AND text IS NOT NULL")
    counts_df = stored(
        labelled_df.selectExpr("lang", "make_valid_utf8(text) AS text")
        .mapInArrow(
            partial(_count_ngrams, hasher=hasher),
            "lang string, bucket long, count long",
        )
        .groupBy("lang", "bucket")
        .agg(F.expr("sum(count) AS count"))
    )
    max_languages = MAX_MODEL_CELLS >> hasher.bits
    lang_rows = (
        counts_df.filter(f"bucket = {1 << hasher.bits}")
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(lang_rows) > max_languages:
        raise ValueError(
            f"over {max_languages} languages: use a hasher with fewer bits"
        )

    languages = [row.lang for row in lang_rows]
    cells = counts_df.toArrow()
    counts = np.zeros((len(languages), (1 << hasher.bits) + 1))
    lang_indices = pc.index_in(
        cells["lang"], pa.array(languages, pa.string())
    ).to_numpy()
    counts[lang_indices, cells["bucket"].to_numpy()] = cells["count"].to_numpy()
    ngram_counts = counts[:, :-1]
    doc_counts = counts[:, -1]
    probs = ngram_counts / ngram_counts.sum(axis=1, keepdims=True)
    log_probs = np.log(
        (1 - smoothing) * probs + smoothing / ngram_counts.shape[1], dtype=np.float32
    )
    return LanguageModel(
        tuple(languages), np.log(doc_counts / doc_counts.sum()), log_probs, hasher
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``lang_pred``, the most likely language of the full ``text``, and its ``score``.

    The score is the posterior probability, with the log-likelihood divided by the number of n-gram
    orders because every order covers the same characters. Ties are broken by language name.

    Texts that are null or contain no letters get ``und`` with score 0, as do all texts if the model
    has no languages. Rows are scored independently, so duplicates and null ids are preserved and
    empty input gives empty output. Existing ``lang_pred`` and ``score`` columns are overwritten;
    other columns pass through.
    """
    log_probs_bc = docs.sparkSession.sparkContext.broadcast(model.log_probabilities)
    languages = np.array(model.languages)
    log_priors = model.log_priors
    hasher = model.hasher

    def predict(texts: pa.Array) -> tuple:
        if not len(languages):
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        strings = texts.to_pylist()
        logits = np.zeros((len(languages), len(strings)))
        for rows, starts, buckets in hasher.blocks(strings):
            for total, weights in zip(logits, log_probs_bc.value):
                total[rows] += np.add.reduceat(
                    weights.take(buckets).sum(0), starts, dtype=float
                )
        logits = logits / hasher.max_order + log_priors[:, None]
        score = 1 / np.exp(logits - logits.max(axis=0)).sum(axis=0)
        has_letter = np.array([any(map(str.isalpha, text)) for text in strings])
        return (
            np.where(has_letter, languages[logits.argmax(0)], UNDETERMINED),
            score * has_letter,
        )

    return annotate(docs, "text", predict, "lang_pred string, score double")
