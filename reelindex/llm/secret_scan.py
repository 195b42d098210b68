"""Secret detection using regex rules, plus a sequence tagger for secrets the rules miss."""

import re
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import annotate
from reelindex.llm.corpus import bounded_sample
from reelindex.llm.crf import BEGIN, INSIDE, OUTSIDE, Crf, decode, fit_crf
from reelindex.llm.secret_examples import Example, generate_labelled_examples
from reelindex.llm.secret_tokens import FEATURE_BITS, Tokens

# Finding kind -> (regex, minimum length of its single capture group).
RULES = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    "access": (r"(AKIA[A-Z0-9]{12,})", 16),
    "hex": (r"([0-9a-f]{32,})", 32),
}
TAGGER_KIND = "tagged"

_PASSAGE_CHARS = 120
# Approximates log(0): far below any score the tagger's features can sum to.
_LOG_ZERO = -1e4


def fit_tagger(examples: Sequence[Example]) -> Crf:
    """Train the CRF tagger on texts with labelled secret spans."""
    tokens = Tokens([text for text, _ in examples])
    tags = np.full(len(tokens.starts), OUTSIDE)
    for text_offset, (_, spans) in zip(tokens.origins, examples):
        for start, end in np.searchsorted(
            tokens.starts, text_offset + np.array(spans, int)
        ):
            tags[start:end] = INSIDE
            tags[start] = BEGIN
    features = np.array(
        [feature[tokens.in_text] for feature in tokens.features()], np.int32
    )
    lengths = np.bincount(tokens.rows[tokens.in_text])
    return fit_crf(features, tags[tokens.in_text], lengths, 1 << FEATURE_BITS)


def fit_tagger_to_corpus(docs: DataFrame, max_examples: int = 2500) -> Crf:
    """Train the tagger on ``max_examples`` synthetic examples built from passages of ``docs``."""
    start_expr = (
        f"1 + pmod(xxhash64(text), greatest(length(text) - {_PASSAGE_CHARS}, 1))"
    )
    passages = (
        bounded_sample(docs.select("doc_id", "text"), max_examples, "doc_id", "text")
        .selectExpr(
            f"substr(make_valid_utf8(text), {start_expr}, {_PASSAGE_CHARS}) AS passage"
        )
        .filter(
            ~F.col("passage").rlike("|".join(pattern for pattern, _ in RULES.values()))
        )
    )
    return fit_tagger(
        generate_labelled_examples(
            sorted(row[0] for row in passages.collect()), max_examples
        )
    )


def tag_secrets(texts: Sequence[str], tagger: Crf) -> Iterator[tuple[int, int, int]]:
    """Return ``(text index, start, end)`` for each span the tagger predicts."""
    tokens = Tokens(texts)
    emissions = tagger.emissions(tokens.features())
    emissions[~tokens.in_text, BEGIN:] = _LOG_ZERO
    tags = decode(emissions, tagger.transitions)
    continues_span = (tags == INSIDE) & (np.roll(tags, 1) != OUTSIDE)
    first_tokens = np.flatnonzero((tags != OUTSIDE) & ~continues_span)
    last_tokens = np.flatnonzero((tags != OUTSIDE) & ~np.roll(continues_span, -1))
    rows = tokens.rows[first_tokens]
    spans = (
        np.array([tokens.starts[first_tokens], tokens.ends[last_tokens]])
        - tokens.origins[rows]
    )
    return zip(rows.tolist(), *spans.tolist())


def _find_secrets(texts: pa.Array, tagger: Crf) -> tuple[list[list[tuple]]]:
    strings = texts.to_pylist()
    findings = [[] for _ in strings]
    is_covered = [bytearray(len(text)) for text in strings]
    for kind, (pattern, min_length) in RULES.items():
        for row in np.flatnonzero(pc.match_substring_regex(texts, pattern)):
            for match in re.finditer(pattern, strings[row], re.ASCII):
                if len(match[1]) >= min_length:
                    findings[row].append((kind, *match.span()))
                    is_covered[row][match.start() : match.end()] = b"\1" * len(match[0])
    for row, start, end in tag_secrets(strings, tagger):
        if not all(is_covered[row][start:end]):
            findings[row].append((TAGGER_KIND, start, end))
    return ([sorted(spans, key=lambda span: span[1]) for spans in findings],)


def scan_secrets(docs: DataFrame, tagger: Crf) -> DataFrame:
    """Add a ``secrets`` column of ``(kind, start, end)``, with code point offsets into ``text``.

    Findings include every `RULES` match and every tagger span not fully covered by those matches.
    They are sorted by start offset, with ties broken by kind, rules first.

    Null or empty texts have no findings. Rows are scanned independently, so duplicates and null
    ids are preserved, and empty input gives empty output. An existing ``secrets`` column is
    replaced; other columns pass through.
    """
    schema = "secrets array<struct<kind: string, start: int, end: int>>"
    return annotate(docs, "text", partial(_find_secrets, tagger=tagger), schema)
