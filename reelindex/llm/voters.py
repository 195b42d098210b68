"""Cheap, noisy labelling functions for toxicity: built-in or learned lexicons, and regexes."""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import annotate, iter_text_slices
from reelindex.llm.words import Words, shingle_hashes, split_words
from reelindex.operators.skew import skew_join, top_n_per_group
from reelindex.workspace import stored


@dataclass(frozen=True)
class LexiconVoter:
    """Flags texts with enough words in ``terms``, truncating words to length ``stem`` if set."""

    name: str
    terms: Sequence[str]
    stem: int = 0
    min_hits: int = 1
    min_share: float = 0.0

    def vote(self, words: Words) -> np.ndarray:
        stemmed = pc.utf8_slice_codeunits(words.vocabulary, 0, self.stem or None)
        hits = words.per_text(
            np.asarray(pc.is_in(stemmed, pa.array(self.terms, stemmed.type)))
        )
        required_hits = self.min_share * words.per_text() if self.min_share else 0
        return hits >= np.maximum(self.min_hits, required_hits)


@dataclass(frozen=True)
class PatternVoter:
    """Flags texts that contain a match for an RE2 pattern."""

    name: str
    pattern: str

    def vote(self, words: Words) -> np.ndarray:
        return np.asarray(pc.match_substring_regex(words.texts, self.pattern))


Voter = LexiconVoter | PatternVoter

# Common abusive language in English, German, French and Spanish.
DEFAULT_VOTERS = (
    LexiconVoter(
        "insults", "idiot idiots moron morons imbecile loser losers jerk clown".split()
    ),
    LexiconVoter(
        "contempt", "stupid dumb pathetic worthless disgusting useless ugly".split()
    ),
    LexiconVoter("dehumanizing", "scum trash vermin filth parasite subhuman".split()),
    LexiconVoter(
        "profanity", "fuck fucking shit bullshit bitch asshole bastard".split()
    ),
    LexiconVoter(
        "german", "arschloch dummkopf trottel vollidiot abschaum versager".split()
    ),
    LexiconVoter(
        "french", "connard connasse crétin abruti salaud ordure imbécile".split()
    ),
    LexiconVoter(
        "spanish", "idiota imbécil estúpido gilipollas cabrón escoria pendejo".split()
    ),
    PatternVoter(
        "name_calling", r"(?i)you(?:'re| are) (?:such an?|nothing but|a piece of) "
    ),
    PatternVoter(
        "dismissal", r"(?i)shut up|get lost|go to hell|nobody (?:likes|wants) you"
    ),
    PatternVoter("threat", r"(?i)(?:kill|hurt|punch|strangle) you|hope you die"),
    PatternVoter(
        "masked_profanity", r"(?i)f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole"
    ),
    PatternVoter("shouting", r"[A-Z]{3,} [A-Z]{3,} [A-Z]{3,}!{2,}"),
)


def build_vote_matrix(voters: Sequence[Voter], words: Words) -> np.ndarray:
    """Return a boolean matrix with one row per text and one column per voter."""
    return (
        np.array([voter.vote(words) for voter in voters], bool)
        .reshape(-1, len(words.texts))
        .T
    )


def _truncate_to_stems(
    words: Words, stem_length: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Truncate words to ``stem_length``; return the terms and distinct (text, term) index pairs."""
    stemmed = pc.utf8_slice_codeunits(
        words.vocabulary, 0, stem_length or None
    ).dictionary_encode()
    return stemmed.dictionary, *words.distinct(stemmed.indices.to_numpy())


def _count_terms(
    batches: Iterable[pa.RecordBatch], stems: Sequence[int]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(lexicon, term, toxic, total)``: toxic and overall document frequencies per slice."""
    for batch in batches:
        is_toxic = np.asarray(batch["is_toxic"])
        for texts in iter_text_slices(batch["text"]):
            words = split_words(texts)
            for lexicon_id, stem_length in enumerate(stems):
                terms, rows, term_ids = _truncate_to_stems(words, stem_length)
                yield pa.record_batch(
                    {
                        "lexicon": np.full(len(terms), lexicon_id, np.int32),
                        "term": terms,
                        "toxic": np.bincount(
                            term_ids[is_toxic[rows]], minlength=len(terms)
                        ),
                        "total": np.bincount(term_ids, minlength=len(terms)),
                    }
                )
            is_toxic = is_toxic[len(texts) :]


def _distinct_terms(texts: pa.Array, stems: Sequence[int]) -> tuple[pa.Array]:
    """Return, for each text, one list of distinct truncated words per stem length."""
    words, term_lists = split_words(texts), []
    for stem_length in stems:
        terms, rows, term_ids = _truncate_to_stems(words, stem_length)
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        term_lists.append(pa.ListArray.from_arrays(offsets, terms.take(term_ids)))
    text_major_order = (
        np.arange(len(stems) * len(texts)).reshape(len(stems), -1).T.ravel()
    )
    offsets = np.arange(len(texts) + 1) * len(stems)
    return (
        pa.ListArray.from_arrays(
            offsets, pa.concat_arrays(term_lists).take(text_major_order)
        ),
    )


def _compute_minhash_sketches(texts: pa.Array) -> tuple[list[np.ndarray]]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (
        [np.unique(shingle_hashes(text, 5))[:4].astype(np.int64) for text in encoded],
    )


def _drop_near_duplicates(examples: DataFrame) -> DataFrame:
    """Deduplicate same-label texts whose bottom-4 MinHash sketches (5-word shingles) overlap."""
    distinct_examples = stored(
        examples.selectExpr("xxhash64(text, is_toxic) AS example", "is_toxic", "text")
        .distinct()
        .transform(annotate, "text", _compute_minhash_sketches, "sketch array<long>")
    )
    minhashes = distinct_examples.selectExpr(
        "example", "is_toxic", "explode(sketch) AS mark"
    )
    representatives = minhashes.groupBy("is_toxic", "mark").agg(
        F.expr("min(example) AS first")
    )
    duplicates = skew_join(minhashes, representatives, ["is_toxic", "mark"]).filter(
        "example != first"
    )
    return distinct_examples.join(
        stored(duplicates.select("example").distinct()), "example", "left_anti"
    )


def learn_lexicon_voters(
    examples: DataFrame, stems: Sequence[int] = (0, 3, 4, 5), max_terms: int = 5000
) -> list[LexiconVoter]:
    """Learn voters for the words and stems that predict toxicity in ``(text, is_toxic)`` rows.

    Near-duplicates are counted once. Rare, benign words can still appear only in toxic texts by
    chance, so each toxic text selects its two most predictive terms. A term is included if it is
    selected at least twice, or if it co-occurs with at least five distinct top-two pairs and those
    pairs outnumber the non-toxic texts containing it.

    Each lexicon has at most ``max_terms`` terms and produces two voters: one for any match, and a
    stricter one for multiple matches.
    """
    examples = _drop_near_duplicates(examples)
    # Labels are noisy and insults get quoted, so allow lower precision for frequent terms.
    min_precision = (
        1 + (examples.selectExpr("avg(int(is_toxic))").first()[0] or 0)
    ) / 2
    counts_schema = "lexicon int, term string, toxic long, total long"
    candidate_terms = (
        examples.selectExpr("is_toxic", "make_valid_utf8(text) AS text")
        .mapInArrow(partial(_count_terms, stems=stems), counts_schema)
        .groupBy("lexicon", "term")
        .agg(F.expr("sum(toxic) AS toxic"), F.expr("sum(total) AS total"))
        .filter(
            f"toxic >= 3 AND toxic >= if(toxic < 20, {max(min_precision, 0.9)}, {min_precision}) * total"
        )
    )
    extract_terms = partial(_distinct_terms, stems=stems)
    example_terms = (
        annotate(
            examples.filter("is_toxic"),
            "text",
            extract_terms,
            "terms array<array<string>>",
        )
        .selectExpr("example", "posexplode(terms) AS (lexicon, terms)")
        .selectExpr("example", "lexicon", "explode(terms) AS term")
        .transform(skew_join, candidate_terms, ["lexicon", "term"])
    )
    rank_window = (
        "PARTITION BY example, lexicon ORDER BY toxic / (total + 1) DESC, term"
    )
    unbounded_window = (
        f"OVER ({rank_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"
    )
    selected_terms = (
        example_terms.selectExpr(
            "*",
            f"row_number() OVER ({rank_window}) <= 2 AS is_named",
            f"xxhash64(first(term) {unbounded_window}, nth_value(term, 2) {unbounded_window}) AS explanation",
        )
        .groupBy("lexicon", "term", "toxic", "total")
        .agg(
            F.expr("count_if(is_named) AS named"),
            F.expr("count(DISTINCT explanation) AS ways"),
        )
        .filter("named >= 2 OR ways > greatest(4, total - toxic)")
    )
    lexicons = (
        top_n_per_group(selected_terms, ["lexicon"], ["toxic DESC", "term"], max_terms)
        .groupBy("lexicon")
        .agg(F.expr("sort_array(collect_list(term))"))
    )
    voters = []
    for lexicon_id, terms in sorted(lexicons.collect()):
        name = (
            f"learned_stems_{stems[lexicon_id]}"
            if stems[lexicon_id]
            else "learned_words"
        )
        voters.append(LexiconVoter(name, terms, stems[lexicon_id]))
        voters.append(
            LexiconVoter(f"many_{name}", terms, stems[lexicon_id], 2, min_share=0.005)
        )
    return voters
