"""Build token tables and vocabularies from a document table.

Vocabulary jobs count tokens first. The count uses map-side aggregation, so even a word as common
as "the" is shuffled once per task and stemmed once.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions.stemming import english_stem, russian_stem
from reelindex.functions.text import Analyzer, raw_tokens, without_possessive
from reelindex.functions.word_boundaries import split_on_word_boundaries
from reelindex.model import TEXT_FIELDS
from reelindex.operators.frames import with_computed_columns
from reelindex.operators.skew import skew_join

Fields = Mapping[str, str]

# Maps each language to the regex that selects its tokens and to its stemmer.
_STEMMERS = {"english": ("[a-z]", english_stem), "russian": ("[а-яё]", russian_stem)}


def select_text_fields(*names: str) -> Fields:
    """Return the subset of `TEXT_FIELDS` with the given names."""
    return {name: TEXT_FIELDS[name] for name in names}


def unpivot_fields(documents: DataFrame, fields: Fields) -> DataFrame:
    """Unpivot to one row per document and field, with the field's values in the ``texts`` array."""
    stack_args = ", ".join(f"'{name}', {expr}" for name, expr in fields.items())
    return documents.selectExpr(
        "id", f"stack({len(fields)}, {stack_args}) AS (field, texts)"
    )


def tokens(documents: DataFrame, fields: Fields = TEXT_FIELDS) -> DataFrame:
    """Return one ``(id, field, value_no, pos, token)`` row per lowercased token."""
    return (
        unpivot_fields(documents, fields)
        .selectExpr("id", "field", "posexplode(texts) AS (value_no, text)")
        .selectExpr(
            "id",
            "field",
            "value_no",
            f"posexplode({raw_tokens('text')}) AS (pos, token)",
        )
        .withColumn("token", F.expr("lower(token)"))
    )


def tokenize_on_word_boundaries(documents: DataFrame) -> DataFrame:
    """Split titles and descriptions on Unicode word boundaries into ``(id, field, pos, token)``."""
    texts = unpivot_fields(documents, select_text_fields("title", "description"))
    tokens_expr = f"posexplode({split_on_word_boundaries('texts[0]')}) AS (pos, token)"
    return texts.selectExpr("id", "field", tokens_expr).withColumn(
        "token", F.expr("lower(token)")
    )


def remove_stop_words(token_rows: DataFrame, analyzer: Analyzer) -> DataFrame:
    """Drop tokens found in either stop word list, preserving the remaining tokens' positions."""
    return token_rows.filter(f"NOT {analyzer.is_stop_word('token')}")


def vocabulary(documents: DataFrame) -> DataFrame:
    """Return ``(token, occurrences)`` counts across all text fields."""
    return tokens(documents).groupBy("token").agg(F.expr("count(*) AS occurrences"))


def stem_vocabulary(vocab: DataFrame, analyzer: Analyzer, language: str) -> DataFrame:
    """Filter a `vocabulary` to one language, drop its stop words and add each token's stem."""
    pattern, stem = _STEMMERS[language]
    is_stop_word = analyzer.is_stop_word("token", [language])
    language_vocab = vocab.filter(f"token RLIKE '{pattern}' AND NOT {is_stop_word}")
    return language_vocab.selectExpr("token", f"{stem('token')} AS stem", "occurrences")


def with_possessive_base(vocab: DataFrame) -> DataFrame:
    """Add each token's non-possessive ``base`` and that base's total count to a `vocabulary`.

    At most three tokens can share a base.
    """
    with_base = vocab.selectExpr(
        "token", f"{without_possessive('token')} AS base", "occurrences"
    )
    return with_base.selectExpr(
        "*", "sum(occurrences) OVER (PARTITION BY base) AS base_occurrences"
    )


def find_changed_terms(vocab: DataFrame, old: Analyzer, new: Analyzer) -> DataFrame:
    """Return the `vocabulary` rows on which two analyzers differ, with the old and new terms."""
    with_terms = with_computed_columns(
        vocab, old_term=old.term("token"), new_term=new.term("token")
    )
    return with_terms.filter("NOT old_term <=> new_term")


def find_documents_with_tokens(documents: DataFrame, vocab: DataFrame) -> DataFrame:
    """Return the distinct ``(id, token)`` pairs for the tokens in ``vocab``."""
    document_tokens = tokens(documents).select("id", "token")
    return skew_join(
        document_tokens, vocab.select("token"), "token", "left_semi"
    ).distinct()
