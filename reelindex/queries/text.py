"""Queries that analyze and index document text."""

from dataclasses import replace
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from reelindex.functions.text import DEFAULT_STEPS, Analyzer
from reelindex.model import TOKENIZED_FIELDS
from reelindex.operators.analysis import (
    tokenize_on_word_boundaries,
    with_possessive_base,
    stem_vocabulary,
    tokens,
    vocabulary,
    remove_stop_words,
)
from reelindex.operators.documents import build_film_documents
from reelindex.operators.postings import (
    build_keyword_postings,
    compute_field_statistics,
    explode_people,
)
from reelindex.operators.spelling import suggest_corrections
from reelindex.plans.search_index import (
    SearchIndex,
    plan_reanalysis,
    build_sorted_postings,
    update_postings,
)
from reelindex.queries.documents import (
    BUILD_DOCUMENTS_SQL,
    CHANGED_DOCUMENTS_SQL,
    changed_documents,
)
from reelindex.queries.scratch import create_scratch_table, write_and_read_back
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_analyzer
from reelindex.workspace import make_unique_path

ENGLISH_STEMS_SQL = files(__package__).joinpath("english_stems.sql").read_text("utf-8")
RUSSIAN_STEMS_SQL = files(__package__).joinpath("russian_stems.sql").read_text("utf-8")


def read_stored_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents in ``data_dir``, partitioned for parallel text processing."""
    return ParquetTables(spark, data_dir).spread("movies")


def load_analyzer(spark: SparkSession, data_dir: str) -> Analyzer:
    """Build an analyzer with the stop words in ``data_dir``."""
    return read_analyzer(ParquetTables(spark, data_dir)["stop_words"])


def tokenize_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the id and text fields into lowercase tokens with their positions."""
    return tokens(read_stored_documents(spark, data_dir), TOKENIZED_FIELDS)


TOKENIZE_FIELDS_SQL = r"""
WITH fields AS (
    UNPIVOT (
        SELECT id AS document, [id] AS id, [title] AS title, [description] AS description,
               actors_names, writers_names, directors_names,
               [p.full_name FOR p IN actors] AS "actors.full_name",
               [p.full_name FOR p IN writers] AS "writers.full_name",
               [p.full_name FOR p IN directors] AS "directors.full_name"
        FROM movies
    ) ON * EXCLUDE (document) INTO NAME field VALUE texts
), texts AS (
    SELECT document, field, generate_subscripts(texts, 1) - 1 AS value_no,
           regexp_extract_all(unnest(texts), '[\pL\pN_][\pL\pM\pN_]*(?:[''’]\pL+)*') AS words
    FROM fields
)
SELECT document AS id, field, value_no::INT AS value_no,
       (generate_subscripts(words, 1) - 1)::INT AS pos, lower(unnest(words)) AS token
FROM texts
"""


def tokenize_word_boundaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize titles and descriptions on Unicode word boundaries, so ``3.14`` stays one token."""
    return tokenize_on_word_boundaries(read_stored_documents(spark, data_dir))


def drop_stopwords(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove English and Russian stop words from text field tokens, preserving position gaps."""
    return remove_stop_words(
        tokens(read_stored_documents(spark, data_dir)), load_analyzer(spark, data_dir)
    )


DROP_STOPWORDS_SQL = f"""
SELECT * FROM ({TOKENIZE_FIELDS_SQL}) WHERE field != 'id'
AND token NOT IN (SELECT word FROM stop_words WHERE lang IN ('english', 'russian'))
"""

VOCABULARY_SQL = f"""
SELECT token, count(DISTINCT id) AS docs, count(*) AS occurrences FROM ({TOKENIZE_FIELDS_SQL})
WHERE field != 'id' GROUP BY token
"""


def stem_english(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' English vocabulary with Porter stems."""
    vocabulary_df = vocabulary(read_stored_documents(spark, data_dir))
    return stem_vocabulary(vocabulary_df, load_analyzer(spark, data_dir), "english")


STEM_ENGLISH_SQL = f"""
WITH english_words AS (
    SELECT * FROM ({VOCABULARY_SQL}) WHERE regexp_matches(token, '[a-z]')
    AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'english')
)
SELECT token, stem, occurrences FROM english_words JOIN ({ENGLISH_STEMS_SQL}) USING (token)
"""


def stem_russian(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents' Russian vocabulary with Snowball stems."""
    vocabulary_df = vocabulary(read_stored_documents(spark, data_dir))
    return stem_vocabulary(vocabulary_df, load_analyzer(spark, data_dir), "russian")


STEM_RUSSIAN_SQL = f"""
WITH russian_words AS (
    SELECT * FROM ({VOCABULARY_SQL}) WHERE regexp_matches(token, '[а-яё]')
    AND token NOT IN (SELECT word FROM stop_words WHERE lang = 'russian')
)
SELECT token, stem, occurrences FROM russian_words JOIN ({RUSSIAN_STEMS_SQL}) USING (token)
"""


def strip_possessive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strip possessive suffixes from the vocabulary, showing which tokens share a base form."""
    return with_possessive_base(vocabulary(read_stored_documents(spark, data_dir)))


STRIP_POSSESSIVE_SQL = f"""
SELECT *, (sum(occurrences) OVER (PARTITION BY base))::BIGINT AS base_occurrences
FROM (
    SELECT token, regexp_replace(token, '[''’]s$', '') AS base, occurrences FROM ({VOCABULARY_SQL})
)
"""

# Maps each token in words (token) to its index term, dropping stop words. The possessive pattern
# is a format placeholder so that the step can be disabled.
TERMS_SQL = f"""
WITH english_words AS (
    SELECT DISTINCT token FROM words
    WHERE token NOT IN (SELECT word FROM stop_words WHERE lang = 'english')
), halfway AS (
    SELECT token AS original, regexp_replace(stem, '{{possessive}}', '') AS token
    FROM ({ENGLISH_STEMS_SQL})
), russian_words AS (
    SELECT DISTINCT token FROM halfway
    WHERE token NOT IN (SELECT word FROM stop_words WHERE lang = 'russian')
)
SELECT original AS token, stem AS term FROM halfway JOIN ({RUSSIAN_STEMS_SQL}) USING (token)
"""

DECLARED_TERMS_SQL = TERMS_SQL.format(possessive="[''’]s$")


def text_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the positional full-text index of the documents."""
    documents = ParquetTables(spark, data_dir)["movies"]
    return write_and_read_back(
        build_sorted_postings(documents, load_analyzer(spark, data_dir)),
        "text-postings",
    )


TEXT_POSTINGS_SQL = f"""
WITH words AS ({TOKENIZE_FIELDS_SQL})
SELECT field, if(field = 'id', token, terms.term) AS term, id, count(*) AS freq,
       list(struct_pack(value_no, pos) ORDER BY value_no, pos) AS places
FROM words LEFT JOIN ({DECLARED_TERMS_SQL}) AS terms USING (token)
WHERE field = 'id' OR terms.term IS NOT NULL GROUP BY 1, 2, 3
"""


def keyword_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the exact-match index of titles, genres and person ids."""
    return write_and_read_back(
        build_keyword_postings(ParquetTables(spark, data_dir)["movies"]),
        "keyword-postings",
    )


NESTED_ROWS_SQL = """
SELECT id, path, value_no, person.id AS person_id, person.full_name
FROM (
    SELECT id, path, (generate_subscripts(people, 1) - 1)::INT AS value_no, unnest(people) AS person
    FROM (UNPIVOT movies ON actors, writers, directors INTO NAME path VALUE people)
)
WHERE person IS NOT NULL
"""

KEYWORD_POSTINGS_SQL = f"""
SELECT * FROM (
    SELECT 'title.raw' AS field, title AS value, id FROM movies
    UNION SELECT 'genres', unnest(genres), id FROM movies
    UNION SELECT path || '.id', person_id, id FROM ({NESTED_ROWS_SQL})
)
WHERE value IS NOT NULL
"""


def nested_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each document's nested person arrays into one row per entry."""
    return explode_people(ParquetTables(spark, data_dir)["movies"])


def build_search_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a complete offline index from the catalogue and return its term dictionary."""
    index = SearchIndex(spark, make_unique_path(spark, "search-index"))
    index.build(
        build_film_documents(ParquetTables(spark, data_dir)),
        load_analyzer(spark, data_dir),
    )
    (terms,) = index.read("terms")
    return terms


BUILD_SEARCH_INDEX_SQL = f"""
WITH movies AS ({BUILD_DOCUMENTS_SQL})
SELECT field, term, count(*) AS doc_count, sum(freq)::BIGINT AS total_freq, max(freq) AS max_freq
FROM ({TEXT_POSTINGS_SQL}) WHERE field != 'id' GROUP BY field, term
"""


def sync_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index the stored documents, reindex only the changed ones, and return the postings diff."""
    analyzer = load_analyzer(spark, data_dir)
    postings = create_scratch_table(spark, "text-postings")
    postings.overwrite(
        build_sorted_postings(ParquetTables(spark, data_dir)["movies"], analyzer)
    )
    return update_postings(postings, changed_documents(spark, data_dir), analyzer)


SYNC_POSTINGS_SQL = f"""
WITH fresh AS ({CHANGED_DOCUMENTS_SQL})
SELECT field, term, id, coalesce(before.freq, 0) AS old_freq, coalesce(after.freq, 0) AS new_freq
FROM (SELECT * FROM ({TEXT_POSTINGS_SQL}) WHERE id IN (SELECT id FROM fresh)) AS before
FULL JOIN (WITH movies AS (FROM fresh) SELECT * FROM ({TEXT_POSTINGS_SQL})) AS after
    USING (field, term, id)
WHERE old_freq != new_freq
"""


def field_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute size and length statistics for each text field."""
    return compute_field_statistics(
        read_stored_documents(spark, data_dir), load_analyzer(spark, data_dir)
    )


FIELD_STATISTICS_SQL = f"""
SELECT field, count(DISTINCT id) AS docs,
       (SELECT count(*) FROM movies) - count(DISTINCT id) AS empty_docs,
       count(DISTINCT term) AS distinct_terms, count(term) AS postings,
       coalesce(sum(freq), 0)::BIGINT AS total_freq, sum(freq) / count(DISTINCT id) AS mean_length,
       coalesce(max(length), 0)::BIGINT AS max_length
FROM unnest(['title', 'description', 'actors_names', 'writers_names', 'directors_names',
             'actors.full_name', 'writers.full_name', 'directors.full_name']) AS fields (field)
LEFT JOIN (
    SELECT *, sum(freq) OVER (PARTITION BY field, id) AS length FROM ({TEXT_POSTINGS_SQL})
) USING (field)
GROUP BY field
"""


def analyzer_change_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tokens whose index term would change if possessives were stripped before stemming."""
    old_analyzer = load_analyzer(spark, data_dir)
    new_analyzer = replace(
        old_analyzer, steps=sorted(DEFAULT_STEPS, key=lambda step: step != "possessive")
    )
    return plan_reanalysis(
        read_stored_documents(spark, data_dir),
        old_analyzer,
        new_analyzer,
        create_scratch_table(spark, "reindex"),
    )


ANALYZER_CHANGE_IMPACT_SQL = f"""
WITH vocabulary AS (SELECT *, regexp_replace(token, '[''’]s$', '') AS base FROM ({VOCABULARY_SQL}))
SELECT vocabulary.token, before.term AS old_term, after.term AS new_term, docs, occurrences
FROM vocabulary
LEFT JOIN (WITH words AS (FROM vocabulary) FROM ({DECLARED_TERMS_SQL})) AS before USING (token)
LEFT JOIN (
    WITH words AS (SELECT base AS token FROM vocabulary) FROM ({TERMS_SQL.format(possessive="$")})
) AS after ON after.token = base
WHERE old_term IS DISTINCT FROM new_term
"""


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a correction for each rare word: the most frequent word at edit distance 1."""
    return suggest_corrections(read_stored_documents(spark, data_dir))
