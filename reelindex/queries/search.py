"""Queries that search the stored documents. The default searches are examples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators.analysis import select_text_fields
from reelindex.operators.postings import analyze_fields, build_postings, filter_terms
from reelindex.operators.search import (
    PERSON_NAME_FIELDS,
    PROSE_FIELDS,
    RANKED_FIELDS,
    Searches,
    get_top_rated_by_genre,
    compute_genre_facets,
    match_person_names,
    match_phrases,
    rank_by_bm25,
)
from reelindex.queries.text import load_analyzer, read_stored_documents
from reelindex.sources.parquet import ParquetTables
from reelindex.workspace import materialize

RANKED_SEARCHES = (
    "The Running Dogs",
    "secret island",
    "новые книги",
    "Orvel Taskany",
    "the and",
)
PHRASE_SEARCHES = (
    "secret of the island",
    "running dogs",
    "тайна старого города",
    "книги и фильмы",
)
PERSON_SEARCHES = ("Orvel Taskany", "Orvel Brindow", "Велмира Долвинская")
FACET_SEARCHES = ("secret island", "family war", "новые книги")


def _scan_for_search_terms(
    spark: SparkSession, data_dir: str, queries: Sequence[str], fields: Sequence[str]
) -> tuple[DataFrame, Searches]:
    """Analyze the fields without a stored index, keeping only terms the queries can match."""
    analyzer = load_analyzer(spark, data_dir)
    searches = Searches.analyze(spark, queries, analyzer)
    analyzed = analyze_fields(
        read_stored_documents(spark, data_dir), analyzer, select_text_fields(*fields)
    )
    return filter_terms(analyzed, searches.terms), searches


def search_ranked(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = RANKED_SEARCHES
) -> DataFrame:
    """Return the top ten documents per query by BM25 over title, description and actors."""
    analyzed, searches = _scan_for_search_terms(spark, data_dir, queries, RANKED_FIELDS)
    analyzed = materialize(analyzed)
    return rank_by_bm25(build_postings(analyzed), analyzed, searches)


def search_phrase(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = PHRASE_SEARCHES
) -> DataFrame:
    """Find phrase matches in titles and descriptions, ignoring case and inflection."""
    analyzed, searches = _scan_for_search_terms(spark, data_dir, queries, PROSE_FIELDS)
    return match_phrases(build_postings(analyzed), searches)


def search_nested_person(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = PERSON_SEARCHES
) -> DataFrame:
    """Search films by person name, distinguishing single-person from cross-person matches."""
    analyzed, searches = _scan_for_search_terms(
        spark, data_dir, queries, PERSON_NAME_FIELDS
    )
    return match_person_names(
        build_postings(analyzed), ParquetTables(spark, data_dir)["movies"], searches
    )


def search_facets(
    spark: SparkSession, data_dir: str, queries: Sequence[str] = FACET_SEARCHES
) -> DataFrame:
    """Aggregate all hits for each query into genre and rating facets for a filter panel."""
    analyzed, searches = _scan_for_search_terms(spark, data_dir, queries, PROSE_FIELDS)
    return compute_genre_facets(
        build_postings(analyzed), ParquetTables(spark, data_dir)["movies"], searches
    )


def top_rated_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fifty top-rated documents for each genre's landing page."""
    return get_top_rated_by_genre(ParquetTables(spark, data_dir)["movies"])


TOP_RATED_BY_GENRE_SQL = """
SELECT genre,
       (row_number() OVER (PARTITION BY genre ORDER BY rating DESC, title NULLS LAST, id))::INT
           AS position,
       id, title, rating
FROM (SELECT DISTINCT unnest(genres) AS genre, id, title, rating FROM movies)
WHERE genre IS NOT NULL AND isfinite(rating) QUALIFY position <= 50
"""
