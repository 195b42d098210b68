"""Machine learning queries that use the catalogue and documents to improve search."""

import logging

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators.documents import build_film_documents
from reelindex.operators.learning import (
    genre_accuracy,
    predict_genres,
    rating_error,
    predict_ratings,
)
from reelindex.operators.similarity import (
    extract_description_terms,
    find_similar_documents,
)
from reelindex.operators.themes import (
    find_similar_terms,
    assign_topics,
    build_term_vectors,
)
from reelindex.queries.scratch import create_scratch_table
from reelindex.queries.text import load_analyzer, read_stored_documents
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from reelindex.workspace import materialize

logger = logging.getLogger(__name__)

SCORE_SCHEMA = "measure string, value double, test_films bigint"


def similar_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five more-like-this matches per document by description similarity."""
    return find_similar_documents(
        read_stored_documents(spark, data_dir), load_analyzer(spark, data_dir)
    )


def _record_score(
    spark: SparkSession,
    scores: KeyedTable | None,
    metric: str,
    value: float | None,
    test_count: int,
) -> None:
    """Append a model metric to ``scores``, or to a new scratch table if none is given."""
    scores = scores or create_scratch_table(spark, "model-scores")
    scores.append(
        spark.createDataFrame([(metric, value, test_count)], SCORE_SCHEMA).coalesce(1)
    )
    logger.info(
        "%s %s on %d test films, kept in %s", metric, value, test_count, scores.path
    )


def suggest_genres(
    spark: SparkSession, data_dir: str, scores: KeyedTable | None = None
) -> DataFrame:
    """Predict each film's genre from its text and record the test accuracy in ``scores``."""
    predictions = materialize(predict_genres(ParquetTables(spark, data_dir)))
    _record_score(spark, scores, "genre_accuracy", *genre_accuracy(predictions))
    return predictions.drop("labels")


def estimate_ratings(
    spark: SparkSession, data_dir: str, scores: KeyedTable | None = None
) -> DataFrame:
    """Predict film ratings from genres and people and record the test error in ``scores``."""
    predictions = materialize(
        predict_ratings(build_film_documents(ParquetTables(spark, data_dir)))
    )
    _record_score(spark, scores, "rating_error", *rating_error(predictions))
    return predictions


def _load_description_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    return extract_description_terms(
        read_stored_documents(spark, data_dir), load_analyzer(spark, data_dir)
    )


def description_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document one topic learned from the descriptions, as a facet alongside genre."""
    return assign_topics(_load_description_terms(spark, data_dir))


def related_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each term's five most contextually similar terms as synonym candidates."""
    return find_similar_terms(
        build_term_vectors(_load_description_terms(spark, data_dir))
    )
