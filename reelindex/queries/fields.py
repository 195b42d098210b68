"""Queries that apply one normalization rule to a whole table, to show its effect."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.functions import arrays, documents, times
from reelindex.model import NAME_FIELDS, PEOPLE_FIELDS, ROOT_TABLE
from reelindex.sources.parquet import ParquetTables

_LIST_FIELDS = ("genres", *NAME_FIELDS, *PEOPLE_FIELDS)


def lower_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the stored documents' genres, keeping any resulting duplicates."""
    movies = ParquetTables(spark, data_dir)["movies"]
    return movies.selectExpr("id", f"{arrays.lower_each('genres')} AS genres")


LOWER_ARRAY_SQL = "SELECT id, [lower(name) FOR name IN genres] AS genres FROM movies"


def empty_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored documents' array fields, replacing empty arrays with null."""
    movies = ParquetTables(spark, data_dir)["movies"]
    return movies.selectExpr(
        "id", *(f"{arrays.null_if_empty(f)} AS {f}" for f in _LIST_FIELDS)
    )


EMPTY_TO_NULL_SQL = "SELECT id, {} FROM movies".format(
    ", ".join(
        f"if(len({field}) > 0, {field}, NULL) AS {field}" for field in _LIST_FIELDS
    )
)


def person_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase the stored documents' person names in all roles, leaving ids unchanged."""
    movies = ParquetTables(spark, data_dir)["movies"]
    return movies.selectExpr(
        "id", *(f"{documents.lower_names(f)} AS {f}" for f in PEOPLE_FIELDS)
    )


PERSON_STRUCTS_SQL = "SELECT id, {} FROM movies".format(
    ", ".join(
        "[if(p IS NULL, NULL, struct_pack(id := p.id, full_name := lower(p.full_name)))"
        f" FOR p IN {field}] AS {field}"
        for field in PEOPLE_FIELDS
    )
)


def pluck_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the three name lists from each stored document's person structs."""
    name_exprs = (
        f"{documents.extract_names(field)} AS {field}_names" for field in PEOPLE_FIELDS
    )
    return person_structs(spark, data_dir).selectExpr("id", *name_exprs)


PLUCK_NAMES_SQL = "SELECT id, {} FROM movies".format(
    ", ".join(
        f"nullif([lower(p.full_name) FOR p IN {field} IF p.full_name IS NOT NULL], [])"
        f" AS {field}_names"
        for field in PEOPLE_FIELDS
    )
)


def normalize_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each film's rating as a double, or null if it is unrated."""
    films = ParquetTables(spark, data_dir)[ROOT_TABLE]
    return films.selectExpr("id", f"{documents.known_rating('rating')} AS rating")


NORMALIZE_RATING_SQL = "SELECT id, nullif(rating, 0)::DOUBLE AS rating FROM filmwork"


def key_name_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each person as the ``(id, full_name)`` struct nested in documents."""
    people = ParquetTables(spark, data_dir)["person"]
    return people.selectExpr(
        "id", f"{documents.person_struct('id', 'full_name')} AS person"
    )


KEY_NAME_PAIR_SQL = "SELECT id, struct_pack(id, full_name) AS person FROM person"


def document_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serialize each stored document as one JSON line, preserving field order and nulls."""
    movies = ParquetTables(spark, data_dir)["movies"]
    return movies.selectExpr("id", f"{documents.document_json()} AS source_line")


def mark_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each film's ``updated_at`` as the watermark string used in state files."""
    films = ParquetTables(spark, data_dir)[ROOT_TABLE]
    return films.selectExpr("id", f"{times.mark_text('updated_at')} AS mark_text")


MARK_TEXT_SQL = """
SELECT id, regexp_replace(strftime(updated_at, '%Y-%m-%d %H:%M:%S.%f'), '[.]000000$', '')
           AS mark_text
FROM filmwork
"""
