"""Queries that build search documents and expose each intermediate stage."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.model import ROOT_TABLE
from reelindex.operators.changes import get_affected_ids
from reelindex.operators.documents import (
    build_film_documents,
    join_films_with_credits,
    join_films_with_genres,
    collect_genres_per_film,
    denormalize_films,
    nest_credits,
    build_pending_documents,
    collect_people_per_film,
    get_role_links,
    to_documents,
)
from reelindex.operators.other_roots import (
    build_genre_documents,
    build_person_documents,
)
from reelindex.operators.selection import rows_with_keys
from reelindex.queries.changes import DISTINCT_ROOTS_SQL, get_pending_changes
from reelindex.queries.scratch import write_and_read_back
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_sync_marks
from reelindex.workspace import stored


def restrict_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film rows affected by pending changes, dropping ids with no matching film."""
    tables = ParquetTables(spark, data_dir)
    affected_ids = stored(get_affected_ids(tables, stored(get_pending_changes(tables))))
    return rows_with_keys(tables, ROOT_TABLE, affected_ids)


RESTRICT_ROOTS_SQL = f"SELECT * FROM filmwork WHERE id IN ({DISTINCT_ROOTS_SQL})"


def filter_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the credit links whose career name is exactly actor, writer or director."""
    return get_role_links(ParquetTables(spark, data_dir))


FILTER_ROLE_SQL = """
SELECT filmwork_id, person_id, name AS role FROM persons_filmworks JOIN career ON id = role_id
WHERE name IN ('actor', 'writer', 'director')
"""


def join_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to their genres for a flat export, keeping films with no genre."""
    return join_films_with_genres(ParquetTables(spark, data_dir)).select(
        "id", "genre_id", "genre"
    )


JOIN_GENRES_SQL = """
SELECT filmwork.id, genre_id, name AS genre
FROM filmwork LEFT JOIN (genres_filmworks JOIN genre ON genre.id = genre_id)
    ON filmwork.id = filmwork_id
"""


def join_credits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join films to people and roles for a flat export, keeping films with no credits."""
    film_credits = join_films_with_credits(ParquetTables(spark, data_dir))
    return film_credits.select("id", "person_id", "full_name", "role")


JOIN_CREDITS_SQL = """
SELECT filmwork.id, person_id, full_name, career.name AS role
FROM filmwork
LEFT JOIN (persons_filmworks JOIN person ON person.id = person_id) ON filmwork.id = filmwork_id
LEFT JOIN career ON career.id = role_id
"""


def collect_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct genre names for each linked film id."""
    return collect_genres_per_film(ParquetTables(spark, data_dir))


COLLECT_GENRES_SQL = """
SELECT filmwork_id AS id, list(DISTINCT name ORDER BY name) AS genres
FROM genres_filmworks JOIN genre ON genre.id = genre_id
WHERE filmwork_id IS NOT NULL AND name IS NOT NULL GROUP BY filmwork_id
"""


def collect_by_role(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect the distinct actors, writers and directors for each linked film id."""
    return collect_people_per_film(ParquetTables(spark, data_dir))


COLLECT_BY_ROLE_SQL = f"""
SELECT filmwork_id AS id,
       list(member ORDER BY member.id) FILTER (role = 'actor') AS actors,
       list(member ORDER BY member.id) FILTER (role = 'writer') AS writers,
       list(member ORDER BY member.id) FILTER (role = 'director') AS directors
FROM (
    SELECT DISTINCT filmwork_id, role, struct_pack(id, full_name) AS member
    FROM ({FILTER_ROLE_SQL}) JOIN person ON id = person_id
)
WHERE filmwork_id IS NOT NULL GROUP BY filmwork_id
"""


def group_by_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the flat join of films and credits back to one row per film."""
    return nest_credits(join_films_with_credits(ParquetTables(spark, data_dir)))


GROUP_BY_ROOT_SQL = f"""
SELECT id, title, description, rating, actors, writers, directors
FROM filmwork LEFT JOIN ({COLLECT_BY_ROLE_SQL}) USING (id)
"""


def denormalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per film with its genres and people, before field normalization."""
    return denormalize_films(ParquetTables(spark, data_dir))


DENORMALIZE_SQL = f"""
SELECT id, title, description, rating, genres, actors, writers, directors
FROM ({GROUP_BY_ROOT_SQL}) LEFT JOIN ({COLLECT_GENRES_SQL}) USING (id)
"""


def build_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one nested search document per film."""
    return build_film_documents(ParquetTables(spark, data_dir))


BUILD_DOCUMENTS_SQL = f"""
SELECT id, title, description, rating, genres,
       nullif([p.full_name FOR p IN actors IF p.full_name IS NOT NULL], []) AS actors_names,
       nullif([p.full_name FOR p IN writers IF p.full_name IS NOT NULL], []) AS writers_names,
       nullif([p.full_name FOR p IN directors IF p.full_name IS NOT NULL], []) AS directors_names,
       actors, writers, directors
FROM (
    SELECT id, title, description, nullif(rating, 0)::DOUBLE AS rating,
        [lower(name) FOR name IN genres] AS genres,
        [struct_pack(id := p.id, full_name := lower(p.full_name)) FOR p IN actors] AS actors,
        [struct_pack(id := p.id, full_name := lower(p.full_name)) FOR p IN writers] AS writers,
        [struct_pack(id := p.id, full_name := lower(p.full_name)) FOR p IN directors] AS directors
    FROM ({DENORMALIZE_SQL})
)
"""


def build_documents_actor_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build documents with actor names in all three name lists, to compare with a legacy index."""
    return to_documents(
        denormalize_films(ParquetTables(spark, data_dir)), names_from_actors=True
    )


BUILD_DOCUMENTS_ACTOR_NAMES_SQL = f"""
SELECT * REPLACE (actors_names AS writers_names, actors_names AS directors_names)
FROM ({BUILD_DOCUMENTS_SQL})
"""


def changed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run the sync: return the documents it would write without advancing watermarks."""
    tables = ParquetTables(spark, data_dir)
    return build_pending_documents(tables, read_sync_marks(tables["sync_marks"]))


CHANGED_DOCUMENTS_SQL = (
    f"SELECT * FROM ({BUILD_DOCUMENTS_SQL}) WHERE id IN ({DISTINCT_ROOTS_SQL})"
)


def person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per person, with their roles and their ten top-rated films."""
    return write_and_read_back(
        build_person_documents(ParquetTables(spark, data_dir)), "people"
    )


PERSON_DOCUMENTS_SQL = f"""
WITH credits AS (
    SELECT person_id, role, id, title, nullif(rating, 0) AS rating
    FROM ({FILTER_ROLE_SQL}) JOIN filmwork ON id = filmwork_id
), careers AS (
    SELECT person_id AS id, list(DISTINCT role ORDER BY role) AS roles FROM credits GROUP BY 1
), films AS (
    SELECT person_id AS id,
           list(struct_pack(id, title) ORDER BY rating DESC NULLS LAST, id) AS films
    FROM (SELECT DISTINCT * EXCLUDE (role) FROM credits) GROUP BY 1
)
SELECT id, lower(full_name) AS full_name, roles, coalesce(len(films.films), 0) AS film_count,
       films.films[:10] AS known_for
FROM person LEFT JOIN careers USING (id) LEFT JOIN films USING (id)
"""


def genre_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one document per genre, with its film count, person count and mean rating."""
    return write_and_read_back(
        build_genre_documents(ParquetTables(spark, data_dir)), "genres"
    )


GENRE_DOCUMENTS_SQL = """
WITH members AS (
    SELECT DISTINCT genre_id, filmwork_id, nullif(rating, 0) AS rating
    FROM genres_filmworks JOIN filmwork ON id = filmwork_id
)
SELECT genre.id, lower(name) AS name, count(filmwork_id) AS film_count,
       count(rating) AS rated_count, sum(rating)::DOUBLE / count(rating) AS mean_rating,
       (SELECT count(DISTINCT person_id)
        FROM members AS linked JOIN persons_filmworks USING (filmwork_id)
        JOIN person ON person.id = person_id WHERE linked.genre_id = genre.id) AS person_count
FROM genre LEFT JOIN members ON genre.id = genre_id GROUP BY genre.id, name
"""
