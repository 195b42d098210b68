"""Queries on the credit graph of films and people."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.operators.credit_graph import (
    find_film_components,
    compute_credit_pagerank,
)
from reelindex.operators.duplicates import (
    find_same_name_people_per_film,
    find_duplicate_films,
)
from reelindex.queries.documents import FILTER_ROLE_SQL
from reelindex.sources.parquet import ParquetTables

CREDITS_SQL = """
SELECT DISTINCT filmwork_id, person_id FROM persons_filmworks
WHERE filmwork_id IN (SELECT id FROM filmwork) AND person_id IN (SELECT id FROM person)
"""

# Label each film with the minimum film id in its connected component; a shared `tie` is an edge.
LEAST_CONNECTED_SQL = """
WITH RECURSIVE ties AS ({ties}), labels (id, label) USING KEY (id) AS (
    SELECT id, id FROM filmwork
    UNION ALL
    SELECT ties.id, min(offers.label)
    FROM (SELECT tie, min(label) AS label FROM labels JOIN ties USING (id) GROUP BY tie) AS offers
    JOIN ties USING (tie) JOIN recurring.labels AS known ON known.id = ties.id
    WHERE offers.label < known.label GROUP BY ties.id
)
SELECT id, label FROM labels
"""


def credit_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group films by shared people into connected components that can be synced independently."""
    return find_film_components(ParquetTables(spark, data_dir))


_SHARED_PEOPLE_SQL = f"SELECT filmwork_id AS id, person_id AS tie FROM ({CREDITS_SQL})"

CREDIT_COMPONENTS_SQL = f"""
WITH films AS ({LEAST_CONNECTED_SQL.format(ties=_SHARED_PEOPLE_SQL)})
SELECT id, label AS group_id, group_films, group_people
FROM films JOIN (
    SELECT label, count(DISTINCT id) AS group_films, count(DISTINCT person_id) AS group_people
    FROM films LEFT JOIN ({CREDITS_SQL}) ON id = filmwork_id GROUP BY label
) USING (label)
"""


def duplicate_film_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate films and map each to the canonical record to show in search results."""
    return find_duplicate_films(ParquetTables(spark, data_dir))


_SHARED_TITLE_AND_DIRECTOR_SQL = f"""
SELECT id, (trim(regexp_replace(lower(title), ' +', ' ', 'g'), ' '), person_id) AS tie
FROM filmwork JOIN ({FILTER_ROLE_SQL}) ON id = filmwork_id
WHERE role = 'director' AND trim(title, ' ') != '' AND person_id IN (SELECT id FROM person)
"""

DUPLICATE_FILM_GROUPS_SQL = f"""
SELECT id, first(id) OVER (PARTITION BY label ORDER BY updated_at DESC NULLS LAST, id) AS keep_id,
       count(*) OVER (PARTITION BY label) AS group_size
FROM ({LEAST_CONNECTED_SQL.format(ties=_SHARED_TITLE_AND_DIRECTOR_SQL)}) JOIN filmwork USING (id)
QUALIFY group_size > 1
"""


def duplicate_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate people: two ids with the same name credited in the same film."""
    return find_same_name_people_per_film(ParquetTables(spark, data_dir))


DUPLICATE_PERSONS_SQL = f"""
WITH named AS (
    SELECT filmwork_id, id, trim(regexp_replace(lower(full_name), ' +', ' ', 'g'), ' ') AS name_key
    FROM ({CREDITS_SQL}) JOIN person ON id = person_id
)
SELECT one.id AS person_id, other.id AS other_id, name_key, count(*) AS shared_films
FROM named AS one JOIN named AS other USING (filmwork_id, name_key)
WHERE one.id < other.id AND name_key != '' GROUP BY ALL
"""


def credit_prominence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute PageRank for films and people in the credit graph, as a search ranking boost."""
    return compute_credit_pagerank(ParquetTables(spark, data_dir))
