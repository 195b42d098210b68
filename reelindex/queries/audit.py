"""Data quality audits for the catalogue, the stored documents and the change feed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelindex.model import DOCUMENT_FIELDS
from reelindex.operators.changes import get_affected_ids
from reelindex.operators.compare import detect_drift
from reelindex.operators.documents import build_film_documents
from reelindex.operators.feed import find_feed_discrepancies, find_late_edits
from reelindex.operators.quality import faulty_links, find_incomplete_films
from reelindex.queries.changes import TRACKED_ROWS_SQL, get_pending_changes
from reelindex.queries.documents import BUILD_DOCUMENTS_SQL, RESTRICT_ROOTS_SQL
from reelindex.queries.scratch import write_and_read_back
from reelindex.queries.sync import REBUILD_INDEX_SQL
from reelindex.sources.parquet import ParquetTables


def index_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored documents' drift from the catalogue, and whether the next sync repairs it."""
    tables = ParquetTables(spark, data_dir)
    pending_ids = get_affected_ids(tables, get_pending_changes(tables))
    return detect_drift(build_film_documents(tables), tables["movies"], pending_ids)


_STALE_FIELDS_SQL = ", ".join(
    f"if(built.{field} IS DISTINCT FROM movies.{field}, '{field}', NULL)"
    for field in DOCUMENT_FIELDS
)

INDEX_DRIFT_SQL = f"""
SELECT coalesce(built.id, movies.id) AS id,
       CASE WHEN movies.id IS NULL THEN 'missing' WHEN built.id IS NULL THEN 'orphan'
            ELSE 'stale' END AS drift,
       if(drift = 'stale', list_sort(list_distinct([{_STALE_FIELDS_SQL}])), []) AS stale_fields,
       coalesce(built.id IN (SELECT id FROM ({RESTRICT_ROOTS_SQL})), false) AS next_sync_repairs
FROM ({BUILD_DOCUMENTS_SQL}) AS built FULL JOIN movies ON movies.id = built.id
WHERE built IS DISTINCT FROM movies
"""


def link_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return null, dangling and duplicate links."""
    return write_and_read_back(
        faulty_links(ParquetTables(spark, data_dir)), "faulty-links"
    )


LINK_INTEGRITY_SQL = """
WITH links AS (
    SELECT 'persons_filmworks' AS link_table, filmwork_id, person_id AS child_id, role_id,
           person_id IN (SELECT id FROM person) AS child_exists
    FROM persons_filmworks
    UNION ALL
    SELECT 'genres_filmworks', filmwork_id, genre_id, NULL, genre_id IN (SELECT id FROM genre)
    FROM genres_filmworks
), checked AS (
    SELECT link_table, filmwork_id, child_id, role_id, copies, [
        CASE WHEN filmwork_id IS NULL THEN 'null_film'
             WHEN filmwork_id NOT IN (SELECT id FROM filmwork) THEN 'unknown_film' END,
        CASE WHEN child_id IS NULL THEN 'null_child' WHEN NOT child_exists THEN 'unknown_child' END,
        CASE WHEN link_table = 'genres_filmworks' THEN NULL WHEN role_id IS NULL THEN 'null_role'
             WHEN role_id NOT IN (SELECT id FROM career) THEN 'unknown_role' END,
        CASE WHEN copies > 1 THEN 'repeated' END] AS found
    FROM (SELECT *, count(*) AS copies FROM links GROUP BY ALL)
)
SELECT * EXCLUDE (found), [fault FOR fault IN found IF fault IS NOT NULL] AS faults
FROM checked WHERE len(faults) > 0
"""


def film_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find films whose documents would be incomplete, or that no change scan would pick up."""
    return find_incomplete_films(ParquetTables(spark, data_dir))


FILM_GAPS_SQL = f"""
WITH near_misses AS (
    SELECT filmwork_id FROM persons_filmworks JOIN career ON id = role_id
    WHERE name NOT IN ('actor', 'writer', 'director')
      AND trim(lower(name), ' ') IN ('actor', 'writer', 'director')
), checked AS (
    SELECT id, [
        if(coalesce(title, '') = '', 'no_title', NULL),
        if(genres IS NULL, 'no_genre', NULL),
        if(coalesce(actors, writers, directors) IS NULL, 'no_people', NULL),
        if(list_bool_or([p.full_name IS NULL FOR p IN flatten([actors, writers, directors])]),
           'nameless_person', NULL),
        if(id IN (FROM near_misses), 'near_miss_role', NULL),
        if(id NOT IN (SELECT id FROM ({REBUILD_INDEX_SQL})), 'unreachable', NULL)] AS found
    FROM ({BUILD_DOCUMENTS_SQL})
)
SELECT id, [gap FOR gap IN found IF gap IS NOT NULL] AS gaps FROM checked WHERE len(gaps) > 0
"""

TRACKED_NOTICES_SQL = """
SELECT DISTINCT * FROM change_feed
WHERE source IN ('filmwork', 'person', 'genre') AND id IS NOT NULL
"""

EDITS_SQL = f"""
SELECT source, id, updated_at, min(received_at) AS received_at FROM ({TRACKED_NOTICES_SQL})
WHERE updated_at IS NOT NULL GROUP BY ALL
"""


def late_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find late-arriving edits that a watermark could have skipped, to size the sync overlap."""
    return find_late_edits(ParquetTables(spark, data_dir)["change_feed"])


LATE_CHANGES_SQL = f"""
SELECT *, epoch_us(mark) - epoch_us(updated_at) AS behind_micros
FROM (
    SELECT *, max(updated_at) OVER (PARTITION BY source ORDER BY epoch_us(received_at)
                                    RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
    FROM ({EDITS_SQL})
)
WHERE updated_at < mark
"""


def feed_gaps(
    spark: SparkSession, data_dir: str, feed_start: datetime = datetime(2024, 4, 1)
) -> DataFrame:
    """Find deleted rows, edits missing from the change feed, and edits that were rolled back."""
    tables = ParquetTables(spark, data_dir)
    return find_feed_discrepancies(tables["change_feed"], tables, feed_start)


FEED_GAPS_SQL = f"""
SELECT source, id,
       CASE WHEN present IS NULL THEN 'deleted'
            WHEN table_time >= TIMESTAMP '2024-04-01' AND coalesce(feed_time < table_time, true)
                THEN 'unannounced'
            WHEN feed_time IS NOT NULL AND coalesce(table_time < feed_time, true) THEN 'ahead'
       END AS gap, feed_time, table_time
FROM (SELECT source, id, max(updated_at) AS feed_time FROM ({TRACKED_NOTICES_SQL}) GROUP BY ALL)
FULL JOIN (SELECT source, id, updated_at AS table_time, true AS present FROM ({TRACKED_ROWS_SQL}))
    USING (source, id)
WHERE gap IS NOT NULL
"""
