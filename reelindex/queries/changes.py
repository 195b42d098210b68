"""Queries for change detection since the saved watermarks, and for the films affected."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.model import ROOT_TABLE
from reelindex.operators.changes import (
    get_affected_ids,
    get_affected_reasons,
    summarize_batches,
    get_changed_keys,
    changed_rows,
    compute_next_watermarks,
    with_position,
)
from reelindex.operators.fanout import compute_fanout_per_change, count_sends_per_film
from reelindex.sinks.marks import StateFiles
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_sync_marks
from reelindex.workspace import materialize, make_unique_path


def get_pending_changes(tables: ParquetTables) -> DataFrame:
    """Return the rows updated since the watermarks in the ``sync_marks`` table."""
    return changed_rows(tables, read_sync_marks(tables["sync_marks"]))


TRACKED_ROWS_SQL = """
SELECT 'filmwork' AS source, id, updated_at FROM filmwork
UNION ALL SELECT 'person', id, updated_at FROM person
UNION ALL SELECT 'genre', id, updated_at FROM genre
"""

ALL_LINKS_SQL = """
SELECT 'filmwork' AS source, id, id AS film_id FROM filmwork
UNION SELECT 'person', person_id, filmwork_id FROM persons_filmworks
UNION SELECT 'genre', genre_id, filmwork_id FROM genres_filmworks
"""

FILM_LINKS_SQL = (
    f"SELECT * FROM ({ALL_LINKS_SQL}) WHERE film_id IN (SELECT id FROM filmwork)"
)


def scan_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the film table with the declared schema that all jobs use."""
    return ParquetTables(spark, data_dir)[ROOT_TABLE]


SCAN_TABLE_SQL = "SELECT id, title, description, rating, updated_at FROM filmwork"


def scan_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each tracked table updated at or after that table's watermark."""
    return get_pending_changes(ParquetTables(spark, data_dir))


SCAN_CHANGES_SQL = f"""
SELECT source, id, updated_at FROM ({TRACKED_ROWS_SQL}) LEFT JOIN sync_marks USING (source)
WHERE updated_at >= coalesce(mark, TIMESTAMP '1700-01-01')
"""


def scan_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows selected by an initial load, when no watermarks exist yet."""
    return changed_rows(ParquetTables(spark, data_dir), marks={})


SCAN_BACKFILL_SQL = (
    f"SELECT * FROM ({TRACKED_ROWS_SQL}) WHERE updated_at >= TIMESTAMP '1700-01-01'"
)


def project_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids of the changed rows in the film table."""
    return get_changed_keys(scan_changes(spark, data_dir), ROOT_TABLE)


PROJECT_KEYS_SQL = f"SELECT id FROM ({SCAN_CHANGES_SQL}) WHERE source = 'filmwork'"

TOUCHED_FILMS_SQL = f"""
SELECT source, film_id FROM ({SCAN_CHANGES_SQL}) JOIN ({ALL_LINKS_SQL}) USING (source, id)
WHERE film_id IS NOT NULL
"""


def distinct_roots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct film ids affected by any pending change."""
    tables = ParquetTables(spark, data_dir)
    return get_affected_ids(tables, get_pending_changes(tables))


DISTINCT_ROOTS_SQL = f"SELECT DISTINCT film_id AS id FROM ({TOUCHED_FILMS_SQL})"


def affected_by_person(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film ids linked to a changed person in any role."""
    tables = ParquetTables(spark, data_dir)
    return get_affected_ids(tables, get_pending_changes(tables), ["person"])


AFFECTED_BY_PERSON_SQL = f"{DISTINCT_ROOTS_SQL} WHERE source = 'person'"


def affected_by_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the film ids linked to a changed genre."""
    tables = ParquetTables(spark, data_dir)
    return get_affected_ids(tables, get_pending_changes(tables), ["genre"])


AFFECTED_BY_GENRE_SQL = f"{DISTINCT_ROOTS_SQL} WHERE source = 'genre'"


def affected_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each affected film id, its rebuild reasons and whether the film still exists."""
    tables = ParquetTables(spark, data_dir)
    return get_affected_reasons(tables, get_pending_changes(tables))


AFFECTED_FILMS_SQL = f"""
SELECT film_id AS id, bool_or(source = 'filmwork') AS by_film,
       bool_or(source = 'person') AS by_person, bool_or(source = 'genre') AS by_genre,
       film_id IN (SELECT id FROM filmwork) AS in_catalogue
FROM ({TOUCHED_FILMS_SQL}) GROUP BY film_id
"""


def order_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the backfill rows within each table, oldest first, for ordered replay."""
    return with_position(scan_backfill(spark, data_dir))


ORDER_CHANGES_SQL = f"""
SELECT *, row_number() OVER (PARTITION BY source ORDER BY updated_at, id) AS position
FROM ({SCAN_BACKFILL_SQL})
"""


def batch_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize pending changes in batches of 100, with the watermark to save after each."""
    return summarize_batches(scan_changes(spark, data_dir))


BATCHED_CHANGES_SQL = f"""
SELECT *, (row_number() OVER (PARTITION BY source ORDER BY updated_at, id) - 1) // 100 AS batch_no,
       row_number() OVER (PARTITION BY source, updated_at ORDER BY id) AS place_in_tie
FROM ({SCAN_CHANGES_SQL})
"""

BATCH_CHANGES_SQL = f"""
SELECT source, batch_no, count(*) AS row_count, first(id ORDER BY updated_at, id) AS first_id,
       last(id ORDER BY updated_at, id) AS last_id, max(updated_at) AS mark,
       last(place_in_tie ORDER BY updated_at, id) AS resent
FROM ({BATCHED_CHANGES_SQL}) GROUP BY source, batch_no
"""


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each table's next watermark and verify it round-trips through JSON state files."""
    tables = ParquetTables(spark, data_dir)
    watermarks = read_sync_marks(tables["sync_marks"])
    next_watermarks = materialize(
        compute_next_watermarks(changed_rows(tables, watermarks), watermarks)
    )
    watermark_rows = next_watermarks.filter("new_mark IS NOT NULL").collect()
    state_files = StateFiles(spark, make_unique_path(spark, "state-files"))
    state_files.write({row.source: row.mark_text for row in watermark_rows})
    if state_files.read() != {row.source: row.new_mark for row in watermark_rows}:
        raise RuntimeError(
            "the state files do not hold the marks that were written to them"
        )
    return next_watermarks


ADVANCE_MARKS_SQL = f"""
SELECT *, regexp_replace(strftime(new_mark, '%Y-%m-%d %H:%M:%S.%f'), '[.]000000$', '') AS mark_text
FROM (
    SELECT source, mark AS old_mark, count(id) AS changed_rows,
           coalesce(max(updated_at), mark) AS new_mark
    FROM (VALUES ('filmwork'), ('person'), ('genre')) AS tracked (source)
    LEFT JOIN sync_marks USING (source) LEFT JOIN ({SCAN_CHANGES_SQL}) USING (source)
    GROUP BY source, mark
)
"""


def change_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the documents to rebuild for each pending person or genre change."""
    tables = ParquetTables(spark, data_dir)
    return compute_fanout_per_change(tables, get_pending_changes(tables))


CHANGE_FANOUT_SQL = f"""
SELECT source, id, count(film_id) AS films, count(film_id) FILTER (causes = 1) AS sole_films
FROM (
    SELECT source, id, film_id, count(*) OVER (PARTITION BY film_id) AS causes
    FROM ({SCAN_CHANGES_SQL}) LEFT JOIN ({FILM_LINKS_SQL}) USING (source, id)
)
WHERE source != 'filmwork' GROUP BY source, id
"""


def write_amplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the sends per film in a batch-by-batch load; a combined run sends each film once."""
    tables = ParquetTables(spark, data_dir)
    return count_sends_per_film(tables, get_pending_changes(tables))


WRITE_AMPLIFICATION_SQL = f"""
SELECT film_id AS id, count(*) FILTER (source = 'filmwork') AS film_sends,
       count(*) FILTER (source = 'person') AS person_sends,
       count(*) FILTER (source = 'genre') AS genre_sends, count(*) AS sends
FROM (
    SELECT DISTINCT film_id, source, batch_no
    FROM ({BATCHED_CHANGES_SQL}) JOIN ({FILM_LINKS_SQL}) USING (source, id)
)
GROUP BY film_id
"""
