"""Queries that run a sync or a repair on a copy of the stored documents."""

from collections.abc import Sequence
from contextlib import suppress
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from reelindex.model import DOCUMENT_FIELDS, ROOT_TABLE, TRACKED_TABLES, Watermarks
from reelindex.plans.repair import apply_renames, repair
from reelindex.plans.sync import (
    ScanOptions,
    rebuild,
    run_minimal_sync,
    run_people_sync,
    run_sync,
)
from reelindex.queries.changes import (
    AFFECTED_BY_GENRE_SQL,
    AFFECTED_BY_PERSON_SQL,
    DISTINCT_ROOTS_SQL,
    FILM_LINKS_SQL,
    PROJECT_KEYS_SQL,
    SCAN_BACKFILL_SQL,
    SCAN_CHANGES_SQL,
)
from reelindex.queries.documents import (
    BUILD_DOCUMENTS_SQL,
    CHANGED_DOCUMENTS_SQL,
    PERSON_DOCUMENTS_SQL,
    changed_documents,
)
from reelindex.queries.scratch import (
    create_scratch_target,
    create_scratch_watermarks,
    create_scratch_table,
)
from reelindex.sinks.marks import WatermarkStore
from reelindex.sinks.table import VERSION_COLUMN
from reelindex.sources.parquet import ParquetTables
from reelindex.sources.settings import read_sync_marks

# The stored documents after the films with the given ids were rebuilt.
REBUILT_TARGET_SQL = f"""
WITH fresh AS (SELECT * FROM ({BUILD_DOCUMENTS_SQL}) WHERE id IN ({{ids}}))
SELECT *, true AS rebuilt FROM fresh
UNION ALL SELECT *, false FROM movies ANTI JOIN fresh USING (id)
"""


def _sync_sources(
    spark: SparkSession, data_dir: str, sources: Sequence[str]
) -> DataFrame:
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    version = run_sync(
        tables, target, create_scratch_watermarks(tables), ScanOptions(sources)
    )
    target_df = target.read(with_version=True)
    return target_df.selectExpr(
        *DOCUMENT_FIELDS, f"{VERSION_COLUMN} = {version} AS rebuilt"
    )


def sync_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync all three tracked tables and return the target with a ``rebuilt`` flag."""
    return _sync_sources(spark, data_dir, TRACKED_TABLES)


SYNC_ALL_SQL = REBUILT_TARGET_SQL.format(ids=DISTINCT_ROOTS_SQL)


def sync_films(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate only film table changes to the documents."""
    return _sync_sources(spark, data_dir, [ROOT_TABLE])


SYNC_FILMS_SQL = REBUILT_TARGET_SQL.format(ids=PROJECT_KEYS_SQL)


def sync_persons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate person changes to the documents of all linked films."""
    return _sync_sources(spark, data_dir, ["person"])


SYNC_PERSONS_SQL = REBUILT_TARGET_SQL.format(ids=AFFECTED_BY_PERSON_SQL)


def sync_genres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propagate genre changes to the documents of all linked films."""
    return _sync_sources(spark, data_dir, ["genre"])


SYNC_GENRES_SQL = REBUILT_TARGET_SQL.format(ids=AFFECTED_BY_GENRE_SQL)


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert changed documents by id without advancing watermarks, and return the target."""
    target = create_scratch_target(ParquetTables(spark, data_dir))
    target.upsert(changed_documents(spark, data_dir))
    return target.read()


UPSERT_DOCUMENTS_SQL = f"SELECT * EXCLUDE (rebuilt) FROM ({SYNC_ALL_SQL})"


def rebuild_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discard the documents and watermarks, then backfill from the catalogue."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    rebuild(tables, target, create_scratch_watermarks(tables))
    return target.read()


REBUILD_INDEX_SQL = f"""
SELECT * FROM ({BUILD_DOCUMENTS_SQL})
WHERE id IN (SELECT film_id FROM ({SCAN_BACKFILL_SQL}) JOIN ({FILM_LINKS_SQL}) USING (source, id))
"""


class _FailingWatermarkStore(WatermarkStore):
    def save(self, watermarks: Watermarks) -> None:
        raise InterruptedError("stopped between writing documents and saving marks")


def sync_restart(
    spark: SparkSession,
    data_dir: str,
    first_run_before: datetime = datetime(2024, 6, 20),
) -> DataFrame:
    """Simulate crash recovery: run 1 completes, run 2 fails to save watermarks, run 3 resumes.

    ``last_run`` is the run that last wrote a document, or 0. The runs share only persisted state.
    """
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    watermark_store = create_scratch_watermarks(tables)
    first_run_version = run_sync(
        tables, target, watermark_store, ScanOptions(before=first_run_before)
    )
    with suppress(InterruptedError):
        run_sync(tables, target, _FailingWatermarkStore(spark, watermark_store.path))
    third_run_version = run_sync(
        tables, target, WatermarkStore(spark, watermark_store.path)
    )
    return target.read(with_version=True).selectExpr(
        *DOCUMENT_FIELDS,
        f"""CASE WHEN {VERSION_COLUMN} = {third_run_version} THEN 3 WHEN {VERSION_COLUMN} > {first_run_version} THEN 2
            WHEN {VERSION_COLUMN} = {first_run_version} THEN 1 ELSE 0 END AS last_run""",
    )


SYNC_RESTART_SQL = f"""
WITH taken AS (
    SELECT *, max(updated_at) FILTER (updated_at < TIMESTAMP '2024-06-20')
              OVER (PARTITION BY source) AS first_mark
    FROM ({SCAN_CHANGES_SQL})
), runs AS (
    SELECT film_id AS id, max(if(updated_at < first_mark, 1, 3)) AS last_run
    FROM taken JOIN ({FILM_LINKS_SQL}) USING (source, id) GROUP BY film_id
)
SELECT * REPLACE (coalesce(last_run, 0) AS last_run)
FROM ({UPSERT_DOCUMENTS_SQL}) LEFT JOIN runs USING (id)
"""


def sync_changed_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a sync that skips no-op updates, and return each affected document with its action."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    actions = run_minimal_sync(
        tables,
        target,
        create_scratch_table(spark, "updates"),
        create_scratch_watermarks(tables),
    )
    return target.read().join(actions, "id")


SYNC_CHANGED_ONLY_SQL = f"""
SELECT built.*, CASE WHEN movies.id IS NULL THEN 'insert'
                     WHEN built IS NOT DISTINCT FROM movies THEN 'skip' ELSE 'replace' END AS action
FROM ({CHANGED_DOCUMENTS_SQL}) AS built LEFT JOIN movies ON movies.id = built.id
"""


def repair_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the documents with the full catalogue, and return every id with its action."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    actions = repair(tables, target, create_scratch_table(spark, "deleted"))
    return target.read().join(actions, "id", "right")


REPAIR_INDEX_SQL = f"""
SELECT coalesce(built.id, movies.id) AS id, built.* EXCLUDE (id),
       CASE WHEN movies.id IS NULL THEN 'insert' WHEN built.id IS NULL THEN 'delete'
            WHEN built IS NOT DISTINCT FROM movies THEN 'keep' ELSE 'replace' END AS action
FROM ({BUILD_DOCUMENTS_SQL}) AS built FULL JOIN movies ON movies.id = built.id
"""


def patch_person_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patch updated person names directly into the documents, and return the changed documents."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    watermark = read_sync_marks(tables["sync_marks"]).get("person")
    return target.read(since=apply_renames(tables["person"], watermark, target))


PATCH_PERSON_NAMES_SQL = f"""
WITH renamed AS (
    SELECT map(list(id), list(struct_pack(id, full_name := lower(full_name)))) AS people
    FROM person WHERE id IN (SELECT id FROM ({SCAN_CHANGES_SQL}) WHERE source = 'person')
), patched AS (
    SELECT movies.*,
           [coalesce(people[p.id], p) FOR p IN actors] AS a,
           [coalesce(people[p.id], p) FOR p IN writers] AS w,
           [coalesce(people[p.id], p) FOR p IN directors] AS d
    FROM movies LEFT JOIN renamed ON true
)
SELECT id, title, description, rating, genres,
       if(a IS NOT DISTINCT FROM actors, actors_names,
          nullif([p.full_name FOR p IN a IF p.full_name IS NOT NULL], [])) AS actors_names,
       if(w IS NOT DISTINCT FROM writers, writers_names,
          nullif([p.full_name FOR p IN w IF p.full_name IS NOT NULL], [])) AS writers_names,
       if(d IS NOT DISTINCT FROM directors, directors_names,
          nullif([p.full_name FOR p IN d IF p.full_name IS NOT NULL], [])) AS directors_names,
       a AS actors, w AS writers, d AS directors
FROM patched WHERE (a, w, d) IS DISTINCT FROM (patched.actors, patched.writers, patched.directors)
"""


def sync_person_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild person documents affected by film or person changes, using separate watermarks."""
    tables = ParquetTables(spark, data_dir)
    updates = create_scratch_table(spark, "person-updates")
    return updates.read(
        since=run_people_sync(tables, updates, create_scratch_watermarks(tables))
    )


SYNC_PERSON_DOCUMENTS_SQL = f"""
SELECT *, id IN (SELECT id FROM ({SCAN_CHANGES_SQL}) WHERE source = 'person') AS by_person,
       id IN (SELECT person_id FROM persons_filmworks
              WHERE person_id IS NOT NULL AND filmwork_id IN ({PROJECT_KEYS_SQL})) AS by_film
FROM ({PERSON_DOCUMENTS_SQL}) WHERE by_person OR by_film
"""
