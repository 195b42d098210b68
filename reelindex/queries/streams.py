"""Queries that replay a table through a streaming job and return the job's final output."""

from pyspark.sql import DataFrame, SparkSession

from reelindex.model import DOCUMENT_FIELDS, RECORD_KEY
from reelindex.operators.fanout import HOURLY_KEY
from reelindex.queries.audit import EDITS_SQL, TRACKED_NOTICES_SQL
from reelindex.queries.changes import FILM_LINKS_SQL
from reelindex.queries.delivery import READABLE_RESPONSES_SQL, RESPONSE_ITEMS_SQL
from reelindex.queries.documents import BUILD_DOCUMENTS_SQL
from reelindex.queries.scratch import create_scratch_target, create_scratch_table
from reelindex.queries.sync import REBUILT_TARGET_SQL
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.replica import Replica
from reelindex.sinks.table import DAY_COLUMN, VERSION_COLUMN
from reelindex.sources.parquet import ParquetTables
from reelindex.streaming.commits import sync_from_commits
from reelindex.streaming.messages import KEYWORD_KEY, count_keywords, ingest_stream
from reelindex.streaming.notices import (
    BURST_KEY,
    REBUILD_COUNT_KEY,
    compact_notices,
    debounce_edits,
    monitor_rebuilds,
    sync_from_notices,
)
from reelindex.streaming.replay import StreamReplayer
from reelindex.streaming.responses import (
    FILM_DAY_KEY,
    alert_unconfirmed,
    monitor_failure_rates,
)
from reelindex.workspace import make_unique_path


def sync_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync documents from the change feed and return the target with a ``rebuilt`` flag."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_target(tables)
    replayer = StreamReplayer(tables)
    initial_version = target.version()
    replayer.run(sync_from_notices(replayer.stream("change_feed"), tables, target))
    target_df = target.read(with_version=True)
    return target_df.selectExpr(
        *DOCUMENT_FIELDS, f"{VERSION_COLUMN} > {initial_version} AS rebuilt"
    )


SYNC_STREAM_SQL = REBUILT_TARGET_SQL.format(
    ids=f"SELECT film_id FROM change_feed JOIN ({FILM_LINKS_SQL}) USING (source, id)"
)


def sync_commit_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync a replica and its documents from committed edits, including late commits."""
    tables = ParquetTables(spark, data_dir)
    target = create_scratch_table(spark, "documents")
    replayer = StreamReplayer(tables)
    replica = Replica(spark, make_unique_path(spark, "replica"))
    job = sync_from_commits(replayer.stream("catalogue_edits"), tables, replica, target)
    initial_version = target.version()
    replayer.run(job)
    target_df = target.read(with_version=True)
    return target_df.selectExpr(
        *DOCUMENT_FIELDS, f"{VERSION_COLUMN} > {initial_version} AS rebuilt"
    )


# CTEs that shadow the tracked tables with versions that have the latest edits applied.
EDITED_TABLES_SQL = """
winners AS (
    SELECT * FROM catalogue_edits WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY source, id ORDER BY committed_at DESC, edit_id DESC) = 1
), filmwork AS (
    SELECT id, title, description, rating, updated_at FROM winners WHERE source = 'filmwork'
    UNION ALL FROM main.filmwork ANTI JOIN (FROM winners WHERE source = 'filmwork') USING (id)
), person AS (
    SELECT id, full_name, updated_at FROM winners WHERE source = 'person'
    UNION ALL FROM main.person ANTI JOIN (FROM winners WHERE source = 'person') USING (id)
), genre AS (
    SELECT id, name, updated_at FROM winners WHERE source = 'genre'
    UNION ALL FROM main.genre ANTI JOIN (FROM winners WHERE source = 'genre') USING (id)
)"""

SYNC_COMMIT_LOG_SQL = f"""
WITH {EDITED_TABLES_SQL}
SELECT *, id IN (SELECT film_id FROM winners JOIN ({FILM_LINKS_SQL}) USING (source, id)) AS rebuilt
FROM ({BUILD_DOCUMENTS_SQL})
"""


def stream_latest_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact duplicate and out-of-order change events into the latest row per record."""
    replayer = StreamReplayer(ParquetTables(spark, data_dir))
    latest_changes = create_scratch_table(spark, "latest-changes", RECORD_KEY)
    replayer.run(compact_notices(replayer.stream("change_feed"), latest_changes))
    return latest_changes.read()


STREAM_LATEST_CHANGES_SQL = f"""
SELECT source, id, count(*) AS notices,
       last(change_id ORDER BY updated_at NULLS FIRST, change_id) AS change_id,
       max(updated_at) AS updated_at,
       min(received_at) AS first_received, max(received_at) AS last_received
FROM ({TRACKED_NOTICES_SQL}) GROUP BY source, id
"""


def stream_edit_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each record's edits into bursts with a maximum gap of ten minutes."""
    replayer = StreamReplayer(ParquetTables(spark, data_dir))
    bursts = create_scratch_table(spark, "bursts", BURST_KEY)
    replayer.run(debounce_edits(replayer.stream("change_feed"), bursts))
    return bursts.read().drop(DAY_COLUMN)


STREAM_EDIT_BURSTS_SQL = f"""
WITH pauses AS (
    SELECT *,
           updated_at - lag(updated_at) OVER (PARTITION BY source, id ORDER BY updated_at) AS pause
    FROM ({EDITS_SQL})
), numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 10 MINUTE)
              OVER (PARTITION BY source, id ORDER BY updated_at) AS burst
    FROM pauses
)
SELECT source, id, min(updated_at) AS first_edit, max(updated_at) AS last_edit, count(*) AS edits
FROM numbered GROUP BY source, id, burst
"""


def stream_rebuild_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the document rebuilds triggered by edits, per source table and hour."""
    tables = ParquetTables(spark, data_dir)
    replayer = StreamReplayer(tables)
    hourly_rebuilds = create_scratch_table(spark, "hourly-rebuilds", HOURLY_KEY)
    rebuild_counts = create_scratch_table(spark, "edit-tallies", REBUILD_COUNT_KEY)
    replayer.run(
        monitor_rebuilds(
            replayer.stream("change_feed"), tables, rebuild_counts, hourly_rebuilds
        )
    )
    return hourly_rebuilds.read()


STREAM_REBUILD_LOAD_SQL = f"""
SELECT source, date_trunc('hour', updated_at) AS hour_start,
       count(DISTINCT (id, updated_at)) AS edits, count(film_id) AS rebuilds,
       count(DISTINCT film_id) AS films
FROM ({EDITS_SQL}) LEFT JOIN ({FILM_LINKS_SQL}) USING (source, id) GROUP BY ALL
"""


def stream_ingest_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate and upsert incoming documents. Late arrivals never overwrite a newer version."""
    replayer = StreamReplayer(ParquetTables(spark, data_dir))
    target = create_scratch_table(spark, "documents")
    quarantine = create_scratch_table(spark, "quarantine")
    replayer.run(ingest_stream(replayer.stream("incoming_docs"), target, quarantine))
    return target.read()


def stream_keyword_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain document counts per genre and per person as incoming messages replace documents."""
    tables = ParquetTables(spark, data_dir)
    replayer = StreamReplayer(tables)
    counts = create_scratch_table(spark, "keyword-counts", KEYWORD_KEY)
    baseline = PublishedFolder(spark, make_unique_path(spark, "first-keywords"))
    replayer.run(
        count_keywords(
            replayer.stream("incoming_docs"), tables["movies"], baseline, counts
        )
    )
    return counts.read()


def stream_bulk_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bulk load failure rates over a one-hour window that slides every 15 minutes."""
    replayer = StreamReplayer(ParquetTables(spark, data_dir))
    rates = create_scratch_table(spark, "failure-rates", ["window_start"])
    replayer.run(monitor_failure_rates(replayer.stream("bulk_responses"), rates))
    return rates.read()


STREAM_BULK_FAILURES_SQL = f"""
WITH windows AS (
    SELECT response_id,
           time_bucket(INTERVAL 15 MINUTE, received_at) - to_minutes(unnest([0, 15, 30, 45]))
               AS window_start,
           response_id IN (SELECT response_id FROM ({READABLE_RESPONSES_SQL})) AS readable
    FROM bulk_responses
)
SELECT window_start, count(DISTINCT response_id) AS responses,
       count(*) FILTER (NOT readable) AS unreadable, count(item_no) AS item_count,
       count(*) FILTER (failed) AS failed, count(*) FILTER (failed AND status = 429) AS throttled,
       count(*) FILTER (failed) / nullif(count(item_no), 0) AS failure_rate
FROM windows LEFT JOIN ({RESPONSE_ITEMS_SQL}) USING (response_id) GROUP BY window_start
"""


def stream_unconfirmed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for film change events not followed by a successful load within an hour."""
    replayer = StreamReplayer(ParquetTables(spark, data_dir))
    loads = create_scratch_table(spark, "loads", FILM_DAY_KEY)
    alerts = create_scratch_table(spark, "alerts", FILM_DAY_KEY)
    change_feed = replayer.stream("change_feed")
    responses = replayer.stream("bulk_responses")
    replayer.run(alert_unconfirmed(change_feed, responses, loads, alerts))
    return alerts.read().drop(DAY_COLUMN)


STREAM_UNCONFIRMED_CHANGES_SQL = f"""
SELECT change_id, notice.id, notice.received_at, count(item.id) AS failed_answers
FROM ({TRACKED_NOTICES_SQL}) AS notice
LEFT JOIN ({RESPONSE_ITEMS_SQL}) AS item ON item.id = notice.id
    AND item.received_at BETWEEN notice.received_at AND notice.received_at + INTERVAL 1 HOUR
WHERE source = 'filmwork' GROUP BY ALL HAVING coalesce(bool_and(failed), true)
"""
