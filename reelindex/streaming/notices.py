"""Streaming jobs that consume change events (notices).

Events are delivered at least once and may be days late. None of these jobs sets a watermark, which
would drop late events. Instead, they keep state per key and update rows they have already written.
"""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelindex.functions import literals
from reelindex.functions.times import floor_time
from reelindex.model import DOCUMENT_SCHEMA, RECORD_KEY, Catalogue
from reelindex.operators.changes import map_records_to_films
from reelindex.operators.documents import build_affected_documents
from reelindex.operators.fanout import (
    HOURLY_KEY,
    hourly_rebuilds,
    count_films_per_record,
)
from reelindex.operators.feed import (
    deduplicate_edits,
    merge_edit_sessions,
    filter_tracked_events,
)
from reelindex.operators.shards import ShardedRows
from reelindex.sinks.table import DAY_COLUMN, KeyedTable
from reelindex.streaming.batches import foreach_batch, upsert_updates
from reelindex.workspace import stored

BURST_KEY = [DAY_COLUMN, *RECORD_KEY]
BURST_SCHEMA = (
    "source string, id string, first_edit timestamp_ntz, last_edit timestamp_ntz, edits bigint, "
    "day date"
)
REBUILD_COUNT_KEY = [DAY_COLUMN, *HOURLY_KEY]
HOURLY_SCHEMA = "source string, hour_start timestamp_ntz, edits bigint, rebuilds bigint, films bigint"


def sync_from_notices(
    feed_df: DataFrame, catalogue: Catalogue, target: KeyedTable
) -> DataStreamWriter:
    """Rebuild the documents affected by each batch of change events.

    Every batch rereads the catalogue. An event only identifies the record to reload, so
    duplicates, out-of-order events and replays are safe.
    """
    target.create(DOCUMENT_SCHEMA)

    def process_batch(changes_df: DataFrame, _: str) -> None:
        if sources := changes_df.agg(F.collect_set("source")).first()[0]:
            target.upsert(
                build_affected_documents(catalogue, changes_df, sorted(sources))
            )

    return foreach_batch(
        filter_tracked_events(feed_df).select(*RECORD_KEY),
        process_batch,
        reduce=DataFrame.distinct,
    )


def compact_notices(feed_df: DataFrame, target: KeyedTable) -> DataStreamWriter:
    """Maintain one row per edited record in ``target``, keyed by `RECORD_KEY`."""
    compacted_df = (
        filter_tracked_events(feed_df)
        .dropDuplicates(["change_id"])
        .groupBy(*RECORD_KEY)
        .agg(
            F.expr("count(*) AS notices"),
            F.expr("max(struct(updated_at, change_id)).change_id AS change_id"),
            F.expr("max(updated_at) AS updated_at"),
            F.expr("min(received_at) AS first_received"),
            F.expr("max(received_at) AS last_received"),
        )
    )
    return upsert_updates(compacted_df, target)


def debounce_edits(
    feed_df: DataFrame,
    sessions_table: KeyedTable,
    gap: timedelta = timedelta(minutes=10),
) -> DataStreamWriter:
    """Sessionize each record's edits into ``sessions_table``, keyed by `BURST_KEY`.

    Spark's session windows require a watermark or complete output mode. Merging into a table lets
    an arbitrarily late edit join two sessions. Each session is stored under the ``day`` it ends,
    and a batch looks back only as far as its oldest edit requires.
    """
    sessions_table.create(BURST_SCHEMA)

    def process_batch(edits_df: DataFrame, batch_id: str) -> None:
        start_date = edits_df.selectExpr(
            f"date(min(updated_at) - {literals.interval(gap)})"
        ).first()[0]
        if start_date and not sessions_table.has_batch(batch_id):
            existing_df = sessions_table.lookup(edits_df.select(*RECORD_KEY).distinct())
            recent_df = stored(
                existing_df.filter(f"{DAY_COLUMN} >= DATE '{start_date}'")
            )
            merged_df = merge_edit_sessions(recent_df.drop(DAY_COLUMN), edits_df, gap)
            updates_df = stored(
                merged_df.selectExpr("*", f"date(last_edit) AS {DAY_COLUMN}")
            )
            sessions_table.upsert(
                updates_df,
                recent_df.union(updates_df).select(*BURST_KEY).distinct(),
                batch_id,
            )

    return foreach_batch(deduplicate_edits(feed_df), process_batch)


def monitor_rebuilds(
    feed_df: DataFrame,
    catalogue: Catalogue,
    counts_table: KeyedTable,
    hourly_table: KeyedTable,
) -> DataStreamWriter:
    """Maintain rebuild counts per source and hour in ``hourly_table``, keyed by `HOURLY_KEY`.

    Record-to-film links are snapshotted at startup. ``counts_table``, keyed by
    `REBUILD_COUNT_KEY`, tracks the records edited in each hour. A batch reads it for the days of
    its edits and recomputes the affected hours, reading only the link shards that contain those
    hours' records.
    """
    hourly_table.create(HOURLY_SCHEMA)
    links = ShardedRows(map_records_to_films(catalogue).distinct(), RECORD_KEY)
    fanout = ShardedRows(count_films_per_record(links.all()), RECORD_KEY)
    hour_start = F.expr(f"{floor_time('updated_at', timedelta(hours=1))} AS hour_start")

    def count_hourly_edits(edits_df: DataFrame) -> DataFrame:
        counts_df = edits_df.groupBy("source", hour_start, "id").agg(
            F.expr("count(*) AS edits")
        )
        return counts_df.selectExpr("*", f"date(hour_start) AS {DAY_COLUMN}")

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not counts_table.has_batch(batch_id):
            with_fanout_df = batch_df.join(
                fanout.covering(batch_df), RECORD_KEY, "left"
            )
            counts_table.append(with_fanout_df.fillna({"reach": 0}), batch_id)
        affected_df = stored(
            counts_table.lookup(batch_df.select(*REBUILD_COUNT_KEY).distinct())
        )
        hourly_table.upsert(hourly_rebuilds(affected_df, links.covering(affected_df)))

    return foreach_batch(
        deduplicate_edits(feed_df), process_batch, reduce=count_hourly_edits
    )
