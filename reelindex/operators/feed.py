"""Late-arrival, consistency and freshness analysis of the change event feed.

The feed can be heavily skewed towards one film or source. Order-dependent operations therefore use
a `SlicedWindow`, and events are never joined to every load response for their film.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.functions import literals
from reelindex.functions.times import floor_time, micros_between
from reelindex.model import RECORD_KEY, ROOT_TABLE, TRACKED_TABLES, Catalogue
from reelindex.operators.frames import union_all
from reelindex.operators.ordering import SlicedWindow


def filter_tracked_events(
    feed: DataFrame, sources: Sequence[str] = TRACKED_TABLES
) -> DataFrame:
    """Return the events from the given source tables that have a non-null id."""
    return feed.filter(
        f"source IN ({literals.string_list(sources)}) AND id IS NOT NULL"
    )


def filter_timestamped_events(
    feed: DataFrame, sources: Sequence[str] = TRACKED_TABLES
) -> DataFrame:
    """Return the events from `filter_tracked_events` that have a non-null ``updated_at``."""
    return filter_tracked_events(feed, sources).filter("updated_at IS NOT NULL")


def deduplicate_edits(
    feed: DataFrame, sources: Sequence[str] = TRACKED_TABLES
) -> DataFrame:
    """Return the distinct ``(source, id, updated_at)`` edits. Also supports streaming input."""
    return (
        filter_timestamped_events(feed, sources)
        .select(*RECORD_KEY, "updated_at")
        .dropDuplicates()
    )


def find_late_edits(feed: DataFrame) -> DataFrame:
    """Return the edits that arrived after a newer edit to the same table, with their lateness."""
    arrivals = (
        filter_timestamped_events(feed)
        .groupBy(*RECORD_KEY, "updated_at")
        .agg(F.expr("min(received_at) AS received_at"))
    )
    # Break arrival-time ties by oldest edit, so simultaneous arrivals never make each other late.
    window = SlicedWindow(keys=["source"], order=["received_at", "updated_at", "id"])
    with_watermark = window.before(window.slice(arrivals), mark=("max", "updated_at"))
    return with_watermark.filter("updated_at < mark").selectExpr(
        *arrivals.columns,
        "mark",
        f"{micros_between('updated_at', 'mark')} AS behind_micros",
    )


def find_feed_discrepancies(
    feed: DataFrame, catalogue: Catalogue, feed_start: datetime
) -> DataFrame:
    """Return the records where the feed and the tables disagree: deleted, unannounced or ahead."""
    events = filter_tracked_events(feed)
    feed_records = events.groupBy(*RECORD_KEY).agg(
        F.expr("max(updated_at) AS feed_time")
    )
    table_records = union_all(
        catalogue[source].selectExpr(
            f"'{source}' AS source", "id", "updated_at AS table_time", "true AS present"
        )
        for source in TRACKED_TABLES
    )
    gap_expr = f"""CASE WHEN present IS NULL THEN 'deleted'
        WHEN table_time >= {literals.timestamp(feed_start)}
            AND (feed_time IS NULL OR feed_time < table_time) THEN 'unannounced'
        WHEN feed_time IS NOT NULL AND (table_time IS NULL OR table_time < feed_time) THEN 'ahead'
        END"""
    return (
        table_records.join(feed_records, RECORD_KEY, "full")
        .selectExpr("source", "id", f"{gap_expr} AS gap", "feed_time", "table_time")
        .filter("gap IS NOT NULL")
    )


def compute_load_lags(feed: DataFrame, items: DataFrame) -> DataFrame:
    """Match each film edit to the first accepted load at or after it (a forward as-of join)."""
    edits = filter_timestamped_events(feed, [ROOT_TABLE]).selectExpr(
        "id", "updated_at AS time", "false AS is_load"
    )
    loads = items.filter("NOT failed AND id IS NOT NULL").selectExpr(
        "id", "received_at AS time", "true AS is_load"
    )
    window = SlicedWindow(keys=["id"], order=["time", "is_load"])
    events = window.slice(edits.union(loads).distinct())
    return (
        window.after(events, confirmed_at=("min", "if(is_load, time, NULL)"))
        .filter("NOT is_load")
        .selectExpr(
            "id",
            "time AS updated_at",
            "confirmed_at",
            f"{micros_between('time', 'confirmed_at')} AS lag_micros",
        )
    )


def find_unconfirmed_events(
    events: DataFrame, items: DataFrame, deadline: timedelta
) -> DataFrame:
    """Return the events with no accepted load within ``deadline``, with their failed load count.

    ``events`` has one ``(change_id, id, received_at)`` row per change id. An event's response
    counts are the difference between its film's running totals at the two ends of its interval.
    """
    # On equal timestamps, interval starts (side -1) sort before responses (0), and ends (1) after.
    deadline_expr = f"received_at + {literals.interval(deadline)}"
    bounds = events.selectExpr(
        "*", f"stack(2, -1, received_at, 1, {deadline_expr}) AS (side, time)"
    )
    responses = items.groupBy("id", F.expr("received_at AS time")).agg(
        F.expr("0 AS side"),
        F.expr("count_if(failed) AS failed"),
        F.expr("count_if(NOT failed) AS accepted"),
    )
    window = SlicedWindow(keys=["id"], order=["time", "side", "change_id"])
    running_totals = window.before(
        window.slice(union_all([bounds, responses])),
        failed_so_far=("sum", "failed"),
        accepted_so_far=("sum", "accepted"),
    )
    return (
        running_totals.filter("side != 0")
        .groupBy("change_id", "id", "received_at")
        .agg(
            F.expr("sum(side * failed_so_far) AS failed_answers"),
            F.expr("sum(side * accepted_so_far) AS accepted_answers"),
        )
        .filter("accepted_answers = 0")
        .drop("accepted_answers")
    )


def _merge_intervals(intervals: DataFrame, gap: timedelta) -> DataFrame:
    """Merge intervals that overlap or are at most ``gap`` apart, per record and ``day``."""
    frame = "PARTITION BY source, id, day ORDER BY first_edit ROWS BETWEEN UNBOUNDED PRECEDING AND"
    session_expiry = (
        f"max(last_edit) OVER ({frame} 1 PRECEDING) + {literals.interval(gap)}"
    )
    session_id = (
        "count_if(is_new) OVER (PARTITION BY source, id, day ORDER BY first_edit)"
    )
    return (
        intervals.selectExpr("*", f"first_edit > {session_expiry} AS is_new")
        .selectExpr("*", f"{session_id} AS burst")
        .groupBy(*RECORD_KEY, "day", "burst")
        .agg(
            F.expr("min(first_edit) AS first_edit"),
            F.expr("max(last_edit) AS last_edit"),
            F.expr("sum(edits) AS edits"),
        )
        .drop("burst")
    )


def merge_edit_sessions(
    sessions: DataFrame, edits: DataFrame, gap: timedelta
) -> DataFrame:
    """Add new, distinct edits to existing sessions, merging sessions at most ``gap`` apart.

    To limit skew, no window partition holds all edits of a hot record. Edits are pre-aggregated
    into one interval per time bucket of length ``gap``, and intervals are merged per day. Only
    those near midnight, at most two per day, are then merged across days.
    """
    intervals = edits.groupBy(
        *RECORD_KEY, F.expr(f"{floor_time('updated_at', gap)} AS slot")
    ).agg(
        F.expr("min(updated_at) AS first_edit"),
        F.expr("max(updated_at) AS last_edit"),
        F.expr("count(*) AS edits"),
    )
    daily_intervals = (
        sessions.unionByName(intervals.drop("slot"))
        .selectExpr("*", "explode(sequence(date(first_edit), date(last_edit))) AS day")
        .withColumn("edits", F.expr("if(day = date(first_edit), edits, 0)"))
    )
    margin = literals.interval(gap)
    day_expr = (
        f"if(date(first_edit - {margin}) = date(last_edit + {margin}), day, NULL)"
    )
    merged = _merge_intervals(daily_intervals, gap).withColumn("day", F.expr(day_expr))
    return _merge_intervals(merged, gap).drop("day")
