"""Streaming jobs that monitor bulk responses. Late data is never dropped."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelindex.functions import literals
from reelindex.model import ROOT_TABLE
from reelindex.operators.feed import filter_tracked_events, find_unconfirmed_events
from reelindex.operators.frames import union_all
from reelindex.operators.responses import count_response_items, explode_response_items
from reelindex.sinks.table import DAY_COLUMN, KeyedTable
from reelindex.streaming.batches import foreach_batch, upsert_updates
from reelindex.workspace import stored

FILM_DAY_KEY = [DAY_COLUMN, "id"]
ALERT_SCHEMA = "change_id bigint, id string, received_at timestamp_ntz, failed_answers bigint, day date"


def monitor_failure_rates(
    responses_df: DataFrame,
    rates_table: KeyedTable,
    window_duration: str = "1 hour",
    slide_duration: str = "15 minutes",
) -> DataStreamWriter:
    """Maintain failure counts per sliding window in ``rates_table``, keyed by ``window_start``."""
    windowed_df = (
        count_response_items(responses_df)
        .groupBy(F.window("received_at", window_duration, slide_duration))
        .agg(
            F.expr("count(*) AS responses"),
            F.expr("count_if(item_count IS NULL) AS unreadable"),
            F.expr("coalesce(sum(item_count), 0) AS item_count"),
            F.expr("coalesce(sum(failed), 0) AS failed"),
            F.expr("coalesce(sum(throttled), 0) AS throttled"),
        )
        .selectExpr(
            "window.start AS window_start",
            "* EXCEPT (window)",
            "try_divide(failed, item_count) AS failure_rate",
        )
    )
    return upsert_updates(windowed_df, rates_table)


def alert_unconfirmed(
    feed_df: DataFrame,
    responses_df: DataFrame,
    loads_table: KeyedTable,
    alerts_table: KeyedTable,
    timeout: timedelta = timedelta(hours=1),
) -> DataStreamWriter:
    """Maintain alerts for film change events that no load confirmed within ``timeout``.

    A stream-stream outer join would require watermarks, losing late rows and the last hour.
    Instead, an event stays in ``alerts_table`` from arrival until a successful load clears it.
    ``loads_table`` retains load results for events that have not arrived yet. Both tables are keyed
    by `FILM_DAY_KEY`, and a batch reads only the days within ``timeout`` of its rows.
    """
    alerts_table.create(ALERT_SCHEMA)
    event_columns = ["change_id", "id", "received_at"]
    load_columns = ["id", "received_at", "failed"]
    events_df = (
        filter_tracked_events(feed_df, [ROOT_TABLE])
        .select(*event_columns)
        .dropDuplicates(["change_id"])
    )
    items_df = (
        explode_response_items(responses_df)
        .filter("id IS NOT NULL")
        .select(*load_columns)
    )

    timeout_interval = literals.interval(timeout)
    day_expr = f"date(received_at) AS {DAY_COLUMN}"

    def build_film_day_keys(df: DataFrame, start_expr: str, end_expr: str) -> DataFrame:
        date_range_expr = (
            f"explode(sequence(date({start_expr}), date({end_expr}))) AS {DAY_COLUMN}"
        )
        return df.selectExpr(date_range_expr, "id").distinct()

    def process_batch(batch_df: DataFrame, batch_id: str) -> None:
        if not loads_table.has_batch(batch_id):
            loads_table.append(
                batch_df.filter("change_id IS NULL").selectExpr(
                    *load_columns, day_expr
                ),
                batch_id,
            )
        if not alerts_table.has_batch(batch_id):
            affected_keys_df = build_film_day_keys(
                batch_df, f"received_at - {timeout_interval}", "received_at"
            )
            new_events_df = batch_df.filter("change_id IS NOT NULL").select(
                *event_columns
            )
            pending_df = stored(
                alerts_table.lookup(affected_keys_df)
                .select(*event_columns)
                .union(new_events_df)
            )
            loads_df = loads_table.lookup(
                build_film_day_keys(
                    pending_df, "received_at", f"received_at + {timeout_interval}"
                )
            )
            unconfirmed_df = find_unconfirmed_events(
                pending_df, loads_df, timeout
            ).selectExpr("*", day_expr)
            alerts_table.upsert(
                unconfirmed_df, replacing=affected_keys_df, batch=batch_id
            )

    return foreach_batch(union_all([events_df, items_df]), process_batch)
