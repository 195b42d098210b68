"""Tests for streaming job restarts and batch replays."""

import json
from datetime import timedelta
from pathlib import Path
from types import SimpleNamespace

import pandas as pd
import pytest
from pyspark.errors import StreamingQueryException

from reelindex.operators.fanout import HOURLY_KEY
from reelindex.queries import streams
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.replica import Replica
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables, read_table_stream
from reelindex.streaming.batches import run_available_now, start_available
from reelindex.streaming.commits import sync_from_commits
from reelindex.streaming.messages import (
    KEYWORD_KEY,
    _update_version_state,
    count_keywords,
    ingest_stream,
)
from reelindex.streaming.notices import (
    BURST_KEY,
    REBUILD_COUNT_KEY,
    debounce_edits,
    monitor_rebuilds,
    sync_from_notices,
)
from reelindex.streaming.replay import StreamReplayer
from reelindex.streaming.responses import FILM_DAY_KEY, alert_unconfirmed
from tests.compare import assert_same_rows, collect_sorted_ids, collect_rows
from tests.tables import SMALL_CATALOGUE, day, write_tables


@pytest.fixture
def crash_second_batch(monkeypatch):
    """Make a replay's second batch fail right after a given write, and restart the job."""

    def inject_failure(after_write: int) -> list:
        runs, writes = [], []

        def wrap_with_crash(write):
            def write_then_crash(table, *args, **kwargs):
                version = write(table, *args, **kwargs)
                if len(runs) == 2:
                    writes.append(table)
                    if len(writes) == after_write:
                        raise RuntimeError("power cut")
                return version

            return write_then_crash

        def start_after_crash(job, checkpoint):
            runs.append(checkpoint)
            if len(runs) == 2:
                with pytest.raises(StreamingQueryException, match="power cut"):
                    run_available_now(job, checkpoint)
            return start_available(job, checkpoint)

        monkeypatch.setattr(KeyedTable, "upsert", wrap_with_crash(KeyedTable.upsert))
        monkeypatch.setattr(KeyedTable, "append", wrap_with_crash(KeyedTable.append))
        monkeypatch.setattr(
            "reelindex.streaming.replay.start_available", start_after_crash
        )

    return inject_failure


@pytest.mark.parametrize(
    ("query", "after_write"),
    [
        (streams.sync_stream, 1),
        (streams.sync_commit_log, 2),
        (streams.stream_latest_changes, 1),
        (streams.stream_edit_bursts, 1),
        (streams.stream_rebuild_load, 2),
        (streams.stream_ingest_documents, 2),
        (streams.stream_keyword_counts, 1),
        (streams.stream_bulk_failures, 1),
        (streams.stream_unconfirmed_changes, 2),
    ],
)
def test_batch_replay_after_crash_is_idempotent(
    spark, odd_dir, crash_second_batch, query, after_write
):
    expected = collect_rows(query(spark, odd_dir))
    crash_second_batch(after_write)
    assert_same_rows(query(spark, odd_dir), expected)


def test_malformed_messages_are_quarantined_exactly_once(
    spark, make_tables, crash_second_batch, target, tmp_path
):
    # Synthetic messages with truncated JSON bodies.
    folder = make_tables(incoming_docs=[(i, day(i), '{"id":') for i in range(1, 7)])
    replayer = StreamReplayer(ParquetTables(spark, folder))
    quarantine = KeyedTable(spark, tmp_path / "kept")
    crash_second_batch(after_write=1)
    replayer.run(ingest_stream(replayer.stream("incoming_docs"), target, quarantine))
    assert sorted(row.message_id for row in quarantine.read().collect()) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]


@pytest.fixture
def deliver(make_tables, tmp_path):
    """Return a function that writes table rows to a new Parquet file in ``inbox``."""
    (tmp_path / "inbox").mkdir()

    def write_input_file(table: str, *rows) -> None:
        folder = Path(make_tables(**{table: rows}))
        (folder / f"{table}.parquet").rename(
            tmp_path / "inbox" / f"{folder.name}.parquet"
        )

    return write_input_file


def test_late_stale_message_is_counted_without_overwriting(
    spark, deliver, target, tmp_path
):
    messages = read_table_stream(spark, "incoming_docs", str(tmp_path / "inbox"))
    job = ingest_stream(messages, target, KeyedTable(spark, tmp_path / "quarantine"))
    versions = [(1, day(5), "new"), (2, day(1), "old"), (3, None, "undated")]
    for message_id, sent_at, title in versions:
        deliver(
            "incoming_docs",
            (message_id, sent_at, json.dumps({"id": "f", "title": title})),
        )
        run_available_now(job, str(tmp_path / "checkpoint"))
    assert target.read().select("title", "message_id", "accepted").collect() == [
        ("new", 1, 3)
    ]


def test_late_edits_merge_into_multi_day_burst(spark, deliver, tmp_path):
    def make_edit(minutes: int) -> tuple:
        return minutes, "filmwork", "f", day(1) + timedelta(minutes=minutes), day(9)

    bursts = KeyedTable(spark, tmp_path / "bursts", BURST_KEY)
    job = debounce_edits(
        read_table_stream(spark, "change_feed", str(tmp_path / "inbox")), bursts
    )
    on_time = [minutes for minutes in range(600, 5001, 10) if minutes != 3600]
    for batch in (on_time, [3600, 2005, 2005, 610, 5011]):
        deliver("change_feed", *map(make_edit, batch))
        run_available_now(job, str(tmp_path / "checkpoint"))
    assert sorted(bursts.read().drop(*BURST_KEY).collect()) == [
        (make_edit(600)[3], make_edit(5000)[3], len(on_time) + 2),
        (make_edit(5011)[3], make_edit(5011)[3], 1),
    ]


def test_first_batch_of_new_stream_is_not_treated_as_replay(
    spark, deliver, target, tmp_path
):
    deliver("incoming_docs", (1, day(1), json.dumps({"id": "f"})), (2, day(1), "{}"))
    messages = read_table_stream(spark, "incoming_docs", str(tmp_path / "inbox"))
    quarantine = KeyedTable(spark, tmp_path / "quarantine")
    for checkpoint in ("first", "second"):
        run_available_now(
            ingest_stream(messages, target, quarantine), str(tmp_path / checkpoint)
        )
    assert quarantine.read().count() == 2 and target.read().first().accepted == 1


def test_restart_reads_only_new_change_events_and_uses_current_catalogue(
    spark, make_tables, deliver, target, tmp_path
):
    folder = make_tables(**SMALL_CATALOGUE)
    feed = read_table_stream(spark, "change_feed", str(tmp_path / "inbox"))
    job = sync_from_notices(feed, ParquetTables(spark, folder), target)
    deliver("change_feed", (1, "filmwork", "f1", day(1), day(1)))
    run_available_now(job, str(tmp_path / "checkpoint"))
    first_run_version = target.version()

    write_tables(folder, **{**SMALL_CATALOGUE, "genre": [("g3", "Farce", day(9))]})
    deliver("change_feed", (2, "genre", "g3", None, day(9)))
    run_available_now(job, str(tmp_path / "checkpoint"))
    rebuilt_df = target.read(since=first_run_version + 1)
    assert dict(rebuilt_df.select("id", "genres").collect()) == {
        "f2": ["farce"],
        "f6": ["farce"],
    }
    assert collect_sorted_ids(target.read()) == ["f1", "f2", "f6"]


def test_out_of_order_commit_does_not_overwrite_newer_data(
    spark, catalogue, deliver, target, tmp_path
):
    edits = read_table_stream(spark, "catalogue_edits", str(tmp_path / "inbox"))
    job = sync_from_commits(
        edits, catalogue, Replica(spark, tmp_path / "replica"), target
    )
    initial_version = target.version()
    for commit_day, name in [(5, "Newer"), (2, "Older")]:
        edit = {
            "edit_id": 9 - commit_day,
            "committed_at": day(commit_day),
            "full_name": name,
        }
        deliver("catalogue_edits", {**edit, "source": "person", "id": "p9"})
        run_available_now(job, str(tmp_path / "checkpoint"))
    assert target.read(since=initial_version + 1).select(
        "id", "directors_names"
    ).collect() == [("f5", ["newer"])]


@pytest.mark.parametrize("job_name", ["alerts", "rebuilds"])
def test_small_batch_scans_only_affected_days(
    spark, catalogue, deliver, configure, monkeypatch, tmp_path, job_name
):
    configure(
        {"spark.sql.adaptive.enabled": "false", "parquet.page.row.count.limit": "100"}
    )
    feed = read_table_stream(spark, "change_feed", str(tmp_path / "inbox"))
    if job_name == "alerts":
        (tmp_path / "silence").mkdir()
        responses = read_table_stream(
            spark, "bulk_responses", str(tmp_path / "silence")
        )
        tables = (
            KeyedTable(spark, tmp_path / name, FILM_DAY_KEY)
            for name in ("loads", "alerts")
        )
        job = alert_unconfirmed(feed, responses, *tables)
    else:
        keys = {"tallies": REBUILD_COUNT_KEY, "hours": HOURLY_KEY}
        tables = (KeyedTable(spark, tmp_path / name, key) for name, key in keys.items())
        job = monitor_rebuilds(feed, catalogue, *tables)

    def make_change_event(event_id: int, days: int) -> tuple:
        return (
            event_id,
            "filmwork",
            f"f{event_id}",
            *[day(1) + timedelta(days, hours=12)] * 2,
        )

    deliver("change_feed", *(make_change_event(i, i % 200) for i in range(20_000)))
    run_available_now(job, str(tmp_path / "checkpoint"))

    original_lookup, rows_read = KeyedTable.lookup, []

    def instrumented_lookup(table, keys):
        result_df = original_lookup(table, keys)
        result_df.collect()
        scans = result_df._jdf.queryExecution().executedPlan().collectLeaves()
        for i in range(scans.size()):
            if (metric := scans.apply(i).metrics().get("numOutputRows")).isDefined():
                rows_read.append(metric.get().value())
        return result_df

    monkeypatch.setattr(KeyedTable, "lookup", instrumented_lookup)
    deliver("change_feed", make_change_event(-1, 70))
    run_available_now(job, str(tmp_path / "checkpoint"))
    assert 100 <= sum(rows_read) < 20_000 / 20


def test_count_keywords_limits_arrow_batch_size_in_isolated_session(
    catalogue, tmp_path
):
    conf_key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    spark = catalogue.spark
    original_value = spark.conf.get(conf_key)
    messages = StreamReplayer(catalogue).stream("incoming_docs")
    baseline = PublishedFolder(spark, tmp_path / "baseline")
    counts = KeyedTable(spark, tmp_path / "counts", KEYWORD_KEY)
    count_keywords(messages, catalogue["movies"], baseline, counts)
    assert int(messages.sparkSession.conf.get(conf_key)) <= 500
    assert spark.conf.get(conf_key) == original_value


def test_stale_message_emits_null_row_to_release_state():
    stale_pdf = pd.DataFrame({"sent": [1], "message_id": [1], "keywords": ["[]"]})
    (result_pdf,) = _update_version_state(
        ("f",), [stale_pdf], SimpleNamespace(getOption=(2, 2, "[]"))
    )
    assert result_pdf.to_dict("records") == [{"added": None, "removed": None}]
