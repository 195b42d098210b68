"""Tests for sync watermarks, restarts and concurrent source updates."""

import json
from datetime import datetime, timedelta

import pytest

from reelindex.operators.documents import build_film_documents
from reelindex.plans.repair import apply_renames, repair
from reelindex.plans.sync import (
    ScanOptions,
    poll,
    rebuild,
    run_minimal_sync,
    run_people_sync,
    run_sync,
)
from reelindex.sinks.marks import StateFiles
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from tests.compare import assert_same_rows, collect_sorted_ids
from tests.tables import SMALL_CATALOGUE, day

FINAL_MARKS = {"filmwork": day(4), "person": day(4), "genre": day(3)}


@pytest.fixture
def with_films(spark, make_tables):
    """Return a factory that builds the small catalogue with additional films."""

    def make_catalogue(*films):
        tables = {**SMALL_CATALOGUE, "filmwork": [*SMALL_CATALOGUE["filmwork"], *films]}
        return ParquetTables(spark, make_tables(**tables))

    return make_catalogue


@pytest.mark.parametrize(
    ("source", "mark", "rebuilt", "next_mark"),
    [
        ("filmwork", None, "f1 f2 f3 f4 f5", day(4)),
        ("filmwork", day(2), "f2 f3 f4 f5", day(4)),
        ("filmwork", day(5), "", day(5)),
        ("person", day(3), "f5", day(4)),
        ("person", day(4), "", day(4)),
        ("genre", day(2), "f1 f2 f6", day(3)),
    ],
)
def test_single_table_sync_advances_only_its_own_watermark(
    catalogue, target, state, source, mark, rebuilt, next_mark
):
    other_watermarks = {name: day(1) for name in FINAL_MARKS if name != source}
    state.save({**other_watermarks, source: mark} if mark else other_watermarks)
    run_sync(catalogue, target, state, ScanOptions([source]))
    assert collect_sorted_ids(target.read()) == rebuilt.split()
    assert state.load() == {**other_watermarks, source: next_mark}


def test_scan_options_reject_untracked_tables():
    with pytest.raises(ValueError, match="career"):
        ScanOptions(["career"])


def test_sync_is_idempotent(catalogue, target, state):
    for _ in range(2):
        run_sync(catalogue, target, state)
        assert_same_rows(target.read(), build_film_documents(catalogue))
        assert state.load() == FINAL_MARKS


def test_failed_write_leaves_watermarks_and_target_unchanged(catalogue, target, state):
    run_sync(catalogue, target, state, ScanOptions(before=day(2)))
    documents = target.read().collect()
    watermarks = state.load()

    failing_tables = {name: catalogue[name] for name in SMALL_CATALOGUE}
    failing_tables["filmwork"] = failing_tables["filmwork"].selectExpr(
        "* EXCEPT (title)", "if(id = 'f4', raise_error('disk full'), title) AS title"
    )
    with pytest.raises(Exception, match="disk full"):
        run_sync(failing_tables, target, state)
    assert (target.read().collect(), state.load()) == (documents, watermarks)

    run_sync(catalogue, target, state)
    assert_same_rows(target.read(), build_film_documents(catalogue))


def test_watermark_does_not_skip_concurrent_edit(catalogue, with_films, target, state):
    edited_tables = with_films(("f7", "Added Meanwhile", None, None, day(9)))

    class EditedAfterFirstRead:
        def __init__(self):
            self.tables = catalogue

        def __getitem__(self, name):
            df, self.tables = self.tables[name], edited_tables
            return df

    runs = poll(EditedAfterFirstRead(), target, state, pause=timedelta(0))
    next(runs)
    assert "f7" not in collect_sorted_ids(target.read()) and state.load()[
        "filmwork"
    ] == day(4)
    next(runs)
    assert "f7" in collect_sorted_ids(target.read()) and state.load()[
        "filmwork"
    ] == day(9)


def test_overlap_captures_late_commit_without_rewinding_watermark(
    with_films, target, state
):
    tables = with_films(
        ("f7", "Slow Transaction", None, None, day(5) - timedelta(seconds=30))
    )
    state.save({"filmwork": day(5)})
    run_sync(
        tables, target, state, ScanOptions(["filmwork"], overlap=timedelta(minutes=1))
    )
    assert collect_sorted_ids(target.read()) == ["f7"] and state.load() == {
        "filmwork": day(5)
    }


def test_rebuild_resets_documents_and_watermarks(catalogue, with_films, target, state):
    rebuild(with_films(("f7", "Deleted Later", None, None, day(9))), target, state)
    rebuild(catalogue, target, state)
    assert_same_rows(target.read(), build_film_documents(catalogue))
    assert state.load() == FINAL_MARKS


def test_minimal_sync_emits_no_updates_on_rerun(
    spark, catalogue, target, state, tmp_path
):
    for name, action, expected_count in [("first", "insert", 6), ("second", "skip", 0)]:
        state.save({})
        updates = KeyedTable(spark, tmp_path / name)
        actions = run_minimal_sync(catalogue, target, updates, state)
        assert [row.action for row in actions.collect()] == [action] * 6
        assert updates.read().count() == expected_count and state.load() == FINAL_MARKS


def test_people_sync_saves_filmwork_and_person_watermarks(catalogue, target, state):
    run_people_sync(catalogue, target, state)
    assert collect_sorted_ids(target.read()) == ["p1", "p2", "p3", "p4", "p5"]
    assert state.load() == {"filmwork": day(4), "person": day(4)}


def test_repair_deletes_orphans_and_is_idempotent(
    spark, catalogue, with_films, target, tmp_path
):
    target.overwrite(
        build_film_documents(with_films(("f7", "Deleted Later", None, None, None)))
    )
    deleted = KeyedTable(spark, tmp_path / "deleted")
    repair(catalogue, target, deleted)
    assert {row.action for row in repair(catalogue, target, deleted).collect()} == {
        "keep"
    }
    assert collect_sorted_ids(deleted.read()) == ["f7"]


def test_apply_renames_matches_rebuild_and_is_idempotent(
    spark, catalogue, make_tables, target
):
    people = [("p1", "Ann MARRIED", day(9)), *SMALL_CATALOGUE["person"][1:]]
    edited_tables = ParquetTables(
        spark, make_tables(**{**SMALL_CATALOGUE, "person": people})
    )
    target.overwrite(build_film_documents(catalogue))
    for updated_ids in (["f1"], []):
        version = apply_renames(edited_tables["person"], day(9), target)
        assert collect_sorted_ids(target.read(since=version)) == updated_ids
    assert_same_rows(target.read(), build_film_documents(edited_tables))


def test_state_files_preserve_microsecond_precision(spark, tmp_path):
    files = StateFiles(spark, tmp_path)
    assert files.read() == {}
    files.write(
        {"filmwork": "2024-05-29 09:30:15.000250", "person": "2024-06-10 00:00:00"}
    )
    assert json.loads((tmp_path / "genre_state.json").read_text()) == {}
    assert files.read() == {
        "filmwork": datetime(2024, 5, 29, 9, 30, 15, 250),
        "person": datetime(2024, 6, 10),
    }


def test_state_file_with_timezone_offset_is_converted_to_utc(spark, tmp_path):
    (tmp_path / "genre_state.json").write_text('{"genre": "2024-06-10 03:00:00+03:00"}')
    assert StateFiles(spark, tmp_path).read() == {"genre": datetime(2024, 6, 10)}


def test_externally_modified_state_file_is_readable(spark, tmp_path):
    files = StateFiles(spark, tmp_path)
    files.write({"genre": "2024-06-10 00:00:00"})
    (tmp_path / "genre_state.json").write_text('{"genre": "2024-06-11 00:00:00"}')
    assert files.read() == {"genre": datetime(2024, 6, 11)}
