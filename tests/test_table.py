"""Tests for KeyedTable, its commit log and the shared workspace."""

import random
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from reelindex.functions import literals
from reelindex.sinks.journal import CommitLog
from reelindex.sinks.table import KeyedTable
from reelindex.workspace import scratch_scope, get_shared_root, stored
from tests.compare import assert_same_rows, collect_sorted_ids
from tests.settings import LARGE_DATA_SETTINGS


def rows(spark, keys, value=0):
    keys_sql = f"cast(array({literals.string_list(keys)}) AS array<string>)"
    return spark.sql(f"SELECT explode({keys_sql}) AS id, {value} AS value")


def test_random_upserts_match_reference_dict_across_compactions(spark, tmp_path):
    rng = random.Random(1)
    table = KeyedTable(spark, tmp_path, max_segments=3)
    expected = dict.fromkeys(map(str, range(2000)), -1)
    table.overwrite(rows(spark, expected, -1))
    base_files = table.read().inputFiles()
    for step in range(10):
        affected_keys = [str(key) for key in rng.sample(range(1990, 2005), 6)]
        upserted_keys = affected_keys[: rng.randrange(7)]
        version = table.upsert(
            rows(spark, upserted_keys, step), replacing=rows(spark, affected_keys)
        )
        expected = {k: v for k, v in expected.items() if k not in affected_keys}
        expected |= dict.fromkeys(upserted_keys, step)
        assert sorted(table.read().collect()) == sorted(expected.items())
        assert collect_sorted_ids(table.read(since=version)) == sorted(upserted_keys)
        assert collect_sorted_ids(table.lookup(rows(spark, ["0", *affected_keys]))) == [
            "0",
            *sorted(upserted_keys),
        ]
    assert set(base_files) <= set(
        table.read().inputFiles()
    ), "small upserts rewrote the large segment"

    table.compact()
    assert sorted(table.read().collect()) == sorted(expected.items())
    active_dirs = {
        Path(urlparse(file).path).parent for file in table.read().inputFiles()
    }
    assert (
        set(map(Path, table.obsolete_folders()))
        == set((tmp_path / "data").iterdir()) - active_dirs
    )


def test_candidates_match_full_read_with_null_duplicate_and_deleted_keys(
    spark, tmp_path, configure
):
    table = KeyedTable(spark, tmp_path, max_segments=3)
    null_key_df = spark.sql("SELECT string(NULL) AS id, 0 AS value")
    table.overwrite(rows(spark, "aabbcdefghijklmn").union(null_key_df))
    table.upsert(rows(spark, "acc", 1).union(null_key_df))
    table.upsert(rows(spark, "x", 2), replacing=rows(spark, "dx"))
    table.append(rows(spark, "ae", 3))
    table.upsert(rows(spark, ""))
    configure(LARGE_DATA_SETTINGS)
    keys_df = rows(spark, "aabcdefghijklmnxy").union(null_key_df).select("id")
    assert_same_rows(table.candidates(keys_df), table.read())
    assert table.candidates(keys_df).filter("id IS NULL").count() == 2
    assert table.candidates(keys_df.limit(0)).isEmpty()


def test_read_snapshot_is_isolated_from_later_writes(spark, target):
    target.overwrite(rows(spark, "ab"))
    snapshot_df = target.read()
    target.upsert(rows(spark, "bc", 1))
    target.drop()
    assert dict(snapshot_df.collect()) == {"a": 0, "b": 0}


def test_create_and_drop_are_idempotent(spark, target):
    target.drop()
    target.create("id string, value int")
    assert target.read().isEmpty()
    target.append(rows(spark, "a"))
    target.create("id string, value int")
    assert collect_sorted_ids(target.read()) == ["a"]
    target.drop()
    with pytest.raises(FileNotFoundError):
        target.read()


def test_upsert_rejects_schema_mismatch(spark, target):
    target.create("id string, value string")
    with pytest.raises(ValueError, match="value int"):
        target.upsert(rows(spark, "a"))


def test_read_rejects_key_mismatch(spark, target):
    target.append(rows(spark, "a"))
    with pytest.raises(ValueError, match="keyed by"):
        KeyedTable(spark, target.path, key=["value"]).read()


def test_last_stream_batch_id_persists_across_other_writes(spark, target):
    target.append(rows(spark, "a"), batch="stream/7")
    target.upsert(rows(spark, "b"))
    target.compact()
    assert target.has_batch("stream/7") and not target.has_batch("stream/8")


def test_commit_rejects_existing_version(spark, tmp_path):
    CommitLog(spark, tmp_path).commit(1, {"writer": "first"})
    with pytest.raises(FileExistsError):
        CommitLog(spark, tmp_path).commit(1, {"writer": "second"})
    assert CommitLog(spark, tmp_path).latest() == (1, {"writer": "first"})


def test_scratch_scope_deletes_only_files_written_in_scope(spark):
    unscoped_df = stored(spark.range(3))
    with scratch_scope(spark):
        scoped_files = stored(spark.range(3)).inputFiles()
    assert not any(Path(urlparse(file).path).exists() for file in scoped_files)
    assert unscoped_df.count() == 3


def test_shared_root_uses_configured_checkpoint_dir(spark):
    assert urlparse(get_shared_root(spark)).path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_shared_root_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(getCheckpointDir=lambda: None, master="yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(SimpleNamespace(sparkContext=context, conf={}))
