"""Test the CLI end to end, from the source catalogue to search results."""

import json
from pathlib import Path

import pytest

from reelindex import cli
from reelindex.queries.delivery import FakeSearchService
from reelindex.sinks.table import KeyedTable
from tests.compare import collect_sorted_ids
from tests.tables import day


@pytest.fixture
def run(capsys):
    """Provide a helper that runs a CLI command with keyword options and returns its stdout lines."""

    def run_command(command: str, **options) -> list[str]:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        cli.main([command, *flags])
        return capsys.readouterr().out.splitlines()

    return run_command


def test_migrate_watermarks_sync_rebuild_index_and_search(
    run, catalogue, target, state, tmp_path
):
    job_options = {
        "source": catalogue.folder,
        "target": target.path,
        "state": state.path,
    }
    (tmp_path / "filmwork_state.json").write_text(json.dumps({"filmwork": str(day(3))}))
    run("import-marks", state_files=tmp_path, state=state.path)
    run("sync", **job_options, tables="filmwork")
    assert collect_sorted_ids(target.read()) == ["f4", "f5"]
    run("export-marks", state=state.path, state_files=tmp_path)
    assert json.loads((tmp_path / "filmwork_state.json").read_text()) == {
        "filmwork": str(day(4))
    }

    run("rebuild", **job_options)
    assert target.read().count() == 6 and len(run("compact", target=target.path)) == 1

    index_options = {
        "index": tmp_path / "index",
        "stop_words": f"{catalogue.folder}/stop_words.parquet",
    }
    run("index", target=target.path, **index_options)
    (hit,) = run("search", **index_options, texts="a dog runs")
    assert hit.split("\t")[:3] == ["a dog runs", "1", "f1"]


def test_stream_ingest_and_repair(spark, run, catalogue, make_tables, target, tmp_path):
    folder = make_tables(
        change_feed=[(1, "person", "p4", None, day(1))],
        incoming_docs=[(1, None, '{"id":"sent"}')],
    )
    spark.read.parquet(f"{folder}/change_feed.parquet").write.parquet(
        str(tmp_path / "feed")
    )
    job_options = {"source": catalogue.folder, "target": target.path}
    run(
        "stream",
        **job_options,
        feed=tmp_path / "feed",
        checkpoint=tmp_path / "progress",
        max_files=1,
    )
    messages_path = f"{folder}/incoming_docs.parquet"
    run(
        "ingest",
        messages=messages_path,
        target=target.path,
        quarantine=tmp_path / "quarantine",
    )
    assert collect_sorted_ids(target.read()) == ["f5", "sent"]

    run("repair", **job_options, out=tmp_path / "deleted")
    assert collect_sorted_ids(KeyedTable(spark, tmp_path / "deleted").read()) == [
        "sent"
    ]


def test_export_load_and_retry(spark, run, catalogue, state, tmp_path, monkeypatch):
    (folder,) = run(
        "export", source=catalogue.folder, state=state.path, out=tmp_path / "export"
    )
    assert (
        sum(file.read_bytes().count(b"\n") for file in Path(folder).glob("part-*"))
        == 12
    )
    assert state.load() == {}

    monkeypatch.setattr(cli, "HttpSender", lambda url, headers: FakeSearchService())
    job_options = {"source": catalogue.folder, "log": tmp_path / "log"}
    run(
        "load",
        **job_options,
        state=state.path,
        url="https://search.example",
        batch_size=1,
    )
    assert (
        KeyedTable(spark, tmp_path / "log" / "answers").read().count() == 6
        and state.load()
    )
    assert len(run("retry", **job_options, out=tmp_path / "resend")) == 1


def test_sync_rejects_untracked_table(run):
    with pytest.raises(SystemExit):
        run("sync", source="tables", target="target", state="state", tables="career")
