"""Test bulk export files, bulk requests and retries without opening network connections."""

import io
import json
from collections import Counter
from pathlib import Path

import pytest

from reelindex.model import DOCUMENT_FIELDS
from reelindex.operators.documents import build_film_documents
from reelindex.operators.responses import explode_response_items
from reelindex.plans.delivery import write_response_errors
from reelindex.queries.delivery import MAX_KEYWORD_BYTES, bulk_export, bulk_load
from reelindex.queries.documents import CHANGED_DOCUMENTS_SQL
from reelindex.sinks.bulk import BulkExport, HttpSender
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from tests.compare import (
    assert_same_rows,
    collect_sorted_ids,
    collect_rows,
    run_duckdb_query,
)
from tests.tables import day


def test_export_round_trips_across_file_splits(spark, data_dir, configure):
    exported_df = bulk_export(spark, data_dir)
    configure({"spark.sql.files.maxPartitionBytes": "4001"})
    rows = collect_rows(exported_df)
    expected = run_duckdb_query(data_dir, CHANGED_DOCUMENTS_SQL)
    assert_same_rows(
        [{field: row[field] for field in DOCUMENT_FIELDS} for row in rows], expected
    )
    assert_same_rows([json.loads(row["source_line"]) for row in rows], expected)
    assert {row["index_name"] for row in rows} == {"movies"}


def test_part_files_contain_complete_action_source_pairs(spark, catalogue, tmp_path):
    documents_df = build_film_documents(catalogue)
    folder = BulkExport(spark, tmp_path).write(
        documents_df.repartition(3), index_name='new "films"'
    )
    sources = []
    for file in Path(folder).glob("part-*"):
        *lines, trailing_bytes = file.read_bytes().split(b"\n")
        assert trailing_bytes == b"" and b"\r" not in b"".join(lines)
        for action, source in zip(lines[::2], lines[1::2], strict=True):
            sources.append(json.loads(source))
            metadata = {"_index": 'new "films"', "_id": sources[-1]["id"]}
            assert json.loads(action) == {"index": metadata}
    assert_same_rows(sources, documents_df)


def test_second_export_replaces_the_first(spark, catalogue, tmp_path):
    export = BulkExport(spark, tmp_path / "export")
    documents_df = build_film_documents(catalogue)
    export.write(documents_df)
    (tmp_path / "export" / "data" / "notes.txt").write_text("someone else's")
    export.write(documents_df.filter("id = 'f2'"))
    assert collect_sorted_ids(export.read()) == ["f2"]

    def count_lines(folder: str) -> int:
        return sum(
            file.read_bytes().count(b"\n")
            for file in (tmp_path / folder).rglob("part-*")
        )

    assert (count_lines("export"), count_lines("export.earlier")) == (2, 12)
    assert (tmp_path / "export" / "data" / "notes.txt").read_text() == "someone else's"


def test_export_prevents_action_line_injection(spark, make_tables):
    # Synthetic injection payload that mimics a bulk action line.
    title = '\n{"index":{"_index":"movies","_id":"forged"}}\n'
    folder = make_tables(filmwork=[("f", title, "{", None, day(1))])
    assert bulk_export(spark, folder).select("id", "title").collect() == [("f", title)]


def test_each_changed_document_is_sent_in_exactly_one_batch(spark, data_dir):
    results = collect_rows(bulk_load(spark, data_dir))
    expected = {
        document["id"]: (
            400 if len((document["title"] or "").encode()) > MAX_KEYWORD_BYTES else 200
        )
        for document in run_duckdb_query(data_dir, CHANGED_DOCUMENTS_SQL)
    }
    assert sorted((row["id"], row["status"]) for row in results) == sorted(
        expected.items()
    )
    batch_sizes = Counter(row["body_id"] for row in results)
    assert all(
        row["body_size"] == batch_sizes[row["body_id"]] <= 100 for row in results
    )
    assert {row["attempts"] for row in results} == {2}


@pytest.fixture
def log(spark, tmp_path):
    return {name: KeyedTable(spark, tmp_path / name) for name in ("answers", "rejects")}


def test_http_sender_posts_newline_delimited_json(monkeypatch):
    requests = []

    def fake_urlopen(request, timeout):
        requests.append(request)
        return io.BytesIO(b'{"items": []}')

    monkeypatch.setattr("urllib.request.urlopen", fake_urlopen)
    assert HttpSender("https://search.example/")(b"{}\n{}\n") == '{"items": []}'
    (request,) = requests
    assert (request.get_method(), request.full_url) == (
        "POST",
        "https://search.example/_bulk",
    )
    assert request.get_header("Content-type") == "application/x-ndjson"
    assert request.data == b"{}\n{}\n"
    with pytest.raises(ValueError, match="http"):
        HttpSender("search.example:9200")


def test_malformed_responses_are_quarantined_with_raw_body(
    spark, make_tables, target, tmp_path
):
    # Synthetic responses: one parseable body and several intentionally malformed ones.
    parseable = '{"items":[7,{"index":{"_id":"f","status":429.5,"error":true}}]}'
    malformed = [
        None,
        "",
        "<html>",
        parseable[:-1],
        parseable + "x",
        '{"items":{}}',
        f"[{parseable}]",
    ]
    responses = [
        (i, day(1), 200, body) for i, body in enumerate([*malformed, parseable])
    ]
    folder = make_tables(bulk_responses=responses)
    quarantine = KeyedTable(spark, tmp_path / "quarantine")
    write_response_errors(
        ParquetTables(spark, folder)["bulk_responses"], target, quarantine
    )
    assert [
        row.body for row in quarantine.read().orderBy("response_id").collect()
    ] == malformed
    rejects_df = target.read().select("item_no", "id", "status", "reason")
    assert rejects_df.collect() == [(1, "f", None, None)]


def test_duplicate_json_keys_in_response_use_last_value(spark, make_tables):
    item = '{"index":{"_id":"f","status":200,"status":503,"error":{"type":"busy"}}}'
    body = f'{{"took":1,"took":2,"items":[],"items":[{item}]}}'
    tables = ParquetTables(spark, make_tables(bulk_responses=[(1, day(1), 200, body)]))
    items_df = explode_response_items(tables["bulk_responses"])
    items_df = items_df.select("id", "status", "failed", "error_type")
    assert items_df.collect() == [("f", 503, True, "busy")]
