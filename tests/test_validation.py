"""Tests for raw JSON messages: strict validation, type coercion, ingestion and version history."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import numpy as np
import pytest

from reelindex.model import PEOPLE_FIELDS
from reelindex.plans.ingest import ingest, split_by_verdict
from reelindex.queries import ingest as queries
from reelindex.queries import streams
from reelindex.sinks.journal import PublishedFolder
from reelindex.sinks.table import KeyedTable
from reelindex.sources.parquet import ParquetTables
from tests.brute_force import (
    Number,
    conform,
    parse_object,
    undeclared,
    group_valid_messages_by_id,
)
from tests.compare import assert_same_rows, collect_rows, read_table_rows
from tests.tables import day, write_tables

# Synthetic message bodies covering edge cases and malformed JSON.
EDGE_CASE_BODIES = [
    None,
    "",
    "null",
    "{}",
    ' \r\n\t{"id":"v"} \n',
    '\ufeff{"id":"v"}',
    '{"id":',
    '{"id":"v"}{"id":"w"}',
    '{"id":"v"},{"id":"w"}',
    '{"id":"v"}] trailing',
    '{"id":"v",}',
    "{'id':'v'}",
    '{1:2,"id":"v"}',
    '{"id":"v" /* note */}',
    '{"id":"tab\there"}',
    '{"id":"v","id":"v"}',
    '{"id":"v","\\u0069d":"w"}',
    '{"id: STRING, title":"a key that looks like part of a type"}',
    '{"id":"v","rating":7.25,"genres":["a",null],"actors":[{"id":"p"},null,{"full_name":"n"},{}]}',
    '{"extra":{"a":1,"a":2}}',
    '{"\\u0069d":"escaped \\"12\\" \\\\","title":"\\ud83c\\udfac $1 ${x}"}',
    '{"ID":"v","year":null,"":1,"actors.age":2,"actors":[{"age":"4"},{"age":4}]}',
    '{"actors":{"id":1,"age":40},"writers":[[{"age":1}]],"title":{"age":1}}',
    '{"id":1.50,"title":1E+5,"description":-0,"genres":[0.10,true,null,"x","x"]}',
    '{"id":123456789012345678901234567890123456789012345,"title":false}',
    '{"actors":[{},null,{"id":2.0,"full_name":true}],"writers":[],"directors":["x"]}',
    '{"actors":[{"id":[]}],"genres":[[]],"actors_names":{},"writers_names":7,"title":[]}',
    '{"title":"[1]","description":"{}","genres":"[\\"x\\"]","actors":"{}"}',
    *(
        f'{{"rating":{value}}}'
        for value in "0 -0.0 8.6 1e38 1e39 1e999 01 1. .5 +1 NaN".split()
    ),
    *(f'{{"rating":{value}}}' for value in "true null [7] {}".split()),
    *(
        f'{{"rating":"{text}"}}'
        for text in "7.5|1e2| 7|7\\n|7,5|07|7f|NaN|Infinity|٧|".split("|")
    ),
]


def generate_mutated_bodies(count: int) -> list[str]:
    rng = random.Random(3)
    valid_bodies = [body for body in EDGE_CASE_BODIES if parse_object(body)]
    bodies = []
    for body in rng.choices(valid_bodies, k=count):
        offset = rng.randrange(len(body))
        fragment = rng.choice([*'{}[]":,\\-.e01 ', "", "", "null", '"a":1,'])
        bodies.append(body[:offset] + fragment + body[offset + rng.randrange(2) :])
    # Skip unpaired surrogates: they have no UTF-8 encoding, so the expected result is undefined.
    return [
        body for body in bodies if "\\ud" not in body.replace("\\ud83c\\udfac", "", 1)
    ]


@pytest.fixture(scope="module")
def tricky_dir(spark, tmp_path_factory):
    bodies = EDGE_CASE_BODIES + [
        b for b in generate_mutated_bodies(4000) if "\\\\ud83c" not in b
    ]
    messages = [(n, day(n % 9 + 1), body) for n, body in enumerate(bodies)]
    return write_tables(tmp_path_factory.mktemp("tricky"), incoming_docs=messages)


@pytest.fixture(params=["sample_dir", "tricky_dir"])
def messages_dir(request):
    return request.getfixturevalue(request.param)


def read_parsed_messages(input_dir):
    return [
        (row, parse_object(row["body"]))
        for row in read_table_rows(input_dir, "incoming_docs")
    ]


def test_strict_validation_verdicts(spark, messages_dir):
    expected = []
    for message, fields in read_parsed_messages(messages_dir):
        paths = sorted({path for path, _ in undeclared(fields or {})})
        verdict = (
            "malformed" if fields is None else "undeclared" if paths else "accepted"
        )
        expected.append(
            {
                "message_id": message["message_id"],
                "verdict": verdict,
                "unknown_fields": paths,
            }
        )
    assert_same_rows(queries.validate_strict(spark, messages_dir), expected)


def test_messages_are_partitioned_by_validation_outcome(spark, make_tables, tmp_path):
    bodies = ['{"id":"a"}', '{"year":1999}', '{"id":']
    input_dir = make_tables(
        incoming_docs=[(n, None, body) for n, body in enumerate(bodies)]
    )
    output = PublishedFolder(spark, tmp_path)
    split_by_verdict(ParquetTables(spark, input_dir)["incoming_docs"], output)
    for outcome, expected in [("accepted", bodies[:1]), ("rejected", bodies[1:])]:
        partition_df = spark.read.parquet(f"{output.current()}/outcome={outcome}")
        assert [
            row.body for row in partition_df.orderBy("message_id").collect()
        ] == expected


def test_type_coercion(spark, messages_dir):
    expected = []
    for message, fields in read_parsed_messages(messages_dir):
        if fields is not None:
            document, bad_fields = conform(fields)
            document["rating"] = document["rating"] and float(
                np.float32(document["rating"])
            )
            expected.append(
                {
                    "message_id": message["message_id"],
                    **document,
                    "bad_fields": bad_fields,
                }
            )
    assert_same_rows(queries.conform_types(spark, messages_dir), expected)


def test_mapping_drift_profiles_undeclared_fields(spark, messages_dir):
    type_names = {
        list: "array",
        bool: "boolean",
        Number: "number",
        dict: "object",
        str: "string",
    }
    occurrences_by_path = defaultdict(list)
    types_by_path = defaultdict(set)
    for message, fields in read_parsed_messages(messages_dir):
        undeclared_fields = undeclared(fields or {})
        for path in dict(undeclared_fields):
            occurrences_by_path[path].append(
                (message["sent_at"], len(dict(undeclared_fields)) == 1)
            )
        for path, value in undeclared_fields:
            types_by_path[path].add(type_names.get(type(value), "null"))
    expected = [
        {
            "path": path,
            "messages": len(occurrences),
            "sole_cause": sum(is_sole_cause for _, is_sole_cause in occurrences),
            "first_sent": min(
                (sent_at for sent_at, _ in occurrences if sent_at), default=None
            ),
            "last_sent": max(
                (sent_at for sent_at, _ in occurrences if sent_at), default=None
            ),
            "json_types": sorted(types_by_path[path]),
        }
        for path, occurrences in occurrences_by_path.items()
    ]
    assert_same_rows(queries.mapping_drift(spark, messages_dir), expected)


def test_pathological_json_does_not_fail_the_job(spark, make_tables):
    # Synthetic bodies with unpaired surrogates and very deep, unterminated nesting.
    bodies = [
        r'{"\ud800":1,"\ud801":2}',
        "[" * 100_000,
        r'{"title":"\uD800 \\ud800 \ud83c\udfac"}',
    ]
    input_dir = make_tables(
        incoming_docs=[(n, None, body) for n, body in enumerate(bodies)]
    )
    conformed_df = queries.conform_types(spark, input_dir).select("message_id", "title")
    assert conformed_df.collect() == [(2, "\ufffd \\ud800 🎬")]


def test_very_large_valid_bodies_are_not_flagged_as_malformed(spark, make_tables):
    # Synthetic bodies that exceed common parser limits, each followed by a malformed variant.
    long_number = "1" * 1200
    long_key = "k" * 50_001
    long_text = "x" * 20_000_001
    nested_template = '{{"id":"c","title":' + "[" * 50_000 + "{}" + "]" * 50_000 + "}}"
    bodies = [
        *(
            f'{{"id":"a","title":{digits}}}'
            for digits in (long_number, "0" + long_number)
        ),
        *(
            f'{{"id":"b","{long_key}":1{extra_field}}}'
            for extra_field in ("", f',"{long_key}":2')
        ),
        *(nested_template.format(inner) for inner in ('{"a":1}', '{"a":1,"a":2}')),
        *(f'{{"id":"d","description":"{long_text}"{suffix}' for suffix in ("}", "")),
    ]
    input_dir = make_tables(
        incoming_docs=[(n, None, body) for n, body in enumerate(bodies)]
    )
    verdicts = [
        row.verdict
        for row in sorted(queries.validate_strict(spark, input_dir).collect())
    ]
    assert verdicts[::2] == ["accepted", "undeclared", "accepted", "accepted"]
    assert verdicts[1::2] == ["malformed"] * 4
    conformed_df = queries.conform_types(spark, input_dir)
    actual = conformed_df.selectExpr(
        "id", "title", "len(description)", "bad_fields"
    ).collect()
    assert sorted(actual) == [
        ("a", long_number, None, []),
        ("b", None, None, []),
        ("c", None, None, ["title"]),
        ("d", None, len(long_text), []),
    ]


def expected_loaded_documents(input_dir) -> list[dict]:
    docs_by_id = {
        row["id"]: {**row, "message_id": None}
        for row in read_table_rows(input_dir, "movies")
    }
    for doc_id, messages in group_valid_messages_by_id(
        read_table_rows(input_dir, "incoming_docs")
    ).items():
        docs_by_id[doc_id] = {
            **messages[-1]["document"],
            "message_id": messages[-1]["message_id"],
        }
    return list(docs_by_id.values())


def test_ingest_upserts_latest_valid_message(spark, data_dir):
    assert_same_rows(
        queries.ingest_documents(spark, data_dir), expected_loaded_documents(data_dir)
    )


def test_streaming_ingest_keeps_latest_valid_message_per_id(spark, data_dir):
    expected = [
        {
            **messages[-1]["document"],
            "message_id": messages[-1]["message_id"],
            "sent_at": messages[-1]["sent_at"],
            "accepted": len(messages),
        }
        for messages in group_valid_messages_by_id(
            read_table_rows(data_dir, "incoming_docs")
        ).values()
    ]
    assert_same_rows(streams.stream_ingest_documents(spark, data_dir), expected)


def test_streaming_keyword_counts_match_loaded_documents(spark, data_dir):
    counts = Counter()
    for document in expected_loaded_documents(data_dir):
        counts.update({("genres", genre) for genre in document["genres"] or ()})
        for people_field in PEOPLE_FIELDS:
            counts.update(
                {
                    (f"{people_field}.id", p["id"])
                    for p in document[people_field] or ()
                    if p
                }
            )
    expected = [
        {"field": field, "value": value, "docs": doc_count}
        for (field, value), doc_count in counts.items()
        if value is not None
    ]
    assert_same_rows(streams.stream_keyword_counts(spark, data_dir), expected)


def test_document_history_builds_scd2_versions(spark, data_dir):
    expected = []
    for doc_id, messages in group_valid_messages_by_id(
        read_table_rows(data_dir, "incoming_docs")
    ).items():
        runs = [list(run) for _, run in groupby(messages, key=lambda m: m["document"])]
        for version_no, run in enumerate(runs, start=1):
            current, previous = (
                run[0]["document"],
                runs[max(version_no - 2, 0)][0]["document"],
            )
            expected.append(
                {
                    "id": doc_id,
                    "version_no": version_no,
                    "message_id": run[0]["message_id"],
                    "messages": len(run),
                    "valid_from": run[0]["sent_at"],
                    "valid_to": (
                        runs[version_no][0]["sent_at"]
                        if version_no < len(runs)
                        else None
                    ),
                    "is_current": version_no == len(runs),
                    "changed_fields": sorted(
                        field for field in current if current[field] != previous[field]
                    ),
                }
            )
    assert_same_rows(queries.document_history(spark, data_dir), expected)


def test_ingest_is_idempotent_for_target_and_quarantine(spark, make_tables, tmp_path):
    bodies = [
        '{"id":"a","rating":0}',
        '{"id":"a","x":1}',
        '{"id":"a","rating":[]}',
        "{}",
        "{",
    ]
    input_dir = make_tables(
        incoming_docs=[(n, day(n + 1), body) for n, body in enumerate(bodies)]
    )
    target = KeyedTable(spark, tmp_path / "target")
    quarantine = KeyedTable(spark, tmp_path / "quarantine", key=["message_id"])
    for _ in range(2):
        ingest(ParquetTables(spark, input_dir)["incoming_docs"], target, quarantine)

    assert collect_rows(target.read().select("id", "rating")) == [
        {"id": "a", "rating": 0.0}
    ]
    quarantined_rows = quarantine.read().orderBy("message_id").collect()
    assert [row.reason for row in quarantined_rows] == [
        "undeclared",
        "bad_type",
        "no_id",
        "malformed",
    ]
    assert [row.body for row in quarantined_rows] == bodies[1:]
