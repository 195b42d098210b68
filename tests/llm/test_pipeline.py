"""Test that each corpus pipeline stage removes exactly the bad data injected for it."""

from collections import Counter
from random import Random

import pytest

from corpus_pipeline import STAGES, keep_known_languages, main
from reelindex.workspace import stored
from tests.llm.documents import (
    COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    to_sorted_tuples,
)

RANDOM = Random(1)
QUESTION = generate_text(RANDOM, 15)
FOOTER = generate_text(RANDOM, 8)
ORIGINAL = generate_text(RANDOM, 3000)
CLEAN_ROWS = [(n, generate_text(RANDOM, 50), "en", f"source{n % 3}") for n in range(30)]
DIRTY_ROWS = [
    *((doc_id, f"{text}\n{FOOTER}", *rest) for doc_id, text, *rest in CLEAN_ROWS),
    (40, generate_text(RANDOM, 200, "sch ei ung ü keit"), "de", "source0"),
    (41, "1234 5678 ???", "en", "source0"),
    (42, ORIGINAL, "en", "source1"),
    (43, ORIGINAL.upper(), "en", "source2"),
    (44, f"{ORIGINAL} th", "en", "source2"),
    (45, f"{generate_text(RANDOM, 40)} {QUESTION.title()}", "en", "source2"),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("corpus")
    documents(spark, DIRTY_ROWS, clashing=False).write.parquet(
        str(path / "documents.parquet")
    )
    benchmark = spark.createDataFrame(
        [(1, QUESTION), (2, "no id")], "item_id long, text string"
    )
    benchmark.write.parquet(str(path / "benchmark.parquet"))
    return str(path)


def test_stages_individually_and_end_to_end(spark, folder, tmp_path, monkeypatch):
    docs, removed_ids, outputs = documents(spark, DIRTY_ROWS, clashing=False), [], []
    for _, stage in STAGES:
        input_ids = {row.doc_id for row in docs.collect()}
        docs = stored(stage(spark, docs, folder))
        outputs.append(docs.collect())
        removed_ids.append(input_ids - {row.doc_id for row in outputs[-1]})
    assert removed_ids[:4] == [{41}, set(), {43, 44}, {45}]
    assert all(list(rows[0].asDict()) == COLUMNS for rows in outputs[:4])
    assert sorted(outputs[3])[:30] == [(*row, len(row[1])) for row in CLEAN_ROWS]

    input_tokens, sampled_tokens = (
        sum(len(row.text.split()) for row in rows) for rows in outputs[3:]
    )
    assert sampled_tokens == pytest.approx(1.5 * input_tokens, abs=1500)
    assert max(Counter(row.doc_id for row in outputs[4]).values()) == 2

    monkeypatch.setattr(
        "sys.argv", ["corpus_pipeline.py", folder, str(tmp_path / "mix")]
    )
    main()
    assert sorted(spark.read.parquet(str(tmp_path / "mix")).collect()) == sorted(
        outputs[4]
    )


@pytest.mark.parametrize(
    ("stage", "kept_ids"),
    [
        ("language_id", [9004, 9005, 9005, 9006, 9006, None, 9007]),
        ("line_dedup", [row[0] for row in EDGE_CASE_ROWS]),
        ("simhash_near_dedup", [9001, 9004, 9005, 9006, 9006, None, 9007, -9008]),
        (
            "benchmark_decontamination",
            [row[0] for row in EDGE_CASE_ROWS if "no id" not in str(row[1])],
        ),
    ],
)
def test_filter_stages_handle_edge_case_rows(spark, folder, stage, kept_ids):
    docs = documents(spark, EDGE_CASE_ROWS)
    result = dict(STAGES)[stage](spark, docs, folder)
    rows = result.collect()
    assert result.dtypes == docs.dtypes and set(rows) <= set(docs.collect())
    assert to_sorted_tuples(row[:1] for row in rows) == to_sorted_tuples(zip(kept_ids))


def test_mixing_handles_edge_case_rows(spark, folder):
    docs = documents(spark, EDGE_CASE_ROWS)
    rows = STAGES[-1][1](spark, docs, folder).drop("copy").collect()
    assert set(rows) == {
        row for row in docs.drop("copy").collect() if (row.text or "").split()
    }


def test_unlabelled_corpus_drops_only_texts_without_letters(spark, folder):
    docs = documents(spark, [(1, "words", None), (2, "123", None), (3, None, None)])
    assert [
        row.doc_id for row in keep_known_languages(spark, docs, folder).collect()
    ] == [1]


@pytest.mark.parametrize("stage", dict(STAGES))
def test_empty_input(spark, folder, stage):
    assert (
        dict(STAGES)[stage](spark, stored(documents(spark, [])), folder).collect() == []
    )
