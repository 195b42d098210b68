"""Test line deduplication against Python and SQL reference implementations."""

from collections import defaultdict
from random import Random

import pytest

from reelindex.llm.line_dedup import apply_bitmaps, build_keep_bitmaps
from reelindex.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.compare import assert_same_rows, run_duckdb_query
from tests.llm.documents import EDGE_CASE_ROWS, documents, to_sorted_tuples


def reference_line_dedup(
    rows: list[tuple], min_documents: int, keep_first: bool
) -> list[tuple]:
    occurrences_by_line = defaultdict(list)
    for doc in sorted(
        {row[:2] for row in rows}, key=lambda doc: (doc[0] is not None, doc[0] or 0)
    ):
        for position, line in enumerate((doc[1] or "").split("\n")):
            occurrences_by_line[line.encode().strip().lower()].append((doc, position))
    dropped = {
        occurrence
        for normalized_line, occurrences in occurrences_by_line.items()
        if normalized_line and len({doc for doc, _ in occurrences}) >= min_documents
        for occurrence in occurrences[keep_first:]
    }
    results = []
    for doc_id, text, *_ in rows:
        lines = (text or "").split("\n")
        deduped_lines = [
            line for i, line in enumerate(lines) if ((doc_id, text), i) not in dropped
        ]
        results.append(
            (
                doc_id,
                text and "\n".join(deduped_lines),
                len(lines),
                len(lines) - len(deduped_lines),
            )
        )
    return results


@pytest.mark.parametrize(
    ("min_documents", "keep_first"), [(1, True), (4, True), (10, False)]
)
def test_matches_python_reference(spark, as_if_large, min_documents, keep_first):
    rng = Random(1)
    lines = [f"line {i}" for i in range(40)] + ["", "É", "é", " hot"]
    lines += ["hot", " HOT\r", "\x0bHot\t"] * 8
    rows = [(n, "\n".join(rng.choices(lines, k=rng.randint(1, 9)))) for n in range(120)]
    rows += [
        (200, "echo\n" * 60),
        (None, "hot"),
        *[(201, "only here")] * 12,
        *EDGE_CASE_ROWS,
    ]
    docs = documents(spark, rows)
    result = apply_bitmaps(docs, build_keep_bitmaps(docs, min_documents, keep_first))
    assert result.columns == docs.columns
    actual = result.select("doc_id", "text", "n_lines", "n_dropped").collect()
    assert to_sorted_tuples(actual) == to_sorted_tuples(
        reference_line_dedup(rows, min_documents, keep_first)
    )


def test_counts_lines_across_range_partitions(spark, as_if_large):
    docs = documents(spark, [(n, "shared") for n in range(10)])
    assert [row.n_dropped for row in build_keep_bitmaps(docs, 10, False).collect()] == [
        1
    ] * 10


def test_bitmaps_are_run_length_encoded_without_text(spark):
    docs = documents(spark, [(1, "a\nb\na\nb\nc\nd\ne\nc")])
    (bitmap,) = build_keep_bitmaps(docs).drop("doc").collect()
    assert bitmap == (8, 3, [(0, 2), (4, 3)])


def test_empty_input(spark):
    docs = documents(spark, [])
    assert apply_bitmaps(docs, build_keep_bitmaps(docs)).collect() == []


def test_query_matches_sql_reference(spark, sample_dir):
    assert_same_rows(
        line_dedup(spark, sample_dir), run_duckdb_query(sample_dir, LINE_DEDUP_SQL)
    )
