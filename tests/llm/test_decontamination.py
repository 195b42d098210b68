"""Test benchmark decontamination against a brute-force n-gram search."""

import hashlib
import math
import re
from collections import defaultdict
from random import Random

import pytest

from reelindex.llm import decontamination
from reelindex.llm.decontamination import drop_contaminated, find_contamination
from reelindex.llm.queries import benchmark_contamination
from tests.compare import get_query_plan, read_table_rows
from tests.llm.documents import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    with_clashing_columns,
)


def tokenize(text: str | None) -> tuple[bytes, ...]:
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def build_ngram_index(items: list[tuple]) -> dict[tuple, set]:
    ngram_index = defaultdict(set)
    for item_id, text in items:
        if words := tokenize(text):
            for start in range(max(len(words) - 9, 1)):
                ngram_index[words[start : start + 10]] |= {item_id} - {None}
    return ngram_index


def quotes_in(
    text: str | None, ngram_index: dict[tuple, set]
) -> tuple[int, list, list]:
    words = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for length in set(map(len, ngram_index)):
        for start in range(len(words) - length + 1):
            if words[start : start + length] in ngram_index:
                hit_positions.update(range(start, start + length))
                item_ids |= ngram_index[words[start : start + length]]
    return len(words), sorted(hit_positions), sorted(item_ids)


def create_benchmark_df(spark, items: list[tuple]):
    return with_clashing_columns(
        spark.createDataFrame(items, "item_id long, text string")
    )


def generate_small_vocab_text(rng: Random, n_words: int) -> str:
    """Generate text from a tiny vocabulary, so most shingles match but most windows do not."""
    separators = [" ", "_", "\n", ", "]
    return "".join(rng.choice("aAbé") + rng.choice(separators) for _ in range(n_words))


def test_matches_brute_force_ngram_search(spark, as_if_large):
    rng = Random(7)
    items = [
        (n, generate_small_vocab_text(rng, n)) for n in (0, 4, 6, 9, 10, 11, 30, 31)
    ]
    items += [
        (100, items[-1][1]),
        items[-2],
        (None, "twice OVER"),
        (101, None),
        (102, "ÄÖ"),
    ]
    items += [(103, LONG_TEXT[-150:]), (104, "äö"), (105, "ΟΔΟΣ Β"), (106, "y")]
    rows = [
        (n, generate_small_vocab_text(rng, n) + rng.choice(items[:8])[1][n % 9 :])
        for n in range(90)
    ]
    rows += EDGE_CASE_ROWS
    docs = documents(spark, rows)
    ngram_index = build_ngram_index(items)
    expected = [(row[0], *quotes_in(row[1], ngram_index)) for row in rows]
    result = find_contamination(docs, create_benchmark_df(spark, items))
    assert to_sorted_tuples(
        (row.doc.doc_id, *row[1:]) for row in result.collect()
    ) == to_sorted_tuples(expected)

    clean_docs = drop_contaminated(docs, result)
    assert clean_docs.columns == docs.columns
    assert to_sorted_tuples(clean_docs.select("doc_id").collect()) == to_sorted_tuples(
        row[:1] for row in expected if not row[2]
    )


def test_prefix_filter_finds_all_partial_matches(spark):
    rng = Random(8)
    items = [(1, generate_small_vocab_text(rng, 14))]
    rows = [(n, generate_small_vocab_text(rng, 150)) for n in range(30)]
    expected = []
    for doc_id, text in rows:
        words, hit_positions = tokenize(text), set()
        for start in range(len(words) - 9):
            for window in build_ngram_index(items):
                overlap = sum(
                    words[start + n : start + n + 2] == window[n : n + 2]
                    for n in range(9)
                )
                hit_positions.update(
                    range(start, start + 10) if overlap >= math.ceil(0.75 * 9) else ()
                )
        expected.append((doc_id, sorted(hit_positions)))
    result = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items), 10, 2, 0.75
    )
    assert any(hit_positions for _, hit_positions in expected)
    assert to_sorted_tuples(
        result.select("doc.doc_id", "hit_words").collect()
    ) == to_sorted_tuples(expected)


@pytest.mark.parametrize(("rows", "items"), [([], [(1, "a b")]), ([(1, "a b")], [])])
def test_empty_tables(spark, rows, items):
    result = find_contamination(
        documents(spark, rows), create_benchmark_df(spark, items)
    )
    assert result.drop("doc").collect() == [(2, [], [])] * len(rows)


def test_query_matches_reference_without_python_udfs(spark, sample_dir, monkeypatch):
    plans = []
    original_stored = decontamination.stored
    monkeypatch.setattr(
        decontamination,
        "stored",
        lambda df: plans.append(get_query_plan(df)) or original_stored(df),
    )
    result = benchmark_contamination(spark, sample_dir)
    plans.append(get_query_plan(result))
    assert not re.search("Python|Pandas|Arrow|Cartesian|NestedLoop", "".join(plans))

    ngram_index = build_ngram_index(
        [tuple(item.values()) for item in read_table_rows(sample_dir, "benchmark")]
    )
    expected = []
    for row in read_table_rows(sample_dir, "documents"):
        n_words, hit_positions, item_ids = quotes_in(row["text"], ngram_index)
        digest = hashlib.sha256(
            ",".join(sorted(map(str, item_ids))).encode()
        ).hexdigest()
        expected.append(
            (
                row["doc_id"],
                n_words,
                len(hit_positions),
                len(item_ids),
                digest,
                bool(hit_positions),
            )
        )
    assert to_sorted_tuples(result.collect()) == to_sorted_tuples(expected)
