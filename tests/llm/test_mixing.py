"""Test source mixing: token targets, error bounds, and unbiased, deterministic sampling."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import cycle
from random import Random
from statistics import fmean

import pytest

from reelindex.llm.mixing import apply_mix, assign_round_robin_weights, plan_mix
from reelindex.llm.queries import source_mix
from tests.compare import read_table_rows
from tests.llm.documents import EDGE_CASE_ROWS, documents, to_sorted_tuples


def count_tokens(text: str | None) -> int:
    return len((text or "").encode().split())


def compute_exact_targets(source_tokens: dict) -> dict:
    sorted_sources = sorted(source_tokens, key=lambda source: (source is None, source))
    weights = dict(zip(sorted_sources, cycle([3, 1, 2])))
    targets = {}
    while True:
        remaining_budget = Fraction(3, 2) * sum(source_tokens.values()) - sum(
            targets.values()
        )
        tokens_per_weight = remaining_budget / sum(weights.values())
        capped_sources = [
            source
            for source, weight in weights.items()
            if weight * tokens_per_weight > 2 * source_tokens[source]
        ]
        if not capped_sources:
            return targets | {
                source: weight * tokens_per_weight for source, weight in weights.items()
            }
        for source in capped_sources:
            targets[source] = 2 * source_tokens[source]
            del weights[source]


def assert_near_targets(input_rows: list[tuple], mixed_rows: list[tuple]):
    """Assert each source is near its token target. Both lists hold ``(text, source)`` tuples."""
    source_tokens = Counter()
    max_doc_tokens = Counter()
    sampled_tokens = Counter()
    for (text, source), count in Counter(input_rows).items():
        source_tokens[source] += count_tokens(text) * count
        max_doc_tokens[source] = max(max_doc_tokens[source], count_tokens(text))
    for text, source in mixed_rows:
        sampled_tokens[source] += count_tokens(text)
    for source, target in compute_exact_targets(source_tokens).items():
        assert abs(sampled_tokens[source] - target) <= max_doc_tokens[source] / 2 + 1e-6


def test_handles_edge_case_rows_and_source_skew(spark, as_if_large):
    rng = Random(9)
    sources = ["hot"] * 6 + ["web", "Z", "é", "🙂", "￿", None]
    rows = [
        (n, "word " * rng.randint(1, 900), "en", rng.choice(sources))
        for n in range(400)
    ]
    rows += [*EDGE_CASE_ROWS, (1, "", "en", "wordless")]
    docs = documents(spark, rows)
    weights = assign_round_robin_weights(docs, [3, 1, 2])
    plan, repartitioned_plan = (
        plan_mix(df, weights, 1.5, 2, fan_in=8) for df in (docs, docs.repartition(3))
    )
    assert to_sorted_tuples(plan.collect()) == to_sorted_tuples(
        repartitioned_plan.collect()
    )

    mixed_docs = apply_mix(docs, plan)
    assert sorted(mixed_docs.columns) == sorted(docs.columns)
    mixed_rows = mixed_docs.select("text", "source", "copy").collect()
    assert {row.copy for row in mixed_rows} == {1, 2}
    assert_near_targets(
        [(row[1], row[3]) for row in rows], [row[:2] for row in mixed_rows]
    )


def test_sampling_rate_is_independent_of_document_length(spark):
    rows = [(n, "word " * (1, 7, 60)[n % 3], "en", "web") for n in range(6000)]
    docs = documents(spark, [*rows, (-1, "word", "en", "unlisted")])
    weight_rows = [("web", 1), ("absent", 5), (None, None)]
    weights = spark.createDataFrame(weight_rows, "source string, weight int")
    copies_by_size = defaultdict(list)
    for row in plan_mix(docs, weights, budget=0.3).collect():
        copies_by_size[row.size if row.target else "unlisted"].append(row.copies)
    assert copies_by_size.pop("unlisted") == [0]
    assert [fmean(copies) for copies in copies_by_size.values()] == pytest.approx(
        [0.3] * 3, abs=0.03
    )


def test_empty_input(spark):
    docs = documents(spark, [])
    assert plan_mix(docs, assign_round_robin_weights(docs, [1])).collect() == []


def test_query_meets_token_targets(spark, sample_dir):
    docs = {
        d["doc_id"]: (d["text"], d["source"])
        for d in read_table_rows(sample_dir, "documents")
    }
    source_tokens = Counter()
    for text, source in docs.values():
        source_tokens[source] += count_tokens(text)
    targets = compute_exact_targets(source_tokens)
    rows = source_mix(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in rows) == sorted(docs)
    for row in rows:
        text, source = docs[row.doc_id]
        rate = targets[source] / source_tokens[source]
        assert row[1:4] == (
            count_tokens(text),
            source_tokens[source],
            pytest.approx(float(targets[source])),
        )
        assert row.taken in (math.floor(rate) * row.size, math.ceil(rate) * row.size)
    mixed_rows = [docs[row.doc_id] for row in rows for _ in range(row.copies)]
    assert_near_targets(list(docs.values()), mixed_rows)
