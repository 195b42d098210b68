"""Test SimHash near-duplicate grouping against a brute-force pairwise comparison."""

from random import Random

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from reelindex.llm.hamming_trie import find_close_pairs, build_hamming_edges
from reelindex.llm.queries import near_duplicates
from reelindex.llm.simhash import deduplicate_by_group, find_near_duplicate_groups
from tests.compare import read_table_rows
from tests.llm.documents import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    to_sorted_tuples,
)


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = np.array(
        [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_close_pairs(
    values: list[int], max_distance: int
) -> list[tuple[int, int]]:
    return [
        (a, b)
        for a in values
        for b in values
        if a < b and (a ^ b).bit_count() <= max_distance
    ]


def find_connected_components(
    nodes: list[int], edges: list[tuple[int, int]]
) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def expected_groups(rows: list[tuple]) -> list[tuple]:
    doc_fingerprints = [(row[0], fingerprint(row[1])) for row in rows]
    values = list({value for _, value in doc_fingerprints})
    components = find_connected_components(values, brute_force_close_pairs(values, 2))
    docs_with_id = [
        (doc_id, value) for doc_id, value in doc_fingerprints if doc_id is not None
    ]
    return [
        (
            doc_id,
            value,
            min(
                (n for n, other in docs_with_id if other in components[value]),
                default=None,
            ),
        )
        for doc_id, value in doc_fingerprints
    ]


def generate_clustered_fingerprints(count: int) -> list[int]:
    """Generate clusters by random bit flips from seeds, including signed and unsigned bounds."""
    rng = Random(5)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(5))]
    for _ in range(count):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 4))
        values.append(rng.choice(values) ^ sum(1 << bit for bit in bits_to_flip))
    return sorted(set(values))


@pytest.mark.parametrize("max_distance", [0, 1, 2, 5])
def test_trie_yields_each_close_pair_once(max_distance):
    values = generate_clustered_fingerprints(900)
    chunks = find_close_pairs(np.array(values, np.uint64), np.array([0]), max_distance)
    actual = [(values[a], values[b]) for chunk in chunks for a, b in zip(*chunk)]
    assert sorted(actual) == brute_force_close_pairs(values, max_distance)


def test_splitting_oversized_subtries_preserves_connected_components(
    spark, as_if_large
):
    values = generate_clustered_fingerprints(500)
    signed_rows = [
        (value,) for value in np.array(values, np.uint64).view(np.int64).tolist()
    ]
    edges = build_hamming_edges(
        spark.createDataFrame(signed_rows, "fingerprint long"), 2, max_leaves=6
    )
    unsigned_edges = [(a % 2**64, b % 2**64) for a, b in edges.collect()]
    assert find_connected_components(
        values, unsigned_edges
    ) == find_connected_components(values, brute_force_close_pairs(values, 2))


def test_handles_edge_case_rows_and_incremental_edits(spark, as_if_large):
    rng = Random(6)
    words = generate_text(rng, 400).split()
    rows = [*EDGE_CASE_ROWS, (9005, "said twice over", "de", "other")]
    for i in range(80):
        words[rng.randrange(400)] = f"edit{i}"
        rows.append((rng.randrange(5000), " ".join(words)))
    rows += [(6000 + i, "SAID  twice\nover!") for i in range(40)]
    docs = documents(spark, rows)
    expected = expected_groups(rows)
    groups = find_near_duplicate_groups(docs)
    actual = [
        (g.doc.doc_id, g.fingerprint % 2**64, g.component_id) for g in groups.collect()
    ]
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected)

    deduped_docs = deduplicate_by_group(docs, groups)
    assert deduped_docs.columns == docs.columns
    # Two unrelated texts share ID 9006, and each is the representative of its own group.
    representative_ids = [*{row[2:] for row in expected}, (9006,)]
    assert to_sorted_tuples(
        deduped_docs.select("doc_id").collect()
    ) == to_sorted_tuples(representative_ids)


def test_empty_input(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []


def test_query_matches_brute_force_groups(spark, sample_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_table_rows(sample_dir, "documents")
    ]
    expected = [
        (doc_id, f"{value:016x}", component_id)
        for doc_id, value, component_id in expected_groups(rows)
    ]
    assert to_sorted_tuples(
        near_duplicates(spark, sample_dir).collect()
    ) == to_sorted_tuples(expected)
