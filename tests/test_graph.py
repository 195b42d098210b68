"""Test connected components, PageRank and duplicate name detection on edge-case graphs."""

from collections import defaultdict

import pyarrow as pa
import pytest

from reelindex.operators.duplicates import find_same_name_people_per_film
from reelindex.operators.graph import (
    _contract_local_edges,
    connected_components,
    page_rank,
)
from reelindex.queries.graph import (
    CREDITS_SQL,
    DUPLICATE_PERSONS_SQL,
    credit_prominence,
)
from reelindex.sources.parquet import ParquetTables
from tests.compare import assert_same_rows, run_duckdb_query, read_table_rows
from tests.settings import LARGE_DATA_SETTINGS


def reference_page_rank(edges, iterations: int) -> dict:
    adjacency = defaultdict(list)
    for src, dst in edges:
        adjacency[src].append(dst)
        adjacency[dst].append(src)
    scores = dict.fromkeys(adjacency, 1.0)
    for _ in range(iterations):
        scores = {
            node: 0.15
            + 0.85 * sum(scores[src] / len(adjacency[src]) for src in neighbours)
            for node, neighbours in adjacency.items()
        }
    return {
        node: {"degree": len(adjacency[node]), "score": scores[node]} for node in scores
    }


def test_credit_prominence_matches_reference_page_rank(spark, data_dir):
    credits = run_duckdb_query(data_dir, CREDITS_SQL)
    ranks = reference_page_rank(
        [
            (("filmwork", row["filmwork_id"]), ("person", row["person_id"]))
            for row in credits
        ],
        20,
    )
    expected = [
        {"source": source, "id": row["id"], "degree": 0, "score": 0.15}
        | ranks.get((source, row["id"]), {})
        for source in ("filmwork", "person")
        for row in read_table_rows(data_dir, source)
    ]
    assert_same_rows(credit_prominence(spark, data_dir), expected)


def test_salting_high_degree_node_does_not_change_page_rank(spark):
    edges = [(0, node) for node in range(1, 60)] + [
        (node, node + 1) for node in range(1, 30)
    ]
    ranks_df = page_rank(
        spark.createDataFrame(edges, "a long, b long"), 3, 0.85, chunk_size=4
    )
    assert_same_rows(
        ranks_df,
        [{"node": n, **rank} for n, rank in reference_page_rank(edges, 3).items()],
    )


@pytest.mark.parametrize(
    ("node_type", "edges_per_task"), [("string", 1), ("bigint", 10_000)]
)
def test_connected_components_merges_long_chains_across_partitions(
    spark, configure, node_type, edges_per_task
):
    configure(LARGE_DATA_SETTINGS)
    src_nodes_df = spark.range(3000).filter("id != 1999").repartition(8)
    edges_df = src_nodes_df.selectExpr(
        f"{node_type}(id) AS a", f"{node_type}(id + 1) AS b"
    )
    components = defaultdict(list)
    for row in connected_components(edges_df, edges_per_task).collect():
        components[row.label].append(int(row.node))
    assert sorted(map(sorted, components.values())) == [
        list(range(2000)),
        list(range(2000, 3001)),
    ]


def test_block_size_does_not_change_same_name_pairs(spark, odd_dir):
    pairs_df = find_same_name_people_per_film(
        ParquetTables(spark, odd_dir), block_size=2
    )
    assert_same_rows(pairs_df, run_duckdb_query(odd_dir, DUPLICATE_PERSONS_SQL))


def test_local_edge_contraction_uses_bounded_buffer():
    nodes = [f"{i:0100}" for i in range(10_001)]
    hashes = list(range(10_001))
    batch = pa.record_batch(
        {"a": nodes[1:], "b": nodes[:-1], "a_hash": hashes[1:], "b_hash": hashes[:-1]}
    )
    batch_iter = iter([batch] * 50)
    star_edges = next(_contract_local_edges(batch_iter))
    assert (
        len(star_edges) == len(nodes)
        and star_edges["b"].unique().to_pylist() == nodes[:1]
    )
    assert (50 - len(list(batch_iter))) * batch.nbytes < 16 * 2**20
