"""Connected components and PageRank as DataFrame jobs, for graphs with very large hubs."""

from collections.abc import Iterable, Iterator
from itertools import count
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.operators.skew import skew_join
from reelindex.workspace import materialize, stored

# Bytes of edge data a task contracts at a time. Peak memory use is several times this size.
_BYTES_PER_CHUNK = 12 * 1024 * 1024


def build_star_edges(
    memberships: DataFrame, node_col: str, group_cols: list[str]
) -> DataFrame:
    """Build edges ``(a, b)`` from every member of a group to its minimum member.

    This gives the same connectivity as all pairs, with only one edge per member.
    """
    hubs = memberships.groupBy(*group_cols).agg(F.expr(f"min({node_col}) AS b"))
    return skew_join(memberships, hubs, group_cols).selectExpr(f"{node_col} AS a", "b")


def compute_component_labels(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node index below ``num_nodes`` with the lowest index in its component."""
    root = np.arange(num_nodes)
    while (unmerged := root[src] != root[dst]).any():
        src = root[src[unmerged]]
        dst = root[dst[unmerged]]
        np.minimum.at(root, np.maximum(src, dst), np.minimum(src, dst))
        while (root[root] != root).any():
            root = root[root]
    return root


def _chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
    """Group batches into chunks of about `_BYTES_PER_CHUNK`, regardless of node id length."""
    chunk, chunk_bytes = [], 0
    for batch in batches:
        chunk.append(batch)
        chunk_bytes += batch.nbytes
        if chunk_bytes >= _BYTES_PER_CHUNK:
            yield chunk
            chunk, chunk_bytes = [], 0
    if chunk:
        yield chunk


def _contract_local_edges(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each chunk to one edge per node, to the reachable node with the lowest hash."""
    for chunk in _chunk_batches(batches):
        endpoints, hashes = (
            pa.concat_arrays([batch[column] for column in columns for batch in chunk])
            for columns in (("a", "b"), ("a_hash", "b_hash"))
        )
        encoded = endpoints.dictionary_encode()
        node_hashes = np.empty(len(encoded.dictionary), np.int64)
        node_hashes[encoded.indices.to_numpy()] = hashes.to_numpy()
        hash_order = np.argsort(node_hashes)
        ranks = np.argsort(hash_order)[encoded.indices.to_numpy()]
        roots = hash_order[
            compute_component_labels(len(hash_order), *np.split(ranks, 2))
        ]
        node_ids = encoded.dictionary
        yield pa.record_batch(
            {
                "a": node_ids.take(hash_order),
                "b": node_ids.take(roots),
                "b_hash": node_hashes[roots],
            }
        )


def _relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace the nodes in ``column`` with their labels, leaving unlabelled nodes unchanged."""
    joined = df.join(
        labels.selectExpr(f"node AS {column}", "label AS new_label"), column, "left"
    )
    return joined.withColumn(column, F.expr(f"coalesce(new_label, {column})")).drop(
        "new_label"
    )


def connected_components(
    edges: DataFrame, edges_per_task: int = 1_000_000
) -> DataFrame:
    """Return component labels ``(node, label)`` for all nodes with an edge to another node.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): every node merges into the nearby node with the lowest hash until no edges
    remain. The graph shrinks geometrically, so even a long chain takes few passes. Like a map-side
    combiner, each task first contracts its local edges, which also reduces the degree of hubs.
    Later passes use fewer tasks as the graph shrinks, each with up to about ``edges_per_task``.
    """
    edges, label_maps = edges.filter("a != b"), []
    star_schema = "a {0}, b {0}, b_hash bigint".format(
        edges.schema["a"].dataType.simpleString()
    )
    for seed in count():
        hashed = edges.selectExpr(
            "a", "b", *(f"xxhash64({c}, {seed}) AS {c}_hash" for c in "ab")
        )
        stars = stored(hashed.mapInArrow(_contract_local_edges, star_schema))
        nodes = materialize(
            stars.groupBy(F.expr("a AS node")).agg(
                F.expr("min_by(b, b_hash) AS label"),
                F.expr("min(b) != max(b) AS joins_stars"),
            )
        )
        label_maps.append(nodes.drop("joins_stars"))
        if nodes.filter("joins_stars").isEmpty():
            break
        contracted = _relabel(_relabel(stars, "a", label_maps[-1]), "b", label_maps[-1])
        num_tasks = ceil(stars.count() / edges_per_task)
        edges = (
            contracted.filter("a != b").select("a", "b").distinct().coalesce(num_tasks)
        )

    labels = label_maps.pop()
    for label_map in reversed(label_maps):
        labels = _relabel(label_map, "label", labels)
    return materialize(labels) if label_maps else labels


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    chunk_size: int = 10_000,
    checkpoint_every: int = 5,
) -> DataFrame:
    """Return ``(node, degree, score)`` for distinct undirected edges ``(a, b)``; scores start at 1.

    The edges are shuffled once into cached adjacency lists; after that only scores are shuffled.
    A hub's list is salted into chunks of about ``chunk_size`` to spread it across executors.
    """
    directed_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    degrees = stored(directed_edges.groupBy("node").agg(F.expr("count(*) AS degree")))
    num_chunks = f"int(ceil(degree / {chunk_size}))"
    chunk_expr = f"explode(sequence(0, {num_chunks} - 1)) AS chunk"
    adjacency_lists = (
        directed_edges.join(degrees.toDF("neighbour", "neighbour_degree"), "neighbour")
        .transform(skew_join, degrees, "node")
        .groupBy("node", F.expr(f"pmod(hash(neighbour), {num_chunks}) AS chunk"))
        .agg(F.expr("collect_list(struct(neighbour, neighbour_degree)) AS neighbours"))
        .persist()
    )
    try:
        scores = degrees.selectExpr("*", "1D AS score")
        for iteration in range(1, iterations + 1):
            scores = (
                scores.selectExpr("node", "score / degree AS share", chunk_expr)
                .join(adjacency_lists, ["node", "chunk"])
                .selectExpr("inline_outer(neighbours) AS (node, degree)", "share")
                .groupBy("node", "degree")
                .agg(
                    F.expr(f"double(1 - {damping}) + {damping}D * sum(share) AS score")
                )
            )
            if iteration % checkpoint_every == 0 or iteration == iterations:
                scores = materialize(scores)
        return scores
    finally:
        adjacency_lists.unpersist()
