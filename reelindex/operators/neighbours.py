"""Bucketing of similar vectors, and exact nearest-neighbour search within buckets of any size.

Large buckets are never truncated. They are split into tiles distributed across the cluster. Each
tile is one matrix product and emits only the top matches for each vector.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.operators.ordering import SlicedWindow
from reelindex.operators.skew import skew_join, top_n_per_group

# Features per matrix multiplication. Bounds memory use for tiles with high-dimensional vectors.
_FEATURE_STRIDE = 4096

# Features shared by at most this many vectors in a tile are cheaper to accumulate pairwise.
_RARE_FEATURE_THRESHOLD = 16


def assign_prefix_buckets(vectors: DataFrame, threshold: float) -> DataFrame:
    """Bucket vectors of norm <= 1 so any pair with dot product >= ``threshold`` shares a bucket.

    Uses prefix filtering, so all vectors must order their features the same way, ideally rarest
    first. From a pair's first shared feature, each vector's suffix must have a norm of at least the
    threshold (Anastasiu and Karypis, "L2AP", 2014). Frequent trailing features therefore need no
    bucket, and features preceding a bucket's own feature can be ``skipped`` in that bucket.
    """
    suffix_size = f"""aggregate(reverse(weights), struct(0D AS mass, 0 AS size), (tail, weight) -> struct(
        tail.mass + weight * weight AS mass,
        tail.size + int(sqrt(tail.mass + weight * weight) < {threshold}D) AS size)).size"""
    prefix = f"slice(features, 1, size(features) - {suffix_size})"
    return vectors.selectExpr("node", f"posexplode({prefix}) AS (skipped, bucket)")


def assign_hyperplane_buckets(
    vectors: DataFrame, num_tables: int = 24, bucket_size: int = 256
) -> DataFrame:
    """Group dense vectors into buckets of ``bucket_size`` using random-hyperplane LSH.

    In each hash table, vectors are sorted by their signature over 64 random hyperplanes and split
    into consecutive buckets. Later hyperplanes separate vectors in dense regions, so the work per
    vector is independent of the number of vectors.
    """

    @F.arrow_udf("array<bigint>")
    def compute_signatures(weights: pa.Array) -> pa.Array:
        matrix = weights.flatten().to_numpy().reshape(len(weights), -1)
        hyperplanes = np.random.default_rng(0).standard_normal(
            (num_tables, matrix.shape[1], 64)
        )
        sign_bits = np.hstack(
            [np.packbits(matrix @ planes > 0, axis=1) for planes in hyperplanes]
        )
        offsets = np.arange(len(matrix) + 1) * num_tables
        return pa.ListArray.from_arrays(
            offsets, sign_bits.view(">i8").ravel().astype(np.int64)
        )

    signatures = vectors.select(
        "node", F.posexplode(compute_signatures("weights")).alias("tree", "signature")
    )
    window = SlicedWindow(keys=["tree"], order=["signature", "node"])
    ranked = window.before(window.slice(signatures), place=("sum", "1"))
    bucket_expr = f"(place + tree * {bucket_size} div {num_tables}) div {bucket_size} * {num_tables} + tree AS bucket"
    return ranked.selectExpr("node", bucket_expr)


@dataclass(frozen=True)
class NeighbourSearch:
    """Finds each vector's ``top`` neighbours with a dot product of at least ``threshold``."""

    top: int
    threshold: float = -1.0
    tile_size: int = 512

    def run(self, vectors: DataFrame, buckets: DataFrame) -> DataFrame:
        """Return ``(node, other, dot, rank)`` for the top matches among vectors sharing a bucket.

        Vectors are ``(node string, features array<bigint>, weights array<double>)``. Buckets are
        ``(node, bucket)``, with an optional ``skipped`` count of leading features to ignore.
        """
        tiles = self._tiles(vectors, buckets)
        matches = tiles.mapInArrow(
            self._search_tiles, "node string, other string, dot double"
        )
        deduplicated = matches.groupBy("node", "other").agg(F.expr("max(dot) AS dot"))
        return top_n_per_group(deduplicated, ["node"], ["dot DESC", "other"], self.top)

    def _tiles(self, vectors: DataFrame, buckets: DataFrame) -> DataFrame:
        """Build one ``members`` row per tile, covering one block or a pair of blocks of a bucket."""
        block_counts = (
            buckets.groupBy("bucket")
            .count()
            .filter("count > 1")
            .selectExpr("bucket", f"int(ceil(count / {self.tile_size})) AS blocks")
        )
        start = "skipped + 1" if "skipped" in buckets.columns else "1"
        suffixes = {
            c: F.expr(f"slice({c}, {start}, size({c}))")
            for c in ("features", "weights")
        }
        return (
            skew_join(buckets, block_counts, "bucket")
            .join(vectors, "node")
            .withColumns(suffixes)
            .selectExpr("*", "pmod(hash(node), blocks) AS own")
            .selectExpr("*", "explode(sequence(0, blocks - 1)) AS partner")
            .groupBy(
                "bucket",
                F.expr("least(own, partner)"),
                F.expr("greatest(own, partner)"),
            )
            .agg(F.expr("collect_list(struct(node, features, weights)) AS members"))
            .select("members")
        )

    def _search_tiles(
        self, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch["members"]
            nodes, features, weights = members.flatten().flatten()
            sizes = features.value_lengths().to_numpy()
            node_indices = np.repeat(np.arange(len(nodes)), sizes)
            tile_ends = np.cumsum(sizes)[
                np.cumsum(members.value_lengths().to_numpy()) - 1
            ]
            entries = (
                node_indices,
                features.flatten().to_numpy(),
                weights.flatten().to_numpy(),
            )
            tiles = zip(*(np.split(column, tile_ends[:-1]) for column in entries))
            left, right, dots = map(
                np.concatenate, zip(*(self._search_tile(*t) for t in tiles))
            )
            yield pa.record_batch(
                {"node": nodes.take(left), "other": nodes.take(right), "dot": dots}
            )

    def _search_tile(
        self, node_indices: np.ndarray, features: np.ndarray, weights: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Find each node's top matches from the tile's (node index, feature, weight) entries."""
        offset = node_indices[0]
        dots = _dot_products(node_indices - offset, features, weights)
        np.fill_diagonal(dots, -np.inf)
        rows = np.flatnonzero(dots.max(axis=1) >= self.threshold)
        top_k = min(self.top, len(dots))
        columns = np.argpartition(-dots[rows], top_k - 1, axis=1)[:, :top_k].ravel()
        rows = np.repeat(rows, top_k)
        is_match = dots[rows, columns] >= self.threshold
        return (
            offset + rows[is_match],
            offset + columns[is_match],
            dots[rows, columns][is_match],
        )


def _dot_products(
    rows: np.ndarray, features: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute dot products between distinct rows of a sparse matrix, over their shared features."""
    order, num_rows = features.argsort(), rows[-1] + 1
    rows = rows[order]
    weights = weights[order]
    dots = np.zeros((num_rows, num_rows))
    columns = np.cumsum(np.r_[False, features[order[1:]] != features[order[:-1]]])
    is_common = np.bincount(columns) > _RARE_FEATURE_THRESHOLD
    rare_idx = np.flatnonzero(~is_common[columns])
    padded = np.append(columns, -1)
    for offset in range(1, min(num_rows, _RARE_FEATURE_THRESHOLD)):
        rare_idx = rare_idx[padded[rare_idx + offset] == columns[rare_idx]]
        products = weights[rare_idx] * weights[rare_idx + offset]
        np.add.at(dots, (rows[rare_idx], rows[rare_idx + offset]), products)
        np.add.at(dots, (rows[rare_idx + offset], rows[rare_idx]), products)

    common_mask = is_common[columns]
    rows = rows[common_mask]
    weights = weights[common_mask]
    strides, columns = np.divmod(
        (np.cumsum(is_common) - 1)[columns[common_mask]], _FEATURE_STRIDE
    )
    for stride in range(strides.max(initial=-1) + 1):
        stride_mask = strides == stride
        dense = np.zeros((num_rows, columns[stride_mask].max() + 1))
        dense[rows[stride_mask], columns[stride_mask]] = weights[stride_mask]
        dots += dense @ dense.T
    return dots
