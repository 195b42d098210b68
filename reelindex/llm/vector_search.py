"""Approximate nearest neighbour search by inner product, using bucket-partitioned multiprobe LSH.

Buckets are hashed to cells of bounded size. Vectors are routed to cells by bucket key, and queries
by probe key. Each cell merges the candidates from all hash tables, scores them exactly and emits
only the top k, which avoids shuffling candidate pairs.
"""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import concat_ranges, run_start_mask
from reelindex.llm.corpus import bounded_sample
from reelindex.llm.multiprobe import HashFamily, tune_hash_family
from reelindex.operators.frames import union_all, with_computed_columns
from reelindex.operators.skew import skew_join, top_n_per_group
from reelindex.workspace import stored

_ROWS_PER_STEP = 128


@dataclass(frozen=True)
class SearchResult:
    """Neighbours as ``(query_id, rank, vec_id, score)``, with the recall measured on a sample."""

    neighbours: DataFrame
    family: HashFamily
    sample_recall: float


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``(id, vector, norm)`` for rows with a non-null id and a finite, non-zero norm."""
    norm_expr = "sqrt(aggregate(vector, 0D, (total, x) -> total + double(x) * x))"
    renamed = df.selectExpr("bigint(vec_id) AS id", "embedding AS vector")
    vectors = with_computed_columns(renamed, norm=norm_expr)
    return vectors.filter("id IS NOT NULL AND norm > 0 AND norm < double('inf')")


def _to_padded_matrix(vectors: pa.Array, dimension: int) -> np.ndarray:
    """Stack the vectors as rows of a float64 matrix, zero-padded to ``dimension``."""
    matrix = np.zeros((len(vectors), dimension))
    has_value = np.arange(dimension) < pc.list_value_length(vectors).to_numpy()[:, None]
    matrix[has_value] = pc.list_flatten(vectors).to_numpy()
    return matrix


def _route_to_cells(
    batches: Iterable[pa.RecordBatch], keys_of: Callable, dimension: int, cells: int
) -> Iterator[pa.RecordBatch]:
    """Emit one ``(id, vector, cell, keys)`` row for each cell that a vector's keys map to."""
    for batch in batches:
        for offset in range(0, len(batch), _ROWS_PER_STEP):
            rows = batch[offset : offset + _ROWS_PER_STEP]
            keys = keys_of(_to_padded_matrix(rows["vector"], dimension))
            row_indices = np.repeat(np.arange(len(rows)), keys.shape[1])
            keys = np.take_along_axis(keys, (keys % cells).argsort(), 1).ravel()
            run_starts = np.flatnonzero(
                run_start_mask(row_indices) | run_start_mask(keys % cells)
            )
            key_lists = pa.ListArray.from_arrays(np.r_[run_starts, len(keys)], keys)
            routed = rows.take(row_indices[run_starts]).append_column(
                "cell", pa.array(keys[run_starts] % cells)
            )
            yield routed.append_column("keys", key_lists)


class _Tile:
    """An in-memory bucket index over the vectors that a task holds at one time."""

    def __init__(self, batch: pa.RecordBatch, dimension: int) -> None:
        self.ids = batch["id"].to_numpy()
        self.vectors = _to_padded_matrix(batch["vector"], dimension)
        keys = batch["keys"].flatten().to_numpy()
        order = keys.argsort()
        self.owners = batch["keys"].value_parent_indices().to_numpy()[order]
        self.keys, self.starts, self.sizes = np.unique(
            keys[order], True, return_counts=True
        )

    def search(self, queries: pa.RecordBatch, count: int) -> pa.RecordBatch:
        """Return ``(query_id, vec_id, score)`` for each query's top ``count`` in this tile."""
        vectors = _to_padded_matrix(queries["vector"], self.vectors.shape[1])
        results = []
        for query_id, vector, probes in zip(
            queries["id"].to_numpy(), vectors, queries["keys"]
        ):
            probes = probes.values.to_numpy()
            buckets = np.searchsorted(self.keys, probes) % len(self.keys)
            buckets = buckets[self.keys[buckets] == probes]
            is_candidate = np.zeros(len(self.ids), bool)
            is_candidate[
                self.owners[concat_ranges(self.starts[buckets], self.sizes[buckets])]
            ] = True
            rows = np.flatnonzero(is_candidate)
            rows = rows[self.ids[rows] != query_id]
            # Unlike matmul, einsum sums every row the same way, so identical vectors tie exactly.
            ids = self.ids[rows]
            scores = np.einsum("ij,j->i", self.vectors.take(rows, 0), vector)
            if len(rows) > count:
                is_top_k = scores >= np.partition(scores, -count)[-count]
                ids, scores = ids[is_top_k], scores[is_top_k]
            top_k = np.lexsort((ids, -scores))[:count]
            results.append((np.full(len(top_k), query_id), ids[top_k], scores[top_k]))
        columns = list(map(np.concatenate, zip(*results)))
        return pa.record_batch(columns, names=["query_id", "vec_id", "score"])


def _search_tiles(
    batches: Iterable[pa.RecordBatch], dimension: int, count: int
) -> Iterator[pa.RecordBatch]:
    """Index each tile's vectors, which must arrive first, then stream its queries against them."""

    def split_batches() -> Iterator[pa.RecordBatch]:
        for batch in batches:
            is_run_start = run_start_mask(np.asarray(batch["tile"])) | run_start_mask(
                np.asarray(batch["asks"])
            )
            yield from (
                batch[start:end]
                for start, end in pairwise([*np.flatnonzero(is_run_start), len(batch)])
            )

    for _, tile_chunks in groupby(
        split_batches(), lambda chunk: chunk["tile"][0].as_py()
    ):
        tile = None
        for is_query, chunks in groupby(
            tile_chunks, lambda chunk: chunk["asks"][0].as_py()
        ):
            if not is_query:
                tile = _Tile(pa.concat_batches(list(chunks)), dimension)
            elif tile:
                yield from (tile.search(query_chunk, count) for query_chunk in chunks)


def _search_buckets(
    vectors: DataFrame,
    queries: DataFrame,
    family: HashFamily,
    count: int,
    tile_rows: int,
) -> DataFrame:
    """Return each query's top ``count`` vectors from the buckets it probes.

    Cells with skewed buckets are salted into tiles, and their queries are replicated to each tile.
    """
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    cells = max(
        parallelism,
        math.ceil(vectors.count() * len(family.table_keys) / (0.8 * tile_rows)),
    )

    def assign_cells(df: DataFrame, keys_of: Callable) -> DataFrame:
        route = partial(
            _route_to_cells, keys_of=keys_of, dimension=family.dimension, cells=cells
        )
        vector_type = df.schema["vector"].dataType.simpleString()
        schema = f"id long, vector {vector_type}, cell long, keys array<long>"
        return df.select("id", "vector").mapInArrow(route, schema)

    routed_vectors = assign_cells(vectors, family.bucket_keys)
    routed_queries = assign_cells(queries, family.probe_keys)
    salt_counts = stored(
        routed_vectors.groupBy("cell").agg(
            F.expr(f"ceil(count(*) / {tile_rows}) AS salts")
        )
    )
    salted_dfs = [
        skew_join(df, salt_counts, "cell").selectExpr(
            "*", f"{salt_expr} AS salt", f"{is_query} AS asks"
        )
        for df, salt_expr, is_query in [
            (routed_vectors, "pmod(xxhash64(id), salts)", False),
            (routed_queries, "explode(sequence(0, salts - 1))", True),
        ]
    ]
    candidates = (
        union_all(salted_dfs)
        .selectExpr("xxhash64(cell, salt) AS tile", "asks", "id", "vector", "keys")
        .repartition(cells, "tile")
        .sortWithinPartitions("tile", "asks")
        .mapInArrow(
            partial(_search_tiles, dimension=family.dimension, count=count),
            "query_id long, vec_id long, score double",
        )
        .repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.expr("max(score) AS score"))
    )
    ranked = top_n_per_group(candidates, ["query_id"], ["score DESC", "vec_id"], count)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _deduplicate_vectors(df: DataFrame) -> DataFrame:
    return top_n_per_group(_filter_valid_vectors(df), ["id"], ["vector DESC"], 1).drop(
        "rank"
    )


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    count: int = 20,
    target_recall: float = 0.95,
    num_tables: int = 16,
    tuning_queries: int = 200,
    tuning_vectors: int = 500,
    tile_bytes: int = 32 << 20,
) -> SearchResult:
    """Find each query's approximate top ``count`` neighbours by inner product, excluding itself.

    Both inputs need ``vec_id`` and ``embedding`` columns. The full dataset is indexed. The hashes
    per table and the number of probes are tuned on samples of at most ``tuning_queries`` and
    ``tuning_vectors`` rows, to reach ``target_recall`` against a brute-force search of all rows for
    the sampled queries. Queries with too few candidates also fall back to brute force.

    Scores are exact, and ties are broken by ascending ``vec_id``. Only the first ``count + 1``
    copies of a vector can therefore appear in a result, so the rest are left out of the index.

    Rows are dropped if the id is null, or if the vector is null, empty, zero or has a null or
    non-finite element. Duplicate ids keep the vector that sorts highest. Short vectors are
    zero-padded. Other columns are ignored, and empty input gives empty output.
    """
    vectors = stored(
        top_n_per_group(_deduplicate_vectors(embeddings), ["vector"], ["id"], count + 1)
    )
    queries = stored(_deduplicate_vectors(queries))
    num_vectors, max_norm = vectors.agg(F.count("*"), F.max("norm")).first()
    dimension = (
        union_all([vectors, queries]).agg(F.max(F.size("vector"))).first()[0] or 1
    )
    search = partial(
        _search_buckets,
        vectors,
        count=count,
        tile_rows=max(1, tile_bytes // (8 * dimension)),
    )
    exhaustive = HashFamily.draw(
        dimension, max_norm or 1.0, tables=1, hashes=0, width=1.0
    )

    query_sample = bounded_sample(queries, tuning_queries, "id")
    ground_truth = (
        search(query_sample, exhaustive)
        .join(vectors.selectExpr("id AS vec_id", "vector AS neighbour"), "vec_id")
        .join(
            F.broadcast(query_sample.selectExpr("id AS query_id", "vector")), "query_id"
        )
        .toArrow()
        .sort_by("query_id")
    )
    family, sample_recall = exhaustive, 1.0
    if len(ground_truth):
        query_starts = np.flatnonzero(
            run_start_mask(ground_truth["query_id"].to_numpy())
        )
        family, sample_recall = tune_hash_family(
            exhaustive,
            _to_padded_matrix(ground_truth["vector"], dimension)[query_starts],
            np.split(
                _to_padded_matrix(ground_truth["neighbour"], dimension),
                query_starts[1:],
            ),
            _to_padded_matrix(
                bounded_sample(vectors, tuning_vectors, "id").toArrow()["vector"],
                dimension,
            ),
            num_vectors,
            num_tables,
            target_recall,
        )

    neighbours = stored(search(queries, family))
    complete_ids = neighbours.filter(f"rank = {count}").selectExpr("query_id AS id")
    fallback_queries = stored(queries.join(complete_ids, "id", "left_anti"))
    if family is not exhaustive and not fallback_queries.isEmpty():
        complete_results = neighbours.join(
            complete_ids.toDF("query_id"), "query_id", "left_semi"
        )
        neighbours = complete_results.union(search(fallback_queries, exhaustive))
    return SearchResult(neighbours, family, float(sample_recall))
