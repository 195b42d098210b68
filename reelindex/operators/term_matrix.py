"""A sparse document-term matrix, partitioned into row blocks for repeated multiplication.

Each multiplication shuffles a term's vector once to every block that contains the term, and each
block returns one partial sum. Document vectors stay local to their block, and no vector is
shuffled per term occurrence.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.operators.frames import get_task_count
from reelindex.workspace import stored

# Down-weights terms with very low document frequency, which tend to co-occur by chance.
_DOC_FREQ_SMOOTHING = 2

# Block id for documents with a null id, which do not contribute to term co-occurrence.
_UNNAMED = -1


def vectors_to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert an Arrow array of equal-length vectors to a matrix with one row per vector."""
    return vectors.flatten().to_numpy().reshape(len(vectors), -1)


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow array of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel()
    )


def _index_block(block: pa.Table) -> pa.Table:
    """Assign each id a row index (``line``) and encode terms by their sort order in the block."""
    terms = block["terms"].combine_chunks()
    term_indices = pc.index_in(terms.values, terms.flatten().unique().sort())
    doc_indices = pc.index_in(block["id"], block["id"].unique())
    encoded_terms = pa.ListArray.from_arrays(terms.offsets, term_indices)
    return (
        block.drop_columns("terms")
        .append_column("line", doc_indices)
        .append_column("ranks", encoded_terms)
    )


def _get_sparse_entries(
    texts: pa.Table, terms: pa.Table
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block in COO format: document indices, row indices into ``terms``, and weights."""
    ranks = texts["ranks"].combine_chunks()
    lengths = ranks.value_lengths().to_numpy()
    doc_indices = np.repeat(texts["line"].to_numpy().astype(np.intp), lengths)
    term_indices = (
        pc.sort_indices(terms["term"])
        .to_numpy()
        .astype(np.intp)[ranks.flatten().to_numpy()]
    )
    squared_weights = terms["rarity"].to_numpy()[term_indices] / np.repeat(
        texts["damping"].to_numpy(), lengths
    )
    return doc_indices, term_indices, np.sqrt(squared_weights)


def _sparse_matmul(
    vectors: np.ndarray,
    col_indices: np.ndarray,
    row_indices: np.ndarray,
    weights: np.ndarray,
) -> np.ndarray:
    """Multiply a sparse COO matrix by ``vectors``, one dimension at a time to save memory."""
    result = np.empty((row_indices.max() + 1, vectors.shape[1]))
    for dim, values in enumerate(vectors.T):
        result[:, dim] = np.bincount(row_indices, weights * values.take(col_indices))
    return result


def _project_to_texts(texts: pa.Table, terms: pa.Table) -> pa.Table:
    doc_indices, term_indices, weights = _get_sparse_entries(texts, terms)
    doc_vectors = _sparse_matmul(
        vectors_to_matrix(terms["vector"].combine_chunks()),
        term_indices,
        doc_indices,
        weights,
    )
    _, first_indices = np.unique(texts["line"].to_numpy(), return_index=True)
    return pa.table(
        {
            "id": texts["id"].take(first_indices),
            "vector": matrix_to_vectors(doc_vectors),
        }
    )


def _multiply_by_gram_matrix(texts: pa.Table, terms: pa.Table) -> pa.Table:
    doc_indices, term_indices, weights = _get_sparse_entries(texts, terms)
    doc_vectors = _sparse_matmul(
        vectors_to_matrix(terms["vector"].combine_chunks()),
        term_indices,
        doc_indices,
        weights,
    )
    term_vectors = _sparse_matmul(doc_vectors, doc_indices, term_indices, weights)
    return pa.table({"term": terms["term"], "vector": matrix_to_vectors(term_vectors)})


class TermMatrix:
    """Term weights for ``(id, terms)`` rows, normalized by document length and document frequency.

    Additive smoothing of both counts prevents a few rare terms from forming a spurious topic.
    Lengths are smoothed less, so that topics made up of short documents are still detected. Each
    task holds one block at a time, with at most about ``entries_per_block`` weights.
    """

    def __init__(self, texts: DataFrame, entries_per_block: int = 2_000_000) -> None:
        distinct_terms_df = texts.selectExpr(
            "id", "explode(array(array_distinct(terms))) AS terms"
        )
        docs_df = stored(distinct_terms_df.filter("size(terms) > 0"))
        self.entries = docs_df.selectExpr("sum(size(terms))").first()[0] or 0
        num_blocks = get_task_count(texts.sparkSession, self.entries, entries_per_block)
        block = f"if(id IS NULL, {_UNNAMED}, pmod(hash(id), {num_blocks})) AS block"
        term_stats_df = stored(
            docs_df.selectExpr(block, "size(terms) AS length", "terms")
            .selectExpr("block", "length", "explode(terms) AS term")
            .groupBy("term", "block")
            .agg(F.expr("count(*) AS docs"), F.expr("sum(1 / length) AS share"))
            .groupBy("term")
            .agg(
                F.expr("sum(docs) AS docs"),
                F.expr("sum(share) AS share"),
                F.expr("collect_list(block) AS blocks"),
            )
        )
        means = term_stats_df.selectExpr("avg(docs)", "sum(docs) / sum(share)").first()
        mean_doc_freq, mean_length = (mean or 0 for mean in means)
        smoothed_idf = f"docs / (docs + {_DOC_FREQ_SMOOTHING}) / (docs + {mean_doc_freq}D) AS rarity"
        self._terms = term_stats_df.selectExpr("term", "blocks", smoothed_idf)
        self._id = f"id {texts.schema['id'].dataType.simpleString()}"
        self._texts = stored(
            docs_df.selectExpr(block, "id", "terms")
            .groupBy("block")
            .applyInArrow(
                _index_block, f"block int, {self._id}, line int, ranks array<int>"
            )
        ).selectExpr("*", f"size(ranks) + {mean_length / 3}D AS damping")

    def terms(self) -> DataFrame:
        """Return the vocabulary, with one row per distinct ``term``."""
        return self._terms.select("term")

    def to_texts(self, vectors: DataFrame, num_dims: int) -> DataFrame:
        """Multiply ``(term, vector)`` rows by the matrix and return ``(id, vector)`` rows."""
        return self._per_block(
            self._texts, self._dealt(vectors, num_dims), _project_to_texts, self._id
        )

    def to_texts_and_back(self, vectors: DataFrame, num_dims: int) -> DataFrame:
        """Multiply ``(term, vector)`` rows by the matrix and then by its transpose."""
        has_id = f"block != {_UNNAMED}"
        texts = self._texts.filter(has_id).drop("id")
        terms = self._dealt(vectors, num_dims).filter(has_id)
        partial_sums_df = self._per_block(
            texts, terms, _multiply_by_gram_matrix, "term string"
        )
        sums = ", ".join(f"sum(vector[{dim}])" for dim in range(num_dims))
        return partial_sums_df.groupBy("term").agg(F.expr(f"array({sums}) AS vector"))

    def _dealt(self, vectors: DataFrame, num_dims: int) -> DataFrame:
        """Replicate each term's vector to the blocks that use it, zero-filling missing vectors."""
        vector = f"coalesce(vector, array_repeat(0D, {num_dims})) AS vector"
        term_vectors_df = self._terms.join(vectors, "term", "left")
        return term_vectors_df.selectExpr(
            "explode(blocks) AS block", "term", "rarity", vector
        )

    @staticmethod
    def _per_block(
        texts: DataFrame, terms: DataFrame, multiply_fn: Callable, key_schema: str
    ) -> DataFrame:
        # Both inputs may share lineage. Re-alias the columns to avoid self-join ambiguity.
        cogrouped = (
            texts.toDF(*texts.columns).groupBy("block").cogroup(terms.groupBy("block"))
        )
        return cogrouped.applyInArrow(
            multiply_fn, f"{key_schema}, vector array<double>"
        )
