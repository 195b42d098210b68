"""Near-duplicate document detection using SimHash fingerprints (Charikar, 2002)."""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import annotate, temp_column_name
from reelindex.llm.corpus import filter_documents, document_key
from reelindex.llm.hamming_trie import build_hamming_edges
from reelindex.llm.words import shingle_hashes
from reelindex.operators.graph import connected_components
from reelindex.operators.skew import skew_join, top_n_per_group
from reelindex.workspace import stored

_SHINGLES_PER_STEP = 1 << 16


def _compute_fingerprint(text: bytes, shingle_words: int) -> np.int64:
    hashes = shingle_hashes(text, shingle_words)
    bit_counts = np.zeros(64, np.int64)
    for offset in range(0, len(hashes), _SHINGLES_PER_STEP):
        bits = np.unpackbits(
            hashes[offset : offset + _SHINGLES_PER_STEP].view(np.uint8)
        )
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint32)
    return np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0]


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray]:
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return (np.array([_compute_fingerprint(text, shingle_words) for text in encoded]),)


def with_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Add a 64-bit ``fingerprint`` column: the bits set in over half of a text's shingle hashes.

    Texts are split on ASCII whitespace, with A-Z lowercased. A text shorter than one shingle is
    treated as a single shingle. Null texts and texts without words get fingerprint 0.
    """
    fingerprint_fn = partial(_compute_fingerprints, shingle_words=shingle_words)
    return annotate(docs, "text", fingerprint_fn, "fingerprint long")


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    max_leaves: int = 100_000,
) -> DataFrame:
    """Group near-duplicates, returning ``(doc, fingerprint, cluster, component_id)`` per row.

    Groups are the connected components of documents whose fingerprints are within Hamming distance
    ``max_distance``. ``cluster`` identifies the group, and ``component_id`` is its minimum
    ``doc_id``. Fingerprints are deduplicated first, so exact duplicates add no search cost.
    ``max_leaves`` bounds per-task memory and does not affect the result.

    Null and empty texts share fingerprint 0, and long texts are not truncated. Duplicate rows are
    preserved. Rows with null ids are grouped normally; a group containing only such rows has a
    null ``component_id``. Other columns are ignored, and empty input gives empty output.
    """
    fingerprinted = stored(
        with_fingerprints(docs.select(document_key(), "text"), shingle_words).drop(
            "text"
        )
    )
    unique_fingerprints = stored(
        fingerprinted.groupBy("fingerprint").agg(F.expr("min(doc.doc_id) AS least_id"))
    )
    components = connected_components(
        stored(build_hamming_edges(unique_fingerprints, max_distance, max_leaves))
    )
    clustered = unique_fingerprints.join(
        components, F.expr("fingerprint = node"), "left"
    ).selectExpr("fingerprint", "least_id", "coalesce(label, fingerprint) AS cluster")
    component_ids = clustered.groupBy("cluster").agg(
        F.expr("min(least_id) AS component_id")
    )
    groups = skew_join(clustered, component_ids, "cluster").drop("least_id")
    return skew_join(fingerprinted, groups, "fingerprint")


def deduplicate_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Keep one row of ``docs``, with all columns, per group from `find_near_duplicate_groups`.

    The row with the lowest ``doc_id`` is kept, nulls last. Ties are broken by row hash.
    """
    groups = stored(groups)
    representatives = (
        groups.filter("doc.doc_id <=> component_id")
        .groupBy("cluster")
        .agg(
            F.expr("min(doc.digest) AS kept_digest"), F.expr("count(*) > 1 AS is_tied")
        )
    )
    dropped_or_tied = stored(
        skew_join(groups, representatives, "cluster")
        .selectExpr("doc", "doc.digest = kept_digest AS is_kept", "is_tied")
        .filter("is_tied OR NOT is_kept")
    )
    deduplicated = filter_documents(docs, dropped_or_tied, keep_listed=False)
    tied_keys = dropped_or_tied.filter("is_kept")
    if tied_keys.isEmpty():
        return deduplicated
    rank_col = temp_column_name()
    tied_docs = filter_documents(docs, tied_keys, keep_listed=True)
    order_by = ["xxhash64(to_json(struct(*)))"]
    return deduplicated.union(
        top_n_per_group(tied_docs, ["doc_id", "text"], order_by, 1, rank_col).drop(
            rank_col
        )
    )
