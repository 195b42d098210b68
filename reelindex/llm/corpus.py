"""Helpers to key and sample documents, and to join per-document results back to their rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelindex.llm.batches import temp_column_name
from reelindex.workspace import stored

# Document keys have a fixed width, so this limit caps the broadcast at about 30 MB.
MAX_BROADCAST_DOCUMENTS = 500_000

_SAMPLE_BUCKETS = 1 << 48


def document_key(*extra_cols: str) -> Column:
    """Build the key column ``doc``: ``doc_id`` plus a hash of the id, text and ``extra_cols``.

    Duplicate rows share a key, while rows with the same or a null id get different keys if their
    texts differ.
    """
    return F.struct(
        "doc_id", F.xxhash64("doc_id", "text", *extra_cols).alias("digest")
    ).alias("doc")


def join_document_attributes(
    docs: DataFrame, attributes: DataFrame, output_col: str, *extra_cols: str
) -> DataFrame:
    """Left-join ``attributes`` to ``docs`` by document key, as a nullable struct ``output_col``."""
    join_key = temp_column_name()
    keyed = attributes.select(
        F.col("doc").alias(join_key),
        F.struct(*attributes.drop("doc").columns).alias(output_col),
    )
    return docs.join(keyed, document_key(*extra_cols) == F.col(join_key), "left").drop(
        join_key
    )


def filter_documents(
    docs: DataFrame, listed_docs: DataFrame, keep_listed: bool
) -> DataFrame:
    """Semi-join ``docs`` with ``listed_docs`` by document key, or anti-join if not ``keep_listed``.

    A small key set is broadcast to avoid shuffling the texts; a large one uses a regular join.
    """
    join_key = temp_column_name()
    keys = stored(listed_docs.select(F.col("doc").alias(join_key)))
    if keys.count() <= MAX_BROADCAST_DOCUMENTS:
        keys = F.broadcast(keys)
    return docs.join(
        keys,
        document_key() == F.col(join_key),
        "left_semi" if keep_listed else "left_anti",
    )


def hash_sample(df: DataFrame, fraction: float, *key_cols: str) -> DataFrame:
    """Deterministically sample about ``fraction`` of the rows by hashing ``key_cols``."""
    return df.filter(
        F.pmod(F.xxhash64(*key_cols), F.lit(_SAMPLE_BUCKETS))
        < int(min(fraction, 1) * _SAMPLE_BUCKETS)
    )


def bounded_sample(df: DataFrame, max_rows: int, *key_cols: str) -> DataFrame:
    """Return a materialized, deterministic training sample of at most ``max_rows`` rows.

    Downsampling first keeps the final merge small, regardless of the number of input tasks.
    """
    downsampled = hash_sample(df, 2 * max_rows / max(df.count(), 1), *key_cols)
    return stored(
        downsampled.orderBy(F.xxhash64(*key_cols), *df.columns).limit(max_rows)
    )
