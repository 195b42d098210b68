"""Filter a large table by a set of keys that is usually, but not always, small."""

from pyspark.sql import DataFrame

from reelindex.model import Catalogue, IndexedCatalogue, VersionedCatalogue
from reelindex.operators.key_filter import KeyBloomFilter
from reelindex.operators.skew import skew_join


def prefilter_by_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Return a superset of the rows matching ``keys``, Bloom-filtered if a join would shuffle."""
    types_match = all(
        df.schema[key.name].dataType == key.dataType for key in keys.schema
    )
    return (
        KeyBloomFilter(keys).passing(df)
        if types_match and not can_broadcast(keys)
        else df
    )


def candidate_rows(catalogue: Catalogue, name: str, keys: DataFrame) -> DataFrame:
    """Return a superset of `rows_with_keys` without shuffling the whole table."""
    if isinstance(catalogue, VersionedCatalogue):
        return catalogue.candidates(name, keys)
    is_indexed = isinstance(catalogue, IndexedCatalogue)
    return prefilter_by_keys(
        catalogue.narrowed(name, keys) if is_indexed else catalogue[name], keys
    )


def rows_with_keys(catalogue: Catalogue, name: str, keys: DataFrame) -> DataFrame:
    """Semi-join a table with ``keys``, whose single column must be named after the join key."""
    return skew_join(
        candidate_rows(catalogue, name, keys), keys, keys.columns, "left_semi"
    )


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, without scanning the data."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within Spark's auto-broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(df) <= threshold
