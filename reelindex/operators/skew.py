"""Join and ranking operators for skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def skew_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join so that adaptive query execution (AQE) can split the skewed partitions of ``rows``.

    Spark splits a skewed join partition only if both sides come directly from a shuffle and no
    downstream operator relies on their partitioning. Aggregating by the join key before or after
    the join silently disables this. Joining on a struct-wrapped copy of the key hides the
    partitioning from those operators. A small side is still broadcast, and null keys never match.
    """
    keys = [on] if isinstance(on, str) else list(on)
    lookup_keys = [f"_lookup_{key}" for key in keys]
    conditions = [f"{lookup_key} IS NOT NULL" for lookup_key in lookup_keys]
    conditions.append(f"struct({', '.join(keys)}) = struct({', '.join(lookup_keys)})")
    right_df = lookup.withColumnsRenamed(dict(zip(keys, lookup_keys)))
    return rows.join(right_df, F.expr(" AND ".join(conditions)), how).drop(*lookup_keys)


def top_n_per_group(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    count: int,
    rank_col: str = "rank",
) -> DataFrame:
    """Return the first ``count`` rows of each group, numbered from 1 in ``rank_col``.

    For this exact query pattern, Spark applies a window group limit before and after the shuffle,
    so each map task emits at most ``count`` rows per group regardless of group size.
    """
    window = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order_by)}"
    ranked_df = rows.selectExpr("*", f"row_number() OVER ({window}) AS {rank_col}")
    return ranked_df.filter(f"{rank_col} <= {count}")
