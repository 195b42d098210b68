"""Shard a large static table for repeated joins with small batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelindex.workspace import stored

# Also caps the number of shard ids collected to the driver per batch, regardless of key count.
_NUM_SHARDS = 4096


class ShardedRows:
    """A stored table sorted by key hash, so that scans can skip most row groups.

    A shard containing a hot key is split across several files on write.
    """

    def __init__(self, df: DataFrame, key: Sequence[str]) -> None:
        self._shard = F.pmod(F.hash(*key), F.lit(_NUM_SHARDS))
        sharded_df = df.withColumn("_shard", self._shard)
        self._rows = stored(
            sharded_df.hint("rebalance", "_shard").sortWithinPartitions("_shard")
        )

    def all(self) -> DataFrame:
        """Return all rows."""
        return self._rows.drop("_shard")

    def covering(self, keys: DataFrame) -> DataFrame:
        """Return all rows in the shards that ``keys`` hash to. Key types must match the table's."""
        shard_ids = keys.agg(F.collect_set(self._shard)).first()[0]
        shard_filter = (
            f"_shard IN ({', '.join(map(str, shard_ids))})" if shard_ids else "false"
        )
        return self._rows.filter(shard_filter).drop("_shard")
