"""Pre-filter rows before a shuffle, using a key set that is too large to broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words to broadcast, regardless of the number of keys.
_NUM_WORDS = 2**18
_BITS_PER_KEY = 3


class KeyBloomFilter:
    """A blocked Bloom filter, stored as a table in which each key sets a few bits of one word.

    There are no false negatives, but false positives increase as the key count reaches millions,
    so an exact join must follow. Filtered rows must have the key columns, with matching types.
    """

    def __init__(self, keys: DataFrame) -> None:
        key_hash = f"xxhash64({', '.join(keys.columns)})"
        positions = (
            f"int(shiftright({key_hash}, {58 - 6 * n}) & 63)"
            for n in range(_BITS_PER_KEY)
        )
        word_index = f"pmod({key_hash}, {_NUM_WORDS})"
        mask = " | ".join(f"shiftleft(1L, {p})" for p in positions)
        words = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
            F.expr(f"bit_or({mask}) AS _bits")
        )
        self._words = F.broadcast(words)
        self._passes = F.expr(f"_word = {word_index} AND (({mask}) & ~_bits) = 0")

    def passing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the set."""
        return df.join(self._words, self._passes, "left_semi")

    def failing(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely not in the set (the complement of `passing`)."""
        return df.join(self._words, self._passes, "left_anti")
