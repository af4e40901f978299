"""A Bloom filter built from column expressions, for prefiltering join inputs before the shuffle.

Each key sets a few bits in one 64-bit word (Putze, Sanders and Singler, 2007), so a probe costs one
hash and one array lookup. Spark only injects runtime filters when the other join side is small.
"""

from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    explode,
    expr,
    shiftrightunsigned,
    xxhash64,
)

# These settings give a false positive rate of about 1%.
KEYS_PER_WORD, BITS_PER_KEY = 5, 5
MAX_BYTES = 32 << 20


def _word_and_bits(key_hash: str, num_words: int) -> tuple[Column, Column]:
    """Return a key's word index (from the high hash bits) and bitmask (from the low hash bits)."""
    shifts = [f"int(shiftright({key_hash}, {6 * i}) & 63)" for i in range(BITS_PER_KEY)]
    mask = reduce(
        Column.bitwiseOR, [expr(f"shiftleft(1L, {shift})") for shift in shifts]
    )
    return (shiftrightunsigned(expr(key_hash), 6 * BITS_PER_KEY) % num_words).cast(
        "int"
    ), mask


@dataclass(frozen=True, eq=False)
class BloomFilter:
    """A Bloom filter on the `key` column, stored as `size` words in the single-row `table`."""

    key: str
    size: int
    table: DataFrame

    @classmethod
    def of(
        cls, df: DataFrame, key: str, count: int, max_bytes: int = MAX_BYTES
    ) -> "BloomFilter":
        """Build a filter for about `count` keys. Hitting the `max_bytes` cap adds false positives."""
        size = min(count // KEYS_PER_WORD + 1, max_bytes // 8)
        word_index, mask = _word_and_bits(f"xxhash64({key})", size)
        nonzero_words = df.groupBy(word_index).agg(bit_or(mask)).toArrow()
        words = np.zeros(size, np.int64)
        words[nonzero_words[0].to_numpy()] = nonzero_words[1].to_numpy()
        words_table = pa.table({"words": pa.ListArray.from_arrays([0, size], words)})
        return cls(key, size, df.sparkSession.createDataFrame(words_table))

    def thin_out(self, df: DataFrame) -> DataFrame:
        """Keep rows whose key is in the filter, plus a few false positives. Key types must match."""
        return self.split(df)[0]

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches (the rows `thin_out` keeps) and definite non-matches."""
        # The generator blocks predicate pushdown. Without it, Spark would push the filter below the
        # key's cleaning expression and re-evaluate that expression for every bit.
        hashed_df = df.withColumn("_hash", explode(array(xxhash64(self.key))))
        word_index, mask = _word_and_bits("_hash", self.size)
        might_contain = (
            bitwise_not(self.table.scalar()[word_index]).bitwiseAND(mask) == 0
        )
        return hashed_df.filter(might_contain).drop("_hash"), hashed_df.filter(
            ~might_contain
        ).drop("_hash")
