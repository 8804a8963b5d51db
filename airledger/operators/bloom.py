"""A blocked Bloom filter stored as a DataFrame, so building and probing it are distributed.

Spark's built-in filter is a single object that must fit on one machine. Here each key hashes to a
block of four 64-bit words and sets two bits in each. At 16 keys per block, this uses two bytes per
key with a false positive rate of about 1 in 700.
"""

import math
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

_KEYS_PER_BLOCK = 16
_WORD_COLUMNS = [f"word_{i}" for i in range(4)]

FILTER_TYPES = dict.fromkeys(["block", *_WORD_COLUMNS, "blocks"], LongType())


def build_filter(df: DataFrame, key: str, max_blocks: float = math.inf) -> DataFrame:
    """Build a Bloom filter of the non-null keys, sized by their approximate distinct count.

    Args:
        max_blocks: cap on the filter size. Capping adds false positives, but no false negatives.
    """
    non_null_df = df.filter(F.isnotnull(key))
    distinct_count = non_null_df.agg(F.approx_count_distinct(key)).first()[0]
    num_blocks = max(math.ceil(min(distinct_count / _KEYS_PER_BLOCK, max_blocks)), 1)
    return (
        non_null_df.groupBy(_block_index(key, num_blocks).alias("block"))
        .agg(*(F.bit_or(mask).alias(word) for word, mask in _bit_masks(key).items()))
        .withColumn("blocks", F.lit(num_blocks).cast("long"))
    )


def probe_filter(
    df: DataFrame, key: str, bloom_filter: DataFrame, flag_col: str
) -> DataFrame:
    """Add ``flag_col``, which is false only if the key is definitely not in the filter."""
    num_blocks = bloom_filter.agg(F.max("blocks")).first()[0] or 1
    word_matches = (
        F.col(word).bitwiseAND(mask) == mask for word, mask in _bit_masks(key).items()
    )
    might_contain = reduce(and_, word_matches)
    return (
        df.withColumn("block", _block_index(key, num_blocks))
        .join(bloom_filter, "block", "left")
        .select(*df.columns, F.coalesce(might_contain, F.lit(False)).alias(flag_col))
    )


def _block_index(key: str, num_blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(num_blocks))


def _bit_masks(key: str) -> dict[str, Column]:
    """Return each word's mask: two bits chosen by successive six-bit chunks of a second hash."""
    bit_hash = F.xxhash64(key, F.lit("bits"))

    def bit_mask(chunk_index: int) -> Column:
        position = F.shiftright(bit_hash, 6 * chunk_index).bitwiseAND(63).cast("int")
        return F.call_function("shiftleft", F.lit(1).cast("long"), position)

    return {
        word: bit_mask(2 * i).bitwiseOR(bit_mask(2 * i + 1))
        for i, word in enumerate(_WORD_COLUMNS)
    }
